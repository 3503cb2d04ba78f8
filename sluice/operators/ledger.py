"""The ledger: an append-only Parquet folder with one entry per loaded file content.

A content counts as loaded for a table when the ledger holds an entry for its hash with
status exactly ``bronze_loaded`` and that table's name (or no table name, for entries
written before tables were tracked). Each run appends one file, after its data is
written; that append is the run's commit point.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice import session as S
from sluice.functions.files import base_name
from sluice.functions.running import running_sums
from sluice.sources.landing import escape_glob

LOADED = "bronze_loaded"

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("content_hash", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("ingestion_timestamp", T.TimestampType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("run_id", T.StringType()),
    ]
)

NUMBERED_SCHEMA = T.StructType([*LEDGER_SCHEMA.fields, T.StructField("commit_no", T.LongType())])
LEDGER_COLUMNS = ["content_hash", "file_name", "status", "ingestion_timestamp", "table_name"]


# Hidden folder of a ledger with its rewritten states.
SNAPSHOTS = "_snapshots"
ENTRIES_PER_FILE = 1_000_000
# Snapshots are partitioned by the first characters of the hash.
PREFIX = "hash_prefix"
PREFIX_CHARS = 2


def hash_prefix(content_hash: Column) -> Column:
    return F.substring(content_hash, 1, PREFIX_CHARS)


def read_ledger(spark: SparkSession, location: str, prefixes: list[str] | None = None) -> DataFrame:
    """The ledger at ``location``, or an empty one when the folder is absent or holds no data.

    With ``prefixes``, only entries whose hashes start with one of them (see ``needed_prefixes``);
    of a rewritten ledger only their partitions are read.
    Any other read error propagates: an unreadable ledger is never taken as empty.
    """
    return _entries(spark, location, *_state(spark, location), prefixes).select(*LEDGER_SCHEMA.names)


def needed_prefixes(manifest: DataFrame) -> list[str]:
    """The distinct hash prefixes of listed files, 256 at most."""
    found = manifest.select(hash_prefix(F.col("content_hash")).alias("p")).filter("p IS NOT NULL").distinct().collect()
    return sorted(r["p"] for r in found)


def _snapshots(spark: SparkSession, location: str) -> list[str]:
    """The finished snapshots of a ledger."""
    return [d for d in S.list_dirs(spark, f"{location.rstrip('/')}/{SNAPSHOTS}") if S.path_exists(spark, f"{d}/ready")]


def read_ledger_for(spark: SparkSession, location: str, manifest: DataFrame) -> DataFrame:
    """The ledger, or of a rewritten one at least the entries that listed files can have."""
    return read_ledger(spark, location, needed_prefixes(manifest) if _snapshots(spark, location) else None)


def _state(spark: SparkSession, location: str) -> tuple[str | None, list[str] | None]:
    """The latest finished snapshot, and the files committed since; none and None before the first snapshot."""
    finished = _snapshots(spark, location)
    if not finished:
        return None, None
    latest = max(finished, key=lambda d: d.rsplit("/", 1)[-1])
    replaced = spark.read.schema("file string").parquet(f"{latest}/replaced")
    listed = S.listed_files(spark, location).withColumn("file", base_name(F.col("path")))
    return latest, [r["path"] for r in listed.join(replaced, "file", "left_anti").select("path").collect()]


def _committed(spark: SparkSession, location: str, files: list[str] | None) -> DataFrame:
    """The entries of ``files``, or of all visible files below the ledger."""
    reader = spark.read.schema(NUMBERED_SCHEMA)
    if files is None and S.has_data_files(spark, location):
        return S.load_listed(spark, reader.format("parquet").option("recursiveFileLookup", "true"), location)
    return reader.parquet(*map(escape_glob, files)) if files else spark.createDataFrame([], NUMBERED_SCHEMA)


def _entries(
    spark: SparkSession, location: str, snapshot: str | None, files: list[str] | None, prefixes: list[str] | None = None
) -> DataFrame:
    """Entries of a snapshot with their ``commit_no``, and those of later files without one."""
    return _with_snapshot(spark, snapshot, _committed(spark, location, files), prefixes)


def _with_snapshot(spark: SparkSession, snapshot: str | None, entries: DataFrame, prefixes: list[str] | None = None) -> DataFrame:
    if snapshot is not None:
        stored = spark.read.schema(T.StructType([*NUMBERED_SCHEMA.fields, T.StructField(PREFIX, T.StringType())])).parquet(f"{snapshot}/entries")
        if prefixes is not None:
            # Snapshots of earlier versions have no partitions, so the column is null there.
            stored = stored.filter(F.col(PREFIX).isin(prefixes) | F.col(PREFIX).isNull())
        entries = stored.drop(PREFIX).unionByName(entries)
    return entries if prefixes is None else entries.filter(hash_prefix(F.col("content_hash")).isin(prefixes))


def number_commits(entries: DataFrame) -> DataFrame:
    """Give entries without a ``commit_no`` the next numbers, by time (null first).

    Entries with the same time are one commit.
    """
    known, new = entries.filter("commit_no IS NOT NULL"), entries.filter("commit_no IS NULL").drop("commit_no")
    last = known.agg(F.coalesce(F.max("commit_no"), F.lit(0))).first()[0]
    times = new.select(F.col("ingestion_timestamp").alias("time")).distinct().withColumn("one", F.lit(1))
    order = running_sums(times, "time", "time", {"no": "one"}).select("time", (F.col("no") + last).cast("bigint").alias("commit_no"))
    placed = new.join(order, new["ingestion_timestamp"].eqNullSafe(order["time"])).drop("time")
    return known.unionByName(placed)


def rewrite_ledger(spark: SparkSession, location: str, change: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Replace the ledger's many small files by one per hash prefix, with ``change`` applied to its entries.

    Every entry keeps its place in the order of commits as ``commit_no``. The new files go to a
    snapshot folder with the names of the files that they replace. An empty file ``ready``, written
    last, makes readers switch, so a stop leaves either the old or the new ledger, and commits
    made in the meantime stay. Replaced files are no longer read but stay in place, for the
    storage's own retention rules to remove.
    """
    snapshot, files = _state(spark, location)
    # The files are named by the frame that reads them, so a commit made in between is neither lost nor doubled.
    committed = _committed(spark, location, files)
    names = [unquote(f.rsplit("/", 1)[-1]) for f in committed.inputFiles()]
    # Numbering reads the entries several times, so the many small files are first put together.
    entries = number_commits(_with_snapshot(spark, snapshot, S.materialize(committed, "commits")))
    entries = S.materialize(change(entries) if change else entries, "ledger")
    number = int(snapshot.rsplit("/", 1)[-1].split("-")[0]) + 1 if snapshot else 1
    target = f"{location.rstrip('/')}/{SNAPSHOTS}/{number:08d}-{uuid.uuid4().hex[:12]}"
    (
        entries.withColumn(PREFIX, hash_prefix(F.col("content_hash")))
        .repartition(PREFIX)
        .write.partitionBy(PREFIX)
        .option("maxRecordsPerFile", ENTRIES_PER_FILE)
        .parquet(f"{target}/entries")
    )
    replaced = spark.createDataFrame([(n,) for n in names], "file string")
    if snapshot:
        replaced = replaced.unionByName(spark.read.schema("file string").parquet(f"{snapshot}/replaced"))
    replaced.coalesce(1).write.parquet(f"{target}/replaced")
    S.write_marker(spark, f"{target}/ready")


def read_commits(spark: SparkSession, location: str) -> DataFrame:
    """Every entry with its place in the order of commits, from 1."""
    return number_commits(_entries(spark, location, *_state(spark, location))).select("commit_no", *LEDGER_COLUMNS)


def name_tables(entries: DataFrame, owners: DataFrame) -> DataFrame:
    """Replace each entry without a table name by one per table that its content belongs to.

    ``owners`` has distinct ``content_hash`` and ``table_name``. Entries of unknown contents stay.
    """
    named, open_ = entries.filter("table_name IS NOT NULL"), entries.filter("table_name IS NULL").drop("table_name")
    return named.unionByName(open_.join(owners, "content_hash", "left"))


def loaded_hashes(ledger: DataFrame, table_name: str | None, include_untracked: bool = True) -> DataFrame:
    """Distinct hashes recorded as loaded for a table (one column, ``content_hash``)."""
    cond = F.col("status") == F.lit(LOADED)
    if table_name is not None:
        tcond = F.col("table_name") == F.lit(table_name)
        if include_untracked:
            tcond = tcond | F.col("table_name").isNull()
        cond = cond & tcond
    return ledger.filter(cond).select("content_hash").distinct()


def ledger_entries(files: DataFrame, table_name: str, run_id: str, run_time) -> DataFrame:
    """Ledger rows for files a run has written: hash, file name, status, time, table, run."""
    return files.select(
        F.col("content_hash"),
        F.col("file_name"),
        F.lit(LOADED).alias("status"),
        F.lit(run_time).cast("timestamp").alias("ingestion_timestamp"),
        F.lit(table_name).cast("string").alias("table_name"),
        F.lit(run_id).alias("run_id"),
    )


def commit(spark: SparkSession, location: str, entries: DataFrame) -> None:
    """Append a run's entries as one file; this append is the run's commit."""
    entries.select(*[f.name for f in LEDGER_SCHEMA.fields]).coalesce(1).write.mode("append").parquet(location)


def ledger_health(ledger: DataFrame) -> DataFrame:
    """Per (content_hash, table_name): entries, loaded entries, other statuses, missing times,
    file names and the first loaded time. A null table name is its own group."""
    is_loaded = F.col("status") == F.lit(LOADED)
    return ledger.groupBy("content_hash", "table_name").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(is_loaded).alias("loaded_entries"),
        F.array_sort(F.collect_set(F.when(~is_loaded, F.col("status")))).alias("other_statuses"),
        F.count_if(F.col("ingestion_timestamp").isNull()).alias("null_times"),
        F.array_sort(F.collect_set("file_name")).alias("names"),
        F.min(F.when(is_loaded, F.col("ingestion_timestamp"))).alias("first_loaded"),
    )


LEDGER_HEALTH_SQL = """
SELECT content_hash, table_name, count(*) AS entries,
       count(*) FILTER (WHERE status = 'bronze_loaded') AS loaded_entries,
       coalesce(list_sort(list(DISTINCT status) FILTER (WHERE status <> 'bronze_loaded')), []) AS other_statuses,
       count(*) FILTER (WHERE ingestion_timestamp IS NULL) AS null_times,
       list_sort(list(DISTINCT file_name)) AS names,
       min(ingestion_timestamp) FILTER (WHERE status = 'bronze_loaded') AS first_loaded
FROM file_ledger GROUP BY content_hash, table_name
"""


LEDGER_COMMITS_SQL = """
SELECT dense_rank() OVER (ORDER BY ingestion_timestamp NULLS FIRST) AS commit_no,
       content_hash, file_name, status, ingestion_timestamp, table_name
FROM file_ledger
"""
