"""The load job: list, skip, recover, read, tag, write, quarantine, commit.

``IngestRun`` exposes each step so that callers can stop between them (for example to
check recovery after a stop before the commit); ``run_job`` runs them all.

Spark jobs per run depend on the number of format and layout groups, not on the number
of files: the folder is listed and hashed in one pass, every CSV layout group is one scan,
all JSON files are one scan, and each Parquet schema is one scan.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice import session as S
from sluice.functions import files as FF
from sluice.operators import columns as COL
from sluice.operators import incremental as INC
from sluice.operators import journal as JR
from sluice.operators import ledger as LG
from sluice.operators import lineage as LN
from sluice.operators import scan as SC
from sluice.sources.landing import (
    LandingFolder,
    append_manifest_cache,
    list_file_status,
    list_files,
    list_files_cached,
)
from sluice.sources.versions import listed_versions

QUARANTINE_FOLDER = "bronze_corrupt"
LEDGER_FOLDER = "watermark"
MANIFEST_FOLDER = "manifest_cache"
JOURNAL_FOLDER = "write_journal"
COLUMNS_FOLDER = "column_names"
# Readers get their paths from Spark's driver, so this bounds what it holds at once.
FILES_PER_BATCH = 100_000
# A backfill lists the folder again after so many runs.
RUNS_PER_LISTING = 100
# Spark cuts files into splits of several MB; smaller ones only make more rows than expected.
LEAST_SPLIT = 2**20


@dataclass(frozen=True)
class StoreMap:
    """Where Spark reaches each store: URI prefix -> location (identity when absent)."""

    prefixes: tuple[tuple[str, str], ...] = ()

    def resolve(self, uri: str) -> str:
        for prefix, loc in sorted(self.prefixes, key=lambda p: -len(p[0])):
            if uri.startswith(prefix):
                return loc.rstrip("/") + "/" + uri[len(prefix):].lstrip("/")
        return uri


@dataclass(frozen=True)
class JobSpec:
    job_id: str
    dataset: str
    source_uri: str
    table_name: str
    table_location: str
    source_format: str | None = None
    source_pattern: str = "*"
    csv: SC.CsvOptions = field(default_factory=SC.CsvOptions)
    json: SC.JsonOptions = field(default_factory=SC.JsonOptions)

    @staticmethod
    def from_row(row: dict) -> "JobSpec":
        """A job from a configuration row; null options take their defaults."""
        def opt(key, default):
            v = row.get(key)
            return default if v is None else v

        return JobSpec(
            job_id=row["job_id"],
            dataset=row["dataset"],
            source_uri=row["source_uri"],
            table_name=row["table_name"],
            table_location=row["table_location"],
            source_format=row.get("source_format"),
            source_pattern=opt("source_pattern", "*"),
            csv=SC.CsvOptions(
                header=bool(opt("csv_header", True)),
                delimiter=row.get("csv_delimiter"),
                encoding=opt("csv_encoding", "utf-8"),
                multiline=bool(opt("csv_multiline", False)),
            ),
            json=SC.JsonOptions(multiline=bool(opt("json_multiline", False))),
        )

    def problems(self) -> list[str]:
        """Reason codes of the configuration rules this job breaks (empty when it may run)."""
        found = []
        if not (self.source_uri or "").strip():
            found.append("blank_uri")
        if self.source_format is not None and self.source_format not in FF.FORMATS:
            found.append("bad_format")
        if not self.table_name.startswith("bronze_"):
            found.append("bad_prefix")
        if not self.table_name.endswith(self.dataset.lower()):
            found.append("name_mismatch")
        if not self.table_location:
            found.append("no_location")
        return found

    @property
    def table_parent(self) -> str:
        return parent_of(self.table_location)

    @property
    def quarantine_location(self) -> str:
        return f"{self.table_parent}/{QUARANTINE_FOLDER}/{self.table_name}/"

    @property
    def default_ledger_location(self) -> str:
        return default_ledger_location(self.table_location)


def parent_of(location: str) -> str:
    """A location without trailing slashes, cut at its last slash."""
    stripped = location.rstrip("/")
    return stripped[: stripped.rfind("/")] if "/" in stripped else stripped


def default_ledger_location(table_location: str) -> str:
    return f"{parent_of(table_location)}/{LEDGER_FOLDER}/"


def read_table(spark: SparkSession, location: str) -> DataFrame | None:
    """A Parquet table with all columns merged, or None while it holds no data."""
    if not S.has_data_files(spark, location):
        return None
    return S.load_listed(spark, spark.read.format("parquet").option("mergeSchema", "true"), location)




class FileChangedError(RuntimeError):
    """A landed file changed between its hashing and the commit of the run."""


class IngestRun:
    """One run of one job, step by step.

    A run reads and hashes the files that are new or were written again since the last run, told by the
    version tags that their store keeps. Without ``hash_cache`` it reads every listed file.

    A backlog of more than ``files_per_batch`` files is loaded in batches of about that size, each
    with its own commit. So what Spark's driver holds does not grow with the backlog, and a run that
    stops loses one batch at most. Steps from ``read`` to ``commit`` work on the current ``batch``.
    """

    def __init__(
        self,
        spark: SparkSession,
        job: JobSpec,
        ledger_location: str | None = None,
        stores: StoreMap = StoreMap(),
        run: LN.Run | None = None,
        max_files: int | None = None,
        hash_cache: bool = True,
        files_per_batch: int = FILES_PER_BATCH,
    ):
        problems = job.problems()
        if problems:
            raise ValueError(f"job {job.job_id} cannot run: {', '.join(problems)}")
        self.spark = spark
        self.hash_cache = hash_cache
        self.intents_written = False
        self.write_id = str(uuid.uuid4())
        self.pending_files = 0
        # How many rows frames of files and of their splits can have; none where that is not known.
        self.listed_files: int | None = None
        self.most_splits: int | None = None
        self.pending_formats: set[str] = set()
        self.fresh_manifest: DataFrame | None = None
        self.job = job
        self.stores = stores
        self.ledger_location = stores.resolve(ledger_location or job.default_ledger_location)
        self.table_location = stores.resolve(job.table_location)
        self.quarantine_location = stores.resolve(job.quarantine_location)
        self.manifest_cache_location = stores.resolve(f"{job.table_parent}/{MANIFEST_FOLDER}/{job.table_name}/")
        self.journal_location = stores.resolve(f"{job.table_parent}/{JOURNAL_FOLDER}/{job.table_name}/")
        self.columns_location = stores.resolve(f"{job.table_parent}/{COLUMNS_FOLDER}/{job.table_name}/")
        self.run = run or LN.Run(job.job_id)
        self.max_files = max_files
        self.files_per_batch = files_per_batch
        self.batches = 1
        self.batch = 0
        self.counts_location: str | None = None
        self.decisions: DataFrame | None = None
        self.recovered: DataFrame | None = None
        self.parsed: DataFrame | None = None
        self.parsed_location: str | None = None
        self.splits: DataFrame | None = None
        # Parsed frames with the data columns of their records.
        self.parts: list[tuple[DataFrame, list[str]]] = []
        self.deleted_rows = 0
        self.good_rows = 0
        self.bad_rows = 0

    # -- step 1: list and decide ---------------------------------------------------------
    def plan(self) -> DataFrame:
        """List the folder, resolve formats and decide each file against the ledger.

        The decisions are materialized, so later ledger appends or a lost executor cannot change them.
        """
        spark, job = self.spark, self.job
        folder = LandingFolder(job.source_uri, self.stores.resolve(job.source_uri))
        if self.hash_cache:
            found = listed_versions(spark, folder.read_location)
            self.listed_files = len(found)
            manifest, self.fresh_manifest = list_files_cached(
                spark, folder, self.manifest_cache_location, job.source_pattern, charset=job.csv.charset, found=found
            )
        else:
            listed = list_files(spark, folder, job.source_pattern, footers=True, charset=job.csv.charset)
            manifest = S.materialize(listed, "manifest")
        fmt, reason = FF.resolved_format(F.lit(job.source_format).cast("string"), F.col("file_name"), F.col("magic"))
        manifest = manifest.withColumn("format", fmt).withColumn("format_reason", reason)
        ledger = LG.read_ledger_for(spark, self.ledger_location, manifest)
        loaded = LG.loaded_hashes(ledger, job.table_name)
        decisions = S.materialize(INC.decide(manifest, loaded), "decisions", self.listed_files)
        is_pending = F.col("decision") == "pending"
        pending = decisions.filter(is_pending).select("rel_path", "format", "size_bytes")
        if self.max_files is not None:
            pending = pending.orderBy("rel_path").limit(self.max_files)
        found = pending.agg(
            F.count(F.lit(1)).alias("files"),
            F.max("rel_path").alias("last"),
            F.collect_set("format").alias("formats"),
            F.sum("size_bytes").alias("bytes"),
        ).first()
        if self.max_files is not None:
            decisions = decisions.filter(~is_pending | (F.col("rel_path") <= F.lit(found["last"])))
        self.pending_files, self.pending_formats = found["files"], set(found["formats"])
        self.most_splits = self.pending_files + (found["bytes"] or 0) // LEAST_SPLIT
        self.batches = max(1, -(-self.pending_files // self.files_per_batch))
        self.decisions = decisions
        return self.decisions

    def pending(self) -> DataFrame:
        """The files to load, in all batches."""
        return self.decisions.filter(F.col("decision") == "pending")

    def current(self) -> DataFrame:
        """The files that the current batch loads, chosen by a hash of their paths."""
        if self.batches == 1:
            return self.pending()
        return self.pending().filter(F.pmod(F.xxhash64("rel_path"), F.lit(self.batches)) == self.batch)

    # -- step 2: recover leftovers of a stopped run ---------------------------------------
    def recover(self) -> DataFrame:
        """Remove table and quarantine rows of pending contents; returns the hashes found.

        Only the date partitions and quarantine runs that the write journal names for the
        pending contents are read, so the cost follows the stopped runs, not the table.
        """
        spark = self.spark
        for location in (self.table_location, self.quarantine_location):
            INC.finish_purges(spark, location)
        nothing = "content_hash string, table_rows bigint, quarantine_rows bigint, run_ids array<string>"
        if not self.pending_files:
            self.recovered = S.local_frame(spark, [], nothing)
            return self.recovered
        pending = self.pending().select("content_hash")
        journal = JR.read_journal(spark, self.journal_location, self.table_location, self.quarantine_location)
        started = journal.join(pending, "content_hash", "left_semi").select("run_id", "ingestion_date").distinct().collect()
        runs = sorted({r["run_id"] for r in started})
        dates = sorted({r["ingestion_date"] for r in started if r["ingestion_date"] is not None})
        if not runs:
            # No write ever held these contents: there can be no leftovers.
            self.recovered = S.local_frame(spark, [], nothing)
            return self.recovered
        table = read_table(spark, self.table_location) if dates else None
        if table is not None:
            table = table.filter(F.col("_ingestion_date").isin(dates))
        quarantine = read_table(spark, self.quarantine_location) if runs else None
        if quarantine is not None:
            quarantine = quarantine.filter(F.col("_run_id").isin(runs))
        partial = INC.find_partial(pending, table, quarantine)
        partial = S.materialize(partial.filter((F.col("table_rows") > 0) | (F.col("quarantine_rows") > 0)), "partial", self.pending_files)
        self.recovered = partial
        if partial.isEmpty():
            return partial
        hashes = partial.select("content_hash")
        self.deleted_rows = INC.purge_rows(spark, self.table_location, "_ingestion_date", hashes, table)
        INC.purge_rows(spark, self.quarantine_location, "_run_id", hashes, quarantine)
        return partial

    # -- step 3: read ------------------------------------------------------------------------
    def read(self) -> DataFrame:
        """Parse every pending file once, into string frames on shared storage.

        The table, the quarantine and the counts are all taken from there, so no file is parsed
        again when an executor is lost, and all of them agree on the splits of each file. CSV files with rare
        columns have frames of their own (see ``column_groups``). Returns the places of all records.
        """
        spark, job = self.spark, self.job
        pending = self.current()
        self.splits, self.intents_written = None, False
        by_format = self.pending_formats
        if self.batches > 1:
            by_format = {r["format"] for r in pending.select("format").distinct().collect()}
        if not by_format:
            self.parsed = SC._empty_parsed(spark, [])
            self.parts = []
            self.good_rows = self.bad_rows = 0
            return self.parsed
        self.names = COL.read_names(spark, self.columns_location)
        frames, apart = [], []
        if "csv" in by_format:
            delimited = pending.filter(F.col("format") == "csv")
            common, *rare = SC.column_groups(delimited, job.csv, self.pending_files)
            if rare:
                # Names are given with all columns in view, as in a single scan.
                self.names.add(SC.csv_columns(delimited, job.csv))
            frames.append(SC.scan_csv(spark, common, job.csv, names=self.names))
            apart = [[SC.scan_csv(spark, files, job.csv, names=self.names)] for files in rare]
        if "json" in by_format:
            frames.append(SC.scan_json(spark, pending.filter(F.col("format") == "json"), job.json, names=self.names))
        if "parquet" in by_format:
            frames.append(SC.scan_parquet(spark, pending.filter(F.col("format") == "parquet"), names=self.names))
        self.parsed_location = S.work_dir(spark, "parsed")
        self.parts = []
        for number, scans in enumerate([frames, *apart]):
            parsed, columns = SC.union_records(scans)
            parsed.write.parquet(f"{self.parsed_location}/{number}")
            self.parts.append((spark.read.schema(parsed.schema).parquet(f"{self.parsed_location}/{number}"), columns))
        self.parsed = reduce(DataFrame.unionByName, [p.select(*SC.PARSED_KEYS) for p, _ in self.parts])
        files = pending.select("file_path", "file_name", "content_hash")
        self.splits = S.materialize(SC.record_splits(self.parsed).join(files, "file_path"), "splits", self.most_splits)
        totals = self.splits.agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")).first()
        self.good_rows, self.bad_rows = int(totals["good"] or 0), int(totals["bad"] or 0)
        return self.parsed

    # -- step 4: write the table ----------------------------------------------------------
    def write_intents(self) -> None:
        """Journal the pending contents under this run before any row is written (once)."""
        if self.intents_written or not self.pending_files:
            return
        JR.append_intents(self.current().select("content_hash"), self.journal_location, self.run.run_id, self.run.date, self.write_id)
        COL.record_names(self.spark, self.names, self.columns_location)
        self.intents_written = True

    def write_table(self) -> None:
        if not self.good_rows:
            return
        self.write_intents()
        for parsed, columns in self.parts:
            good = SC.number_records(parsed, splits=self.splits)
            rows = LN.attach_lineage(good, [SC.field(c).alias(c) for c in columns], self.run)
            rows.write.mode("append").options(**JR.named(self.write_id)).partitionBy("_ingestion_date").parquet(self.table_location)

    # -- step 5: write the quarantine -----------------------------------------------------
    def write_quarantine(self) -> None:
        if not self.bad_rows:
            return
        self.write_intents()
        for parsed, columns in self.parts:
            bad = SC.malformed(parsed).join(self.splits, ["file_path", "block_start"])
            rows = LN.attach_quarantine_lineage(bad, [SC.field(c).alias(c) for c in columns], self.run)
            rows.write.mode("append").options(**JR.named(self.write_id)).partitionBy("_run_id").parquet(self.quarantine_location)

    # -- step 6: commit ----------------------------------------------------------------------
    def check_unchanged(self) -> None:
        """Fail before the commit if a loaded file changed or vanished since it was hashed.

        Hashing and parsing are separate reads; a file rewritten in between must not be
        recorded under its old hash. A metadata-only listing compares size and modification
        time; the run's rows then stay uncommitted and the next run recovers them.
        """
        folder = LandingFolder(self.job.source_uri, self.stores.resolve(self.job.source_uri))
        now = list_file_status(self.spark, folder, self.job.source_pattern)
        moved = self.current().select("path", "size_bytes", "modification_time").join(
            now.drop("file_path"), ["path", "size_bytes", "modification_time"], "left_anti"
        )
        changed = [r["path"] for r in moved.limit(5).collect()]
        if changed:
            raise FileChangedError(f"landed files changed during the run, not committed: {changed}")

    def commit(self) -> None:
        """Record every written file (header-only ones included) in one ledger append."""
        def keep_hashes() -> None:
            append_manifest_cache(self.fresh_manifest, self.manifest_cache_location)

        if self.pending_files:
            self.check_unchanged()
            entries = LG.ledger_entries(self.current(), self.job.table_name, self.run.run_id, self.run.utc_time)
            S.together(self.spark, lambda: LG.commit(self.spark, self.ledger_location, entries), keep_hashes)
        else:
            keep_hashes()
        self.fresh_manifest = None

    def load_batch(self, recover: bool = False) -> None:
        """Read, write and commit the current batch, and keep its counts for the results.

        With ``recover``, leftovers are removed while the files are read, before anything is written.
        """
        if recover:
            S.together(self.spark, self.recover, self.read)
        else:
            self.read()
        if self.pending_files and self.splits is None:
            return
        if self.good_rows and self.bad_rows:
            self.write_intents()
            S.together(self.spark, self.write_table, self.write_quarantine)
        else:
            self.write_table()
            self.write_quarantine()
        self.commit()
        if self.batches > 1:
            self.counts_location = self.counts_location or S.work_dir(self.spark, "counts")
            self.splits.select("file_path", "good", "bad").write.mode("append").parquet(self.counts_location)
        self.drop_parsed()

    def load_part(self, listed: "IngestRun", files: list) -> None:
        """Load and commit some of the files that ``listed`` has planned and recovered, given in the order of their paths."""
        path = F.col("rel_path")
        self.decisions = listed.pending().filter(path.between(files[0]["rel_path"], files[-1]["rel_path"]))
        self.pending_files, self.pending_formats = len(files), {f["format"] for f in files}
        self.fresh_manifest, listed.fresh_manifest = listed.fresh_manifest, None
        try:
            self.load_batch()
        finally:
            self.drop_parsed()

    def drop_parsed(self) -> None:
        if self.parsed_location is not None:
            S.delete_own(self.spark, self.parsed_location)
            self.parsed_location = None

    # -- results -------------------------------------------------------------------------------
    def file_results(self) -> DataFrame:
        """One row per listed file: format, outcome and the rows written for it this run.

        The decisions are already materialized, so a run that loaded nothing reports from
        them directly; otherwise the result is materialized before the parse is released.
        """
        base = ["landing_uri", "rel_path", "file_name", "content_hash", "format"]
        if not self.pending_files:
            skipped = self.decisions.select(
                *base,
                F.lit("skipped").alias("outcome"),
                F.lit(0).cast("bigint").alias("rows_loaded"),
                F.lit(0).cast("bigint").alias("corrupt_rows"),
                F.col("modification_time").cast("long").alias("arrived"),
            )
            return S.materialize(skipped, "file-results", self.listed_files)
        splits = self.spark.read.parquet(self.counts_location) if self.counts_location else self.splits
        counts = splits.groupBy("file_path").agg(F.sum("good").alias("_good"), F.sum("bad").alias("_bad"))
        recovered = self.recovered.select("content_hash", F.lit(True).alias("_rec"))
        d = self.decisions.join(counts, "file_path", "left").join(recovered, "content_hash", "left")
        pending = F.col("decision") == "pending"
        outcome = F.when(pending & F.col("_rec").isNotNull(), F.lit("recovered")).when(
            pending, F.lit("loaded")
        ).otherwise(F.lit("skipped"))
        res = d.select(
            *base,
            outcome.alias("outcome"),
            F.when(pending, F.coalesce("_good", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("rows_loaded"),
            F.when(pending, F.coalesce("_bad", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("corrupt_rows"),
            F.col("modification_time").cast("long").alias("arrived"),
        )
        return S.materialize(res, "file-results", self.listed_files)

    def execute(self) -> "JobResult":
        try:
            self.plan()
            for self.batch in range(self.batches):
                self.load_batch(recover=self.batch == 0)
            files = self.file_results()
        finally:
            self.drop_parsed()
        return JobResult(files, run_stats(files), self.run, self.deleted_rows)


@dataclass
class JobResult:
    files: DataFrame
    stats: DataFrame
    run: LN.Run
    deleted_rows: int = 0

    def counters(self) -> dict:
        return self.stats.first().asDict()


STATS_COLUMNS = ["files_found", "files_skipped", "files_loaded", "files_recovered", "rows_loaded", "corrupt_rows"]


def run_stats(files: DataFrame) -> DataFrame:
    """The six run counters from per-file outcomes (found = skipped + loaded)."""
    return files.agg(
        F.count(F.lit(1)).cast("bigint").alias("files_found"),
        F.count_if(F.col("outcome") == "skipped").cast("bigint").alias("files_skipped"),
        F.count_if(F.col("outcome") != "skipped").cast("bigint").alias("files_loaded"),
        F.count_if(F.col("outcome") == "recovered").cast("bigint").alias("files_recovered"),
        F.coalesce(F.sum("rows_loaded"), F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.coalesce(F.sum("corrupt_rows"), F.lit(0)).cast("bigint").alias("corrupt_rows"),
    )


def run_job(
    spark: SparkSession,
    job: JobSpec,
    ledger_location: str | None = None,
    stores: StoreMap = StoreMap(),
    run: LN.Run | None = None,
    max_files: int | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> JobResult:
    """Run one load job end to end. A rerun with nothing new writes nothing."""
    return IngestRun(spark, job, ledger_location, stores, run, max_files, files_per_batch=files_per_batch).execute()


def run_backfill(
    spark: SparkSession,
    job: JobSpec,
    max_files: int,
    run_number: Callable[[int], LN.Run],
    ledger_location: str | None = None,
    stores: StoreMap = StoreMap(),
) -> DataFrame:
    """Load a backlog in runs of at most ``max_files`` files, in the order of their paths, until nothing is pending.

    Every run writes and commits its own files, so a stop loses one run at most. The folder is listed,
    compared with the ledger and searched for leftovers once for many runs, and again when a landed file
    has changed in the meantime. The last run lists it and finds nothing to load. ``run_number`` gives
    the run with a number from 1. Returns per run its number, ``files_loaded`` and ``rows_loaded``.
    """
    done: list[tuple[int, int, int]] = []

    def start() -> IngestRun:
        return IngestRun(spark, job, ledger_location, stores, run_number(len(done) + 1), max_files * RUNS_PER_LISTING)

    while True:
        listed = start()
        listed.plan()
        listed.recover()
        files = listed.pending().select("rel_path", "format").orderBy("rel_path").collect() if listed.pending_files else []
        if not files:
            listed.commit()
            done.append((len(done) + 1, 0, 0))
            return S.local_frame(spark, done, "run int, files_loaded bigint, rows_loaded bigint")
        for at in range(0, len(files), max_files):
            part, run = files[at : at + max_files], start()
            try:
                run.load_part(listed, part)
            except FileChangedError:
                if at == 0:
                    raise
                break
            done.append((len(done) + 1, len(part), run.good_rows))
