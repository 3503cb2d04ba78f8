"""The write journal: which contents each run started writing, and under which date.

Before a run writes any table or quarantine row it appends one journal entry per pending
content (hash, run id, ingestion date). Rows without a committed ledger entry can only
come from runs listed here, so finding and purging leftovers reads only the date
partitions (and quarantine run partitions) the journal names, never the whole table.

Rows can also come from writes that no run announced: another tool's, or those of a table
older than its journal. All data files of one write carry its id in their names, so the journal
also keeps the write ids whose contents it knows. A run chooses its write id itself and enters it
beforehand. Files of any other write are read once, for the columns the journal needs, and then
entered too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice import session as S
from sluice.functions import files as FF

JOURNAL_SCHEMA = T.StructType(
    [
        T.StructField("content_hash", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("ingestion_date", T.DateType()),
        T.StructField("write_id", T.StringType()),
    ]
)

# The id in the names of all files of one write: the one that a run has chosen, else Spark's own.
WRITE_ID = "[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"
# Option of a write for the first part of its file names.
FILE_NAME = "mapreduce.output.basename"
# With more new files than this, all files are read instead of those with given paths.
NAMED_FILES = 1000


def named(write: str) -> dict[str, str]:
    """Writer options that put a chosen write id into the names of all files."""
    return {FILE_NAME: f"part-{write}"}


def write_id(file_name: Column) -> Column:
    """The id of the write a data file belongs to; the whole name where there is none."""
    found = F.regexp_extract(file_name, WRITE_ID, 0)
    return F.when(found != "", found).otherwise(file_name)


def unknown_files(spark: SparkSession, journal: DataFrame, locations: list[str]) -> list[tuple[str, str]]:
    """Location and path of each file that belongs to a write the journal doesn't know. Only names are listed."""
    listed = [S.listed_files(spark, at).withColumn("at", F.lit(at)) for at in locations if S.has_data_files(spark, at)]
    if not listed:
        return []
    files = reduce(DataFrame.unionByName, listed).withColumn("write_id", write_id(FF.base_name(F.col("path"))))
    return [(r["at"], r["path"]) for r in files.join(journal.select("write_id"), "write_id", "left_anti").collect()]


def written_contents(spark: SparkSession, location: str, paths: list[str], date_column: str | None) -> DataFrame:
    """Journal entries for the writes that the files at ``paths`` belong to; reads the journal's columns alone."""
    columns = ["_source_file_hash string", "_run_id string"] + ([f"{date_column} date"] if date_column else [])
    reader = spark.read.schema(", ".join(columns)).option("basePath", location)
    if len(paths) <= NAMED_FILES:
        rows = reader.parquet(*map(FF.escape_glob, paths))
    else:
        rows = S.load_listed(spark, reader.format("parquet"), location)
    date = F.col(date_column) if date_column else F.lit(None).cast("date")
    # Ids are taken from file names once per content and file, not once per row.
    held = rows.select(
        F.col("_source_file_hash").alias("content_hash"),
        F.col("_run_id").alias("run_id"),
        date.alias("ingestion_date"),
        FF.file_meta(rows, "file_name").alias("file"),
    ).distinct()
    held = held.withColumn("write_id", write_id(F.col("file"))).drop("file").distinct()
    # A write without rows is entered as well, so that it isn't read again.
    new = S.local_frame(spark, [(p,) for p in paths], "path string").select(write_id(FF.base_name(F.col("path"))).alias("write_id"))
    return new.distinct().join(held, "write_id", "left").select(JOURNAL_SCHEMA.names)


def read_journal(spark: SparkSession, location: str, table_location: str, quarantine_location: str) -> DataFrame:
    """The journal at ``location``, after writes it didn't know of have been entered."""
    def stored() -> DataFrame:
        if S.has_data_files(spark, location):
            return spark.read.schema(JOURNAL_SCHEMA).parquet(location)
        return S.local_frame(spark, [], JOURNAL_SCHEMA)

    journal = stored()
    new = unknown_files(spark, journal, [table_location, quarantine_location])
    if not new:
        return journal
    entries = [
        written_contents(spark, data, paths, date_column)
        for data, date_column in ((table_location, "_ingestion_date"), (quarantine_location, None))
        if (paths := [path for at, path in new if at == data])
    ]
    reduce(DataFrame.unionByName, entries).coalesce(1).write.mode("append").parquet(location)
    return stored()


def append_intents(hashes: DataFrame, location: str, run_id: str, run_date, write: str | None = None) -> None:
    """Record that this run is about to write rows of these contents under ``run_date``.

    Files named after ``write`` then count as known (see ``named``).
    """
    hashes.select(
        "content_hash",
        F.lit(run_id).alias("run_id"),
        F.lit(run_date).cast("date").alias("ingestion_date"),
        F.lit(write).cast("string").alias("write_id"),
    ).coalesce(1).write.mode("append").parquet(location)
