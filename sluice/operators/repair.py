"""Bring a bronze table written by older loads up to the rules of today's."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.audit.bronze import DATE, HASH, RUN, SEQ

ROW = "_source_row_uuid"
#: Record numbers per block; each block of a file is numbered by itself.
BLOCK = 1_000_000

REPAIRED_TABLE_SQL = """
WITH r AS (SELECT DISTINCT ON (_source_row_uuid) * FROM bronze_insurance)
SELECT _source_row_uuid, _source_file_hash, _run_id, _ingestion_date,
       row_number() OVER (PARTITION BY _source_file_hash, _run_id ORDER BY _record_seq, _source_row_uuid) - 1 AS _record_seq,
       age, sex, bmi, children, smoker, region, charges
FROM r
"""


def repaired_rows(table: DataFrame) -> DataFrame:
    """One of each set of copies, with the records of each file and run numbered from 0 without gaps.

    Rows with the same row id are copies. The old numbers give the order, ties the row id. A file is numbered
    in blocks that start from the count of the blocks before them, so no task sorts a whole large file.
    """
    rows = table.dropDuplicates([ROW]).withColumn("_block", F.floor(F.col(SEQ) / BLOCK))
    keys = [HASH, RUN, "_block"]
    before = Window.partitionBy(HASH, RUN).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    starts = starts.select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    placed = rows.withColumn("_place", F.row_number().over(Window.partitionBy(*keys).orderBy(SEQ, ROW)) - 1)
    number = (F.col("_start") + F.col("_place")).cast("bigint")
    return placed.join(starts, keys).withColumn(SEQ, number).select(*[F.col(f"`{c}`") for c in table.columns])


def write_repaired(table: DataFrame, location: str) -> None:
    """Write the repaired table to a new folder, each date in as few files as its size needs.

    The old table stays as it is, so a stop harms nothing; point its readers to the new folder afterwards.
    """
    repaired_rows(table).hint("rebalance", DATE).write.partitionBy(DATE).parquet(location)
