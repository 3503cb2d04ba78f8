"""Skip, recover and purge: the incremental part of a load, expressed as joins.

* ``decide`` splits listed files into loaded, duplicate and pending by an anti join of
  their hashes against the ledger; among pending copies of one content, the smallest
  path loads.
* ``find_partial`` finds pending contents that already have rows in the table or the
  quarantine (left by a run stopped before its commit).
* ``purge_rows`` removes every row of given contents from a partitioned Parquet table,
  rewriting only the partitions that held such rows.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice import session as S

HASH = "_source_file_hash"
# Hidden folder of a table with the rows that running purges keep.
PURGES = "_purges"


def decide(manifest: DataFrame, loaded: DataFrame, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Add ``decision``: loaded, duplicate (another path of a pending content loads) or pending.

    ``group_cols`` scopes both the ledger match and the choice of the loading copy (for
    example per target table); ``loaded`` then carries those columns too.
    The first path per content comes from an aggregation, which stays balanced even when
    one content has very many copies.
    """
    keys = list(group_cols) + ["content_hash"]
    flagged = manifest.join(loaded.select(*keys).distinct().withColumn("_loaded", F.lit(True)), keys, "left")
    firsts = (
        flagged.filter(F.col("_loaded").isNull())
        .groupBy(*keys)
        .agg(F.min("rel_path").alias("_first"))
    )
    out = flagged.join(firsts, keys, "left")
    decision = (
        F.when(F.col("_loaded"), F.lit("loaded"))
        .when(F.col("rel_path") == F.col("_first"), F.lit("pending"))
        .otherwise(F.lit("duplicate"))
    )
    return out.withColumn("decision", decision).drop("_loaded", "_first")


def rows_by_hash(table: DataFrame | None, hashes: DataFrame, name: str) -> DataFrame:
    """Rows per content hash of ``table`` for the given hashes, and their run ids."""
    if table is None:
        return hashes.select(
            "content_hash", F.lit(0).cast("bigint").alias(name), F.array().cast("array<string>").alias(f"{name}_runs")
        )
    hits = table.join(hashes.withColumnRenamed("content_hash", HASH), HASH, "left_semi")
    return hits.groupBy(F.col(HASH).alias("content_hash")).agg(
        F.count(F.lit(1)).alias(name), F.collect_set("_run_id").alias(f"{name}_runs")
    )


def find_partial(pending_hashes: DataFrame, table: DataFrame | None, quarantine: DataFrame | None) -> DataFrame:
    """Pending contents with rows already in the table or quarantine.

    Columns: content_hash, table_rows, quarantine_rows, run_ids (sorted distinct run ids).
    """
    hashes = pending_hashes.select("content_hash").distinct()
    t = rows_by_hash(table, hashes, "table_rows")
    q = rows_by_hash(quarantine, hashes, "quarantine_rows")
    both = t.join(q, "content_hash", "full")
    return both.select(
        "content_hash",
        F.coalesce("table_rows", F.lit(0)).cast("bigint").alias("table_rows"),
        F.coalesce("quarantine_rows", F.lit(0)).cast("bigint").alias("quarantine_rows"),
        F.array_sort(
            F.array_union(
                F.coalesce("table_rows_runs", F.array().cast("array<string>")),
                F.coalesce("quarantine_rows_runs", F.array().cast("array<string>")),
            )
        ).alias("run_ids"),
    )


def purge_rows(
    spark: SparkSession,
    location: str,
    partition_col: str,
    hashes: DataFrame,
    table: DataFrame | None = None,
) -> int:
    """Remove every row whose ``_source_file_hash`` is in ``hashes`` from a partitioned table.

    Only partitions that hold such rows are rewritten, from a copy of their surviving rows that
    is first written to a hidden folder of the table. If a run stops in between, that copy stays
    and ``finish_purges`` completes the work. A partition with no survivors is replaced by an
    empty one. Returns the number of rows removed.
    """
    if table is None:
        if not S.has_data_files(spark, location):
            return 0
        table = spark.read.option("mergeSchema", "true").parquet(location)
    keys = hashes.select(F.col("content_hash").alias(HASH)).distinct()
    doomed = table.join(keys, HASH, "left_semi")
    per_part = doomed.groupBy(partition_col).agg(F.count(F.lit(1)).alias("n")).collect()
    if not per_part:
        return 0
    deleted = sum(int(r["n"]) for r in per_part)
    parts = [r[partition_col] for r in per_part]
    affected = table.filter(F.col(partition_col).isin(parts))
    survivors = affected.join(keys, HASH, "left_anti")
    staging = f"{location.rstrip('/')}/{PURGES}/{uuid.uuid4().hex}"
    survivors.write.partitionBy(partition_col).parquet(f"{staging}/rows")
    plan = {"column": partition_col, "partitions": [str(p) for p in parts], "schema": survivors.schema.jsonValue()}
    S.write_marker(spark, f"{staging}/plan", json.dumps(plan))
    S.write_marker(spark, f"{staging}/ready")
    replace_partitions(spark, location, staging, plan)
    S.delete_own(spark, staging)
    return deleted


def replace_partitions(spark: SparkSession, location: str, staging: str, plan: dict) -> None:
    """Put the staged rows in place of the planned partitions; doing it again changes nothing."""
    column, schema = plan["column"], T.StructType.fromJson(plan["schema"])
    staged = spark.read.schema(schema).parquet(f"{staging}/rows")
    kept = {str(r[0]) for r in staged.select(column).distinct().collect()}
    if kept:
        (
            staged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(column)
            .parquet(location)
        )
    blank = spark.createDataFrame([], T.StructType([f for f in schema.fields if f.name != column]))
    for p in plan["partitions"]:
        if p not in kept:
            blank.write.mode("overwrite").parquet(f"{location.rstrip('/')}/{column}={p}")


def finish_purges(spark: SparkSession, location: str) -> int:
    """Complete purges that an earlier run began and did not end; call it before any write."""
    finished = 0
    for staging in S.list_dirs(spark, f"{location.rstrip('/')}/{PURGES}"):
        if S.path_exists(spark, f"{staging}/ready") and not S.path_exists(spark, f"{staging}/done"):
            plan = json.loads(spark.read.text(f"{staging}/plan", wholetext=True).first()[0])
            replace_partitions(spark, location, staging, plan)
            S.write_marker(spark, f"{staging}/done")
            finished += 1
    return finished
