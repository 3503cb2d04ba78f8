"""The typed insurance table: committed bronze rows whose values fit their types.

Each refresh adds the rows of files committed since the last one, as a batch of its own:

* ``rows/batch=<id>`` holds the typed rows,
* ``rejected/batch=<id>`` the bronze rows with a value that doesn't fit, unchanged, with the
  names of those columns in ``misfits``,
* ``files/`` the hashes of the batch's files. It is written last. Batches that it doesn't name
  were left by a stopped refresh; they are never read, and the next refresh takes their files again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice import session as S
from sluice.audit.bronze import DATE, HASH, INSURANCE_COLUMNS, committed_hashes

ROW = "_source_row_uuid"
INTEGER = r"^[+-]?[0-9]+\z"
DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

TYPED_INSURANCE_SQL = r"""
WITH c AS (SELECT DISTINCT content_hash FROM file_ledger
           WHERE status = 'bronze_loaded' AND coalesce(table_name, 'bronze_medical_insurance') = 'bronze_medical_insurance'),
r AS (SELECT DISTINCT ON (_source_row_uuid) * FROM bronze_insurance WHERE _source_file_hash IN (SELECT content_hash FROM c)),
t AS (SELECT *, CASE WHEN regexp_full_match(age, '[+-]?[0-9]+') THEN TRY_CAST(age AS BIGINT) END AS a,
             CASE WHEN regexp_full_match(children, '[+-]?[0-9]+') THEN TRY_CAST(children AS BIGINT) END AS k,
             CASE WHEN regexp_full_match(bmi, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(bmi AS DOUBLE) END AS b,
             CASE WHEN regexp_full_match(charges, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(charges AS DOUBLE) END AS m,
             CASE smoker WHEN 'yes' THEN true WHEN 'no' THEN false END AS s FROM r)
SELECT _source_row_uuid, a AS age, sex, b AS bmi, k AS children, s AS smoker, region, m AS charges, _source_file_hash, _ingestion_date
FROM t WHERE (a IS NULL) = (age IS NULL) AND (k IS NULL) = (children IS NULL) AND (s IS NULL) = (smoker IS NULL)
  AND (b IS NULL) = (bmi IS NULL) AND (m IS NULL) = (charges IS NULL) AND coalesce(isfinite(b), true) AND coalesce(isfinite(m), true)
"""


def typed_values() -> dict[str, Column]:
    """Each data column's typed value, null where the text doesn't fit."""
    def integer(c: str) -> Column:
        return F.when(F.col(c).rlike(INTEGER), F.col(c).try_cast("bigint"))

    def decimal(c: str) -> Column:
        value = F.when(F.col(c).rlike(DECIMAL), F.col(c).try_cast("double"))
        return F.when(F.abs(value) < float("inf"), value)

    return {
        "age": integer("age"),
        "sex": F.col("sex"),
        "bmi": decimal("bmi"),
        "children": integer("children"),
        "smoker": F.when(F.col("smoker") == "yes", True).when(F.col("smoker") == "no", False),
        "region": F.col("region"),
        "charges": decimal("charges"),
    }


def refresh(spark: SparkSession, bronze: DataFrame, ledger: DataFrame, location: str) -> None:
    """Add the rows of all files committed since the last refresh. Copies of a row count once."""
    files = committed_hashes(ledger)
    started = S.has_data_files(spark, f"{location}/files")
    if started:
        files = files.join(spark.read.parquet(f"{location}/files"), HASH, "left_anti")
    files = S.materialize(files, "typed-files")
    if started and files.isEmpty():
        return
    rows = bronze.join(files, HASH, "left_semi").dropDuplicates([ROW])
    values = typed_values()
    misfits = F.array_compact(F.array(*[F.when(F.col(c).isNotNull() & values[c].isNull(), F.lit(c)) for c in INSURANCE_COLUMNS]))
    judged = S.materialize(rows.withColumn("misfits", misfits), "typed-rows")
    batch = uuid.uuid4().hex
    typed = judged.filter(F.size("misfits") == 0).select(ROW, *[v.alias(c) for c, v in values.items()], HASH, DATE)
    typed.write.parquet(f"{location}/rows/batch={batch}")
    judged.filter(F.size("misfits") > 0).write.parquet(f"{location}/rejected/batch={batch}")
    files.withColumn("batch", F.lit(batch)).coalesce(1).write.mode("append").parquet(f"{location}/files")


def read_rows(spark: SparkSession, location: str, part: str = "rows") -> DataFrame:
    """The typed ``rows``, or the ``rejected`` ones, of all finished refreshes."""
    finished = spark.read.parquet(f"{location}/files").select("batch").distinct()
    return spark.read.parquet(f"{location}/{part}").join(finished, "batch", "left_semi").drop("batch")
