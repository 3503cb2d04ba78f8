"""Audits of a bronze table, its quarantine and its ledger.

A content is *committed* for a table when the ledger holds an entry for its hash with
status exactly ``bronze_loaded`` and that table's name, or no table name.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice import session as S
from sluice.functions.running import running_sums
from sluice.operators.ledger import LOADED

HASH = "_source_file_hash"
RUN = "_run_id"
SEQ = "_record_seq"
DATE = "_ingestion_date"
TS = "_ingestion_timestamp"

# The data columns of the medical insurance table, in file order.
INSURANCE_COLUMNS = ["age", "sex", "bmi", "children", "smoker", "region", "charges"]

DEFAULT_TABLE = "bronze_medical_insurance"


def committed_hashes(ledger: DataFrame, table_name: str = DEFAULT_TABLE, as_of=None) -> DataFrame:
    """Distinct hashes (as ``_source_file_hash``) committed for a table, optionally by a time."""
    cond = (F.col("status") == F.lit(LOADED)) & (
        (F.col("table_name") == F.lit(table_name)) | F.col("table_name").isNull()
    )
    if as_of is not None:
        cond = cond & F.col("ingestion_timestamp").isNotNull() & (F.col("ingestion_timestamp") <= F.lit(as_of))
    return ledger.filter(cond).select(F.col("content_hash").alias(HASH)).distinct()


def _flag_committed(df: DataFrame, ledger: DataFrame, table_name: str) -> DataFrame:
    return df.join(committed_hashes(ledger, table_name).withColumn("_committed", F.lit(True)), HASH, "left").withColumn(
        "_committed", F.coalesce(F.col("_committed"), F.lit(False))
    )


# --- record numbering ---------------------------------------------------------------------

RECORD_SEQ_GAPS_SQL = """
SELECT * FROM (
  SELECT _source_file_hash, _run_id,
         count(*) AS rows,
         count(DISTINCT _record_seq) AS distinct_seq,
         min(_record_seq) AS min_seq,
         max(_record_seq) AS max_seq,
         CASE WHEN max(_record_seq) >= 0
              THEN max(_record_seq) + 1 - count(DISTINCT CASE WHEN _record_seq >= 0 THEN _record_seq END)
              ELSE 0 END AS gaps,
         count(*) - count(DISTINCT _record_seq) AS repeats
  FROM bronze_insurance GROUP BY _source_file_hash, _run_id) t
WHERE NOT (distinct_seq = rows AND min_seq = 0 AND max_seq = rows - 1)
"""


def record_seq_gaps(bronze: DataFrame) -> DataFrame:
    """(file hash, run) groups whose record numbers are not exactly 0..rows-1 once each."""
    g = bronze.groupBy(HASH, RUN).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(SEQ).alias("distinct_seq"),
        F.min(SEQ).alias("min_seq"),
        F.max(SEQ).alias("max_seq"),
        F.count_distinct(F.when(F.col(SEQ) >= 0, F.col(SEQ))).alias("_nonneg"),
    )
    g = g.withColumn(
        "gaps", F.when(F.col("max_seq") >= 0, F.col("max_seq") + 1 - F.col("_nonneg")).otherwise(F.lit(0)).cast("bigint")
    ).withColumn("repeats", (F.col("rows") - F.col("distinct_seq")).cast("bigint"))
    ok = (F.col("distinct_seq") == F.col("rows")) & (F.col("min_seq") == 0) & (F.col("max_seq") == F.col("rows") - 1)
    return g.filter(~ok).select(HASH, RUN, "rows", "distinct_seq", "min_seq", "max_seq", "gaps", "repeats")


ROW_UUID_REPEATS_SQL = """
SELECT _source_row_uuid, count(*) AS copies,
       count(DISTINCT struct_pack(age := age, sex := sex, bmi := bmi, children := children, smoker := smoker,
             region := region, charges := charges, b := _batch_id, r := _run_id, n := _source_file_name,
             h := _source_file_hash, t := _ingestion_timestamp, d := _ingestion_date, s := _record_seq)) = 1 AS identical,
       min(_source_file_hash) AS _source_file_hash, min(_run_id) AS _run_id
FROM bronze_insurance GROUP BY _source_row_uuid HAVING count(*) >= 2
"""


def row_uuid_repeats(bronze: DataFrame) -> DataFrame:
    """Row ids carried by two or more rows: copies, whether all copies are equal, and where from."""
    others = [c for c in bronze.columns if c != "_source_row_uuid"]
    return (
        bronze.groupBy("_source_row_uuid")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            (F.count_distinct(F.struct(*[F.col(f"`{c}`") for c in others])) == 1).alias("identical"),
            F.min(HASH).alias(HASH),
            F.min(RUN).alias(RUN),
        )
        .filter(F.col("copies") >= 2)
    )


# --- leftovers and quarantine ----------------------------------------------------------------

UNCOMMITTED_ROWS_SQL = """
WITH committed AS (
  SELECT DISTINCT content_hash FROM file_ledger
  WHERE status = 'bronze_loaded' AND (table_name = 'bronze_medical_insurance' OR table_name IS NULL)),
rows AS (
  SELECT 'table' AS source, _run_id, _source_file_hash, _source_file_name, _ingestion_timestamp FROM bronze_insurance
  UNION ALL
  SELECT 'quarantine', _run_id, _source_file_hash, _source_file_name, _ingestion_timestamp FROM quarantine_insurance)
SELECT source, _run_id, _source_file_hash, min(_source_file_name) AS _source_file_name,
       count(*) AS rows, min(_ingestion_timestamp) AS first_write
FROM rows WHERE _source_file_hash NOT IN (SELECT content_hash FROM committed)
GROUP BY source, _run_id, _source_file_hash
"""


def uncommitted_rows(
    bronze: DataFrame, quarantine: DataFrame, ledger: DataFrame, table_name: str = DEFAULT_TABLE
) -> DataFrame:
    """Table and quarantine rows whose content has no loaded ledger entry, per run and file."""
    cols = [RUN, HASH, "_source_file_name", TS]
    rows = bronze.select(F.lit("table").alias("source"), *cols).unionByName(
        quarantine.select(F.lit("quarantine").alias("source"), *cols)
    )
    pending = rows.join(committed_hashes(ledger, table_name), HASH, "left_anti")
    return pending.groupBy("source", RUN, HASH).agg(
        F.min("_source_file_name").alias("_source_file_name"),
        F.count(F.lit(1)).alias("rows"),
        F.min(TS).alias("first_write"),
    )


QUARANTINE_SUMMARY_SQL = """
WITH q AS (
  SELECT _source_file_hash, _source_file_name,
         CASE WHEN length(_corrupt_record) - length(replace(_corrupt_record, ',', '')) + 1 < 7 THEN 'too_few'
              WHEN length(_corrupt_record) - length(replace(_corrupt_record, ',', '')) + 1 > 7 THEN 'too_many'
              ELSE 'other' END AS kind
  FROM quarantine_insurance),
k AS (SELECT _source_file_hash, kind, min(_source_file_name) AS _source_file_name, count(*) AS rows
      FROM q GROUP BY 1, 2),
c AS (SELECT _source_file_hash, count(*) AS clean_rows FROM bronze_insurance GROUP BY 1)
SELECT k._source_file_hash, k.kind, k._source_file_name, k.rows, coalesce(c.clean_rows, 0) AS clean_rows,
       k.rows / (sum(k.rows) OVER (PARTITION BY k._source_file_hash) + coalesce(c.clean_rows, 0)) AS share
FROM k LEFT JOIN c USING (_source_file_hash)
"""


def field_count(text: Column, delimiter: str = ",") -> Column:
    """Number of delimiter-separated fields of a line, ignoring quoting."""
    return F.length(text) - F.length(F.regexp_replace(text, "\\" + delimiter if delimiter in ".|" else delimiter, "")) + 1


def quarantine_summary(quarantine: DataFrame, bronze: DataFrame, width: int = len(INSURANCE_COLUMNS)) -> DataFrame:
    """Quarantined records per file and kind of fault (too few or too many fields, other),
    with the file's clean rows and each kind's share of all its records."""
    n = field_count(F.col("_corrupt_record"))
    kind = F.when(n < width, F.lit("too_few")).when(n > width, F.lit("too_many")).otherwise(F.lit("other"))
    k = quarantine.withColumn("kind", kind).groupBy(HASH, "kind").agg(
        F.min("_source_file_name").alias("_source_file_name"), F.count(F.lit(1)).alias("rows")
    )
    totals = k.groupBy(HASH).agg(F.sum("rows").alias("_qrows"))
    clean = bronze.join(totals.select(HASH), HASH, "left_semi").groupBy(HASH).agg(F.count(F.lit(1)).alias("clean_rows"))
    out = k.join(totals, HASH).join(clean, HASH, "left").withColumn("clean_rows", F.coalesce("clean_rows", F.lit(0)))
    return out.select(
        HASH,
        "kind",
        "_source_file_name",
        "rows",
        F.col("clean_rows").cast("bigint").alias("clean_rows"),
        (F.col("rows") / (F.col("_qrows") + F.col("clean_rows"))).cast("double").alias("share"),
    )


# --- values --------------------------------------------------------------------------------------

REPEATED_RECORDS_SQL = """
SELECT age, sex, bmi, children, smoker, region, charges, count(*) AS copies,
       count(DISTINCT _source_file_hash) AS files, count(DISTINCT _run_id) AS runs
FROM bronze_insurance GROUP BY ALL HAVING count(*) >= 2
"""


def repeated_records(bronze: DataFrame, columns: list[str] = INSURANCE_COLUMNS) -> DataFrame:
    """Data records stored two or more times (nulls equal), with their files and runs."""
    return (
        bronze.groupBy(*columns)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(HASH).alias("files"),
            F.count_distinct(RUN).alias("runs"),
        )
        .filter(F.col("copies") >= 2)
    )


# Logical type of each insurance column, as a pattern a stored value must match exactly.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
SEX_VALUES = ["female", "male"]
SMOKER_VALUES = ["yes", "no"]
REGION_VALUES = ["northeast", "northwest", "southeast", "southwest"]


def insurance_type_checks() -> dict[str, Column]:
    """For each column, a condition that is true when a non-null value fits its type."""
    return {
        "age": F.col("age").rlike(INTEGER_PATTERN),
        "sex": F.col("sex").isin(*SEX_VALUES),
        "bmi": F.col("bmi").rlike(DECIMAL_PATTERN),
        "children": F.col("children").rlike(INTEGER_PATTERN),
        "smoker": F.col("smoker").isin(*SMOKER_VALUES),
        "region": F.col("region").isin(*REGION_VALUES),
        "charges": F.col("charges").rlike(DECIMAL_PATTERN),
    }


TYPE_CONFORMANCE_SQL = """
WITH v AS (
  SELECT _ingestion_date, 'age' AS column_name, age AS value,
         regexp_full_match(age, '[+-]?[0-9]+') AS fits FROM bronze_insurance
  UNION ALL SELECT _ingestion_date, 'sex', sex, sex IN ('female', 'male') FROM bronze_insurance
  UNION ALL SELECT _ingestion_date, 'bmi', bmi, regexp_full_match(bmi, '[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') FROM bronze_insurance
  UNION ALL SELECT _ingestion_date, 'children', children, regexp_full_match(children, '[+-]?[0-9]+') FROM bronze_insurance
  UNION ALL SELECT _ingestion_date, 'smoker', smoker, smoker IN ('yes', 'no') FROM bronze_insurance
  UNION ALL SELECT _ingestion_date, 'region', region,
         region IN ('northeast', 'northwest', 'southeast', 'southwest') FROM bronze_insurance
  UNION ALL SELECT _ingestion_date, 'charges', charges,
         regexp_full_match(charges, '[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') FROM bronze_insurance)
SELECT _ingestion_date, column_name, count(*) AS total, count(*) - count(value) AS nulls,
       count(*) FILTER (WHERE value IS NOT NULL AND NOT fits) AS bad
FROM v GROUP BY 1, 2
"""


def type_conformance(bronze: DataFrame) -> DataFrame:
    """Per ingestion date and column: rows, nulls and non-null values failing the column's type.

    One wide aggregation per date (partial aggregates on every executor), unpivoted after.
    """
    checks = insurance_type_checks()
    aggs = []
    for c, ok in checks.items():
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
            F.count_if(F.col(c).isNotNull() & ~ok).alias(f"{c}__bad"),
        ]
    wide = bronze.groupBy(DATE).agg(F.count(F.lit(1)).alias("_total"), *aggs)
    stack = ", ".join(f"'{c}', `{c}__nulls`, `{c}__bad`" for c in checks)
    return wide.select(
        DATE,
        F.col("_total").alias("total"),
        F.expr(f"stack({len(checks)}, {stack}) AS (column_name, nulls, bad)"),
    ).select(DATE, "column_name", F.col("total").cast("bigint"), F.col("nulls").cast("bigint"), F.col("bad").cast("bigint"))


# --- partitions and runs -----------------------------------------------------------------------

PARTITION_INVENTORY_SQL = """
WITH committed AS (
  SELECT DISTINCT content_hash FROM file_ledger
  WHERE status = 'bronze_loaded' AND (table_name = 'bronze_medical_insurance' OR table_name IS NULL))
SELECT _ingestion_date, _run_id, count(*) AS rows, count(DISTINCT _source_file_hash) AS files,
       bool_and(_source_file_hash IN (SELECT content_hash FROM committed)) AS committed,
       bool_and(CAST(timezone('UTC', _ingestion_timestamp) AS DATE) = _ingestion_date) AS date_matches
FROM bronze_insurance GROUP BY 1, 2
"""


def partition_inventory(spark: SparkSession, bronze: DataFrame, ledger: DataFrame, table_name: str = DEFAULT_TABLE) -> DataFrame:
    """Per (date partition, run): rows, files, whether all its files are committed and whether
    every row's UTC write date equals its partition date."""
    flagged = _flag_committed(bronze, ledger, table_name)
    return flagged.groupBy(DATE, RUN).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(HASH).alias("files"),
        F.bool_and("_committed").alias("committed"),
        F.bool_and(F.coalesce(S.utc_date(spark, F.col(TS)) == F.col(DATE), F.lit(False))).alias("date_matches"),
    )


RUN_HISTORY_SQL = """
WITH committed AS (
  SELECT DISTINCT content_hash FROM file_ledger
  WHERE status = 'bronze_loaded' AND (table_name = 'bronze_medical_insurance' OR table_name IS NULL))
SELECT _run_id, min(_batch_id) AS batch_id, count(DISTINCT _source_file_hash) AS files, count(*) AS rows,
       min(_ingestion_timestamp) AS first_write, max(_ingestion_timestamp) AS last_write,
       count(DISTINCT _ingestion_date) AS dates,
       bool_and(_source_file_hash IN (SELECT content_hash FROM committed)) AS committed
FROM bronze_insurance GROUP BY 1
"""


def run_history(bronze: DataFrame, ledger: DataFrame, table_name: str = DEFAULT_TABLE) -> DataFrame:
    """Per load run: batch id, files, rows, write times, dates and whether it was committed."""
    flagged = _flag_committed(bronze, ledger, table_name)
    return flagged.groupBy(RUN).agg(
        F.min("_batch_id").alias("batch_id"),
        F.count_distinct(HASH).alias("files"),
        F.count(F.lit(1)).alias("rows"),
        F.min(TS).alias("first_write"),
        F.max(TS).alias("last_write"),
        F.count_distinct(DATE).alias("dates"),
        F.bool_and("_committed").alias("committed"),
    )


RECONCILE_FILES_SQL = """
WITH committed AS (
  SELECT DISTINCT content_hash FROM file_ledger
  WHERE status = 'bronze_loaded' AND (table_name = 'bronze_medical_insurance' OR table_name IS NULL)),
t AS (SELECT _source_file_hash, count(*) AS table_rows, count(DISTINCT _record_seq) AS distinct_seq,
             max(_record_seq) AS max_seq FROM bronze_insurance GROUP BY 1),
q AS (SELECT _source_file_hash, count(*) AS quarantine_rows FROM quarantine_insurance GROUP BY 1),
r AS (SELECT _source_file_hash, count(DISTINCT _run_id) AS runs FROM (
        SELECT _source_file_hash, _run_id FROM bronze_insurance
        UNION ALL SELECT _source_file_hash, _run_id FROM quarantine_insurance) GROUP BY 1),
h AS (SELECT _source_file_hash FROM t UNION SELECT _source_file_hash FROM q),
j AS (
  SELECT h._source_file_hash, coalesce(t.table_rows, 0) AS table_rows, coalesce(t.distinct_seq, 0) AS distinct_seq,
         t.max_seq, coalesce(q.quarantine_rows, 0) AS quarantine_rows,
         h._source_file_hash IN (SELECT content_hash FROM committed) AS committed, r.runs
  FROM h LEFT JOIN t USING (_source_file_hash) LEFT JOIN q USING (_source_file_hash)
  LEFT JOIN r USING (_source_file_hash))
SELECT *, CASE WHEN NOT committed THEN 'uncommitted'
               WHEN runs > 1 THEN 'multi_run'
               WHEN distinct_seq < table_rows THEN 'duplicated'
               WHEN coalesce(max_seq, -1) > table_rows - 1 THEN 'gaps'
               ELSE 'ok' END AS status
FROM j
"""


def reconcile_files(bronze: DataFrame, quarantine: DataFrame, ledger: DataFrame, table_name: str = DEFAULT_TABLE) -> DataFrame:
    """Per source content in the table or quarantine: counts, commit state and a status
    (uncommitted, multi_run, duplicated, gaps or ok, first match wins)."""
    t = bronze.groupBy(HASH).agg(
        F.count(F.lit(1)).alias("table_rows"),
        F.count_distinct(SEQ).alias("distinct_seq"),
        F.max(SEQ).alias("max_seq"),
    )
    q = quarantine.groupBy(HASH).agg(F.count(F.lit(1)).alias("quarantine_rows"))
    runs = (
        bronze.select(HASH, RUN)
        .unionByName(quarantine.select(HASH, RUN))
        .groupBy(HASH)
        .agg(F.count_distinct(RUN).alias("runs"))
    )
    j = t.join(q, HASH, "full").join(runs, HASH, "left")
    j = _flag_committed(j, ledger, table_name)
    j = j.select(
        HASH,
        F.coalesce("table_rows", F.lit(0)).cast("bigint").alias("table_rows"),
        F.coalesce("distinct_seq", F.lit(0)).cast("bigint").alias("distinct_seq"),
        F.col("max_seq").cast("bigint").alias("max_seq"),
        F.coalesce("quarantine_rows", F.lit(0)).cast("bigint").alias("quarantine_rows"),
        F.col("_committed").alias("committed"),
        F.col("runs").cast("bigint").alias("runs"),
    )
    status = (
        F.when(~F.col("committed"), F.lit("uncommitted"))
        .when(F.col("runs") > 1, F.lit("multi_run"))
        .when(F.col("distinct_seq") < F.col("table_rows"), F.lit("duplicated"))
        .when(F.coalesce(F.col("max_seq"), F.lit(-1)) > F.col("table_rows") - 1, F.lit("gaps"))
        .otherwise(F.lit("ok"))
    )
    return j.withColumn("status", status)


READBACK_AS_OF_SQL = """
WITH visible_hashes AS (
  SELECT DISTINCT content_hash FROM file_ledger
  WHERE status = 'bronze_loaded' AND (table_name = 'bronze_medical_insurance' OR table_name IS NULL)
    AND ingestion_timestamp IS NOT NULL AND ingestion_timestamp <= TIMESTAMPTZ '2026-04-01 00:00:00+00')
SELECT _ingestion_date, count(*) AS rows, count(DISTINCT _source_file_hash) AS files
FROM bronze_insurance
WHERE _ingestion_timestamp <= TIMESTAMPTZ '2026-04-01 00:00:00+00'
  AND _source_file_hash IN (SELECT content_hash FROM visible_hashes)
GROUP BY 1
"""

READBACK_AS_OF = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def readback_as_of(bronze: DataFrame, ledger: DataFrame, as_of: dt.datetime, table_name: str = DEFAULT_TABLE) -> DataFrame:
    """The table as it stood at ``as_of``: rows of contents committed by then, per date."""
    visible = bronze.filter(F.col(TS) <= F.lit(as_of)).join(committed_hashes(ledger, table_name, as_of), HASH, "left_semi")
    return visible.groupBy(DATE).agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(HASH).alias("files"))


# --- profile ---------------------------------------------------------------------------------------

PROFILE_COLUMNS = INSURANCE_COLUMNS + ["_source_file_name", "_run_id"]


def column_profile_approx(bronze: DataFrame, columns: list[str] = PROFILE_COLUMNS, rsd: float = 0.02) -> DataFrame:
    """Per month of ingestion and column: exact rows, nulls and longest value, and an
    approximate distinct count (HyperLogLog++, relative standard deviation ``rsd``).

    All columns are profiled in one aggregation per month and unpivoted after, so the
    table is read once and never multiplied by the number of columns.
    """
    aggs = []
    for c in columns:
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
            F.approx_count_distinct(c, rsd).alias(f"{c}__distinct"),
            F.max(F.length(c)).alias(f"{c}__maxlen"),
        ]
    month = F.trunc(F.col(DATE), "month")
    wide = bronze.groupBy(month.alias("month")).agg(F.count(F.lit(1)).alias("rows"), *aggs)
    stack = ", ".join(f"'{c}', `{c}__nulls`, `{c}__distinct`, `{c}__maxlen`" for c in columns)
    return wide.select(
        "month", "rows", F.expr(f"stack({len(columns)}, {stack}) AS (column_name, nulls, distinct_approx, max_length)")
    ).select(
        "month",
        "column_name",
        F.col("rows").cast("bigint"),
        F.col("nulls").cast("bigint"),
        F.col("distinct_approx").cast("bigint"),
        F.col("max_length").cast("int"),
    )


TRACE_ROWS_TO_LANDING_SQL = """
WITH b AS (SELECT _source_file_hash, count(*) AS rows, list_sort(list(DISTINCT _source_file_name)) AS names
           FROM bronze_insurance GROUP BY 1),
l AS (SELECT lower(sha256(content)) AS h, list_sort(list(DISTINCT landing_uri || rel_path)) AS paths
      FROM landed_files GROUP BY 1)
SELECT b._source_file_hash, b.rows, b.names, coalesce(l.paths, []) AS paths, l.paths IS NOT NULL AS in_landing
FROM b LEFT JOIN l ON b._source_file_hash = l.h
"""


def trace_rows_to_landing(bronze: DataFrame, landed: DataFrame) -> DataFrame:
    """Per content in the table: rows, stored file names and the landing paths carrying those bytes."""
    b = bronze.groupBy(HASH).agg(
        F.count(F.lit(1)).alias("rows"), F.array_sort(F.collect_set("_source_file_name")).alias("names")
    )
    wanted = b.select(HASH)
    land = landed.select(
        F.sha2("content", 256).alias(HASH), F.concat("landing_uri", "rel_path").alias("_p")
    ).join(wanted, HASH, "left_semi")
    paths = land.groupBy(HASH).agg(F.array_sort(F.collect_set("_p")).alias("paths"))
    out = b.join(paths, HASH, "left")
    return out.select(
        HASH,
        "rows",
        "names",
        F.coalesce("paths", F.array().cast("array<string>")).alias("paths"),
        F.col("paths").isNotNull().alias("in_landing"),
    )


TABLE_READBACK_SQL = """
WITH committed AS (
  SELECT DISTINCT content_hash FROM file_ledger
  WHERE status = 'bronze_loaded' AND (table_name = 'bronze_medical_insurance' OR table_name IS NULL))
SELECT _source_file_name, _source_file_hash, count(*) AS rows,
       min(_ingestion_date) AS first_date, max(_ingestion_date) AS last_date
FROM bronze_insurance WHERE _source_file_hash IN (SELECT content_hash FROM committed)
GROUP BY 1, 2
"""


def committed_rows(table: DataFrame, ledger: DataFrame, table_name: str = DEFAULT_TABLE) -> DataFrame:
    """Only the rows of committed contents: what readers of the table should see."""
    return table.join(committed_hashes(ledger, table_name), HASH, "left_semi")


def table_readback(table: DataFrame, ledger: DataFrame, table_name: str = DEFAULT_TABLE) -> DataFrame:
    """Committed rows per source file: rows and the first and last ingestion date.

    Rows are counted before the ledger is joined, so the join meets one row per file.
    """
    files = table.groupBy("_source_file_name", HASH).agg(
        F.count(F.lit(1)).alias("rows"), F.min(DATE).alias("first_date"), F.max(DATE).alias("last_date")
    )
    return committed_rows(files, ledger, table_name).select(files.columns)


# --- malformed records over time ----------------------------------------------------------

CORRUPT_ROWS_TREND_SQL = """
WITH r AS (SELECT _run_id, min(_ingestion_timestamp) AS written_at, sum(good) AS clean_rows, sum(1 - good) AS corrupt_rows
           FROM (SELECT _run_id, _ingestion_timestamp, 1 AS good FROM bronze_insurance
                 UNION ALL SELECT _run_id, _ingestion_timestamp, 0 FROM quarantine_insurance) GROUP BY 1)
SELECT _run_id, written_at, clean_rows::BIGINT AS clean_rows, corrupt_rows::BIGINT AS corrupt_rows,
       corrupt_rows / (clean_rows + corrupt_rows) AS corrupt_share,
       sum(corrupt_rows) OVER w / sum(clean_rows + corrupt_rows) OVER w AS share_to_date
FROM r WINDOW w AS (ORDER BY written_at, _run_id)
"""


def corrupt_rows_trend(bronze: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Per load run its good and malformed records, and the malformed share of it and of all runs so far."""
    def per_run(rows: DataFrame, clean: Column, corrupt: Column) -> DataFrame:
        return rows.groupBy(RUN).agg(F.min(TS).alias("written_at"), clean.alias("clean_rows"), corrupt.alias("corrupt_rows"))

    n, none = F.count(F.lit(1)), F.max(F.lit(0)).cast("bigint")
    runs = per_run(bronze, n, none).unionByName(per_run(quarantine, none, n)).groupBy(RUN).agg(
        F.min("written_at").alias("written_at"), F.sum("clean_rows").alias("clean_rows"), F.sum("corrupt_rows").alias("corrupt_rows")
    )
    sums = running_sums(runs, "written_at", RUN, {"_clean": "clean_rows", "_corrupt": "corrupt_rows"})
    share = lambda clean, corrupt: F.col(corrupt) / (F.col(clean) + F.col(corrupt))
    return sums.select(
        *runs.columns, share("clean_rows", "corrupt_rows").alias("corrupt_share"), share("_clean", "_corrupt").alias("share_to_date")
    )
