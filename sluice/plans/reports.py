"""Reports over a folder of tables, one function per report, each taking (spark, folder).

The folder holds one Parquet dataset per table, named ``<table>.parquet``: the landing
notification log ``landed_files``, the ledger ``file_ledger``, the table
``bronze_insurance`` with its ``quarantine_insurance``, and ``job_configs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice import session as S
from sluice.audit import bronze as B
from sluice.audit import landing as L
from sluice.operators import ledger as LG
from sluice.operators import orders as O
from sluice.operators import repair as RP
from sluice.plans import config as C
from sluice.plans import typed as T


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def record_seq_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return B.record_seq_gaps(table(spark, folder, "bronze_insurance"))


def row_uuid_repeats(spark: SparkSession, folder: str) -> DataFrame:
    return B.row_uuid_repeats(table(spark, folder, "bronze_insurance"))


def uncommitted_rows(spark: SparkSession, folder: str) -> DataFrame:
    return B.uncommitted_rows(
        table(spark, folder, "bronze_insurance"), table(spark, folder, "quarantine_insurance"), ledger_scan(spark, folder)
    )


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    return B.quarantine_summary(table(spark, folder, "quarantine_insurance"), table(spark, folder, "bronze_insurance"))


def repeated_records(spark: SparkSession, folder: str) -> DataFrame:
    return B.repeated_records(table(spark, folder, "bronze_insurance"))


def type_conformance(spark: SparkSession, folder: str) -> DataFrame:
    return B.type_conformance(table(spark, folder, "bronze_insurance"))


def partition_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return B.partition_inventory(spark, table(spark, folder, "bronze_insurance"), ledger_scan(spark, folder))


def reconcile_files(spark: SparkSession, folder: str) -> DataFrame:
    return B.reconcile_files(
        table(spark, folder, "bronze_insurance"), table(spark, folder, "quarantine_insurance"), ledger_scan(spark, folder)
    )


def run_history(spark: SparkSession, folder: str) -> DataFrame:
    return B.run_history(table(spark, folder, "bronze_insurance"), ledger_scan(spark, folder))


def readback_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return B.readback_as_of(table(spark, folder, "bronze_insurance"), ledger_scan(spark, folder), B.READBACK_AS_OF)


def column_profile_approx(spark: SparkSession, folder: str) -> DataFrame:
    return B.column_profile_approx(table(spark, folder, "bronze_insurance"))


def trace_rows_to_landing(spark: SparkSession, folder: str) -> DataFrame:
    return B.trace_rows_to_landing(table(spark, folder, "bronze_insurance"), table(spark, folder, "landed_files"))


LEDGER_SCAN_SQL = "SELECT content_hash, file_name, status, ingestion_timestamp, table_name FROM file_ledger"


def ledger_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger with its fixed columns (empty when the ledger does not exist yet)."""
    return LG.read_ledger(spark, f"{folder.rstrip('/')}/file_ledger.parquet").select(*LG.LEDGER_COLUMNS)


def ledger_health(spark: SparkSession, folder: str) -> DataFrame:
    return LG.ledger_health(ledger_scan(spark, folder))


def validate_job_configs(spark: SparkSession, folder: str) -> DataFrame:
    return C.validate_job_configs(table(spark, folder, "job_configs"))


def format_by_content(spark: SparkSession, folder: str) -> DataFrame:
    return L.format_by_content(table(spark, folder, "landed_files"))


# Overrides shown by the name-based format report: none, and a padded upper-case one.
FORMAT_OVERRIDES = [None, " JSON "]


def format_by_name(spark: SparkSession, folder: str) -> DataFrame:
    return L.format_by_name(table(spark, folder, "landed_files"), FORMAT_OVERRIDES)


def detect_format(spark: SparkSession, folder: str) -> DataFrame:
    return L.detect_format(table(spark, folder, "landed_files"), table(spark, folder, "job_configs"))


def duplicate_contents(spark: SparkSession, folder: str) -> DataFrame:
    return L.duplicate_contents(table(spark, folder, "landed_files"))


def changed_paths(spark: SparkSession, folder: str) -> DataFrame:
    return L.changed_paths(table(spark, folder, "landed_files"))


def renamed_contents(spark: SparkSession, folder: str) -> DataFrame:
    return L.renamed_contents(table(spark, folder, "landed_files"), ledger_scan(spark, folder))


def file_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return L.file_size_quantiles(table(spark, folder, "landed_files"))


def load_latency(spark: SparkSession, folder: str) -> DataFrame:
    return L.load_latency(table(spark, folder, "landed_files"), ledger_scan(spark, folder))


def corrupt_rows_trend(spark: SparkSession, folder: str) -> DataFrame:
    return B.corrupt_rows_trend(table(spark, folder, "bronze_insurance"), table(spark, folder, "quarantine_insurance"))


def typed_insurance(spark: SparkSession, folder: str) -> DataFrame:
    """The typed table built anew from all committed rows, below the shared checkpoint folder."""
    location = S.work_dir(spark, "typed-insurance")
    T.refresh(spark, table(spark, folder, "bronze_insurance"), ledger_scan(spark, folder), location)
    return T.read_rows(spark, location)


def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    documents = O.order_documents(table(spark, folder, "landed_files"), "/orders/")
    return O.order_lines(documents)


def repair_bronze_table(spark: SparkSession, folder: str) -> DataFrame:
    """The repaired table, written below the shared checkpoint folder and read back."""
    location = S.work_dir(spark, "repaired-table")
    RP.write_repaired(table(spark, folder, "bronze_insurance"), location)
    return spark.read.parquet(location).select(RP.ROW, B.HASH, B.RUN, B.DATE, B.SEQ, *B.INSURANCE_COLUMNS)
