"""Lineage columns that tie every stored row to its run and source file.

The eight table columns follow the data columns in this order: batch id, run id, source
file name, source file hash, ingestion timestamp, ingestion date, record number and row
UUID. Quarantine rows carry the first five. One timestamp serves the whole run, so a
run never spans two dates.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TABLE_LINEAGE = [
    "_batch_id",
    "_run_id",
    "_source_file_name",
    "_source_file_hash",
    "_ingestion_timestamp",
    "_ingestion_date",
    "_record_seq",
    "_source_row_uuid",
]
QUARANTINE_LINEAGE = TABLE_LINEAGE[:5]


def new_run_id() -> str:
    return str(uuid.uuid4())


def batch_id(job_id: str, run_id: str) -> str:
    """``<job_id>__<first 8 characters of the run id>``."""
    return f"{job_id}__{run_id[:8]}"


@dataclass(frozen=True)
class Run:
    job_id: str
    run_id: str = field(default_factory=new_run_id)
    time: dt.datetime = field(default_factory=lambda: dt.datetime.now(dt.timezone.utc))

    @property
    def batch_id(self) -> str:
        return batch_id(self.job_id, self.run_id)

    @property
    def utc_time(self) -> dt.datetime:
        t = self.time
        if t.tzinfo is None:
            t = t.replace(tzinfo=dt.timezone.utc)
        return t.astimezone(dt.timezone.utc)

    @property
    def date(self) -> dt.date:
        return self.utc_time.date()

    def timestamp_col(self) -> Column:
        return F.lit(self.utc_time).cast("timestamp")


def row_uuid() -> Column:
    """A random version-4 UUID per row, in lower-case 8-4-4-4-12 form."""
    return F.expr("uuid()")


def lineage_columns(run: Run, file_name: Column, file_hash: Column, seq: Column | None) -> list[Column]:
    cols = [
        F.lit(run.batch_id).alias("_batch_id"),
        F.lit(run.run_id).alias("_run_id"),
        file_name.alias("_source_file_name"),
        file_hash.alias("_source_file_hash"),
        run.timestamp_col().alias("_ingestion_timestamp"),
    ]
    if seq is not None:
        cols += [
            F.lit(run.date).alias("_ingestion_date"),
            seq.cast("bigint").alias("_record_seq"),
            row_uuid().alias("_source_row_uuid"),
        ]
    return cols


def attach_lineage(rows: DataFrame, data: list[Column], run: Run, seq: str = "seq") -> DataFrame:
    """Data columns followed by the eight lineage columns (needs ``file_name``, ``content_hash``)."""
    return rows.select(*data, *lineage_columns(run, F.col("file_name"), F.col("content_hash"), F.col(seq)))


def attach_quarantine_lineage(rows: DataFrame, data: list[Column], run: Run) -> DataFrame:
    """Parsed columns, ``_corrupt_record`` and the five quarantine lineage columns."""
    return rows.select(
        *data, F.col("_corrupt_record"), *lineage_columns(run, F.col("file_name"), F.col("content_hash"), None)
    )
