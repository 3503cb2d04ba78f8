"""Intermediate results on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sluice import session


def materialize(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Write a frame to the shared checkpoint folder, read it back, and let go of what led to it.

    Spark deletes the shuffle files of a finished step once the driver's garbage collector has
    found it unused. A long job that never needs to collect would keep them all on disk, so it is
    asked to here.
    """
    stored = session.materialize(df, purpose)
    df.sparkSession.sparkContext._jvm.System.gc()
    return stored
