"""Running totals over time that never sort all rows in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_sums(rows: DataFrame, time: str, tie: str, sums: dict[str, str]) -> DataFrame:
    """Add for each ``name: column`` of ``sums`` the total of the column up to and including a row.

    Rows are ordered by ``time`` (null first), then ``tie``. Each day is summed on its own and
    starts from the total of the days before it, so only one row per day meets in one task.
    """
    dated = rows.withColumn("_day", F.coalesce(F.to_date(time), F.lit("0001-01-01").cast("date")))
    before = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = dated.groupBy("_day").agg(*[F.sum(c).alias(f"_{n}") for n, c in sums.items()])
    starts = days.select("_day", *[F.coalesce(F.sum(f"_{n}").over(before), F.lit(0)).alias(f"_{n}") for n in sums])
    so_far = Window.partitionBy("_day").orderBy(time, tie).rowsBetween(Window.unboundedPreceding, 0)
    own = dated.select("*", *[F.sum(c).over(so_far).alias(n) for n, c in sums.items()])
    return own.join(starts, "_day").select(*rows.columns, *[(F.col(n) + F.col(f"_{n}")).alias(n) for n in sums])
