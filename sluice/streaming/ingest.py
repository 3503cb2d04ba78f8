"""Continuous loading driven by a stream of landing notifications.

A file stream tracks paths, so a file rewritten in place with new bytes would never be
seen again; identity here is the content hash instead. Each micro-batch of notifications
triggers one run of the batch load job over the folder: listing, skip by hash against
the ledger, recovery of leftovers, writes, and the ledger commit after the data. The
stream's checkpoint keeps which notifications were handled; the ledger makes a repeated
micro-batch (after a restart) load nothing twice, and recovery removes the rows of a
micro-batch that stopped before its commit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sluice.operators.lineage import Run
from sluice.plans import ingest as IG


def start_stream_ingest(
    spark: SparkSession,
    notifications: DataFrame,
    job: IG.JobSpec,
    checkpoint: str,
    stores: IG.StoreMap = IG.StoreMap(),
    ledger_location: str | None = None,
    available_now: bool = True,
):
    """Start the stream; every non-empty micro-batch runs the job once and commits it."""

    def load(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        IG.run_job(spark, job, ledger_location, stores, Run(job.job_id, time=dt.datetime.now(dt.timezone.utc)))

    writer = notifications.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
