import pytest

from sluice.operators import incremental as INC


def test_purge_stopped_midway_is_finished_later(spark, tmp_root, monkeypatch):
    # Made-up table: day 1 mixes both contents, day 2 holds only the one to remove.
    rows = [("2026-01-01", "keep", 1), ("2026-01-01", "drop", 2), ("2026-01-02", "drop", 3), ("2026-01-03", "keep", 4)]
    table = f"{tmp_root}/table"
    frame = spark.createDataFrame(rows, "day string, _source_file_hash string, v int").selectExpr("cast(day as date) day", "_source_file_hash", "v")
    frame.write.partitionBy("day").parquet(table)
    doomed = spark.createDataFrame([("drop",)], "content_hash string")

    def stop_after_losing_a_partition(spark, location, staging, plan):
        spark.createDataFrame([], "v int").write.mode("overwrite").parquet(f"{location}/day=2026-01-01")
        raise InterruptedError

    with monkeypatch.context() as m:
        m.setattr(INC, "replace_partitions", stop_after_losing_a_partition)
        with pytest.raises(InterruptedError):
            INC.purge_rows(spark, table, "day", doomed)
    assert INC.finish_purges(spark, table) == 1
    left = lambda: sorted(r["v"] for r in spark.read.option("mergeSchema", "true").parquet(table).collect())
    assert left() == [1, 4]
    assert INC.finish_purges(spark, table) == 0
    assert INC.purge_rows(spark, table, "day", spark.createDataFrame([("keep",)], "content_hash string")) == 2
    assert left() == []
