"""Files and writes are found without asking the file system about each file."""

import os

from sluice.operators import journal as JR
from sluice.sources import versions as V


def test_local_versions_need_no_recursive_listing(spark, tmp_root, monkeypatch):
    monkeypatch.setattr(V, "SETTLED_SECONDS", -1)
    os.makedirs(os.path.join(tmp_root, "a b"))
    paths = [os.path.join(tmp_root, name) for name in ("x.csv", "a b/y,1.csv")]
    for path in paths:
        with open(path, "w") as fh:
            fh.write("n\n1\n")

    class NoRecursiveListing:
        def __init__(self, fs):
            self.makeQualified = fs.makeQualified

    real = V.S.hadoop_fs
    monkeypatch.setattr(V.S, "hadoop_fs", lambda *a: NoRecursiveListing(real(*a)))
    found = {r["path"]: r["version"] for r in V.file_versions(spark, tmp_root).collect()}
    listed = {r["path"] for r in spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(tmp_root).select("path").collect()}
    assert set(found) == listed and len(listed) == 2
    assert all(found.values())


def test_one_append_enters_new_writes_of_table_and_quarantine(spark, tmp_root):
    table, quarantine, journal = (os.path.join(tmp_root, n) for n in ("table", "quarantine", "journal"))
    # Run ids that look like numbers stay text.
    spark.sql("SELECT 'h1' _source_file_hash, '007' _run_id, DATE'2026-01-02' _ingestion_date").write.partitionBy("_ingestion_date").parquet(table)
    spark.sql("SELECT 'h2' _source_file_hash, '008' _run_id").write.partitionBy("_run_id").parquet(quarantine)
    for _ in range(2):
        rows = JR.read_journal(spark, journal, table, quarantine).collect()
        assert sorted((r["content_hash"], r["run_id"], str(r["ingestion_date"])) for r in rows) == [("h1", "007", "2026-01-02"), ("h2", "008", "None")]
    assert len([n for n in os.listdir(journal) if n.endswith(".parquet")]) == 1
