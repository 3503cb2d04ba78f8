"""Rewriting a ledger: no entry is lost, doubled or moved in the order of commits."""

import datetime as dt
import re
import uuid

from sluice import session as S
from sluice.operators import ledger as LG


def commit(spark, location, day, *hashes, table="t"):
    files = spark.createDataFrame([(h, f"{h}.csv") for h in hashes], "content_hash string, file_name string")
    time = day and dt.datetime(2026, 1, day, tzinfo=dt.timezone.utc)
    LG.commit(spark, location, LG.ledger_entries(files, table, "r", time))


def commits(spark, location):
    return sorted((r["commit_no"], r["content_hash"], r["table_name"] or "") for r in LG.read_commits(spark, location).collect())


def test_compaction_keeps_entries_and_order(spark, tmp_root):
    commit(spark, tmp_root, 2, "b", "b")
    commit(spark, tmp_root, None, "a")
    commit(spark, tmp_root, 5, "c")
    before = commits(spark, tmp_root)
    assert before == [(1, "a", "t"), (2, "b", "t"), (2, "b", "t"), (3, "c", "t")]
    LG.rewrite_ledger(spark, tmp_root)
    assert commits(spark, tmp_root) == before
    assert len(LG._state(spark, tmp_root)[1]) == 0
    commit(spark, tmp_root, 3, "d")  # appended later, so it comes last whatever its time
    assert commits(spark, tmp_root) == before + [(4, "d", "t")]
    LG.rewrite_ledger(spark, tmp_root)
    assert commits(spark, tmp_root) == before + [(4, "d", "t")]
    assert LG.read_ledger(spark, tmp_root).count() == 5


def test_a_stopped_rewrite_changes_nothing(spark, tmp_root, monkeypatch):
    commit(spark, tmp_root, 1, "a")
    before = commits(spark, tmp_root)
    with monkeypatch.context() as m:
        m.setattr(S, "write_marker", lambda *_: None)
        LG.rewrite_ledger(spark, tmp_root, lambda e: e.filter("false"))
    assert commits(spark, tmp_root) == before


def test_entries_without_a_table_get_their_tables(spark, tmp_root):
    commit(spark, tmp_root, 1, "a", "x", table=None)
    commit(spark, tmp_root, 2, "a")
    owners = spark.createDataFrame([("a", "t"), ("a", "u")], "content_hash string, table_name string")
    for _ in range(2):
        LG.rewrite_ledger(spark, tmp_root, lambda e: LG.name_tables(e, owners))
        assert commits(spark, tmp_root) == [(1, "a", "t"), (1, "a", "u"), (1, "x", ""), (2, "a", "t")]


def test_only_needed_prefixes_are_read(spark, tmp_root):
    commit(spark, tmp_root, 1, "00aa", "00bb", "1eab", "ffcc")
    LG.rewrite_ledger(spark, tmp_root)
    commit(spark, tmp_root, 2, "00dd", "ffee")
    listed = spark.createDataFrame([("00aa",), ("1e77",), ("00aa",), (None,)], "content_hash string")
    prefixes = LG.needed_prefixes(listed)
    assert prefixes == ["00", "1e"]
    found = LG.read_ledger(spark, tmp_root, prefixes)
    assert sorted(r["content_hash"] for r in found.collect()) == ["00aa", "00bb", "00dd", "1eab"]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*hash_prefix", plan)
    assert LG.read_ledger(spark, tmp_root, []).isEmpty()
    assert LG.read_ledger(spark, tmp_root).count() == 6


def test_commits_are_not_listed_one_by_one(spark, tmp_root, monkeypatch):
    for day in range(1, 7):
        commit(spark, tmp_root, day, f"{day}a")
    met, listed = [], LG.S.data_files
    monkeypatch.setattr(LG.S, "data_files", lambda *a: (met.append(f) or f for f in listed(*a)))
    LG.rewrite_ledger(spark, tmp_root)
    assert sorted(r["commit_no"] for r in LG.read_commits(spark, tmp_root).collect()) == [1, 2, 3, 4, 5, 6]
    assert len(met) <= 2


def most_tasks(spark, action) -> int:
    """The tasks of the largest stage that an action starts."""
    group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(group, "counted")
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [s for j in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(j).stageIds]
    return max((info.numTasks for s in stages if (info := tracker.getStageInfo(s))), default=0)


def test_many_commit_folders_are_not_one_task_each(spark, tmp_root):
    entries = spark.range(200).selectExpr("sha2(string(id), 256) content_hash", "'a.csv' file_name", "'bronze_loaded' status", "id commit")
    entries.coalesce(1).write.partitionBy("commit").parquet(f"{tmp_root}/ledger")
    assert most_tasks(spark, lambda: LG.rewrite_ledger(spark, f"{tmp_root}/ledger")) < 200
    assert LG.read_ledger(spark, f"{tmp_root}/ledger").count() == 200
