import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from sluice import session as S
from sluice.audit import bronze as B
from sluice.operators import journal as JR
from sluice.operators import ledger as LG
from sluice.operators import scan as SC
from sluice.operators.lineage import Run
from sluice.plans import ingest as IG
from tests.test_ledger import most_tasks
from tests.test_scan import write_landing

T0 = dt.datetime(2026, 3, 1, 8, 0, tzinfo=dt.timezone.utc)


def job(root):
    return IG.JobSpec(
        job_id="ins_raw",
        dataset="ins",
        source_uri="abfss://landing@acct/ins/",
        table_name="bronze_ins",
        table_location="abfss://bronze@acct/ins/",
        source_pattern="*.csv",
    )


def stores(root):
    return IG.StoreMap((("abfss://landing@acct/ins/", f"{root}/landing"), ("abfss://bronze@acct/", f"{root}/bronze")))


def setup(tmp_root):
    write_landing(f"{tmp_root}/landing")
    # A second copy of one file under another name: skipped as a duplicate.
    src = os.path.join(tmp_root, "landing", "2026/01/01/a.csv")
    os.makedirs(os.path.join(tmp_root, "landing", "2026/01/07"), exist_ok=True)
    with open(src, "rb") as fh, open(os.path.join(tmp_root, "landing", "2026/01/07/a_copy.csv"), "wb") as out:
        out.write(fh.read())


def table_rows(spark, root):
    return IG.read_table(spark, f"{root}/bronze/ins")


def test_load_then_rerun_loads_nothing(spark, tmp_root):
    setup(tmp_root)
    j, s = job(tmp_root), stores(tmp_root)
    first = IG.run_job(spark, j, stores=s, run=Run(j.job_id, time=T0)).counters()
    assert first["files_found"] == first["files_skipped"] + first["files_loaded"]
    assert first["files_loaded"] == 4 and first["files_skipped"] == 1
    assert first["rows_loaded"] == 3 and first["corrupt_rows"] == 2
    t = table_rows(spark, tmp_root)
    assert t.count() == 3
    assert t.select("_ingestion_date").distinct().first()[0] == T0.date()
    assert t.select("_batch_id").distinct().count() == 1
    assert t.filter(F.col("_source_file_name") == "a.csv").count() == 1
    ledger = LG.read_ledger(spark, f"{tmp_root}/bronze/watermark/")
    assert ledger.count() == 4  # header-only file included, duplicate copy not
    before = sorted(os.listdir(f"{tmp_root}/bronze/ins"))
    second = IG.run_job(spark, j, stores=s, run=Run(j.job_id, time=T0 + dt.timedelta(days=1))).counters()
    assert second["files_loaded"] == 0 and second["files_skipped"] == second["files_found"]
    assert sorted(os.listdir(f"{tmp_root}/bronze/ins")) == before
    assert LG.read_ledger(spark, f"{tmp_root}/bronze/watermark/").count() == 4


def test_crash_before_commit_heals_on_rerun(spark, tmp_root):
    setup(tmp_root)
    j, s = job(tmp_root), stores(tmp_root)
    stopped = IG.IngestRun(spark, j, stores=s, run=Run(j.job_id, time=T0))
    stopped.plan()
    stopped.recover()
    stopped.read()
    stopped.write_table()
    stopped.write_quarantine()
    stopped.parsed.unpersist()
    assert table_rows(spark, tmp_root).count() == 3
    res = IG.run_job(spark, j, stores=s, run=Run(j.job_id, time=T0 + dt.timedelta(days=2)))
    c = res.counters()
    assert c["files_recovered"] == 3 and c["files_loaded"] == 4
    t = table_rows(spark, tmp_root)
    per = t.groupBy("_source_file_hash").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("_record_seq").alias("d"))
    assert all(r["n"] == r["d"] for r in per.collect())
    assert t.count() == 3
    assert t.select("_run_id").distinct().count() == 1
    q = IG.read_table(spark, f"{tmp_root}/bronze/bronze_corrupt/bronze_ins")
    assert q.count() == 2


def test_leftovers_that_no_run_announced_are_replaced(spark, tmp_root):
    setup(tmp_root)
    j, s = job(tmp_root), stores(tmp_root)
    IG.run_job(spark, j, stores=s, run=Run(j.job_id, time=T0), max_files=1)
    stopped = IG.IngestRun(spark, j, stores=s, run=Run(j.job_id, time=T0 + dt.timedelta(days=1)))
    stopped.plan()
    stopped.recover()
    stopped.read()
    stopped.intents_written = True  # as if the write came from a tool that keeps no journal
    stopped.write_table()
    stopped.write_quarantine()
    c = IG.run_job(spark, j, stores=s, run=Run(j.job_id, time=T0 + dt.timedelta(days=2))).counters()
    assert c["files_loaded"] == 3 and c["files_recovered"] == 2
    t = table_rows(spark, tmp_root)
    assert t.count() == t.select("_source_file_hash", "_record_seq").distinct().count() == 3


def test_a_backlog_in_batches_resumes_after_the_last_commit(spark, tmp_root, monkeypatch):
    setup(tmp_root)
    j, s = job(tmp_root), stores(tmp_root)
    loaded = []

    def stop_later(run):
        loaded.append(run.current().count())
        if sum(loaded) > 1:
            raise RuntimeError("stopped before the commit of a later batch")

    with monkeypatch.context() as m, pytest.raises(RuntimeError, match="stopped"):
        m.setattr(IG.IngestRun, "check_unchanged", stop_later)
        IG.run_job(spark, j, stores=s, run=Run(j.job_id, time=T0), files_per_batch=1)
    committed = sum(loaded[:-1])
    assert LG.read_ledger(spark, f"{tmp_root}/bronze/watermark/").count() == committed
    c = IG.run_job(spark, j, stores=s, run=Run(j.job_id, time=T0 + dt.timedelta(days=1)), files_per_batch=2).counters()
    assert c["files_found"] == 5 and c["files_loaded"] == 4 - committed
    t = table_rows(spark, tmp_root)
    assert t.count() == t.select("_source_file_hash", "_record_seq").distinct().count() == 3
    assert IG.read_table(spark, f"{tmp_root}/bronze/bronze_corrupt/bronze_ins").count() == 2
    ledger = LG.read_ledger(spark, f"{tmp_root}/bronze/watermark/")
    assert ledger.count() == ledger.select("content_hash").distinct().count() == 4


def test_a_backfill_lists_once_and_commits_every_run(spark, tmp_root, monkeypatch):
    setup(tmp_root)
    j, s = job(tmp_root), stores(tmp_root)
    planned, plan = [], IG.IngestRun.plan
    monkeypatch.setattr(IG.IngestRun, "plan", lambda run: planned.append(run) or plan(run))
    runs = IG.run_backfill(spark, j, 3, lambda n: Run(j.job_id, time=T0 + dt.timedelta(days=n)), stores=s).collect()
    assert [(r["run"], r["files_loaded"]) for r in runs] == [(1, 3), (2, 1), (3, 0)]
    assert sum(r["rows_loaded"] for r in runs) == table_rows(spark, tmp_root).count() == 3
    assert len(planned) == 2
    ledger = LG.read_ledger(spark, f"{tmp_root}/bronze/watermark/")
    assert ledger.count() == 4 and ledger.select("run_id").distinct().count() == 2


def test_a_small_load_writes_no_files_but_its_records(spark, tmp_root, monkeypatch):
    setup(tmp_root)
    j, s = job(tmp_root), stores(tmp_root)
    written, work_dir = [], S.work_dir
    monkeypatch.setattr(S, "work_dir", lambda spark, purpose: written.append(purpose) or work_dir(spark, purpose))
    c = IG.run_job(spark, j, stores=s, run=Run(j.job_id, time=T0)).counters()
    assert c["files_loaded"] == 4 and c["rows_loaded"] == 3 and c["corrupt_rows"] == 2
    assert written == ["parsed"]
    monkeypatch.setattr(S, "ROWS_IN_MEMORY", 0)
    again = IG.run_job(spark, j, stores=s, run=Run(j.job_id, time=T0 + dt.timedelta(days=1))).counters()
    assert again["files_found"] == again["files_skipped"] == 5


def test_a_table_of_many_partitions_is_not_listed_by_one_task_each(spark, tmp_root):
    spark.range(200).selectExpr("id", "id part").coalesce(1).write.partitionBy("part").parquet(f"{tmp_root}/table")
    assert most_tasks(spark, lambda: IG.read_table(spark, f"{tmp_root}/table")) < 200
    assert IG.read_table(spark, f"{tmp_root}/table").count() == 200


def test_a_run_does_not_read_what_earlier_runs_wrote(spark, tmp_root, monkeypatch):
    setup(tmp_root)
    j, s = job(tmp_root), stores(tmp_root)
    IG.run_job(spark, j, stores=s, run=Run(j.job_id, time=T0), max_files=3)
    monkeypatch.setattr(JR, "written_contents", lambda *_: pytest.fail("files of an announced write were read"))
    c = IG.run_job(spark, j, stores=s, run=Run(j.job_id, time=T0 + dt.timedelta(days=1))).counters()
    assert c["files_loaded"] == 1 and c["files_recovered"] == 0


def test_files_with_rare_columns_do_not_widen_the_records_of_others(spark, tmp_root, monkeypatch):
    # Made-up files; the last two have no header line, so their first record names the columns.
    monkeypatch.setattr(SC, "RARE_COLUMN", 2, raising=False)
    monkeypatch.setattr(SC, "RARE_COLUMNS_PER_SCAN", 2, raising=False)
    os.makedirs(f"{tmp_root}/landing")
    texts = ["a,b\n1,2\n", "a,b\n3,4\n5\n", "a,b\n6,7\n", "8,9\n10,11\n", "12,13\n14,15\n16\n"]
    for i, text in enumerate(texts):
        with open(f"{tmp_root}/landing/{i}.csv", "w") as out:
            out.write(text)
    found = IG.run_job(spark, job(tmp_root), stores=stores(tmp_root), run=Run("ins_raw", time=T0)).counters()
    assert (found["files_loaded"], found["rows_loaded"], found["corrupt_rows"]) == (5, 5, 2)
    rows = table_rows(spark, tmp_root)
    kept = {r["_source_file_name"]: [r[c] for c in ("8", "9", "12", "13")] for r in rows.collect()}
    assert kept["3.csv"] == ["10", "11", None, None] and kept["4.csv"] == [None, None, "14", "15"]
    assert sorted((r["a"], r["b"]) for r in rows.filter("a IS NOT NULL").collect()) == [("1", "2"), ("3", "4"), ("6", "7")]
    common = spark.read.parquet(*rows.filter("a IS NOT NULL").select("_metadata.file_path").distinct().toPandas()["file_path"])
    assert not {"8", "9", "12", "13"} & set(common.columns)


def test_file_rewritten_mid_run_is_not_committed(spark, tmp_root):
    setup(tmp_root)
    j, s = job(tmp_root), stores(tmp_root)
    run = IG.IngestRun(spark, j, stores=s, run=Run(j.job_id, time=T0))
    run.plan()
    run.recover()
    run.read()
    run.write_table()
    run.write_quarantine()
    # Made-up late rewrite of a landed file, between parsing and commit.
    target = os.path.join(tmp_root, "landing", "2026/01/02/b.csv")
    with open(target, "a") as fh:
        fh.write("male,40,20,1,no,northeast,5\r\n")
    try:
        run.commit()
        raised = False
    except IG.FileChangedError:
        raised = True
    run.parsed.unpersist()
    assert raised
    assert not os.path.exists(f"{tmp_root}/bronze/watermark")
    again = IG.run_job(spark, j, stores=s, run=Run(j.job_id, time=T0 + dt.timedelta(days=1))).counters()
    # The rewritten file is a new content; its old bytes' rows stay uncommitted leftovers.
    assert again["files_recovered"] == 2 and again["rows_loaded"] == 4
    t = table_rows(spark, tmp_root)
    ledger = LG.read_ledger(spark, f"{tmp_root}/bronze/watermark/")
    assert t.count() == 5
    assert B.committed_rows(t, ledger, "bronze_ins").count() == 4


def test_unreadable_ledger_is_an_error_not_an_empty_ledger(spark, tmp_root):
    setup(tmp_root)
    j, s = job(tmp_root), stores(tmp_root)
    os.makedirs(f"{tmp_root}/bronze/watermark")
    # Made-up damaged ledger file.
    with open(f"{tmp_root}/bronze/watermark/part-0.parquet", "wb") as fh:
        fh.write(b"not a parquet file")
    try:
        IG.run_job(spark, j, stores=s, run=Run(j.job_id, time=T0))
        failed = False
    except Exception:
        failed = True
    assert failed
    assert not os.path.exists(f"{tmp_root}/bronze/ins")


def test_job_breaking_a_rule_does_not_run(tmp_root):
    import dataclasses

    import pytest

    bad = dataclasses.replace(job(tmp_root), source_format="xml")
    with pytest.raises(ValueError, match="bad_format"):
        IG.IngestRun(None, bad)
    assert IG.JobSpec("j", "Medical_Insurance", "s3a://x/", "bronze_medical_insurance", "s3a://y/t/").problems() == []


def test_nested_files_are_listed_for_plain_folders(spark, tmp_root):
    from sluice.sources.landing import LandingFolder, list_files

    write_landing(f"{tmp_root}/landing")
    folder = f"{tmp_root}/landing"
    nested = sum(name[0] not in "._" and os.path.getsize(os.path.join(d, name)) > 0 for d, _, names in os.walk(folder) for name in names)
    assert nested and list_files(spark, LandingFolder(folder)).count() == nested
