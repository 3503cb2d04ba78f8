import glob
import os

from sluice.operators import chunks as CH
from sluice.operators import scan as SC
from sluice.sources.landing import LandingFolder, list_files


def test_chunk_sizes_and_files(spark, tmp_root):
    # Made-up file of 1,338 records, cut into five chunks.
    src = os.path.join(tmp_root, "in")
    os.makedirs(src)
    with open(os.path.join(src, "all.csv"), "w") as fh:
        fh.write("age,sex\n")
        for i in range(1338):
            fh.write(f"{i},x\n")
    m = list_files(spark, LandingFolder(src))
    records = SC.numbered_records(SC.scan_csv(spark, m, SC.CsvOptions(), ["age", "sex"]), m, ["age", "sex"])
    chunked = CH.assign_chunks(records, 5)
    counts = sorted((r["chunk"], r["rows"]) for r in CH.chunk_counts(chunked, m.select("rel_path"), 5).collect())
    assert counts == [(1, 268), (2, 268), (3, 268), (4, 268), (5, 266)]
    out = os.path.join(tmp_root, "out")
    CH.write_chunks(spark, chunked, m.select("rel_path"), ["age", "sex"], 5, out, "part")
    files = sorted(glob.glob(f"{out}/*/part_*.csv"))
    assert [os.path.basename(f) for f in files] == [f"part_{i}.csv" for i in range(1, 6)]
    firsts = []
    for f in files:
        lines = open(f).read().splitlines()
        assert lines[0] == "age,sex"
        firsts.append(lines[1].split(",")[0])
    assert firsts == ["0", "268", "536", "804", "1072"]


def test_empty_trailing_chunks_hold_the_header(spark, tmp_root):
    src = os.path.join(tmp_root, "in")
    os.makedirs(src)
    with open(os.path.join(src, "few.csv"), "w") as fh:
        fh.write("age\n1\n2\n")
    m = list_files(spark, LandingFolder(src))
    records = SC.numbered_records(SC.scan_csv(spark, m, SC.CsvOptions(), ["age"]), m, ["age"])
    chunked = CH.assign_chunks(records, 5)
    counts = sorted((r["chunk"], r["rows"]) for r in CH.chunk_counts(chunked, m.select("rel_path"), 5).collect())
    assert counts == [(1, 1), (2, 1), (3, 0), (4, 0), (5, 0)]
    out = os.path.join(tmp_root, "out")
    CH.write_chunks(spark, chunked, m.select("rel_path"), ["age"], 5, out, "p")
    assert open(glob.glob(f"{out}/*/p_5.csv")[0]).read() == "age\n"


def test_a_large_chunk_is_written_in_ordered_parts(spark, tmp_root):
    src = os.path.join(tmp_root, "in")
    os.makedirs(src)
    with open(os.path.join(src, "long.csv"), "w") as fh:
        fh.write("n,note\n" + "".join(f'{i},"a, b"\n' for i in range(95)))
    m = list_files(spark, LandingFolder(src))
    records = SC.numbered_records(SC.scan_csv(spark, m, SC.CsvOptions(), ["n", "note"]), m, ["n", "note"])
    out = os.path.join(tmp_root, "out")
    chunked = CH.assign_chunks(records, 2)
    CH.write_chunks(spark, chunked, m.select("rel_path"), ["n", "note"], 2, out, "p", rows_per_part=20)
    for chunk, rows in ((1, range(48)), (2, range(48, 95))):
        parts = sorted(glob.glob(f"{out}/1/p_{chunk}.csv/*"))
        assert [os.path.basename(f) for f in parts] == [f"part-{i:05d}.csv" for i in range(3)]
        texts = [open(f).read().splitlines() for f in parts]
        assert all(t[0] == "n,note" for t in texts)
        assert [int(line.split(",")[0]) for t in texts for line in t[1:]] == list(rows)
        read = spark.read.option("header", "true").csv(f"{out}/1/p_{chunk}.csv")
        assert sorted((int(r["n"]), r["note"]) for r in read.collect()) == [(i, "a, b") for i in rows]


def test_written_chunks_are_listed_once(spark, tmp_root, monkeypatch):
    src = os.path.join(tmp_root, "in")
    os.makedirs(src)
    for name in "abc":
        with open(os.path.join(src, f"{name}.csv"), "w") as fh:
            fh.write("n\n" + "".join(f"{name}{i}\n" for i in range(4)))
    m = list_files(spark, LandingFolder(src))
    records = SC.numbered_records(SC.scan_csv(spark, m, SC.CsvOptions(), ["n"]), m, ["n"])
    calls, listed = [], CH.S.list_dirs
    monkeypatch.setattr(CH.S, "list_dirs", lambda *a: calls.append(a) or listed(*a))
    out = os.path.join(tmp_root, "out")
    CH.write_chunks(spark, CH.assign_chunks(records, 2), m.select("rel_path"), ["n"], 2, out, "p")
    texts = [open(f"{out}/{file}/p_{c}.csv").read().split() for file in (1, 2, 3) for c in (1, 2)]
    assert texts == [["n", f"{name}{i}", f"{name}{i + 1}"] for name in "abc" for i in (0, 2)]
    assert not calls
