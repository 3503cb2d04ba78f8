import csv
import io
import os

from sluice.operators import scan as SC
from sluice.session import materialize
from sluice.sources.landing import LandingFolder, list_files

# Made-up insurance-like rows for the test, including malformed and awkward ones.
HEADER = "age,sex,bmi,children,smoker,region,charges"
FILES = {
    "2026/01/01/a.csv": HEADER + "\n19,female,27.9,0,yes,southwest,16884.924\n\n18,male,33.77,1,no\r\n28,male,33,3,no,southeast,4449.462,extra\n",
    "2026/01/02/b.csv": "sex,age,bmi,children,smoker,region,charges\r\nmale,31,\"25,7\",0,no,northeast,\"3,8\"\r\n",
    "2026/01/03/c.csv": HEADER + "\n",
    "2026/01/04/d.csv": HEADER + '\n40,"fe""male",30,2,no,northwest,100',
    "2026/01/05/.hidden.csv": HEADER + "\n1,2,3,4,5,6,7\n",
    "2026/01/06/empty.csv": "",
}


def write_landing(root):
    for rel, text in FILES.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as fh:
            fh.write(text)


def brute_force(text):
    """Expected (good records by header name, malformed count) from Python's csv module."""
    lines = [ln for ln in io.StringIO(text, newline=None).read().splitlines() if ln.strip()]
    if not lines:
        return [], 0
    header = next(csv.reader([lines[0]]))
    good, bad = [], 0
    for ln in lines[1:]:
        fields = next(csv.reader([ln]))
        if len(fields) != len(header):
            bad += 1
            continue
        rec = dict(zip(header, [f if f != "" else None for f in fields]))
        good.append(tuple(rec.get(c) for c in HEADER.split(",")))
    return good, bad


def test_listing_skips_hidden_and_empty(spark, tmp_root):
    write_landing(tmp_root)
    m = list_files(spark, LandingFolder("abfss://landing@acct/x/", tmp_root), pattern="*.csv")
    assert sorted(r[0] for r in m.select("rel_path").collect()) == sorted(
        k for k in FILES if ".hidden" not in k and FILES[k]
    )
    assert {r[0] for r in m.select("scheme").collect()} == {"abfss"}


def test_plain_paths_list_every_depth_unless_asked_not_to(spark, tmp_root):
    write_landing(tmp_root)
    with open(os.path.join(tmp_root, "top.csv"), "w") as fh:
        fh.write(HEADER + "\n")
    assert [r[0] for r in list_files(spark, LandingFolder(tmp_root), recursive=False).select("rel_path").collect()] == ["top.csv"]
    assert list_files(spark, LandingFolder(tmp_root)).count() == 5


def test_csv_scan_matches_brute_force(spark, tmp_root):
    write_landing(tmp_root)
    m = list_files(spark, LandingFolder(tmp_root), pattern="*.csv", recursive=True)
    cols = HEADER.split(",")
    parsed = SC.scan_csv(spark, m, SC.CsvOptions(), cols)
    got = SC.numbered_records(parsed, m, cols).collect()
    bad = SC.malformed_records(parsed, m).collect()
    for rel, text in FILES.items():
        if ".hidden" in rel or not text:
            continue
        exp_good, exp_bad = brute_force(text)
        mine = sorted((r["seq"], tuple(r[c] for c in cols)) for r in got if r["rel_path"] == rel)
        assert [v for _, v in mine] == exp_good, rel
        assert [s for s, _ in mine] == list(range(len(exp_good)))
        assert sum(1 for r in bad if r["rel_path"] == rel) == exp_bad, rel


def test_numbering_has_no_gaps_across_splits(spark, tmp_root):
    # Made-up rows: one file large enough to span many small splits.
    path = os.path.join(tmp_root, "big.csv")
    with open(path, "w") as fh:
        fh.write(HEADER + "\n")
        for i in range(5000):
            fh.write(f"{i},male,1.5,0,no,northeast,{i}.5\n" if i % 97 else "short,row\n")
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "8192")
    try:
        m = list_files(spark, LandingFolder(tmp_root))
        rows = SC.numbered_records(SC.scan_csv(spark, m, SC.CsvOptions(), ["age"]), m, ["age"]).collect()
        few = SC.scan_csv(spark, m, SC.CsvOptions(), ["age"], tasks=2)
        assert few.rdd.getNumPartitions() <= 2 and few.select("block_start").distinct().count() > 5
        assert sorted(SC.numbered_records(few, m, ["age"]).collect()) == sorted(rows)
    finally:
        spark.conf.set(key, before)
    expected = [str(i) for i in range(5000) if i % 97]
    assert [r["age"] for r in sorted(rows, key=lambda r: r["seq"])] == expected
    assert sorted(r["seq"] for r in rows) == list(range(len(expected)))


def test_numbering_neither_shuffles_nor_sorts_records(spark, tmp_root):
    # Made-up JSON lines, every third of them broken.
    with open(os.path.join(tmp_root, "n.jsonl"), "w") as fh:
        fh.writelines(f'{{"id": {i}}}\n' if i % 3 else f'{{"id": {i}\n' for i in range(300))
    m = list_files(spark, LandingFolder(tmp_root))
    parsed = materialize(SC.scan_json(spark, m, SC.JsonOptions(), ["id"]))
    rows = SC.number_records(parsed, splits=materialize(SC.record_splits(parsed)))
    plan = rows._jdf.queryExecution().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan and "Sort" not in plan
    found = sorted((r["seq"], r["id"]) for r in rows.select("seq", SC.field("id").alias("id")).collect())
    assert found == list(enumerate(str(i) for i in range(300) if i % 3))


def test_json_lines_keep_source_text(spark, tmp_root):
    # Made-up JSON lines, one broken.
    with open(os.path.join(tmp_root, "c.jsonl"), "w") as fh:
        fh.write('{"id": 1.50, "name": "A\\u00e9"}\n{"id": 12345678901234567890123, "name": null}\n{"id": 3, "name": \n')
    m = list_files(spark, LandingFolder(tmp_root))
    parsed = SC.scan_json(spark, m, SC.JsonOptions(), ["id", "name"])
    good = sorted((r["seq"], r["id"], r["name"]) for r in SC.numbered_records(parsed, m, ["id", "name"]).collect())
    assert good == [(0, "1.50", "Aé"), (1, "12345678901234567890123", None)]
    assert SC.malformed(parsed).count() == 1


def test_blank_line_counts(spark, tmp_root):
    write_landing(tmp_root)
    m = list_files(spark, LandingFolder(tmp_root), pattern="a.csv", recursive=True)
    counts = SC.record_counts(spark, SC.scan_csv(spark, m, SC.CsvOptions(), ["age"]), m).first()
    assert (counts["clean"], counts["corrupt"], counts["blank"]) == (1, 2, 1)


def test_tab_separated_records_without_values_are_set_aside(spark, tmp_root):
    with open(os.path.join(tmp_root, "a.tsv"), "w") as fh:
        fh.write("x\ty\n1\t2\n\t\n\n  \n3\t\n")
    m = list_files(spark, LandingFolder(tmp_root))
    parsed = SC.scan_csv(spark, m, SC.CsvOptions())
    good = SC.numbered_records(parsed, m, ["x", "y"]).collect()
    assert sorted((r.seq, r.x, r.y) for r in good) == [(0, "1", "2"), (1, "3", None)]
    assert [r.corrupt_record for r in SC.malformed_records(parsed, m).collect()] == ["\t"]
    counts = SC.record_counts(spark, parsed, m).first()
    assert (counts.clean, counts.corrupt, counts.blank) == (2, 1, 2)


def test_manifest_cache_reuses_hashes_and_sees_rewrites(spark, tmp_root, monkeypatch):
    monkeypatch.setattr("sluice.sources.versions.SETTLED_SECONDS", 0)
    from sluice.sources.landing import append_manifest_cache, list_files_cached

    write_landing(f"{tmp_root}/land")
    folder = LandingFolder("abfss://l@a/x/", f"{tmp_root}/land")
    cache = f"{tmp_root}/cache"
    cols = ["rel_path", "content_hash", "magic", "first_line", "size_bytes", "file_path"]
    fresh_manifest = {tuple(r) for r in list_files(spark, folder, footers=True).select(*cols).collect()}
    first, new = list_files_cached(spark, folder, cache)
    assert {tuple(r) for r in first.select(*cols).collect()} == fresh_manifest
    append_manifest_cache(new, cache)
    second, new2 = list_files_cached(spark, folder, cache)
    assert new2 is None
    assert {tuple(r) for r in second.select(*cols).collect()} == fresh_manifest
    # Made-up rewrite of one file with the size and modification time it had: it is read and hashed again.
    path = f"{tmp_root}/land/2026/01/03/c.csv"
    before = os.stat(path)
    with open(path, "rb+") as fh:
        last = fh.read()[-2:-1]
        fh.seek(-2, os.SEEK_END)
        fh.write(b"8" if last != b"8" else b"9")
    os.utime(path, ns=(before.st_atime_ns, before.st_mtime_ns))
    assert os.stat(path).st_size == before.st_size and os.stat(path).st_mtime_ns == before.st_mtime_ns
    third, new3 = list_files_cached(spark, folder, cache)
    assert [r["rel_path"] for r in new3.collect()] == ["2026/01/03/c.csv"]
    assert {tuple(r) for r in third.select(*cols).collect()} == {
        tuple(r) for r in list_files(spark, folder, footers=True).select(*cols).collect()
    }


def test_odd_file_names_keep_plain_paths(spark, tmp_root):
    # Made-up file names with a space, a plus sign and brackets.
    name = "my file+[1].csv"
    os.makedirs(os.path.join(tmp_root, "d"))
    with open(os.path.join(tmp_root, "d", name), "w") as fh:
        fh.write(HEADER + "\n1,m,2,0,no,x,3\n")
    m = list_files(spark, LandingFolder("gs://b/land/", tmp_root), pattern="*.csv")
    assert [(r["rel_path"], r["file_name"]) for r in m.collect()] == [(f"d/{name}", name)]
    rows = SC.numbered_records(SC.scan_csv(spark, m, SC.CsvOptions(), ["age"]), m, ["age"]).collect()
    assert [(r["rel_path"], r["seq"], r["age"]) for r in rows] == [(f"d/{name}", 0, "1")]
