"""Loads of files whose column names repeat, clash or hold odd characters (all made up here)."""

import dataclasses
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sluice.operators import scan as SC
from sluice.operators.columns import recorded_names
from sluice.plans import ingest as IG


def put(root, name, data):
    os.makedirs(root, exist_ok=True)
    with open(os.path.join(root, name), "wb") as fh:
        fh.write(data if isinstance(data, bytes) else data.encode())


def job(root, **options):
    return dataclasses.replace(IG.JobSpec("odd_raw", "odd", f"{root}/landing", "bronze_odd", f"{root}/tables/odd/"), **options)


def load(spark, root, **options):
    """Load the landing folder; the table's rows as (file name, {stored name: value}), nulls left out."""
    result = IG.run_job(spark, job(root, **options))
    table = IG.read_table(spark, f"{root}/tables/odd/")
    rows = []
    for r in table.orderBy("_source_file_name", "_record_seq").collect():
        values = {k: v for k, v in r.asDict().items() if v is not None}
        own = {k: v for k, v in values.items() if k not in IG.LN.TABLE_LINEAGE}
        assert len(values) - len(own) == len(IG.LN.TABLE_LINEAGE)
        rows.append((values["_source_file_name"], own))
    return rows, result.counters()


@pytest.mark.parametrize("name", ["row_id", "file_name", "seq", "_corrupt_record"])
def test_working_names_are_free_for_data(spark, tmp_root, name):
    put(f"{tmp_root}/landing", "a.csv", f"id,{name}\n1,70\n2,80\n")
    put(f"{tmp_root}/landing", "b.jsonl", f'{{"id": 3, "{name}": "x"}}\n')
    rows, _ = load(spark, tmp_root)
    assert [sorted(v.values()) for _, v in rows] == [["1", "70"], ["2", "80"], ["3", "x"]]
    assert len({tuple(sorted(v)) for _, v in rows}) == 1


def test_repeated_and_respelled_headers_keep_every_value(spark, tmp_root):
    put(f"{tmp_root}/landing", "a.csv", "id,name,name\n1,x,y\n")
    put(f"{tmp_root}/landing", "b.csv", "ID,Name\n2,z\n")
    rows, _ = load(spark, tmp_root)
    assert [list(v.values()) for _, v in rows] == [["1", "x", "y"], ["2", "z"]]
    assert list(rows[1][1]) == list(rows[0][1])[:2]  # respelled names share a column


def test_names_stay_the_same_in_later_runs(spark, tmp_root):
    put(f"{tmp_root}/landing", "a.jsonl", '{"id": 1, "ID": 2, "a.b": 3}\n')
    (first,), _ = load(spark, tmp_root)
    put(f"{tmp_root}/landing", "b.jsonl", '{"ID": 5, "a.b": 6, "a_b": 7}\n')
    pq.write_table(pa.table({"a.b": [8], "a_b": [9], "_run_id": ["r"]}), f"{tmp_root}/landing/c.parquet")
    rows, _ = load(spark, tmp_root)
    stored = {v: k for k, v in first[1].items()}
    assert sorted(stored) == ["1", "2", "3"]
    by_value = {v: k for _, r in rows for k, v in r.items()}
    assert (by_value["5"], by_value["6"], by_value["8"]) == (stored["2"], stored["3"], stored["3"])
    assert by_value["7"] == by_value["9"] != stored["3"]
    recorded = {(r["source_name"], r["stored_name"]) for r in recorded_names(spark, f"{tmp_root}/tables/column_names/bronze_odd/").collect()}
    assert {("id", stored["1"]), ("ID", stored["2"]), ("a.b", stored["3"]), ("_run_id", by_value["r"])} <= recorded


def test_header_is_read_in_the_encoding_of_the_job(spark, tmp_root):
    put(f"{tmp_root}/landing", "a.csv", "id,prénom\n1,Zoé\n".encode("latin-1"))
    rows, _ = load(spark, tmp_root, csv=SC.CsvOptions(encoding="latin-1"))
    assert rows == [("a.csv", {"id": "1", "prénom": "Zoé"})]


def test_very_long_header(spark, tmp_root):
    wide = [f"{'long_' * 60}{i}" for i in range(250)]  # 75 KB
    put(f"{tmp_root}/landing", "a.csv", ",".join(wide) + "\n" + ",".join(map(str, range(250))) + "\n")
    rows, counters = load(spark, tmp_root)
    assert counters["corrupt_rows"] == 0 and rows[0][1] == {n: str(i) for i, n in enumerate(wide)}


def test_json_lines_that_are_not_one_object_are_set_aside_whole(spark, tmp_root):
    bad = ['{"id":1}{"id":2}', '{"id":3} junk', '[{"id":4},{"id":5}]', '{"id":6}] [7', '{"id":8},"b":0} x', '{"id":9},', "7", "null", '{"id":'][::-1]
    good = ['{"id":10}', ' {"id": [1, 2.50] } ', '{"id":"]"}', "{}"]
    put(f"{tmp_root}/landing", "a.jsonl", "\n".join([*bad, "", *good]) + "\n")
    rows, counters = load(spark, tmp_root)
    assert [r.get("id") for _, r in rows] == ["10", "[1,2.50]", "]", None]
    assert counters["corrupt_rows"] == len(bad)
    aside = IG.read_table(spark, f"{tmp_root}/tables/bronze_corrupt/bronze_odd/")
    assert sorted(r[0] for r in aside.select("_corrupt_record").collect()) == sorted(bad)


def test_json_file_with_a_second_document_is_set_aside_whole(spark, tmp_root):
    put(f"{tmp_root}/landing", "a.json", '{"id": 1}\n{"id": 2}\n')
    put(f"{tmp_root}/landing", "b.json", '[{"id": 3,\n "v": {"k": 1.50}},\n {"id": 4}]\n')
    put(f"{tmp_root}/landing", "c.json", '\n{"id":\n 5}')
    put(f"{tmp_root}/landing", "d.json", "[]")
    rows, counters = load(spark, tmp_root, json=SC.JsonOptions(multiline=True))
    assert [(f, r["id"]) for f, r in rows] == [("b.json", "3"), ("b.json", "4"), ("c.json", "5")]
    assert rows[0][1]["v"] == '{"k":1.50}' and counters["corrupt_rows"] == 1


def test_rewritten_file_of_equal_size_and_time_loads_again(spark, tmp_root):
    put(f"{tmp_root}/landing", "a.csv", "id\n1\n")
    os.utime(f"{tmp_root}/landing/a.csv", (1_700_000_000, 1_700_000_000))
    load(spark, tmp_root)
    put(f"{tmp_root}/landing", "a.csv", "id\n2\n")
    os.utime(f"{tmp_root}/landing/a.csv", (1_700_000_000, 1_700_000_000))
    rows, _ = load(spark, tmp_root)
    assert sorted(r["id"] for _, r in rows) == ["1", "2"]
