import fnmatch

import pytest
from pyspark.sql import functions as F

from sluice.functions import files as FF

NAMES = ["a.csv", "A.CSV", "insurance_chunk_1.csv", "insurance_chunk_10.csv", "x.json", "x.jsonl", ".hidden.csv", "b[1].csv"]


@pytest.mark.parametrize("glob", ["*", "*.csv", "*.json*", "insurance_chunk_?.csv", "[ab].csv"])
def test_glob_matches_like_fnmatch(spark, glob):
    df = spark.createDataFrame([(n,) for n in NAMES], "name string")
    got = {r[0] for r in df.filter(FF.matches_glob(F.col("name"), glob)).collect()}
    assert got == {n for n in NAMES if fnmatch.fnmatchcase(n, glob)}


def test_format_rules(spark):
    rows = [
        ("a.csv", "00000000", None, "csv", "suffix"),
        ("a.TSV", "00000000", None, "csv", "suffix"),
        ("a.ndjson", "00000000", None, "json", "suffix"),
        ("a.pq", "00000000", None, "parquet", "suffix"),
        ("noext", "50415231", None, "parquet", "content"),
        ("noext", "20207B22", None, "json", "content"),
        ("noext", "EFBBBF7B", None, "csv", "content"),  # JSON after a byte-order mark is not sniffed
        (".csv", "5B000000", None, "json", "content"),  # a leading dot is not a suffix
        ("a.txt", "00000000", " CSV ", "csv", "override"),
        ("a.csv", "00000000", "xml", None, "invalid_override"),
    ]
    df = spark.createDataFrame(rows, "name string, magic string, ov string, fmt string, reason string")
    fmt, reason = FF.resolved_format(F.col("ov"), F.col("name"), F.col("magic"))
    for r in df.select("fmt", "reason", fmt.alias("f"), reason.alias("r")).collect():
        assert (r["f"], r["r"]) == (r["fmt"], r["reason"])


def test_split_delimited_honours_quotes(spark):
    df = spark.createDataFrame([('a,"b,c","d ""q"" e",',)], "line string")
    assert df.select(FF.split_delimited(F.col("line"), ",")).first()[0] == ["a", "b,c", 'd "q" e', ""]


def test_first_line_skips_blank_lines(spark):
    df = spark.createDataFrame([(bytearray(b"\n  \r\nid,name\r\n1,x\n"),)], "content binary")
    assert df.select(FF.first_line(F.col("content"))).first()[0] == "id,name"
