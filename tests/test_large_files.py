"""Files too large for one value, stood in for by small ones."""

import os
import random

import pytest
from pyspark.sql import functions as F

from sluice.sources import landing
from sluice.sources.landing import LandingFolder, list_files

# Made-up contents: byte-order marks, any line end, blank first lines, no line at all, and bytes that are no text.
CONTENTS = {
    "plain.csv": b"id,name\n1,a\n2,b\n",
    "open.csv": b"id,name\n1,a\n2,b",
    "marked.csv": b"\xef\xbb\xbfid,name\r\n1,a\r\n",
    "marked-open.json": b'\xef\xbb\xbf{"a": 1}',
    "blank.csv": b"\n \n\r\nid\n1\n\n\n",
    "breaks.txt": b"\n\n\n\n",
    "one.txt": b"\n",
    "bytes.bin": random.Random(1).randbytes(300_000),
    "long.csv": b"x" * 400_000 + b"\n1",
}


def test_large_files_get_the_same_manifest(spark, tmp_root, monkeypatch):
    for name, content in CONTENTS.items():
        with open(f"{tmp_root}/{name}", "wb") as out:
            out.write(content)
    spark.range(1000).selectExpr("id", "CAST(id AS STRING) AS name").coalesce(1).write.parquet(f"{tmp_root}/table")
    folder = LandingFolder(tmp_root)
    rows = lambda: {r.rel_path: r for r in list_files(spark, folder, footers=True).collect()}
    want = rows()
    assert len(want) == len(CONTENTS) + 1
    monkeypatch.setattr(landing, "ONE_VALUE_BYTES", 0)
    got = rows()
    assert got == want


def test_large_and_small_files_meet_in_one_manifest(spark, tmp_root, monkeypatch):
    for size in (10, 2000, 3000):
        with open(f"{tmp_root}/{size}.csv", "w") as out:
            out.write("a,b\n" * (size // 4))
    want = list_files(spark, LandingFolder(tmp_root)).select("rel_path", "content_hash")
    want = sorted(want.collect())
    monkeypatch.setattr(landing, "ONE_VALUE_BYTES", 1000)
    got = list_files(spark, LandingFolder(tmp_root), with_content=True)
    assert sorted(got.select("rel_path", "content_hash").collect()) == want
    assert got.filter(F.col("content").isNull()).count() == 2


def test_large_compressed_files_are_refused(spark, tmp_root, monkeypatch):
    import gzip

    with gzip.open(os.path.join(tmp_root, "a.csv.gz"), "wb") as out:
        out.write(b"a,b\n" * 1000)
    monkeypatch.setattr(landing, "ONE_VALUE_BYTES", 10)
    with pytest.raises(Exception, match="compressed files of this size"):
        list_files(spark, LandingFolder(tmp_root)).collect()
