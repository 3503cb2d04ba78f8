"""Merkle proofs against a tree built in plain Python."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from sluice.llm import manifest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    """The root and, for each node, its siblings on the left and right of every level."""
    proofs, level, width = [[] for _ in nodes], nodes, 1
    while len(level) > 1:
        for i, proof in enumerate(proofs):
            at = i // width
            run = level[at // 8 * 8 :][:8]
            proof += ["".join(run[: at % 8]), "".join(run[at % 8 + 1 :])]
        level, width = [digest(*level[i : i + 8]) for i in range(0, len(level), 8)], width * 8
    return level[0], proofs


def plain_manifest(rows):
    written = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    parts = defaultdict(list)
    for i, part, text in rows:
        parts[part].append((i is not None, i or 0, digest(written(i), written(part), written(text))))
    order = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    trees = {p: climb([leaf for *_, leaf in sorted(parts[p])]) for p in order}
    root, above = climb([trees[p][0] for p in order])
    for p, upper in zip(order, above):
        for (known, i, leaf), proof in zip(sorted(parts[p]), trees[p][1]):
            yield i if known else None, leaf, trees[p][0], root, proof + upper


@pytest.mark.parametrize("height", [1, 2, 4])
def test_proofs_equal_a_plain_tree(spark, height):
    rows = [(i * 7 % 1201, "en", f"text {i}") for i in range(1201)]
    rows += [(i, "", "é" * i) for i in range(64)] + [(i, "zé", None) for i in range(9)] + [(5, None, "x"), (None, None, "y"), (None, None, "y"), (None, "fr", ""), (1, "\U0001f642", "a"), (2, "～", "b")]
    rows += [(i, f"part {i}", "one of many parts") for i in range(70)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").selectExpr("*", "'x' AS tree", "1 AS at", "1 AS root", "1 AS id")
    got = manifest.manifest(docs, ["doc_id", "lang", "text"], "lang", height=height)
    assert sorted(map(str, plain_manifest(rows))) == sorted(str(tuple(r)) for r in got.collect())
    assert got.filter(manifest.fold(F.col("leaf"), F.col("proof")) != F.col("root")).count() == 0


def test_changed_rows_do_not_fold_to_the_root(spark):
    docs = spark.createDataFrame([(i, "en", str(i)) for i in range(100)], "doc_id long, lang string, text string")
    docs = docs.withColumn("received", manifest.leaf_hash(F.col("doc_id"), F.when(F.col("doc_id") == 42, "?").otherwise(F.col("text"))))
    got = manifest.manifest(docs, ["doc_id", "text"], "lang", keep=("received",))
    assert [r.doc_id for r in got.filter(manifest.fold(F.col("received"), F.col("proof")) != F.col("root")).collect()] == [42]


def test_one_row_and_no_rows(spark):
    docs = spark.createDataFrame([(1, None, None)], "doc_id long, lang string, text string")
    row = manifest.manifest(docs, ["doc_id", "text"], "lang").first()
    assert row.leaf == row.subroot == row.root == digest("1:1-") and row.proof == []
    assert manifest.manifest(docs.limit(0), ["doc_id", "text"], "lang").count() == 0
