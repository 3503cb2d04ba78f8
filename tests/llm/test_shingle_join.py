"""The similarity join against a comparison of all pairs, on texts made up here."""

import random

import numpy as np
import pyarrow as pa

from sluice.llm import shingle_join

WORDS = "amber boat cedar delta ember fjord grove heron inlet jetty kelp lagoon moss north otter pine".split()


def plain_sets(texts, words=5):
    cut = [(t or "").encode().lower().split() for t in texts]
    return [{tuple(w[i : i + words]) for i in range(max(len(w) - words + 1, min(len(w), 1)))} for w in cut]


def plain_groups(sets, percent=80):
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and len(a & sets[j]) * 100 >= len(a | sets[j]) * percent and group[i] != group[j]:
                old = group[i]
                group = [group[j] if g == old else g for g in group]
    return group


def texts(rng):
    """Unlike texts, a passage many share, groups of near copies around the limit, and odd rows."""
    words = lambda n: [rng.choice(WORDS) + rng.choice(["", "s", "-a", "-b", "-c"]) for _ in range(n)]
    shared = words(60)
    found = [" ".join(words(rng.randrange(1, 30)) + shared) for _ in range(60)]
    for size in (12, 40, 80, 150):
        origin = words(size)
        for _ in range(25):
            copy = list(origin)
            for _ in range(rng.randrange(0, 1 + size // 25)):
                copy[rng.randrange(size)] = "edit" + str(rng.randrange(10**6))
            found.append(rng.choice([" ", "\n"]).join(copy))
    return found + [None, "", " \t\n", "One two", "one TWO", "one two three", "a\xa0b c d e f", "a " * 9, "É é É é É é", "é é é é é é", " ".join(words(30_000))]


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rows = list(enumerate(texts(random.Random(5))))
    rows += [(7, rows[70][1]), (7, rows[70][1]), (None, rows[80][1]), (None, None), (None, "alone here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS id", "1 AS node", "1 AS component", "1 AS row")
    got = shingle_join.like_groups(docs).collect()
    sets = plain_sets([t for _, t in rows])
    groups = plain_groups(sets)
    lowest = {g: min((i for (i, _), h in zip(rows, groups) if h == g and i is not None), default=None) for g in groups}
    assert len(set(groups)) > 80
    want = [(i, len(s), lowest[g]) for (i, _), s, g in zip(rows, sets, groups)]
    assert sorted(map(str, want)) == sorted(str(tuple(r)) for r in got)


def test_large_groups_are_compared_block_by_block(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK_ENTRIES", 500)
    rows = list(enumerate(texts(random.Random(6))))
    got = {r.doc_id: r.component_id for r in shingle_join.like_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    groups = plain_groups(plain_sets([t for _, t in rows]))
    assert got == {i: groups.index(g) for i, g in enumerate(groups)}


def test_groups_of_unlike_members():
    """Chains that hang together only through members far apart, and two groups that share much."""
    rng = np.random.default_rng(3)
    for _ in range(30):
        origin = rng.integers(1, 1 << 62, 40)
        sets = [np.unique(np.r_[origin[i // 3 :], rng.integers(1, 1 << 62, i % 7)]).astype(np.uint64) for i in range(40)]
        found = shingle_join.links_among(sets, 80).tolist()
        want = plain_groups([set(s.tolist()) for s in sets])
        assert [found.index(g) for g in found] == [want.index(g) for g in want]


def test_filter_keeps_all_wanted_rows_and_few_others(spark):
    rows = spark.range(20_000).selectExpr("id", "xxhash64(id) AS row", "'text' AS text")
    found = {r.id for r in shingle_join.likely_in(rows, rows.filter("id % 50 = 0")).collect()}
    assert set(range(0, 20_000, 50)) <= found and len(found) < 420


def test_no_rows(spark):
    assert shingle_join.like_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_columns_are_counted_across_batches(monkeypatch):
    monkeypatch.setattr(shingle_join, "MOST_COMMON", 6)
    rng = random.Random(2)
    for _ in range(300):
        shingles = sorted(rng.choice(range(8)) for _ in range(rng.randrange(0, 40)))
        rows = [(s, i, 1) for i, s in enumerate(shingles)]
        cuts = [0, *sorted(rng.sample(range(len(rows) + 1), min(3, len(rows)))), len(rows)]
        batches = [pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows[a:b]], pa.int64()) for k in range(3)], ["shingle", "node", "least"]) for a, b in zip(cuts, cuts[1:])]
        got = [tuple(r.values()) for batch in shingle_join._shared(iter(batches)) for r in batch.to_pylist()]
        assert got == [(*r, min(shingles.count(r[0]), 6)) for r in rows if shingles.count(r[0]) > 1]


def test_like_sets_meet_in_the_sample():
    rng = np.random.default_rng(4)
    for _ in range(3000):
        n = int(rng.integers(1, 30))
        one = np.unique(rng.integers(0, 1 << 62, n).astype(np.uint64))
        two = np.unique(np.r_[one[rng.random(len(one)) < 0.9], rng.integers(0, 1 << 62, n // 8).astype(np.uint64)])
        common = len(np.intersect1d(one, two))
        if common * 100 >= (len(one) + len(two) - common) * 80:
            (a, least_a), (b, least_b) = shingle_join.sampled(one, 80), shingle_join.sampled(two, 80)
            assert len(np.intersect1d(a, b)) >= max(least_a, least_b) > 0
