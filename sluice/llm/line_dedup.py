"""Drop lines that repeat, exactly or within a few edits, across a corpus.

Near repeats are found by a segment join. A line is cut into ``edits + 1`` segments; a line within
that many edits contains one of them unchanged, shifted by a few characters at most. So every
line is indexed by its segments and looked up by the substrings that could match a segment of a
line of each possible length. Candidates are verified by a banded bit-parallel edit distance.
"""

from __future__ import annotations

import string
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.minhash import bind
from sluice.llm.storage import materialize

MAX_EDITS = 2
MIN_CHARS = 24
#: A table of this many line ids takes under 100 MB in each executor.
BROADCAST_ROWS = 2_000_000
#: A segment that more lines than this share is looked up together with a second key.
HOT_LINES = 1000


def segment(length: Column, number: int, edits: int) -> tuple[Column, Column]:
    """Start (from 0) and length of a segment of a line cut as evenly as possible, longer ones last."""
    short, longer = F.floor(length / (edits + 1)), length % (edits + 1)
    extra = F.greatest(F.lit(0), number - (edits + 1 - longer))
    return (short * number + extra).cast("int"), (short + (F.lit(number) >= edits + 1 - longer).cast("int")).cast("int")


def probes(edits: int, least: int = 0) -> list[tuple[int, int, int]]:
    """(length difference, segment, shift) of every substring to look up.

    A matching segment can be shifted left or right only by edits before it, and the edits left
    for the rest must make up the difference in length.
    """
    found = []
    for less in range(least, edits + 1):
        for number in range(edits + 1):
            low = max(-number, less - (edits - number))
            high = min(number, less + (edits - number))
            found += [(less, number, shift) for shift in range(low, high + 1)]
    return found


def segment_key(line: Column, length: Column, number: int, shift: int, edits: int) -> Column:
    start, size = segment(length, number, edits)
    return F.xxhash64(length, F.lit(number), F.substring(line, start + shift + 1, size))


def within_edits(a: Column, b: Column, edits: int) -> Column:
    """Whether two texts are at most ``edits`` edits apart; ``a`` must not be the shorter one.

    The differences between neighbouring cells of the edit matrix, in a band around the diagonal,
    are bits of two numbers, so each character of ``b`` costs a few bit operations.
    """
    width = 2 * edits + 2
    ones = (1 << width) - 1
    top = 1 << (width - 1)
    inside = lambda x: F.bitwise_not(x).bitwiseAND(F.lit(ones))

    def run(pair: Column) -> Column:
        x, y = pair["x"], pair["y"]
        turn = F.size(x) - edits

        def step(s: Column, i: Column) -> Column:
            equal = lambda shift: F.when(F.get(x, i + shift) == F.get(y, i), top >> (edits - shift)).otherwise(0)
            same = equal(-edits)
            for shift in range(1 - edits, edits + 1):
                same = same + F.coalesce(equal(shift), F.lit(0))

            def second(m: Column) -> Column:
                vp, vn = s["vp"], s["vn"]
                d0 = ((m.bitwiseAND(vp) + vp).bitwiseAND(F.lit(ones))).bitwiseXOR(vp).bitwiseOR(m).bitwiseOR(vn)
                return bind(d0, lambda d: third(d, vp, vn))

            def third(d: Column, vp: Column, vn: Column) -> Column:
                return bind(F.struct(vn.bitwiseOR(inside(d.bitwiseOR(vp))).alias("hp"), d.bitwiseAND(vp).alias("hn"), F.shiftright(d, 1).alias("down"), d.alias("d")), last)

            def last(h: Column) -> Column:
                at = F.when(i >= turn, F.element_at(F.array(*[F.lit(top >> k) for k in range(1, edits + 2)]), F.greatest(i - turn, F.lit(0)) + 1))
                on = lambda word, bit: (word.bitwiseAND(bit) != 0).cast("int")
                more = F.when(i < turn, 1 - on(h["d"], F.lit(top))).otherwise(on(h["hp"], at) - on(h["hn"], at))
                return F.struct(
                    h["hn"].bitwiseOR(inside(h["down"].bitwiseOR(h["hp"]))).alias("vp"), h["down"].bitwiseAND(h["hp"]).alias("vn"), (s["dist"] + more).alias("dist")
                )

            return bind(same, second)

        start = F.struct(F.lit(ones ^ (ones >> (edits + 1))).alias("vp"), F.lit(0).alias("vn"), F.lit(edits).alias("dist"))
        return F.aggregate(F.sequence(F.lit(0), F.size(y) - 1), start, step)["dist"]

    a, b = without_common_ends(a, b)
    letters = lambda t: F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, ""))
    short = F.length(a) <= edits
    banded = bind(F.struct(letters(a).alias("x"), letters(b).alias("y")), run)
    return (F.length(a) - F.length(b) <= edits) & F.when(short, True).when(F.length(b) == 0, F.length(a) <= edits).otherwise(banded <= edits)


def without_common_ends(a: Column, b: Column) -> tuple[Column, Column]:
    """Both texts without most of their common beginning and end, which no edit needs to touch."""
    pair = F.struct(a.alias("a"), b.alias("b"))
    sizes = F.array(*[F.lit(1 << k) for k in range(14, 2, -1)])

    def cut(p: Column, n: Column) -> Column:
        head = (F.length(p["b"]) > n) & (F.substring(p["a"], F.lit(1), n) == F.substring(p["b"], F.lit(1), n))
        rest = lambda t: F.when(head, F.substring(t, n + 1, F.length(t))).otherwise(t)
        return bind(F.struct(rest(p["a"]).alias("a"), rest(p["b"]).alias("b")), lambda q: tail(q, n))

    def tail(p: Column, n: Column) -> Column:
        same = (F.length(p["b"]) > n) & (F.right(p["a"], n) == F.right(p["b"], n))
        rest = lambda t: F.when(same, F.substring(t, F.lit(1), F.length(t) - n)).otherwise(t)
        return F.struct(rest(p["a"]).alias("a"), rest(p["b"]).alias("b"))

    both = F.aggregate(sizes, pair, cut)
    return both["a"], both["b"]


def characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), F.lit(0))


def character_counts(text: Column) -> Column:
    """How often each letter from a to z, each digit and each of 8 groups of other characters occurs.

    One edit changes the counts by two at most.
    """
    single = [F.length(text) - F.length(F.replace(text, F.lit(c))) for c in string.ascii_lowercase + string.digits]
    groups = F.transform(characters(F.regexp_replace(text, "[a-z0-9]+", "")), lambda c: F.ascii(c) % 8)
    members = lambda g, k: F.size(F.filter(g, lambda x: x == k))
    return F.concat(F.array(*single), bind(groups, lambda g: F.array(*[members(g, k) for k in range(8)])))


def second_keys(text: Column, looked_up: list[tuple[int, int, int]], edits: int) -> Column:
    """Keys of which lines within ``edits`` edits share at least one, for lines that have a segment in common.

    Each joins a segment of the line's digits, which are within as many edits themselves, to all
    characters of one of ``2 * edits + 1`` classes in their order: an edit touches two classes at
    most, so one stays as it is. Lines that differ in numbers or in words seldom share a key.
    """
    classes = 2 * edits + 1
    segments = bind(F.regexp_replace(text, "[^0-9]+", ""), lambda d: F.array(*[segment_key(d, F.length(d) - less, i, shift, edits) for less, i, shift in looked_up]))
    in_class = lambda chars, k: F.xxhash64(F.lit(k), F.array_join(F.filter(chars, lambda c: F.ascii(c) % classes == k), ""))
    orders = bind(characters(text), lambda chars: F.array(*[in_class(chars, k) for k in range(classes)]))
    both = F.struct(segments.alias("s"), orders.alias("o"))
    return bind(both, lambda x: F.array_distinct(F.flatten(F.transform(x["s"], lambda s: F.transform(x["o"], lambda o: F.xxhash64(s, o))))))


def near_lines(lines: DataFrame, firsts: DataFrame, edits: int) -> DataFrame:
    """``line`` of every distinct line that has a line at most ``edits`` edits away which occurs earlier.

    ``lines`` has ``line`` (a hash) and ``text`` for every line; ``firsts`` has ``line`` and
    ``first``, its first place. Only lines that share a key with another line are looked at
    further, and only pairs with nearly equal character counts are listed at all, so the many
    versions of a passage that differ by whole words make no list of all their pairs. Lines that
    share a very common segment are not even compared unless they share a second key.
    """
    n, looked_up = F.length("text"), probes(edits)
    keys = [segment_key(F.col("text"), n - less, i, shift, edits).alias(f"k{k}") for k, (less, i, shift) in enumerate(looked_up)]
    distinct = lines.select("line", *keys).groupBy("line").agg(*[F.first(f"k{k}").alias(f"k{k}") for k in range(len(keys))])
    own = [f"k{k}" for k, (less, _, shift) in enumerate(looked_up) if less == shift == 0]
    own = distinct.select(F.col("line").alias("b"), F.explode(F.array(*own)).alias("key"))
    wanted = distinct.select(F.col("line").alias("a"), F.explode(F.array(*[f"k{k}" for k in range(len(keys))])).alias("key"))
    hits = materialize(wanted.join(own, (wanted["key"] == own["key"]) & (F.col("a") != F.col("b")), "left_semi"), "hits")
    targets = materialize(own.join(hits, "key", "left_semi"), "targets")
    ids = materialize(hits.select(F.col("a").alias("line")).unionByName(targets.select(F.col("b").alias("line"))).distinct(), "ids")
    if ids.count() <= BROADCAST_ROWS:
        ids = F.broadcast(ids)
    texts = lines.select("line", "text").join(ids, "line").dropDuplicates(["line"])
    texts = materialize(texts.withColumn("letters", character_counts(F.col("text"))), "texts")
    a, b = texts.select(F.col("line").alias("a"), F.col("letters").alias("p")), texts.select(F.col("line").alias("b"), F.col("letters").alias("q"))
    apart = F.aggregate(F.zip_with("p", "q", lambda x, y: F.abs(x - y)), F.lit(0), lambda x, y: x + y)
    close = lambda h, t, *keys: h.join(t, reduce(and_, [h[k] == t[k] for k in keys]) & (F.col("a") != F.col("b")) & (apart <= 2 * edits)).select("a", "b")
    hot = materialize(targets.groupBy("key").count().filter(F.col("count") > HOT_LINES).select("key"), "hot")
    if hot.isEmpty():
        pairs = close(hits.join(a, "a"), targets.join(b, "b"), "key")
    else:
        pairs = close(hits.join(hot, "key", "left_anti").join(a, "a"), targets.join(hot, "key", "left_anti").join(b, "b"), "key")
        keyed = lambda side, name, looked_up: side.join(hot, "key", "left_semi").join(
            texts.select(F.col("line").alias(name), F.col("letters").alias("p" if name == "a" else "q"), second_keys(F.col("text"), looked_up, edits).alias("seconds")), name
        ).withColumn("second", F.explode("seconds")).drop("seconds")
        own = [(0, i, 0) for i in range(edits + 1)]
        pairs = pairs.unionByName(close(keyed(hits, "a", probes(edits, -edits)), keyed(targets, "b", own), "key", "second"))
    pairs = materialize(pairs.distinct(), "pairs")
    a, b = texts.select(F.col("line").alias("a"), F.col("text").alias("x")), texts.select(F.col("line").alias("b"), F.col("text").alias("y"))
    near = materialize(pairs.join(a, "a").join(b, "b").filter(within_edits(F.col("x"), F.col("y"), edits)).select("a", "b"), "near")
    a, b = firsts.select(F.col("line").alias("a"), F.col("first").alias("at_a")), firsts.select(F.col("line").alias("b"), F.col("first").alias("at_b"))
    return near.join(a, "a").join(b, "b").select(F.when(F.col("at_a") > F.col("at_b"), F.col("a")).otherwise(F.col("b")).alias("line")).distinct()


def dedup_lines(docs: DataFrame, edits: int = MAX_EDITS, min_chars: int = MIN_CHARS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc`` (the whole input row), ``text`` without repeated lines, ``n_lines``, ``n_repeated`` and ``n_near``.

    Of equal lines the first stays, by id and then by place in the text. A line also goes, wherever
    it occurs, if a line that occurs earlier is at most ``edits`` edits away. Lines under
    ``min_chars`` characters (at least 4 per segment) always stay, so blank lines and short
    remarks keep their places. Null texts stay null with 0 lines. Rows that repeat an id and its
    text are treated alike. Every input row is returned, even with nothing left of its text.
    """
    min_chars = max(min_chars, 4 * (edits + 1))
    key = F.xxhash64(F.col("doc")[id_col], F.col("doc")[text_col])
    rows = docs.select(F.struct("*").alias("doc")).withColumn("key", key)
    split = F.split(F.col("doc")[text_col], "\n")
    lines = rows.select("key", F.col("doc")[id_col].alias("id"), F.posexplode(split).alias("place", "text")).filter(F.length("text") >= min_chars)
    lines = lines.withColumn("line", F.xxhash64("text"))

    first = F.struct(F.col("id").isNull().alias("unknown"), "id", "key", "place")
    places = materialize(lines.select("line", first.alias("at")), "places")
    firsts = materialize(places.groupBy("line").agg(F.min("at").alias("first")), "firsts")
    near = near_lines(lines, firsts, edits)

    judged = places.join(firsts, "line").join(near.withColumn("near", F.lit(True)), "line", "left")
    repeated = ~F.col("at").eqNullSafe(F.col("first"))
    dropped = judged.filter(repeated | F.col("near")).groupBy("at.key").agg(
        F.collect_set("at.place").alias("places"), F.countDistinct(F.when(F.coalesce("near", F.lit(False)), F.col("at.place"))).alias("near")
    )
    kept = lambda all_lines, places: F.transform(F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), places), lambda i: F.get(all_lines, i))
    text = F.when(F.col("places").isNull(), F.col("doc")[text_col]).otherwise(F.array_join(bind(split, lambda s: kept(s, F.col("places"))), "\n"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    near_count = count(F.col("near"))
    return rows.join(dropped, "key", "left").select(
        "doc", text.alias("text"), count(F.when(split.isNotNull(), F.size(split))).alias("n_lines"), (count(F.when(F.col("places").isNotNull(), F.size("places"))) - near_count).alias("n_repeated"), near_count.alias("n_near")
    )
