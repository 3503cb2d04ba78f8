"""Document fingerprints by one-permutation MinHash, as column expressions.

Each word shingle is hashed once. Its hash picks a bin and competes for the bin's minimum. An
empty bin borrows from a full one found by a fixed random walk of its own, so equal sets borrow
alike. Only the low bits of each bin are stored; the likeness of two fingerprints is their share
of equal bins, corrected for bins that are equal by chance.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.storage import materialize

BINS = 256
BIN_SHIFT = 56
STORED_BITS = 4
SHINGLE_WORDS = 5
WALK = 6
ROWS_PER_RANGE = 4_000


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def shingle_hashes(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """A hash for each run of ``words`` words; a shorter text is one shingle, an empty one has none."""

    def hashed(w: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.size(w) - words), lambda i: F.xxhash64(*[F.get(w, i + j) for j in range(words)]))
        return F.when(F.size(w) >= words, runs).when(F.size(w) > 0, F.array(F.xxhash64(w))).otherwise(F.array().cast("array<bigint>"))

    return bind(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), ""), hashed)


def _bin(h: Column) -> Column:
    return F.shiftright(h, BIN_SHIFT) + BINS // 2


def _bins(lowest: Column) -> Column:
    """All bins in order, null where empty, from the sorted minima of the full ones."""
    gap = lambda x, i: _bin(F.coalesce(F.get(lowest, i + 1), F.lit((1 << 63) - 1))) - _bin(x) - F.when(i + 1 < F.size(lowest), 1).otherwise(0)
    empty = lambda n: F.array_repeat(F.lit(None).cast("bigint"), n.cast("int"))
    return F.concat(empty(_bin(F.get(lowest, F.lit(0)))), F.flatten(F.transform(lowest, lambda x, i: F.concat(F.array(x), empty(gap(x, i))))))


def _fill(lowest: Column, bins: Column) -> Column:
    """Each empty bin takes the first full bin of its walk; a walk that stays empty goes on to the full bin with its lowest hash."""

    def borrow(x: Column, i: Column) -> Column:
        steps = [F.get(bins, F.pmod(F.xxhash64(i, F.lit(step)), F.lit(BINS)).cast("int")) for step in range(WALK)]
        rest = F.array_min(F.transform(lowest, lambda y: F.struct(F.xxhash64(i, _bin(y)).alias("h"), y.alias("y"))))["y"]
        return F.coalesce(x, *steps, rest)

    return F.transform(bins, borrow)


def fingerprint(text: Column) -> Column:
    """The packed fingerprint of a text as hex digits, one per bin; equal texts have equal ones.

    Null and empty texts get zeros.
    """
    # Hashed once more with its bin, so that bins that borrowed one value don't agree by chance together.
    digit = lambda x, i: F.substring(F.lit("0123456789abcdef"), F.pmod(F.xxhash64(x, i), F.lit(1 << STORED_BITS)).cast("int") + 1, F.lit(1))
    first_of_bin = lambda s: F.filter(s, lambda x, i: (i == 0) | (F.shiftright(x, BIN_SHIFT) != F.shiftright(F.get(s, i - 1), BIN_SHIFT)))
    lowest = bind(F.sort_array(shingle_hashes(text)), first_of_bin)
    packed = lambda m: F.array_join(F.transform(bind(_bins(m), lambda b: _fill(m, b)), digit), "")
    return bind(lowest, lambda m: F.when(F.size(m) > 0, packed(m)).otherwise("0" * BINS))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles (0 to 1) of two fingerprints."""
    equal = F.size(F.filter(F.sequence(F.lit(1), F.lit(BINS)), lambda i: F.substring(a, i, F.lit(1)) == F.substring(b, i, F.lit(1))))
    chance = 1 / (1 << STORED_BITS)
    return F.greatest(F.lit(0.0), (equal / BINS - chance) / (1 - chance))


def with_next(docs: DataFrame, id_col: str, text_col: str, derive: Callable[[DataFrame], DataFrame], columns: list[str]) -> DataFrame:
    """Apply ``derive`` and add ``next``, a struct of ``columns`` of the row that follows by descending id; the first follows the last.

    Rows are dealt to ranges of ids, so each row moves once; only the first row of each range is
    looked up again for the range before it. Ids must be whole numbers; null ids come last.
    """
    n, low, high = docs.agg(F.count("*"), F.min(id_col), F.max(id_col)).first()
    width = max(1, ((high or 0) - (low or 0) + 1) * ROWS_PER_RANGE // max(n, 1))
    docs = docs.withColumns({"__range": F.coalesce(F.floor((F.col(id_col) - F.lit(low or 0)) / width), F.lit(-1)), "__tie": F.xxhash64(text_col)})
    order = F.struct(F.col(id_col).isNotNull().alias("known"), F.col(id_col).alias("id"), F.col("__tie").alias("tie"))
    heads = docs.groupBy("__range").agg(F.max(order).alias("head"))
    by_range = Window.orderBy(F.col("__range").desc())
    around = by_range.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    follows = heads.select("__range", F.coalesce(F.lead("head").over(by_range), F.first("head").over(around)).alias("head"))
    follows = materialize(follows, "heads")
    texts = docs.alias("d").join(follows.alias("f"), F.col("d." + id_col).eqNullSafe(F.col("f.head.id")) & (F.col("d.__tie") == F.col("f.head.tie")))
    texts = materialize(texts.select("f.__range", "d." + id_col, "d." + text_col).dropDuplicates(["__range"]), "heads")
    texts = derive(texts).select("__range", F.struct(*columns).alias("__after"))
    inside = Window.partitionBy("__range").orderBy(F.col(id_col).desc_nulls_last(), F.col("__tie").desc())
    led = derive(docs).withColumn("next", F.lead(F.struct(*columns)).over(inside))
    return led.join(texts, "__range", "left").withColumn("next", F.coalesce("next", "__after")).drop("__range", "__tie", "__after")


def fingerprints_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of all texts and of edited texts, with their likeness.

    The edited text replaces the last half of a text's characters by the first as many of the
    next text by descending id. Returns ``id_col``, ``n_chars``, ``edited`` (the text),
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next`` for every row. Null
    texts count as empty; two empty texts are alike. Rows that repeat an id follow each other in
    a fixed order; other columns are dropped.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = with_next(rows, "id", "text", lambda r: r.withColumn("fingerprint", fingerprint(F.col("text"))), ["text", "fingerprint"])
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next.text", F.lit(1), half))
    rows = rows.select("id", n.cast("long").alias("n_chars"), edited.alias("edited"), "fingerprint", F.col("next.fingerprint").alias("next_fingerprint"))
    rows = rows.withColumn("edited_fingerprint", fingerprint(F.col("edited")))
    return rows.select(
        F.col("id").alias(id_col),
        "n_chars",
        "edited",
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
