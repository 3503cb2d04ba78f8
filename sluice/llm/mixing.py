"""Mix sources to target weights by capped water-filling.

Every source gets its weight's share of a total, but no more than a few epochs of itself;
what a small source cannot take is shared again among the others. Whole epochs are plain
repetitions. The last, fractional epoch takes documents in a seeded random order until the
target is met as nearly as whole documents allow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.storage import materialize

WORD = r"[^\x20\x09-\x0D]+"
CELL_BITS = 12


def word_count(text: Column) -> Column:
    """Number of words, split at ASCII white space; 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def draw_order(id_value: Column, seed: int) -> Column:
    """A seeded random place of a document in its source's order, 0 to 2^40 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_value), 24)


def cycled_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """``source`` and ``weight``: the given weights in turn, by the sources' code-point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    return sources.select("source").distinct().select("source", weight.alias("weight"))


def water_fill(sources: DataFrame, max_epochs: float) -> DataFrame:
    """Add ``target`` to ``source, size, weight``: shares of the sum of sizes, capped at ``max_epochs`` sizes.

    Each pass clamps the sources that their share would take over the cap and shares the rest
    by weight among the others, until no source is above its cap. Only the level (the target
    per unit of weight) goes through the driver.
    """
    cap = F.col("size") * F.lit(float(max_epochs))
    level = 0.0
    while True:
        clamped = (cap <= F.col("weight") * level) | (F.col("weight") <= 0)
        row = sources.agg(
            F.sum("size").alias("total"),
            F.sum(F.when(clamped & (F.col("weight") > 0), cap).otherwise(0.0)).alias("clamped"),
            F.sum(F.when(clamped, 0.0).otherwise(F.col("weight"))).alias("open"),
        ).first()
        if not row["open"]:
            break
        new = (row["total"] - row["clamped"]) / row["open"]
        if new <= level * (1 + 1e-12):
            break
        level = new
    return sources.withColumn("target", F.when(F.col("weight") > 0, F.least(cap, F.col("weight") * level)).otherwise(0.0))


def find_cuts(sizes: DataFrame, wanted: DataFrame) -> DataFrame:
    """For every ``source, want``, the last place of its order to take so that sizes add up to about ``want``.

    The order is narrowed cell by cell: sums per cell find the cell where the running sum
    passes the target, so no task ever sorts a whole source.
    """
    state = wanted.select("source", "want", F.lit(0).cast("long").alias("cell"))
    for shift in (40 - CELL_BITS, 40 - 2 * CELL_BITS, 0):
        here = sizes.alias("s").join(
            state.alias("w"),
            F.col("s.source").eqNullSafe(F.col("w.source")) & (F.shiftright("s.place", min(40, shift + (CELL_BITS if shift else 40 - 2 * CELL_BITS))) == F.col("w.cell")),
        )
        cells = here.groupBy("w.source", "w.want", F.shiftright("s.place", shift).alias("cell")).agg(F.sum("s.size").alias("size"))
        by_source = Window.partitionBy("source").orderBy("cell")
        cells = cells.withColumn("before", F.sum("size").over(by_source) - F.col("size"))
        if shift:
            passed = cells.filter((F.col("before") <= F.col("want")) & (F.col("want") < F.col("before") + F.col("size")))
            state = materialize(passed.select("source", (F.col("want") - F.col("before")).alias("want"), "cell"), "cells")
    taken = F.col("want") - F.col("before") >= F.col("size") / 2
    last = cells.groupBy("source").agg(F.max(F.when(taken, F.col("cell"))).alias("cut"), F.min("cell").alias("first"))
    return last.select("source", F.coalesce("cut", F.col("first") - 1).alias("cut"))


def plan_mix(docs: DataFrame, weights: DataFrame | tuple[float, ...], max_epochs: float = 3.0, seed: int = 1, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per source: ``source, size, target, whole, cut``.

    A document is taken ``whole`` times, and once more if its place in the seeded order is at
    most ``cut``. ``weights`` is a table ``source, weight`` or weights dealt out in turn.
    """
    sizes = materialize(
        docs.select(F.col(source_col).alias("source"), draw_order(F.col(id_col), seed).alias("place"), word_count(F.col(text_col)).alias("size")),
        "sizes",
    )
    totals = materialize(sizes.groupBy("source").agg(F.sum("size").alias("size")), "totals")
    if isinstance(weights, tuple):
        weights = cycled_weights(totals, weights)
    t, w = totals.alias("t"), weights.alias("w")
    shares = t.join(w, F.col("t.source").eqNullSafe(F.col("w.source")), "left").select("t.source", "t.size", F.coalesce("w.weight", F.lit(0.0)).alias("weight"))
    filled = water_fill(materialize(shares, "shares"), max_epochs)
    epochs = F.when(F.col("size") > 0, F.col("target") / F.col("size")).otherwise(0.0)
    filled = materialize(filled.withColumn("whole", F.floor(epochs + 1e-9)), "targets")
    part = F.col("target") - F.col("whole") * F.col("size")
    cuts = find_cuts(sizes, filled.select("source", part.alias("want")).filter("want > 0"))
    f, c = filled.alias("f"), cuts.alias("c")
    plan = f.join(c, F.col("f.source").eqNullSafe(F.col("c.source")), "left")
    return materialize(plan.select("f.source", "f.size", "f.target", "f.whole", F.coalesce("c.cut", F.lit(-1)).cast("long").alias("cut")), "plan")


def mix_sources(docs: DataFrame, weights: DataFrame | tuple[float, ...], max_epochs: float = 3.0, seed: int = 1, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``doc`` (the whole input row as a struct), ``plan`` (its source's row of ``plan_mix``) and ``copies``.

    Every input row is returned, with 0 copies where the mix leaves it out. A null source is a
    source of its own; null and empty texts have size 0; rows that repeat an id within a source
    are taken together; sources without a weight get none. Equal inputs and seeds give equal
    mixes, and an empty table an empty one. All input columns stay inside ``doc``.
    """
    plan = plan_mix(docs, weights, max_epochs, seed, id_col, text_col, source_col).select(F.struct("*").alias("plan"))
    rows = docs.select(F.struct("*").alias("doc"))
    joined = rows.join(plan, F.col("doc")[source_col].eqNullSafe(F.col("plan.source")))
    extra = (draw_order(F.col("doc")[id_col], seed) <= F.col("plan.cut")).cast("long")
    return joined.select("doc", "plan", (F.col("plan.whole") + F.coalesce(extra, F.lit(0))).alias("copies"))
