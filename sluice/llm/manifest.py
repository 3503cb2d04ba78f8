"""A Merkle tree over a dataset, with a proof for every row.

Each row is a leaf. The rows of each part, ordered by id, form a tree, and the roots of all parts form
another one above them. Whoever has a row, its proof and the root of the dataset can tell whether
the row is unchanged, without the other rows.

The leaves of a part are dealt to aligned chunks, whose trees are built in one task each. Above
them, chunks exchange nodes as in a butterfly network: in each round the chunks at the same place of
neighbouring subtrees swap the roots of those subtrees and each hashes the common parent itself. After
the last round every chunk knows its whole proof and the root, and nothing has to be handed down.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.storage import materialize

FANOUT = 8
CHUNK_LEVELS = 3
PLACE = ["tree", "at", "of", "chunk"]


def leaf_hash(*values: Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text, or ``-`` for null."""
    parts = [F.coalesce(F.concat(F.octet_length(v.cast("string")), F.lit(":"), v.cast("string")), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to along a proof; the dataset's root if the row is unchanged."""
    steps = F.filter(F.sequence(F.lit(0), F.size(proof)), lambda i: (i % 2 == 0) & (i < F.size(proof)))
    return F.aggregate(steps, leaf, lambda node, i: F.sha2(F.concat(F.get(proof, i), node, F.get(proof, i + 1)), 256))


def _place(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``at``, the place of each node within its ``tree`` by ``order``, and ``of``, how many the tree has.

    Sorted ranges are counted and the counts added up, so no task holds a whole tree.
    """
    ranged = materialize(nodes.orderBy("tree", *order).withColumn("line", F.monotonically_increasing_id()), "sorted")
    by_range = ranged.groupBy("tree", F.shiftright("line", 33).alias("range")).agg(F.min("line").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("tree").orderBy("range")
    starts = by_range.select("tree", "range", (F.sum("n").over(before) - F.col("n") - F.col("first")).alias("shift"), F.sum("n").over(Window.partitionBy("tree")).alias("of"))
    placed = ranged.withColumn("range", F.shiftright("line", 33)).join(starts, ["tree", "range"])
    return placed.withColumn("at", F.col("line") + F.col("shift")).drop("line", "range", "shift")


def exchange(nodes: DataFrame) -> DataFrame:
    """Give every node of each ``tree`` its ``proof`` and the ``root``, by swapping subtree roots in rounds.

    ``nodes`` has ``tree``, ``at`` (0, 1, ...), ``of`` (their number) and ``node`` (the digest). The proof
    lists, for each level, the siblings to the left and those to the right, each joined to one text.
    """
    state = materialize(nodes.withColumns({"root": F.col("node"), "proof": F.array().cast("array<string>")}), "exchange")
    most = state.agg(F.max("of")).first()[0] or 0
    span = 1  # nodes below each subtree root
    while span < most:
        own, run = F.floor(F.col("at") / span), F.floor(F.col("at") / (span * FANOUT)) * FANOUT
        end = F.least(run + FANOUT, F.ceil(F.col("of") / span))
        other = F.col("other")
        # The last subtree may be smaller; its members then answer several others.
        partner = other * span + F.col("at") % F.least(F.lit(span), F.col("of") - other * span)
        open_ = state.filter(F.col("of") > span).select("tree", "at", "of", own.alias("own"), F.explode(F.sequence(run, end - 1)).alias("other"))
        asked = open_.filter("other != own").select("tree", "at", "own", "other", partner.alias("partner"))
        answers = asked.join(state.select("tree", F.col("at").alias("partner"), F.col("root").alias("sibling")), ["tree", "partner"])
        heard = answers.groupBy("tree", "at", "own").agg(F.sort_array(F.collect_list(F.struct("other", "sibling"))).alias("siblings"))
        side = lambda keep: F.array_join(F.transform(F.filter("siblings", keep), lambda s: s["sibling"]), "")
        heard = heard.select("tree", "at", side(lambda s: s["other"] < F.col("own")).alias("left"), side(lambda s: s["other"] > F.col("own")).alias("right"))
        left, right = F.coalesce("left", F.lit("")), F.coalesce("right", F.lit(""))
        rising = F.col("of") > span
        state = state.join(heard, ["tree", "at"], "left").withColumns(
            {
                "root": F.when(rising, F.sha2(F.concat(left, "root", right), 256)).otherwise(F.col("root")),
                "proof": F.when(rising, F.concat("proof", F.array(left, right))).otherwise(F.col("proof")),
            }
        )
        state = materialize(state.drop("left", "right"), "exchange")
        span *= FANOUT
    return state


def _levels(leaves: list[str], of: int, height: int) -> list[list[str]]:
    """The levels of a chunk's tree. Chunks of a larger tree all reach the same height."""
    levels, left = [leaves], of
    while left > 1 and len(levels) <= height:
        nodes = levels[-1]
        levels.append([sha256("".join(nodes[i : i + FANOUT]).encode()).hexdigest() for i in range(0, len(nodes), FANOUT)])
        left = -(-left // FANOUT)
    return levels


def _leaf_proofs(rows: pa.Table, chunk: pa.Table, height: int) -> pa.Table:
    rows = rows.sort_by("at")
    levels = _levels(rows["leaf"].to_pylist(), rows["of"][0].as_py(), height)
    known = [chunk["proof"][0].as_py()]
    for nodes in levels[-2::-1]:
        runs = [nodes[i : i + FANOUT] for i in range(0, len(nodes), FANOUT)]
        known = [["".join(run[:i]), "".join(run[i + 1 :]), *above] for run, above in zip(runs, known) for i in range(len(run))]
    for name in ("subroot", "root"):
        rows = rows.append_column(name, pa.array([chunk[name][0].as_py()] * rows.num_rows))
    return rows.append_column("proof", pa.array(known, pa.list_(pa.string()))).drop_columns(PLACE)


def manifest(docs: DataFrame, columns: list[str], part_col: str, id_col: str = "doc_id", keep: tuple[str, ...] = (), height: int = CHUNK_LEVELS) -> DataFrame:
    """``id_col``, ``leaf``, ``subroot``, ``root``, ``proof`` and the columns ``keep`` for every row.

    ``leaf`` is the digest of ``columns``. The rows with one value of ``part_col``, nulls included,
    ascend by id, nulls first and equal ids by their digest. While a tree has several nodes, every 8
    consecutive ones become the digest of their joined hex digits, a shorter last run too.
    ``subroot`` is the end of a part's tree; the subroots, by part in byte order with null first, lead
    to ``root`` likewise. ``proof`` holds, from the leaf up, the siblings on the left and on the right
    of each level (see ``fold``). Chunks of 8 to the power of ``height`` rows are one task each. An empty
    table has no rows and no root.
    """
    size = FANOUT**height

    def chunk_root(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        of = rows["of"][0].as_py()
        root = _levels(rows.sort_by("at")["leaf"].to_pylist(), of, height)[-1]
        return pa.table({"tree": [key[0].as_py()], "at": [key[1].as_py()], "of": [-(-of // size)], "node": root})

    tree = F.coalesce(F.concat(F.lit("="), F.col(part_col).cast("string")), F.lit("-"))
    leaves = materialize(docs.select(tree.alias("tree"), F.col(id_col).alias("id"), leaf_hash(*map(F.col, columns)).alias("leaf"), *keep), "leaves")
    leaves = materialize(_place(leaves, ["id", "leaf"]).withColumn("chunk", F.floor(F.col("at") / size)), "leaves")
    chunks = exchange(leaves.select("tree", "chunk", "at", "of", "leaf").groupBy("tree", "chunk").applyInArrow(chunk_root, "tree string, at bigint, of bigint, node string"))
    parts = chunks.filter("at = 0").select(F.lit("").alias("tree"), F.col("tree").alias("part"), F.col("root").alias("node"))
    top = exchange(_place(parts, ["part"])).select(F.col("part").alias("tree"), "root", F.col("proof").alias("above"))
    known = chunks.withColumnRenamed("root", "subroot").join(top, "tree")
    known = known.select("tree", F.col("at").alias("chunk"), "subroot", "root", F.concat("proof", "above").alias("proof"))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in leaves.schema if f.name not in PLACE]
    proofs = leaves.groupBy("tree", "chunk").cogroup(known.groupBy("tree", "chunk"))
    return proofs.applyInArrow(lambda rows, chunk: _leaf_proofs(rows, chunk, height), ", ".join([*fields, "subroot string", "root string", "proof array<string>"])).withColumnRenamed("id", id_col)
