"""Groups of documents whose sets of word shingles are alike, found by an exact similarity join.

The join is a product of the sparse matrix of documents by shingles with itself, whose entries are the
sizes of common sets. It is taken block by block, and pairs are given up as soon as their sizes show
that they cannot be alike:

1. Documents with equal sets become one row of the matrix.
2. The columns of half the shingles are ordered from rare to common. Two sets that share ``percent`` of
   their union have more of these columns in common than a certain number, so one of the rarer ones is
   enough to find them. This first block joins all rows that can be alike into groups, and leaves
   out what many documents have in common.
3. Within a group, rows are multiplied with all others: first their rarest columns, then, where
   something is left, all of them. Large groups are cut into blocks, and each pair of blocks is a
   task of its own.

Only as many links are kept as the groups need to hang together.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.components import connected_components
from sluice.llm.storage import materialize

ODD = np.uint64(0x9E3779B97F4A7C15)
#: Columns with more entries count as equally common.
MOST_COMMON = 1 << 18
#: Matrix entries of a block of rows.
BLOCK_ENTRIES = 2_000_000
#: Numbers of 64 bits in the filter that tells which texts are needed; bounds what is broadcast.
FILTER_WORDS = 1 << 19


class Words(dict):
    """A hash for each word, remembered while there is room."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 1 << 20:
            self.clear()
        found = self[word] = xxhash.xxh64_intdigest(word)
        return found


def shingle_set(text: str | None, words: int, known: Words) -> np.ndarray:
    """The sorted hashes of the distinct shingles of a text, without regard to the case of A-Z; a shorter text is one shingle."""
    found = (text or "").encode("utf-8").lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    word = np.fromiter(map(known.__getitem__, found), np.uint64, len(found))
    run = min(words, len(word))
    shingle = np.full(len(word) - run + 1, run, np.uint64)
    for i in range(run):
        shingle = (shingle ^ word[i : i + len(shingle)]) * ODD
        shingle ^= shingle >> np.uint64(32)
    return np.unique(shingle)


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """Per row of ``id, row, text``: the size of its set, a 128-bit digest of it and the start of that digest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Words()
        for batch in batches:
            sizes, digests = [], []
            for text in batch.column(2):
                found = shingle_set(text.as_py(), words, known)
                sizes.append(len(found))
                digests.append(xxhash.xxh3_128_digest(found))
            brief = np.frombuffer(b"".join(d[:8] for d in digests), np.int64)
            columns = [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(brief)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "row", "n", "digest", "brief"])

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {id_type}, row bigint, n bigint, digest binary, brief bigint")


def sampled(found: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """Half of a set's shingles, the same half for all sets, and how many of them any like set shares.

    A like set lacks a bounded number of the shingles. Where that could be the whole half, all stay
    and the number is 1. Of two like sets, at least one shingle is then in both samples.
    """
    half = found[found & np.uint64(1) == 0]
    shared = len(half) - len(found) * (100 - percent) // 100
    return (half, shared) if shared > 0 else (found, 1)


def matrix(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Entries ``shingle, node, least`` of a sample of columns; ``least`` is how many of them any like set shares.

    A task gives each set once, however many texts have it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, given, sets, least, nodes, n = Words(), set(), [], [], [], 0

        def entries() -> pa.RecordBatch:
            sizes = np.array(list(map(len, sets)))
            columns = np.concatenate(sets).view(np.int64), np.repeat(nodes, sizes), np.repeat(least, sizes)
            return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["shingle", "node", "least"])

        for batch in batches:
            for text in batch.column(0):
                found = shingle_set(text.as_py(), words, known)
                digest = xxhash.xxh3_128_digest(found)
                if digest in given or not len(found):
                    continue
                if len(given) > 1 << 20:
                    given.clear()
                given.add(digest)
                found, shared = sampled(found, percent)
                sets.append(found)
                least.append(shared)
                nodes.append(int.from_bytes(digest[:8], "little", signed=True))
                n += len(found)
                if n > 1 << 18:
                    yield entries()
                    sets, least, nodes, n = [], [], [], 0
        if sets:
            yield entries()

    return docs.select("text").mapInArrow(run, "shingle bigint, node bigint, least bigint")


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Entries whose column has others, with their number ``held``; rows come sorted by shingle."""
    rows, over = np.zeros((3, 0), np.int64), None
    last = iter([pa.RecordBatch.from_arrays([pa.array([], pa.int64())] * 3, ["shingle", "node", "least"])])
    for batch in chain(batches, last):
        rows = np.concatenate([rows, np.array([c.to_numpy() for c in batch.columns])], axis=1)
        start = np.flatnonzero(np.r_[True, rows[0, 1:] != rows[0, :-1]][: rows.shape[1]])
        held = np.diff(np.r_[start, rows.shape[1]])
        if over is not None and len(start) and rows[0, 0] == over:
            held[0] = MOST_COMMON
        # The last column may go on in the next batch, unless it is known to be among the most common.
        open_ = batch.num_rows > 0 and len(start) > 0 and held[-1] < MOST_COMMON
        cut = start[-1] if open_ else rows.shape[1]
        over = rows[0, -1] if len(start) and not open_ else None
        held = np.repeat(np.minimum(held, MOST_COMMON), np.diff(np.r_[start, rows.shape[1]]))[:cut]
        found = held > 1
        yield pa.RecordBatch.from_arrays([*(pa.array(r[:cut][found]) for r in rows), pa.array(held[found])], ["shingle", "node", "least", "held"])
        rows = rows[:, cut:]


def links_among(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the number of another it hangs together with, itself if none; equal numbers mean one group.

    Rows of the product are taken for sets that no earlier row linked. After that, only sets outside
    the largest group can have links that join groups, so theirs are the only other rows needed.
    """
    sizes = np.array(list(map(len, sets)))
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row_of = np.repeat(np.arange(len(sets)), sizes)
    posting = row_of[np.argsort(column, kind="stable")]
    begin, first = np.cumsum(held) - held, np.cumsum(sizes) - sizes
    group, done = np.arange(len(sets)), np.zeros(len(sets), bool)

    def overlaps(columns: np.ndarray) -> np.ndarray:
        n = held[columns]
        return np.bincount(posting[np.arange(n.sum()) + np.repeat(begin[columns] - np.cumsum(n) + n, n)], minlength=len(sets))

    def multiply(i: int) -> np.ndarray:
        done[i] = True
        columns = column[first[i] : first[i] + sizes[i]]
        columns = columns[np.argsort(held[columns], kind="stable")]
        block = len(columns) - -(-len(columns) * percent // 100) + 1
        fits = (np.minimum(sizes, sizes[i]) * 100 >= np.maximum(sizes, sizes[i]) * percent) & (overlaps(columns[:block]) > 0)
        if fits.sum() < 2:
            return np.array([i])
        both = overlaps(columns)
        return np.flatnonzero(fits & (both * 100 >= (sizes + sizes[i] - both) * percent))

    def join(i: int) -> np.ndarray:
        like = multiply(i)
        merged = np.unique(group[like])
        if len(merged) > 1:
            group[np.isin(group, merged)] = merged[0]
        return like

    reached = np.zeros(len(sets), bool)
    for i in range(len(sets)):
        if not reached[i]:
            reached[join(i)] = True
    for i in np.flatnonzero((group != np.bincount(group).argmax()) & ~done).tolist():
        join(i)
    return group


def likely_in(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows whose hash ``row`` is among those of ``wanted``, and few others.

    Each wanted hash sets one bit of a filter of fixed size, so that a later join shuffles only texts
    that it needs, however many are wanted.
    """
    word = F.col("row").bitwiseAND(F.lit(FILTER_WORDS - 1))
    bit = F.expr(f"shiftleft(1L, CAST(pmod(shiftright(row, {FILTER_WORDS.bit_length() - 1}), 64) AS INT))")
    marks = wanted.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_marks"))
    marked = rows.withColumn("_word", word).join(F.broadcast(marks), "_word")
    return marked.filter(F.col("_marks").bitwiseAND(bit) != 0).drop("_word", "_marks")


def like_groups(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id`` for every row.

    A text's set holds its distinct runs of ``words`` words, separated by ASCII white space, whatever the
    case of A-Z; a shorter text is one run. Two texts are linked when their sets share at least
    ``percent`` percent of their union. ``component_id`` is the smallest id that can be reached over
    links. Null texts and texts without words have empty sets and no links: they keep their own id.
    Repeated rows appear as often as given. A null id becomes a component's only if all are null.
    Other columns are dropped.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("row"), F.col(text_col).alias("text"))
    marked = materialize(signatures(rows, words), "signatures")

    # The first block: all but the most common columns of each row, as many as like sets could share without it.
    # Sets whose digests start alike count as one row here.
    entries = matrix(rows, words, percent).repartition("shingle").sortWithinPartitions("shingle")
    shared = entries.mapInArrow(_shared, "shingle bigint, node bigint, least bigint, held bigint")
    place = F.dense_rank().over(Window.partitionBy("node").orderBy(F.desc("held"), "shingle"))
    first = materialize(shared.withColumn("place", place).filter("place >= least").select("shingle", "node"), "first-block")
    chained = first.repartition("shingle").sortWithinPartitions("shingle", "node").select("node", "shingle").mapInArrow(_chains, "a bigint, b bigint")
    groups = connected_components(chained).select(F.col("node").alias("brief"), "component")
    distinct = marked.filter("n > 0").groupBy("digest", "brief").agg(F.min("id").alias("id"), F.min("row").alias("row"), F.min("n").alias("n"))
    distinct = materialize(distinct.withColumn("node", F.monotonically_increasing_id()), "distinct")
    members = materialize(distinct.join(groups, "brief").select("digest", "row", "n", "node", "component"), "members")

    # Every pair of blocks of a group is a task; most groups are one block.
    blocks = members.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_ENTRIES).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: (i != own) | (F.col("blocks") == 1))
    tasks = F.transform(others, lambda i: F.struct(F.least(i, own).alias("low"), F.greatest(i, own).alias("high")))
    dealt = materialize(members.join(blocks, "component").select("row", "digest", "node", "component", tasks.alias("tasks")), "dealt")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Words()
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                found = [shingle_set(text.as_py(), words, known) for text in part.column(3)]
                right = pa.array([xxhash.xxh3_128_digest(f) == d for f, d in zip(found, part.column(4).to_pylist())], pa.bool_())
                lists = pa.array([f.view(np.int64) for f in found], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), part.column(2), lists], ["node", "component", "tasks", "shingles"]).filter(right)

    needed = likely_in(rows, dealt).join(dealt, "row").select("node", "component", "tasks", "text", "digest")
    tasks = needed.mapInArrow(sets, "node bigint, component bigint, tasks array<struct<low: bigint, high: bigint>>, shingles array<bigint>")
    tasks = tasks.select("node", "component", F.explode("tasks").alias("task"), "shingles").select("node", "component", "task.*", "shingles")

    def compare(table: pa.Table) -> pa.Table:
        node = table["node"].to_numpy()
        group = links_among([x.values.to_numpy(zero_copy_only=False).view(np.uint64) for x in table["shingles"]], percent)
        return pa.table({"a": node, "b": node[group]})

    links = tasks.groupBy("component", "low", "high").applyInArrow(compare, "a bigint, b bigint").filter("a != b")
    alike = connected_components(links)
    placed = materialize(distinct.select("digest", "id", "node").join(alike, "node", "left").withColumn("component", F.coalesce("component", "node")), "placed")
    lowest = placed.groupBy("component").agg(F.min("id").alias("component_id"))
    named = placed.join(lowest, "component").select("digest", "component_id")
    found = marked.select("id", "n", "digest").join(named, "digest", "left")
    return found.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def _chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between neighbours with one shingle; rows ``node, shingle`` come sorted by shingle."""
    node, shingle = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        node = np.r_[node[-1:], batch.column(0).to_numpy()]
        shingle = np.r_[shingle[-1:], batch.column(1).to_numpy()]
        same = (shingle[1:] == shingle[:-1]) & (node[1:] != node[:-1])
        pairs = np.unique(np.c_[node[1:][same], node[:-1][same]], axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])
