"""Near-duplicates by SimHash fingerprints a few bits apart.

Each distinct fingerprint is mapped to the bit counts of its 2-bit segments. Two fingerprints
differ in at least as many bits as the Manhattan distance of their counts. The segments form 8
groups; within distance d at least 8 - d groups have equal counts, so the cells of a grid over
every choice of 8 - d groups bring all close fingerprints together. Inside a cell, bit
differences decide. Cells report a spanning tree of their links, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.components import connected_components
from sluice.llm.storage import materialize

HASH_SEED = 42
GROUPS = 8
BLOCK = 1 << 15


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """SimHash of the word shingles of a text; 0 without words.

    Words are lower-cased (A-Z) and split at ASCII white space. A bit is set if it is set in
    more than half of the shingles' hashes. A text shorter than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles, n = iter([b" ".join(words)]), 1
    else:
        shingles, n = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))), len(words) - shingle_words + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for i in range(0, n, BLOCK):
        part = hashes[i : i + BLOCK].astype("<u8")
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``fp`` (the fingerprint as a signed 64-bit number) for every row."""
    rows = docs.selectExpr(f"`{id_col}` AS id", f"`{text_col}` AS text")
    id_type = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fp = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fp.view(np.int64))], ["id", "fp"])

    return rows.mapInArrow(run, f"id {id_type}, fp bigint")


def segment_counts(fp: np.ndarray) -> np.ndarray:
    """Bit counts of the 32 two-bit segments, as 32 two-bit numbers in one word."""
    odd = np.uint64(0x5555555555555555)
    return (fp & odd) + ((fp >> np.uint64(1)) & odd)


def manhattan(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Manhattan distance between packed segment counts."""
    two, total = np.uint64(3), np.zeros(np.broadcast(a, b).shape, np.int16)
    for shift in range(0, 64, 2):
        total += np.abs(((a >> np.uint64(shift)) & two).astype(np.int8) - ((b >> np.uint64(shift)) & two).astype(np.int8))
    return total


def grid_cells(fp: np.ndarray, max_bits: int) -> Iterator[np.ndarray]:
    """A cell number of every fingerprint for each choice of groups that may agree."""
    counts = segment_counts(fp)
    for number, chosen in enumerate(combinations(range(GROUPS), GROUPS - max_bits)):
        mask = sum(0xFF << 8 * g for g in chosen)
        cell = (counts & np.uint64(mask)) * np.uint64(0x9E3779B97F4A7C15)
        yield (cell ^ (cell >> np.uint64(32))) * np.uint64(2 * number + 1) + np.uint64(number)


def linked_in_cell(fps: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """A spanning forest of the links among the distinct fingerprints of one cell.

    Grows one component at a time: a member is compared with those not reached yet, block by
    block. In a dense cell the first members reach nearly all others.
    """
    links, rest = [], fps
    while len(rest) > 1:
        front, rest = [rest[0]], rest[1:]
        while front and len(rest):
            one = front.pop()
            near = np.bitwise_count(rest ^ one) <= max_bits
            if near.any():
                found = rest[near]
                links.extend(zip(repeat(int(one)), found.tolist()))
                front.extend(found)
                rest = rest[~near]
    return links


def links_of_partition(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links among fingerprints that share a cell; rows come sorted by cell."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    def join(pairs: list[tuple[int, int]]) -> None:
        for a, b in pairs:
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)

    def whole_cells(cell: np.ndarray, fp: np.ndarray) -> None:
        start = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
        size = np.diff(np.r_[start, len(cell)])
        for n in range(2, 9):  # small cells all at once
            first = start[size == n]
            for i, j in combinations(range(n), 2):
                a, b = fp[first + i], fp[first + j]
                near = manhattan(segment_counts(a), segment_counts(b)) <= max_bits if len(a) else np.zeros(0, bool)
                a, b = a[near], b[near]
                close = np.bitwise_count(a ^ b) <= max_bits
                join(list(zip(a[close].tolist(), b[close].tolist())))
        for s, n in zip(start[size > 8].tolist(), size[size > 8].tolist()):
            join(linked_in_cell(fp[s : s + n], max_bits))

    def stars() -> Iterator[pa.RecordBatch]:
        nodes = [x for x in parent if root(x) != x]
        a, b = np.array(nodes, np.uint64), np.array([root(x) for x in nodes], np.uint64)
        parent.clear()
        yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    cells, fps = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    for batch in batches:
        cells = np.r_[cells, batch.column(0).to_numpy()]
        fps = np.r_[fps, batch.column(1).to_numpy().view(np.uint64)]
        cut = int(np.searchsorted(cells, cells[-1])) if len(cells) else 0  # the last cell may go on
        if cut:
            whole_cells(cells[:cut], fps[:cut])
            cells, fps = cells[cut:], fps[cut:]
        if len(parent) > 1 << 20:
            yield from stars()
    if len(cells):
        whole_cells(cells, fps)
    yield from stars()


def close_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints ``fp`` (distinct) at most ``max_bits`` bits apart."""
    if not 0 < max_bits < GROUPS:
        raise ValueError(f"max_bits must be from 1 to {GROUPS - 1}")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fp = batch.column(0)
            for cell in grid_cells(fp.to_numpy().view(np.uint64), max_bits):
                yield pa.RecordBatch.from_arrays([pa.array(cell.view(np.int64)), fp], ["cell", "fp"])

    cells = distinct.select("fp").mapInArrow(spread, "cell bigint, fp bigint")
    together = cells.repartition(F.col("cell")).sortWithinPartitions("cell")
    return together.mapInArrow(lambda batches: links_of_partition(batches, max_bits), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row.

    Texts are linked when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id that can be reached over links. Null and empty texts have
    fingerprint zero and are linked like any other. Repeated rows appear as often as given, null
    ids never become a component's id unless all are null, other columns are dropped.
    """
    marked = materialize(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    distinct = materialize(marked.groupBy("fp").agg(F.min("id").alias("first")), "distinct")
    groups = connected_components(close_fingerprints(distinct, max_bits))
    placed = distinct.join(groups, distinct["fp"] == groups["node"], "left").select("fp", "first", F.coalesce("component", "fp").alias("component"))
    placed = materialize(placed, "placed")
    lowest = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    named = placed.join(lowest, "component").select("fp", "component_id")
    return marked.join(named, "fp").select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
