"""Remove byte strings that occur more than once in a corpus.

A string of ``length`` bytes that repeats is found without sorting all suffixes. Every window of
that length picks an anchor by its own content: the 8-byte gram with the lowest hash. Equal
windows pick equal anchors at equal offsets, so neighbouring windows with one anchor form a
cell that can only match cells around the same text. Three steps settle all windows exactly:

1. A cell whose common text (the part inside all its windows) is unique has no repeated window.
2. A cell whose whole text occurs again has only repeated windows.
3. The windows of the remaining cells, where a repeated passage begins or ends, are counted one
   by one by their hashes. So the cells around one common text need not meet in one task, however
   many texts share a passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.storage import materialize

GRAM = 8
CELL = 131
PIECE_BITS = 20
RUN_BITS = 12
ODD = 0x9E3779B97F4A7C15


@cache
def powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number for each byte, and powers of an odd base and of its inverse modulo 2^64."""
    n = (1 << PIECE_BITS) + (1 << RUN_BITS)
    base = 0xD1342543DE82EF95
    inverse = pow(base, -1, 1 << 64)
    up, down = (np.full(n, b, np.uint64) for b in (base, inverse))
    up[0] = down[0] = 1
    return np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64), np.cumprod(up), np.cumprod(down)


class Hashes:
    """Hashes of any part of a buffer in constant time."""

    def __init__(self, data: np.ndarray):
        letter, up, self.down = powers()
        self.sums = np.r_[np.uint64(0), np.cumsum(letter[data] * up[: len(data)], dtype=np.uint64)]

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        h = (self.sums[end] - self.sums[start]) * self.down[start]
        h = (h ^ (h >> np.uint64(31))) * np.uint64(ODD)
        return h ^ (h >> np.uint64(32))


def buffers(rows: Iterator[tuple[int, bytes]], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts joined to buffers of bounded size: data, and per text its key, place in the buffer and place in the text.

    A longer text is cut into parts that overlap by ``length - 1`` bytes, so each window is in one part.
    """
    most = 1 << PIECE_BITS
    step = most // 2
    parts, keys, firsts, size = [], [], [], 0
    for key, text in rows:
        for i in range(0, max(len(text) - length + 1, 0), step):
            part = text[i : i + step + length - 1]
            if size + len(part) > most:
                yield np.frombuffer(b"".join(parts), np.uint8), np.array(keys, np.int64), np.cumsum([0, *map(len, parts)]), np.array(firsts, np.int64)
                parts, keys, firsts, size = [], [], [], 0
            parts.append(part)
            keys.append(key)
            firsts.append(i)
            size += len(part)
    if parts:
        yield np.frombuffer(b"".join(parts), np.uint8), np.array(keys, np.int64), np.cumsum([0, *map(len, parts)]), np.array(firsts, np.int64)


def anchors(data: np.ndarray, length: int) -> np.ndarray:
    """For each window of the buffer, the place of its gram with the lowest hash, the first of equals."""
    gram = data.astype(np.uint64)
    for shift in (1, 2, 4):
        gram = gram[:-shift] | gram[shift:] << np.uint64(8 * shift)
    mask = np.uint64((1 << PIECE_BITS) - 1)
    h = (gram ^ (gram >> np.uint64(32))) * np.uint64(ODD)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    key = h & ~mask | np.arange(len(h), dtype=np.uint64)
    width = length - GRAM + 1
    padded = np.full(-(-len(key) // width) * width, ~np.uint64(0))
    padded[: len(key)] = key
    blocks = padded.reshape(-1, width)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(data) - length + 1
    return (np.minimum(right[:n], left[width - 1 : width - 1 + n]) & mask).astype(np.int64)


def find_cells(rows: Iterator[tuple[int, bytes]], length: int) -> Iterator[list[np.ndarray]]:
    """Cells of texts: key, packed place and number of windows, hash of the common text, hash of the whole text."""
    for data, keys, ends, firsts in buffers(rows, length):
        if len(data) < length:
            continue
        anchor = anchors(data, length)
        start = np.arange(len(anchor))
        part = np.searchsorted(ends, start, side="right") - 1
        inside = start + length <= ends[part + 1]
        start, anchor, part = start[inside], anchor[inside], part[inside]
        step = (anchor - start) // CELL
        new = np.r_[True, (anchor[1:] != anchor[:-1]) | (step[1:] != step[:-1]) | (part[1:] != part[:-1])]
        first = np.flatnonzero(new)
        last = np.r_[first[1:], len(start)] - 1
        at, k, own = anchor[first], step[first], part[first]
        hashes = Hashes(data)
        nearest, farthest = k * CELL, np.minimum(k * CELL + CELL - 1, length - GRAM)
        common = hashes.of(at - nearest, at - farthest + length) + k.astype(np.uint64)
        whole = hashes.of(start[first], start[last] + length)
        place = (start[first] - ends[own] + firsts[own]) << RUN_BITS | last - first + 1
        yield [keys[own], place, common.view(np.int64), whole.view(np.int64)]


def single_windows(keys: np.ndarray, places: np.ndarray, texts: list[bytes], length: int) -> Iterator[list[np.ndarray]]:
    """Each window of cells given with their texts: hash, key and packed place, in parts of bounded size."""
    i = 0
    while i < len(texts):
        j, size = i, 0
        while j < len(texts) and size + len(texts[j]) <= 1 << PIECE_BITS:
            size += len(texts[j])
            j += 1
        data = np.frombuffer(b"".join(texts[i:j]), np.uint8)
        count = places[i:j] & (1 << RUN_BITS) - 1
        begin = np.cumsum([0, *map(len, texts[i:j])])[:-1]
        step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        at = np.repeat(begin, count) + step
        start = np.repeat(places[i:j] >> RUN_BITS, count) + step
        yield [Hashes(data).of(at, at + length).view(np.int64), np.repeat(keys[i:j], count), start << RUN_BITS | 1]
        i = j


def without_spans(text: bytes, places: np.ndarray, length: int) -> tuple[bytes, int]:
    """The text without all bytes covered by the given runs of windows, and the number of gaps."""
    places = np.sort(places)
    start, end = places >> RUN_BITS, (places >> RUN_BITS) + (places & (1 << RUN_BITS) - 1) + length - 1
    end = np.maximum.accumulate(end)
    new = np.r_[True, start[1:] > end[:-1]]
    start, end = start[new], end[np.r_[np.flatnonzero(new)[1:] - 1, len(end) - 1]]
    return b"".join(text[a:b] for a, b in zip([0, *end.tolist()], [*start.tolist(), len(text)])), len(start)


def remove_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` for every row.

    Removes each byte covered by a string of ``length`` bytes that also starts anywhere else, in
    any text or the same one; all copies go. Strings never cross texts and are judged on the
    input. Null texts count as empty; texts shorter than ``length`` stay whole. Repeated rows
    are copies of each other. Other columns are dropped. ``length`` must be from 256 to 2048.
    """
    if not 256 <= length <= 2048:
        raise ValueError("length must be from 256 to 2048")
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(F.xxhash64(id_col, text_col).alias("key"), F.col(id_col).alias("id"), text.alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = ((k, t.as_py()) for b in batches for k, t in zip(b.column(0).to_pylist(), b.column(1)))
        for columns in find_cells(texts, length):
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["key", "place", "common", "whole"])

    found = rows.select("key", "text").mapInArrow(cells, "key bigint, place bigint, common bigint, whole bigint")
    shared = found.groupBy("common").count().filter("count > 1").select("common")
    open_cells = materialize(found.join(shared, "common", "left_semi"), "cells")
    kinds = materialize(open_cells.groupBy("common", "whole").agg(F.count("*").alias("n"), F.min(F.struct("key", "place")).alias("one")), "kinds")
    repeated = open_cells.join(kinds.filter("n > 1").select("common", "whole"), ["common", "whole"], "left_semi").select("key", "place")

    unsettled = kinds.groupBy("common").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).filter("kinds > 1 AND least = 1").select("common")
    wanted = kinds.join(unsettled, "common", "left_semi").groupBy(F.col("one.key").alias("key")).agg(F.collect_list("one.place").alias("places"))

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for key, text, places in zip(*(batch.column(i) for i in range(3))):
                key, text = key.as_py(), text.as_py()
                for place in places.as_py():
                    start, n = place >> RUN_BITS, place & (1 << RUN_BITS) - 1
                    out.append((key, place, text[start : start + n + length - 1]))
            for i in range(0, len(out), 10_000):
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*out[i : i + 10_000]))), ["key", "place", "text"])

    def take_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in single_windows(batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2).to_pylist(), length):
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["window", "key", "place"])

    pieces = rows.select("key", "text").join(wanted, "key").mapInArrow(cut_out, "key bigint, place bigint, text binary")
    windows = materialize(pieces, "pieces").mapInArrow(take_apart, "window bigint, key bigint, place bigint")
    again = materialize(windows.groupBy("window").count().filter("count > 1").select("window"), "again")
    settled = windows.join(again, "window", "left_semi").select("key", "place")
    spans = repeated.unionByName(settled).groupBy("key").agg(F.collect_set("place").alias("places"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, places in zip(batch.column(1), batch.column(2)):
                text, places = text.as_py(), places.as_py()
                kept, n = without_spans(text, np.array(places, np.int64), length) if places else (text, 0)
                out.append((kept, len(text), len(text) - len(kept), n))
            kinds_ = (pa.binary(), pa.int64(), pa.int64(), pa.int64())
            columns = [pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 4, kinds_)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "kept", "n_bytes", "n_removed", "n_spans"])

    joined = rows.join(spans, "key", "left").select("id", "text", "places")
    return joined.mapInArrow(keep, f"id {id_type}, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint").withColumnRenamed("id", id_col)
