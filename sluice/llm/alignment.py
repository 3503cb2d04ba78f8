"""Which tokens of two tokenizers stand for the same bytes of a text.

One tokenizer is a byte-level BPE of the ``tokenizers`` library, the other a SentencePiece BPE. Both
put a space before the text, and neither joins a space or line break to what stands before it. So a
text falls into units, cut before each single one of them, that are encoded alike wherever they
occur, and a task encodes a unit once however often it comes.

Inside a unit the spans that both libraries report give the cuts. They only know whole characters:
tokens that share a character and byte-fallback tokens are placed by the length of their bytes.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain
from operator import attrgetter

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, processors

from sluice.llm.storage import materialize

BREAK = re.compile(r"(?<=\S)(?=[ \n]\S)")
ODD_SPACE = re.compile(r"\s\s|^\s|\s$")
#: Encoded in front of each block and then left out: both tokenizers treat the start of a text in their own way.
START = " ."
BLOCK_CHARS = 1 << 14
BATCH_CHARS = 1 << 20
MOST_UNITS = 1 << 20
BROADCAST_PAIRS = 1_000_000


def units(text: str) -> list[str]:
    """A space and the text, cut before each space or line break between two other characters; a single space in front is left out."""
    if ODD_SPACE.search(text):
        return [u[1:] if u[0] == " " and not u[1].isspace() else u for u in BREAK.split(" " + text)]
    return text.replace("\n", " \n").split(" ")


def byte_ends(coarse: np.ndarray, whole: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Where tokens end in bytes: at their span's end where that is ``whole``, else as many bytes after the last such end as the tokens since hold."""
    run = np.cumsum(size)
    last = np.maximum.accumulate(np.where(whole, np.arange(len(run)), -1))
    return run + np.where(last >= 0, (coarse - run)[last], 0)


class ByteLevel:
    """The byte-level tokenizer: ids and byte ends of a text that starts with a space."""

    def __init__(self, model: str):
        self.library = Tokenizer.from_str(model)
        self.library.encode_special_tokens = True
        self.library.post_processor = processors.ByteLevel(trim_offsets=False)
        self.library.no_truncation()
        self.library.no_padding()
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        added = {t["content"] for t in json.loads(model)["added_tokens"]}
        vocabulary = self.library.get_vocab()
        self.bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.bytes[i] = token.encode() if token in added else bytes(map(byte.__getitem__, token))
        self.size = np.array(list(map(len, self.bytes)))

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = self.library.encode(text, add_special_tokens=False)
        ids = np.array(found.ids, np.int64)
        spans = np.fromiter(chain.from_iterable(found.offsets), np.int64, 2 * len(ids)).reshape(-1, 2)
        code = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        place = np.r_[0, np.cumsum(1 + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000))]
        return ids, place[spans[:, 1]], np.r_[spans[1:, 0] >= spans[:-1, 1], True]


class Pieces:
    """The SentencePiece tokenizer, which puts the first space there itself."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.library.get_piece_size())
        self.fallback = np.array([self.library.is_byte(i) for i in ids])
        piece = self.library.id_to_piece
        self.bytes = [bytes([int(piece(i)[1:-1], 16)]) if self.fallback[i] else piece(i).replace("▁", " ").encode() for i in ids]
        self.size = np.array(list(map(len, self.bytes)))

    def whole_pieces(self) -> list[bytes]:
        return [b for b, fallback in zip(self.bytes, self.fallback) if not fallback]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = self.library.encode(text[1:], return_type="proto").pieces
        ids, ends = (np.fromiter(map(attrgetter(part), found), np.int64, len(found)) for part in ("id", "end"))
        return ids, ends + 1, ~self.fallback[ids]


@lru_cache(maxsize=1)
def aligner(byte_level: str, pieces: bytes) -> Aligner:
    """One for all tasks that a Python worker runs."""
    return Aligner(byte_level, pieces)


class Aligner:
    """Aligned units, kept while they may come again."""

    def __init__(self, byte_level: str, pieces: bytes):
        self.sides = ByteLevel(byte_level), Pieces(pieces)
        self.width = len(self.sides[1].bytes)
        if any(c in piece.lstrip(c) for piece in map(bytes.decode, self.sides[1].whole_pieces()) for c in " \n"):
            raise ValueError("The SentencePiece model joins spaces or line breaks to what stands before them")
        # Every id in writing, followed by what may stand behind it.
        self.written = [f"{i}{after}" for side, ends in zip(self.sides, (",|", ",;")) for i in range(len(side.bytes)) for after in ends]
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.groups: list[str] = []
        #: Per unit: tokens of either side, groups and links; all -1 if the tokens' bytes differ from the unit.
        self.counts = np.zeros((0, 4), np.int64)
        self.first, self.links = np.zeros(1, np.int64), np.zeros(0, np.int64)

    def align(self, block: list[str]) -> tuple[np.ndarray, list[str], np.ndarray]:
        """Counts and groups of each unit of a block, and the links of all."""
        block = [START, *(u if u[0].isspace() else " " + u for u in block)]
        text = "".join(block)
        data = text.encode()
        ids, ends = [], []
        for side in self.sides:
            i, coarse, whole = side.encode(text)
            if b"".join(map(side.bytes.__getitem__, i.tolist())) != data:
                if len(block) == 2:
                    return np.full((1, 4), -1), [""], np.zeros(0, np.int64)
                parts = [self.align([unit]) for unit in block[1:]]
                return np.concatenate([p[0] for p in parts]), [p[1][0] for p in parts], np.concatenate([p[2] for p in parts])
            ids.append(i)
            ends.append(byte_ends(coarse, whole, side.size[i]))
        cuts = np.union1d(*ends)
        common = np.intersect1d(*ends)
        links = ids[0][np.searchsorted(ends[0], cuts)] * self.width + ids[1][np.searchsorted(ends[1], cuts)]
        borders = np.array(list(accumulate(len(unit.encode()) for unit in block)))
        counts = np.diff([np.r_[0, np.searchsorted(x, borders, "right")] for x in (*ends, common, cuts)]).T

        group = np.concatenate([np.searchsorted(common, e) * 2 + side for side, e in enumerate(ends)])
        order = np.argsort(group, kind="stable")
        last = np.r_[np.diff(group[order]) != 0, True]
        code = np.concatenate([ids[0], ids[1] + len(self.sides[0].bytes)])[order] * 2 + last
        words = list(map(self.written.__getitem__, code.tolist()))
        at = np.r_[0, np.cumsum(counts[:, 0] + counts[:, 1])].tolist()
        return counts[1:], ["".join(words[a:b]) for a, b in zip(at[1:], at[2:])], links[counts[0, 3] :]

    def learn(self, new: list[str]) -> None:
        """Align units not seen before. One that ends with white space must not be followed by others."""
        found, block, size = [], [], 0
        for unit in new:
            block.append(unit)
            size += len(unit)
            if size > BLOCK_CHARS or unit[-1].isspace():
                found.append(self.align(block))
                block, size = [], 0
        if block:
            found.append(self.align(block))
        if new:
            self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
            self.counts = np.concatenate([self.counts, *(f[0] for f in found)])
            self.groups += [g for f in found for g in f[1]]
            self.links = np.concatenate([self.links, *(f[2] for f in found)])
            self.first = np.r_[0, np.cumsum(np.maximum(self.counts[:, 3], 0))]

    def texts(self, texts: list[str | None]) -> Iterator[tuple]:
        """Counts, groups, distinct links and how often each occurs, for every text."""
        cut = [units(t) if t else [] for t in texts]
        if len(self.number) > MOST_UNITS:
            self.forget()
        self.learn(list({u for text in cut for u in text if u not in self.number}))
        for text in cut:
            at = np.fromiter(map(self.number.__getitem__, text), np.int64, len(text))
            counts = self.counts[at]
            if not len(at) or counts.min() < 0:
                yield (0, 0, 0, 0), "", [], []
                continue
            groups = "".join(map(self.groups.__getitem__, at.tolist()))[:-1]
            at, times = np.unique(at, return_counts=True)
            n = self.counts[at, 3]
            place = np.arange(n.sum()) + np.repeat(self.first[at] - np.cumsum(n) + n, n)
            pairs, which = np.unique(self.links[place], return_inverse=True)
            yield counts.sum(0).tolist(), groups, pairs, np.bincount(which, np.repeat(times, n)).astype(np.int64)


def token_groups(docs: DataFrame, byte_level_file: str, pieces_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The tokens of every text under both tokenizers, cut into the smallest groups that cover the same bytes.

    ``byte_level_file`` is a byte-level BPE of the ``tokenizers`` library (a), ``pieces_file`` a
    SentencePiece model (b) that puts a space first; the driver reads both. Special tokens are
    neither added nor recognised. Returns ``id_col``, the numbers of tokens ``n_a`` and ``n_b``, of groups
    ``n_groups`` and of overlapping token pairs ``n_links``; ``groups``, such as ``5,8|3;9|4,7``: ids of
    both sides in order; ``pairs``, the distinct overlapping pairs as ``a * (size of b's vocabulary) +
    b``, and ``times``, how often each occurs. Null and empty texts, and texts that a tokenizer's
    tokens do not spell out byte by byte, have no tokens. Rows with repeated or null ids are kept.
    Other columns are dropped.
    """
    with open(byte_level_file, encoding="utf-8") as a, open(pieces_file, "rb") as b:
        models = a.read(), b.read()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = aligner(*models).texts
        for batch in batches:
            start = size = 0
            for i in range(batch.num_rows):
                size += len(batch.column(1)[i].as_buffer() or b"") if batch.column(1)[i].is_valid else 0
                if size >= BATCH_CHARS or i == batch.num_rows - 1:
                    part = batch.slice(start, i + 1 - start)
                    counts, groups, pairs, times = zip(*texts(part.column(1).to_pylist()))
                    numbers = [pa.array(c, pa.int64()) for c in zip(*counts)]
                    lists = [pa.array(x, pa.list_(pa.int64())) for x in (pairs, times)]
                    yield pa.RecordBatch.from_arrays([part.column(0), *numbers, pa.array(groups), *lists], names)
                    start, size = i + 1, 0

    names = ["id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"]
    counts = ", ".join(f"{n} bigint" for n in names[1:5])
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {id_type}, {counts}, groups string, pairs array<bigint>, times array<bigint>").withColumnRenamed("id", id_col)


def vocabulary_size(pieces_file: str) -> int:
    return sentencepiece.SentencePieceProcessor(model_file=pieces_file).get_piece_size()


def link_counts(groups: DataFrame, width: int) -> DataFrame:
    """``groups`` with ``n_best`` and ``count_sum`` in place of ``pairs`` and ``times``.

    A pair counts as many texts as hold it. ``count_sum`` adds up the counts of a text's links;
    ``n_best`` says how many of them no other pair with the same first token beats. ``width`` is the
    size of the second vocabulary. The most common pairs, ``BROADCAST_PAIRS`` at most, are looked
    up where the texts are; only links of rarer pairs are shuffled.
    """
    rows = materialize(groups.withColumn("__row", F.monotonically_increasing_id()), "aligned")
    links = rows.select("__row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("__row", "link.pairs", "link.times")
    counted = materialize(links.groupBy("pairs").agg(F.count("*").alias("n")), "pairs")
    first = F.floor(F.col("pairs") / width)
    best = counted.groupBy(first.alias("a")).agg(F.max("n").alias("most"))
    ranked = counted.withColumn("a", first).join(F.broadcast(best), "a").select("pairs", "n", (F.col("n") == F.col("most")).cast("long").alias("best"))
    total, above = counted.count(), 0
    if total > BROADCAST_PAIRS:
        share = BROADCAST_PAIRS / total
        above = counted.approxQuantile("n", [1 - share * 0.9], share * 0.1)[0]
    sums = [F.sum(F.col("times") * F.col(c)).alias(c) for c in ("best", "n")]
    common, rare = F.broadcast(ranked.filter(F.col("n") > above)), ranked.filter(F.col("n") <= above)
    found = links.join(common, "pairs").groupBy("__row").agg(*sums)
    if total > BROADCAST_PAIRS:
        found = found.unionByName(links.join(common, "pairs", "left_anti").join(rare, "pairs").groupBy("__row").agg(*sums))
    found = found.groupBy("__row").agg(F.sum("best").alias("n_best"), F.sum("n").alias("count_sum"))
    return rows.drop("pairs", "times").join(found, "__row", "left").drop("__row").fillna(0, ["n_best", "count_sum"])
