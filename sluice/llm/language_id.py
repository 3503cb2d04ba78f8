"""Language identification with one filter that answers for all languages at once.

A Bloom filter whose slots hold one bit per language returns, for a letter trigram, the set of
languages in which it is common. A text's trigrams are looked up together; the hits per
language, corrected for the filter's false positives, decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOT_BITS = 18
PIECE = 1 << 20
UNDETERMINED = "und"
MAX_DOCS_PER_LANGUAGE = 2_000
COMMON = 0.02


@cache
def letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the trigrams around each letter, and the text each belongs to.

    Letters are lower-cased; everything else counts as the gap between words.
    """
    lowered = [t.lower() for t in texts]
    code = np.frombuffer("\0".join(["", *lowered, ""]).encode("utf-32-le", "replace"), np.uint32)
    letter = letters()[code]
    point = np.where(letter, code, 0).astype(np.uint64)
    at = np.flatnonzero(letter)
    h = point[at - 1] * np.uint64(0x9E3779B97F4A7C15) ^ point[at] * np.uint64(0xC2B2AE3D27D4EB4F) ^ point[at + 1] * np.uint64(0x165667B19E3779F9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(32)
    ends = np.cumsum([len(t) + 1 for t in lowered])
    return h, np.searchsorted(ends, at, side="left")


def slots_of(h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mask = np.uint64((1 << SLOT_BITS) - 1)
    return (h & mask).astype(np.int64), (h >> np.uint64(40) & mask).astype(np.int64)


def pieces(texts: Iterator[str | None]) -> Iterator[tuple[list[int], list[str]]]:
    """Texts in lists of about ``PIECE`` characters with their numbers; longer texts are cut, a cut is a gap."""
    numbers, parts, size = [], [], 0
    for number, text in enumerate(texts):
        text = text or ""
        for i in range(0, max(len(text), 1), PIECE):
            numbers.append(number)
            parts.append(text[i : i + PIECE])
            size += len(parts[-1]) + 1
            if size >= PIECE:
                yield numbers, parts
                numbers, parts, size = [], [], 0
    if parts:
        yield numbers, parts


@dataclass
class LanguageFilter:
    """``slots[w]`` holds languages 64w to 64w + 63, one bit each; ``languages`` names them."""

    languages: list[str]
    slots: np.ndarray

    @classmethod
    def build(cls, languages: list[str], grams: dict[str, np.ndarray]) -> LanguageFilter:
        slots = np.zeros(((len(languages) + 63) // 64 or 1, 1 << SLOT_BITS), np.uint64)
        for i, language in enumerate(languages):
            for at in slots_of(grams.get(language, np.zeros(0, np.uint64))):
                slots[i // 64, at] |= np.uint64(1) << np.uint64(i % 64)
        return cls(languages, slots)

    def false_positive_rates(self) -> np.ndarray:
        """How often each language answers to a trigram it does not have."""
        full = [np.mean(self.slots[i // 64] >> np.uint64(i % 64) & np.uint64(1)) for i in range(len(self.languages))]
        return np.array(full) ** 2

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language and score (its corrected share of the trigrams) of each text."""
        hits, total = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for numbers, parts in pieces(iter(texts)):
            h, part = trigrams(parts)
            owner = np.array(numbers)[part]
            one, two = slots_of(h)
            total += np.bincount(owner, minlength=len(texts))
            for w, slots in enumerate(self.slots):
                found = slots[one] & slots[two]
                for i in range(64 * w, min(64 * w + 64, len(self.languages))):
                    hits[:, i] += np.bincount(owner[(found >> np.uint64(i % 64) & np.uint64(1)).astype(bool)], minlength=len(texts))
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        wrong = self.false_positive_rates()
        share = (hits / np.maximum(total, 1)[:, None] - wrong) / np.maximum(1 - wrong, 1e-9)
        best = share.argmax(1)
        score = np.where(total > 0, np.clip(share[np.arange(len(texts)), best], 0, 1), 0.0)
        return [self.languages[b] if n else UNDETERMINED for b, n in zip(best.tolist(), total.tolist())], score


def sample_texts(rows: DataFrame, sizes: DataFrame, max_docs: int) -> DataFrame:
    """``lang`` and ``text`` of about ``max_docs`` rows of each language, chosen by a hash of ``id``.

    ``sizes`` has a row per language, as many as the filter itself holds for each trigram, so it is
    broadcast and no text is shuffled.
    """
    chosen = F.pmod(F.xxhash64(F.lit("sample"), "id"), F.col("n")) < max_docs
    return rows.join(F.broadcast(sizes), "lang").filter(chosen).select("lang", "text")


def learn(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", max_docs: int = MAX_DOCS_PER_LANGUAGE) -> LanguageFilter:
    """A filter of each language's common trigrams, those in at least 2% of its texts.

    Reads the whole texts of about ``max_docs`` rows of each language, chosen by a hash of their
    id. Rows without a language or text are left out. What reaches the driver is bounded: a
    language cannot have more common trigrams than 50 times those of its average text.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna(subset=["text", "lang"])
    sizes = rows.groupBy("lang").agg(F.count("*").alias("n"))
    chosen = sample_texts(rows, sizes, max_docs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            for lang in sorted(set(langs)):
                own = [batch.column(1)[int(i)].as_py() for i in np.flatnonzero(langs == lang)]
                seen = [np.unique(np.concatenate([trigrams(p)[0] for _, p in pieces(iter([t]))])) for t in own]
                grams, docs = np.unique(np.concatenate(seen), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(docs)], ["lang", "gram", "docs"])

    counts = chosen.mapInArrow(count, "lang string, gram bigint, docs bigint").groupBy("lang", "gram").agg(F.sum("docs").alias("docs"))
    least = sizes.select("lang", (F.least("n", F.lit(max_docs)) * COMMON).alias("least"))
    common = counts.join(least, "lang").filter("docs >= least").select("lang", "gram").toArrow()
    langs = [r["lang"] for r in sizes.select("lang").orderBy("lang").collect()]
    by_lang, grams = np.array(common.column("lang").to_pylist(), object), common.column("gram").to_numpy().view(np.uint64)
    return LanguageFilter.build(langs, {lang: grams[by_lang == lang] for lang in langs})


def identify(docs: DataFrame, model: LanguageFilter, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score`` (0 to 1) for every row.

    Null texts and texts without a letter get ``und`` and score 0. Repeated rows are judged
    each, other columns are dropped.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.selectExpr(f"`{id_col}` AS id", f"`{text_col}` AS text")
    id_type = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                languages, score = shared.value.predict(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(languages, pa.string()), pa.array(score, pa.float64())], ["id", "lang_pred", "score"])

    return rows.mapInArrow(run, f"id {id_type}, lang_pred string, score double").withColumnRenamed("id", id_col)
