"""Toxicity by a classifier chain: linear models in a row, each seeing the earlier ones' verdicts.

The first model predicts the first category from the words of a text, the next one also gets
the first probability as a feature, and so on. While learning, those probabilities come from
models that did not see the row (out-of-fold), so later models learn to trust them as much as
they deserve on new texts. Models of one category and its folds are fitted in parallel tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from sluice.llm.storage import materialize

FEATURE_BITS = 17
STEM = 4
FOLDS = 3
EPOCHS = 30
BATCH = 64
LEAST_ROWS = 3
MAX_TRAIN_ROWS = 12_000
WORD = re.compile(r"[^\W_]+")


def features(text: str | None) -> np.ndarray:
    """Hashed numbers of the distinct words of a text and of their first letters."""
    words = set(WORD.findall((text or "").lower()))
    terms = words | {"^" + w[:STEM] for w in words}
    hashed = np.fromiter((crc32(t.encode("utf-8", "replace")) for t in terms), np.uint32, len(terms))
    return np.unique(hashed >> np.uint32(32 - FEATURE_BITS)).astype(np.int32)


@dataclass
class LinearModel:
    """Logistic regression on the words of a text, weighted by rarity to unit length, plus a few dense inputs."""

    rarity: np.ndarray
    weights: np.ndarray
    dense: np.ndarray
    bias: float

    def values(self, found: np.ndarray) -> np.ndarray:
        rarity = self.rarity[found]
        return rarity / max(np.sqrt(rarity @ rarity), 1e-9)

    def probability(self, found: list[np.ndarray], dense: np.ndarray) -> np.ndarray:
        z = np.array([self.weights[f] @ self.values(f) for f in found]) + dense @ self.dense + self.bias
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))

    def packed(self) -> list[float]:
        return [*self.rarity, *self.weights, *self.dense, self.bias]

    @classmethod
    def unpacked(cls, numbers: np.ndarray) -> LinearModel:
        n = 1 << FEATURE_BITS
        return cls(numbers[:n], numbers[n : 2 * n], numbers[2 * n : -1], float(numbers[-1]))


def fit(found: list[np.ndarray], dense: np.ndarray, y: np.ndarray, rate: float = 20.0, shrink: float = 1e-5) -> LinearModel:
    """Gradient steps over seeded batches; the same rows in the same order give the same model.

    Words in fewer than ``LEAST_ROWS`` rows are ignored: they tell rows apart, not categories.
    """
    n, size = len(found), 1 << FEATURE_BITS
    rows_with = np.bincount(np.concatenate(found), minlength=size) if n else np.zeros(size)
    mean = np.clip(y.mean() if n else 0.0, 0.01, 0.99)
    rarity = np.where(rows_with >= LEAST_ROWS, np.log((n + 1) / (rows_with + 1)), 0.0)
    model = LinearModel(rarity, np.zeros(size), np.zeros(dense.shape[1]), float(np.log(mean / (1 - mean))))
    if 0 < y.sum() < n:
        values = [model.values(f) for f in found]
        draw = np.random.default_rng(7)
        for _ in range(EPOCHS):
            order = draw.permutation(n)
            for start in range(0, n, BATCH):
                rows = order[start : start + BATCH]
                at, value = np.concatenate([found[r] for r in rows]), np.concatenate([values[r] for r in rows])
                row = np.repeat(np.arange(len(rows)), [len(found[r]) for r in rows])
                z = np.bincount(row, model.weights[at] * value, len(rows)) + dense[rows] @ model.dense + model.bias
                miss = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y[rows]) / len(rows)
                model.weights *= 1 - rate * shrink
                model.weights -= rate * np.bincount(at, miss[row] * value, size)
                model.dense -= rate * 0.05 * (miss @ dense[rows])
                model.bias -= rate * 0.05 * miss.sum()
    return model


@dataclass
class Chain:
    """Fitted models in the order of their categories."""

    categories: tuple[str, ...]
    models: list[LinearModel]

    def probabilities(self, texts: list[str | None]) -> np.ndarray:
        found = [features(t) for t in texts]
        earlier = np.zeros((len(texts), 0))
        for model in self.models:
            earlier = np.c_[earlier, model.probability(found, earlier)]
        return earlier


def score(docs: DataFrame, chain: Chain, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``p_<category>``, a probability from 0 to 1, for each category and row.

    Null and empty texts are scored as texts without known words. Repeated rows are scored
    each; other columns are dropped.
    """
    return score_rows(docs.select(id_col, text_col), chain, text_col).drop(text_col)


def score_rows(docs: DataFrame, chain: Chain, text_col: str = "text") -> DataFrame:
    """All columns of every row, with ``p_<category>`` added or replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(chain)
    names = [f"p_{c}" for c in chain.categories]
    rows = docs.drop(*names)
    columns = [*rows.columns, *names]
    at = columns.index(text_col)
    schema = StructType([*rows.schema.fields, *(StructField(name, DoubleType()) for name in names)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                p = shared.value.probabilities(part.column(at).to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns, *(pa.array(x) for x in p.T)], columns)

    return rows.mapInArrow(run, schema)


def fit_chain(labelled: DataFrame, categories: tuple[str, ...], id_col: str = "doc_id", text_col: str = "text") -> Chain:
    """Learn a chain from a bounded number of rows with a text and a 0/1 column per category.

    Rows with a null label are left out. A category without rows of both classes gets a constant
    model. ``sample_labels`` bounds the rows, as each model is fitted by one task.
    """
    y = F.array(*[F.col(c).cast("double") for c in categories])
    rows = labelled.dropna(subset=list(categories)).select(F.xxhash64(id_col, text_col).alias("key"), F.col(text_col).alias("text"), y.alias("y"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([features(t.as_py()) for t in batch.column(1)], pa.list_(pa.int32()))
            earlier = pa.array([[]] * batch.num_rows, pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), found, batch.column(2), earlier], ["key", "found", "y", "earlier"])

    shape = "key bigint, found array<int>, y array<double>, earlier array<double>"
    rows = materialize(rows.mapInArrow(find, shape), "labelled")
    fold = F.pmod("key", F.lit(FOLDS)).cast("int")
    models = []
    for i in range(len(categories)):

        def fit_one(table: pa.Table) -> pa.Table:
            """Fit one model and apply it to the rows it did not see."""
            table = table.sort_by("key")
            learn = np.array(table.column("learn").to_pylist(), bool)
            found = [np.array(x, np.int32) for x in table.column("found").to_pylist()]
            target = np.array([v[i] for v in table.column("y").to_pylist()])
            dense = np.array(table.column("earlier").to_pylist(), float).reshape(len(found), i)
            seen = np.flatnonzero(learn)
            model = fit([found[r] for r in seen], dense[seen], target[seen])
            rest = np.flatnonzero(~learn)
            p = model.probability([found[r] for r in rest], dense[rest]) if len(rest) else np.zeros(0)
            whole = table.column("model")[0].as_py() == FOLDS
            weights = [model.packed()] if whole else []
            keys = table.column("key").take(pa.array(rest)).to_pylist()
            return pa.table({"key": pa.array([*keys, *[None] * len(weights)], pa.int64()), "p": pa.array([*p, *[None] * len(weights)], pa.float64()), "weights": pa.array([*[None] * len(keys), *weights], pa.list_(pa.float64()))})

        last = i + 1 == len(categories)
        wanted = F.array(F.lit(FOLDS)) if last else F.sequence(F.lit(0), F.lit(FOLDS))
        dealt = rows.withColumn("model", F.explode(wanted)).withColumn("learn", F.col("model") != fold)
        fitted = materialize(dealt.groupBy("model").applyInArrow(fit_one, "key bigint, p double, weights array<double>"), "models")
        whole = fitted.filter("weights IS NOT NULL").select("weights").toArrow().column(0)
        models.append(LinearModel.unpacked(np.array(whole[0].as_py())) if len(whole) else fit([], np.zeros((0, i)), np.zeros(0)))
        if not last:
            unseen = fitted.filter("weights IS NULL").groupBy("key").agg(F.first("p").alias("p"))
            rows = materialize(rows.join(unseen, "key").select("key", "found", "y", F.concat("earlier", F.array("p")).alias("earlier")), "labelled")
    return Chain(categories, models)


def sample_labels(labels: DataFrame, max_rows: int = MAX_TRAIN_ROWS, id_col: str = "doc_id") -> DataFrame:
    """About ``max_rows`` labelled rows, chosen by a hash of their id; all of them if there are fewer."""
    n = labels.count()
    return labels.filter(F.pmod(F.xxhash64(F.lit("sample"), id_col), F.lit(max(n, 1))) < max_rows)
