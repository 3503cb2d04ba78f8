"""Prepare a document corpus for training a language model.

``run`` drops toxic documents, repeated lines and near-duplicate documents, mixes the sources to
their target weights and encodes the result. Each stage reads all that the one before it kept;
results are written to shared storage in between, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import bpe, line_dedup, mixing, queries, simhash, toxicity
from sluice.llm.storage import materialize


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def with_text(columns: list[str], row: str, text: Column) -> list[Column]:
    """The columns of a packed row with a new text and, where there is one, its new length."""
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return [(new[c] if c in new else F.col(row).getField(c)).alias(c) for c in columns]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier chain, learned from the labelled ones, does not find toxic."""
    chain = queries.toxicity_chain(spark, sf_dir)
    others = [c for c in docs.columns if c != "text"]
    packed = docs.select(F.struct(*map(quoted, others)).alias("rest"), "text")
    clean = toxicity.score_rows(packed, chain).filter(F.col("p_toxic") < queries.TOXIC_FROM)
    return clean.select(*[(F.col("text") if c == "text" else F.col("rest").getField(c)).alias(c) for c in docs.columns])


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that occurred before; those with nothing else in them go."""
    lines = line_dedup.dedup_lines(docs)
    emptied = (F.col("n_repeated") + F.col("n_near") > 0) & ~F.coalesce(F.col("text").rlike(r"\S"), F.lit(False))
    return lines.filter(~emptied).select(*with_text(docs.columns, "doc", F.col("text")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    key = F.struct(F.col("doc_id").isNull().alias("unknown"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("tie"))
    groups = simhash.near_duplicates(docs.select(key.alias("key"), "text"), queries.SIMHASH_WORDS, queries.SIMHASH_BITS, id_col="key")
    stays = groups.filter(F.col("key").eqNullSafe(F.col("component_id"))).select(F.xxhash64("key").alias("key"))
    packed = docs.select(F.struct("*").alias("doc"), F.xxhash64(key).alias("key"))
    return packed.join(stays, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    mixed = mixing.mix_sources(docs, queries.MIX_WEIGHTS, queries.MAX_EPOCHS, queries.MIX_SEED).filter("copies > 0")
    return mixed.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document and the text they decode to."""
    tokens = bpe.tokenize(docs, os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    return tokens.withColumn("n_tokens", F.floor(F.octet_length("ids") / 4))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    docs = queries.documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
