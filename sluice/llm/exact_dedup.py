"""Exact duplicates found by progressive refinement.

Most texts are told apart by their length alone and most of the rest by a hash of their
beginning, so only texts that still share both with another text are hashed in full. All
steps but the last move a few bytes per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.storage import materialize

WHITE_SPACE = " \t\n\x0b\f\r"
PREFIX_CHARS = 256


def without_white_space(text: Column) -> Column:
    """The text without ASCII white space; null becomes the empty text."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", hash_all: bool = False) -> DataFrame:
    """One row per input row: which row of its group of equal texts stays.

    Texts are equal when they are identical without their ASCII white space; null counts as
    empty, and all empty texts are one group. The row with the most characters stays, then
    the one with the smallest id (null ids last). Rows that repeat an id and its text are
    reported one by one, and only the first of them can stay. Other columns are ignored; an
    empty table gives an empty result.

    Returns ``id_col``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``, the hash
    of the text without white space. The hash is null for texts that were told apart before
    the last step, unless ``hash_all`` asks for it.
    """
    norm = without_white_space(F.col("text"))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).select(
        "id",
        "text",
        F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
        F.length(norm).alias("length"),
        F.xxhash64(F.substring(norm, 1, PREFIX_CHARS)).alias("prefix"),
    )
    keys = rows.groupBy("length", "prefix").agg(F.count("*").alias("rows"))
    keys = materialize(keys, "prefixes")
    shared_length = keys.groupBy("length").agg(F.sum("rows").alias("n")).filter("n > 1").select("length")
    shared_prefix = materialize(keys.filter("rows > 1").join(shared_length, "length", "left_semi").select("length", "prefix"), "candidates")

    undecided = F.col("candidate").isNotNull()
    sha = F.sha2(without_white_space(F.col("text")), 256)
    hashed = (
        rows.join(shared_prefix.withColumn("candidate", F.lit(True)), ["length", "prefix"], "left")
        .select("id", "n_chars", undecided.alias("compared"), (sha if hash_all else F.when(undecided, sha)).alias("sha"))
        .groupBy("id", "n_chars", "compared", "sha")
        .agg(F.count("*").alias("repeats"))
    )
    hashed = materialize(hashed, "hashed")
    groups = (
        hashed.filter("compared")
        .groupBy("sha")
        .agg(F.min(F.struct(-F.col("n_chars"), F.col("id").isNull(), F.col("id").alias("id"))).alias("best"), F.sum("repeats").alias("n"))
        .select("sha", F.col("best.id").alias("keep"), (-F.col("best.col1")).alias("keep_chars"), "n")
    )
    compared = hashed.filter("compared").join(groups, "sha")
    alone = hashed.filter("not compared").select("sha", "id", "n_chars", "compared", "repeats", F.col("id").alias("keep"), F.col("n_chars").alias("keep_chars"), F.col("repeats").alias("n"))
    stays = F.col("id").eqNullSafe(F.col("keep")) & (F.col("n_chars") == F.col("keep_chars")) & (F.col("copy") == 1)
    return (
        compared.unionByName(alone)
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("repeats").cast("int"))))
        .select(
            F.col("id").alias(id_col),
            F.col("keep").alias("keep_id"),
            F.col("n").cast("long").alias("group_size"),
            stays.alias("kept"),
            F.col("sha").alias("text_sha256"),
        )
    )
