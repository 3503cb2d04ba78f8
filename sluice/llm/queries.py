"""The operators applied to a folder of tables, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import alignment, bpe, exact_dedup, language_id, line_dedup, manifest, minhash, mixing, pseudonyms, repeats, shingle_join, simhash, toxicity

MIX_WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3.0
MIX_SEED = 20260101
TOKENIZER_FILE = "word_bpe_49k.json"
ALIGNED_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
MANIFEST_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
SIMHASH_WORDS = 4
SIMHASH_BITS = 4
REPEAT_BYTES = 400
SHINGLE_WORDS = 5
SHARED_PERCENT = 80
TOXICITY_CHAIN = ("quality", "toxic")
TOXIC_FROM = 0.12


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a 5:2:1 mix of all sources takes, at most three epochs each."""
    mixed = mixing.mix_sources(documents(spark, sf_dir), MIX_WEIGHTS, MAX_EPOCHS, MIX_SEED)
    size = mixing.word_count(F.col("doc.text"))
    return mixed.select("doc.doc_id", size.alias("size"), "plan", "copies").select(
        "doc_id", "size", F.col("plan.size").alias("source_size"), "plan.target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays and the hash of its text."""
    return exact_dedup.exact_duplicates(documents(spark, sf_dir), hash_all=True)


def pseudonymized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text with pseudonyms in place of personal data, keyed by the environment variable PSEUDONYM_KEY."""
    return pseudonyms.pseudonymize(documents(spark, sf_dir).select("doc_id", "text"), os.environ["PSEUDONYM_KEY"])


def tokenized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its token ids and of the text they decode to."""
    tokens = bpe.tokenize(documents(spark, sf_dir), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return tokens.select(
        "doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded"), 256).alias("decoded_sha256")
    )


def toxicity_chain(spark: SparkSession, sf_dir: str) -> toxicity.Chain:
    """The classifier chain learned from the labelled documents."""
    labels = toxicity.sample_labels(spark.read.parquet(f"{sf_dir}/labels.parquet"))
    labelled = documents(spark, sf_dir).select("doc_id", "text").join(labels, "doc_id")
    return toxicity.fit_chain(labelled, TOXICITY_CHAIN)


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's probabilities along the chain and whether it counts as toxic."""
    scored = toxicity.score(documents(spark, sf_dir), toxicity_chain(spark, sf_dir))
    return scored.withColumn("toxic", F.col("p_toxic") >= TOXIC_FROM)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and its group of near-duplicates."""
    return simhash.near_duplicates(documents(spark, sf_dir), SIMHASH_WORDS, SIMHASH_BITS)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's predicted language; a quarter of the documents is never learned from."""
    docs = documents(spark, sf_dir).select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = language_id.learn(docs.filter(~held_out))
    return language_id.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without its repeated passages of 400 bytes or more."""
    kept = repeats.remove_repeats(documents(spark, sf_dir), REPEAT_BYTES)
    text = F.make_valid_utf8(F.col("kept").cast("string"))  # a passage may end inside a character
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), text.alias("text"))


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """MinHash fingerprints of every document and of a half-edited version of it."""
    rows = minhash.fingerprints_with_edits(documents(spark, sf_dir))
    return rows.withColumn("edited", F.sha2("edited", 256)).withColumnRenamed("edited", "edited_sha256")


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that occurred before, exactly or within two edits."""
    lines = line_dedup.dedup_lines(documents(spark, sf_dir))
    return lines.select("doc.doc_id", "text", "n_lines", "n_repeated", "n_near")


def like_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its group of documents that share four fifths of their five-word shingles."""
    return shingle_join.like_groups(documents(spark, sf_dir), SHINGLE_WORDS, SHARED_PERCENT)


def dataset_manifest(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The Merkle proof of every document, with one subtree per language."""
    return manifest.manifest(docs, MANIFEST_COLUMNS, "lang", keep=keep)


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how common the matches are in all documents."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ALIGNED_FILES]
    groups = alignment.token_groups(documents(spark, sf_dir), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return alignment.link_counts(groups.withColumn("groups", digest).withColumnRenamed("groups", "groups_sha256"), alignment.vocabulary_size(files[1]))
