"""Jobs of the form ``job(spark, root) -> DataFrame`` over a folder of corpus
tables, each applying one operator with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import (
    backoff,
    mixing,
    near_duplicates,
    neighbours,
    outliers,
    packing,
    phrases,
    quality_model,
    repeated_spans,
    secrets,
    simhash,
    token_counts,
)
from staylens.llm.store import table

TOKEN_LIMIT = 4096


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(column: str, folds: int):
    """A fold from 0 that depends on the id alone; fold 1 is held out."""
    return F.crc32(F.col(column).cast("string")) % folds


def rule_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Which documents pass the text rules and lie near their group's centre."""
    return outliers.quality_rules(table(spark, root, "documents"))


def long_repeats_removed(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document without 50-word spans of earlier ones."""
    return repeated_spans.without_repeated_spans(table(spark, root, "documents"), digest=True)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a
    checksum of its ids."""
    pieces = packing.token_pieces(table(spark, root, "documents"), tokenizer("word_bpe_49k.json"))
    summed = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.place_pieces(summed)


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the
    held-out fold."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    model = quality_model.train(docs, labels.where(fold("doc_id", 3) != 1))
    scored = quality_model.score(docs, model)
    return scored.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", "predicted")


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document under a model of the documents outside
    the held-out fold."""
    scored = backoff.score_texts(table(spark, root, "documents"), fold("doc_id", 5) != 1)
    return scored.select("doc_id", (fold("doc_id", 5) == 1).alias("held_out"), *scored.columns[1:])


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document, by pattern and by ownership."""
    return secrets.secret_digest(secrets.scan_secrets(table(spark, root, "documents")))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document and whether they exceed the context limit."""
    counts = token_counts.count_tokens(table(spark, root, "documents"), tokenizer("piece_bpe_32k.model"))
    return token_counts.with_limit(counts, TOKEN_LIMIT)


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """The corpus with its sources brought to flattened shares."""
    return mixing.mix_sources(table(spark, root, "documents"))


def near_duplicates_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.near_duplicate_classes(table(spark, root, "documents"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return neighbours.nearest_neighbours(table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def fingerprint_components(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint, as hexadecimal digits, and the component of
    similar fingerprints that it belongs to."""
    found = simhash.simhash_components(table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def language_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The most tightly bound phrases of every language."""
    return phrases.collocations(table(spark, root, "documents"))
