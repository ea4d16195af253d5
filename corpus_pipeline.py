"""Prepare a document corpus for training: drop low-quality texts, keep one of
each group of near-duplicates, redact secrets, mix the sources and pack the
result into token sequences.

Each stage takes (spark, docs, root) and works on what the one before it left;
``root`` is the folder of corpus tables, which also holds the quality labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.llm import mixing, near_duplicates, packing, quality_model, secrets
from staylens.llm.queries import tokenizer
from staylens.llm.store import stored, table


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Learn quality from the labelled documents and drop those it rejects."""
    model = quality_model.train(docs, table(spark, root, "labels"))
    return quality_model.accepted(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return near_duplicates.without_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return secrets.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or drop documents towards flattened source shares, in random order."""
    return mixing.mix_sources(docs).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token sequences of 2,048 ids at most, piece by piece."""
    return packing.pack_documents(docs, tokenizer("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents, each result stored as Parquet."""
    docs = table(spark, root, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, root))
    return docs
