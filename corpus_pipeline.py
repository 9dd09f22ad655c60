"""Prepare a text corpus for language-model training, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame. Every stage's result is written
to the shared checkpoint folder and read back as the next one's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.llm import bpe, exact_dedup, mixing, quality_rules, simhash, texts


def filter_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that fail the quality rules of their language and source."""
    return quality_rules.keep_good(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_copies(docs, shingle=3, radius=2)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return mixing.repeat_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Turn the texts into token ids."""
    return bpe.encode(docs, texts.tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", filter_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = texts.documents(spark, folder)
    for name, stage in STAGES:
        docs = texts.stored(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
