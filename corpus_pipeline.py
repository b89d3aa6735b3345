"""Corpus cleaning in five stages, from raw documents to token ids.

Each stage takes ``(spark, docs, data_dir)`` and returns a table, which is written as
Parquet and read back as the next stage's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.llm import bpe, corpus, decontamination, lines, quality, simhash


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.keep_good_texts(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take lines that recur across documents out of the texts."""
    return lines.drop_recurring_lines(spark, docs)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id."""
    return simhash.drop_near_duplicates(spark, docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.drop_leaked(spark, docs, decontamination.read_benchmark(spark, data_dir))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the token ids of each text."""
    return bpe.encode_texts(docs, corpus.tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontaminate),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order, over the whole ``documents`` table."""
    docs = corpus.read_documents(spark, data_dir)
    for _, stage in STAGES:
        docs = corpus.keep(spark, stage(spark, docs, data_dir))
    return docs
