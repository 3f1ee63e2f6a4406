"""Prepare the `documents` table for training, stage by stage.

Each stage takes (spark, docs, data_dir) and returns what it keeps; its result
is written as Parquet and read again as the next stage's `docs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flatstar.llm import decontamination, mixing, near_duplicates, quality, token_files
from flatstar.session import materialize
from flatstar.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.keep_good(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near-duplicates, keep the document with the smallest id."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the `benchmark` table."""
    return decontamination.without_benchmark(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents, twice at most, so that the sources reach their weights."""
    return mixing.mix(docs)


def write_token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write token-id files; returns place, length and checksum of every document in them."""
    return token_files.tokenize_documents(docs)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near-duplicates", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_texts),
    ("source mixing", mix_sources),
    ("token-id files", write_token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to `documents`, each to what the one before it wrote."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
