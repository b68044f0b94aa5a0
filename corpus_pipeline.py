"""From raw documents to training data: a chain of stages over the whole corpus.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written as Parquet before the next stage reads it, so a lost executor or a
restart repeats one stage at most.  All but the last keep the documents' columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from propwise.llm import decontaminate, jaccard, mixing, quality_model, token_store
from propwise.llm.store import stored


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents graded toxic or poor by a model of the labelled ones."""
    return quality_model.keep_good(docs, quality_model.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return jaccard.without_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat a benchmark item."""
    return decontaminate.without_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents by their sources' weights; a document taken twice is two rows."""
    return mixing.apply_mix(docs)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token ids and return each document's place in them."""
    return token_store.store_and_read(docs)


STAGES = [
    ("quality classifier", quality),
    ("n-gram Jaccard join", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("mixing sources to target weights", mix),
    ("token-ID / binary output", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; returns the last stage's rows."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "corpus-stage")
    return docs
