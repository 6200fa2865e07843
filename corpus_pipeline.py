"""Prepare a corpus for training: from raw documents to packed token sequences.

Every stage takes (spark, docs, folder) and returns what it keeps; all but the
last keep the documents' columns. `folder` holds the tables that stages learn
from or compare with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsentry.llm import contamination, quality, queries, simhash, surrogates
from cardsentry.llm.storage import store


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.keep_good_texts(docs, queries.quality_model(spark, docs, folder), least=0.7)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return simhash.keep_one_of_each_class(docs, shingle=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return contamination.remove_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put surrogates in place of personal data."""
    return surrogates.replace_personal_data(docs, queries.surrogate_key(spark), queries.given_names(spark), counted=None)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences; `piece` holds the token ids."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is stored before the next reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
