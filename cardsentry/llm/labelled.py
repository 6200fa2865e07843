"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """True for documents whose crc32 of the id's text leaves `fold` when divided by `folds`."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def training_sample(labels: DataFrame, label: str, held_out: Column, max_rows: int) -> DataFrame:
    """At most `max_rows` labelled documents outside the held-out fold: doc_id and label (0 or 1).

    The choice depends on the ids alone, so it is the same in every run. The
    result is small by construction, so it is marked for broadcast.
    """
    usable = (labels.where(~held_out & F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(F.max(label).cast("double").alias("label")))
    return F.broadcast(usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
