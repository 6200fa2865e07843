"""Toxicity classifier: character n-grams of words, weighted by naive Bayes log-count ratios."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from cardsentry.llm.labelled import training_sample
from cardsentry.llm.storage import store
from cardsentry.llm.words import gather_runs, sums_between, text_chunks, word_codes

SIZES = (3, 4, 5)  # characters of an n-gram
BUCKETS = 1 << 20
SAMPLE_BYTES = 500_000  # of text whose n-grams are held at once, some 100 bytes for each byte of text
WORDS = 10_000  # whose n-grams are held at once for their weights
VECTOR = "struct<type: tinyint, size: int, indices: array<int>, values: array<double>>"  # how Spark stores a vector


def word_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of each word between two spaces, and the words' bounds in that list."""
    spaced = pc.binary_join_element_wise("", words, "", " ")
    ends = np.cumsum(pc.utf8_length(spaced).to_numpy(zero_copy_only=False).astype(np.int64))
    raw = np.frombuffer("".join(spaced.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.uint64)
    left = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(len(raw))
    hashed, owners = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    mixed = np.zeros(len(raw), np.uint64)
    for size in range(1, min(max(SIZES), len(raw)) + 1):
        begun = mixed[:len(raw) - size + 1]
        begun[:] = (begun + raw[size - 1:] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        if size in SIZES:
            at = np.flatnonzero(left >= size)
            hashed.append(((mixed[at] + np.uint64(size)) * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(44)).astype(np.int64))
            owners.append(np.searchsorted(ends, at, side="right"))
    owners = np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return np.concatenate(hashed)[order], np.searchsorted(owners[order], np.arange(len(words) + 1))


def word_weights(words: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Summed weight of each word's n-grams."""
    found = [np.zeros(0)]
    for first in range(0, len(words), WORDS):
        ngrams, cuts = word_ngrams(words.slice(first, WORDS))
        found.append(sums_between(weights[ngrams], cuts))
    return np.concatenate(found)


def distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Like word_codes for lower-cased texts, but with each word once in a text."""
    codes, bounds, words = word_codes(pc.utf8_lower(texts))
    owners = np.repeat(np.arange(len(texts)), np.diff(bounds))
    once = np.unique(owners * max(len(words), 1) + codes)
    return once % max(len(words), 1), np.searchsorted(once, np.arange(len(texts) + 1) * max(len(words), 1)), words


def _count(sample: DataFrame) -> DataFrame:
    """bucket, label and `n`: in how many distinct words of documents with the label an n-gram stands."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BUCKETS))
        for batch in batches:
            labels = batch.column("label").to_numpy().astype(np.int64)
            for first, texts in text_chunks(batch.column("text"), SAMPLE_BYTES):
                codes, bounds, words = distinct_words(texts)
                ngrams, cuts = word_ngrams(words)
                toxic = np.repeat(labels[first:first + len(texts)], np.diff(bounds))
                for label in (0, 1):
                    uses = np.bincount(codes[toxic == label], minlength=len(words))
                    totals[label] += np.bincount(ngrams, np.repeat(uses, np.diff(cuts)), BUCKETS)
        label, bucket = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(label), pa.array(totals[label, bucket])],
                                         names=["bucket", "label", "n"])

    parts = sample.mapInArrow(count, "bucket bigint, label bigint, n double")
    return parts.groupBy("bucket").agg(*[F.sum(F.when(F.col("label") == v, F.col("n")).otherwise(0.0)).alias(f"n{v}")
                                         for v in (0, 1)])


def _scaled(sample: DataFrame, ratios: np.ndarray) -> DataFrame:
    """label and a vector of the counts of n-grams with a ratio, each times that ratio.

    Stored, as the regression reads them more than once.
    """
    telling = np.flatnonzero(ratios)
    place = np.full(BUCKETS, -1)
    place[telling] = np.arange(len(telling))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_chunks(batch.column("text"), SAMPLE_BYTES):
                codes, bounds, words = distinct_words(texts)
                ngrams, cuts = word_ngrams(words)
                sizes = np.diff(cuts)[codes]
                chosen = place[ngrams[gather_runs(cuts[codes], sizes)]]
                ends = np.concatenate(([0], np.cumsum(sizes)))[bounds]
                rows = [np.unique(x[x >= 0], return_counts=True) for x in np.split(chosen, ends[1:-1])]
                found, counts = pa.array([r[0] for r in rows], pa.list_(pa.int32())), [r[1] * ratios[telling[r[0]]] for r in rows]
                sparse = [pa.array(np.zeros(len(rows), np.int8)), pa.array(np.full(len(rows), len(telling), np.int32)),
                          found, pa.array(counts, pa.list_(pa.float64()))]
                vectors = pa.StructArray.from_arrays(sparse, names=["type", "size", "indices", "values"])
                yield pa.RecordBatch.from_arrays([batch.column("label").slice(first, len(texts)), vectors],
                                                 names=["label", "features"])

    schema = StructType().add("label", DoubleType()).add("features", VectorUDT())
    return store(sample.mapInArrow(features, f"label double, features {VECTOR}"), "toxicity-vectors", schema=schema)


def log_count_ratios(counts: DataFrame, errors: float) -> np.ndarray:
    """For every bucket, the log of how much more common its n-grams are in toxic text than in other text.

    A ratio is brought nearer to 0 by `errors` times its standard error, as few
    uses prove little. It is 0 where chance may explain all of it.
    """
    seen, ratios = counts.toPandas(), np.zeros(BUCKETS)  # at most BUCKETS rows
    n = seen[["n0", "n1"]].to_numpy() + 0.5
    clean, toxic = np.log(n / n.sum(axis=0)).T
    ratio = toxic - clean
    ratios[seen["bucket"].to_numpy()] = np.sign(ratio) * np.maximum(np.abs(ratio) - errors * np.sqrt((1 / n).sum(axis=1)), 0)
    return ratios


def fit_toxicity(sample: DataFrame, errors: float = 2.0, penalty: float = 0.001) -> tuple[float, np.ndarray]:
    """Intercept and the weight of every n-gram bucket, from rows with text and `label` (0 or 1).

    Counts of n-grams are scaled by their log-count ratios, so that the penalty
    of the sparse logistic regression spares telling n-grams. All n-grams whose
    ratio is more than chance take part, however rare they are. Without any such
    n-gram, or without rows of both labels, every text gets one score.
    """
    weights = np.zeros(BUCKETS)
    seen = {r["label"] for r in sample.select("label").distinct().collect()}
    if len(seen) < 2:
        return (30.0 if seen == {1.0} else -30.0), weights
    ratios = log_count_ratios(_count(sample), errors)
    if not ratios.any():
        toxic = sample.agg(F.avg("label")).first()[0]
        return float(np.log(toxic / (1 - toxic))), weights
    fitted = LogisticRegression(regParam=penalty, elasticNetParam=0.9, standardization=False, maxIter=60).fit(
        _scaled(sample, ratios))
    weights[ratios != 0] = fitted.coefficients.toArray() * ratios[ratios != 0]
    return float(fitted.intercept), weights


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column, train_rows: int = 20_000) -> DataFrame:
    """Score every document: doc_id and `score`, from 0 to 1, higher for more toxic text.

    docs: doc_id, text. labels: doc_id, toxic (1 toxic, 0 not; others are
    ignored). The classifier is fitted on at most `train_rows` labelled
    documents for which `held_out` is false, and sees nothing but the text.
    Every distinct word of a whole text counts once. Null and empty texts get
    the score of a text without words, repeated rows get a score each, and an
    empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    sample = store(texts.join(training_sample(labels, "toxic", held_out, train_rows), "doc_id"), "toxicity-sample")
    intercept, weights = fit_toxicity(sample)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_chunks(batch.column("text")):
                codes, bounds, words = distinct_words(texts)
                total = intercept + sums_between(word_weights(words, weights)[codes], bounds)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(texts)),
                                                  pa.array(1 / (1 + np.exp(-np.clip(total, -50, 50))))],
                                                 names=["doc_id", "score"])

    return texts.mapInArrow(score, "doc_id bigint, score double")
