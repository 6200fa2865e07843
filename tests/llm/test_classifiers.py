import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from cardsentry.llm import quality, queries, toxicity
from cardsentry.llm.labelled import in_fold, training_sample
from cardsentry.llm.text_statistics import statistics_of


def accuracy(scores, labels, label):
    """Share of held-out documents that are predicted right, for each value of the label."""
    found = scores.where("held_out").join(labels.where(F.col(label).isNotNull()), "doc_id")
    right = found.groupBy(label).agg(F.avg((F.col("predicted") == F.col(label)).cast("int")).alias("share")).collect()
    return {r[label]: r.share for r in right}


def test_quality_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    shares = accuracy(queries.quality_scores(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"), "quality")
    assert shares[1] > 0.97 and shares[0] > 0.9


def test_toxicity_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    shares = accuracy(queries.toxicity_scores(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"), "toxic")
    assert shares[0] > 0.99 and shares[1] > 0.85


def test_held_out_labels_change_nothing(spark):
    labels = spark.createDataFrame([Row(doc_id=i, quality=i % 2) for i in range(200)] + [Row(doc_id=None, quality=1)])
    sample = training_sample(labels, "quality", in_fold(F.col("doc_id"), 4, 2), 50).collect()
    assert len(sample) == 50
    assert all(zlib.crc32(str(r.doc_id).encode()) % 4 != 2 and r.label == r.doc_id % 2 for r in sample)


@pytest.mark.parametrize("value", [None, 0, 1])
def test_labels_of_one_kind_or_none(frame, spark, odd_texts, value):
    rows = [] if value is None else [(d, value, value) for d, _ in odd_texts]
    labels = spark.createDataFrame(rows, "doc_id bigint, quality int, toxic int")
    docs, never = frame(odd_texts), F.lit(False)
    scores = quality.score_quality(docs, quality.learn_quality(docs, labels, never))
    assert scores.columns == [*docs.columns, "score"]
    assert {round(r.score) for r in scores.collect()} == {1 if value is None else value}
    assert {round(r.score) for r in toxicity.score_toxicity(docs, labels, never).collect()} == {value or 0}
    assert quality.score_quality(frame([]), quality.RuleModel(0.0, ())).count() == 0


def test_statistics_of_small_texts():
    found = statistics_of(pa.array(["a b c d a b c d", "", "x x x", "AB, 12\n"]))
    assert found["words"].tolist() == [8, 0, 3, 2]
    assert found["repeated_windows"].tolist() == [0.4, 0, 0, 0]
    assert np.allclose(found["same_as_previous"], [0, 0, 2 / 3, 0])
    assert np.allclose(found["upper"], [0, 0, 0, 2 / 7]) and np.allclose(found["digits"], [0, 0, 0, 2 / 7])
    assert np.allclose(found["one_letter"], [1, 0, 1, 0])


def test_word_ngrams_depend_on_the_word_alone():
    words = ["trash", "a", "", "trashy", "überall"]
    ngrams, bounds = toxicity.word_ngrams(pa.array(words))
    for i, word in enumerate(words):
        alone, _ = toxicity.word_ngrams(pa.array([word]))
        assert sorted(ngrams[bounds[i]:bounds[i + 1]].tolist()) == sorted(alone.tolist())
        size = len(word) + 2
        assert len(alone) == sum(max(size - n + 1, 0) for n in toxicity.SIZES)


def test_weights_of_many_words_need_little_memory():
    words = pa.array([f"made{i}up" for i in range(100_000)])
    weights = np.random.default_rng(1).normal(size=toxicity.BUCKETS)
    ngrams, bounds = toxicity.word_ngrams(words)
    tracemalloc.start()
    found = toxicity.word_weights(words, weights)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.allclose(found, np.add.reduceat(weights[ngrams], bounds[:-1]))
    assert peak < 20_000_000 and len(toxicity.word_weights(words[:0], weights)) == 0


def made_up_comments():
    """Texts made up for the test: of 60 insults in 600, eight use a rare word only."""
    plain = ["the river runs past the old mill", "we met near the station at noon", "her garden has roses and beans"]
    texts = [(i, f"{plain[i % 3]} {plain[i % 2]}", 0) for i in range(540)]
    return texts + [(540 + i, f"{plain[i % 3]} you {'zounderkite' if i < 8 else 'idiot'}", 1) for i in range(60)]


def test_rare_toxic_word_raises_the_score(spark):
    rows = spark.createDataFrame(made_up_comments(), "doc_id bigint, text string, toxic int")
    asked = ["her garden has roses", "her garden has roses you Zounderkite", "her garden has roses you idiot"]
    docs = rows.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(asked, 1000)), "doc_id bigint, text string"))
    found = toxicity.score_toxicity(docs, rows.select("doc_id", "toxic"), F.lit(False)).where("doc_id >= 1000")
    clean, rare, common = [r.score for r in found.orderBy("doc_id").collect()]
    assert clean < 0.2 and rare > 0.5 and common > 0.5


def test_toxicity_scores_are_sums_of_weights(spark):
    rows = spark.createDataFrame(made_up_comments(), "doc_id bigint, text string, toxic int")
    intercept, weights = toxicity.fit_toxicity(rows.select("text", F.col("toxic").cast("double").alias("label")))
    found = toxicity.score_toxicity(rows.select("doc_id", "text"), rows.select("doc_id", "toxic"), F.lit(False))
    scores = {r.doc_id: r.score for r in found.collect()}
    for doc_id, text, _ in made_up_comments()[530:560]:
        total = intercept + sum(weights[n] for word in set(text.lower().split())
                                for n in toxicity.word_ngrams(pa.array([word]))[0])
        assert abs(scores[doc_id] - 1 / (1 + np.exp(-total))) < 1e-6
