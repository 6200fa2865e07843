import corpus_pipeline
import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from cardsentry.llm.tokenizing import encoder


def test_stages_keep_columns_and_good_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    counts = {}
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, sf01).cache()
        assert left.dtypes == docs.dtypes
        counts[name] = left.count()
    good = labels.where("quality = 1").join(docs, "doc_id").count()
    assert list(counts.values()) == sorted(counts.values(), reverse=True)
    assert counts["quality classifier"] > 0.8 * docs.count() * good / labels.count()
    assert left.join(labels.where("quality = 0"), "doc_id").count() < 0.1 * labels.where("quality = 0").count()
    packed = corpus_pipeline.pack_sequences(spark, left, sf01)
    assert packed.select(F.countDistinct("doc_id")).first()[0] == left.count()


def test_stages_survive_odd_tables(spark, odd_dir, frame, odd_texts):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, odd_dir).count() > 0
    odd = frame(odd_texts + [(None, None), (3, "\n\n")])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, odd, odd_dir).columns == odd.columns
        assert stage(spark, docs.limit(0), odd_dir).count() == 0


def test_packing_keeps_the_token_ids(spark, frame, vocabulary, sf01):
    texts = ["A first text.", "word " * 3000, ""]
    rows = corpus_pipeline.pack_sequences(spark, frame(list(enumerate(texts))), sf01).orderBy("doc_id", "start").collect()
    for doc, text in enumerate(texts):
        ids = np.frombuffer(b"".join(r.piece for r in rows if r.doc_id == doc), "<i4")
        assert ids.tolist() == [*encoder(vocabulary).encode(pa.array([text]))[0], 1]
