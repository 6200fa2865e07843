"""Corpus jobs: each reads the tables in a folder and returns one result table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm import (
    alignment, byte_merges, contamination, packing, passages, quality, simhash, surrogates, text_rules, token_files, toxicity,
    whitening,
)
from cardsentry.llm.columns import fill
from cardsentry.llm.given_names import GIVEN_NAMES, read_given_names
from cardsentry.llm.labelled import in_fold
from cardsentry.llm.token_counts import count_tokens
from cardsentry.llm.tokenizing import byte_vocabulary
from cardsentry.session import new_work_dir


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def quality_model(spark: SparkSession, docs: DataFrame, folder: str) -> quality.RuleModel:
    """Quality rules learnt from the documents' labels outside the held-out fold."""
    return quality.learn_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"), in_fold(F.col("doc_id"), 4, 2))


def surrogate_key(spark: SparkSession) -> str:
    """Key of the surrogates for personal data: the session's spark.cardsentry.surrogateKey."""
    return spark.conf.get("spark.cardsentry.surrogateKey", "corpus")


def given_names(spark: SparkSession) -> surrogates.Names:
    """Given names by gender and script: the table at the session's spark.cardsentry.givenNames, or else a built-in list."""
    path = spark.conf.get("spark.cardsentry.givenNames", "")
    return read_given_names(spark.read.parquet(path)) if path else GIVEN_NAMES


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of 2048 tokens; one row per piece with its ids and their checksum."""
    pieces = packing.pack(docs, byte_vocabulary(), end_id=1, length=2048)
    return pieces.select("doc_id", "start", "length", F.crc32("piece").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "piece")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Report where each document's ids stand in the corpus's training sequences, with checksums in place of the ids."""
    return pack_documents(_documents(spark, folder)).drop("piece")


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back and report each document's ids as found there."""
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(_documents(spark, folder), path, byte_vocabulary(), end_id=2)
    return token_files.read_documents(spark.read.schema(token_files.SHARDS).parquet(path))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest doc_id among its near-duplicates."""
    classes = simhash.near_duplicates(_documents(spark, folder), shingle=4)
    return classes.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with rules learnt from the labelled documents outside the held-out fold."""
    docs, held_out = _documents(spark, folder), in_fold(F.col("doc_id"), 4, 2)
    scores = quality.score_quality(docs.select("doc_id", "text"), quality_model(spark, docs, folder))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity with a classifier learnt from the labelled documents outside the held-out fold."""
    labels, held_out = spark.read.parquet(f"{folder}/labels.parquet"), in_fold(F.col("doc_id"), 5, 0)
    scores = toxicity.score_toxicity(_documents(spark, folder), labels, held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and unigram tokens of each document, for sizing a corpus before it is tokenised."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(_documents(spark, folder), vocabulary)


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every 20-word passage that stands earlier in the corpus; one row per document with a digest of its rest."""
    kept = passages.remove_repeated_passages(_documents(spark, folder), window=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def text_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge each document by repetition rules and its distance from the corpus's languages."""
    judged = text_rules.judge_quality(_documents(spark, folder))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         "kept", "character_distance", "word_distance")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report the benchmark passages in each document, so that they can be kept out of training."""
    found = contamination.contamination(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "n_near")


def texts_without_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced by surrogates under the session's key."""
    docs = _documents(spark, folder)
    replaced = surrogates.replace_personal_data(docs, surrogate_key(spark), given_names(spark))
    return replaced.select("doc_id", "text", "n_replaced")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Place every embedding on the corpus's eight main components, with how far it lies from the mean.

    Entries are taken as whole multiples of 1/1024, which makes sums exact.
    `deviation` is the squared distance from the mean times n squared, and null
    where it leaves 64 bits.
    """
    steps = F.transform("embedding", lambda v: F.floor(v.cast("double") * 1024) + 100000)
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").where(whitening.usable("embedding")).select(
        "vec_id", steps.alias("steps"))
    fitted = whitening.fit_whitening(vectors, "steps")
    if fitted is None:
        return spark.createDataFrame([], "vec_id bigint, component int, n bigint, deviation bigint, whitened double, "
                                         "explained double, identity_error double")
    n, sums = F.lit(fitted.n).cast("bigint"), fill([int(s) for s in fitted.sums]).cast("array<bigint>")
    apart = F.zip_with("steps", sums, lambda v, total: F.try_subtract(F.try_multiply(v, n), total))
    squares = F.aggregate(apart, F.lit(0).cast("bigint"), lambda total, v: F.try_add(total, F.try_multiply(v, v)))
    placed = whitening.whiten(vectors.withColumn("deviation", squares), "steps", fitted, 8).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    error = whitening.identity_error(vectors, "steps", fitted, 8)
    return placed.select("vec_id", (F.col("place") + 1).alias("component"), n.alias("n"), "deviation", "whitened",
                         F.get(fill(fitted.explained[:8].tolist()), F.col("place")).alias("explained"),
                         F.lit(error).alias("identity_error"))


def byte_merge_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents with the multilingual byte-level vocabulary and decode them again; digests of both."""
    ranks = byte_merges.rank_file()
    decoded = byte_merges.decode_ids(byte_merges.encode_texts(_documents(spark, folder), ranks), ranks)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Compare how a byte-level and a sentencepiece tokenizer cut each document, for moving a model between them."""
    return alignment.link_counts(_documents(spark, folder), byte_vocabulary(),
                                 os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
