"""Benchmark passages in training documents, found with a positional inverted index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.llm.columns import let, parts
from cardsentry.llm.storage import store
from cardsentry.operators.joins import bounded_broadcast

#: Everything but digits, letters and characters beyond ASCII separates terms.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MAX_BROADCAST = 1_000_000  # rows of a side that is broadcast; larger ones are shuffled


def terms(text: Column) -> Column:
    """A text's terms in order, with A-Z in lower case."""
    return parts(F.translate(text, UPPER, LOWER), SEPARATORS)


def item_terms(items: DataFrame, window: int) -> DataFrame:
    """One row per term of each distinct item: item, item_id, at (from 0), term, n (terms of a window)."""
    listed = (items.select("item_id", "text").distinct().select("item_id", terms(F.col("text")).alias("terms"))
              .where(F.size("terms") > 0).withColumn("item", F.xxhash64("item_id", "terms")).distinct())
    return listed.select("item", "item_id", F.least(F.size("terms"), F.lit(window)).alias("n"),
                         F.posexplode("terms").alias("at", "term"))


def build_index(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Postings (term, next, doc_id, at) of the terms in `wanted`, stored in the order of the documents.

    `next` is the term that follows, so the lists of two neighbouring terms are
    intersected by reading one. Terms outside `wanted` can't match a test item,
    so the index leaves them out.
    """
    pairs = let(terms(F.col("text")), lambda words: F.transform(
        words, lambda word, i: F.struct(word.alias("term"), F.get(words, i + 1).alias("next"))))
    found = docs.select("doc_id", F.posexplode(pairs).alias("at", "pair")).select("doc_id", "at", "pair.*")
    return store(found.join(bounded_broadcast(wanted.select("term").distinct(), MAX_BROADCAST), "term"), "postings")


def _rarest(index: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """For each window of each item, its rarest pair of neighbouring terms: item, at, term, next.

    An item of one term has that alone, with an empty `next`. Windows with a
    pair that no document has can't occur and are left out.
    """
    order = Window.partitionBy("item").orderBy("at")
    paired = items.withColumn("next", F.when(F.col("n") == 1, "").otherwise(F.lead("term").over(order)))
    known = store(paired.select("term", "next").distinct(), "item-pairs")
    counts = index.join(bounded_broadcast(known, MAX_BROADCAST), ["term", "next"]).groupBy("term", "next").count()
    counted = paired.join(counts, ["term", "next"], "left").withColumn(
        "count", F.when(F.col("n") == 1, 1).otherwise(F.coalesce("count", F.lit(0))))
    windows = counted.withColumn("window", F.collect_list(F.struct("count", "at", "term", "next")).over(
        order.rowsBetween(0, window - 1))).where(F.size("window") == F.col("n"))
    inner = F.slice("window", F.lit(1), F.greatest(F.col("n") - 1, F.lit(1)))
    return (windows.select("item", F.array_min(inner).alias("least")).where("least.count > 0")
            .select("item", "least.at", "least.term", "least.next").distinct())


def phrase_matches(index: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Exact matches: doc_id, item, item_id, start and length of each run of matching windows in a document.

    The postings of a window's rarest pair of terms, moved back by its offset
    in the item, give the few places where the item can lie. There the
    postings of all its other terms are intersected, and runs of a window's
    length or more match.
    """
    rarest = store(_rarest(index, items, window).select("item", F.col("at").alias("offset"), "term", F.col("next").alias("then")),
                   "rarest-terms")
    places = index.join(bounded_broadcast(rarest, MAX_BROADCAST), "term").where("then = next or then = ''")
    places = store(places.select("doc_id", "item", (F.col("at") - F.col("offset")).alias("place")).distinct(), "item-places")
    nearby = index.join(bounded_broadcast(store(places.select("doc_id").distinct(), "item-documents"), MAX_BROADCAST),
                        "doc_id", "left_semi")
    expected = places.join(items, "item").select("doc_id", "item", "item_id", "n", "place", "term", F.col("at").alias("offset"),
                                                 (F.col("place") + F.col("at")).alias("at"))
    met = expected.join(nearby, ["doc_id", "at", "term"]).drop("term").distinct()
    along = Window.partitionBy("doc_id", "item", "place").orderBy("at")
    runs = met.withColumn("run", F.col("at") - F.row_number().over(along))
    return (runs.groupBy("doc_id", "item", "item_id", "place", "run", "n").agg(F.min("at").alias("start"), F.count("*").alias("length")).where("length >= n")
            .select("doc_id", "item", "item_id", "start", "length"))


def near_matches(index: DataFrame, items: DataFrame, slop: int = 20) -> DataFrame:
    """Proximity matches: documents (doc_id, item_id) with an item's two rarest terms within `slop` words, in any order."""
    counted = items.select("item", "item_id", "term").distinct().join(index.groupBy("term").count(), "term")
    order = Window.partitionBy("item").orderBy("count", "term")
    rare = counted.withColumn("rank", F.row_number().over(order)).where("rank <= 2").select("item", "item_id", "term", "rank")
    along = Window.partitionBy("doc_id", "item").orderBy("at", "rank")
    found = index.join(bounded_broadcast(store(rare, "rare-terms"), MAX_BROADCAST), "term")
    found = (found.withColumn("gap", F.col("at") - F.lag("at").over(along))
             .withColumn("other", F.lag("rank").over(along) != F.col("rank")))
    return found.where(F.col("other") & (F.col("gap") <= slop)).select("doc_id", "item_id").distinct()


def _hits(index: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Hit words and items of each document that has any: doc_id, n_hit, items."""
    runs = phrase_matches(index, items, window)
    places = runs.select("doc_id", "item_id", F.explode(F.expr("sequence(start, start + int(length) - 1)")).alias("at"))
    return places.groupBy("doc_id").agg(F.count_distinct("at").alias("n_hit"),
                                        F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 20) -> DataFrame:
    """Benchmark items found in every document.

    docs: doc_id, text. benchmark: item_id, text. Other columns are ignored.
    Returns doc_id, n_words, n_hit (words inside any occurrence of an item's
    `window`-word windows; a shorter item is one window), items (the item_ids
    with such windows, as sorted text) and n_near (items whose two rarest terms
    stand within `slop` words).

    Null and empty texts have no words and match nothing. Repeated items count
    once, items without an id add hits but no entry in `items`, repeated rows
    of a document give repeated rows, and rows without a doc_id get no hits.
    """
    items = store(item_terms(benchmark, window), "item-terms")
    texts = docs.select("doc_id", "text")
    index = build_index(texts, items)
    hits = _hits(index, items, window)
    near = near_matches(index, items, slop).groupBy("doc_id").agg(F.count("*").alias("n_near"))
    found = store(hits.join(near, "doc_id", "full"), "contaminated")
    counted = texts.select("doc_id", F.size(parts(F.col("text"), SEPARATORS)).cast("bigint").alias("n_words"))
    return counted.join(found, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), F.coalesce("n_near", F.lit(0)).alias("n_near"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents without any benchmark window, with all their columns; rows without a doc_id stay.

    Items shorter than a window are ignored: a word or a common phrase is no sign of a leak.
    """
    long = benchmark.where(F.size(parts(F.col("text"), SEPARATORS)) >= window)
    items = store(item_terms(long, window), "item-terms")
    hits = store(_hits(build_index(docs, items), items, window).select("doc_id"), "contaminated")
    return docs.join(hits, "doc_id", "left_anti")
