"""Removal of passages that repeat earlier text, found with suffix automata of first occurrences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.storage import store
from cardsentry.llm.words import gather_runs, text_chunks, word_codes

GRAM = 12  # words of an anchor; shorter ones are common in unrelated texts
SHARD_WORDS = 2_000_000  # words that one task compares with one reference document, about
MIX = np.uint64(0x9E3779B97F4A7C15)


class SuffixAutomaton:
    """All substrings of a reference, with the earliest place of each.

    Words are added one by one. A state stands for the substrings that end at
    the same places; `first` is the earliest of these.
    """

    def __init__(self) -> None:
        self.next: list[dict[str | int, int]] = [{}]
        self.link, self.length, self.first = [-1], [0], [-1]
        self.last = 0

    def add(self, word: str | int) -> None:
        new = len(self.next)
        self.next.append({})
        self.length.append(self.length[self.last] + 1)
        self.first.append(self.length[new] - 1)
        self.link.append(0)
        at = self.last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            to = self.next[at][word]
            if self.length[to] > self.length[at] + 1:
                clone = len(self.next)
                self.next.append(dict(self.next[to]))
                self.length.append(self.length[at] + 1)
                self.first.append(self.first[to])
                self.link.append(self.link[to])
                while at >= 0 and self.next[at].get(word) == to:
                    self.next[at][word] = clone
                    at = self.link[at]
                self.link[to] = to = clone
            self.link[new] = to
        self.last = new

    def matches(self, words: list[str], length: int) -> list[int]:
        """For each run of `length` words: where it first ends in the reference, or -1."""
        following, link, longest, first = self.next, self.link, self.length, self.first
        at, size, found = 0, 0, []
        for word in words:
            while at and word not in following[at]:
                at = link[at]
                size = longest[at]
            if word in following[at]:
                at = following[at][word]
                size += 1
                while longest[link[at]] >= length:  # a shorter match of the last words is enough
                    at = link[at]
                    size = longest[at]
            found.append(first[at] if size >= length else -1)
        return found[length - 1:]


def _sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    span = 1
    while span * 2 <= size:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (size - span)], values[size - span:])


def window_anchors(texts: pa.Array, window: int) -> tuple[np.ndarray, ...]:
    """Anchors of all `window`-word windows: row, anchor, first and last window start.

    A window's anchor is its GRAM-word sequence with the smallest hash, so
    equal windows have equal anchors wherever they stand. There is a row for
    each place of an anchor, with the windows that have it there.
    """
    from xxhash import xxh64_intdigest

    codes, bounds, words = word_codes(texts)
    if len(codes) < window:
        return tuple(np.zeros(0, t) for t in (np.int64, np.uint64, np.int64, np.int64))
    hashes = np.fromiter(map(xxh64_intdigest, words.to_pylist()), np.uint64, len(words))[codes]
    grams = hashes[:len(hashes) - GRAM + 1].copy()
    for step in range(1, GRAM):
        grams = grams * MIX + hashes[step:len(hashes) - GRAM + 1 + step]
    grams ^= grams >> np.uint64(31)
    grams *= MIX
    span = window - GRAM + 1
    lowest = _sliding_minimum(grams, span)
    rows = np.repeat(np.arange(len(texts)), np.diff(bounds))
    usable = rows[:len(lowest)] == rows[window - 1:]
    changes = np.flatnonzero((lowest[1:] != lowest[:-1]) | (rows[1:len(lowest)] != rows[:len(lowest) - 1])) + 1
    run = np.concatenate(([0], changes))
    owner = np.zeros(len(grams), np.int64) - 1
    for step in range(span):
        here = np.flatnonzero((grams[step:step + len(lowest)] == lowest) & usable)
        owner[here + step] = here
    places = np.flatnonzero(owner >= 0)
    some = owner[places]
    at = np.searchsorted(run, some, side="right") - 1
    run_end = np.append(run[1:], len(lowest))[at] - 1
    last_start = bounds[1:][rows[some]] - window
    base = bounds[:-1][rows[some]]
    first = np.maximum(run[at], places - span + 1)
    last = np.minimum(np.minimum(run_end, places), last_start)
    return rows[some], grams[places], np.maximum(first, base) - base, last - base


def _anchors(docs: DataFrame, window: int) -> DataFrame:
    """Each place of an anchor, with its windows as one number: first start * window + how many follow, fewer than `window`."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_chunks(batch.column("text"), 8_000_000):
                row, anchor, start, end = window_anchors(texts, window)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), batch.column("doc_id").take(pa.array(row + first)),
                     pa.array(start.astype(np.int64) * window + end - start)],
                    names=["anchor", "doc_id", "span"])

    return docs.mapInArrow(find, "anchor bigint, doc_id bigint, span bigint")


def _passages(found: DataFrame, window: int) -> DataFrame:
    """Cut out the text of neighbouring windows whose anchors first stand in the same document (`shard`)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, texts in text_chunks(batch.column("text"), 8_000_000):
                part = batch.slice(begin, len(texts))
                lists = part.column("windows")
                shard, first, last = (x.to_numpy() for x in lists.flatten().flatten())
                rows = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy())
                new = np.ones(len(rows), bool)
                new[1:] = (rows[1:] != rows[:-1]) | (shard[1:] != shard[:-1]) | (first[1:] > last[:-1] + 1)
                starts = np.flatnonzero(new)
                ends = np.append(starts[1:], len(rows)) - 1
                codes, bounds, words = word_codes(texts)
                sizes = (last[ends] - first[starts] + window).astype(np.int64)
                flat = words.take(pa.array(codes[gather_runs(bounds[:-1][rows[starts]] + first[starts], sizes)]))
                cuts = pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard[starts]), part.column("doc_id").take(pa.array(rows[starts])), pa.array(first[starts]),
                     pa.array(sizes), pc.binary_join(pa.ListArray.from_arrays(cuts, flat), " ")],
                    names=["shard", "doc_id", "start", "size", "passage"])

    return found.mapInArrow(cut, "shard bigint, doc_id bigint, start int, size bigint, passage string")


def _match(passages: DataFrame, window: int) -> DataFrame:
    """Compare each shard's passages with its reference document, which is the first to have their anchors.

    Rows come sorted by shard, the reference first. Returns the runs of windows
    (doc_id, start, windows) that stand earlier in the reference; and windows
    of other documents that it lacks, one by one with a 128-bit `digest`.
    """
    from xxhash import xxh3_128_digest

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, automaton, places = None, SuffixAutomaton(), []
        own: list[tuple[int, int, list[str]]] = []
        out: list[tuple[int, int, int, bytes | None]] = []

        def judge(doc: int, start: int, words: list[str], reference: bool) -> None:
            run = 0
            for at, end in enumerate(automaton.matches(words, window), start):
                if end >= 0 and (not reference or places[end] - window + 1 < at):
                    run += 1
                    continue
                if run:
                    out.append((doc, at - run, run, None))
                    run = 0
                if not reference:
                    text = " ".join(words[at - start:at - start + window])
                    out.append((doc, at, 1, xxh3_128_digest(text.encode())))
            if run:
                out.append((doc, start + len(words) - window + 1 - run, run, None))

        def judge_reference() -> None:
            for doc, start, words in own:
                judge(doc, start, words, True)
            own.clear()

        def rows() -> pa.RecordBatch:
            kinds = {"doc_id": pa.int64(), "start": pa.int32(), "windows": pa.int32(), "digest": pa.binary()}
            columns = list(zip(*out)) or [()] * 4
            out.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], names=list(kinds))

        for batch in batches:
            for shard, block, doc, start, passage in zip(*(batch.column(c).to_pylist() for c in
                                                           ("shard", "block", "doc_id", "start", "passage"))):
                if current != (shard, block):
                    judge_reference()
                    current, automaton, places = (shard, block), SuffixAutomaton(), []
                words = passage.split(" ")
                if doc == shard:
                    for word in words:
                        automaton.add(word)
                    automaton.add(-len(places))  # no match runs on into the next passage
                    places += [*range(start, start + len(words)), -1]
                    if block == 0:
                        own.append((doc, start, words))
                else:
                    judge_reference()
                    judge(doc, start, words, False)
                if len(out) > 100_000:
                    yield rows()
        judge_reference()
        yield rows()

    return passages.mapInArrow(match, "doc_id bigint, start int, windows int, digest binary")


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """Runs of windows (doc_id, start, windows) whose words also start earlier in the documents.

    1. Windows get anchors, and only anchors with two places or more go on.
    2. All windows with an anchor meet at the first document that has it. A
       suffix automaton of that document's passages gives the matches of the
       others. Where they hold more than SHARD_WORDS words, they are dealt to
       several tasks, which each get the reference.
    3. Windows that the first document lacks are few; they are compared by a
       128-bit digest, combined before each shuffle.
    """
    anchors = store(_anchors(docs, window), "window-anchors")
    repeated = anchors.groupBy("anchor").agg(F.count("*").alias("n"), F.min("doc_id").alias("shard")).where("n > 1")
    first = F.floor(F.col("span") / window).cast("int")
    placed = anchors.join(repeated, "anchor").select(
        "doc_id", "shard", first.alias("first"), (first + F.col("span") % window).cast("int").alias("last"))
    windows = (placed.groupBy("doc_id")
               .agg(F.sort_array(F.collect_set(F.struct("first", "last", "shard"))).alias("windows"))
               .withColumn("windows", F.transform("windows", lambda w: F.struct(w["shard"], w["first"], w["last"]))))
    passages = store(_passages(docs.join(windows, "doc_id"), window), "passages")

    blocks = F.ceil(F.sum("size") / SHARD_WORDS).alias("blocks")
    large = passages.groupBy("shard").agg(blocks).where("blocks > 1")
    dealt = passages.join(large, "shard", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    every, one = F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1), F.array(F.pmod(F.xxhash64("doc_id"), "blocks"))
    dealt = dealt.withColumn("block", F.explode(F.when(F.col("doc_id") == F.col("shard"), every).otherwise(one)))
    ordered = (dealt.drop("blocks", "size").repartition("shard", "block")
               .sortWithinPartitions("shard", "block", "doc_id", "start"))
    judged = store(_match(ordered, window), "judged-windows")

    lacking = judged.where("digest is not null")
    first = (lacking.groupBy("digest").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n"))
             .where("n > 1"))
    later = lacking.join(first, "digest").where(F.struct("doc_id", "start") != F.col("first"))
    return judged.where("digest is null").unionByName(later.select(judged.columns)).drop("digest")


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word inside a run of `window` words that also starts earlier.

    docs: doc_id, text; other columns are ignored. Earlier means in a document
    with a smaller doc_id or further up in the same one. Windows are judged on
    the input, not on what is left. Returns doc_id, n_words, n_removed and
    `kept`: the other words, joined by single spaces.

    Words stand between ASCII white space, so null and empty texts have none;
    texts shorter than a window are kept. Repeated rows of one doc_id are one
    document and give equal results, rows without a doc_id are kept whole, and
    an empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    runs = (repeated_windows(texts.where("doc_id is not null"), window).groupBy("doc_id")
            .agg(F.collect_list(F.struct("start", "windows")).alias("runs")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, texts in text_chunks(batch.column("text"), 8_000_000):
                part = batch.slice(begin, len(texts))
                codes, bounds, words = word_codes(texts)
                lists = part.column("runs")
                start, windows = (x.to_numpy() for x in lists.flatten().flatten())
                sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
                start = start + np.repeat(bounds[:-1], sizes)
                edges = np.bincount(start, minlength=len(codes) + 1) - np.bincount(
                    start + windows + window - 1, minlength=len(codes) + 1)
                keep = np.cumsum(edges)[:len(codes)] == 0
                cuts = np.concatenate(([0], np.cumsum(keep)))[bounds]
                kept = pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), words.take(pa.array(codes[keep])))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(bounds).astype(np.int64)),
                     pa.array((np.diff(bounds) - np.diff(cuts)).astype(np.int64)), pc.binary_join(kept, " ")],
                    names=["doc_id", "n_words", "n_removed", "kept"])

    return texts.join(runs, "doc_id", "left").mapInArrow(
        remove, "doc_id bigint, n_words bigint, n_removed bigint, kept string")
