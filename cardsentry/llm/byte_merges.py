"""Byte-level BPE by merge ranks: every distinct word of a corpus is merged once, with Spark's array functions."""

from __future__ import annotations

import base64
import heapq
import json
import os
import random
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.chunk_values import chunk_number, pack_codes, pack_runs, unpack_codes, unpack_runs
from cardsentry.llm.columns import let
from cardsentry.llm.storage import store_by_key
from cardsentry.llm.words import gather_runs, sums_between, text_chunks

#: How the vocabulary's text was cut into words before its merges were learnt.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNKS = "chunk bigint, doc_ids array<bigint>, codes binary, dealt binary, lists array<binary>, long array<array<int>>"
LISTS = 255  # a chunk's distinct words are dealt to so many lists by checksum
NO_TOKEN = 1 << 32  # above every rank
FEW = 500  # documents whose ids are put together at once
BLANK = r"^$|[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]"


def rank_file(folder: str | None = None) -> str:
    """Path of the multilingual rank file in a folder of tokenizer files, by default the one in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks, which are also their ids. All 256 single bytes must be among them."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def pair_table(ranks: dict[bytes, int]) -> tuple[list[int], list[int | None]]:
    """All pairs of tokens that join to a token, as two lists for a look-up by ids.

    The pair (a, b) stands in the second list at the first list's entry for a,
    plus b. The entry there is `a << 32 | rank of the joined token`: what lies
    there for another left token has other high bits.
    """
    joined: dict[int, dict[int, int]] = {}
    for token, rank in ranks.items():
        for cut in range(1, len(token)):
            left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
            if left is not None and right is not None:
                joined.setdefault(left, {})[right] = rank
    top, room = max(ranks.values()) + 1, 4 * sum(map(len, joined.values())) + 1
    offsets, slots, taken = [0] * top, [None] * (room + top), np.zeros(room + top, bool)
    draw = random.Random(0)
    for left in sorted(joined, key=lambda left: -len(joined[left])):
        rights = np.array(list(joined[left]))
        while taken[rights + offsets[left]].any():
            offsets[left] = draw.randrange(room)
        taken[rights + offsets[left]] = True
        for right, rank in joined[left].items():
            slots[offsets[left] + right] = left << 32 | rank
    return offsets, slots


def merged_ids(words: Column, ranks: dict[bytes, int]) -> Column:
    """Token ids of each word of a list: neighbours with the lowest rank are joined until no neighbours are a token.

    Words are arrays of ids, at first those of their single bytes. The fold over
    a word keeps the rank of each pair of neighbours, with a null at either end,
    and looks up only the two pairs that a join changes. Of equal pairs the
    first is joined.
    """

    def merge(table: Column) -> Column:
        def rank(left: Column, right: Column) -> Column:
            """Rank of the joined pair; 2**32 or more, or null, if that is no token."""
            return F.get(table["slots"], F.get(table["offsets"], left) + right).bitwiseXOR(F.shiftleft(left.cast("bigint"), 32))

        def join_lowest(word: Column, _: Column) -> Column:
            ids, pairs = word["ids"], word["pairs"]

            def join(lowest: Column) -> Column:
                token = lowest.cast("int")
                return let(F.array_position(pairs, lowest).cast("int"), lambda at: F.struct(
                    F.concat(F.slice(ids, 1, at - 2), F.array(token), F.slice(ids, at + 1, F.size(ids))).alias("ids"),
                    F.concat(F.slice(pairs, 1, at - 2), F.array(rank(F.get(ids, at - 3), token), rank(token, F.get(ids, at))),
                             F.slice(pairs, at + 2, F.size(ids))).alias("pairs")))

            return let(F.array_min(pairs), lambda lowest: F.when(lowest < NO_TOKEN, join(lowest)).otherwise(word))

        def fold(ids: Column) -> Column:
            pairs = F.transform(F.sequence(F.lit(-1), F.size(ids) - 1), lambda i: rank(F.get(ids, i), F.get(ids, i + 1)))
            return F.when(F.size(ids) < 2, ids).otherwise(F.aggregate(
                F.slice(ids, 2, F.size(ids)), F.struct(ids.alias("ids"), pairs.alias("pairs")), join_lowest, lambda word: word["ids"]))

        return F.transform(words, fold)

    offsets, slots = pair_table(ranks)
    table = F.from_json(F.lit(json.dumps({"offsets": offsets, "slots": slots})), "offsets array<int>, slots array<bigint>")
    return let(table, merge)


def merge_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same merges for a very long word, with a queue of pairs in place of a search for each merge."""
    if word in ranks:
        return [ranks[word]]
    ends, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
    queue: list[tuple[int, int, int]] = []

    def offer(start: int) -> None:
        if start >= 0 and ends[start] < len(word):
            stop = ends[ends[start]]
            rank = ranks.get(word[start:stop])
            if rank is not None:
                heapq.heappush(queue, (rank, start, stop))

    for i in range(len(word)):
        offer(i)
    while queue:
        _, start, stop = heapq.heappop(queue)
        middle = ends[start]
        if middle <= 0 or middle >= len(word) or ends[middle] != stop:
            continue  # one of the two has been joined to another piece since
        ends[start], ends[middle] = stop, 0
        if stop < len(word):
            before[stop] = start
        offer(before[start])
        offer(start)
    ids, at = [], 0
    while at < len(word):
        ids.append(ranks[word[at:ends[at]]])
        at = ends[at]
    return ids


def split_words(texts: pa.Array, pattern: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Cut texts into the pattern's words.

    A space before a visible character always starts a word, so the pattern is
    matched once for each distinct piece between such spaces. Texts that have
    white space after a space are matched whole. Returns the texts' new order,
    their numbers of words, each word's code and the distinct words.
    """
    import regex

    cut = pc.split_pattern(texts, " ")
    parts, bounds = cut.flatten(), cut.offsets.to_numpy() - cut.offsets[0].as_py()
    later = np.ones(len(parts), bool)
    later[bounds[:-1]] = False
    blank = pc.or_(pc.equal(parts, ""), pc.utf8_is_space(pc.utf8_slice_codeunits(parts, 0, 1)))
    rows = np.repeat(np.arange(len(texts)), np.diff(bounds))
    odd = np.zeros(len(texts), bool)
    odd[rows[later & blank.to_numpy(zero_copy_only=False)]] = True

    plain = ~odd[rows]
    coded = parts.filter(pa.array(plain)).dictionary_encode()
    # Each distinct piece as it is (even numbers) and after a space (odd ones); odd texts follow as pieces of their own.
    codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64) * 2 + later[plain]
    seen = np.zeros(2 * len(coded.dictionary), bool)
    seen[codes] = True
    used = np.flatnonzero(seen)
    codes = np.concatenate(((np.cumsum(seen) - 1)[codes], np.arange(int(odd.sum())) + len(used)))
    pieces = pc.binary_join_element_wise(pa.array(["", " "]).take(pa.array(used % 2)), coded.dictionary.take(pa.array(used // 2)), "")
    pieces = pa.chunked_array([pieces, texts.filter(pa.array(odd))], pa.string()).combine_chunks()
    letters = pc.utf8_is_alpha(coded.dictionary).to_numpy(zero_copy_only=False)[used // 2]
    blanks = pc.match_substring_regex(coded.dictionary, BLANK).to_numpy(zero_copy_only=False)[used // 2]
    kind = np.concatenate((np.where(letters, 0, np.where(blanks, 2, 1)), np.full(int(odd.sum()), 2)))

    # Letters alone are one word. Pieces without white space are matched together, a line each; the rest one by one.
    find = regex.compile(pattern).findall
    alone, lined, spaced = (pieces.filter(pa.array(kind == k)) for k in range(3))
    lines = pa.array(find("\n".join([*lined.to_pylist(), ""])), pa.string())
    breaks = pc.equal(lines, "\n").to_numpy(zero_copy_only=False)
    found = list(map(find, spaced.to_pylist()))
    lengths = np.ones(len(pieces), np.int64)
    lengths[kind == 1] = np.diff(np.flatnonzero(breaks), prepend=-1) - 1
    lengths[kind == 2] = [len(f) for f in found]
    by_kind = np.argsort(kind, kind="stable")
    starts = np.empty(len(pieces), np.int64)
    starts[by_kind] = np.cumsum(lengths[by_kind]) - lengths[by_kind]
    words = pa.chunked_array([alone, lines.filter(pa.array(~breaks)), pa.array([w for f in found for w in f], pa.string())])
    words = words.combine_chunks().dictionary_encode()

    order = np.concatenate((np.flatnonzero(~odd), np.flatnonzero(odd)))
    pieces_of = np.concatenate((np.diff(bounds)[~odd], np.ones(int(odd.sum()), np.int64)))
    sizes = sums_between(lengths[codes], np.concatenate(([0], np.cumsum(pieces_of))))
    return order, sizes, words.indices.to_numpy(zero_copy_only=False)[gather_runs(starts[codes], lengths[codes])], words.dictionary


def encode_texts(docs: DataFrame, vocabulary: str, pattern: str = SPLIT_PATTERN, long_word: int = 200) -> DataFrame:
    """Token ids of every document's whole text: doc_id, n_tokens and ids (little-endian, 32 bits each).

    docs: doc_id, text; other columns are ignored. vocabulary: a file of
    tokens in base64 with their merge ranks. Each distinct word of the corpus
    is encoded once, but for those of over `long_word` bytes, which are rare:
    a fold's work grows with the square of a word's length. Strings of special
    tokens are ordinary text. Null and empty texts have no tokens, repeated
    rows are encoded each for themselves, and an empty table gives no rows.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = 0
        for batch in batches:
            for first, texts in text_chunks(batch.column("text"), 8_000_000):
                order, sizes, codes, words = split_words(texts, pattern)
                common = np.argsort(-np.bincount(codes, minlength=len(words)), kind="stable")  # small numbers take less space
                words, codes = words.take(pa.array(common)).cast(pa.binary()), np.argsort(common)[codes]
                long = pc.greater(pc.binary_length(words), long_word).to_numpy(zero_copy_only=False)
                dealt = np.fromiter(map(zlib.crc32, words.to_pylist()), np.int64, len(words)) % LISTS
                dealt[long] = LISTS  # long words go last
                by_list = np.argsort(dealt, kind="stable")
                listed, bounds = words.take(pa.array(by_list)), np.searchsorted(dealt[by_list], np.arange(LISTS + 1))
                lists = [pack_runs(*word_bytes(listed[start:stop])) for start, stop in zip(bounds, bounds[1:])]
                merged = [merge_long(w, shared.value) for w in listed[bounds[-1]:].to_pylist()]
                columns = [batch.column("doc_id").slice(first, len(texts)).take(pa.array(order)), pa.array(lists, pa.binary()),
                           pa.array(merged, pa.list_(pa.int32()))]
                doc_ids, lists, merged = [pa.ListArray.from_arrays([0, len(v)], v) for v in columns]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([chunk_number(number)]), doc_ids, pa.array([pack_runs(sizes, codes.astype("<u4"))]),
                     pa.array([dealt.astype(np.uint8).tobytes()]), lists, merged],
                    names=["chunk", "doc_ids", "codes", "dealt", "lists", "long"])
                number += 1

    def unite(asked: pa.Table) -> pa.Table:
        """The distinct words of one list in many chunks, as ids of their bytes or of the token that a word is."""
        unpacked = [unpack_runs(packed.as_buffer(), np.uint8) for packed in asked["words"]]
        sizes = np.concatenate([lengths for lengths, _ in unpacked])
        listed = binary_column(np.concatenate([data for _, data in unpacked]), np.concatenate(([0], np.cumsum(sizes))))
        coded = listed.dictionary_encode()
        lengths, data = word_bytes(coded.dictionary)
        ranks = shared.value
        whole = np.array([ranks.get(word, -1) for word in coded.dictionary.to_pylist()])
        of_byte = np.array([ranks[bytes([byte])] for byte in range(256)])
        starts = np.where(whole < 0, np.cumsum(lengths) - lengths, len(data) + np.arange(len(whole)))
        lengths = np.where(whole < 0, lengths, 1)
        ids = np.concatenate((of_byte[data], whole))[gather_runs(starts, lengths)].astype(np.int32)
        columns = [asked["chunk"].combine_chunks(), pa.array([len(lengths) for lengths, _ in unpacked], pa.int32()),
                   pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(lengths))).astype(np.int32), ids)]
        chunks, counts, words = [pa.ListArray.from_arrays([0, len(v)], v) for v in columns]
        places = pa.array([pack_codes(coded.indices.to_numpy())])
        return pa.table([asked["list"][:1].cast(pa.int32()), chunks, counts, places, words], names=["list", "chunks", "counts", "places", "words"])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send each chunk the ids of its own words."""
        for batch in batches:
            for i in range(batch.num_rows):
                counts, words = batch.column("counts")[i].values.to_numpy(), batch.column("words")[i].values
                lengths, ids = pc.list_value_length(words).to_numpy().astype(np.int64), words.flatten().to_numpy()
                starts, places = np.cumsum(lengths) - lengths, unpack_codes(batch.column("places")[i].as_buffer(), int(counts.sum()))
                found = [pack_runs(lengths[own], ids[gather_runs(starts[own], lengths[own])].astype("<u4"))
                         for own in np.split(places, np.cumsum(counts)[:-1])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("chunks")[i].values, pa.array([batch.column("list")[i].as_py()] * len(found), pa.int32()),
                     pa.array(found, pa.binary())], names=["chunk", "list", "ids"])

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in ("doc_ids", "codes", "dealt", "found", "long")}
                sizes, codes = unpack_runs(row["codes"].as_buffer(), "<u4")
                by_list = np.argsort(np.frombuffer(row["dealt"].as_buffer(), np.uint8), kind="stable")
                long = row["long"].values
                runs = [unpack_runs(found.as_buffer(), "<u4") for found in (row["found"].values.field("ids") if row["found"].is_valid else [])]
                runs.append((pc.list_value_length(long).to_numpy(zero_copy_only=False), long.flatten().to_numpy()))
                lengths = np.concatenate([some for some, _ in runs]).astype(np.int64)
                ids = np.concatenate([some for _, some in runs]).astype("<u4")
                place = np.argsort(by_list)
                starts, lengths = (np.cumsum(lengths) - lengths)[place], lengths[place]
                ends = np.concatenate(([0], np.cumsum(sizes)))
                for first in range(0, len(sizes), FEW):
                    cuts = ends[first:first + FEW + 1]
                    own = codes[cuts[0]:cuts[-1]]
                    bounds = np.concatenate(([0], np.cumsum(lengths[own])))[cuts - cuts[0]]
                    yield pa.RecordBatch.from_arrays(
                        [row["doc_ids"].values.slice(first, FEW), pa.array(np.diff(bounds)),
                         binary_column(ids[gather_runs(starts[own], lengths[own])], bounds * 4)], names=["doc_id", "n_tokens", "ids"])
            pa.default_memory_pool().release_unused()

    ranks, spark = read_ranks(vocabulary), docs.sparkSession
    shared = spark.sparkContext.broadcast(ranks)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    chunks = store_by_key(docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(cut, CHUNKS), "cut-texts", "chunk", partitions)
    # Equal lists of some 256 tasks are united, so that a group stays small however large the corpus.
    asked = chunks.select("chunk", F.shiftright("chunk", 40).alias("span"), F.posexplode("lists").alias("list", "words"))
    united = asked.repartition(partitions, "list", "span").groupBy("list", "span").applyInArrow(
        unite, "list int, chunks array<bigint>, counts array<int>, places binary, words array<array<int>>")
    answers = united.withColumn("words", merged_ids(F.col("words"), ranks)).mapInArrow(deal, "chunk bigint, list int, ids binary")
    found = answers.groupBy("chunk").agg(F.array_sort(F.collect_list(F.struct("list", "ids"))).alias("found"))
    return chunks.drop("lists").join(found, "chunk", "left").drop("chunk").mapInArrow(
        assemble, "doc_id bigint, n_tokens bigint, ids binary")


def word_bytes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lengths of the values of a binary column without nulls, and their bytes end to end."""
    bounds = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1] if len(words) else np.zeros(1, np.int32)
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    return np.diff(bounds).astype(np.int64), data


def binary_column(data: np.ndarray | pa.Buffer, bounds: np.ndarray) -> pa.Array:
    """A binary column whose values lie end to end in `data`, cut at `bounds` (in bytes)."""
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1,
                                 [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)])


def decode_ids(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Add `decoded`: the bytes of each row's `ids`, its tokens' bytes joined. No ids give no bytes, null stays null."""
    ranks = read_ranks(vocabulary)
    names = [*encoded.columns, "decoded"]
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = [b""] * (max(shared.value.values(), default=-1) + 1)
        for token, rank in shared.value.items():
            tokens[rank] = token
        pieces = pa.array(tokens, pa.binary())
        lengths = pc.binary_length(pieces).to_numpy(zero_copy_only=False).astype(np.int64)
        for batch in (some.slice(first, FEW) for some in batches for first in range(0, some.num_rows, FEW)):
            column = batch.column("ids")
            ids = np.frombuffer(b"".join(v.as_buffer() for v in column if v.is_valid), "<u4")
            sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False) // 4
            bounds = np.concatenate(([0], sums_between(lengths[ids], np.concatenate(([0], np.cumsum(sizes)))).cumsum()))
            texts = binary_column(pieces.take(pa.array(ids)).buffers()[2], bounds)
            texts = pc.if_else(column.is_valid(), texts, pa.scalar(None, pa.binary()))
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=names)

    return encoded.mapInArrow(decode, encoded.withColumn("decoded", F.lit(None).cast("binary")).schema)
