"""Align the tokens of two tokenizers: which tokens end at the same byte of a text.

Both tokenizers cut a text at increasing byte offsets, so aligning them is a
merge of two sorted lists. Merge-path partitioning makes the merge parallel: a
binary search along each diagonal of the merge finds where it stands after a
given number of steps, which cuts it into pieces of equal work that need
nothing from each other (Odeh, Green, Mwassi, Shmueli and Birk, "Merge Path",
2012).
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.llm.chunk_values import chunk_number, pack_codes, unpack_codes, with_found
from cardsentry.llm.storage import store
from cardsentry.llm.tokenizing import encoder
from cardsentry.llm.words import gather_runs, sums_between, text_chunks

PIECE = 1 << 16  # steps of the merge in one piece
MARK = "▁"  # how the second vocabulary spells a space
CHUNKS = ("chunk bigint, doc_ids array<bigint>, n_a array<bigint>, n_b array<bigint>, n_links array<bigint>, "
          "digests array<string>, codes binary, pairs array<bigint>, times array<bigint>")
COUNTS = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, "
          "groups_sha256 string")


def merge_cuts(a: np.ndarray, b: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """How many values of each sorted list the merge has taken after every `step` values, of equal ones a's first."""
    taken = np.append(np.arange(0, len(a) + len(b), step), len(a) + len(b))
    low, high = np.maximum(taken - len(b), 0), np.minimum(taken, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        open_ = low < high
        more = open_ & (a[np.minimum(middle, len(a) - 1)] <= b[np.clip(taken - middle - 1, 0, len(b) - 1)])
        low, high = np.where(more, middle + 1, low), np.where(open_ & ~more, middle, high)
    return low, taken - low


def common_ends(a: np.ndarray, b: np.ndarray, step: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Where the same value stands in both strictly rising lists, as places in a and in b.

    Each piece of the merge finds the values that it holds of both lists. A
    value whose copies fall on both sides of a cut is found at the cut.
    """
    in_a, in_b = merge_cuts(a, b, step)
    found = []
    for start_a, end_a, start_b, end_b in zip(in_a, in_a[1:], in_b, in_b[1:]):
        if start_a and start_b < len(b) and a[start_a - 1] == b[start_b]:
            found.append((np.array([start_a - 1]), np.array([start_b])))
        piece_a, piece_b = a[start_a:end_a], b[start_b:end_b]
        place = np.searchsorted(piece_b, piece_a)
        same = place < len(piece_b)
        same[same] = piece_b[place[same]] == piece_a[same]
        found.append((np.flatnonzero(same) + start_a, place[same] + start_b))
    places = [np.concatenate(side) for side in zip(*found)] if found else [np.zeros(0, np.int64)] * 2
    return places[0], places[1]


class Tokens:
    """Token ids of many texts, end to end, with each token's bytes."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, entries: pa.Array):
        self.ids, self.sizes = ids, sizes
        self.entries = entries
        self.lengths = pc.binary_length(entries).to_numpy(zero_copy_only=False).astype(np.int64)[ids]

    def texts(self) -> pa.Array:
        """The bytes of each text's tokens, joined."""
        joined = self.entries.take(pa.array(self.ids))
        ends = joined.offsets.to_numpy() if hasattr(joined, "offsets") else np.concatenate(([0], np.cumsum(self.lengths)))
        bounds = ends[np.concatenate(([0], np.cumsum(self.sizes)))].astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(self.sizes), [None, pa.py_buffer(bounds), joined.buffers()[2]])

    def keep(self, texts: np.ndarray) -> Tokens:
        """The tokens of the marked texts only; the others have none."""
        return Tokens(self.ids[np.repeat(texts, self.sizes)], np.where(texts, self.sizes, 0), self.entries)


def byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for themselves; the others, in order, have the characters from 256 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteLevel:
    """Tokens of a byte-level vocabulary file for texts with a space put before them."""

    def __init__(self, path: str):
        self.encoder, byte = encoder(path), byte_characters()
        tokens = (self.encoder.tokenizer.id_to_token(i) or "" for i in range(self.encoder.tokenizer.get_vocab_size()))
        self.entries = pa.array([bytes(byte[c] for c in t) if all(c in byte for c in t) else t.encode() for t in tokens],
                                pa.binary())

    def tokens(self, texts: pa.Array) -> Tokens:
        return Tokens(*self.encoder.encode(pc.binary_join_element_wise(" ", texts, "")), self.entries)


class PieceModel:
    """Tokens of a sentencepiece file, which itself puts a space before a text.

    When no piece of the vocabulary goes on after a space, words never share a
    token, and each distinct word of a chunk is encoded once. Texts with an
    empty word, between two spaces or at an end, are encoded whole.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.by_word = not any(MARK in p.lstrip(MARK) or p.startswith(MARK * 2) and p.strip(MARK) for p in pieces)
        self.entries = pa.array([bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace(MARK, " ").encode()
                                 for i, p in enumerate(pieces)], pa.binary())

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = self.model.encode(texts, num_threads=1) if texts else []
        return np.array([i for ids in found for i in ids], np.int64), np.array([len(ids) for ids in found], np.int64)

    def tokens(self, texts: pa.Array) -> Tokens:
        cut = pc.split_pattern(texts, " ")
        if not self.by_word:
            cut = pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32), texts)
        words, bounds = cut.flatten(), cut.offsets.to_numpy() - cut.offsets[0].as_py()
        odd = sums_between(pc.equal(words, "").to_numpy(zero_copy_only=False).astype(np.int64), bounds) > 0
        counts = np.where(odd, 1, np.diff(bounds))
        coded = words.filter(pa.array(~np.repeat(odd, np.diff(bounds)))).dictionary_encode()
        ids, sizes = self._encode(coded.dictionary.to_pylist() + texts.filter(pa.array(odd)).to_pylist())
        codes = np.empty(int(counts.sum()), np.int64)
        whole = np.repeat(odd, counts)
        codes[~whole] = coded.indices.to_numpy(zero_copy_only=False)
        codes[whole] = len(coded.dictionary) + np.arange(int(odd.sum()))
        runs = gather_runs((np.cumsum(sizes) - sizes)[codes], sizes[codes])
        return Tokens(ids[runs], sums_between(sizes[codes], np.concatenate(([0], np.cumsum(counts)))), self.entries)


@functools.lru_cache(maxsize=2)
def tokenizers(byte_level: str, pieces: str) -> tuple[ByteLevel, PieceModel]:
    """The worker process's tokenizers, kept between tasks."""
    return ByteLevel(byte_level), PieceModel(pieces)


@dataclass
class Alignment:
    """Tokens of both sides for the texts that both reproduce, and the places of the tokens that end together."""

    a: Tokens
    b: Tokens
    last_a: np.ndarray
    last_b: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, byte_level: str, pieces: str) -> Alignment:
        a, b = (side.tokens(texts) for side in tokenizers(byte_level, pieces))
        spaced = pc.binary_join_element_wise(" ", texts, "").cast(pa.binary())
        same = pc.and_(pc.equal(a.texts(), spaced), pc.equal(b.texts(), spaced)).to_numpy(zero_copy_only=False)
        same &= pc.binary_length(texts).to_numpy(zero_copy_only=False) > 0
        a, b = a.keep(same), b.keep(same)
        return cls(a, b, *common_ends(np.cumsum(a.lengths), np.cumsum(b.lengths)))

    def n_groups(self) -> np.ndarray:
        """Groups of each text: its tokens between neighbouring common ends."""
        ends = np.cumsum(self.a.sizes)
        return np.diff(np.searchsorted(self.last_a, np.concatenate(([0], ends))))

    def groups(self) -> pa.Array:
        """Each text's groups as `a1,a2|b1;a3|b2,b3`: ids of both sides in order."""
        sizes = [np.diff(last, prepend=-1) for last in (self.last_a, self.last_b)]
        starts = np.cumsum(sizes[0] + sizes[1]) - sizes[0] - sizes[1]
        codes = np.empty(len(self.a.ids) + len(self.b.ids), np.int64)
        for tokens, last, first, size, end in ((self.a, self.last_a, starts, sizes[0], 1),
                                               (self.b, self.last_b, starts + sizes[0], sizes[1], 2)):
            sign = np.zeros(len(tokens.ids), np.int64)
            sign[last] = end
            codes[gather_runs(first, size)] = tokens.ids.astype(np.int64) * 3 + sign
        parts = _numbered(max(len(self.a.entries), len(self.b.entries))).take(pa.array(codes))
        lengths = np.concatenate(([0], np.cumsum(pc.binary_length(parts).to_numpy(zero_copy_only=False), dtype=np.int64)))
        bounds = lengths[np.concatenate(([0], np.cumsum(self.a.sizes + self.b.sizes)))]
        joined = pa.Array.from_buffers(pa.string(), len(self.a.sizes),
                                       [None, pa.py_buffer(bounds.astype(np.int32)), parts.buffers()[2]])
        return pc.utf8_rtrim(joined, ";")


@functools.lru_cache(maxsize=1)
def _numbered(size: int) -> pa.Array:
    """Every id as text before each of the signs: at 3 * id + 0, 1 and 2."""
    return pa.array([f"{i}{sign}" for i in range(size) for sign in ",|;"])


def aligned_groups(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Groups of tokens that cover the same bytes: doc_id and groups, written `a1,a2|b1;a3|b2,b3`.

    docs: doc_id, text; other columns are ignored. byte_level and pieces: the
    vocabulary files of the first (a) and the second tokenizer (b). A text has
    no groups when it is null or empty, or when either tokenizer's tokens do
    not give back its bytes after a space. Repeated rows are aligned each for
    themselves, and an empty table gives no rows.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_chunks(batch.column("text")):
                groups = Alignment.of(texts, byte_level, pieces).groups()
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(texts)), groups],
                                                 names=["doc_id", "groups"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(align, "doc_id bigint, groups string")


def link_counts(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """How well the tokens of two tokenizers match, by document and measured over the whole corpus.

    Arguments and odd texts are those of `aligned_groups`. A link is a token of
    each side that end together; its count is how often the corpus links the
    same two ids. Returns for each document its tokens of both sides (n_a,
    n_b), groups, links, those whose count is the highest that their second id
    has with any first id (n_best, ties included), the sum of the links' counts
    and the SHA-256 of its groups ('' without tokens).
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = 0
        for batch in batches:
            for first, texts in text_chunks(batch.column("text")):
                found = Alignment.of(texts, byte_level, pieces)
                digests = [hashlib.sha256(g.as_buffer()).hexdigest() if len(g.as_buffer()) else "" for g in found.groups()]
                linked = found.a.ids[found.last_a].astype(np.int64) << 32 | found.b.ids[found.last_b].astype(np.int64)
                pairs, codes, times = np.unique(linked, return_inverse=True, return_counts=True)
                lists = [batch.column("doc_id").slice(first, len(texts)), pa.array(found.a.sizes, pa.int64()),
                         pa.array(found.b.sizes, pa.int64()), pa.array(found.n_groups(), pa.int64()), pa.array(digests, pa.string())]
                row = [pa.array([chunk_number(number)]), *[pa.ListArray.from_arrays([0, len(v)], v) for v in lists],
                       pa.array([pack_codes(codes)]), *[pa.ListArray.from_arrays([0, len(v)], pa.array(v)) for v in (pairs, times)]]
                yield pa.RecordBatch.from_arrays(
                    row, names=["chunk", "doc_ids", "n_a", "n_b", "n_links", "digests", "codes", "pairs", "times"])
                number += 1

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                links = row["n_links"].values.to_numpy()
                codes, bounds = unpack_codes(row["codes"].as_buffer(), int(links.sum())), np.concatenate(([0], np.cumsum(links)))
                sums = [np.zeros(len(links), np.int64)] * 2
                if row["found"].is_valid:
                    sums = [sums_between(row["found"].values.field(name).to_numpy(zero_copy_only=False).astype(np.int64)[codes], bounds)
                            for name in ("best", "total")]
                yield pa.RecordBatch.from_arrays(
                    [row["doc_ids"].values, row["n_a"].values, row["n_b"].values, row["n_links"].values, row["n_links"].values,
                     *map(pa.array, sums), row["digests"].values], names=[f.split()[0] for f in COUNTS.split(", ")])

    chunks = store(docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(align, CHUNKS), "aligned-texts")
    counts = (chunks.select(F.explode(F.arrays_zip("pairs", "times")).alias("_")).select("_.*")
              .groupBy(F.col("pairs").alias("pair")).agg(F.sum("times").alias("total")))
    highest = F.max("total").over(Window.partitionBy(F.col("pair").bitwiseAND((1 << 32) - 1)))
    rated = counts.withColumn("best", F.col("total") == highest)
    return with_found(chunks.drop("times"), "pairs", rated, "pair").drop("chunk").mapInArrow(total, COUNTS)
