"""Token shards as wavelet matrices: compressed bit-planes that answer queries without unpacking."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.storage import part_offsets
from cardsentry.llm.tokenizing import encoder, with_end_id
from cardsentry.llm.words import text_chunks

SHARDS = ("part int, before bigint, n_tokens bigint, doc_ids array<bigint>, doc_tokens array<bigint>, "
          "zeros array<bigint>, planes array<binary>, ranks array<binary>")


class WaveletMatrix:
    """A token sequence as bit-planes, highest bit first.

    Each plane's bits follow the order that the planes above left: tokens
    whose bit was 0 first, then the others, both in their earlier order.
    Counting ones in a prefix (rank) therefore follows a token down the
    planes, and its inverse (select) follows it back up.
    """

    BLOCK = 64  # bytes of a plane for each entry of its rank directory

    def __init__(self, size: int, zeros: list[int], planes: list[bytes], ranks: list[bytes] | None = None):
        self.size, self.zeros = size, zeros
        self.planes = [np.frombuffer(p, np.uint8) for p in planes]
        self.ranks = [np.frombuffer(r, "<u4") for r in ranks] if ranks else [self._directory(p) for p in self.planes]

    @classmethod
    def _directory(cls, plane: np.ndarray) -> np.ndarray:
        """Ones before each block of a plane, and in all of it."""
        counts = np.add.reduceat(np.bitwise_count(plane), np.arange(0, len(plane), cls.BLOCK), dtype=np.int64)
        return np.concatenate(([0], np.cumsum(counts))).astype("<u4")

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        top = int(ids.max()) if len(ids) else 0
        left = ids.astype(np.uint16 if top < 1 << 16 else np.uint32)
        zeros, planes = [], []
        for bit in range(max(1, top.bit_length()) - 1, -1, -1):
            ones = (left & left.dtype.type(1 << bit)).astype(bool)
            planes.append(np.packbits(ones).tobytes())
            low = left.take(np.flatnonzero(~ones))  # a third of the time that a mask takes
            zeros.append(len(low))
            left = np.concatenate((low, left.take(np.flatnonzero(ones))))
        return cls(len(ids), zeros, planes)

    def decode(self) -> np.ndarray:
        """The whole sequence."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        below = np.zeros(self.size, kind)
        for bit, (zeros, plane) in enumerate(zip(reversed(self.zeros), reversed(self.planes))):
            ones = np.unpackbits(plane, count=self.size).astype(bool)
            here = np.empty(self.size, kind)
            here[np.flatnonzero(~ones)] = below[:zeros]
            here[np.flatnonzero(ones)] = below[zeros:] | kind(1 << bit)
            below = here
        return below.astype("<u4")

    def _rank(self, level: int, at: int) -> int:
        """Ones among the first `at` bits of a plane."""
        plane, byte = self.planes[level], at // 8
        block = byte // self.BLOCK
        ones = int(self.ranks[level][block]) + int(np.bitwise_count(plane[block * self.BLOCK:byte]).sum(dtype=np.int64))
        return ones + (int(plane[byte] >> (8 - at % 8)).bit_count() if at % 8 else 0)

    def _select(self, level: int, one: bool, nth: np.ndarray) -> np.ndarray:
        """Places of the nth (from 0) bits of that kind in a plane; only blocks that hold some are unpacked."""
        before = self.ranks[level].astype(np.int64)
        if not one:
            before = np.arange(len(before)) * self.BLOCK * 8 - before
        blocks, of = np.unique(np.searchsorted(before, nth, side="right") - 1, return_inverse=True)
        plane = np.pad(self.planes[level], (0, -len(self.planes[level]) % self.BLOCK)).reshape(-1, self.BLOCK)
        bits = np.unpackbits(plane[blocks], axis=1) == one
        firsts = np.cumsum(bits.sum(axis=1)) - bits.sum(axis=1)
        found = np.flatnonzero(bits)[firsts[of] + nth - before[blocks[of]]]
        return blocks[of] * self.BLOCK * 8 + found % (self.BLOCK * 8)

    def access(self, at: int) -> int:
        """The token at a place."""
        token = 0
        for level, zeros in enumerate(self.zeros):
            ones = self._rank(level, at)
            one = self._rank(level, at + 1) > ones
            at, token = (zeros + ones if one else at - ones), token * 2 + one
        return token

    def _range(self, token: int) -> tuple[int, int]:
        """Where a token's occurrences stand, in order, below the last plane."""
        if token < 0 or token >> len(self.planes):
            return 0, 0
        low, high = 0, self.size
        for level, zeros in enumerate(self.zeros):
            ones = self._rank(level, low), self._rank(level, high)
            if token >> (len(self.planes) - 1 - level) & 1:
                low, high = zeros + ones[0], zeros + ones[1]
            else:
                low, high = low - ones[0], high - ones[1]
        return low, high

    def count(self, token: int) -> int:
        """How often a token occurs."""
        low, high = self._range(token)
        return high - low

    def occurrences(self, token: int) -> np.ndarray:
        """All places of a token, ascending."""
        places = np.arange(*self._range(token))
        for level in range(len(self.planes) - 1, -1, -1) if len(places) else ():
            one = bool(token >> (len(self.planes) - 1 - level) & 1)
            places = self._select(level, one, places - self.zeros[level] if one else places)
        return places


def token_shards(docs: DataFrame, vocabulary: str, end_id: int, shard_bytes: int = 4_000_000) -> DataFrame:
    """One row per shard: whole documents in ascending doc_id order, their ids as a wavelet matrix.

    docs: doc_id, text; other columns are ignored. A document's ids end with
    `end_id`. A shard takes about `shard_bytes` of text. `part` numbers the
    ranges of doc_id in order, and `before` counts the part's ids before the
    shard. A null or empty text is the end id alone, repeated rows are stored
    each for themselves, and an empty table gives no shards.
    """
    kinds = [pa.int32(), pa.int64(), pa.int64(), *[pa.list_(pa.int64())] * 3, *[pa.list_(pa.binary())] * 2]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, texts in text_chunks(batch.column("text"), shard_bytes):
                ids, sizes = with_end_id(*encoder(vocabulary).encode(texts), end_id)
                matrix = WaveletMatrix.build(ids)
                row = {"part": part, "before": before, "n_tokens": len(ids),
                       "doc_ids": batch.column("doc_id").slice(first, len(sizes)).to_pylist(), "doc_tokens": sizes,
                       "zeros": matrix.zeros, "planes": [p.tobytes() for p in matrix.planes],
                       "ranks": [r.tobytes() for r in matrix.ranks]}
                yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row.values(), kinds)], names=list(row))
                before += len(ids)

    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id")
    return ordered.sortWithinPartitions("doc_id").mapInArrow(encode, SHARDS)


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int, shard_bytes: int = 4_000_000) -> None:
    """Write `token_shards` as compressed files, in any store that Spark writes to."""
    token_shards(docs, vocabulary, end_id, shard_bytes).write.option("compression", "zstd").parquet(path)


def read_documents(shards: DataFrame) -> DataFrame:
    """Unpack shards: doc_id, start (ids of all documents before it), n_tokens and ids_crc32 of each document."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = memoryview(WaveletMatrix(row["n_tokens"], row["zeros"], row["planes"], row["ranks"]).decode()).cast("B")
                sizes = np.array(row["doc_tokens"], np.int64)
                ends = np.cumsum(sizes)
                sums = [zlib.crc32(ids[4 * (e - n):4 * e]) for e, n in zip(ends.tolist(), sizes.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["base"] + row["before"] + ends - sizes),
                     pa.array(sizes), pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    placed = shards.join(F.broadcast(part_offsets(shards, "part", "n_tokens")), "part")
    return placed.mapInArrow(decode, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def find_token(shards: DataFrame, token: int) -> DataFrame:
    """Every occurrence of a token as (doc_id, position), looked up in the bit-planes without unpacking them."""

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                matrix = WaveletMatrix(row["n_tokens"], row["zeros"], row["planes"], row["ranks"])
                places = matrix.occurrences(token)
                ends = np.cumsum(row["doc_tokens"])
                document = np.searchsorted(ends, places, side="right")
                starts = ends - np.array(row["doc_tokens"], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()).take(pa.array(document)), pa.array(places - starts[document])],
                    names=["doc_id", "position"])

    return shards.mapInArrow(look_up, "doc_id bigint, position bigint")
