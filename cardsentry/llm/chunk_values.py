"""Look up what a chunk of documents refers to, once for each of its distinct values.

Operators that need something about every word or token of a corpus, found only
from all documents, would have to shuffle each occurrence. Instead they number
the distinct values of a chunk of documents, send only those through a join and
put the answers back in place by number.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def chunk_number(nth: int) -> int:
    """A number that no other chunk has: the task's place in the stage, then the chunk's place in the task."""
    return TaskContext.get().partitionId() << 32 | nth


def with_found(chunks: DataFrame, listed: str, table: DataFrame, key: str) -> DataFrame:
    """Add `found`: the table's other columns for each value listed in a chunk, in the order of the list.

    chunks: `chunk` (unique) and the array `listed`, all of whose values have
    a row in `table`, unique by `key`. A value held by many chunks adds one row
    for each, and Spark splits such a key over several tasks. `found` is null
    where a chunk lists nothing.
    """
    asked = chunks.select("chunk", F.posexplode(listed).alias("place", key))
    return _put_back(chunks.drop(listed), asked.join(table, key), [c for c in table.columns if c != key])


def _put_back(chunks: DataFrame, answers: DataFrame, columns: list[str]) -> DataFrame:
    in_order = F.array_sort(F.collect_list(F.struct("place", *columns))).alias("found")
    return chunks.join(answers.groupBy("chunk").agg(in_order), "chunk", "left")


def pack_codes(codes: np.ndarray) -> bytes:
    """Numbers below 2**32, compressed: a chunk's numbers are stored once and shuffled once."""
    kind = "<u2" if not len(codes) or codes.max() < 1 << 16 else "<u4"
    return kind[2].encode() + pa.compress(codes.astype(kind).tobytes(), codec="zstd", asbytes=True)


def unpack_codes(packed: pa.Buffer, count: int) -> np.ndarray:
    """The `count` numbers in a result of `pack_codes`."""
    width = int(packed[:1].to_pybytes())
    return np.frombuffer(pa.decompress(packed[1:], count * width, codec="zstd"), f"<u{width}")


def pack_runs(lengths: np.ndarray, values: np.ndarray) -> bytes:
    """Runs of numbers that lie end to end in `values`, compressed together with their lengths."""
    # Bytes of equal weight lie together: those of small numbers are zeros and take no space.
    planes = [np.ascontiguousarray(v).view(np.uint8).reshape(len(v), v.dtype.itemsize).T.tobytes() for v in (lengths.astype("<u4"), values)]
    return np.array([len(lengths), len(values)], "<u4").tobytes() + pa.compress(b"".join(planes), codec="zstd", asbytes=True)


def unpack_runs(packed: pa.Buffer, kind: np.dtype | str) -> tuple[np.ndarray, np.ndarray]:
    """Lengths and values in a result of `pack_runs`, whose values were of that kind."""
    runs, count = np.frombuffer(packed[:8], "<u4").tolist()
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(packed[8:], 4 * runs + width * count, codec="zstd"), np.uint8)
    lengths = np.ascontiguousarray(planes[:4 * runs].reshape(4, runs).T).view("<u4").ravel()
    return lengths.astype(np.int64), np.ascontiguousarray(planes[4 * runs:].reshape(width, count).T).view(kind).ravel()
