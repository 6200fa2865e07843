"""Per-document statistics that tell prose from junk."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from cardsentry.llm.words import sums_between, text_chunks, word_codes

#: Shares of a text's bytes that fall into each class.
BYTE_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "symbols": b"#*$%&|<>{}[]\\^~=+@_/",
    "marks": b"!?;:\"'()-",
    "stops": b".,",
    "breaks": b"\n",
}
STATISTICS = ("words", "word_length", "repeated_windows", "same_as_previous", "one_letter", *BYTE_CLASSES)
PREFIX = "text_"
WINDOW = 4


def _repeated_windows(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Share of each text's WINDOW-word windows that occur twice or more in it."""
    counts = np.diff(bounds)
    sizes = np.maximum(counts - WINDOW + 1, 0)
    owners = np.repeat(np.arange(len(counts)), sizes)
    at = np.arange(len(owners)) + (bounds[:-1] - np.cumsum(sizes) + sizes)[owners]
    mixed = owners.astype(np.uint64)
    for step in range(WINDOW):
        mixed = (mixed ^ codes[at + step].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    order = np.argsort(mixed)
    same = mixed[order[1:]] == mixed[order[:-1]]
    twice = np.zeros(len(mixed), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return np.bincount(owners[twice], minlength=len(counts)) / np.maximum(sizes, 1)


def statistics_of(texts: pa.Array) -> dict[str, np.ndarray]:
    """All STATISTICS of each text; they are 0 for a text without words."""
    codes, bounds, words = word_codes(texts)
    counts, sizes = np.diff(bounds), pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    some = np.maximum(counts, 1)
    same = np.concatenate(([False], codes[1:] == codes[:-1]))[:len(codes)]
    same[bounds[:-1][counts > 0]] = False
    found = {
        "words": counts, "word_length": sums_between(sizes[codes], bounds) / some,
        "repeated_windows": _repeated_windows(codes, bounds), "same_as_previous": sums_between(same, bounds) / some,
        "one_letter": sums_between(sizes[codes] == 1, bounds) / some,
    }
    ends = np.concatenate(([0], np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))))
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts), "")
    raw = np.frombuffer(joined.buffers()[2] or b"", np.uint8)[:ends[-1]]
    for name, members in BYTE_CLASSES.items():
        belongs = np.zeros(256, bool)
        belongs[list(members)] = True
        places = np.searchsorted(np.flatnonzero(belongs[raw]), ends)
        found[name] = np.diff(places) / np.maximum(np.diff(ends), 1)
    return {name: found[name].astype(np.float64) for name in STATISTICS}


def text_statistics(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns in `keep` and the STATISTICS of every row's whole text; null texts count as empty.

    The names of the statistics' columns start with PREFIX, to stay apart from those kept.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_chunks(batch.column(len(keep))):
                kept = [batch.column(i).slice(first, len(texts)) for i in range(len(keep))]
                found = {PREFIX + name: pa.array(values) for name, values in statistics_of(texts).items()}
                yield pa.RecordBatch.from_arrays([*kept, *found.values()], names=[*keep, *found])

    fields = [docs.schema[c] for c in keep] + [StructField(PREFIX + name, DoubleType()) for name in STATISTICS]
    return docs.select(*keep, F.col("text").alias("_text")).mapInArrow(compute, StructType(fields))
