"""Words of Arrow text columns as integer codes, so Python handles each distinct word once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_chunks(texts: pa.Array, max_bytes: int = 3_000_000) -> Iterator[tuple[int, pa.Array]]:
    """Cut a text column into (first row, rows) of about `max_bytes`; null texts become empty.

    A chunk is closed by the text that fills it, so a longer text is still whole.
    """
    texts = pc.fill_null(texts, "")
    filled = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)) // max_bytes
    cuts = [0, *(np.flatnonzero(np.diff(filled)) + 1).tolist(), len(texts)]
    for start, stop in zip(cuts, cuts[1:]):
        if stop > start:
            yield start, texts.slice(start, stop - start)
    pa.default_memory_pool().release_unused()  # the worker lives on beside other tasks


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split texts at ASCII white space.

    Returns the code of every word in order, each text's bounds in that list
    (one more entry than texts) and the distinct words that codes point to.
    """
    split = pc.ascii_split_whitespace(texts)
    flat = split.flatten()
    filled = pc.greater(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
    offsets = split.offsets.to_numpy() - split.offsets[0].as_py()
    bounds = np.concatenate(([0], np.cumsum(filled)))[offsets]
    words = flat.filter(pa.array(filled)).dictionary_encode()
    return words.indices.to_numpy(zero_copy_only=False), bounds, words.dictionary


def sums_between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of `values` between each pair of neighbouring bounds; 0 where they are equal."""
    total = np.concatenate((np.zeros(1, values.dtype if values.dtype.kind == "f" else np.int64), np.cumsum(values)))
    return total[bounds[1:]] - total[bounds[:-1]]


def gather_runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of the runs [start, start + length), one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)
