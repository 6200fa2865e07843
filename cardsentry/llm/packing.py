"""Training sequences: all documents' tokens joined end to end and cut at fixed lengths."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.storage import part_offsets, store
from cardsentry.llm.tokenizing import encoder, with_end_id
from cardsentry.llm.words import text_chunks

DOCUMENT_TOKENS = "part int, doc_id bigint, before bigint, doc_tokens bigint, ids binary"


def document_tokens(docs: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """First pass: each document's ids (little-endian 32-bit), closed by `end_id`.

    `part` is the task that read the document and `before` the number of ids
    of the documents read before it in that task. A null text is empty.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, texts in text_chunks(batch.column("text"), 4_000_000):
                ids, sizes = with_end_id(*encoder(vocabulary).encode(texts), end_id)
                ends = np.cumsum(sizes)
                raw = pa.Array.from_buffers(pa.binary(), len(sizes), [
                    None, pa.py_buffer(np.concatenate(([0], ends * 4)).astype(np.int32)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(sizes), part, np.int32)), batch.column("doc_id").slice(first, len(sizes)),
                     pa.array(before + ends - sizes), pa.array(sizes), raw],
                    names=["part", "doc_id", "before", "doc_tokens", "ids"])
                before += int(ends[-1])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(encode, DOCUMENT_TOKENS)


def pack(docs: DataFrame, vocabulary: str, end_id: int = 1, length: int = 2048) -> DataFrame:
    """Join all documents' ids end to end and cut the result every `length` ids.

    docs: doc_id, text; other columns are ignored. Returns one row per piece
    of a document: where it starts in its document (`start`), its sequence
    (`sequence_id`), its place there (`offset`), its `length`, its ids
    (`piece`) and the document's number of ids (`doc_tokens`). Every sequence
    but the last is full, so only that one needs padding.

    Two passes give the place of every document: tasks count their own ids,
    then a prefix sum over the tasks' totals places each task's first id. No
    row waits for another's.

    A null or empty text gives the end id alone. Repeated rows are packed each
    for themselves, an empty table gives no rows, and a text longer than a
    sequence spans several.
    """
    tokens = store(document_tokens(docs, vocabulary, end_id), "packed-tokens")
    placed = (tokens.join(F.broadcast(part_offsets(tokens, "part", "doc_tokens")), "part")
              .withColumn("place", F.col("base") + F.col("before")))
    size = F.lit(length).cast("bigint")
    first, last = F.floor(F.col("place") / size), F.floor((F.col("place") + F.col("doc_tokens") - 1) / size)
    pieces = (placed.withColumn("sequence_id", F.explode(F.sequence(first, last)))
              .withColumn("start", F.greatest(F.col("sequence_id") * size - F.col("place"), F.lit(0)))
              .withColumn("offset", F.col("place") + F.col("start") - F.col("sequence_id") * size)
              .withColumn("length", F.least(size - F.col("offset"), F.col("doc_tokens") - F.col("start"))))
    piece = F.substring("ids", (F.col("start") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int"))
    return pieces.select("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", piece.alias("piece"))
