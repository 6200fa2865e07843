"""SimHash near-duplicates: documents whose fingerprints differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.components import components
from cardsentry.llm.storage import store
from cardsentry.llm.words import text_chunks, word_codes
from cardsentry.operators.joins import bounded_broadcast

SEED = 42
BLOCK = 1 << 16


def fingerprint_texts(texts: pa.Array, shingle: int) -> np.ndarray:
    """64-bit SimHash of each text's word shingles (unsigned); a text without words has fingerprint 0."""
    from xxhash import xxh64_intdigest

    codes, bounds, words = word_codes(pc.ascii_lower(texts))
    spaced = pc.binary_join_element_wise(words, "", " ").take(pa.array(codes))
    ends = np.cumsum(pc.binary_length(spaced).to_numpy(zero_copy_only=False).astype(np.int64))
    starts = np.concatenate(([0], ends))[:-1]

    counts = np.diff(bounds)
    sizes = np.where(counts > 0, np.maximum(counts - shingle + 1, 1), 0)
    owners = np.repeat(np.arange(len(texts)), sizes)
    first = np.arange(len(owners)) + (bounds[:-1] - np.cumsum(sizes) + sizes)[owners]
    last = np.minimum(first + shingle, bounds[1:][owners]) - 1
    raw = memoryview(pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(spaced)], pa.int32()), spaced), "")
                     .buffers()[2] or b"")
    hashes = np.fromiter((xxh64_intdigest(raw[a:b], SEED) for a, b in zip(starts[first].tolist(), (ends[last] - 1).tolist())),
                         np.uint64, len(owners))

    ones = np.zeros((len(texts), 64), np.int64)
    for at in range(0, len(hashes), BLOCK):
        bits = np.unpackbits(hashes[at:at + BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        owner = owners[at:at + BLOCK]
        cuts = np.flatnonzero(np.diff(owner, prepend=-1))
        ones[owner[cuts]] += np.add.reduceat(bits, cuts, axis=0, dtype=np.int64)
    return np.packbits(2 * ones > sizes[:, None], axis=1, bitorder="little").view("<u8").ravel()


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """doc_id and fingerprint of every document's whole text (as a signed 64-bit number)."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_chunks(batch.column("text")):
                prints = fingerprint_texts(texts, shingle)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(texts)), pa.array(prints.view(np.int64))],
                    names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(compute, "doc_id bigint, fingerprint bigint")


class AnchorCode:
    """Anchor points for `width` bits of a fingerprint, starting at bit `low`.

    The anchors are the words of a linear code that reaches every point within
    one bit, as each of the 15 check values belongs to some bit. Two parts that
    differ in one bit are therefore both within two bits of one anchor: the
    one nearest to either. With `exact` the parts must be equal, and each is
    its own anchor.
    """

    def __init__(self, low: int, width: int, exact: bool):
        self.low, self.width, self.exact = low, width, exact
        self.checks = [bit % 15 + 1 for bit in range(width)]
        flips = [0, *(1 << i for i in range(width)), *(1 << i | 1 << j for i in range(width) for j in range(i))]
        self.flips: list[list[int]] = [[] for _ in range(16)]
        for flip in flips:
            self.flips[self._check(flip)].append(flip)

    def _check(self, flip: int) -> int:
        value = 0
        for bit in range(self.width):
            value ^= self.checks[bit] * (flip >> bit & 1)
        return value

    def anchors(self, fingerprint):
        """Array column of all anchors near a fingerprint column."""
        part = F.shiftrightunsigned(fingerprint, self.low).bitwiseAND(F.lit((1 << self.width) - 1))
        if self.exact:
            return F.array(part)
        check = F.lit(0)
        for row in range(4):
            covered = sum(1 << bit for bit in range(self.width) if self.checks[bit] >> row & 1)
            check = check + (F.bit_count(part.bitwiseAND(F.lit(covered))) % 2) * (1 << row)
        flips = F.array(*[F.array(*[F.lit(f).cast("bigint") for f in group]) for group in self.flips])
        return F.transform(F.element_at(flips, (check + 1).cast("int")), lambda flip: part.bitwiseXOR(flip))


#: Four differing bits cannot put two in each of the first parts and one in the last,
#: so two linked fingerprints differ in at most one bit of a first part or in none of the last.
PARTS = (AnchorCode(0, 22, False), AnchorCode(22, 22, False), AnchorCode(44, 20, True))
MAX_BITS = 4
GROUP = 2048
MAX_BROADCAST = 2_000_000  # ids


def _forest(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A link from each node to the smallest one that it reaches; as many links as nodes at most."""
    nodes, ends = np.unique(np.concatenate((left, right)), return_inverse=True)
    a, b, root = ends[:len(left)], ends[len(left):], np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return nodes[root], nodes
        root = new


def _compare_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each run of rows with one key; rows come sorted by key."""
    keys, prints = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def links(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        near, at, step = [(prints[:0], prints[:0])], np.arange(len(keys) - 1), 1
        while len(at := at[at + step < len(keys)]) and len(at := at[keys[at] == keys[at + step]]):
            hit = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= MAX_BITS]
            near.append((prints[hit], prints[hit + step]))
            step += 1
        found = _forest(*(np.concatenate(x) for x in zip(*near)))
        return pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["a", "b"])

    for batch in batches:
        keys = np.concatenate((keys, batch.column("key").to_numpy()))
        prints = np.concatenate((prints, batch.column("fingerprint").to_numpy()))
        whole = np.searchsorted(keys, keys[-1]) if len(keys) else 0
        if whole:
            yield links(keys[:whole], prints[:whole])
            keys, prints = keys[whole:], prints[whole:]
    if len(keys):
        yield links(keys, prints)


def _numbered(part: int):
    """Keep the anchors of different parts of the fingerprint apart."""
    return lambda anchor: anchor * len(PARTS) + part


def near_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within MAX_BITS of each other.

    Every fingerprint goes to all anchors near it, and those at one anchor are
    compared. Dense groups give a star, not all their pairs. An anchor with
    more than GROUP fingerprints is cut into blocks, and every two blocks meet
    in a group of their own, so no task holds more than two blocks.
    """
    anchors = [F.transform(code.anchors(F.col("fingerprint")), _numbered(n)) for n, code in enumerate(PARTS)]
    members = prints.select("fingerprint", F.explode(F.concat(*anchors)).alias("anchor"))
    large = members.groupBy("anchor").count().where(F.col("count") > GROUP)
    blocks = F.coalesce(F.ceil(F.col("count") / GROUP), F.lit(1))
    dealt = (members.join(large, "anchor", "left").withColumn("blocks", blocks)
             .withColumn("own", F.pmod(F.xxhash64("fingerprint"), F.col("blocks")))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))))
    key = F.when(F.col("blocks") == 1, F.col("anchor")).otherwise(
        F.xxhash64("anchor", F.least("own", "other"), F.greatest("own", "other")))
    dealt = dealt.select(key.alias("key"), "fingerprint")
    return (dealt.repartition("key").sortWithinPartitions("key").mapInArrow(_compare_groups, "a bigint, b bigint")
            .where("a <> b"))


def near_duplicates(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """Class of near-duplicates of every document: doc_id, fingerprint and component_id.

    docs: doc_id, text; other columns are ignored. Documents whose
    fingerprints differ in at most MAX_BITS bits are linked, and component_id
    is the smallest doc_id that a document reaches over any number of links,
    itself included. Equal fingerprints are compared once, however many
    documents have them.

    Texts without words (null, empty, only white space) have fingerprint 0 and
    are linked like others. Repeated rows give repeated rows, an empty table
    gives none, and rows without a doc_id never name a class.
    """
    prints = store(fingerprints(docs, shingle), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    linked = components(near_links(distinct)).withColumnRenamed("node", "fingerprint")
    members = store(linked.join(distinct, "fingerprint"), "near-members")
    smallest = members.groupBy("root").agg(F.min("first").alias("smallest"))
    classes = members.join(smallest, "root").select("fingerprint", "smallest")
    labels = (distinct.join(classes, "fingerprint", "left")
              .select("fingerprint", F.coalesce("smallest", "first").alias("component_id")))
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each_class(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """The documents with the smallest doc_id of their near-duplicates, with all their columns.

    Repeated rows of a kept document stay once. Rows without a doc_id can't be
    matched to their class and all stay.
    """
    classes = near_duplicates(docs.where(F.col("doc_id").isNotNull()), shingle)
    # Most documents stay, so the few others are looked up: their ids can be broadcast where a list of all that stay is too long.
    named = classes.groupBy("doc_id").agg(F.count_if(F.col("doc_id") == F.col("component_id")).alias("kept"))
    others = store(named.where("kept <> 1"), "not-kept-once")
    once = docs.join(bounded_broadcast(others.select("doc_id"), MAX_BROADCAST), "doc_id", "left_anti")
    repeated = docs.join(bounded_broadcast(others.where("kept > 1").select("doc_id"), MAX_BROADCAST), "doc_id", "left_semi")
    # Only repeated rows are compared, so that texts are not shuffled for the others.
    return once.unionByName(repeated.dropDuplicates(["doc_id"]))
