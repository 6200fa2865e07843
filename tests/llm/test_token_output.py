import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from cardsentry.llm import packing, token_files
from cardsentry.llm.tokenizing import TextEncoder


def encoded(vocabulary, texts, end_id):
    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [end_id] for t in texts]


def test_pack_cuts_all_ids_into_full_sequences(frame, odd_texts, vocabulary):
    rows = packing.pack(frame(odd_texts).repartition(3), vocabulary, end_id=1, length=64).collect()
    ids = encoded(vocabulary, [t for _, t in odd_texts], 1)
    for doc, expected in enumerate(ids):
        pieces = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.start)
        assert np.frombuffer(b"".join(r.piece for r in pieces), "<u4").tolist() == expected
        assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
        assert {r.doc_tokens for r in pieces} == {len(expected)}
    total = sum(map(len, ids))
    filled = sorted((r.sequence_id, r.offset, r.length) for r in rows)
    assert [s * 64 + o for s, o, _ in filled] == np.cumsum([0, *(n for _, _, n in filled)])[:-1].tolist()
    assert filled[-1][0] == (total - 1) // 64 and all(o + n <= 64 for _, o, n in filled)


def test_few_results_of_the_tokenizer_are_held_at_once(vocabulary):
    encoder, taken = TextEncoder(vocabulary), []

    class Counted:
        def encode_batch_fast(self, texts, **options):
            taken.append(sum(map(len, texts)))
            return tokenizer.encode_batch_fast(texts, **options)

    tokenizer, encoder.tokenizer = encoder.tokenizer, Counted()
    texts = [f"{i}  " + "wide  gaps " * 2000 for i in range(40)]
    ids, sizes = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert ids.tolist() == sum(expected, []) and sizes.tolist() == list(map(len, expected))
    assert sum(taken) >= sum(map(len, texts)) and max(taken) < 300_000


def test_pieces_met_again_are_not_encoded_again(vocabulary):
    encoder, learnt = TextEncoder(vocabulary, max_known=100), []
    spaced = encoder._spaced
    encoder._spaced = lambda pieces: learnt.extend(pieces.to_pylist()) or spaced(pieces)
    common = [f"common{i}" for i in range(20)]
    for n in range(10):
        text = " ".join(["first", *common, *(f"rare{n}x{i}" for i in range(30))])
        ids, sizes = encoder.encode(pa.array([text]))
        assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids and sizes.tolist() == [len(ids)]
        assert len(encoder.known) <= 100
    assert sorted(learnt) == sorted(set(learnt)) and len(learnt) == 20 + 300


def test_token_files_return_every_document(spark, frame, odd_texts, vocabulary, scratch):
    docs = frame(odd_texts).repartition(4)
    token_files.write_token_files(docs, f"{scratch}/files", vocabulary, end_id=2, shard_bytes=500)
    shards = spark.read.schema(token_files.SHARDS).parquet(f"{scratch}/files")
    found = {r.doc_id: r for r in token_files.read_documents(shards).collect()}
    ids, start = encoded(vocabulary, [t for _, t in odd_texts], 2), 0
    assert len(found) == len(ids)
    for doc, expected in enumerate(ids):
        crc = zlib.crc32(np.array(expected, "<u4").tobytes())
        assert (found[doc].start, found[doc].n_tokens, found[doc].ids_crc32) == (start, len(expected), crc)
        start += len(expected)

    token = ids[4][0]
    places = {(d, i) for d, x in enumerate(ids) for i, t in enumerate(x) if t == token}
    assert {tuple(r) for r in token_files.find_token(shards, token).collect()} == places


def test_wavelet_matrix_answers_like_the_plain_sequence():
    for ids in ([], [0], [5], [3, 1, 3, 0, 70000, 3], np.random.default_rng(1).integers(0, 40, 3000)):
        ids = np.array(ids, np.int64)
        matrix = token_files.WaveletMatrix.build(ids)
        assert matrix.decode().tolist() == ids.tolist()
        assert [matrix.access(i) for i in range(0, len(ids), 7)] == ids[::7].tolist()
        for token in (0, 3, 39, 99, 1 << 20):
            assert matrix.occurrences(token).tolist() == np.flatnonzero(ids == token).tolist()
            assert matrix.count(token) == (ids == token).sum()


def test_empty_tables(frame, vocabulary):
    assert packing.pack(frame([]), vocabulary).count() == 0
    assert token_files.token_shards(frame([]), vocabulary, 2).count() == 0
