import collections
import hashlib
import os

import numpy as np
import pytest

from cardsentry.llm.alignment import aligned_groups, byte_characters, common_ends, link_counts, merge_cuts


@pytest.fixture(scope="module")
def files(vocabulary):
    return vocabulary, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _tokens(text, files):
    """(id, bytes) of both sides, from the libraries alone."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    byte = byte_characters()
    a = [(i, bytes(byte[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
         for i in second.encode(text) for p in [second.id_to_piece(i)]]
    return a, b


def _groups(text, files):
    """Groups of a text as lists of ids, found token by token."""
    a, b = _tokens(text, files)
    if not text or any(b"".join(v for _, v in side) != (" " + text).encode() for side in (a, b)):
        return None
    groups, left, right, lead = [], [], [], 0
    b = iter(b)
    for i, value in a:
        left.append(i)
        lead += len(value)
        while lead > 0:
            j, other = next(b)
            right.append(j)
            lead -= len(other)
        if lead == 0:
            groups.append((left, right))
            left, right = [], []
    return groups


def test_groups_and_counts_against_single_steps(frame, odd_texts, files):
    texts = dict(odd_texts) | {50: "the mark ▁ itself", 51: "naïve coöperation, déjà vu", 52: "the same text"}
    docs = frame(texts.items()).repartition(3)
    groups = {i: _groups(text or "", files) for i, text in texts.items()}
    assert groups[50] is None
    links = {i: [(a[-1], b[-1]) for a, b in g or []] for i, g in groups.items()}
    counts = collections.Counter(link for found in links.values() for link in found)
    highest = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    written = {i: ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g or []) for i, g in groups.items()}

    assert {r.doc_id: r.groups for r in aligned_groups(docs, *files).collect()} == written
    for row in link_counts(docs, *files).collect():
        g, own = groups[row.doc_id] or [], links[row.doc_id]
        assert (row.n_a, row.n_b) == (sum(len(a) for a, _ in g), sum(len(b) for _, b in g))
        assert row.n_groups == row.n_links == len(g)
        assert row.n_best == sum(counts[link] == highest[link[1]] for link in own)
        assert row.count_sum == sum(counts[link] for link in own)
        assert row.groups_sha256 == (hashlib.sha256(written[row.doc_id].encode()).hexdigest() if g else "")


@pytest.mark.parametrize("step", [1, 2, 7, 1000])
def test_pieces_of_the_merge_find_all_common_values(step):
    rng = np.random.default_rng(step)
    for _ in range(50):
        a, b = (np.unique(rng.integers(0, 60, rng.integers(0, 40))) for _ in range(2))
        places = common_ends(a, b, step)
        assert sorted(a[places[0]]) == sorted(b[places[1]]) == np.intersect1d(a, b).tolist()
        cuts = merge_cuts(a, b, step)
        assert (np.diff(cuts[0]) + np.diff(cuts[1]) <= step).all() and (cuts[0][-1], cuts[1][-1]) == (len(a), len(b))


def test_no_documents(frame, files):
    assert link_counts(frame([]), *files).count() == 0
