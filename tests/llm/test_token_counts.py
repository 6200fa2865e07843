import os
import re
from itertools import product

import pytest

from cardsentry.llm import token_counts
from cardsentry.llm.token_counts import WORD_START, PieceTrie


def every_cut(word):
    """All ways to cut a word into parts."""
    for cuts in product((False, True), repeat=max(len(word) - 1, 0)):
        at = [0, *(i + 1 for i, cut in enumerate(cuts) if cut), len(word)]
        yield [word[a:b] for a, b in zip(at, at[1:])]


def plain_count(word, scores, unknown):
    """Token count of the best cut, trying all of them."""
    ways = []
    for parts in every_cut(word):
        if all(p in scores or len(p) == 1 for p in parts):
            cost = sum(scores.get(p, unknown) for p in parts)
            ways.append((-round(cost, 9), sum(1 if p in scores else len(p.encode()) for p in parts)))
    return min(ways)[1]


@pytest.fixture(scope="module")
def pieces():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_counts_match_trying_every_cut(pieces):
    scores = token_counts.unigram_scores(pieces)
    trie = PieceTrie(scores)
    words = sorted(WORD_START + w for w in ["", "a", "the", "there", "therefore", "thermos", "überall", "漢字", "x\U0001f600y",
                                            "aaaaaaaa", "Straßenbahn", "1234,56", "ththehe", "ionsness", "tion"])
    assert trie.count(words) == [plain_count(w, scores, trie.unknown) for w in words]


def test_shared_prefixes_and_ties():
    scores = {"a": -1.0, "b": -1.0, "ab": -2.0, "abc": -9.0, "c": -1.0}
    trie = PieceTrie(scores)
    assert trie.count(["a", "ab", "abc", "abd", "b"]) == [1, 1, 2, 2, 1]


def test_count_tokens_of_odd_texts(frame, odd_texts, pieces):
    trie = PieceTrie(token_counts.unigram_scores(pieces))
    rows = {r.doc_id: r for r in token_counts.count_tokens(frame(odd_texts).repartition(3), pieces).collect()}
    for doc, text in odd_texts:
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        assert (rows[doc].n_words, rows[doc].n_tokens) == (len(words), sum(trie.count([WORD_START + w])[0] for w in words))
    assert token_counts.count_tokens(frame([]), pieces).count() == 0
