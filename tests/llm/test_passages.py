import random
import re

import pyarrow as pa

from cardsentry.llm import passages


def plain_removal(pairs, window):
    """Words left of each document, by comparing all windows in order."""
    seen, left = set(), {}
    for doc, text in sorted(pairs):
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        gone = set()
        for at in range(len(words) - window + 1):
            key = tuple(words[at:at + window])
            if key in seen:
                gone.update(range(at, at + window))
            seen.add(key)
        left[doc] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return left


def made_up_corpus(seed):
    """Random documents that share passages, repeat themselves and copy each other."""
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefgh") + rng.choice("xyz")
    shared = [[word() for _ in range(rng.randint(15, 60))] for _ in range(6)]
    docs = []
    for _ in range(60):
        words = []
        for _ in range(rng.randint(0, 6)):
            kind = rng.random()
            if kind < 0.5:
                passage = rng.choice(shared)
                words += passage[rng.randint(0, 8):len(passage) - rng.randint(0, 8)]
            elif kind < 0.6:
                words += [word()] * rng.randint(1, 50)
            elif kind < 0.7:
                words += words[-40:]
            else:
                words += [word() for _ in range(rng.randint(1, 40))]
        docs.append(" ".join(words))
    docs += [docs[3], docs[3], docs[4] + " end", " ".join(shared[0])]
    return list(enumerate(docs))


def removed(docs, window):
    return {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in passages.remove_repeated_passages(docs, window).collect()}


def test_removal_matches_comparing_all_windows(frame, monkeypatch):
    pairs = made_up_corpus(1)
    assert removed(frame(pairs).repartition(4), 20) == plain_removal(pairs, 20)
    monkeypatch.setattr(passages, "SHARD_WORDS", 300)  # every shard is dealt to several tasks
    assert removed(frame(pairs).repartition(3), 12) == plain_removal(pairs, 12)


def test_odd_texts_and_repeated_rows(frame, odd_texts):
    pairs = odd_texts + [(50, "again " * 25), (51, "again " * 25)]
    assert removed(frame(pairs), 20) == plain_removal(pairs, 20)
    assert removed(frame(pairs + pairs), 20) == plain_removal(pairs, 20)
    assert removed(frame([(None, "x " * 30)]), 20) == {None: (30, 0, " ".join(["x"] * 30))}
    assert removed(frame([]), 20) == {}


def test_automaton_finds_the_first_place():
    automaton = passages.SuffixAutomaton()
    for word in "a b c a b c d a b".split():
        automaton.add(word)
    assert automaton.matches("x a b c a b d".split(), 2) == [-1, 1, 2, 3, 1, -1]


def test_anchor_places_are_stored_as_one_number(frame):
    """Shuffled once for each place of an anchor, so every further column counts."""
    text = " ".join(f"w{i * i % 37}" for i in range(200))
    places = passages._anchors(frame([(4, text)]), 20)
    assert places.columns == ["anchor", "doc_id", "span"]
    _, _, first, last = passages.window_anchors(pa.array([text]), 20)
    assert sorted((r.span // 20, r.span // 20 + r.span % 20) for r in places.collect()) == sorted(zip(first.tolist(), last.tolist()))
