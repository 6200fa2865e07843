import random
import re

from pyspark.sql import Row

from cardsentry.llm import contamination


def terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)


def plain_hits(docs, items, window):
    """Hit words and items of each document, by trying every window everywhere."""
    found = {}
    for doc, text in docs:
        words, hit, names = terms(text), set(), set()
        for item, passage in items:
            wanted = terms(passage)
            size = min(len(wanted), window)
            for start in range(len(wanted) - size + 1 if wanted else 0):
                for at in range(len(words) - size + 1):
                    if words[at:at + size] == wanted[start:start + size]:
                        hit.update(range(at, at + size))
                        names.add(str(item))
        found[doc] = (len(words), len(hit), sorted(names))
    return found


def found(frame, spark, docs, items, window=10):
    benchmark = spark.createDataFrame([Row(item_id=i, text=t, term="x") for i, t in items], "item_id bigint, text string, term string")
    rows = contamination.contamination(frame(docs).repartition(3), benchmark, window).collect()
    return {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in rows}


def test_matches_are_those_of_trying_every_window(frame, spark, odd_texts):
    rng = random.Random(5)
    word = lambda: rng.choice("abcdef") + rng.choice("xyzé")
    items = [(i, " ".join(word() for _ in range(rng.choice((1, 3, 9, 10, 11, 30))))) for i in range(12)]
    items += [(50, "Same, WORDS. same words! same words same words same words same words"), (51, None), (52, "..."), (0, items[0][1])]
    docs = []
    for doc in range(40):
        text = [word() for _ in range(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 2)):
            words = (rng.choice(items)[1] or "").split()
            cut = rng.randint(0, 3)
            text[rng.randint(0, len(text)):0] = words[cut:len(words) - rng.randint(0, 2)]
        docs.append((100 + doc, rng.choice((" ", ", ", "\n")).join(text).capitalize()))
    docs += odd_texts + [(99, "same words " * 20)]
    assert found(frame, spark, docs, items) == plain_hits(docs, items, 10)


def test_near_matches(frame, spark):
    items = contamination.item_terms(spark.createDataFrame([(1, "rare common other"), (2, "alone")], "item_id int, text string"), 10)
    docs = frame([(1, "other x x rare"), (2, "rare " + "x " * 30 + "other"), (3, "common common common alone")])
    index = contamination.build_index(docs, items)
    assert {tuple(r) for r in contamination.near_matches(index, items, 5).collect()} == {(1, 1)}


def test_empty_tables(frame, spark):
    assert found(frame, spark, [], [(1, "a b")]) == {}
    assert found(frame, spark, [(1, "a b"), (None, "a b")], []) == {1: (2, 0, []), None: (2, 0, [])}
