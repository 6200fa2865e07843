import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from cardsentry.llm import components, simhash


def plain_fingerprint(text, shingle=4):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lowered)
    parts = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reachable(items, linked):
    """Smallest item that each one reaches, by plain search."""
    root = {x: x for x in items}
    changed = True
    while changed:
        changed = False
        for a in items:
            for b in items:
                if root[b] < root[a] and linked(a, b):
                    root[a], changed = root[b], True
    return root


def test_classes_match_comparing_all_documents(frame, odd_texts):
    base = " ".join(f"w{i}" for i in range(400))
    near = [base, base + " tail", base.replace("w7 ", "x7 "), base.upper(), "another text entirely", ""]
    pairs = odd_texts + [(100 + i, t) for i, t in enumerate(near)]
    prints = {d: plain_fingerprint(t) for d, t in pairs}
    expected = reachable(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    rows = simhash.near_duplicates(frame(pairs).repartition(3)).collect()
    assert {r.doc_id: r.fingerprint & (1 << 64) - 1 for r in rows} == prints
    assert {r.doc_id: r.component_id for r in rows} == expected
    assert expected[103] == 100 and expected[104] == 104


def test_anchors_lose_no_link(spark, monkeypatch):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 63, 60)
    prints = set(centres.tolist())
    for centre in centres.tolist():
        for bits in (1, 2, 3, 4, 4, 4, 5, 6):
            prints.add(centre ^ sum(1 << int(b) for b in rng.choice(63, bits, replace=False)))
    for seed in range(300):  # one dense group that shares its anchors
        prints.add(int(centres[0]) ^ 1 << int(rng.integers(60)) ^ 1 << int(rng.integers(60)))
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint bigint")
    expected = reachable(sorted(prints), lambda a, b: (a ^ b).bit_count() <= 4)
    for group in (2048, 16):
        monkeypatch.setattr(simhash, "GROUP", group)
        found = components.components(simhash.near_links(table))
        roots = {r.node: r.root for r in found.collect()}
        assert {p: roots.get(p, p) for p in prints} == expected


def test_components_of_long_chains(spark):
    chain = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (101, 100), (7, 7), (102, 101), (100, 101)]
    found = components.components(spark.createDataFrame(chain[::-1], "x bigint, y bigint"))
    assert {(r.node, r.root) for r in found.collect()} == {(i, 0) for i in range(61)} | {(i, 100) for i in (100, 101, 102)}


def test_keep_one_document_of_each_class(frame):
    docs = frame([(3, "same words here"), (1, "Same words here"), (1, "Same words here"), (2, "other"), (None, "other")])
    kept = simhash.keep_one_of_each_class(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "other"), (1, "Same words here"), (2, "other")]


def test_texts_of_kept_documents_are_not_shuffled(spark, frame):
    """However many documents stay, none of them moves to be matched with a list of them."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = simhash.keep_one_of_each_class(frame([(i, f"text number {i} of {i * i} others") for i in range(50)] + [(60, "text number 1 of 1 others")]))
        ids = {r.doc_id for r in kept.collect()}
        plan = kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert 60 not in ids and 1 in ids
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_empty_table(frame):
    assert simhash.near_duplicates(frame([])).count() == 0
    assert frame([]).select(F.count("*")).first()[0] == 0
