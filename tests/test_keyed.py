"""Keyed-table jobs: cell encoding, slicing, idempotent upserts and the distinct estimate."""

from __future__ import annotations

from datetime import timezone

import model
from pyspark.sql import functions as F

from cardsentry import jobs
from cardsentry.operators import profiles as prof_ops
from cardsentry.sources.jdbc import keyed_import, slice_predicates, table_reader
from cardsentry.sources.tables import TableSet


def test_encode_cells_matches_plain_encoding(spark, sf001):
    got = {r.row_key: r.cells for r in jobs.encode_cells_job(spark, sf001).collect()}
    rows = model.rows(sf001, "card_member")
    assert len(got) == len(rows)
    for r in rows:
        want = {}
        for k, v in r.items():
            if v is None:
                continue
            if hasattr(v, "strftime"):
                v = v.astimezone(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
            want["cf:" + k] = str(v)
        assert got[str(r["card_id"])] == want


def test_distinct_cards_estimate_is_close(spark, sf01):
    row = jobs.distinct_cards_approx_job(spark, sf01).collect()[0]
    parsed = [model.parse_payload(m["value"]) for m in model.distinct_messages(sf01)]
    exact = len({p["card_id"] for p in parsed if p["card_id"] is not None})
    assert row.rows_read == len(parsed)
    assert abs(row.approx_cards - exact) <= 0.05 * exact


def test_slices_cover_each_key_once():
    for lo, hi, n in [(1, 1, 4), (0, 99, 7), (-50, 50, 3), (10, 12, 10)]:
        preds = slice_predicates("k", lo, hi, n)
        for k in range(lo, hi + 1):
            hits = 0
            for p in preds:
                a, b = [int(x.split()[-1]) for x in p.split(" AND ")]
                hits += a <= k < b
            assert hits == 1, (lo, hi, n, k)


def test_keyed_import_does_not_depend_on_slices(spark, sf001):
    cards = TableSet(spark, sf001).card_member()
    base = sorted(keyed_import(table_reader(cards), "card_id", 1).collect())
    for n in (2, 5, 64):
        assert sorted(keyed_import(table_reader(cards), "card_id", n).collect()) == base
    assert len(base) == cards.count()


def test_upserts_are_idempotent(spark, sf001):
    t = TableSet(spark, sf001)
    old = prof_ops.profile_defaults(t.card_lookup())
    built = prof_ops.profile_build(t.card_member(), t.member_score())
    new = built.select("card_id", F.coalesce("credit_score", F.lit(0)).alias("credit_score"),
                       F.coalesce("ucl", F.lit(0.0)).alias("ucl"), F.col("postcode").alias("last_postcode"),
                       "last_txn_ts")
    once = prof_ops.keyed_upsert(old, new).drop("source")
    twice = prof_ops.keyed_upsert(once, new).drop("source")
    assert sorted(once.collect()) == sorted(twice.collect())
    updates = new.select("card_id", "last_postcode", "last_txn_ts")
    p1 = prof_ops.partial_upsert(old, updates, ["last_postcode", "last_txn_ts"]).drop("updated")
    p2 = prof_ops.partial_upsert(p1, updates, ["last_postcode", "last_txn_ts"]).drop("updated")
    assert sorted(p1.collect()) == sorted(p2.collect())


def test_cells_use_utc_in_any_session_zone(spark, sf001):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = {r.row_key: r.cells for r in jobs.encode_cells_job(spark, sf001).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    for r in model.rows(sf001, "card_member"):
        if r["member_joined"] is not None:
            want = r["member_joined"].astimezone(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
            assert got[str(r["card_id"])]["cf:member_joined"] == want
