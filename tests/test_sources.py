"""File and table sources: CSV round trips, keyed scans and table creation."""

from __future__ import annotations

import csv

import model
from cardsentry.sources.tables import read_geo_csv, read_history_csv


def test_history_csv_round_trip(spark, sf001, scratch):
    rows = sorted(model.rows(sf001, "txn_history"), key=lambda r: r["line_no"])
    path = f"{scratch}/history.csv"
    cols = ["card_id", "member_id", "amount", "pos_id", "postcode", "transaction_dt", "status"]
    with open(path, "w", newline="") as f:
        w = csv.writer(f)
        w.writerow(cols)
        for r in rows:
            w.writerow(["" if r[c] is None else r[c] for c in cols])
    got = sorted(read_history_csv(spark, path).collect(), key=lambda r: r.line_no)
    assert [r.line_no for r in got] == list(range(1, len(rows) + 1))
    for g, r in zip(got, rows):
        assert g.card_id == r["card_id"] and g.member_id == r["member_id"] and g.pos_id == r["pos_id"]
        assert (g.amount == r["amount"]) or (g.amount != g.amount and r["amount"] != r["amount"]) \
            or (g.amount is None and r["amount"] is None)
        # Text cells: an empty CSV field reads back as null.
        for c in ("postcode", "transaction_dt", "status"):
            assert g[c] == (r[c] if r[c] not in ("",) else None)


def test_geo_csv_round_trip(spark, sf001, scratch):
    rows = sorted(model.rows(sf001, "geo_postcodes"), key=lambda r: r["line_no"])
    folder = f"{scratch}/geo"
    import os
    os.makedirs(folder)
    # Two files, so line numbers must continue across files in name order.
    half = len(rows) // 2
    for i, part in enumerate((rows[:half], rows[half:])):
        with open(f"{folder}/part-{i}.csv", "w", newline="") as f:
            w = csv.writer(f)
            for r in part:
                w.writerow([r["postcode"], "" if r["lat"] is None else r["lat"],
                            "" if r["lon"] is None else r["lon"], r["place"], r["state"]])
    got = sorted(read_geo_csv(spark, folder).collect(), key=lambda r: r.line_no)
    assert [r.line_no for r in got] == [r["line_no"] for r in rows]
    assert [(g.postcode, g.lat, g.lon) for g in got] == [(r["postcode"], r["lat"], r["lon"]) for r in rows]
