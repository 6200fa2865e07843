"""The Spark jobs against the plain-Python model on the small tables."""

from __future__ import annotations

import math

import model
import pytest

from cardsentry import jobs
from cardsentry.streaming import screen_stream


def _compare_verdicts(got_rows, expected, key):
    got = {key(r): (r.status, r.reason) for r in got_rows}
    want = {tuple(e["order"]): (e["status"], e["reason"]) for e in expected}
    assert len(got) == len(want)
    diff = [k for k in want if got.get(k) != want[k]]
    assert not diff, diff[:5]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_classify_matches_model(spark, folder, request):
    path = request.getfixturevalue(folder)
    _compare_verdicts(jobs.classify_job(spark, path).collect(), model.classify(path),
                      lambda r: (r.partition, r.offset))


def test_parse_matches_model(spark, sf001):
    got = {(r.partition, r.offset): r for r in jobs.parse_transactions_job(spark, sf001).collect()}
    msgs = model.distinct_messages(sf001)
    assert len(got) == len(msgs)
    for m in msgs:
        want = model.parse_payload(m["value"])
        g = got[(m["partition"], m["offset"])]
        for f, v in want.items():
            w = getattr(g, f)
            if isinstance(v, float) and math.isnan(v):
                assert isinstance(w, float) and math.isnan(w)
            else:
                assert w == v, (m["value"], f, w, v)


def test_history_screen_matches_model(spark, sf001):
    expected = model.history_screen(sf001)
    _compare_verdicts(jobs.history_screen_job(spark, sf001).collect(), expected, lambda r: (r.line_no,))


def test_stored_profile_screen_matches_model(spark, sf001):
    screen, _ = jobs.stored_profile_screen(spark, sf001)
    _compare_verdicts(screen.verdicts().collect(), model.classify_stored(sf001),
                      lambda r: (r.partition, r.offset))


def test_stream_equals_batch(spark, sf001, scratch):
    got = screen_stream.stream_classify_job(spark, sf001, out_dir=scratch).collect()
    _compare_verdicts(got, model.classify_stored(sf001), lambda r: (r.partition, r.offset))
