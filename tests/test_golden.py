"""The screen's rules on hand-built rows, one row per rule, boundary and bad input."""

from __future__ import annotations

from fixtures import GOLDEN, write_tables

from cardsentry import jobs


def test_golden_verdicts(spark, scratch):
    write_tables(scratch)
    got = {r.offset: (r.status, r.reason) for r in jobs.classify_job(spark, scratch).collect()}
    for seq, _card, _amount, _pc, _t, status, reason in GOLDEN:
        if status == "rejected":
            assert seq not in got
        else:
            assert got[seq] == (status, reason), seq


def test_golden_rejects(spark, scratch):
    write_tables(scratch)
    got = {r.offset: r.reason for r in jobs.reject_quarantine_job(spark, scratch, out_dir=scratch + "/out").collect()}
    assert got == {17: "null_card", 18: "bad_amount", 19: "bad_time"}


def test_golden_state_and_latest(spark, scratch):
    write_tables(scratch)
    state = {r.card_id: (r.last_offset, r.last_postcode) for r in jobs.card_state_job(spark, scratch).collect()}
    assert state == {1: (10, "10003"), 3: (13, "501")}
    latest = {r.card_id: r.offset for r in jobs.latest_per_card_job(spark, scratch).collect()}
    assert latest == {1: 10, 2: 12, 3: 14, 4: 15, 9: 16}


def test_golden_speeds(spark, scratch):
    write_tables(scratch)
    speed = {r.offset: r for r in jobs.rule_speed_job(spark, scratch).collect()}
    assert abs(speed[4].kmh - 500.35) < 0.01
    assert abs(speed[5].kmh - 500.28) < 0.01
    assert abs(speed[6].kmh - 496.22) < 0.01
    assert abs(speed[14].kmh - 667.14) < 0.01
    assert speed[7].hours == 0 and speed[7].too_fast
    assert 9 not in speed and 10 not in speed
    prev = {r.offset: r.prev_offset for r in jobs.previous_genuine_job(spark, scratch).collect()}
    assert prev[5] == 2 and prev[7] == 6 and prev[1] is None


def test_copies_count_once(spark, scratch):
    from fixtures import payload
    messages = [(0, 1, payload(1, 10.0, "10001", "10:00:00")), (0, 1, payload(1, 10.0, "10001", "10:00:00")),
                (0, 2, payload(1, 10.0, "10001", "10:00:00"))]
    write_tables(scratch, messages)
    got = sorted((r.offset, r.reason) for r in jobs.classify_job(spark, scratch).collect())
    # The capture at offset 1 counts once; the redelivery at offset 2 is judged again.
    assert got == [(1, "ok"), (2, "time_order")]
