"""Properties of the screen that hold for any input."""

from __future__ import annotations

import model

from cardsentry import jobs


def test_each_record_gets_one_verdict_or_one_reject(spark, odd_dir, scratch):
    verdicts = {(r.partition, r.offset) for r in jobs.classify_job(spark, odd_dir).collect()}
    rejects = {(r.partition, r.offset) for r in jobs.reject_quarantine_job(spark, odd_dir, out_dir=scratch).collect()}
    distinct = {(m["partition"], m["offset"]) for m in model.distinct_messages(odd_dir)}
    assert not verdicts & rejects
    assert verdicts | rejects == distinct


def test_result_does_not_depend_on_partitioning(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "7", "23"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(jobs.classify_job(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1] == results[2]


def test_only_genuine_verdicts_move_the_reference(spark, sf001):
    verdicts = sorted(jobs.classify_job(spark, sf001).collect(), key=lambda r: (r.card_id, r.partition, r.offset))
    prev = {(r.partition, r.offset): (r.prev_partition, r.prev_offset)
            for r in jobs.previous_genuine_job(spark, sf001).collect()}
    last_genuine = {}
    for r in verdicts:
        key = (r.partition, r.offset)
        if key in prev:
            assert prev[key] == last_genuine.get(r.card_id, (None, None))
        if r.status == "genuine":
            last_genuine[r.card_id] = key
