"""Streaming jobs: micro-batch splits and restarts give the batch result."""

from __future__ import annotations

import os

import model
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from cardsentry.operators.profiles import profile_defaults
from cardsentry.plans.screen import card_state
from cardsentry.sources.tables import TableSet
from cardsentry.streaming import screen_stream, tap


def _split_topic(src: str, dest: str, pieces: int) -> list[str]:
    """Write the topic as `pieces` files cut at offset bounds, oldest first."""
    table = pq.read_table(f"{src}/txn_messages.parquet")
    top = pc.max(table["offset"]).as_py() + 1
    bounds = [top * i // pieces for i in range(pieces + 1)]
    paths = []
    for i in range(pieces):
        part = table.filter(pc.and_(pc.greater_equal(table["offset"], bounds[i]),
                                    pc.less(table["offset"], bounds[i + 1])))
        path = f"{dest}/part-{i:03d}.parquet"
        pq.write_table(part, path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
        paths.append(path)
    return paths


def _check(rows, expected):
    got = {(r.partition, r.offset): (r.status, r.reason) for r in rows}
    want = {e["order"]: (e["status"], e["reason"]) for e in expected}
    assert got == want


def test_many_micro_batches_and_restart(spark, sf001, scratch):
    topic = f"{scratch}/topic"
    staging = f"{scratch}/staging"
    os.makedirs(topic)
    os.makedirs(staging)
    pieces = _split_topic(sf001, staging, 6)
    t = TableSet(spark, sf001)
    stored = profile_defaults(t.card_lookup())
    root = f"{scratch}/out"
    for p in pieces[:2]:
        os.link(p, f"{topic}/{os.path.basename(p)}")
    screen_stream.screen_topic(spark, topic, stored, t.geo_postcodes(), root, max_files_per_trigger=1)
    for p in pieces[2:]:
        os.link(p, f"{topic}/{os.path.basename(p)}")
    rows = screen_stream.screen_topic(spark, topic, stored, t.geo_postcodes(), root,
                                      max_files_per_trigger=1).collect()
    _check(rows, model.classify_stored(sf001))
    rejects = spark.read.parquet(f"{root}/rejects").collect()
    distinct = {(m["partition"], m["offset"]) for m in model.distinct_messages(sf001)}
    judged = {(r.partition, r.offset) for r in rows}
    refused = {(r.partition, r.offset) for r in rejects}
    assert not judged & refused
    assert judged | refused == distinct
    assert len(rejects) == len(refused)


def test_tap_emits_each_record_once(spark, odd_dir, scratch):
    rows = tap.raw_stream_tap_job(spark, odd_dir, out_dir=scratch).collect()
    distinct = model.distinct_messages(odd_dir)
    assert len(rows) == len(distinct)
    by_key = {(r.partition, r.offset): r.raw_value for r in rows}
    for m in distinct:
        want = None if m["value"] is None else m["value"].decode("utf-8", errors="replace")
        assert by_key[(m["partition"], m["offset"])] == want


def _newest_first(sf001, scratch):
    """The topic as two files of which the later offsets are read first."""
    os.makedirs(f"{scratch}/topic")
    old, new = _split_topic(sf001, f"{scratch}/topic", 2)
    os.utime(old, (2_000_000, 2_000_000))
    return f"{scratch}/topic"


class OneValue:
    """Stands in for the state store."""

    value = None

    def getValueState(self, name, schema):
        return self

    def get(self):
        return self.value

    def update(self, value):
        self.value = value


class Stopped(Exception):
    pass
