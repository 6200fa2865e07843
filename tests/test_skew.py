"""Hot-key paths give the same rows as the plain ones."""

from __future__ import annotations

from collections import Counter

import fixtures
import model
from pyspark.sql import Window
from pyspark.sql import functions as F

from cardsentry import jobs
from cardsentry.config import FoldSettings
from cardsentry.operators.fold import PerCardFold
from cardsentry.operators.profiles import profile_build
from cardsentry.operators.skew import chunked_lag, chunked_top_n
from cardsentry.plans.screen import message_cards, topic_screen
from cardsentry.sources.tables import TableSet


def test_chunked_fold_matches_whole_fold(spark, sf001):
    # Every card with more than 20 rows is treated as hot and cut into chunks of
    # 50 offsets, so the speculative passes and chunk hand-over are exercised.
    hot = FoldSettings(hot_rows=20, chunk_span=50)
    got = {(r.partition, r.offset): (r.status, r.reason)
           for r in jobs.classify_job(spark, sf001, settings=hot).collect()}
    want = {e["order"]: (e["status"], e["reason"]) for e in model.classify(sf001)}
    assert got == want


def test_sweep_counts_hot_cards_in_chunks(spark, sf001):
    hot = FoldSettings(hot_rows=20, chunk_span=50)
    pairs = [(150, 400.0), (200, 500.0)]
    rows = lambda settings: {tuple(r) for r in jobs.rule_threshold_sweep_job(spark, sf001, pairs, settings).collect()}
    found = rows(FoldSettings())
    assert found == rows(hot)
    reasons = Counter(e["reason"] for e in model.classify(sf001))
    assert {r[2]: r[3] for r in found if r[0] == 200} == reasons


def test_chunked_fold_with_stored_start(spark, sf001):
    hot = FoldSettings(hot_rows=10, chunk_span=30)
    screen, _ = jobs.stored_profile_screen(spark, sf001, settings=hot)
    got = {(r.partition, r.offset): (r.status, r.reason) for r in screen.verdicts().collect()}
    want = {e["order"]: (e["status"], e["reason"]) for e in model.classify_stored(sf001)}
    assert got == want


def test_chunked_lag_matches_window(spark):
    rows = [(k, i * 7 % 101, f"v{i}") for k in (1, 2) for i in range(60)] + [(3, 5, "only")]
    df = spark.createDataFrame(rows, "k long, o long, v string").dropDuplicates(["k", "o"])
    got = {(r.k, r.o): (r.prev.o if r.prev else None) for r in chunked_lag(df, "k", "o", ["v"], span=8).collect()}
    w = Window.partitionBy("k").orderBy("o")
    want = {(r.k, r.o): r.p for r in df.select("k", "o", F.lag("o").over(w).alias("p")).collect()}
    assert got == want


def test_chunked_top_n_matches_window(spark):
    rows = [(k, i * 13 % 97) for k in (1, 2) for i in range(50)]
    df = spark.createDataFrame(rows, "k long, o long").dropDuplicates()
    got = sorted((r.k, r.o) for r in chunked_top_n(df, "k", "o", 5, span=10).collect())
    w = Window.partitionBy("k").orderBy(F.col("o").desc())
    want = sorted((r.k, r.o) for r in df.withColumn("r", F.row_number().over(w)).where("r <= 5").collect())
    assert got == want


def test_a_reference_from_the_future_takes_few_passes(spark, scratch, caplog):
    """Made up: a busy card whose third transaction claims to be from 2099, so all later ones are late."""
    times = [f"{minute // 60:02d}:{minute % 60:02d}:00" for minute in range(400)]
    records = [(0, i, fixtures.payload(1, 10.0, "10001", t)) for i, t in enumerate(times)]
    records[35] = (0, 35, records[35][2].replace(b"01-01-2018", b"01-01-2099"))
    records[200] = (0, 200, fixtures.payload(1, 10.0, "99999", times[200]))  # without a place, so it is taken as genuine
    fixtures.write_tables(scratch, records)
    verdicts = lambda settings: {(r.offset): (r.status, r.reason) for r in jobs.classify_job(spark, scratch, settings=settings).collect()}
    with caplog.at_level("INFO", logger="cardsentry.operators.fold"):
        found = verdicts(FoldSettings(hot_rows=20, chunk_span=10))
    assert found == verdicts(FoldSettings())
    assert [v for v in found.values()].count(("fraud", "time_order")) == 164
    assert int(caplog.records[-1].message.split()[-2]) <= 4


def test_a_larger_input_gets_more_fold_tasks(spark, sf001):
    t = TableSet(spark, sf001)
    rows = t.txn_messages().count()
    fold = PerCardFold(["partition", "offset"], settings=FoldSettings(task_rows=rows // 100))
    assert fold.hot_cards(message_cards(t.txn_messages())) is None
    assert fold._partitions(t.txn_messages()) >= 100


def test_the_newest_rows_of_a_fold_hold_each_cards_last(spark, sf001):
    t = TableSet(spark, sf001)
    profiles = profile_build(t.card_member(), t.member_score())
    for settings in (FoldSettings(), FoldSettings(hot_rows=40, chunk_span=30)):
        screen, _ = topic_screen(t.txn_messages(), profiles, t.geo_postcodes(), settings=settings)
        newest, last = {}, {}
        for found, verdicts in ((newest, screen.verdicts(newest_only=True)), (last, screen.verdicts())):
            rows = verdicts.collect()
            found.update({r.card_id: tuple(r) for r in sorted(rows, key=lambda r: (r.partition, r.offset))})
            found["rows"] = len(rows)
        assert newest.pop("rows") < last.pop("rows")
        assert newest == last
