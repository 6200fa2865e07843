"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

from cardsentry import jobs


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_classify_plan(spark, sf001):
    plan = _plan(jobs.classify_job(spark, sf001))
    # Each payload is parsed by exactly one from_json, inside a generator.
    assert plan.count("from_json(") == 1
    # The only Python in the plan is the per-card fold, fed by Arrow batches.
    assert "MapInArrow" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # Rows meet their card's fold through an explicit repartition by card that
    # adaptive execution may not coalesce or split.
    assert "REPARTITION_BY_NUM" in plan
    # The postcode dimension reaches the rows by broadcast.
    assert "BroadcastHashJoin" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(jobs.unscored_cards_job(spark, sf001))
    assert "ReadSchema: struct<card_id:bigint,member_id:bigint>" in plan
    assert "ReadSchema: struct<member_id:bigint>" in plan
    plan = _plan(jobs.load_count_job(spark, sf001))
    assert "ReadSchema: struct<card_id:bigint>" in plan


def test_per_card_aggregations_combine_map_side(spark, sf001):
    plan = _plan(jobs.latest_per_card_job(spark, sf001))
    assert "partial_max_by" in plan
    plan = _plan(jobs.geo_dimension_job(spark, sf001))
    assert "partial_min_by" in plan


def _shuffled(plan: str) -> list[str]:
    """The plan's lines below each exchange that say which columns a shuffle moves."""
    lines = plan.splitlines()
    return [lines[i + 1] for i, line in enumerate(lines[:-1]) if "Exchange hashpartitioning" in line]


def test_no_payload_is_shuffled_to_find_repeats(spark, sf001):
    plan = _plan(jobs.repeated_payloads_job(spark, sf001))
    assert "sha2" in plan
    assert not [line for line in _shuffled(plan) if "value#" in line and "sha2" not in line]


def test_one_sketch_counts_the_cards(spark, sf001):
    plan = _plan(jobs.distinct_cards_approx_job(spark, sf001))
    sketches = [line for line in plan.splitlines() if "approx_count_distinct" in line]
    assert sketches and all("keys=[]" in line for line in sketches)


def test_the_screen_shuffles_the_topic_by_card_alone(spark, sf001):
    plan = _plan(jobs.classify_job(spark, sf001))
    assert plan.split("== Initial Plan ==")[0].count("hashpartitioning(partition") == 0


def test_a_sweep_shuffles_the_topic_by_card_once(spark, sf001):
    plan = _plan(jobs.rule_threshold_sweep_job(spark, sf001)).split("== Initial Plan ==")[0]
    assert plan.count("REPARTITION_BY_NUM") == 1 and plan.count("MapInArrow") == 1
