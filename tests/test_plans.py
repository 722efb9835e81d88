"""Plan shape of the batch jobs: no Cartesian products, nested-loop joins or
Python evaluation, and scans that read only the columns they use."""

from __future__ import annotations

import pytest

from creditlens.operators.keyed import stored_keyed_users
from creditlens.plans import feeds, profiles, quality, reports, segments, visits
from creditlens.sources.tables import read_table

JOBS = {
    "spend_by_age_day": reports.spend_by_age_day_job,
    "loans_by_sex_time": reports.loans_by_sex_time_job,
    "loans_by_sex_day": reports.loans_by_sex_day_job,
    "monthly_spend_loan_by_age": reports.monthly_spend_loan_by_age_job,
    "sql_segment_analysis": segments.sql_segment_analysis,
    "outspenders_itemized": segments.outspenders_itemized_job,
    "any_full_price_non_borrowers": segments.any_full_price_non_borrowers_job,
    "segment_sizes": segments.segment_sizes_job,
    "orphan_fact_users": quality.orphan_fact_users_job,
    "conflicting_user_rows": quality.conflicting_user_rows_job,
    "loan_sum_reconciliation": quality.loan_sum_reconciliation_job,
    "lookup_dimension_ids": visits.lookup_dimension_ids_job,
    "approx_channel_daily_uv": visits.approx_channel_daily_uv,
}

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_forbidden_operators(spark, sf0001, name):
    plan = _plan(JOBS[name](spark, sf0001))
    assert not [op for op in FORBIDDEN if op in plan], plan


def test_profile_hashes_its_facts(spark, sf0001):
    df = profiles.user_credit_profile(**profiles.read_profile_inputs(spark, sf0001))
    plan = _plan(df)
    assert plan.count("HashAggregate") == 2 and plan.count("Join") == 1
    assert plan.count("SortAggregate") == 2  # the first row of each user
    assert not [op for op in FORBIDDEN if op in plan]


def test_a_users_many_order_lines_are_split(spark, sf001):
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
             "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2"}
    before = {name: spark.conf.get(name) for name in small}
    try:
        for name, value in small.items():
            spark.conf.set(name, value)
        orders = read_table(spark, sf001, "t_order", ["uid", "buy_time", "price", "qty", "discount"]).repartition(8)
        feed = feeds.enriched_order_feed(orders, stored_keyed_users(spark, sf001, ["age"]))
        feed.collect()
        assert "skew=true" in _plan(feed)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_order_scan_is_pruned_and_filter_pushed(spark, sf0001):
    plan = _plan(segments.any_full_price_non_borrowers_job(spark, sf0001))
    order_scan = next(line for line in plan.splitlines() if "t_order.parquet" in line and "FileScan" in line)
    assert "cate_id" not in order_scan and "buy_time" not in order_scan
    assert "EqualTo(discount,0.0)" in order_scan
