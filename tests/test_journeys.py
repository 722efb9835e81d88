"""Sessions, clicks before loans, baskets, limits, daily figures and regions against DuckDB."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from creditlens.operators.ranges import carry_forward, numbered, range_sorted
from creditlens.plans import feeds, journeys, limits, shopping, visits
from tests.oracle import assert_same_rows

JOBS = [(journeys.click_sessions_job, journeys.CLICK_SESSIONS_SQL), (journeys.last_click_before_loan_job, journeys.LAST_CLICK_BEFORE_LOAN_SQL),
        (shopping.categories_bought_together_job, shopping.CATEGORIES_BOUGHT_TOGETHER_SQL), (shopping.daily_overview_job, shopping.DAILY_OVERVIEW_SQL),
        (limits.credit_limit_use_job, limits.CREDIT_LIMIT_USE_SQL), (visits.region_traffic, visits.REGION_TRAFFIC_SQL)]


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_jobs_match_sql(spark, request, which, job, sql):
    data = request.getfixturevalue(which)
    assert assert_same_rows(job(spark, data), sql, data) > 0


def one_row_ranges(spark, rows, order):
    """Range-sorted rows of which each is a range of its own, so that everything crosses borders."""
    sorted_rows = range_sorted(rows, order)
    return numbered(sorted_rows, "n").withColumn("_range", F.floor(F.col("n") / 2)).withColumn("_place", F.col("n") % 2).drop("n")


def test_values_cross_the_borders_of_ranges(spark):
    rows = [(1, i, 10 if i == 0 else None) for i in range(9)] + [(2, 0, None), (2, 1, 7), (2, 2, None), (3, 0, None), (3, 5, None)]
    ranged = one_row_ranges(spark, spark.createDataFrame(rows, "k int, t int, v int"), ["k", "t"])
    got = {(r.k, r.t): (r.own, r.before) for r in carry_forward(
        carry_forward(ranged, "k", F.col("v"), "own"), "k", F.col("v"), "before", own=False).collect()}
    last = lambda k, t: next((v for kk, tt, v in reversed(rows) if kk == k and tt <= t and v is not None), None)
    assert got == {(k, t): (last(k, t), last(k, t - 1)) for k, t, _ in rows}


def test_sessions_across_ranges(spark, monkeypatch):
    monkeypatch.setattr(journeys, "range_sorted", lambda rows, order: one_row_ranges(spark, rows, order))
    start = dt.datetime(2016, 11, 1, 23, 40)
    seconds = [0, 1800, 3600, 3600, 5400.5, 7201, 9001]
    rows = [(7, start + dt.timedelta(seconds=s), int(s) % 7 or None) for s in seconds]
    clicks = spark.createDataFrame(rows, "uid long, click_time timestamp_ntz, pid int")
    found = sorted(((r.session_start - start).total_seconds(), (r.session_end - start).total_seconds(), r.clicks)
                   for r in journeys.click_sessions(clicks).collect())
    assert found == [(0, 3600, 4), (5400.5, 5400.5, 1), (7201, 9001, 2)]


@pytest.mark.parametrize("job", [journeys.click_sessions, shopping.categories_bought_together])
def test_nothing_to_count(spark, job):
    empty = spark.createDataFrame([], "uid long, click_time timestamp_ntz, pid int, buy_time date, cate_id int")
    assert job(empty).count() == 0


def test_ordered_logs_hold_the_feeds(spark, sf001, scratch):
    logs = feeds.ordered_message_log_job(spark, sf001, f"{scratch}/topics").cache()
    published = {"t_click": feeds.click_feed_job, "t_order": feeds.order_csv_feed_job, "t_order2": feeds.enriched_order_feed_job}
    for topic, job in published.items():
        log, feed = logs.where(F.col("topic") == topic), job(spark, sf001)
        assert not log.select("key", "value").exceptAll(feed).count() and not feed.exceptAll(log.select("key", "value")).count()
        rows = log.select("topic_offset", "event_time").orderBy("topic_offset").collect()
        assert [r.topic_offset for r in rows] == list(range(len(rows))) and len(rows) > 0
        assert all(a.event_time <= b.event_time for a, b in zip(rows, rows[1:]))
