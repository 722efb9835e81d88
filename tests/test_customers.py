"""Customer groups, new credit limits and landed orders."""

from __future__ import annotations

import numpy as np
import pytest

from creditlens.plans import groups, limits
from creditlens.streaming import jobs
from tests.oracle import assert_same_rows, duckdb_frame

# Each user's measures, and the limits with what users borrowed in November.
MEASURES_SQL = """
SELECT uid, coalesce(spent, 0) AS spent, coalesce(borrowed, 0) AS borrowed, coalesce(clicks, 0) AS clicks FROM (SELECT DISTINCT uid FROM t_user)
LEFT JOIN (SELECT uid, sum(price * qty - discount) AS spent FROM t_order GROUP BY 1) USING (uid)
LEFT JOIN (SELECT uid, sum(loan_amount) AS borrowed FROM t_loan GROUP BY 1) USING (uid)
LEFT JOIN (SELECT uid, count(*) AS clicks FROM t_click GROUP BY 1) USING (uid)
"""


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_users_are_nearest_to_their_own_group(spark, request, scratch, which):
    data = request.getfixturevalue(which)
    grouped = groups.customer_groups_job(spark, data, scratch)
    assert assert_same_rows(grouped.drop("group_id"), MEASURES_SQL, data) > 0
    rows = grouped.toPandas()
    points = np.log1p(rows[groups.MEASURES].clip(lower=0).to_numpy(float))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    own = rows.group_id.to_numpy()
    assert set(own) == set(range(5))
    centres = np.array([points[own == g].mean(axis=0) for g in range(5)])
    distance = ((points[:, None] - centres) ** 2).sum(axis=2)
    mine = distance[np.arange(len(own)), own]
    assert (mine <= distance.min(axis=1) + 1e-9).mean() >= 0.99
    assert mine.sum() <= 0.35 * (points ** 2).sum()
    report = {r.group_id: r.users for r in spark.read.parquet(f"{scratch}/report").collect()}
    assert report == dict(zip(*(a.tolist() for a in np.unique(own, return_counts=True))))


def test_groups_of_few_users(spark):
    rows = spark.createDataFrame([(1, 0.0, -5.0, 0), (2, 0.0, 0.0, 0)], "uid long, spent double, borrowed double, clicks long")
    assert groups.customer_groups(rows).select("group_id").distinct().count() == 1
    assert groups.customer_groups(rows.limit(0)).count() == 0


@pytest.mark.parametrize("which", ["sf0001", "sf001", "odd_dir"])
def test_new_limits_meet_more_demand(spark, request, scratch, which):
    data = request.getfixturevalue(which)
    rows = limits.credit_limit_allocation_job(spark, data, scratch).toPandas()
    assert len(rows) == duckdb_frame("SELECT count(DISTINCT uid) AS n FROM t_user", data).n[0]
    assert rows.new_limit.min() >= 0 and rows.new_limit.sum() == pytest.approx(rows.credit_limit.sum(), rel=1e-9)
    demand = duckdb_frame("SELECT uid, sum(loan_sum) AS demand FROM t_loan_sum GROUP BY 1", data).set_index("uid").demand
    wanted = rows.uid.map(demand).fillna(0)
    before, after = ((wanted - rows[c]).clip(lower=0).sum() for c in ("credit_limit", "new_limit"))
    assert after <= 0.6 * before
    assert tuple(spark.read.parquet(f"{scratch}/shortfall").first()) == pytest.approx((before, after))


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_landed_orders_match_sql(spark, request, scratch, which):
    data = request.getfixturevalue(which)
    landed = jobs.land_order_stream(spark, data, scratch, f"{scratch}/checkpoint")
    n = assert_same_rows(landed, jobs.LAND_ORDER_STREAM_SQL, data)
    assert assert_same_rows(jobs.land_order_stream(spark, data, scratch, f"{scratch}/checkpoint"), jobs.LAND_ORDER_STREAM_SQL, data) == n
    distinct = duckdb_frame("SELECT count(DISTINCT (topic_partition, topic_offset)) AS n FROM topic_messages WHERE topic = 't_order3'", data).n[0]
    assert n + spark.read.parquet(f"{scratch}/quarantine").count() == distinct


def test_a_replayed_batch_lands_once(spark, sf0001, scratch):
    """The same messages under a new checkpoint are the first micro-batch again, as after a crash before its commit."""
    for attempt in ("first", "again"):
        landed = jobs.land_order_stream(spark, sf0001, scratch, f"{scratch}/{attempt}")
        assert assert_same_rows(landed, jobs.LAND_ORDER_STREAM_SQL, sf0001) > 0
