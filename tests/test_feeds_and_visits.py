"""Feeds, dictionary lookups and keyed upserts."""

from __future__ import annotations

import json
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from creditlens.operators.upsert import upsert
from creditlens.plans import feeds, visits
from creditlens.sinks import keyed_table
from creditlens.sources.tables import read_table
from tests.oracle import assert_same_rows, duckdb_frame


def test_click_feed_round_trips(spark, sf001, scratch):
    got = feeds.click_feed_job(spark, sf001, root=scratch)
    clicks = read_table(spark, sf001, "t_click")
    assert got.count() == clicks.count()
    decoded = got.select(
        F.col("key").cast("bigint").alias("uid"),
        F.to_timestamp(F.split("value", ",")[0], "yyyy-MM-dd HH:mm:ss").cast("timestamp_ntz").alias("second"),
        F.split("value", ",")[1].cast("int").alias("pid"))
    expected = clicks.select("uid", F.date_trunc("second", "click_time").cast("timestamp_ntz").alias("second"),
                             F.coalesce("pid", F.lit(0)).alias("pid"))
    assert decoded.exceptAll(expected).count() == 0
    assert expected.exceptAll(decoded).count() == 0


def test_order_csv_feed_truncates_toward_zero(spark):
    orders = spark.createDataFrame([(7, 3.9, -2.7), (8, None, 1.0), (9, -0.5, None)],
                                   "uid bigint, price double, discount double")
    got = sorted((r.key, r.value) for r in feeds.order_csv_feed(orders).collect())
    assert got == [("7", "7,3,-2"), ("8", "8,0,1"), ("9", "9,0,0")]


def test_json_feeds_decode_to_the_table(spark, sf001, scratch):
    got = feeds.order_json_feed_job(spark, sf001, root=scratch)
    orders = read_table(spark, sf001, "t_order")
    assert got.count() == orders.count()
    row = json.loads(got.first().value)
    assert set(row) == {"uid", "price", "qty", "discount"} and isinstance(row["uid"], str)
    enriched = feeds.enriched_order_feed_job(spark, sf001, root=scratch)
    n_known = duckdb_frame(
        "WITH u AS (SELECT DISTINCT uid FROM t_user) SELECT count(*) AS n FROM t_order JOIN u USING (uid)",
        sf001).n[0]
    assert enriched.count() == n_known
    assert enriched.filter(F.col("key").isNotNull()).count() == 0
    first = json.loads(enriched.first().value)
    assert set(first) == {"age", "buy_time", "sum"}


def test_publish_twice_adds_no_copies(spark, sf0001, scratch):
    got = feeds.publish_messages_job(spark, sf0001, root=scratch)
    assert got.count() == read_table(spark, sf0001, "t_click").count()


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_lookup_matches_oracle(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert assert_same_rows(visits.lookup_dimension_ids_job(spark, data_dir),
                            visits.LOOKUP_DIMENSION_IDS_SQL, data_dir) > 0


UPSERTS = [
    ("upsert_channel_counts", visits.upsert_channel_counts, visits.UPSERT_CHANNEL_COUNTS_SQL),
    ("upsert_gender_counts", visits.upsert_gender_counts, visits.UPSERT_GENDER_COUNTS_SQL),
    ("upsert_content_counts", visits.upsert_content_counts, visits.UPSERT_CONTENT_COUNTS_SQL),
    ("upsert_content_details", visits.upsert_content_details, visits.UPSERT_CONTENT_DETAILS_SQL),
    ("upsert_dimension_counts", visits.upsert_dimension_counts, visits.UPSERT_DIMENSION_COUNTS_SQL),
    ("upsert_dimension_time", visits.upsert_dimension_time, visits.UPSERT_DIMENSION_TIME_SQL),
]


@pytest.mark.parametrize("name,job,sql", UPSERTS, ids=[u[0] for u in UPSERTS])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_upserts_match_oracle(spark, request, which, name, job, sql, scratch):
    data_dir = request.getfixturevalue(which)
    assert assert_same_rows(job(spark, data_dir, root=f"{scratch}/{name}"), sql, data_dir) > 0


def test_upsert_replaces_keeps_inserts_and_is_idempotent(spark, scratch):
    schema = "dimeid int, day string, pv bigint, uv bigint, ip bigint, time bigint"
    root = f"{scratch}/dimension"
    keyed_table.commit(spark.createDataFrame([(1, "d", 10, 5, 4, 60)], schema), root, 1)
    counts = spark.createDataFrame([(1, "d", 12, 6, 5)], "dimeid int, day string, pv bigint, uv bigint, ip bigint")
    keyed_table.merge(counts, root, ["dimeid", "day"], ["pv", "uv", "ip"], 2, None)
    assert [tuple(r) for r in keyed_table.read_latest(spark, root).collect()] == [(1, "d", 12, 6, 5, 60)]
    times = spark.createDataFrame([(1, "d", 90), (2, "d", 30)], "dimeid int, day string, time bigint")
    keyed_table.merge(times, root, ["dimeid", "day"], ["time"], 3, None)
    after = sorted(tuple(r) for r in keyed_table.read_latest(spark, root).collect())
    assert after == [(1, "d", 12, 6, 5, 90), (2, "d", None, None, None, 30)]
    keyed_table.merge(times, root, ["dimeid", "day"], ["time"], 3, None)
    keyed_table.merge(times, root, ["dimeid", "day"], ["time"], 4, None)
    again = sorted(tuple(r) for r in keyed_table.read_latest(spark, root).collect())
    assert again == after


def test_upsert_last_update_wins_and_null_overwrites(spark):
    target = spark.createDataFrame([(1, "a", "x"), (None, "n", "y")], "k int, url string, title string")
    updates = spark.createDataFrame([(1, "b", None, 1), (1, "c", "t", 2), (None, "m", "z", 1)],
                                    "k int, url string, title string, seq int")
    out = sorted(upsert(target, updates, ["k"], ["url", "title"], order_by="seq").collect(),
                 key=lambda r: (r.k is None, r.k or 0))
    assert [tuple(r) for r in out] == [(1, "c", "t"), (None, "m", "z")]
    nulled = upsert(target, updates.filter("seq = 1"), ["k"], ["url", "title"]).filter("k = 1").first()
    assert tuple(nulled) == (1, "b", None)


def test_approx_uv_within_five_percent(spark, sf001):
    est = {(r.channelid, r.day): r.uv_estimate
           for r in visits.approx_channel_daily_uv(spark, sf001).collect()}
    exact = duckdb_frame("SELECT channelid, strftime(visit_time, '%Y-%m-%d') AS day, count(DISTINCT uid) AS n "
                         "FROM page_visit GROUP BY 1, 2", sf001)
    assert len(est) == len(exact)
    for rec in exact.itertuples(index=False):
        key = (None if pd.isna(rec.channelid) else int(rec.channelid), rec.day)
        got = est[key]
        if rec.n == 0:
            assert got == 0
        else:
            assert math.isclose(got, rec.n, rel_tol=0.05)
