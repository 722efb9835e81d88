"""Streaming totals, quarantine and captured topics against DuckDB oracles,
plus restart, replay and micro-batch checks."""

from __future__ import annotations

import pathlib

import pytest
from creditlens.streaming import jobs
from creditlens.streaming import visits as stream_visits
from tests.oracle import assert_same_rows, duckdb_frame


@pytest.mark.parametrize("name,job,sql", [
    ("stream_page_clicks", jobs.stream_page_clicks, jobs.STREAM_PAGE_CLICKS_SQL),
    ("stream_spend_by_age", jobs.stream_spend_by_age, jobs.STREAM_SPEND_BY_AGE_SQL),
    ("stream_enriched_spend", jobs.stream_enriched_spend, jobs.STREAM_ENRICHED_SPEND_SQL),
])
def test_stream_totals_match_oracle(spark, sf001, name, job, sql):
    assert assert_same_rows(job(spark, sf001), sql, sf001) > 0


def test_restart_from_checkpoint_keeps_totals(spark, sf0001, scratch):
    store, cp = f"{scratch}/store", f"{scratch}/cp"
    first = sorted(tuple(r) for r in jobs.stream_spend_by_age(spark, sf0001, store, cp).collect())
    again = sorted(tuple(r) for r in jobs.stream_spend_by_age(spark, sf0001, store, cp).collect())
    assert first == again and first


def test_read_counters_matches_oracle(spark, sf0001, scratch):
    store = f"{scratch}/store"
    assert assert_same_rows(jobs.read_counters(spark, sf0001, store), jobs.READ_COUNTERS_SQL, sf0001) > 0
    quarantined = {t: spark.read.parquet(jobs.quarantine_path(store, t)).count()
                   for t in ("t_click", "t_order3", "t_order2")}
    expected = jobs.quarantine_bad_messages(spark, sf0001, out=f"{scratch}/q").groupBy("topic").count().collect()
    assert quarantined == {r.topic: r["count"] for r in expected}


def test_restart_after_a_crash_before_the_commit(spark, sf0001, scratch):
    store, cp = f"{scratch}/store", f"{scratch}/cp"
    first = sorted(tuple(r) for r in jobs.stream_page_clicks(spark, sf0001, store, cp).collect())
    for part in ("totals", "quarantine"):  # as if the stream had stopped after writing its last batch
        commits = pathlib.Path(cp, part, "commits")
        last = max(int(f.name) for f in commits.iterdir() if f.name.isdigit())
        (commits / str(last)).unlink()
        (commits / f".{last}.crc").unlink(missing_ok=True)
    assert sorted(tuple(r) for r in jobs.stream_page_clicks(spark, sf0001, store, cp).collect()) == first
    fresh = jobs.stream_page_clicks(spark, sf0001, store, f"{scratch}/other")
    assert sorted(tuple(r) for r in fresh.collect()) == first


def test_minute_counts_survive_a_restart(spark, sf0001, scratch):
    first = sorted(map(str, jobs.stream_clicks_by_minute(spark, sf0001, f"{scratch}/store", f"{scratch}/cp").collect()))
    again = jobs.stream_clicks_by_minute(spark, sf0001, f"{scratch}/store", f"{scratch}/cp")
    assert sorted(map(str, again.collect())) == first and first


@pytest.mark.parametrize("name,job,sql", [
    ("page_clicks_from_table", jobs.page_clicks_from_table, jobs.PAGE_CLICKS_FROM_TABLE_SQL),
    ("spend_by_age_from_table", jobs.spend_by_age_from_table, jobs.SPEND_BY_AGE_FROM_TABLE_SQL),
    ("enriched_spend_from_table", jobs.enriched_spend_from_table, jobs.ENRICHED_SPEND_FROM_TABLE_SQL),
])
def test_end_to_end_matches_oracle(spark, sf0001, name, job, sql):
    assert assert_same_rows(job(spark, sf0001), sql, sf0001, rel=1e-7) > 0


def test_read_topic_messages_matches_oracle(spark, sf001):
    assert assert_same_rows(jobs.read_topic_messages(spark, sf001), jobs.READ_TOPIC_MESSAGES_SQL, sf001) > 0


def test_quarantine_lists_exactly_the_unusable_offsets(spark, sf001, scratch):
    got = jobs.quarantine_bad_messages(spark, sf001, out=f"{scratch}/q")
    keys = {(r.topic, r.topic_partition, r.topic_offset) for r in got.collect()}
    assert got.count() == len(keys)
    bad = duckdb_frame(f"""
        WITH m AS (SELECT DISTINCT topic, topic_partition, topic_offset, value FROM topic_messages),
        g AS ({jobs._GUARDED})
        SELECT topic, topic_partition, topic_offset FROM g
        WHERE (topic = 't_click' AND value IS NULL)
           OR (topic = 't_order3' AND NOT {jobs._ORDER_EVENTS_OK})
           OR (topic = 't_order2' AND NOT {jobs._ENRICHED_OK})""", sf001)
    expected = {(r.topic, int(r.topic_partition), int(r.topic_offset)) for r in bad.itertuples()}
    assert keys == expected and keys


def test_stream_dimension_counts_match_oracle(spark, sf001, scratch):
    got = stream_visits.upsert_stream_dimension_counts(spark, sf001, root=f"{scratch}/t", checkpoint=f"{scratch}/cp")
    assert assert_same_rows(got, stream_visits.STREAM_DIMENSION_COUNTS_SQL, sf001) > 0
    again = stream_visits.upsert_stream_dimension_counts(spark, sf001, root=f"{scratch}/t", checkpoint=f"{scratch}/cp")
    assert got.exceptAll(again).count() == 0 and again.exceptAll(got).count() == 0


def test_capture_resumes_at_the_next_unread_file(spark, sf0001, scratch):
    from creditlens.sources.tables import table_path
    log = spark.read.parquet(table_path(sf0001, "topic_messages"))
    log.filter("topic_partition % 2 = 0").write.parquet(f"{scratch}/log/part=a")
    first = jobs.capture_topics(spark, f"{scratch}/log", "t_click,t_order3", f"{scratch}/out", f"{scratch}/cp")
    n_first = first.count()
    log.filter("topic_partition % 2 = 1").write.parquet(f"{scratch}/log/part=b")
    again = jobs.capture_topics(spark, f"{scratch}/log", "t_click,t_order3", f"{scratch}/out", f"{scratch}/cp")
    expected = (log.filter("topic IN ('t_click', 't_order3')")
                .select("topic", "topic_partition", "topic_offset", "key", "value").distinct())
    assert 0 < n_first < again.count() == expected.count()
    assert again.exceptAll(expected).count() == 0


def test_clicks_sum_to_distinct_non_null_messages(spark, sf001):
    total = sum(r.clicks for r in jobs.stream_page_clicks(spark, sf001).collect())
    expected = duckdb_frame("SELECT count(*) AS n FROM (SELECT DISTINCT topic, topic_partition, topic_offset, value "
                            "FROM topic_messages WHERE topic = 't_click') WHERE value IS NOT NULL", sf001).n[0]
    assert total == expected


class FileClient:
    """Stands in for a Redis client in this test: appends what is set to a file."""

    def __init__(self, path):
        self.path = path

    def hset(self, name, mapping):
        with open(self.path, "a", encoding="utf-8") as out:
            out.writelines(f"{name}\t{field}\t{value}\n" for field, value in mapping.items())
