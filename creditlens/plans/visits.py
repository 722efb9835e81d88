"""Web-visit rollups merged into keyed tables, dictionary lookups and
approximate unique visitors.

A rollup counts, per (dimension key, day): ``pv`` distinct visits, ``uv``
distinct known visitors and ``ip`` distinct addresses.  Repeated log lines of a
visit carry the same visit_id, so they count once.  Spark plans the distinct
counts with a first aggregation on (key, day, value), which spreads a hot
content id over many tasks before the per-key counts are combined.

Each upsert job rolls up two overlapping slices of the log: the stored table
(even visit ids before 2016-10-01) and the updates (everything from
2016-09-16).  That gives keys that stay untouched, keys that are replaced and
keys that are new, and the merged table is committed as a new version of a
keyed table (see :mod:`creditlens.sinks.keyed_table`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions.dates import day_text, epoch_seconds
from creditlens.operators.dimensions import lookup_dimension_ids
from creditlens.session import work_dir
from creditlens.sinks import keyed_table
from creditlens.sources.tables import read_table

TARGET_BEFORE = "2016-10-01"
UPDATES_FROM = "2016-09-16"


def _ts(text: str) -> Column:
    return F.lit(text).cast("timestamp_ntz")


def target_slice(visits: DataFrame, before: str = TARGET_BEFORE) -> DataFrame:
    """Visits with an even id before ``before``: the rows the stored table was built from."""
    return visits.filter((F.col("visit_id") % 2 == 0) & (F.col("visit_time") < _ts(before)))


def updates_slice(visits: DataFrame, start: str = UPDATES_FROM) -> DataFrame:
    """Visits from ``start`` on: the rows the updates are built from."""
    return visits.filter(F.col("visit_time") >= _ts(start))


def daily_rollup(visits: DataFrame, key: str, source: str | None = None,
                 measures: Sequence[str] = ("pv", "uv", "ip")) -> DataFrame:
    """Per (key, day): any of pv, uv, ip and time (latest visit, epoch seconds).

    ``source`` is the visit column holding the key (default: ``key``); rows
    where it is NULL are left out.
    """
    source = source or key
    aggs = {
        "pv": F.count_distinct("visit_id").alias("pv"),
        "uv": F.count_distinct("uid").alias("uv"),
        "ip": F.count_distinct("ip").alias("ip"),
        "time": epoch_seconds(F.max("visit_time")).alias("time"),
    }
    return (visits.filter(F.col(source).isNotNull())
            .groupBy(F.col(source).alias(key), day_text("visit_time").alias("day"))
            .agg(*[aggs[m] for m in measures]))


def latest_details(visits: DataFrame) -> DataFrame:
    """Per content id: url and title of its latest visit (ties: largest visit_id)."""
    latest = F.max_by(F.struct("url", "title"), F.struct("visit_time", "visit_id"))
    return (visits.groupBy("contentid").agg(latest.alias("d"))
            .select("contentid", "d.url", "d.title"))


def with_country_ids(visits: DataFrame, dimension: DataFrame) -> DataFrame:
    """Visits with ``dimeid``, the dictionary id of their country; unknown countries are left out."""
    return lookup_dimension_ids(visits, dimension, "country", "country").filter(F.col("dimeid").isNotNull())


def merge_rollups(spark: SparkSession, root: str, target: DataFrame, updates: DataFrame,
                  keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Store ``target`` as version 1 of a keyed table, merge ``updates`` as version 2,
    and return the merged table."""
    keyed_table.commit(target, root, 1)
    keyed_table.merge(updates, root, keys, columns, 2, target.schema)
    return keyed_table.read_version(spark, root, 2)


def _visits(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, "page_visit", columns)


def _dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "common_dimension", with_input_order=True)


def lookup_dimension_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every visit with the dictionary id of its country (NULL when unknown)."""
    visits = _visits(spark, data_dir, ["visit_id", "country"])
    return lookup_dimension_ids(visits, _dimension(spark, data_dir), "country", "country")


def upsert_content_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Daily pv and uv per content id, replaced on key match."""
    root = root or work_dir(spark, "content_counts")
    visits = _visits(spark, data_dir, ["visit_id", "uid", "visit_time", "contentid"])
    target = daily_rollup(target_slice(visits), "contentid", measures=("pv", "uv"))
    updates = daily_rollup(updates_slice(visits), "contentid", measures=("pv", "uv"))
    return merge_rollups(spark, root, target, updates, ["contentid", "day"], ["pv", "uv"])


def upsert_content_details(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Latest url and title per content id, overwritten on key match (a NULL title overwrites too)."""
    root = root or work_dir(spark, "content_details")
    visits = _visits(spark, data_dir, ["visit_id", "visit_time", "contentid", "url", "title"])
    target = latest_details(target_slice(visits))
    updates = latest_details(updates_slice(visits))
    return merge_rollups(spark, root, target, updates, ["contentid"], ["url", "title"])


def _dimension_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    visits = _visits(spark, data_dir, ["visit_id", "uid", "visit_time", "ip", "country"])
    return with_country_ids(visits, _dimension(spark, data_dir))


def upsert_dimension_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Daily pv, uv and ip per country id replaced on key match; the stored time is kept."""
    root = root or work_dir(spark, "dimension_data")
    visits = _dimension_visits(spark, data_dir)
    target = daily_rollup(target_slice(visits), "dimeid", measures=("pv", "uv", "ip", "time"))
    updates = daily_rollup(updates_slice(visits), "dimeid", measures=("pv", "uv", "ip"))
    return merge_rollups(spark, root, target, updates, ["dimeid", "day"], ["pv", "uv", "ip"])


def upsert_dimension_time(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Latest visit time per country id and day replaced on key match; stored counts are kept."""
    root = root or work_dir(spark, "dimension_data")
    visits = _dimension_visits(spark, data_dir)
    target = daily_rollup(target_slice(visits), "dimeid", measures=("pv", "uv", "ip", "time"))
    updates = daily_rollup(updates_slice(visits), "dimeid", measures=("time",))
    return merge_rollups(spark, root, target, updates, ["dimeid", "day"], ["time"])


def upsert_gender_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Daily pv, uv and ip per inferred gender, replaced on key match."""
    root = root or work_dir(spark, "gender_data")
    visits = _visits(spark, data_dir, ["visit_id", "uid", "visit_time", "ip", "gender_id"])
    target = daily_rollup(target_slice(visits), "genderid", "gender_id")
    updates = daily_rollup(updates_slice(visits), "genderid", "gender_id")
    return merge_rollups(spark, root, target, updates, ["genderid", "day"], ["pv", "uv", "ip"])


def upsert_channel_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Daily pv, uv and ip per traffic channel, replaced on key match."""
    root = root or work_dir(spark, "channel_data")
    visits = _visits(spark, data_dir, ["visit_id", "uid", "visit_time", "ip", "channelid"])
    target = daily_rollup(target_slice(visits), "channelid")
    updates = daily_rollup(updates_slice(visits), "channelid")
    return merge_rollups(spark, root, target, updates, ["channelid", "day"], ["pv", "uv", "ip"])


def approx_channel_daily_uv(spark: SparkSession, data_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct known visitors per (channel, day), with HyperLogLog sketches.

    The sketch keeps exact coupons while a group is small and switches to
    ``2**lg_config_k`` registers as it grows (about 0.8% relative error at the
    default of 14), so small groups come out exact and large ones within a
    few percent.  Sketches merge map-side: the shuffle carries one small
    sketch per (channel, day) and task, never the visitor ids.  A NULL channel
    is its own group.
    """
    visits = _visits(spark, data_dir, ["uid", "visit_time", "channelid"])
    sketch = F.hll_sketch_agg("uid", lg_config_k)
    return (visits.groupBy("channelid", day_text("visit_time").alias("day"))
            .agg(F.hll_sketch_estimate(sketch).cast("double").alias("uv_estimate")))


# DuckDB: ids of country names, the last listed id per name.
_COUNTRY_IDS_SQL = """
  SELECT value, id FROM (SELECT *, row_number() OVER () AS _rn FROM common_dimension)
  WHERE type = 'country'
  QUALIFY row_number() OVER (PARTITION BY value ORDER BY _rn DESC) = 1"""

# Exact dictionary id of each visit's country.
LOOKUP_DIMENSION_IDS_SQL = f"""
WITH d AS ({_COUNTRY_IDS_SQL})
SELECT v.visit_id, v.country, d.id AS dimeid
FROM page_visit v LEFT JOIN d ON v.country = d.value
"""


def _rollup_sql(key: str, source: str, measures: str, where: str) -> str:
    return (f"SELECT {source} AS {key}, strftime(visit_time, '%Y-%m-%d') AS day, {measures} "
            f"FROM visits WHERE {source} IS NOT NULL AND {where} GROUP BY 1, 2")


_COUNTS = "count(DISTINCT visit_id) AS pv, count(DISTINCT uid) AS uv, count(DISTINCT ip) AS ip"
_TIME = "date_diff('second', TIMESTAMP '1970-01-01 00:00:00', max(visit_time)) AS time"
_TARGET = "visit_id % 2 = 0 AND visit_time < TIMESTAMP '2016-10-01'"
_UPDATES = "visit_time >= TIMESTAMP '2016-09-16'"
_ALL_VISITS = "SELECT * FROM page_visit"
_COUNTRY_VISITS = (f"SELECT v.*, d.id AS dimeid FROM page_visit v "
                   f"JOIN ({_COUNTRY_IDS_SQL}) d ON v.country = d.value")


def _merge_sql(key: str, source: str, target_measures: str, update_measures: str,
               replaced: list[str], kept: list[str], visits: str = _ALL_VISITS) -> str:
    """DuckDB: roll up the stored and the update slices and merge them by (key, day)."""
    t = _rollup_sql(key, source, target_measures, _TARGET)
    u = _rollup_sql(key, source, update_measures, _UPDATES)
    order = ["url", "title", "pv", "uv", "ip", "time"]
    picks = [f"CASE WHEN u.{key} IS NOT NULL THEN u.{c} ELSE t.{c} END AS {c}" if c in replaced
             else f"t.{c} AS {c}" for c in order if c in replaced or c in kept]
    return (f"WITH visits AS ({visits}), t AS ({t}), u AS ({u}) "
            f"SELECT coalesce(u.{key}, t.{key}) AS {key}, coalesce(u.day, t.day) AS day, {', '.join(picks)} "
            f"FROM t FULL OUTER JOIN u ON t.{key} = u.{key} AND t.day = u.day")


# Merged daily pv, uv and ip per traffic channel.
UPSERT_CHANNEL_COUNTS_SQL = _merge_sql("channelid", "channelid", _COUNTS, _COUNTS, ["pv", "uv", "ip"], [])
# Merged daily pv, uv and ip per inferred gender.
UPSERT_GENDER_COUNTS_SQL = _merge_sql("genderid", "gender_id", _COUNTS, _COUNTS, ["pv", "uv", "ip"], [])
# Merged daily pv and uv per content id.
_PV_UV = "count(DISTINCT visit_id) AS pv, count(DISTINCT uid) AS uv"
UPSERT_CONTENT_COUNTS_SQL = _merge_sql("contentid", "contentid", _PV_UV, _PV_UV, ["pv", "uv"], [])
# Merged daily pv, uv and ip per country id, keeping the stored time.
UPSERT_DIMENSION_COUNTS_SQL = _merge_sql("dimeid", "dimeid", f"{_COUNTS}, {_TIME}", _COUNTS,
                                         ["pv", "uv", "ip"], ["time"], _COUNTRY_VISITS)
# Merged latest visit time per country id and day, keeping the stored counts.
UPSERT_DIMENSION_TIME_SQL = _merge_sql("dimeid", "dimeid", f"{_COUNTS}, {_TIME}", _TIME,
                                       ["time"], ["pv", "uv", "ip"], _COUNTRY_VISITS)

# Latest url and title per content id, merged.
UPSERT_CONTENT_DETAILS_SQL = """
WITH t AS (
  SELECT contentid, arg_max_null(url, (visit_time, visit_id)) AS url, arg_max_null(title, (visit_time, visit_id)) AS title
  FROM page_visit WHERE visit_id % 2 = 0 AND visit_time < TIMESTAMP '2016-10-01' GROUP BY 1),
u AS (
  SELECT contentid, arg_max_null(url, (visit_time, visit_id)) AS url, arg_max_null(title, (visit_time, visit_id)) AS title
  FROM page_visit WHERE visit_time >= TIMESTAMP '2016-09-16' GROUP BY 1)
SELECT coalesce(u.contentid, t.contentid) AS contentid,
       CASE WHEN u.contentid IS NOT NULL THEN u.url ELSE t.url END AS url,
       CASE WHEN u.contentid IS NOT NULL THEN u.title ELSE t.title END AS title
FROM t FULL OUTER JOIN u ON t.contentid = u.contentid
"""


# Distinct visits, visitors and addresses per day, country and province on three levels.
REGION_TRAFFIC_SQL = """
WITH v AS (
  SELECT strftime(visit_time, '%Y-%m-%d') AS day, c.id AS country_id, p.id AS province_id, visit_id, uid, ip FROM page_visit v
  LEFT JOIN (SELECT value, CAST(max(id) AS INT) AS id FROM common_dimension WHERE type = 'country' GROUP BY 1) c ON v.country = c.value
  LEFT JOIN (SELECT value, CAST(max(id) AS INT) AS id FROM common_dimension WHERE type = 'province' GROUP BY 1) p ON v.province = p.value)
SELECT day, 'all' AS level, CAST(NULL AS INT) AS country_id, CAST(NULL AS INT) AS province_id,
       count(DISTINCT visit_id) AS pv, count(DISTINCT uid) AS uv, count(DISTINCT ip) AS ip FROM v GROUP BY day
UNION ALL
SELECT day, 'country', country_id, NULL, count(DISTINCT visit_id), count(DISTINCT uid), count(DISTINCT ip) FROM v GROUP BY day, country_id
UNION ALL
SELECT day, 'province', country_id, province_id, count(DISTINCT visit_id), count(DISTINCT uid), count(DISTINCT ip)
FROM v GROUP BY day, country_id, province_id
"""


def traffic_by_region(visits: DataFrame, dimension: DataFrame) -> DataFrame:
    """(day, level, country_id, province_id, pv, uv, ip) per day, per country and per province.

    All levels are counted in one pass.  Visits from unknown places form a group with a NULL id, which the
    grouping's own number tells from ids that a level doesn't use.  A name with several ids gets the largest.
    """
    located = visits
    for kind in ("country", "province"):
        ids = dimension.where(F.col("type") == kind).groupBy(F.col("value").alias(f"_{kind}")).agg(F.max("id").alias(f"{kind}_id"))
        located = located.join(ids, F.col(kind) == F.col(f"_{kind}"), "left")
    daily = located.select(day_text("visit_time").alias("day"), "country_id", "province_id", "visit_id", "uid", F.col("ip").alias("address"))
    keys = [F.col(c) for c in ("day", "country_id", "province_id")]
    level = F.when(F.grouping("country_id") == 1, "all").when(F.grouping("province_id") == 1, "country").otherwise("province")
    return daily.groupingSets([keys[:1], keys[:2], keys], *keys).agg(
        level.alias("level"), F.count_distinct("visit_id").alias("pv"), F.count_distinct("uid").alias("uv"),
        F.count_distinct("address").alias("ip")).select("day", "level", "country_id", "province_id", "pv", "uv", "ip")


def region_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    visits = read_table(spark, data_dir, "page_visit", ["visit_id", "uid", "visit_time", "ip", "country", "province"])
    return traffic_by_region(visits, read_table(spark, data_dir, "common_dimension"))
