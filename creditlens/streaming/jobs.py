"""Streaming jobs over the raw topics and over freshly published feeds.

Every job consumes its messages as a stream with a checkpoint, runs until
the available input is consumed (``availableNow``), and returns what its sink
holds afterwards: the counters, the quarantine table or the captured messages.
The store, checkpoint and output folders default to new folders under the
shared checkpoint folder; pass the same ones again to resume.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creditlens.operators.keyed import KEYED_USERS_SQL, read_keyed_users, stored_keyed_users
from creditlens.plans import feeds
from creditlens.session import work_dir
from creditlens.sinks import counters
from creditlens.sinks.messages import files_per_trigger, publish_messages, records_per_file_for
from creditlens.sources.messages import (
    distinct_offsets, read_published_stream, read_topic_log,
)
from creditlens.sources.tables import read_table, table_path
from creditlens.streaming import decode, totals

TOPIC_LOG = "topic_messages"
#: The table of orders as they came in.
ORDER_TABLE = "topic_partition int, topic_offset bigint, arrival_day date, uid bigint, price double, qty int, discount double"


def _topic_stream(spark: SparkSession, data_dir: str, topics: str) -> DataFrame:
    return distinct_offsets(read_topic_log(spark, table_path(data_dir, TOPIC_LOG), topics))


def user_ages_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """(uid, age) of the keyed users, NULL age as 0, materialized in the
    checkpoint folder so that a stream joins one fixed snapshot."""
    ages = read_keyed_users(spark, data_dir, ["age"]).select("uid", F.coalesce("age", F.lit(0)).alias("age"))
    return ages.checkpoint(eager=True)


def _run(totals_df: DataFrame, spec: totals.CounterSpec, store: str, checkpoint: str) -> None:
    query = totals.run_to_counters(totals_df, spec, store, checkpoint)
    query.awaitTermination()


def _start_appending(messages: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Start writing a stream of messages to a Parquet table, a folder per micro-batch.

    A batch replayed after a crash overwrites its own folder.  Spark's file sink would skip it instead,
    and without its rows being read the state that tells redeliveries apart could not be committed.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out.rstrip('/')}/batch={batch_id}")

    return (messages.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
            .foreachBatch(write).start())


def _start_quarantine(topic: str, messages: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Start keeping the messages that the topic's own rules reject."""
    decoded = decode.DECODERS[topic](messages)
    return _start_appending(decoded.filter(F.col("reason").isNotNull()).select(
        "topic", "topic_partition", "topic_offset", "key", "value", "reason"), out, checkpoint)


def _start_with_quarantine(topic: str, messages: DataFrame, totals_df: DataFrame, spec: totals.CounterSpec,
                           store: str, checkpoint: str) -> list[StreamingQuery]:
    """Start the totals and the quarantine of one topic side by side.

    Each topic has its own quarantine folder, as folders are named by micro-batch.
    """
    return [totals.run_to_counters(totals_df, spec, store, f"{checkpoint}/totals"),
            _start_quarantine(topic, messages, quarantine_path(store, topic), f"{checkpoint}/quarantine")]


def quarantine_path(store: str, topic: str) -> str:
    """Where the streaming jobs keep the rejected messages of ``topic``."""
    return f"{store.rstrip('/')}/quarantine/topic={topic}"


def _await(queries: list[StreamingQuery]) -> None:
    for query in queries:
        query.awaitTermination()


def _paths(spark: SparkSession, name: str, store: str | None) -> tuple[str, str]:
    base = work_dir(spark, name)
    return store or f"{base}/counters", f"{base}/checkpoints"


def _click_rows(store: str, spark: SparkSession) -> DataFrame:
    return (counters.read_counters(spark, store, [totals.CLICK_HASH])
            .select(F.col("field").alias("pid"), F.col("value").cast("bigint").alias("clicks")))


def _spend_rows(store: str, spark: SparkSession) -> DataFrame:
    return (counters.read_counters(spark, store, [totals.SPEND_HASH])
            .select(F.substring_index("field", ":", -1).cast("int").alias("age"),
                    F.col("value").alias("total")))


def _enriched_rows(store: str, spark: SparkSession) -> DataFrame:
    return (counters.read_counters(spark, store, [totals.ENRICHED_HASH])
            .select(F.col("field").alias("age"), F.col("value").alias("total")))


def start_page_clicks(spark: SparkSession, data_dir: str, store: str, checkpoint: str) -> list[StreamingQuery]:
    messages = _topic_stream(spark, data_dir, "t_click")
    return _start_with_quarantine("t_click", messages, totals.page_click_totals(messages), totals.click_counters(),
                                  store, checkpoint)


def start_spend_by_age(spark: SparkSession, data_dir: str, store: str, checkpoint: str) -> list[StreamingQuery]:
    messages = _topic_stream(spark, data_dir, "t_order3")
    ages = user_ages_snapshot(spark, data_dir)
    return _start_with_quarantine("t_order3", messages, totals.spend_by_age_totals(messages, ages), totals.spend_counters(),
                                  store, checkpoint)


def start_enriched_spend(spark: SparkSession, data_dir: str, store: str, checkpoint: str) -> list[StreamingQuery]:
    messages = _topic_stream(spark, data_dir, "t_order2")
    return _start_with_quarantine("t_order2", messages, totals.enriched_spend_totals(messages), totals.enriched_counters(),
                                  store, checkpoint)


def stream_page_clicks(spark: SparkSession, data_dir: str, store: str | None = None,
                       checkpoint: str | None = None) -> DataFrame:
    """Clicks per page from the raw click topic, kept in hash ``click+``;
    NULL messages go to a quarantine table."""
    store, cp = _paths(spark, "stream_page_clicks", store)
    _await(start_page_clicks(spark, data_dir, store, checkpoint or cp))
    return _click_rows(store, spark)


def stream_spend_by_age(spark: SparkSession, data_dir: str, store: str | None = None,
                        checkpoint: str | None = None) -> DataFrame:
    """Net spend per age band from the raw JSON order topic, kept in hash
    ``uses::total`` as fields ``buy:<age>``; rejects go to a quarantine table."""
    store, cp = _paths(spark, "stream_spend_by_age", store)
    _await(start_spend_by_age(spark, data_dir, store, checkpoint or cp))
    return _spend_rows(store, spark)


def stream_enriched_spend(spark: SparkSession, data_dir: str, store: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """Sum of the enriched feed's amounts per age text from the raw topic, kept
    in hash ``buy+``; rejects go to a quarantine table."""
    store, cp = _paths(spark, "stream_enriched_spend", store)
    _await(start_enriched_spend(spark, data_dir, store, checkpoint or cp))
    return _enriched_rows(store, spark)


def stream_clicks_by_minute(spark: SparkSession, data_dir: str, store: str | None = None,
                            checkpoint: str | None = None) -> DataFrame:
    """Clicks per event minute and page from the raw click topic; NULL messages go to a quarantine table.

    No message is too late to count, so the counts stay in the stream's state.
    """
    store, cp = _paths(spark, "stream_clicks_by_minute", store)
    messages = _topic_stream(spark, data_dir, "t_click")
    _await(_start_with_quarantine("t_click", messages, totals.minute_click_totals(messages), totals.minute_counters(), store, checkpoint or cp))
    minute = F.substring_index("field", "|", 1)
    return counters.read_counters(spark, store, [totals.MINUTE_HASH]).select(
        F.when(minute != "", minute).cast("timestamp_ntz").alias("minute"),
        F.substr("field", F.length(minute) + 2).alias("pid"), F.col("value").cast("bigint").alias("clicks"))


def totals_to_hash_store(spark: SparkSession, topic_log: str, user_ages: DataFrame, client_factory: Callable[[], object],
                         checkpoint: str) -> DataFrame:
    """Bring the three running totals in an outside store of hashes up to date, and return what it holds.

    ``client_factory`` makes a client of the store (see :func:`creditlens.sinks.counters.redis_writer`).
    Run it again with the same ``checkpoint`` to go on where it stopped.
    """
    topic = lambda name: distinct_offsets(read_topic_log(spark, topic_log, name))
    jobs = [(totals.page_click_totals(topic("t_click")), totals.click_counters()),
            (totals.spend_by_age_totals(topic("t_order3"), user_ages), totals.spend_counters()),
            (totals.enriched_spend_totals(topic("t_order2")), totals.enriched_counters())]
    _await([totals.run_to_counters(values, spec, counters.redis_writer(client_factory, spec.hash_key), f"{checkpoint}/{i}")
            for i, (values, spec) in enumerate(jobs)])
    return counters.read_hashes(spark, client_factory, [spec.hash_key for _, spec in jobs])


def read_counters(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Run the three running-total streams to completion on one store and
    return every counter: (hash_key, field, value)."""
    base = work_dir(spark, "counter_store")
    store = store or f"{base}/counters"
    _await(start_page_clicks(spark, data_dir, store, f"{base}/clicks")
           + start_spend_by_age(spark, data_dir, store, f"{base}/spend")
           + start_enriched_spend(spark, data_dir, store, f"{base}/enriched"))
    return counters.read_counters(spark, store, [totals.CLICK_HASH, totals.SPEND_HASH, totals.ENRICHED_HASH])


def _publish_for_stream(spark: SparkSession, messages: DataFrame, root: str, topic: str,
                        n_rows: int, min_batches: int) -> int:
    publish_messages(messages, root, topic, batch_id=0,
                     records_per_file=records_per_file_for(n_rows, min_batches))
    return files_per_trigger(spark, root, topic, min_batches)


def page_clicks_from_table(spark: SparkSession, data_dir: str, min_batches: int = 3) -> DataFrame:
    """Publish the click table as messages, then count clicks per page from
    that stream in at least ``min_batches`` micro-batches."""
    base = work_dir(spark, "page_clicks_from_table")
    clicks = read_table(spark, data_dir, "t_click", ["uid", "click_time", "pid"])
    per_trigger = _publish_for_stream(spark, feeds.click_feed(clicks), f"{base}/topics",
                                      feeds.CLICK_TOPIC, clicks.count(), min_batches)
    messages = read_published_stream(spark, f"{base}/topics", feeds.CLICK_TOPIC, per_trigger)
    _run(totals.page_click_totals(messages), totals.click_counters(), f"{base}/counters", f"{base}/cp")
    return _click_rows(f"{base}/counters", spark)


def spend_by_age_from_table(spark: SparkSession, data_dir: str, min_batches: int = 3) -> DataFrame:
    """Publish order lines as JSON messages, then total net spend per age band
    from that stream in at least ``min_batches`` micro-batches."""
    base = work_dir(spark, "spend_by_age_from_table")
    orders = read_table(spark, data_dir, "t_order", ["uid", "price", "qty", "discount"])
    per_trigger = _publish_for_stream(spark, feeds.order_json_feed(orders), f"{base}/topics",
                                      feeds.ORDER_JSON_TOPIC, orders.count(), min_batches)
    messages = read_published_stream(spark, f"{base}/topics", feeds.ORDER_JSON_TOPIC, per_trigger)
    ages = user_ages_snapshot(spark, data_dir)
    _run(totals.spend_by_age_totals(messages, ages), totals.spend_counters(),
         f"{base}/counters", f"{base}/cp")
    return _spend_rows(f"{base}/counters", spark)


def enriched_spend_from_table(spark: SparkSession, data_dir: str, min_batches: int = 3) -> DataFrame:
    """Publish enriched order lines, then total the amounts per age text from
    that stream in at least ``min_batches`` micro-batches."""
    base = work_dir(spark, "enriched_spend_from_table")
    orders = read_table(spark, data_dir, "t_order", ["uid", "buy_time", "price", "qty", "discount"])
    feed = feeds.enriched_order_feed(orders, stored_keyed_users(spark, data_dir, ["age"]))
    per_trigger = _publish_for_stream(spark, feed, f"{base}/topics", feeds.ENRICHED_ORDER_TOPIC,
                                      orders.count(), min_batches)
    messages = read_published_stream(spark, f"{base}/topics", feeds.ENRICHED_ORDER_TOPIC, per_trigger)
    _run(totals.enriched_spend_totals(messages), totals.enriched_counters(),
         f"{base}/counters", f"{base}/cp")
    return _enriched_rows(f"{base}/counters", spark)


def capture_topics(spark: SparkSession, source: str, topics: str, out: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``topics`` (comma-separated) from a topic log folder into a Parquet
    table, each offset once, and return the table.

    Running again with the same ``checkpoint`` resumes at the first unread file.
    """
    messages = distinct_offsets(read_topic_log(spark, source, topics, max_files_per_trigger=max_files_per_trigger))
    captured = messages.select("topic", "topic_partition", "topic_offset", "key", "value")
    _start_appending(captured, out, checkpoint).awaitTermination()
    return spark.read.parquet(out).select(*captured.columns)


def read_topic_messages(spark: SparkSession, data_dir: str, topics: str = "t_click,t_order3",
                        out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Subscribe to ``topics`` of the raw topic log as a stream and capture each
    offset once, as received."""
    base = work_dir(spark, "read_topic_messages")
    return capture_topics(spark, table_path(data_dir, TOPIC_LOG), topics,
                          out or f"{base}/messages", checkpoint or f"{base}/cp")


def quarantine_bad_messages(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Messages of the click, JSON order and enriched order topics that the
    running totals cannot use, once per offset, saved to a quarantine table."""
    out = out or work_dir(spark, "quarantine")
    messages = distinct_offsets(read_topic_log(spark, table_path(data_dir, TOPIC_LOG),
                                               "t_click,t_order3,t_order2", stream=False))
    # Redeliveries are told apart once; each topic's rules then read that topic only.
    distinct = work_dir(spark, "distinct_messages")
    messages.write.partitionBy("topic").parquet(distinct)
    messages = spark.read.parquet(distinct)
    rejected = decode.rejects(messages).select(
        "topic", "topic_partition", "topic_offset", "key", "value", "reason")
    rejected.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def land_orders(messages: DataFrame, table: str, quarantine: str, checkpoint: str) -> StreamingQuery:
    """Start appending JSON order events to a typed table, filed by ``arrival_day``, and those it can't hold to a quarantine.

    Both are written from one pass over the stream, so each message is in exactly one of them.  Like
    :func:`_start_appending`, a micro-batch has folders of its own, which a replay overwrites.
    """
    decoded = decode.decode_order_events(messages).withColumn("arrival_day", F.col("msg_time").cast("date"))
    number = F.col("qty").try_cast("int")
    reason = F.coalesce("reason", F.when(number.isNull(), F.lit("qty too large")))
    rows = decoded.select("topic", "topic_partition", "topic_offset", "key", "value", "arrival_day", "uid", "price",
                          number.alias("qty"), "discount", reason.alias("reason"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        landed = batch.where("reason is null").drop("topic", "key", "value", "reason")
        # A file per day and topic partition: few small files after a pause, and several writers on a busy day.
        landed.repartition("arrival_day", "topic_partition").write.mode("overwrite").partitionBy("arrival_day").parquet(f"{table}/batch={batch_id}")
        batch.where("reason is not null").select("topic", "topic_partition", "topic_offset", "key", "value", "reason").write.mode(
            "overwrite").parquet(f"{quarantine}/batch={batch_id}")
        batch.unpersist()

    return rows.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True).foreachBatch(write).start()


def land_order_stream(spark: SparkSession, data_dir: str, out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Keep the raw JSON order topic as the table ``orders`` in ``out``, with rejected messages in ``quarantine`` beside it."""
    base = work_dir(spark, "land_order_stream")
    out = (out or base).rstrip("/")
    land_orders(_topic_stream(spark, data_dir, "t_order3"), f"{out}/orders", f"{out}/quarantine", checkpoint or f"{base}/checkpoint").awaitTermination()
    columns = [field.split()[0] for field in ORDER_TABLE.split(", ")]
    return spark.read.schema(ORDER_TABLE).parquet(f"{out}/orders").select(*columns)


_DISTINCT_MESSAGES = ("SELECT DISTINCT topic, topic_partition, topic_offset, key, value "
                      "FROM topic_messages WHERE topic = '{topic}'")

# Clicks per page text over the distinct non-NULL click messages.
STREAM_PAGE_CLICKS_SQL = f"""
WITH m AS ({_DISTINCT_MESSAGES.format(topic='t_click')}),
p AS (SELECT string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM m WHERE value IS NOT NULL)
SELECT CASE WHEN len(f) = 2 THEN f[2] ELSE '0' END AS pid, count(*) AS clicks FROM p GROUP BY 1
"""

# Clicks per event minute and page text over the distinct non-NULL click messages.
STREAM_CLICKS_BY_MINUTE_SQL = f"""
WITH m AS ({_DISTINCT_MESSAGES.format(topic='t_click')}),
p AS (SELECT string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM m WHERE value IS NOT NULL)
SELECT date_trunc('minute', CASE WHEN regexp_full_match(f[1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                                 THEN TRY_CAST(f[1] AS TIMESTAMP) END) AS minute,
       CASE WHEN len(f) = 2 THEN f[2] ELSE '0' END AS pid, count(*) AS clicks FROM p GROUP BY 1, 2
"""

# DuckDB: ``j`` is the message text when it is valid JSON, else NULL.
_GUARDED = "SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM m"

_ORDER_EVENTS_OK = """
  coalesce(json_type(j) = 'OBJECT'
  AND ((json_type(j, '$.uid') = 'VARCHAR' AND regexp_full_match(trim(j->>'$.uid'), '[+-]?[0-9]+'))
       OR json_type(j, '$.uid') IN ('BIGINT', 'UBIGINT'))
  AND json_type(j, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
  AND json_type(j, '$.qty') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
  AND json_type(j, '$.discount') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), false)"""

_ENRICHED_OK = """
  coalesce(json_type(j) = 'OBJECT'
  AND json_type(j, '$.age') IS NOT NULL AND json_type(j, '$.age') <> 'NULL'
  AND json_type(j, '$.sum') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), false)"""

# The distinct valid JSON order events as numbers.
LAND_ORDER_STREAM_SQL = f"""
WITH m AS (SELECT DISTINCT topic_partition, topic_offset, msg_time, value FROM topic_messages WHERE topic = 't_order3'),
g AS ({_GUARDED})
SELECT topic_partition, topic_offset, CAST(msg_time AS DATE) AS arrival_day, CAST(trim(j->>'$.uid') AS BIGINT) AS uid,
       CAST(j->>'$.price' AS DOUBLE) AS price, CAST(trunc(CAST(j->>'$.qty' AS DOUBLE)) AS INTEGER) AS qty, CAST(j->>'$.discount' AS DOUBLE) AS discount
FROM g WHERE {_ORDER_EVENTS_OK}
"""

# Net spend per buyer age band over the distinct valid JSON order events.
STREAM_SPEND_BY_AGE_SQL = f"""
WITH users AS ({KEYED_USERS_SQL}),
m AS ({_DISTINCT_MESSAGES.format(topic='t_order3')}),
g AS ({_GUARDED}),
e AS (SELECT CAST(trim(j->>'$.uid') AS BIGINT) AS uid,
             CAST(j->>'$.price' AS DECIMAL(20,8)) * CAST(j->>'$.qty' AS INT)
             - CAST(j->>'$.discount' AS DECIMAL(20,8)) AS amount
      FROM g WHERE {_ORDER_EVENTS_OK})
SELECT CAST(coalesce(users.age, 0) AS INT) AS age, CAST(sum(amount) AS DOUBLE) AS total
FROM e LEFT JOIN users USING (uid) GROUP BY 1
"""

# Sum of the enriched messages' sum field per age text over the distinct valid messages.
STREAM_ENRICHED_SPEND_SQL = f"""
WITH m AS ({_DISTINCT_MESSAGES.format(topic='t_order2')}),
g AS ({_GUARDED})
SELECT j->>'$.age' AS age, CAST(sum(CAST(j->>'$.sum' AS DECIMAL(20,8))) AS DOUBLE) AS total
FROM g WHERE {_ENRICHED_OK} GROUP BY 1
"""

# Every counter after the three streams: click+, uses::total and buy+ hashes.
READ_COUNTERS_SQL = f"""
SELECT 'click+' AS hash_key, pid AS field, CAST(clicks AS DOUBLE) AS value FROM ({STREAM_PAGE_CLICKS_SQL})
UNION ALL
SELECT 'uses::total', 'buy:' || CAST(age AS VARCHAR), total FROM ({STREAM_SPEND_BY_AGE_SQL})
UNION ALL
SELECT 'buy+', age, total FROM ({STREAM_ENRICHED_SPEND_SQL})
"""

# Each offset of the subscribed topics once, as received.
READ_TOPIC_MESSAGES_SQL = """
SELECT DISTINCT topic, topic_partition, topic_offset, key, value
FROM topic_messages WHERE topic IN ('t_click', 't_order3')
"""

# Clicks per page over the click table (NULL page as '0').
PAGE_CLICKS_FROM_TABLE_SQL = """
SELECT coalesce(CAST(pid AS VARCHAR), '0') AS pid, count(*) AS clicks FROM t_click GROUP BY 1
"""

# Net spend per age band over all order lines, NULL numbers as 0, unknown users under 0.
SPEND_BY_AGE_FROM_TABLE_SQL = f"""
WITH users AS ({KEYED_USERS_SQL})
SELECT CAST(coalesce(users.age, 0) AS INT) AS age,
       CAST(sum(coalesce(CAST(price AS DECIMAL(20,8)), 0) * coalesce(qty, 0)
                - coalesce(CAST(discount AS DECIMAL(20,8)), 0)) AS DOUBLE) AS total
FROM t_order LEFT JOIN users USING (uid) GROUP BY 1
"""

# Net spend per age text over order lines of known users, a line with a NULL number as 0.
ENRICHED_SPEND_FROM_TABLE_SQL = f"""
WITH users AS ({KEYED_USERS_SQL})
SELECT CAST(coalesce(users.age, 0) AS VARCHAR) AS age,
       CAST(sum(coalesce(price * qty - discount, 0)) AS DOUBLE) AS total
FROM t_order JOIN users USING (uid) GROUP BY 1
"""
