"""Table-to-topic feeds.

Each feed turns a table into ``key, value`` text messages with built-in column
expressions, so it runs as one distributed map (plus a join for the enriched
feed) and publishes from every task in parallel.  Consumers that replay history
get logs in time order (:func:`ordered_log`), which cost a range shuffle.

Topics: clicks go to ``t_click``, order lines as CSV to ``t_order``, enriched
order lines to ``t_order2`` and order lines as JSON to ``t_order3``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions.amounts import net_amount, zero_if_null
from creditlens.functions.dates import second_text
from creditlens.operators.keyed import stored_keyed_users
from creditlens.operators.ranges import numbered, range_sorted
from creditlens.session import work_dir
from creditlens.sinks.messages import publish_messages, read_published
from creditlens.sources.tables import read_table

CLICK_TOPIC = "t_click"
ORDER_CSV_TOPIC = "t_order"
ENRICHED_ORDER_TOPIC = "t_order2"
ORDER_JSON_TOPIC = "t_order3"


def _no_key():
    return F.lit(None).cast("string").alias("key")


def _event_time(column: str, wanted: bool) -> list[Column]:
    return [F.col(column).cast("timestamp_ntz").alias("event_time")] if wanted else []


def click_feed(clicks: DataFrame, with_time: bool = False) -> DataFrame:
    """Keyed by uid; value ``yyyy-MM-dd HH:mm:ss,pid`` with a NULL pid sent as 0."""
    return clicks.select(
        *_event_time("click_time", with_time),
        F.col("uid").cast("string").alias("key"),
        F.concat_ws(",", second_text("click_time"),
                    F.coalesce(F.col("pid").cast("string"), F.lit("0"))).alias("value"))


def _whole(c: str):
    """A number truncated toward zero, as decimal text; NULL as 0."""
    return zero_if_null(F.col(c).cast("bigint")).cast("string")


def order_csv_feed(orders: DataFrame, with_time: bool = False) -> DataFrame:
    """Keyed by uid; value ``uid,price,discount`` with the amounts truncated
    toward zero to whole numbers and NULL sent as 0."""
    return orders.select(
        *_event_time("buy_time", with_time),
        F.col("uid").cast("string").alias("key"),
        F.concat_ws(",", F.col("uid").cast("string"), _whole("price"), _whole("discount")).alias("value"))


def enriched_order_feed(orders: DataFrame, users: DataFrame, with_time: bool = False) -> DataFrame:
    """Unkeyed JSON ``{age, buy_time, sum}`` per order line of a known user.

    A NULL age is sent as 0 and the net amount as 0 when any of its inputs is NULL.
    """
    joined = orders.join(users.select("uid", "age"), "uid")
    body = F.struct(
        zero_if_null("age").alias("age"),
        F.date_format("buy_time", "yyyy-MM-dd").alias("buy_time"),
        zero_if_null(net_amount(), 0.0).alias("sum"))
    return joined.select(*_event_time("buy_time", with_time), _no_key(), F.to_json(body).alias("value"))


def order_json_feed(orders: DataFrame) -> DataFrame:
    """Unkeyed JSON ``{uid (text), price, qty, discount}`` per order line, NULL numbers as 0."""
    body = F.struct(
        F.col("uid").cast("string").alias("uid"),
        zero_if_null("price", 0.0).alias("price"),
        zero_if_null("qty").alias("qty"),
        zero_if_null("discount", 0.0).alias("discount"))
    return orders.select(_no_key(), F.to_json(body).alias("value"))


def ordered_log(feed: DataFrame) -> DataFrame:
    """(topic_offset, event_time, key, value): a feed made ``with_time`` in time order, its positions counted from 0."""
    return numbered(range_sorted(feed, ["event_time", "key", "value"]), "topic_offset").select("topic_offset", "event_time", "key", "value")


def _publish_and_read(spark: SparkSession, messages: DataFrame, topic: str, root: str | None,
                      records_per_file: int | None = None) -> DataFrame:
    root = root or work_dir(spark, "topics")
    publish_messages(messages, root, topic, batch_id=0, records_per_file=records_per_file)
    return read_published(spark, root, topic)


def click_feed_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish the click feed to a message folder and return the published messages."""
    clicks = read_table(spark, data_dir, "t_click", ["uid", "click_time", "pid"])
    return _publish_and_read(spark, click_feed(clicks), CLICK_TOPIC, root)


def order_csv_feed_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    orders = read_table(spark, data_dir, "t_order", ["uid", "price", "discount"])
    return _publish_and_read(spark, order_csv_feed(orders), ORDER_CSV_TOPIC, root)


def enriched_order_feed_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    orders = read_table(spark, data_dir, "t_order", ["uid", "buy_time", "price", "qty", "discount"])
    feed = enriched_order_feed(orders, stored_keyed_users(spark, data_dir, ["age"]))
    return _publish_and_read(spark, feed, ENRICHED_ORDER_TOPIC, root)


def order_json_feed_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    orders = read_table(spark, data_dir, "t_order", ["uid", "price", "qty", "discount"])
    return _publish_and_read(spark, order_json_feed(orders), ORDER_JSON_TOPIC, root)


def publish_messages_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish the click feed as batch 0, publish the same batch again as a
    retry would, and return what the sink holds: each message once."""
    root = root or work_dir(spark, "topics")
    clicks = read_table(spark, data_dir, "t_click", ["uid", "click_time", "pid"])
    messages = click_feed(clicks)
    publish_messages(messages, root, CLICK_TOPIC, batch_id=0)
    publish_messages(messages, root, CLICK_TOPIC, batch_id=0)
    return read_published(spark, root, CLICK_TOPIC)


def ordered_message_log_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish the click, order and enriched order feeds as logs in time order, and return all of them."""
    root = root or work_dir(spark, "ordered_topics")
    orders = read_table(spark, data_dir, "t_order", ["uid", "buy_time", "price", "qty", "discount"])
    feeds = {CLICK_TOPIC: click_feed(read_table(spark, data_dir, "t_click", ["uid", "click_time", "pid"]), with_time=True),
             ORDER_CSV_TOPIC: order_csv_feed(orders, with_time=True),
             ENRICHED_ORDER_TOPIC: enriched_order_feed(orders, stored_keyed_users(spark, data_dir, ["age"]), with_time=True)}
    logs = [spark.read.parquet(publish_messages(ordered_log(feed), root, topic, extra=("topic_offset", "event_time"))).select(
        F.lit(topic).alias("topic"), "topic_offset", "event_time", "key", "value") for topic, feed in feeds.items()]
    return logs[0].unionByName(logs[1]).unionByName(logs[2])
