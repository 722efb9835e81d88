"""Fixed schemas of the raw tables, the feed messages and the result tables.

Types are never inferred: every reader applies one of these.
"""

from pyspark.sql import types as T

USER = T.StructType([
    T.StructField("uid", T.LongType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("sex", T.StringType()),
    T.StructField("active_date", T.DateType()),
    T.StructField("credit_limit", T.DoubleType()),
])

ORDER = T.StructType([
    T.StructField("uid", T.LongType()),
    T.StructField("buy_time", T.DateType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("qty", T.IntegerType()),
    T.StructField("cate_id", T.IntegerType()),
    T.StructField("discount", T.DoubleType()),
])

LOAN = T.StructType([
    T.StructField("uid", T.LongType()),
    T.StructField("loan_time", T.TimestampNTZType()),
    T.StructField("loan_amount", T.DoubleType()),
    T.StructField("plannum", T.IntegerType()),
])

CLICK = T.StructType([
    T.StructField("uid", T.LongType()),
    T.StructField("click_time", T.TimestampNTZType()),
    T.StructField("pid", T.IntegerType()),
    T.StructField("param", T.StringType()),
])

LOAN_SUM = T.StructType([
    T.StructField("uid", T.LongType()),
    T.StructField("month", T.StringType()),
    T.StructField("loan_sum", T.DoubleType()),
])

# Messages as a broker delivers them: one row per (topic, partition, offset).
TOPIC_MESSAGE = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("topic_offset", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("msg_time", T.TimestampNTZType()),
])

MESSAGE = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

PAGE_VISIT = T.StructType([
    T.StructField("visit_id", T.LongType()),
    T.StructField("uid", T.LongType()),
    T.StructField("visit_time", T.TimestampNTZType()),
    T.StructField("contentid", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("ip", T.StringType()),
    T.StructField("channelid", T.IntegerType()),
    T.StructField("gender_id", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("province", T.StringType()),
])

DIMENSION = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("type", T.StringType()),
    T.StructField("value", T.StringType()),
])

COUNTER = T.StructType([
    T.StructField("hash_key", T.StringType()),
    T.StructField("field", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

TABLES = {
    "t_user": USER,
    "t_order": ORDER,
    "t_loan": LOAN,
    "t_click": CLICK,
    "t_loan_sum": LOAN_SUM,
    "topic_messages": TOPIC_MESSAGE,
    "page_visit": PAGE_VISIT,
    "common_dimension": DIMENSION,
}

# The five raw tables of the warehouse, in load order.
RAW_TABLES = ["t_user", "t_order", "t_loan", "t_click", "t_loan_sum"]


def ddl(schema: T.StructType) -> str:
    """Column list of a schema as SQL DDL, for CREATE TABLE statements."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
