"""How users move through pages: visits, and the clicks that lead to loans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators.ranges import carry_forward, range_sorted
from creditlens.sources.tables import read_table

# Sessions of clicks with at most half an hour between them.
CLICK_SESSIONS_SQL = """
WITH c AS (SELECT *, lag(click_time) OVER (PARTITION BY uid ORDER BY click_time) AS before FROM t_click),
s AS (SELECT *, sum(CASE WHEN click_time <= before + INTERVAL 1800 SECOND THEN 0 ELSE 1 END)
                OVER (PARTITION BY uid ORDER BY click_time) AS session FROM c)
SELECT uid, min(click_time) AS session_start, max(click_time) AS session_end, count(*) AS clicks, count(DISTINCT pid) AS pages
FROM s GROUP BY uid, session
"""

# Each loan with the latest click that is not after it.
LAST_CLICK_BEFORE_LOAN_SQL = """
WITH c AS (SELECT uid, click_time, max(pid) AS pid FROM t_click GROUP BY 1, 2)
SELECT l.uid, l.loan_time, l.loan_amount, c.click_time, c.pid
FROM t_loan l ASOF LEFT JOIN c ON l.uid = c.uid AND l.loan_time >= c.click_time
"""


def click_sessions(clicks: DataFrame, timeout: int = 1800) -> DataFrame:
    """A row per session: a user's clicks of which each comes at most ``timeout`` seconds after the last.

    Returns (uid, session_start, session_end, clicks, pages); ``pages`` counts distinct known pages.
    """
    different = clicks.groupBy("uid", "click_time", "pid").agg(F.count("*").alias("copies"))
    ordered = range_sorted(different, ["uid", "click_time", "pid"])
    follows = carry_forward(ordered, "uid", F.col("click_time"), "before", own=False)
    near = F.coalesce(F.col("click_time") <= F.col("before") + F.make_dt_interval(secs=F.lit(timeout)), F.lit(False))
    started = carry_forward(follows, "uid", F.when(~near, F.col("click_time")), "session_start")
    return started.groupBy("uid", "session_start").agg(
        F.max("click_time").alias("session_end"), F.sum("copies").alias("clicks"), F.count_distinct("pid").alias("pages"))


def last_click_before_loan(loans: DataFrame, clicks: DataFrame) -> DataFrame:
    """Every loan with ``click_time`` and ``pid`` of the borrower's latest click up to then.

    Both tables are merged in time order and the last click is carried forward, so no loan is compared
    with all clicks of its user.  Of clicks at the same time the largest page counts.
    """
    pages = clicks.groupBy("uid", F.col("click_time").alias("at")).agg(F.max("pid").alias("pid"))
    events = pages.select("uid", "at", F.lit(0).alias("is_loan"), "pid", F.lit(None).cast("double").alias("loan_amount")).unionByName(
        loans.select("uid", F.col("loan_time").alias("at"), F.lit(1).alias("is_loan"), F.lit(None).cast("int").alias("pid"), "loan_amount"))
    ordered = range_sorted(events, ["uid", "at", "is_loan", "loan_amount"])
    click = F.when(F.col("is_loan") == 0, F.struct("at", "pid"))
    return carry_forward(ordered, "uid", click, "click").where("is_loan = 1").select(
        "uid", F.col("at").alias("loan_time"), "loan_amount", F.col("click.at").alias("click_time"), "click.pid")


def click_sessions_job(spark: SparkSession, data_dir: str, timeout: int = 1800) -> DataFrame:
    return click_sessions(read_table(spark, data_dir, "t_click", ["uid", "click_time", "pid"]), timeout)


def last_click_before_loan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return last_click_before_loan(read_table(spark, data_dir, "t_loan", ["uid", "loan_time", "loan_amount"]),
                                  read_table(spark, data_dir, "t_click", ["uid", "click_time", "pid"]))
