"""Who borrows again, what borrowers buy around a loan, and what foretells a loan."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.functions.amounts import net_amount
from creditlens.session import work_dir
from creditlens.sources.tables import read_table

# Each cohort's borrowing in every month from its first one on.
BORROWER_COHORTS_SQL = """
WITH l AS (SELECT uid, CAST(date_trunc('month', loan_time) AS DATE) AS month, loan_amount FROM t_loan),
f AS (SELECT uid, min(month) AS cohort FROM l GROUP BY 1),
n AS (SELECT cohort, count(*) AS users FROM f GROUP BY 1),
months AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM l),
b AS (SELECT cohort, month, count(DISTINCT uid) AS borrowers, sum(loan_amount) AS borrowed FROM l JOIN f USING (uid) GROUP BY 1, 2)
SELECT strftime(n.cohort, '%Y-%m') AS cohort, strftime(months.month, '%Y-%m') AS month, users,
       coalesce(borrowers, 0) AS borrowers, coalesce(borrowed, 0) AS borrowed, coalesce(borrowers, 0) / users AS share
FROM n JOIN months ON months.month >= n.cohort LEFT JOIN b ON b.cohort = n.cohort AND b.month = months.month
"""

# Every loan with each of the 29 days around it.
SPEND_AROUND_LOANS_SQL = """
WITH o AS (SELECT uid, CAST(buy_time AS DATE) AS day, sum(price * qty - discount) AS spent FROM t_order GROUP BY 1, 2),
b AS (SELECT min(day) AS first, max(day) AS last FROM o),
l AS (SELECT uid, CAST(k AS INTEGER) AS day_offset, CAST(loan_time AS DATE) + CAST(k AS INTEGER) AS day
      FROM t_loan, (SELECT unnest(range(-14, 15)) AS k))
SELECT day_offset, count(*) AS loans, count(o.uid) AS buying, coalesce(sum(spent), 0) AS spent, coalesce(sum(spent), 0) / count(*) AS spent_per_loan
FROM l JOIN b ON l.day BETWEEN first AND last LEFT JOIN o ON o.uid = l.uid AND o.day = l.day GROUP BY 1
"""

# What was known of each user at the start of three months, from every fact and month.
LOAN_TRAINING_MONTHS_SQL = """
WITH m AS (SELECT unnest([DATE '2016-09-01', DATE '2016-10-01', DATE '2016-11-01']) AS start),
u AS (SELECT DISTINCT uid, start FROM t_user, m),
l AS (SELECT uid, start, sum(loan_amount) FILTER (loan_time >= start AND loan_time < start + INTERVAL 1 MONTH) AS borrowed_next,
             count(*) FILTER (loan_time < start) AS loans_before,
             date_diff('day', CAST(max(loan_time) FILTER (loan_time < start) AS DATE), start) AS days_since_loan,
             sum(loan_amount) FILTER (loan_time < start AND loan_time >= start - INTERVAL 30 DAY) AS borrowed_30d
      FROM t_loan, m GROUP BY 1, 2),
o AS (SELECT uid, start, sum(price * qty - discount) AS spent_30d FROM t_order JOIN m ON buy_time < start AND buy_time >= start - INTERVAL 30 DAY GROUP BY 1, 2),
c AS (SELECT uid, start, count(*) AS clicks_30d FROM t_click JOIN m ON click_time < start AND click_time >= start - INTERVAL 30 DAY GROUP BY 1, 2)
SELECT uid, strftime(start, '%Y-%m') AS month, coalesce(borrowed_next, 0) AS borrowed_next, coalesce(loans_before, 0) AS loans_before,
       days_since_loan, coalesce(borrowed_30d, 0) AS borrowed_30d, coalesce(spent_30d, 0) AS spent_30d, coalesce(clicks_30d, 0) AS clicks_30d
FROM u LEFT JOIN l USING (uid, start) LEFT JOIN o USING (uid, start) LEFT JOIN c USING (uid, start)
"""


def borrower_cohorts(loans: DataFrame) -> DataFrame:
    """(cohort, month, users, borrowers, borrowed, share): who borrows again after a first loan.

    A cohort is all users with their first loan in the same month.  It has a row for every month from then
    to the last one with loans, months in which none of it borrows included.
    """
    month = F.trunc(F.col("loan_time").cast("date"), "month").alias("month")
    per_user = loans.groupBy("uid", month).agg(F.sum("loan_amount").alias("borrowed"))
    first = F.min("month").over(Window.partitionBy("uid"))  # a row per month at most
    cells = per_user.withColumn("cohort", first).groupBy("cohort", "month").agg(
        F.count("*").alias("borrowers"), F.coalesce(F.sum("borrowed"), F.lit(0.0)).alias("borrowed"))
    # From here on there is one row per cohort and month.
    known = cells.withColumn("last", F.max("month").over(Window.partitionBy())).groupBy("cohort", "last").agg(
        F.map_from_entries(F.collect_list(F.struct("month", F.struct("borrowers", "borrowed")))).alias("by_month"))
    each = known.withColumn("month", F.explode(F.sequence("cohort", "last", F.make_ym_interval(months=F.lit(1)))))
    here, users = F.try_element_at("by_month", "month"), F.try_element_at("by_month", "cohort")["borrowers"]
    text = lambda day: F.date_format(day, "yyyy-MM").alias(day)
    counted = each.select(text("cohort"), text("month"), users.alias("users"), F.coalesce(here["borrowers"], F.lit(0)).alias("borrowers"),
                          F.coalesce(here["borrowed"], F.lit(0.0)).alias("borrowed"))
    return counted.withColumn("share", F.col("borrowers") / F.col("users"))


def spend_around_loans(loans: DataFrame, orders: DataFrame, days: int = 14) -> DataFrame:
    """(day_offset, loans, buying, spent, spent_per_loan) from ``days`` days before a loan to as many after it.

    Days outside the time of the orders don't count.  Loans and order lines are summed per user and day first.
    Both are then joined by user and stretch of days, so that a user's many loans only meet the orders near them.
    """
    span = 2 * days + 1
    stretch = lambda day, shift=0: F.floor((F.unix_date(day) + shift) / span)
    lent = loans.groupBy("uid", F.col("loan_time").cast("date").alias("day")).agg(F.count("*").alias("n"))
    bought = orders.groupBy("uid", F.col("buy_time").cast("date").alias("bought_on")).agg(F.coalesce(F.sum(net_amount()), F.lit(0.0)).alias("spent"))
    near = lent.withColumn("stretch", F.explode(F.array_distinct(F.array(stretch("day", -days), stretch("day", days)))))
    pairs = near.join(bought.withColumn("stretch", stretch("bought_on")), ["uid", "stretch"]).withColumn(
        "day_offset", F.date_diff("bought_on", "day")).where(F.col("day_offset").between(-days, days))
    buying = pairs.groupBy("day_offset").agg(F.sum("n").alias("buying"), F.sum(F.col("n") * F.col("spent")).alias("spent"))

    time = orders.agg(*(f("buy_time").cast("date").alias(name) for f, name in ((F.min, "first"), (F.max, "last"))))
    per_day = loans.groupBy(F.col("loan_time").cast("date").alias("day")).agg(F.count("*").alias("n"))
    looked_at = per_day.withColumn("day_offset", F.explode(F.sequence(F.lit(-days), F.lit(days)))).join(
        F.broadcast(time), F.date_add("day", F.col("day_offset")).between(F.col("first"), F.col("last")))
    spent = F.coalesce("spent", F.lit(0.0))
    return looked_at.groupBy("day_offset").agg(F.sum("n").alias("loans")).join(buying, "day_offset", "left").select(
        "day_offset", "loans", F.coalesce("buying", F.lit(0)).alias("buying"), spent.alias("spent"), (spent / F.col("loans")).alias("spent_per_loan"))


def user_facts(users: DataFrame, orders: DataFrame, loans: DataFrame, clicks: DataFrame) -> DataFrame:
    """(uid, kind, day, amount) of all rows: ``user`` without day and amount, ``loan``, ``order`` with its net amount, ``click``."""
    nothing = F.lit(None)
    shaped = lambda df, kind, time=nothing, amount=nothing: df.select(
        "uid", F.lit(kind).alias("kind"), time.cast("date").alias("day"), amount.cast("double").alias("amount"))
    return (shaped(users, "user").unionByName(shaped(loans, "loan", F.col("loan_time"), F.col("loan_amount")))
            .unionByName(shaped(orders, "order", F.col("buy_time"), net_amount())).unionByName(shaped(clicks, "click", F.col("click_time"))))


def loan_training_months(users: DataFrame, orders: DataFrame, loans: DataFrame, clicks: DataFrame, months: Sequence[dt.date]) -> DataFrame:
    """A row per user and month, given by its first day: what was known at its start, and ``borrowed_next`` in it.

    Users and facts are reduced in a single aggregation by user, so there is one shuffle and no join, and a
    user with very many facts costs one row per task.
    """
    facts = user_facts(users, orders, loans, clicks)

    def measures(start: dt.date) -> dict:
        of = lambda kind, since, until: (F.col("kind") == kind) & (F.col("day") >= since) & (F.col("day") < until)
        total = lambda rows: F.coalesce(F.sum(F.when(rows, F.col("amount"))), F.lit(0.0))
        begin, recent = F.lit(start), F.lit(start - dt.timedelta(days=30))
        earlier = (F.col("kind") == "loan") & (F.col("day") < begin)
        return {"borrowed_next": total(of("loan", begin, F.add_months(begin, 1))), "loans_before": F.count_if(earlier),
                "days_since_loan": F.date_diff(begin, F.max(F.when(earlier, F.col("day")))),
                "borrowed_30d": total(of("loan", recent, begin)), "spent_30d": total(of("order", recent, begin)),
                "clicks_30d": F.count_if(of("click", recent, begin))}

    rows = [F.struct(F.lit(f"{start:%Y-%m}").alias("month"), *(value.alias(name) for name, value in measures(start).items())) for start in months]
    per_user = facts.groupBy("uid").agg(F.count_if(F.col("kind") == "user").alias("known"), F.array(*rows).alias("months"))
    return per_user.where("known > 0").select("uid", F.inline("months"))


def borrower_cohorts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return borrower_cohorts(read_table(spark, data_dir, "t_loan", ["uid", "loan_time", "loan_amount"]))


def spend_around_loans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return spend_around_loans(read_table(spark, data_dir, "t_loan", ["uid", "loan_time"]),
                              read_table(spark, data_dir, "t_order", ["uid", "buy_time", "price", "qty", "discount"]))


def loan_training_months_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the training rows of September to November 2016 and return them."""
    out = out or work_dir(spark, "loan_training_months")
    loan_training_months(read_table(spark, data_dir, "t_user", ["uid"]),
                         read_table(spark, data_dir, "t_order", ["uid", "buy_time", "price", "qty", "discount"]),
                         read_table(spark, data_dir, "t_loan", ["uid", "loan_time", "loan_amount"]),
                         read_table(spark, data_dir, "t_click", ["uid", "click_time"]),
                         [dt.date(2016, month, 1) for month in (9, 10, 11)]).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
