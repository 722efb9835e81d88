"""Warehouse reports: spend by age band and day, borrowing by sex and time.

Facts are pre-aggregated per (uid, grouping key) before they meet the users
dimension.  That shrinks the join input to one row per user and day (or
timestamp).  By day or month that is few rows whoever the user is, and the join
reuses the partitioning of the users side, itself an aggregate by uid.  By exact
time a busy borrower keeps nearly all rows, so there the users are stored first,
which lets adaptive execution split that borrower's part of the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.functions.amounts import net_amount
from creditlens.operators.keyed import KEYED_USERS_SQL, read_keyed_users, stored_keyed_users
from creditlens.session import work_dir
from creditlens.sinks.files import export_report_csv, read_report_csv
from creditlens.sources.tables import read_table

SPEND_REPORT_SCHEMA = T.StructType([
    T.StructField("age", T.IntegerType()),
    T.StructField("buy_time", T.DateType()),
    T.StructField("total_price", T.DoubleType()),
])

LOAN_TIME_REPORT_SCHEMA = T.StructType([
    T.StructField("sex", T.StringType()),
    T.StructField("loan_time", T.TimestampNTZType()),
    T.StructField("total_loan", T.DoubleType()),
])

# Sum of net amount per age band and purchase date, known users only.
SPEND_BY_AGE_DAY_SQL = f"""
WITH users AS ({KEYED_USERS_SQL})
SELECT age, buy_time, CAST(sum(qty * price - discount) AS DOUBLE) AS total_price
FROM t_order JOIN users USING (uid)
GROUP BY age, buy_time
ORDER BY age NULLS LAST, buy_time NULLS LAST
"""

# Amount borrowed per sex code and exact loan timestamp, known users only.
LOANS_BY_SEX_TIME_SQL = f"""
WITH users AS ({KEYED_USERS_SQL})
SELECT sex, loan_time, CAST(sum(loan_amount) AS DOUBLE) AS total_loan
FROM t_loan JOIN users USING (uid)
GROUP BY sex, loan_time
ORDER BY loan_time NULLS LAST, sex NULLS LAST
"""

# Amount borrowed per sex code and calendar day, known users only.
LOANS_BY_SEX_DAY_SQL = f"""
WITH users AS ({KEYED_USERS_SQL})
SELECT sex, CAST(loan_time AS DATE) AS loan_date, CAST(sum(loan_amount) AS DOUBLE) AS total_loan
FROM t_loan JOIN users USING (uid)
GROUP BY 1, 2
"""

# Net spend, buyers, amount borrowed and borrowers per age band and month.
MONTHLY_SPEND_LOAN_BY_AGE_SQL = f"""
WITH users AS ({KEYED_USERS_SQL}),
s AS (
  SELECT age, strftime(buy_time, '%Y-%m') AS month,
         CAST(sum(qty * price - discount) AS DOUBLE) AS spent, count(DISTINCT uid) AS buyers
  FROM t_order JOIN users USING (uid) GROUP BY 1, 2),
b AS (
  SELECT age, strftime(loan_time, '%Y-%m') AS month,
         CAST(sum(loan_amount) AS DOUBLE) AS borrowed, count(DISTINCT uid) AS borrowers
  FROM t_loan JOIN users USING (uid) GROUP BY 1, 2)
SELECT coalesce(s.age, b.age) AS age, coalesce(s.month, b.month) AS month,
       s.spent, coalesce(s.buyers, 0) AS buyers, b.borrowed, coalesce(b.borrowers, 0) AS borrowers
FROM s FULL OUTER JOIN b ON s.age IS NOT DISTINCT FROM b.age AND s.month = b.month
"""


def spend_by_age_day(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Net spend per (age, buy_time) over lines of known users, sorted by age then date.

    Lines with a NULL price, qty or discount add nothing; a group of only such
    lines has a NULL total.  A NULL age is its own group.
    """
    per_user_day = (orders.groupBy("uid", "buy_time")
                    .agg(F.sum(net_amount()).alias("amount")))
    joined = per_user_day.join(users.select("uid", "age"), "uid")
    return (joined.groupBy("age", "buy_time")
            .agg(F.sum("amount").cast("double").alias("total_price"))
            .orderBy(F.asc_nulls_last("age"), F.asc_nulls_last("buy_time")))


def loans_by_sex_time(loans: DataFrame, users: DataFrame) -> DataFrame:
    """Amount borrowed per (sex, exact loan_time) over loans of known users,
    sorted by time then sex.  NULL amounts are ignored."""
    per_user_time = (loans.groupBy("uid", "loan_time")
                     .agg(F.sum("loan_amount").alias("amount")))
    joined = per_user_time.join(users.select("uid", "sex"), "uid")
    return (joined.groupBy("sex", "loan_time")
            .agg(F.sum("amount").cast("double").alias("total_loan"))
            .orderBy(F.asc_nulls_last("loan_time"), F.asc_nulls_last("sex")))


def loans_by_sex_day(loans: DataFrame, users: DataFrame) -> DataFrame:
    """Amount borrowed per (sex, calendar day of the loan) over loans of known users.

    Equal to :func:`loans_by_sex_time` rolled up from timestamps to days.
    """
    per_user_day = (loans.groupBy("uid", F.to_date("loan_time").alias("loan_date"))
                    .agg(F.sum("loan_amount").alias("amount")))
    joined = per_user_day.join(users.select("uid", "sex"), "uid")
    return (joined.groupBy("sex", "loan_date")
            .agg(F.sum("amount").cast("double").alias("total_loan")))


def monthly_spend_loan_by_age(orders: DataFrame, loans: DataFrame, users: DataFrame) -> DataFrame:
    """Per (age, month): net spend and buyers next to amount borrowed and borrowers.

    Orders and loans are each reduced to one row per (uid, month) and combined
    with a full outer join on that key, so the distinct buyer and borrower
    counts become plain counts and no distinct aggregate is needed.
    """
    spend = (orders.groupBy("uid", F.date_format("buy_time", "yyyy-MM").alias("month"))
             .agg(F.sum(net_amount()).alias("spent")))
    borrow = (loans.groupBy("uid", F.date_format("loan_time", "yyyy-MM").alias("month"))
              .agg(F.sum("loan_amount").alias("borrowed")))
    per_user = (spend.withColumn("bought", F.lit(True))
                .join(borrow.withColumn("lent", F.lit(True)), ["uid", "month"], "full"))
    joined = per_user.join(users.select("uid", "age"), "uid")
    return (joined.groupBy("age", "month")
            .agg(F.sum("spent").cast("double").alias("spent"),
                 F.count("bought").alias("buyers"),
                 F.sum("borrowed").cast("double").alias("borrowed"),
                 F.count("lent").alias("borrowers")))


def spend_by_age_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net spend per age band and purchase date (sorted, not written)."""
    orders = read_table(spark, data_dir, "t_order", ["uid", "buy_time", "price", "qty", "discount"])
    return spend_by_age_day(orders, read_keyed_users(spark, data_dir, ["age"]))


def age_day_spend_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Compute the spend report, save it as sorted headerless quoted CSV, and
    return the saved rows in report order."""
    out = out or work_dir(spark, "age_day_spend_report")
    export_report_csv(spend_by_age_day_job(spark, data_dir), out)
    return (read_report_csv(spark, out, SPEND_REPORT_SCHEMA)
            .orderBy(F.asc_nulls_last("age"), F.asc_nulls_last("buy_time")))


def loans_by_sex_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount borrowed per sex code and exact loan timestamp (sorted, not written)."""
    loans = read_table(spark, data_dir, "t_loan", ["uid", "loan_time", "loan_amount"])
    return loans_by_sex_time(loans, stored_keyed_users(spark, data_dir, ["sex"]))


def sex_time_loan_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Compute the loan report, save it as sorted headerless quoted CSV, and
    return the saved rows in report order."""
    out = out or work_dir(spark, "sex_time_loan_report")
    export_report_csv(loans_by_sex_time_job(spark, data_dir), out)
    return (read_report_csv(spark, out, LOAN_TIME_REPORT_SCHEMA)
            .orderBy(F.asc_nulls_last("loan_time"), F.asc_nulls_last("sex")))


def loans_by_sex_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    loans = read_table(spark, data_dir, "t_loan", ["uid", "loan_time", "loan_amount"])
    return loans_by_sex_day(loans, read_keyed_users(spark, data_dir, ["sex"]))


def monthly_spend_loan_by_age_job(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = read_table(spark, data_dir, "t_order", ["uid", "buy_time", "price", "qty", "discount"])
    loans = read_table(spark, data_dir, "t_loan", ["uid", "loan_time", "loan_amount"])
    return monthly_spend_loan_by_age(orders, loans, read_keyed_users(spark, data_dir, ["age"]))
