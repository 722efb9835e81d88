"""How much of their credit limits borrowers use, and how the limits could be divided anew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.operators.keyed import KEYED_USERS_SQL, read_keyed_users
from creditlens.session import work_dir
from creditlens.sources.tables import read_table

# What is owed at the end of each month, from every loan and month.
CREDIT_LIMIT_USE_SQL = f"""
WITH u AS ({KEYED_USERS_SQL}),
l AS (SELECT *, CAST(date_trunc('month', loan_time) AS DATE) AS m FROM t_loan),
months AS (SELECT CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS month FROM l),
o AS (SELECT l.uid, months.month, loan_amount, plannum, plannum - date_diff('month', m, months.month) AS due
      FROM l JOIN months ON months.month >= m AND date_diff('month', m, months.month) < plannum
      WHERE loan_amount IS NOT NULL AND plannum >= 1)
SELECT o.uid, strftime(month, '%Y-%m') AS month, count(*) AS open_loans, sum(loan_amount * due / plannum) AS owed,
       sum(loan_amount * due / plannum) / nullif(any_value(credit_limit), 0) AS limit_use
FROM o LEFT JOIN u USING (uid) GROUP BY o.uid, month
"""


def credit_limit_use(loans: DataFrame, users: DataFrame) -> DataFrame:
    """(uid, month, open_loans, owed, limit_use) for each month at whose end a user owes something.

    A loan is repaid in ``plannum`` equal instalments from the next month on, so k months later
    amount * (plannum - k) / plannum is owed.  That is a line in time: each loan adds its height and slope
    when it is taken and takes both away when it is repaid.  These changes are summed per user and month and
    then added up, so a loan costs two rows however long it runs.
    """
    month = (F.year("loan_time") * 12 + F.month("loan_time") - 1).alias("month")
    dated = loans.select("uid", month, F.col("loan_amount").alias("amount"), F.col("plannum").cast("long").alias("n"))
    slope = F.col("amount") / F.col("n")
    change = lambda at, sign: F.struct(at.alias("month"), F.lit(sign).alias("loans"), (sign * slope).alias("slope"),
                                       (sign * slope * (F.col("n") + F.col("since"))).alias("height"))
    span = dated.agg(F.min("month").alias("begin"), F.max("month").alias("end"))
    # Months count from the first loan on, which keeps the heights small and their sums precise.
    since = dated.where("amount is not null and n >= 1").join(F.broadcast(span)).withColumn("since", F.col("month") - F.col("begin"))
    changes = since.select("uid", "begin", (F.col("end") - F.col("begin")).alias("last"), F.inline(F.array(
        change(F.col("since").cast("long"), 1), change(F.col("since") + F.col("n"), -1))))
    per_month = changes.where("month <= last").groupBy("uid", "month", "begin", "last").agg(
        *(F.sum(c).alias(c) for c in ("loans", "slope", "height")))
    in_order = Window.partitionBy("uid").orderBy("month")  # a row per month at most
    running = per_month.select("uid", "begin", "month", F.coalesce(F.lead("month").over(in_order) - 1, "last").alias("until"),
                               *(F.sum(c).over(in_order).alias(c) for c in ("loans", "slope", "height"))).where("loans > 0")
    each = running.withColumn("at", F.explode(F.sequence("month", "until")))
    number = F.col("begin") + F.col("at")
    text = F.format_string("%04d-%02d", F.floor(number / 12), number % 12 + 1)
    owed = each.select("uid", text.alias("month"), F.col("loans").alias("open_loans"), (F.col("height") - F.col("slope") * F.col("at")).alias("owed"))
    return owed.join(users.select("uid", "credit_limit"), "uid", "left").select(
        "uid", "month", "open_loans", "owed", (F.col("owed") / F.nullif("credit_limit", F.lit(0.0))).alias("limit_use"))


def credit_limit_allocation(users: DataFrame, loans: DataFrame, cutoff: str) -> DataFrame:
    """(uid, credit_limit, new_limit): the sum of all limits, divided by how often users borrowed before ``cutoff``.

    Everybody gets one share and another for each earlier loan.  Who borrows often borrows again, and loans
    differ far less in size than users in how many they take.
    """
    earlier = loans.where(F.col("loan_time") < F.lit(cutoff).cast("timestamp_ntz")).groupBy("uid").agg(F.count("*").alias("n"))
    shares = users.select("uid", F.coalesce("credit_limit", F.lit(0.0)).alias("credit_limit")).join(earlier, "uid", "left").select(
        "uid", "credit_limit", (1 + F.coalesce("n", F.lit(0))).alias("shares"))
    total = shares.agg(F.greatest(F.sum("credit_limit"), F.lit(0.0)).alias("limits"), F.sum("shares").alias("all_shares"))
    return shares.join(F.broadcast(total)).select(
        "uid", "credit_limit", (F.col("limits") * F.col("shares") / F.col("all_shares")).alias("new_limit"))


def limit_shortfall(limits: DataFrame, loan_sums: DataFrame) -> DataFrame:
    """One row: what users borrowed beyond their limits, by the old (``before``) and the new ones (``after``)."""
    demand = loan_sums.groupBy("uid").agg(F.sum("loan_sum").alias("demand"))
    missing = lambda limit: F.coalesce(F.sum(F.greatest(F.col("demand") - F.col(limit), F.lit(0.0))), F.lit(0.0))
    return limits.join(demand, "uid").agg(missing("credit_limit").alias("before"), missing("new_limit").alias("after"))


def credit_limit_allocation_job(spark: SparkSession, data_dir: str, out: str | None = None, cutoff: str = "2016-11-01") -> DataFrame:
    """Write the new limits and, to the table ``shortfall`` beside them, how they would have met November's loans."""
    out = out or work_dir(spark, "credit_limit_allocation")
    credit_limit_allocation(read_keyed_users(spark, data_dir, ["credit_limit"]), read_table(spark, data_dir, "t_loan", ["uid", "loan_time"]),
                            cutoff).write.mode("overwrite").parquet(f"{out}/limits")
    limits = spark.read.parquet(f"{out}/limits")
    limit_shortfall(limits, read_table(spark, data_dir, "t_loan_sum", ["uid", "loan_sum"])).write.mode("overwrite").parquet(f"{out}/shortfall")
    return limits


def credit_limit_use_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the table of limit use and return it."""
    out = out or work_dir(spark, "credit_limit_use")
    loans = read_table(spark, data_dir, "t_loan", ["uid", "loan_time", "loan_amount", "plannum"])
    credit_limit_use(loans, read_keyed_users(spark, data_dir, ["credit_limit"])).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
