"""Customer segments.

Two pairs of look-alike segments that differ on purpose:

* *outspenders*: users who borrowed more than a threshold and spent more than
  they borrowed.  The monthly form compares against the supplied monthly loan
  totals and skips order lines with a missing number; the itemized form
  compares against individual loans and counts a missing price as 0.
* *non-borrowers who avoid discounts*: the monthly form wants a user's
  discounts to sum to exactly 0 and no supplied loan total; the itemized form
  wants at least one full-price line and no loan at all.

Sums that are compared are exact DECIMAL sums, so thresholds do not depend on
summation order.  Every input is aggregated per uid before any join, which is
a partial (map-side) aggregation, so a uid holding a large share of the lines
costs nothing extra in the shuffle.

Run as ``python -m creditlens.plans.segments DATA_DIR [--rejects OUT]`` to print
segment sizes.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions.amounts import as_double, exceeds, money, net_money, total
from creditlens.sources.tables import read_table

OUTSPENDERS_MONTHLY = "outspenders_monthly"
NEVER_DISCOUNTED = "never_discounted_non_borrowers"
OUTSPENDERS_ITEMIZED = "outspenders_itemized"
FULL_PRICE = "any_full_price_non_borrowers"
SEGMENTS = [OUTSPENDERS_MONTHLY, NEVER_DISCOUNTED, OUTSPENDERS_ITEMIZED, FULL_PRICE]

# Monthly outspenders and never-discounted non-borrowers, one row per (segment, uid).
SQL_SEGMENT_ANALYSIS_SQL = """
WITH s AS (
  SELECT uid,
         sum(CAST(price AS DECIMAL(20,8)) * qty - CAST(discount AS DECIMAL(20,8))) AS spent,
         sum(CAST(discount AS DECIMAL(20,8))) AS discounts
  FROM t_order GROUP BY uid),
b AS (SELECT uid, sum(CAST(loan_sum AS DECIMAL(20,8))) AS borrowed FROM t_loan_sum GROUP BY uid)
SELECT 'outspenders_monthly' AS segment, uid FROM s JOIN b USING (uid)
WHERE borrowed > 2 AND spent > borrowed
UNION ALL
SELECT 'never_discounted_non_borrowers' AS segment, uid FROM s
WHERE discounts = 0 AND uid NOT IN (SELECT uid FROM b)
"""

# Users who borrowed more than 0.2 in individual loans and spent more than that.
OUTSPENDERS_ITEMIZED_SQL = """
WITH s AS (
  SELECT uid, sum(CAST(coalesce(price, 0) AS DECIMAL(20,8)) * qty - CAST(discount AS DECIMAL(20,8))) AS spent
  FROM t_order WHERE qty IS NOT NULL AND discount IS NOT NULL GROUP BY uid),
b AS (
  SELECT uid, sum(CAST(loan_amount AS DECIMAL(20,8))) AS borrowed
  FROM t_loan WHERE loan_amount IS NOT NULL GROUP BY uid)
SELECT uid FROM s JOIN b USING (uid) WHERE borrowed > 0.2 AND spent > borrowed
"""

# Users with a zero-discount line and no loan.
ANY_FULL_PRICE_NON_BORROWERS_SQL = """
SELECT uid FROM t_order WHERE discount = 0
EXCEPT
SELECT uid FROM t_loan
"""

# Number of users in each of the four segments.
SEGMENT_SIZES_SQL = f"""
WITH seg AS ({SQL_SEGMENT_ANALYSIS_SQL}
  UNION ALL SELECT 'outspenders_itemized', uid FROM ({OUTSPENDERS_ITEMIZED_SQL})
  UNION ALL SELECT 'any_full_price_non_borrowers', uid FROM ({ANY_FULL_PRICE_NON_BORROWERS_SQL})),
names AS (SELECT * FROM (VALUES ('outspenders_monthly'), ('never_discounted_non_borrowers'),
                                ('outspenders_itemized'), ('any_full_price_non_borrowers')) t(segment))
SELECT names.segment, count(DISTINCT seg.uid) AS users
FROM names LEFT JOIN seg USING (segment) GROUP BY names.segment
"""


def monthly_segments(orders: DataFrame, loan_sums: DataFrame, min_borrowed: float = 2) -> DataFrame:
    """(segment, uid) for the monthly outspenders and the never-discounted non-borrowers.

    spent skips lines with a NULL price, qty or discount; borrowed sums all of
    the uid's supplied totals whatever the month.  A uid whose discounts are
    all NULL has no discount sum and does not qualify; +d and -d cancel.
    """
    per_user = (orders.groupBy("uid")
                .agg(total(net_money()).alias("spent"),
                     total(money("discount")).alias("discounts")))
    borrowed = (loan_sums.groupBy("uid")
                .agg(total(money("loan_sum")).alias("borrowed")))
    both = per_user.join(borrowed, "uid", "left")
    outspends = exceeds("borrowed", money(F.lit(float(min_borrowed)))) & exceeds("spent", "borrowed")
    avoids = (as_double("discounts") == 0) & as_double("borrowed").isNull()
    labels = F.array(F.when(outspends, F.lit(OUTSPENDERS_MONTHLY)),
                     F.when(avoids, F.lit(NEVER_DISCOUNTED)))
    return both.select(F.explode(F.array_compact(labels)).alias("segment"), "uid")


def outspenders_monthly(orders: DataFrame, loan_sums: DataFrame, min_borrowed: float = 2) -> DataFrame:
    return (monthly_segments(orders, loan_sums, min_borrowed)
            .filter(F.col("segment") == OUTSPENDERS_MONTHLY).select("uid"))


def never_discounted_non_borrowers(orders: DataFrame, loan_sums: DataFrame) -> DataFrame:
    return (monthly_segments(orders, loan_sums)
            .filter(F.col("segment") == NEVER_DISCOUNTED).select("uid"))


def itemized_rejects(orders: DataFrame, loans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Order lines and loans the itemized segment cannot count.

    A line needs qty and discount (a missing price counts as 0); a loan needs an amount.
    """
    bad_lines = orders.filter(F.col("qty").isNull() | F.col("discount").isNull())
    bad_loans = loans.filter(F.col("loan_amount").isNull())
    return bad_lines, bad_loans


def outspenders_itemized(orders: DataFrame, loans: DataFrame, min_borrowed: float = 0.2) -> DataFrame:
    """Users whose individual loans sum to more than ``min_borrowed`` and whose
    spend (NULL price as 0) exceeds that sum.  Rejected rows do not count."""
    spent = (orders.filter(F.col("qty").isNotNull() & F.col("discount").isNotNull())
             .groupBy("uid").agg(total(net_money(missing_price="zero")).alias("spent")))
    borrowed = (loans.filter(F.col("loan_amount").isNotNull())
                .groupBy("uid").agg(total(money("loan_amount")).alias("borrowed")))
    return (spent.join(borrowed, "uid")
            .filter(exceeds("borrowed", money(F.lit(float(min_borrowed)))) & exceeds("spent", "borrowed"))
            .select("uid"))


def any_full_price_non_borrowers(orders: DataFrame, loans: DataFrame) -> DataFrame:
    """Distinct uids with at least one zero-discount line and no loan row at all."""
    full_price = orders.filter(F.col("discount") == 0).select("uid").distinct()
    borrowers = loans.select("uid").distinct()
    return full_price.join(borrowers, "uid", "left_anti")


def all_segments(orders: DataFrame, loans: DataFrame, loan_sums: DataFrame,
                 monthly_min: float = 2, itemized_min: float = 0.2) -> DataFrame:
    """(segment, uid) for all four segments from one pass over each table.

    The three tables are projected onto one shape and aggregated once by uid,
    so each table is scanned once and shuffled once (after map-side
    combining), however many segments are derived.
    """
    names = ["spent_m", "discounts", "spent_i", "full_price", "borrowed_i", "has_loan", "borrowed_m"]

    def shaped(df: DataFrame, **cols) -> DataFrame:
        return df.select("uid", *[cols.get(n, F.lit(None)).alias(n) for n in names])

    counted_line = F.col("qty").isNotNull() & F.col("discount").isNotNull()
    rows = (
        shaped(orders, spent_m=net_money(), discounts=money("discount"),
               spent_i=F.when(counted_line, net_money(missing_price="zero")),
               full_price=F.when(F.col("discount") == 0, F.lit(1)))
        .unionByName(shaped(loans, borrowed_i=money("loan_amount"), has_loan=F.lit(1)))
        .unionByName(shaped(loan_sums, borrowed_m=money("loan_sum")))
    )
    per_user = rows.groupBy("uid").agg(*[
        (F.max(n) if n in ("full_price", "has_loan") else total(n)).alias(n) for n in names])
    m_min, i_min = money(F.lit(float(monthly_min))), money(F.lit(float(itemized_min)))
    labels = F.array(
        F.when(exceeds("borrowed_m", m_min) & exceeds("spent_m", "borrowed_m"), F.lit(OUTSPENDERS_MONTHLY)),
        F.when((as_double("discounts") == 0) & as_double("borrowed_m").isNull(), F.lit(NEVER_DISCOUNTED)),
        F.when(exceeds("borrowed_i", i_min) & exceeds("spent_i", "borrowed_i"), F.lit(OUTSPENDERS_ITEMIZED)),
        F.when((F.col("full_price") == 1) & F.col("has_loan").isNull(), F.lit(FULL_PRICE)))
    return per_user.select(F.explode(F.array_compact(labels)).alias("segment"), "uid")


def segment_sizes(spark: SparkSession, segments: dict[str, DataFrame]) -> DataFrame:
    """(segment, users): the number of distinct uids per named segment, 0 when empty."""
    names = spark.createDataFrame([(name,) for name in segments], "segment string")
    members = None
    for name, frame in segments.items():
        labelled = frame.select(F.lit(name).alias("segment"), "uid")
        members = labelled if members is None else members.unionByName(labelled)
    counts = members.distinct().groupBy("segment").agg(F.count("uid").alias("users"))
    return (names.join(counts, "segment", "left")
            .select("segment", F.coalesce("users", F.lit(0)).cast("bigint").alias("users")))


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "t_order", ["uid", "price", "qty", "discount"])


def sql_segment_analysis(spark: SparkSession, data_dir: str, min_borrowed: float = 2) -> DataFrame:
    """Monthly outspenders and never-discounted non-borrowers as (segment, uid)."""
    return monthly_segments(_orders(spark, data_dir), read_table(spark, data_dir, "t_loan_sum"),
                            min_borrowed)


def outspenders_monthly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return outspenders_monthly(_orders(spark, data_dir), read_table(spark, data_dir, "t_loan_sum"))


def never_discounted_non_borrowers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return never_discounted_non_borrowers(_orders(spark, data_dir),
                                          read_table(spark, data_dir, "t_loan_sum"))


def outspenders_itemized_job(spark: SparkSession, data_dir: str, min_borrowed: float = 0.2) -> DataFrame:
    return outspenders_itemized(_orders(spark, data_dir), read_table(spark, data_dir, "t_loan"),
                                min_borrowed)


def any_full_price_non_borrowers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return any_full_price_non_borrowers(read_table(spark, data_dir, "t_order", ["uid", "discount"]),
                                        read_table(spark, data_dir, "t_loan", ["uid"]))


def segment_sizes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes of all four segments with their default thresholds (2 and 0.2)."""
    members = all_segments(_orders(spark, data_dir), read_table(spark, data_dir, "t_loan", ["uid", "loan_amount"]),
                           read_table(spark, data_dir, "t_loan_sum", ["uid", "loan_sum"]))
    names = spark.createDataFrame([(name,) for name in SEGMENTS], "segment string")
    counts = members.groupBy("segment").agg(F.count(F.lit(1)).alias("users"))
    return (names.join(counts, "segment", "left")
            .select("segment", F.coalesce("users", F.lit(0)).cast("bigint").alias("users")))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Print the size of each customer segment.")
    parser.add_argument("data_dir", help="folder holding t_order, t_loan and t_loan_sum")
    parser.add_argument("--rejects", help="folder to save order lines and loans the itemized segment skips")
    args = parser.parse_args(argv)
    from creditlens.session import build_session
    spark = build_session()
    for row in segment_sizes_job(spark, args.data_dir).collect():
        print(f"{row.segment}: {row.users} users")
    if args.rejects:
        lines, loans = itemized_rejects(_orders(spark, args.data_dir), read_table(spark, args.data_dir, "t_loan"))
        lines.write.mode("overwrite").parquet(f"{args.rejects}/t_order")
        loans.write.mode("overwrite").parquet(f"{args.rejects}/t_loan")
    return 0


if __name__ == "__main__":
    sys.exit(main())
