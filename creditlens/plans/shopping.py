"""What is bought together, and how shopping, borrowing and clicking develop from day to day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.functions.amounts import net_amount
from creditlens.session import work_dir
from creditlens.sources.tables import read_table

# Pairs of categories by the buyer-days that have both.
CATEGORIES_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT uid, buy_time, cate_id FROM t_order WHERE cate_id IS NOT NULL),
n AS (SELECT count(*) AS n FROM (SELECT DISTINCT uid, buy_time FROM b)),
c AS (SELECT cate_id, count(*) AS n FROM b GROUP BY 1),
p AS (SELECT x.cate_id AS cate_a, y.cate_id AS cate_b, count(*) AS baskets
      FROM b x JOIN b y ON x.uid = y.uid AND x.buy_time = y.buy_time AND x.cate_id < y.cate_id GROUP BY 1, 2)
SELECT cate_a, cate_b, baskets, baskets * n.n / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM p JOIN c a ON a.cate_id = cate_a JOIN c b ON b.cate_id = cate_b, n
"""

# Key figures of every calendar day.
DAILY_OVERVIEW_SQL = """
WITH o AS (SELECT CAST(buy_time AS DATE) AS day, count(*) AS order_lines, count(DISTINCT uid) AS buyers,
                  sum(price * qty - discount) AS spent FROM t_order GROUP BY 1),
l AS (SELECT CAST(loan_time AS DATE) AS day, count(*) AS loans, count(DISTINCT uid) AS borrowers, sum(loan_amount) AS borrowed FROM t_loan GROUP BY 1),
c AS (SELECT CAST(click_time AS DATE) AS day, count(*) AS clicks, count(DISTINCT uid) AS visitors FROM t_click GROUP BY 1),
d AS (SELECT day FROM o UNION SELECT day FROM l UNION SELECT day FROM c),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d)
SELECT day, coalesce(order_lines, 0) AS order_lines, coalesce(buyers, 0) AS buyers, coalesce(spent, 0) AS spent,
       coalesce(loans, 0) AS loans, coalesce(borrowers, 0) AS borrowers, coalesce(borrowed, 0) AS borrowed,
       avg(coalesce(borrowed, 0)) OVER (ORDER BY day ROWS 6 PRECEDING) AS borrowed_7d,
       coalesce(clicks, 0) AS clicks, coalesce(visitors, 0) AS visitors
FROM days LEFT JOIN o USING (day) LEFT JOIN l USING (day) LEFT JOIN c USING (day)
"""


def categories_bought_together(orders: DataFrame) -> DataFrame:
    """(cate_a, cate_b, baskets, lift) for categories that one buyer bought on one day.

    Baskets with the same categories are counted first, so pairs are formed once for each kind of basket.
    ``lift`` is how much oftener both are bought together than if neither depended on the other.
    """
    kinds = (orders.where("cate_id is not null").groupBy("uid", "buy_time").agg(F.sort_array(F.collect_set("cate_id")).alias("basket"))
             .groupBy("basket").agg(F.count("*").alias("n")))
    single = kinds.select("n", F.explode("basket").alias("cate")).groupBy("cate").agg(F.sum("n").alias("of_it"))
    first = kinds.select("n", "basket", F.posexplode("basket").alias("i", "cate_a"))
    pairs = (first.select("n", "cate_a", F.explode(F.slice("basket", F.col("i") + 2, F.size("basket"))).alias("cate_b"))
             .groupBy("cate_a", "cate_b").agg(F.sum("n").alias("baskets")))
    side = lambda name: single.select(F.col("cate").alias(f"cate_{name}"), F.col("of_it").alias(name))
    all_baskets = kinds.agg(F.sum("n").alias("n"))
    return pairs.join(side("a"), "cate_a").join(side("b"), "cate_b").join(F.broadcast(all_baskets)).select(
        "cate_a", "cate_b", "baskets", (F.col("baskets") * F.col("n") / (F.col("a").cast("double") * F.col("b"))).alias("lift"))


def daily_overview(orders: DataFrame, loans: DataFrame, clicks: DataFrame) -> DataFrame:
    """Key figures of every day from the first to the last in any table, days without rows included.

    ``borrowed_7d`` is the mean over the day and the six before it.  Facts are counted in one aggregation
    by day and kind; the windows and the calendar hold one row per day.
    """
    shaped = lambda df, kind, time, amount: df.select(F.lit(kind).alias("kind"), F.col(time).cast("date").alias("day"), "uid", amount.alias("amount"))
    facts = (shaped(orders, "order", "buy_time", net_amount())
             .unionByName(shaped(loans, "loan", "loan_time", F.col("loan_amount")))
             .unionByName(shaped(clicks, "click", "click_time", F.lit(None).cast("double"))))
    counted = facts.groupBy("day", "kind").agg(F.count("*").alias("n"), F.count_distinct("uid").alias("users"), F.sum("amount").alias("amount"))
    columns = {"order_lines": ("order", "n"), "buyers": ("order", "users"), "spent": ("order", "amount"), "loans": ("loan", "n"),
               "borrowers": ("loan", "users"), "borrowed": ("loan", "amount"), "clicks": ("click", "n"), "visitors": ("click", "users")}
    per_day = counted.groupBy("day").agg(*(F.max(F.when(F.col("kind") == kind, F.col(c))).alias(name) for name, (kind, c) in columns.items()))
    # The days up to the next one with rows are added with nothing in them.
    until = per_day.withColumn("next", F.coalesce(F.lead("day").over(Window.orderBy("day")), F.date_add("day", 1)))
    each = until.withColumn("date", F.explode(F.sequence("day", F.date_sub("next", 1))))
    own = F.col("date") == F.col("day")
    filled = each.select(F.col("date").alias("day"), *(F.coalesce(F.when(own, F.col(name)), F.lit(0)).alias(name) for name in columns))
    week = F.avg("borrowed").over(Window.orderBy("day").rowsBetween(-6, 0))
    return filled.withColumn("borrowed_7d", week).select(
        "day", "order_lines", "buyers", "spent", "loans", "borrowers", "borrowed", "borrowed_7d", "clicks", "visitors")


def categories_bought_together_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories_bought_together(read_table(spark, data_dir, "t_order", ["uid", "buy_time", "cate_id"]))


def daily_overview_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the overview table and return it."""
    out = out or work_dir(spark, "daily_overview")
    daily_overview(read_table(spark, data_dir, "t_order", ["uid", "buy_time", "price", "qty", "discount"]),
                   read_table(spark, data_dir, "t_loan", ["uid", "loan_time", "loan_amount"]),
                   read_table(spark, data_dir, "t_click", ["uid", "click_time"])).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
