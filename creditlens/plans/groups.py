"""Customers of like shopping, borrowing and clicking."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.plans.borrowing import user_facts
from creditlens.session import work_dir
from creditlens.sources.tables import read_table

MEASURES = ["spent", "borrowed", "clicks"]


def customer_measures(users: DataFrame, orders: DataFrame, loans: DataFrame, clicks: DataFrame) -> DataFrame:
    """(uid, spent, borrowed, clicks) for every user, 0 where nothing is known."""
    total = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("amount"))), F.lit(0.0))
    return user_facts(users, orders, loans, clicks).groupBy("uid").agg(
        F.count_if(F.col("kind") == "user").alias("known"), total("order").alias("spent"), total("loan").alias("borrowed"),
        F.count_if(F.col("kind") == "click").alias("clicks")).where("known > 0").drop("known")


def customer_groups(measures: DataFrame, groups: int = 5, seeds: int = 3) -> DataFrame:
    """``measures`` with ``group_id``, from 0: k-means over the logarithms of the measures, each scaled alike.

    The best of several starts counts.  ``measures`` is read many times, so pass a stored table.  If there are no
    more different users than groups, each of these is a group.
    """
    names = [f"log_{c}" for c in MEASURES]
    logs = measures.select("*", *(F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))).alias(f"log_{c}") for c in MEASURES))
    different = logs.select(*names).distinct()
    if different.limit(groups + 1).count() <= groups:
        number = F.row_number().over(Window.orderBy(*names)) - 1
        return logs.join(different.withColumn("group_id", number), names).select(*measures.columns, "group_id")
    vectors = VectorAssembler(inputCols=names, outputCol="logs").transform(logs)
    scaled = StandardScaler(inputCol="logs", outputCol="features", withMean=True).fit(vectors).transform(vectors)
    models = [KMeans(k=groups, seed=seed, initSteps=5, maxIter=200, tol=1e-6, predictionCol="group_id").fit(scaled) for seed in range(1, seeds + 1)]
    best = min(models, key=lambda model: model.summary.trainingCost)
    return best.transform(scaled).select(*measures.columns, "group_id")


def group_report(grouped: DataFrame) -> DataFrame:
    """Each group's size and mean measures."""
    return grouped.groupBy("group_id").agg(F.count("*").alias("users"), *(F.avg(c).alias(f"mean_{c}") for c in MEASURES)).orderBy("group_id")


def customer_groups_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Group all users, write the groups' sizes and means to the table ``report`` in ``out``, and return the users."""
    out = out or work_dir(spark, "customer_groups")
    customer_measures(read_table(spark, data_dir, "t_user", ["uid"]),
                      read_table(spark, data_dir, "t_order", ["uid", "buy_time", "price", "qty", "discount"]),
                      read_table(spark, data_dir, "t_loan", ["uid", "loan_time", "loan_amount"]),
                      read_table(spark, data_dir, "t_click", ["uid", "click_time"])).write.mode("overwrite").parquet(f"{out}/measures")
    customer_groups(spark.read.parquet(f"{out}/measures")).write.mode("overwrite").parquet(f"{out}/users")
    grouped = spark.read.parquet(f"{out}/users")
    group_report(grouped).write.mode("overwrite").parquet(f"{out}/report")
    return grouped
