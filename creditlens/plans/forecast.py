"""Loan-demand forecast: predict each user's November borrowing from August to
October behaviour.

Features come only from rows dated before the cut-off (orders, loans, clicks)
and from the user's first ``t_user`` row; the supplied monthly totals are the
label and nothing else.  The facts are unioned and hash-aggregated by uid once,
then joined to the keyed users.  A gradient-boosted tree model from Spark ML
is fitted on ``ln(1 + label)`` for the training users; users with
``uid % holdout_mod == 0`` are held out and scored against a constant baseline
(the training users' mean of ``ln(1 + label)``).
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions.amounts import net_amount
from creditlens.operators.keyed import keyed_users
from creditlens.session import work_dir
from creditlens.sources.tables import read_table

log = logging.getLogger(__name__)

CUTOFF = "2016-11-01"
FEATURES = ["age", "sex_code", "credit_limit", "order_lines", "log_spent", "loans", "log_borrowed",
            "log_borrowed_oct", "loans_oct", "clicks", "log_max_loan", "plannum_avg"]


@dataclass
class ForecastReport:
    holdout_rmse: float
    baseline_rmse: float
    model_path: str


def user_features(users_raw: DataFrame, orders: DataFrame, loans: DataFrame, clicks: DataFrame,
                  loan_sums: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """One row per user in ``users_raw``: features from before ``cutoff`` and the label."""
    cut_date = F.lit(cutoff).cast("date")
    cut_time = F.lit(cutoff).cast("timestamp_ntz")
    oct_start = F.add_months(cut_date, -1).cast("timestamp_ntz")
    null_d, null_i = F.lit(None).cast("double"), F.lit(None).cast("int")

    def shaped(df, **cols):
        names = ["uid", "is_order", "spent", "is_loan", "amount", "oct_amount",
                 "is_oct_loan", "plannum", "is_click", "label"]
        defaults = {"is_order": null_i, "spent": null_d, "is_loan": null_i, "amount": null_d,
                    "oct_amount": null_d, "is_oct_loan": null_i, "plannum": null_i, "is_click": null_i,
                    "label": null_d}
        return df.select(*[cols.get(n, defaults.get(n, F.col("uid"))).alias(n) for n in names])

    one = F.lit(1)
    in_oct = F.col("loan_time") >= oct_start
    rows = (
        shaped(orders.filter(F.col("buy_time") < cut_date), is_order=one, spent=net_amount())
        .unionByName(shaped(loans.filter(F.col("loan_time") < cut_time), is_loan=one,
                            amount=F.col("loan_amount"),
                            oct_amount=F.when(in_oct, F.col("loan_amount")),
                            is_oct_loan=F.when(in_oct, one), plannum=F.col("plannum")))
        .unionByName(shaped(clicks.filter(F.col("click_time") < cut_time), is_click=one))
        .unionByName(shaped(loan_sums, label=F.col("loan_sum")))
    )
    facts = rows.groupBy("uid").agg(
        F.count("is_order").alias("order_lines"), F.sum("spent").alias("spent"),
        F.count("is_loan").alias("loans"), F.sum("amount").alias("borrowed"),
        F.max("amount").alias("max_loan"), F.sum("oct_amount").alias("borrowed_oct"),
        F.count("is_oct_loan").alias("loans_oct"), F.avg("plannum").alias("plannum_avg"),
        F.count("is_click").alias("clicks"), F.sum("label").alias("label"))

    def log1p0(c):
        return F.log1p(F.greatest(F.coalesce(F.col(c), F.lit(0.0)), F.lit(0.0)))

    sex = F.trim("sex")
    counts = ["order_lines", "loans", "loans_oct", "clicks"]
    return keyed_users(users_raw).join(facts, "uid", "left").fillna(0, counts).select(
        "uid",
        F.coalesce("age", F.lit(0)).cast("double").alias("age"),
        F.when(sex.isin("1", "01"), 1.0).when(sex.isin("2", "02"), 2.0).otherwise(0.0).alias("sex_code"),
        F.coalesce("credit_limit", F.lit(0.0)).alias("credit_limit"),
        F.col("order_lines").cast("double").alias("order_lines"),
        log1p0("spent").alias("log_spent"),
        F.col("loans").cast("double").alias("loans"),
        log1p0("borrowed").alias("log_borrowed"),
        log1p0("borrowed_oct").alias("log_borrowed_oct"),
        F.col("loans_oct").cast("double").alias("loans_oct"),
        F.col("clicks").cast("double").alias("clicks"),
        log1p0("max_loan").alias("log_max_loan"),
        F.coalesce("plannum_avg", F.lit(0.0)).alias("plannum_avg"),
        F.coalesce("label", F.lit(0.0)).alias("label"),
        F.log1p(F.greatest(F.coalesce("label", F.lit(0.0)), F.lit(0.0))).alias("log_label"))


def fit_and_predict(features: DataFrame, model_path: str, holdout_mod: int = 5,
                    seed: int = 7) -> tuple[DataFrame, ForecastReport]:
    """Fit on users with ``uid % holdout_mod != 0``, predict everyone, and score the held-out users."""
    held_out = (F.col("uid") % holdout_mod) == 0
    train = features.filter(~held_out)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="log_label", predictionCol="log_pred",
                     maxDepth=3, maxIter=40, stepSize=0.1, subsamplingRate=0.8,
                     minInstancesPerNode=5, seed=seed),
    ])
    model = pipeline.fit(train)
    model.write().overwrite().save(model_path)
    scored = PipelineModel.load(model_path).transform(features).select(
        "uid", "log_label", F.greatest(F.col("log_pred"), F.lit(0.0)).alias("log_pred"), held_out.alias("held_out"))
    mean_log = train.agg(F.avg("log_label")).first()[0]
    errors = scored.filter("held_out").agg(
        F.sqrt(F.avg((F.col("log_pred") - F.col("log_label")) ** 2)).alias("model"),
        F.sqrt(F.avg((F.lit(mean_log) - F.col("log_label")) ** 2)).alias("baseline")).first()
    report = ForecastReport(float(errors.model), float(errors.baseline), model_path)
    predictions = scored.select("uid", F.expm1("log_pred").alias("predicted"))
    return predictions, report


def loan_demand_forecast(spark: SparkSession, data_dir: str, model_path: str | None = None,
                         holdout_mod: int = 5) -> DataFrame:
    """(uid, predicted) for every user; logs the held-out and baseline errors."""
    model_path = model_path or work_dir(spark, "loan_demand_model")
    features = user_features(
        read_table(spark, data_dir, "t_user", ["uid", "age", "sex", "credit_limit"], with_input_order=True),
        read_table(spark, data_dir, "t_order", ["uid", "buy_time", "price", "qty", "discount"]),
        read_table(spark, data_dir, "t_loan", ["uid", "loan_time", "loan_amount", "plannum"]),
        read_table(spark, data_dir, "t_click", ["uid", "click_time"]),
        read_table(spark, data_dir, "t_loan_sum", ["uid", "loan_sum"]),
    ).checkpoint()
    predictions, report = fit_and_predict(features, model_path, holdout_mod)
    log.info("loan demand: held-out RMSE %.4f, baseline %.4f, model at %s",
             report.holdout_rmse, report.baseline_rmse, report.model_path)
    return predictions
