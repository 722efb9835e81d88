"""Loan-demand forecast: held-out accuracy against the constant baseline and leakage guards."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from creditlens.plans import forecast
from creditlens.sources.tables import read_table


def _features(spark, data_dir):
    return forecast.user_features(
        read_table(spark, data_dir, "t_user", ["uid", "age", "sex", "credit_limit"], with_input_order=True),
        read_table(spark, data_dir, "t_order", ["uid", "buy_time", "price", "qty", "discount"]),
        read_table(spark, data_dir, "t_loan", ["uid", "loan_time", "loan_amount", "plannum"]),
        read_table(spark, data_dir, "t_click", ["uid", "click_time"]),
        read_table(spark, data_dir, "t_loan_sum", ["uid", "loan_sum"]))


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_held_out_error_beats_baseline(spark, request, which, scratch):
    data_dir = request.getfixturevalue(which)
    feats = _features(spark, data_dir).checkpoint()
    predictions, report = forecast.fit_and_predict(feats, f"{scratch}/model")
    assert report.holdout_rmse <= 0.9 * report.baseline_rmse
    users = read_table(spark, data_dir, "t_user", ["uid"]).distinct()
    assert predictions.count() == users.count()
    assert predictions.filter(F.col("predicted").isNull() | (F.col("predicted") < 0)).count() == 0


def test_features_ignore_november_rows(spark):
    # Made-up rows: user 1 borrows in October and November; only October may count.
    users = spark.createDataFrame([(1, 25, "01", 100.0, ("f", 0))],
                                  "uid bigint, age int, sex string, credit_limit double, "
                                  "_input_order struct<file:string,row:bigint>")
    orders = spark.createDataFrame([(1, dt.date(2016, 11, 2), 5.0, 1, 0.0)],
                                   "uid bigint, buy_time date, price double, qty int, discount double")
    loans = spark.createDataFrame([(1, dt.datetime(2016, 10, 5), 10.0, 3), (1, dt.datetime(2016, 11, 5), 99.0, 1)],
                                  "uid bigint, loan_time timestamp_ntz, loan_amount double, plannum int")
    clicks = spark.createDataFrame([(1, dt.datetime(2016, 11, 1))], "uid bigint, click_time timestamp_ntz")
    sums = spark.createDataFrame([(1, 99.0)], "uid bigint, loan_sum double")
    row = forecast.user_features(users, orders, loans, clicks, sums).first()
    assert row.order_lines == 0 and row.clicks == 0 and row.loans == 1 and row.loans_oct == 1
    assert abs(row.log_borrowed - __import__("math").log1p(10.0)) < 1e-9
    assert row.label == 99.0
