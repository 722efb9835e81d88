"""Customer segments against their DuckDB oracles and small hand-made cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from creditlens.plans import segments
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_monthly_segments_match_oracle(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert assert_same_rows(segments.sql_segment_analysis(spark, data_dir),
                            segments.SQL_SEGMENT_ANALYSIS_SQL, data_dir) > 0


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_itemized_segments_match_oracle(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert assert_same_rows(segments.outspenders_itemized_job(spark, data_dir),
                            segments.OUTSPENDERS_ITEMIZED_SQL, data_dir) > 0
    assert assert_same_rows(segments.any_full_price_non_borrowers_job(spark, data_dir),
                            segments.ANY_FULL_PRICE_NON_BORROWERS_SQL, data_dir) > 0


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_segment_sizes_match_oracle(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert assert_same_rows(segments.segment_sizes_job(spark, data_dir),
                            segments.SEGMENT_SIZES_SQL, data_dir) == 4


def _small(spark):
    d = dt.date(2016, 11, 1)
    orders = spark.createDataFrame(
        [(1, d, 10.0, 2, 1.0), (1, d, None, 1, 5.0), (2, d, 3.0, 1, 0.0), (2, d, 4.0, 1, 1.0),
         (3, d, 5.0, 1, 0.0), (4, d, None, 1, 2.0), (5, d, 8.0, 1, 0.0), (9, d, 7.0, 1, 0.0),
         (6, d, 1.0, 1, 2.0), (6, d, 1.0, 1, -2.0), (8, d, 1.0, 1, None)],
        "uid bigint, buy_time date, price double, qty int, discount double")
    loans = spark.createDataFrame(
        [(1, dt.datetime(2016, 11, 1, 9), 10.0), (1, dt.datetime(2016, 11, 1, 18), 5.0),
         (5, dt.datetime(2016, 11, 1, 9), 2.0), (7, dt.datetime(2016, 11, 2), None)],
        "uid bigint, loan_time timestamp_ntz, loan_amount double")
    loan_sums = spark.createDataFrame([(1, "2016-11", 15.0), (5, "2016-11", 2.0)],
                                      "uid bigint, month string, loan_sum double")
    return orders, loans, loan_sums


def test_segments_on_small_cases(spark):
    orders, loans, loan_sums = _small(spark)
    monthly = {(r.segment, r.uid) for r in segments.monthly_segments(orders, loan_sums).collect()}
    # user 1 spends 19 against 15; user 5 borrows exactly 2; user 6's discounts cancel;
    # user 8's discounts are all NULL and do not qualify.
    assert monthly == {("outspenders_monthly", 1), ("never_discounted_non_borrowers", 3),
                       ("never_discounted_non_borrowers", 9), ("never_discounted_non_borrowers", 6)}
    itemized = {r.uid for r in segments.outspenders_itemized(orders, loans).collect()}
    assert itemized == {5}  # user 1 now spends 14 against 15
    full_price = {r.uid for r in segments.any_full_price_non_borrowers(orders, loans).collect()}
    assert full_price == {2, 3, 9}  # user 7 has a loan with a NULL amount, which still counts
    bad_lines, bad_loans = segments.itemized_rejects(orders, loans)
    assert bad_lines.count() == 1 and bad_loans.count() == 1


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_one_pass_segments_equal_the_separate_ones(spark, request, which):
    from creditlens.sources.tables import read_table
    data_dir = request.getfixturevalue(which)
    orders = read_table(spark, data_dir, "t_order", ["uid", "price", "qty", "discount"])
    loans = read_table(spark, data_dir, "t_loan")
    sums = read_table(spark, data_dir, "t_loan_sum")
    together = {(r.segment, r.uid) for r in segments.all_segments(orders, loans, sums).collect()}
    apart = {(r.segment, r.uid) for r in segments.monthly_segments(orders, sums).collect()}
    apart |= {("outspenders_itemized", r.uid) for r in segments.outspenders_itemized(orders, loans).collect()}
    apart |= {("any_full_price_non_borrowers", r.uid)
              for r in segments.any_full_price_non_borrowers(orders, loans).collect()}
    assert together == apart and together


def test_amounts_beyond_exact_money_count(spark):
    orders = spark.createDataFrame([(1, 1e18, 1, 0.0), (1, 2.0, 1, 0.0), (2, 5e17, 1_000_000_000, 0.0), (3, 3.0, 1, 1e19), (4, 5.0, 1, 0.0)],
                                   "uid long, price double, qty int, discount double")
    loans = spark.createDataFrame([(i, None, amount) for i, amount in ((1, 1e18), (2, 3e18), (3, 1.0), (4, 3.0))],
                                  "uid long, loan_time timestamp_ntz, loan_amount double")
    sums = loans.select("uid", F.col("loan_amount").alias("loan_sum"))
    # 1e18 + 2 is 1e18 as a DOUBLE.
    expected = {(name, uid) for name in (segments.OUTSPENDERS_MONTHLY, segments.OUTSPENDERS_ITEMIZED) for uid in (2, 4)}
    found = {tuple(r) for r in segments.all_segments(orders, loans, sums).collect()}
    assert found == expected
    assert {r.uid for r in segments.outspenders_monthly(orders, sums).collect()} == {2, 4}
    assert {r.uid for r in segments.outspenders_itemized(orders, loans).collect()} == {2, 4}
