"""Reports and their DuckDB oracles, on a scale folder and on the odd-rows copy."""

from __future__ import annotations

import glob

import pytest

from creditlens.sinks.files import export_report_csv, read_report_csv

from creditlens.plans import reports
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_spend_by_age_day_matches_oracle(spark, request, which):
    data_dir = request.getfixturevalue(which)
    n = assert_same_rows(reports.spend_by_age_day_job(spark, data_dir), reports.SPEND_BY_AGE_DAY_SQL, data_dir)
    assert n > 0


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_loans_by_sex_time_matches_oracle(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert assert_same_rows(reports.loans_by_sex_time_job(spark, data_dir),
                            reports.LOANS_BY_SEX_TIME_SQL, data_dir) > 0


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_loans_by_sex_day_matches_oracle(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert assert_same_rows(reports.loans_by_sex_day_job(spark, data_dir),
                            reports.LOANS_BY_SEX_DAY_SQL, data_dir) > 0


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_monthly_spend_loan_by_age_matches_oracle(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert assert_same_rows(reports.monthly_spend_loan_by_age_job(spark, data_dir),
                            reports.MONTHLY_SPEND_LOAN_BY_AGE_SQL, data_dir) > 0


def test_day_report_is_time_report_rolled_up(spark, sf0001):
    from pyspark.sql import functions as F
    by_time = reports.loans_by_sex_time_job(spark, sf0001)
    rolled = (by_time.groupBy("sex", F.to_date("loan_time").alias("loan_date"))
              .agg(F.sum("total_loan").alias("total_loan")))
    by_day = reports.loans_by_sex_day_job(spark, sf0001)
    a = {(r.sex, r.loan_date): r.total_loan for r in rolled.collect()}
    b = {(r.sex, r.loan_date): r.total_loan for r in by_day.collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert (a[k] is None and b[k] is None) or abs(a[k] - b[k]) < 1e-6 * max(1, abs(b[k]))


def test_saved_report_is_sorted_headerless_quoted_csv(spark, sf0001, scratch):
    out = f"{scratch}/spend_report"
    saved = reports.age_day_spend_report(spark, sf0001, out=out).collect()
    expected = reports.spend_by_age_day_job(spark, sf0001).collect()
    assert [tuple(r) for r in saved] == [tuple(r) for r in expected]
    lines = []
    for part in sorted(glob.glob(f"{out}/part-*.csv")):
        with open(part, encoding="utf-8") as fh:
            lines.extend(fh.read().splitlines())
    assert len(lines) == len(expected)
    assert all(line.startswith('"') for line in lines)
    assert not lines[0].startswith('"age"')
    first_age = lines[0].split(",")[0].strip('"')
    assert first_age == str(expected[0].age)


def test_reports_ignore_partitioning(spark, sf001):
    from creditlens.operators.keyed import read_keyed_users
    from creditlens.sources.tables import read_table
    orders = read_table(spark, sf001, "t_order", ["uid", "buy_time", "price", "qty", "discount"])
    users = read_keyed_users(spark, sf001, ["age"])
    one = {(r.age, r.buy_time): r.total_price for r in reports.spend_by_age_day(orders, users).collect()}
    other = {(r.age, r.buy_time): r.total_price
             for r in reports.spend_by_age_day(orders.repartition(13), users.repartition(5)).collect()}
    assert one.keys() == other.keys()
    for k in one:
        assert (one[k] is None and other[k] is None) or abs(one[k] - other[k]) <= 1e-6 * max(1.0, abs(one[k]))


def test_first_row_per_uid_ignores_partitioning(spark, odd_dir):
    from creditlens.operators.keyed import keyed_users
    from creditlens.sources.tables import read_table
    raw = read_table(spark, odd_dir, "t_user", with_input_order=True)
    a = keyed_users(raw)
    b = keyed_users(raw.repartition(11, "sex"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_saved_report_keeps_null_and_empty_text_apart(spark, scratch):
    report = spark.createDataFrame([(None, 1.0), ("", 2.0), ("01", None)], "sex string, amount double")
    back = read_report_csv(spark, export_report_csv(report, f"{scratch}/r"), report.schema)
    assert {tuple(r) for r in back.collect()} == {(None, 1.0), ("", 2.0), ("01", None)}
