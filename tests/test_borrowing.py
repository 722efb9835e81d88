"""Cohorts, spending around loans and training rows against DuckDB and on small rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from creditlens.plans import borrowing
from tests.oracle import assert_same_rows

JOBS = [(borrowing.borrower_cohorts_job, borrowing.BORROWER_COHORTS_SQL), (borrowing.spend_around_loans_job, borrowing.SPEND_AROUND_LOANS_SQL),
        (borrowing.loan_training_months_job, borrowing.LOAN_TRAINING_MONTHS_SQL)]
LOAN = "uid long, loan_time timestamp_ntz, loan_amount double"
ORDER = "uid long, buy_time date, price double, qty int, discount double"


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_jobs_match_sql(spark, request, which, job, sql):
    data = request.getfixturevalue(which)
    assert assert_same_rows(job(spark, data), sql, data) > 0


def test_cohorts_have_months_without_loans(spark):
    loans = spark.createDataFrame([(1, dt.datetime(2015, 12, 31, 23), None), (1, dt.datetime(2016, 3, 1), 5.0), (2, dt.datetime(2016, 3, 2), 7.0)], LOAN)
    found = sorted(map(tuple, borrowing.borrower_cohorts(loans).collect()))
    assert found == [("2015-12", "2015-12", 1, 1, 0.0, 1.0), ("2015-12", "2016-01", 1, 0, 0.0, 0.0), ("2015-12", "2016-02", 1, 0, 0.0, 0.0),
                     ("2015-12", "2016-03", 1, 1, 5.0, 1.0), ("2016-03", "2016-03", 1, 1, 7.0, 1.0)]
    assert borrowing.borrower_cohorts(loans.limit(0)).count() == 0


def test_spending_around_loans_of_any_day(spark):
    """A purchase a day and a loan at each place within a stretch of days, also before 1970."""
    first = dt.date(1969, 12, 1)
    orders = spark.createDataFrame([(1, first + dt.timedelta(days=i), float(i), 1, 0.0) for i in range(60)], ORDER)
    for at in range(25, 33):
        loan = spark.createDataFrame([(1, dt.datetime.combine(first + dt.timedelta(days=at), dt.time(12)), 1.0)], LOAN)
        found = {r.day_offset: (r.loans, r.buying, r.spent) for r in borrowing.spend_around_loans(loan, orders, days=3).collect()}
        assert found == {k: (1, 1, float(at + k)) for k in range(-3, 4)}
    assert borrowing.spend_around_loans(spark.createDataFrame([], LOAN), orders).count() == 0


def test_later_rows_change_the_label_only(spark, sf0001):
    tables = [borrowing.read_table(spark, sf0001, name) for name in ("t_user", "t_order", "t_loan", "t_click")]
    start = dt.date(2016, 10, 1)
    times = [None, "buy_time", "loan_time", "click_time"]
    earlier = [df if time is None else df.where(F.col(time).cast("date") < F.lit(start)) for df, time in zip(tables, times)]
    full, cut = (borrowing.loan_training_months(*rows, [start]).cache() for rows in (tables, earlier))
    known = lambda rows: rows.drop("borrowed_next").withColumns({c: F.round(c, 4) for c in ("spent_30d", "borrowed_30d")})
    assert not known(full).exceptAll(known(cut)).count()
    assert full.where("borrowed_next > 0").count() and not cut.where("borrowed_next > 0").count()
