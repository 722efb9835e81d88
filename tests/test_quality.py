"""Data-quality jobs and the user profile against DuckDB oracles."""

from __future__ import annotations

import pytest

from creditlens.plans import profiles, quality
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_orphans_match_oracle(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert assert_same_rows(quality.orphan_fact_users_job(spark, data_dir),
                            quality.ORPHAN_FACT_USERS_SQL, data_dir) == 4


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_conflicts_match_oracle(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert assert_same_rows(quality.conflicting_user_rows_job(spark, data_dir),
                            quality.CONFLICTING_USER_ROWS_SQL, data_dir) > 0


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_reconciliation_matches_oracle(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert assert_same_rows(quality.loan_sum_reconciliation_job(spark, data_dir),
                            quality.LOAN_SUM_RECONCILIATION_SQL, data_dir) > 0


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_profile_matches_oracle(spark, request, which, scratch):
    data_dir = request.getfixturevalue(which)
    assert assert_same_rows(profiles.user_credit_profile_job(spark, data_dir, out=f"{scratch}/p"),
                            profiles.USER_CREDIT_PROFILE_SQL, data_dir, rel=1e-7) > 0
