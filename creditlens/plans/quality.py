"""Data-quality checks over the raw tables.

* fact rows whose uid has no user row,
* users whose raw rows disagree (which the keyed load settles by keeping the first),
* supplied monthly loan totals that disagree with the loans themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions.amounts import as_double, money, round_cents, total
from creditlens.sources.tables import read_table

FACT_TABLES = ["t_order", "t_loan", "t_click", "t_loan_sum"]

# Rows and distinct users of each fact table whose uid is not in t_user.
ORPHAN_FACT_USERS_SQL = """
WITH facts AS (
  SELECT 't_order' AS table_name, uid FROM t_order
  UNION ALL SELECT 't_loan', uid FROM t_loan
  UNION ALL SELECT 't_click', uid FROM t_click
  UNION ALL SELECT 't_loan_sum', uid FROM t_loan_sum),
names AS (SELECT * FROM (VALUES ('t_order'), ('t_loan'), ('t_click'), ('t_loan_sum')) t(table_name)),
orphans AS (SELECT * FROM facts WHERE uid NOT IN (SELECT uid FROM t_user))
SELECT names.table_name, count(orphans.uid) AS orphan_rows, count(DISTINCT orphans.uid) AS orphan_users
FROM names LEFT JOIN orphans USING (table_name) GROUP BY names.table_name
"""

# Users with at least two different raw rows.
CONFLICTING_USER_ROWS_SQL = """
WITH versions AS (
  SELECT uid, age, sex, active_date, credit_limit, count(*) AS n
  FROM t_user GROUP BY ALL)
SELECT uid, count(*) AS versions, sum(n) AS total_rows
FROM versions GROUP BY uid HAVING count(*) >= 2
"""

# Users whose supplied November total differs, to the cent, from their November loans.
LOAN_SUM_RECONCILIATION_SQL = """
WITH s AS (
  SELECT uid, sum(CAST(loan_sum AS DECIMAL(20,8))) AS supplied, count(*) AS supplied_rows
  FROM t_loan_sum GROUP BY uid),
c AS (
  SELECT uid, sum(CAST(loan_amount AS DECIMAL(20,8))) AS computed
  FROM t_loan WHERE loan_time >= TIMESTAMP '2016-11-01' AND loan_time < TIMESTAMP '2016-12-01'
  GROUP BY uid)
SELECT uid, CAST(s.supplied AS DOUBLE) AS supplied, CAST(c.computed AS DOUBLE) AS computed,
       coalesce(s.supplied_rows, 0) AS supplied_rows
FROM s FULL OUTER JOIN c USING (uid)
WHERE round(s.supplied, 2) IS DISTINCT FROM round(c.computed, 2)
"""


def orphan_fact_users(users: DataFrame, facts: dict[str, DataFrame]) -> DataFrame:
    """(table_name, orphan_rows, orphan_users) for each fact table, 0 when none.

    Facts are first counted per (table, uid), a partial aggregation, so only
    one small row per uid and table meets the anti join against the users.
    """
    spark = users.sparkSession
    per_uid = None
    for name, df in facts.items():
        counted = df.groupBy("uid").agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("table_name"), "uid", "n")
        per_uid = counted if per_uid is None else per_uid.unionByName(counted)
    orphans = per_uid.join(users.select("uid").distinct(), "uid", "left_anti")
    totals = orphans.groupBy("table_name").agg(F.sum("n").alias("orphan_rows"),
                                               F.count("uid").alias("orphan_users"))
    names = spark.createDataFrame([(n,) for n in facts], "table_name string")
    return names.join(totals, "table_name", "left").select(
        "table_name",
        F.coalesce("orphan_rows", F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.coalesce("orphan_users", F.lit(0)).cast("bigint").alias("orphan_users"))


def conflicting_user_rows(users_raw: DataFrame) -> DataFrame:
    """(uid, versions, total_rows) for uids with at least two different rows.

    Rows are the same when all columns are equal, NULL equal to NULL; grouping
    on all columns gives exactly that.  Exact repeats alone do not make a conflict.
    """
    columns = [c for c in users_raw.columns if not c.startswith("_")]
    versions = users_raw.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    return (versions.groupBy("uid")
            .agg(F.count(F.lit(1)).alias("versions"), F.sum("n").alias("total_rows"))
            .filter(F.col("versions") >= 2))


def loan_sum_reconciliation(loan_sums: DataFrame, loans: DataFrame,
                            month_start: str = "2016-11-01", month_end: str = "2016-12-01") -> DataFrame:
    """Uids whose supplied total (all rows, any month) and computed total (loans
    dated in the month) differ once each is rounded to cents.

    Both sums are exact DECIMAL, so rounding sees the true sum.  A NULL differs
    from any number.
    """
    supplied = loan_sums.groupBy("uid").agg(total(money("loan_sum")).alias("supplied"),
                                            F.count(F.lit(1)).alias("supplied_rows"))
    in_month = ((F.col("loan_time") >= F.lit(month_start).cast("timestamp_ntz"))
                & (F.col("loan_time") < F.lit(month_end).cast("timestamp_ntz")))
    computed = (loans.filter(in_month).groupBy("uid")
                .agg(total(money("loan_amount")).alias("computed")))
    both = supplied.join(computed, "uid", "full")
    large = F.coalesce(F.col("supplied.large"), F.col("computed.large")).isNotNull()
    differs = F.when(large, ~as_double("supplied").eqNullSafe(as_double("computed"))).otherwise(
        ~round_cents("supplied.exact").eqNullSafe(round_cents("computed.exact")))
    return both.filter(differs).select(
        "uid", as_double("supplied").alias("supplied"),
        as_double("computed").alias("computed"),
        F.coalesce("supplied_rows", F.lit(0)).cast("bigint").alias("supplied_rows"))


def orphan_fact_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orphan_fact_users(read_table(spark, data_dir, "t_user", ["uid"]),
                             {name: read_table(spark, data_dir, name, ["uid"]) for name in FACT_TABLES})


def conflicting_user_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return conflicting_user_rows(read_table(spark, data_dir, "t_user"))


def loan_sum_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return loan_sum_reconciliation(read_table(spark, data_dir, "t_loan_sum", ["uid", "loan_sum"]),
                                   read_table(spark, data_dir, "t_loan", ["uid", "loan_time", "loan_amount"]))
