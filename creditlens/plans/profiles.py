"""One row per user across all five raw tables, for credit-demand analysis.

The four fact tables are projected onto one narrow shape, unioned and hash-aggregated
by uid once, with partial aggregation before the shuffle.  The keyed users join the
result, whose partitioning they share.  Their first row is picked apart from the facts,
because picking rows needs a sort, and a sort of all facts would cost far more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.functions.amounts import net_amount
from creditlens.operators.keyed import KEYED_USERS_SQL, keyed_users
from creditlens.session import work_dir
from creditlens.sources.tables import read_table

# One row per uid in any table: attributes, activity counts and sums.
USER_CREDIT_PROFILE_SQL = f"""
WITH users AS ({KEYED_USERS_SQL}),
ids AS (SELECT uid FROM t_user UNION SELECT uid FROM t_order UNION SELECT uid FROM t_loan
        UNION SELECT uid FROM t_click UNION SELECT uid FROM t_loan_sum),
o AS (SELECT uid, count(*) AS order_lines, CAST(sum(price * qty - discount) AS DOUBLE) AS spent
      FROM t_order GROUP BY uid),
l AS (SELECT uid, count(*) AS loans, CAST(sum(loan_amount) AS DOUBLE) AS borrowed FROM t_loan GROUP BY uid),
c AS (SELECT uid, count(*) AS clicks FROM t_click GROUP BY uid),
s AS (SELECT uid, CAST(sum(loan_sum) AS DOUBLE) AS supplied_loan_sum FROM t_loan_sum GROUP BY uid)
SELECT ids.uid, users.age, users.sex, users.credit_limit,
       coalesce(o.order_lines, 0) AS order_lines, o.spent,
       coalesce(l.loans, 0) AS loans, l.borrowed,
       coalesce(c.clicks, 0) AS clicks, s.supplied_loan_sum
FROM ids LEFT JOIN users USING (uid) LEFT JOIN o USING (uid) LEFT JOIN l USING (uid)
LEFT JOIN c USING (uid) LEFT JOIN s USING (uid)
"""

_SHAPE = T.StructType([
    T.StructField("uid", T.LongType()),
    T.StructField("is_order", T.IntegerType()),
    T.StructField("spent", T.DoubleType()),
    T.StructField("is_loan", T.IntegerType()),
    T.StructField("borrowed", T.DoubleType()),
    T.StructField("is_click", T.IntegerType()),
    T.StructField("supplied", T.DoubleType()),
])


def _shaped(df: DataFrame, **cols) -> DataFrame:
    """Project ``df`` onto the common profile shape, NULL where not given."""
    return df.select(*[(cols[f.name] if f.name in cols else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in _SHAPE.fields])


def user_credit_profile(users_raw: DataFrame, orders: DataFrame, loans: DataFrame,
                        clicks: DataFrame, loan_sums: DataFrame) -> DataFrame:
    """Profile per uid found in any table.  ``users_raw`` must carry ``_input_order``."""
    one = F.lit(1)
    rows = (
        _shaped(orders, uid=F.col("uid"), is_order=one, spent=net_amount())
        .unionByName(_shaped(loans, uid=F.col("uid"), is_loan=one, borrowed=F.col("loan_amount")))
        .unionByName(_shaped(clicks, uid=F.col("uid"), is_click=one))
        .unionByName(_shaped(loan_sums, uid=F.col("uid"), supplied=F.col("loan_sum")))
    )
    facts = rows.groupBy("uid").agg(
        F.count("is_order").alias("order_lines"),
        F.sum("spent").alias("spent"),
        F.count("is_loan").alias("loans"),
        F.sum("borrowed").alias("borrowed"),
        F.count("is_click").alias("clicks"),
        F.sum("supplied").alias("supplied_loan_sum"),
    )
    number = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return keyed_users(users_raw).join(facts, "uid", "full").select(
        "uid", "age", "sex", "credit_limit",
        number("order_lines"), "spent", number("loans"), "borrowed", number("clicks"), "supplied_loan_sum")


def read_profile_inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "users_raw": read_table(spark, data_dir, "t_user", ["uid", "age", "sex", "credit_limit"],
                                with_input_order=True),
        "orders": read_table(spark, data_dir, "t_order", ["uid", "price", "qty", "discount"]),
        "loans": read_table(spark, data_dir, "t_loan", ["uid", "loan_amount"]),
        "clicks": read_table(spark, data_dir, "t_click", ["uid"]),
        "loan_sums": read_table(spark, data_dir, "t_loan_sum", ["uid", "loan_sum"]),
    }


def user_credit_profile_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Build the profile, save it as a Parquet table, and return the saved rows."""
    out = out or work_dir(spark, "user_credit_profile")
    user_credit_profile(**read_profile_inputs(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
