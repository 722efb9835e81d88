"""Reduce a table to one row per key.

Raw exports repeat keys.  The keyed load keeps the first row per key in input
order, and lookups that resolve by arrival keep the last.  DataFrames have no
arrival order, so the order is an explicit column (see
:func:`creditlens.sources.tables.input_order`); without one, ties are broken on
the remaining columns so that the result never depends on partitioning.

``min_by``/``max_by`` aggregate partially on the map side, so a key that holds
a large share of the rows costs one small partial row per task, not a hot
reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens import schemas
from creditlens.session import work_dir
from creditlens.sources.tables import INPUT_ORDER, read_table


# DuckDB: the users dimension, first row per uid in file order.
KEYED_USERS_SQL = """
  SELECT uid, age, sex, active_date, credit_limit
  FROM (SELECT *, row_number() OVER () AS _rn FROM t_user)
  QUALIFY row_number() OVER (PARTITION BY uid ORDER BY _rn) = 1"""


def _as_list(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def first_row_per_key(df: DataFrame, keys: str | Sequence[str],
                      order_by: str | None = INPUT_ORDER, last: bool = False) -> DataFrame:
    """One row per key: the row with the smallest (or, with ``last``, largest) ``order_by``.

    The ordering column is dropped from the result.  When ``order_by`` is None
    or absent, the remaining columns themselves decide, which is deterministic.
    """
    keys = _as_list(keys)
    values = [c for c in df.columns if c not in keys and c != order_by]
    row = F.struct(*[F.col(c) for c in values])
    if order_by and order_by in df.columns:
        pick = F.max_by(row, F.col(order_by)) if last else F.min_by(row, F.col(order_by))
    else:
        pick = F.max(row) if last else F.min(row)
    out = df.groupBy(*keys).agg(pick.alias("_row"))
    return out.select(*keys, *[F.col("_row")[c].alias(c) for c in values])


def keyed_users(raw_users: DataFrame) -> DataFrame:
    """The users dimension: the first raw row of each uid in input order."""
    return first_row_per_key(raw_users, "uid")


def read_keyed_users(spark: SparkSession, data_dir: str,
                     columns: Sequence[str] | None = None) -> DataFrame:
    """Read ``t_user`` and reduce it to its first row per uid.

    ``columns`` keeps only those user columns (uid is always kept), which
    prunes the scan.
    """
    wanted = ["uid", *[c for c in (columns or schemas.USER.fieldNames()) if c != "uid"]]
    raw = read_table(spark, data_dir, "t_user", wanted, with_input_order=True)
    return keyed_users(raw)


def stored_keyed_users(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The keyed users, written out and read back, for joins with single facts.

    A join right after the aggregation would reuse its partitioning, and Spark then leaves a user
    with very many facts to one task.  Joined from a table, such a user's facts are split.
    """
    path = work_dir(spark, "keyed_users")
    read_keyed_users(spark, data_dir, columns).write.parquet(path)
    return spark.read.parquet(path)
