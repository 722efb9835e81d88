"""Loading and serving the warehouse tables.

* a keyed users table (first row per uid wins, later duplicates skipped),
  kept as a keyed table that later loads only add new uids to;
* parallel copies of it to headerless delimited files;
* landing the five raw tables as typed Parquet and registering them, or
  registering external tables over landed text folders;
* scans by table name, SQL over named tables, the uid-to-age lookup and a
  ten-row preview.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens import schemas
from creditlens.operators.keyed import keyed_users, read_keyed_users
from creditlens.session import work_dir
from creditlens.sinks import keyed_table
from creditlens.sinks.files import read_delimited, write_delimited
from creditlens.sources import catalog
from creditlens.sources.tables import INPUT_ORDER, read_table

log = logging.getLogger(__name__)

USER_COLUMNS = schemas.USER.fieldNames()


def import_users_keyed(raw_users: DataFrame, dest: str) -> tuple[DataFrame, int]:
    """Load raw users into the keyed table at ``dest``.

    Each uid keeps its first row in input order; uids the table already holds
    are skipped, as are later rows of a uid.  Returns the table after the load
    and the number of rows it held before.
    """
    spark = raw_users.sparkSession
    versions = keyed_table.committed_versions(spark, dest)
    first_rows = keyed_users(raw_users).select(*USER_COLUMNS)
    if versions:
        loaded = keyed_table.read_version(spark, dest, versions[-1])
        held_before = loaded.count()
        table = loaded.unionByName(first_rows.join(loaded.select("uid"), "uid", "left_anti"))
    else:
        held_before = 0
        table = first_rows
    version = (versions[-1] + 1) if versions else 1
    keyed_table.commit(table, dest, version)
    return keyed_table.read_version(spark, dest, version), held_before


def import_users_keyed_job(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Load ``t_user`` into a keyed users table, log rows read and skipped, and return the table."""
    dest = dest or work_dir(spark, "users_keyed")
    raw = read_table(spark, data_dir, "t_user", with_input_order=True)
    table, held_before = import_users_keyed(raw, dest)
    rows_read = raw.count()
    inserted = table.count() - held_before
    log.info("users: %d rows read, %d inserted, %d skipped", rows_read, inserted, rows_read - inserted)
    return table


def copy_users_to_files(users: DataFrame, dest: str, splits: int = 4) -> DataFrame:
    """Copy the keyed users in ``splits`` uid ranges to headerless comma-delimited
    files in one folder, and return the rows read back."""
    write_delimited(users.repartitionByRange(splits, "uid"), dest)
    return read_delimited(users.sparkSession, dest, schemas.USER)


def copy_users_to_files_job(spark: SparkSession, data_dir: str, dest: str | None = None,
                            splits: int = 4) -> DataFrame:
    dest = dest or work_dir(spark, "users_files")
    return copy_users_to_files(read_keyed_users(spark, data_dir), dest, splits)


def land_and_register_tables(spark: SparkSession, data_dir: str, dest: str | None = None,
                             database: str = "credit_landed") -> DataFrame:
    """Land the five raw tables as typed Parquet, one folder each, register them
    in ``database`` and return (table_name, landed_rows) read through the catalog."""
    dest = dest or work_dir(spark, "landed")
    tables = {name: read_table(spark, data_dir, name) for name in schemas.RAW_TABLES}
    return catalog.land_tables(spark, tables, dest, database)


def register_csv_tables(spark: SparkSession, orders_dir: str, loans_dir: str, users_dir: str,
                        database: str = "credit_raw", database_dir: str | None = None) -> DataFrame:
    """Register external text tables t_order, t_loan (one header line per file)
    and t_user (headerless) and return (table_name, rows) read through the catalog."""
    catalog.create_database(spark, database, database_dir or work_dir(spark, "catalog", database))
    specs = [("t_order", orders_dir, schemas.ORDER, True),
             ("t_loan", loans_dir, schemas.LOAN, True),
             ("t_user", users_dir, schemas.USER, False)]
    counts = None
    for name, folder, schema, header in specs:
        qualified = catalog.register_external_table(spark, database, name, folder, schema, header=header)
        counted = catalog.table_row_count(spark, qualified, name, column="rows")
        counts = counted if counts is None else counts.unionByName(counted)
    return counts


def scan_order_columns(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Scan the order table by name for the JSON feed's columns (all six when ``columns`` is empty)."""
    wanted = ["uid", "price", "qty", "discount"] if columns is None else columns
    with catalog.named_views(spark, {"t_order": read_table(spark, data_dir, "t_order")}):
        return catalog.scan_table(spark, "t_order", wanted or None)


# Per month with supplied loan totals: how many borrowers bought something in it, and for how much.
BORROWERS_PURCHASES_SQL = """
WITH borrowers AS (SELECT DISTINCT month, uid FROM t_loan_sum WHERE month IS NOT NULL)
SELECT month, count(DISTINCT t_order.uid) AS buyers, count(*) AS order_lines,
       CAST(sum(CAST(price AS DECIMAL(26, 8)) * qty) AS DOUBLE) AS gross
FROM t_order JOIN borrowers
  ON t_order.uid = borrowers.uid AND substr(CAST(buy_time AS VARCHAR(10)), 1, 7) = month
GROUP BY month
"""


def sql_over_named_tables(spark: SparkSession, data_dir: str, sql: str = BORROWERS_PURCHASES_SQL) -> DataFrame:
    """Register t_order and t_loan_sum under their names and run ``sql`` over them."""
    tables = {"t_order": read_table(spark, data_dir, "t_order"),
              "t_loan_sum": read_table(spark, data_dir, "t_loan_sum")}
    return catalog.sql_over_views(spark, tables, sql)


def read_user_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """(uid, age) from the keyed users, NULL age as 0."""
    return read_keyed_users(spark, data_dir, ["age"]).select(
        "uid", F.coalesce("age", F.lit(0)).alias("age"))


def preview_users(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` keyed users with the smallest uids, for a visual check."""
    return read_keyed_users(spark, data_dir).orderBy("uid").limit(n)


def upsert_keyed_rows(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Merge later user re-exports into the keyed users table.

    The keyed table holds each uid's first row; the updates are each uid's
    last row in input order, which overwrite age, active_date and credit_limit
    (sex is kept).  Returns the merged table.
    """
    dest = dest or work_dir(spark, "users_upsert")
    raw = read_table(spark, data_dir, "t_user", with_input_order=True)
    keyed_table.commit(keyed_users(raw).select(*USER_COLUMNS), dest, 1)
    latest = raw.groupBy("uid").agg(F.max_by(F.struct(*USER_COLUMNS[1:]), INPUT_ORDER).alias("r"))
    updates = latest.select("uid", *[F.col(f"r.{c}").alias(c) for c in USER_COLUMNS[1:]])
    keyed_table.merge(updates, dest, ["uid"], ["age", "active_date", "credit_limit"], 2, schemas.USER)
    return keyed_table.read_version(spark, dest, 2)


# DuckDB: the keyed users table.
KEYED_USERS_TABLE_SQL = """
SELECT uid, age, sex, active_date, credit_limit
FROM (SELECT *, row_number() OVER () AS _rn FROM t_user)
QUALIFY row_number() OVER (PARTITION BY uid ORDER BY _rn) = 1
"""

# The ten keyed users with the smallest uids.
PREVIEW_USERS_SQL = KEYED_USERS_TABLE_SQL + " ORDER BY uid LIMIT 10"

# uid and age band (NULL as 0) of the keyed users.
READ_USER_AGES_SQL = f"SELECT uid, coalesce(age, 0) AS age FROM ({KEYED_USERS_TABLE_SQL})"

# Rows landed per raw table.
LAND_AND_REGISTER_TABLES_SQL = """
SELECT 't_user' AS table_name, count(*) AS landed_rows FROM t_user
UNION ALL SELECT 't_order', count(*) FROM t_order
UNION ALL SELECT 't_loan', count(*) FROM t_loan
UNION ALL SELECT 't_click', count(*) FROM t_click
UNION ALL SELECT 't_loan_sum', count(*) FROM t_loan_sum
"""

# The order table's feed columns.
SCAN_ORDER_COLUMNS_SQL = "SELECT uid, price, qty, discount FROM t_order"

# Each uid's first row, with age, active_date and credit_limit from its last row.
UPSERT_KEYED_ROWS_SQL = """
WITH r AS (SELECT *, row_number() OVER () AS _rn FROM t_user),
f AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY uid ORDER BY _rn) = 1),
l AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY uid ORDER BY _rn DESC) = 1)
SELECT f.uid, l.age, f.sex, l.active_date, l.credit_limit FROM f JOIN l USING (uid)
"""
