"""Relational databases through Spark's JDBC data source.

* :func:`import_table` copies a table in parallel range splits of a numeric
  column to headerless delimited files.
* :func:`read_user_ages` reads the uid-to-age lookup, NULL age as 0.
* :func:`load_users` appends keyed users whose uid is not in the table yet.
* :func:`upsert_rows` stages updates with batched inserts, then merges them
  into the target in one set-based statement inside one transaction, in the
  form that the database knows.

These need a JDBC driver for the database on the classpath.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.sinks.files import write_delimited


@contextmanager
def _connection(spark: SparkSession, url: str, properties: Mapping[str, str] | None) -> Iterator:
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        yield conn
    finally:
        conn.close()


def has_table(conn, table: str) -> bool:
    """Whether the connected database holds ``table``, which may name its schema, in any case."""
    schema, _, name = table.lower().replace('"', "").replace("`", "").rpartition(".")
    found = conn.getMetaData().getTables(conn.getCatalog(), None, "%", None)
    while found.next():
        if found.getString("TABLE_NAME").lower() == name:
            holder = found.getString("TABLE_SCHEM") or conn.getCatalog() or ""
            if schema in ("", holder.lower()):
                return True
    return False


def read_table(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None,
               split_column: str | None = None, lower: int | None = None, upper: int | None = None,
               splits: int = 4) -> DataFrame:
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    reader = reader.options(**(properties or {}))
    if split_column:
        reader = (reader.option("partitionColumn", split_column).option("lowerBound", str(lower))
                  .option("upperBound", str(upper)).option("numPartitions", str(splits)))
    return reader.load()


def import_table(spark: SparkSession, url: str, table: str, dest: str, split_column: str,
                 lower: int, upper: int, splits: int = 4,
                 properties: Mapping[str, str] | None = None) -> str:
    """Copy a database table in ``splits`` parallel range reads to headerless CSV files."""
    df = read_table(spark, url, table, properties, split_column, lower, upper, splits)
    return write_delimited(df, dest)


def read_user_ages(spark: SparkSession, url: str, table: str = "t_user",
                   properties: Mapping[str, str] | None = None) -> DataFrame:
    """(uid, age) from the keyed users table, NULL age as 0."""
    users = read_table(spark, url, table, properties)
    return users.select("uid", F.coalesce("age", F.lit(0)).alias("age"))


def load_users(users: DataFrame, url: str, table: str = "t_user",
               properties: Mapping[str, str] | None = None, batch_size: int = 1000) -> None:
    """Append keyed users whose uid the table does not hold yet (first load wins)."""
    spark = users.sparkSession
    with _connection(spark, url, properties) as conn:
        reload = has_table(conn, table)
    fresh = users.join(read_table(spark, url, table, properties).select("uid"), "uid", "left_anti") if reload else users
    (fresh.write.format("jdbc").option("url", url).option("dbtable", table)
     .option("batchsize", str(batch_size))
     .option("createTableColumnTypes", "sex VARCHAR(8)")
     .options(**(properties or {})).mode("append").save())


def merge_statement(url: str, table: str, staging: str, keys: Sequence[str], columns: Sequence[str]) -> str:
    """One statement that merges ``staging`` into ``table``.

    MySQL and MariaDB have no MERGE; there ``keys`` must be the table's primary or a unique key.
    """
    names = [*keys, *(c for c in columns if c not in keys)]
    listed = ", ".join(names)
    if url.startswith(("jdbc:mysql:", "jdbc:mariadb:")):
        sets = ", ".join(f"{c} = VALUES({c})" for c in columns)
        return f"INSERT INTO {table} ({listed}) SELECT {listed} FROM {staging} ON DUPLICATE KEY UPDATE {sets}"
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    sets = ", ".join(f"{c} = s.{c}" for c in columns)
    return (f"MERGE INTO {table} t USING {staging} s ON {on} WHEN MATCHED THEN UPDATE SET {sets} "
            f"WHEN NOT MATCHED THEN INSERT ({listed}) VALUES ({', '.join(f's.{c}' for c in names)})")


def upsert_rows(updates: DataFrame, url: str, table: str, keys: Sequence[str], columns: Sequence[str],
                properties: Mapping[str, str] | None = None, batch_size: int = 1000,
                string_types: str | None = None) -> None:
    """Insert new keys and overwrite ``columns`` on a key match.

    Rows go to ``<table>_staging`` with batched inserts from every task; one
    statement then applies them in a single transaction, so readers see
    all of the update or none of it.  ``string_types`` declares string columns
    for the staging table (e.g. ``"sex VARCHAR(8)"``), since some databases
    cannot compare their default large-text type in a MERGE.
    """
    staging = f"{table}_staging"
    writer = (updates.write.format("jdbc").option("url", url).option("dbtable", staging)
              .option("batchsize", str(batch_size)).option("truncate", "true")
              .options(**(properties or {})).mode("overwrite"))
    if string_types:
        writer = writer.option("createTableColumnTypes", string_types)
    writer.save()
    with _connection(updates.sparkSession, url, properties) as conn:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        stmt.executeUpdate(merge_statement(url, table, staging, keys, columns))
        conn.commit()
        stmt.close()
