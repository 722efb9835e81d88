"""Catalog tables: landing typed tables, registering external text tables,
scanning tables by name and running SQL over named DataFrames.

Statements are idempotent: databases and tables are created only if absent,
and a landing run overwrites its table folders, so running a job twice leaves
the same tables and row counts.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens import schemas
from creditlens.sinks.files import CSV_READ_OPTIONS


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    where = f" LOCATION {_quote(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def register_external_table(spark: SparkSession, database: str, table: str, location: str,
                            schema: T.StructType, fmt: str = "csv", header: bool = False,
                            options: Mapping[str, str] | None = None) -> str:
    """Create ``database.table`` over ``location`` if it does not exist yet.

    An existing table keeps its definition; if it points at another folder it
    is moved to ``location``, so a job never reads an earlier run's files.
    Text tables use this package's CSV formats; ``header`` skips one header
    line per file.
    """
    opts = dict(CSV_READ_OPTIONS) if fmt == "csv" else {}
    if fmt == "csv":
        opts["header"] = str(header).lower()
    opts.update(options or {})
    option_sql = ", ".join(f"{_quote(k)} {_quote(v)}" for k, v in opts.items())
    name = f"`{database}`.`{table}`"
    if spark.catalog.tableExists(f"{database}.{table}"):
        if _location(spark, name) != _location_of_path(spark, location):
            spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote(location)}")
    else:
        spark.sql(f"CREATE TABLE {name} ({schemas.ddl(schema)}) USING {fmt} "
                  + (f"OPTIONS ({option_sql}) " if option_sql else "")
                  + f"LOCATION {_quote(location)}")
    spark.sql(f"REFRESH TABLE {name}")
    return f"{database}.{table}"


def _location(spark: SparkSession, name: str) -> str | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    for row in rows:
        if row[0] == "Location":
            return row[1].rstrip("/")
    return None


def _location_of_path(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toString().rstrip("/")


def land_tables(spark: SparkSession, tables: Mapping[str, DataFrame], dest: str, database: str) -> DataFrame:
    """Write each table to ``dest/<name>`` as Parquet, register it in
    ``database`` and return (table_name, landed_rows) read through the catalog."""
    create_database(spark, database, f"{dest.rstrip('/')}/_database")
    counts = None
    for name, df in tables.items():
        location = f"{dest.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(location)
        register_external_table(spark, database, name, location, df.schema, fmt="parquet")
        counted = table_row_count(spark, f"{database}.{name}", name)
        counts = counted if counts is None else counts.unionByName(counted)
    return counts


def table_row_count(spark: SparkSession, qualified: str, label: str, column: str = "landed_rows") -> DataFrame:
    return spark.table(qualified).agg(F.count(F.lit(1)).alias(column)).select(
        F.lit(label).alias("table_name"), column)


def scan_table(spark: SparkSession, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """All or some columns of a catalog table or view."""
    df = spark.table(name)
    return df.select(*columns) if columns else df


@contextmanager
def named_views(spark: SparkSession, tables: Mapping[str, DataFrame]) -> Iterator[None]:
    """Make ``tables`` known by name for a while; a temporary view that one of them hides comes back afterwards."""
    names = {name.lower() for name in tables}
    hidden = {view.name: spark.table(view.name) for view in spark.catalog.listTables()
              if view.isTemporary and view.name.lower() in names}
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    try:
        yield
    finally:
        for name in tables:
            spark.catalog.dropTempView(name)
        for name, df in hidden.items():
            df.createOrReplaceTempView(name)


def sql_over_views(spark: SparkSession, tables: Mapping[str, DataFrame], sql: str) -> DataFrame:
    """Register ``tables`` as temporary views under their names and run ``sql`` over them.

    The query is analysed before the views are dropped again, so the result
    keeps its inputs and the session's view namespace is left as it was.
    """
    with named_views(spark, tables):
        result = spark.sql(sql)
        result.schema  # analyse now, while the views exist
    return result
