"""Typed readers for the columnar tables of a data folder.

A data folder holds one Parquet file or folder per table, named ``<table>.parquet``.
Readers apply the fixed schemas from :mod:`creditlens.schemas`, prune columns at
the scan, and can attach each row's position in the input, which is what
"first row per key in input order" means for a set of files: files in name
order, rows in file order.  The position comes from Parquet's own row index,
so it does not depend on how Spark splits the files into tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens import schemas

INPUT_ORDER = "_input_order"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def input_order() -> Column:
    """Sortable position of a scanned row: (file path, row index within the file)."""
    return F.struct(F.col("_metadata.file_path").alias("file"),
                    F.col("_metadata.row_index").alias("row"))


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: Sequence[str] | None = None,
               with_input_order: bool = False) -> DataFrame:
    """Read one table of a data folder with its fixed schema.

    ``columns`` limits the scan to those columns; ``with_input_order`` adds the
    ``_input_order`` column used by :func:`creditlens.operators.keyed.first_row_per_key`.
    """
    schema = schemas.TABLES[name]
    df = spark.read.schema(schema).parquet(table_path(data_dir, name))
    selected = [F.col(c) for c in (columns or schema.fieldNames())]
    if with_input_order:
        selected.append(input_order().alias(INPUT_ORDER))
    return df.select(*selected)


def read_tables(spark: SparkSession, data_dir: str, names: Sequence[str]) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}
