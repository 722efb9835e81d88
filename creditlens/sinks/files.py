"""File sinks: sorted CSV reports and headerless delimited copies.

A globally sorted DataFrame is written by range-partitioned tasks, so the part
files, read in name order, hold the rows in order; no single task or the
driver ever sees the whole report.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

# Text formats used by every CSV writer and reader of this package.
CSV_OPTIONS = {
    "sep": ",",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# Readers use this as the null marker, so that an unquoted empty field reads as
# NULL while a quoted empty field ("") reads as the empty string.
NULL_MARK = "\u0000"
# Reports quote every field, so a NULL is written as this text and an empty text as "".
NULL_TEXT = "\\N"
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": NULL_MARK, "emptyValue": ""}


def export_report_csv(report: DataFrame, path: str, order_by: Sequence[Column] | None = None) -> str:
    """Write a report as quoted CSV without a header, in sorted order.

    ``order_by`` sorts before writing; pass None when ``report`` is already sorted.
    """
    if order_by:
        report = report.orderBy(*order_by)
    (report.write.mode("overwrite").options(**CSV_OPTIONS)
     .option("header", "false").option("quoteAll", "true")
     .option("nullValue", NULL_TEXT).option("emptyValue", "").csv(path))
    return path


def read_report_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a report written by :func:`export_report_csv` with its schema."""
    return (spark.read.schema(schema).options(**CSV_OPTIONS).option("header", "false")
            .option("nullValue", NULL_TEXT).option("emptyValue", "").csv(path))


def write_delimited(df: DataFrame, path: str, header: bool = False) -> str:
    """Write comma-delimited text that reads back exactly: NULL as an empty field,
    the empty string as ``""``, and white space kept."""
    (df.write.mode("overwrite").options(**CSV_OPTIONS)
     .option("header", str(header).lower()).option("nullValue", "")
     .option("emptyValue", '""').csv(path))
    return path


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, header: bool = False) -> DataFrame:
    """Read text written by :func:`write_delimited`."""
    return (spark.read.schema(schema).options(**CSV_READ_OPTIONS)
            .option("header", str(header).lower()).csv(path))
