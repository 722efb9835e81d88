"""Delimited text readers that set aside lines they cannot parse.

Both readers load every field as text first and convert with ``try_cast``, so
a bad line never fails the job; it lands in the rejects instead.  With
``strict=True`` the first bad line fails the job (raised inside the tasks, so
nothing is collected to check).

* :func:`read_csv_with_header` matches fields to the schema by the header's
  column names, whatever their order.  Each file's first line is its header;
  the files of one folder must agree on it, and one that differs fails the job.
* :func:`read_positional` maps fields by position and drops header lines
  wherever they occur, recognised by their first field.

An empty field is NULL.  A line with too few or too many fields is rejected
(Spark's parser flags it in ``_corrupt_record``), as is a non-empty field that
does not convert to its column's type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.sinks.files import CSV_OPTIONS

CORRUPT = "_corrupt_record"


def _raw_reader(spark: SparkSession, names: list[str], header: bool):
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names]
                          + [T.StructField(CORRUPT, T.StringType())])
    return (spark.read.schema(schema).options(**CSV_OPTIONS)
            .option("header", str(header).lower()).option("enforceSchema", str(not header).lower())
            .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT))


def _convert(raw: DataFrame, fields: list[tuple[str, T.DataType]], strict: bool,
             source_line: Column) -> tuple[DataFrame, DataFrame]:
    typed, failures = [], []
    for raw_name, dtype in fields:
        text = F.col(f"`{raw_name}`")
        value = F.when(text == "", F.lit(None).cast(dtype)).otherwise(text.try_cast(dtype))
        typed.append(value)
        failures.append(text.isNotNull() & (text != "") & value.isNull())
    bad = F.col(CORRUPT).isNotNull()
    for f in failures:
        bad = bad | f
    out_names = [name for name, _ in fields]
    checked = raw.select(*[v.alias(f"_v{i}") for i, v in enumerate(typed)], bad.alias("_bad"),
                         source_line.alias("_line"))
    if strict:
        checked = checked.withColumn(
            "_bad", F.when(F.col("_bad"), F.raise_error(F.concat(F.lit("unparseable line: "), F.col("_line"))))
            .otherwise(F.col("_bad")))
    good = checked.filter(~F.col("_bad")).select(
        *[F.col(f"_v{i}").alias(_plain(n)) for i, n in enumerate(out_names)])
    rejects = checked.filter(F.col("_bad")).select(F.col("_line").alias("line"))
    return good, rejects


def _plain(name: str) -> str:
    return name.strip("`")


def _line_text(names: list[str]) -> Column:
    fields = [F.coalesce(F.col(f"`{n}`"), F.lit("")) for n in names]
    return F.coalesce(F.col(CORRUPT), F.concat_ws(",", *fields))


def read_csv_with_header(spark: SparkSession, path: str, schema: T.StructType,
                         strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Typed rows and rejected lines of comma-separated files with a header line.

    Fields are matched to ``schema`` by the header's names.  Returns
    ``(rows, rejects)``; rejects hold each bad line's text in ``line``.
    """
    header = spark.read.options(**CSV_OPTIONS).option("header", "true").csv(path).columns
    missing = [f.name for f in schema.fields if f.name not in header]
    if missing:
        raise ValueError(f"header of {path} lacks columns {missing}")
    raw = _raw_reader(spark, header, header=True).csv(path)
    fields = [(f.name, f.dataType) for f in schema.fields]
    return _convert(raw, fields, strict, _line_text(header))


def read_positional(spark: SparkSession, path: str, schema: T.StructType,
                    header_marker: str | None = None, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Typed rows and rejected lines of comma-separated text read by field position.

    Lines whose first field equals ``header_marker`` (default: the first
    column's name) are header lines and are dropped wherever they occur.
    """
    names = schema.fieldNames()
    marker = header_marker or names[0]
    raw = _raw_reader(spark, names, header=False).csv(path)
    raw = raw.filter(~F.col(f"`{names[0]}`").eqNullSafe(F.lit(marker)))
    fields = [(f.name, f.dataType) for f in schema.fields]
    return _convert(raw, fields, strict, _line_text(names))


def save_rejects(rejects: DataFrame, path: str) -> str:
    """Keep rejected lines as text files."""
    rejects.select("line").write.mode("overwrite").text(path)
    return path
