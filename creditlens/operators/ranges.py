"""Rows in a global order, without a task that sees all rows of a key.

:func:`range_sorted` deals rows out by ranges of the order and sorts each range, so a user with very
many rows is spread over several ranges.  What a row needs from rows before it (a position, the
previous event, the start of a session) is found within its range first.  Only what stands at the
borders is carried on from range to range: one row for each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.session import work_dir

#: The number of a row's range, and its place within the range.
RANGE, PLACE = "_range", "_place"


def range_sorted(rows: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """``rows`` in ``order``, written out and read back, with the columns ``_range`` and ``_place``.

    Rows that are equal in all of ``order`` stay in one range, so add columns that tell them apart.
    """
    path = work_dir(rows.sparkSession, "ranges")
    at = F.monotonically_increasing_id()  # the task's number, then 33 bits for the row within it
    (rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(PLACE, at)
     .withColumn(RANGE, F.shiftright(PLACE, 33)).withColumn(PLACE, F.col(PLACE).bitwiseAND(F.lit((1 << 33) - 1))).write.parquet(path))
    return rows.sparkSession.read.parquet(path)


def numbered(rows: DataFrame, name: str) -> DataFrame:
    """Range-sorted rows with their position in the whole order, from 0 without gaps."""
    sizes = rows.groupBy(F.col(RANGE).alias("_of")).agg(F.count("*").alias("_size"))
    starts = sizes.select("_of", (F.sum("_size").over(Window.orderBy("_of")) - F.col("_size")).alias("_start"))
    return rows.join(F.broadcast(starts), F.col(RANGE) == F.col("_of")).withColumn(
        name, F.col("_start") + F.col(PLACE)).drop("_of", "_start", RANGE, PLACE)


def carry_forward(rows: DataFrame, key: str, value: Column, name: str, own: bool = True) -> DataFrame:
    """Add ``name``: the last non-NULL ``value`` among a key's rows up to each row.

    ``rows`` are range-sorted by ``key`` first.  ``own`` tells whether the row itself counts.
    """
    marked = rows.withColumn("_value", value)
    so_far = Window.partitionBy(RANGE, key).orderBy(PLACE).rowsBetween(Window.unboundedPreceding, 0 if own else -1)
    ends = marked.groupBy(F.col(RANGE).alias("_of")).agg(
        F.min(key).alias("_first"), F.max_by(F.struct(F.col(key).alias("key"), F.col("_value").alias("value")),
                                             F.when(F.col("_value").isNotNull(), F.col(PLACE))).alias("_end"))
    earlier = Window.orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.withColumn("_before", F.last("_end", ignorenulls=True).over(earlier)).where("_before.key = _first").select(
        "_of", "_first", F.col("_before.value").alias("_carried"))
    return (marked.withColumn(name, F.last("_value", ignorenulls=True).over(so_far))
            .join(F.broadcast(carried), (F.col(RANGE) == F.col("_of")) & (F.col(key) == F.col("_first")), "left")
            .withColumn(name, F.coalesce(name, "_carried")).drop("_value", "_of", "_first", "_carried"))
