"""Per-second visit counts per country id, merged into a keyed table every
micro-batch.

The visit log is read as a stream and each visit gets its country's
dictionary id (a stream-static join against the small dictionary).  Two
stateful deduplications make the counts exact over the whole stream whatever
the batch boundaries: one by visit id, so a redelivered visit counts once, and
one by (dimeid, second, uid) for unique visitors.  Their union feeds one
running aggregation per (dimeid, second); each micro-batch's changed keys,
with absolute pv and uv, are merged into the keyed table as that batch's
version, so replays and restarts leave the table unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens import schemas
from creditlens.functions.dates import epoch_seconds
from creditlens.operators.dimensions import dimension_ids
from creditlens.session import work_dir
from creditlens.sinks import keyed_table
from creditlens.sources.messages import stream_parquet
from creditlens.sources.tables import read_table, table_path

SECOND_COUNTS_SCHEMA = T.StructType([
    T.StructField("dimeid", T.IntegerType()),
    T.StructField("second", T.IntegerType()),
    T.StructField("pv", T.LongType()),
    T.StructField("uv", T.LongType()),
])


def second_counts(visits: DataFrame, dimension: DataFrame, kind: str = "country",
                  column: str = "country") -> DataFrame:
    """(dimeid, second, pv, uv) over a stream or batch of visits with a known id."""
    ids = dimension_ids(dimension, kind).withColumnRenamed("value", "_dim_value")
    located = (visits.join(ids, visits[column] == ids["_dim_value"])
               .select("dimeid", epoch_seconds("visit_time").cast("int").alias("second"), "visit_id", "uid"))
    once = located.dropDuplicates(["visit_id"])
    views = once.select("dimeid", "second", F.lit(1).alias("is_view"), F.lit(None).cast("int").alias("is_visitor"))
    visitors = (once.filter(F.col("uid").isNotNull()).dropDuplicates(["dimeid", "second", "uid"])
                .select("dimeid", "second", F.lit(None).cast("int").alias("is_view"), F.lit(1).alias("is_visitor")))
    return (views.unionByName(visitors).groupBy("dimeid", "second")
            .agg(F.count("is_view").alias("pv"), F.count("is_visitor").alias("uv")))


def upsert_stream_dimension_counts(spark: SparkSession, data_dir: str, root: str | None = None,
                                   checkpoint: str | None = None,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the visit log, keep per-second pv and uv per country id in a keyed
    table merged every micro-batch, and return the table after the stream."""
    base = work_dir(spark, "stream_dimension_data")
    root = root or f"{base}/table"
    visits = stream_parquet(spark, table_path(data_dir, "page_visit"), schemas.PAGE_VISIT,
                            max_files_per_trigger)
    dimension = read_table(spark, data_dir, "common_dimension", with_input_order=True)
    counts = second_counts(visits, dimension)

    def merge(batch: DataFrame, batch_id: int) -> None:
        keyed_table.merge_micro_batch(batch, root, ["dimeid", "second"], ["pv", "uv"], batch_id, SECOND_COUNTS_SCHEMA)

    query = (counts.writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint or f"{base}/cp")
             .trigger(availableNow=True).foreachBatch(merge).start())
    query.awaitTermination()
    latest = keyed_table.read_latest(spark, root, SECOND_COUNTS_SCHEMA)
    return latest.select(*[F.col(f.name).cast(f.dataType) for f in SECOND_COUNTS_SCHEMA.fields])


# Per-second distinct visits and distinct known visitors per country id over the whole log.
STREAM_DIMENSION_COUNTS_SQL = """
WITH d AS (
  SELECT value, id FROM (SELECT *, row_number() OVER () AS _rn FROM common_dimension)
  WHERE type = 'country'
  QUALIFY row_number() OVER (PARTITION BY value ORDER BY _rn DESC) = 1)
SELECT CAST(d.id AS INT) AS dimeid,
       CAST(date_diff('second', TIMESTAMP '1970-01-01 00:00:00', v.visit_time) AS INT) AS second,
       count(DISTINCT v.visit_id) AS pv, count(DISTINCT v.uid) AS uv
FROM page_visit v JOIN d ON v.country = d.value
GROUP BY 1, 2
"""
