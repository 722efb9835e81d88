"""Publish keyed or unkeyed text messages to a topic.

Two kinds of sink:

* a broker, through Spark's ``kafka`` data source (``sink_format='kafka'``);
* a message folder: ``<root>/<topic>/batch_id=<n>/`` holds the Parquet
  messages of one published batch.  A batch that already committed is not
  written again, so a retried publish adds no copies; a batch whose write
  failed half-way is overwritten on retry.  Readers only see committed batches.

Messages are ``key string, value string``; ``key`` may be NULL.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens import schemas
from creditlens.sinks import fs

# Upper bound on messages per file in a message folder; each file can be one micro-batch.
RECORDS_PER_FILE = 1_000_000


def batch_path(root: str, topic: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{topic}/batch_id={batch_id}"


def publish_messages(messages: DataFrame, root: str, topic: str, batch_id: int = 0,
                     sink_format: str = "parquet", options: dict[str, str] | None = None,
                     records_per_file: int | None = None, extra: Sequence[str] = ()) -> str:
    """Publish ``messages`` (key, value) once per ``batch_id``.

    A message folder also keeps the columns named in ``extra``, such as a log's positions.
    ``records_per_file`` splits each task's output into files of at most that many messages.
    Returns the batch folder (or the topic, for a broker).
    """
    payload = messages.select(*(extra if sink_format != "kafka" else ()), F.col("key").cast("string"), F.col("value").cast("string"))
    if sink_format == "kafka":
        (payload.write.format("kafka").options(**(options or {}))
         .option("topic", topic).save())
        return topic
    spark = messages.sparkSession
    path = batch_path(root, topic, batch_id)
    if fs.is_committed(spark, path):
        return path
    writer = payload.write.mode("overwrite").options(**(options or {}))
    writer = writer.option("maxRecordsPerFile", str(records_per_file or RECORDS_PER_FILE))
    writer.format(sink_format).save(path)
    return path


def committed_batches(spark: SparkSession, root: str, topic: str) -> list[str]:
    names = [n for n in fs.child_names(spark, f"{root.rstrip('/')}/{topic}") if n.startswith("batch_id=")]
    paths = [f"{root.rstrip('/')}/{topic}/{n}" for n in names]
    return [p for p in paths if fs.is_committed(spark, p)]


def read_published(spark: SparkSession, root: str, topic: str) -> DataFrame:
    """All committed messages of a topic in a message folder, as (key, value)."""
    paths = committed_batches(spark, root, topic)
    if not paths:
        return spark.createDataFrame([], schemas.MESSAGE)
    return spark.read.schema(schemas.MESSAGE).parquet(*paths)


def files_per_trigger(spark: SparkSession, root: str, topic: str, min_batches: int = 3) -> int:
    """How many files each micro-batch may take so that the topic is consumed in
    at least ``min_batches`` micro-batches (when it has that many files)."""
    files = len(fs.data_files(spark, f"{root.rstrip('/')}/{topic}"))
    return max(1, math.floor(files / max(1, min_batches)))


def records_per_file_for(n_messages: int, min_files: int = 3) -> int:
    """File size that gives at least ``min_files`` files, capped at :data:`RECORDS_PER_FILE`."""
    return max(1, min(RECORDS_PER_FILE, math.ceil(n_messages / max(1, min_files))))
