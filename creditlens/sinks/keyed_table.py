"""Keyed tables on plain Parquet with atomic, idempotent merges.

Plain Parquet has no MERGE, and a job must not overwrite the folder it reads.
A keyed table is therefore a folder of numbered versions,
``<root>/v=<number>/``, each a complete snapshot.  A merge reads the newest
committed version below its own number, writes the merged snapshot as its own
version, and the version counts once Spark's job commit has written
``_SUCCESS``: readers never see a half-written merge.  Merging a version that
already committed does nothing, so a replayed micro-batch or a retried job
changes nothing.  One writer per table.

A version that a stream writes carries the stream's and the micro-batch's
identity in its name, ``v=<number>-<stream>-<batch>``.  A running stream removes
its own older versions and leaves the newest ``KEPT``; all others stay.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from creditlens.operators.upsert import upsert
from creditlens.sinks import fs

PREFIX = "v="
#: Versions of a running stream that stay: a reader may be at work on one, and the last batch may be replayed.
KEPT = 10
#: Versions that streams of this process have written and not removed yet, by table.
_written: dict[str, list[str]] = {}


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{PREFIX}{version:012d}"


def _committed(spark: SparkSession, root: str) -> dict[int, str]:
    """The path of each committed version."""
    paths = {int(name[len(PREFIX):].partition("-")[0]): f"{root.rstrip('/')}/{name}"
             for name in fs.child_names(spark, root) if name.startswith(PREFIX)
             and fs.is_committed(spark, f"{root.rstrip('/')}/{name}")}
    return dict(sorted(paths.items()))


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    return list(_committed(spark, root))


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    return spark.read.parquet(_committed(spark, root)[version])


def read_latest(spark: SparkSession, root: str, schema: T.StructType | None = None,
                below: int | None = None) -> DataFrame | None:
    """The newest committed snapshot (optionally the newest below ``below``).

    Returns an empty frame of ``schema`` when there is none, or None without a schema.
    """
    versions = [v for v in committed_versions(spark, root) if below is None or v < below]
    if versions:
        return read_version(spark, root, versions[-1])
    if schema is None:
        return None
    return spark.createDataFrame([], schema)


def commit(df: DataFrame, root: str, version: int) -> str:
    """Write ``df`` as version ``version`` unless that version already committed."""
    path = version_path(root, version)
    if not fs.is_committed(df.sparkSession, path):
        df.write.mode("overwrite").parquet(path)
    return path


def merge(updates: DataFrame, root: str, keys: Sequence[str], columns: Sequence[str], version: int,
          schema: T.StructType, order_by: str | None = None) -> str:
    """Upsert ``updates`` into the table at ``root`` as version ``version``.

    ``schema`` is the table's schema, used when the table is still empty.
    """
    spark = updates.sparkSession
    path = version_path(root, version)
    if fs.is_committed(spark, path):
        return path
    base = read_latest(spark, root, schema, below=version)
    return commit(upsert(base, updates, keys, columns, order_by), root, version)


def merge_micro_batch(updates: DataFrame, root: str, keys: Sequence[str], columns: Sequence[str], batch_id: int,
                      schema: T.StructType) -> None:
    """Upsert a micro-batch from within ``foreachBatch``, as the table's next version.

    A batch that this stream has already merged changes nothing, but it is computed all the same:
    Spark commits the state of a batch only if its rows have been consumed, and a stream restarted
    after a crash cannot go on without that state.
    """
    spark = updates.sparkSession
    made_by = f"-{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"
    versions = _committed(spark, root)
    if any(path.endswith(made_by) for path in versions.values()):
        updates.write.format("noop").mode("overwrite").save()
        return
    base = read_latest(spark, root, schema)
    merged = upsert(base, updates, keys, columns)
    path = version_path(root, max(versions, default=0) + 1) + made_by
    merged.write.mode("overwrite").parquet(path)
    own = _written.setdefault(root, [])
    own.append(path)
    while len(own) > KEPT:
        fs.delete(spark, own.pop(0))
