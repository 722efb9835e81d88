"""Keyed upsert: insert new keys, replace chosen columns on a key match.

Target rows and update rows are unioned and grouped by key in one
aggregation.  That is a single shuffle with map-side combining, treats NULL
keys as equal (so merging twice never duplicates a row), and collapses several
updates of one key to the last one in ``order_by`` (ties broken on the values,
so the result never depends on partitioning).

Columns not listed in ``columns`` keep the target's value; a new key gets NULL
there.  An update that carries NULL in a listed column overwrites with NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str], columns: Sequence[str],
           order_by: str | None = None) -> DataFrame:
    """Merge ``updates`` into ``target`` by ``keys``, replacing ``columns``.

    The result has the target's columns in the target's order, followed by any
    listed column the target lacks.
    """
    keys, columns = list(keys), list(columns)
    kept = [c for c in target.columns if c not in keys]
    extra = [c for c in columns if c not in target.columns]
    upd_types = {f.name: f.dataType for f in updates.schema.fields}
    tgt_types = {f.name: f.dataType for f in target.schema.fields}
    t_struct_type = T.StructType([T.StructField(c, tgt_types[c]) for c in kept]) if kept else None
    u_struct_type = T.StructType([T.StructField(c, upd_types[c]) for c in columns])
    order_type = upd_types[order_by] if order_by else T.IntegerType()

    def target_row() -> DataFrame:
        return target.select(
            *keys,
            (F.struct(*kept) if kept else F.lit(None)).alias("_t"),
            F.lit(None).cast(u_struct_type).alias("_u"),
            F.lit(None).cast(order_type).alias("_o"))

    def update_row() -> DataFrame:
        return updates.select(
            *[F.col(k).cast(tgt_types.get(k, upd_types[k])).alias(k) for k in keys],
            (F.lit(None).cast(t_struct_type) if kept else F.lit(None)).alias("_t"),
            F.struct(*columns).alias("_u"),
            (F.col(order_by) if order_by else F.lit(0)).alias("_o"))

    rows = target_row().unionByName(update_row())
    latest = F.when(F.col("_u").isNotNull(), F.struct("_o", "_u"))
    pick_update = F.max_by("_u", latest) if order_by else F.max("_u")
    merged = rows.groupBy(*keys).agg(F.max("_t").alias("_t"), pick_update.alias("_u"),
                                     F.count("_u").alias("_n"))
    updated = F.col("_n") > 0
    out = [F.col(k) for k in keys]
    for c in kept:
        if c in columns:
            out.append(F.when(updated, F.col("_u")[c]).otherwise(F.col("_t")[c]).alias(c))
        else:
            out.append(F.col("_t")[c].alias(c))
    out.extend(F.col("_u")[c].alias(c) for c in extra)
    ordered = [c for c in target.columns] + extra
    return merged.select(*out).select(*ordered)
