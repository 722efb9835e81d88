"""Exact duplicate documents by sorting their contents.

Sampled splitters range-partition the texts, each partition is sorted outside memory, and equal
texts end up next to each other, where whole texts are compared with their neighbours.  The sort
key ends in a salt drawn from the identifier, so a text that a third of all rows share spreads over
many partitions; its runs are then added up by digest, one row per run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.llm.stored import stored

#: Most runs into which copies of one text are split.
SALTS = 256


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     keep: str = "smallest", normalise: Callable[[Column], Column] | None = None) -> DataFrame:
    """Group documents with equal texts and name the one of each group that stays.

    ``normalise`` is applied to each text before it is compared.  ``keep`` chooses the "smallest" or
    "largest" identifier.  A NULL text counts as empty, and empty texts equal one another.
    Identifiers must be unique.

    Returns one row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` (of the normalised text).
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("doc_id"), (normalise or (lambda c: c))(text).alias("content"),
                       F.pmod(F.xxhash64(id_column), F.lit(SALTS)).cast("int").alias("salt"))
    # Splitters are sampled from the texts' beginnings, as whole texts would pile up on the driver.
    in_order = rows.withColumn("beginning", F.substring("content", 1, 64)).repartitionByRange("beginning", "salt")
    order = F.col("doc_id").desc() if keep == "smallest" else F.col("doc_id").asc()
    run = Window.partitionBy("beginning", "salt", "content").orderBy(order)
    # Both functions look at neighbouring rows only, so a long run needs no memory.
    marked = stored(in_order.select(
        "doc_id", "salt", F.sha2("content", 256).alias("text_sha256"),
        F.row_number().over(run).cast("long").alias("n"),
        F.lead("doc_id").over(run).isNull().alias("ends_run")))

    same = Window.partitionBy("text_sha256")  # at most SALTS rows each
    runs = marked.where("ends_run").select(
        "text_sha256", "salt", best("doc_id").over(same).alias("keep_id"), F.sum("n").over(same).alias("group_size"))
    return marked.join(runs, ["text_sha256", "salt"]).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")
