"""Mixing sources to target weights.

Each source gets a budget of words in proportion to its weight.  Its documents are put in a random
order by hashing their identifiers, sorted by range, and their sizes added up from the first on; the
mix takes them up to the exact budget and starts again from the front where a source is too small.
The running totals are computed in blocks of that order, so no task has to see a whole source.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.llm.batches import free_name
from creditlens.llm.stored import stored

#: Times a source may be repeated, at most.
MAX_EPOCHS = 3
#: Documents per block of the random order, on average.
BLOCK_ROWS = 50_000
WORDS = r"[^\x20\x09-\x0D]++"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Budgets per source: ``source``, ``source_size``, ``target``.

    ``sizes`` holds ``source`` and ``size``.  Sources in code-point order, NULL last, take the
    ``weights`` in turn and share the sum of all sizes.  No budget exceeds ``max_epochs`` times its
    source; the excess goes to the others by weight until all fit.  That is the highest level L with
    target = min(limit, L * weight), found from the sources in the order of limit / weight.  The
    windows here hold one row per source.
    """
    name = F.col("source")
    turn = (F.row_number().over(Window.orderBy(name.asc_nulls_last())) - 1) % len(weights)
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).select(
        "source", "source_size", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).alias("weight"),
        (F.col("source_size") * max_epochs).alias("limit"))
    by_ratio = Window.orderBy(F.col("limit") / F.col("weight"), name.asc_nulls_last())
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.sum("limit").over(by_ratio) + F.col("limit")) / (
        F.sum("weight").over(everything) - F.sum("weight").over(by_ratio) + F.col("weight"))
    fits = per.withColumn("level", level).withColumn(
        "level", F.when(F.col("level") <= F.col("limit") / F.col("weight"), F.col("level")))
    # Levels that fit are equal from the first on, up to rounding.
    return fits.select("source", "source_size", F.least(
        F.col("limit").cast("double"), F.max("level").over(everything) * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                weights: tuple[int, ...] = (1, 2, 3), max_epochs: int = MAX_EPOCHS, seed: int = 17,
                order_columns: tuple[str, ...] = ()) -> DataFrame:
    """How many words the mix takes from each document.

    A document's size is its number of white-space separated words; NULL texts have none.  NULL is
    a source of its own.  The choice depends on identifiers and ``seed`` alone, so a rerun makes the
    same one.  Identifiers must be unique.  Where they differ from run to run, ``order_columns`` are
    hashed in their place.

    Returns one row per document: ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` (the
    source's budget) and ``taken`` (repeats counted; at the cut, the document's first words).
    """
    sized = stored(docs.select(
        F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"),
        F.coalesce(F.regexp_count(text_column, F.lit(WORDS)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(*(order_columns or (id_column,)), F.lit(seed)).alias("key")))
    blocks = max(1, math.ceil(sized.count() / BLOCK_ROWS))
    placed = sized.withColumn("block", F.pmod(F.shiftright("key", 16), F.lit(blocks)))

    in_block = Window.partitionBy("source", "block").orderBy("key", "doc_id")
    running = placed.repartitionByRange("source", "block").withColumn("before", F.sum("size").over(in_block) - F.col("size"))
    earlier = Window.partitionBy("source").orderBy("block")
    offsets = placed.groupBy("source", "block").agg(F.sum("size").alias("n")).select(
        "source", "block", (F.sum("n").over(earlier) - F.col("n")).alias("offset"))
    budgets = offsets.alias("o").join(source_targets(sized, weights, max_epochs).alias("t"), _same("source", "o", "t")).select(
        "o.source", "o.block", "o.offset", "t.source_size", "t.target")

    start = F.col("before") + F.col("offset")
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size")
    return running.alias("r").join(budgets.alias("b"), _same("source", "r", "b") & (F.col("r.block") == F.col("b.block"))).select(
        "r.doc_id", "r.source", "r.size", "b.source_size", "b.target",
        (epochs * F.col("size") + F.greatest(F.lit(0), F.least("size", rest - start))).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, mix: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The documents of a mix, each repeated as often as it is taken, with the columns of ``docs``.

    Documents stay whole: the one at a source's cut comes along if at least half of it was taken.
    Documents without words add nothing to a mix and are left out.
    """
    key, times, each = (free_name(name, docs.columns) for name in ("_id", "_copies", "_copy"))
    copies = mix.select(F.col("doc_id").alias(key), F.round(F.try_divide("taken", "size")).cast("int").alias(times)).where(F.col(times) > 0)
    return docs.join(copies, docs[id_column] == copies[key]).withColumn(
        each, F.explode(F.sequence(F.lit(1), F.col(times)))).select(*[docs[c] for c in docs.columns])


def _same(column: str, left: str, right: str) -> Column:
    return F.col(f"{left}.{column}").eqNullSafe(F.col(f"{right}.{column}"))
