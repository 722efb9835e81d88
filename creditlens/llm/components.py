"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.stored import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest identifier that each linked one can reach: ``id``, ``component``.

    ``links`` holds pairs ``a``, ``b``.  In every round an identifier takes the smallest label among
    its neighbours' and then that label's own label, which halves the distance still to go, so a chain
    of n links takes about log n rounds.  Each round is written out, and nothing but a count reaches
    the driver.
    """
    pairs = links.select("a", "b").where("a != b")
    both = stored(pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = stored(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("low")).select(
        "id", F.least("id", "low").alias("component"), F.lit(True).alias("changed")))
    while labels.where("changed").limit(1).count():
        near = both.join(labels.select(F.col("id").alias("b"), F.col("component").alias("low")), "b").groupBy(
            F.col("a").alias("id")).agg(F.min("low").alias("low"))
        moved = labels.join(near, "id").select("id", F.col("component").alias("old"), F.least("component", "low").alias("new"))
        further = labels.select(F.col("id").alias("new"), F.col("component").alias("next"))
        labels = stored(moved.join(further, "new").select(
            "id", F.least("new", "next").alias("component"), (F.least("new", "next") != F.col("old")).alias("changed")))
    return labels.select("id", "component")
