"""Value-to-id dictionaries.

``common_dimension`` maps names of a kind ('country', 'province') to ids.  A
lookup matches the value exactly: case, white space and accents matter.  When
a name is listed under several ids of one kind, the last listed wins, as in a
map filled row by row.

The dictionary is tiny next to the facts.  The join is left to Spark's
size-checked strategy choice: below the broadcast threshold the dictionary is
broadcast and the facts are not shuffled, above it the join falls back to a
shuffled join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.operators.keyed import first_row_per_key
from creditlens.sources.tables import INPUT_ORDER


def dimension_ids(dimension: DataFrame, kind: str) -> DataFrame:
    """(value, dimeid) for one kind, one id per value (the last listed)."""
    rows = dimension.filter(F.col("type") == kind)
    cols = ["value", F.col("id").alias("dimeid")]
    if INPUT_ORDER in dimension.columns:
        cols.append(INPUT_ORDER)
    return first_row_per_key(rows.select(*cols), "value", last=True)


def lookup_dimension_ids(facts: DataFrame, dimension: DataFrame, kind: str, column: str) -> DataFrame:
    """``facts`` with ``dimeid``: the id of ``column``'s value within ``kind``, NULL if unknown."""
    ids = dimension_ids(dimension, kind).withColumnRenamed("value", "_dim_value")
    return (facts.join(ids, facts[column] == ids["_dim_value"], "left")
            .drop("_dim_value"))
