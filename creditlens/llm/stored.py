"""Intermediate results written once and read back, which ends their lineage.

A result that several later steps read, or that a loop refines, is written as Parquet to the
shared folder of the session, so that a lost executor costs at most the current step.  The folder
is scratch space: results stay readable until whoever runs the cluster expires its contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from creditlens.session import work_dir


def stored(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    path = work_dir(spark, "llm")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
