"""From raw documents to tokens for training.

Toxic documents go first, then all but one of equal texts and of near-duplicates.  What is left is
mixed by source and encoded.  Each stage is written out before the next one reads it, so a lost
executor costs no more than the stage at hand.

Identifiers may be missing or repeated, so the first stage numbers the rows it writes, in a last column
by which the others tell rows apart.  Further columns of the documents may have any names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm import bpe
from creditlens.llm.batches import free_name
from creditlens.llm.exact_duplicates import exact_duplicates
from creditlens.llm.mixing import mix_sources, mixed_documents
from creditlens.llm.near_duplicates import near_duplicates
from creditlens.llm.toxicity import fit_toxicity, score_toxicity
from creditlens.session import work_dir

#: Scores from which on a document is rejected.
TOXIC = 0.3


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that are probably not toxic, by what the folder's labels teach."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    score, row = (free_name(name, docs.columns) for name in ("score", "row_id"))
    scored = score_toxicity(docs, fit_toxicity(docs, labels), keep=tuple(docs.columns), score_column=score)
    return scored.where(scored[score] < TOXIC).drop(score).withColumn(row, F.monotonically_increasing_id())


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, the latest, of each group with equal texts."""
    row = docs.columns[-1]
    rows = docs.select(F.struct("doc_id", F.col(row).alias("row")).alias("id"), "text")
    kept = exact_duplicates(rows, id_column="id", keep="largest").where("kept")
    return docs.join(kept.select(F.col("doc_id.row").alias(row)), row, "left_semi").select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, the earliest, of each group of near-duplicates."""
    row = docs.columns[-1]
    groups = near_duplicates(docs, id_column=row).select(F.col("doc_id").alias("row"), "component_id")
    earliest = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")
    kept = docs.select(F.col(row).alias("row"), "doc_id").join(groups, "row").groupBy("component_id").agg(earliest)
    return docs.join(kept.select(F.col("first.row").alias(row)), row, "left_semi").select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each source's documents as often as its weight in the mix asks for."""
    row = docs.columns[-1]
    return mixed_documents(docs, mix_sources(docs, id_column=row, order_columns=("doc_id", "text")), id_column=row)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens, and where in the text each begins."""
    return bpe.encode(docs, bpe.read_ranks(), keep=("doc_id", "lang", "source"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("source mix", mixed),
    ("tokens", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        path = work_dir(spark, "corpus")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
