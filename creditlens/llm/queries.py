"""The operators applied to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm import alignment, bpe
from creditlens.llm.exact_duplicates import exact_duplicates
from creditlens.llm.html_text import main_texts
from creditlens.llm.licenses import scan_licenses
from creditlens.llm.mixing import mix_sources
from creditlens.llm.near_duplicates import near_duplicates
from creditlens.llm.repeated_passages import remove_repeated_passages
from creditlens.llm.sanitise import FORMS, TERM, personal_data
from creditlens.llm.simhash import similar_documents
from creditlens.llm.stored import stored
from creditlens.llm.toxicity import fit_toxicity, score_toxicity


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic.  A quarter of the labels is held out for measuring the score."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scores = score_toxicity(docs, fit_toxicity(docs, labels.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data or a term that discloses it, with counts by kind."""
    found = personal_data(_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    return found.select("doc_id", *(count(kind) for kind in FORMS),
                        F.sha2(listed(F.filter("spans", lambda x: x["kind"] != TERM)), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share 85% of their three-word shingles, one component each."""
    return near_duplicates(_table(spark, data_dir, "documents"), words=3, percent=85)


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with equal texts; the latest of each group stays."""
    return exact_duplicates(_table(spark, data_dir, "documents"), keep="largest")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in earlier ones, and a digest of the rest."""
    return remove_repeated_passages(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix of all sources by weight."""
    return mix_sources(_table(spark, data_dir, "documents")).drop("source")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that documents name or quote."""
    return scan_licenses(_table(spark, data_dir, "documents"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to tokens and decoded again, as digests."""
    ranks = bpe.read_ranks()
    encoded = bpe.encode(_table(spark, data_dir, "documents"), ranks).withColumns({
        "n_tokens": F.size("token_ids").cast("long"),
        "ids_sha256": F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256)})
    return bpe.decode(encoded, ranks, keep=("doc_id", "n_tokens", "ids_sha256")).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_texts(_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def similar_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint, and the documents with nearly the same."""
    return similar_documents(_table(spark, data_dir, "documents"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two tokenizers' tokens of every document correspond, and how usual each correspondence is in the corpus."""
    aligned = alignment.align_tokens(_table(spark, data_dir, "documents"), bpe.read_ranks(), alignment.read_piece_model())
    groups = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    kept = stored(aligned.select("doc_id", "n_a", "n_b", F.size("links").cast("long").alias("n_groups"), groups, "links"))
    rated = alignment.rate_links(kept, stored(alignment.link_counts(kept)))
    return kept.drop("links").join(rated, "doc_id", "left").fillna(0, ["n_links", "n_best", "count_sum"]).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
