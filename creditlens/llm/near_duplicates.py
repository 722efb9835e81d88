"""Near-duplicate documents by MinHash.

One permutation of the shingle hashes fills all bins of a signature, and optimal densification fills
the bins left empty.  Bands of bins are buckets.  Within a bucket every document is paired with one
central hub only, so a bucket of n documents yields n - 1 candidates, each confirmed on the full shingle sets.

A star misses a link between two documents that are both unlike the hub.  Such a pair lies in a bucket
whose documents have ended up in different components, so the documents of those buckets are joined
once more, exactly: documents that are alike enough must share one of their rarest shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.llm.batches import pieces, utf8
from creditlens.llm.components import components
from creditlens.llm.hashing import mix
from creditlens.llm.shingles import band_keys, shingle_sets, signatures
from creditlens.llm.stored import stored

BINS = 256
#: Highest chance that a pair at the threshold shares no bucket.
MISSED = 1e-6


def band_rows(percent: int, bins: int = BINS) -> int:
    """The most bins per band with which pairs at the threshold are found, but for a chance of MISSED."""
    return max([1, *(r for r in range(1, 17) if (1 - (percent / 100) ** r) ** (bins // r) <= MISSED)])


def _per_text(text: np.ndarray, value: np.ndarray, n: int) -> np.ndarray:
    """Sums per text, modulo 2**64."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(value, dtype=np.uint64)])
    ends = np.searchsorted(text, np.arange(n + 1))
    return total[ends[1:]] - total[ends[:-1]]


def sketches(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``n_shingles``, two sums that name the shingle set, and a key per band, for each ``doc_id`` and ``text``."""
    rows = band_rows(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                n = piece.num_rows
                text, value = shingle_sets(*utf8(piece.column("text")), words)
                bands = band_keys(signatures(text, value, n, BINS), rows)
                offsets = np.arange(n + 1, dtype=np.int32) * bands.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), pa.array(np.bincount(text, minlength=n), pa.int64()),
                     pa.array(_per_text(text, value, n).view(np.int64)), pa.array(_per_text(text, mix(~value), n).view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands.ravel().view(np.int64)))],
                    ["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return docs.mapInArrow(run, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>")


def full_sets(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id`` and its ``shingles``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                text, value = shingle_sets(*utf8(piece.column("text")), words)
                ends = pa.array(np.searchsorted(text, np.arange(piece.num_rows + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), pa.ListArray.from_arrays(ends, pa.array(value.view(np.int64)))], ["doc_id", "shingles"])

    return docs.mapInArrow(run, "doc_id long, shingles array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets are alike enough."""
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"set_{name}"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(
        100 * shared >= percent * (F.size("set_a") + F.size("set_b") - shared)).select("a", "b")


def _across_components(sets: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """All pairs from different components that can be alike enough, by their rarest shingles.

    Shingles are ordered by how many documents have them.  Two sets of sizes m and n that meet the
    threshold share at least p / (100 + p) * (m + n) of them.  Their first common shingle, at places i
    and j, leaves room for that many: 1 + min(m - i, n - j).  Pairs within a shingle's main component
    are never formed, so a large group of copies costs nothing here.
    """
    each = sets.join(labels, "doc_id").select("doc_id", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    held = each.groupBy("shingle", "component").agg(F.count("*").alias("of_it")).groupBy("shingle").agg(
        F.sum("of_it").alias("held_by"), F.max_by("component", "of_it").alias("main"), F.count("*").alias("n_components")).where("held_by > 1")
    in_doc = Window.partitionBy("doc_id")
    # Shingles of one document only come first; they need no place of their own.
    placed = each.join(held, "shingle").withColumn(
        "place", F.col("n") - F.count("*").over(in_doc) + F.row_number().over(in_doc.orderBy("held_by", "shingle")))
    leading = placed.where((F.col("n_components") > 1) & (100 * (F.col("n") - F.col("place") + 1) >= percent * F.col("n")))
    leading = stored(leading.select("shingle", "doc_id", "component", "main", "n", "place"))
    fits = (100 + percent) * (1 + F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b"))) >= percent * (F.col("n_a") + F.col("n_b"))
    side = lambda name, rows: rows.select("shingle", *(F.col(c).alias(f"{c}_{name}") for c in rows.columns if c != "shingle"))
    # Documents from one template share a shingle at the same few places.  If no two of these leave enough room,
    # none of the documents is alike enough to another, and no pairs of them are formed.
    places = leading.select("shingle", "n", "place").distinct()
    able = side("a", places).join(side("b", places), "shingle").where(fits).select("shingle", F.col("n_a").alias("n"), F.col("place_a").alias("place")).distinct()
    leading = leading.join(able, ["shingle", "n", "place"])
    return side("a", leading.where("component != main")).join(side("b", leading), "shingle").where(
        (F.col("component_a") != F.col("component_b")) & fits).select(
        F.least("doc_id_a", "doc_id_b").alias("a"), F.greatest("doc_id_a", "doc_id_b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    words: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose sets of ``words``-word shingles overlap by ``percent`` of their union or more.

    A-Z are lower-cased and words end at ASCII white space.  A text of fewer words has one shingle,
    the whole sequence; NULL texts and texts without words have none and are linked with nothing.
    Identifiers are unique integers.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest identifier
    reachable over links, its own included) and ``kept`` (it is that one).
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    sketched = stored(sketches(texts, words, percent))
    name = ["set_a", "set_b", "n_shingles"]
    # Documents with the same shingles need one comparison: from here on, the first stands for all.
    classes = stored(sketched.where("n_shingles > 0").groupBy(*name).agg(F.min("doc_id").alias("first")))
    firsts = sketched.join(classes.select(F.col("first").alias("doc_id")), "doc_id").select("doc_id", F.explode("bands").alias("bucket"))
    shared = stored(firsts.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"))
    held = stored(firsts.join(shared, "bucket"))
    # The hub of a bucket is the document that meets most others in all of its buckets: of edited copies, the
    # one that was edited least.  Few documents of the group are then unlike the hub.
    met = held.groupBy("doc_id").agg(F.sum("n").alias("met"))
    hubs = held.join(met, "doc_id").groupBy("bucket").agg(F.max_by("doc_id", F.struct("met", -F.col("doc_id"))).alias("hub"))
    members = stored(held.drop("n").join(hubs, "bucket"))

    sets = stored(full_sets(texts.join(members.select("doc_id").distinct(), "doc_id", "left_semi"), words))
    stars = members.where("hub != doc_id").select(F.least("hub", "doc_id").alias("a"), F.greatest("hub", "doc_id").alias("b")).distinct()
    links = stored(_confirmed(stars, sets, percent))
    found = components(links).withColumnRenamed("id", "doc_id")

    labels = sets.select("doc_id").join(found, "doc_id", "left").select("doc_id", F.coalesce("component", "doc_id").alias("component"))
    labelled = members.join(labels, "doc_id")
    mixed = labelled.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    open_docs = stored(labelled.join(mixed, "bucket", "left_semi").select("doc_id", "component").distinct())
    more = stored(_confirmed(_across_components(sets, open_docs, percent), sets, percent))
    if more.limit(1).count():
        found = components(links.union(more)).withColumnRenamed("id", "doc_id")

    joined = classes.join(found.withColumnRenamed("doc_id", "first"), "first", "left").select(
        *name, F.coalesce("component", "first").alias("component"))
    return sketched.drop("bands").join(joined, name, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        (F.coalesce("component", "doc_id") == F.col("doc_id")).alias("kept"))
