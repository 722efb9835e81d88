"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Every document has a fingerprint of 64 bits.  A table keeps each fingerprint's distances to a number of
reference fingerprints, the pivots.  No distance to a pivot can differ by more than two fingerprints do,
so most pairs are discarded by their largest difference in the table, and only survivors are compared.

Not even the table is read for all pairs.  If the fingerprint is cut into blocks, two that differ in
``bits`` places agree in all but ``bits`` blocks, so only those that agree in so many are tried.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.batches import pieces
from creditlens.llm.components import components
from creditlens.llm.hashing import mix
from creditlens.llm.stored import stored

SEED = 42
#: The reference fingerprints.
PIVOTS = mix(np.arange(1, 13, dtype=np.uint64))
#: Fingerprints that are expected to agree by chance in the blocks compared, at most.
BY_CHANCE = 16
#: Fingerprints of one bucket that are compared in one task; larger buckets are dealt out by pairs of parts.
PART = 20_000
#: Fingerprints per task, and the fewest tasks.
TOGETHER, TASKS = 500_000, 32
#: Shingles whose bits are counted at once.
AT_ONCE = 1 << 17


def simhash(text: bytes, words: int) -> int:
    """Each bit that more than half of the text's shingles have set in their hashes; 0 without words."""
    parts = text.lower().split()
    if not parts:
        return 0
    joined, ends = b" ".join(parts), [*itertools.accumulate(len(part) + 1 for part in parts)]
    shingles = zip([0, *ends], ends[min(words, len(parts)) - 1:])
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b - 1], SEED) for a, b in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), AT_ONCE):
        ones += np.unpackbits(hashes[at:at + AT_ONCE].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (signed) of each ``doc_id`` and ``text``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                made = np.array([simhash(text or b"", words) for text in piece.column("text").to_pylist()], np.uint64)
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(made.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(run, "doc_id long, fingerprint long")


def block_masks(n: int, bits: int) -> list[int]:
    """Masks of which any two fingerprints that differ in ``bits`` places or fewer agree in one at least.

    The more fingerprints there are, the more blocks are compared at once.
    """
    count = next(b for b in range(bits + 2, 64) if n <= BY_CHANCE << (64 * (b - bits) // b) or b == 2 * bits)
    cuts = [64 * i // count for i in range(count + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [sum(chosen) for chosen in itertools.combinations(blocks, count - bits)]


def _joined(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n nodes the smallest one that it reaches over the links a[i], b[i]."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def close_pairs(run: np.ndarray, prints: np.ndarray, side: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among the fingerprints of each run (equal neighbours in ``run``), as two arrays of places.

    Within a run the rows are ordered by their distance to the first pivot, so a row's partners end where
    that differs by more than ``bits``.  ``side`` is 1 or 2 where only pairs of both sides are asked for.
    """
    table = np.bitwise_count(prints[:, None] ^ PIVOTS)
    order = np.lexsort((table[:, 0], run))
    run, prints, side, table = run[order], prints[order], side[order], table[order].astype(np.int8)
    left, found = np.arange(len(run)), [np.zeros((2, 0), np.int64)]
    for step in range(1, len(run)):
        left = left[left + step < len(run)]
        right = left + step
        left = left[(run[left] == run[right]) & (table[right, 0] - table[left, 0] <= bits)]
        if not len(left):
            break
        a = left[(side[left] != side[left + step]) | (side[left] == 0)]
        for pivot in range(1, len(PIVOTS)):
            a = a[np.abs(table[a, pivot] - table[a + step, pivot]) <= bits]
        a = a[np.bitwise_count(prints[a] ^ prints[a + step]) <= bits]
        found.append(np.stack([order[a], order[a + step]]))
    return tuple(np.concatenate(found, axis=1))


def close_links(prints: DataFrame, bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all ``id`` whose distinct ``fingerprint`` differ in ``bits`` places or fewer.

    Of a group in which all are linked, a star is returned and not every pair.
    """
    masks = block_masks(prints.count(), bits)
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    keyed = prints.select("id", "fingerprint", F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed))).alias("mask", "key")).select(
        "id", "fingerprint", F.xxhash64("mask", "key").alias("bucket"))
    # Parts i and j of a large bucket meet in the pair (i, j); a smaller bucket is the single pair (0, 0).
    large = keyed.groupBy("bucket").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts")).where("parts > 1")
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    dealt = keyed.join(large, "bucket", "left").fillna(1, ["parts"]).withColumn("part", part).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    side = F.when(F.col("part") == F.col("other"), 0).when(F.col("part") < F.col("other"), 1).otherwise(2)
    pair = F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other"))
    tasks = max(TASKS, math.ceil(prints.count() * len(masks) / TOGETHER))

    def link(table: pa.Table) -> pa.Table:
        ids, values, run, sides = (table.column(c).to_numpy() for c in ("id", "fingerprint", "run", "side"))
        a, b = close_pairs(run, values.view(np.uint64), sides, bits)
        label = _joined(len(ids), a, b)
        ends = np.flatnonzero(label != np.arange(len(ids)))
        return pa.table({"a": ids[label[ends]], "b": ids[ends]})

    return dealt.select("id", "fingerprint", pair.alias("run"), side.alias("side")).withColumn(
        "task", F.pmod("run", F.lit(tasks))).groupBy("task").applyInArrow(link, "a long, b long").distinct()


def similar_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 4, bits: int = 4) -> DataFrame:
    """Link documents whose SimHash fingerprints differ in ``bits`` places or fewer.

    A-Z are lower-cased and words end at ASCII white space.  Shingles of ``words`` words count as often as
    they occur; a text of fewer words has one, the whole sequence.  NULL texts and texts without words have
    the fingerprint zero and are linked like any others.  Identifiers are unique integers.

    Returns one row per document: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``,
    the smallest identifier reachable over links, its own included.
    """
    if not 0 < bits < 32:
        raise ValueError("bits must be from 1 to 31")
    made = stored(fingerprints(docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")), words))
    classes = stored(made.groupBy("fingerprint").agg(F.min("doc_id").alias("id")))
    found = components(close_links(classes, bits))
    labelled = classes.join(found, "id", "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return made.join(labelled, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
