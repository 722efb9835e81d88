"""Fingerprints that stay alike when a part of the text changes.

A rolling hash over the last seven bytes decides where a text is cut, so an insertion moves the cuts
near it only.  Every chunk contributes one letter.  How often the text is cut depends on its length;
each fingerprint holds the letters for that block size and for twice it, so that texts of somewhat
different lengths can be compared.  Likeness is the edit distance between letters of one block size.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.llm.batches import pieces, spans, utf8
from creditlens.llm.hashing import RangeHashes

WINDOW = 7
#: A text is cut into half as many to as many chunks as this, on average.
CHUNKS = 96
#: No chunk is longer than this many block sizes, so that endless repetition leaves letters, too.
LONGEST = 4
#: The likeness by letters that unrelated texts reach by chance; it counts as 0.
CHANCE = 0.15
LETTERS = np.frombuffer((string.ascii_letters + string.digits + "+/").encode(), np.uint8)


def fingerprint_texts(texts: pa.Array) -> list[str]:
    """``block size:letters:letters at twice the size`` for every text; equal texts have equal ones."""
    data, offsets = utf8(texts)
    sizes = np.diff(offsets)
    doubling = np.ceil(np.log2(np.maximum(sizes, CHUNKS) / CHUNKS)).astype(np.uint64)
    hashes, at = RangeHashes(data), np.arange(len(data))
    begin = np.repeat(offsets[:-1], sizes)
    rolling = hashes(np.maximum(at - WINDOW + 1, begin), at + 1)
    last = np.zeros(len(data), bool)
    last[offsets[1:][sizes > 0] - 1] = True
    signatures = []
    for more in (0, 1):
        block = np.uint64(1) << (doubling + np.uint64(more))
        ends = np.flatnonzero(((rolling & np.repeat(block - np.uint64(1), sizes)) == 0) | last) + 1
        starts = np.concatenate([[0], ends[:-1]])
        longest = np.repeat(block.astype(np.int64) * LONGEST, sizes)[ends - 1]
        parts = -(-(ends - starts) // longest)
        starts = np.repeat(starts, parts) + spans(np.zeros_like(parts), parts) * np.repeat(longest, parts)
        ends = np.append(starts[1:], len(data)) if len(starts) else starts
        letters = LETTERS[hashes(starts, ends) >> np.uint64(58)].tobytes().decode()
        signatures.append((letters, np.searchsorted(ends, offsets, "right").tolist()))
    (one, a), (two, b) = signatures
    return [f"{1 << k}:{one[a[i]:a[i + 1]]}:{two[b[i]:b[i + 1]]}" for i, k in enumerate(doubling.tolist())]


def fingerprints(docs: DataFrame, texts: dict[str, str], keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Fingerprint whole texts: the columns of ``keep``, and for each name in ``texts`` the fingerprint of
    the column it maps to.  A NULL text counts as empty."""
    kinds = dict(docs.dtypes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        longest = next(iter(texts.values()))
        for batch in batches:
            for piece in pieces(batch, longest):
                made = [pa.array(fingerprint_texts(piece.column(c)), pa.string()) for c in texts.values()]
                yield pa.RecordBatch.from_arrays([*(piece.column(c) for c in keep), *made], [*keep, *texts])

    return docs.select(*dict.fromkeys([*keep, *texts.values()])).mapInArrow(
        run, ", ".join([*(f"{c} {kinds[c]}" for c in keep), *(f"{name} string" for name in texts)]))


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 (as unrelated texts, or of incompatible block sizes) to 1."""
    def part(c: Column, i: int) -> Column:
        return F.split_part(c, F.lit(":"), F.lit(i + 1))

    def alike(x: Column, y: Column) -> Column:
        longest = F.greatest(F.length(x), F.length(y), F.lit(1))
        return F.greatest(F.lit(0.0), (1 - F.levenshtein(x, y) / longest - CHANCE) / (1 - CHANCE))

    size_a, size_b = part(a, 0).cast("long"), part(b, 0).cast("long")
    return (F.when(a == b, 1.0)
            .when(size_a == size_b, F.greatest(alike(part(a, 1), part(b, 1)), alike(part(a, 2), part(b, 2))))
            .when(size_a == 2 * size_b, alike(part(a, 1), part(b, 2)))
            .when(size_b == 2 * size_a, alike(part(a, 2), part(b, 1)))
            .otherwise(0.0))
