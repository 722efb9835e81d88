"""Passages that an earlier document already has.

A position is repeated if the next LENGTH bytes also start somewhere in a document with a smaller
identifier: its longest previous factor is that long or longer.  In a suffix array this shows from the
neighbours.  Suffixes with LENGTH bytes in common stand in one run, and within it a previous or next
smaller position exists for all but those of the smallest document.

One suffix array of a whole corpus would fit no machine.  Suffixes are therefore dealt out by content:
the smallest hash among the short strings within LENGTH bytes is an anchor that equal strings share, so
equal suffixes meet in one bucket, where a small suffix array orders them.  Positions whose anchor
occurs in one document only cannot be repeated and are left out beforehand.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.batches import pieces, spans, utf8
from creditlens.llm.hashing import RangeHashes

LENGTH = 50
#: Bytes of the short strings that serve as anchors.
ANCHOR = 18
#: Bytes of text per bucket of anchors, and per bucket of suffixes.
ANCHOR_BUCKET, SUFFIX_BUCKET = 32 << 20, 4 << 20
#: Fewest buckets, so that small inputs keep all cores busy, too.
BUCKETS = 32
#: Positions or bytes that are expanded at once.
AT_ONCE = 1 << 20
_PLACE = np.uint64((1 << 31) - 1)


def _smallest_in(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def anchored_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring positions with the same anchor: text index, first position, count and anchor hash.

    Only positions with ``length`` bytes of their text ahead belong to a run.
    """
    if len(data) < length:
        empty = np.zeros(0, np.int64)
        return empty, empty, empty, empty.astype(np.uint64)
    at = np.arange(len(data) - ANCHOR + 1)
    hashes = RangeHashes(data)(at, at + ANCHOR)
    # Among equal hashes the leftmost counts, alike in equal strings.
    lowest = _smallest_in((hashes & ~_PLACE) | at.astype(np.uint64), length - ANCHOR + 1) & _PLACE
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(lowest)]
    fits = np.flatnonzero(np.arange(len(lowest)) + length <= offsets[text + 1])
    anchor, text = lowest[fits].astype(np.int64), text[fits]
    new = np.ones(len(fits), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    return text[first], fits[first], np.diff(np.append(first, len(fits))), hashes[anchor[first]]


def _dealt(bucket: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """The columns' values bucket by bucket, as bytes."""
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.append(True, np.diff(bucket[order]) != 0)) if len(order) else order
    for a, b in zip(cuts, np.append(cuts[1:], len(order))):
        yield (int(bucket[order[a]]), *(c[order[a:b]].tobytes() for c in columns))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)


def _joined(table: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(column).to_pylist()), kind)


def _shared_anchors(texts: DataFrame, length: int, buckets: int) -> DataFrame:
    """For every ``doc_id`` the anchors (half of their hashes) that other documents have, too, as ``anchors``."""
    asked = pa.schema([("bucket", pa.int32()), ("docs", pa.binary()), ("anchors", pa.binary())])
    told = pa.schema([("doc_id", pa.int64()), ("anchors", pa.binary())])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                text, _, _, anchor = anchored_runs(*utf8(piece.column("text")), length)
                docs = piece.column("doc_id").to_numpy()[text]
                yield _batch(list(_dealt((anchor % np.uint64(buckets)).astype(np.int64), docs, (anchor >> np.uint64(32)).astype(np.uint32))), asked)

    def tell(table: pa.Table) -> pa.Table:
        docs, anchors = _joined(table, "docs", np.int64), _joined(table, "anchors", np.uint32)
        order = np.argsort(anchors, kind="stable")
        group = np.cumsum(np.append(False, np.diff(anchors[order]) != 0))
        begin = np.flatnonzero(np.append(True, np.diff(group) != 0))
        several = np.minimum.reduceat(docs[order], begin) != np.maximum.reduceat(docs[order], begin)
        kept = np.sort(order[several[group]])
        return pa.Table.from_batches([_batch(list(_dealt(docs[kept], anchors[kept])), told)], told)

    return texts.mapInArrow(ask, "bucket int, docs binary, anchors binary").groupBy("bucket").applyInArrow(
        tell, "doc_id long, anchors binary").groupBy("doc_id").agg(F.collect_list("anchors").alias("anchors"))


def _portions(sizes: np.ndarray) -> Iterator[slice]:
    """Cut a list of things of these sizes into slices of about AT_ONCE."""
    part = np.cumsum(sizes) // AT_ONCE
    cuts = np.flatnonzero(np.append(True, np.diff(part) != 0)) if len(part) else []
    yield from map(slice, cuts, [*cuts[1:], len(sizes)])


def earlier_positions(docs: np.ndarray, starts: np.ndarray, counts: np.ndarray, data: np.ndarray, length: int) -> np.ndarray:
    """Positions whose ``length`` bytes also start in an earlier document, as rows of document, first and last.

    Snippet i holds ``counts[i]`` positions of document ``docs[i]`` from ``starts[i]`` on, and its bytes
    reach ``length`` - 1 beyond the last.
    """
    sizes = counts + length - 1
    begin = np.cumsum(sizes) - sizes
    names = [np.zeros(0, np.uint64)]
    for part in _portions(sizes):
        low = begin[part.start]
        names.append(RangeHashes(data[low:begin[part.stop - 1] + sizes[part.stop - 1]])(begin[part] - low, begin[part] - low + sizes[part]))
    _, first, same = np.unique(np.concatenate(names), return_index=True, return_inverse=True)
    earliest = np.full(len(first), np.iinfo(np.int64).max)
    np.minimum.at(earliest, same, docs)

    # The suffix array of the distinct snippets' positions: by their first eight bytes, and by a hash of all
    # of them from there on, which brings equal ones together as well.
    data, counts_of = data[spans(begin[first], sizes[first])], counts[first]
    suffixes = spans(np.cumsum(sizes[first]) - sizes[first], counts_of)
    words = np.zeros(len(data), np.uint64)
    for k in range(8):
        words <<= np.uint64(8)
        words[:len(data) - k] |= data[k:]
    order = np.lexsort((RangeHashes(data)(suffixes, suffixes + length), words[suffixes]))
    differs, ordered = np.zeros(max(len(order) - 1, 0), bool), suffixes[order]
    for k in (*range(0, length - 7, 8), length - 8):
        key = words[ordered + k]
        differs |= key[1:] != key[:-1]
    smallest = np.minimum.reduceat(np.repeat(earliest, counts_of)[order], np.flatnonzero(np.append(True, differs)))
    previous = np.empty(len(order), np.int64)
    previous[order] = smallest[np.cumsum(np.append(False, differs))]

    held, runs = np.cumsum(counts_of) - counts_of, [np.zeros((0, 3), np.int64)]
    in_order = np.lexsort((starts, docs))
    for part in _portions(counts[in_order]):
        i = in_order[part]
        doc, at = np.repeat(docs[i], counts[i]), spans(starts[i], counts[i])
        repeated = previous[spans(held[same[i]], counts[i])] < doc
        doc, at = doc[repeated], at[repeated]
        opens = np.flatnonzero(np.append(True, (np.diff(doc) != 0) | (np.diff(at) != 1))[:len(doc)])
        closes = np.append(opens[1:], len(doc))[:len(opens)] - 1
        runs.append(np.stack([doc[opens], at[opens], at[closes]], axis=1))
    return np.concatenate(runs)


def _repeated_positions(texts: DataFrame, length: int, buckets: int) -> DataFrame:
    """For every ``doc_id`` its repeated positions as ``runs``: pairs of a first and a last one."""
    sent = pa.schema([("bucket", pa.int32()), ("docs", pa.binary()), ("starts", pa.binary()), ("counts", pa.binary()), ("data", pa.binary())])
    told = pa.schema([("doc_id", pa.int64()), ("runs", pa.binary())])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                data, offsets = utf8(piece.column("text"))
                text, start, count, anchor = anchored_runs(data, offsets, length)
                half, rows = (anchor >> np.uint64(32)).astype(np.uint32), np.searchsorted(text, np.arange(piece.num_rows + 1))
                known = [np.frombuffer(b"".join(parts or []), np.uint32) for parts in piece.column("anchors").to_pylist()]
                kept = np.concatenate([np.zeros(0, bool), *(np.isin(half[a:b], own) for a, b, own in zip(rows, rows[1:], known))])
                text, start, count, bucket = text[kept], start[kept], count[kept], (anchor[kept] % np.uint64(buckets)).astype(np.int64)
                docs, out = piece.column("doc_id").to_numpy()[text], []
                order = np.argsort(bucket, kind="stable")
                cuts = np.flatnonzero(np.append(True, np.diff(bucket[order]) != 0)) if len(order) else order
                for a, b in zip(cuts, np.append(cuts[1:], len(order))):
                    i = order[a:b]
                    out.append((int(bucket[i[0]]), docs[i].tobytes(), (start - offsets[text])[i].astype(np.int32).tobytes(),
                                count[i].astype(np.uint8).tobytes(), data[spans(start[i], count[i] + length - 1)].tobytes()))
                yield _batch(out, sent)

    def match(table: pa.Table) -> pa.Table:
        runs = earlier_positions(_joined(table, "docs", np.int64), _joined(table, "starts", np.int32).astype(np.int64),
                                 _joined(table, "counts", np.uint8).astype(np.int64), _joined(table, "data", np.uint8), length)
        return pa.Table.from_batches([_batch(list(_dealt(runs[:, 0], runs[:, 1:].astype(np.int32))), told)], told)

    return texts.mapInArrow(send, "bucket int, docs binary, starts binary, counts binary, data binary").groupBy("bucket").applyInArrow(
        match, "doc_id long, runs binary").groupBy("doc_id").agg(F.collect_list("runs").alias("runs"))


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = LENGTH) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts in an earlier document.

    Documents are ordered by their identifiers, which are unique integers.  Texts are UTF-8 bytes, a
    NULL text is empty, and matches are judged on the texts as given and never cross documents.

    Returns one row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and
    ``kept``, the remaining bytes.
    """
    if not ANCHOR <= length <= ANCHOR + 200:
        raise ValueError(f"length must be from {ANCHOR} to {ANCHOR + 200}")
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shared = _shared_anchors(texts, length, max(BUCKETS, math.ceil(size / ANCHOR_BUCKET)))
    # Both joins keep all texts, so Spark shuffles the texts once for the two of them.
    runs = _repeated_positions(texts.join(shared, "doc_id", "left").select("doc_id", "text", "anchors"), length, max(BUCKETS, math.ceil(size / SUFFIX_BUCKET)))
    made = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                data, offsets = utf8(piece.column("text"))
                change = np.zeros(len(data) + 1, np.int32)
                for begin, parts in zip(offsets.tolist(), piece.column("runs").to_pylist()):
                    if parts:
                        pairs = np.frombuffer(b"".join(parts), np.int32).reshape(-1, 2)
                        np.add.at(change, begin + pairs[:, 0], 1)
                        np.add.at(change, begin + pairs[:, 1] + length, -1)
                gone = np.cumsum(change)[:-1] > 0
                opens = gone.copy()
                opens[1:] &= ~gone[:-1]
                opens[offsets[:-1][np.diff(offsets) > 0]] |= gone[offsets[:-1][np.diff(offsets) > 0]]
                count = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks)])[offsets])
                removed, left = count(gone), data[~gone].tobytes()
                ends = np.concatenate([[0], np.cumsum(np.diff(offsets) - removed)]).tolist()
                yield pa.RecordBatch.from_arrays([
                    piece.column("doc_id"), pa.array(np.diff(offsets)), pa.array(removed), pa.array(count(opens)),
                    pa.array([left[a:b] for a, b in zip(ends, ends[1:])], pa.binary())], schema=made)

    return texts.join(runs, "doc_id", "left").select("doc_id", "text", "runs").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
