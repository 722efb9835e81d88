"""Text columns as byte arrays, in pieces of bounded size.

Arrow hands a Python worker up to ten thousand rows at once, which for long texts is far
more than the arrays built over them should hold.  The operators here therefore walk over
a batch in pieces of a few megabytes; a single longer text is a piece of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 2 << 20


def free_name(name: str, taken: Iterable[str]) -> str:
    """``name``, or a longer one if a column is already called that (Spark ignores case)."""
    used = {column.lower() for column in taken}
    while name.lower() in used:
        name += "_"
    return name


def pieces(batch: pa.RecordBatch, column: str, max_bytes: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut ``batch`` into runs of rows whose ``column`` holds at most ``max_bytes`` (one row at least)."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    start, held = 0, 0
    for row, size in enumerate(sizes.tolist()):
        if held and held + size > max_bytes:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += size
    yield batch.slice(start)


def utf8(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes in one array, and the offset at which each begins (one more at the end).

    NULL is the empty text.
    """
    filled = pc.fill_null(values.cast(pa.large_string()), "")
    offsets = np.frombuffer(filled.buffers()[1], np.int64)[filled.offset:filled.offset + len(filled) + 1]
    data = filled.buffers()[2]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(filled) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers starts[i], starts[i] + 1, ... of every span, one after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)
