"""Word shingles as 64-bit hashes, and their one-permutation MinHash signatures."""

from __future__ import annotations

import numpy as np

from creditlens.llm.hashing import RangeHashes, mix

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each white-space separated word, A-Z lower-cased, and the index of its text."""
    # A break before every text keeps words from running on into the next one.
    at = np.arange(len(data)) + np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)) + 1
    spread = np.full(len(data) + len(offsets), 0x20, np.uint8)
    spread[at] = _LOWER[data]
    inside = ~_SPACE[spread]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    text_starts = offsets[:-1] + np.arange(len(offsets) - 1)
    return RangeHashes(spread)(starts, ends), np.searchsorted(text_starts, starts, "right") - 1


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Every text's distinct shingles, as (text index, hash), sorted by both.

    A text with fewer than ``words`` words has one shingle, its whole word sequence; one without
    words has none.
    """
    hashes, text = word_hashes(data, offsets)
    counts = np.bincount(text, minlength=len(offsets) - 1)
    span = np.minimum(counts, words)[text]
    place = np.arange(len(text)) - (np.cumsum(counts) - counts)[text]
    first = np.flatnonzero(place + span <= counts[text])
    value = np.zeros(len(first), np.uint64)
    for k in range(words):
        more = span[first] > k
        value[more] = mix(value[more] * np.uint64(3) + hashes[first[more] + k] + np.uint64(k + 1))
    text = text[first]
    order = np.lexsort((value, text))
    text, value = text[order], value[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (value[1:] != value[:-1])
    return text[new], value[new]


def signatures(text: np.ndarray, value: np.ndarray, n_texts: int, bins: int) -> np.ndarray:
    """One-permutation MinHash with optimal densification: a row of ``bins`` values per text.

    The hash range is cut into ``bins`` equal parts, each keeping its smallest hash.  An empty bin
    takes the value of a non-empty one, chosen by hashing (bin, attempt) until one is found, alike
    for every text.  Rows of texts without shingles stay zero.
    """
    if bins & (bins - 1):
        raise ValueError("bins must be a power of two")
    part = (value >> np.uint64(64 - (bins.bit_length() - 1))).astype(np.int64)
    first = np.ones(len(text), bool)
    first[1:] = (text[1:] != text[:-1]) | (part[1:] != part[:-1])
    out, full = np.zeros((n_texts, bins), np.uint64), np.zeros((n_texts, bins), bool)
    out[text[first], part[first]] = value[first]
    full[text[first], part[first]] = True
    row, col = np.nonzero(~full & full.any(axis=1)[:, None])
    attempt = 1
    while len(row):
        other = (mix((col * 1_000_003 + attempt).astype(np.uint64)) & np.uint64(bins - 1)).astype(np.int64)
        hit = full[row, other]
        out[row[hit], col[hit]] = out[row[hit], other[hit]]
        row, col, attempt = row[~hit], col[~hit], attempt + 1
    return out


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """One key per band of ``rows`` neighbouring bins; the band's number is part of the key."""
    bands = signature.shape[1] // rows
    keys = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(signature), 1))
    for k in range(rows):
        keys = mix(keys * np.uint64(5) + signature[:, k:bands * rows:rows])
    return keys
