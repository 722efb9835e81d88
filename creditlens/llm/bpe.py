"""Byte-level BPE encoding and decoding.

Texts are cut into pieces at the places where this pattern would cut them, without running it:

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Every character belongs to a class, and reading a class maps one of eight states to the next.  Such
maps compose associatively, so whole blocks of text are scanned side by side: first each block's own
map, then the state in which each block begins, then the pieces.  The pieces' bytes are merged by
rank, each distinct piece once.
"""

from __future__ import annotations

import base64
import functools
import heapq
import os
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.batches import free_name, pieces, spans, utf8

# Character classes.  CUT_1 and CUT_2 are apostrophes before s, t, m, d and before re, ve, ll.  A white-space
# run before other text gives up its last character: LAST_BLANK (a space, which joins what follows) or LAST_WHITE.
LETTER, NUMBER, OTHER, CUT_1, CUT_2, LAST_BLANK, LAST_WHITE, WHITE, BREAK = range(9)
# States: what the current piece is made of.  OPEN is a leading space, LEFT_1 and LEFT_2 await letters of a
# contraction, and after FRESH any character starts a piece.
FRESH, LETTERS, NUMBERS, OTHERS, OPEN, WHITES, LEFT_1, LEFT_2 = range(8)
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
BLOCK = 128
#: Distinct pieces, and bytes of them, that a worker remembers before it starts afresh.
CACHED_PIECES, CACHED_BYTES = 200_000, 4 << 20
#: Bytes of text that are encoded at once, and pieces that are looked up at once.
ENCODED_BYTES, LOOKED_UP = 256 << 10, 50_000
#: Bytes from which on a piece is merged with a queue.
LONG_PIECE = 100


def _transitions() -> tuple[np.ndarray, np.ndarray]:
    """The next state, and whether a piece begins, by class * 8 + state."""
    after, begins = np.zeros((9, 8), np.uint8), np.ones((9, 8), bool)
    runs = {LETTER: LETTERS, NUMBER: NUMBERS, OTHER: OTHERS, CUT_1: OTHERS, CUT_2: OTHERS}
    for kind, state in runs.items():
        after[kind] = state
        begins[kind, [state, OPEN]] = False
    for kind, state in ((CUT_1, LEFT_1), (CUT_2, LEFT_2)):
        after[kind, [s for s in range(8) if s not in (OTHERS, OPEN)]] = state
    after[LETTER, LEFT_1], after[LETTER, LEFT_2] = FRESH, LEFT_1
    begins[LETTER, [LEFT_1, LEFT_2]] = False
    after[LAST_BLANK], after[LAST_WHITE], after[WHITE], after[BREAK] = OPEN, FRESH, WHITES, FRESH
    begins[WHITE, WHITES] = False
    return after.ravel(), begins.ravel()


AFTER, BEGINS = _transitions()


@functools.cache
def _classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    table[WHITE_SPACE] = WHITE
    return table


def piece_starts(chars: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Marks the characters at which a piece begins.  ``first`` marks those at which a text begins."""
    kinds = _classes()[chars]
    follows = np.append(~first[1:], False)  # the next character is of the same text
    ahead = np.append(chars[1:], 0)
    after_next = np.append(chars[2:], [0, 0])[:len(chars)]
    white = kinds == WHITE
    last = white & follows & np.append(~white[1:], False)
    kinds[last] = np.where(chars[last] == 0x20, LAST_BLANK, LAST_WHITE)
    quote = np.flatnonzero((chars == ord("'")) & follows)
    one = np.isin(ahead[quote], [ord(c) for c in "stmd"])
    kinds[quote[one]] = CUT_1
    pairs = [(ord(a), ord(b)) for a, b in ("re", "ve", "ll")]
    two = np.append(follows[1:], False)[quote] & functools.reduce(
        np.logical_or, ((ahead[quote] == a) & (after_next[quote] == b) for a, b in pairs))
    kinds[quote[two]] = CUT_2
    return _scan(kinds, first)


def _scan(kinds: np.ndarray, first: np.ndarray) -> np.ndarray:
    # A text's start is one more symbol, after which any character begins a piece.
    at = np.arange(len(kinds)) + np.cumsum(first)
    height = -(-(len(kinds) + int(first.sum()) + 1) // BLOCK)
    symbols = np.full(height * BLOCK, BREAK, np.uint8)
    symbols[at] = kinds
    columns = np.ascontiguousarray(symbols.reshape(height, BLOCK).T) * np.uint8(8)
    maps = np.tile(np.arange(8, dtype=np.uint8), (height, 1))
    for column in columns:
        maps = AFTER[column[:, None] + maps]
    step = 1
    while step < height:  # maps[i] becomes the map of all blocks up to i
        maps[step:] = np.take_along_axis(maps[step:], maps[:-step].copy(), axis=1)
        step *= 2
    state = np.zeros(height, np.uint8)
    state[1:] = maps[:-1, FRESH]
    begins = np.empty(columns.shape, bool)
    for row, column in enumerate(columns):
        begins[row] = BEGINS[column + state]
        state = AFTER[column + state]
    return begins.T.ravel()[at]


class Vocabulary(dict):
    """Numbers distinct pieces in the order in which they are asked for and keeps their token ids."""

    def __init__(self, rank_file: bytes):
        super().__init__()
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.clear()

    def clear(self) -> None:
        super().clear()
        self.ids, self.ends, self.held = array("i"), array("i", [0]), 0

    def __missing__(self, piece: bytes) -> int:
        whole = self.ranks.get(piece)
        self.ids.extend(self.merge(piece) if whole is None else [whole])
        self.ends.append(len(self.ids))
        self.held += len(piece)
        self[piece] = len(self.ends) - 2
        return len(self.ends) - 2

    def encoded(self, pieces: list[bytes]) -> np.ndarray:
        """The pieces' token ids, one after another."""
        if len(self) > CACHED_PIECES or self.held > CACHED_BYTES:
            self.clear()
        codes = np.fromiter(map(self.__getitem__, pieces), np.int32, len(pieces))
        ends = np.array(self.ends)
        return np.array(self.ids)[spans(ends[codes], ends[codes + 1] - ends[codes])]

    def merge(self, piece: bytes) -> list[int]:
        """Join neighbours, the lowest rank first and the leftmost of equal ones, until none has a rank."""
        if len(piece) > LONG_PIECE:
            return self._merge_long(piece)
        get, never = self.ranks.get, len(self.ranks)
        cuts = list(range(len(piece) + 1))
        pairs = [get(piece[i:i + 2], never) for i in cuts[:-2]]
        while pairs and (rank := min(pairs)) != never:
            i = pairs.index(rank)
            del pairs[i], cuts[i + 1]
            if i < len(pairs):
                pairs[i] = get(piece[cuts[i]:cuts[i + 2]], never)
            if i:
                pairs[i - 1] = get(piece[cuts[i - 1]:cuts[i + 1]], never)
        return [self.ranks[piece[a:b]] for a, b in zip(cuts, cuts[1:])]

    def _merge_long(self, piece: bytes) -> list[int]:
        """The same with a queue of pairs, whose time grows little faster than the piece."""
        ranks, size = self.ranks, len(piece)
        end, before = list(range(1, size + 1)), list(range(-1, size))
        waiting = [(r, i, i + 2) for i in range(size - 1) if (r := ranks.get(piece[i:i + 2])) is not None]
        heapq.heapify(waiting)
        while waiting:
            _, start, stop = heapq.heappop(waiting)
            middle = end[start]
            if middle is None or middle >= size or end[middle] != stop:
                continue  # one of the two has been joined otherwise
            end[start], end[middle] = stop, None
            if stop < size:
                before[stop] = start
                if (r := ranks.get(piece[start:end[stop]])) is not None:
                    heapq.heappush(waiting, (r, start, end[stop]))
            if start and (r := ranks.get(piece[before[start]:stop])) is not None:
                heapq.heappush(waiting, (r, before[start], stop))
        return [ranks[piece[i:stop]] for i, stop in enumerate(end) if stop is not None]


@functools.lru_cache(maxsize=2)
def _vocabulary(rank_file: bytes) -> Vocabulary:
    return Vocabulary(rank_file)


@functools.lru_cache(maxsize=2)
def token_bytes(rank_file: bytes) -> tuple[np.ndarray, np.ndarray]:
    """All tokens' bytes in the order of their ranks, and where each begins (and one end more)."""
    ranks = _vocabulary(rank_file).ranks
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum([0, *map(len, tokens)])


def encode_texts(texts: pa.Array, rank_file: bytes) -> tuple[pa.Array, pa.Array]:
    """Token ids of every text, and the byte offset at which each token starts in it."""
    vocabulary = _vocabulary(rank_file)
    data, offsets = utf8(texts)
    raw = data.tobytes()
    chars = np.frombuffer(raw.decode("utf-8").encode("utf-32-le"), np.uint32)
    lead = np.flatnonzero((data & 0xC0) != 0x80)  # the byte at which each character starts
    first = np.zeros(len(chars), bool)
    full = np.flatnonzero(np.diff(offsets))
    first[np.searchsorted(lead, offsets[full])] = True
    cuts = lead[piece_starts(chars, first)] if len(chars) else lead
    bounds, ids = np.append(cuts, len(raw)), [np.zeros(0, np.int32)]
    for at in range(0, len(cuts), LOOKED_UP):
        part = bounds[at:at + LOOKED_UP + 1].tolist()
        ids.append(vocabulary.encoded([raw[a:b] for a, b in zip(part, part[1:])]))
    ids = np.concatenate(ids)
    sizes = np.diff(token_bytes(rank_file)[1])[ids]
    starts = np.cumsum(sizes) - sizes
    rows = np.searchsorted(starts, offsets)
    within = (starts - np.repeat(offsets[:-1], np.diff(rows))).astype(np.int32)
    rows = pa.array(rows, pa.int32())
    return pa.ListArray.from_arrays(rows, pa.array(ids)), pa.ListArray.from_arrays(rows, pa.array(within))


def decode_tokens(ids: pa.ListArray, starts: pa.ListArray, rank_file: bytes) -> pa.Array:
    """Put every token's bytes where it starts."""
    data, bounds = token_bytes(rank_file)
    flat, within = ids.flatten().to_numpy(), starts.flatten().to_numpy().astype(np.int64)
    sizes = np.diff(bounds)[flat]
    rows = np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy())])
    total = np.concatenate([[0], np.cumsum(sizes)])[rows]
    out = np.zeros(total[-1], np.uint8)
    out[spans(within + np.repeat(total[:-1], np.diff(rows)), sizes)] = data[spans(bounds[flat], sizes)]
    return pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(total.astype(np.int64)), pa.py_buffer(out)]).cast(pa.binary())


def read_ranks(name: str = "byte_bpe_50k.tiktoken", folder: str | None = None) -> bytes:
    """A rank file's content: one line per token, its bytes in base64 and its rank."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode(docs: DataFrame, rank_file: bytes, text_column: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Encode whole texts: the columns of ``keep``, ``token_ids`` and ``token_starts`` (byte offsets).

    Strings that look like special tokens are ordinary text.  A NULL or empty text has no tokens.
    The vocabulary is of fixed size and goes to the workers with the code.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)
    kinds, text = dict(docs.dtypes), free_name("_text", keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, text, ENCODED_BYTES):
                ids, starts = encode_texts(piece.column(text), shared.value)
                yield pa.RecordBatch.from_arrays([*(piece.column(c) for c in keep), ids, starts], [*keep, "token_ids", "token_starts"])

    return docs.select(*keep, F.col(text_column).alias(text)).mapInArrow(
        run, ", ".join(f"{c} {kinds[c]}" for c in keep) + ", token_ids array<int>, token_starts array<int>")


def decode(tokens: DataFrame, rank_file: bytes, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Decode ``token_ids`` placed at ``token_starts``: the columns of ``keep``, and ``decoded`` as bytes."""
    shared = tokens.sparkSession.sparkContext.broadcast(rank_file)
    kinds = dict(tokens.dtypes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                decoded = decode_tokens(part.column("token_ids"), part.column("token_starts"), shared.value)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), decoded], [*keep, "decoded"])

    return tokens.select(*dict.fromkeys([*keep, "token_ids", "token_starts"])).mapInArrow(
        run, ", ".join(f"{c} {kinds[c]}" for c in keep) + ", decoded binary")
