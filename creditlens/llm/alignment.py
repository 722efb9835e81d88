"""Tokens of one tokenizer aligned with those of another.

Both tokenizers cut the same bytes, so wherever tokens of both end together, the text up to there is
covered by whole tokens of either.  Such common ends cut a text into the smallest groups of tokens that
stand for each other.  They are found by dividing: a common end near the middle of an interval is looked
up by bisection and both halves are searched further; an interval without one is a group.  All texts and
intervals of a batch are divided side by side.

The two tokens before a common end are linked.  How often the corpus links a pair tells which token of
one vocabulary is the usual counterpart of one of the other's.
"""

from __future__ import annotations

import base64
import functools
import itertools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.llm.batches import pieces, spans, utf8
from creditlens.llm.bpe import ENCODED_BYTES, encode_texts, token_bytes

BLANK = "▁"
#: Where a text is cut before the pieces are merged by rank.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters from which on a text is given to the piece model in parts, and encoded without patterns.
LONG_TEXT = 100_000


def read_piece_model(name: str = "piece_bpe_32k.model", folder: str | None = None) -> bytes:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@functools.lru_cache(maxsize=2)
def _piece_model(model: bytes) -> tuple[sentencepiece.SentencePieceProcessor, np.ndarray, np.ndarray, bool]:
    """The model, all pieces' bytes with the places where they begin, and whether blanks only begin pieces."""
    loaded = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [loaded.id_to_piece(i) for i in range(loaded.get_piece_size())]
    raw = [bytes([int(name[3:5], 16)]) if loaded.is_byte(i) else name.replace(BLANK, " ").encode() for i, name in enumerate(names)]
    return (loaded, np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]),
            not any(BLANK in name.lstrip(BLANK) for name in names))


@functools.lru_cache(maxsize=2)
def _rank_encoder(ranks: bytes) -> tiktoken.Encoding:
    known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=known, special_tokens={})


def encode_ranked(text: str, ranks: bytes) -> list[int]:
    """The token ids of one text.  The other encoder's patterns give up on very long runs of white space."""
    if len(text) > LONG_TEXT:
        return encode_texts(pa.array([text]), ranks)[0][0].as_py()
    return _rank_encoder(ranks).encode_ordinary(text)


def _parts(text: str) -> list[str]:
    """Cut a long text before words.  The model puts the blank that is left out here before each part again."""
    parts, start = [], 0
    while (at := text.find(" ", start + LONG_TEXT)) > 0:
        while at > 0 and text[at - 1] in (" ", BLANK):
            at = text.find(" ", at + 1)
        if not 0 < at < len(text) - 1:
            break
        parts.append(text[start:at])
        start = at + 1
    return [*parts, text[start:]]


def encode_pieces(texts: list[str], model: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The piece ids of all texts, and the number of them in each text."""
    loaded, _, _, divisible = _piece_model(model)
    parts = [_parts(text) if divisible and len(text) > 2 * LONG_TEXT else [text] for text in texts]
    ids = loaded.encode([*itertools.chain.from_iterable(parts)], num_threads=1) if texts else []
    counts = np.fromiter(map(len, ids), np.int64, len(ids))
    first = np.cumsum([0, *map(len, parts)])
    return np.fromiter(itertools.chain.from_iterable(ids), np.int32, counts.sum()), np.diff(np.append(0, np.cumsum(counts))[first])


def common_ends(a: np.ndarray, b: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Places in ``a`` of ends that ``b`` has, too; both are ascending.

    Interval i is searched from place ``first[i]`` on; its end, at ``last[i]``, is a common one.
    """
    found, low, high = [last], first, last
    tried = np.zeros(len(low), np.int64)
    while len(low):
        # From the middle outwards: left, right, left ...
        at = (low + high) // 2 + np.where(tried % 2, -1, 1) * ((tried + 1) // 2)
        open_ = tried < high - low
        low, high, tried, at = low[open_], high[open_], tried[open_], at[open_]
        shared = b[np.searchsorted(b, a[at])] == a[at]
        cut = at[shared]
        found.append(cut)
        low, high = (np.concatenate(parts) for parts in ((low[~shared], low[shared], cut + 1), (high[~shared], cut, high[shared])))
        tried = np.concatenate([tried[~shared] + 1, np.zeros(2 * len(cut), np.int64)])
    return np.sort(np.concatenate(found))


def _names(n: int, end: str) -> list[str]:
    return [f"{i}{mark}" for i in range(n) for mark in (",", end)]


@functools.lru_cache(maxsize=2)
def _all_names(n_a: int, n_b: int) -> list[str]:
    return _names(n_a, "|") + _names(n_b, ";")


def align_texts(texts: pa.Array, ranks: bytes, model: bytes) -> dict[str, pa.Array]:
    """The columns that ``align_tokens`` returns beside the identifier."""
    texts = [text or "" for text in texts.to_pylist()]
    b_ids, n_b = encode_pieces(texts, model)
    _, b_data, b_bounds, _ = _piece_model(model)
    spaced = [f" {text}" if text else "" for text in texts]
    data, offsets = utf8(pa.array(spaced, pa.large_string()))

    # Texts that the pieces don't spell out are left without tokens.
    sizes, row = np.diff(b_bounds)[b_ids], np.repeat(np.arange(len(texts)), n_b)
    spelt = np.bincount(row, sizes, len(texts)).astype(np.int64)
    good = spelt == np.diff(offsets)
    taken = good[row]
    same = b_data[spans(b_bounds[b_ids[taken]], sizes[taken])] == data[np.repeat(good, np.diff(offsets))]
    owner = np.repeat(np.flatnonzero(good), spelt[good])
    good[owner[~same]] = False
    b_ids, b_row, b_sizes = b_ids[good[row]], row[good[row]], sizes[good[row]]
    a_lists = [encode_ranked(text, ranks) if ok else [] for text, ok in zip(spaced, good.tolist())]
    n_a = np.fromiter(map(len, a_lists), np.int64, len(texts))
    a_ids = np.fromiter(itertools.chain.from_iterable(a_lists), np.int32, n_a.sum())
    a_bounds = token_bytes(ranks)[1]
    a_row = np.repeat(np.arange(len(texts)), n_a)

    a_ends, b_ends = np.cumsum(np.diff(a_bounds)[a_ids]), np.cumsum(b_sizes)
    after = np.searchsorted(a_row, np.arange(len(texts)), "right")
    first = np.searchsorted(a_row, np.arange(len(texts)))
    full = after > first
    cuts_a = common_ends(a_ends, b_ends, first[full], after[full] - 1)
    cuts_b = np.searchsorted(b_ends, a_ends[cuts_a])

    # Each group's tokens of the first tokenizer, then those of the second, with what follows each of them.
    n_names, last_a, last_b = 2 * (len(a_bounds) - 1), np.zeros(len(a_ids), np.int64), np.zeros(len(b_ids), np.int64)
    last_a[cuts_a] = last_b[cuts_b] = 1
    groups_a, groups_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    codes = np.empty(len(a_ids) + len(b_ids), np.int64)
    codes[np.arange(len(a_ids)) + np.append(0, cuts_b + 1)[groups_a]] = 2 * a_ids + last_a
    codes[np.arange(len(b_ids)) + (cuts_a + 1)[groups_b] if len(b_ids) else []] = n_names + 2 * b_ids + last_b
    names = _all_names(len(a_bounds) - 1, len(b_bounds) - 1)
    n_b = np.bincount(b_row, minlength=len(texts))
    written, ends = [*map(names.__getitem__, codes.tolist())], np.append(0, np.cumsum(n_a + n_b)).tolist()
    groups = ["".join(written[i:j])[:-1] for i, j in zip(ends, ends[1:])]
    links = (a_ids[cuts_a].astype(np.int64) << 32) | b_ids[cuts_b]
    rows = np.searchsorted(a_row[cuts_a], np.arange(len(texts) + 1))
    return {"n_a": pa.array(n_a, pa.int64()), "n_b": pa.array(n_b, pa.int64()), "groups": pa.array(groups, pa.string()),
            "links": pa.ListArray.from_arrays(pa.array(rows, pa.int32()), pa.array(links))}


def align_tokens(docs: DataFrame, ranks: bytes, model: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Align the tokens of whole texts by a byte-level BPE rank file and by a sentence piece model.

    The piece model puts a space before each text, so the other one gets it, too.  NULL and empty texts
    have no tokens, nor have texts that the pieces spell differently (with U+2581 for a blank, say).

    Returns ``doc_id``, ``n_a`` and ``n_b`` (tokens of either), ``groups`` (``a1,a2|b1;a3|b2,b3``: the ids of
    both in each group) and ``links``, a number ``a << 32 | b`` for each pair of tokens that end together.
    """
    shared = docs.sparkSession.sparkContext.broadcast((ranks, model))
    kind = dict(docs.dtypes)[id_column]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text", ENCODED_BYTES):
                made = {"doc_id": piece.column("doc_id")} | align_texts(piece.column("text"), *shared.value)
                yield pa.RecordBatch.from_arrays([*made.values()], [*made])

    return docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        run, f"doc_id {kind}, n_a long, n_b long, groups string, links array<long>")


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of tokens is linked: ``link``, ``n``, and ``best`` if no other has its second token more often.

    Of two tokens that end together one ends with the other, so there are no more pairs than the
    vocabularies have tokens within the ends of tokens: some hundred thousand, however large the corpus.
    """
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n"))
    second = Window.partitionBy(F.col("link").bitwiseAND(F.lit(0xFFFFFFFF)))
    return counts.withColumn("best", F.col("n") == F.max("n").over(second))


def rate_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Per document with links: ``doc_id``, ``n_links``, ``n_best`` (links to the usual counterpart) and ``count_sum``."""
    return aligned.select("doc_id", F.explode("links").alias("link")).join(F.broadcast(counts), "link").groupBy("doc_id").agg(
        F.count("*").alias("n_links"), F.count_if("best").alias("n_best"), F.sum("n").alias("count_sum"))
