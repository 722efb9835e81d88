"""Toxicity of texts whose words may be disguised.

Words are restored first.  A disguised word is read as a noisy channel's output: each character may
stand for several letters (1d10t), a repeated letter for one (idiiot), and a blank or dot between single
letters for nothing or a word's end (an i d i o t).  Of all readings, the Viterbi path through this lattice is the
likeliest under a trigram model of letters, which is counted over all texts.

The restored words are then scored by how much more often they, or their beginnings, occur in texts
labelled toxic.  The score is calibrated on labelled texts that did not contribute to it.
"""

from __future__ import annotations

import functools
import math
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from creditlens.llm.batches import free_name, pieces
from creditlens.llm.stored import stored

#: Letters that a character can stand for.
DISGUISES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
             "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "(": "c"}
DISGUISED, DOUBLED, DROPPED = 1.0, 2.5, 0.5  # costs in nats: a disguise, a second letter and a further one left out
SYMBOLS = 28  # a word's end, a to z, and any other letter
#: Labelled texts from which the score is learned, at most.
SAMPLE = 20_000
FOLDS = 3
BEGINNINGS = (4, 5, 6)
#: Words that decide a text's score: its most telling ones.
TELLING = 4
#: Tokens that a worker remembers.
REMEMBERED = 150_000
SPACED = re.compile(r"(?<![^\W_])(?:[^\W_]|[@$!|+€(])(?:[\s.*_-]{1,3}(?:[^\W_]|[@$!|+€(])){2,}(?![^\W_])")
BETWEEN = re.compile(r"[\s.*_-]+")
WORDS = re.compile(r"[^\W\d_]+")
PARTS = re.compile(r"(?:[^\W_]|[@$!|+€(])+")
REPEATED = re.compile(r"(.)\1+")
NOISY = re.compile(rf"[{re.escape(''.join(DISGUISES))}]|(.)\1")
NUMBER = re.compile(r"[$€+-]?[\d.,:/%-]+[$€+]?")
#: Punctuation around words; what can stand for a letter may belong to the word.
EDGES = ".,;:!?\"'()[]{}%&#*-_/\\<>=~^`"
SURE_EDGES = "".join(c for c in EDGES if c not in DISGUISES)


def letter_trigrams(docs: DataFrame) -> np.ndarray:
    """The cost of each letter after two others, from counts over all of ``text``: SYMBOLS**3 numbers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                text = "\n".join(x or "" for x in piece.column("text").to_pylist()).lower()
                chars = np.frombuffer(f"\n\n{text}\n".encode("utf-32-le"), np.uint32)
                codes = np.where(chars < 0xC0, 0, SYMBOLS - 1)
                plain = (chars >= ord("a")) & (chars <= ord("z"))
                codes[plain] = chars[plain] - ord("a") + 1
                codes = codes[np.append(True, (codes[1:] != 0) | (codes[:-1] != 0))]
                # After a word's end, what stood before it says nothing about the next word.
                first = np.where(codes[1:-1] == 0, 0, codes[:-2])
                counts = np.bincount((first * SYMBOLS + codes[1:-1]) * SYMBOLS + codes[2:], minlength=SYMBOLS ** 3)
                seen = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(counts[seen], pa.int64())], ["trigram", "n"])

    counts = np.full(SYMBOLS ** 3, 0.01)
    for row in docs.select("text").mapInArrow(run, "trigram int, n long").groupBy("trigram").agg(F.sum("n").alias("n")).collect():
        counts[row.trigram] += row.n
    table = counts.reshape(-1, SYMBOLS)
    return -np.log(table / table.sum(axis=1, keepdims=True)).ravel()


def _code(letter: str) -> int:
    return ord(letter) - 96 if "a" <= letter <= "z" else SYMBOLS - 1


def read_disguised(token: str, costs: np.ndarray) -> str:
    """The likeliest reading of a lower-case token, or of single letters with blanks between them."""
    paths = {(0, 0): (0.0, None)}  # what was read is a chain of letters, the last one first
    run = 0
    for i, char in enumerate(token):
        if char == " ":
            options = [("", 0.0), (" ", 0.0)]
        else:
            options = [(letter, DISGUISED) for letter in DISGUISES.get(char, "")] or ([(char, 0.0)] if char.isalpha() else [("", 0.0)])
        run = run + 1 if i and char == token[i - 1] else 0
        if run:
            options.append(("", DOUBLED if run == 1 else DROPPED))
        reached = {}
        for (a, b), (cost, read) in paths.items():
            for letter, extra in options:
                total, after, longer = cost + extra, (a, b), read
                if letter:
                    c = 0 if letter == " " else _code(letter)
                    total += costs[(a * SYMBOLS + b) * SYMBOLS + c]
                    after, longer = (b, c) if c else (0, 0), (letter, read)
                if after not in reached or total < reached[after][0]:
                    reached[after] = total, longer
        paths = reached
    read = min(((cost + costs[(a * SYMBOLS + b) * SYMBOLS], read) for (a, b), (cost, read) in paths.items()), key=lambda x: x[0])[1]
    letters = []
    while read:
        letter, read = read
        letters.append(letter)
    return "".join(reversed(letters))


def tokens_of(text: str) -> set[str]:
    """The different lower-case tokens of a text, and its runs of single letters with one blank between them."""
    text = text.lower()
    return {*text.split(), *(BETWEEN.sub(" ", spaced) for spaced in SPACED.findall(text))}


def restored(token: str, costs: np.ndarray) -> tuple[str, ...]:
    """The words that a token can stand for: as it is written, and as its disguises are read."""
    if token.isalpha() and not REPEATED.search(token):
        return (token,)
    if " " in token:
        return tuple({*read_disguised(token, costs).split(), *restored(token.replace(" ", ""), costs)})
    words = {*WORDS.findall(token)}
    if NOISY.search(token) and not NUMBER.fullmatch(token.strip(EDGES)):
        # A symbol at an edge is punctuation or a letter: "(lown" but "(clown)".
        cores = {core.rstrip(right) for core in (token.lstrip(EDGES), token.lstrip(SURE_EDGES)) for right in (EDGES, SURE_EDGES)}
        words.update(read_disguised(core, costs) for core in {*cores, *PARTS.findall(token)} if NOISY.search(core))
    return tuple(words - {""})


@dataclass
class ToxicityModel:
    """Letter costs, the weight of each word ("word ") or beginning, and the calibration."""

    costs: np.ndarray
    weights: dict[str, float]
    slope: float
    offset: float


def _features(word: str) -> list[str]:
    return [word + " ", *(word[:k] for k in BEGINNINGS if len(word) >= k)]


def _worths(weights: dict[str, float]) -> Callable[[str], float]:
    """What a word is worth: the highest weight of its features.  Few words begin like any feature at all."""
    opening = min(BEGINNINGS)
    openings = {feature[:opening] for feature in weights}
    return lambda word: max(weights.get(f, 0.0) for f in _features(word)) if f"{word} "[:opening] in openings else 0.0


def _evidence(words: Iterable[str], worth: Callable[[str], float]) -> float:
    return sum(sorted(map(worth, words), reverse=True)[:TELLING])


def _weights(counts: dict[str, np.ndarray], sizes: np.ndarray) -> dict[str, float]:
    """Log odds of each feature, less one standard error; counts and sizes are (clean, toxic)."""
    found = {}
    for feature, (clean, toxic) in counts.items():
        if toxic >= 2:
            odds = math.log((toxic + .5) / (sizes[1] + 1)) - math.log((clean + .5) / (sizes[0] + 1))
            odds -= math.sqrt(1 / (toxic + .5) + 1 / (clean + .5))
            if odds > .5:
                found[feature] = odds
    return found


def _calibrated(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton's method."""
    x, w = np.c_[evidence, np.ones(len(evidence))], np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(2) * 1e-3, x.T @ (toxic - p) - 1e-3 * w)
    return float(w[0]), float(w[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 sample: int = SAMPLE) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id``, ``toxic`` 0 or 1; NULLs are left out).

    The letter model covers all texts.  The words' weights come from ``sample`` labelled texts at most,
    chosen by hash, which bounds what reaches the driver.  Without labels every text scores low.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    costs = letter_trigrams(texts)
    chosen = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    shared = docs.sparkSession.sparkContext.broadcast(costs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_of = functools.lru_cache(REMEMBERED)(lambda token: restored(token, shared.value))
        for batch in batches:
            for piece in pieces(batch, "text"):
                words = [sorted({*chain.from_iterable(map(words_of, tokens_of(text or "")))}) for text in piece.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([piece.column("toxic"), piece.column("fold"), pa.array(words, pa.list_(pa.string()))],
                                                 ["toxic", "fold", "words"])

    fold = F.pmod(F.xxhash64("doc_id", F.lit(FOLDS)), F.lit(FOLDS)).cast("int")
    learned = stored(texts.join(F.broadcast(chosen), "doc_id").select("text", "toxic", fold.alias("fold")).mapInArrow(
        run, "toxic int, fold int, words array<string>"))

    of_word = lambda w: F.array_compact(F.array(
        F.concat(w, F.lit(" ")), *(F.when(F.length(w) >= k, F.substring(w, 1, k)) for k in BEGINNINGS)))
    each = learned.select("toxic", "fold", F.explode(F.array_distinct(F.flatten(F.transform("words", of_word)))).alias("feature"))
    held = [F.count_if((F.col("fold") == k) & (F.col("toxic") == toxic)).alias(f"n{k}{toxic}") for k in range(FOLDS) for toxic in (0, 1)]
    features, *columns = each.groupBy("feature").agg(*held).where(
        " + ".join(f"n{k}1" for k in range(FOLDS)) + " > 1").toArrow().columns
    counts = dict(zip(features.to_pylist(), np.stack(columns, axis=1).reshape(-1, FOLDS, 2)))
    sizes = np.zeros((FOLDS, 2))
    for row in learned.groupBy("fold", "toxic").count().collect():
        sizes[row.fold, row.toxic] = row["count"]

    without = [_weights({f: n.sum(axis=0) - n[k] for f, n in counts.items()}, sizes.sum(axis=0) - sizes[k]) for k in range(FOLDS)]
    others = docs.sparkSession.sparkContext.broadcast(without)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worths = [*map(_worths, others.value)]
        for batch in batches:
            found = [_evidence(words, worths[fold]) for words, fold in zip(batch.column("words").to_pylist(), batch.column("fold").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.float64())], ["toxic", "evidence"])

    rated = learned.mapInArrow(rate, "toxic int, evidence double").collect()
    slope, offset = _calibrated(np.array([r.evidence for r in rated]), np.array([r.toxic for r in rated])) if rated else (1.0, -5.0)
    return ToxicityModel(costs, _weights({f: n.sum(axis=0) for f, n in counts.items()}, sizes.sum(axis=0)), slope, offset)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text", keep: tuple[str, ...] = ("doc_id",),
                   score_column: str = "score") -> DataFrame:
    """The columns of ``keep`` and ``score_column``, the probability that a whole text is toxic.  A NULL text counts as empty."""
    shared, text_name = docs.sparkSession.sparkContext.broadcast(model), free_name("_text", keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        worth = _worths(known.weights)

        @functools.lru_cache(REMEMBERED)
        def telling(token: str) -> tuple[str, ...]:
            return tuple(word for word in restored(token, known.costs) if worth(word))

        for batch in batches:
            for piece in pieces(batch, text_name):
                evidence = [_evidence({*chain.from_iterable(map(telling, tokens_of(text or "")))}, worth)
                            for text in piece.column(text_name).to_pylist()]
                score = 1 / (1 + np.exp(-np.clip(np.array(evidence) * known.slope + known.offset, -30, 30)))
                yield pa.RecordBatch.from_arrays([*(piece.column(c) for c in keep), pa.array(score, pa.float64())], [*keep, score_column])

    schema = StructType([*docs.select(*keep).schema, StructField(score_column, DoubleType())])
    return docs.select(*keep, F.col(text_column).alias(text_name)).mapInArrow(run, schema)
