"""Aligned tokens against a brute-force version over the tokenizers' own output."""

from __future__ import annotations

import collections
import os
import random

import pytest
import sentencepiece
import tokenizers

from creditlens.llm import alignment, bpe


def test_common_ends():
    rng = random.Random(8)
    for _ in range(300):
        n = rng.randint(1, 40)
        a, b = (sorted({*rng.sample(range(1, n + 1), rng.randint(0, n)), n}) for _ in range(2))
        found = alignment.common_ends(*map(alignment.np.array, (a, b, [0], [len(a) - 1])))
        assert [a[i] for i in found] == sorted({*a} & {*b})


def expected_row(text, a, b) -> tuple[int, int, str, list[tuple[int, int]]]:
    """Both tokenizers' ends are compared one by one.  ``a`` and ``b`` are lists of (id, bytes)."""
    spelt = [b"".join(part for _, part in tokens) for tokens in (a, b)]
    if not text or any(s != f" {text}".encode() for s in spelt):
        return 0, 0, "", []
    ends = []
    for tokens in (a, b):
        at, places = 0, {}
        for i, (_, part) in enumerate(tokens):
            at += len(part)
            places[at] = i
        ends.append(places)
    groups, links, i, j = [], [], 0, 0
    for end in sorted(ends[0].keys() & ends[1].keys()):
        k, m = ends[0][end], ends[1][end]
        groups.append(",".join(str(t) for t, _ in a[i:k + 1]) + "|" + ",".join(str(t) for t, _ in b[j:m + 1]))
        links.append((a[k][0], b[m][0]))
        i, j = k + 1, m + 1
    return len(a), len(b), ";".join(groups), links


def test_aligned_tokens_match_the_tokenizers(spark, monkeypatch):
    monkeypatch.setattr(alignment, "LONG_TEXT", 50)
    rng = random.Random(6)
    # Made-up texts; the last ones hold strings that look like special tokens, and blanks as the piece model writes them.
    texts = ["".join(rng.choices("abcdefgh  é漢😀\n'1.", k=rng.randint(0, 300))) for _ in range(150)]
    texts += ["the quick brown fox " * 80, "x" * 3000, None, "", " ", "\n", "<|endoftext|> <s> <0x41>", "a▁b", "tail "]
    folder = os.environ["TOKENIZER_DIR"]
    first = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    data, bounds = bpe.token_bytes(bpe.read_ranks())
    spelt = lambda i: second.id_to_piece(i).replace("▁", " ").encode() if not second.is_byte(i) else bytes([int(second.id_to_piece(i)[3:5], 16)])
    rows = [expected_row(text, [(i, data[bounds[i]:bounds[i + 1]].tobytes()) for i in first.encode(f" {text}", add_special_tokens=False).ids],
                         [(i, spelt(i)) for i in second.encode(text or "")]) for text in texts]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, links string")
    aligned = alignment.align_tokens(docs, bpe.read_ranks(), alignment.read_piece_model()).cache()
    got = {r.doc_id: (r.n_a, r.n_b, r.groups, [(x >> 32, x & 0xFFFFFFFF) for x in r.links]) for r in aligned.collect()}
    assert got == dict(enumerate(rows))

    counts = collections.Counter(link for row in rows for link in row[3])
    highest = collections.defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    rated = {r.doc_id: tuple(r)[1:] for r in alignment.rate_links(aligned, alignment.link_counts(aligned)).collect()}
    assert rated == {i: (len(row[3]), sum(counts[x] == highest[x[1]] for x in row[3]), sum(counts[x] for x in row[3]))
                     for i, row in enumerate(rows) if row[3]}


@pytest.mark.parametrize("text", [" " * 99_000 + "a", "\n" * 1_500_000 + "a b", "word " * 60_000])
def test_very_long_texts(text):
    found = alignment.align_texts(alignment.pa.array([text, "b"]), bpe.read_ranks(), alignment.read_piece_model())
    assert min(found["n_a"].to_pylist()) > 0 and found["groups"][0].as_py().count(";") == len(found["links"][0]) - 1


@pytest.mark.parametrize("texts", [[], [None]])
def test_nothing_to_align(spark, texts):
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "doc_id long, text string")
    aligned = alignment.align_tokens(docs, bpe.read_ranks(), alignment.read_piece_model())
    assert [(r.n_a, r.groups, r.links) for r in aligned.collect()] == [(0, "", [])] * len(texts)
    assert alignment.link_counts(aligned).count() == 0
