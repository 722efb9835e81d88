"""The text operators against brute force, on small tables with NULL, empty, long and repeated texts
and with extra columns whose names the operators use themselves."""

from __future__ import annotations

import base64
import collections
import hashlib
import random
import re

import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from creditlens.llm import bpe, html_text, near_duplicates as near, simhash, toxicity
from creditlens.llm.components import components
from creditlens.llm.exact_duplicates import exact_duplicates
from creditlens.llm.fingerprints import fingerprints, likeness
from creditlens.llm.licenses import scan_licenses
from creditlens.llm.mixing import mix_sources, mixed_documents
from creditlens.llm.repeated_passages import remove_repeated_passages
from creditlens.llm.sanitise import personal_data, sanitised
from creditlens.llm.stored import stored

SCHEMA = "doc_id long, text string, source string, n long, block int, component string"


def made_texts() -> list[str | None]:
    """Made-up texts: random words, edited and exact copies, and odd ones."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(60)]
    for text in texts[:30]:
        parts = text.split(" ")
        parts[rng.randrange(len(parts))] = "changed"
        texts.append(" ".join(parts))
    return [*texts, *texts[:10], None, "", " \n", "word", "x" * 60_000, "😀 " * 50, "A b C", "a B c", "same same " * 200]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, text, [None, "b", "a", ""][i % 4], 1, 2, "x") for i, text in enumerate(made_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def by_id(df) -> dict:
    rows = df.collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows)
    return found


def smallest_reachable(ids, linked) -> dict:
    """For each identifier the smallest one it reaches over links, by comparing all pairs."""
    component, links = {i: i for i in ids}, [(a, b) for a in ids for b in ids if a < b and linked(a, b)]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if component[a] != component[b]:
                component[a] = component[b] = min(component[a], component[b])
                changed = True
    return component


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize("keep,best", [("smallest", min), ("largest", max)])
def test_exact_duplicates(docs, texts, keep, best):
    groups = collections.defaultdict(list)
    for i, text in texts.items():
        groups[text].append(i)
    for i, row in by_id(exact_duplicates(docs, keep=keep)).items():
        same = groups[texts[i]]
        assert tuple(row) == (i, best(same), len(same), i == best(same), sha(texts[i].encode()))


@pytest.mark.parametrize("words,percent", [(3, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(docs, texts, words, percent):
    sets = {}
    for i, text in sorted(texts.items()):
        parts = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[i] = {tuple(parts[k:k + words]) for k in range(max(1, len(parts) - words + 1))} if parts else set()
    component = smallest_reachable(sets, lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]))
    got = by_id(near.near_duplicates(docs, words=words, percent=percent))
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {i: (len(sets[i]), component[i]) for i in sets}


def test_documents_of_one_template_form_no_pairs(spark):
    # Made-up texts: a common template with four words of their own each, so none is alike enough to another.
    rows = [(i, " ".join(f"own{i}x{k}" if k % 25 == 12 else f"word{k}" for k in range(100))) for i in range(400)]
    sets = stored(near.full_sets(spark.createDataFrame(rows, "doc_id long, text string"), 5))
    labels = sets.select("doc_id", F.col("doc_id").alias("component"))
    assert near._across_components(sets, labels, 80).count() == 0
    joined = near._across_components(sets, labels, 60)
    assert joined.count() == 400 * 399 // 2


def test_simhash_links_match_all_pairs(spark, docs, texts):
    # Made-up texts from few words, so that many fingerprints are close without being equal.
    rng = random.Random(11)
    base = [rng.choice(["red", "Blue", "green", "é"]) for _ in range(150)]
    more = {10_000 + i: " ".join([*base[:i % 90], "x", *base[i % 90 + i % 7:]]) for i in range(300)}
    expected = {**texts, **more}
    prints = {}
    for i, text in expected.items():
        parts = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        hashes = [xxhash.xxh64(" ".join(parts[k:k + 4]).encode(), 42).intdigest() for k in range(max(1, len(parts) - 3))] if parts else []
        prints[i] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    component = smallest_reachable(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert len({prints[i] for i in more}) > 20 > len({component[i] for i in more})
    table = docs.select("doc_id", "text").union(spark.createDataFrame(list(more.items()), "doc_id long, text string"))
    got = by_id(simhash.similar_documents(table))
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {i: (f"{prints[i]:016x}", component[i]) for i in expected}


def test_large_buckets_of_fingerprints_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PART", 7)
    rng = random.Random(4)
    prints = {i: sum(1 << b for b in rng.sample(range(12), rng.randint(0, 9))) << rng.choice([0, 40]) for i in range(150)}
    prints = {i: p for p, i in {p: i for i, p in prints.items()}.items()}
    links = simhash.close_links(spark.createDataFrame(list(prints.items()), "id long, fingerprint long"), 1)
    linked = {i: i for i in prints} | {r.id: r.component for r in components(links).collect()}
    assert linked == smallest_reachable(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 1)


@pytest.mark.parametrize("n", [10, 10 ** 9, 10 ** 15])
def test_masks_leave_no_close_fingerprints_apart(n):
    rng = random.Random(n)
    masks = simhash.block_masks(n, 4)
    assert all(any(not mask & change for mask in masks) for change in (sum(1 << b for b in rng.sample(range(64), 4)) for _ in range(2000)))


def test_repeated_passages(docs, texts):
    seen, got = set(), by_id(remove_repeated_passages(docs))
    for i, text in sorted(texts.items()):
        data = text.encode()
        own, gone = [data[k:k + 50] for k in range(len(data) - 49)], [False] * len(data)
        for k, string in enumerate(own):
            if string in seen:
                gone[k:k + 50] = [True] * 50
        seen.update(own)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        assert tuple(got[i]) == (i, len(data), sum(gone), spans, bytes(c for c, g in zip(data, gone) if not g))


def test_mix_meets_budgets_and_repeats_itself(docs, texts):
    got = by_id(mix_sources(docs))
    assert got == by_id(mix_sources(docs.repartition(2)))
    taken, target, size = collections.Counter(), {}, collections.Counter()
    for r in got.values():
        assert r.size == len(re.findall(r"[^ \t-\r]+", texts[r.doc_id])) and 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
        size[r.source] += r.size
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    assert all(target[s] <= 3 * size[s] + 1e-6 for s in target)
    copies = mixed_documents(docs, mix_sources(docs))
    assert copies.columns == docs.columns and copies.count() > 0


def test_bpe_encodes_like_the_reference_tokenizer_and_back(spark, docs, texts):
    ranks = bpe.read_ranks()
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    known = tiktoken.Encoding("own", pat_str=pattern, special_tokens={}, mergeable_ranks={
        base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())})
    rng = random.Random(2)
    odd = ["".join(rng.choices("  \n\t'''srtvemdl1é!漢½　́", k=rng.randint(0, 40))) for _ in range(500)]
    more = spark.createDataFrame([(10_000 + i, text) for i, text in enumerate(odd)], "doc_id long, text string")
    expected = texts | {10_000 + i: text for i, text in enumerate(odd)}
    tokens = bpe.encode(docs.select("doc_id", "text").union(more), ranks)
    assert {i: r.token_ids for i, r in by_id(tokens).items()} == {i: known.encode_ordinary(text) for i, text in expected.items()}
    assert {i: bytes(r.decoded) for i, r in by_id(bpe.decode(tokens, ranks)).items()} == {i: text.encode() for i, text in expected.items()}


def test_fingerprints_tell_edited_copies_from_other_texts(docs):
    long = docs.where("length(text) between 200 and 5000").select("doc_id", "text", F.concat(
        F.substring("text", 20, 5000), F.lit(" and a new end")).alias("edited"), F.reverse("text").alias("other"))
    made = fingerprints(long, {"a": "text", "b": "edited", "c": "other"})
    rows = made.select(likeness(F.col("a"), F.col("a")).alias("own"), likeness(F.col("a"), F.col("b")).alias("near"),
                       likeness(F.col("a"), F.col("c")).alias("far")).collect()
    assert all(r.own == 1 for r in rows)
    assert sum(r.near > 0.4 > r.far for r in rows) >= 0.9 * len(rows) > 0


def test_terms_that_reveal_an_address_are_generalised(spark):
    # Made-up names and addresses.
    rows = [(i, f"note {i}: ask Zork at zed@corp.example, host 10.0.0.{i}") for i in range(12)]
    rows += [(i, f"plain note {i}: ask at the desk") for i in range(20, 300)] + [(500, "ZORK called"), (501, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = by_id(sanitised(docs, personal_data(docs)))
    assert "[EMAIL]" in clean[3].text and "[IP]" in clean[3].text and "Zork" not in clean[3].text
    assert clean[500].text.startswith("[TERM]") and clean[501].text == "" and clean[25].text == rows[17][1]


def test_names_beside_a_rare_address_are_generalised(spark):
    # Made-up names and addresses.
    rows = [(1, "Write to Zork at zed@corp.example today"), (2, "zed@corp.example is where Zork reads mail"), (3, "Zork: zed@corp.example"),
            (4, "Only once beside ann@corp.example: Quux")]
    rows += [(i, f"plain note {i}: write to the desk today, where one reads mail at noon") for i in range(20, 2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = by_id(sanitised(docs, personal_data(docs)))
    assert [clean[i].text for i in (1, 2, 3, 4, 30)] == [
        "Write to [TERM] at [EMAIL] today", "[EMAIL] is where [TERM] reads mail", "[TERM]: [EMAIL]", "Only once beside [EMAIL]: Quux", rows[14][1]]


def test_licences_by_name_and_notice(spark):
    texts = ["Released under the MIT License.", "x\nPermission is hereby granted, free of charge, to any person obtaining a copy\ny",
             "gnu GENERAL public license; Apache-License", "no licence here", None]
    got = by_id(scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [(got[i].n_base, got[i].first_word, got[i].base_labels, got[i].labels) for i in range(5)] == [
        (1, 3, "mit", "mit"), (0, None, "", "mit"), (2, 1, "apache,gpl", "apache,gpl"), (0, None, "", ""), (0, None, "", "")]


def test_wrapped_licence_notices(spark):
    texts = ["/* Permission to use, copy, modify, and/or distribute this software for any\n * purpose with or without fee is hereby granted.",
             "# This Source Code Form is subject to the terms of the Mozilla Public\n# License, v. 2.0.",
             "word " * 300 + "Redistribution and\nuse in source and\nbinary forms, with\nor without\nmodification, are\npermitted " + "word " * 300]
    got = by_id(scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [got[i].labels for i in range(3)] == ["isc", "mpl", "bsd"]


def test_scattered_words_are_no_notice(spark):
    notice = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee".split()
    texts = [" ".join(word + " x" * gap for word in notice) for gap in (0, 60, 3)] + ["(c) Spam Eggs, all yours", "spam " * 90 + "eggs"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(scan_licenses(docs))
    assert [(got[i].labels, got[i].score) for i in range(5)] == [("isc", 1.0), *[("", 0.0)] * 4]
    got = by_id(scan_licenses(docs, templates={"own": ["spam eggs"]}))
    assert [got[i].labels for i in range(5)] == ["", "", "", "own", "own"]


def test_licence_scan_matches_plain_search(spark, docs, texts):
    rng = random.Random(9)
    parts = ["MIT", "License", "license", "apache", "general", "public", "mit-license", "é", "x", "\n", "GNU"]
    more = {10_000 + i: " ".join(rng.choices(parts, k=rng.randint(0, 40))) for i in range(300)}
    got = by_id(scan_licenses(docs.select("doc_id", "text").union(spark.createDataFrame(list(more.items()), "doc_id long, text string"))))
    for i, text in (texts | more).items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        found = [(k, label) for phrase, label in (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))
                 for k in range(len(words)) if words[k:k + len(phrase.split())] == phrase.split()]
        places = [k for k, _ in found]
        assert tuple(got[i])[1:6] == (len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in found})))


def test_disguised_words_are_restored_and_scored(spark):
    # Made-up texts; "moron" and "idiot" stand for abuse.
    rng = random.Random(1)
    plain = ["the idea is total", "more on that riot", "a period of motion", "the lion and the moon"]
    rows = [(i, " ".join(rng.choices(plain, k=4)) + (rng.choice([" you idiot", " you moron"]) if i % 5 == 0 else "")) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    new = spark.createDataFrame([(1, "what an 1d10t"), (2, "you m0r0n"), (3, "an i d i o t"), (4, "idiiiot"), (5, "the riot"), (6, None), (7, ""),
                                 (8, "1d107"), (9, "you are a m o r o n"), (10, "moroon"), (11, "!diot"), (12, "an iddiot!"), (13, "x" * 50 + "/m0r0n"),
                                 (14, "in 1999 (or 2010)")],
                                "doc_id long, text string")
    scores = {i: r.score for i, r in by_id(toxicity.score_toxicity(new, model)).items()}
    assert min(scores[i] for i in (1, 2, 3, 4, 8, 9, 10, 11, 12, 13)) > 0.3 > max(scores[i] for i in (5, 6, 7, 14))


def test_page_text_without_what_stands_beside_it(spark):
    page = ('<html><head><title>t</title></head><body><nav><a href="/">Home</a></nav><div class="notice">We use cookies</div><{0}>'
            '<h1>Title {1}</h1><p>Body  &amp; <b>soul</b>\n{1}<p>More {1}<script>var a="</p>";</script><p>Subscribe now</p></{0}>'
            '<div id="comments"><p>First! {1}</p></div><footer>&copy; us</footer>')
    rows = [(i, "https://a.example/x" if i < 8 else "https://b.example/", page.format("article" if i < 8 else "div", i)) for i in range(16)]
    got = {r.page_id: r.text for r in html_text.main_texts(spark.createDataFrame([*rows, (99, None, None)], "page_id long, url string, html string")).collect()}
    # What all pages share is part of an article; elsewhere it belongs to the template.
    assert got == {i: f"Title {i}\nBody & soul {i}\nMore {i}" + "\nSubscribe now" * (i < 8) for i in range(16)} | {99: ""}


def test_articles_keep_their_headings_and_titles(spark):
    page = "<header>Site</header><article><header><h1>Dish {0}</h1></header><h2>Ingredients</h2><p>Salt {0}<h2>Method</h2><p>Stir.</article>"
    rows = [(i, "https://a.example/", page.format(i)) for i in range(6)]
    got = html_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"Dish {i}\nIngredients\nSalt {i}\nMethod\nStir." for i in range(6)}


@pytest.mark.parametrize("page", [
    '<div class="layout with-sidebar"><article><p>Body</article><div class="sidebar">Links</div></div>',
    '<main class="no-sidebar"><p>Body</main>',
    '<article class="post category-social social"><p>Body</article>',
    '<div class="widget"><article><p>Body</article></div>',
    '<article><p>Body</article><div id="comments"><article>First!</article></div>',
    '<div class="post has-banner"><p>Body</div><div class="site-footer">Us</div>',
])
def test_names_of_holders_do_not_hide_the_article(page):
    assert [text for path, text in html_text.read_blocks(page) if not path.startswith("-")] == ["Body"]


def test_page_text_is_whole_without_an_article_element(spark):
    words = lambda i, n: " ".join(f"w{i}x{k}" for k in range(n))
    parts = lambda i: [f"intro {i}", words(i, 200), f"end {i}", words(i, 90)]
    page = "<body><div class=top><p>Menu</div><div class=post><div class=a><p>{}<ul><li>{}</ul><p>{}</div><div class=b><p>{}</div></div>"
    rows = [(i, "https://a.example/", page.format(*parts(i))) for i in range(6)]
    got = html_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: "\n".join(parts(i)) for i in range(6)}


def test_page_text_that_opens_like_the_template(spark):
    opening = "Welcome to our standing introduction. " * 10
    rows = [(i, "https://a.example/", f"<div><p>{opening} Report {i}<p>Note {i}<p>{opening}</div>") for i in range(6)]
    got = html_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"{opening} Report {i}\nNote {i}".replace("  ", " ") for i in range(6)}


def test_corpus_keeps_rows_without_identifiers_and_one_of_repeated_rows(spark, scratch):
    rng = random.Random(3)
    text = lambda: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(40))
    same = text()
    rows = [(7, same), (7, same), (7, text()), (None, text()), (None, text()), (8, same + " end"), (9, None)]
    docs = spark.createDataFrame([(i, t, "en", "web") for i, t in rows], "doc_id long, text string, lang string, source string")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    # Columns of the documents may be called like those that the stages add.
    docs = docs.withColumns({name: F.lit(1) for name in ("score", "_text", "row_id", "_id", "_copies", "_copy")})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, scratch))
    left = [(r.doc_id, r.text) for r in docs.collect()]
    assert collections.Counter(left) == collections.Counter([rows[0], *rows[2:5]])


@pytest.mark.parametrize("operator", [exact_duplicates, near.near_duplicates, remove_repeated_passages, mix_sources, scan_licenses, personal_data,
                                      simhash.similar_documents])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
