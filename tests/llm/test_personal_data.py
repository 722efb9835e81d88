"""Personal data in awkward made-up texts against plain patterns, and terms that disclose it."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from creditlens.llm import sanitise
from creditlens.llm.sanitise import FORMS, SIGNS, _form, personal_data, sanitised

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def holds(kind: str, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    luhn = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return {"email": True, "ip": all(int(part) <= 255 for part in found.split(".")) if kind == "ip" else True,
            "card": 13 <= len(digits) <= 19 and luhn % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]


def test_forms_match_plain_patterns(spark):
    rng = random.Random(12)
    parts = ["4111 1111 1111 1111", "4111111111111111", "5500-0000-0000-0004", "+49 (30) 1234567", "+1.2", "10.0.0.1", "10.0.0.256", "1.2.3.4.5.6.7.8", "00012.1.1.1",
             "a.b@c.de", "x@y", "@", "me@host.example.", "é", "😀", " ", "-", ".", "7", "+", "0" * 20, "a", "\n", "378282246310005 ", "("]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(3000)] + [None, "", "1" * 50_000, "a" * 50_000 + "@b.c", "1 " * 30_000]
    expected = {i: [(kind, m.start(), m.end()) for kind, form in PLAIN.items() for m in re.finditer(form, text or "") if holds(kind, m[0])]
                for i, text in enumerate(texts)}
    docs = spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate(texts)], "doc_id long, text string, kind string, start int")
    got = {r.doc_id: [tuple(s) for s in r.spans if s.kind != "term"] for r in personal_data(docs.repartition(8)).collect()}
    assert got == expected and sum(map(len, expected.values())) > 1000


def test_only_texts_with_a_sign_are_searched(spark):
    texts = spark.createDataFrame([("call me",), ("at @ noon",), ("1 + 1",), (None,)], "text string")
    got = {r.text: r for r in texts.select("text", *(_form(kind, F.col("text")).alias(kind) for kind in FORMS)).collect()}
    for text, patterns in got.items():
        for kind, form in FORMS.items():
            searched = kind not in SIGNS or SIGNS[kind] in (text or "")
            assert patterns[kind] == (form if searched else None)


def test_words_of_copied_lines_disclose_nothing(spark):
    copies = [f"It was {word} who said that the old ferry in Zembla left before dawn, write to zed@corp.example if you dare" for word in ("saw", "can", "will", "dare")]
    rows = [(i, text) for i, text in enumerate([*copies, *(f"another note number {i} on the desk" for i in range(2000))])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r.doc_id: r.text for r in sanitised(docs, personal_data(docs)).collect()}
    assert "Zembla" in clean[0] and "ferry" in clean[1] and "[EMAIL]" in clean[0]


def test_words_of_all_lines_are_found_once(spark, monkeypatch):
    plans, write = [], sanitise.stored
    monkeypatch.setattr(sanitise, "stored", lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or write(df))
    # Made-up notes: one name stands beside one made-up address only, in three different lines.
    rows = [(1, "Quillon sits in room four, mail q@corp.example now"), (2, "ask the porter\n\nfor q@corp.example or call QUILLON at noon today"),
            (3, "in March came quillon with a dog, says q@corp.example"), (4, None), (5, ""), (6, "?!\n..."), (7, "Quillons is another word")]
    docs = spark.createDataFrame([*rows, *((i, f"note {i} is about the weather") for i in range(10, 2000))], "doc_id long, text string")
    found = {r.doc_id: [r.text[s.start:s.end] for s in r.spans if s.kind == "term"] for r in personal_data(docs).join(docs, "doc_id").collect()}
    assert [[word for word in found[i] if word.lower().startswith("quillon")] for i in range(1, 8)] == [["Quillon"], ["QUILLON"], ["quillon"], [], [], [], []]
    # Once in the lines with addresses and once in all lines.
    assert sum(plan.count("regexp_extract_all(lower(") for plan in plans) == 2
