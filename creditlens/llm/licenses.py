"""Licences named or quoted in texts.

Licence names are looked for as phrases.  Licence notices are found by an exact set-similarity join
of text blocks with templates: a block matches if enough of a template's words stand close together in it.
Blocks are overlapping windows of words, whatever the lines, as notices are often wrapped.
Words are ordered by how many blocks have them.  A matching block must have one of a template's first
few words in that order (prefix filter), enough words at all (length filter), and enough of them from
the shared word on (positional filter), so almost no block is compared in full.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.llm.stored import stored

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Characteristic sentences of common licences and notices, by label.
TEMPLATES = {
    "agpl": ["GNU Affero General Public License version 3"],
    "apache": ["Licensed under the Apache License, Version 2.0",
               "you may not use this file except in compliance with the License",
               "distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted",
            "Redistributions of source code must retain the above copyright notice"],
    "cc-by": ["licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"],
    "gpl": ["licensed under the GNU General Public License, version 3",
            "redistribute it and/or modify it under the terms of the GNU General Public License"],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"],
    "mit": ["Released under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy",
            "to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"],
    "mpl": ["subject to the terms of the Mozilla Public License, v. 2.0"],
}

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]++"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def _places(words: Column, phrase: str) -> Column:
    """The word numbers, from 0, at which ``phrase`` begins."""
    parts = phrase.split(" ")
    at = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: _all(
        F.get(words, i + k).eqNullSafe(F.lit(part)) for k, part in enumerate(parts)))
    return F.when(F.array_contains(words, parts[0]) & F.array_contains(words, parts[-1]), at).otherwise(
        F.array().cast("array<int>"))


def _all(conditions) -> Column:
    out = F.lit(True)
    for condition in conditions:
        out = out & condition
    return out


def _needed(size: int, containment: float) -> int:
    return math.ceil(size * containment - 1e-9)


def _template_words(sentence: str) -> list[str]:
    return [*dict.fromkeys(re.findall("[a-z0-9]+", sentence.lower()))]


def license_matches(blocks: DataFrame, templates: dict[str, list[str]], containment: float) -> DataFrame:
    """Templates of which a block holds at least the share ``containment``: ``doc_id``, ``label``, ``share``.

    ``blocks`` holds ``doc_id``, ``block`` (a number), ``words`` (its different words among the templates') and
    ``hits``: each place ``at`` and ``word`` where one stands.  A template's words must stand within one and a
    half times its length.
    """
    sets = [(label, _template_words(sentence)) for label, sentences in templates.items() for sentence in sentences]
    # One row per word of the templates, which are given and small.
    counted = {row.word: row.n for row in blocks.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n")).collect()}
    by_rarity = lambda words: sorted(words, key=lambda word: (counted.get(word, 0), word))
    order = F.array(*map(F.lit, by_rarity({word for _, words in sets for word in words})))
    rows = [(label, by_rarity(words), place, word, _needed(len(words), containment)) for label, words in sets
            for place, word in enumerate(by_rarity(words)[:len(words) - _needed(len(words), containment) + 1])]
    prefixes = blocks.sparkSession.range(1).select(F.inline(F.array(*(
        F.struct(F.lit(label).alias("label"), F.array(*map(F.lit, words)).alias("ordered"), F.lit(place).alias("place"),
                 F.lit(word).alias("word"), F.lit(need).alias("need")) for label, words, place, word, need in rows))))
    ranked = blocks.select("doc_id", "block", "hits", F.array_intersect(order, "words").alias("words"))
    # From the first word that both have, in the common order, either must have enough words left.
    left = F.least(F.size("words") - F.col("at_block"), F.size("ordered") - F.col("place"))
    near = ranked.select("doc_id", "block", "hits", "words", F.posexplode("words").alias("at_block", "word")).join(
        F.broadcast(prefixes), "word").where(left >= F.col("need")).where(F.size(F.array_intersect("words", "ordered")) >= F.col("need"))
    reach = F.ceil(1.5 * F.size("ordered"))
    within = lambda start: F.size(F.array_intersect(F.transform(F.filter(
        "hits", lambda x: (x["at"] >= start) & (x["at"] < start + reach)), lambda x: x["word"]), F.col("ordered")))
    held = F.array_max(F.transform("hits", lambda x: within(x["at"])))
    return near.withColumn("held", held).where("held >= need").select("doc_id", "label", (F.col("held") / F.size("ordered")).alias("share"))


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  phrases: dict[str, str] = PHRASES, templates: dict[str, list[str]] = TEMPLATES,
                  containment: float = 0.9) -> DataFrame:
    """Licences in whole texts, by name and by notice.

    A-Z are lower-cased; words are runs of letters and digits (every character beyond ASCII counts as
    a letter).  A NULL text counts as empty.  Identifiers must be unique.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_base`` (places where a phrase's words stand
    in a row), ``first_word`` and ``last_word`` (the first and last such place, else NULL), ``base_labels``,
    ``labels`` (those of matching notices, too; both sorted and joined by commas) and ``score``: 1 for a
    phrase, else the largest share of a template found in a block.
    """
    sets = [_template_words(sentence) for sentences in templates.values() for sentence in sentences]
    vocabulary = F.array(*map(F.lit, sorted({word for words in sets for word in words})))
    text = F.translate(F.coalesce(F.col(text_column), F.lit("")), UPPER, LOWER)
    read = docs.select(F.col(id_column).alias("doc_id"), _words(text).alias("words"))
    # Each window begins half a window after the last one, so a notice of up to half a window lies within one.
    half = math.ceil(1.5 * max(map(len, sets)))
    windows = F.transform(F.sequence(F.lit(0), F.floor(F.size("words") / half).cast("int")), lambda i: F.slice("words", i * half + 1, 2 * half))
    known = F.filter(F.transform(windows, lambda words: F.struct(words.alias("all"), F.array_intersect(words, vocabulary).alias("words"))),
                     lambda x: F.size(x["words"]) >= min(_needed(len(words), containment) for words in sets))
    hits = lambda x: F.filter(F.transform(x["all"], lambda word, i: F.struct(i.alias("at"), word.alias("word"))), lambda y: F.array_contains(x["words"], y["word"]))
    scanned = stored(read.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        *(_places(F.col("words"), phrase).alias(f"at_{i}") for i, phrase in enumerate(phrases)),
        F.transform(known, lambda x: F.struct(x["words"].alias("words"), hits(x).alias("hits"))).alias("blocks")))

    blocks = scanned.select("doc_id", F.posexplode("blocks").alias("block", "held")).select("doc_id", "block", "held.words", "held.hits")
    notices = license_matches(blocks, templates, containment).groupBy("doc_id").agg(
        F.collect_set("label").alias("noticed"), F.max("share").alias("share"))
    places = F.concat(*(f"at_{i}" for i in range(len(phrases))))
    named = F.array_sort(F.array_distinct(F.array_compact(F.array(*(
        F.when(F.size(f"at_{i}") > 0, F.lit(label)) for i, label in enumerate(phrases.values()))))))
    every = F.array_sort(F.array_union("named", F.coalesce("noticed", F.array().cast("array<string>"))))
    return scanned.select("doc_id", "n_words", places.alias("places"), named.alias("named")).join(notices, "doc_id", "left").select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min("places").cast("long").alias("first_word"),
        F.array_max("places").cast("long").alias("last_word"), F.array_join("named", ",").alias("base_labels"),
        F.array_join(every, ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))
