"""Finding and removing personal data.

Addresses and numbers are protected entities with a fixed form.  Other words can give them away: a
name that only ever stands next to one mail address reveals it.  How strongly a term reveals an entity
is estimated from the corpus as their pointwise mutual information over the contexts (lines) in which
they occur, measured against the entity's own information content.  One shared line is discounted, as
any word may stand beside an entity once, so rare entities are judged on less evidence but not on none.
Terms above the threshold are generalised, like the entities, to a tag that says what stood there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.llm.stored import stored

#: Forms of the protected entities, in the order in which they are reported.  Possessive quantifiers and
#: look-behinds only keep long runs from being scanned again and again; they find what the plain forms
#:   email [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+     ip    [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
#:   card  [0-9]([\x20-]?[0-9])+ of 13 to 19 digits              phone \+[0-9][\x20().0-9-]+[0-9]
#: find from left to right.  What begins with a digit is only looked behind once a digit is found.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?<![0-9][0-9])(?<![0-9][\x20-][0-9])(?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A sign that every match of a form holds.  Texts without it need not be searched.
SIGNS = {"email": "@", "phone": "+"}
TERM = "term"
#: Shared lines that are put down to chance.
DISCOUNT = 1
#: Share of an entity's information content from which on a term discloses it.
DISCLOSURE = 0.9
#: Words at either end of a line by which copies of it are told.
EDGE = 5
#: Terms that are sent to all executors, at most (some 50 MB).
BROADCAST_TERMS = 500_000
WORD = r"[\p{L}\p{M}\p{N}_]++"


def _form(kind: str, text: Column) -> Column:
    """The pattern of a form; NULL, which finds nothing, for texts without its sign."""
    form = F.lit(FORMS[kind])
    return F.when(text.contains(SIGNS[kind]), form) if kind in SIGNS else form


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits' check sum holds: every second one from the right counts double."""
    digits = F.reverse(_digits(value))
    at = F.sequence(F.lit(1), F.length(digits))
    worth = lambda i: F.substr(digits, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
    return F.aggregate(at, F.lit(0), lambda total, i: total + worth(i) - F.when(worth(i) > 9, 9).otherwise(0)) % 10 == 0


def _holds(kind: Column, value: Column) -> Column:
    """The conditions beyond the form: parts of an address up to 255, a card's check sum, a phone number's length."""
    small = lambda part: (F.length(part) <= 3) & (F.lpad(part, 3, "0") <= "255")
    return (F.when(kind == "ip", F.forall(F.split(value, "[.]"), lambda part: small(F.ltrim(part, F.lit("0")))))
            .when(kind == "card", _luhn(value))
            .when(kind == "phone", F.length(_digits(value)).between(9, 15))
            .otherwise(True))


def _matches(texts: DataFrame, patterns: dict[str, Column]) -> DataFrame:
    """Every match of every pattern: ``doc_id``, ``kind``, ``start``, ``end`` (exclusive, in characters) and ``value``.

    A match starts after the gaps and matches before it, which are added up per document.
    """
    text = F.col("text")
    each = F.array(*(F.struct(F.lit(kind).alias("kind"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("values"), pattern.alias("pattern"))
                     for kind, pattern in patterns.items()))
    found = texts.select("doc_id", "text", F.explode(F.filter(each, lambda x: F.size(x["values"]) > 0)).alias("of"))
    gaps = F.transform(F.split("text", F.col("of.pattern"), -1), F.length)
    parts = found.select("doc_id", "of.kind", F.posexplode(F.arrays_zip(gaps.alias("gap"), F.col("of.values").alias("value"))).alias("i", "part")).where(
        "part.value is not null")
    end = F.sum(F.col("part.gap") + F.length("part.value")).over(Window.partitionBy("doc_id", "kind").orderBy("i"))
    return parts.select("doc_id", "kind", (end - F.length("part.value")).alias("start"), end.alias("end"), "part.value")


def _entities(texts: DataFrame) -> DataFrame:
    found = _matches(texts, {kind: _form(kind, F.col("text")) for kind in FORMS})
    return found.where(_holds(F.col("kind"), F.col("value")))


def _valid(kind: str) -> Callable[[Column], Column]:
    return lambda value: _holds(F.lit(kind), value)


def _values(line: Column) -> Column:
    """The entities in a line; no form reaches beyond one."""
    found = lambda kind: F.coalesce(F.regexp_extract_all(line, _form(kind, line), F.lit(0)), F.array().cast("array<string>"))
    return F.concat(*(F.filter(found(kind), _valid(kind)) for kind in FORMS))


def _worded(lines: DataFrame, *keep: str) -> DataFrame:
    """``keep``, each line's different ``words``, and hashes of its first and last few words."""
    words = F.regexp_extract_all(F.lower("line"), F.lit(WORD), F.lit(0))
    last = F.slice("each", F.greatest(F.size("each") - EDGE + 1, F.lit(1)), EDGE)
    return lines.select(*keep, words.alias("each")).select(
        *keep, F.array_distinct("each").alias("words"), F.xxhash64(F.slice("each", 1, EDGE)).alias("first"), F.xxhash64(last).alias("last"))


def _n_lines() -> Column:
    """Different lines.  Those that begin or end alike count once, as copies of a text often differ in a word."""
    return F.least(F.count_distinct("first"), F.count_distinct("last"))


def _sized(terms: DataFrame) -> DataFrame:
    """``terms`` (stored) for a join with words, which are filtered in place unless there are very many terms."""
    return F.broadcast(terms) if terms.count() <= BROADCAST_TERMS else terms


def disclosing_terms(texts: DataFrame, disclosure: float = DISCLOSURE) -> DataFrame:
    """Terms that reveal an entity, and the texts that hold them: ``doc_id``, ``term``; once for each line.

    With n(t, e) lines that hold both, n(t) and n(e) that hold one, and N in all, the mutual information
    log(N (n(t, e) - DISCOUNT) / (n(t) n(e))) is compared with the entity's information content log(N / n(e)).
    So a term discloses an entity up to a certain n(t), which most words exceed in the lines with entities
    alone.  Only those that don't are looked for in all lines.
    """
    lines = texts.select("doc_id", F.explode(F.split("text", "\n")).alias("line"))
    near = lines.where(F.col("line").rlike("[0-9@]")).select(
        "line", _values(F.col("line")).alias("values")).where(F.size("values") > 0).distinct()
    without = F.regexp_replace("line", "|".join(f"(?:{form})" for form in FORMS.values()), " ")
    context = stored(_worded(near.select(F.explode("values").alias("value"), without.alias("line")), "value"))
    held = context.groupBy("value").agg(_n_lines().alias("n_value"))
    near_words = context.select("value", "first", "last", F.explode("words").alias("term"))
    shared = near_words.groupBy("value", "term").agg(_n_lines().alias("n_both")).where(F.col("n_both") > DISCOUNT)
    information = F.log2(F.lit(lines.count()) / F.col("n_value"))
    most = F.floor((F.col("n_both") - DISCOUNT) * F.pow(F.lit(2.0), (1 - disclosure) * information) + 1e-9)
    suspects = shared.join(held, "value").groupBy("term").agg(F.max(F.when(most >= F.col("n_both"), most)).alias("most"))
    spread = near_words.groupBy("term").agg(_n_lines().alias("n_near"))
    rare = stored(suspects.join(spread, "term").where("most >= n_near").select("term", "most"))
    if not rare.limit(1).count():
        return texts.select("doc_id", F.lit("").alias("term")).where(F.lit(False))
    # Before a plain explode, Spark drops lines without words, and finds all words twice for that.
    words = _worded(lines, "doc_id").select("doc_id", "first", "last", F.explode_outer("words").alias("term"))
    found = stored(words.join(_sized(rare), "term"))
    terms = stored(found.groupBy("term").agg(_n_lines().alias("n_term"), F.first("most").alias("most")).where("n_term <= most").select("term"))
    return found.join(_sized(terms), "term").select("doc_id", "term")


def _term_spans(texts: DataFrame, terms: DataFrame) -> DataFrame:
    # Written out, so that Spark knows how small it is before it decides whether to shuffle the texts.
    held = stored(terms.groupBy("doc_id").agg(F.collect_set("term").alias("terms")))
    letter = WORD.removesuffix("++")
    pattern = F.concat(F.lit(f"(?iu)(?<!{letter})(?:"), F.array_join("terms", "|"), F.lit(f")(?!{letter})"))
    return _matches(texts.join(held, "doc_id").select("doc_id", "text", pattern.alias("pattern")), {TERM: F.col("pattern")})


def personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  disclosure: float = DISCLOSURE) -> DataFrame:
    """Personal data in whole texts, and the terms that disclose it.

    A NULL text counts as empty.  Identifiers must be unique.  Returns one row per document: ``doc_id``
    and ``spans``, an array of (``kind``, ``start``, ``end``) by kind (email, ip, card, phone, term) and
    start.  Matches of different kinds may overlap, but a term inside another match is not listed.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    entities = stored(_entities(texts))
    terms = disclosing_terms(texts, disclosure)
    found = entities.drop("value")
    if terms.limit(1).count():
        found = found.unionByName(_term_spans(texts, terms).drop("value"))
    rank = F.array_position(F.array(*map(F.lit, [*FORMS, TERM])), F.col("kind"))
    in_order = F.array_sort(F.collect_list(F.struct(rank.alias("rank"), "start", "end", "kind")))
    per = found.groupBy("doc_id").agg(in_order.alias("spans"))
    inside = lambda term: F.exists("spans", lambda x: (x["kind"] != TERM) & (x["start"] < term["end"]) & (term["start"] < x["end"]))
    spans = F.transform(F.filter("spans", lambda x: (x["kind"] != TERM) | ~inside(x)), lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
    return texts.select("doc_id").join(per, "doc_id", "left").select(
        "doc_id", F.coalesce(spans, F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")).alias("spans"))


def sanitised(docs: DataFrame, found: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each text with its spans generalised to tags such as [EMAIL]: ``doc_id``, ``text``.

    Where spans overlap, the first gives the tag and all of them go.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    spans = F.array_sort(F.transform("spans", lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"))))
    done = lambda i: F.coalesce(F.array_max(F.transform(F.slice("ordered", 1, i), lambda x: x["end"])), F.lit(0))
    piece = lambda x, i: F.when(x["start"] >= done(i), F.concat(
        F.substr("text", (done(i) + 1).cast("int"), (x["start"] - done(i)).cast("int")), F.lit("["), F.upper(x["kind"]), F.lit("]"))).otherwise("")
    rest = F.substr("text", (done(F.size("ordered")) + 1).cast("int"))
    return texts.join(found, "doc_id").withColumn("ordered", spans).select(
        "doc_id", F.concat(F.array_join(F.transform("ordered", piece), ""), rest).alias("text"))
