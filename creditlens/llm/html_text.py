"""Main text of web pages, by wrappers inferred from pages of the same host.

Pages of one host come from few templates.  A wrapper is a regular expression without alternatives
that describes them: their token streams (tags and texts) are aligned one after another, runs that
repeat are folded into repeated groups, tokens that some pages lack become optional, and texts that
differ become slots.  Wrappers can be aligned with one another just as well, so every task infers one
per host from its own pages, and few of them are left to merge.

A page is read through its host's wrapper: what stands in slots of the region with the main text is
kept; text that is the same on every page belongs to the template.  Articles and main parts are kept
whole, with their own headers and with what all of them share; without any, the region is the deepest section that holds nearly all text in slots.
"""

from __future__ import annotations

import difflib
import functools
import hashlib
import html
import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.batches import pieces
from creditlens.llm.stored import stored

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b.*?(?:</\1\s*>|\Z)"""
                   r"""|</?[a-z](?:[^"'<>]|"[^"]*"|'[^']*')*>|<[!?][^>]*>""", re.I | re.S)
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
#: Blocks that hold others and are closed explicitly.
HOLDERS = BLOCKS - set("p hr li dt dd h1 h2 h3 h4 h5 h6 td th tr caption html body head".split())
ASIDE = frozenset("aside dialog fieldset footer form header menu nav button".split())
#: Classes, ids and roles that mark what is no part of an article.  "with-sidebar" is none: it says what else is there.
ASIDE_NAME = re.compile(r"""(?:site[-_])?(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|menu|modal|nav\w*|newsletter
|notice|pagination|popup|promo\w*|related|replies|share|sharing|sidebar|skip|social|sponsor\w*|subscribe|toolbar|widget)
(?:[-_](?:area|articles|banner|bar|box|buttons|icons|links|list|menu|notice|posts|section|slot))?""", re.I | re.X)
#: Parts beside an article that hold articles of their own.
LISTED_NAME = re.compile(r"(?:comments?|related|replies)(?:[-_]\w+)?", re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
ARTICLE = re.compile(r"/(?:article|main)\.")
#: Holders that can be the region with the main text; lists, tables and quotes are parts of a text.
SECTIONS = frozenset("article center div main section".split())
#: Share of the text in slots that the region holds at least.
NEARLY_ALL = 0.95
#: Pages of a host from which on text that never changes counts as its template's.
PAGES = 5
#: Longest run of tokens that is recognised as repeating.
PERIOD = 8
#: Parts into which a host's pages are grouped before its wrappers are merged.
PARTS = 32


def read_blocks(page: str) -> list[tuple[str, str]]:
    """The page's blocks of text in order: the path of open holders, and the text.

    A path that runs through a part beside the article (a menu, a form, comments) begins with "-".  A name
    marks no such part if an article or main part stands in it, save for comments and the like beside another article.
    """
    blocks, held, path = [], [], [("", False, ())]
    named, n_articles = [], 0  # of each holder named as beside: whether its kind lists articles, how many it has, and main parts

    def close_block() -> None:
        text = " ".join(html.unescape("".join(held)).split())
        held.clear()
        if text:
            blocks.append((*path[-1], text))

    at = 0
    for token in TOKEN.finditer(page):
        held.append(page[at:token.start()])
        at = token.end()
        name = re.match(r"</?([a-z][a-z0-9]*)", token[0], re.I)
        tag = name[1].lower() if name else ""
        if tag == "br":
            held.append(" ")
        if tag not in BLOCKS and tag not in ASIDE:
            continue
        close_block()
        if tag not in HOLDERS and tag not in ASIDE:
            continue
        if token[0][1] == "/":
            depth = next((i for i in range(len(path) - 1, 0, -1) if path[i][0].rpartition("/")[2].partition(".")[0] == tag), 0)
            del path[depth or len(path):]
        elif not token[0].endswith("/>"):
            names = " ".join("".join(found) for found in NAMES.findall(token[0])).replace("/", " ").split()
            above, beside, within = path[-1]
            if tag in ("article", "main"):
                n_articles += tag == "article"
                for i in within:
                    named[i][1 if tag == "article" else 2] += 1
            elif any(map(ASIDE_NAME.fullmatch, names)):
                within = (*within, len(named))
                named.append([any(map(LISTED_NAME.fullmatch, names)), 0, 0])
            own_header = tag == "header" and ARTICLE.search(above)
            path.append((f"{above}/{tag}.{'.'.join(names)}", beside or tag in ASIDE and not own_header, within))
    held.append(page[at:])
    close_block()
    excluded = [not mains and (not articles or listed and articles < n_articles) for listed, articles, mains in named]
    return [(("-" if beside or any(excluded[i] for i in within) else "") + where, text) for where, beside, within, text in blocks]


def fold(items: list) -> list:
    """Replace runs that repeat by one of them, marked as repeated.  An item is [path, digest of the text, flags, size]."""
    out: list = []
    for item in items:
        out.append(item)
        for n in range(1, min(PERIOD, len(out) // 2) + 1):
            if all(a[0] == b[0] for a, b in zip(out[-n:], out[-2 * n:-n])):
                out[-2 * n:] = [_merged(a, b, "+") for a, b in zip(out[-2 * n:-n], out[-n:])]
                break
    return out


def _merged(a: list, b: list, flag: str = "") -> list:
    text = a[1] if a[1] == b[1] else None  # None is a slot
    return [a[0], text, "".join(sorted({*a[2], *b[2], *flag})), a[3] + b[3]]


def align(a: list, b: list) -> list:
    """One wrapper for the pages of both; what only one of them has becomes optional."""
    out = []
    for kind, i, j, k, m in difflib.SequenceMatcher(None, [x[0] for x in a], [x[0] for x in b], autojunk=False).get_opcodes():
        if kind == "equal":
            out += [_merged(x, y) for x, y in zip(a[i:j], b[k:m])]
        else:
            out += [[x[0], x[1], "".join(sorted({*x[2], "?"})), x[3]] for x in a[i:j] + b[k:m]]
    return fold(out)


def _digest(text: str) -> str:
    return hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=16).hexdigest()


def _name(path: str, text: str) -> str:
    return _digest(f"{path}\n{text}")


def page_wrapper(page: str) -> list:
    """A page's token stream as a wrapper, and the names of the texts that all its pages share."""
    blocks = read_blocks(page)
    return [fold([[path, _digest(text), "", len(text)] for path, text in blocks]), sorted({_name(*block) for block in blocks})]


def merge_wrappers(a: list, b: list) -> list:
    return [align(a[0], b[0]), sorted({*a[1]} & {*b[1]})]


def _region(weights: Iterable[tuple[str, float]]) -> str:
    """The deepest section that holds nearly all of the text, from the path and weight of each block."""
    held: Counter[str] = Counter()
    for path, weight in weights:
        if path.startswith("-"):
            continue
        held[""] += weight
        for end in (*(i for i, c in enumerate(path) if c == "/" and i), len(path)):
            if path[path.rfind("/", 0, end) + 1:end].partition(".")[0] in SECTIONS:
                held[path[:end]] += weight
    return max((path for path in held if held[path] >= NEARLY_ALL * held[""]), key=lambda path: (path.count("/"), path), default="")


def extract(page: str, region: str, template: frozenset[str]) -> str:
    blocks = [(path, text) for path, text in read_blocks(page)
              if not path.startswith("-") and (ARTICLE.search(path) or _name(path, text) not in template)]
    inside = [text for path, text in blocks if ARTICLE.search(path)]
    if not inside:
        within = lambda top: [text for path, text in blocks if path == top or path.startswith(top + "/")]
        inside = within(region)
        if 2 * sum(map(len, inside)) < sum(len(text) for _, text in blocks):  # a page unlike the others of its host
            inside = within(_region((path, len(text)) for path, text in blocks))
    return "\n".join(inside)


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host``, ``n_pages`` and ``wrapper`` (JSON) from ``host`` and ``html``."""
    schema = "host string, part int, n_pages long, wrapper string"

    def row(key: tuple[str, int], held: list) -> tuple:
        return (*key, held[0], json.dumps(held[1]))

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [[]] * 4
        kinds = [pa.string(), pa.int32(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["host", "part", "n_pages", "wrapper"])

    def from_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple[str, int], list] = {}
            for piece in pieces(batch, "html"):
                for host, part, page in zip(*(piece.column(c).to_pylist() for c in ("host", "part", "html"))):
                    own = page_wrapper(page or "")
                    held = found.get((host, part))
                    found[host, part] = [held[0] + 1, merge_wrappers(held[1], own)] if held else [1, own]
            yield batch_of([row(key, held) for key, held in found.items()])

    def merge(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: r["wrapper"])
        both = functools.reduce(merge_wrappers, (json.loads(r["wrapper"]) for r in rows))
        return pa.Table.from_batches([batch_of([(rows[0]["host"], 0, sum(r["n_pages"] for r in rows), json.dumps(both))])])

    parts = pages.withColumn("part", F.pmod(F.hash("html"), F.lit(PARTS))).select("host", "part", "html").mapInArrow(from_pages, schema)
    return parts.groupBy("host", "part").applyInArrow(merge, schema).groupBy("host").applyInArrow(merge, schema).drop("part")


def main_texts(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id``, ``url`` and ``text``.

    ``pages`` holds ``page_id``, ``url`` and ``html``; a NULL page has an empty text.  Blocks are joined by a
    line break, white space within a block is one space, and character references are decoded.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[^/]*//(?:[^/@]*@)?([^/:?#]+)", 1)), F.lit(""))
    hosted = pages.select("page_id", "url", "html", host.alias("host"))
    wrappers = stored(infer_wrappers(hosted.select("host", "html")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @functools.lru_cache(maxsize=1000)
        def known(n_pages: int, wrapper: str) -> tuple[str, frozenset]:
            items, same = json.loads(wrapper)
            # Where nothing varies, the pages are copies of one another and show no template.
            varies = any(text is None and not path.startswith("-") for path, text, _, _ in items)
            shown = n_pages >= PAGES and varies
            weights = ((path, size if text is None or not shown else 0) for path, text, _, size in items)
            return _region(weights), frozenset(same if shown else ())

        for batch in batches:
            for piece in pieces(batch, "html"):
                texts = [extract(page or "", *known(n, wrapper)) for page, n, wrapper in
                         zip(*(piece.column(c).to_pylist() for c in ("html", "n_pages", "wrapper")))]
                yield pa.RecordBatch.from_arrays([piece.column("page_id"), piece.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return hosted.join(wrappers, "host").select("page_id", "url", "html", "n_pages", "wrapper").mapInArrow(
        run, f"page_id {dict(pages.dtypes)['page_id']}, url string, text string")
