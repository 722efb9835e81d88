"""Repair of damaged conversations.

A conversation should read: perhaps a system turn, then turns of user and assistant by turns, each with a
text that ends in a sentence.  The cheapest repair is a shortest path through a lattice whose nodes say how
many turns are used up and whose turn it was last; its edges keep, re-role, delete or insert one.  Two
searches, one from either end, meet in the middle.  Both go on until no other meeting can be as cheap, and
of the cheapest repairs the one whose letters come first is taken.

The search needs two letters per turn.  Texts stay in slices of a conversation and are repaired there.
"""

from __future__ import annotations

import functools
import heapq
import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.llm.stored import stored

#: What the edits cost; a truncated turn that stays costs TRUNCATED more.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Whose turn it was last.
NOBODY, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (NOBODY, ASSISTANT)
KEPT = {(NOBODY, "s"): SYSTEM, (NOBODY, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
#: Turn numbers per slice, and turns through which one search goes.
SLICE, STRETCH = 1000, 500
WHITE_SPACE = " \t\n\x0b\f\r"


@functools.lru_cache(maxsize=10_000)
def cheapest(initials: str, faults: str, start: int, ends: tuple[int, ...]) -> tuple[float, str]:
    """Cost and letters of the best repair that leads from ``start`` to one of ``ends``; infinite if there is none.

    Letters are D(elete), I(nsert), K(eep) and R(erole).  Faults are "-" for none and "t" for truncated
    turns; others must be deleted.
    """
    n = len(initials)
    edges = ([[] for _ in range(4 * n + 4)], [[] for _ in range(4 * n + 4)])

    def edge(a: int, letter: str, cost: int, b: int) -> None:
        edges[0][a].append((letter, cost, b))
        edges[1][b].append((letter, cost, a))

    for i in range(n + 1):
        for last in range(4):
            node, then = 4 * i + last, ASSISTANT if last == USER else USER
            edge(node, "I", INSERT, 4 * i + then)
            if i < n:
                edge(node, "D", DELETE, node + 4)
                if faults[i] in "-t":
                    more = TRUNCATED if faults[i] == "t" else 0
                    edge(node, "R", REROLE + more, 4 * i + 4 + then)
                    if (last, initials[i]) in KEPT:
                        edge(node, "K", more, 4 * i + 4 + KEPT[last, initials[i]])

    # Of equal costs, nodes with fewer turns behind them come first, so each has its least letters when it is settled.
    heaps = [[(0, 0, "", start)], [(0, 0, "", 4 * n + end) for end in ends]]
    settled: tuple[dict, dict] = ({}, {})
    best = (math.inf, "")
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best[0]:
        side = int(heaps[1][0][0] <= heaps[0][0][0])
        cost, _, letters, node = heapq.heappop(heaps[side])
        if node in settled[side]:
            continue
        settled[side][node] = cost, letters
        for letter, more, other in [("", 0, node), *edges[side][node]]:
            longer = letter + letters if side else letters + letter
            if other in settled[1 - side]:
                rest, far = settled[1 - side][other]
                best = min(best, (cost + more + rest, longer + far if not side else far + longer))
            if letter:
                turns = n - other // 4 if side else other // 4
                heapq.heappush(heaps[side], (cost + more, turns, longer, other))
    return best


def repair(initials: str, faults: str) -> tuple[int, str]:
    """Cost and letters of the best repair of a whole conversation.  Long ones are searched in stretches."""
    best = {NOBODY: (0, "")}
    for at in range(0, max(len(initials), 1), STRETCH):
        part = initials[at:at + STRETCH], faults[at:at + STRETCH]
        final = at + STRETCH >= len(initials)
        reached: dict[int, tuple] = {}
        for ends in [ENDS] if final else [(end,) for end in range(4)]:
            ways = [(cost + more, done + letters) for start, (cost, done) in best.items() for more, letters in [cheapest(*part, start, ends)]]
            if min(ways)[0] < math.inf:
                reached[ends[0]] = min(ways)
        best = reached
    return best[ENDS[0]]


def repaired_order(initials: str, faults: str, letters: str) -> Iterator[tuple[int | None, str | None]]:
    """The turns after the repair: which one it was (None: inserted) and its new role, if any.

    Capital letters among the faults are further copies, which don't count as turns here.
    """
    i, at, last = 0, 0, NOBODY
    for letter in letters:
        then = ASSISTANT if last == USER else USER
        if letter == "K":
            last = KEPT[last, initials[i]]
            yield at, None
        elif letter != "D":
            last = then
            yield (None if letter == "I" else at), ("assistant" if then == ASSISTANT else "user")
        if letter != "I":
            at += not faults[i].isupper()
            i += 1


def _plans(parts: DataFrame) -> DataFrame:
    kind = dict(parts.dtypes)["conv_id"]
    columns = ["conv_id", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "edits"]
    turn = pa.struct([("at", pa.int32()), ("role", pa.string())])
    types = [*[pa.int64()] * 5, pa.string(), pa.list_(pa.struct([("slice", pa.int64()), ("turns", pa.list_(turn))]))]

    def plan(slices: Iterable[dict]) -> tuple:
        initials, faults = ("".join(part[name] for part in slices) for name in ("initials", "faults"))
        cost, letters = repair(initials, faults)
        edits, order = [], iter([*repaired_order(initials, faults, letters)])
        at, ahead = 0, next(order, None)
        for part in slices:
            after, turns = at + sum(not fault.isupper() for fault in part["faults"]), []
            while ahead and (ahead[0] is None or ahead[0] < after):
                turns.append({"at": None if ahead[0] is None else ahead[0] - at, "role": ahead[1]})
                ahead = next(order, None)
            edits.append({"slice": part["slice"], "turns": turns})
            at = after
        count = lambda fault: faults.lower().count(fault)
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        return count("b"), count("d"), count("t"), illegal, cost, letters, edits

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [*zip(*map(plan, batch.column("slices").to_pylist()))] or [[]] * len(types)
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *map(pa.array, made, types)], columns)

    return parts.mapInArrow(run, f"conv_id {kind}, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
                                 "edits array<struct<slice: long, turns: array<struct<at: int, role: string>>>>")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find and mend the faults of conversations, given as ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are taken by their number, NULL first, and equal numbers by role and text.  A NULL role or text is
    an empty one.  A turn's first fault counts: blank, a duplicate of an earlier turn's role and text, or
    truncated (not ended by . ! or ?).  Blank turns and duplicates are deleted.

    Returns a row per conversation: ``conv_id``, ``gaps`` (missing numbers), ``blank``, ``duplicate``,
    ``truncated``, ``illegal`` (neighbours whose roles don't follow each other), ``cost`` and ``audit`` (a
    letter per edit); and the repaired conversations in slices: ``conv_id``, ``slice`` and ``turns``, an array
    of (``role``, ``text``).
    """
    filled = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    # Copies are counted, not kept, so no group of them is ever in one place.
    different = filled.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").cast("int").alias("copies"))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())) > 1
    spoken = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    fault = F.when(spoken == "", "b").when(earlier, "d").when(~F.substring(spoken, -1, 1).isin(*".!?"), "t").otherwise("-")
    further = F.when(F.col("fault") == "b", "B").otherwise("D")
    initial = F.substring("role", 1, 1)
    marked = different.withColumn("fault", fault).select(
        "conv_id", F.floor(F.col("turn") / SLICE).alias("slice"), "turn", "role", "text",
        F.repeat(F.when(initial.isin(*"sua"), initial).otherwise("o"), F.col("copies")).alias("initials"),
        F.concat("fault", F.repeat(further, F.col("copies") - 1)).alias("faults"))
    joined = lambda name: F.array_join(F.transform("turns", lambda x: x[name]), "").alias(name)
    slices = stored(marked.groupBy("conv_id", "slice").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text", "initials", "faults"))).alias("turns"),
        F.min("turn").alias("low"), F.max("turn").alias("high")).select(
        "conv_id", "slice", "low", "high", joined("initials"), joined("faults"),
        F.size(F.array_distinct(F.array_compact(F.transform("turns", lambda x: x["turn"])))).alias("numbers"),
        F.transform("turns", lambda x: F.struct(x["role"].alias("role"), x["text"].alias("text"))).alias("turns")))

    plans = stored(_plans(slices.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("slice", "initials", "faults"))).alias("slices"))))
    gaps = slices.groupBy("conv_id").agg(F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("numbers"), F.lit(0)).cast("long").alias("gaps"))
    edits = plans.select(F.col("conv_id").alias("of"), F.inline("edits").alias("part", "edits"))
    mended = F.transform("edits", lambda x: F.struct(
        F.coalesce(x["role"], F.get("turns", x["at"])["role"]).alias("role"),
        F.coalesce(F.get("turns", x["at"])["text"], F.lit("")).alias("text")))
    repaired = slices.join(edits, (F.col("conv_id") == F.col("of")) & F.col("slice").eqNullSafe(F.col("part"))).select("conv_id", "slice", mended.alias("turns"))
    return gaps.join(plans.drop("edits"), "conv_id"), repaired
