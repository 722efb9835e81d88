"""Repaired conversations against all possible repairs.  The turns are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re

import pytest

from creditlens.llm import conversations


def every_repair(initials: str, faults: str, inserts: int):
    """Cost, letters and initials of all repairs with up to so many insertions at each place."""
    def between():
        for n in range(inserts + 1):
            for roles in itertools.product("ua", repeat=n):
                yield 5 * n, "I" * n, "".join(roles)

    def of(initial: str, fault: str):
        yield 2, "D", ""
        if fault in "-t":
            more = 5 * (fault == "t")
            yield more, "K", initial
            yield more + 1, "R", "u"
            yield more + 1, "R", "a"

    steps = [between]
    for initial, fault in zip(initials, faults):
        steps += [lambda i=initial, f=fault: of(i, f), between]
    for path in itertools.product(*(step() for step in steps)):
        yield sum(p[0] for p in path), "".join(p[1] for p in path), "".join(p[2] for p in path)


@pytest.mark.parametrize("stretch", [2, 500])
def test_repairs_are_the_cheapest(monkeypatch, stretch):
    monkeypatch.setattr(conversations, "STRETCH", stretch)
    rng = random.Random(stretch)
    for _ in range(60):
        n = rng.randint(0, 4)
        initials, faults = "".join(rng.choices("suao", k=n)), "".join(rng.choices("---tbd", k=n))
        right = [(cost, letters, roles) for cost, letters, roles in every_repair(initials, faults, 1) if re.fullmatch("(s?(ua)+)?", roles)]
        cost, letters, roles = min(right)
        assert conversations.repair(initials, faults) == (cost, letters), (initials, faults)
        made = [role[0] if role else initials[at] for at, role in conversations.repaired_order(initials, faults, letters)]
        assert "".join(made) == roles


@pytest.mark.parametrize("width", [2, 1000])
def test_conversations(spark, monkeypatch, width):
    monkeypatch.setattr(conversations, "SLICE", width)
    rows = [(1, 0, "user", "Hi there."), (1, 1, "assistant", "Hello!"), (1, 1, "assistant", "Hello!"), (1, 3, "user", "Bye? \n"), (1, 5, "user", "It stops in the"),
            (1, 5, "assistant", "Bye."), (2, None, "system", "Be kind."), (2, 4, "user", None), (2, 5, None, "Yes."), (2, 6, "tool", "No."),
            (3, None, "assistant", " \t"), (4, 7, "user", "Only me.")]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "conv_id long, turn long, role string, text string, audit string")
    audits, repaired = conversations.repair_conversations(docs)
    assert {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for r in audits.collect()} == {
        1: (2, 0, 1, 1, 1, 4, "KKDKKD"), 2: (0, 1, 0, 0, 2, 4, "KDRR"), 3: (0, 1, 0, 0, 0, 2, "D"), 4: (0, 0, 0, 0, 0, 2, "D")}
    turns = {}
    for r in sorted(repaired.collect(), key=lambda r: (r.conv_id, r.slice is not None, r.slice or 0)):
        turns.setdefault(r.conv_id, []).extend(tuple(t) for t in r.turns)
    assert turns == {1: [("user", "Hi there."), ("assistant", "Hello!"), ("user", "Bye? \n"), ("assistant", "Bye.")],
                     2: [("system", "Be kind."), ("user", "Yes."), ("assistant", "No.")], 3: [], 4: []}


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert [df.count() for df in conversations.repair_conversations(empty)] == [0, 0]
