"""Conversation repair against all possible edits of short conversations."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

from panelcraft.llm import conversations as talk

TURNS = "conv_id long, turn long, role string, text string, number int"
ROLE_NAMES = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}


def all_repairs(turns):
    """The cheapest of all ways to edit the turns, tried one by one."""
    choices = []
    for initial, fault in turns:
        extra = 5 if fault == "truncated" else 0
        edits = [("D", "", 2)]
        if fault in (None, "truncated"):
            edits += [("K", initial, extra), ("R", "u", 1 + extra), ("R", "a", 1 + extra)]
        choices.append(edits)
    gaps = [("I" * len(x), x, 5 * len(x)) for x in ("", "u", "a", "ua", "au")]
    best = None
    for edits in product(gaps, *(x for c in choices for x in (c, gaps))):
        if re.fullmatch("(s?(ua)+)?", "".join(e[1] for e in edits)):
            found = sum(e[2] for e in edits), "".join(e[0] for e in edits)
            best = found if best is None else min(best, found)
    return best


def test_repairs_are_the_cheapest_of_all():
    draw = random.Random(6)
    for _ in range(120):
        turns = [(draw.choice("ssuuuaaat"), draw.choice([None, None, None, "truncated", "blank", "duplicate"])) for _ in range(draw.randint(0, 3))]
        assert talk.cheapest_repair(turns) == all_repairs(turns), turns


def test_hopeless_states_do_not_change_long_repairs(monkeypatch):
    draw = random.Random(7)
    cases = [[(draw.choice("suuuaaat"), draw.choice([None] * 5 + ["truncated", "blank"])) for _ in range(60)] for _ in range(60)]
    found = [talk.cheapest_repair(turns) for turns in cases]
    monkeypatch.setattr(talk, "HOPELESS", 10**9)
    assert found == [talk.cheapest_repair(turns) for turns in cases]


def reported(spark, turns):
    frame = spark.createDataFrame([(*t, 1) for t in turns], TURNS).repartition(3)
    return {r.conv_id: r for r in talk.report(talk.repair(frame)).collect()}


def test_report_of_each_kind_of_fault(spark):
    # Made-up chat turns.
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello! "), (1, 5, "user", "Bye."),
        (2, None, "user", "Who?"), (2, 1, "user", "Who?"), (2, 1, "assistant", " \n"), (2, 3, "assistant", "Me"),
        (3, 1, None, None), (3, 1, None, None),
        (None, 1, "user", "No number."), (None, 2, "user", "None."),
        (4, 2, "assistant", "Second."), (4, 1, "tool", "First."),
    ]
    rows = reported(spark, turns)
    text = "system:Be kind.\nuser:Hi.\nassistant:Hello! "
    assert tuple(rows[1])[1:] == (2, 0, 0, 0, 0, 2, "KKKD", hashlib.sha256(text.encode()).hexdigest())
    assert tuple(rows[2])[1:-1] == (1, 1, 1, 1, 0, 8, "DDDD")
    assert tuple(rows[3])[1:] == (0, 2, 0, 0, 1, 4, "DD", hashlib.sha256(b"").hexdigest())
    assert tuple(rows[None])[1:-1] == (0, 0, 0, 0, 1, 1, "KR")
    assert tuple(rows[4])[1:] == (0, 0, 0, 0, 1, 1, "RK", hashlib.sha256(b"user:First.\nassistant:Second.").hexdigest())


def test_repaired_turns_and_inserted_ones(spark):
    # Made-up chat turns; the long one is cut off at its end.
    turns = [(7, k, ROLE_NAMES["ua"[k % 2]], f"Turn {k}.") for k in range(40) if k != 21]
    frame = spark.createDataFrame([(*t, 1) for t in turns], TURNS)
    rows = talk.repair(frame).orderBy("number").collect()
    kept = [r for r in rows if r.edit != "D"]
    assert re.fullmatch("(s?(ua)+)?", "".join(r.role[0] for r in kept))
    assert all(r.text == f"Turn {r.turn}." for r in kept if r.edit in "KR")
    assert talk.repair(frame.limit(0)).count() == 0
    assert talk.report(talk.repair(frame.limit(0))).count() == 0
