"""Repair of conversations whose turns are missing, repeated, cut off or swapped.

A well-formed conversation is a system turn, if any, and then pairs of a user
and an assistant turn.  A generalised LR parser reads the turns by that grammar
and may delete, rename or insert turns at a cost.  It follows all cheap repairs
at once; where two have the same state on top of their stacks, only the cheaper
one goes on.  Only short descriptions of the turns are gathered by conversation
for that; the texts are joined to the result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcraft.session import reliable_checkpoint

# What follows each state on top of the stack.  A user turn and its answer are
# reduced to a pair, so stacks do not grow.
SHIFTS = {
    "start": {"s": "system", "u": "user"},
    "system": {"u": "user"},
    "user": {"a": "pair"},
    "pair": {"u": "user"},
}
COMPLETE = ("start", "pair")
NAMES = {"u": "user", "a": "assistant"}
FOLLOWING = ("su", "ua", "au")
RENAME, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
# From any state the rest can be read like from any other at this extra cost.
HOPELESS = 15

Tops = dict[str, tuple[int, str]]


def _offer(tops: Tops, state: str | None, cost: int, audit: str) -> None:
    if state and (state not in tops or (cost, audit) < tops[state]):
        tops[state] = cost, audit


def _with_inserts(tops: Tops) -> Tops:
    for _ in NAMES:  # a user turn and its answer at most
        for state, (cost, audit) in list(tops.items()):
            for name in NAMES:
                _offer(tops, SHIFTS[state].get(name), cost + INSERT, audit + "I")
    return tops


def cheapest_repair(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of ``(role's initial, fault)`` turns.

    The audit has a letter for each edit in order: K keeps, R renames, D
    deletes and I inserts a turn.  Of equally cheap ones it is the first by
    ASCII order.  Blank and duplicate turns must go.
    """
    tops: Tops = {"start": (0, "")}
    for initial, fault in turns:
        after: Tops = {}
        extra = CUT_OFF if fault == "truncated" else 0
        least = min(tops.values())[0]
        for state, (cost, audit) in _with_inserts(tops).items():
            if cost > least + HOPELESS:
                continue
            _offer(after, state, cost + DELETE, audit + "D")
            if fault in (None, "truncated"):
                _offer(after, SHIFTS[state].get(initial), cost + extra, audit + "K")
                for name in NAMES:
                    _offer(after, SHIFTS[state].get(name), cost + extra + RENAME, audit + "R")
        tops = after
    tops = _with_inserts(tops)
    return min(tops[state] for state in COMPLETE if state in tops)


def _edits(turns: list[dict]) -> Iterator[dict]:
    """The turns of one conversation with their faults and edits, in order."""
    seen, before = set(), None
    for turn in turns:
        fault = "blank" if turn["last"] is None else "duplicate" if turn["key"] in seen else None
        turn["fault"] = fault or (None if turn["last"] in ".!?" else "truncated")
        turn["illegal"] = before is not None and before + turn["initial"] not in FOLLOWING
        seen.add(turn["key"])
        before = turn["initial"]
    audit = cheapest_repair([(t["initial"], t["fault"]) for t in turns])[1]
    length, rest = len(audit) - audit.count("D"), iter(turns)
    # An odd number of turns begins with the system's.
    place = -(length % 2)
    for number, edit in enumerate(audit):
        turn = {"conv_id": turns[0]["conv_id"]} if edit == "I" else next(rest)
        name = NAMES["ua"[place % 2]] if edit in "RI" else None
        place += edit != "D"
        yield turn | {"number": number, "edit": edit, "new_role": name}


_EDITS = "conv_id long, turn long, row long, fault string, illegal boolean, number long, edit string, new_role string"
_EDIT_COLUMNS = pa.schema([(c, {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}[k]) for c, k in (x.split() for x in _EDITS.split(", "))])


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """The rows of each conversation; they arrive sorted by it."""
    turns: list[dict] = []
    for batch in batches:
        for turn in batch.to_pylist():
            if turns and turns[0]["conv_id"] != turn["conv_id"]:
                yield turns
                turns = []
            turns.append(turn)
    if turns:
        yield turns


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows: list[dict] = []
    for turns in _conversations(batches):
        rows += _edits(turns)
        if len(rows) > 10_000:
            yield pa.RecordBatch.from_pylist(rows, _EDIT_COLUMNS)
            rows = []
    yield pa.RecordBatch.from_pylist(rows, _EDIT_COLUMNS)


def repair(turns: DataFrame) -> DataFrame:
    """All edits that make each conversation well-formed, with the new turns.

    ``turns`` has ``(conv_id, turn, role, text)``.  Returns a row for each turn
    and each inserted one: ``conv_id``, ``turn``, ``number`` (its order in the
    conversation), ``fault`` (``blank``, ``duplicate``, ``truncated`` or null),
    ``illegal`` (whether its role cannot follow that of the turn before),
    ``edit`` (K, R, D or I) and the ``role`` and ``text`` of the repaired turn,
    null where it is deleted.  Turns are ordered by ``turn``, nulls first, then
    by role and a hash of the text.  A null text is blank and a null role is no
    known one; rows without a ``conv_id`` make a conversation of their own.
    Other columns are ignored.

    One task holds a conversation's turn numbers and faults, never its texts.
    """
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = reliable_checkpoint(rows.withColumn("row", F.monotonically_increasing_id()))
    last = F.nullif(F.right(F.rtrim("text", F.lit(" \t\n\v\f\r")), F.lit(1)), F.lit(""))
    key = F.sha2(F.concat_ws("\0", "role", "text").cast("binary"), 256)
    short = rows.select("conv_id", "turn", "row", F.substring("role", 1, 1).alias("initial"), last.alias("last"), key.alias("key"), "role")
    dealt = short.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "key", "row").drop("role")
    edits = reliable_checkpoint(dealt.mapInArrow(_plan, _EDITS))

    kept = edits.where("edit != 'D'").join(rows.select("row", "role", "text"), "row", "left")
    kept = kept.withColumn("role", F.coalesce("new_role", "role")).withColumn("text", F.coalesce("text", F.lit("")))
    columns = ["conv_id", "turn", "number", "fault", "illegal", "edit", "role", "text"]
    gone = edits.where("edit = 'D'").withColumn("role", F.lit(None).cast("string")).withColumn("text", F.lit(None).cast("string"))
    return kept.select(columns).union(gone.select(columns))


_REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def report(repaired: DataFrame) -> DataFrame:
    """One row per conversation of what ``repair`` returned.

    ``gaps`` counts the turn numbers missing between the first and the last;
    then come the turns of each fault, the illegal successions, the ``cost``
    and ``audit`` of the edits, and the SHA-256 of the repaired turns, written
    as ``role:text`` lines.  Texts are hashed as they pass and never held.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _summaries(batches):
            yield pa.RecordBatch.from_pylist(batch, pa.schema([(c, pa.string() if k == "string" else pa.int64()) for c, k in (x.split() for x in _REPORT.split(", "))]))

    return repaired.repartition("conv_id").sortWithinPartitions("conv_id", "number").mapInArrow(summarise, _REPORT)


_COSTS = {"K": 0, "R": RENAME, "D": DELETE, "I": INSERT}


class _Summary:
    def __init__(self, conv_id: int | None):
        self.conv_id, self.counts, self.cost, self.audit = conv_id, dict.fromkeys(["blank", "duplicate", "truncated", "illegal"], 0), 0, []
        self.turns, self.low, self.high = 0, None, None
        self.digest, self.begun = hashlib.sha256(), False

    def add(self, edit: dict) -> None:
        if edit["fault"]:
            self.counts[edit["fault"]] += 1
        self.counts["illegal"] += bool(edit["illegal"])
        kept = edit["edit"] != "D"
        self.cost += _COSTS[edit["edit"]] + (CUT_OFF if kept and edit["fault"] == "truncated" else 0)
        self.audit.append(edit["edit"])
        if edit["turn"] is not None and edit["turn"] != self.high:  # turns come in order
            self.turns, self.high = self.turns + 1, edit["turn"]
            self.low = edit["turn"] if self.low is None else self.low
        if kept:
            self.digest.update(f"{chr(10) if self.begun else ''}{edit['role']}:{edit['text']}".encode())
            self.begun = True

    def row(self) -> dict:
        gaps = 0 if self.low is None else self.high - self.low + 1 - self.turns
        return {"conv_id": self.conv_id, "gaps": gaps, **self.counts, "cost": self.cost, "audit": "".join(self.audit), "repaired_sha256": self.digest.hexdigest()}


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    now = None
    for batch in batches:
        done = []
        for edit in batch.to_pylist():
            if now is None or now.conv_id != edit["conv_id"]:
                if now:
                    done.append(now.row())
                now = _Summary(edit["conv_id"])
            now.add(edit)
        yield done
    yield [now.row()] if now else []
