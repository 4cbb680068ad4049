"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A whole conversation is empty, or an optional system turn followed by pairs of a user's and an
assistant's turn. The cheapest edits that lead there are found by divide and conquer: costs of the first
half from the front and of the second half from the back meet at the middle turn, for each of four
states. The best crossing is kept and both halves are solved alike, so no table of all turns is held.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetrisk.sources.tables import scratch_root

RETITLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1  # costs; a turn that stays as it is costs nothing
SPACES = " \t\n\x0b\x0c\r"

# States: 0 before any turn, 1 after the system's, 2 after a user's, 3 after an assistant's.
_AFTER = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
_ADDED = {0: ("user", 2), 1: ("user", 2), 2: ("assistant", 3), 3: ("user", 2)}
_WHOLE = (0, 3)
_ROLES = "sua"
# Kinds of turns: initial of the role (the last for all others), twice as much plus 1 if cut off.
_MUST_GO, _END = 8, 9


def _moves(kind: int) -> list[tuple[int, int, int, str]]:
    """The cheapest way over a turn of this kind from each state to each: (from, to, cost, edits)."""
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for start in range(4):
        state = start
        for added in range(3):
            if kind == _END:
                ways = [(0, "", 0)] if state in _WHOLE else []
            else:
                ways = [(DELETE, "D", state)]
                if kind != _MUST_GO:
                    ways.append((RETITLE + kind % 2 * CUT_OFF, "R", _ADDED[state][1]))
                    after = _AFTER.get((state, _ROLES[kind // 2:kind // 2 + 1]))
                    if after is not None:
                        ways.append((kind % 2 * CUT_OFF, "K", after))
            for cost, edit, end in ways:
                way = cost + added * INSERT, "I" * added + edit
                best[start, end] = min(best.get((start, end), way), way)
            state = _ADDED[state][1]
    return [(*states, *way) for states, way in best.items()]


_MOVES = [_moves(kind) for kind in range(_END + 1)]
_EDITS = [{(start, end): edits for start, end, _, edits in moves} for moves in _MOVES]
_FAR = 1 << 60


def _forward(kinds: bytes, first: int, last: int, start: int) -> tuple[list[int], list[int]]:
    """Cost from `start` to each state over some turns, and the order of the states' edits as text."""
    costs, ranks = [_FAR] * 4, [0] * 4
    costs[start] = 0
    for k in range(first, last):
        best = [(_FAR, 9, "")] * 4
        for begin, end, cost, edits in _MOVES[kinds[k]]:
            way = costs[begin] + cost, ranks[begin], edits
            if way < best[end]:
                best[end] = way
        costs = [way[0] for way in best]
        for rank, state in enumerate(sorted(range(4), key=lambda s: best[s][1:])):
            ranks[state] = rank
    return costs, ranks


def _backward(kinds: bytes, first: int, last: int, end: int) -> list[int]:
    """Cost from each state to `end` over some turns."""
    costs = [_FAR] * 4
    costs[end] = 0
    for k in range(last - 1, first - 1, -1):
        before = [_FAR] * 4
        for begin, after, cost, _ in _MOVES[kinds[k]]:
            before[begin] = min(before[begin], costs[after] + cost)
        costs = before
    return costs


def cheapest_edits(kinds: bytes) -> tuple[int, list[str]]:
    """Cost, and the edits for each turn and for the end (each with the insertions before it).

    Of equally cheap edits those that come first as text are taken. Whatever states two ways over the first
    half end in, their texts differ before either ends, so the order of the first halves decides.
    """
    kinds += bytes([_END])
    edits = [""] * len(kinds)
    todo = [(0, len(kinds), 0, 0)]
    while todo:
        first, last, start, end = todo.pop()
        if last - first == 1:
            edits[first] = _EDITS[kinds[first]][start, end]
            continue
        middle = (first + last) // 2
        (costs, ranks), rest = _forward(kinds, first, middle, start), _backward(kinds, middle, last, end)
        crossing = min(range(4), key=lambda s: (costs[s] + rest[s], ranks[s]))
        todo += [(first, middle, start, crossing), (middle, last, crossing, end)]
    return _forward(kinds, 0, len(kinds), 0)[0][0], edits


def edited_turns(kinds: bytes, edits: list[str]) -> list[tuple[int | None, str | None]]:
    """The turns after the edits: place of the original turn (from 1; none if added) and new role (none if kept)."""
    state, turns = 0, []
    for at, text in enumerate(edits, 1):
        for edit in text:
            if edit == "K":
                turns.append((at, None))
                state = _AFTER[state, _ROLES[kinds[at - 1] // 2]]
            elif edit != "D":
                role, state = _ADDED[state]
                turns.append((at if edit == "R" else None, role))
    return turns


_REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "turns array<struct<at: int, role: string>>")


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for conv, said in zip(batch["conv_id"].to_pylist(), batch["said"].to_pylist()):
            seen, kinds = set(), bytearray()
            faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
            for turn in said or []:
                fault = ("blank" if turn["blank"] else "duplicate" if turn["same"] in seen
                         else "truncated" if turn["cut"] else None)
                seen.add(turn["same"])
                if fault:
                    faults[fault] += 1
                role = _ROLES.find(turn["initial"]) if turn["initial"] else -1
                kinds.append(_MUST_GO if fault in ("blank", "duplicate") else
                             2 * (role if role >= 0 else len(_ROLES)) + (fault == "truncated"))
            initials = [turn["initial"] for turn in said or []]
            numbers = {turn["turn"] for turn in said or []} - {None}
            cost, edits = cheapest_edits(bytes(kinds))
            found.append({
                "conv_id": conv, "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, **faults,
                "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
                "cost": cost, "audit": "".join(edits),
                "turns": [{"at": at, "role": role} for at, role in edited_turns(bytes(kinds), edits)]})
        counts = [pa.field(c, pa.int64()) for c in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
        turns = pa.list_(pa.struct([("at", pa.int32()), ("role", pa.string())]))
        yield pa.RecordBatch.from_pylist(found, pa.schema([*counts, ("audit", pa.string()), ("turns", turns)]))


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Judge each conversation and repair it by the cheapest edits.

    `turns` holds conv_id, turn, role and text; other columns are ignored. A conversation's turns are ordered by
    turn, null first; turns that repeat a number by role and text. Null roles and texts are empty, rows without a
    conv_id are left out. `conversations` (conv_id) may name further ones that have lost all their turns.

    A turn has one fault at most: it is blank (no text but ASCII white space), else a duplicate (same role and text
    as an earlier turn), else truncated (the text doesn't end with a full stop, question or exclamation mark). The
    first letter of a role stands for it. Turns are kept (K), given the role that is due (R), deleted (D; always if
    blank or duplicate) or added without text (I). Keeping a truncated turn costs extra.

    Returns two tables. The report has a row per conversation: conv_id, gaps (turn numbers missing between its
    first and last), blank, duplicate, truncated, illegal (neighbours whose roles may not follow one another), cost
    and audit (letters of the edits, in order). The repaired turns are conv_id, turn (from 1), role and text.
    """
    scratch_root(turns.sparkSession)
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    said = turns.filter("conv_id is not null").select(
        "conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))).withColumn(
        "at", F.row_number().over(order))
    ending = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    judged = said.select(
        "conv_id", F.struct(
            "at", "turn", F.left("role", F.lit(1)).alias("initial"), (ending == "").alias("blank"),
            (~ending.isin(".", "!", "?")).alias("cut"),
            F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(" "), "role", "text"))).alias("same")).alias("turn"))
    report = judged.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("said"))
    if conversations is not None:
        known = conversations.select("conv_id").filter("conv_id is not null").distinct()
        report = known.join(report, "conv_id", "left")
    report = report.select("conv_id", "said").mapInArrow(_repair, _REPORT).checkpoint()
    edited = report.select("conv_id", F.posexplode("turns").alias("turn", "edited")).select(
        "conv_id", (F.col("turn") + 1).alias("turn"), "edited.at", F.col("edited.role").alias("due"))
    repaired = edited.join(said.select("conv_id", "at", "role", "text"), ["conv_id", "at"], "left").select(
        "conv_id", "turn", F.coalesce("due", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return report.drop("turns"), repaired
