"""Repair the turn structure of conversations: who speaks when, blank, repeated and missing turns.

A sound conversation is empty, or it alternates between user and assistant,
starts with the user, ends with the assistant, and may open with one system
turn.  Each conversation is aligned with such strings of every feasible length, as
in an edit distance, and the cheapest list of edits is its audit.

Conversations are cut into segments, so that a very long one is aligned by many
tasks.  A segment is solved for whoever may have spoken before it and at its
end, and the solutions are then chained.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.llm import batches
from granary.llm.storage import stored

#: Costs of the edits; keeping a sound turn is free, and a truncated one that stays adds its own cost.
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
#: Positions that one segment spans, as a power of two.
SEGMENT_BITS = 9
#: Characters of a text that take part in dealing rows to tasks; rows are sorted by whole texts.
_PREFIX = 64
#: Who spoke last: nobody, the system, the user or the assistant.
NOBODY, SYSTEM, USER, ASSISTANT = range(4)
_BLANKS = " \t\n\v\f\r"
_FAR = 1 << 40
_ROLES = {"u": "user", "a": "assistant"}
_OTHER = {"u": "a", "a": "u"}

Solution = tuple[int, str]


def _incumbent(roles: str, faults: str) -> int:
    """The cost of a plain repair: insert the speaker who is missing, rename others."""
    cost, expected = 0, "u"
    for role, fault in zip(roles, faults):
        if fault in "bd":
            cost += DELETE
            continue
        cost += TRUNCATED * (fault == "t")
        if role not in _OTHER:
            cost, role = cost + REROLE, expected
        elif role != expected:
            cost += INSERT
        expected = _OTHER[role]
    return cost


class _Table:
    """Costs of aligning the turns from ``i`` on with the last ``r`` letters of a string that alternates and ends in ``last``.

    Only cells whose surplus of turns or letters costs at most ``most`` are
    kept: they form a band around the diagonal.
    """

    def __init__(self, roles: str, faults: str, last: str, most: int):
        self.roles, self.faults, self.last, self.size = roles, faults, last, len(roles)
        self.low = most // DELETE
        width = self.low + most // INSERT + 1
        offsets = np.arange(width)
        inserts = INSERT * offsets
        self.cells = np.full((self.size + 1, width + 1), _FAR)
        for i in range(self.size, -1, -1):
            letters = offsets - self.low + self.size - i
            if i == self.size:
                row = np.where(letters == 0, 0, _FAR)
            else:
                row = self.cells[i + 1, 1:] + DELETE
                if faults[i] not in "bd":
                    stay = self.cells[i + 1, :-1] + self._stay(i, 1)
                    even = letters % 2 == 0
                    stay[even] += self._stay(i, 2) - self._stay(i, 1)
                    row = np.minimum(row, stay)
                row[letters < 0] = _FAR
            self.cells[i, :-1] = np.minimum.accumulate(row - inserts) + inserts
        self.cells = np.minimum(self.cells, _FAR)

    def _stay(self, i: int, r: int) -> int:
        """The cost of letting turn ``i`` stand for the letter with ``r`` letters left."""
        return REROLE * (self.roles[i] != self.letter(r)) + TRUNCATED * (self.faults[i] == "t")

    def letter(self, r: int) -> str:
        return self.last if r % 2 else _OTHER[self.last]

    def cost(self, i: int, r: int) -> int:
        k = r - (self.size - i) + self.low
        return int(self.cells[i, k]) if r >= 0 and 0 <= k < self.cells.shape[1] - 1 else _FAR

    def lengths(self, i: int, first: str, least: int) -> tuple[int, list[int]]:
        """The lowest cost from turn ``i`` on over all lengths from ``least`` whose first letter is ``first``, and these lengths."""
        start = max(least, self.size - i - self.low)
        start += self.letter(start) != first
        costs = self.cells[i, start - (self.size - i) + self.low:-1:2]
        if not len(costs) or costs.min() >= _FAR:
            return _FAR, []
        return int(costs.min()), (start + 2 * np.flatnonzero(costs == costs.min())).tolist()

    def edits(self, i: int, r: int) -> str:
        """Of the cheapest edits, those that come first in ASCII order."""
        out = []
        while i < self.size or r:
            cost = self.cost(i, r)
            if i < self.size and self.cost(i + 1, r) + DELETE == cost:
                out.append("D")
                i += 1
            elif r and self.cost(i, r - 1) + INSERT == cost:
                out.append("I")
                r -= 1
            else:
                out.append("K" if self.roles[i] == self.letter(r) else "R")
                i, r = i + 1, r - 1
        return "".join(out)


@lru_cache(1 << 14)
def solve_segment(roles: str, faults: str) -> dict[tuple[int, int], Solution]:
    """For who spoke before a segment and who speaks last in it, the lowest cost and the edits.

    ``roles`` has the first letter of each role, ``faults`` ``b`` (blank), ``d``
    (duplicate), ``t`` (truncated) or ``-``.
    """
    size = len(roles)
    out = {(speaker, speaker): (DELETE * size, "D" * size) for speaker in (NOBODY, SYSTEM)}
    opening = [k for k in range(size) if roles[k] == "s" and faults[k] not in "bd"]
    if opening:
        k = min(opening, key=lambda k: (faults[k] == "t", -k))
        out[NOBODY, SYSTEM] = (DELETE * (size - 1) + TRUNCATED * (faults[k] == "t"), "D" * k + "K" + "D" * (size - k - 1))
    # Two more turns reach every other start and end.
    most = _incumbent(roles, faults) + 2 * INSERT
    for end, last in ((USER, "u"), (ASSISTANT, "a")):
        table = _Table(roles, faults, last, most)
        for start in (NOBODY, SYSTEM, USER, ASSISTANT):
            cost, lengths = table.lengths(0, "a" if start == USER else "u", int(start != end))
            found = [(cost, "", 0, r) for r in lengths]
            if start == NOBODY:
                for k in opening:
                    cost, lengths = table.lengths(k + 1, "u", 1)
                    found += [(DELETE * k + TRUNCATED * (faults[k] == "t") + cost, "D" * k + "K", k + 1, r) for r in lengths]
            least = min(x[0] for x in found)
            out[start, end] = least, min(before + table.edits(i, r) for cost, before, i, r in found if cost == least)
    return out


def chain_segments(segments: list[dict[tuple[int, int], Solution]]) -> tuple[int, str, list[tuple[int, str]]]:
    """The lowest cost of a whole conversation, its edits, and for each segment who speaks last in it and its edits.

    Of two lists of edits with equal cost, neither is the beginning of the
    other, so the first in ASCII order stays first whatever follows.
    """
    best = {NOBODY: (0, "", [])}
    for segment in segments:
        reached: dict[int, tuple] = {}
        for (start, end), (cost, edits) in segment.items():
            if start in best:
                before, audit, parts = best[start]
                new = before + cost, audit + edits, [*parts, (end, edits)]
                if end not in reached or new[:2] < reached[end][:2]:
                    reached[end] = new
        best = reached
    return min((best[end] for end in (NOBODY, ASSISTANT) if end in best), key=lambda x: x[:2])


def _ordered(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """The turns in order, each with its position; null roles and texts are one blank."""
    blank = lambda c: F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(" "))
    rows = turns.select(F.col(f"`{conversation}`").alias("conv"), F.col(f"`{turn}`").alias("turn"),
                        blank(role).alias("role"), blank(text).alias("text"))
    dealt = rows.repartitionByRange("conv", "turn", "role", F.substring("text", 1, _PREFIX))
    return stored(dealt.sortWithinPartitions("conv", "turn", "role", "text")
                  .withColumn("position", F.monotonically_increasing_id()), "turns")


def _segments(rows: DataFrame) -> DataFrame:
    """Runs of consecutive turns of one conversation, with a letter for each turn's role and fault."""
    first = (rows.groupBy("conv", "role", F.sha2("text", 256).alias("digest")).agg(F.min("position").alias("position"))
             .select("position", F.lit(True).alias("new")))
    trimmed = F.rtrim("text", F.lit(_BLANKS))
    initial = F.substring("role", 1, 1)
    marked = rows.select("conv", "turn", "position", F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("role"),
                         (trimmed == "").alias("blank"), F.right(trimmed, F.lit(1)).isin(".", "!", "?").alias("ended"))
    fault = F.when(F.col("blank"), "b").when(F.col("new").isNull(), "d").when(~F.col("ended"), "t").otherwise("-")
    listed = F.array_sort(F.collect_list(F.struct("position", "role", fault.alias("fault"), "turn")))
    joined = lambda name: F.array_join(F.transform("listed", lambda x: x[name]), "").alias(name + "s")
    turns = F.array_compact(F.array_distinct(F.transform("listed", lambda x: x["turn"])))
    return (marked.join(first, "position", "left")
            .groupBy("conv", F.shiftright("position", SEGMENT_BITS).alias("segment")).agg(listed.alias("listed"))
            .select("conv", "segment", F.col("listed")[0]["position"].alias("first"), joined("role"), joined("fault"),
                    F.array_min(turns).alias("low"), F.array_max(turns).alias("high"), F.size(turns).alias("n_turns")))


_SOLUTIONS = "array<struct<start:int,end:int,cost:long,edits:string>>"
_REPORT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "parts array<struct<first:long,end:int,edits:string>>")


def _solve(rows: pa.RecordBatch) -> list:
    return [[[{"start": a, "end": b, "cost": cost, "edits": edits} for (a, b), (cost, edits) in solve_segment(*pair).items()]
             for pair in zip(rows.column("roles").to_pylist(), rows.column("faults").to_pylist())]]


def _report(segments: list[dict]) -> dict:
    """Counts, cost and edits of one conversation from its segments in order."""
    roles, faults = ("".join(s[name] for s in segments) for name in ("roles", "faults"))
    cost, audit, parts = chain_segments([{(x["start"], x["end"]): (x["cost"], x["edits"]) for x in s["solutions"]}
                                         for s in segments])
    numbered = [s for s in segments if s["n_turns"]]
    # A turn number that goes on in the next segment counts once.
    distinct = sum(s["n_turns"] for s in numbered) - sum(a["high"] == b["low"] for a, b in zip(numbered, numbered[1:]))
    return {
        "gaps": numbered[-1]["high"] - numbered[0]["low"] + 1 - distinct if numbered else 0,
        "blank": faults.count("b"), "duplicate": faults.count("d"), "truncated": faults.count("t"),
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])),
        "cost": cost, "audit": audit,
        "parts": [{"first": s["first"], "end": end, "edits": edits} for s, (end, edits) in zip(segments, parts)]}


def _steps(rows: pa.RecordBatch) -> list:
    """For each edit that leaves a turn: its place, the position of the turn (null: inserted) and a new role, if any."""
    out = []
    for first, end, edits in zip(*(rows.column(c).to_pylist() for c in ("first", "end", "edits"))):
        steps, left = [], len(edits) - edits.count("D")
        for place, edit in enumerate(edits):
            if edit != "I":
                position, first = first, first + 1
            if edit != "D":
                # Counted from the last turn, every second one is by the same speaker.
                role = ("user", "assistant")[(end == ASSISTANT) == left % 2]
                steps.append({"place": place, "position": None if edit == "I" else position, "edit": edit,
                              "new_role": None if edit == "K" else role})
                left -= 1
        out.append(steps)
    return [out]


def repair_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> tuple[DataFrame, DataFrame]:
    """A report with one row per conversation, and the repaired turns.

    Turns are taken by number (nulls first), then by role and text; a null role
    or text is one blank.  A turn is at fault if it is blank, repeats role and
    text of an earlier one, or doesn't end in ``.``, ``!`` or ``?``.  Blank and
    repeated turns are deleted; others may be kept (K), given to the user or the
    assistant (R), or deleted (D), and empty turns inserted (I).

    The report counts missing turn numbers (``gaps``), faults, and neighbours
    who may not follow each other (``illegal``), and gives the lowest ``cost`` and
    its edits (``audit``; of several the first in ASCII order).  The repaired turns have
    the conversation, ``turn`` (null: inserted), ``role``, ``text`` and ``edit``, and
    ``step``, by which they are sorted within a conversation.  Conversations with a
    null id are one; other columns are left out, and an empty table gives empty results.
    """
    rows = _ordered(turns, conversation, turn, role, text)
    solved = batches.append(_segments(rows), "roles", f"solutions {_SOLUTIONS}", _solve)
    parts = ["segment", *(c for c in solved.columns if c not in ("conv", "segment"))]
    listed = solved.groupBy("conv").agg(F.array_sort(F.collect_list(F.struct(*parts))).alias("segments"),
                                        F.max("roles").alias("roles"))
    fields = [f.split(" ")[0] for f in _REPORT.split(", ")]
    report = stored(batches.append(listed, "roles", _REPORT, lambda rows: [*zip(*(
        [r[f] for f in fields] for r in map(_report, rows.column("segments").to_pylist())))],
        keep=["conv"], reads=["segments"]), "conversations")
    steps = batches.append(report.select("conv", F.inline("parts")), "edits",
                           "steps array<struct<place:int,position:long,edit:string,new_role:string>>", _steps,
                           keep=["conv", "first"], reads=["end"]).select("conv", "first", F.inline("steps"))
    # Inserted turns match no position; different keys spread them over the tasks.
    steps = steps.withColumn("position", F.coalesce("position", -1 - F.col("first") - F.col("place")))
    repaired = steps.join(rows.drop("conv"), "position", "left").select(
        F.col("conv").alias(conversation), "turn", F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"), "edit", F.struct("first", "place").alias("step"))
    return report.drop("parts").withColumnRenamed("conv", conversation), repaired


def hash_conversations(repaired: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """The SHA-256 of each repaired conversation, written as lines of ``role:text``.

    Turns are read in order and never held together.  A conversation without turns has no row.
    """
    schema = repaired.select(F.col(f"`{conversation}`").alias("conv"), F.lit("").alias("sha256")).schema

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for part in parts:
            done = []
            for conv, role, text in zip(*(part.column(c).to_pylist() for c in ("conv", "role", "text"))):
                if running is not None and conv == current:
                    running.update(b"\n")
                else:
                    if running is not None:
                        done.append((current, running.hexdigest()))
                    current, running = conv, sha256()
                running.update(f"{role}:{text}".encode())
            yield packed(done, part.schema.field("conv").type)
            kind = part.schema.field("conv").type
        if running is not None:
            yield packed([(current, running.hexdigest())], kind)

    def packed(done: list, kind: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], kind), pa.array([h for _, h in done], pa.string())],
                                          names=["conv", "sha256"])

    rows = repaired.select(F.col(f"`{conversation}`").alias("conv"), "step", "role", "text")
    return (rows.repartition("conv").sortWithinPartitions("conv", "step").select("conv", "role", "text")
            .mapInArrow(run, schema).withColumnRenamed("conv", conversation))
