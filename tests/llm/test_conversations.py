"""Repaired conversations against a solution by states, turn by turn."""

import hashlib
import random

import pytest

from granary.llm import conversations
from granary.llm.conversations import hash_conversations, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, position int, segment string"


def made_up_turns():
    """Invented turns with faults of every kind, odd roles, nulls, copies and one long conversation."""
    rng, rows = random.Random(5), []
    for conv in range(60):
        for turn in range(rng.choice([0, 1, 2, 5, 8]) if conv else 150):
            role = rng.choices(["user" if turn % 2 else "assistant", "user", "assistant", "system", "tool", None, ""],
                               [12, 1, 1, 2, 1, 1, 1])[0]
            text = rng.choice([f"Line {rng.random()}.", f"Line {rng.random()}!\n ", "Again?", "cut off", "", " \t", None, "。"])
            rows += [(conv, rng.choice([turn, turn, turn + 3, None]), role, text, 1, "x")] * rng.choice([1, 1, 1, 2])
    return rows + [(None, 1, "user", "Of no conversation.", 1, "x")]


def solved(turns):
    """Counts, cost, edits and text of one conversation, from its last turn to its first."""
    turns = sorted(((t, r or " " * (r is None), x if x is not None else " ") for t, r, x in turns),
                   key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    faults, seen = [], set()
    for _, role, text in turns:
        body = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    # By what was said last: nothing, system, user or assistant; the cheapest rest as (cost, edits, lines).
    best = {"": (0, "", []), "a": (0, "", []), "u": (2, "I", ["assistant:"]), "s": (4, "II", ["user:", "assistant:"])}
    for (_, role, text), fault in reversed([*zip(turns, faults)]):
        new, cut = {}, fault == "truncated"
        for last in best:
            name = "assistant" if last == "u" else "user"
            cost, edits, lines = best[last]
            options = [(cost + 3, "D" + edits, lines)]
            if fault in ("", "truncated"):
                cost, edits, lines = best[name[0]]
                options.append((cost + cut + 2, "R" + edits, [f"{name}:{text}", *lines]))
                if role[:1] == name[0] or (role[:1] == "s" and last == ""):
                    cost, edits, lines = best[role[0]]
                    options.append((cost + cut, "K" + edits, [f"{role}:{text}", *lines]))
            new[last] = min(options)
        for _ in range(3):
            for last in new:
                name = "assistant" if last == "u" else "user"
                cost, edits, lines = new[name[0]]
                new[last] = min(new[last], (cost + 2, "I" + edits, [f"{name}:", *lines]))
        best = new
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, edits, lines = best[""]
    return (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, edits), "\n".join(lines)


@pytest.mark.parametrize("bits", [2, 9])
def test_repair_is_the_cheapest(spark, monkeypatch, bits):
    monkeypatch.setattr(conversations, "SEGMENT_BITS", bits)
    rows = made_up_turns()
    report, repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    found = {r[0]: tuple(r)[1:] for r in report.collect()}
    hashes = {r[0]: r[1] for r in hash_conversations(repaired).collect()}
    assert set(found) == {r[0] for r in rows}
    for conv in found:
        expected, text = solved([r[1:4] for r in rows if r[0] == conv])
        assert found[conv] == expected
        assert hashes.get(conv, hashlib.sha256().hexdigest()) == hashlib.sha256(text.encode()).hexdigest()


def test_no_turns(spark):
    report, repaired = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert report.count() == repaired.count() == hash_conversations(repaired).count() == 0
