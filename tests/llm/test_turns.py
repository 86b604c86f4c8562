"""Repaired conversations against trying out all edits."""

import functools
import hashlib
import itertools
import random
import re

from snaplake.llm import turns

#: Made-up turns of every kind: system, user, assistant, tool, with and without faults.
TURNS = [(role, text) for role in ("system", "user", "assistant", "tool") for text in ("Yes.", "No!", "and then", " \n")]


def brute_force(rows):
    """Cost, audit and text of the cheapest repair of ``role, text`` rows, by trying all edits and up to two inserts a gap."""
    faults, seen = [], set()
    for role, text in rows:
        solid = text.strip()
        faults.append("blank" if not solid else "duplicate" if (role, text) in seen else None if solid[-1] in ".!?" else "truncated")
        seen.add((role, text))
    inserts = [(2 * len(x), "I" * len(x), [(role, "") for role in x]) for n in range(3) for x in itertools.product(("user", "assistant"), repeat=n)]
    choices = [inserts]
    for (role, text), fault in zip(rows, faults, strict=True):
        more = fault == "truncated"
        stay = [(0 + more, "K", [(role, text)]), (2 + more, "R", [("user", text)]), (2 + more, "R", [("assistant", text)])]
        choices += [[(3, "D", [])] + ([] if fault in ("blank", "duplicate") else stay), inserts]
    best = None
    for picked in itertools.product(*choices):
        out = [x for _, _, part in picked for x in part]
        if re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in out)):
            found = sum(x[0] for x in picked), "".join(x[1] for x in picked), "\n".join(f"{r}:{t}" for r, t in out)
            best = min(best or found, found)
    return best, [faults.count(x) for x in ("blank", "duplicate", "truncated")]


@functools.cache
def samples():
    made = random.Random(2)
    return [[made.choice(TURNS) for _ in range(n)] for n in (0, 1, 1, 2, 2, 2, 3, 3, 3, 3, 3) for _ in range(6)]


def test_cheapest_of_all_edits():
    for rows in samples():
        edits = list(turns.repair((i, *row) for i, row in enumerate(rows)))
        got = turns.summary(iter([(a, t.turn, t.role, r, t.text, t.fault) if t else (a, None, None, r, "", None) for a, r, t in edits]))
        (cost, audit, text), faults = brute_force(rows)
        assert got[5:] == (cost, audit, hashlib.sha256(text.encode()).hexdigest()), rows
        assert list(got[1:4]) == faults


def test_long_conversation_hands_on_edits(monkeypatch):
    """Edits are the same however often they are handed on."""
    made = random.Random(4)
    rows = [(i, *made.choice(TURNS[:12])[:1], f"turn {made.randrange(900)}{made.choice('.,')}") for i in range(3_000)]
    once = list(turns.repair(iter(rows)))
    monkeypatch.setattr(turns, "SETTLE_TURNS", 7)
    assert list(turns.repair(iter(rows))) == once


def test_report(spark):
    rows = [(i, k, *row) for i, own in enumerate(samples()) for k, row in enumerate(own)]
    # Odd rows: NULLs, repeated rows, gaps, and equal turn numbers.
    rows += [(900, None, None, None), (900, 3, "user", "Hi."), (900, 3, "user", "Hi."), (900, 7, "assistant", "Yes."), (None, None, "user", "a")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").selectExpr("*", "'x' edit", "0 fault")
    ids = spark.createDataFrame([(i,) for i in [*range(len(samples())), 900, 901, None, 901]], "conv_id long")
    got = {row[0]: tuple(row[1:]) for row in turns.repair_report(table.repartition(5), ids).collect()}
    for i, own in enumerate(samples()):
        (cost, audit, text), faults = brute_force(own)
        illegal = sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in itertools.pairwise(own))
        assert got[i] == (0, *faults, illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest())
    assert got[900][:7] == (3, 1, 1, 0, 2, 6, "DKDK")
    assert got[901] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert got[None][5:7] == (3, "D") and len(got) == len(samples()) + 3
    assert turns.repair_report(table.where("false")).count() == 0
