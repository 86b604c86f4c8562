"""Repairing the turns of conversations with a generalised LR parser.

Chat training needs conversations of an optional system turn and then pairs of
a user's and an assistant's turn. The parser reads the turns left to right and
may delete, rerole or insert some at a price. All ways to go on are followed at
once on a graph-structured stack. Those with equal stack tops can only go on
alike, so the cheapest of them stays.
"""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Callable, Iterator
from hashlib import blake2b, sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\v\f\r"
SENTENCE_ENDS = (".", "!", "?")
KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: Added for a truncated turn that stays.
TRUNCATED_COST = 1
#: Turns after which finished edits are handed on.
SETTLE_TURNS = 2_000

#: The grammar is ``[s] P`` or nothing, with ``P = u a | P u a``, over the roles'
#: initials. After a stack top, these roles may follow and give these tops.
SHIFTS = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "P": {"u": "Pu"}, "u": {"a": "ua"}, "Pu": {"a": "Pua"}}
#: Stack tops that complete a rule, and its number of symbols.
HANDLES = {"ua": 2, "Pua": 3}
ACCEPTED = ("", "P")


class Turn(NamedTuple):
    turn: int | None
    role: str
    text: str
    fault: str | None


class Path(NamedTuple):
    """One way to read the turns so far. ``edits`` links back: ``(edits before, letter, role, turn)``."""

    cost: int
    audit: str
    stack: tuple
    edits: tuple | None


def shift(stack: tuple, role: str) -> tuple | None:
    """The stack after one more ``role`` and the rule that it may complete; None if it can't follow."""
    top = SHIFTS[stack[0]].get(role[:1])
    if top is None:
        return None
    stack = (top, stack)
    if top in HANDLES:
        for _ in range(HANDLES[top]):
            stack = stack[1]
        stack = ("P", stack)
    return stack


def offer(paths: dict[str, Path], path: Path) -> bool:
    """Keep ``path`` if it is the least in cost and then audit with its stack top."""
    old = paths.get(path.stack[0])
    if old is None or path[:2] < old[:2]:
        paths[path.stack[0]] = path
        return True
    return False


def edited(path: Path, letter: str, role: str, turn: Turn | None) -> Path | None:
    """``path`` with one more edit that leaves a turn of ``role``."""
    stack = shift(path.stack, role)
    if stack is None:
        return None
    cost = path.cost + COSTS[letter] + (TRUNCATED_COST if turn and turn.fault == "truncated" else 0)
    return Path(cost, path.audit + letter, stack, (path.edits, letter, role, turn))


def with_inserts(paths: dict[str, Path]) -> dict[str, Path]:
    """``paths`` and all that inserted turns lead to."""
    waiting = list(paths.values())
    for path in waiting:
        for role in ("user", "assistant"):
            new = edited(path, INSERT, role, None)
            if new and offer(paths, new):
                waiting.append(new)
    return paths


def read_turn(paths: dict[str, Path], turn: Turn) -> dict[str, Path]:
    """All paths after one more turn."""
    after: dict[str, Path] = {}
    for path in with_inserts(paths).values():
        offer(after, Path(path.cost + COSTS[DELETE], path.audit + DELETE, path.stack, (path.edits, DELETE, turn.role, turn)))
        if turn.fault in ("blank", "duplicate"):
            continue
        for letter, role in ((KEEP, turn.role), (REROLE, "user"), (REROLE, "assistant")):
            if letter == KEEP or role != turn.role:
                new = edited(path, letter, role, turn)
                if new:
                    offer(after, new)
    return after


def edits_of(path: Path) -> list[tuple]:
    """The edits of ``path`` in order."""
    out, at = [], path.edits
    while at:
        out.append(at)
        at = at[0]
    return out[::-1]


def settled(paths: dict[str, Path]) -> tuple[list[tuple], dict[str, Path]]:
    """The edits that all ``paths`` begin with, and the paths without them."""
    lines = [edits_of(path) for path in paths.values()]
    same = 0
    while all(len(x) > same and x[same] is lines[0][same] for x in lines):
        same += 1
    rest = {}
    for path, line in zip(paths.values(), lines, strict=True):
        edits = None
        for _, *edit in line[same:]:
            edits = (edits, *edit)
        rest[path.stack[0]] = path._replace(audit=path.audit[same:], edits=edits)
    return lines[0][:same], rest


def repair(turns: Iterator[tuple[int | None, str, str]]) -> Iterator[tuple]:
    """Edits ``letter, role, turn`` that repair a conversation's ``turn, role, text`` at the least cost.

    Blank turns and those whose role and text came before must go. Edits of
    equal cost are chosen by their letters, the least first.
    """
    paths, seen = {"": Path(0, "", ("", None), None)}, set()
    for number, (turn, role, text) in enumerate(turns, 1):
        solid = text.rstrip(BLANKS)
        key = blake2b(f"{role}\0{text}".encode("utf-8", "surrogatepass"), digest_size=16).digest()
        fault = "blank" if not solid else "duplicate" if key in seen else None if solid.endswith(SENTENCE_ENDS) else "truncated"
        seen.add(key)
        paths = read_turn(paths, Turn(turn, role, text, fault))
        if number % SETTLE_TURNS == 0:
            done, paths = settled(paths)
            yield from (edit[1:] for edit in done)
    best = min((path for top, path in with_inserts(paths).items() if top in ACCEPTED), key=lambda x: x[:2])
    yield from (edit[1:] for edit in edits_of(best))


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """Each conversation's id and its rows without it; they must be read before the next id."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
    return ((conversation, (row[1:] for row in own)) for conversation, own in itertools.groupby(rows, key=lambda row: row[0]))


def _mapped(
    df: DataFrame, rows_of: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str, kinds: list[pa.DataType]
) -> DataFrame:
    """``conv_id`` and what ``rows_of`` gives for each conversation of ``df``, streamed in batches of about a megabyte."""
    names = ["conv_id", *(x.split()[0] for x in schema.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        types = [first.schema.field(0).type, *kinds]

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), types, strict=True)], names)

        held, size = [], 0
        for conversation, own in _by_conversation(itertools.chain([first], batches)):
            for row in rows_of(own):
                held.append((conversation, *row))
                size += 100 + sum(len(x) for x in row if isinstance(x, str))
                if size > 1 << 20:
                    yield batch(held)
                    held, size = [], 0
        if held:
            yield batch(held)

    return df.mapInArrow(run, f"conv_id {df.schema['conv_id'].dataType.simpleString()}, {schema}")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """How to repair the conversations in ``turns`` (``conv_id, turn, role, text``): one row per edit, in order.

    ``conv_id, edit, turn, old_role, role, text, fault``: ``edit`` is K for a
    turn that stays, R for one with a new ``role``, D for a deleted and I for an
    inserted one, whose text is empty. ``fault`` is blank, duplicate or
    truncated. A NULL role or text counts as one space. Turns are read by
    number, NULL first, and those with equal numbers by role and text. Rows with
    a NULL ``conv_id`` are one conversation. Other columns are ignored.

    A conversation is streamed by one task. Of its turns it holds 16 bytes each
    and what isn't decided yet, so long conversations need little memory. Its
    edits stay together and in order in the result's partitions.
    """

    def edits(own: Iterator[tuple]) -> Iterator[tuple]:
        for letter, role, turn in repair(own):
            yield (letter, turn.turn, turn.role, role, turn.text, turn.fault) if turn else (letter, None, None, role, "", None)

    space = F.lit(" ")
    in_order = (
        turns.select("conv_id", F.col("turn").cast("long"), F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    )
    schema = "edit string, turn long, old_role string, role string, text string, fault string"
    return _mapped(in_order, edits, schema, [pa.string(), pa.int64(), *[pa.string()] * 4])


def summary(edits: Iterator[tuple]) -> tuple:
    """Faults, cost and outcome of one conversation's edits, as ``repair_report`` returns them."""
    faults, cost, audit, digest = Counter(), 0, [], sha256()
    numbers, first, last, before, kept = 0, None, None, None, False
    for letter, turn, old_role, role, text, fault in edits:
        audit.append(letter)
        cost += COSTS[letter] + (TRUNCATED_COST if fault == "truncated" and letter != DELETE else 0)
        if letter != DELETE:
            digest.update(f"{chr(10) if kept else ''}{role}:{text}".encode("utf-8", "surrogatepass"))
            kept = True
        if letter == INSERT:
            continue
        faults[fault] += 1
        faults["illegal"] += before is not None and before + old_role[:1] not in ("su", "ua", "au")
        before = old_role[:1]
        if turn is not None and turn != last:
            first, last, numbers = turn if first is None else first, turn, numbers + 1
    gaps = last - first + 1 - numbers if numbers else 0
    return gaps, *(faults[x] for x in ("blank", "duplicate", "truncated", "illegal")), cost, "".join(audit), digest.hexdigest()


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What ``repair_conversations`` finds and does in each conversation of ``turns``.

    ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit,
    repaired_sha256``: missing turn numbers, turns by their first fault,
    neighbouring roles that may not follow each other, the cost and letters of
    the edits, and a checksum of the repaired ``role:text`` lines. Conversations
    that only ``conversations`` (``conv_id``) names have no turns and need no edits.
    """
    schema = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    report = _mapped(repair_conversations(turns), lambda own: iter([summary(own)]), schema, [*[pa.int64()] * 6, pa.string(), pa.string()])
    if conversations is None:
        return report
    ids = conversations.select(F.col("conv_id").alias("id")).distinct()
    empty = dict(zip(report.columns[1:], summary(iter([])), strict=True))
    return ids.join(report, F.col("id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("id").alias("conv_id"), *[F.coalesce(name, F.lit(value)).alias(name) for name, value in empty.items()]
    )
