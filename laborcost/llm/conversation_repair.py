"""Repairs the structure of conversations with the fewest and lightest edits.

A conversation is well formed if it is empty, or if user and assistant alternate
from a user's turn to an assistant's, after at most one system turn. The edits that
get it there are searched for depth first, with an explicit stack. Branches are cut

- if their cost and a lower bound for the turns that follow exceed the best repair so far,
- if an earlier branch came to the same turn and role at a lower price.

So the search ends with the proof that no repair is cheaper. Long conversations are
searched in blocks of turns: the best edits between every role before a block and
every role after it are found one by one and then joined, which loses no repair.

Finding the edits takes a letter for each turn. Texts move once, to be edited.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Edits by their initials: delete a turn, insert an empty one, keep one, give one another role.
DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
# What a truncated turn that stays adds.
TRUNCATED = 3
# Roles that may follow a role, by initials; none stands before the first turn.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
# Turns that are searched together.
BLOCK = 24

_MUST_GO, _OTHER = "-", "x"


def _least(turn: str) -> int:
    """What a turn costs at least, whatever its neighbours are."""
    if turn == _MUST_GO:
        return COSTS[DELETE]
    own = TRUNCATED if turn.isupper() else 0
    return own if turn.lower() != _OTHER else min(own + COSTS[REROLE], COSTS[DELETE])


def lower_bounds(turns: str) -> list[int]:
    """For each place a cost that no repair of the turns from there on stays below.

    Every turn has its least cost. Two turns with none between them that may stay,
    whose roles may not follow each other, cost more: one of them is deleted or changed, or
    something is inserted between them. No turn counts in two such pairs.
    """
    bounds = [0] * (len(turns) + 1)
    after = None  # the next turn, if it may stay as it is
    for i in range(len(turns) - 1, -1, -1):
        bounds[i] = _least(turns[i]) + bounds[i + 1]
        if turns[i].lower() not in FOLLOWS:
            after = None if turns[i].lower() == _OTHER else after
            continue
        if after is not None and turns[after].lower() not in FOLLOWS[turns[i].lower()]:
            extra = min(COSTS[INSERT], COSTS[REROLE], *(COSTS[DELETE] - _least(turns[k]) for k in (i, after)))
            between = COSTS[DELETE] * (after - i - 1)
            bounds[i] = max(bounds[i], _least(turns[i]) + between + _least(turns[after]) + max(extra, 0) + bounds[after + 1])
        after = i
    return bounds


@lru_cache(1 << 16)
def best_edits(turns: str, before: str, after: str, at_end: bool = True) -> tuple[int, str] | None:
    """Cost and initials of the cheapest edits of ``turns`` that lead from role ``before`` to role ``after``;
    of equally cheap ones the first in ASCII order. None if no edits do. Turns are inserted before others,
    and after the last only ``at_end``.

    A turn is the initial of its role, in upper case if truncated, ``x`` for other
    roles, or ``-`` if it has to go.
    """
    bounds, best = lower_bounds(turns), None
    cheapest: dict[tuple[int, str], tuple[int, str]] = {}
    stack = [(0, "", 0, before)]
    while stack:
        cost, edits, at, role = stack.pop()
        if best and (cost + bounds[at], edits) > (best[0], best[1][:len(edits)]):
            continue
        if cheapest.get((at, role), (cost + 1,)) <= (cost, edits):
            continue
        cheapest[at, role] = cost, edits
        if at == len(turns) and role == after and (not best or (cost, edits) < best):
            best = cost, edits
        steps = []
        new = next(r for r in FOLLOWS[role] if r in ROLES)
        if at < len(turns):
            turn, stays = turns[at], TRUNCATED if turns[at].isupper() else 0
            steps.append((COSTS[DELETE], DELETE, at + 1, role))
            if turn != _MUST_GO:
                steps.append((stays + COSTS[REROLE], REROLE, at + 1, new))
                if turn.lower() in FOLLOWS[role]:
                    steps.append((stays, KEEP, at + 1, turn.lower()))
        if at < len(turns) or at_end:
            steps.append((COSTS[INSERT], INSERT, at, new))
        # The most promising step is taken first.
        steps.sort(key=lambda s: (s[0] + bounds[s[2]], s[1]), reverse=True)
        stack += [(cost + price, edits + edit, place, role) for price, edit, place, role in steps]
    return best


def repair(turns: str) -> tuple[int, str]:
    """Cost and initials of the cheapest edits that make these turns well formed."""
    reached = {"": (0, "")}
    for start in range(0, max(len(turns), 1), BLOCK):
        block, last = turns[start:start + BLOCK], start + BLOCK >= len(turns)
        joined: dict[str, tuple[int, str]] = {}
        for before, (cost, edits) in reached.items():
            for after in ("", "a") if last else FOLLOWS:
                found = best_edits(block, before, after, last)
                if found:
                    both = cost + found[0], edits + found[1]
                    joined[after] = min(joined.get(after, both), both)
        reached = joined
    return min(reached.values())


def _described(conversations: DataFrame) -> DataFrame:
    """The rows with ``place``, by which the turns of a conversation are sorted."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    return conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"),
                                F.struct("turn", role.alias("role"), F.unhex(F.md5(text)).alias("digest")).alias("place"))


def find_repairs(conversations: DataFrame) -> DataFrame:
    """For every ``conv_id`` its faults and best repair: ``gaps`` (turn numbers missing between the first and the last), ``blank``,
    ``duplicate``, ``truncated`` (turns whose first fault this is), ``illegal`` (neighbours whose roles may not follow each other),
    ``cost`` and ``audit`` (the edits' initials in order).

    Takes ``conv_id, turn, role, text``; other columns are left out. Turns are sorted
    by number, missing ones first; equal ones by role and then the text's digest. A
    blank turn has nothing but white space, a duplicate repeats role and text of an
    earlier one, and a truncated one ends without ``.``, ``!`` or ``?``. A null role or
    text is empty; an empty or unknown role may not follow or be followed by any. A
    null ``conv_id`` is a conversation like others.
    """
    last = F.substring(F.rtrim(F.col("text"), F.lit(" \t\n\x0b\x0c\r")), -1, 1)
    # Only the last character of each text moves.
    rows = _described(conversations).select("conv_id", "place", last.alias("last")).repartition("conv_id")
    seen = F.row_number().over(Window.partitionBy("conv_id", "place.role", "place.digest").orderBy("place")) > 1
    initial = F.substring("place.role", 1, 1)
    fault = F.when(F.col("last") == "", "b").when(seen, "d").when(~F.col("last").isin(".", "!", "?"), "t").otherwise("-")
    letters = rows.select("conv_id", "place", F.when(initial.isin("s", "u", "a"), initial).otherwise(_OTHER).alias("initial"), fault.alias("fault"))
    ordered = letters.sortWithinPartitions("conv_id", "place").select("conv_id", F.col("place.turn").cast("long").alias("turn"), "initial", "fault")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
        found: list[tuple] = []
        conversation, numbers, initials, faults = None, None, [], []

        def ended() -> None:
            first, last, distinct = numbers
            turns = "".join(_MUST_GO if f in "bd" else i.upper() if f == "t" else i for i, f in zip(initials, faults))
            illegal = sum(b not in FOLLOWS.get(a, "") for a, b in zip(initials, initials[1:]))
            found.append((conversation, last - first + 1 - distinct if distinct else 0, *(faults.count(f) for f in "bdt"), illegal, *repair(turns)))

        def passed_on() -> pa.RecordBatch:
            columns = [list(c) for c in zip(*found)] or [[]] * len(names)
            kinds = [kind, *[pa.int64()] * 6, pa.string()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=names)

        kind = None
        for batch in batches:
            kind = batch.schema.field("conv_id").type
            for conv_id, turn, initial, fault in zip(*(c.to_pylist() for c in batch.columns)):
                if numbers is None or conv_id != conversation:
                    if numbers is not None:
                        ended()
                    conversation, numbers, initials, faults = conv_id, (0, 0, 0), [], []
                if turn is not None:
                    first, highest, distinct = numbers
                    numbers = (first, turn, distinct + (turn != highest)) if distinct else (turn, turn, 1)
                initials.append(initial)
                faults.append(fault)
            yield passed_on()
            found.clear()
        if numbers is not None:
            ended()
            yield passed_on()

    kind = conversations.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(search, f"conv_id {kind}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string")


def _after(role: str) -> str:
    return next(r for r in FOLLOWS[role] if r in ROLES)


def repaired_turns(conversations: DataFrame, repairs: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` of all repaired conversations, ``turn`` counting from 0.

    ``repairs`` are those that ``find_repairs`` finds for the same rows. The turns of a
    conversation are neighbours in one partition, in their order. A conversation of
    which nothing is left has no rows.
    """
    rows = _described(conversations)
    place = rows.schema["place"].dataType.simpleString()
    edits = repairs.select("conv_id", F.lit(None).cast("string").alias("role"), F.lit(None).cast("string").alias("text"), F.lit(None).cast(place).alias("place"), "audit")
    both = edits.unionByName(rows.select("conv_id", "role", "text", "place", F.lit(None).cast("string").alias("audit")))
    # A conversation's edits come before its turns.
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "role", "text", "audit")

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, before, turn = "", 0, "", 0
        for batch in batches:
            done: list[tuple] = []

            def inserted(conv_id: object) -> None:
                nonlocal at, before, turn
                while audit[at:at + 1] == INSERT:
                    before = _after(before)
                    done.append((conv_id, turn, ROLES[before], ""))
                    at, turn = at + 1, turn + 1

            for conv_id, role, text, edits in zip(*(c.to_pylist() for c in batch.columns)):
                if edits is not None:
                    audit, at, before, turn = edits, 0, "", 0
                else:
                    chosen, at = audit[at], at + 1
                    if chosen != DELETE:
                        before = _after(before) if chosen == REROLE else role[0]
                        done.append((conv_id, turn, ROLES[before] if chosen == REROLE else role, text))
                        turn += 1
                inserted(conv_id)
            columns = [list(c) for c in zip(*done)] or [[]] * 4
            kinds = [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=["conv_id", "turn", "role", "text"])

    kind = conversations.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(edit, f"conv_id {kind}, turn bigint, role string, text string")


def digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of each conversation's lines ``role:text``, from turns that lie as ``repaired_turns`` returns them."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, total, kind = None, None, None
        def as_batch(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], kind), pa.array([f[1] for f in found], pa.string())], names=["conv_id", "sha256"])
        for batch in batches:
            kind, found = batch.schema.field("conv_id").type, []
            for conv_id, turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if turn == 0:
                    if total:
                        found.append((conversation, total.hexdigest()))
                    conversation, total = conv_id, hashlib.sha256()
                total.update(f"{chr(10) if turn else ''}{role}:{text}".encode())
            yield as_batch(found)
        if total:
            yield as_batch([(conversation, total.hexdigest())])

    kind = turns.schema["conv_id"].dataType.simpleString()
    return turns.mapInArrow(add_up, f"conv_id {kind}, sha256 string")
