"""Repairs against a search through all edits, and the edited texts. The conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from laborcost.llm import conversation_repair as repair

WELL_FORMED = re.compile(r"(s?(ua)+)?")


def every_repair(turns: str) -> tuple[int, str]:
    """The best of all edits: every turn deleted, kept or changed, and every number of turns inserted anywhere."""
    best = (4 * len(turns), "D" * len(turns))
    choices = ["D" if t == "-" else "DKR" for t in turns]
    for edits in itertools.product(*choices):
        own = sum({"D": 4, "K": 0, "R": 3}[e] + (3 if e != "D" and t.isupper() else 0) for e, t in zip(edits, turns))
        for gaps in itertools.product(range(3), repeat=len(turns) + 1):
            cost = own + 3 * sum(gaps)
            audit = "".join("I" * n + e for n, e in zip(gaps, [*edits, ""]))
            if (cost, audit) < best and _possible(turns, audit):
                best = (cost, audit)
    return best


def _possible(turns: str, audit: str) -> bool:
    """Whether some choice of user and assistant for the inserted and changed turns is well formed."""
    rest, options = iter(turns), [""]
    for edit in audit:
        turn = next(rest) if edit != "I" else ""
        new = {"D": [""], "K": [turn.lower()], "R": ["u", "a"], "I": ["u", "a"]}[edit]
        options = [o + n for o in options for n in new]
    return any(WELL_FORMED.fullmatch(o) for o in options)


def test_repairs_are_the_best_of_all():
    cases = ["".join(t) for n in range(3) for t in itertools.product("suax-SUAX", repeat=n)]
    rng = random.Random(1)
    cases += ["".join(rng.choices("sua-UAx", k=rng.randint(3, 4))) for _ in range(40)]
    for turns in cases:
        assert repair.repair(turns) == every_repair(turns), turns


def test_blocks_and_bounds_change_nothing(monkeypatch):
    rng = random.Random(2)
    cases = ["".join(rng.choices("uauaus-UAx", k=rng.randint(5, 20))) for _ in range(200)]
    whole = [repair.repair(c) for c in cases]
    assert all(repair.lower_bounds(c)[0] <= cost for c, (cost, _) in zip(cases, whole))
    monkeypatch.setattr(repair, "BLOCK", 3)
    assert [repair.repair(c) for c in cases] == whole


def test_long_conversations_end():
    cost, audit = repair.repair("uuaaUAs-x" * 3000)
    assert len(audit) >= 27_000 and cost > 0


ROWS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."),
    (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 3, "user", "Two"), (2, 4, "assistant", " \n"),
    (3, None, "user", None), (3, None, None, "?"), (4, 7, "assistant", "Yes! "), (None, 1, "user", "So."), (None, 2, "assistant", "So."),
    (5, 0, "", ""),
]


@pytest.fixture(scope="module")
def conversations(spark):
    return spark.createDataFrame([(*r, "x") for r in ROWS], "conv_id bigint, turn int, role string, text string, place string")


def test_faults_edits_and_texts(conversations):
    repairs = repair.find_repairs(conversations)
    found = {r.conv_id: tuple(r)[1:] for r in repairs.collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert found == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 1, 1, 1, 2, 14, "KDRD"), 3: (0, 1, 0, 0, 1, 8, "DD"),
                     4: (0, 0, 0, 0, 0, 3, "IK"), None: (0, 0, 0, 0, 0, 0, "KK"), 5: (0, 1, 0, 0, 0, 4, "D")}
    turns = repair.repaired_turns(conversations, repairs)
    texts = {}
    for r in turns.collect():
        assert r.turn == len(texts.setdefault(r.conv_id, []))
        texts[r.conv_id].append(f"{r.role}:{r.text}")
    assert texts[1] == ["system:Be brief.", "user:Hello?", "assistant:Hi."]
    assert texts[4] == ["user:", "assistant:Yes! "]
    assert 5 not in texts
    for lines in texts.values():
        assert WELL_FORMED.fullmatch("".join(line[0] for line in lines))
    assert {r.conv_id: r.sha256 for r in repair.digests(turns).collect()} == {k: hashlib.sha256("\n".join(v).encode()).hexdigest() for k, v in texts.items()}


def test_no_conversations(conversations):
    none = conversations.where("false")
    repairs = repair.find_repairs(none)
    assert repairs.count() == 0 and repair.digests(repair.repaired_turns(none, repairs)).count() == 0
