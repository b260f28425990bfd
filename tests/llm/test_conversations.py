import re
from hashlib import sha256
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewprep.llm import conversations as c
from reviewprep.llm import queries

SCHEMA = "conv_id long, turn long, role string, text string, place int, edit string"


def try_edits(edits, turns):
    """(cost, edits, roles and texts) after carrying out ``edits``, or None if they don't fit."""
    cost, out, left = 0, [], list(turns)
    for edit in edits:
        expected = "assistant" if out and out[-1][0][:1] == "u" else "user"
        if edit == "I":
            out.append((expected, ""))
            cost += 2
            continue
        if not left:
            return None
        turn = left.pop(0)
        if edit == "D":
            cost += 3
        elif turn.fault in ("blank", "duplicate"):
            return None
        else:
            out.append((turn.role if edit == "K" else expected, turn.text))
            cost += (edit == "R") * 2 + (turn.fault == "truncated")
    roles = "".join(role[:1] or "-" for role, _ in out)
    return None if left or not re.fullmatch("(s?(ua)+)?", roles) else (cost, "".join(edits), out)


# Made-up turns for the test.
TURN = st.builds(c.Turn, st.just(1), st.sampled_from(["system", "user", "assistant", "tool", ""]), st.sampled_from(["", "Yes.", "No.", "Well", "And so"]))


@settings(max_examples=60, deadline=None)
@given(st.lists(TURN, max_size=4))
def test_lightest_repair(turns):
    turns = list(c.find_faults(turns))
    every = (try_edits(e, turns) for n in range(len(turns), len(turns) + 4) for e in product("DIKR", repeat=n))
    cost, audit, out = min(x for x in every if x is not None)
    *steps, got = c.repair(turns)
    assert (got, "".join(s.edit for s in steps)) == (cost, audit)
    assert [(s.role, s.text) for s in steps if s.edit != "D"] == out


@settings(max_examples=30, deadline=None)
@given(st.lists(TURN, max_size=60))
def test_settling_early_changes_nothing(turns):
    turns = list(c.find_faults(turns))
    whole = list(c.repair(turns))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(c, "SETTLE_AT", 3)
        assert list(c.repair(turns)) == whole


# Made-up conversations for the test.
TURNS = [
    (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi!"),
    (2, 0, "user", "One."), (2, 3, "user", "Two"), (2, 3, "user", "Two"),
    (3, None, "user", None), (3, 1, None, "What is it?"), (None, 5, "assistant", "So."),
    *[(4, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(5_000)],
]


def test_report_and_turns(spark):
    turns = spark.createDataFrame([(*t, 1, "x") for t in TURNS], SCHEMA)
    report = {r.conv_id: tuple(r)[1:8] for r in c.repair_report(turns).collect()}
    assert report == {
        1: (0, 0, 0, 0, 0, 0, "KK"), 2: (2, 0, 1, 1, 2, 6, "KRD"), 3: (0, 1, 0, 0, 1, 6, "DD"),
        None: (0, 0, 0, 0, 0, 2, "IK"), 4: (0, 0, 0, 0, 0, 0, "K" * 5_000)}
    fixed = sorted(tuple(r) for r in c.repaired_turns(turns.where("conv_id = 2 OR conv_id IS NULL")).fillna({"conv_id": -1, "turn": -1}).collect())
    assert fixed == [(-1, 0, -1, "I", "user", ""), (-1, 1, 5, "K", "assistant", "So."), (2, 0, 0, "K", "user", "One."), (2, 1, 3, "R", "assistant", "Two")]
    hashes = {r.conv_id: r.repaired_sha256 for r in c.repair_report(turns).collect()}
    assert hashes[2] == sha256(b"user:One.\nassistant:Two").hexdigest() and hashes[3] == sha256(b"").hexdigest()


def test_conversations_without_turns_left(spark):
    turns = spark.createDataFrame([(*t, 1, "x") for t in TURNS[:2]], SCHEMA)
    ids = spark.createDataFrame([(1,), (1,), (9,), (None,)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in queries.conversation_repairs(turns, ids).collect()}
    empty = (0, 0, 0, 0, 0, 0, "", sha256(b"").hexdigest())
    assert got[9] == empty and got[None] == empty and got[1][6] == "KK" and len(got) == 3
    assert c.repair_report(turns.limit(0)).collect() == []
