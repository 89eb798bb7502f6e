"""Conversation repair against a search through all edits.  All turns here are made up for
the tests."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import groupby

import pytest

from kensa.llm.conversations import audit, repair_conversations, repair_summary

TURNS = "conv_id long, turn long, role string, text string, position int, edit string"
SOUND = re.compile("(s?(ua)+)?")


def cheapest(symbols):
    """The least (cost, letters) of edits, growing all role sequences that can still be sound."""
    def prefixes(roles):
        return re.fullmatch("(s?(ua)*u?)?", roles)

    def with_insertions(found):
        for _ in range(4):
            for (roles, (cost, letters)) in list(found.items()):
                for role in "ua":
                    better(found, roles + role, (cost + 2, letters + "I"))
        return found

    def better(found, roles, value):
        if not prefixes(roles):
            return
        # Only the start and the last role decide what may follow.
        key = roles if len(roles) < 2 else "u" if roles[-1] == "u" else "ua"
        if key not in found or value < found[key]:
            found[key] = value

    found = with_insertions({"": (0, "")})
    for initial, fault in symbols:
        after = {}
        for roles, (cost, letters) in found.items():
            better(after, roles, (cost + 3, letters + "D"))
            if fault not in ("blank", "duplicate"):
                cost += fault == "truncated"
                better(after, roles + initial, (cost, letters + "K"))
                for role in "ua":
                    better(after, roles + role, (cost + 2, letters + "R"))
        found = with_insertions(after)
    return min(value for roles, value in found.items() if SOUND.fullmatch(roles))


@pytest.mark.parametrize("seed", range(20))
def test_audit_is_the_cheapest_and_first_in_order(seed):
    rng = random.Random(seed)
    for _ in range(40):
        symbols = [(rng.choice("suuaax"), rng.choice(["", "", "", "blank", "duplicate", "truncated"]))
                   for _ in range(rng.randint(0, 12))]
        if rng.random() < 0.3:
            symbols = [s for s in symbols for _ in range(rng.randint(1, 5))]
        runs = [(symbol, len(list(run))) for symbol, run in groupby(symbols)]
        assert "".join(audit(runs)) == cheapest(symbols)[1]


def repaired(spark, turns):
    return repair_conversations(spark.createDataFrame([(*t, 1, "x") for t in turns], TURNS))


def test_repair_by_hand(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Yes."),   # sound
             (2, 5, "user", "One."), (2, 5, "user", "One."), (2, 8, "assistant", " \n"), (2, 9, "assistant", "Two"),
             (3, None, None, None), (3, None, "user", None),                                      # nothing to keep
             (None, 1, "assistant", "Alone.")]                                                    # the question is missing
    rows = repaired(spark, turns)
    got = {r["conv_id"]: r.asDict() for r in repair_summary(rows).collect()}
    assert [got[i]["audit"] for i in (1, 2, 3, None)] == ["KKK", "KDDK", "DD", "IK"]
    assert [got[i]["cost"] for i in (1, 2, 3, None)] == [0, 7, 6, 2]
    two = got[2]
    assert (two["gaps"], two["blank"], two["duplicate"], two["truncated"], two["illegal"]) == (2, 1, 1, 1, 2)
    assert two["repaired_sha256"] == hashlib.sha256(b"user:One.\nassistant:Two").hexdigest()
    assert got[3]["repaired_sha256"] == hashlib.sha256(b"").hexdigest() and got[3]["gaps"] == 0
    texts = [(r["role"], r["text"]) for r in rows.filter("conv_id is null and edit <> 'D'").orderBy("position").collect()]
    assert texts == [("user", ""), ("assistant", "Alone.")]


def test_a_very_long_conversation(spark):
    turns = [(7, i, "user", f"Turn {i}.") for i in range(30000)]
    row = repair_summary(repaired(spark, turns)).first()
    # An answer after each costs 2, as much as giving every second turn to the assistant.
    assert row["cost"] == 30000 and len(row["audit"].replace("I", "")) == 30000


def test_no_turns(spark):
    assert repair_summary(repaired(spark, [])).count() == 0
