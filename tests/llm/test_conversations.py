"""Conversation repair against a search of all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random

import pytest
from pyspark.sql import functions as F

from feedlens.llm import conversations
from feedlens.llm.conversations import Costs, cheapest_edits

SOUND = {""} | {first + "ua" * pairs for first in ("", "s") for pairs in range(1, 6)}
ROLES = {"s": "system", "u": "user", "a": "assistant", "?": "tool"}


def all_repairs(turns, costs, inserts=4):
    """The cheapest edits among all combinations with up to four insertions."""
    best = None
    for edits in itertools.product("DKR", repeat=len(turns)):
        for added in range(inserts + 1):
            for places in itertools.combinations_with_replacement(range(len(turns) + 1), added):
                letters, out, cost, free = "", [], added * costs.insert, True
                for i in range(len(turns) + 1):
                    letters += "I" * places.count(i)
                    out += ["*"] * places.count(i)
                    if i == len(turns):
                        break
                    role, fault = turns[i]
                    letters += edits[i]
                    if edits[i] == "D":
                        cost += costs.delete
                        continue
                    free = free and fault != "x"
                    cost += (costs.rerole if edits[i] == "R" else 0) + (costs.cut_off if fault == "t" else 0)
                    out.append("*" if edits[i] == "R" else role)
                fits = any(len(s) == len(out) and all(o == c or o == "*" and c != "s" for o, c in zip(out, s)) for s in SOUND)
                if free and fits and (best is None or (cost, letters) < best):
                    best = (cost, letters)
    return best


@pytest.mark.parametrize("costs", [Costs(), Costs(rerole=3, delete=4, insert=1, cut_off=2)])
def test_search_finds_the_cheapest_and_first_edits(costs):
    rng = random.Random(5)
    for size in [0, 1, 2, 3] * 12:
        turns = [(rng.choice("suuaa?"), rng.choice("...xt")) for _ in range(size)]
        ends = cheapest_edits("".join(r + f for r, f in turns), costs)[0]
        found = min(ends[e] for e in (0, 3) if e in ends)
        assert found == all_repairs(turns, costs)


def rows(conv, roles, start=0):
    return [(conv, start + i, ROLES[r], f"Turn {i} says {r}.", 1) for i, r in enumerate(roles)]


def report(spark, data):
    turns = spark.createDataFrame(data, "conv_id long, turn long, role string, text string, cost int")
    return {r.conv_id: r for r in conversations.repair_report(turns).collect()}


def test_faults_and_repaired_text(spark):
    odd = [(1, 0, "user", "Hello.", 0), (1, 1, "assistant", "Hi!", 0), (1, 1, "assistant", "Hi!", 0), (1, 4, "user", " \t", 0),
           (1, 5, "user", "And then", 0), (2, None, None, None, 0), (2, None, "user", "Ok?", 0), (None, 3, "user", "Alone.", 0)]
    got = report(spark, odd + rows(3, "sua") + rows(4, "uuaa"))
    one = got[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (2, 1, 1, 1, 2)
    assert (one.cost, one.audit) == (6, "KDKDD") or (one.cost, one.audit) == (6, "KKDDD")
    assert one.repaired_sha256 == hashlib.sha256(b"user:Hello.\nassistant:Hi!").hexdigest()
    assert (got[2].gaps, got[2].blank, got[2].cost, got[2].audit) == (0, 1, 4, "DD")
    assert got[2].repaired_sha256 == got[None].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    assert (got[3].cost, got[3].audit) == (0, "KKK")
    assert (got[4].cost, got[4].audit, got[4].illegal) == (2, "KRRK", 2)


def test_long_conversations_are_repaired_in_parts(spark, monkeypatch):
    rng = random.Random(8)
    roles = "".join(rng.choice("uuaa?s") for _ in range(3 * conversations.BLOCK + 17))
    got = report(spark, rows(7, roles) + rows(8, "ua"))
    whole = cheapest_edits("".join(r + "." for r in roles))[0]
    assert (got[7].cost, got[7].audit) == min(whole[e] for e in (0, 3) if e in whole)
    assert got[8].audit == "KK"


def test_no_turns(spark):
    assert report(spark, []) == {}


def test_repaired_turns_can_hold_insertions(spark):
    turns = spark.createDataFrame(rows(1, "uau"), "conv_id long, turn long, role string, text string, cost int").drop("cost")
    plans = conversations.repair_plans(conversations.judged_turns(turns).checkpoint(), Costs(delete=9, insert=1))
    out = conversations.repaired_turns(turns, plans).orderBy("place").select("role", F.length("text").alias("n")).collect()
    assert [tuple(r) for r in out] == [("user", 14), ("assistant", 14), ("user", 14), ("assistant", 0)]
