"""Cheapest edits of transcripts against a search through all edits."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from cohort_economics.llm import conversation_repair
from cohort_economics.llm.conversation_repair import cheapest_edits


def searched(roles, faults):
    """The cheapest edits, found by trying all of them in the order of cost and letters."""
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, letters, at, built = heapq.heappop(queue)
        if at == len(roles) and re.fullmatch("(s?(ua)+)?", built):
            return cost, letters
        state = at, built[-1:], built == "s"
        if state in done or not re.fullmatch("s?(ua)*u?", built):
            continue
        done.add(state)
        for role in "ua":
            heapq.heappush(queue, (cost + 3, letters + "I", at, built + role))
        if at < len(roles):
            heapq.heappush(queue, (cost + 4, letters + "D", at + 1, built))
            if faults[at] < 2:
                extra = 3 * faults[at]
                heapq.heappush(queue, (cost + extra, letters + "K", at + 1, built + roles[at]))
                for role in "ua":
                    heapq.heappush(queue, (cost + extra + 3, letters + "R", at + 1, built + role))
    raise AssertionError


def test_edits_equal_those_of_a_full_search():
    dice = random.Random(2)
    for _ in range(1500):
        size = dice.randint(0, 12)
        roles = "".join(dice.choice("suuuaaa?") for _ in range(size))
        faults = bytes(dice.choice([0, 0, 0, 1, 2, 3]) for _ in range(size))
        assert cheapest_edits(roles, faults) == searched(roles, faults), (roles, faults)


def test_a_long_conversation_is_repaired_whole():
    roles = "s" + "ua" * 60_000 + "u"
    assert cheapest_edits(roles, bytes(len(roles))) == (3, "K" * len(roles) + "I")


def test_faults_and_repaired_turns(spark):
    # Made-up chats with planted faults.
    rows = [
        ("a", 1, "system", "Be kind."), ("a", 2, "user", "Hi!"), ("a", 5, "assistant", "Hello. \n"),
        ("b", 3, "user", "Why?"), ("b", 3, "user", "Why?"), ("b", 4, "assistant", " \t"), ("b", None, "user", "First"),
        ("c", None, None, None), (None, 2, "assistant", "Fine."), (None, 1, "tool", "How are you?"),
        ("d", 1, "user", ""), ("e", 1, "user", "One."), ("e", 2, "user", "Two."), ("e", 3, "assistant", "One."),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id string, turn int, role string, text string, audit string")
    repairs = conversation_repair.find_repairs(turns.repartition(3))
    found = {r["conv_id"]: tuple(r)[1:] for r in repairs.collect()}
    assert found == {
        "a": (2, 0, 0, 0, 0, 0, "KKK"), "b": (0, 1, 1, 1, 2, 14, "KRDD"),
        "c": (0, 1, 0, 0, 0, 4, "D"), None: (0, 0, 0, 0, 1, 3, "RK"), "d": (0, 1, 0, 0, 0, 4, "D"),
        "e": (0, 0, 0, 0, 1, 3, "KIKK")}
    repaired = conversation_repair.repaired_turns(turns.repartition(2), repairs)
    built: dict = {}
    for r in repaired.orderBy("conv_id", "place").collect():
        built.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    assert built["a"] == [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Hello. \n")]
    assert built[None] == [("user", "How are you?"), ("assistant", "Fine.")]
    assert built["e"] == [("user", "One."), ("assistant", ""), ("user", "Two."), ("assistant", "One.")]
    assert "c" not in built and "d" not in built
    digests = {r["conv_id"]: r["sha256"] for r in conversation_repair.transcript_digests(repaired).collect()}
    assert digests == {k: hashlib.sha256("\n".join(f"{a}:{b}" for a, b in v).encode()).hexdigest() for k, v in built.items()}
    none = turns.limit(0)
    assert conversation_repair.repaired_turns(none, conversation_repair.find_repairs(none)).count() == 0


def test_a_conversation_may_span_many_batches(spark):
    # A made-up chat of 30,000 turns beside short ones.
    turns = spark.range(30_000).selectExpr(
        "IF(id < 29000, 0, id) AS conv_id", "id AS turn", "IF(id % 2 = 0, 'user', 'assistant') AS role", "concat(id, '.') AS text")
    repairs = conversation_repair.find_repairs(turns)
    rows = {r["conv_id"]: r for r in repairs.collect()}
    assert len(rows) == 1001 and rows[0]["audit"] == "K" * 29_000 and rows[0]["cost"] == 0
    assert {(r["cost"], r["audit"]) for k, r in rows.items() if k} == {(3, "KI"), (3, "IK")}
    places = conversation_repair.repaired_turns(turns, repairs).groupBy("conv_id").count().collect()
    assert {r["count"] for r in places if r["conv_id"]} == {2} and {r["count"] for r in places if not r["conv_id"]} == {29_000}
