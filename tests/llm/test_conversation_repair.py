"""Repair of made-up conversations, against a search over all states turn by turn."""

import heapq
import random
import re

import numpy as np
import pytest

from sipsentry.llm import conversation_repair as repair

BLANKS = " \t\n\v\f\r"
SOUND = re.compile(r"(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string"


def faults(rows):
    seen, out = set(), []
    for role, text in rows:
        trimmed = text.strip(BLANKS)
        if not trimmed:
            out.append("blank")
        elif (role, text) in seen:
            out.append("duplicate")
        else:
            out.append("truncated" if trimmed[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


def cheapest(rows):
    """Cost, letters and turns of the best repair: a shortest-path search over (turns read, turns written)."""
    found, waiting, done = faults(rows), [(0, "", 0, "", ())], set()
    while waiting:
        cost, letters, i, initials, turns = heapq.heappop(waiting)
        if i == len(rows) and SOUND.fullmatch(initials):
            return cost, letters, list(turns)
        state = (i, initials[-1:])
        if state in done or not re.fullmatch(r"s?(ua)*u?", initials):
            continue
        done.add(state)
        new = "assistant" if initials.endswith("u") else "user"
        heapq.heappush(waiting, (cost + 2, letters + "I", i, initials + new[0], (*turns, (new, ""))))
        if i < len(rows):
            role, text = rows[i]
            heapq.heappush(waiting, (cost + 3, letters + "D", i + 1, initials, turns))
            if found[i] not in ("blank", "duplicate"):
                extra = found[i] == "truncated"
                heapq.heappush(waiting, (cost + extra, letters + "K", i + 1, initials + (role[:1] or " "), (*turns, (role, text))))
                heapq.heappush(waiting, (cost + 2 + extra, letters + "R", i + 1, initials + new[0], (*turns, (new, text))))


def check(spark, conversations, partitions=3):
    rows = [(c, t, role, text) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(partitions)
    got = {r.conv_id: r for r in repair.repair_conversations(df).collect()}
    assert set(got) == {c for c, turns in conversations.items() if turns}
    for c, r in got.items():
        turns = [(role or "", text or "") for role, text in conversations[c]]
        cost, letters, repaired = cheapest(turns)
        assert (r.cost, r.audit, [tuple(t) for t in r.turns]) == (cost, letters, repaired), turns
        found = faults(turns)
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(found.count, ("blank", "duplicate", "truncated")))
        initials = [role[:1] for role, _ in turns]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_random_conversations(spark):
    rng = random.Random(5)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No!", "cut off", " \n", "", None, "Why? ", "é", "a.\nb"]
    conversations = {
        c: [(rng.choice(roles), rng.choice(texts) if rng.random() < 0.5 else f"text {rng.random()}.") for _ in range(rng.randrange(1, 9))]
        for c in range(600)
    }
    check(spark, conversations)


def test_long_conversations_share_rules(spark):
    turns = [(role, f"{role} {i}.") for i in range(700) for role in ("user", "assistant", "assistant")]
    check(spark, {1: turns, 2: turns[1:], 3: [("user", f"{i}") for i in range(900)]}, 1)


def test_gaps_order_and_clashing_columns(spark):
    rows = [
        (1, 5, "user", "b."), (1, None, "system", "s."), (1, 9, "assistant", "c."), (1, 5, "user", "b."),
        (2, None, "user", "x."), (None, 3, "user", "x."), (None, 4, "assistant", "y."),
    ]
    df = spark.createDataFrame([(*row, 0, "x") for row in rows], f"{SCHEMA}, gaps int, turns string")
    got = {r.conv_id: (r.gaps, r.duplicate, r.audit) for r in repair.repair_conversations(df).collect()}
    assert got == {1: (3, 1, "KKDK"), 2: (0, 0, "KI"), None: (0, 0, "KK")}


def test_empty_table(spark):
    assert repair.repair_conversations(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("n", [1, 2, 3, 40])
def test_a_run_of_one_symbol_compresses(n):
    grammar = repair.Grammar()
    symbols, owners = grammar.compress(np.full(n, 2), np.zeros(n, int))
    assert len(symbols) <= 6 and len(symbols) == len(owners)
