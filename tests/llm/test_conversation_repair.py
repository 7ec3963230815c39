"""Repairs against a search through all edits. All turns are made up for the test."""

import random
import sys
from functools import lru_cache

from pyspark.sql import functions as F

from creditloop.llm.conversation_repair import repair_conversations

WHITE = " \t\n\x0b\x0c\r"
SCHEMA = "conv_id long, turn long, role string, text string, gaps string"


def expected(turns):
    """Faults, cost, first audit and mended turns, from the shortest list of letters for every rest of the turns."""
    faults, seen = [], set()
    for turn in turns:
        text = turn[1].rstrip(WHITE)
        faults.append("blank" if not text else "duplicate" if turn in seen else "truncated" if text[-1] not in ".!?" else None)
        seen.add(turn)

    @lru_cache(None)
    def rest(i, state, inserted=0):
        found = [(0, "", ())] if i == len(turns) and state in "-a" else []
        forced = "assistant" if state == "u" else "user"

        def add(price, letter, to, role=None, text=None, more=0):
            left = rest(i + (letter != "I"), to, more)
            if left:
                found.append((price + left[0], letter + left[1], (((role, text),) if role is not None else ()) + left[2]))

        if inserted < 2:
            add(3, "I", forced[0], forced, "", inserted + 1)
        if i < len(turns):
            role, text = turns[i]
            add(4, "D", state)
            if faults[i] not in ("blank", "duplicate"):
                extra = 3 * (faults[i] == "truncated")
                add(3 + extra, "R", forced[0], forced, text)
                if state + role[:1] in ("-s", "-u", "su", "ua", "au"):
                    add(extra, "K", role[0], role, text)
        return min(found) if found else None

    cost, audit, mended = rest(0, "-")
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return (*(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, list(mended))


def repaired(spark, rows, known=None):
    got = repair_conversations(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA), known).collect()
    return {r["conv_id"]: (*r[2:8], [tuple(t) for t in r["repaired"]]) for r in got}, {r["conv_id"]: r["gaps"] for r in got}


def test_equals_a_search_through_all_edits(spark):
    draw = random.Random(11)
    convs = []
    for _ in range(1500):
        n = draw.choice([1, 2, 3, 4, 5, 6, 9])
        roles = draw.choices(["user", "assistant", "system", "tool", ""], [5, 5, 2, 1, 1], k=n)
        convs.append([(role, draw.choice(["Yes.", "No!", "Why?", "a.", "cut off", " \n", "", "so. \t", "more"])) for role in roles])
    got, gaps = repaired(spark, [(c, i, *turn) for c, turns in enumerate(convs) for i, turn in enumerate(turns)])
    for c, turns in enumerate(convs):
        assert got[c] == expected(turns), turns
    assert set(gaps.values()) == {0}


def test_long_conversations_and_gaps(spark):
    sys.setrecursionlimit(20_000)
    draw = random.Random(2)
    turns = [(draw.choice(["user", "assistant"]), f"Turn {draw.randint(0, 2000)}{draw.choice(['.', ''])}") for _ in range(300)]
    got, gaps = repaired(spark, [(1, 2 * i, *turn) for i, turn in enumerate(turns)])
    assert got[1] == expected(turns)
    assert gaps[1] == 299


def test_nulls_known_ids_and_empty_tables(spark):
    known = spark.createDataFrame([(7,), (7,), (8,), (None,)], "conv_id long")
    rows = [(7, None, None, None), (7, 4, "user", "A."), (7, 2, "user", "A."), (None, 0, "user", "B.")]
    got, gaps = repaired(spark, rows, known)
    assert got[7] == expected([(" ", " "), ("user", "A."), ("user", "A.")])
    assert gaps == {7: 1, 8: 0, None: 0}
    assert got[8] == (0, 0, 0, 0, 0, "", [])
    assert got[None] == expected([("user", "B.")])
    assert repaired(spark, [])[0] == {}
