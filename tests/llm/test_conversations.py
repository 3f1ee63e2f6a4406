"""Conversation repair against an exhaustive search. All turns are made up for the tests."""

import hashlib
import heapq
import random

from flatstar.llm.conversations import PIECE, apply_repairs, plan_repairs, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, audit string"
NEXT = {0: "su", 1: "u", 2: "a", 3: "u"}
PLACE = {"s": 1, "u": 2, "a": 3}


def cheapest(turns):
    """(cost, audit, repaired turns) by trying edits in order of cost and letters."""
    faults, seen = [], set()
    for role, text in turns:
        bare = text.rstrip(" \t\n\x0b\x0c\r")
        faults.append("gone" if not bare or (role, text) in seen else "cut" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    heap, done = [(0, "", 0, 0, ())], set()
    while True:
        cost, audit, i, place, out = heapq.heappop(heap)
        if (i, place) in done:
            continue
        done.add((i, place))
        if i == len(turns) and place in (0, 3):
            return cost, audit, list(out)
        new = "assistant" if place == 2 else "user"
        heapq.heappush(heap, (cost + 2, audit + "I", i, PLACE[new[0]], (*out, (new, ""))))
        if i < len(turns):
            (role, text), extra = turns[i], faults[i] == "cut"
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, place, out))
            if faults[i] != "gone":
                heapq.heappush(heap, (cost + 2 + extra, audit + "R", i + 1, PLACE[new[0]], (*out, (new, text))))
                if role[:1] and role[:1] in NEXT[place]:
                    heapq.heappush(heap, (cost + extra, audit + "K", i + 1, PLACE[role[0]], (*out, (role, text))))


def random_turns(rng, n):
    roles = ["system", "user", "assistant", "user", "assistant", "tool", ""]
    return [(rng.choice(roles), rng.choice([f"Turn {i}.", f"Turn {i}.", f"cut {i}", " ", "Again!"])) for i in range(n)]


def test_repairs_equal_an_exhaustive_search(spark):
    rng = random.Random(4)
    convs = {c: random_turns(rng, rng.randrange(1, 9)) for c in range(400)}
    convs[1000] = random_turns(rng, 2 * PIECE + 100)  # longer than the pieces the search puts out
    rows = [(c, i, role, text, "other") for c, turns in convs.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, SCHEMA)
    plans = {r.conv_id: r for r in repair_report(turns).collect()}
    repaired = {}
    for r in apply_repairs(turns, plan_repairs(turns)).orderBy("conv_id", "turn").collect():
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    for conv_id, given in convs.items():
        cost, audit, out = cheapest(given)
        assert (plans[conv_id].cost, plans[conv_id].audit) == (cost, audit)
        assert repaired.get(conv_id, []) == out
        assert plans[conv_id].repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()


def test_nulls_repeats_gaps_and_conversations_without_turns(spark):
    rows = [
        (1, None, "user", "Hello.", None), (1, 3, "assistant", None, None), (1, 7, "assistant", "Yes.", None), (1, 7, "assistant", "Yes.", None),
        (None, 1, "user", "Nobody's.", None), (3, 1, None, "Who?", None),
    ]
    turns = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(1,), (2,), (2,), (None,)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:-1] for r in repair_report(turns, ids).collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert got == {1: (3, 1, 1, 0, 2, 6, "KDKD"), 2: (0, 0, 0, 0, 0, 0, ""), 3: (0, 0, 0, 0, 0, 3, "D")}


def test_empty_table(spark):
    assert repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
