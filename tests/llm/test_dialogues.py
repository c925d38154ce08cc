"""Repairs of conversations against an exhaustive search. All turns are made up for the tests."""

import hashlib
import heapq
import random
import re
import zlib
from collections import defaultdict

import pytest

from ladderlake.llm import dialogues, queries

TURNS = "conv_id long, turn long, role string, text string"


def cheapest(rows):
    """(cost, edits, repaired turns) of the cheapest repair, ties to the least letters, by trying all in order of cost.

    Rows are (role, text, fault).
    """
    heap = [(0, "", 0, ())]
    seen = set()
    while heap:
        cost, letters, at, out = heapq.heappop(heap)
        roles = "".join(r[:1] for r, _ in out)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, letters, out
        state = (at, roles[-1:])
        if state in seen:
            continue
        seen.add(state)
        due = "assistant" if roles[-1:] == "u" else "user"
        heapq.heappush(heap, (cost + 5, letters + "I", at, (*out, (due, ""))))
        if at == len(rows):
            continue
        role, text, fault = rows[at]
        heapq.heappush(heap, (cost + 2, letters + "D", at + 1, out))
        if fault in ("blank", "duplicate"):
            continue
        extra = 5 if fault == "truncated" else 0
        if role[:1] == due[0] or role[:1] == "s" and not out:
            heapq.heappush(heap, (cost + extra, letters + "K", at + 1, (*out, (role, text))))
        heapq.heappush(heap, (cost + 1 + extra, letters + "R", at + 1, (*out, (due, text))))


def judged(turns):
    seen, out = set(), []
    for role, text in turns:
        bare = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None
        seen.add((role, text))
        out.append((role, text, fault))
    return out


def encoded(rows):
    roles = {"s": 1, "u": 2, "a": 3}
    return bytes((None, "blank", "duplicate", "truncated").index(f) + 4 * roles.get(r[:1], 0) for r, _, f in rows)


def test_edits_are_the_cheapest(monkeypatch):
    monkeypatch.setattr(dialogues, "CHUNK", 5)
    draw = random.Random(2)
    for n in range(600):
        turns = [(draw.choice(["system", "user", "user", "assistant", "assistant", " ", "tool"]), draw.choice(["a.", "b!", "c?", "cut", "", " \t", f"{n}.", f"{i}."]))
                 for i in range(draw.randrange(14))]
        rows = judged(turns)
        assert dialogues.cheapest_edits(encoded(rows)) == cheapest(rows)[:2], rows


def test_long_conversations_are_solved_in_chunks():
    sound = encoded([("user", "a", None), ("assistant", "b", None)])
    assert dialogues.cheapest_edits(sound * 50_000) == (0, "K" * 100_000)
    cost, letters = dialogues.cheapest_edits(encoded([("user", "a", None)]) * 9001)
    assert len(letters) == 9001 and letters.count("I") == 0 and cost == 4500 + 2


def damaged(rows):
    for conv_id, turn, role, text in rows:
        role, text = " " if role is None else role, " " if text is None else text
        kind = zlib.crc32(f"{conv_id}:{' ' if turn is None else turn}".encode()) % 20
        if kind:
            text = "" if kind == 1 else re.sub("[.!?]", "", text) if kind == 2 else text
            yield from [(conv_id, turn, "user" if kind == 4 else role, text)] * (2 if kind == 3 else 1)


@pytest.mark.parametrize("seed", [1, 2])
def test_query_equals_a_plain_repair(spark, scratch, seed):
    draw = random.Random(seed)
    texts = ["Yes.", "No!", "Why?", "cut off", "", None, "  ", "Zwölf.\n", "more. "]
    rows = [(c, None if c % 9 == 0 and t == 0 else t * (1 + c % 3), draw.choice(["system", "user", "assistant", "user", "assistant", None]), draw.choice(texts))
            for c in range(150) for t in range(draw.randrange(1, 9))]
    spark.createDataFrame(rows, TURNS).write.parquet(f"{scratch}/conversations.parquet")
    got = {r.conv_id: tuple(r)[1:] for r in queries.repaired_conversations(spark, scratch).collect()}
    held = defaultdict(list)
    for row in damaged(rows):
        held[row[0]].append(row)
    assert got.keys() == {r[0] for r in rows}
    for c in got:
        turns = held[c]
        numbers = {t for _, t, _, _ in turns if t is not None}
        judgements = judged([t[2:] for t in turns])
        faults = [f for _, _, f in judgements]
        roles = "".join(r[0] for r, _, _ in judgements)
        cost, letters, out = cheapest(judgements)
        assert got[c] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
                          sum(roles[i:i + 2] not in ("su", "ua", "au") for i in range(len(roles) - 1)), cost, letters,
                          hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest())


def test_repaired_turns_and_odd_tables(spark):
    rows = [(1, 0, "user", "Hi.", 9), (1, 1, "user", "Hello.", 9), (1, 1, "user", "Hello.", 9), (2, 0, "assistant", "", 9), (3, 0, "system", "Be kind.", 9), (3, 1, "user", "Hi.", 9)]
    turns = spark.createDataFrame(rows, TURNS + ", audit long")
    plans = dialogues.plan_repairs(turns)
    assert {r.conv_id: (r.cost, r.audit) for r in plans.collect()} == {1: (3, "KRD"), 2: (2, "D"), 3: (2, "RR")}
    got = sorted(tuple(r) for r in dialogues.repaired_turns(turns, plans).collect())
    assert got == [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."), (3, 0, "user", "Be kind."), (3, 1, "assistant", "Hi.")]
    empty = turns.limit(0)
    assert dialogues.plan_repairs(empty).count() == 0 and dialogues.repaired_digests(empty, plans.limit(0)).count() == 0
