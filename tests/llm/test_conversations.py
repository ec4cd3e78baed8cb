"""Repairs against an exhaustive cheapest-path search; the turns are made up for the test."""

import heapq
import random
from hashlib import sha256

import pytest

from conflux.llm import conversations
from conflux.llm.conversations import ANSWERED, COMPLETE, NEXT, START, cheapest_edits, cheapest_repair, repair_report, repaired_turns


def search(turns):
    """(cost, audit, repaired) by taking the cheapest unfinished repair off a heap."""
    heap, done = [(0, "", 0, START, ())], set()
    seen = set()
    gone = [text.strip() == "" or turn in seen or seen.add(turn) for turn in turns for text in turn[1:]]
    while True:
        cost, audit, at, state, out = heapq.heappop(heap)
        if (at, state) in done:
            continue
        done.add((at, state))
        if at == len(turns) and state in COMPLETE:
            return cost, audit, list(out)
        role, text = turns[at] if at < len(turns) else (None, None)
        if role is not None:
            heapq.heappush(heap, (cost + 2, audit + "D", at + 1, state, out))
        for letter, after in NEXT[state].items():
            name = {"u": "user", "a": "assistant"}.get(letter)
            if name:
                heapq.heappush(heap, (cost + 5, audit + "I", at, after, (*out, (name, ""))))
            if role is not None and not gone[at]:
                extra = 0 if text.strip()[-1] in ".!?" else 5
                if role[:1] == letter:
                    heapq.heappush(heap, (cost + extra, audit + "K", at + 1, after, (*out, (role, text))))
                if name:
                    heapq.heappush(heap, (cost + extra + 1, audit + "R", at + 1, after, (*out, (name, text))))


def invented(seed, length):
    draw = random.Random(seed)
    return [(draw.choice(["user", "user", "assistant", "system", "tool"]), draw.choice([f"Turn {i}.", f"turn {i}", "Yes!", " "])) for i in range(length)]


@pytest.mark.parametrize("bits", [2, 7])
def test_repairs_are_the_cheapest_ones(spark, monkeypatch, bits):
    monkeypatch.setattr(conversations, "BLOCK_BITS", bits)
    made = {seed: invented(seed, seed % 13 + 1) for seed in range(60)} | {60: invented(60, 300)}
    rows = [(conv, turn, role, text, "x") for conv, turns in made.items() for turn, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string").repartition(3)
    reports = {r.conv_id: r for r in repair_report(table).collect()}
    left = {}
    for row in sorted(repaired_turns(table).collect()):
        left.setdefault(row.conv_id, []).append((row.role, row.text))
    for conv, turns in made.items():
        cost, audit, out = search(turns)
        assert (reports[conv].cost, reports[conv].audit) == (cost, audit)
        assert left.get(conv, []) == out
        assert reports[conv].repaired_sha256 == sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()


def test_faults_are_counted_once(spark):
    rows = [(1, 0, "user", "Hi."), (1, 3, "user", "Hi."), (1, 3, None, None), (1, None, "assistant", "cut"), (1, 5, "user", "\t"), (None, None, "user", None)]
    found = {r.conv_id: r for r in repair_report(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    # In order: assistant, user, blank without a role, user, user.
    assert found[1][1:6] == (3, 2, 1, 1, 3)
    assert found[None][1:8] == (0, 1, 0, 0, 0, 2, "D")


def test_empty_table(spark):
    assert repair_report(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_blocks_join_to_the_same_edits():
    turns = "u.a.u~u-s.u.x.a.a.u."
    halves = [{(s, e): found for s in NEXT for e in NEXT if (found := cheapest_edits(part, s, (e,)))} for part in (turns[:8], turns[8:])]
    assert cheapest_repair(halves) == cheapest_edits(turns, START, COMPLETE)
    assert ANSWERED in COMPLETE
