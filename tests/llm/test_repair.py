"""Repaired conversations against every possible repair.  All turns are made up, most of them damaged on purpose."""

import heapq
import random
from collections import defaultdict

import numpy as np
import pytest

from harrow.llm.grammar import compress
from harrow.llm.repair import repair_conversations

COLUMNS = "conv_id long, turn long, role string, text string"
STEPS = {"": "su", "s": "u", "u": "a", "a": "u"}  # role initials that may follow


def cheapest_repair(rows):
    """(cost, audit, messages) by a search in order of cost, then of audit; rows hold (role, text, fault)."""
    waiting, done = [(0, "", 0, "", ())], set()
    while waiting:
        cost, audit, i, last, said = heapq.heappop(waiting)
        if i == len(rows) and last in ("", "a"):
            return cost, audit, list(said)
        if (i, last) in done:
            continue
        done.add((i, last))
        for role in ("user", "assistant"):
            if role[0] in STEPS[last]:
                heapq.heappush(waiting, (cost + 3, audit + "I", i, role[0], (*said, (role, ""))))
        if i == len(rows):
            continue
        role, text, fault = rows[i]
        heapq.heappush(waiting, (cost + 4, audit + "D", i + 1, last, said))
        if fault in ("blank", "duplicate"):
            continue
        extra = 3 * (fault == "truncated")
        if role[:1] and role[0] in STEPS[last]:
            heapq.heappush(waiting, (cost + extra, audit + "K", i + 1, role[0], (*said, (role, text))))
        for new in ("user", "assistant"):
            if new[0] in STEPS[last]:
                heapq.heappush(waiting, (cost + 3 + extra, audit + "R", i + 1, new[0], (*said, (new, text))))


def expected(turns):
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or ""))
    seen, rows = set(), []
    for _, role, text in turns:
        role, text = role or "", text or ""
        said = text.strip(" \t\n\v\f\r")
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "" if said[-1] in ".!?" else "truncated"
        seen.add((role, text))
        rows.append((role, text, fault))
    cost, audit, messages = cheapest_repair(rows)
    numbers = {t[0] for t in turns} - {None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    faults = [sum(r[2] == f for r in rows) for f in ("blank", "duplicate", "truncated")]
    return (gaps, *faults, illegal, cost, audit, messages)


def joined(repairs):
    found = defaultdict(list)
    for r in sorted(repairs.collect(), key=lambda r: r["part"]):
        found[r["conv_id"]].append(r)
    result = {}
    for conv, parts in found.items():
        assert len(parts) == parts[0]["parts"]
        head = parts[0]
        counts = (head["gaps"], head["blank"], head["duplicate"], head["truncated"], head["illegal"], head["cost"])
        messages = [(m["role"], m["text"]) for p in parts for m in p["messages"]]
        result[conv] = (*counts, "".join(p["audit"] for p in parts), messages)
    return result


@pytest.mark.parametrize("rows_per_batch", [7, 10_000])
def test_repairs_equal_search_over_all_edits(spark, rows_per_batch):
    rng = random.Random(rows_per_batch)
    text = lambda: rng.choice(["yes.", "no!", "what", "", " \n", "why?", "é…"]) if rng.random() < 0.5 else f"{rng.random()}."
    conversations = {c: [] for c in [*range(300), None]}
    for turns in conversations.values():
        for t in range(rng.choice([1, 2, 3, 5, 9, 30])):
            role = rng.choice(["system", None, "tool"]) if rng.random() < 0.15 else ("user", "assistant")[(t + (rng.random() < 0.2)) % 2]
            turns.append((None if rng.random() < 0.1 else t + rng.randrange(2), role, text()))
    conversations[5] = [(0, "user", "again.")] * 50 + [(1, "assistant", "ok.")]
    rows = [(c, *t) for c, turns in conversations.items() for t in turns]
    rng.shuffle(rows)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_per_batch)
    try:
        found = joined(repair_conversations(spark.createDataFrame(rows, COLUMNS)))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found.keys() == conversations.keys()
    for c, turns in conversations.items():
        assert found[c] == expected(turns), (c, turns)


def test_long_conversation_and_other_columns(spark):
    rows = [(1, t, ("user", "assistant")[t % 2], f"{t}.", "x") for t in range(25_000)] + [(1, 25_000, "user", "last", "x")]
    turns = spark.createDataFrame(rows, COLUMNS + ", part string")
    found = joined(repair_conversations(turns))
    assert found[1][:6] == (0, 0, 0, 1, 0, 4) and found[1][6] == "K" * 25_000 + "D" and len(found[1][7]) == 25_000


def test_empty_table(spark):
    assert repair_conversations(spark.createDataFrame([], COLUMNS)).collect() == []


def test_grammar_expands_to_its_sequences():
    rng = np.random.default_rng(1)
    counts = rng.integers(1, 40, 200)
    symbols = rng.choice(4, counts.sum(), p=[0.6, 0.2, 0.1, 0.1])
    roots, batches = compress(symbols, counts, 4)
    rules = np.concatenate(batches)

    def expand(symbol):
        return [symbol] if symbol < 4 else expand(rules[symbol - 4][0]) + expand(rules[symbol - 4][1])

    assert [s for root in roots for s in expand(root)] == symbols.tolist()
    assert len(rules) < counts.sum() / 2
