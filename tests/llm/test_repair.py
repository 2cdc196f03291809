"""Conversation repair against a trial of all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import re
from itertools import product

import numpy as np
import pytest

from tickflow.llm import repair

GOOD = re.compile(r"(s?(ua)+)?")
SYMBOLS = "xsuaoSUAO"
COST = {"K": 0, "R": 1, "D": 2, "I": 5}


def every_repair(symbols, most_insertions=2):
    """``(cost, edits, initials)`` of all ways to edit the turns."""
    turns = [[("D", "")] + ([] if s == "x" else [("K", s.lower()), ("R", "u"), ("R", "a")]) for s in symbols]
    gaps = [[("I" * n, "".join(roles)) for n in range(most_insertions + 1) for roles in product("ua", repeat=n)]] * (len(symbols) + 1)
    choices = [x for pair in zip(gaps, turns) for x in pair] + [gaps[-1]]
    for picked in product(*choices):
        initials = "".join(r for _, r in picked)
        if GOOD.fullmatch(initials):
            edits = "".join(e for e, _ in picked)
            stays = sum(5 for s, (e, _) in zip(symbols, picked[1::2]) if s.isupper() and e != "D")
            yield sum(COST[e] for e in edits) + stays, edits, initials


def test_edits_equal_a_trial_of_all():
    r = np.random.default_rng(0)
    cases = ["", *SYMBOLS, *map("".join, product(SYMBOLS, repeat=2)), *("".join(r.choice(list(SYMBOLS), 3)) for _ in range(40))]
    for symbols in cases:
        assert repair.cheapest_edits((symbols,)) == min(every_repair(symbols))[:2], symbols


def test_rules_change_no_result(spark):
    r = np.random.default_rng(1)
    texts = ["".join(r.choice(list("suauauxUAo"), r.integers(0, 60))) for _ in range(300)] + ["ua" * 300]
    rules = repair.learn_rules(spark.createDataFrame([(t, 1) for t in texts], "symbols string, n long"), max_rules=50)
    assert len(rules) == 50 and len(repair._packed(texts[-1], rules)) < 60
    for t in texts:
        assert repair.cheapest_edits((t[:20], t[20:]), rules) == repair.cheapest_edits((t,))


def expected(rows):
    """Result for one conversation's ``(turn, role, text)`` rows."""
    rows = sorted(((t, r or " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    seen, symbols, faults = set(), "", {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        body = text.strip(" \t\n\v\f\r")
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        s = role[:1] if role[:1] in ("s", "u", "a") else "o"
        symbols += "x" if fault in ("blank", "duplicate") else s.upper() if fault else s
    cost, edits, initials = min(every_repair(symbols, 1))
    lines, source, place = [], iter(rows), 0
    for e in edits:
        row = next(source) if e != "I" else (None, None, "")
        if e != "D":
            lines.append(f"{row[1] if e == 'K' else {'u': 'user', 'a': 'assistant'}[initials[place]]}:{row[2]}")
            place += 1
    turns = [t for t, *_ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (gaps, *faults.values(), illegal, cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.fixture(scope="module")
def conversations():
    r = np.random.default_rng(2)
    texts = ["Hi.", "Why?", "cut off", " \t\n", "", None, "é!\n", "Yes!"]
    out = {i: [(int(t) if t < 6 else None, ["user", "assistant", "system", None, "", "tool"][min(5, r.integers(0, 9) % 7)], texts[r.integers(0, 8)])
               for t in r.integers(0, 7, r.integers(1, 5))] for i in range(60)}
    return out | {None: [(1, "user", "Hi."), (1, "user", "Hi.")], 100: [(0, "user", "Long. " * 50_000), (10**6, "assistant", "Yes.")]}


def test_repair_equals_brute_force(spark, conversations):
    rows = [(c, *row, "x", "x", 1) for c, turns in conversations.items() for row in turns]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string, audit string, copy int")
    ids = spark.createDataFrame([(c,) for c in [*conversations, 999, 999]], "conv_id long")
    got = {r[0]: tuple(r)[1:] for r in repair.repair_conversations(table, ids).collect()}
    assert got == {c: expected(turns) for c, turns in conversations.items()} | {999: (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())}
    assert repair.repair_conversations(table.limit(0)).count() == 0


def test_text_ids_and_segments_of_long_conversations(spark, monkeypatch):
    monkeypatch.setattr(repair, "SEGMENT_TURNS", 7)
    turns = [(i, "ua"[i % 2] + "x", f"Turn {i}.") for i in range(101)]
    row = repair.repair_conversations(spark.createDataFrame([("c", *t) for t in turns], "conv_id string, turn int, role string, text string")).first()
    assert (row.conv_id, row.gaps, row.illegal, row.cost, row.audit) == ("c", 0, 0, 2, "K" * 100 + "D")
