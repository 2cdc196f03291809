"""The Jaccard join against a comparison of all pairs of small made-up texts."""

from __future__ import annotations

import re

import numpy as np
import pytest

from tickflow.llm import jaccard

SCHEMA = "doc_id long, text string, id string, node string, n int, key string, component_id string"


def shingles(text, k=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def brute_force(rows, percent=80):
    sets, low = [shingles(t) for _, t in rows], list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j in range(i):
                if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                    low[i] = low[j] = min(low[i], low[j])
    least = lambda x: min((rows[i][0] for i in range(len(rows)) if low[i] == x and rows[i][0] is not None), default=None)
    return sorted(((i, len(s), least(x)) for (i, _), s, x in zip(rows, sets, low)), key=str)


def texts():
    r = np.random.default_rng(0)
    words = [f"w{i}" for i in range(300)]
    shared = " ".join(r.choice(words, 40))
    out = [None, "", " \t", "A b", "a B", "a b c", "one two three four five", "One two three four five", "É é é é é é", "é é é é é é"]
    for n in (6, 12, 30, 60, 200):
        for _ in range(4):
            base = r.choice(words, n)
            for _ in range(6):  # chains of copies with more and more changes
                out.append(" ".join(base))
                base = base.copy()
                base[r.integers(0, n, max(1, n // 60))] = r.choice(words, max(1, n // 60))
    out += [shared + " " + " ".join(r.choice(words, r.integers(5, 40))) for _ in range(60)]  # a passage that many texts have
    return out + ["lorem ipsum dolor sit " * 30_000, "lorem ipsum dolor sit " * 30_000 + "amet"]


@pytest.mark.parametrize("cell", [4096, 8])
def test_components_equal_a_comparison_of_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr(jaccard, "CELL", cell)
    found = texts()
    order = np.random.default_rng(1).permutation(len(found)).tolist()
    rows = [(i, found[o]) for i, o in enumerate(order)] + [(5, found[order[5]]), (None, "A b"), (None, "no other text is like this one")]
    docs = spark.createDataFrame([(*row, "x", "x", 1, "x", "x") for row in rows], SCHEMA).repartition(5)
    want = brute_force(rows)
    assert sorted(map(tuple, jaccard.jaccard_components(docs).collect()), key=str) == want
    assert len({c for *_, c in want}) < len(rows) - 40


def test_empty_table(spark):
    assert jaccard.jaccard_components(spark.createDataFrame([], SCHEMA)).count() == 0


def test_tree_finds_every_pair_in_reach():
    r = np.random.default_rng(2)
    centres = r.integers(0, 5, (40, jaccard.GROUPS))
    counts = np.maximum(0, centres[r.integers(0, 40, 900)] + (r.random((900, jaccard.GROUPS)) < .1))
    sizes, parts = counts.sum(axis=1), r.integers(0, 600, 900)
    shared = np.minimum(counts[:, None], counts[None]).sum(axis=2)
    want = (shared * 180 >= (sizes[:, None] + sizes) * 80) & (parts[:, None] != parts)
    query, point, _ = jaccard.CountTree(counts, sizes, parts).search(counts, sizes, parts, 80).astype(int)
    assert set(zip(query.tolist(), point.tolist())) == set(zip(*(x.tolist() for x in np.nonzero(want)))) and len(query) == want.sum() > 1000
