"""Hard negatives against a search that looks at every pair of rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickflow.llm import hard_negatives
from tickflow.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, score string, id string, slot int"


def brute_force(rows):
    good = [(i, [math.floor(256 * x) for x in v], y) for i, v, y, *_ in rows
            if None not in (i, v, y) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, va, ya in good:
        if a % 50:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(va, v)), i, y) for i, v, y in good if i != a)
        for p, pid, _ in [r for r in ranked if r[2] == ya][:5]:
            fits = [(-n, nid) for n, nid, y in ranked if y != ya and 50 * -p <= 100 * -n <= 95 * -p]
            out += [(a, pid, k + 1, nid, -p, n) for k, (n, nid) in enumerate(fits[:3])]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    r = np.random.default_rng(8)
    found = [(i, (r.normal(0, .3, 6) + np.eye(6)[i % 3]).round(1).tolist(), i % 3, "x", "x", 1) for i in range(400)]
    odd = [(None, [1.0], 1), (400, None, 1), (401, [1.0], None), (402, [float("nan")] * 6, 1), (450, [float("inf")] * 6, 1),
           (403, [None, 1.0], 1), (500, [], 1), (404, [1.0, 1.0], 2), (550, [-2.0] * 6, 0), (600, [1.0] * 9, 7), (405, [1e9] * 6, 1)]
    return found + [(*x, None, None, None) for x in odd]


@pytest.mark.parametrize("block_values", [1 << 21, 40])
def test_windows_equal_a_search_of_all_pairs(spark, rows, monkeypatch, block_values):
    monkeypatch.setattr(hard_negatives, "BLOCK_VALUES", block_values)
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 50 == 0)
    want = brute_force(rows)
    assert sorted(map(tuple, got.collect())) == want and len(want) > 40


def test_tables_without_anchors_or_partners(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    assert mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert mine_hard_negatives(table, F.lit(None).cast("boolean")).count() == 0
    assert mine_hard_negatives(table.where("vec_id = 50"), F.lit(True)).count() == 0
