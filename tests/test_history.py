"""Price history, loading and polling on small tables made up here."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickflow.operators import asof, correlation
from tickflow.plans import loading

MESSAGES = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"


def messages(spark, rows):
    """``(key, value, offset, seconds)`` as messages of one partition."""
    table = spark.createDataFrame([(k.encode(), v, o, s) for k, v, o, s in rows], "key binary, value binary, offset long, s long")
    return table.select("key", "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"), "offset", F.timestamp_seconds("s").alias("timestamp"))


@pytest.mark.parametrize("span_days", [1, 10_000])
def test_latest_earlier_row_equals_a_search_of_all(spark, span_days):
    r = random.Random(4)
    day = 86_400
    left = [(i, r.choice(["a", "b", None]), r.randrange(40) * day // 4) for i in range(300)] + [(300, "a", None)]
    right = [(i, r.choice(["a", "a", "b", None]), r.randrange(40) * day // 4) for i in range(60)] + [(60, "a", None)]
    timed = lambda rows, n: spark.createDataFrame(rows, f"{n} long, coin string, s long").select(n, "coin", F.timestamp_seconds("s").alias(f"{n}_at"))
    got = asof.join_latest_before(timed(left, "row"), timed(right, "tick"), "coin", "row_at", "tick_at", tie="tick", span_days=span_days)
    want = {i: max(((s, t) for t, c2, s in right if c and c == c2 and s is not None and at is not None and s < at), default=(0, None))[1] for i, c, at in left}
    assert {x.row: x.latest and x.latest.tick for x in got.collect()} == want
    assert None in want.values() and len(set(want.values())) > 20


def test_loading_again_replaces_the_table(spark, scratch):
    good = b'{"name":"","current_price":1,"market_cap":" 2 ","total_volume":3,"price_change_24h":-4e0}'
    bad = {b"{": "not a JSON object", b"[1]": "not a JSON object", b"\xff": "not a JSON object", good + b" x": "not a JSON object", good + b"," + good: "not a JSON object",
           b'{"name":null}': "no name", good.replace(b"-4e0", b'"n/a"'): "no numeric price_change_24h"}
    rows = [("a", good, 1, 10), ("a", good, 2, 5), ("b", good, 3, 90_000), ("", b"a" + good, 4, 0), *[("x", v, 10 + i, 20) for i, v in enumerate(bad)]]
    for _ in range(2):
        days = loading.load_ticks(messages(spark, rows), scratch).orderBy("day").collect()
        assert [tuple(d)[1:] for d in days] == [(3 + len(bad), 1, 1 + len(bad), 1), (1, 0, 0, 1)]
        assert sorted(r.offset for r in loading.read_loaded(spark, scratch).collect()) == [2, 3]
    rejected = {r.offset: r.reason for r in loading.read_loaded(spark, scratch, "rejected").collect()}
    assert rejected == {4: "not a JSON object"} | {10 + i: reason for i, reason in enumerate(bad.values())}


def test_long_gap_is_counted_by_the_day(spark):
    polls = spark.createDataFrame([(0, False), (61, True), (180, False), (3 * 86_400 + 30, False)], "s long, is_empty boolean")
    got = [tuple(r)[1:] for r in loading.polling_gaps(polls.select(F.timestamp_seconds("s").alias("polled_at"), "is_empty")).orderBy("day").collect()]
    assert got == [(1440, 3, 1, 1437, 1), (1440, 0, 0, 1440, 0), (1440, 0, 0, 1440, 0), (1, 1, 1, 1, 0)]


def test_nearest_series_equal_a_comparison_of_all(spark, monkeypatch):
    monkeypatch.setattr(correlation, "BLOCK_KEYS", 4)
    r = random.Random(8)
    series = {f"c{i:02}": {d: r.gauss(0, 0.05) for d in range(30) if r.random() < 0.8} for i in range(12)}
    series |= {"flat": dict.fromkeys(range(30), 0.01), "short": {d: r.random() for d in range(9)}, "twin b": {d: 3 * v for d, v in series["c00"].items()}, "twin a": series["c00"]}
    start = dt.date(2026, 1, 1)
    rows = [(c, start + dt.timedelta(d), v) for c, s in series.items() for d, v in s.items()]
    got = {}
    for x in correlation.most_correlated(spark.createDataFrame(rows, "coin string, day date, r double"), "coin", "day", "r", k=3).orderBy("key", "rank").collect():
        got.setdefault(x.key, []).append((x["rank"], x.other, pytest.approx(x.correlation), x.n_days))
    want = {}
    for a in series:
        found = []
        for b in series:
            days = sorted(series[a].keys() & series[b].keys())
            if a != b and len(days) >= 10 and "flat" not in (a, b):
                found.append((-round(np.corrcoef([series[a][d] for d in days], [series[b][d] for d in days])[0, 1], 12), b, len(days)))
        if found:
            want[a] = [(i, b, -c, n) for i, (c, b, n) in enumerate(sorted(found)[:3], 1)]
    assert got == want and [x[1] for x in want["c00"][:2]] == ["twin a", "twin b"]
