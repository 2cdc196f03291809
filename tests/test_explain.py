"""The forest explanation against a brute-force Shapley computation on made-up rows."""

from __future__ import annotations

import itertools
import math
import random

from pyspark.sql import functions as F

from tickflow.operators import explain, model, sample
from tickflow.plans import explain as explain_job

from .conftest import SF001

FEATURES = ("a", "b", "c", "d")


def _rows(n, seed):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        a, b, c = rng.uniform(0, 4), rng.uniform(0, 4), rng.uniform(-2, 2)
        out.append((i, a, b, c, 1.0, a * b + c + rng.gauss(0, 0.1)))
    return out


def test_shapley_values_equal_brute_force(spark, scratch):
    schema = "quote_id long, a double, b double, c double, d double, y double"
    train = spark.createDataFrame(_rows(400, 1), schema)
    forest = model.fit_forest(train, FEATURES, label="y", num_trees=8, max_depth=4, max_bins=16, seed=3)
    forest.save(f"{scratch}/m")
    thresholds = model.split_thresholds(spark, f"{scratch}/m", len(FEATURES))
    assert thresholds[3] == []
    rows = spark.createDataFrame(_rows(6, 2), schema)
    background = sample.reservoir_sample(train, k=15, seed=4)
    shap = explain.shapley_values(spark, forest, rows, background, FEATURES, thresholds)
    got = {(r.quote_id, r.feature): r for r in shap.collect()}

    bg = [tuple(r[f] for f in FEATURES) for r in background.collect()]
    xs = {r.quote_id: tuple(r[f] for f in FEATURES) for r in rows.collect()}
    m = len(FEATURES)
    hybrids = []
    for qid, x in xs.items():
        for mask in itertools.product((0, 1), repeat=m):
            for j, b in enumerate(bg):
                hybrids.append((qid, "".join(map(str, mask)), j, *[x[i] if mask[i] else b[i] for i in range(m)]))
    hdf = spark.createDataFrame(hybrids, "qid long, mask string, j int, a double, b double, c double, d double")
    pred = forest.transform(model.assemble(hdf, FEATURES)).groupBy("qid", "mask").agg(F.avg("prediction").alias("v"))
    v = {(r.qid, r.mask): r.v for r in pred.collect()}
    for qid in xs:
        for i in range(m):
            phi = 0.0
            others = [j for j in range(m) if j != i]
            for size in range(m):
                for S in itertools.combinations(others, size):
                    w = math.factorial(size) * math.factorial(m - size - 1) / math.factorial(m)
                    mask_s = "".join("1" if k in S else "0" for k in range(m))
                    mask_si = "".join("1" if (k in S or k == i) else "0" for k in range(m))
                    phi += w * (v[(qid, mask_si)] - v[(qid, mask_s)])
            r = got[(qid, FEATURES[i])]
            assert math.isclose(r.phi, phi, rel_tol=1e-9, abs_tol=1e-9)
            assert math.isclose(r.base, v[(qid, "0000")], rel_tol=1e-12)
        total = r.base + sum(got[(qid, f)].phi for f in FEATURES)
        assert math.isclose(total, got[(qid, "a")].prediction, rel_tol=1e-9)
        assert got[(qid, "d")].phi == 0.0


def test_explain_rows_walk(spark):
    shap = spark.createDataFrame([(1, "a", 1.0, -2.0, 10.0, 9.0), (1, "b", 1.0, 3.0, 10.0, 9.0),
                                  (1, "c", 1.0, -2.0, 10.0, 9.0)],
                                 "quote_id long, feature string, value double, phi double, base double, prediction double")
    walk = [(r.feature, r.step, r.start, r.end) for r in explain.explain_rows(shap).orderBy("step").collect()]
    assert walk == [("b", 1, 10.0, 13.0), ("a", 2, 13.0, 11.0), ("c", 3, 11.0, 9.0)]


def test_explain_jobs_on_the_archive(spark):
    err = explain_job.forest_holdout_error(spark, SF001).first()
    split = explain_job.train_test_split_rows(spark, SF001)
    n = split.count()
    assert err.n_test == math.ceil(0.2 * n) and err.n_train + err.n_test == n
    assert err.rmse < err.baseline_rmse
    imp = explain_job.shap_feature_importance(spark, SF001).orderBy("rank").collect()
    assert [r.rank for r in imp] == [1, 2, 3] and all(r.mean_abs_phi >= 0 for r in imp)
    walk = explain_job.explain_first_test_row(spark, SF001).orderBy("step").collect()
    assert walk[0].start == walk[0].base
    assert math.isclose(walk[-1].end, walk[-1].prediction, rel_tol=1e-6)
    pred = explain_job.fit_market_cap_forest(spark, SF001)
    train = split.where("split = 'train'").join(explain_job.regression_rows(spark, SF001), "quote_id")
    lo, hi = train.agg(F.min("market_cap"), F.max("market_cap")).first()
    p = pred.agg(F.min("prediction"), F.max("prediction"), F.count("*")).first()
    assert lo <= p[0] and p[1] <= hi and p[2] == err.n_test


def test_share_of_a_training_task_does_not_grow_with_the_table():
    assert [model.partitions_for(n) for n in (0, 1, 400_000, 400_001)] == [8, 8, 8, 9]
    assert all(n / model.partitions_for(n) <= 50_000 for n in (4_000_000, 24_000_000, 10**9))


def test_a_tick_repeated_many_times_is_spread_over_the_training_tasks(spark):
    # Made up: a coin nobody trades sends the same tick 300,500 times.
    repeated = spark.range(300_500).select(F.lit(0.0).alias("a"), F.lit(5.0).alias("y"))
    others = spark.range(200_000).select(F.col("id").cast("double").alias("a"), F.lit(7.0).alias("y"))
    rows = model.deal_rows(repeated.union(others))
    shares = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    assert len(shares) == 11 and max(shares) < 50_000
    assert rows.groupBy("y").agg(F.count("a"), F.countDistinct("a")).orderBy("y").collect() == [(5.0, 300_500, 1), (7.0, 200_000, 200_000)]
