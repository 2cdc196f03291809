"""Edge cases of the operators on small rows built by the tests.

All coin rows and response bodies below are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random

import pytest
from pyspark.sql import functions as F

from tickflow.functions import json as J
from tickflow.operators import aggregate, noise, profile, rank, records, sample, similarity, sketch
from tickflow.sources import files


def test_explode_and_validate_elements(spark):
    bodies = [(0, '[{"id":"a"},5,null,{"name":"x"},{"id":null}]'), (1, "<html>"), (2, '{"status":429}'),
              (3, "[]"), (4, '[{"id":"b"},{"id":'), (5, None), (6, '["s",[1],{"ID":1},{" id":2}]')]
    df = spark.createDataFrame(bodies, "poll_id long, body string")
    el = records.validate_elements(records.with_raw(records.explode_json_array(df, "body", keep=("poll_id",))))
    rows = sorted(el.select("poll_id", "pos", "is_valid", "raw", "reason").collect())
    assert [(r.poll_id, r.pos) for r in rows] == [(0, 0), (0, 1), (0, 2), (0, 3), (0, 4),
                                                  (6, 0), (6, 1), (6, 2), (6, 3)]
    assert [r.pos for r in rows if r.is_valid] == [0, 4]
    assert rows[2].raw is None and rows[2].reason == "null element"
    assert rows[1].raw == "5" and rows[5].raw == '"s"'
    assert all(r.reason for r in rows if not r.is_valid)
    keys = records.validate_elements(records.explode_json_array(df, "body")).where("is_valid").select(
        records.element_key_text(F.col("el")).alias("k")).collect()
    assert sorted(r.k for r in keys) == ["None", "a"]


def _messages(spark, values):
    rows = [(v.encode() if isinstance(v, str) else v, "t", 0, i) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "value binary, topic string, partition int, offset long")
    return df.withColumn("key", F.lit(b"k")).withColumn("timestamp", F.current_timestamp())


def test_decode_fails_on_invalid_json(spark):
    ticks = records.decode_ticks(_messages(spark, ['{"id":"a"}', "{x"]))
    with pytest.raises(Exception):
        ticks.collect()
    # Bytes that are not UTF-8, made up for the test.
    bad = records.decode_ticks(_messages(spark, ['{"id":"a"}', b'{"id":"\xff\xfe"}']))
    with pytest.raises(Exception):
        bad.collect()


def test_clean_metrics_coerces_numeric_text(spark):
    vals = ['"12.5"', '" 12 "', '"x"', '"NaN"', '"1d"', "null", '""', '"1e999"', "7", '"-3.5e2"']
    msgs = _messages(spark, [
        '{"name":"c","current_price":1,"market_cap":%s,"total_volume":1,"price_change_24h":1}' % v for v in vals])
    clean = records.clean_metrics(records.decode_ticks(msgs), keep=("offset",))
    got = sorted((r.offset, r.market_cap) for r in clean.collect())
    assert got == [(0, 12.5), (1, 12.0), (8, 7.0), (9, -350.0)]


def test_clean_metrics_needs_a_name(spark):
    msgs = _messages(spark, [
        '{"current_price":1,"market_cap":1,"total_volume":1,"price_change_24h":1}',
        '{"name":null,"current_price":1,"market_cap":1,"total_volume":1,"price_change_24h":1}',
        '{"name":"","current_price":1,"market_cap":1,"total_volume":1,"price_change_24h":1}'])
    clean = records.clean_metrics(records.decode_ticks(msgs), keep=("offset",)).collect()
    assert [(r.offset, r.name) for r in clean] == [(2, "")]


def test_json_number_versus_text(spark):
    df = spark.createDataFrame([('{"m": 1.5}',), ('{"m": "1.5"}',), ('{"m": "NaN"}',), ('{"m": null}',), ("{}",)],
                               "v string")
    got = [r.n for r in df.select(J.json_number(J.parse_fields(F.col("v"), ("m",))["m"]).alias("n")).collect()]
    assert got == [1.5, None, None, None, None]


def test_exact_number_text_keeps_source_digits(spark):
    raw = '{"market_cap": -2.84809e-05, "name": "x"}'
    df = spark.createDataFrame([(raw,)], "v string")
    js = J.parse_fields(F.col("v"), ("market_cap",))
    text = J.exact_number_text(F.col("v"), "market_cap", J.variant_text(js["market_cap"]))
    assert df.select(text.alias("t")).first().t == "-2.84809e-05"


def test_sum_by_key_skips_nulls(spark):
    df = spark.createDataFrame([("A", 1.0), ("A", 2.0), ("B", None), (None, 4.0)], "name string, market_cap double")
    got = {r.name: r.total for r in aggregate.sum_by_key(df).collect()}
    assert got == {"A": 3.0, "B": None, None: 4.0}


class SequentialBloom:
    """The same partitioned filter, filled one key at a time."""

    def __init__(self, shape):
        self.shape, self.bits = shape, set()

    def positions(self, key):
        return [(j, int(hashlib.sha256(f"{j}:{key}".encode()).hexdigest()[:15], 16) % self.shape.width)
                for j in range(self.shape.slices)]

    def seen_then_add(self, key):
        pos = self.positions(key)
        hit = all(p in self.bits for p in pos)
        if not hit:
            self.bits.update(pos)
        return hit


def test_bloom_shape_defaults():
    shape = sketch.BloomShape()
    assert (shape.slices, shape.width, shape.bits) == (7, 13693, 95851)


def test_bloom_duplicates_small(spark):
    df = spark.createDataFrame([(i, k) for i, k in enumerate("abaac")], "quote_id long, coin_id string")
    got = [r.is_duplicate for r in sketch.bloom_duplicates(df).orderBy("quote_id").collect()]
    assert got == [False, False, True, True, False]


def test_rows_of_a_hot_coin_spread_over_tasks(spark):
    rows = spark.range(3000).select(F.col("id").alias("quote_id"), F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string")).alias("coin_id"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        for flagged in (sketch.seen_before(rows), sketch.bloom_duplicates(rows)):
            tasks = flagged.where("coin_id = 'hot'").groupBy(F.spark_partition_id()).count().collect()
            assert sum(r["count"] for r in tasks) == 1000 and max(r["count"] for r in tasks) < 300
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_density_covers_every_grid_point(spark):
    df = spark.createDataFrame([(float(v),) for v in [*range(50), *[1e7] * 3]], "v double")
    got = {r.i: r for r in profile.kde(df, "v", grid=40).collect()}
    vals = [r.v for r in df.collect()]
    mean = sum(vals) / len(vals)
    h = math.sqrt(sum((v - mean) ** 2 for v in vals) / (len(vals) - 1)) * len(vals) ** -0.2
    assert sorted(got) == list(range(40))
    for r in got.values():
        want = sum(math.exp(-0.5 * ((r.x - v) / h) ** 2) for v in vals) / (len(vals) * h * math.sqrt(2 * math.pi))
        assert math.isclose(r.density, want, rel_tol=1e-9, abs_tol=1e-300)


def test_bloom_duplicates_match_a_sequential_filter(spark):
    rng = random.Random(7)
    shape = sketch.BloomShape(capacity=60, error_rate=0.2)
    keys = [f"k{rng.randrange(150)}" for _ in range(600)]
    df = spark.createDataFrame(list(enumerate(keys)), "quote_id long, coin_id string").repartition(5)
    got = [r.is_duplicate for r in sketch.bloom_duplicates(df, shape=shape).orderBy("quote_id").collect()]
    seq = SequentialBloom(shape)
    want = [seq.seen_then_add(k) for k in keys]
    assert got == want
    assert any(w and keys.index(k) == i for i, (k, w) in enumerate(zip(keys, want)))


def test_bloom_with_prior_bits_equals_one_pass(spark):
    shape = sketch.BloomShape(capacity=30, error_rate=0.1)
    keys = [f"k{i % 45}" for i in range(120)]
    df = spark.createDataFrame(list(enumerate(keys)), "quote_id long, coin_id string")
    whole = [r.is_duplicate for r in sketch.bloom_duplicates(df, shape=shape).orderBy("quote_id").collect()]
    first, second = df.where("quote_id < 50"), df.where("quote_id >= 50")
    a = sketch.bloom_duplicates(first, shape=shape)
    b = sketch.bloom_duplicates(second, shape=shape, prior=sketch.bloom_build(first, shape=shape))
    parts = [r.is_duplicate for r in a.unionByName(b).orderBy("quote_id").collect()]
    assert parts == whole


def test_bloom_probe_has_no_false_negatives(spark):
    built = spark.createDataFrame([(f"in{i}",) for i in range(200)], "coin_id string")
    probe = spark.createDataFrame([(f"in{i}",) for i in range(0, 200, 3)] + [(f"out{i}",) for i in range(100)],
                                  "coin_id string")
    got = {r.coin_id: r.might_contain for r in sketch.bloom_probe(probe, sketch.bloom_build(built)).collect()}
    assert all(got[f"in{i}"] for i in range(0, 200, 3))
    assert sum(got[f"out{i}"] for i in range(100)) <= 10


def _tz(key):
    h = int(hashlib.sha256(key.encode()).hexdigest(), 16)
    return (h & -h).bit_length() - 1


def test_fm_matches_hashlib(spark):
    keys = ["alpha", "beta", "gamma", "delta", "epsilon"]
    df = spark.createDataFrame([(k,) for k in keys + [None, "alpha"]], "coin_id string")
    row = sketch.fm_distinct(df).first()
    assert [_tz(k) for k in keys] == [3, 0, 0, 3, 0]
    assert (row.max_zeros, row.estimate) == (3, 8)
    empty = sketch.fm_distinct(spark.createDataFrame([], "coin_id string")).first()
    assert (empty.max_zeros, empty.estimate) == (0, 1)
    many = [f"coin-{i}" for i in range(3000)]
    got = sketch.fm_distinct(spark.createDataFrame([(k,) for k in many], "coin_id string")).first()
    assert got.max_zeros == max(_tz(k) for k in many)


def test_seen_before(spark):
    df = spark.createDataFrame([(3, "a"), (1, "a"), (2, "b"), (4, None)], "quote_id long, coin_id string")
    got = sorted((r.quote_id, r.is_repeat) for r in sketch.seen_before(df).collect())
    assert got == [(1, False), (2, False), (3, True)]


def test_histogram_edges_and_constant_column(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 3, 10]], "market_cap double")
    h = {r.bin: r for r in profile.histogram(df, bins=20).collect()}
    assert len(h) == 20 and sum(r["count"] for r in h.values()) == 5 and h[19]["count"] == 1
    assert h[0].lo_edge == 0.0 and math.isclose(h[19].hi_edge, 10.0)
    const = profile.histogram(spark.createDataFrame([(5.0,), (5.0,)], "market_cap double"), bins=20).collect()
    assert min(r.lo_edge for r in const) == 4.5 and math.isclose(max(r.hi_edge for r in const), 5.5)
    assert profile.histogram(spark.createDataFrame([], "market_cap double")).count() == 0


def test_kde_matches_direct_sum_and_constant_gives_nothing(spark):
    vals = [1.0, 2.0, 2.0, 3.5, 7.0]
    df = spark.createDataFrame([(v,) for v in vals], "current_price double")
    dens = {r.i: r for r in profile.kde(df, "current_price", grid=50, cut=3.0).collect()}
    n = len(vals)
    mean = sum(vals) / n
    s = math.sqrt(sum((v - mean) ** 2 for v in vals) / (n - 1))
    h = s * n ** -0.2
    lo, hi = min(vals) - 3 * h, max(vals) + 3 * h
    for i in (0, 17, 49):
        x = lo + i * (hi - lo) / 49
        want = sum(math.exp(-0.5 * ((x - v) / h) ** 2) for v in vals) / (n * h * math.sqrt(2 * math.pi))
        assert math.isclose(dens[i].density, want, rel_tol=1e-9)
    step = (hi - lo) / 49
    assert abs(sum(r.density for r in dens.values()) * step - 1.0) < 0.05
    const = spark.createDataFrame([(5.0,), (5.0,)], "current_price double")
    assert profile.kde(const, "current_price").count() == 0


def test_group_quartiles_interpolate(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 4.0), ("a", 10.0), ("b", 3.0)],
                               "name string, total_volume double")
    got = {r.name: r for r in profile.group_quartiles(df).collect()}
    assert (got["a"].q1, got["a"].median, got["a"].q3) == (1.75, 3.0, 5.5)
    assert (got["b"].n, got["b"].min, got["b"].q1, got["b"].max) == (1, 3.0, 3.0, 3.0)


def test_group_quartiles_split_into_value_ranges(spark):
    rng = random.Random(5)
    rows = [("hot", float(rng.randrange(2000))) for _ in range(3000)] + [("cold", float(v)) for v in (4, 1, 1, 9)]
    rows += [("mixed", rng.uniform(-1e6, 1e3)) for _ in range(400)]
    rows += [("crowded", 1e9 + rng.random()) for _ in range(3000)] + [("crowded", v) for v in (-1e300, 1e300)]
    df = spark.createDataFrame(rows, "name string, total_volume double")
    split = {r.name: r for r in profile.group_quartiles(df).collect()}
    for name in ("hot", "cold", "mixed", "crowded"):
        vals = sorted(v for n, v in rows if n == name)
        for p, q in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            pos = (len(vals) - 1) * p
            lo = vals[math.floor(pos)]
            hi = vals[min(math.floor(pos) + 1, len(vals) - 1)]
            want = lo + (pos - math.floor(pos)) * (hi - lo)
            assert math.isclose(split[name][q], want)
        assert split[name].n == len(vals) and split[name]["min"] == vals[0] and split[name]["max"] == vals[-1]


def test_violin_peak_width_is_one(spark):
    df = spark.createDataFrame([("a", float(v)) for v in [1, 2, 2, 5]] + [("b", 1.0)], "name string, total_volume double")
    w = profile.violin_density(df).groupBy("name").agg(F.max("width").alias("w"), F.count("*").alias("n")).collect()
    assert [(r.name, r.w, r.n) for r in w] == [("a", 1.0, 100)]


def test_row_shares_and_max_normalize_zero(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0), (1.0, 2.0, 1.0)], "a double, b double, c double")
    shares = profile.row_shares(df, {"a": "sa", "b": "sb", "c": "sc"}).collect()
    assert (shares[0].sa, shares[0].sb, shares[0].sc) == (None, None, None)
    assert (shares[1].sa, shares[1].sb) == (0.25, 0.5)
    norm = profile.max_normalize(df.withColumn("z", F.lit(0.0)), {"b": "nb", "z": "nz"}).collect()
    assert [r.nb for r in norm] == [0.0, 1.0] and all(r.nz is None for r in norm)


def test_top_k_ties_go_to_earlier_rows(spark):
    df = spark.createDataFrame([(0, 1.0), (1, 3.0), (2, 3.0), (3, 3.0), (4, float("nan"))], "seq long, v double")
    got = [(r.rank, r.seq) for r in rank.top_k(df, by="v", k=2, tie=("seq",)).collect()]
    assert got == [(1, 1), (2, 2)]


def test_ordered_position_matches_row_number(spark):
    rows = [(random.Random(i).randrange(50), i % 3, i) for i in range(500)]
    rows += [(None, 0, 1000 + i) for i in range(5)]
    df = spark.createDataFrame(rows, "ts long, partition int, offset long")
    timed = df.withColumn("at", F.timestamp_seconds(F.col("ts") * 20))  # three values a minute
    got = rank.ordered_position(timed, ("at", "partition", "offset"))
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    want = {(t, p, o): i + 1 for i, (t, p, o) in enumerate(ordered)}
    assert {(r.ts, r.partition, r.offset): r.position for r in got.collect()} == want


def test_positions_of_a_crowded_moment_are_found_in_several_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(rank, "fresh_dir", lambda *_: f"{scratch}/rows")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # these rows would fit one task
    df = spark.range(20_000).select(F.timestamp_seconds(F.lit(60)).alias("at"), (F.col("id") % 7).alias("partition"), F.col("id").alias("offset"))
    got = rank.ordered_position(df, ("at", "partition", "offset"))
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [r.offset for r in got.orderBy("position").limit(3).collect()] == [0, 7, 14]
    assert got.agg(F.min("position"), F.max("position"), F.countDistinct("position")).first() == (1, 20_000, 20_000)
    sizes = [r["count"] for r in spark.read.parquet(f"{scratch}/rows").groupBy(F.shiftright("_at", 33)).count().collect()]
    assert len(sizes) > 3 and max(sizes) < 10_000


def test_reservoir_sample_size_seed_and_partitioning(spark):
    df = spark.createDataFrame([(i,) for i in range(3)], "quote_id long")
    assert sample.reservoir_sample(df, k=10).count() == 3
    big = spark.range(1000).withColumnRenamed("id", "quote_id")
    a = sorted(r.quote_id for r in sample.reservoir_sample(big, k=10, seed=5).collect())
    b = sorted(r.quote_id for r in sample.reservoir_sample(big.repartition(7), k=10, seed=5).collect())
    assert a == b and len(set(a)) == 10


def test_reservoir_sample_is_uniform(spark):
    big = spark.range(40).withColumnRenamed("id", "quote_id")
    counts = [0] * 40
    for seed in range(300):
        for r in sample.reservoir_sample(big, k=10, seed=seed).collect():
            counts[r.quote_id] += 1
    expected = 300 * 10 / 40
    assert all(abs(c - expected) < 5 * math.sqrt(expected) for c in counts)


def test_split_counts_and_determinism(spark):
    df = spark.range(11).withColumnRenamed("id", "quote_id")
    got = {r.split: r["count"] for r in sample.train_test_split(df).groupBy("split").count().collect()}
    assert got == {"test": 3, "train": 8}
    big = spark.range(5000).withColumnRenamed("id", "quote_id")
    a = sample.train_test_split(big, seed=42).where("split = 'test'").select("quote_id")
    b = sample.train_test_split(big.repartition(9), seed=42).where("split = 'test'").select("quote_id")
    c = sample.train_test_split(big, seed=43).where("split = 'test'").select("quote_id")
    sa, sb, sc = ({r.quote_id for r in x.collect()} for x in (a, b, c))
    assert len(sa) == 1000 and sa == sb and sa != sc


def test_split_cut_ranks_crowded_buckets(spark, monkeypatch):
    monkeypatch.setattr(sample, "_LEVEL_BITS", 3)  # 64 buckets in all
    big = spark.range(3000).withColumnRenamed("id", "quote_id")
    got = sample.train_test_split(big, test_size=0.3, seed=1).where("split = 'test'").count()
    assert got == 900


def test_laplace_noise(spark):
    df = spark.createDataFrame([(i, None if i % 10 == 0 else 100.0) for i in range(20000)],
                               "quote_id long, market_cap double")
    out = noise.laplace_noise(df, seed=3)
    d = out.where("market_cap is not null").select((F.col("market_cap") - 100.0).alias("d"))
    m = d.agg(F.avg("d").alias("mean"), F.var_samp("d").alias("var"), F.count("*").alias("n")).first()
    assert abs(m.mean) < 5 * math.sqrt(2 / m.n) and abs(m["var"] - 2.0) < 0.2
    assert out.where("market_cap is null").count() == 2000
    again = noise.laplace_noise(df.repartition(4), seed=3)
    assert out.exceptAll(again).count() == 0
    with pytest.raises(ValueError):
        noise.laplace_noise(df, epsilon=0)


def test_radius_pairs_against_brute_force(spark):
    pts = [(1, 0.0, 0.0), (2, 0.0, 0.0), (3, 0.5, 0.0), (4, 0.1, 0.0)]
    df = spark.createDataFrame(pts, "quote_id long, market_cap double, total_volume double")
    got = similarity.radius_pairs(df, ("market_cap", "total_volume"), pairs="all")
    assert got.count() == 12 and got.where("distance >= 0.5").count() == 0
    rng = random.Random(3)
    pts = [(i, rng.uniform(0, 5), rng.uniform(0, 5)) for i in range(300)] + [(300, 1.0, 1.0), (301, 1.0, 1.0)]
    df = spark.createDataFrame(pts, "quote_id long, market_cap double, total_volume double")
    got = {(r.quote_id_a, r.quote_id_b) for r in similarity.radius_pairs(df, ("market_cap", "total_volume")).collect()}
    want = {(a[0], b[0]) for a in pts for b in pts
            if a[0] < b[0] and math.hypot(a[1] - b[1], a[2] - b[2]) < 0.5}
    assert got == want


def test_radius_links_against_brute_force(spark):
    rng = random.Random(3)
    pts = [(i, rng.uniform(0, 9), rng.uniform(0, 9)) for i in range(300)]
    pts += [(300, 1.0, 1.0), (301, 1.0, 1.0), (302, 50.0, 1.0), (303, 50.5, 1.0), (304, -0.0, 0.0), (305, 0.0, 0.0)]
    df = spark.createDataFrame([*pts, (306, 0.0, None)], "quote_id long, market_cap double, total_volume double")
    got = {r.quote_id: (r.n_links, r.component_id) for r in similarity.radius_links(df, ("market_cap", "total_volume")).collect()}
    near = {a: [b for b, *q in pts if math.dist(p, q) < 0.5] for a, *p in pts}
    reached = {a: a for a in near}
    while (further := {a: min(reached[b] for b in near[a]) for a in near}) != reached:
        reached = further
    assert got == {a: (len(near[a]) - 1, reached[a]) for a in near}


def test_lsh_join_precision_and_identical_points(spark):
    pts = [(1, 0.0, 0.0), (2, 0.0, 0.0), (3, 0.5, 0.0), (4, 0.1, 0.0), (5, 9.0, 9.0)]
    df = spark.createDataFrame(pts, "quote_id long, market_cap double, total_volume double")
    got = similarity.approx_similarity_join(df, ("market_cap", "total_volume"), num_tables=4).collect()
    pairs = {(r.quote_id_a, r.quote_id_b) for r in got}
    assert {(1, 2), (2, 1), (1, 1), (5, 5)} <= pairs
    assert all(r.distance < 0.5 for r in got) and (1, 3) not in pairs


def test_tsv_round_trip_keeps_odd_text(spark, scratch):
    rows = [(None, "1"), ("", "2"), ("None", None), (" a\tb ", "3"), ("line\nbreak\r", "4"), ('q"uote', "5"),
            ("back\\slash\\", "6"), ("\\N", "7"), ("Arōr  ", " 12 ")]
    df = spark.createDataFrame(rows, "name string, market_cap string")
    files.write_tsv(df, f"{scratch}/t")
    back = files.read_tsv(spark, f"{scratch}/t", "name STRING, market_cap STRING").collect()
    assert sorted(map(tuple, back), key=str) == sorted(rows, key=str)


def test_json_versions_keep_nulls_and_skip_empty(spark, scratch):
    root = f"{scratch}/export"
    df = spark.createDataFrame([(1, None, "x")], "a long, b double, c string")
    first, n = files.write_json_version(df, root)
    assert n == 1
    text = spark.read.text(first).first().value
    assert '"b":null' in text
    second, n = files.write_json_version(df.where("a > 5"), root)
    assert (second, n) == (None, 0)
    assert files.current_version(spark, root).endswith(first.split("/")[-1])
    back = files.read_json_version(spark, root, "a long, b double, c string").collect()
    assert [tuple(r) for r in back] == [(1, None, "x")]


def test_read_json_arrays_of_indented_files(spark, scratch):
    import json
    import os

    os.makedirs(f"{scratch}/arch")
    ticks = [[{"id": "a", "name": "A", "market_cap": 5}, {"id": "b", "name": None, "market_cap": 1.5}],
             [{"id": "a", "name": "A", "market_cap": 7, "extra": {"x": 1}}]]
    for i, arr in enumerate(ticks):
        with open(f"{scratch}/arch/upload-{i}.json", "w") as fh:
            json.dump(arr, fh, indent=2)
    rows = files.read_json_arrays(spark, f"{scratch}/arch", "id STRING, name STRING, market_cap DOUBLE").collect()
    assert sorted((r.id, r.name, r.market_cap) for r in rows) == [("a", "A", 5.0), ("a", "A", 7.0), ("b", None, 1.5)]


def test_read_json_lines_keeps_json_types(spark, scratch):
    lines = spark.createDataFrame([('{"name": "A", "market_cap": 5}',), ('{"name": "B", "market_cap": "5"}',),
                                   ('{"market_cap": null}',)], "value string")
    files.write_json_lines(lines, "value", f"{scratch}/lines")
    rows = files.read_json_lines(spark, f"{scratch}/lines", "name STRING, market_cap VARIANT")
    got = sorted(((r.name, r.n) for r in rows.select("name", J.json_number(F.col("market_cap")).alias("n")).collect()),
                 key=str)
    assert got == [("A", 5.0), ("B", None), (None, None)]


def test_topic_files_round_trip(spark, scratch):
    from tickflow.sources.topic import Topic, as_messages, read_topic, write_topic

    topic = Topic(format="parquet", path=f"{scratch}/topic")
    df = spark.createDataFrame([("a", '{"id":"a"}'), ("b", '{"id":"b"}'), ("a", '{"id":"a","v":2}')], "k string, v string")
    write_topic(as_messages(df, F.col("k"), F.col("v")), topic)
    back = read_topic(spark, topic).collect()
    assert sorted((r.key.decode(), r.value.decode()) for r in back) == sorted(map(tuple, df.collect()))
    parts = {r.key: r.partition for r in back}
    assert all(0 <= p < topic.partitions for p in parts.values())


def test_failed_drain_keeps_the_previous_archive(spark, scratch):
    from tickflow.plans.consumer import archive_records, read_archive

    root = f"{scratch}/archive"
    good = _messages(spark, ['{"id":"a","market_cap":1}', '{"id":"b","name":null}'])
    first, n = archive_records(good, root)
    assert n == 2
    # A value that is not JSON, made up for the test.
    with pytest.raises(Exception):
        archive_records(_messages(spark, ['{"id":"c"}', "{not json"]), root)
    assert files.current_version(spark, root).endswith(first.split("/")[-1])
    assert archive_records(good.where("offset < 0"), root) == (None, 0)
    assert sorted(r.record for r in read_archive(spark, root).collect()) == ['{"id":"a","market_cap":1}',
                                                                           '{"id":"b","name":null}']


def test_ranked_page_second_page(spark):
    rows = [("d1", f"c{i}", float(i)) for i in range(25)] + [("d2", "x", 1.0)]
    df = spark.createDataFrame(rows, "day string, coin_id string, market_cap double")
    got = rank.ranked_page(df, snapshot=("day",), per_page=10, page=2, tie=("coin_id",)).collect()
    assert sorted((r.day, r.rank, r.coin_id) for r in got) == [("d1", k, f"c{24 - k + 1}") for k in range(11, 21)]


def test_fill_days_and_shares(spark):
    import datetime as dt

    counts = spark.createDataFrame([(dt.date(2026, 3, 1), 2), (dt.date(2026, 3, 4), 6)], "day date, n long")
    filled = sorted((r.day.day, r.n) for r in aggregate.fill_days(counts, "day", ("n",)).collect())
    assert filled == [(1, 2), (2, 0), (3, 0), (4, 6)]
    shares = {r.k: r.share for r in aggregate.with_share(
        aggregate.record_counts(spark.createDataFrame([("a",), ("a",), ("b",), ("a",)], "k string"), by=("k",)),
        "n_records").collect()}
    assert shares == {"a": 0.75, "b": 0.25}
