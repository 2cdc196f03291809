"""Laws of the jobs whose results SQL cannot state, checked on the test tables.

Independent checks use Python's own JSON parser, exact set logic and sample statistics.
"""

from __future__ import annotations

import json
import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tickflow.plans import analysis, archive, consumer, mapreduce, producer, quotes, sketches

from .conftest import ODD, SF001

DIRS = pytest.mark.parametrize("data_dir", [SF001, ODD], ids=["sf0.01", "odd"])


def _table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def _array(body):
    try:
        v = json.loads(body)
    except (TypeError, ValueError):
        return None
    return v if isinstance(v, list) else None


@DIRS
def test_snapshot_elements_and_published_messages(spark, data_dir):
    want_el, want_msg = {}, {}
    for poll in _table(data_dir, "snapshots"):
        arr = _array(poll["body"])
        for pos, el in enumerate(arr or []):
            want_el[(poll["poll_id"], pos)] = el
            if isinstance(el, dict) and "id" in el:
                want_msg[(poll["poll_id"], pos)] = ("None" if el["id"] is None else str(el["id"]), el)
    got = {(r.poll_id, r.pos): r.raw for r in producer.explode_snapshots(spark, data_dir).collect()}
    assert got.keys() == want_el.keys()
    assert all((json.loads(raw) if raw is not None else None) == want_el[k] for k, raw in got.items())
    pub = {(r.poll_id, r.pos): (r.key, json.loads(r.value))
           for r in producer.publish_snapshot_ticks(spark, data_dir).collect()}
    assert pub == want_msg


def _source_text(v):
    # Numbers were parsed with their source digits kept as text.
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return str(v).lower()
    return json.dumps(v, separators=(",", ":"))


@DIRS
def test_decoded_fields_keep_the_source_text(spark, data_dir):
    msgs = {(m["partition"], m["offset"]): json.loads(m["value"].decode(), parse_float=str, parse_int=str)
            for m in _table(data_dir, "messages")}
    fields = ("id", "name", "current_price", "market_cap", "total_volume", "price_change_24h")
    rows = consumer.decode_messages(spark, data_dir).collect()
    assert len(rows) == len(msgs)
    for r in rows:
        obj = msgs[(r.partition, r.offset)]
        for f in fields:
            want = obj.get(f)
            got = getattr(r, f)
            if isinstance(want, (dict, list)):
                assert json.loads(got) == json.loads(_source_text(want))
            else:
                assert got == _source_text(want), (f, got, want)
    pairs = sorted(((p.name, p.market_cap) for p in mapreduce.mapper_tsv_pairs(spark, data_dir).collect()), key=str)
    want = sorted(((_source_text(o.get("name")), _source_text(o.get("market_cap"))) for o in msgs.values()), key=str)
    assert pairs == want


@DIRS
def test_bloom_flags_have_no_false_negatives_and_few_false_positives(spark, data_dir):
    flags = sketches.bloom_duplicate_flags(spark, data_dir).alias("f")
    exact = sketches.seen_before_flags(spark, data_dir).alias("e")
    j = flags.join(exact, "quote_id")
    assert j.where("is_repeat AND NOT is_duplicate").count() == 0
    n_first = exact.where("NOT is_repeat").count()
    n_false = j.where("is_duplicate AND NOT is_repeat").count()
    p = (1 - math.exp(-7 * n_first / 95851)) ** 7
    assert n_false <= 2 * p * n_first + 10
    rate = sketches.bloom_false_positive_rate(spark, data_dir).first()
    assert rate.n_false == n_false and rate.n_first == n_first


@DIRS
def test_bloom_probe_bounds(spark, data_dir):
    q = quotes.quotes(spark, data_dir).where("coin_id IS NOT NULL")
    before = {r.coin_id for r in q.where(F.col("polled_at") < F.lit(sketches.PROBE_CUT)).select("coin_id").collect()}
    got = {r.coin_id: r.might_contain for r in sketches.bloom_probe_membership(spark, data_dir).collect()}
    assert all(got[k] for k in got if k in before)
    absent = [k for k in got if k not in before]
    p = (1 - math.exp(-7 * len(before) / 95851)) ** 7
    assert sum(got[k] for k in absent) <= 2 * p * len(absent) + 10


@DIRS
def test_reservoir_and_noise_laws(spark, data_dir):
    q = quotes.quotes(spark, data_dir)
    s = quotes.reservoir_sample_quotes(spark, data_dir, seed=9)
    assert s.count() == 10 and s.select("quote_id").distinct().count() == 10
    assert s.exceptAll(q.select("quote_id", "coin_id", "name", "market_cap")).count() == 0
    assert quotes.reservoir_sample_quotes(spark, data_dir, seed=9).exceptAll(s).count() == 0
    noised = quotes.laplace_noised_archive(spark, data_dir, seed=5)
    d = noised.alias("n").join(q.alias("q"), "quote_id")
    assert d.where("n.market_cap IS NULL").count() == q.where("market_cap IS NULL").count()
    assert d.where("NOT (n.coin_id <=> q.coin_id) OR NOT (n.name <=> q.name) OR n.polled_at <> q.polled_at").count() == 0
    st = d.where("q.market_cap IS NOT NULL").select((F.col("n.market_cap") - F.col("q.market_cap")).alias("x")).agg(
        F.avg("x").alias("mean"), F.var_samp("x").alias("var"), F.count("*").alias("m")).first()
    assert abs(st.mean) < 5 * math.sqrt(2 / st.m) and abs(st["var"] - 2) < 0.2


def test_dashboard_job_writes_every_chart_table(spark):
    from tickflow.plans import dashboard

    summary = {r.chart: r for r in dashboard.dashboard_chart_tables(spark, SF001).collect()}
    assert set(summary) == set(dashboard.CHARTS)
    for name, job in dashboard.CHARTS.items():
        written = spark.read.parquet(summary[name].path)
        direct = job(spark, SF001)
        assert written.count() == summary[name].n_rows == direct.count()
        assert written.exceptAll(direct).count() == 0


def test_explain_summary_ties_its_parts(spark):
    from tickflow.plans import explain

    rows = explain.explain_market_cap_model(spark, SF001).collect()
    assert [r["rank"] for r in rows] == [1, 2, 3]
    assert len({r.quote_id for r in rows}) == 1 and rows[0].rmse < rows[0].baseline_rmse
    walk = sorted(rows, key=lambda r: r.step)
    assert walk[0].start == walk[0].base and math.isclose(walk[-1].end, walk[-1].prediction, rel_tol=1e-6)


def test_typed_archive_ticks_keep_every_element(spark, scratch):
    # Made-up uploads: an old version, text that is not numeric, a repeated key and odd elements.
    tick = '{"id":"a","id":"b","name":" N ","market_cap":" 12.5 ","total_volume":"n/a","market_cap_rank":3,"roi":{"times":2,"currency":"usd"},"atl_date":"2020-01-02T03:04:05Z","ath_date":"soon"}'
    rows = [("k1", 0, "[]"), ("k1", 10, f"[{tick}, null, 7, {tick}]"), ("k0", 10, "[{}]"), ("k2", 5, "[{")]
    uploads = spark.createDataFrame(rows, "object_key string, s long, content string")
    uploads.select("object_key", F.timestamp_seconds("s").alias("uploaded_at"), "content").write.parquet(f"{scratch}/archive_objects.parquet")
    got = archive.typed_archive_ticks(spark, scratch).orderBy("quote_id").collect()
    assert [(r.object_key, r.pos) for r in got] == [("k0", 0), ("k1", 0), ("k1", 1), ("k1", 2), ("k1", 3)]
    r = got[1]
    assert (r.coin_id, r["name"], r.market_cap, r.total_volume, r.market_cap_rank) == ("b", " N ", 12.5, None, 3)
    assert (r.roi.times, r.roi.currency, r.roi.percentage, r.ath_date) == (2.0, "usd", None, None) and r.atl_date.year == 2020
    assert got[0].coin_id is got[2].coin_id is got[3].roi is None


def test_archive_analysis_counts(spark):
    got = {r.analysis: r for r in analysis.analyze_live_archive(spark, SF001).collect()}
    ticks = archive.typed_archive_ticks(spark, SF001)
    n, ids, names, cap = ticks.agg(F.count("*"), F.count("coin_id") - F.countDistinct("coin_id"),
                                   F.countDistinct(F.coalesce("name", F.lit("\0"))), F.sum("market_cap")).first()
    assert (got["noised_archive"].n_rows, got["reservoir_sample"].n_rows, got["market_cap_totals"].n_rows) == (n, 10, names)
    assert abs(got["market_cap_totals"].value / cap - 1) < 1e-9 and got["similar_pairs"].n_rows >= n / 2
    assert ids <= got["duplicate_ids"].n_rows <= ids + 10


def test_copies_are_equal_in_every_column(spark):
    nan = float("nan")
    rows = [(5, 1.0, None, "a", (None, 2.0)), (2, None, 1.0, "a", (None, 2.0)), (7, 1.0, None, "a", (2.0, None)), (9, 1.0, None, "a", (None, 2.0)),
            (3, 0.0, nan, None, None), (4, -0.0, nan, None, None), (6, 0.0, nan, None, (None, None)), (8, 0.0, nan, "", None), (1, 0.0, nan, None, None)]
    ticks = spark.createDataFrame(rows, "quote_id long, low double, high double, `a.b` string, roi struct<times: double, percentage: double>")
    assert sorted(map(tuple, quotes.later_copies(ticks).collect())) == [(3, 1), (4, 1), (9, 5)]
