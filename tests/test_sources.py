"""Tables stored as part files, repeated JSON keys and changed archives."""

from __future__ import annotations

import json
import os

import pytest
from .conftest import DATA_ROOT, normalized
from pyspark.sql import Window
from pyspark.sql import functions as F

from tickflow.functions import json as J
from tickflow.operators import model, similarity
from tickflow.plans import archive, consumer, explain, producer
from tickflow.session import accept_repeated_keys
from tickflow.sources.topic import Topic, read_topic, with_fixed_end, without_repeats

SMALL = os.path.join(DATA_ROOT, "sf0.001")


@pytest.fixture
def parts(spark, scratch):
    """The small tables, each written as a folder of several part files."""
    for name in ("messages", "snapshots", "quotes", "archive_objects"):
        spark.read.parquet(f"{SMALL}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


@pytest.mark.parametrize("job", [consumer.message_counts_by_partition, archive.archive_topic_reconciliation,
                                 ])
def test_part_files_give_the_result_of_one_file(spark, parts, job):
    assert normalized(job(spark, parts).collect()) == normalized(job(spark, SMALL).collect())


def test_arrays_keep_every_element_and_reject_broken_text(spark):
    # Made-up texts, some of them deliberately broken.
    texts = ['[{"id":1,"id":2},"a",null]', "[1] x", "[1] ]", "[1,2", '{"a":1}', "[]", None,
             '[1],"x":2', '[1],"array":[2]', '[1],"whole":true', "['a']", "[NaN]", "[1]}", '[1],"whole":true}', '[1],"a":1}]', "null", "1"]
    accept_repeated_keys(spark)
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(F.to_json(J.json_array_elements(F.col("t")))).collect()
    assert [r[0] and json.loads(r[0]) for r in rows] == [[{"id": 2}, "a", None], None, None, None, None, [], *[None] * 11]


def test_a_changed_archive_gives_a_new_split(spark, parts):
    spec = explain.ForestSpec(num_trees=2, max_depth=2)
    first = explain.fit(spark, parts, spec)
    assert explain.fit(spark, parts, spec) == first
    spark.read.parquet(f"{SMALL}/quotes.parquet").limit(50).write.mode("append").parquet(f"{parts}/quotes.parquet")
    assert explain.fit(spark, parts, spec) != first


def test_the_forest_does_not_depend_on_partitions(spark):
    rows = spark.range(400).select((F.col("id") % 17).cast("double").alias("x"), (F.col("id") % 29).cast("double").alias("y"))
    trees = [model.fit_forest(rows.repartition(n), ["x"], "y", num_trees=3, max_depth=3).toDebugString.split("\n", 1)[1] for n in (2, 7)]
    assert trees[0] == trees[1]


def test_two_tables_are_joined_by_distance(spark):
    a = spark.createDataFrame([(1, 0.0, 0.0), (2, 5.0, 5.0)], "quote_id long, x double, y double")
    b = spark.createDataFrame([(1, 0.3, 0.0), (3, 9.0, 9.0)], "quote_id long, x double, y double")
    for join in (similarity.radius_pairs, similarity.approx_similarity_join):
        assert [tuple(r)[:2] for r in join(a, ("x", "y"), right=b).collect()] == [(1, 1)]


def test_live_uploads_are_read_without_shuffling_contents(spark, scratch):
    rows = [(f"k{i % 5}", f"2026-03-0{1 + i // 5} 00:00:00", f"[{i}]") for i in range(15)] + [("k0", "2026-03-03 00:00:00", "[10]")]
    table = spark.createDataFrame(rows, "object_key string, uploaded_at string, content string")
    table.withColumn("uploaded_at", F.to_timestamp("uploaded_at")).repartition(4).write.parquet(f"{scratch}/archive_objects.parquet")
    live = archive.live_uploads(spark, scratch)
    assert sorted((r.object_key, r.content) for r in live.collect()) == [(f"k{i}", f"[{10 + i}]") for i in range(5)]
    plan = live._jdf.queryExecution().executedPlan().toString()
    shuffled = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert "BroadcastHashJoin" in plan and not any("content" in line for line in shuffled)


def published(spark, scratch, times=1):
    # Made-up polls.
    polls = spark.createDataFrame([(i, '[{"id":"a"},{"id":"b"}]') for i in range(20)], "poll_id long, body string")
    topic = Topic(format="parquet", path=f"{scratch}/topic")
    for _ in range(times):
        producer.publish_polls(polls.withColumn("polled_at", F.current_timestamp()), topic)
    return topic


def test_messages_published_twice_are_read_once(spark, scratch):
    topic = published(spark, scratch, times=2)
    rows = producer.read_published(spark, topic).collect()
    assert sorted((r.poll_id, r.pos) for r in rows) == [(i, pos) for i in range(20) for pos in range(2)]
    without = read_topic(spark, topic).withColumn("headers", F.expr("filter(headers, h -> h.key = 'pos')"))
    assert without_repeats(without).count() == 80


def test_a_fixed_end_hides_later_messages(spark, scratch):
    messages = spark.read.parquet(f"{SMALL}/messages.parquet").select("key", "value", "partition", "offset")
    early = messages.where("offset % 1000 < 500 and partition < 5").withColumn("offset", F.row_number().over(Window.partitionBy("partition").orderBy("offset")).cast("bigint"))
    topic = Topic(format="parquet", path=f"{scratch}/topic")
    early.write.parquet(topic.path)
    fixed = with_fixed_end(spark, topic)
    early.withColumn("offset", F.col("offset") + 100_000).union(messages.where("partition = 5")).write.mode("append").parquet(topic.path)
    assert with_fixed_end(spark, fixed) is fixed
    assert read_topic(spark, fixed).count() == early.count() < read_topic(spark, topic).count()
