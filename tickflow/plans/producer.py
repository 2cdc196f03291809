"""Producer jobs: landed market-list API responses to keyed topic messages.

Each ``snapshots`` row is one poll of the API with its raw response ``body``. Only a body
that parses as a JSON array yields elements; an element is published when it is a JSON
object with the key ``id`` (a null id is still valid and becomes the key text ``None``).
Everything is a projection or a generator over the polls, so it runs in one stage, and
the same operators drive the streaming producer.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickflow.functions import json as J
from tickflow.operators import records
from tickflow.session import fresh_dir
from tickflow.sources.tables import read_table
from tickflow.sources.topic import Topic, as_messages, header, read_topic, without_repeats, write_topic

log = logging.getLogger(__name__)


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "snapshots")


def explode_polls(polls: DataFrame) -> DataFrame:
    """One row per element of every body that is a JSON array: poll_id, polled_at, pos, el, raw."""
    elements = records.explode_json_array(polls, "body", keep=("poll_id", "polled_at"))
    return records.with_raw(elements)


def explode_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every element of every JSON-array body with its 0-based position; malformed bodies give no rows."""
    return explode_polls(snapshots(spark, data_dir)).select(
        "poll_id", "polled_at", F.col("pos").cast("int"), "raw")


VALIDATE_SNAPSHOT_ELEMENTS_SQL = """
WITH b AS (SELECT poll_id, CAST(body AS JSON) AS j FROM snapshots
           WHERE json_valid(body) AND json_type(CAST(body AS JSON)) = 'ARRAY'),
e AS (SELECT poll_id, CAST(unnest(generate_series(0, CAST(json_array_length(j) AS BIGINT) - 1)) AS INTEGER) AS pos, j FROM b),
k AS (SELECT poll_id, pos, json_extract(j, '$[' || pos || ']') AS el FROM e)
SELECT poll_id, pos,
       COALESCE(json_type(el) = 'OBJECT' AND list_contains(json_keys(el), 'id'), FALSE) AS is_valid,
       CASE WHEN json_type(el) = 'OBJECT' AND list_contains(json_keys(el), 'id') THEN NULL
            WHEN json_type(el) = 'NULL' THEN 'null element'
            WHEN json_type(el) <> 'OBJECT' THEN 'not an object'
            ELSE 'object without id' END AS reason
FROM k
"""


def validate_snapshot_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each element of each parsed response valid (a JSON object with ``id``) or not, with a reason."""
    checked = records.validate_elements(explode_polls(snapshots(spark, data_dir)))
    return checked.select("poll_id", F.col("pos").cast("int"), "is_valid", "reason")


POLL_OUTCOMES_SQL = """
WITH b AS (SELECT poll_id, polled_at, http_status,
                  CASE WHEN json_valid(body) AND json_type(CAST(body AS JSON)) = 'ARRAY'
                       THEN CAST(body AS JSON) END AS j FROM snapshots),
e AS (SELECT poll_id, json_extract(j, '$[' || i || ']') AS el
      FROM (SELECT poll_id, j, unnest(generate_series(0, CAST(json_array_length(j) AS BIGINT) - 1)) AS i FROM b WHERE j IS NOT NULL)),
c AS (SELECT poll_id, COUNT(*) AS n_elements,
             COUNT(*) FILTER (WHERE json_type(el) = 'OBJECT' AND list_contains(json_keys(el), 'id')) AS n_valid
      FROM e GROUP BY poll_id)
SELECT poll_id, polled_at, http_status, COALESCE(n_elements, 0) AS n_elements, COALESCE(n_valid, 0) AS n_valid
FROM b LEFT JOIN c USING (poll_id)
"""


def poll_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per poll: elements in the body and valid coin objects; polls yielding nothing count as zero.

    Counted inside each row with array functions, so no shuffle is needed.
    """
    arr = J.json_array_elements(F.col("body"))
    n_el = F.coalesce(F.size(arr), F.lit(0))
    n_valid = F.coalesce(F.size(F.filter(arr, lambda el: records.has_key(el, "id"))), F.lit(0))
    return snapshots(spark, data_dir).select(
        "poll_id", "polled_at", "http_status",
        F.when(arr.isNull(), 0).otherwise(n_el).cast("bigint").alias("n_elements"),
        F.when(arr.isNull(), 0).otherwise(n_valid).cast("bigint").alias("n_valid"))


def snapshot_messages(polls: DataFrame) -> DataFrame:
    """Valid elements as messages: poll_id, pos, key (id text), value (the object's JSON text)."""
    checked = records.validate_elements(explode_polls(polls))
    return checked.where("is_valid").select(
        "poll_id", F.col("pos").cast("int").alias("pos"),
        records.element_key_text(F.col("el")).alias("key"), F.col("raw").alias("value"))


def message_headers(df: DataFrame) -> DataFrame:
    """Producer records with the poll id and position carried as message headers."""
    headers = F.array(
        F.struct(F.lit("poll_id").alias("key"), F.col("poll_id").cast("string").cast("binary").alias("value")),
        F.struct(F.lit("pos").alias("key"), F.col("pos").cast("string").cast("binary").alias("value")))
    return as_messages(df, F.col("key"), F.col("value"), headers=headers)


def read_published(spark: SparkSession, topic: Topic) -> DataFrame:
    """Messages published by :func:`publish_polls`, each once, with poll_id and pos from their headers."""
    return without_repeats(read_topic(spark, topic)).select(
        header("poll_id").cast("bigint").alias("poll_id"), header("pos").cast("int").alias("pos"),
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def publish_polls(polls: DataFrame, topic: Topic) -> dict[str, int]:
    """Publish every valid element of the polls to the topic, keyed by id.

    Messages are written in (poll_id, pos) order within each writer task, so a poll's
    messages go out before the next poll's. Invalid elements are skipped and counted;
    the counts are observed during the write, not by a second pass.
    """
    checked = records.validate_elements(explode_polls(polls))
    obs = Observation("publish")
    checked = checked.observe(obs, F.count_if(F.col("is_valid")).alias("published"),
                              F.count_if(~F.col("is_valid")).alias("skipped"))
    msgs = checked.where("is_valid").select(
        "poll_id", F.col("pos").cast("int").alias("pos"),
        records.element_key_text(F.col("el")).alias("key"), F.col("raw").alias("value"))
    write_topic(message_headers(msgs.sortWithinPartitions("poll_id", "pos")), topic)
    counts = {k: int(v) for k, v in obs.get.items()}
    log.info("published %(published)d messages, skipped %(skipped)d invalid elements", counts)
    return counts


def publish_snapshot_ticks(spark: SparkSession, data_dir: str, topic: Topic | None = None) -> DataFrame:
    """The producer job: publish valid coin objects of the landed responses and read them back."""
    topic = topic or Topic(format="parquet", path=fresh_dir(spark, "topic"))
    publish_polls(snapshots(spark, data_dir), topic)
    return read_published(spark, topic)
