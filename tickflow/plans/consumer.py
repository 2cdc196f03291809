"""Consumer jobs: drain the topic, decode ticks, archive them and check the drain.

The topic defaults to the ``messages`` table of a data folder, a table in the Kafka
connector's column layout; pass a :class:`tickflow.sources.topic.Topic` with
``format="kafka"`` and broker options to read a live topic instead.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators import aggregate, records
from tickflow.session import fresh_dir
from tickflow.sources import files
from tickflow.sources.tables import table_path
from tickflow.sources.topic import Topic, read_topic, with_fixed_end, without_repeats

log = logging.getLogger(__name__)

ARCHIVE_SCHEMA = "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, record VARIANT"


def table_topic(data_dir: str, name: str = "messages") -> Topic:
    """The topic stored as ``<name>.parquet`` in a data folder."""
    return Topic(format="parquet", path=table_path(data_dir, name))


def drained(spark: SparkSession, data_dir: str, topic: Topic | None = None) -> DataFrame:
    """Every message of the topic from the earliest offset, each once.

    A live topic's end is fixed here, so that all scans of a job see the same messages. The
    files of a table are listed once anyway.
    """
    topic = topic or table_topic(data_dir)
    return without_repeats(read_topic(spark, with_fixed_end(spark, topic) if topic.is_kafka else topic))


DECODE_MESSAGES_COLUMNS = ("topic", "partition", "offset", "timestamp", "key", "id", "name",
                           "current_price", "market_cap", "total_volume", "price_change_24h")


def decode_messages(spark: SparkSession, data_dir: str, topic: Topic | None = None) -> DataFrame:
    """Decode every message value (UTF-8 JSON) into the tick fields, metrics kept as text.

    A value that is not valid UTF-8 JSON fails the job instead of being skipped.
    """
    ticks = records.decode_ticks(drained(spark, data_dir, topic), failfast=True)
    return ticks.select(*DECODE_MESSAGES_COLUMNS)


def archive_records(messages: DataFrame, root: str) -> tuple[str | None, int]:
    """Write drained messages into a new version of the archive at ``root``.

    Each line is a JSON object with the message's topic, partition, offset, timestamp
    and the tick object itself as ``record``. A value that is not valid JSON fails the
    write, which leaves earlier versions current; an empty drain writes nothing.
    Returns the version written and the number of records archived.
    """
    rows = messages.select(
        "topic", "partition", "offset", "timestamp",
        F.parse_json(records.decode_utf8(F.col("value"))).alias("record"))
    version, n = files.write_json_version(rows, root)
    if version is None:
        log.info("no records to archive; %s left as it was", root)
    else:
        log.info("archived %d records to %s", n, version)
    return version, n


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """The current archive version: one row per message, ``record`` as JSON text."""
    df = files.read_json_version(spark, root, ARCHIVE_SCHEMA)
    return df.select("topic", "partition", "offset", "timestamp", F.to_json("record").alias("record"))


def archive_topic_drain(spark: SparkSession, data_dir: str, topic: Topic | None = None,
                        archive_root: str | None = None) -> DataFrame:
    """Drain the whole topic from the earliest offset into the raw archive and read it back."""
    root = archive_root or fresh_dir(spark, "archive")
    archive_records(drained(spark, data_dir, topic), root)
    return read_archive(spark, root).select("topic", "partition", "offset", "record")


MESSAGE_COUNTS_BY_PARTITION_SQL = """
SELECT topic, partition, COUNT(*) AS n_records, MIN("offset") AS min_offset, MAX("offset") AS max_offset
FROM messages GROUP BY topic, partition
"""


def message_counts_by_partition(spark: SparkSession, data_dir: str, topic: Topic | None = None) -> DataFrame:
    """Messages per topic partition with the offset range seen: a completeness check of a drain."""
    return drained(spark, data_dir, topic).groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n_records"), F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"))


MESSAGE_COUNTS_BY_KEY_SQL = """
SELECT decode(key) AS key, COUNT(*) AS n_records,
       COUNT(*) / SUM(COUNT(*)) OVER () AS share
FROM messages GROUP BY 1
"""


def message_counts_by_key(spark: SparkSession, data_dir: str, topic: Topic | None = None) -> DataFrame:
    """Messages per key (UTF-8 text) and each key's share of the topic."""
    counts = aggregate.record_counts(
        drained(spark, data_dir, topic).select(F.col("key").cast("string").alias("key")), by=("key",))
    return aggregate.with_share(counts, "n_records")
