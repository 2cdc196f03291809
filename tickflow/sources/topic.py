"""Keyed message topics.

A topic is read and written through Spark's Kafka connector (``format="kafka"``) or,
where no broker is reachable, through a folder of Parquet files in the connector's
column layout (``key BINARY, value BINARY, topic, partition, offset, timestamp,
timestampType``). Addresses and credentials are always the caller's options.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.session import accept_repeated_keys

MESSAGE_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")

MESSAGE_SCHEMA = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestampType INT"
)


@dataclass(frozen=True)
class Topic:
    """Where a topic lives.

    ``format="kafka"`` uses Spark's Kafka connector with ``options`` such as
    ``kafka.bootstrap.servers`` and ``subscribe``/``topic``. Any file format (for
    example ``"parquet"``) reads or writes the files below ``path``. ``ends`` holds the first
    offset behind each partition's part to read; without it, batch reads go to the end.
    """

    name: str = "market-ticks"
    format: str = "kafka"
    path: str | None = None
    options: dict[str, str] = field(default_factory=dict)
    partitions: int = 6
    ends: dict[int, int] | None = None

    @property
    def is_kafka(self) -> bool:
        return self.format == "kafka"


def with_fixed_end(spark: SparkSession, topic: Topic) -> Topic:
    """The topic as it ends now: whatever arrives later is not read, however often a job scans it.

    One pass over partitions and offsets finds the ends; a topic that has them keeps them.
    """
    if topic.ends is not None:
        return topic
    found = read_topic(spark, topic).groupBy("partition").agg(F.max("offset").alias("last")).collect()
    return replace(topic, ends={r["partition"]: r["last"] + 1 for r in found})


def read_topic(spark: SparkSession, topic: Topic) -> DataFrame:
    """Everything in the topic (batch), from the earliest offset of every partition to its end."""
    accept_repeated_keys(spark)
    if topic.is_kafka:
        options = dict(topic.options)
        name = options.pop("subscribe", topic.name)
        # A partition that was empty when the ends were fixed is not read at all.
        part = {"subscribe": name, "endingOffsets": "latest"} if not topic.ends else {
            "assign": json.dumps({name: sorted(topic.ends)}), "endingOffsets": json.dumps({name: topic.ends})}
        opts = {"startingOffsets": "earliest", "includeHeaders": "true", **part, **options}
        found = spark.read.format("kafka").options(**opts).load()
        return found if topic.ends is None or topic.ends else found.limit(0)
    found = spark.read.format(topic.format).options(**topic.options).load(topic.path)
    if topic.ends is None:
        return found
    inside = F.lit(False)
    for partition, end in topic.ends.items():
        inside = inside | ((F.col("partition") == partition) & (F.col("offset") < end))
    return found.where(inside)


def without_repeats(messages: DataFrame) -> DataFrame:
    """One message of those that carry the same ``poll_id`` and ``pos`` headers.

    A producer that fails while writing sends its batch again, and the broker keeps both.
    Messages without these headers all stay.
    """
    if "headers" not in messages.columns:
        return messages
    poll, pos = header("poll_id"), header("pos")
    # Messages that cannot repeat get a number of their own, so they are dealt evenly.
    own = F.when(poll.isNull() | pos.isNull(), F.monotonically_increasing_id())
    marked = messages.withColumn("_poll", poll).withColumn("_pos", pos).withColumn("_own", own)
    return marked.dropDuplicates(["_poll", "_pos", "_own"]).drop("_poll", "_pos", "_own")


def header(name: str) -> Column:
    """Text of a message header; null if the message does not have it."""
    return F.get(F.filter("headers", lambda h: h["key"] == name), F.lit(0))["value"].cast("string")


def read_topic_stream(spark: SparkSession, topic: Topic, max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic as an unbounded stream, starting from the earliest offset."""
    accept_repeated_keys(spark)
    if topic.is_kafka:
        opts = {"subscribe": topic.name, "startingOffsets": "earliest", "includeHeaders": "true", **topic.options}
        return spark.readStream.format("kafka").options(**opts).load()
    batch = spark.read.format(topic.format).options(**topic.options)
    stream = spark.readStream.format(topic.format).options(**topic.options)
    if max_files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return stream.schema(batch.load(topic.path).schema).load(topic.path)


def as_messages(df: DataFrame, key: Column, value: Column, headers: Column | None = None, topic: str = "market-ticks",
                partitions: int = 6) -> DataFrame:
    """Shape rows as producer records: UTF-8 key and value bytes, plus optional headers.

    ``partition`` follows the key hash, as the default producer partitioner does, so
    one key always lands in one partition and keeps its order there.
    """
    cols = [
        key.cast("string").cast("binary").alias("key"),
        value.cast("string").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.pmod(F.xxhash64(key.cast("string")), F.lit(partitions)).cast("int").alias("partition"),
    ]
    if headers is not None:
        cols.append(headers.alias("headers"))
    return df.select(*cols)


def write_topic(messages: DataFrame, topic: Topic) -> None:
    """Publish records shaped by :func:`as_messages` (batch)."""
    if topic.is_kafka:
        cols = ["key", "value"] + (["headers"] if "headers" in messages.columns else [])
        (messages.select(*cols).write.format("kafka")
         .options(**{"topic": topic.name, **topic.options}).save())
        return
    messages.write.mode("append").format(topic.format).options(**topic.options).save(topic.path)


def start_topic_stream(messages: DataFrame, topic: Topic, checkpoint: str, trigger: dict):
    """Publish a streaming DataFrame of records to the topic; returns the query.

    The checkpoint makes the publication resumable; the file form of a topic is written
    by the file sink, whose commit log keeps it exactly-once.
    """
    if topic.is_kafka:
        cols = ["key", "value"] + (["headers"] if "headers" in messages.columns else [])
        messages = messages.select(*cols)
    writer = messages.writeStream.option("checkpointLocation", checkpoint).trigger(**trigger)
    if topic.is_kafka:
        return writer.format("kafka").options(**{"topic": topic.name, **topic.options}).start()
    return (writer.format(topic.format).options(**topic.options).option("path", topic.path)
            .outputMode("append").start())
