"""Load job for the dashboard's table of ticks, and a check that polling has no gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.functions import json as J
from tickflow.functions.timefn import utc_day
from tickflow.operators import records
from tickflow.plans.consumer import drained
from tickflow.plans.dashboard import METRICS, NUMBER_SQL
from tickflow.plans.producer import snapshots
from tickflow.session import fresh_dir
from tickflow.sources import files
from tickflow.sources.topic import Topic


def first_copies(messages: DataFrame) -> DataFrame:
    """``messages`` with ``is_copy``: whether an earlier message has the same key and value.

    Earlier is by timestamp, then topic, partition and offset. The first message of each
    content is found by a digest and then looked up by its own place, so copies of one
    message never gather in one task.
    """
    content = F.sha2(F.concat(F.coalesce(F.octet_length("key"), F.lit(-1)).cast("string").cast("binary"), F.encode(F.lit(":"), "UTF-8"),
                              F.coalesce("key", F.lit(b"")), F.coalesce("value", F.lit(b""))), 256)
    place = ["timestamp", "topic", "partition", "offset"]
    first = messages.select(content.alias("c"), F.struct(*place).alias("at")).groupBy("c").agg(F.min("at").alias("at"))
    first = first.select(*[F.col("at")[p].alias(p) for p in place], F.lit(False).alias("_copy"))
    # A message read twice has one place; one row of it is enough.
    return messages.dropDuplicates(place).join(first, place, "left").withColumn("is_copy", F.coalesce("_copy", F.lit(True))).drop("_copy")


def checked_ticks(messages: DataFrame) -> DataFrame:
    """``topic, partition, offset, timestamp, name``, the metrics, and ``reason``: null for a clean tick."""
    text = F.concat(F.lit("["), F.col("value").try_cast("string"), F.lit("]"))
    elements = J.json_array_elements(text)
    place = ["topic", "partition", "offset", "timestamp"]
    one = messages.select(*place, F.when(F.size(elements) == 1, elements[0]).alias("el"), F.try_validate_utf8(F.col("value").cast("string")).isNotNull().alias("utf8"))
    field = lambda f: J.element_field(F.col("el"), f)
    ticks = one.select(*place, (F.col("utf8") & F.coalesce(F.schema_of_variant("el").startswith("OBJECT"), F.lit(False))).alias("is_object"),
                       J.variant_text(field("name")).alias("name"), *[J.numeric(field(m)).alias(m) for m in METRICS])
    reason = F.when(~F.col("is_object"), "not a JSON object").when(F.col("name").isNull(), "no name")
    for m in METRICS:
        reason = reason.when(F.col(m).isNull(), f"no numeric {m}")
    return ticks.withColumn("reason", reason).drop("is_object")


LOAD_DASHBOARD_TICKS_SQL = f"""
WITH m AS (SELECT *, CAST(decode(value) AS JSON) AS j,
                  ROW_NUMBER() OVER (PARTITION BY key, value ORDER BY timestamp, topic, partition, "offset") AS n FROM messages),
c AS (SELECT CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS day, n > 1 AS is_copy,
             json_extract_string(j, '$.name') IS NOT NULL
             AND {' AND '.join(f'COALESCE(isfinite({NUMBER_SQL.format(f=m)}), FALSE)' for m in METRICS)} AS ok FROM m)
SELECT day, COUNT(*) AS n_messages, COUNT(*) FILTER (WHERE is_copy) AS n_copies, COUNT(*) FILTER (WHERE NOT is_copy AND NOT ok) AS n_rejected,
       COUNT(*) FILTER (WHERE NOT is_copy AND ok) AS n_loaded
FROM c GROUP BY day
"""


def load_ticks(messages: DataFrame, root: str) -> DataFrame:
    """Write clean ticks to ``root/loaded`` and rejected messages with a reason to ``root/rejected``.

    Both are new versions that replace the ones before (see :func:`read_loaded`), so loading a topic again adds
    nothing. Returns the number of messages, copies, rejected and loaded ones per UTC day.
    """
    spark = messages.sparkSession
    # Copies need no parsing: they are only counted.
    marked = first_copies(messages.select("key", "value", "topic", "partition", "offset", "timestamp"))
    ticks = checked_ticks(marked.where("not is_copy"))
    path = files.new_version_path(f"{root}/checked")
    ticks.write.parquet(path)
    ticks = spark.read.schema(ticks.schema).parquet(path)
    ticks.where("reason is null").drop("reason").write.parquet(files.new_version_path(f"{root}/loaded"))
    ticks.where("reason is not null").select("topic", "partition", "offset", "timestamp", "reason").write.parquet(files.new_version_path(f"{root}/rejected"))
    day = utc_day(F.col("timestamp")).alias("day")
    kept = ticks.groupBy(day).agg(F.count_if(F.col("reason").isNotNull()).alias("n_rejected"), F.count_if(F.col("reason").isNull()).alias("n_loaded"))
    every = messages.dropDuplicates(["timestamp", "topic", "partition", "offset"]).groupBy(day).agg(F.count(F.lit(1)).alias("n_messages"))
    n = lambda c: F.coalesce(c, F.lit(0))
    return every.join(kept, "day", "left").select(
        "day", "n_messages", (F.col("n_messages") - n("n_rejected") - n("n_loaded")).alias("n_copies"), n("n_rejected").alias("n_rejected"), n("n_loaded").alias("n_loaded"))


def read_loaded(spark: SparkSession, root: str, part: str = "loaded") -> DataFrame:
    """The ticks that :func:`load_ticks` loaded last, or with ``part="rejected"`` what it set aside."""
    return spark.read.parquet(files.current_version(spark, f"{root}/{part}"))


def load_dashboard_ticks(spark: SparkSession, data_dir: str, topic: Topic | None = None, root: str | None = None) -> DataFrame:
    """Load the topic into the dashboard's table and account for every message by day."""
    return load_ticks(drained(spark, data_dir, topic), root or fresh_dir(spark, "dashboard-ticks"))


LATE_AND_MISSING_POLLS_SQL = """
WITH b AS (SELECT epoch_us(polled_at) AS t, CASE WHEN json_valid(body) AND json_type(CAST(body AS JSON)) = 'ARRAY' THEN CAST(body AS JSON) END AS j FROM snapshots),
s AS (SELECT t, COALESCE(len(list_filter(CAST(j AS JSON[]), lambda x: json_type(x) = 'OBJECT' AND list_contains(json_keys(x), 'id'))) > 0, FALSE) AS has_coin FROM b),
g AS (SELECT *, LAG(t) OVER (ORDER BY t) AS p FROM s),
l AS (SELECT *, GREATEST(COALESCE(FLOOR((t - p) / 60e6 + 0.5) - 1, 0), 0)::BIGINT AS lack FROM g),
days AS (SELECT unnest(generate_series(MIN(t) // 86400000000, MAX(t) // 86400000000)) AS d FROM s),
due AS (SELECT (p + k * 60000000) // 86400000000 AS d, COUNT(*) AS n FROM (SELECT p, unnest(generate_series(1, lack)) AS k FROM l WHERE lack > 0) GROUP BY 1),
want AS (SELECT x // 86400000000 AS d, COUNT(*) AS n FROM (SELECT unnest(generate_series(MIN(t), MAX(t), 60000000)) AS x FROM s) GROUP BY 1),
seen AS (SELECT t // 86400000000 AS d, COUNT(*) AS n, COUNT(*) FILTER (WHERE lack > 0) AS late, COUNT(*) FILTER (WHERE NOT has_coin) AS empty FROM l GROUP BY 1)
SELECT DATE '1970-01-01' + CAST(d AS INTEGER) AS day, COALESCE(want.n, 0) AS n_expected, COALESCE(seen.n, 0) AS n_seen,
       COALESCE(late, 0) AS n_late, COALESCE(due.n, 0) AS n_missing, COALESCE(empty, 0) AS n_empty
FROM days LEFT JOIN want USING (d) LEFT JOIN seen USING (d) LEFT JOIN due USING (d)
"""
_DAY = 86_400_000_000


def polling_gaps(polls: DataFrame, interval_seconds: int = 60) -> DataFrame:
    """Per UTC day: polls due at a steady interval against those seen, late, missing or without a coin.

    ``polls`` has ``polled_at`` and ``is_empty``. A gap between neighbouring polls lacks the
    polls that were due in it. Only the last poll of each day is compared across days, and
    what a gap lacks is counted by the day, so neither busy days nor long gaps fill a task.
    """
    step = interval_seconds * 1_000_000
    rows = polls.select(F.unix_micros("polled_at").alias("t"), "is_empty").withColumn("d", F.floor(F.col("t") / _DAY))
    days = rows.groupBy("d").agg(F.max("t").alias("last"), F.min("t").alias("first"))
    ends = days.select("d", F.lag("last").over(Window.orderBy("d")).alias("before"))
    earlier = F.coalesce(F.lag("t").over(Window.partitionBy("d").orderBy("t")), F.col("before"))
    gaps = rows.join(F.broadcast(ends), "d").withColumn("p", earlier)  # one row per day
    gaps = gaps.withColumn("lack", F.greatest(F.floor((F.col("t") - F.col("p")) / step + 0.5) - 1, F.lit(0)))

    def due_on(start: Column, first: int, last: Column, d: Column) -> Column:
        """How many of ``start + k * step``, ``k`` from ``first`` to ``last``, fall on day ``d``."""
        below = lambda end: F.least(F.greatest(F.ceil((end - start) / step), F.lit(first)), last + 1)
        return below((d + 1) * _DAY) - below(d * _DAY)
    missing = gaps.where("lack > 0").select("p", "lack", F.explode(F.sequence(F.floor(F.col("p") / _DAY), "d")).alias("d"))
    missing = missing.groupBy("d").agg(F.sum(due_on(F.col("p"), 1, F.col("lack"), F.col("d"))).alias("n_missing"))
    seen = gaps.groupBy("d").agg(F.count(F.lit(1)).alias("n_seen"), F.count_if(F.col("lack") > 0).alias("n_late"), F.count_if("is_empty").alias("n_empty"))
    span = days.agg(F.min("first").alias("start"), F.max("last").alias("end"))
    every = span.select("start", F.floor((F.col("end") - F.col("start")) / step).alias("k"), F.explode(F.sequence(F.floor(F.col("start") / _DAY), F.floor(F.col("end") / _DAY))).alias("d"))
    n = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return every.join(seen, "d", "left").join(missing, "d", "left").select(
        F.date_from_unix_date(F.col("d").cast("int")).alias("day"), due_on(F.col("start"), 0, F.col("k"), F.col("d")).alias("n_expected"),
        n("n_seen"), n("n_late"), n("n_missing"), n("n_empty"))


def late_and_missing_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps in the producer's polling, by day; a poll is empty if its response has no coin object."""
    found = F.exists(J.json_array_elements(F.col("body")), lambda el: records.has_key(el, "id"))
    return polling_gaps(snapshots(spark, data_dir).select("polled_at", (~F.coalesce(found, F.lit(False))).alias("is_empty")))
