"""Jobs over archive uploads: objects that each hold one indented JSON array of ticks.

An upload to an existing object key replaces that key's earlier content, so the live
archive is the latest upload of every key. Contents are parsed once into VARIANT arrays
and exploded, one row per tick, keeping each tick's position in its array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions import json as J
from tickflow.operators import rank, records
from tickflow.plans.consumer import drained
from tickflow.session import fresh_dir
from tickflow.sources.tables import read_table
from tickflow.sources.topic import Topic

_METRICS = ("current_price", "market_cap", "total_volume", "price_change_24h")


def archive_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "archive_objects")


# Keys of live uploads that are sent to every task; beyond it, Spark joins by shuffling.
_KEYS_SENT = 500_000


def live_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """``object_key, uploaded_at, content`` of each key's latest upload.

    The latest upload is found from keys, times and places in the files alone. The places are
    then sent to the tasks that read the contents, which therefore stay where they are read.
    """
    place = F.struct("_metadata.file_path", "_metadata.row_index").alias("_place")
    uploads = archive_objects(spark, data_dir).select("object_key", "uploaded_at", "content", place)
    latest = uploads.groupBy("object_key").agg(F.max(F.struct("uploaded_at", "_place"))["_place"].alias("_place")).select("_place")
    few = latest.limit(_KEYS_SENT + 1).count() <= _KEYS_SENT
    return uploads.join(F.broadcast(latest) if few else latest, "_place", "left_semi").drop("_place")


def explode_contents(objects: DataFrame, keep: tuple[str, ...], metrics: tuple[str, ...] = _METRICS) -> DataFrame:
    """One row per tick of each object's JSON array: ``keep``, pos, id, name and metrics.

    ``id`` and ``name`` are text (null when missing or null); each metric is the value
    when it is a JSON number, else null.
    """
    el = F.col("el")
    rows = records.explode_json_array(objects, "content", keep=keep)
    return rows.select(
        *keep, F.col("pos").cast("int").alias("pos"),
        J.variant_text(J.element_field(el, "id")).alias("id"),
        J.variant_text(J.element_field(el, "name")).alias("name"),
        *[J.json_number(J.element_field(el, m)).alias(m) for m in metrics])


def _elements_sql(source: str, keep: str, cols: str) -> str:
    return f"""
WITH o AS ({source}),
e AS (SELECT {keep}, CAST(unnest(generate_series(0, CAST(json_array_length(CAST(content AS JSON)) AS BIGINT) - 1))
             AS INTEGER) AS pos, CAST(content AS JSON) AS j FROM o),
k AS (SELECT {keep}, pos, json_extract(j, '$[' || pos || ']') AS el FROM e)
SELECT {keep}, pos, {cols} FROM k
"""


def _num_sql(f: str) -> str:
    return (f"CASE WHEN json_type(el, '$.{f}') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') "
            f"THEN CAST(json_extract_string(el, '$.{f}') AS DOUBLE) END AS {f}")


READ_ARCHIVE_OBJECTS_SQL = _elements_sql(
    "SELECT * FROM archive_objects", "object_key, uploaded_at",
    "json_extract_string(el, '$.id') AS id, json_extract_string(el, '$.name') AS name, "
    + ", ".join(_num_sql(m) for m in _METRICS))


def read_archive_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tick of every upload, older versions included, with its array position."""
    return explode_contents(archive_objects(spark, data_dir), keep=("object_key", "uploaded_at"))


LATEST_ARCHIVE_OBJECTS_SQL = """
SELECT object_key, MAX(uploaded_at) AS uploaded_at, COUNT(DISTINCT uploaded_at) AS n_versions,
       CAST(arg_max(json_array_length(CAST(content AS JSON)), uploaded_at) AS BIGINT) AS n_records
FROM archive_objects GROUP BY object_key
"""


def latest_archive_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per object key: the latest upload time, the number of uploads and the latest array's length.

    The array length is computed per upload before the grouping, so only small
    ``(key, time, length)`` rows are shuffled.
    """
    objs = archive_objects(spark, data_dir).select(
        "object_key", "uploaded_at", F.json_array_length("content").alias("_n"))
    return objs.groupBy("object_key").agg(
        F.max("uploaded_at").alias("uploaded_at"),
        F.countDistinct("uploaded_at").alias("n_versions"),
        F.max_by("_n", "uploaded_at").cast("bigint").alias("n_records"))


LIVE_ARCHIVE_TICKS_SQL = _elements_sql(
    "SELECT object_key, arg_max(content, uploaded_at) AS content FROM archive_objects GROUP BY object_key",
    "object_key",
    "json_extract_string(el, '$.id') AS id, json_extract_string(el, '$.name') AS name, " + _num_sql("market_cap"))


def live_archive_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ticks a reader of the archive sees now: elements of each key's latest upload only.

    No content is shuffled: see :func:`live_uploads`.
    """
    return explode_contents(live_uploads(spark, data_dir), keep=("object_key",), metrics=("market_cap",))


_VALUES = (
    "current_price", "market_cap", "market_cap_rank", "fully_diluted_valuation", "total_volume", "high_24h", "low_24h",
    "price_change_24h", "price_change_percentage_24h", "market_cap_change_24h", "market_cap_change_percentage_24h",
    "circulating_supply", "total_supply", "max_supply", "ath", "ath_date", "atl", "atl_date")


def _time(text: Column) -> Column:
    """UTC time of ISO text; null for anything else."""
    iso = F.when(text.rlike(r"^\s*\d{4}-\d"), F.trim(text))
    return F.coalesce(F.concat(iso, F.lit("Z")).try_cast("timestamp"), iso.try_cast("timestamp"))


def typed_ticks(objects: DataFrame) -> DataFrame:
    """Every array element of ``objects (object_key, uploaded_at, content)`` as a typed tick.

    ``quote_id`` increases with upload time, object key and position: the upload's place
    among all uploads, times 2^32, plus the position. Numbers may come as numeric text;
    whatever a column cannot hold is null.
    """
    headers = rank.ordered_position(objects.select("object_key", "uploaded_at"), ("uploaded_at", "object_key"), "_upload")
    rows = records.explode_json_array(objects, "content", keep=("object_key", "uploaded_at"))
    el, roi = F.col("el"), J.element_field(F.col("el"), "roi")

    def typed(f: str) -> Column:
        text = J.variant_text(J.element_field(el, f))
        if f.endswith("_date"):
            return _time(text)
        number = J.decimal_text_to_double(text)
        return number.try_cast("int") if f == "market_cap_rank" else number
    roi_fields = F.struct(J.numeric(J.element_field(el, "roi.times")).alias("times"),
                          J.variant_text(J.element_field(el, "roi.currency")).alias("currency"),
                          J.numeric(J.element_field(el, "roi.percentage")).alias("percentage"))
    ticks = rows.select(
        "object_key", "uploaded_at", F.col("pos").cast("int").alias("pos"),
        *[J.variant_text(J.element_field(el, f)).alias(c) for f, c in (("id", "coin_id"), ("symbol", "symbol"), ("name", "name"))],
        *[typed(f).alias(f) for f in _VALUES],
        F.when(F.schema_of_variant(roi).startswith("OBJECT"), roi_fields).alias("roi"),
        _time(J.variant_text(J.element_field(el, "last_updated"))).alias("last_updated"))
    # One row per upload: small next to its ticks.
    numbered = ticks.join(headers, on=["object_key", "uploaded_at"])
    return numbered.select((F.shiftleft("_upload", 32) + F.col("pos")).alias("quote_id"), *ticks.columns)


def typed_archive_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live archive as a table of typed ticks, written once for every analysis to read."""
    ticks = typed_ticks(live_uploads(spark, data_dir))
    path = fresh_dir(spark, "typed-ticks")
    ticks.write.parquet(path)
    return spark.read.schema(ticks.schema).parquet(path)


ARCHIVE_TOPIC_RECONCILIATION_SQL = """
WITH t AS (SELECT json_extract_string(CAST(decode(value) AS JSON), '$.id') AS id, COUNT(*) AS n_topic
           FROM messages GROUP BY 1),
e AS (""" + LIVE_ARCHIVE_TICKS_SQL + """),
a AS (SELECT id, COUNT(*) AS n_archive FROM e GROUP BY id)
SELECT COALESCE(t.id, a.id) AS id, COALESCE(n_topic, 0) AS n_topic, COALESCE(n_archive, 0) AS n_archive,
       COALESCE(n_archive, 0) - COALESCE(n_topic, 0) AS difference
FROM t FULL OUTER JOIN a ON t.id = a.id
WHERE COALESCE(t.id, a.id) IS NOT NULL
"""


def archive_topic_reconciliation(spark: SparkSession, data_dir: str, topic: Topic | None = None) -> DataFrame:
    """Per coin id: records on the topic against ticks in the live archive.

    A negative ``difference`` means records the archive lost; a positive one, records it
    holds more often than the topic (re-deliveries inside uploads). Both sides are
    aggregated to one row per id before the full outer join.
    """
    ids = F.from_json(F.col("value").cast("string"), "id STRING")["id"]
    on_topic = (drained(spark, data_dir, topic).select(ids.alias("id"))
                .groupBy("id").agg(F.count(F.lit(1)).alias("n_topic")))
    in_archive = live_archive_ticks(spark, data_dir).groupBy("id").agg(F.count(F.lit(1)).alias("n_archive"))
    joined = on_topic.join(in_archive, on="id", how="full").where(F.col("id").isNotNull())
    n_topic = F.coalesce(F.col("n_topic"), F.lit(0))
    n_archive = F.coalesce(F.col("n_archive"), F.lit(0))
    return joined.select("id", n_topic.alias("n_topic"), n_archive.alias("n_archive"),
                         (n_archive - n_topic).alias("difference"))
