"""The map-reduce job for total market cap per coin name, as Spark stages.

The mapper reads ticks as JSON lines and emits ``name<TAB>market_cap`` pairs; the
reducer reads the pairs back and sums market cap per name. Both steps keep their text
files, so each can be rerun or inspected on its own; the reduction itself is a partial
aggregate followed by one shuffle of per-task totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions import json as J
from tickflow.operators import aggregate
from tickflow.plans.consumer import drained
from tickflow.session import fresh_dir
from tickflow.sources import files
from tickflow.sources.topic import Topic

PAIRS_SCHEMA = "name STRING, market_cap STRING"
TOTALS_SCHEMA = "name STRING, total DOUBLE"


def write_values_as_json_lines(spark: SparkSession, data_dir: str, path: str, topic: Topic | None = None) -> None:
    """Write every message value of the topic as one UTF-8 JSON line."""
    values = drained(spark, data_dir, topic).select(F.col("value").cast("string").alias("value"))
    files.write_json_lines(values, "value", path)


def read_mapper_input(spark: SparkSession, path: str) -> DataFrame:
    """JSON lines to the mapper's fields: ``name`` text and ``market_cap`` when a JSON number."""
    rows = files.read_json_lines(spark, path, "name STRING, market_cap VARIANT")
    return rows.select("name", J.json_number(F.col("market_cap")).alias("market_cap"))


MAPPER_JSON_LINES_SQL = """
WITH m AS (SELECT CAST(decode(value) AS JSON) AS j FROM messages)
SELECT json_extract_string(j, '$.name') AS name,
       CASE WHEN json_type(j, '$.market_cap') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
            THEN CAST(json_extract_string(j, '$.market_cap') AS DOUBLE) END AS market_cap
FROM m
"""


def mapper_json_lines(spark: SparkSession, data_dir: str, topic: Topic | None = None) -> DataFrame:
    """Message values written as JSON lines and read back into ``name`` and numeric ``market_cap``."""
    path = fresh_dir(spark, "mapper-input")
    write_values_as_json_lines(spark, data_dir, path, topic)
    return read_mapper_input(spark, path)


def map_pairs(lines: DataFrame) -> DataFrame:
    """Mapper: one ``(name, market_cap)`` text pair per JSON line, as the values were written."""
    js = F.from_json(F.col("value"), "name STRING, market_cap STRING")
    return lines.select(F.col("value"), js.alias("j")).select(
        F.col("j.name").alias("name"),
        J.exact_number_text(F.col("value"), "market_cap", F.col("j.market_cap")).alias("market_cap"))


def mapper_tsv_pairs(spark: SparkSession, data_dir: str, topic: Topic | None = None) -> DataFrame:
    """Mapper step: write name and market-cap text pairs as tab-separated lines and read them back."""
    values = drained(spark, data_dir, topic).select(F.col("value").cast("string").alias("value"))
    path = fresh_dir(spark, "mapper-output")
    files.write_tsv(map_pairs(values), path)
    return files.read_tsv(spark, path, PAIRS_SCHEMA)


def reduce_pairs(pairs: DataFrame) -> DataFrame:
    """Reducer: total market cap per exact name; text that is not a finite decimal is skipped."""
    nums = pairs.select("name", J.decimal_text_to_double(F.col("market_cap")).alias("market_cap"))
    return aggregate.sum_by_key(nums, key="name", value="market_cap", total="total")


MARKET_CAP_TOTALS_MAPREDUCE_SQL = """
WITH m AS (SELECT CAST(decode(value) AS JSON) AS j FROM messages),
p AS (SELECT json_extract_string(j, '$.name') AS name,
             CASE WHEN json_type(j, '$.market_cap') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                    THEN CAST(json_extract_string(j, '$.market_cap') AS DOUBLE)
                  WHEN json_type(j, '$.market_cap') = 'VARCHAR'
                       AND regexp_full_match(regexp_replace(json_extract_string(j, '$.market_cap'), '^\\s+|\\s+$', '', 'g'),
                                             '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                    THEN CAST(regexp_replace(json_extract_string(j, '$.market_cap'), '^\\s+|\\s+$', '', 'g') AS DOUBLE)
             END AS market_cap FROM m)
SELECT name, SUM(CASE WHEN isfinite(market_cap) THEN market_cap END) AS total FROM p GROUP BY name
"""


def market_cap_totals_mapreduce(spark: SparkSession, data_dir: str, topic: Topic | None = None,
                                out_dir: str | None = None) -> DataFrame:
    """JSON lines -> tab-separated pairs -> total market cap per name as tab-separated lines.

    Writes three folders below ``out_dir``: ``input`` (JSON lines), ``pairs`` (mapper
    output) and ``totals`` (reducer output), and returns the totals read back.
    """
    out = out_dir or fresh_dir(spark, "mapreduce")
    write_values_as_json_lines(spark, data_dir, f"{out}/input", topic)
    files.write_tsv(map_pairs(spark.read.text(f"{out}/input")), f"{out}/pairs")
    files.write_tsv(reduce_pairs(files.read_tsv(spark, f"{out}/pairs", PAIRS_SCHEMA)), f"{out}/totals")
    return files.read_tsv(spark, f"{out}/totals", TOTALS_SCHEMA)
