"""Duplicate detection and distinct counting over the archive's coin ids.

Arrival order is ``quote_id``. The Bloom filter is sized for a capacity of 10,000 ids
at a 1% error rate: 7 slices of 13,693 bits (:class:`tickflow.operators.sketch.BloomShape`).
The Flajolet-Martin estimate uses one SHA-256 hash and no correction factor.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions.timefn import utc_day
from tickflow.operators import sketch
from tickflow.plans.quotes import quotes

SHAPE = sketch.BloomShape(capacity=10_000, error_rate=0.01)
PROBE_CUT = _dt.datetime(2026, 3, 16, tzinfo=_dt.timezone.utc)

# Bit of a key in Bloom slice s, as tickflow.functions.hashing.bloom_bit computes it.
_BIT_SQL = "CAST(('0x' || substr(sha256(CAST(s AS VARCHAR) || ':' || coin_id), 1, 15))::BIGINT % {w} AS INTEGER)"

SEEN_BEFORE_FLAGS_SQL = """
SELECT quote_id, coin_id, quote_id > MIN(quote_id) OVER (PARTITION BY coin_id) AS is_repeat
FROM quotes WHERE coin_id IS NOT NULL
"""


def seen_before_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeat flags in arrival order: true when an earlier tick had the same coin id."""
    flags = sketch.seen_before(quotes(spark, data_dir).select("quote_id", "coin_id"), key="coin_id",
                               order="quote_id", out="is_repeat")
    return flags.select("quote_id", "coin_id", "is_repeat")


BLOOM_DUPLICATE_FLAGS_SQL = f"""
WITH r AS (SELECT quote_id, coin_id FROM quotes WHERE coin_id IS NOT NULL),
f AS (SELECT coin_id, MIN(quote_id) AS first FROM r GROUP BY coin_id),
b AS (SELECT coin_id, first, s, {_BIT_SQL.format(w=SHAPE.width)} AS bit
      FROM f, range({SHAPE.slices}) t(s)),
bf AS (SELECT s, bit, MIN(first) AS bit_first FROM b GROUP BY s, bit),
ready AS (SELECT coin_id, MAX(bit_first) AS ready FROM b JOIN bf USING (s, bit) GROUP BY coin_id)
SELECT quote_id, coin_id, quote_id > ready AS is_duplicate FROM r JOIN ready USING (coin_id)
"""


def bloom_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketch.bloom_duplicates(quotes(spark, data_dir).select("quote_id", "coin_id"), key="coin_id",
                                   order="quote_id", shape=SHAPE, out="is_duplicate")


def bloom_duplicate_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag, in arrival order, each tick whose coin id the Bloom filter already reports as seen."""
    return bloom_flags(spark, data_dir).select("quote_id", "coin_id", "is_duplicate")


BLOOM_FALSE_POSITIVE_RATE_SQL = f"""
WITH flags AS ({BLOOM_DUPLICATE_FLAGS_SQL}),
c AS (SELECT COUNT(*) AS n_rows, COUNT(DISTINCT coin_id) AS n_first, COUNT(*) FILTER (WHERE is_duplicate) AS n_flagged
      FROM flags)
SELECT n_rows, n_first, n_rows - n_first AS n_repeats, n_flagged, n_flagged - (n_rows - n_first) AS n_false,
       CASE WHEN n_first > 0 THEN (n_flagged - (n_rows - n_first)) / n_first END AS fp_rate
FROM c
"""


def bloom_false_positive_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the filter flags a first occurrence, against exact repeats."""
    firsts = sketch.first_occurrences(quotes(spark, data_dir), key="coin_id", order="quote_id", shape=SHAPE)
    c = firsts.agg(F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"), F.count(F.lit(1)).alias("n_first"),
                   F.count_if("in_filter").alias("n_false"))
    n_repeats = F.col("n_rows") - F.col("n_first")
    return c.select("n_rows", "n_first", n_repeats.alias("n_repeats"), (n_repeats + F.col("n_false")).alias("n_flagged"),
                    "n_false", F.when(F.col("n_first") > 0, F.col("n_false") / F.col("n_first")).alias("fp_rate"))


BLOOM_PROBE_MEMBERSHIP_SQL = f"""
WITH before AS (SELECT DISTINCT coin_id FROM quotes WHERE coin_id IS NOT NULL
                AND polled_at < TIMESTAMPTZ '2026-03-16 00:00:00+00'),
bits AS (SELECT DISTINCT s, {_BIT_SQL.format(w=SHAPE.width)} AS bit FROM before, range({SHAPE.slices}) t(s)),
after AS (SELECT DISTINCT coin_id FROM quotes WHERE coin_id IS NOT NULL
          AND polled_at >= TIMESTAMPTZ '2026-03-16 00:00:00+00'),
probe AS (SELECT coin_id, s, {_BIT_SQL.format(w=SHAPE.width)} AS bit FROM after, range({SHAPE.slices}) t(s))
SELECT coin_id, COUNT(bits.bit) = {SHAPE.slices} AS might_contain
FROM probe LEFT JOIN bits USING (s, bit) GROUP BY coin_id
"""


def bloom_probe_membership(spark: SparkSession, data_dir: str, cut: _dt.datetime = PROBE_CUT) -> DataFrame:
    """Build the filter from ids seen before ``cut`` and test every id seen at or after it."""
    q = quotes(spark, data_dir).select("coin_id", "polled_at")
    bloom = sketch.bloom_build(q.where(F.col("polled_at") < F.lit(cut)), key="coin_id", shape=SHAPE)
    return sketch.bloom_probe(q.where(F.col("polled_at") >= F.lit(cut)), bloom, key="coin_id", shape=SHAPE)


_TZ_SQL = "bit_count((x & -x) - 1)"
_FM_ROWS_SQL = "('0x' || substr(sha256(coin_id), 50, 15))::BIGINT AS x"

FM_DISTINCT_IDS_SQL = f"""
WITH h AS (SELECT {_FM_ROWS_SQL} FROM quotes WHERE coin_id IS NOT NULL)
SELECT CAST(COALESCE(MAX({_TZ_SQL}), 0) AS INTEGER) AS max_zeros,
       CAST(POW(2, COALESCE(MAX({_TZ_SQL}), 0)) AS BIGINT) AS estimate FROM h
"""


def fm_distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flajolet-Martin estimate of the number of distinct coins in the archive."""
    return sketch.fm_distinct(quotes(spark, data_dir), key="coin_id")


FM_DISTINCT_BY_DAY_SQL = f"""
WITH h AS (SELECT CAST(polled_at AT TIME ZONE 'UTC' AS DATE) AS day, {_FM_ROWS_SQL}
           FROM quotes WHERE coin_id IS NOT NULL)
SELECT day, CAST(MAX({_TZ_SQL}) AS INTEGER) AS max_zeros, CAST(POW(2, MAX({_TZ_SQL})) AS BIGINT) AS estimate
FROM h GROUP BY day
"""


def fm_distinct_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flajolet-Martin distinct-coin estimate per UTC day."""
    q = quotes(spark, data_dir).withColumn("day", utc_day(F.col("polled_at")))
    return sketch.fm_distinct(q, key="coin_id", by=("day",))


FM_VS_EXACT_DISTINCT_SQL = f"""
WITH h AS (SELECT coin_id, {_FM_ROWS_SQL} FROM quotes WHERE coin_id IS NOT NULL),
a AS (SELECT COUNT(DISTINCT coin_id) AS n_distinct, COALESCE(MAX({_TZ_SQL}), 0) AS mz FROM h)
SELECT n_distinct, CAST(mz AS INTEGER) AS max_zeros, CAST(POW(2, mz) AS BIGINT) AS estimate,
       CASE WHEN n_distinct > 0 THEN POW(2, mz) / n_distinct END AS ratio FROM a
"""


def fm_vs_exact_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Flajolet-Martin estimate beside the exact number of distinct coin ids."""
    q = quotes(spark, data_dir)
    n_distinct = q.agg(F.countDistinct("coin_id")).scalar()
    fm = sketch.fm_distinct(q, key="coin_id")
    return fm.select(
        n_distinct.alias("n_distinct"), "max_zeros", "estimate",
        F.when(F.col("n_distinct") > 0, F.col("estimate") / F.col("n_distinct")).alias("ratio"))
