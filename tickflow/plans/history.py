"""Jobs over the course of prices: the price before a message, falls, an index of large coins, and coins that move together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.functions import json as J
from tickflow.functions.timefn import utc_day
from tickflow.operators import asof, correlation, rank, records
from tickflow.plans.consumer import drained
from tickflow.plans.quotes import quotes
from tickflow.sources.topic import Topic

_PRICED = "coin_id is not null and current_price > 0 and current_price < double('infinity')"
_PRICED_SQL = "coin_id IS NOT NULL AND current_price > 0 AND isfinite(current_price)"

QUOTE_BEFORE_MESSAGE_SQL = f"""
WITH m AS (SELECT topic, partition, "offset", timestamp, CAST(decode(value) AS JSON) AS j FROM messages),
t AS (SELECT topic, partition, "offset", timestamp, json_extract_string(j, '$.id') AS coin_id,
             trim(json_extract_string(j, '$.current_price'), ' ' || chr(9) || chr(10) || chr(13)) AS p FROM m),
l AS (SELECT * EXCLUDE (p), CASE WHEN regexp_full_match(p, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(p AS DOUBLE) END AS price FROM t),
q AS (SELECT coin_id, polled_at, MAX(quote_id) AS quote_id, arg_max(current_price, quote_id) AS archived_price
      FROM quotes WHERE {_PRICED_SQL} GROUP BY coin_id, polled_at)
SELECT l.topic, l.partition, l."offset", l.coin_id, l.price, q.quote_id, q.polled_at, q.archived_price, l.price / q.archived_price AS price_ratio
FROM l ASOF LEFT JOIN q ON l.coin_id = q.coin_id AND l.timestamp > q.polled_at
"""


def quote_before_message(spark: SparkSession, data_dir: str, topic: Topic | None = None) -> DataFrame:
    """Each message of the topic beside the coin's latest archived price before it.

    Shows how far a price has moved since it was archived. Messages without an earlier
    price keep nulls.
    """
    ticks = records.decode_ticks(drained(spark, data_dir, topic), exact_numbers=False).select(
        "topic", "partition", "offset", "timestamp", F.col("id").alias("coin_id"), J.decimal_text_to_double(F.col("current_price")).alias("price"))
    archived = quotes(spark, data_dir).where(_PRICED).select("coin_id", "quote_id", "polled_at", F.col("current_price").alias("archived_price"))
    joined = asof.join_latest_before(ticks, archived, "coin_id", "timestamp", "polled_at", tie="quote_id")
    return joined.select("topic", "partition", "offset", "coin_id", "price", "latest.quote_id", "latest.polled_at", "latest.archived_price",
                         (F.col("price") / F.col("latest.archived_price")).alias("price_ratio"))


DEEPEST_PRICE_FALLS_SQL = f"""
WITH q AS (SELECT coin_id, polled_at, quote_id, current_price AS p,
                  ROW_NUMBER() OVER (PARTITION BY coin_id ORDER BY polled_at, quote_id) AS n FROM quotes WHERE {_PRICED_SQL}),
peaks AS (SELECT *, MAX(p) OVER (PARTITION BY coin_id ORDER BY n) AS peak FROM q),
low AS (SELECT coin_id, 1 - p / peak AS depth, peak, p, polled_at, n FROM peaks
        QUALIFY ROW_NUMBER() OVER (PARTITION BY coin_id ORDER BY p / peak, n) = 1)
SELECT low.coin_id, depth, peak AS peak_price, (SELECT MIN_BY(q.polled_at, q.n) FROM q WHERE q.coin_id = low.coin_id AND q.p = peak) AS peak_at,
       p AS trough_price, polled_at AS trough_at,
       CASE WHEN depth > 0 THEN (SELECT MIN_BY(q.polled_at, q.n) FROM q WHERE q.coin_id = low.coin_id AND q.n > low.n AND q.p >= peak) END AS recovered_at
FROM low
"""


def deepest_price_falls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each coin's deepest fall from an earlier peak, and when the peak was regained.

    The peak before each tick comes from its day and the best of earlier days, so a
    coin with very many ticks is followed in many tasks.
    """
    at = F.struct("polled_at", "quote_id")
    ticks = quotes(spark, data_dir).where(_PRICED).select("coin_id", F.col("current_price").alias("price"), at.alias("at"))
    # Among equal prices the earliest is the peak: its negated time and id are the largest.
    peak = F.struct("price", (-F.unix_micros("at.polled_at")).alias("minus_at"), (-F.col("at.quote_id")).alias("minus_id"))
    followed = asof.running_best(ticks, "coin_id", ("at",), peak, "peak", utc_day(F.col("at.polled_at")))
    falls = followed.groupBy("coin_id").agg(F.min(F.struct((F.col("price") / F.col("peak.price")).alias("left"), "at", "price", "peak")).alias("fall"))
    regained = (ticks.join(falls, "coin_id").where((F.col("at") > F.col("fall.at")) & (F.col("price") >= F.col("fall.peak.price")) & (F.col("fall.left") < 1))
                .groupBy("coin_id").agg(F.min("at")["polled_at"].alias("recovered_at")))
    return falls.join(regained, "coin_id", "left").select(
        "coin_id", (1 - F.col("fall.left")).alias("depth"), F.col("fall.peak.price").alias("peak_price"), F.timestamp_micros(-F.col("fall.peak.minus_at")).alias("peak_at"),
        F.col("fall.price").alias("trough_price"), F.col("fall.at.polled_at").alias("trough_at"), "recovered_at")


BACKTEST_TOP10_INDEX_SQL = f"""
WITH q AS (SELECT coin_id, polled_at, quote_id, current_price AS price, market_cap AS cap, CAST(polled_at AT TIME ZONE 'UTC' AS DATE) AS day
           FROM quotes WHERE {_PRICED_SQL} AND market_cap > 0 AND isfinite(market_cap)),
days AS (SELECT CAST(unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day FROM q),
known AS (SELECT days.day, coin_id, LAST(price ORDER BY polled_at, quote_id) AS price, LAST(cap ORDER BY polled_at, quote_id) AS cap
          FROM days JOIN q ON q.day <= days.day GROUP BY days.day, coin_id),
basket AS (SELECT * FROM known QUALIFY ROW_NUMBER() OVER (PARTITION BY day ORDER BY cap DESC, coin_id) <= 10),
growth AS (SELECT b.day + 1 AS day, SUM(b.cap * n.price / b.price) / SUM(b.cap) AS g
           FROM basket b JOIN known n ON n.coin_id = b.coin_id AND n.day = b.day + 1 GROUP BY b.day),
new AS (SELECT b.day, COUNT(*) AS n_coins, COUNT(*) FILTER (WHERE p.coin_id IS NULL) AS n_new
        FROM basket b LEFT JOIN basket p ON p.coin_id = b.coin_id AND p.day = b.day - 1 GROUP BY b.day)
SELECT new.day, 100 * EXP(SUM(LN(COALESCE(g, 1))) OVER (ORDER BY new.day)) AS index_value, n_coins, n_new
FROM new LEFT JOIN growth USING (day)
"""


def backtest_top10_index(spark: SparkSession, data_dir: str, coins: int = 10) -> DataFrame:
    """Value of an index of each day's largest coins, weighted by market cap and rebalanced daily.

    Starts at 100. A coin keeps its latest price and cap until a later day brings new
    ones, so there is one row per coin and day, however often a coin is polled.
    """
    known = quotes(spark, data_dir).where(_PRICED).where("market_cap > 0 and market_cap < double('infinity')")
    known = known.select("coin_id", utc_day(F.col("polled_at")).alias("day"), "polled_at", "quote_id", "current_price", "market_cap")
    daily = known.groupBy("coin_id", "day").agg(F.max_by(F.struct("current_price", "market_cap"), F.struct("polled_at", "quote_id")).alias("v"))
    history = Window.partitionBy("coin_id").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(history), 1), known.agg(F.max("day")).scalar())
    carried = daily.withColumn("until", until).select("coin_id", F.explode(F.sequence("day", "until")).alias("day"), F.col("v.current_price").alias("price"), F.col("v.market_cap").alias("cap"))
    basket = rank.ranked_page(carried.withColumn("next_price", F.lead("price").over(history)), snapshot=("day",), by="cap", per_page=coins, tie=("coin_id",))
    stayed = F.coalesce(F.lag("day").over(history) == F.date_sub("day", 1), F.lit(False))
    days = basket.withColumn("stayed", stayed).groupBy("day").agg(
        (F.sum(F.col("cap") * F.col("next_price") / F.col("price")) / F.sum("cap")).alias("growth"),
        F.count(F.lit(1)).alias("n_coins"), F.count_if(~F.col("stayed")).alias("n_new"))
    # One row per day is left.
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return days.select("day", (100 * F.exp(F.coalesce(F.sum(F.log("growth")).over(before), F.lit(0.0)))).alias("index_value"), "n_coins", "n_new")


COINS_MOVING_TOGETHER_SQL = f"""
WITH closes AS (SELECT coin_id, CAST(polled_at AT TIME ZONE 'UTC' AS DATE) AS day, LAST(current_price ORDER BY polled_at, quote_id) AS price
                FROM quotes WHERE {_PRICED_SQL} GROUP BY ALL),
r AS (SELECT n.coin_id, n.day, n.price / p.price - 1 AS r FROM closes n JOIN closes p ON p.coin_id = n.coin_id AND p.day = n.day - 1),
pairs AS (SELECT a.coin_id, b.coin_id AS other_id, CORR(a.r, b.r) AS correlation, COUNT(*) AS n_days
          FROM r a JOIN r b ON a.day = b.day AND a.coin_id <> b.coin_id GROUP BY ALL
          HAVING COUNT(*) >= 10 AND MAX(a.r) - MIN(a.r) > 1e-12 AND MAX(b.r) - MIN(b.r) > 1e-12)
SELECT coin_id, CAST(ROW_NUMBER() OVER (PARTITION BY coin_id ORDER BY ROUND(correlation, 12) DESC, other_id) AS INTEGER) AS rank, other_id, correlation, n_days
FROM pairs QUALIFY rank <= 10
"""


def coins_moving_together(spark: SparkSession, data_dir: str, coins: int = 10) -> DataFrame:
    """For each coin, the coins whose daily returns follow its own most closely.

    Shows how well a portfolio is spread. A return needs a price on the day and on the
    day before; two coins are compared if they share ten days with returns.
    """
    ticks = quotes(spark, data_dir).where(_PRICED).withColumn("day", utc_day(F.col("polled_at")))
    closes = ticks.groupBy("coin_id", "day").agg(F.max_by("current_price", F.struct("polled_at", "quote_id")).alias("price"))
    before = F.lag(F.struct("day", "price")).over(Window.partitionBy("coin_id").orderBy("day"))
    returns = (closes.withColumn("before", before).where(F.col("before.day") == F.date_sub("day", 1))
               .select("coin_id", "day", (F.col("price") / F.col("before.price") - 1).alias("return")))
    return correlation.most_correlated(returns, "coin_id", "day", "return", k=coins).withColumnsRenamed({"key": "coin_id", "other": "other_id"})
