"""Jobs over the typed archive ``quotes``: totals, counts, rankings, exports and samples.

Each public job takes ``(spark, data_dir)`` where ``data_dir`` holds ``quotes.parquet``.
The ``*_SQL`` constants state the same results in SQL over a view named ``quotes``; the
tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickflow.functions.hashing import row_hash
from tickflow.functions.timefn import utc_day
from tickflow.operators import aggregate, rank, records, sample
from tickflow.operators.noise import laplace_noise
from tickflow.session import fresh_dir
from tickflow.sources import files
from tickflow.sources.tables import read_table

QUOTES_SCHEMA = (
    "quote_id BIGINT, polled_at TIMESTAMP, coin_id STRING, symbol STRING, name STRING, current_price DOUBLE, "
    "market_cap DOUBLE, market_cap_rank INT, fully_diluted_valuation DOUBLE, total_volume DOUBLE, "
    "high_24h DOUBLE, low_24h DOUBLE, price_change_24h DOUBLE, price_change_percentage_24h DOUBLE, "
    "market_cap_change_24h DOUBLE, market_cap_change_percentage_24h DOUBLE, circulating_supply DOUBLE, "
    "total_supply DOUBLE, max_supply DOUBLE, ath DOUBLE, ath_date TIMESTAMP, atl DOUBLE, atl_date TIMESTAMP, "
    "roi STRUCT<times: DOUBLE, currency: STRING, percentage DOUBLE>, last_updated TIMESTAMP"
)

REGRESSION_FEATURES = ("total_volume", "current_price", "price_change_24h")
REGRESSION_LABEL = "market_cap"


def quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quotes")


# --- totals -----------------------------------------------------------------------------

MARKET_CAP_TOTALS_BY_NAME_SQL = """
SELECT name, SUM(market_cap) AS total FROM quotes GROUP BY name
"""


def market_cap_totals_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total market cap per exact coin name over every archived tick, repeats included."""
    return aggregate.sum_by_key(quotes(spark, data_dir), key="name", value="market_cap")


MARKET_CAP_TOTALS_BY_DAY_NAME_SQL = """
SELECT CAST(polled_at AT TIME ZONE 'UTC' AS DATE) AS day, name,
       SUM(market_cap) AS total, COUNT(*) AS n_rows
FROM quotes GROUP BY 1, 2
"""


def market_cap_totals_by_day_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total market cap and row count per UTC day and exact coin name."""
    q = quotes(spark, data_dir).withColumn("day", utc_day(F.col("polled_at")))
    return aggregate.sum_by_key(q, key=("day", "name"), value="market_cap", count="n_rows")


QUOTES_PER_DAY_SQL = """
WITH q AS (SELECT CAST(polled_at AT TIME ZONE 'UTC' AS DATE) AS day, * FROM quotes),
c AS (
  SELECT day, COUNT(*) AS n_rows,
         COUNT(*) FILTER (WHERE current_price IS NOT NULL AND NOT isnan(current_price)
                          AND market_cap IS NOT NULL AND NOT isnan(market_cap)
                          AND total_volume IS NOT NULL AND NOT isnan(total_volume)
                          AND price_change_24h IS NOT NULL AND NOT isnan(price_change_24h)) AS n_complete,
         COUNT(DISTINCT coin_id) AS n_coins
  FROM q GROUP BY day),
d AS (SELECT CAST(unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day FROM c)
SELECT d.day, COALESCE(n_rows, 0) AS n_rows, COALESCE(n_complete, 0) AS n_complete,
       COALESCE(n_coins, 0) AS n_coins
FROM d LEFT JOIN c USING (day)
"""


def _complete(cols):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return cond


def quotes_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks per UTC day from the first to the last day, gap days as zeros.

    Also counts complete ticks (all four metrics present) and distinct coins per day.
    """
    q = quotes(spark, data_dir).select(
        utc_day(F.col("polled_at")).alias("day"), "coin_id",
        _complete(("current_price", "market_cap", "total_volume", "price_change_24h")).alias("_complete"))
    counts = q.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("_complete")).alias("n_complete"),
        F.countDistinct("coin_id").alias("n_coins"))
    filled = aggregate.fill_days(counts, "day", ("n_rows", "n_complete", "n_coins"))
    return filled.select("day", *[F.col(c).cast("bigint") for c in ("n_rows", "n_complete", "n_coins")])


# --- rankings ---------------------------------------------------------------------------

TOP_K_ROWS_BY_CAP_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY market_cap DESC, quote_id) AS INTEGER) AS rank,
       quote_id, coin_id, name, market_cap
FROM quotes WHERE market_cap IS NOT NULL AND NOT isnan(market_cap)
ORDER BY market_cap DESC, quote_id LIMIT 5
"""


def top_k_rows_by_cap(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k largest ticks by market cap, as rows: one coin may fill every place."""
    top = rank.top_k(quotes(spark, data_dir).select("quote_id", "coin_id", "name", "market_cap"),
                     by="market_cap", k=k, tie=("quote_id",))
    return top.select("rank", "quote_id", "coin_id", "name", "market_cap")


DAILY_TOP10_COINS_SQL = """
WITH d AS (
  SELECT CAST(polled_at AT TIME ZONE 'UTC' AS DATE) AS day, coin_id, MAX(market_cap) AS market_cap
  FROM quotes WHERE coin_id IS NOT NULL AND market_cap IS NOT NULL AND NOT isnan(market_cap)
  GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY day ORDER BY market_cap DESC, coin_id) AS rank FROM d)
SELECT day, CAST(rank AS INTEGER) AS rank, coin_id, market_cap FROM r WHERE rank <= 10
"""


def daily_top10_coins(spark: SparkSession, data_dir: str, per_page: int = 10) -> DataFrame:
    """The API's first page rebuilt per UTC day: the ten coins with the largest cap seen that day."""
    q = quotes(spark, data_dir).where(
        F.col("coin_id").isNotNull() & F.col("market_cap").isNotNull() & ~F.isnan("market_cap"))
    day_caps = (q.groupBy(utc_day(F.col("polled_at")).alias("day"), "coin_id")
                .agg(F.max("market_cap").alias("market_cap")))
    page = rank.ranked_page(day_caps, snapshot=("day",), by="market_cap", per_page=per_page, tie=("coin_id",))
    return page.select("day", "rank", "coin_id", "market_cap")


LATEST_QUOTE_PER_COIN_SQL = """
WITH r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY coin_id ORDER BY polled_at DESC, quote_id DESC) AS rn
           FROM quotes WHERE coin_id IS NOT NULL)
SELECT coin_id, quote_id, polled_at, name, current_price, market_cap, total_volume, price_change_24h
FROM r WHERE rn = 1
"""

LATEST_COLUMNS = ("quote_id", "polled_at", "name", "current_price", "market_cap", "total_volume", "price_change_24h")


def latest_quote_per_coin(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current state of every coin: its tick with the latest poll time (ties: the later arrival).

    One ``max_by`` per coin keeps a single candidate row per coin in each task's partial
    aggregate, so a hot coin costs no more shuffle than a cold one.
    """
    q = quotes(spark, data_dir).where(F.col("coin_id").isNotNull())
    latest = q.groupBy("coin_id").agg(
        F.max_by(F.struct(*LATEST_COLUMNS), F.struct("polled_at", "quote_id")).alias("_t"))
    return latest.select("coin_id", *[F.col(f"_t.{c}").alias(c) for c in LATEST_COLUMNS])


# --- row selections ---------------------------------------------------------------------

COMPLETE_LSH_FEATURES_SQL = """
SELECT quote_id, market_cap, total_volume FROM quotes
WHERE market_cap IS NOT NULL AND NOT isnan(market_cap) AND total_volume IS NOT NULL AND NOT isnan(total_volume)
"""


def complete_lsh_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two similarity features of every tick that has both."""
    return records.select_complete(quotes(spark, data_dir), ("market_cap", "total_volume"), keep=("quote_id",))


REGRESSION_ROWS_SQL = """
SELECT quote_id, total_volume, current_price, price_change_24h, market_cap FROM quotes
WHERE market_cap IS NOT NULL AND NOT isnan(market_cap) AND total_volume IS NOT NULL AND NOT isnan(total_volume)
  AND current_price IS NOT NULL AND NOT isnan(current_price)
  AND price_change_24h IS NOT NULL AND NOT isnan(price_change_24h)
"""


def regression_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks usable for the market-cap regression: label and three features all present."""
    return records.select_complete(quotes(spark, data_dir), (*REGRESSION_FEATURES, REGRESSION_LABEL),
                                   keep=("quote_id",))


REDELIVERED_QUOTE_ROWS_SQL = """
WITH g AS (
  SELECT *, MIN(quote_id) OVER (PARTITION BY polled_at, coin_id, symbol, name, current_price, market_cap,
      market_cap_rank, fully_diluted_valuation, total_volume, high_24h, low_24h, price_change_24h,
      price_change_percentage_24h, market_cap_change_24h, market_cap_change_percentage_24h,
      circulating_supply, total_supply, max_supply, ath, ath_date, atl, atl_date, roi, last_updated)
      AS first_quote_id
  FROM quotes)
SELECT quote_id, first_quote_id FROM g WHERE quote_id > first_quote_id
"""


def later_copies(ticks: DataFrame) -> DataFrame:
    """``quote_id, first_quote_id`` of rows equal to one with a smaller id in every other column.

    Rows are compared by a 128-bit hash, so only hashes and ids are shuffled, never the
    columns. Hashes of a single row drop out before the join.
    """
    others = StructType([f for f in ticks.schema if f.name != "quote_id"])
    hashed = ticks.select("quote_id", row_hash(others).alias("row"))
    firsts = hashed.groupBy("row").agg(F.min("quote_id").alias("first_quote_id"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return hashed.join(firsts, "row").where("quote_id > first_quote_id").select("quote_id", "first_quote_id")


def redelivered_quote_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-delivered ticks: rows equal to an earlier row in every column but ``quote_id``."""
    return later_copies(quotes(spark, data_dir))


# --- exports and processed copies --------------------------------------------------------

EXPORT_QUOTES_JSON_SQL = "SELECT * FROM quotes"


def export_quotes_json_to(df: DataFrame, root: str) -> tuple[str | None, int]:
    """Write quotes as JSON with null fields kept; an empty input writes nothing."""
    return files.write_json_version(df, root, keep_nulls=True)


def export_quotes_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the typed archive as JSON and read the export back with the quotes schema."""
    root = fresh_dir(spark, "quotes-export")
    export_quotes_json_to(quotes(spark, data_dir), root)
    return files.read_json_version(spark, root, QUOTES_SCHEMA)


def laplace_noised_archive(spark: SparkSession, data_dir: str, epsilon: float = 1.0, sensitivity: float = 1.0,
                           seed: int | None = None) -> DataFrame:
    """Add Laplace(0, sensitivity/epsilon) noise to every market cap and write the processed copy.

    The full noised dataset is written as JSON to a processed folder and read back;
    every column except ``market_cap`` is unchanged and null caps stay null.
    """
    noised = laplace_noise(quotes(spark, data_dir), "market_cap", epsilon, sensitivity,
                           row_key=("quote_id",), seed=seed)
    root = fresh_dir(spark, "processed-laplace")
    files.write_json_version(noised, root, keep_nulls=True)
    back = files.read_json_version(spark, root, QUOTES_SCHEMA)
    return back.select("quote_id", "coin_id", "name", "polled_at", "market_cap")


def reservoir_sample_quotes(spark: SparkSession, data_dir: str, k: int = 10, seed: int | None = None) -> DataFrame:
    """A uniform sample of exactly k archived ticks without replacement (unseeded by default)."""
    s = sample.reservoir_sample(quotes(spark, data_dir).select("quote_id", "coin_id", "name", "market_cap"),
                                k=k, row_key="quote_id", seed=seed)
    return s



# --- daily tables ------------------------------------------------------------------------

DAILY_PRICE_BARS_SQL = """
SELECT coin_id, CAST(polled_at AT TIME ZONE 'UTC' AS DATE) AS day,
       FIRST(current_price ORDER BY polled_at, quote_id) AS open, MAX(current_price) AS high, MIN(current_price) AS low,
       LAST(current_price ORDER BY polled_at, quote_id) AS close, LAST(total_volume ORDER BY polled_at, quote_id) AS volume,
       COUNT(*) AS n_ticks
FROM quotes WHERE coin_id IS NOT NULL AND current_price IS NOT NULL AND NOT isnan(current_price)
GROUP BY ALL
"""


def daily_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open, high, low and close price of each coin and UTC day, with the closing tick's volume.

    All columns come from one aggregation, which runs inside the map tasks first.
    """
    at = F.struct("polled_at", "quote_id")
    return (quotes(spark, data_dir).where("coin_id is not null and current_price is not null and not isnan(current_price)")
            .groupBy("coin_id", utc_day(F.col("polled_at")).alias("day"))
            .agg(F.min_by("current_price", at).alias("open"), F.max("current_price").alias("high"),
                 F.min("current_price").alias("low"), F.max_by("current_price", at).alias("close"),
                 F.max_by("total_volume", at).alias("volume"), F.count(F.lit(1)).alias("n_ticks")))


MARKET_SIZE_BY_DAY_SQL = """
WITH q AS (SELECT coin_id, quote_id, polled_at, market_cap, CAST(polled_at AT TIME ZONE 'UTC' AS DATE) AS day FROM quotes
           WHERE coin_id IS NOT NULL AND market_cap > 0 AND NOT isnan(market_cap)),
days AS (SELECT CAST(unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day FROM q),
known AS (SELECT days.day, coin_id, LAST(market_cap ORDER BY polled_at, quote_id) AS cap
          FROM days JOIN q ON q.day <= days.day GROUP BY days.day, coin_id)
SELECT day, COUNT(*) AS n_coins, SUM(cap) AS total_cap, FIRST(coin_id ORDER BY cap DESC, coin_id) AS leader,
       MAX(cap) / SUM(cap) AS leader_share
FROM known GROUP BY day
"""


def market_size_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of coins, their total market cap and the leader's share at the end of each UTC day.

    A coin counts with its latest known cap until a later day brings a new one, so the
    rows to add up are one per coin and day, however often a coin is polled.
    """
    known = quotes(spark, data_dir).where("coin_id is not null and market_cap > 0 and not isnan(market_cap)")
    daily = (known.groupBy("coin_id", utc_day(F.col("polled_at")).alias("day"))
             .agg(F.max_by("market_cap", F.struct("polled_at", "quote_id")).alias("cap")))
    last_day = known.agg(F.max(utc_day(F.col("polled_at")))).scalar()
    next_day = F.lead("day").over(Window.partitionBy("coin_id").orderBy("day"))
    carried = (daily.select("coin_id", "cap", "day", F.coalesce(F.date_sub(next_day, 1), last_day).alias("until"))
               .select("coin_id", "cap", F.explode(F.sequence("day", "until")).alias("day")))
    total = carried.groupBy("day").agg(F.count(F.lit(1)).alias("n_coins"), F.sum("cap").alias("total_cap"),
                                       F.min(F.struct((-F.col("cap")).alias("minus"), "coin_id")).alias("_top"))
    return total.select("day", "n_coins", "total_cap", F.col("_top.coin_id").alias("leader"),
                        (-F.col("_top.minus") / F.col("total_cap")).alias("leader_share"))
