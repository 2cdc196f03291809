"""Dashboard jobs: drain the topic, clean the ticks, and build the table behind each chart.

Clean rows are messages whose JSON value has a non-null ``name`` and four numeric
metrics (a JSON number, or a JSON string that, without surrounding white space, is a
finite decimal number). Re-sent copies stay. Each chart table is one operator of
:mod:`tickflow.operators.profile` over the clean rows.

The ``*_SQL`` constants state the same tables in DuckDB SQL over a ``messages`` view.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickflow.operators import profile, rank, records
from tickflow.plans.consumer import drained
from tickflow.session import fresh_dir
from tickflow.sources.topic import Topic

METRICS = ("current_price", "market_cap", "total_volume", "price_change_24h")

# Clean rows in SQL: the same rule as :func:`tickflow.operators.records.clean_metrics`.
NUMBER_SQL = """CASE
  WHEN json_type(j, '$.{f}') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
    THEN CAST(json_extract_string(j, '$.{f}') AS DOUBLE)
  WHEN json_type(j, '$.{f}') = 'VARCHAR'
       AND regexp_full_match(regexp_replace(json_extract_string(j, '$.{f}'), '^\\s+|\\s+$', '', 'g'),
                             '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
    THEN CAST(regexp_replace(json_extract_string(j, '$.{f}'), '^\\s+|\\s+$', '', 'g') AS DOUBLE)
END"""

CLEAN_SQL = f"""
WITH m AS (SELECT topic, partition, "offset", timestamp, CAST(decode(value) AS JSON) AS j FROM messages),
p AS (SELECT topic, partition, "offset", timestamp, json_extract_string(j, '$.name') AS name,
             {NUMBER_SQL.format(f='current_price')} AS current_price,
             {NUMBER_SQL.format(f='market_cap')} AS market_cap,
             {NUMBER_SQL.format(f='total_volume')} AS total_volume,
             {NUMBER_SQL.format(f='price_change_24h')} AS price_change_24h
      FROM m),
clean AS (SELECT * FROM p WHERE name IS NOT NULL
          AND isfinite(current_price) AND isfinite(market_cap)
          AND isfinite(total_volume) AND isfinite(price_change_24h))
"""


def clean_ticks(spark: SparkSession, data_dir: str, topic: Topic | None = None,
                clean: DataFrame | None = None) -> DataFrame:
    """Clean rows of the drained topic: topic, partition, offset, timestamp, name, four metrics.

    ``clean`` passes rows cleaned earlier, such as the table the dashboard job writes.
    """
    if clean is not None:
        return clean
    ticks = records.decode_ticks(drained(spark, data_dir, topic), failfast=True, exact_numbers=False)
    return records.clean_metrics(ticks, "name", METRICS, keep=("topic", "partition", "offset", "timestamp"))


CLEAN_DASHBOARD_METRICS_SQL = CLEAN_SQL + """
SELECT topic, partition, "offset", name, current_price, market_cap, total_volume, price_change_24h FROM clean
"""


def clean_dashboard_metrics(spark: SparkSession, data_dir: str, topic: Topic | None = None,
        clean: DataFrame | None = None) -> DataFrame:
    """Dashboard cleaning: ticks with a name and four numeric metrics, metrics as DOUBLE."""
    return clean_ticks(spark, data_dir, topic, clean).drop("timestamp")


SCATTER_CAP_VOLUME_SQL = CLEAN_SQL + """
SELECT partition, "offset", market_cap AS x, total_volume AS y FROM clean
"""


def scatter_cap_volume(spark: SparkSession, data_dir: str, topic: Topic | None = None,
        clean: DataFrame | None = None) -> DataFrame:
    """Chart 1: market cap against traded volume, one point per clean tick."""
    return profile.chart_series(clean_ticks(spark, data_dir, topic, clean), "market_cap", "total_volume")


HEATMAP_MAX_NORMALIZED_SQL = CLEAN_SQL + """
, mx AS (SELECT MAX(current_price) AS mp, MAX(market_cap) AS mc, MAX(total_volume) AS mv FROM clean)
SELECT partition, "offset", name, current_price / NULLIF(mp, 0) AS price_n,
       market_cap / NULLIF(mc, 0) AS cap_n, total_volume / NULLIF(mv, 0) AS vol_n
FROM clean, mx
"""


def heatmap_max_normalized(spark: SparkSession, data_dir: str, topic: Topic | None = None,
        clean: DataFrame | None = None) -> DataFrame:
    """Chart 2: price, cap and volume of each clean tick over that column's maximum."""
    return profile.max_normalize(
        clean_ticks(spark, data_dir, topic, clean),
        {"current_price": "price_n", "market_cap": "cap_n", "total_volume": "vol_n"},
        keep=("partition", "offset", "name"))


LINE_CAP_BY_NAME_SQL = CLEAN_SQL + """
SELECT ROW_NUMBER() OVER (ORDER BY timestamp, partition, "offset") AS position,
       partition, "offset", name, market_cap FROM clean
"""


def line_cap_by_name(spark: SparkSession, data_dir: str, topic: Topic | None = None,
        clean: DataFrame | None = None) -> DataFrame:
    """Chart 3: market cap by coin name, one point per clean tick in arrival order."""
    clean = clean_ticks(spark, data_dir, topic, clean).select("timestamp", "partition", "offset", "name", "market_cap")
    ranked = rank.ordered_position(clean, ("timestamp", "partition", "offset"), position="position")
    return ranked.select("position", "partition", "offset", "name", "market_cap")


BUBBLE_CAP_PRICE_SQL = CLEAN_SQL + """
SELECT partition, "offset", market_cap AS x, current_price AS y, total_volume * 0.0001 AS size FROM clean
"""


def bubble_cap_price(spark: SparkSession, data_dir: str, topic: Topic | None = None,
        clean: DataFrame | None = None) -> DataFrame:
    """Chart 4: market cap against price, bubble size = traded volume x 0.0001."""
    return profile.chart_series(clean_ticks(spark, data_dir, topic, clean), "market_cap", "current_price",
                                size="total_volume", size_scale=0.0001)


STACKED_ROW_SHARES_SQL = CLEAN_SQL + """
SELECT partition, "offset", name,
       current_price / NULLIF(current_price + market_cap + total_volume, 0) AS price_share,
       market_cap / NULLIF(current_price + market_cap + total_volume, 0) AS cap_share,
       total_volume / NULLIF(current_price + market_cap + total_volume, 0) AS vol_share
FROM clean
"""


def stacked_row_shares(spark: SparkSession, data_dir: str, topic: Topic | None = None,
        clean: DataFrame | None = None) -> DataFrame:
    """Chart 5: price, cap and volume of each clean tick as shares of their sum."""
    return profile.row_shares(
        clean_ticks(spark, data_dir, topic, clean),
        {"current_price": "price_share", "market_cap": "cap_share", "total_volume": "vol_share"},
        keep=("partition", "offset", "name"))


def _density_sql(col: str, grid: int, cut: float, by: str | None) -> str:
    """Kernel density on a grid in SQL, overall or per group ``by``."""
    key = f"{by}, " if by else ""
    group = f"GROUP BY {by}" if by else ""
    join = f"USING ({by})" if by else "ON TRUE"
    gkey = f"gr.{by} AS {by}, " if by else ""
    gby = f"gr.{by}, " if by else ""
    return CLEAN_SQL + f"""
, s AS (SELECT {key}COUNT(*) AS n, MIN({col}) AS mn, MAX({col}) AS mx, STDDEV_SAMP({col}) AS sd
        FROM clean {group}),
b AS (SELECT {key}n, sd * POW(n, -0.2) AS h, mn - {cut} * sd * POW(n, -0.2) AS lo,
             mx + {cut} * sd * POW(n, -0.2) AS hi FROM s WHERE n >= 2 AND sd > 0),
gr AS (SELECT b.*, CAST(i AS INTEGER) AS i, lo + i * (hi - lo) / {grid - 1} AS x FROM b, range({grid}) t(i)),
d AS (SELECT {gkey}gr.i AS i, gr.x AS x,
             SUM(EXP(-0.5 * POW((gr.x - clean.{col}) / gr.h, 2))) / (gr.n * gr.h * SQRT(2 * PI())) AS density
      FROM gr JOIN clean {join}
      GROUP BY {gby}gr.i, gr.x, gr.n, gr.h)
"""


PRICE_DENSITY_CURVE_SQL = _density_sql("current_price", 200, 3.0, None) + "SELECT i, x, density FROM d"


def price_density_curve(spark: SparkSession, data_dir: str, topic: Topic | None = None,
        clean: DataFrame | None = None) -> DataFrame:
    """Chart 6: Gaussian kernel density of current price on a 200-point grid."""
    return profile.kde(clean_ticks(spark, data_dir, topic, clean), "current_price", grid=200, cut=3.0)


MARKET_CAP_HISTOGRAM_SQL = CLEAN_SQL + """
, r AS (SELECT CASE WHEN MIN(market_cap) = MAX(market_cap) THEN MIN(market_cap) - 0.5 ELSE MIN(market_cap) END AS lo,
               CASE WHEN MIN(market_cap) = MAX(market_cap) THEN MAX(market_cap) + 0.5 ELSE MAX(market_cap) END AS hi,
               COUNT(*) AS n FROM clean),
bins AS (SELECT CAST(i AS INTEGER) AS bin, lo, hi FROM r, range(20) t(i) WHERE n > 0),
c AS (SELECT LEAST(CAST(FLOOR((market_cap - lo) * 20 / (hi - lo)) AS INTEGER), 19) AS bin, COUNT(*) AS cnt
      FROM clean, r GROUP BY 1)
SELECT bins.bin, lo + bins.bin * (hi - lo) / 20 AS lo_edge, lo + (bins.bin + 1) * (hi - lo) / 20 AS hi_edge,
       COALESCE(cnt, 0) AS count
FROM bins LEFT JOIN c USING (bin)
"""


def market_cap_histogram(spark: SparkSession, data_dir: str, topic: Topic | None = None,
        clean: DataFrame | None = None) -> DataFrame:
    """Chart 7: market-cap counts in 20 equal-width bins over the observed range."""
    return profile.histogram(clean_ticks(spark, data_dir, topic, clean), "market_cap", bins=20)


SCATTER_CHANGE_CAP_SQL = CLEAN_SQL + """
SELECT partition, "offset", market_cap AS x, price_change_24h AS y FROM clean
"""


def scatter_change_cap(spark: SparkSession, data_dir: str, topic: Topic | None = None,
        clean: DataFrame | None = None) -> DataFrame:
    """Chart 8: 24-hour price change against market cap, one point per clean tick."""
    return profile.chart_series(clean_ticks(spark, data_dir, topic, clean), "market_cap", "price_change_24h")


RADAR_TOP5_PROFILE_SQL = CLEAN_SQL + """
, t AS (SELECT *, ROW_NUMBER() OVER (ORDER BY market_cap DESC, timestamp, partition, "offset") AS rank
        FROM clean ORDER BY market_cap DESC, timestamp, partition, "offset" LIMIT 5),
mx AS (SELECT MAX(current_price) AS m0, MAX(market_cap) AS m1, MAX(total_volume) AS m2 FROM t),
v AS (SELECT CAST(v AS INTEGER) AS vertex FROM range(4) r(v))
SELECT CAST(rank AS INTEGER) AS rank, vertex, partition, "offset", name,
       CASE vertex % 3 WHEN 0 THEN 'current_price' WHEN 1 THEN 'market_cap' ELSE 'total_volume' END AS metric,
       2 * PI() * (vertex % 3) / 3 AS angle,
       CASE vertex % 3 WHEN 0 THEN current_price / NULLIF(m0, 0) WHEN 1 THEN market_cap / NULLIF(m1, 0)
            ELSE total_volume / NULLIF(m2, 0) END AS value
FROM t, mx, v
"""


def radar_top5_profile(spark: SparkSession, data_dir: str, topic: Topic | None = None,
        clean: DataFrame | None = None) -> DataFrame:
    """Chart 9: the five largest clean ticks, metrics scaled by their maximum among the five."""
    return profile.radar_profile(
        clean_ticks(spark, data_dir, topic, clean), ("current_price", "market_cap", "total_volume"),
        by="market_cap", k=5, tie=("timestamp", "partition", "offset"), keep=("partition", "offset", "name"))


VOLUME_QUARTILES_BY_NAME_SQL = CLEAN_SQL + """
SELECT name, COUNT(*) AS n, MIN(total_volume) AS min,
       quantile_cont(total_volume, 0.25) AS q1, quantile_cont(total_volume, 0.5) AS median,
       quantile_cont(total_volume, 0.75) AS q3, MAX(total_volume) AS max
FROM clean GROUP BY name
"""


def volume_quartiles_by_name(spark: SparkSession, data_dir: str, topic: Topic | None = None,
        clean: DataFrame | None = None) -> DataFrame:
    """Chart 10, inner lines: traded-volume quartiles per exact coin name."""
    return profile.group_quartiles(clean_ticks(spark, data_dir, topic, clean), by="name", col="total_volume")


VOLUME_VIOLIN_DENSITY_SQL = _density_sql("total_volume", 100, 2.0, "name") + """
SELECT name, i, x, density, density / MAX(density) OVER (PARTITION BY name) AS width FROM d
"""


def volume_violin_density(spark: SparkSession, data_dir: str, topic: Topic | None = None,
        clean: DataFrame | None = None) -> DataFrame:
    """Chart 10, outlines: traded-volume density per name, scaled so each peak width is 1."""
    return profile.violin_density(clean_ticks(spark, data_dir, topic, clean), by="name", col="total_volume")


CHARTS = {
    "scatter_cap_volume": scatter_cap_volume,
    "heatmap_max_normalized": heatmap_max_normalized,
    "line_cap_by_name": line_cap_by_name,
    "bubble_cap_price": bubble_cap_price,
    "stacked_row_shares": stacked_row_shares,
    "price_density_curve": price_density_curve,
    "market_cap_histogram": market_cap_histogram,
    "scatter_change_cap": scatter_change_cap,
    "radar_top5_profile": radar_top5_profile,
    "volume_quartiles_by_name": volume_quartiles_by_name,
    "volume_violin_density": volume_violin_density,
}


def _write_chart(spark: SparkSession, name: str, clean: DataFrame, path: str) -> tuple[str, str, int]:
    obs = Observation(name)
    job = CHARTS[name](spark, "", clean=clean)
    job.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("errorifexists").parquet(path)
    return name, path, int(obs.get["n"])


def dashboard_chart_tables(spark: SparkSession, data_dir: str, topic: Topic | None = None,
                           out_dir: str | None = None, parallel: int = 4) -> DataFrame:
    """The dashboard job: drain and clean once, then write the table behind every chart.

    The clean rows are written once as a Parquet table in the output folder and every
    chart reads that table, so the topic is drained and parsed a single time and a lost
    executor never forces a re-parse. Charts are written by ``parallel`` concurrent jobs
    and their row counts are observed during the writes. Returns one row per chart: its
    name, the folder written and its row count.
    """
    out = out_dir or fresh_dir(spark, "dashboard")
    clean_path = f"{out}/clean"
    clean_ticks(spark, data_dir, topic).write.mode("errorifexists").parquet(clean_path)
    clean = spark.read.parquet(clean_path)
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        rows = list(pool.map(lambda n: _write_chart(spark, n, clean, f"{out}/{n}"), CHARTS))
    return spark.createDataFrame(rows, "chart STRING, path STRING, n_rows BIGINT")
