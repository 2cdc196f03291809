"""Distribution summaries and chart tables.

Each chart of the dashboard becomes the table of numbers it plots. Global statistics
(minimum, maximum, standard deviation) are scalar subqueries, computed once in one
merged aggregate and handed to every task; densities explode a fixed grid per value and sum per grid point, so the
partial aggregate before the shuffle holds one row per grid point per task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_SQRT_2PI = math.sqrt(2.0 * math.pi)


def chart_series(df: DataFrame, x: str, y: str, keep: Sequence[str] = ("partition", "offset"),
                 size: str | None = None, size_scale: float = 0.0001) -> DataFrame:
    """One point per row: ``x``, ``y`` and optionally ``size = size_col * size_scale``."""
    cols = [*keep, F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")]
    if size is not None:
        cols.append((F.col(size) * F.lit(size_scale)).alias("size"))
    return df.select(*cols)


def max_normalize(df: DataFrame, cols: dict[str, str], keep: Sequence[str] = ()) -> DataFrame:
    """Divide each column by its maximum over all rows; null where the maximum is 0.

    ``cols`` maps input columns to output names.
    """
    return df.select(*keep, *[F.try_divide(F.col(c), df.agg(F.max(c)).scalar()).alias(o) for c, o in cols.items()])


def row_shares(df: DataFrame, cols: dict[str, str], keep: Sequence[str] = ()) -> DataFrame:
    """Each column as a share of the row's sum of ``cols``; all null when the sum is 0."""
    total = None
    for c in cols:
        total = F.col(c) if total is None else total + F.col(c)
    return df.select(*keep, *[F.try_divide(F.col(c), total).alias(o) for c, o in cols.items()])


def histogram(df: DataFrame, col: str = "market_cap", bins: int = 20) -> DataFrame:
    """Counts in ``bins`` equal-width bins over the observed range, empty bins included.

    ``bin = min(floor((v - lo) * bins / (hi - lo)), bins - 1)``, so the last bin is closed;
    a constant column uses ``lo - 0.5 .. hi + 0.5``. No values give no rows.
    """
    vals = df.select(F.col(col).alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    raw = vals.agg(F.min("v").alias("_lo"), F.max("v").alias("_hi"), F.count(F.lit(1)).alias("_n"))
    rng = raw.select(
        F.when(F.col("_lo") == F.col("_hi"), F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("lo"),
        F.when(F.col("_lo") == F.col("_hi"), F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias("hi"),
        "_n")
    lo, hi, n = rng.select("lo").scalar(), rng.select("hi").scalar(), rng.select("_n").scalar()
    binned = vals.select(F.least(F.floor((F.col("v") - lo) * bins / (hi - lo)), F.lit(bins - 1)).cast("int").alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    edges = (df.sparkSession.range(bins).where(n > 0)
             .select(F.col("id").cast("int").alias("bin"), lo.alias("lo"), hi.alias("hi")))
    w = (F.col("hi") - F.col("lo")) / bins
    return (edges.join(counts, on="bin", how="left")
            .select("bin", (F.col("lo") + F.col("bin") * w).alias("lo_edge"),
                    (F.col("lo") + (F.col("bin") + 1) * w).alias("hi_edge"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


# exp(-z * z / 2) is exactly 0 in double precision beyond this many bandwidths.
_REACH = 39.0
# The values of a group are dealt to this many parts, so a hot group keeps many tasks busy.
_GROUP_PARTS = 32


def kde(df: DataFrame, col: str, by: Sequence[str] = (), grid: int = 200, cut: float = 3.0) -> DataFrame:
    """Gaussian kernel density on a grid, with Scott's bandwidth ``h = s * n^(-1/5)``.

    The grid has ``grid`` points from ``min - cut*h`` to ``max + cut*h``. Equal values are
    counted once with their multiplicity, and a value meets only the grid points that it
    contributes to. Groups with fewer than two values or no spread give no rows. Returns
    ``by..., i, x, density``.
    """
    rows = df.where(F.col(col).isNotNull() & ~F.isnan(col)).select(*by, F.col(col).alias("v"))
    vals = rows.groupBy(*by, "v").agg(F.count(F.lit(1)).alias("c"))
    # Spark's stddev_samp merges central moments, which stays accurate for large values.
    stats = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("_min"),
                                  F.max("v").alias("_max"), F.stddev_samp("v").alias("s"))
    stats = stats.where((F.col("n") >= 2) & (F.col("s") > 0))
    h = F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    stats = stats.withColumn("h", h).select(
        *by, "n", "h", (F.col("_min") - cut * F.col("h")).alias("lo"), (F.col("_max") + cut * F.col("h")).alias("hi"))
    if by:
        part = F.pmod(F.xxhash64("v"), F.lit(_GROUP_PARTS)).cast("int")
        parts = stats.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(_GROUP_PARTS - 1))))
        joined = vals.withColumn("_part", part).join(parts, on=[*by, "_part"])
    else:
        joined = vals.select("v", "c", *[stats.select(c).scalar().alias(c) for c in ("n", "h", "lo", "hi")])
        joined = joined.where(F.col("n").isNotNull())
    step = (F.col("hi") - F.col("lo")) / (grid - 1)
    x = F.col("lo") + F.col("i") * (F.col("hi") - F.col("lo")) / (grid - 1)
    z = (x - F.col("v")) / F.col("h")
    nearest = F.floor((F.col("v") - F.col("lo") - _REACH * F.col("h")) / step)
    furthest = F.ceil((F.col("v") - F.col("lo") + _REACH * F.col("h")) / step)
    reached = F.sequence(F.greatest(F.lit(0), nearest).cast("int"), F.least(F.lit(grid - 1), furthest).cast("int"))
    terms = (joined.select(*by, "v", "c", "h", "lo", "hi", F.explode(reached).alias("i"))
             .select(*by, "i", (F.col("c") * F.exp(-0.5 * z * z)).alias("t")))
    sums = terms.groupBy(*by, "i").agg(F.sum("t").alias("t"))
    points = stats.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(grid - 1))))
    density = F.coalesce("t", F.lit(0.0)) / (F.col("n") * F.col("h") * F.lit(_SQRT_2PI))
    return points.join(sums, on=[*by, "i"], how="left").select(*by, "i", x.alias("x"), density.alias("density"))


# Value ranges per unit of log(1 + |v|): a range is about 0.1% wide.
_RANGES = 1024
_QUARTERS = ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))


def _ranges_with_quartiles(vals: DataFrame, by: Sequence[str], part: str) -> DataFrame:
    """Of the parts of each range ``by``, those that hold a wanted order statistic.

    ``vals`` has values ``v`` with counts ``c``, the group's size ``n`` and the number ``_start`` of the
    group's values below the range. Returns each part's ``_start``, ``_lo`` and ``_hi``.
    """
    parts = vals.groupBy(*by, part).agg(F.sum("c").alias("_n"), F.min("v").alias("_lo"), F.max("v").alias("_hi"),
                                        F.first("n").alias("n"), F.first("_start").alias("_start"))
    below = Window.partitionBy(*by).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_start", F.col("_start") + F.coalesce(F.sum("_n").over(below), F.lit(0)))
    wanted = F.lit(False)
    for p, _ in _QUARTERS:
        k = F.floor((F.col("n") - 1) * p)
        wanted = wanted | ((F.col("_start") <= k + 1) & (k < F.col("_start") + F.col("_n")))
    return parts.where(wanted).drop("_n")


def group_quartiles(df: DataFrame, by: str = "name", col: str = "total_volume") -> DataFrame:
    """Per group: ``n, min, q1, median, q3, max`` with quantiles interpolated at ``(n-1)p``.

    Equal values are counted once with their multiplicity. The value alone gives its
    range, of equal width on a log scale, and each range that holds a wanted order
    statistic is divided again by its own span, so that crowded values are told apart too.
    Only the parts with an order statistic are sorted.
    """
    v = F.col("v")
    # sign(v) * log(1 + |v|) increases with v.
    vals = (df.where(F.col(col).isNotNull() & ~F.isnan(col))
            .groupBy(by, F.col(col).alias("v")).agg(F.count(F.lit(1)).alias("c"))
            .withColumn("_b", F.floor(F.signum(v) * F.log1p(F.abs(v)) * _RANGES)))
    sizes = vals.groupBy(by).agg(F.sum("c").alias("n"), F.min("v").alias("min"), F.max("v").alias("max"))
    ranges = _ranges_with_quartiles(vals.join(sizes, by).withColumn("_start", F.lit(0)), [by], "_b")
    # Each value's place in the span of its range; a range of one value has no span.
    inside = vals.join(ranges, [by, "_b"]).withColumn("_s", F.floor(F.coalesce(F.try_divide(v - F.col("_lo"), F.col("_hi") - F.col("_lo")), F.lit(0.0)) * _RANGES))
    parts = _ranges_with_quartiles(inside, [by, "_b"], "_s").select(by, "_b", "_s", F.col("_start").alias("_before"))
    w = Window.partitionBy(by, "_b", "_s").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = inside.drop("n").join(parts, [by, "_b", "_s"]).withColumn("_cum", F.col("_before") + F.sum("c").over(w)).join(sizes, by)

    def order_stat(k):
        # The k-th smallest value (0-based): the first distinct value whose cumulative count passes k.
        return F.min(F.when(F.col("_cum") > k, F.col("v")))

    aggs = [F.first("n").alias("n"), F.first("min").alias("min"), F.first("max").alias("max")]
    for p, name in _QUARTERS:
        pos = (F.col("n") - 1) * p
        aggs.append(order_stat(F.floor(pos)).alias(f"_{name}_lo"))
        aggs.append(order_stat(F.floor(pos) + 1).alias(f"_{name}_hi"))
    g = ranked.groupBy(by).agg(*aggs)
    out = [by, F.col("n").cast("bigint"), "min"]
    for p, name in _QUARTERS:
        pos = (F.col("n") - 1) * p
        f = pos - F.floor(pos)
        lo, hi = F.col(f"_{name}_lo"), F.col(f"_{name}_hi")
        out.append(F.when(f == 0, lo).otherwise(lo + f * (F.coalesce(hi, lo) - lo)).alias(name))
    out.append("max")
    return g.select(*out)


def violin_density(df: DataFrame, by: str = "name", col: str = "total_volume", grid: int = 100,
                   cut: float = 2.0) -> DataFrame:
    """Per-group density (as :func:`kde`) plus ``width`` = density / the group's peak density."""
    # A group has no more than ``grid`` rows here.
    peak = F.max("density").over(Window.partitionBy(by))
    return kde(df, col, by=(by,), grid=grid, cut=cut).withColumn("width", F.col("density") / peak)


def radar_profile(df: DataFrame, metrics: Sequence[str], by: str = "market_cap", k: int = 5,
                  tie: Sequence[str] = (), keep: Sequence[str] = ()) -> DataFrame:
    """Radar table: the top ``k`` rows by ``by``, metrics divided by their maximum among those k.

    One row per ``(rank, vertex)``; vertex ``j`` < m is metric ``j`` at angle ``2*pi*j/m`` and
    vertex m repeats vertex 0 to close the outline.
    """
    from tickflow.operators.rank import top_k

    top = top_k(df, by=by, k=k, tie=tie, rank="rank")
    m = len(metrics)
    # The maxima are taken over the k rows left after the top-k, with a window over them.
    everything = Window.partitionBy()
    scaled = top.select("*", *[F.max(c).over(everything).alias(f"_max_{i}") for i, c in enumerate(metrics)]).select(
        "rank", *keep,
        F.array(*[F.struct(F.lit(c).alias("metric"), F.try_divide(F.col(c), F.col(f"_max_{i}")).alias("value"))
                  for i, c in enumerate(metrics)]).alias("_vals"))
    verts = scaled.select("rank", *keep, F.explode(F.sequence(F.lit(0), F.lit(m))).alias("vertex"), "_vals")
    j = F.col("vertex") % m
    return verts.select(
        "rank", F.col("vertex").cast("int"), *keep,
        F.element_at("_vals", j + 1)["metric"].alias("metric"),
        (F.lit(2.0 * math.pi) * j / m).alias("angle"),
        F.element_at("_vals", j + 1)["value"].alias("value"))
