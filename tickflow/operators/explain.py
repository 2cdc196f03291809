"""Exact interventional Shapley values of a tree-ensemble regression, as Spark joins.

A forest of binned trees is constant on the cells of a grid: along each feature, the
cells are the intervals between that feature's split thresholds (at most ``max_bins``
of them). So ``f(x_S, b_rest)`` depends only on the cells of ``x`` on ``S`` and of the
background row ``b`` elsewhere, and

    v_S(x) = mean over b in B of f(x_S, b_rest)

is a function of ``x``'s cells on ``S`` alone. For every coalition ``S`` that function is
tabulated once - the model is evaluated on one point per grid cell, and joined to the
background cells - giving tables of at most ``max_bins^|S|`` rows. Each explained row
then looks up its ``2^m`` coalition values by broadcast joins and combines them with
the Shapley weights ``|S|! (m-|S|-1)! / m!``. The result is exact for the model, and
the work per explained row is ``2^m`` lookups, however large the background.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.operators.model import assemble
from tickflow.session import ensure_checkpoint_dir

# Coalition tables grow as max_bins^m; beyond this many features use sampling instead.
MAX_FEATURES = 4
MAX_CELLS = 1_000_000


def cell_index(x: Column, thresholds: list[float]) -> Column:
    """Index of the grid cell of ``x``: the number of thresholds below it (``x <= t`` goes left)."""
    # A sum of comparisons (at most max_bins - 1 of them) stays a plain, code-generated
    # expression that the optimizer can move across joins.
    total = F.lit(0)
    for t in thresholds:
        total = total + (x > F.lit(float(t))).cast("int")
    return total.cast("int")


def _representative(thresholds: list[float]) -> list[float]:
    # A point inside each cell: the cell's upper threshold, or one past the last threshold.
    if not thresholds:
        return [0.0]
    last = thresholds[-1]
    return list(thresholds) + [last + max(1.0, abs(last))]


def _cells(df: DataFrame, features: Sequence[str], thresholds: list[list[float]]) -> list[Column]:
    return [cell_index(F.col(f), ts).alias(f"_c{i}") for i, (f, ts) in enumerate(zip(features, thresholds))]


def grid_values(spark: SparkSession, model: RandomForestRegressionModel, features: Sequence[str],
                thresholds: list[list[float]]) -> DataFrame:
    """The model's prediction on one point of every grid cell: ``_c0.._c{m-1}, _f``."""
    sizes = [len(ts) + 1 for ts in thresholds]
    reps = [_representative(ts) for ts in thresholds]
    total = math.prod(sizes)
    g = spark.range(total)
    stride = 1
    cols = []
    for i, n in enumerate(sizes):
        cols.append(((F.col("id") / F.lit(stride)).cast("long") % F.lit(n)).cast("int").alias(f"_c{i}"))
        stride *= n
    g = g.select(*cols)
    for i, f in enumerate(features):
        g = g.withColumn(f, F.element_at(F.array(*[F.lit(float(v)) for v in reps[i]]), F.col(f"_c{i}") + 1))
    scored = model.transform(assemble(g, features, model.getFeaturesCol()))
    return scored.select(*[f"_c{i}" for i in range(len(features))], F.col(model.getPredictionCol()).alias("_f"))


def coalition_tables(grid: DataFrame, background_cells: DataFrame, m: int) -> dict[tuple[int, ...], DataFrame]:
    """``v_S`` tables keyed by the cells on ``S``, for every non-empty proper coalition ``S``."""
    n_b = background_cells.agg(F.sum("_n")).first()[0]
    out = {}
    for size in range(1, m):
        for S in combinations(range(m), size):
            rest = [f"_c{i}" for i in range(m) if i not in S]
            bg = background_cells.groupBy(*rest).agg(F.sum("_n").alias("_w"))
            t = (grid.join(bg, on=rest).groupBy(*[f"_c{i}" for i in S])
                 .agg((F.sum(F.col("_f") * F.col("_w")) / F.lit(float(n_b))).alias("_v")))
            out[S] = t
    return out


def shapley_values(spark: SparkSession, model: RandomForestRegressionModel, rows: DataFrame,
                   background: DataFrame, features: Sequence[str], thresholds: list[list[float]],
                   key: str = "quote_id") -> DataFrame:
    """Exact interventional Shapley values of ``model`` for ``rows`` against ``background``.

    Returns one row per (row, feature): ``key, feature, value, phi, base, prediction``,
    where ``base = v(empty)`` and ``base + sum(phi) = v(all) = prediction``.
    """
    m = len(features)
    if m > MAX_FEATURES:
        raise ValueError(f"exact Shapley tables support at most {MAX_FEATURES} features, got {m}")
    cells = math.prod(len(t) + 1 for t in thresholds)
    if cells > MAX_CELLS:
        raise ValueError(f"the forest splits its features into {cells} cells; tables of up to {MAX_CELLS} are broadcast")
    # The grid feeds every coalition table, so it is evaluated once and its lineage cut.
    ensure_checkpoint_dir(spark)
    grid = grid_values(spark, model, features, thresholds).checkpoint()
    bcells = (background.select(*_cells(background, features, thresholds))
              .groupBy(*[f"_c{i}" for i in range(m)]).agg(F.count(F.lit(1)).alias("_n")))
    base = bcells.join(grid, on=[f"_c{i}" for i in range(m)]).agg(
        (F.sum(F.col("_f") * F.col("_n")) / F.sum("_n")).alias("b")).first()["b"]
    tables = coalition_tables(grid, bcells, m)

    x = rows.select(key, *features, *_cells(rows, features, thresholds))
    x = model.transform(assemble(x, features, model.getFeaturesCol())).withColumnRenamed(
        model.getPredictionCol(), "prediction").drop(model.getFeaturesCol())
    full = tuple(range(m))
    # Every table is bounded by max_bins^|S| rows, so each lookup is a broadcast join.
    x = x.join(F.broadcast(grid.withColumnRenamed("_f", "_v_full")), on=[f"_c{i}" for i in full])
    vcol = {(): F.lit(float(base)), full: F.col("_v_full")}
    for S, t in tables.items():
        name = "_v_" + "_".join(map(str, S))
        x = x.join(F.broadcast(t.withColumnRenamed("_v", name)), on=[f"_c{i}" for i in S])
        vcol[S] = F.col(name)

    fact = math.factorial
    phis = []
    for i in range(m):
        terms = []
        for size in range(0, m):
            for S in combinations([j for j in range(m) if j != i], size):
                w = fact(size) * fact(m - size - 1) / fact(m)
                with_i = tuple(sorted(S + (i,)))
                terms.append(F.lit(w) * (vcol[with_i] - vcol[S]))
        phi = terms[0]
        for t in terms[1:]:
            phi = phi + t
        if not thresholds[i]:
            phi = F.lit(0.0)  # no tree looks at this feature
        phis.append(F.struct(F.lit(features[i]).alias("feature"), F.col(features[i]).cast("double").alias("value"),
                             phi.alias("phi")))
    long = x.select(key, "prediction", F.explode(F.array(*phis)).alias("_p"))
    return long.select(key, "_p.feature", "_p.value", "_p.phi", F.lit(float(base)).alias("base"), "prediction")


def shap_importance(shap: DataFrame) -> DataFrame:
    """Mean absolute Shapley value per feature, ranked (1 = largest; ties by feature name)."""
    imp = shap.groupBy("feature").agg(F.avg(F.abs("phi")).alias("mean_abs_phi"))
    # One row per feature: the ranking window is over m rows.
    w = Window.orderBy(F.col("mean_abs_phi").desc(), F.col("feature").asc())
    return imp.withColumn("rank", F.row_number().over(w).cast("int"))


def explain_rows(shap: DataFrame, key: str = "quote_id") -> DataFrame:
    """Force-plot walk per row: features by |phi| descending, each step from start to end.

    ``start`` of step 1 is the base value; each step adds its feature's phi, and the last
    step ends at the prediction (up to rounding).
    """
    order = [F.abs("phi").desc(), F.col("feature").asc()]
    w = Window.partitionBy(key).orderBy(*order)
    before = F.coalesce(F.sum("phi").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    return (shap.withColumn("step", F.row_number().over(w).cast("int"))
            .withColumn("start", F.col("base") + before)
            .withColumn("end", F.col("start") + F.col("phi"))
            .select(key, "feature", "value", "phi", "step", "start", "end", "base", "prediction"))
