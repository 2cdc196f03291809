"""As-of join: each row with the latest earlier row of another table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def join_latest_before(left: DataFrame, right: DataFrame, by: str, left_time: str, right_time: str, tie: str,
                       found: str = "latest", span_days: int = 1) -> DataFrame:
    """``left`` with ``found``: the latest row of ``right`` with the same ``by`` and an earlier time, as a struct.

    Of rows with equal times the one with the largest ``tie`` counts; null where there is
    none, as for a null ``by`` or time. Both tables are cut into spans of ``span_days``, so the rows of a
    frequent key are merged in many tasks; only the last row of each key and span is
    carried on to later spans.
    """
    span = lambda t: F.floor(F.unix_micros(t) / (86_400_000_000 * span_days))
    value = F.struct(*[F.col(c) for c in right.columns])
    usable = F.col(by).isNotNull() & F.col(left_time).isNotNull()
    events = right.where(F.col(by).isNotNull() & F.col(right_time).isNotNull()).select(
        F.col(by).alias("_by"), F.col(right_time).alias("_at"), F.lit(1).alias("_side"), F.col(tie).alias("_tie"), value.alias("_value"))
    rows = left.where(usable).select(F.col(by).alias("_by"), F.col(left_time).alias("_at"), F.lit(0).alias("_side"), F.struct("*").alias("_row"))
    both = events.unionByName(rows, allowMissingColumns=True).withColumn("_span", span("_at"))
    # Rows of the left table come before equally late ones of the right, which must not count.
    before = Window.partitionBy("_by", "_span").orderBy("_at", "_side", "_tie").rowsBetween(Window.unboundedPreceding, 0)
    merged = both.withColumn("_latest", F.last("_value", ignorenulls=True).over(before)).where("_side = 0")
    lasts = (both.groupBy("_by", "_span").agg(F.max(F.when(F.col("_side") == 1, F.struct("_at", "_tie", "_value")))["_value"].alias("_last")))
    earlier = Window.partitionBy("_by").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    carried = lasts.select("_by", "_span", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    joined = merged.join(carried, ["_by", "_span"]).select("_row.*", F.coalesce("_latest", "_carried").alias(found))
    return joined.unionByName(left.where(~usable), allowMissingColumns=True)


def running_best(df: DataFrame, by: str, order: tuple[str, ...], best: Column, name: str, span: Column) -> DataFrame:
    """``df`` with ``name``: the largest ``best`` of the key's rows so far, its own included.

    ``span`` increases with ``order`` and cuts long histories, as in :func:`join_latest_before`.
    """
    rows = df.withColumn("_span", span).withColumn("_best", best)
    tops = rows.groupBy(by, "_span").agg(F.max("_best").alias("_top"))
    earlier = Window.partitionBy(by).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    carried = tops.select(by, "_span", F.max("_top").over(earlier).alias("_carried"))
    so_far = Window.partitionBy(by, "_span").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("_so_far", F.max("_best").over(so_far)).join(carried, [by, "_span"])
            .withColumn(name, F.greatest("_so_far", "_carried")).drop("_span", "_best", "_so_far", "_carried"))
