"""Top-k rows, ranked pages per snapshot and positions in a global order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.session import fresh_dir


def _order(by: str, tie: Sequence[str]) -> list[Column]:
    return [F.col(by).desc()] + [F.col(c).asc() for c in tie]


def top_k(df: DataFrame, by: str = "market_cap", k: int = 5, tie: Sequence[str] = ("quote_id",),
          rank: str = "rank") -> DataFrame:
    """The ``k`` largest rows by ``by`` (rows, not groups); ties go to the smaller ``tie`` key.

    Rows with a null or NaN ``by`` take no place. The sort with a limit plans as
    ``TakeOrderedAndProject``: each task keeps its own k best rows and only those reach
    the final merge, so the cost does not grow with a hot key. ``rank`` runs 1..k.
    """
    best = df.where(F.col(by).isNotNull() & ~F.isnan(F.col(by))).orderBy(*_order(by, tie)).limit(k)
    # The window runs over the k rows left after the limit.
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*_order(by, tie))).cast("int"))


def ranked_page(df: DataFrame, snapshot: Sequence[str], by: str = "market_cap", per_page: int = 10,
                page: int = 1, tie: Sequence[str] = (), rank: str = "rank") -> DataFrame:
    """Ranks ``(page-1)*per_page+1 .. page*per_page`` of each snapshot by ``by`` descending.

    The filter on ``row_number`` plans as a ``WindowGroupLimit`` before the shuffle, so each
    task forwards at most ``page*per_page`` rows per snapshot.
    """
    w = Window.partitionBy(*snapshot).orderBy(*_order(by, tie))
    lo, hi = (page - 1) * per_page, page * per_page
    return (df.withColumn(rank, F.row_number().over(w).cast("int"))
            .where((F.col(rank) > lo) & (F.col(rank) <= hi)))


def ordered_position(df: DataFrame, order: Sequence[str], position: str = "position") -> DataFrame:
    """Add the 1-based position of each row in the global order of ``order`` (nulls first, no gaps).

    Rows are dealt to tasks by ranges of the whole order, which Spark cuts by sampled counts,
    so a moment that holds most rows is spread like any other. The sorted ranges are
    written once; a row's position is its place in its range behind all earlier ranges.
    """
    spark, path = df.sparkSession, fresh_dir(df.sparkSession, "ordered-rows")
    # The number holds the range in its upper bits and the place in it in the lower 33.
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    ranges.write.parquet(path)
    rows = spark.read.schema(ranges.schema).parquet(path).withColumn("_range", F.shiftright("_at", 33))
    counts = rows.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("_range", F.coalesce(before, F.lit(0)).alias("_start"))
    place = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    # One row per range, of which there are as many as shuffle partitions.
    return rows.join(F.broadcast(starts), "_range").withColumn(position, F.col("_start") + place + 1).drop("_range", "_at", "_start")
