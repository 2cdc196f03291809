"""Keyed totals and counts.

Grouped aggregations run as a partial (map-side) aggregate followed by one shuffle of
the partial results, so a hot key costs no more shuffle volume than a cold one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_by_key(df: DataFrame, key: str | Sequence[str] = "name", value: str = "market_cap",
               total: str = "total", count: str | None = None) -> DataFrame:
    """Floating-point sum of ``value`` per key; nulls are skipped, an all-null group gives null.

    A null key is a group of its own. With ``count`` the number of rows of the group is
    added under that name.
    """
    keys = [key] if isinstance(key, str) else list(key)
    aggs = [F.sum(value).alias(total)]
    if count:
        aggs.append(F.count(F.lit(1)).alias(count))
    return df.groupBy(*keys).agg(*aggs)


def record_counts(df: DataFrame, by: Sequence[str] = (), name: str = "n_records") -> DataFrame:
    """Number of records, overall or per group."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias(name))


def with_share(counts: DataFrame, count_col: str, share: str = "share") -> DataFrame:
    """Add each group's share of the overall count.

    The overall count is a scalar subquery, computed once and handed to every task,
    which avoids an unpartitioned window.
    """
    total = counts.agg(F.sum(count_col)).scalar()
    return counts.withColumn(share, F.col(count_col) / total)


def fill_days(counts: DataFrame, day: str = "day", zero_cols: Sequence[str] = ()) -> DataFrame:
    """Add a zero row for every missing day between the first and the last day present.

    The day range comes from a one-row aggregate; the days of that range form a small
    table (one row per day) joined to the counts.
    """
    bounds = counts.agg(F.min(day).alias("_lo"), F.max(day).alias("_hi"))
    days = bounds.where(F.col("_lo").isNotNull()).select(F.explode(F.sequence("_lo", "_hi")).alias(day))
    out = days.join(counts, on=day, how="left")
    return out.fillna(0, subset=list(zero_cols))
