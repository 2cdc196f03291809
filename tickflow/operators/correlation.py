"""Nearest series: the other keys whose daily values rise and fall with a key's own."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Keys on each side of a task: with ten years of days a block is a matrix of some 30 MB.
BLOCK_KEYS = 1000
# Differences below this are rounding; they neither make a series vary nor break a tie.
ROUNDING = 12


def _matrix(series: pd.DataFrame, days: np.ndarray) -> np.ndarray:
    """One row per series and one column per day, NaN where it has no value."""
    out = np.full((len(series), len(days)), np.nan)
    for row, at, values in zip(out, series.days, series["values"]):
        row[np.searchsorted(days, at)] = values
    return out


def correlations(one: np.ndarray, others: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Pearson correlation of ``one`` with each row of ``others``, and the number of days both have.

    NaN with fewer than ``least`` common days, or where either does not vary on them.
    """
    known = ~np.isnan(one)
    one, others = one[known], others[:, known]
    both = ~np.isnan(others)
    n = both.sum(axis=1)
    usable, centred = n >= max(least, 1), []
    for values in (np.broadcast_to(one, others.shape), others):
        high = np.max(values, axis=1, where=both, initial=-np.inf)
        low = np.min(values, axis=1, where=both, initial=np.inf)
        usable = usable & (high - low > 10.0 ** -ROUNDING * np.maximum(1, np.abs(high)))
        mean = np.sum(values, axis=1, where=both) / np.maximum(n, 1)
        centred.append(np.where(both, values - mean[:, None], 0))
    x, y = centred
    spread = np.sqrt((x * x).sum(axis=1)) * np.sqrt((y * y).sum(axis=1))
    found = np.divide((x * y).sum(axis=1), spread, out=np.full(len(n), np.nan), where=usable)
    return np.clip(found, -1, 1), n


def _nearest(left: pd.DataFrame, right: pd.DataFrame, k: int, least: int) -> Iterator[tuple]:
    right = right.sort_values("key", ignore_index=True)
    days = np.unique(np.concatenate([*left.days, *right.days]))
    others, names = _matrix(right, days), right.key.to_numpy()
    for key, series in zip(left.key, _matrix(left, days)):
        found, n = correlations(series, others, least)
        found[names == key] = np.nan
        # Stable, and NaN comes last: equal correlations stay in the order of their keys.
        for i in np.argsort(-found.round(ROUNDING), kind="stable")[:k]:
            if not np.isnan(found[i]):
                yield key, names[i], found[i], n[i]


def most_correlated(values: DataFrame, key: str, day: str, value: str, k: int = 10, least: int = 10) -> DataFrame:
    """``key, rank, other, correlation, n_days``: the ``k`` other keys that follow each key most closely.

    ``values`` has at most one row per key and day. Two keys are compared on the days both
    have, of which there must be ``least``; ties go to the smaller key. Keys are dealt into
    blocks and every block meets every other in a task of its own, which passes on only
    ``k`` rows per key.
    """
    series = (values.groupBy(F.col(key).alias("key")).agg(F.sort_array(F.collect_list(F.struct(F.unix_date(day).alias("day"), F.col(value).alias("value")))).alias("s"))
              .where(F.size("s") >= least).select("key", F.col("s.day").alias("days"), F.col("s.value").alias("values")))
    blocks = values.select(key).distinct().count() // BLOCK_KEYS + 1
    own, every = F.pmod(F.xxhash64("key"), F.lit(blocks)), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = series.select("*", own.cast("int").alias("a"), every.alias("b")).groupBy("a", "b")
    # Columns of their own: a grouped pair of tables must not share any.
    copies = [F.col(c).alias(c) for c in series.columns]
    right = series.select(*copies, own.cast("int").alias("b"), every.alias("a")).groupBy("a", "b")

    def compare(one: pd.DataFrame, other: pd.DataFrame) -> pd.DataFrame:
        found = _nearest(one, other, k, least) if len(one) and len(other) else ()
        return pd.DataFrame(found, columns=["key", "other", "correlation", "n_days"])

    near = left.cogroup(right).applyInPandas(compare, "key string, other string, correlation double, n_days long")
    best = Window.partitionBy("key").orderBy(F.round("correlation", ROUNDING).desc(), "other")
    return near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("key", "rank", "other", "correlation", "n_days")
