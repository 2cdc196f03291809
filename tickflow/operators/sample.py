"""Fixed-size uniform samples and exact seeded train/test splits.

Both rank rows by a seeded hash of their key (``tickflow.functions.hashing``), so a
result depends only on the seed and the data, never on partitioning, and a task rerun
after an executor loss draws the same values.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.hashing import fresh_seed, hash_bits52

# The 52-bit hashes are cut into 2 ** 16 buckets, and the bucket of the cut into as many again.
_LEVEL_BITS = 16
_LEVELS = 2


def reservoir_sample(df: DataFrame, k: int = 10, row_key: str = "quote_id", seed: int | None = None) -> DataFrame:
    """Uniform sample of exactly ``min(k, n)`` rows without replacement.

    Every row gets a seeded random priority and the ``k`` smallest win: each task keeps
    its own ``k`` best (``TakeOrderedAndProject``), so only ``k`` rows per task move.
    ``seed=None`` draws a fresh secret seed.
    """
    seed = fresh_seed() if seed is None else seed
    pri = hash_bits52(seed, F.col(row_key))
    return df.withColumn("_pri", pri).orderBy("_pri", row_key).limit(k).drop("_pri")


def split_cut(df: DataFrame, test_size: float, row_key: str, seed: int) -> tuple[int, object] | None:
    """The ``ceil(test_size * n)``-th smallest ``(hash, row_key)`` pair of the ``n`` rows of ``df``.

    Counts rows per bucket of their hash, then per bucket inside the one that holds the
    cut, and ranks the rows of the last bucket: one in four billion. Only bucket counts
    reach the driver, at most 65,536 a level; the first level's also give ``n``.
    """
    data = df.select(F.col(row_key), hash_bits52(seed, F.col(row_key)).alias("_h"))
    lo, shift, need = 0, 52, None
    for _ in range(_LEVELS):
        shift -= _LEVEL_BITS
        width = 1 << (shift + _LEVEL_BITS)
        part = data.where((F.col("_h") >= lo) & (F.col("_h") < lo + width))
        counts = part.groupBy(F.shiftright("_h", shift).alias("_b")).count().orderBy("_b").collect()
        if need is None:
            need = math.ceil(test_size * sum(r["count"] for r in counts) - 1e-9)
            if need <= 0:
                return None
        total = 0
        for row in counts:
            if total + row["count"] >= need:
                bucket = row["_b"]
                break
            total += row["count"]
        need -= total
        lo = bucket << shift
    inside = data.where(F.shiftright("_h", shift) == bucket)
    ranked = inside.withColumn("_r", F.row_number().over(Window.orderBy("_h", row_key)))
    cut = ranked.where(F.col("_r") == need).select("_h", row_key).first()
    return cut["_h"], cut[row_key]


def train_test_split(df: DataFrame, test_size: float = 0.2, row_key: str = "quote_id", seed: int = 42,
                     exact: bool = True, out: str = "split") -> DataFrame:
    """Add ``split`` = 'test' or 'train': a seeded, disjoint split with ``ceil(test_size*n)`` test rows.

    With ``exact=False`` a row is test when its uniform is below ``test_size`` (no count
    pass, binomial test count).
    """
    h = hash_bits52(seed, F.col(row_key))
    if not exact:
        is_test = (h.cast("double") + 0.5) / F.lit(float(1 << 52)) < F.lit(test_size)
        return df.withColumn(out, F.when(is_test, "test").otherwise("train"))
    cut = split_cut(df, test_size, row_key, seed)
    if cut is None:
        return df.withColumn(out, F.lit("train"))
    ch, ck = cut
    is_test = (h < F.lit(ch)) | ((h == F.lit(ch)) & (F.col(row_key) <= F.lit(ck)))
    return df.withColumn(out, F.when(is_test, "test").otherwise("train"))
