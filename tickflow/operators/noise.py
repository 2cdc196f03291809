"""Laplace noise on a numeric column.

The draw is the inverse CDF of Laplace(0, b) at a seeded hash uniform of the row key,
``x - b * sign(u - 1/2) * ln(1 - 2|u - 1/2|)``, so it is reproducible per row and stays
a plain projection (batch or streaming). The scale is ``sensitivity / epsilon``; anyone
who knows the seed can remove the noise, so it claims no privacy guarantee by itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions.hashing import fresh_seed, hash_uniform


def laplace(u: Column, scale: float) -> Column:
    """Laplace(0, scale) draw from a uniform ``u`` in (0, 1)."""
    d = u - F.lit(0.5)
    return -F.lit(scale) * F.signum(d) * F.log(F.lit(1.0) - F.lit(2.0) * F.abs(d))


def laplace_noise(df: DataFrame, col: str = "market_cap", epsilon: float = 1.0, sensitivity: float = 1.0,
                  row_key: Sequence[str] = ("quote_id",), seed: int | None = None) -> DataFrame:
    """Add independent Laplace(0, sensitivity/epsilon) noise to ``col``; nulls stay null."""
    if epsilon <= 0:
        raise ValueError("epsilon must be positive")
    seed = fresh_seed() if seed is None else seed
    u = hash_uniform(f"laplace:{seed}", *[F.col(c) for c in row_key])
    noised = F.col(col) + laplace(u, sensitivity / epsilon)
    return df.withColumn(col, noised.cast(df.schema[col].dataType))
