"""Bloom-filter duplicate detection, membership probes and Flajolet-Martin counts.

The Bloom filter is partitioned: ``k`` slices of ``w`` bits, one hash per slice. A
sequential filter flags a row exactly when earlier rows have set all of its bits, so the
flags follow from first-seen positions without a sequential pass:

1. the first position of every key (a grouped ``min``),
2. the first position at which each bit is set (a grouped ``min`` over the keys' bits),
3. a key's first row is flagged when all of its bits were set before it; every later row
   of the key is flagged.

Every step is an aggregation over distinct keys or bits, which map-side combine keeps
small however hot a key is. Rows meet only the first rows that stay unflagged, on key and
position together, so the rows of a hot key spread over all tasks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions.hashing import bloom_bit, sha256_trailing_zeros


@dataclass(frozen=True)
class BloomShape:
    """Slices and bits per slice for a capacity and a target false-positive rate."""

    capacity: int = 10_000
    error_rate: float = 0.01

    @property
    def slices(self) -> int:
        return math.ceil(math.log2(1.0 / self.error_rate))

    @property
    def width(self) -> int:
        k = self.slices
        return math.ceil(self.capacity * abs(math.log(self.error_rate)) / (k * math.log(2) ** 2))

    @property
    def bits(self) -> int:
        return self.slices * self.width


def key_bits(df: DataFrame, key: str, shape: BloomShape) -> DataFrame:
    """Explode each row to the ``(slice, bit)`` positions of its key."""
    slices = F.sequence(F.lit(0), F.lit(shape.slices - 1))
    return (df.withColumn("slice", F.explode(slices))
            .withColumn("bit", bloom_bit(F.col("slice"), F.col(key), shape.width)))


def bloom_build(df: DataFrame, key: str = "coin_id", shape: BloomShape = BloomShape()) -> DataFrame:
    """The filter of all non-null keys of ``df``: its set ``(slice, bit)`` positions.

    At most ``shape.bits`` rows (95,851 for the defaults), whatever the input size.
    """
    keys = df.where(F.col(key).isNotNull()).select(key).distinct()
    return key_bits(keys, key, shape).select("slice", "bit").distinct()


def bloom_probe(df: DataFrame, bloom: DataFrame, key: str = "coin_id", shape: BloomShape = BloomShape(),
                out: str = "might_contain") -> DataFrame:
    """One row per distinct non-null key of ``df`` with ``might_contain``.

    True when all of the key's bits are set in ``bloom``; never false for a key that was
    added. ``bloom`` is bounded by ``shape.bits`` rows and is broadcast.
    """
    keys = df.where(F.col(key).isNotNull()).select(key).distinct()
    hits = key_bits(keys, key, shape).join(F.broadcast(bloom.withColumn("_set", F.lit(1))),
                                           on=["slice", "bit"], how="left")
    return hits.groupBy(key).agg((F.count("_set") == shape.slices).alias(out))


def first_occurrences(df: DataFrame, key: str = "coin_id", order: str = "quote_id",
                      shape: BloomShape = BloomShape(), prior: DataFrame | None = None) -> DataFrame:
    """One row per non-null key: its first ``order``, ``n_rows``, and ``in_filter``.

    ``in_filter`` tells whether the filter already reports the key at its first row.
    ``prior`` optionally holds bits set before this input (``slice, bit``), as kept by a
    stream between batches.
    """
    first = (df.where(F.col(key).isNotNull()).groupBy(key)
             .agg(F.min(order).alias("_first"), F.count(F.lit(1)).alias("n_rows")))
    bits = key_bits(first, key, shape)
    bit_first = bits.groupBy("slice", "bit").agg(F.min("_first").alias("_bit_first"))
    bits = bits.join(bit_first, on=["slice", "bit"])
    if prior is not None:
        # A bit set before this input counts as set before every row of it (null).
        bits = (bits.join(F.broadcast(prior.select("slice", "bit").withColumn("_prior", F.lit(True))),
                          on=["slice", "bit"], how="left")
                .withColumn("_bit_first", F.when(F.col("_prior").isNull(), F.col("_bit_first"))))
    # A bit that the key itself is the first to set has the key's own first position.
    own = F.coalesce(F.max(F.col("_bit_first") == F.col("_first")), F.lit(False))
    return bits.groupBy(key).agg(F.first("_first").alias(order), F.first("n_rows").alias("n_rows"), (~own).alias("in_filter"))


def _flag_all_but(rows: DataFrame, unflagged: DataFrame, key: str, order: str, out: str) -> DataFrame:
    found = rows.join(unflagged.select(key, order, F.lit(False).alias("_flag")), on=[key, order], how="left")
    return found.select(*rows.columns, F.coalesce("_flag", F.lit(True)).alias(out))


def bloom_duplicates(df: DataFrame, key: str = "coin_id", order: str = "quote_id",
                     shape: BloomShape = BloomShape(), out: str = "is_duplicate",
                     prior: DataFrame | None = None) -> DataFrame:
    """Flag, in ``order``, each row whose key the filter already reports as seen.

    Rows with a null key are dropped. A row whose key occurred earlier is always
    flagged; a first occurrence is flagged only when earlier keys, or ``prior``, set all
    its bits (see :func:`first_occurrences`).
    """
    firsts = first_occurrences(df, key, order, shape, prior)
    return _flag_all_but(df.where(F.col(key).isNotNull()), firsts.where(~F.col("in_filter")), key, order, out)


def seen_before(df: DataFrame, key: str = "coin_id", order: str = "quote_id", out: str = "is_repeat") -> DataFrame:
    """Exact flags: true when a row with a smaller ``order`` has the same non-null key."""
    rows = df.where(F.col(key).isNotNull())
    return _flag_all_but(rows, rows.groupBy(key).agg(F.min(order).alias(order)), key, order, out)


def fm_distinct(df: DataFrame, key: str = "coin_id", by: tuple[str, ...] = ()) -> DataFrame:
    """Flajolet-Martin estimate ``2^R``; R is the most trailing zero bits of SHA-256 of a key.

    One hash, no correction factor. Null keys are ignored; an input without keys gives
    ``max_zeros`` 0 and estimate 1 (grouped input gives no row for an empty group). The
    digest is computed per row and only the per-task maxima are shuffled.
    """
    tz = sha256_trailing_zeros(F.col(key))
    rows = df.where(F.col(key).isNotNull()).select(*by, tz.alias("_tz"))
    agg = rows.groupBy(*by).agg(F.coalesce(F.max("_tz"), F.lit(0)).alias("max_zeros"))
    return agg.select(*by, F.col("max_zeros").cast("int"),
                      F.expr("shiftleft(CAST(1 AS BIGINT), max_zeros)").alias("estimate"))
