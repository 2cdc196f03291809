"""Hash expressions: seeded uniforms, hashes of whole rows, SHA-256 trailing zeros, Bloom bit positions.

All are deterministic functions of their inputs, so results do not depend on how the
data is partitioned, and a recomputed task after an executor loss draws the same values.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# 2 ** 52: the uniform uses the first 13 hex digits (52 bits) of the digest.
_TWO_52 = 4503599627370496.0


def fresh_seed() -> int:
    """A secret random seed, for callers that ask for unseeded draws."""
    return secrets.randbits(62)


def _key_text(seed: int | str, cols: tuple[Column, ...]) -> Column:
    return F.concat_ws(":", F.lit(str(seed)), *[c.cast("string") for c in cols])


def hash_bits52(seed: int | str, *cols: Column) -> Column:
    """First 52 bits of ``sha256(seed ':' key)`` as a BIGINT in [0, 2^52)."""
    digest = F.sha2(_key_text(seed, cols), 256)
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("bigint")


def hash_uniform(seed: int | str, *cols: Column) -> Column:
    """Uniform in (0, 1), fixed by the seed and the row key: ``(bits52 + 0.5) / 2^52``."""
    return (hash_bits52(seed, *cols).cast("double") + F.lit(0.5)) / F.lit(_TWO_52)


def row_hash(schema: StructType) -> Column:
    """128-bit hash of a row with the fields of ``schema``, as a struct of two BIGINTs.

    Equal rows have equal hashes; nulls count as equal, as do both zeros. Among a million
    million different rows two share a hash with a chance of about 1 in 10^15.
    """
    def parts(fields: StructType, path: str) -> list[Column]:
        out = []
        for f in fields:
            column = F.col(f"{path}`{f.name}`")
            # Hash functions pass over nulls, so a flag tells where they are.
            out += [column.isNull(), *(parts(f.dataType, f"{path}`{f.name}`.") if isinstance(f.dataType, StructType) else [column])]
        return out
    values = parts(schema, "")
    return F.struct(F.xxhash64(F.lit(1), *values).alias("high"), F.xxhash64(F.lit(2), *values).alias("low"))


def _chunk_trailing_zeros(chunk: Column) -> Column:
    # Trailing zero bits of a non-zero BIGINT: popcount of (x & -x) - 1.
    return F.bit_count((chunk.bitwiseAND(-chunk)) - F.lit(1))


def sha256_trailing_zeros(key: Column) -> Column:
    """Trailing zero bits of SHA-256 of the UTF-8 key, the digest as a 256-bit integer.

    The 64 hex digits are read from the end in chunks of 15 digits (60 bits) and a last
    chunk of 4; a chunk is consulted only when all later ones are zero. A null key gives
    null.
    """
    digest = F.sha2(key, 256)

    def chunk(start: int, length: int) -> Column:
        return F.conv(F.substring(digest, start, length), 16, 10).cast("bigint")

    c0, c1, c2, c3, c4 = chunk(50, 15), chunk(35, 15), chunk(20, 15), chunk(5, 15), chunk(1, 4)
    return (
        F.when(c0 != 0, _chunk_trailing_zeros(c0))
        .when(c1 != 0, F.lit(60) + _chunk_trailing_zeros(c1))
        .when(c2 != 0, F.lit(120) + _chunk_trailing_zeros(c2))
        .when(c3 != 0, F.lit(180) + _chunk_trailing_zeros(c3))
        .when(c4 != 0, F.lit(240) + _chunk_trailing_zeros(c4))
        .otherwise(F.lit(256))
        .cast("int")
    )


def bloom_bit(slice_index: Column, key: Column, width: int) -> Column:
    """Bit of a key in one Bloom slice: first 15 hex digits of ``sha256(j ':' key)`` mod width."""
    digest = F.sha2(F.concat_ws(":", slice_index.cast("string"), key), 256)
    return F.pmod(F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint"), F.lit(width)).cast("int")
