"""Intermediate tables and skew-safe lookups shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.session import fresh_dir

# A group is hot when it holds at least 1/HOT_PARTS of all rows, so there are at most
# HOT_PARTS hot groups however large the data is.
HOT_PARTS = 1000


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the cluster's shared folder and read back.

    Cuts the lineage: a lost executor costs only the tasks that read the files.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores put before it until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def with_results(df: DataFrame, results: Column, names: list[str]) -> DataFrame:
    """``df`` with the fields ``names`` of a struct; they replace columns of the same name."""
    held = spare_name(df, "_results")
    others = [c for c in df.columns if c.lower() not in names]
    return df.withColumn(held, results).select(*others, *[F.col(held)[n].alias(n) for n in names])


def attach_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """``rows`` with the columns of their group; ``groups`` has one row for each ``key``.

    ``size`` is the number of rows of a group. The few groups that hold a large share of
    all rows are broadcast (at most ``HOT_PARTS`` of them); their rows take no part in
    the shuffled join that serves the others, so no task receives a whole hot group.
    Rows without a group get nulls. ``groups`` is read several times: pass a table.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    values = [c for c in groups.columns if c != key]
    hot_name, cold_name, deal_name = (spare_name(rows, n) for n in ("_hot", "_cold", "_deal"))
    is_hot = F.col(size) * F.lit(HOT_PARTS) >= F.lit(total)
    hot = groups.where(is_hot).select(F.col(key), F.struct(*values).alias(hot_name))
    cold = groups.where(~is_hot).select(F.col(key), F.lit(0).cast("bigint").alias(deal_name), F.struct(*values).alias(cold_name))
    # Rows already served are dealt evenly by a number that meets no cold group.
    dealt = F.when(F.col(hot_name).isNull(), F.lit(0)).otherwise(F.lit(1) + F.abs(F.xxhash64(*rows.columns) % 1_000_003))
    joined = (rows.join(F.broadcast(hot), key, "left").withColumn(deal_name, dealt.cast("bigint"))
              .join(cold, [key, deal_name], "left"))
    found = F.coalesce(hot_name, cold_name)
    return joined.select(*[F.col(c) for c in rows.columns], *[found[c].alias(c) for c in values])


def balanced_sample(df: DataFrame, key: str, rows: int, least: int = 100) -> tuple[DataFrame, dict]:
    """All of ``df``, or a random sample of about ``rows`` rows, and how many rows each sampled one stands for.

    Groups of equal ``key`` share the sample evenly: small ones are taken whole, and none
    gets fewer than about ``least`` rows if it has them.
    """
    sizes = {r[key]: r["count"] for r in df.groupBy(key).count().collect()}
    left, level = rows, max(sizes.values(), default=0)
    if sum(sizes.values()) > rows:
        for i, n in enumerate(sorted(sizes.values())):
            level = left / (len(sizes) - i)
            if n > level:
                break
            left -= n
    level = max(level, least)
    shares = {k: min(1.0, level / n) for k, n in sizes.items()}
    sample = df if min(shares.values(), default=1.0) == 1 else df.sampleBy(key, shares, seed=1)
    return sample, {k: 1 / share for k, share in shares.items()}
