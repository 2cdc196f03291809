"""The analysis job: one read of the live archive serves every table that describes it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickflow.operators import aggregate, records, sample, similarity, sketch
from tickflow.operators.noise import laplace_noise
from tickflow.plans.archive import typed_archive_ticks
from tickflow.plans.similarity import FEATURES
from tickflow.session import fresh_dir


def analyze_live_archive(spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int | None = None) -> DataFrame:
    """Writes totals, repeated ids, similar pairs, a noised copy, a distinct estimate and a sample.

    The typed ticks are written once and every analysis reads that table. Returns one row
    per analysis: its number of rows and, for the totals, their sum, for the distinct
    estimate, the estimate.
    """
    out = out_dir or fresh_dir(spark, "analysis")
    ticks = typed_archive_ticks(spark, data_dir)
    flags = sketch.bloom_duplicates(ticks.select("quote_id", "coin_id"))
    tables = {
        "market_cap_totals": (aggregate.sum_by_key(ticks, "name", "market_cap"), F.sum("total")),
        "duplicate_ids": (flags.where("is_duplicate").select("quote_id", "coin_id"), None),
        "similar_pairs": (similarity.radius_pairs(records.select_complete(ticks, FEATURES, keep=("quote_id",)), FEATURES, pairs="all"), None),
        "noised_archive": (laplace_noise(ticks, seed=seed), None),
        "distinct_estimate": (sketch.fm_distinct(ticks), F.max("estimate")),
        "reservoir_sample": (sample.reservoir_sample(ticks, seed=seed), None),
    }
    rows = []
    for name, (table, value) in tables.items():
        seen = Observation(name)
        value = F.lit(None) if value is None else value
        table.observe(seen, F.count(F.lit(1)).alias("n"), value.cast("double").alias("value")).write.parquet(f"{out}/{name}")
        rows.append((name, seen.get["n"], seen.get["value"]))
    return spark.createDataFrame(rows, "analysis STRING, n_rows BIGINT, value DOUBLE")
