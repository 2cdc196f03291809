"""Random-forest regression with Spark ML.

Trees use every feature at every split (``featureSubsetStrategy="all"``) and bootstrap
samples, like the usual regression forest; depth and the number of candidate
thresholds per feature (``max_bins``) are bounded, as Spark's tree learner needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.session import ensure_checkpoint_dir


def assemble(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    """Add the feature vector column the ML estimators read."""
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="error").transform(df)


# A task keeps every tree's weight and node for each of its rows, about 1.5 KB a row.
ROWS_PER_PARTITION = 50_000
LEAST_PARTITIONS = 8
# Equal rows stay together up to this number.
ROWS_PER_RUN = 1_000


def partitions_for(rows: int) -> int:
    """Partitions of ``rows`` training rows: no task's share grows with the table."""
    return max(LEAST_PARTITIONS, -(-rows // ROWS_PER_PARTITION))


def deal_rows(train: DataFrame) -> DataFrame:
    """The rows of ``train``, dealt and sorted by their values over ``partitions_for`` their number.

    A tick that comes again and again, like that of a coin nobody trades, would fill one
    partition. Equal rows are counted, and further runs of them go to the next partitions.
    """
    columns = train.columns
    partitions = partitions_for(train.count())
    runs = (train.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
            .select("*", F.explode(F.expr(f"sequence(0L, (_n - 1) div {ROWS_PER_RUN})")).alias("_run")))
    place = F.pmod(F.hash(*columns).cast("long") + F.col("_run"), F.lit(partitions)).cast("int")
    rows = F.least(F.col("_n") - F.col("_run") * ROWS_PER_RUN, F.lit(ROWS_PER_RUN)).cast("int")
    dealt = runs.repartitionById(partitions, place).sortWithinPartitions(*columns)
    return dealt.select(*columns, F.explode(F.array_repeat(F.lit(True), rows))).select(*columns)


def fit_forest(train: DataFrame, features: Sequence[str], label: str = "market_cap", num_trees: int = 100,
               max_depth: int = 10, max_bins: int = 32, seed: int = 42) -> RandomForestRegressionModel:
    """Fit a regression forest of ``num_trees`` trees on ``train``.

    Node ids are cached between levels (with periodic checkpoints to the shared folder),
    and a larger aggregation budget lets each pass over the data split more nodes. Rows are
    dealt and sorted by their values, over a number of partitions that follows their count
    alone, so the same rows and seed give the same model on any cluster.
    """
    spark = train.sparkSession
    ensure_checkpoint_dir(spark)
    train = deal_rows(train.select(*features, label))
    rf = RandomForestRegressor(featuresCol="features", labelCol=label, predictionCol="prediction",
                               numTrees=num_trees, maxDepth=max_depth, maxBins=max_bins, seed=seed,
                               featureSubsetStrategy="all", subsamplingRate=1.0, bootstrap=True,
                               maxMemoryInMB=1024, cacheNodeIds=True, checkpointInterval=10)
    return rf.fit(assemble(train, features))


def split_thresholds(spark, model_path: str, n_features: int) -> list[list[float]]:
    """Sorted distinct split thresholds per feature of a saved tree-ensemble model.

    Read from the model's node table; continuous splits send ``x <= threshold`` left.
    At most ``max_bins - 1`` thresholds exist per feature, whatever the data size.
    """
    nodes = spark.read.parquet(f"{model_path}/data").select("nodeData.leftChild", "nodeData.split")
    splits = (nodes.where((F.col("leftChild") >= 0) & (F.col("split.numCategories") < 0))
              .select(F.col("split.featureIndex").alias("f"),
                      F.col("split.leftCategoriesOrThreshold")[0].alias("t"))
              .distinct().collect())
    out: list[list[float]] = [[] for _ in range(n_features)]
    for row in splits:
        out[row["f"]].append(float(row["t"]))
    return [sorted(ts) for ts in out]
