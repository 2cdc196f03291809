"""The explain job: a market-cap forest on complete ticks, scored and explained.

Flow: complete ticks -> seeded exact 80/20 split -> 100-tree forest on the train rows ->
predictions for the test rows -> exact Shapley values of the three features -> mean
absolute importance and the force-plot walk of the first test row.

The split and the fitted model are written below the shared folder and reused by the
other jobs of the same application for the same archive files and parameters, so the
forest is fitted once and follows changes of the archive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators import explain, model, sample
from tickflow.plans.quotes import REGRESSION_FEATURES, REGRESSION_LABEL, regression_rows
from tickflow.session import fresh_dir
from tickflow.sources.tables import table_path


@dataclass(frozen=True)
class ForestSpec:
    features: tuple[str, ...] = REGRESSION_FEATURES
    label: str = REGRESSION_LABEL
    test_size: float = 0.2
    seed: int = 42
    num_trees: int = 100
    max_depth: int = 10
    max_bins: int = 32
    background: int = 100


@dataclass(frozen=True)
class Fitted:
    split_path: str
    model_path: str


_FITTED: dict[tuple, Fitted] = {}
# Shapley tables written so far; each lies beside its model.
_EXPLAINED: set[str] = set()


def _version(spark: SparkSession, data_dir: str) -> tuple:
    """Changes with the files of the archive: their paths, sizes and times."""
    files = spark.read.format("binaryFile").load(table_path(data_dir, "quotes")).select("path", "length", "modificationTime")
    return tuple(files.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first())


def fit(spark: SparkSession, data_dir: str, spec: ForestSpec = ForestSpec()) -> Fitted:
    """Split the complete ticks, fit the forest on the train rows and save both.

    The split table is written once, which also cuts its lineage; the model is saved
    with Spark ML's writer.
    """
    key = (spark.sparkContext.applicationId, data_dir, _version(spark, data_dir), spec)
    if key in _FITTED:
        return _FITTED[key]
    root = fresh_dir(spark, "forest")
    rows = regression_rows(spark, data_dir)
    split = sample.train_test_split(rows, spec.test_size, "quote_id", spec.seed, exact=True)
    split.write.parquet(f"{root}/split")
    split = spark.read.parquet(f"{root}/split")
    forest = model.fit_forest(split.where("split = 'train'"), spec.features, spec.label, spec.num_trees,
                              spec.max_depth, spec.max_bins, spec.seed)
    forest.save(f"{root}/model")
    fitted = Fitted(f"{root}/split", f"{root}/model")
    _FITTED[key] = fitted
    return fitted


def _load(spark: SparkSession, fitted: Fitted) -> tuple[DataFrame, RandomForestRegressionModel]:
    return spark.read.parquet(fitted.split_path), RandomForestRegressionModel.load(fitted.model_path)


def fitted_forest(spark: SparkSession, data_dir: str, spec: ForestSpec = ForestSpec()) -> RandomForestRegressionModel:
    """The saved forest of the archive, fitted first where that has not been done."""
    return RandomForestRegressionModel.load(fit(spark, data_dir, spec).model_path)


def train_test_split_rows(spark: SparkSession, data_dir: str, spec: ForestSpec = ForestSpec()) -> DataFrame:
    """Seeded, disjoint 80/20 split of the regression rows with exactly ceil(0.2 n) test rows."""
    rows = regression_rows(spark, data_dir)
    return sample.train_test_split(rows, spec.test_size, "quote_id", spec.seed, exact=True).select(
        "quote_id", "split")


def _test_predictions(spark: SparkSession, data_dir: str, spec: ForestSpec) -> DataFrame:
    split, forest = _load(spark, fit(spark, data_dir, spec))
    test = split.where("split = 'test'")
    scored = forest.transform(model.assemble(test, spec.features, forest.getFeaturesCol()))
    return scored.drop(forest.getFeaturesCol())


def fit_market_cap_forest(spark: SparkSession, data_dir: str, spec: ForestSpec = ForestSpec()) -> DataFrame:
    """Fit the 100-tree market-cap forest on the train rows, save it, and predict the test rows."""
    return _test_predictions(spark, data_dir, spec).select("quote_id", "prediction")


def forest_holdout_error(spark: SparkSession, data_dir: str, spec: ForestSpec = ForestSpec()) -> DataFrame:
    """Test RMSE and R^2 of the forest beside the RMSE of predicting the mean train label."""
    split, _ = _load(spark, fit(spark, data_dir, spec))
    label = spec.label
    train = split.where("split = 'train'")
    n_train = train.agg(F.count(F.lit(1))).scalar()
    mean_train = train.agg(F.avg(label)).scalar()
    pred = _test_predictions(spark, data_dir, spec)
    mean_test = pred.agg(F.avg(label)).scalar()
    # The scalar means enter as projected columns; aggregates then run over plain columns.
    terms = pred.select(F.pow(F.col("prediction") - F.col(label), 2).alias("_sq"),
                        F.pow(F.col(label) - mean_test, 2).alias("_dev"),
                        F.pow(mean_train - F.col(label), 2).alias("_base"))
    err = terms.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg("_sq")).alias("rmse"),
        (F.lit(1.0) - F.sum("_sq") / F.sum("_dev")).alias("r2"),
        F.sqrt(F.avg("_base")).alias("baseline_rmse"))
    return err.select(n_train.cast("bigint").alias("n_train"), F.col("n_test").cast("bigint"), "rmse", "r2",
                      "baseline_rmse")


SHAP_SCHEMA = "quote_id BIGINT, feature STRING, value DOUBLE, phi DOUBLE, base DOUBLE, prediction DOUBLE"


def _explained(spark: SparkSession, data_dir: str, spec: ForestSpec) -> str:
    """Compute the Shapley table of the test rows once per fitted model and write it beside the model."""
    fitted = fit(spark, data_dir, spec)
    path = fitted.model_path.rsplit("/", 1)[0] + "/shapley"
    if path not in _EXPLAINED:
        split, forest = _load(spark, fitted)
        thresholds = model.split_thresholds(spark, fitted.model_path, len(spec.features))
        background = sample.reservoir_sample(split.where("split = 'train'"), k=spec.background,
                                             row_key="quote_id", seed=f"background:{spec.seed}")
        shap = explain.shapley_values(spark, forest, split.where("split = 'test'"), background, spec.features,
                                      thresholds, key="quote_id")
        shap.write.parquet(path)
        _EXPLAINED.add(path)
    return path


def shapley_values_test_rows(spark: SparkSession, data_dir: str, spec: ForestSpec = ForestSpec()) -> DataFrame:
    """Exact interventional Shapley values of every test prediction, against 100 random train rows."""
    return spark.read.schema(SHAP_SCHEMA).parquet(_explained(spark, data_dir, spec))


def shap_feature_importance(spark: SparkSession, data_dir: str, spec: ForestSpec = ForestSpec()) -> DataFrame:
    """Mean absolute Shapley value of each feature over all test rows, ranked."""
    return explain.shap_importance(shapley_values_test_rows(spark, data_dir, spec))


def _first_walk(shap: DataFrame) -> DataFrame:
    first = shap.agg(F.min("quote_id")).scalar()
    return explain.explain_rows(shap.where(F.col("quote_id") == first))


def explain_first_test_row(spark: SparkSession, data_dir: str, spec: ForestSpec = ForestSpec()) -> DataFrame:
    """Force-plot table of the test row with the smallest quote_id."""
    return _first_walk(shapley_values_test_rows(spark, data_dir, spec))


def explain_market_cap_model(spark: SparkSession, data_dir: str, spec: ForestSpec = ForestSpec()) -> DataFrame:
    """The whole explain job in one run: importance, the first row's walk and hold-out metrics.

    One row per feature: its importance rank and mean |phi|, the first test row's walk
    step for it, and the model's hold-out metrics.
    """
    shap = shapley_values_test_rows(spark, data_dir, spec)
    imp = explain.shap_importance(shap)
    walk = _first_walk(shap).select("feature", "quote_id", "step", "phi", "start", "end", "base", "prediction")
    metrics = forest_holdout_error(spark, data_dir, spec)
    row = metrics.select(F.struct(*metrics.columns)).scalar().alias("_metrics")
    return imp.join(walk, on="feature").select("*", row).select("*", "_metrics.*").drop("_metrics").orderBy("rank")
