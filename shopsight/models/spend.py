"""Spend regressors on log holdout spend: ridge, random forest, boosted trees.

Models learn ln(1 + spend) of customers who bought in the holdout; every
metric is measured in money after undoing the log, and the winner is the
highest test R^2 (the earlier candidate wins a tie), not refitted.

The ridge penalty ``alpha`` on the summed squared error becomes MLlib's
``regParam = alpha x population deviation of the label / n``: MLlib
averages the loss and scales the penalty by the label deviation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.config import SpendParams
from shopsight.models.features import FEATURES, TEST, fit_concurrently, preprocessing, training_frame
from shopsight.operators.metrics import regression_metrics

CANDIDATES = ("ridge", "forest", "boosting")
LABEL = "log_spend"


def estimator(name: str, params: SpendParams, n: int, label_sd: float):
    if name == "ridge":
        reg = params.ridge_alpha * label_sd / n if n and label_sd else 0.0
        return LinearRegression(
            featuresCol=FEATURES,
            labelCol=LABEL,
            regParam=reg,
            elasticNetParam=0.0,
            solver="normal",
            standardization=False,
            fitIntercept=True,
        )
    if name == "forest":
        return RandomForestRegressor(
            featuresCol=FEATURES,
            labelCol=LABEL,
            numTrees=params.forest_trees,
            maxDepth=params.forest_depth,
            featureSubsetStrategy="all",
            maxBins=params.max_bins,
            seed=params.seed,
        )
    if name == "boosting":
        return GBTRegressor(
            featuresCol=FEATURES,
            labelCol=LABEL,
            maxIter=params.boosting_rounds,
            stepSize=params.boosting_rate,
            maxDepth=params.boosting_depth,
            maxBins=params.max_bins,
            seed=params.seed,
            checkpointInterval=10,
        )
    raise ValueError(f"unknown spend candidate {name!r}")


def fit_candidate(name: str, labelled: DataFrame, params: SpendParams) -> PipelineModel:
    """Fit one candidate on the train rows of ``labelled`` (which carries ``split``)."""
    train = labelled.where(F.col("split") != TEST)
    stats = train.agg(F.count(F.lit(1)).alias("n"), F.stddev_pop(LABEL).alias("sd")).first()
    if not stats["n"]:
        raise ValueError("spend training needs at least one customer with holdout spend")
    stages, _ = preprocessing(train)
    est = estimator(name, params, stats["n"], stats["sd"] or 0.0)
    return Pipeline(stages=[*stages, est]).fit(train)


def predict_spend(model: PipelineModel, df: DataFrame, keep: list[str], out: str = "predicted_spend") -> DataFrame:
    """``keep`` columns plus exp(prediction) - 1, with no floor or correction."""
    return model.transform(df).select(*keep, F.expm1("prediction").alias(out))


@dataclass
class SpendComparison:
    models: dict
    leaderboard: DataFrame
    best: str


def compare_regressors(labelled: DataFrame, params: SpendParams, candidates=CANDIDATES) -> SpendComparison:
    """Fit every candidate on one split; MAE, RMSE and R^2 in money on the test part."""
    spark = labelled.sparkSession
    labelled = training_frame(labelled)
    sizes = {r["split"]: r["n"] for r in labelled.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    models = fit_concurrently(spark, candidates, lambda name: fit_candidate(name, labelled, params))
    rows = []
    for name in candidates:
        model = models[name]
        test = predict_spend(model, labelled.where(F.col("split") == TEST), ["holdout_monetary"])
        m = regression_metrics(test, actual="holdout_monetary", predicted="predicted_spend").first()
        rows.append((name, sizes.get("train", 0), sizes.get(TEST, 0), m["mae"], m["rmse"], m["r2"]))
    best = None
    for row in rows:
        if row[5] is not None and (best is None or row[5] > best[1]):
            best = (row[0], row[5])
    best_name = best[0] if best else rows[0][0]
    board = spark.createDataFrame(
        [(n, int(tr), int(te), mae, rmse, r2, n == best_name) for n, tr, te, mae, rmse, r2 in rows],
        "model string, train_rows bigint, test_rows bigint, mae double, rmse double, r2 double, is_best boolean",
    )
    return SpendComparison(models, board, best_name)
