"""Churn classifiers: balanced logistic regression, balanced random forest, boosted trees.

Each candidate is a ``Pipeline`` of the fitted preprocessing and one MLlib
estimator, fitted on the training part of one shared stratified split.
Winners are picked on held-out ROC area (the earlier candidate wins a tie) and
stored whole, preprocessing included.

Differences from a single-machine implementation, kept deliberately:
the logistic penalty is expressed per unit weight (``regParam = 1 / (C x
total weight)``); tree split points come from ``maxBins`` candidate
thresholds; boosting shrinks trees the MLlib way.  Scores differ, the model
families, features, hyperparameters and selection rule do not.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.config import ChurnParams
from shopsight.models.features import (
    FEATURES,
    TEST,
    balanced_weights,
    fit_concurrently,
    preprocessing,
    training_frame,
)
from shopsight.operators.metrics import classification_report, roc_auc

CANDIDATES = ("logistic", "forest", "boosting")
LABEL = "is_churned"


def estimator(name: str, params: ChurnParams, total_weight: float):
    """The MLlib estimator of one churn candidate."""
    if name == "logistic":
        return LogisticRegression(
            featuresCol=FEATURES,
            labelCol=LABEL,
            weightCol="weight",
            maxIter=params.logistic_max_iter,
            regParam=1.0 / (params.logistic_c * total_weight),
            elasticNetParam=0.0,
            standardization=False,
            family="binomial",
        )
    if name == "forest":
        return RandomForestClassifier(
            featuresCol=FEATURES,
            labelCol=LABEL,
            weightCol="weight",
            numTrees=params.forest_trees,
            maxDepth=params.forest_depth,
            featureSubsetStrategy="sqrt",
            maxBins=params.max_bins,
            seed=params.seed,
        )
    if name == "boosting":
        return GBTClassifier(
            featuresCol=FEATURES,
            labelCol=LABEL,
            maxIter=params.boosting_rounds,
            stepSize=params.boosting_rate,
            maxDepth=params.boosting_depth,
            maxBins=params.max_bins,
            seed=params.seed,
            checkpointInterval=10,
        )
    raise ValueError(f"unknown churn candidate {name!r}")


def _check_train(train: DataFrame) -> None:
    classes = [r[LABEL] for r in train.select(LABEL).distinct().collect()]
    if len(classes) < 2:
        raise ValueError(f"churn training needs both classes, found {sorted(classes)}")


def fit_candidate(name: str, labelled: DataFrame, params: ChurnParams) -> tuple[PipelineModel, list[str]]:
    """Fit one candidate on the train rows of ``labelled`` (which carries ``split``)."""
    train = labelled.where(F.col("split") != TEST)
    _check_train(train)
    stages, names = preprocessing(train)
    weighted = balanced_weights(train, LABEL)
    total = float(weighted.agg(F.sum("weight")).first()[0])
    fit_on = weighted if name != "boosting" else train
    model = Pipeline(stages=[*stages, estimator(name, params, total)]).fit(fit_on)
    return model, names


def predict_churn(model: PipelineModel, df: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus p_churn (class 1 probability) and the predicted class."""
    scored = model.transform(df)
    p = vector_to_array("probability")[1]
    return scored.select(
        *keep,
        p.alias("p_churn"),
        (p > 0.5).cast("int").alias("predicted"),
    )


def prob_active(model: PipelineModel, df: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus prob_active, the class 0 probability."""
    scored = model.transform(df)
    return scored.select(*keep, vector_to_array("probability")[0].alias("prob_active"))


def forest_importances(model: PipelineModel, names: list[str]) -> list[tuple[str, float]]:
    """Named impurity importances of a fitted forest (one entry per feature)."""
    forest = model.stages[-1]
    values = forest.featureImportances.toArray()
    return [(n, float(v)) for n, v in zip(names, values)]


@dataclass
class ChurnComparison:
    """Fitted candidates, their test scores and the winner."""

    models: dict
    feature_names: dict
    scored: dict
    leaderboard: DataFrame
    best: str


def compare_classifiers(labelled: DataFrame, params: ChurnParams, candidates=CANDIDATES) -> ChurnComparison:
    """Fit every candidate on one split and rank them by exact test ROC area."""
    spark = labelled.sparkSession
    labelled = training_frame(labelled)
    sizes = {r["split"]: r["n"] for r in labelled.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    fitted = fit_concurrently(spark, candidates, lambda name: fit_candidate(name, labelled, params))
    models, names, scored, rows = {}, {}, {}, []
    for name in candidates:
        model, feats = fitted[name]
        models[name], names[name] = model, feats
        preds = predict_churn(model, labelled, ["customer_id", "split", LABEL])
        scored[name] = preds
        test = preds.where(F.col("split") == TEST).select(
            F.col("p_churn").alias("score"), F.col(LABEL).alias("label")
        )
        auc = roc_auc(test).first()["auc"]
        rows.append((name, sizes.get("train", 0), sizes.get(TEST, 0), auc))
    best = None
    for name, _, _, auc in rows:
        if auc is not None and (best is None or auc > best[1]):
            best = (name, auc)
    best_name = best[0] if best else rows[0][0]
    board = spark.createDataFrame(
        [(n, int(tr), int(te), a, n == best_name) for n, tr, te, a in rows],
        "model string, train_rows bigint, test_rows bigint, test_auc double, is_best boolean",
    )
    return ChurnComparison(models, names, scored, board, best_name)


def classification_reports(comparison: ChurnComparison) -> DataFrame:
    """Per-candidate classification report on the test split."""
    out = None
    for name, preds in comparison.scored.items():
        test = preds.where(F.col("split") == TEST)
        rep = classification_report(test, label=LABEL, prediction="predicted").select(
            F.lit(name).alias("model"), "*"
        )
        out = rep if out is None else out.unionByName(rep)
    return out
