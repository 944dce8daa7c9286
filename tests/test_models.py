"""Churn and spend models on planted signal, the ridge penalty against NumPy, and save/load."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from shopsight.config import ChurnParams, SpendParams
from shopsight.functions.rules import PERSONA_RULES
from shopsight.models import churn, spend
from shopsight.models.features import TEST, model_inputs, preprocessing, random_split, stratified_split, training_frame

PERSONAS = [rule[-1] for rule in PERSONA_RULES]
UNSEEN = "Others / Need Attention"


@pytest.fixture(scope="module")
def planted(spark):
    """About 2,000 invented customers whose churn and spend follow known rules."""
    rng = np.random.default_rng(11)
    n = 2000
    recency = rng.integers(0, 400, n)
    frequency = rng.integers(1, 40, n)
    monetary = np.round(rng.lognormal(6.0, 1.0, n), 2)
    r_score = 5 - np.minimum(recency * 5 // 400, 4)
    f_score = np.minimum(frequency * 5 // 40, 4) + 1
    m_score = rng.integers(1, 6, n)
    persona = rng.choice(PERSONAS, n)
    p = 1 / (1 + np.exp(-(0.015 * (recency - 200) - 0.12 * (frequency - 20))))
    churned = (rng.random(n) < p).astype(int)
    # Linear in the features themselves, so that the ridge can learn it as well as the trees.
    spend_log = 0.06 * frequency + 0.25 * m_score + 3.0 + rng.normal(0, 0.3, n)
    holdout = np.where(churned == 1, 0.0, np.round(np.expm1(spend_log), 2))
    rows = [
        (
            int(i),
            int(recency[i]),
            int(frequency[i]),
            float(monetary[i]),
            int(r_score[i]),
            int(f_score[i]),
            int(m_score[i]),
            int(r_score[i] + f_score[i] + m_score[i]),
            str(persona[i]),
            int(churned[i]),
            float(holdout[i]),
        )
        for i in range(n)
    ]
    ddl = (
        "customer_id long, recency int, frequency long, monetary double, r_score int, f_score int, "
        "m_score int, rfm_score_sum int, persona string, is_churned int, holdout_monetary double"
    )
    return spark.createDataFrame(rows, ddl)


@pytest.fixture(scope="module")
def churn_result(planted):
    labelled = stratified_split(model_inputs(planted)).persist()
    return labelled, churn.compare_classifiers(labelled, ChurnParams())


@pytest.fixture(scope="module")
def spend_result(planted):
    spenders = planted.where(F.col("holdout_monetary") > 0).withColumn("log_spend", F.log1p("holdout_monetary"))
    labelled = random_split(spenders).persist()
    return labelled, spend.compare_regressors(labelled, SpendParams())


def test_split_sizes_are_exact(churn_result):
    labelled, _ = churn_result
    sizes = {r["split"]: r["count"] for r in labelled.groupBy("split").count().collect()}
    assert sizes[TEST] == 400 and sizes["train"] == 1600


def test_every_classifier_beats_a_constant(churn_result):
    _, comp = churn_result
    board = {r["model"]: r for r in comp.leaderboard.collect()}
    assert set(board) == {"logistic", "forest", "boosting"}
    for row in board.values():
        assert row["test_auc"] > 0.6
    best = max(board.values(), key=lambda r: r["test_auc"])
    assert board[comp.best]["is_best"] and board[comp.best]["test_auc"] == best["test_auc"]
    assert sum(r["is_best"] for r in board.values()) == 1


def test_probabilities_and_importances(churn_result):
    labelled, comp = churn_result
    for name in ("logistic", "forest", "boosting"):
        stats = comp.scored[name].agg(F.min("p_churn"), F.max("p_churn"), F.count("*")).first()
        assert 0.0 <= stats[0] <= stats[1] <= 1.0 and stats[2] == labelled.count()
    imp = churn.forest_importances(comp.models["forest"], comp.feature_names["forest"])
    assert [n for n, _ in imp][:7] == ["recency", "frequency", "monetary", "r_score", "f_score", "m_score",
                                       "rfm_score_sum"]
    assert sum(v for _, v in imp) == pytest.approx(1.0)
    assert all(v >= 0 for _, v in imp)


def test_unseen_persona_scores_with_zero_indicators(spark, churn_result, planted):
    _, comp = churn_result
    row = planted.limit(1).withColumn("persona", F.lit("A persona never seen"))
    out = churn.prob_active(comp.models[comp.best], row, ["customer_id"]).first()
    assert 0.0 <= out["prob_active"] <= 1.0


def test_every_regressor_beats_a_constant(spend_result):
    _, comp = spend_result
    board = {r["model"]: r for r in comp.leaderboard.collect()}
    for row in board.values():
        assert row["r2"] > 0.0
        assert row["mae"] > 0 and row["rmse"] >= row["mae"]
    assert board[comp.best]["r2"] == max(r["r2"] for r in board.values())


def test_ridge_matches_closed_form(spend_result):
    labelled, comp = spend_result
    model = comp.models["ridge"]
    train = labelled.where(F.col("split") != TEST)
    stages, _ = preprocessing(train)
    feats = train
    for s in stages:
        feats = s.transform(feats)
    rows = feats.select("features", "log_spend").collect()
    x = np.array([r["features"].toArray() for r in rows])
    y = np.array([r["log_spend"] for r in rows])
    xm, ym = x.mean(axis=0), y.mean()
    xc, yc = x - xm, y - ym
    beta = np.linalg.solve(xc.T @ xc + 1.0 * np.eye(x.shape[1]), xc.T @ yc)
    intercept = ym - xm @ beta
    fitted = model.stages[-1]
    assert np.allclose(fitted.coefficients.toArray(), beta, rtol=1e-6, atol=1e-8)
    assert fitted.intercept == pytest.approx(intercept, rel=1e-6)


def test_saved_models_score_the_same(spark, churn_result, spend_result, planted, scratch_dir):
    _, comp = churn_result
    _, scomp = spend_result
    best = comp.models[comp.best]
    best.write().overwrite().save(f"{scratch_dir}/churn")
    scomp.models[scomp.best].write().overwrite().save(f"{scratch_dir}/spend")
    loaded = PipelineModel.load(f"{scratch_dir}/churn")
    loaded_spend = PipelineModel.load(f"{scratch_dir}/spend")
    a = {r["customer_id"]: r["prob_active"] for r in churn.prob_active(best, planted, ["customer_id"]).collect()}
    b = {r["customer_id"]: r["prob_active"] for r in churn.prob_active(loaded, planted, ["customer_id"]).collect()}
    assert a.keys() == b.keys()
    assert all(a[k] == pytest.approx(b[k], rel=1e-12, abs=0) for k in a)
    s1 = spend.predict_spend(scomp.models[scomp.best], planted, ["customer_id"]).collect()
    s2 = {r["customer_id"]: r["predicted_spend"] for r in spend.predict_spend(loaded_spend, planted, ["customer_id"]).collect()}
    assert all(r["predicted_spend"] == pytest.approx(s2[r["customer_id"]], rel=1e-12) for r in s1)


def test_large_training_sets_spread_over_many_tasks(spark):
    frame = training_frame(spark.range(90_000))
    assert frame.rdd.getNumPartitions() == 4
    assert frame.count() == 90_000
    frame.unpersist()
    assert training_frame(spark.range(500)).unpersist().rdd.getNumPartitions() == 1
