"""Model reports over a folder of source tables, one function of (spark, source_dir) each.

They share the fitted candidates of the stored churn and spend jobs (see
:mod:`shopsight.plans.jobs`), so the six models are fitted once per source
folder and application, with the full default hyperparameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsight.models import churn as churn_models
from shopsight.models import spend as spend_models
from shopsight.models.features import TEST
from shopsight.operators import metrics, reports
from shopsight.operators.campaigns import winback_list
from shopsight.plans import jobs
from shopsight.sources.tables import read_table


def _churn_scores(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    _, result = jobs.ensure_churn(spark, source_dir)
    return result.comparison.scored[name].select("customer_id", "split", "p_churn", "predicted")


def churn_logistic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Balanced L2 logistic regression: P(churn) and predicted class for every gold customer."""
    return _churn_scores(spark, source_dir, "logistic")


def churn_forest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Balanced random forest: P(churn) and predicted class for every gold customer."""
    return _churn_scores(spark, source_dir, "forest")


def churn_boosting(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unweighted boosted trees: P(churn) and predicted class for every gold customer."""
    return _churn_scores(spark, source_dir, "boosting")


def feature_importances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Named impurity importances of the churn forest, whichever candidate won."""
    _, result = jobs.ensure_churn(spark, source_dir)
    comp = result.comparison
    rows = churn_models.forest_importances(comp.models["forest"], comp.feature_names["forest"])
    return spark.createDataFrame(rows, "feature string, importance double")


def top_features(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The k most important forest features, ranked from 1."""
    imp = feature_importances(spark, source_dir)
    # One row per model feature: a table of about fifteen rows.
    order = Window.orderBy(F.desc("importance"), F.asc("feature"))
    return (
        imp.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= k)
        .select("rank", "feature", "importance")
    )


def churn_classification_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per candidate on the test split."""
    _, result = jobs.ensure_churn(spark, source_dir)
    return churn_models.classification_reports(result.comparison)


def _spend_scores(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    store, result = jobs.ensure_spend(spark, source_dir)
    gold = read_table(spark, store, "customer_gold")
    trained = result.split.where(F.col("split") != TEST).select("customer_id", F.lit(True).alias("_fit"))
    preds = spend_models.predict_spend(result.comparison.models[name], gold, ["customer_id"])
    return preds.join(trained, "customer_id", "left").select(
        "customer_id",
        F.coalesce(F.col("_fit"), F.lit(False)).alias("in_training"),
        "predicted_spend",
    )


def spend_ridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ridge regression of log spend: spend in money for every gold customer."""
    return _spend_scores(spark, source_dir, "ridge")


def spend_forest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Random forest of log spend: spend in money for every gold customer."""
    return _spend_scores(spark, source_dir, "forest")


def spend_boosting(spark: SparkSession, source_dir: str) -> DataFrame:
    """Boosted trees of log spend: spend in money for every gold customer."""
    return _spend_scores(spark, source_dir, "boosting")


def compare_regressors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Leaderboard of the spend regressors in money, winner by R^2."""
    _, result = jobs.ensure_spend(spark, source_dir)
    return result.comparison.leaderboard


def churn_roc_curves(spark: SparkSession, source_dir: str) -> DataFrame:
    """ROC points of every churn candidate on the test split, the data behind the comparison chart."""
    _, result = jobs.ensure_churn(spark, source_dir)
    out = None
    for name, preds in result.comparison.scored.items():
        test = preds.where(F.col("split") == TEST).select(
            F.col("p_churn").alias("score"), F.col("is_churned").alias("label")
        )
        curve = metrics.roc_curve(test).select(F.lit(name).alias("model"), "*")
        out = curve if out is None else out.unionByName(curve)
    return out


def _master(spark: SparkSession, source_dir: str) -> DataFrame:
    jobs.campaign_job(spark, source_dir)
    return jobs.stored_table(spark, source_dir, "customer_marketing_master")


def model_value_by_persona(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean expected value per persona from the trained models, highest first."""
    jobs.ensure_spend(spark, source_dir)
    out = reports.clv_by_persona(jobs.stored_table(spark, source_dir, "customer_predictions"))
    return out.orderBy(F.desc("avg_expected_clv"), "persona")


def model_at_risk_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lapsed valuable customers with the trained models' expected value: the risk scatter data."""
    jobs.ensure_spend(spark, source_dir)
    return reports.at_risk_customers(jobs.stored_table(spark, source_dir, "customer_predictions"))


def model_executive_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-persona customers, recency and expected value from the trained models, as stored by the campaign job."""
    _master(spark, source_dir)
    summary = jobs.stored_table(spark, source_dir, "reports/executive_summary")
    return summary.orderBy(F.desc("total_clv"), "persona")


def model_winback_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """The urgent win-back list from the trained models' expected values."""
    return winback_list(_master(spark, source_dir))
