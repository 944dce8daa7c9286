"""Stored jobs over a folder of source tables, one function of (spark, source_dir) each.

Each function stores its tables under the session's shared checkpoint
folder (see :func:`shopsight.session.store_dir`), running the stages it
depends on first.  Within one Spark application a stage runs once per source
folder, state of its invoice lines and parameter set, so the models are fitted
once and shared by every job and report that needs them, and every job runs
again after lines have changed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shopsight.config import ChurnParams, RunParams, SpendParams
from shopsight.plans import stages
from shopsight.session import store_dir
from shopsight.sources.tables import read_delivered_lines, read_table, source_version

_DONE: dict[tuple, object] = {}


def once(spark: SparkSession, key: tuple, run: Callable[[], object]) -> object:
    """Run ``run`` once per Spark application and key; later calls reuse its result."""
    k = (spark.sparkContext.applicationId, *key)
    if k not in _DONE:
        _DONE[k] = run()
    return _DONE[k]


def _store(spark: SparkSession, source_dir: str) -> str:
    """The store of the invoice lines as they are now; changed lines get a store of their own."""
    return store_dir(spark, source_dir, f"store-{source_version(spark, source_dir, 'invoice_lines')}")


def ensure_warehouse(spark: SparkSession, source_dir: str) -> str:
    store = _store(spark, source_dir)
    once(spark, ("warehouse", store), lambda: stages.build_warehouse(read_delivered_lines(spark, source_dir), store))
    return store


def ensure_gold(spark: SparkSession, source_dir: str) -> str:
    store = ensure_warehouse(spark, source_dir)
    once(spark, ("rfm", store), lambda: stages.rfm_feature_job(spark, store))
    once(spark, ("segmented", store), lambda: stages.rfm_segmentation_job(spark, store))
    once(spark, ("gold", store), lambda: stages.holdout_labels_job(spark, store))
    return store


def _fit_models(spark: SparkSession, store: str, churn: ChurnParams, spend: SpendParams):
    return stages.fit_models(spark, store, churn, spend)


def ensure_models(
    spark: SparkSession, source_dir: str, churn: ChurnParams = ChurnParams(), spend: SpendParams = SpendParams()
):
    """Both model jobs for ``source_dir``, fitted once per application."""
    store = ensure_gold(spark, source_dir)
    return store, once(spark, ("models", store, churn, spend), lambda: _fit_models(spark, store, churn, spend))


def ensure_churn(spark: SparkSession, source_dir: str):
    store, (churn, _) = ensure_models(spark, source_dir)
    return store, churn


def ensure_spend(spark: SparkSession, source_dir: str):
    store, (_, spend) = ensure_models(spark, source_dir)
    return store, spend


def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store raw lines, fact table and both dimensions; return the four audit counts."""
    store = _store(spark, source_dir)
    audit = stages.build_warehouse(read_delivered_lines(spark, source_dir), store)
    _DONE[(spark.sparkContext.applicationId, "warehouse", store)] = audit
    return audit


def cohort_retention_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store monthly cohort retention, long and wide; return the long table."""
    store = ensure_warehouse(spark, source_dir)
    return once(spark, ("cohorts", store), lambda: stages.cohort_retention_job(spark, store))


def rfm_feature_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store and export per-customer recency, frequency and monetary value."""
    store = ensure_warehouse(spark, source_dir)
    return once(spark, ("rfm", store), lambda: stages.rfm_feature_job(spark, store))


def rfm_segmentation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store and export quintile scores, segment codes and personas."""
    rfm_feature_job(spark, source_dir)
    store = _store(spark, source_dir)
    return once(spark, ("segmented", store), lambda: stages.rfm_segmentation_job(spark, store))


def holdout_labels_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store and export the gold table of labelled customers."""
    store = ensure_gold(spark, source_dir)
    return read_table(spark, store, "customer_gold")


def churn_model_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit, compare and store the churn classifiers; return the leaderboard."""
    _, result = ensure_churn(spark, source_dir)
    return result.leaderboard


def clv_model_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit the spend regressors, store the winner and the expected values per customer."""
    store, _ = ensure_spend(spark, source_dir)
    return read_table(spark, store, stages.ESTIMATES)


def score_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reload the stored models and score the gold customers again."""
    store, _ = ensure_spend(spark, source_dir)
    return stages.score_customers(spark, store)


def campaign_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the marketing master table, persona summary and urgent win-back list."""
    store, _ = ensure_spend(spark, source_dir)
    master = once(spark, ("campaign", store), lambda: stages.campaign_job(spark, store))
    return master.select("customer_id", "persona", "expected_clv", "campaign", "campaign_note")


def cross_sell_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store and export the products to offer to each customer of the cross-sell campaign."""
    rfm_segmentation_job(spark, source_dir)
    store = _store(spark, source_dir)
    return once(spark, ("cross-sell", store), lambda: stages.cross_sell_job(spark, store))


def model_backtest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store predicted against actual churn and spend for every past 90-day holdout."""
    store = ensure_warehouse(spark, source_dir)
    return once(spark, ("backtest", store), lambda: stages.model_backtest_job(spark, store))


def end_to_end_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stage in order with the default parameters; rows of each stored table."""
    store = store_dir(spark, source_dir, "run")
    return stages.end_to_end_run(read_delivered_lines(spark, source_dir), store, RunParams())


def stored_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A table stored by the jobs for ``source_dir``."""
    return read_table(spark, _store(spark, source_dir), name)

