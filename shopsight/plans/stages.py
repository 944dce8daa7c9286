"""The stored stage jobs, from raw invoice lines to campaign lists.

Each job reads what the previous job stored under ``store`` and replaces its
own tables there (a rerun overwrites, never appends).  Table names:

=========================  ================================================
``raw_lines``              every raw invoice line, duplicates kept
``fact_orders``            identified, positively priced lines, by ``order_month``
``dim_customer``           first time per customer and country
``dim_product``            description and mean price per stock code
``cutoff``                 the cutoff of the last RFM run
``customer_rfm``           recency, frequency, monetary per customer
``customer_segmented``     plus scores, segment code and persona
``customer_gold``          plus holdout orders, spend and churn flag
``customer_predictions``   plus prob_active and expected_clv
``customer_marketing_master``  plus campaign and note
``product_companions``     products most often bought with each product
``cross_sell``             products to offer to the cross-sell campaign's customers
=========================  ================================================

Models are stored under ``models/churn`` and ``models/spend``; reports and
CSV exports under ``reports/`` and ``exports/``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.config import (
    HIGH_VALUE_CLV,
    HOLDOUT_DAYS,
    SCORE_BINS,
    SEED,
    TEST_SHARE,
    URGENT_MIN_CLV,
    ChurnParams,
    RunParams,
    SpendParams,
)
from shopsight.functions.columns import month_start, months_elapsed
from shopsight.models import churn as churn_models
from shopsight.models import spend as spend_models
from shopsight.models.backtest import backtest_models
from shopsight.models.features import (
    fit_concurrently,
    model_inputs,
    random_split,
    spend_training_set,
    stratified_split,
)
from shopsight.operators import baskets
from shopsight.operators import cohorts as cohort_ops
from shopsight.operators import rfm as rfm_ops
from shopsight.operators import warehouse as wh
from shopsight.operators.campaigns import assign_campaign, winback_list
from shopsight.operators.reports import executive_summary
from shopsight.operators.segments import segment
from shopsight.session import freeze
from shopsight.sources.tables import export_csv, read_table, replace_table

GOLD_COLUMNS = [
    "customer_id",
    "recency",
    "frequency",
    "monetary",
    "r_score",
    "f_score",
    "m_score",
    "rfm_segment",
    "rfm_score_sum",
    "persona",
    "holdout_orders",
    "holdout_monetary",
    "is_churned",
]
PREDICTION_COLUMNS = [*GOLD_COLUMNS, "prob_active", "expected_clv"]
ESTIMATES = "reports/expected_value_parts"
MASTER_COLUMNS = [*PREDICTION_COLUMNS, "campaign", "campaign_note"]
LINES_PER_FACT_TASK = 500_000


def _path(store: str, *parts: str) -> str:
    return "/".join([store.rstrip("/"), *parts])


def store_fact(fact: DataFrame, store: str) -> DataFrame:
    """Store the fact table partitioned by order month and return it.

    Lines are dealt by time to tasks of about ``LINES_PER_FACT_TASK`` lines and
    sorted there.  So a task sorts a bounded number of lines however well they
    are compressed, a month has few files, and readers prune whole months on
    the partition column and row groups on ``invoice_ts``.
    """
    path = _path(store, "fact_orders")
    tasks = max(1, -(-fact.count() // LINES_PER_FACT_TASK))
    (
        fact.withColumn("order_month", month_start("invoice_ts"))
        # Invoices part lines of the same time, which could be many.
        .repartitionByRange(tasks, "invoice_ts", "invoice")
        .sortWithinPartitions("order_month", "invoice_ts")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")  # months without lines go too
        .partitionBy("order_month")
        .parquet(path)
    )
    return fact.sparkSession.read.parquet(path)


def read_fact(spark: SparkSession, store: str) -> DataFrame:
    return read_table(spark, store, "fact_orders")


def fact_cutoff(fact: DataFrame, holdout_days: int) -> DataFrame:
    """Latest fact time and the cutoff, reading only the latest month's partition."""
    latest = fact.agg(F.max("order_month")).first()[0]
    recent = fact.where(F.col("order_month") == F.lit(latest)) if latest is not None else fact
    return rfm_ops.cutoff_row(recent, holdout_days, fact=True)


def build_warehouse(raw: DataFrame, store: str) -> DataFrame:
    """Store the raw lines and the star schema; return the four audit counts."""
    stored_raw = replace_table(raw, store, "raw_lines")
    store_fact(wh.fact_orders(stored_raw), store)
    replace_table(wh.dim_customer(stored_raw), store, "dim_customer")
    replace_table(wh.dim_product(stored_raw), store, "dim_product")
    return wh.quality_audit(stored_raw)


def cohort_retention_job(spark: SparkSession, store: str) -> DataFrame:
    """Store cohort retention in long and wide form; return the long table."""
    sales = wh.sales_from_fact(read_fact(spark, store))
    activity = cohort_ops.cohort_activity(sales)
    long = replace_table(cohort_ops.cohort_retention(activity), store, "cohort_retention")
    months = sales.agg(month_start(F.max("invoice_ts")).alias("last"), month_start(F.min("invoice_ts")).alias("first"))
    span = months.select(months_elapsed("last", "first").alias("k")).first()["k"]
    replace_table(cohort_ops.retention_matrix(long, int(span or 0)), store, "cohort_matrix")
    return long


def rfm_feature_job(spark: SparkSession, store: str, holdout_days: int = HOLDOUT_DAYS) -> DataFrame:
    """Store the cutoff and the RFM features of the observation window; export them as CSV."""
    fact = read_fact(spark, store)
    cut = fact_cutoff(fact, holdout_days)
    cut = replace_table(cut.withColumn("holdout_days", F.lit(holdout_days)), store, "cutoff")
    cutoff = cut.first()["cutoff_date"]
    sales = wh.sales_from_fact(fact)
    if cutoff:
        # Months that start after the cutoff hold no observation sale.
        sales = sales.where(F.col("order_month") <= F.lit(cutoff))
    features = rfm_ops.rfm_features(sales, cutoff) if cutoff else _empty_rfm(spark)
    stored = replace_table(features, store, "customer_rfm")
    export_csv(stored, _path(store, "exports", "rfm_features"))
    return stored


def _empty_rfm(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "customer_id bigint, recency int, frequency bigint, monetary double")


def rfm_segmentation_job(spark: SparkSession, store: str, bins: int = SCORE_BINS) -> DataFrame:
    """Store quintile scores, segment codes and personas; export them as CSV."""
    rfm = read_table(spark, store, "customer_rfm")
    stored = replace_table(segment(rfm, bins), store, "customer_segmented")
    export_csv(stored, _path(store, "exports", "rfm_segmented_customers"))
    return stored


def holdout_labels_job(spark: SparkSession, store: str) -> DataFrame:
    """Store the gold table: segmented customers with holdout orders, spend and churn flag."""
    fact = read_fact(spark, store)
    cutoff = read_table(spark, store, "cutoff").first()["cutoff_date"]
    segmented = read_table(spark, store, "customer_segmented")
    if cutoff is None:
        activity = spark.createDataFrame([], "customer_id bigint, holdout_orders bigint, holdout_monetary double")
    else:
        # Only the months from the cutoff's month on can hold holdout sales.
        recent = fact.where(F.col("order_month") >= F.lit(cutoff.replace(day=1)))
        activity = rfm_ops.holdout_activity(wh.sales_from_fact(recent), cutoff)
    gold = rfm_ops.label_customers(segmented, activity).select(*GOLD_COLUMNS)
    stored = replace_table(gold, store, "customer_gold")
    export_csv(stored, _path(store, "exports", "master_ml_dataset"))
    return stored


@dataclass
class ChurnJobResult:
    leaderboard: DataFrame
    comparison: churn_models.ChurnComparison


def churn_model_job(
    spark: SparkSession,
    store: str,
    params: ChurnParams = ChurnParams(),
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> ChurnJobResult:
    """Fit the three churn candidates on one stratified split and store the winner.

    Also stores the leaderboard, the per-candidate classification reports
    and the forest's importances, whichever candidate won.
    """
    gold = read_table(spark, store, "customer_gold")
    labelled = freeze(stratified_split(model_inputs(gold), "is_churned", test_share, seed))
    comparison = churn_models.compare_classifiers(labelled, params)
    best = comparison.models[comparison.best]
    best.write().overwrite().save(_path(store, "models", "churn"))
    board = replace_table(comparison.leaderboard, store, "reports/churn_leaderboard")
    replace_table(churn_models.classification_reports(comparison), store, "reports/churn_classification")
    if "forest" in comparison.models:
        imp = churn_models.forest_importances(comparison.models["forest"], comparison.feature_names["forest"])
        replace_table(
            spark.createDataFrame(imp, "feature string, importance double"), store, "reports/churn_importances"
        )
    return ChurnJobResult(board, comparison)


@dataclass
class SpendJobResult:
    predictions: DataFrame
    comparison: spend_models.SpendComparison
    split: DataFrame


def _expected_value(gold: DataFrame, churn: PipelineModel, spend: PipelineModel) -> DataFrame:
    """Gold columns plus prob_active, conditional spend and expected value for every customer.

    Both models run as narrow transformations over the same rows, one after
    the other, so scoring needs no join.
    """
    cols = gold.columns
    active = churn_models.prob_active(churn, gold, cols)
    both = spend_models.predict_spend(spend, active, [*cols, "prob_active"], out="conditional_spend")
    return both.withColumn("expected_clv", F.col("prob_active") * F.col("conditional_spend"))


def fit_spend_models(
    spark: SparkSession,
    store: str,
    params: SpendParams = SpendParams(),
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> SpendJobResult:
    """Fit the spend candidates on the gold spenders and store the winner and leaderboard.

    Needs only the gold table, so it can run while the churn models fit.
    """
    gold = read_table(spark, store, "customer_gold")
    spenders = freeze(
        random_split(model_inputs(spend_training_set(gold)), test_share, seed).withColumn(
            "log_spend", F.log1p("holdout_monetary")
        )
    )
    comparison = spend_models.compare_regressors(spenders, params)
    comparison.models[comparison.best].write().overwrite().save(_path(store, "models", "spend"))
    replace_table(comparison.leaderboard, store, "reports/spend_leaderboard")
    return SpendJobResult(None, comparison, spenders)


def score_customers(spark: SparkSession, store: str) -> DataFrame:
    """Score every gold customer with both stored models and replace the predictions table.

    Returns both models' estimates and the expected value per customer, which
    are stored as a report of their own.
    """
    gold = read_table(spark, store, "customer_gold")
    churn = PipelineModel.load(_path(store, "models", "churn"))
    spend = PipelineModel.load(_path(store, "models", "spend"))
    scored = freeze(_expected_value(gold, churn, spend))
    replace_table(scored.select(*PREDICTION_COLUMNS), store, "customer_predictions")
    return replace_table(scored.select("customer_id", "prob_active", "conditional_spend", "expected_clv"), store, ESTIMATES)


def expected_values(spark: SparkSession, store: str) -> DataFrame:
    """Store and export the predictions table; return it."""
    score_customers(spark, store)
    stored = read_table(spark, store, "customer_predictions")
    export_csv(stored, _path(store, "exports", "customer_clv_predictions"))
    return stored


def clv_model_job(
    spark: SparkSession,
    store: str,
    params: SpendParams = SpendParams(),
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> SpendJobResult:
    """Fit the spend candidates, store the winner and the predictions table.

    Expected value = P(active) from the stored churn model x conditional
    spend from the winning regressor, for every gold customer.
    """
    result = fit_spend_models(spark, store, params, test_share, seed)
    result.predictions = expected_values(spark, store)
    return result


def fit_models(
    spark: SparkSession,
    store: str,
    churn: ChurnParams = ChurnParams(),
    spend: SpendParams = SpendParams(),
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> tuple[ChurnJobResult, SpendJobResult]:
    """The churn and spend jobs, with both model comparisons fitting at the same time.

    The spend candidates read only the gold table, so they fit alongside the
    churn candidates; expected values are computed once both winners are stored.
    """
    results = fit_concurrently(
        spark,
        ["churn", "spend"],
        lambda which: churn_model_job(spark, store, churn, test_share, seed)
        if which == "churn"
        else fit_spend_models(spark, store, spend, test_share, seed),
    )
    spend_result = results["spend"]
    spend_result.predictions = expected_values(spark, store)
    return results["churn"], spend_result


def campaign_job(
    spark: SparkSession,
    store: str,
    high_value: float = HIGH_VALUE_CLV,
    urgent_min_clv: float = URGENT_MIN_CLV,
) -> DataFrame:
    """Store the marketing master table, the persona summary and the urgent win-back CSV."""
    pred = read_table(spark, store, "customer_predictions")
    master = assign_campaign(pred.select(*PREDICTION_COLUMNS), high_value)
    stored = replace_table(master.select(*MASTER_COLUMNS), store, "customer_marketing_master")
    replace_table(executive_summary(stored), store, "reports/executive_summary")
    urgent = winback_list(stored, urgent_min_clv)
    export_csv(
        urgent.drop("list_position"),
        _path(store, "exports", "crm_campaign_lists", "urgent_high_value_winback_list"),
        order_by=[F.col("expected_clv").desc(), F.col("customer_id").asc()],
    )
    export_csv(stored, _path(store, "exports", "master_customer_marketing_dataset"))
    return stored


def cross_sell_job(spark: SparkSession, store: str) -> DataFrame:
    """Store what is bought with each product and what to offer from it to cross-sell customers; export the offers."""
    sales = wh.sales_from_fact(read_fact(spark, store))
    companions = replace_table(baskets.product_companions(sales), store, "product_companions")
    customers = read_table(spark, store, "customer_segmented").where(F.col("persona").isin(*baskets.CROSS_SELL_PERSONAS))
    stored = replace_table(baskets.recommend_products(sales, customers, companions), store, "cross_sell")
    export_csv(stored, _path(store, "exports", "crm_campaign_lists", "cross_sell_products"))
    return stored


def model_backtest_job(
    spark: SparkSession, store: str, churn: ChurnParams = ChurnParams(), spend: SpendParams = SpendParams(), holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Store how both models do on every past holdout after the one they learned from."""
    fact = read_fact(spark, store)
    cutoff = fact_cutoff(fact, holdout_days).first()["cutoff_date"]
    # Without any fact line there is no cutoff, and no sale that one could matter to.
    results = backtest_models(wh.sales_from_fact(fact), cutoff or dt.date(1970, 1, 1), churn, spend, holdout_days)
    return replace_table(results, store, "reports/model_backtest")


STORED_TABLES = [
    "raw_lines",
    "fact_orders",
    "dim_customer",
    "dim_product",
    "customer_rfm",
    "customer_segmented",
    "customer_gold",
    "customer_predictions",
    "customer_marketing_master",
]


def end_to_end_run(raw: DataFrame, store: str, params: RunParams = RunParams()) -> DataFrame:
    """Run every stage in order, each reading what the previous one stored.

    Returns one row per stored table with its row count.
    """
    spark = raw.sparkSession
    build_warehouse(raw, store)
    cohort_retention_job(spark, store)
    rfm_feature_job(spark, store, params.holdout_days)
    rfm_segmentation_job(spark, store, params.score_bins)
    holdout_labels_job(spark, store)
    fit_models(spark, store, params.churn, params.spend, params.test_share, params.seed)
    campaign_job(spark, store, params.high_value_clv, params.urgent_min_clv)
    counts = [(name, read_table(spark, store, name).count()) for name in STORED_TABLES]
    return spark.createDataFrame(counts, "table_name string, rows bigint")


__all__ = [
    "build_warehouse",
    "cohort_retention_job",
    "rfm_feature_job",
    "rfm_segmentation_job",
    "holdout_labels_job",
    "churn_model_job",
    "clv_model_job",
    "fit_spend_models",
    "expected_values",
    "fit_models",
    "score_customers",
    "campaign_job",
    "cross_sell_job",
    "model_backtest_job",
    "end_to_end_run",
]
