"""Batch reports over a folder of source tables, one function of (spark, source_dir) each.

These compute straight from the raw invoice lines without storing anything,
so each is a single lazily planned DataFrame (apart from the small actions
that fix the cutoff and the quantile edges).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.config import NUMERIC_FEATURES
from shopsight.models import features as feats
from shopsight.operators import cohorts as cohort_ops
from shopsight.operators import distributions as dist
from shopsight.operators import reports
from shopsight.operators import rfm as rfm_ops
from shopsight.operators import warehouse as wh
from shopsight.operators.segments import score_pair_counts
from shopsight.plans.customers import customer_tables, rfm_table
from shopsight.sources.tables import read_invoice_lines


def _raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_invoice_lines(spark, source_dir)


def fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Identified, positively priced lines with signed amount and cancellation flag."""
    return wh.fact_orders(_raw(spark, source_dir))


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """First acquisition time per customer and country."""
    return wh.dim_customer(_raw(spark, source_dir))


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Description and mean unit price per stock code."""
    return wh.dim_product(_raw(spark, source_dir))


def valid_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shared sales filter with exact amounts."""
    return wh.valid_sales(_raw(spark, source_dir))


def cutoff_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest fact time and the cutoff date 90 days before its date."""
    return rfm_ops.cutoff_row(_raw(spark, source_dir))


def first_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earliest valid sale per customer and its cohort month."""
    return cohort_ops.first_purchase(wh.valid_sales(_raw(spark, source_dir)))


def assign_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every valid sale line with cohort month, order month and months elapsed."""
    return cohort_ops.assign_cohorts(wh.valid_sales(_raw(spark, source_dir)))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Long cohort table: active customers, cohort size and retention per cell."""
    activity = cohort_ops.cohort_activity(wh.valid_sales(_raw(spark, source_dir)))
    return cohort_ops.cohort_retention(activity)


def cohort_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wide retention matrix, one column per month since acquisition."""
    sales = wh.valid_sales(_raw(spark, source_dir))
    span = sales.agg(
        cohort_ops.months_elapsed(
            cohort_ops.month_start(F.max("invoice_ts")), cohort_ops.month_start(F.min("invoice_ts"))
        ).alias("k")
    ).first()["k"]
    long = cohort_ops.cohort_retention(cohort_ops.cohort_activity(sales))
    return cohort_ops.retention_matrix(long, int(span or 0))


def approx_cohort_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cohort cells with approximate distinct customers (1% relative standard error)."""
    return cohort_ops.approx_cohort_activity(wh.valid_sales(_raw(spark, source_dir)))


def holdout_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and spend per customer in the holdout window."""
    raw = _raw(spark, source_dir)
    cutoff = rfm_ops.cutoff_date(raw)
    sales = wh.valid_sales(raw)
    if cutoff is None:
        return sales.select("customer_id").limit(0).withColumn("holdout_orders", F.lit(0).cast("long")).withColumn(
            "holdout_monetary", F.lit(0.0)
        )
    return rfm_ops.holdout_activity(sales, cutoff)


def window_split_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every valid sale tagged observation or holdout around the cutoff."""
    raw = _raw(spark, source_dir)
    cutoff = rfm_ops.cutoff_date(raw)
    sales = wh.valid_sales(raw).select("customer_id", "invoice", "invoice_ts", "amount")
    if cutoff is None:
        return sales.withColumn("window", F.lit(rfm_ops.OBSERVATION))
    return rfm_ops.tag_windows(sales, cutoff)


def rfm_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return rfm_table(_raw(spark, source_dir))


def segmented_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_tables(_raw(spark, source_dir)).segmented


def gold_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_tables(_raw(spark, source_dir)).gold


def customer_segments_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per (R, F) score pair and the persona of the pair."""
    return score_pair_counts(segmented_customers(spark, source_dir))


def label_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size and churn rate of the labelled population."""
    return reports.label_balance(gold_customers(spark, source_dir))


def persona_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers and share per persona, largest first."""
    out = reports.persona_distribution(segmented_customers(spark, source_dir))
    return out.orderBy(F.desc("customers"), "persona")


def churn_by_persona(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which personas churn most: customers, churned and churn rate per persona."""
    out = reports.churn_by_persona(gold_customers(spark, source_dir))
    return out.orderBy(F.desc("churn_rate"), "persona")


def feature_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Equal-width histogram counts of recency, frequency and monetary."""
    return dist.feature_histogram(rfm_features(spark, source_dir))


def feature_density(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gaussian kernel densities of recency, frequency and monetary on a 200-point grid."""
    return dist.feature_density(rfm_features(spark, source_dir))


def model_inputs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The model-ready customer table."""
    return feats.model_inputs(gold_customers(spark, source_dir))


def spend_training_set(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with holdout spend and its log."""
    return feats.spend_training_set(gold_customers(spark, source_dir)).select(
        "customer_id", "holdout_monetary", "log_spend"
    )


def stratified_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact, reproducible 80/20 split of the gold customers by churn class."""
    gold = gold_customers(spark, source_dir)
    return feats.stratified_split(gold.select("customer_id", "is_churned")).select(
        "customer_id", "is_churned", "split"
    )


def random_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact, reproducible 80/20 split of the spend training customers."""
    spenders = feats.spend_training_set(gold_customers(spark, source_dir)).select("customer_id")
    return feats.random_split(spenders).select("customer_id", "split")


def label_balance_by_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers, churned and churn rate in the train and test parts."""
    return reports.label_balance(stratified_split(spark, source_dir), "split")


def standardize_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Z-scores of the seven numeric features, fitted on all gold customers."""
    inputs = feats.model_inputs(gold_customers(spark, source_dir))
    scaler = feats.fit_standardizer(inputs)
    return scaler.transform(inputs).select("customer_id", *[f"z_{c}" for c in NUMERIC_FEATURES])


def one_hot_persona(spark: SparkSession, source_dir: str) -> DataFrame:
    """Long persona indicators, fitted on all gold customers: one row per customer and kept category."""
    inputs = feats.model_inputs(gold_customers(spark, source_dir))
    categories = feats.fit_categories(inputs)
    if not categories:
        return inputs.select("customer_id").limit(0).select(
            "customer_id", F.lit(None).cast("string").alias("indicator"), F.lit(0).alias("value")
        )
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("indicator"),
                (F.col("persona") == F.lit(c)).cast("int").alias("value"),
            )
            for c in categories
        ]
    )
    return inputs.select("customer_id", F.explode(cells).alias("c")).select(
        "customer_id", "c.indicator", F.coalesce(F.col("c.value"), F.lit(0)).alias("value")
    )


def balanced_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class-balancing weights over all gold customers."""
    gold = gold_customers(spark, source_dir).select("customer_id", "is_churned")
    return feats.balanced_weights(gold).select("customer_id", "is_churned", "weight")
