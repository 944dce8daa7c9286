"""Per-persona and population reports at customer grain.

Each report is one grouped aggregation over at most a handful of personas;
shares of the total divide by a grand total computed over those few
per-persona rows, never over customer rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsight.functions.rules import LAPSED_VALUABLE


def share_of_total(df: DataFrame, value: str, out: str) -> DataFrame:
    """Add ``out`` = 100 x value / total of value over all rows (a small report table)."""
    total = F.sum(value).over(Window.partitionBy())
    return df.withColumn(out, F.try_divide(F.col(value) * F.lit(100.0), total))


def label_balance(gold: DataFrame, by: str | None = None) -> DataFrame:
    """Customers, churned count and churn rate, overall or per value of ``by``."""
    aggs = [
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum("is_churned"), F.lit(0)).cast("long").alias("churned"),
    ]
    grouped = gold.groupBy(by).agg(*aggs) if by else gold.agg(*aggs)
    return grouped.withColumn(
        "churn_rate", F.try_divide(F.col("churned").cast("double"), F.col("customers"))
    )


def persona_distribution(segmented: DataFrame) -> DataFrame:
    """Customers per persona and their percentage of all segmented customers."""
    counts = segmented.groupBy("persona").agg(F.count(F.lit(1)).alias("customers"))
    return share_of_total(counts, "customers", "pct")


def churn_by_persona(gold: DataFrame) -> DataFrame:
    """Customers, churned count and churn rate per persona."""
    return label_balance(gold, "persona")


def clv_by_persona(pred: DataFrame) -> DataFrame:
    """Mean expected value per persona."""
    return pred.groupBy("persona").agg(F.avg("expected_clv").alias("avg_expected_clv"))


def executive_summary(pred: DataFrame) -> DataFrame:
    """Per persona: customers, mean recency, total and mean expected value, share of all value."""
    summary = pred.groupBy("persona").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.avg("recency").alias("avg_recency_days"),
        F.sum("expected_clv").alias("total_clv"),
        F.avg("expected_clv").alias("avg_clv"),
    )
    return share_of_total(summary, "total_clv", "clv_share_pct")


def at_risk_customers(pred: DataFrame) -> DataFrame:
    """Lapsed valuable customers with recency, spend and expected value."""
    return pred.where(F.col("persona").isin(*LAPSED_VALUABLE)).select(
        "customer_id", "persona", "recency", "monetary", "expected_clv"
    )
