"""Monthly acquisition cohorts and retention.

Counting works on the distinct (customer, month) pairs of the valid sales:
the first aggregation drops every line to one row per pair with map-side
combining, so the largest account is at most one row per month.  A
customer's cohort is the minimum of their months, found with a window over
that customer's handful of months; no line-grain join is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsight.functions.columns import month_start, months_elapsed
from shopsight.session import freeze


def first_purchase(sales: DataFrame) -> DataFrame:
    """Earliest valid sale per customer and the cohort month it defines."""
    return (
        sales.groupBy("customer_id")
        .agg(F.min("invoice_ts").alias("first_purchase_ts"))
        .withColumn("cohort_month", month_start("first_purchase_ts"))
    )


def assign_cohorts(sales: DataFrame) -> DataFrame:
    """Every valid sale line with its customer's cohort month, its own month and the months between.

    The customers' first months are stored before the join: adaptive execution
    splits a large account's partition only if neither side is still being
    aggregated there.
    """
    firsts = freeze(first_purchase(sales).select("customer_id", "cohort_month"))
    return (
        sales.join(firsts, "customer_id")
        .withColumn("order_month", month_start("invoice_ts"))
        .select(
            "customer_id",
            "invoice",
            "invoice_ts",
            "order_month",
            "cohort_month",
            months_elapsed("order_month", "cohort_month").alias("cohort_index"),
        )
    )


def customer_months(sales: DataFrame) -> DataFrame:
    """Distinct (customer_id, order_month) pairs of the valid sales."""
    return sales.select("customer_id", month_start("invoice_ts").alias("order_month")).distinct()


def cohort_cells(months: DataFrame) -> DataFrame:
    """Each active (customer, month) pair with the customer's cohort month and index."""
    by_customer = Window.partitionBy("customer_id")
    return months.withColumn("cohort_month", F.min("order_month").over(by_customer)).withColumn(
        "cohort_index", months_elapsed("order_month", "cohort_month")
    )


def cohort_activity(sales: DataFrame) -> DataFrame:
    """Distinct active customers per cohort month and months since acquisition."""
    return (
        cohort_cells(customer_months(sales))
        .groupBy("cohort_month", "cohort_index")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )


def cohort_retention(activity: DataFrame) -> DataFrame:
    """Add the cohort size (its index-0 count) and the retention fraction per cell.

    Retention is per month, not cumulative.  The window is per cohort month,
    a few dozen cells each.
    """
    by_cohort = Window.partitionBy("cohort_month")
    size = F.max(F.when(F.col("cohort_index") == 0, F.col("active_customers"))).over(by_cohort)
    return activity.withColumn("cohort_size", size).withColumn(
        "retention", F.try_divide(F.col("active_customers").cast("double"), F.col("cohort_size"))
    )


def retention_matrix(retention: DataFrame, max_index: int, value: str = "retention") -> DataFrame:
    """Wide form: one row per cohort, one column ``m_k`` per index 0..max_index; gaps null."""
    indexes = list(range(max_index + 1))
    wide = retention.groupBy("cohort_month").pivot("cohort_index", indexes).agg(F.first(value))
    return wide.select(
        "cohort_month", *[F.col(str(k)).cast("double").alias(f"m_{k}") for k in indexes]
    )


def approx_cohort_activity(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Cohort cells with a HyperLogLog estimate of their distinct customers.

    Cohort assignment stays exact and starts from distinct (customer, month)
    pairs, so no line is joined; each task keeps one sketch per cell.
    """
    return (
        cohort_cells(customer_months(sales))
        .groupBy("cohort_month", "cohort_index")
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("active_customers_est"))
    )
