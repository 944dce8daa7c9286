"""Cutoff, observation and holdout windows, RFM features, holdout activity and labels.

The cutoff is one scalar, computed once and passed on as a literal: the scan
of the fact table can then push ``invoice_ts < cutoff`` down to the Parquet
reader, and a month-partitioned table is pruned.

RFM features and holdout activity come from one two-level aggregation over
the valid sales: first per (customer, invoice, window), which spreads even the
largest account over many tasks and reduces lines to invoices, then per
customer, where map-side partial aggregation leaves one row per task and key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.config import HOLDOUT_DAYS
from shopsight.functions.columns import is_identified_priced, midnight, money2, whole_days

OBSERVATION = "observation"
HOLDOUT = "holdout"


def cutoff_row(lines: DataFrame, holdout_days: int = HOLDOUT_DAYS, fact: bool = False) -> DataFrame:
    """One row: the latest fact time and the cutoff date ``holdout_days`` before its date.

    ``lines`` are raw lines (``fact=False``) or an already filtered fact table;
    cancellations and negative quantities count for the anchor.
    """
    src = lines if fact else lines.where(is_identified_priced())
    return src.agg(F.max("invoice_ts").alias("max_ts")).select(
        "max_ts", F.date_sub(F.to_date("max_ts"), holdout_days).alias("cutoff_date")
    )


def cutoff_date(lines: DataFrame, holdout_days: int = HOLDOUT_DAYS, fact: bool = False) -> dt.date | None:
    """The cutoff date as a Python value, so later plans carry it as a literal."""
    row = cutoff_row(lines, holdout_days, fact).first()
    return None if row is None else row["cutoff_date"]


def tag_windows(sales: DataFrame, cutoff: dt.date) -> DataFrame:
    """Add ``window``: observation strictly before the cutoff midnight, holdout from it on."""
    start = midnight(F.lit(cutoff))
    return sales.withColumn(
        "window", F.when(F.col("invoice_ts") < start, F.lit(OBSERVATION)).otherwise(F.lit(HOLDOUT))
    )


def observation_window(sales: DataFrame, cutoff: dt.date) -> DataFrame:
    return sales.where(F.col("invoice_ts") < midnight(F.lit(cutoff)))


def holdout_window(sales: DataFrame, cutoff: dt.date) -> DataFrame:
    return sales.where(F.col("invoice_ts") >= midnight(F.lit(cutoff)))


def customer_windows(sales: DataFrame, cutoff: dt.date) -> DataFrame:
    """Per customer: observation and holdout measures in one pass over valid sales.

    Columns: customer_id, last_obs_ts, obs_orders, obs_amount, hold_orders,
    hold_amount (amounts exact and unrounded; null where a window is empty).
    """
    start = midnight(F.lit(cutoff))
    per_invoice = (
        sales.select(
            "customer_id",
            "invoice",
            "invoice_ts",
            "amount",
            (F.col("invoice_ts") >= start).alias("in_holdout"),
        )
        .groupBy("customer_id", "invoice", "in_holdout")
        .agg(F.max("invoice_ts").alias("last_ts"), F.sum("amount").alias("amount"))
    )
    obs = ~F.col("in_holdout")
    hold = F.col("in_holdout")
    return per_invoice.groupBy("customer_id").agg(
        F.max(F.when(obs, F.col("last_ts"))).alias("last_obs_ts"),
        F.count(F.when(obs, F.lit(1))).alias("obs_orders"),
        F.sum(F.when(obs, F.col("amount"))).alias("obs_amount"),
        F.count(F.when(hold, F.lit(1))).alias("hold_orders"),
        F.sum(F.when(hold, F.col("amount"))).alias("hold_amount"),
    )


def rfm_from_windows(windows: DataFrame, cutoff: dt.date) -> DataFrame:
    """RFM features of customers with at least one observation sale."""
    return windows.where(F.col("obs_orders") > 0).select(
        "customer_id",
        whole_days("last_obs_ts", midnight(F.lit(cutoff))).alias("recency"),
        F.col("obs_orders").cast("long").alias("frequency"),
        money2("obs_amount").alias("monetary"),
    )


def rfm_features(sales: DataFrame, cutoff: dt.date) -> DataFrame:
    """Recency (whole days to the cutoff), distinct invoices and spend before the cutoff."""
    return rfm_from_windows(customer_windows(observation_window(sales, cutoff), cutoff), cutoff)


def holdout_activity(sales: DataFrame, cutoff: dt.date) -> DataFrame:
    """Distinct invoices and spend per customer from the cutoff on, new customers included."""
    hold = holdout_window(sales, cutoff)
    per_invoice = hold.groupBy("customer_id", "invoice").agg(F.sum("amount").alias("amount"))
    return per_invoice.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("holdout_orders"),
        money2(F.sum("amount")).alias("holdout_monetary"),
    )


def label_customers(segmented: DataFrame, activity: DataFrame) -> DataFrame:
    """Left-join holdout activity to the scored customers; zero-fill and flag churn.

    A customer with no holdout order is churned.  Customers first seen in the
    holdout are not in ``segmented`` and get no row.
    """
    joined = segmented.join(activity, "customer_id", "left")
    orders = F.coalesce(F.col("holdout_orders"), F.lit(0)).cast("long")
    return joined.select(
        *segmented.columns,
        orders.alias("holdout_orders"),
        F.coalesce(F.col("holdout_monetary"), F.lit(0.0)).alias("holdout_monetary"),
        (orders == 0).cast("int").alias("is_churned"),
    )
