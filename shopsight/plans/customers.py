"""Customer-grain tables from raw invoice lines: cutoff, RFM, scores, personas, labels.

One pass over the valid sales produces both windows' measures per customer;
that customer-grain table is materialized once (it feeds the counts and
order statistics of the quantile scores) and everything after it works at
customer grain.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.config import HOLDOUT_DAYS, SCORE_BINS
from shopsight.functions.columns import money2
from shopsight.operators import rfm as rfm_ops
from shopsight.operators.segments import segment
from shopsight.operators.warehouse import valid_sales
from shopsight.session import freeze


@dataclass
class CustomerTables:
    """The customer tables of one run and the cutoff they share."""

    max_ts: dt.datetime | None
    cutoff: dt.date | None
    windows: DataFrame
    rfm: DataFrame
    activity: DataFrame
    segmented: DataFrame
    gold: DataFrame


def holdout_from_windows(windows: DataFrame) -> DataFrame:
    """Holdout orders and spend of every customer with a holdout sale."""
    return windows.where(F.col("hold_orders") > 0).select(
        "customer_id",
        F.col("hold_orders").cast("long").alias("holdout_orders"),
        money2("hold_amount").alias("holdout_monetary"),
    )


def observation_tables(raw: DataFrame, holdout_days: int = HOLDOUT_DAYS):
    """Cutoff, anchor time and the materialized per-customer window measures."""
    anchor = rfm_ops.cutoff_row(raw, holdout_days).first()
    max_ts, cutoff = anchor["max_ts"], anchor["cutoff_date"]
    sales = valid_sales(raw)
    if cutoff is None:
        windows = sales.limit(0).select(
            "customer_id",
            F.lit(None).cast("timestamp_ntz").alias("last_obs_ts"),
            F.lit(0).cast("long").alias("obs_orders"),
            F.lit(None).cast("decimal(38,4)").alias("obs_amount"),
            F.lit(0).cast("long").alias("hold_orders"),
            F.lit(None).cast("decimal(38,4)").alias("hold_amount"),
        )
        return max_ts, cutoff, windows, dt.date(1970, 1, 1)
    return max_ts, cutoff, freeze(rfm_ops.customer_windows(sales, cutoff)), cutoff


def rfm_table(raw: DataFrame, holdout_days: int = HOLDOUT_DAYS) -> DataFrame:
    """RFM features only, for reports that need no scores or labels."""
    _, _, windows, cutoff = observation_tables(raw, holdout_days)
    return rfm_ops.rfm_from_windows(windows, cutoff)


def customer_tables(
    raw: DataFrame, holdout_days: int = HOLDOUT_DAYS, bins: int = SCORE_BINS
) -> CustomerTables:
    """Cutoff, RFM features, holdout activity, scores, personas and labels from raw lines."""
    max_ts, cutoff, windows, cutoff_for_rfm = observation_tables(raw, holdout_days)
    rfm = rfm_ops.rfm_from_windows(windows, cutoff_for_rfm)
    activity = holdout_from_windows(windows)
    segmented = freeze(segment(rfm, bins))
    gold = rfm_ops.label_customers(segmented, activity)
    return CustomerTables(max_ts, cutoff, windows, rfm, activity, segmented, gold)
