"""Customer features and outcomes at every past cutoff, from one aggregation of the sales.

Cutoffs lie a fixed number of days apart, so every sale falls into one period
between two of them.  Lines are first reduced to one row per customer and
period; running totals over these give what was known at each cutoff, and the
next period what came after it.  The sales are read once, however many cutoffs
there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsight.config import HOLDOUT_DAYS
from shopsight.functions.columns import midnight, money2, whole_days

_DAY_US = 86_400_000_000


def past_windows(sales: DataFrame, cutoff: dt.date, days: int = HOLDOUT_DAYS) -> DataFrame:
    """One row per customer and past cutoff before which they had bought: RFM features and what they bought next.

    ``period`` 0 is ``cutoff`` itself, whose holdout lasts to the end of the
    sales; period k lies k x ``days`` earlier and ends where k - 1 begins.
    """
    before = F.timestamp_diff("MICROSECOND", F.col("invoice_ts"), midnight(F.lit(cutoff)))
    period = F.when(before <= 0, F.lit(0)).otherwise(F.ceil(before.cast("decimal(20,0)") / F.lit(days * _DAY_US))).cast("int")
    invoices = sales.groupBy("customer_id", "invoice", period.alias("at")).agg(F.max("invoice_ts").alias("last_ts"), F.sum("amount").alias("amount"))
    # An invoice that spans periods is counted where it began.
    new = F.col("at") == F.max("at").over(Window.partitionBy("customer_id", "invoice"))
    active = invoices.withColumn("new", new).groupBy("customer_id", "at").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if("new").alias("new_orders"), F.sum("amount").alias("amount"), F.max("last_ts").alias("last_ts")
    )
    by_age = Window.partitionBy("customer_id").orderBy(F.desc("at"))
    so_far = by_age.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = active.select(
        "customer_id", "at",
        F.max("last_ts").over(so_far).alias("last_ts"), F.sum("new_orders").over(so_far).alias("frequency"), F.sum("amount").over(so_far).alias("spent"),
        *[F.lead(c).over(by_age).alias(f"next_{c}") for c in ("at", "orders", "amount")],
    ).where("at > 0")
    # What is known after a period holds at every cutoff up to the next period with sales.
    each = known.withColumn("period", F.explode(F.sequence(F.coalesce("next_at", F.lit(0)), F.col("at") - 1)))
    follows = F.col("period") == F.col("next_at")
    day = F.date_sub(F.lit(cutoff), F.col("period") * days)
    return each.select(
        "period", day.alias("cutoff_date"), "customer_id",
        whole_days("last_ts", midnight(day)).alias("recency"), F.col("frequency").cast("long").alias("frequency"), money2("spent").alias("monetary"),
        F.coalesce(F.when(follows, F.col("next_orders")), F.lit(0)).cast("long").alias("holdout_orders"),
        F.coalesce(F.when(follows, money2("next_amount")), F.lit(0.0)).alias("holdout_monetary"),
    ).withColumn("is_churned", (F.col("holdout_orders") == 0).cast("int"))
