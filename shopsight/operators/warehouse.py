"""Star schema from raw invoice lines: fact lines, customer and product dimensions, audit.

All of these are single-pass scans or one grouped aggregation with map-side
partial aggregation, so a hot key (one wholesale account holding a large
share of the lines) collapses to one partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.functions.columns import (
    is_cancelled,
    is_identified_priced,
    is_valid_sale,
    line_amount,
)

LINE_COLUMNS = ["invoice", "stock_code", "description", "customer_id", "invoice_ts", "quantity", "price"]


def union_periods(*frames: DataFrame) -> DataFrame:
    """Append period extracts by column name, keeping every duplicate row."""
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out


def merge_sheets(lines: DataFrame) -> DataFrame:
    """``lines`` without copies that another sheet delivers again.

    A line stays as often as the sheet with most copies of it has it, so
    repeats within one sheet are kept.  Copies have the same time, so only
    lines of days that several sheets deliver are compared; the others stay
    where they are.
    """
    columns = [c for c in lines.columns if c != "sheet"]
    dated = lines.withColumn("_day", F.to_date("invoice_ts"))
    sheets = dated.select("_day", "sheet").distinct().groupBy("_day").agg((F.count(F.lit(1)) > 1).alias("_shared"))
    # One row for each day of the calendar.
    days = F.broadcast(sheets.withColumnRenamed("_day", "_delivered"))
    dated = dated.join(days, F.col("_day").eqNullSafe(F.col("_delivered")))
    # Dealt by line once, for both counts.
    shared = dated.where("_shared").select(*columns, "sheet").repartition(*columns)
    copies = shared.groupBy(*columns, "sheet").agg(F.count(F.lit(1)).alias("_copies"))
    most = copies.groupBy(*columns).agg(F.max("_copies").alias("_copies"))
    merged = most.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_copies"))).select(*columns)
    return dated.where("not _shared").select(*columns).unionByName(merged)


def fact_orders(raw: DataFrame) -> DataFrame:
    """Identified, positively priced lines with their signed amount and cancellation flag.

    Cancellations, negative quantities and repeated rows stay; measures filter
    them later.
    """
    return raw.where(is_identified_priced()).select(
        *LINE_COLUMNS,
        line_amount().alias("total_price"),
        is_cancelled().alias("is_cancelled"),
    )


def valid_sales(raw: DataFrame) -> DataFrame:
    """The sales every measure counts, with their exact amount."""
    return raw.where(is_valid_sale()).select(*LINE_COLUMNS, line_amount().alias("amount"))


def sales_from_fact(fact: DataFrame) -> DataFrame:
    """Valid sales of a stored fact table: not cancelled and quantity above zero."""
    return fact.where((F.col("is_cancelled") == 0) & (F.col("quantity") > 0)).withColumnRenamed(
        "total_price", "amount"
    )


def dim_customer(raw: DataFrame) -> DataFrame:
    """Earliest time per identified customer and country, over every raw line.

    Free lines and cancellations count, so they can set the date; a customer
    seen under several countries has several rows.
    """
    return (
        raw.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "country")
        .agg(F.min("invoice_ts").alias("first_acquisition_ts"))
    )


def dim_product(raw: DataFrame) -> DataFrame:
    """Greatest description (code-point order) and mean unit price per stock code.

    The mean is unweighted over every raw line of the code and exact, rounded
    half away from zero to 2 places.  Lines first collapse to one row per
    (code, description) with hash aggregation; the string maximum then runs
    over that small table.
    """
    per_text = (
        raw.where(F.col("stock_code").isNotNull())
        .groupBy("stock_code", "description")
        .agg(F.sum("price").alias("_sum"), F.count("price").alias("_n"))
    )
    return (
        per_text.groupBy("stock_code")
        .agg(
            F.max("description").alias("description"),
            F.sum("_sum").alias("_sum"),
            F.sum("_n").alias("_n"),
        )
        .select(
            "stock_code",
            "description",
            F.round(
                F.col("_sum").cast("decimal(38,18)") / F.col("_n").cast("decimal(20,0)"), 2
            )
            .cast("double")
            .alias("avg_unit_price"),
        )
    )


def quality_audit(raw: DataFrame) -> DataFrame:
    """Four overlapping row counts in one pass over the raw lines."""
    return raw.agg(
        F.count(F.lit(1)).alias("total_raw_rows"),
        F.count_if(F.col("customer_id").isNull()).alias("missing_customer_rows"),
        F.count_if(is_cancelled() == 1).alias("cancelled_rows"),
        F.count_if(is_valid_sale()).alias("valid_sales_rows"),
    )


def audit_long(audit: DataFrame) -> DataFrame:
    """The audit row shown transposed: one row per measure."""
    cols = audit.columns
    return audit.unpivot([], cols, "measure", "row_count")
