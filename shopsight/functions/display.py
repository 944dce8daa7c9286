"""Display formatting for report tables: fixed decimals, currency and percentages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fixed(value: str | Column, places: int) -> Column:
    """Number as text with exactly ``places`` decimals and no grouping, as in ``104.3``."""
    v = F.col(value) if isinstance(value, str) else value
    return F.format_string(f"%.{places}f", v)


def money(value: str | Column) -> Column:
    """``$`` then the amount with comma thousands separators and 2 decimals; minus after ``$``."""
    v = F.col(value) if isinstance(value, str) else value
    body = F.format_number(F.abs(v), 2)
    return F.when(v.isNull(), F.lit(None)).otherwise(
        F.concat(F.lit("$"), F.when(F.round(v, 2) < 0, F.lit("-")).otherwise(F.lit("")), body)
    )


def percent(value: str | Column, places: int = 1) -> Column:
    """Number with ``places`` decimals followed by ``%``."""
    return F.concat(fixed(value, places), F.lit("%"))


def format_summary(summary: DataFrame) -> DataFrame:
    """The executive summary rendered for display."""
    return summary.select(
        "persona",
        "customer_count",
        fixed("avg_recency_days", 1).alias("avg_recency_days"),
        money("total_clv").alias("total_clv"),
        money("avg_clv").alias("avg_clv"),
        percent("clv_share_pct").alias("clv_share_pct"),
    )
