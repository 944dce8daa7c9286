"""Campaign assignment and the urgent win-back list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.config import HIGH_VALUE_CLV, URGENT_MIN_CLV
from shopsight.functions import rules
from shopsight.operators.ranking import row_positions


def assign_campaign(pred: DataFrame, high_value: float = HIGH_VALUE_CLV) -> DataFrame:
    """Add ``campaign`` and ``campaign_note`` from persona and expected value."""
    return (
        pred.withColumn("_campaign", rules.campaign(high_value))
        .withColumn("campaign", F.col("_campaign.campaign"))
        .withColumn("campaign_note", F.col("_campaign.campaign_note"))
        .drop("_campaign")
    )


def winback_list(master: DataFrame, min_clv: float = URGENT_MIN_CLV) -> DataFrame:
    """Lapsed valuable customers with expected value strictly above ``min_clv``.

    ``list_position`` numbers them by expected value, highest first, then by
    customer id; the numbering is a distributed running count, not a
    one-task window.
    """
    urgent = master.where(
        F.col("persona").isin(*rules.LAPSED_VALUABLE) & (F.col("expected_clv") > F.lit(min_clv))
    ).withColumn("_neg_clv", -F.col("expected_clv"))
    ranked = row_positions(urgent, ["_neg_clv", "customer_id"], "list_position")
    return ranked.select("list_position", *master.columns)
