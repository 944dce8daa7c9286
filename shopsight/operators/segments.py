"""Quintile RFM scores, segment codes and personas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.config import SCORE_BINS
from shopsight.functions.rules import persona
from shopsight.operators.ranking import quantile_bins


def rfm_scores(rfm: DataFrame, q: int = SCORE_BINS, partitions: int | None = None) -> DataFrame:
    """Add r_score, f_score, m_score, rfm_segment and rfm_score_sum.

    Recency and monetary: equal values share the lowest rank; recency scores
    run from q (most recent) down to 1.  Frequency ranks by frequency then
    customer id, so equal frequencies are split across bins.
    """
    specs = {"_r_bin": ["recency"], "f_score": ["frequency", "customer_id"], "m_score": ["monetary"]}
    scored = quantile_bins(rfm, specs, q, partitions=partitions)
    r = (F.lit(q + 1) - F.col("_r_bin")).cast("int")
    return scored.select(
        *rfm.columns,
        r.alias("r_score"),
        F.col("f_score"),
        F.col("m_score"),
        F.concat(r.cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")).alias(
            "rfm_segment"
        ),
        (r + F.col("f_score") + F.col("m_score")).cast("int").alias("rfm_score_sum"),
    )


def segment(rfm: DataFrame, q: int = SCORE_BINS, partitions: int | None = None) -> DataFrame:
    """Scores plus the persona from the (R, F) rule grid."""
    return rfm_scores(rfm, q, partitions).withColumn("persona", persona())


def score_pair_counts(segmented: DataFrame) -> DataFrame:
    """Customers per (r_score, f_score) pair, with the persona the pair maps to."""
    return segmented.groupBy("r_score", "f_score").agg(F.count(F.lit(1)).alias("customers")).withColumn(
        "persona", persona()
    )
