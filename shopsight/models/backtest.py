"""How the churn and spend models do on periods after the ones they learned from.

For every past cutoff, boosted trees learn from all customers of the cutoff
before it and score those of this one, so no score knows what came later.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.config import HOLDOUT_DAYS, ChurnParams, SpendParams
from shopsight.models import churn, spend
from shopsight.models.features import TRAIN, fit_concurrently, model_inputs, spend_training_set, training_frame
from shopsight.operators.metrics import roc_auc
from shopsight.operators.periods import past_windows
from shopsight.operators.segments import segment
from shopsight.session import freeze

RESULT = (
    "cutoff_date date, train_customers bigint, test_customers bigint, churned bigint, "
    "actual_spend double, test_auc double, predicted_spend double"
)
# Cutoffs whose models are fitted at the same time.
FITS_AT_ONCE = 8


def past_gold_sets(sales: DataFrame, cutoff: dt.date, days: int = HOLDOUT_DAYS) -> list[DataFrame]:
    """The labelled customers of every cutoff that has any, the latest first, each scored among themselves."""
    windows = freeze(past_windows(sales, cutoff, days))
    periods = windows.agg(F.max("period")).first()[0]
    # The number of cutoffs is bounded by the calendar, not by the data.
    return [freeze(segment(windows.where(F.col("period") == k))) for k in range(0 if periods is None else periods + 1)]


def _learned(earlier: DataFrame, later: DataFrame, churn_params: ChurnParams, spend_params: SpendParams) -> tuple[float | None, float]:
    """ROC area and total expected value of the ``later`` customers, by models of the ``earlier`` ones."""
    customers = training_frame(model_inputs(earlier).withColumn("split", F.lit(TRAIN)))
    spenders = training_frame(model_inputs(spend_training_set(earlier)).withColumns({"split": F.lit(TRAIN), spend.LABEL: F.log1p("holdout_monetary")}))
    try:
        churn_model, _ = churn.fit_candidate("boosting", customers, churn_params)
        spend_model = spend.fit_candidate("boosting", spenders, spend_params)
    finally:
        customers.unpersist()
        spenders.unpersist()
    active = churn.prob_active(churn_model, later, later.columns)
    scored = freeze(spend.predict_spend(spend_model, active, ["is_churned", "prob_active"]))
    auc = roc_auc(scored.select((1 - F.col("prob_active")).alias("score"), F.col("is_churned").alias("label"))).first()["auc"]
    return auc, scored.agg(F.sum(F.col("prob_active") * F.col("predicted_spend"))).first()[0]


def backtest_models(
    sales: DataFrame, cutoff: dt.date, churn_params: ChurnParams = ChurnParams(), spend_params: SpendParams = SpendParams(), days: int = HOLDOUT_DAYS
) -> DataFrame:
    """One row per cutoff with an earlier one to learn from: predicted against actual churn and spend.

    Both learned values are null where the earlier customers all churned, all
    stayed or spent nothing.
    """
    spark = sales.sparkSession
    sets = past_gold_sets(sales, cutoff, days)
    facts = [
        gold.agg(F.count(F.lit(1)), F.sum("is_churned"), F.sum("holdout_monetary"), F.count_if(F.col("holdout_monetary") > 0), F.first("cutoff_date")).first()
        for gold in sets
    ]

    def result(k: int) -> tuple:
        train_customers, train_churned, _, spenders, _ = facts[k + 1]
        customers, churned, spent, _, day = facts[k]
        learnable = 0 < train_churned < train_customers and spenders > 0
        auc, predicted = _learned(sets[k + 1], sets[k], churn_params, spend_params) if learnable else (None, None)
        return day, train_customers, customers, churned, spent, auc, predicted

    results = fit_concurrently(spark, range(len(sets) - 1), result, FITS_AT_ONCE)
    return spark.createDataFrame(list(results.values()), RESULT)
