"""Batch reports equal their reference SQL run in DuckDB on the same tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck
from shopsight.plans import batch, history, jobs
from shopsight.plans.reference_sql import QUERIES

PLANS = {
    "audit_long": history.audit_long,
    "merge_overlapping_sheets": history.merge_overlapping_sheets,
    "match_cancellations": history.match_cancellations,
    "sql_product_sales": history.sql_product_sales,
    "repeat_purchase_interval": history.repeat_purchase_interval,
    "cross_sell_job": jobs.cross_sell_job,
    "fact_orders": batch.fact_orders,
    "valid_sales": batch.valid_sales,
    "dim_customer": batch.dim_customer,
    "dim_product": batch.dim_product,
    "build_warehouse": jobs.build_warehouse,
    "cutoff_date": batch.cutoff_date,
    "first_purchase": batch.first_purchase,
    "assign_cohorts": batch.assign_cohorts,
    "cohort_retention_job": jobs.cohort_retention_job,
    "cohort_matrix": batch.cohort_matrix,
    "holdout_activity": batch.holdout_activity,
    "window_split_sales": batch.window_split_sales,
    "rfm_feature_job": jobs.rfm_feature_job,
    "rfm_segmentation_job": jobs.rfm_segmentation_job,
    "holdout_labels_job": jobs.holdout_labels_job,
    "customer_segments_summary": batch.customer_segments_summary,
    "label_balance": batch.label_balance,
    "persona_distribution": batch.persona_distribution,
    "churn_by_persona": batch.churn_by_persona,
    "model_inputs": batch.model_inputs,
    "spend_training_set": batch.spend_training_set,
    "standardize_features": batch.standardize_features,
    "one_hot_persona": batch.one_hot_persona,
    "balanced_weights": batch.balanced_weights,
    "label_balance_by_split": batch.label_balance_by_split,
    "feature_density": batch.feature_density,
}


def test_every_reference_statement_has_a_plan():
    assert set(QUERIES) == set(PLANS)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, sf001, name):
    got = PLANS[name](spark, sf001)
    want = duck(sf001).execute(QUERIES[name])
    assert_same_rows(got, want, rel=1e-7)


@pytest.mark.parametrize("name", [
    "rfm_segmentation_job", "holdout_labels_job", "dim_product", "cohort_matrix",
    "audit_long", "merge_overlapping_sheets", "match_cancellations", "sql_product_sales", "repeat_purchase_interval",
    "cross_sell_job",
])
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    got = PLANS[name](spark, odd)
    want = duck(odd).execute(QUERIES[name])
    assert_same_rows(got, want, rel=1e-7)
