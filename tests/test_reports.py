"""Reports without reference SQL, checked against brute-force computations."""

from __future__ import annotations

import math

import numpy as np
import pytest

from conftest import data_dir
from shopsight.models.features import random_split, stratified_split, split_quotas
from shopsight.operators import cohorts
from shopsight.operators import warehouse as wh
from shopsight.operators.distributions import feature_histogram
from shopsight.plans import batch
from shopsight.sources.tables import read_invoice_lines


@pytest.fixture(scope="module")
def rfm(spark):
    return batch.rfm_features(spark, data_dir("sf0.01")).persist()


def test_histogram_matches_numpy(rfm):
    got = feature_histogram(rfm).collect()
    pdf = rfm.toPandas()
    for feature in ("recency", "frequency", "monetary"):
        values = pdf[feature].astype(float).to_numpy()
        counts, edges = np.histogram(values, bins="auto")
        rows = sorted((r for r in got if r["feature"] == feature), key=lambda r: r["bin"])
        assert [r["customers"] for r in rows] == counts.tolist()
        assert np.allclose([r["lower"] for r in rows], edges[:-1])
        assert np.allclose([r["upper"] for r in rows], edges[1:])
        assert sum(r["customers"] for r in rows) == len(values)


def test_density_integrates_to_about_one(spark, rfm):
    dens = batch.feature_density(spark, data_dir("sf0.01")).toPandas()
    for feature, g in dens.groupby("feature"):
        g = g.sort_values("point")
        assert len(g) == 200
        area = np.trapezoid(g["density"], g["x"])
        assert 0.5 < area <= 1.0 + 1e-9


def test_approximate_cohorts_are_close_to_exact(spark):
    sales = wh.valid_sales(read_invoice_lines(spark, data_dir("sf0.1")))
    exact = {(r["cohort_month"], r["cohort_index"]): r["active_customers"]
             for r in cohorts.cohort_activity(sales).collect()}
    approx = {(r["cohort_month"], r["cohort_index"]): r["active_customers_est"]
              for r in cohorts.approx_cohort_activity(sales).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n


def test_wide_matrix_agrees_with_long_table(spark):
    src = data_dir("sf0.01")
    long = {(r["cohort_month"], r["cohort_index"]): r["retention"]
            for r in batch.cohort_retention(spark, src).collect()}
    wide = batch.cohort_matrix(spark, src).collect()
    width = len(wide[0]) - 1
    for row in wide:
        assert row["m_0"] == 1.0
        for k in range(width):
            assert row[f"m_{k}"] == long.get((row["cohort_month"], k))


@pytest.mark.parametrize("parts", [1, 5])
def test_splits_are_exact_and_layout_independent(spark, parts):
    gold = batch.gold_customers(spark, data_dir("sf0.01")).select("customer_id", "is_churned").persist()
    base = {r["customer_id"]: r["split"] for r in stratified_split(gold).collect()}
    moved = {r["customer_id"]: r["split"] for r in stratified_split(gold.repartition(parts)).collect()}
    assert base == moved
    sizes = {r["is_churned"]: r["count"] for r in gold.groupBy("is_churned").count().collect()}
    quotas = split_quotas(sizes, 0.2)
    n = sum(sizes.values())
    assert sum(quotas.values()) == math.ceil(n / 5)
    counts = {}
    for r in gold.collect():
        if base[r["customer_id"]] == "test":
            counts[r["is_churned"]] = counts.get(r["is_churned"], 0) + 1
    assert counts == {c: q for c, q in quotas.items() if q}
    plain = {r["customer_id"]: r["split"] for r in random_split(gold.repartition(parts)).collect()}
    assert sum(v == "test" for v in plain.values()) == math.ceil(n / 5)


def test_quota_largest_remainder():
    assert split_quotas({0: 8, 1: 7}, 0.2) == {0: 2, 1: 1}
    assert split_quotas({0: 5, 1: 5}, 0.2) in ({0: 1, 1: 1},)
    assert sum(split_quotas({0: 1, 1: 14}, 0.2).values()) == 3
