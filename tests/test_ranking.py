"""Exact distributed ranks and quantile bins against pandas, under any partitioning."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shopsight.operators.ranking import edge_positions, order_statistics, quantile_bin, row_positions, running_sums


def qcut_bins(values, q=5):
    return pd.qcut(pd.Series(values), q=q, labels=False).astype(int).add(1).tolist()


def spark_bins(spark, values, q=5, partitions=3, order=("v",)):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "id long, v double")
    out = quantile_bin(df, list(order), q, "bin", partitions=partitions)
    return [r["bin"] for r in out.orderBy("id").collect()]


@pytest.mark.parametrize(
    "values,expected",
    [
        ([1, 2, 3, 4, 5, 6, 7], [1, 1, 2, 3, 4, 5, 5]),
        ([1, 2, 2, 2, 3, 4, 5, 6, 7, 8, 9], [1, 1, 1, 1, 2, 3, 3, 4, 4, 5, 5]),
        ([7, 7, 7, 7, 7], [1, 1, 1, 1, 1]),
        ([3], [1]),
    ],
)
def test_known_bins(spark, values, expected):
    assert spark_bins(spark, values) == expected


def test_equal_values_split_by_id(spark):
    assert spark_bins(spark, [4, 4, 4, 4, 4], order=("v", "id")) == [1, 2, 3, 4, 5]


def test_formula_matches_qcut_for_every_size():
    for n in range(2, 400):
        ranks = np.arange(1, n + 1)
        formula = [max(1, math.ceil(5 * (r - 1) / (n - 1))) for r in ranks]
        edges = edge_positions(n, 5)
        via_edges = [1 + sum(r > m for m in edges) for r in ranks]
        assert via_edges == formula == qcut_bins(ranks)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.integers(min_value=0, max_value=12), min_size=6, max_size=80),
    st.integers(min_value=1, max_value=7),
)
def test_bins_equal_qcut_with_ties(spark, values, partitions):
    try:
        expected = qcut_bins(values)
    except ValueError:
        # pandas refuses repeated edges; the rank formula still applies.
        n = len(values)
        ranks = pd.Series(values).rank(method="min").astype(int)
        expected = [max(1, math.ceil(5 * (r - 1) / (n - 1))) for r in ranks]
    assert spark_bins(spark, values, partitions=partitions) == expected


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(min_value=-50, max_value=50), min_size=1, max_size=60), st.integers(1, 6))
def test_running_sums_and_positions(spark, values, partitions):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, w long")
    out = running_sums(df, ["id"], ["w"], partitions=partitions).orderBy("id").collect()
    expected = np.concatenate([[0], np.cumsum(values)[:-1]]).tolist()
    assert [r["before_w"] for r in out] == expected
    desc = running_sums(df, ["id"], ["w"], descending=True, partitions=partitions).orderBy("id").collect()
    rev = np.concatenate([[0], np.cumsum(values[::-1])[:-1]])[::-1].tolist()
    assert [r["before_w"] for r in desc] == rev
    pos = row_positions(df.withColumn("neg", -df.w), ["neg", "id"], "p", partitions=partitions)
    got = {r["id"]: r["p"] for r in pos.collect()}
    order = sorted(range(len(values)), key=lambda i: (-values[i], i))
    assert [got[i] for i in order] == list(range(1, len(values) + 1))


def test_order_statistics_with_duplicates(spark):
    df = spark.createDataFrame([(v,) for v in [5, 1, 3, 3, 3, 9]], "v long")
    stats = order_statistics(df, ["v"], [1, 2, 4, 5, 6], partitions=4)
    assert {k: v[0] for k, v in stats.items()} == {1: 1, 2: 3, 4: 3, 5: 5, 6: 9}
