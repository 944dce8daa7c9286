"""Small hand-worked inputs with known answers: warehouse, cohorts, RFM, labels, rules, metrics."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopsight import schema
from shopsight.functions import rules
from shopsight.models.features import balanced_weights
from shopsight.operators import cohorts, metrics, warehouse as wh
from shopsight.operators.campaigns import assign_campaign, winback_list
from shopsight.plans.customers import customer_tables

# Invented invoice lines covering a lower-case cancellation prefix, a repeated
# row, a free line, a guest line, a negative quantity and a sale at the
# cutoff midnight.
LINES = [
    ("1001", "A", "MUG", 2, "2021-01-05 10:00:00", "5.00", 1, "UK"),
    ("1001", "B", "LAMP", 1, "2021-01-05 10:00:00", "20.00", 1, "UK"),
    ("1001", "B", "LAMP", 1, "2021-01-05 10:00:00", "20.00", 1, "UK"),
    ("1002", "A", "mug", 1, "2021-03-31 23:00:00", "5.00", 1, "FR"),
    ("1003", "A", "MUG", 3, "2021-04-01 00:00:00", "5.00", 1, "UK"),
    ("1004", "B", None, 1, "2021-01-02 09:00:00", "0.00", 2, "DE"),
    ("1005", "B", "LAMP", 2, "2021-02-10 00:00:00", "20.00", 2, "DE"),
    ("c1006", "B", "LAMP", -1, "2021-02-11 12:00:00", "20.00", 2, "DE"),
    ("1007", "A", "MUG", 4, "2021-02-15 12:00:00", "5.00", None, "UK"),
    ("1008", "A", "MUG", -2, "2021-03-01 08:00:00", "5.00", 2, "DE"),
    ("1009", "A", "MUG", 1, "2021-05-20 14:00:00", "6.00", 3, "UK"),
    ("C1010", "A", "MUG", -1, "2021-06-30 16:30:00", "6.00", 3, "UK"),
]


def ts(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


@pytest.fixture(scope="module")
def raw(spark):
    rows = [(i, s, d, q, ts(t), Decimal(p), c, co) for i, s, d, q, t, p, c, co in LINES]
    return spark.createDataFrame(rows, schema.RAW_LINE)


def test_fact_keeps_only_identified_priced_lines(raw):
    fact = wh.fact_orders(raw)
    assert fact.count() == 10
    flags = {r["invoice"]: r["is_cancelled"] for r in fact.collect()}
    assert flags["c1006"] == 1 and flags["C1010"] == 1 and flags["1001"] == 0


def test_audit_counts_overlap(raw):
    row = wh.quality_audit(raw).first().asDict()
    assert row == {
        "total_raw_rows": 12,
        "missing_customer_rows": 1,
        "cancelled_rows": 2,
        "valid_sales_rows": 7,
    }


def test_dim_customer_counts_free_lines(raw):
    rows = {(r["customer_id"], r["country"]): r["first_acquisition_ts"] for r in wh.dim_customer(raw).collect()}
    assert len(rows) == 4
    assert rows[(2, "DE")] == ts("2021-01-02 09:00:00")
    assert (1, "FR") in rows and (1, "UK") in rows


def test_dim_product_binary_order_and_plain_mean(raw):
    rows = {r["stock_code"]: (r["description"], r["avg_unit_price"]) for r in wh.dim_product(raw).collect()}
    assert rows["A"] == ("mug", 5.29)
    assert rows["B"] == ("LAMP", 16.0)


def test_cohort_activity_has_gaps(raw):
    act = cohorts.cohort_activity(wh.valid_sales(raw))
    cells = {(str(r["cohort_month"]), r["cohort_index"]): r["active_customers"] for r in act.collect()}
    assert cells == {
        ("2021-01-01", 0): 1,
        ("2021-01-01", 2): 1,
        ("2021-01-01", 3): 1,
        ("2021-02-01", 0): 1,
        ("2021-05-01", 0): 1,
    }
    matrix = cohorts.retention_matrix(cohorts.cohort_retention(act), 3)
    jan = matrix.where(F.col("cohort_month") == dt.date(2021, 1, 1)).first()
    assert (jan["m_0"], jan["m_1"], jan["m_2"], jan["m_3"]) == (1.0, None, 1.0, 1.0)


def test_cutoff_rfm_and_labels(raw):
    tables = customer_tables(raw)
    assert tables.cutoff == dt.date(2021, 4, 1)
    rfm = {r["customer_id"]: (r["recency"], r["frequency"], r["monetary"]) for r in tables.rfm.collect()}
    assert rfm == {1: (0, 2, 55.0), 2: (50, 1, 40.0)}
    gold = {
        r["customer_id"]: (r["holdout_orders"], r["holdout_monetary"], r["is_churned"]) for r in tables.gold.collect()
    }
    assert gold == {1: (1, 15.0, 0), 2: (0, 0.0, 1)}


@pytest.mark.parametrize("r", range(1, 6))
@pytest.mark.parametrize("f", range(1, 6))
def test_persona_grid(spark, r, f):
    grid = {
        5: ["New Customers", "Promising / Potential", "Loyal Customers", "Champions", "Champions"],
        4: ["New Customers", "Promising / Potential", "Loyal Customers", "Champions", "Champions"],
        3: ["Others / Need Attention", "Promising / Potential", "Loyal Customers", "Loyal Customers", "Loyal Customers"],
        2: ["About to Sleep", "About to Sleep", "At Risk", "At Risk", "At Risk"],
        1: ["Hibernating / Lost", "Hibernating / Lost", "Others / Need Attention", "Can't Lose Them", "Can't Lose Them"],
    }
    got = spark.createDataFrame([(r, f)], "r_score int, f_score int").select(rules.persona()).first()[0]
    assert got == grid[r][f - 1]


def test_campaign_thresholds_are_strict(spark):
    values = [300.0, 300.01, 500.0, 500.01, None]
    rows = [(i, "At Risk", v) for i, v in enumerate(values)]
    pred = spark.createDataFrame(rows, "customer_id long, persona string, expected_clv double")
    out = {r["customer_id"]: r["campaign"] for r in assign_campaign(pred).collect()}
    assert out == {
        0: "Standard Retention Push",
        1: "Standard Retention Push",
        2: "Standard Retention Push",
        3: "High-Value Win-Back",
        4: "Standard Retention Push",
    }
    urgent = winback_list(assign_campaign(pred))
    assert sorted(r["customer_id"] for r in urgent.collect()) == [1, 2, 3]
    assert [r["customer_id"] for r in urgent.orderBy("list_position").collect()] == [3, 2, 1]


def test_every_campaign_is_reachable(spark):
    personas = [
        ("Champions", 0.0),
        ("Loyal Customers", 0.0),
        ("Promising / Potential", 0.0),
        ("New Customers", 0.0),
        ("At Risk", 900.0),
        ("At Risk", 10.0),
        ("Can't Lose Them", 0.0),
        ("Hibernating / Lost", 0.0),
    ]
    pred = spark.createDataFrame(
        [(i, p, v) for i, (p, v) in enumerate(personas)], "customer_id long, persona string, expected_clv double"
    )
    got = {r["campaign"] for r in assign_campaign(pred).collect()}
    assert len(got) == 7


def test_roc_area_and_report(spark):
    labels = [0, 0, 1, 1, 1, 0]
    scores = [0.1, 0.4, 0.4, 0.8, 0.6, 0.7]
    df = spark.createDataFrame(list(zip(scores, labels)), "score double, label int")
    auc = metrics.roc_auc(df).first()
    assert (auc["positives"], auc["negatives"]) == (3, 3)
    assert auc["auc"] == pytest.approx(6.5 / 9)
    curve = {r["threshold"]: (r["fpr"], r["tpr"]) for r in metrics.roc_curve(df).collect()}
    assert curve[0.1] == (1.0, 1.0) and curve[0.8] == (0.0, pytest.approx(1 / 3))
    report = metrics.classification_report(df.withColumn("prediction", (F.col("score") > 0.5).cast("int")))
    rows = {r["label"]: r for r in report.collect()}
    for c in ("0", "1"):
        assert rows[c]["precision"] == pytest.approx(2 / 3)
        assert rows[c]["recall"] == pytest.approx(2 / 3)
        assert rows[c]["f1"] == pytest.approx(2 / 3)
        assert rows[c]["support"] == 3
    assert rows["accuracy"]["f1"] == pytest.approx(4 / 6)
    assert rows["accuracy"]["precision"] is None


def test_regression_metrics(spark):
    df = spark.createDataFrame([(100.0, 110.0), (200.0, 190.0), (300.0, 330.0)], "actual double, predicted double")
    row = metrics.regression_metrics(df).first()
    assert row["rows"] == 3
    assert row["mae"] == pytest.approx(16.6667, abs=1e-3)
    assert row["rmse"] == pytest.approx(19.149, abs=1e-3)
    assert row["r2"] == pytest.approx(0.945, abs=1e-3)


def test_balanced_weights(spark):
    df = spark.createDataFrame([(i, 1 if i < 2 else 0) for i in range(10)], "customer_id long, is_churned int")
    w = {r["is_churned"]: r["weight"] for r in balanced_weights(df).collect()}
    assert w == {0: 0.625, 1: 2.5}
