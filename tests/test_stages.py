"""The stored stage jobs run end to end, rerun without appending, and reload their models."""

from __future__ import annotations

import csv
import glob
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from shopsight.config import RunParams
from shopsight.operators.warehouse import fact_orders
from shopsight.plans import stages
from shopsight.sources.tables import read_delivered_lines, read_source, read_table


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    store = str(tmp_path_factory.mktemp("run-store"))
    raw = read_delivered_lines(spark, data_dir("sf0.001"))
    counts = {r["table_name"]: r["rows"] for r in stages.end_to_end_run(raw, store, RunParams()).collect()}
    return raw, store, counts


def test_counts_follow_the_stages(spark, run):
    raw, store, counts = run
    assert counts["raw_lines"] == raw.count()
    customers = counts["customer_rfm"]
    assert customers > 0
    for name in ("customer_segmented", "customer_gold", "customer_predictions", "customer_marketing_master"):
        assert counts[name] == customers
    assert counts["fact_orders"] <= counts["raw_lines"]


def test_rerun_replaces_tables(spark, run):
    raw, store, counts = run
    stages.build_warehouse(raw, store)
    stages.rfm_feature_job(spark, store)
    assert read_table(spark, store, "raw_lines").count() == counts["raw_lines"]
    assert read_table(spark, store, "customer_rfm").count() == counts["customer_rfm"]


def test_raw_lines_are_stored_unchanged(spark, run):
    _, store, _ = run
    delivered, stored = read_source(spark, data_dir("sf0.001"), "invoice_lines"), read_table(spark, store, "raw_lines")
    assert stored.dtypes == delivered.dtypes and "sheet" in stored.columns
    assert stored.exceptAll(delivered).isEmpty() and delivered.exceptAll(stored).isEmpty()


def test_predictions_are_the_gold_table_with_two_more_columns(spark, run):
    _, store, _ = run
    gold, stored = read_table(spark, store, "customer_gold"), read_table(spark, store, "customer_predictions")
    assert stored.columns == [*gold.columns, "prob_active", "expected_clv"]
    assert stored.select(gold.columns).exceptAll(gold).isEmpty() and stored.count() == gold.count()


def test_reloaded_models_reproduce_predictions(spark, run):
    _, store, _ = run
    before = {r["customer_id"]: r for r in read_table(spark, store, stages.ESTIMATES).collect()}
    after = {r["customer_id"]: r for r in stages.score_customers(spark, store).collect()}
    assert before.keys() == after.keys()
    for k, r in before.items():
        for c in ("prob_active", "conditional_spend", "expected_clv"):
            assert after[k][c] == pytest.approx(r[c], rel=1e-12, abs=1e-300)


def test_winback_export_is_sorted_with_header(spark, run):
    _, store, _ = run
    folder = os.path.join(store, "exports", "crm_campaign_lists", "urgent_high_value_winback_list")
    rows = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*.csv"))):
        with open(part, newline="") as f:
            rows += list(csv.DictReader(f))
    master = read_table(spark, store, "customer_marketing_master")
    expected = master.where(
        master.persona.isin("At Risk", "Can't Lose Them") & (master.expected_clv > 300)
    ).count()
    assert len(rows) == expected
    values = [(-float(r["expected_clv"]), int(r["customer_id"])) for r in rows]
    assert values == sorted(values)
    if rows:
        assert list(rows[0])[:3] == ["customer_id", "recency", "frequency"]
        assert list(rows[0])[-2:] == ["campaign", "campaign_note"]


def test_a_month_of_many_tasks_has_few_fact_files(spark, scratch_dir):
    raw = read_delivered_lines(spark, data_dir("sf0.001")).repartition(8)
    fact = stages.store_fact(fact_orders(raw), scratch_dir)
    assert fact.count() == fact_orders(raw).count()
    months = glob.glob(f"{scratch_dir}/fact_orders/order_month=*")
    assert months and all(len(glob.glob(f"{month}/*.parquet")) == 1 for month in months)


def test_no_task_sorts_many_fact_lines(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(stages, "LINES_PER_FACT_TASK", 500)
    # One busy minute, whose lines compress to almost nothing.
    lines = spark.range(4000).selectExpr("concat('i', id div 10) AS invoice", "timestamp_ntz '2024-05-03 10:00:00' AS invoice_ts", "1L AS quantity")
    fact = stages.store_fact(lines, scratch_dir)
    sizes = [r["count"] for r in fact.groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == 4000 and max(sizes) <= 1000
