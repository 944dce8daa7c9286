"""Past gold sets against computing each from a shortened history, and models that never see later sales."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shopsight.config import ChurnParams, SpendParams
from shopsight.functions.columns import midnight
from shopsight.models.backtest import backtest_models, past_gold_sets
from shopsight.operators import rfm, warehouse
from shopsight.operators.segments import segment
from shopsight.sources.tables import read_invoice_lines

QUICK = ChurnParams(boosting_rounds=3), SpendParams(boosting_rounds=3)


def test_each_gold_set_is_what_a_shorter_history_gives(spark, odd):
    raw = read_invoice_lines(spark, odd)
    sales, cutoff = warehouse.valid_sales(raw), rfm.cutoff_date(raw)
    sets = past_gold_sets(sales, cutoff)
    assert len(sets) > 5
    for k in (0, 1, 4, len(sets) - 1):
        day = cutoff - dt.timedelta(days=90 * k)
        known = sales if k == 0 else sales.where(F.col("invoice_ts") < midnight(F.lit(day + dt.timedelta(days=90))))
        expected = rfm.label_customers(segment(rfm.rfm_features(known, day)), rfm.holdout_activity(known, day))
        assert sorted(map(tuple, sets[k].select(expected.columns).collect())) == sorted(map(tuple, expected.collect()))
    assert sales.where(F.col("invoice_ts") < midnight(F.lit(cutoff - dt.timedelta(days=90 * len(sets))))).isEmpty()


def made_sales(spark, extra=()):
    """Invented customers who buy every so many days, some of whom stop after a while."""
    rows = []
    for customer in range(60):
        for day in range(customer % 50, 360 if customer % 3 else 60 + 5 * customer, 10 + customer % 7 * 9):
            rows.append((customer, f"{customer}-{day}", dt.datetime(2023, 1, 1, 12) + dt.timedelta(days=day), customer % 10 + 1))
    rows += extra
    return spark.createDataFrame(rows, "customer_id long, invoice string, invoice_ts timestamp_ntz, amount int").withColumn("amount", F.col("amount").cast("decimal(20,4)"))


def test_later_sales_do_not_change_scores(spark):
    cutoff = dt.date(2023, 10, 1)
    later = [(c, f"late-{c}", dt.datetime(2023, 7, 3), 500) for c in range(0, 60, 2)]  # in the holdout of the cutoff before the last one
    plain, more = ({r.cutoff_date: r for r in backtest_models(made_sales(spark, extra), cutoff, *QUICK).collect()} for extra in ((), later))
    days = sorted(plain)
    assert days == sorted(more) and days[-1] == cutoff and days[-2] == dt.date(2023, 7, 3)
    assert all(0 <= r.test_auc <= 1 and r.predicted_spend > 0 for r in (plain[d] for d in days[-2:]))
    assert all(plain[d].predicted_spend == more[d].predicted_spend for d in days[:-1])
    assert plain[days[-2]].actual_spend + 500 * 30 == more[days[-2]].actual_spend
    assert plain[days[-1]].predicted_spend != more[days[-1]].predicted_spend


def test_nothing_to_learn_from(spark):
    cutoff, at = dt.date(2023, 10, 1), dt.datetime(2023, 3, 1)
    frame = made_sales(spark).where("false")
    assert backtest_models(frame, cutoff, *QUICK).count() == 0
    # One customer who bought once: everyone has churned at every cutoff.
    one = made_sales(spark, [(99, "only", at, 5)]).where("customer_id = 99")
    rows = backtest_models(one, cutoff, *QUICK).orderBy("cutoff_date").collect()
    assert [tuple(r) for r in rows] == [(d, 1, 1, 1, 0.0, None, None) for d in (dt.date(2023, 7, 3), cutoff)]
