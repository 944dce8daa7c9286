"""Deliveries appended, personas compared over time, and SQL over stored tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from shopsight.operators.warehouse import merge_sheets
from shopsight.plans import history
from shopsight.plans.customers import customer_tables
from shopsight.sources.tables import read_invoice_lines, read_source
from shopsight.sources.workbooks import ingest_workbooks
from shopsight.streaming.feed import feed_stream_ingest


def test_union_keeps_every_delivered_row(spark, sf0001):
    got = {r["source"]: r["count"] for r in history.union_periods(spark, sf0001).groupBy("source").count().collect()}
    assert got == {
        "history": read_source(spark, sf0001, "invoice_lines").count(),
        "workbook": ingest_workbooks(spark, sf0001).count(),
        "feed": feed_stream_ingest(spark, sf0001).count(),
    }


def test_persona_before_is_what_the_shorter_history_gives(spark, sf001):
    raw = read_invoice_lines(spark, sf001)
    now = customer_tables(raw)
    earlier = customer_tables(raw, 180)
    # The same history, ended on the day of the cutoff.
    past = customer_tables(raw.where(F.col("invoice_ts") < F.date_add(F.lit(now.cutoff), 1).cast("timestamp_ntz")))
    assert past.cutoff == earlier.cutoff
    before = {r[0]: r[1] for r in past.segmented.select("customer_id", "persona").collect()}
    want = Counter((before.get(r[0]), r[1]) for r in now.segmented.select("customer_id", "persona").collect())
    got = history.persona_migration(spark, sf001).collect()
    assert {(r["persona_before"], r["persona_now"]): r["customers"] for r in got} == want
    shares = Counter()
    for r in got:
        shares[r["persona_before"]] += r["share"]
    assert all(abs(s - 1) < 1e-9 for s in shares.values())


def test_sql_sees_tables_as_last_stored(spark, scratch_dir):
    for rows in (3, 5):
        spark.range(rows).write.mode("overwrite").parquet(f"{scratch_dir}/dim_product")
        assert history.query_tables(spark, scratch_dir, "select count(*) from dim_product").first()[0] == rows


def test_only_days_of_several_sheets_are_compared(spark):
    # Made up for the test: the sheets share the third day.
    rows = [(f"{day}-{k}", dt.datetime(2024, 1, day, 9), sheet) for sheet, day in (("a", 1), ("a", 3), ("b", 3), ("b", 4)) for k in range(20)]
    rows += [("3-0", dt.datetime(2024, 1, 3, 9), "b"), ("none", None, "a"), ("none", None, None), ("1-0", dt.datetime(2024, 1, 1, 9), "a")]
    lines = spark.createDataFrame(rows, "invoice string, invoice_ts timestamp_ntz, sheet string").repartition(4)
    got = merge_sheets(lines).withColumn("part", F.spark_partition_id()).collect()
    want = Counter({f"{day}-{k}": 1 for day in (1, 3, 4) for k in range(20)}) + Counter(["3-0", "none", "1-0"])
    assert Counter(r["invoice"] for r in got) == want
    # Lines of the other days aren't dealt out anew: they still lie in all four partitions.
    assert len({r["part"] for r in got if r["invoice"].startswith(("1-", "4-"))}) == 4
