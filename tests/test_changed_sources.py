"""Jobs over tables stored as folders, changed between runs, and with other parameters than the defaults."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopsight import session
from shopsight.functions.rules import persona
from shopsight.models.features import random_split, stratified_split
from shopsight.plans import jobs
from shopsight.sources.feed import parse_records
from shopsight.streaming import feed


def copy_tables(spark, source, target, feed_parts):
    spark.read.parquet(f"{source}/invoice_lines.parquet").write.parquet(f"{target}/invoice_lines.parquet")
    spark.read.parquet(f"{source}/line_feed.parquet").repartition(feed_parts).write.parquet(f"{target}/line_feed.parquet")


def test_feed_table_stored_as_folder_is_read_whole(spark, sf0001, scratch_dir):
    copy_tables(spark, sf0001, scratch_dir, 3)
    for job in (feed.feed_rejects, feed.stream_daily_sales):
        assert job(spark, scratch_dir).count() == job(spark, sf0001).count() > 0


def test_jobs_see_lines_added_since_the_last_call(spark, sf0001, scratch_dir):
    copy_tables(spark, sf0001, scratch_dir, 1)
    before = jobs.cohort_retention_job(spark, scratch_dir).agg(F.sum("active_customers")).first()[0]
    lines = spark.read.parquet(f"{scratch_dir}/invoice_lines.parquet")
    more = lines.where("quantity > 0 and price > 0 and customer_id is not null and invoice not like 'C%'").limit(1)
    more.withColumn("customer_id", F.lit(99_999_999).cast("long")).write.mode("append").parquet(f"{scratch_dir}/invoice_lines.parquet")
    assert jobs.cohort_retention_job(spark, scratch_dir).agg(F.sum("active_customers")).first()[0] == before + 1


def test_personas_with_ten_score_bins(spark):
    best = spark.createDataFrame([(10, 10), (2, 9), (1, 10)], "r_score int, f_score int")
    assert [r[0] for r in best.select(persona()).collect()] == ["Champions", "At Risk", "Can't Lose Them"]


def test_the_two_splits_are_independent(spark):
    rows = spark.range(2000).select(F.col("id").alias("customer_id"), (F.col("id") % 2).alias("is_churned"))
    first = stratified_split(rows).select("customer_id", F.col("split").alias("first"))
    both = first.join(random_split(rows), "customer_id").groupBy("first").agg(F.avg((F.col("split") == "test").cast("int")).alias("share"))
    assert all(0.14 < r.share < 0.26 for r in both.collect())


def test_empty_invoice_is_the_reason(spark):
    # A made-up record with an empty first field.
    record = [(1, None, "till-01", ",85123,MUG,2,2024-12-10 10:00:00,1.50,17850,France")]
    rows = spark.createDataFrame(record, "feed_offset long, arrived_at timestamp_ntz, till string, payload string")
    assert parse_records(rows).first()["reason"] == "invoice"


def test_a_cluster_needs_a_shared_checkpoint_folder():
    class Cluster:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Cluster()
        conf = {}

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.checkpoint_dir(Session())
