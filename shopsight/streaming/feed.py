"""Keeping the warehouse current from the line feed with Structured Streaming.

The feed is read as a file stream and every micro-batch goes through
``foreachBatch``.  Each batch writes only to folders named after its epoch
(``.../epoch=N/``) with overwrite, so a batch retried after a failure
replaces its own output and never doubles it; the stream's checkpoint
decides which epochs are done.  Derived tables are pure functions of those
epoch folders and the history, recomputed only for the partitions a batch
touched and written with dynamic partition overwrite:

==========================  ===============================================
``rejects/epoch=N``         quarantined records with their reason
``accepted/epoch=N/sale_month=M``  parsed first deliveries (the stored feed lines)
``raw/source=S/epoch=N``    the raw invoice lines: the history's and, appended, the feed's
``audit/epoch=N``           the batch's record and line counts
``fact/source=S/epoch=N``  the feed's fact lines (and the history's, when no stored
                            warehouse fact table is given to read in place)
``daily_sales/sale_month=M``  valid-sales revenue per day and country
``customer_totals/bucket=B``  running totals per customer (one row each)
``cohort_cells/bucket=B``   cohort activity counts of the customers in bucket B
``rfm/bucket=B``            RFM features over history plus feed
``rfm_cutoffs/epoch=N``     the cutoff each refresh used
==========================  ===============================================

Redeliveries are found by a digest of (till, payload): the smallest offset
wins, and earlier epochs are consulted only for the sale months present in the
batch (a redelivered record carries the same sale time), so the lookup reads a
bounded slice of history, not all of it.  When files arrive out of order, a
record may turn out to be the first delivery of a line that is already stored.
It is then stored too, with the offset that it ``replaces``: the line itself is
the same and counts once, and readers leave out the replaced record.

Customer-keyed tables are split into hash buckets of the customer id.  A
batch recomputes only the buckets of the customers it touched, from the
history's compact per-customer tables and the feed's epoch folders; a moved
cutoff recomputes every RFM bucket, since every recency changes.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsight.config import HOLDOUT_DAYS
from shopsight.functions.columns import (
    is_cancelled,
    is_identified_priced,
    is_valid_sale,
    line_amount,
    midnight,
    money2,
    month_start,
    whole_days,
)
from shopsight.operators import cohorts as cohort_ops
from shopsight.operators import warehouse as wh
from shopsight.schema import FEED_RECORD, RAW_LINE_COLUMNS, RAW_LINE_FIELDS
from shopsight.session import checkpoint_dir, store_dir
from shopsight.sources import feed as feed_parse
from shopsight.sources.tables import read_invoice_lines, source_version, table_path

FEED_COLUMNS = ["feed_offset", "arrived_at", "till", *RAW_LINE_COLUMNS]

_ACCEPTED = T.StructType(
    [
        T.StructField("feed_offset", T.LongType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        T.StructField("till", T.StringType()),
        T.StructField("invoice", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_ts", T.TimestampNTZType()),
        T.StructField("price", T.DecimalType(18, 4)),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("digest", T.StringType()),
        T.StructField("replaces", T.LongType()),
        T.StructField("epoch", T.LongType()),
        T.StructField("sale_month", T.DateType()),
    ]
)
_REJECTS = T.StructType(
    [
        T.StructField("feed_offset", T.LongType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        T.StructField("till", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("epoch", T.LongType()),
    ]
)
_AUDIT_COUNTS = [
    "records",
    "rejected",
    "redelivered",
    "accepted_lines",
    "missing_customer_lines",
    "cancelled_lines",
    "valid_sales_lines",
]
_AUDIT = T.StructType(
    [
        *[T.StructField(c, T.LongType()) for c in _AUDIT_COUNTS],
        T.StructField("max_fact_ts", T.TimestampNTZType()),
        T.StructField("epoch", T.LongType()),
    ]
)
_INVOICES = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("invoice", T.StringType()),
        T.StructField("spend", T.DecimalType(38, 4)),
        T.StructField("first_ts", T.TimestampNTZType()),
        T.StructField("last_ts", T.TimestampNTZType()),
        T.StructField("epoch", T.LongType()),
        T.StructField("bucket", T.IntegerType()),
    ]
)
_ARRIVALS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("feed_offset", T.LongType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        T.StructField("replaces", T.LongType()),
        T.StructField("epoch", T.LongType()),
        T.StructField("bucket", T.IntegerType()),
    ]
)
_MONTHS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_month", T.DateType()),
        T.StructField("epoch", T.LongType()),
        T.StructField("bucket", T.IntegerType()),
    ]
)
_TXN = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("invoice", T.StringType()),
        T.StructField("invoice_ts", T.TimestampNTZType()),
        T.StructField("amount", T.DecimalType(38, 4)),
        T.StructField("epoch", T.LongType()),
        T.StructField("bucket", T.IntegerType()),
    ]
)
_CUTOFFS = T.StructType(
    [
        T.StructField("max_ts", T.TimestampNTZType()),
        T.StructField("cutoff_date", T.DateType()),
        T.StructField("recomputed_buckets", T.IntegerType()),
        T.StructField("epoch", T.LongType()),
    ]
)


_STORED_RAW = T.StructType([*RAW_LINE_FIELDS, T.StructField("source", T.StringType()), T.StructField("epoch", T.LongType())])
_READY = T.StructType([T.StructField("buckets", T.IntegerType())])
LINES_PER_BUCKET = 5_000_000
# Records whose first deliveries one task sorts out in memory.
RECORDS_PER_TASK = 200_000


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A stored folder with a declared schema, or no rows when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def _current(records: DataFrame) -> DataFrame:
    """``records`` without those that an earlier delivery has replaced."""
    replaced = records.where(F.col("replaces").isNotNull()).select(F.col("replaces").alias("feed_offset"))
    if replaced.isEmpty():
        # Files came in order: no need to move every record for the join.
        return records
    return records.join(replaced, "feed_offset", "left_anti")


def _overwrite(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    dynamic: bool = False,
    gather: bool = False,
) -> None:
    """Write ``df`` over ``path``; with ``gather``, few tasks per partition value.

    Gathering writes few files per month or bucket instead of one per task and
    value; adaptive execution gives a large month or bucket several tasks.
    """
    if gather and partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite")
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


class FeedJob:
    """The streaming job over one feed, with the invoice-line history it extends."""

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        history: DataFrame | None = None,
        buckets: int | None = None,
        holdout_days: int = HOLDOUT_DAYS,
        history_fact: str | None = None,
    ):
        """``history`` are the raw invoice lines the feed extends.  With
        ``history_fact``, the folder of an already stored fact table of those
        lines, the job reads it in place instead of storing its own copy."""
        self.spark = spark
        self.store = store.rstrip("/")
        self.history = history
        self.history_fact = history_fact
        self.holdout_days = holdout_days
        checkpoint_dir(spark)
        stored = _read(spark, self.path("history_ready"), _READY).collect()
        if stored:
            # A store keeps the bucket count it was created with.
            self.buckets = stored[0]["buckets"]
        else:
            self.buckets = buckets or self._buckets_for_history()

    def _buckets_for_history(self) -> int:
        """One bucket per LINES_PER_BUCKET history lines, so a bucket of the
        per-invoice history table stays a task's worth of data."""
        if self.history is None:
            return 1
        lines = self.history.count()
        return max(1, math.ceil(lines / LINES_PER_BUCKET))

    def path(self, *parts: str) -> str:
        return "/".join([self.store, *parts])

    def bucket(self) -> F.Column:
        return F.pmod(F.xxhash64(F.col("customer_id")), F.lit(self.buckets)).cast("int")

    # ---- history, once per store -------------------------------------------------

    def prepare_history(self) -> None:
        """Write the history's fact lines and compact per-customer tables, and the initial results."""
        marker = self.path("history_ready")
        if _read(self.spark, marker, _READY).count():
            return
        history = self.history
        if history is None:
            history = self.spark.createDataFrame([], T.StructType([f for f in _ACCEPTED.fields][3:11]))
        _overwrite(history.select(*RAW_LINE_COLUMNS), self.path("raw", "source=history", "epoch=-1"))
        if self.history_fact is None:
            fact = wh.fact_orders(history)
            _overwrite(fact, self.path("fact", "source=history", "epoch=-1"))
        else:
            fact = self.spark.read.parquet(self.history_fact)
            latest = fact.agg(F.max("order_month")).first()[0]
            fact = fact.where(F.col("order_month") == F.lit(latest)) if latest is not None else fact
        sales = wh.valid_sales(history).withColumn("bucket", self.bucket())
        months = sales.select("customer_id", month_start("invoice_ts").alias("order_month"), "bucket").distinct()
        _overwrite(months, self.path("history_months"), ["bucket"], gather=True)
        txn = sales.groupBy("customer_id", "invoice", "invoice_ts", "bucket").agg(F.sum("amount").alias("amount"))
        _overwrite(txn, self.path("history_txn"), ["bucket"], gather=True)
        top = fact.agg(F.max("invoice_ts").alias("max_ts"))
        _overwrite(top, self.path("history_max"))
        everything = list(range(self.buckets))
        self.refresh_cohorts(-1, everything)
        self.refresh_rfm(-1, everything, force=True)
        _overwrite(self.spark.createDataFrame([(self.buckets,)], "buckets int"), marker)

    # ---- one micro-batch ---------------------------------------------------------

    def process(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        parsed = feed_parse.parse_records(batch).persist()
        try:
            self._process(spark, parsed, epoch)
        finally:
            parsed.unpersist()

    def _process(self, spark: SparkSession, parsed: DataFrame, epoch: int) -> None:
        _overwrite(feed_parse.rejects(parsed), self.path("rejects", f"epoch={epoch}"))
        acc = feed_parse.accepted(parsed).withColumn("sale_month", month_start("invoice_ts"))
        tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(parsed.count() / RECORDS_PER_TASK))
        first = feed_parse.first_deliveries(acc, tasks).persist()
        # The sale months of one batch: bounded by the calendar, not by the data.
        months = [r[0] for r in first.select("sale_month").distinct().collect()]
        seen = (
            _read(spark, self.path("accepted"), _ACCEPTED)
            .where((F.col("epoch") < epoch) & F.col("sale_month").isin(months))
            .groupBy("digest")
            .agg(F.min("feed_offset").alias("replaces"))
        )
        new = first.join(seen, "digest", "left").where("replaces is null or feed_offset < replaces")
        _overwrite(new, self.path("accepted", f"epoch={epoch}"), ["sale_month"], gather=True)
        first.unpersist()
        lines = _read(spark, self.path("accepted"), _ACCEPTED).where(F.col("epoch") == epoch).persist()
        try:
            self._fold(spark, parsed, lines.where("replaces is null"), epoch)
            self.refresh_customer_totals(epoch, lines)
        finally:
            lines.unpersist()

    def _fold(self, spark: SparkSession, parsed: DataFrame, lines: DataFrame, epoch: int) -> None:
        """Write the batch's audit, fact lines and per-customer pieces, then refresh what they touch."""
        counts = parsed.agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("reason").isNotNull()).alias("rejected"),
            F.count_if(F.col("reason").isNull()).alias("_accepted_records"),
        ).first()
        line_counts = lines.agg(
            F.count(F.lit(1)).alias("accepted_lines"),
            F.count_if(F.col("customer_id").isNull()).alias("missing_customer_lines"),
            F.count_if(is_cancelled() == 1).alias("cancelled_lines"),
            F.count_if(is_valid_sale()).alias("valid_sales_lines"),
            F.max(F.when(is_identified_priced(), F.col("invoice_ts"))).alias("max_fact_ts"),
        ).first()
        audit = [
            (
                counts["records"],
                counts["rejected"],
                counts["_accepted_records"] - line_counts["accepted_lines"],
                line_counts["accepted_lines"],
                line_counts["missing_customer_lines"],
                line_counts["cancelled_lines"],
                line_counts["valid_sales_lines"],
                line_counts["max_fact_ts"],
                epoch,
            )
        ]
        _overwrite(spark.createDataFrame(audit, _AUDIT).drop("epoch"), self.path("audit", f"epoch={epoch}"))

        fact = wh.fact_orders(lines.select(*RAW_LINE_COLUMNS))
        _overwrite(fact, self.path("fact", "source=feed", f"epoch={epoch}"))
        _overwrite(lines.select(*RAW_LINE_COLUMNS), self.path("raw", "source=feed", f"epoch={epoch}"))

        valid = lines.where(is_valid_sale()).withColumn("amount", line_amount()).withColumn("bucket", self.bucket())
        # At most (calendar months x buckets) pairs reach the driver.
        touched = valid.select("sale_month", "bucket").distinct().collect()
        touched_months = sorted({r["sale_month"] for r in touched})
        touched_buckets = sorted({r["bucket"] for r in touched})

        invoices = valid.groupBy("customer_id", "invoice", "bucket").agg(
            F.sum("amount").alias("spend"),
            F.min("invoice_ts").alias("first_ts"),
            F.max("invoice_ts").alias("last_ts"),
        )
        _overwrite(invoices, self.path("feed_invoices", f"epoch={epoch}"), ["bucket"], gather=True)
        feed_months = valid.select("customer_id", month_start("invoice_ts").alias("order_month"), "bucket").distinct()
        _overwrite(feed_months, self.path("feed_months", f"epoch={epoch}"), ["bucket"], gather=True)
        txn = valid.groupBy("customer_id", "invoice", "invoice_ts", "bucket").agg(F.sum("amount").alias("amount"))
        _overwrite(txn, self.path("feed_txn", f"epoch={epoch}"), ["bucket"], gather=True)

        if touched_months:
            self.refresh_daily_sales(epoch, touched_months)
        if touched_buckets:
            self.refresh_cohorts(epoch, touched_buckets)
        self.refresh_rfm(epoch, touched_buckets)

    # ---- derived tables ----------------------------------------------------------

    def refresh_daily_sales(self, epoch: int, months: list) -> None:
        lines = _read(self.spark, self.path("accepted"), _ACCEPTED).where(
            (F.col("epoch") <= epoch) & F.col("sale_month").isin(months) & F.col("replaces").isNull()
        )
        daily = (
            lines.where(is_valid_sale())
            .withColumn("amount", line_amount())
            .groupBy("sale_month", F.to_date("invoice_ts").alias("sale_date"), "country")
            .agg(
                F.sum("amount").alias("revenue"),
                F.count_distinct("invoice").alias("invoices"),
                F.count_distinct("customer_id").alias("customers"),
            )
        )
        _overwrite(daily, self.path("daily_sales"), ["sale_month"], dynamic=True, gather=True)

    def refresh_customer_totals(self, epoch: int, lines: DataFrame) -> None:
        """Recompute the totals of the buckets that the batch's ``lines`` touch, replacing ones included."""
        arrivals = lines.where(is_valid_sale()).withColumn("bucket", self.bucket())
        arrivals = arrivals.select("customer_id", "feed_offset", "arrived_at", "replaces", "bucket")
        _overwrite(arrivals, self.path("feed_arrivals", f"epoch={epoch}"), ["bucket"], gather=True)
        buckets = [row[0] for row in arrivals.select("bucket").distinct().collect()]
        if not buckets:
            return
        arrivals = _read(self.spark, self.path("feed_arrivals"), _ARRIVALS).where((F.col("epoch") <= epoch) & F.col("bucket").isin(buckets))
        updated = _current(arrivals).groupBy("customer_id").agg(F.max("arrived_at").alias("updated_at"))
        invoices = _read(self.spark, self.path("feed_invoices"), _INVOICES).where(
            (F.col("epoch") <= epoch) & F.col("bucket").isin(buckets)
        )
        per_invoice = invoices.groupBy("bucket", "customer_id", "invoice").agg(
            F.sum("spend").alias("spend"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
        totals = per_invoice.groupBy("bucket", "customer_id").agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("spend").alias("spend"),
            F.min("first_ts").alias("first_purchase_ts"),
            F.max("last_ts").alias("last_purchase_ts"),
        )
        totals = totals.join(updated, "customer_id")
        _overwrite(totals, self.path("customer_totals"), ["bucket"], dynamic=True, gather=True)

    def _months(self, epoch: int, buckets: list[int]) -> DataFrame:
        history_schema = T.StructType([f for f in _MONTHS.fields if f.name != "epoch"])
        history = _read(self.spark, self.path("history_months"), history_schema).where(
            F.col("bucket").isin(buckets)
        )
        feed = _read(self.spark, self.path("feed_months"), _MONTHS).where(
            (F.col("epoch") <= epoch) & F.col("bucket").isin(buckets)
        )
        return history.unionByName(feed.drop("epoch")).distinct()

    def refresh_cohorts(self, epoch: int, buckets: list[int]) -> None:
        cells = (
            cohort_ops.cohort_cells(self._months(epoch, buckets))
            .groupBy("bucket", "cohort_month", "cohort_index")
            .agg(F.count(F.lit(1)).alias("active_customers"))
        )
        # One empty marker row per recomputed bucket, so a bucket left with no
        # rows is still replaced.
        markers = self.spark.createDataFrame([(b,) for b in buckets], "bucket int").select(
            "bucket",
            F.lit(None).cast("date").alias("cohort_month"),
            F.lit(None).cast("int").alias("cohort_index"),
            F.lit(0).cast("long").alias("active_customers"),
        )
        _overwrite(cells.unionByName(markers), self.path("cohort_cells"), ["bucket"], dynamic=True, gather=True)

    def _max_fact_ts(self, epoch: int) -> dt.datetime | None:
        hist = _read(self.spark, self.path("history_max"), T.StructType([T.StructField("max_ts", T.TimestampNTZType())]))
        feed = _read(self.spark, self.path("audit"), _AUDIT).where(F.col("epoch") <= epoch)
        both = hist.select("max_ts").unionByName(feed.select(F.col("max_fact_ts").alias("max_ts")))
        return both.agg(F.max("max_ts")).first()[0]

    def refresh_rfm(self, epoch: int, buckets: list[int], force: bool = False) -> None:
        max_ts = self._max_fact_ts(epoch)
        cutoff = None if max_ts is None else max_ts.date() - dt.timedelta(days=self.holdout_days)
        previous = (
            _read(self.spark, self.path("rfm_cutoffs"), _CUTOFFS)
            .where(F.col("epoch") < epoch)
            .orderBy(F.desc("epoch"))
            .select("cutoff_date")
            .first()
        )
        if force or previous is None or previous["cutoff_date"] != cutoff:
            buckets = list(range(self.buckets))
        if buckets:
            self._write_rfm(epoch, buckets, cutoff)
        record = self.spark.createDataFrame([(max_ts, cutoff, len(buckets), epoch)], _CUTOFFS).drop("epoch")
        _overwrite(record, self.path("rfm_cutoffs", f"epoch={epoch}"))

    def _write_rfm(self, epoch: int, buckets: list[int], cutoff: dt.date | None) -> None:
        txn_schema = T.StructType([f for f in _TXN.fields if f.name != "epoch"])
        history = _read(self.spark, self.path("history_txn"), txn_schema).where(F.col("bucket").isin(buckets))
        feed = _read(self.spark, self.path("feed_txn"), _TXN).where(
            (F.col("epoch") <= epoch) & F.col("bucket").isin(buckets)
        )
        txn = history.unionByName(feed.drop("epoch"))
        if cutoff is None:
            rfm = txn.limit(0).select(
                "bucket", "customer_id", F.lit(0).alias("recency"), F.lit(0).cast("long").alias("frequency"),
                F.lit(0.0).alias("monetary"),
            )
        else:
            start = midnight(F.lit(cutoff))
            rfm = (
                txn.where(F.col("invoice_ts") < start)
                .groupBy("bucket", "customer_id")
                .agg(
                    F.max("invoice_ts").alias("last_ts"),
                    F.count_distinct("invoice").alias("frequency"),
                    F.sum("amount").alias("amount"),
                )
                .select(
                    "bucket",
                    "customer_id",
                    whole_days("last_ts", start).alias("recency"),
                    F.col("frequency").cast("long"),
                    money2("amount").alias("monetary"),
                )
            )
        markers = self.spark.createDataFrame([(b,) for b in buckets], "bucket int").select(
            "bucket",
            F.lit(None).cast("long").alias("customer_id"),
            F.lit(None).cast("int").alias("recency"),
            F.lit(None).cast("long").alias("frequency"),
            F.lit(None).cast("double").alias("monetary"),
        )
        _overwrite(rfm.unionByName(markers), self.path("rfm"), ["bucket"], dynamic=True, gather=True)

    # ---- running the stream ------------------------------------------------------

    def run(self, feed_dir: str, file_glob: str | None = None, files_per_trigger: int | None = None) -> None:
        """Process every feed file in ``feed_dir`` not processed yet, then stop.

        New files dropped into the folder are picked up by the next run; the
        checkpoint makes a stopped run resume where it left off.
        """
        self.prepare_history()
        reader = self.spark.readStream.schema(FEED_RECORD)
        if file_glob:
            reader = reader.option("pathGlobFilter", file_glob)
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        stream = reader.parquet(feed_dir).select(*[f.name for f in FEED_RECORD.fields])
        query = (
            stream.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", self.path("checkpoint"))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    # ---- results -------------------------------------------------------------

    def accepted_lines(self) -> DataFrame:
        return _current(_read(self.spark, self.path("accepted"), _ACCEPTED)).select(*FEED_COLUMNS)

    def raw_lines(self) -> DataFrame:
        """The stored raw lines: the history's and every accepted feed line, by source."""
        return _read(self.spark, self.path("raw"), _STORED_RAW).select("source", *RAW_LINE_COLUMNS)

    def rejects(self) -> DataFrame:
        return _read(self.spark, self.path("rejects"), _REJECTS).drop("epoch")

    def quality_audit(self) -> DataFrame:
        audit = _read(self.spark, self.path("audit"), _AUDIT)
        return audit.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in _AUDIT_COUNTS])

    def daily_sales(self) -> DataFrame:
        schema = T.StructType(
            [
                T.StructField("sale_date", T.DateType()),
                T.StructField("country", T.StringType()),
                T.StructField("revenue", T.DecimalType(38, 4)),
                T.StructField("invoices", T.LongType()),
                T.StructField("customers", T.LongType()),
                T.StructField("sale_month", T.DateType()),
            ]
        )
        return _read(self.spark, self.path("daily_sales"), schema).drop("sale_month")

    def customer_totals(self) -> DataFrame:
        schema = T.StructType(
            [
                T.StructField("customer_id", T.LongType()),
                T.StructField("orders", T.LongType()),
                T.StructField("spend", T.DecimalType(38, 4)),
                T.StructField("first_purchase_ts", T.TimestampNTZType()),
                T.StructField("last_purchase_ts", T.TimestampNTZType()),
                T.StructField("updated_at", T.TimestampNTZType()),
                T.StructField("bucket", T.IntegerType()),
            ]
        )
        return _read(self.spark, self.path("customer_totals"), schema).drop("bucket")

    def cohort_activity(self) -> DataFrame:
        schema = T.StructType(
            [
                T.StructField("cohort_month", T.DateType()),
                T.StructField("cohort_index", T.IntegerType()),
                T.StructField("active_customers", T.LongType()),
                T.StructField("bucket", T.IntegerType()),
            ]
        )
        cells = _read(self.spark, self.path("cohort_cells"), schema).where(F.col("cohort_month").isNotNull())
        return cells.groupBy("cohort_month", "cohort_index").agg(
            F.sum("active_customers").cast("long").alias("active_customers")
        )

    def fact_table(self) -> DataFrame:
        schema = T.StructType(
            [
                T.StructField("invoice", T.StringType()),
                T.StructField("stock_code", T.StringType()),
                T.StructField("description", T.StringType()),
                T.StructField("customer_id", T.LongType()),
                T.StructField("invoice_ts", T.TimestampNTZType()),
                T.StructField("quantity", T.LongType()),
                T.StructField("price", T.DecimalType(18, 4)),
                T.StructField("total_price", T.DecimalType(38, 4)),
                T.StructField("is_cancelled", T.IntegerType()),
                T.StructField("source", T.StringType()),
                T.StructField("epoch", T.LongType()),
            ]
        )
        fact = _read(self.spark, self.path("fact"), schema).drop("epoch")
        if self.history_fact is not None:
            stored = self.spark.read.parquet(self.history_fact).withColumn("source", F.lit("history"))
            fact = fact.unionByName(stored.select(*fact.columns))
        return fact.select("source", *[c for c in fact.columns if c != "source"])

    def rfm(self) -> DataFrame:
        schema = T.StructType(
            [
                T.StructField("customer_id", T.LongType()),
                T.StructField("recency", T.IntegerType()),
                T.StructField("frequency", T.LongType()),
                T.StructField("monetary", T.DoubleType()),
                T.StructField("bucket", T.IntegerType()),
            ]
        )
        return _read(self.spark, self.path("rfm"), schema).where(F.col("customer_id").isNotNull()).drop("bucket")

    def rfm_cutoffs(self) -> DataFrame:
        return _read(self.spark, self.path("rfm_cutoffs"), _CUTOFFS)


_RUNS: dict[tuple, FeedJob] = {}


def feed_job(spark: SparkSession, source_dir: str) -> FeedJob:
    """The feed job over ``source_dir``'s feed and invoice lines, run up to the end of the feed."""
    history = source_version(spark, source_dir, "invoice_lines")
    key = (spark.sparkContext.applicationId, source_dir, history, source_version(spark, source_dir, "line_feed"))
    if key not in _RUNS:
        store = store_dir(spark, source_dir, f"feed-{history}")
        job = FeedJob(spark, store, history=read_invoice_lines(spark, source_dir))
        path = table_path(source_dir, "line_feed")
        if any(file.endswith("/line_feed.parquet") for file in spark.read.parquet(path).inputFiles()):
            # A stream reads folders only, so a single file is picked out of its folder.
            job.run(source_dir, file_glob="line_feed.parquet")
        else:
            job.run(path)
        _RUNS[key] = job
    return _RUNS[key]


def feed_stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted, first-delivered feed lines as stored by the stream."""
    return feed_job(spark, source_dir).accepted_lines()


def feed_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantined feed records with the first check they failed."""
    return feed_job(spark, source_dir).rejects()


def stream_quality_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running record, reject, redelivery and line counts of the feed."""
    return feed_job(spark, source_dir).quality_audit()


def stream_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid-sales revenue, invoices and customers per day and country from the feed."""
    return feed_job(spark, source_dir).daily_sales()


def stream_customer_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running purchase totals per customer from the feed, one row per customer."""
    return feed_job(spark, source_dir).customer_totals()


def stream_cohort_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cohort activity over the invoice history plus the feed."""
    return feed_job(spark, source_dir).cohort_activity()


def incremental_fact_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact table over history plus accepted feed lines, tagged by source."""
    return feed_job(spark, source_dir).fact_table()


def incremental_rfm_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """RFM features over history plus feed, refreshed as the feed advances."""
    return feed_job(spark, source_dir).rfm()

