"""Reports on the whole sales history: deliveries, returns, repeat purchases and stored tables in SQL."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsight.config import HOLDOUT_DAYS
from shopsight.functions.columns import whole_days
from shopsight.operators import returns
from shopsight.operators import warehouse as wh
from shopsight.plans.customers import customer_tables
from shopsight.plans.jobs import ensure_warehouse
from shopsight.plans.stages import STORED_TABLES
from shopsight.schema import RAW_LINE_COLUMNS
from shopsight.sources.tables import read_invoice_lines, read_source, read_table
from shopsight.sources.workbooks import ingest_workbooks
from shopsight.streaming.feed import feed_stream_ingest

PRODUCT_SALES = """
WITH monthly AS (
    SELECT stock_code, CAST(trunc(invoice_ts, 'MM') AS DATE) AS order_month,
           sum(total_price) FILTER (WHERE is_cancelled = 0 AND quantity > 0) AS sales_revenue,
           sum(total_price) FILTER (WHERE is_cancelled = 1) AS cancelled_revenue,
           sum(total_price) AS net_revenue
    FROM fact_orders
    GROUP BY ALL
)
SELECT m.stock_code, m.order_month, p.description,
       CAST(coalesce(m.sales_revenue, 0) AS DECIMAL(38,4)) AS sales_revenue,
       CAST(coalesce(m.cancelled_revenue, 0) AS DECIMAL(38,4)) AS cancelled_revenue,
       CAST(coalesce(m.net_revenue, 0) AS DECIMAL(38,4)) AS net_revenue
FROM monthly m LEFT JOIN dim_product p ON m.stock_code = p.stock_code"""


def union_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """All deliveries of invoice lines in one table: history, uploaded workbooks and feed, every row kept."""
    deliveries = {
        "history": read_source(spark, source_dir, "invoice_lines"),
        "workbook": ingest_workbooks(spark, source_dir),
        "feed": feed_stream_ingest(spark, source_dir),
    }
    lines = wh.union_periods(*[rows.withColumn("source", F.lit(name)) for name, rows in deliveries.items()])
    return lines.select("source", *RAW_LINE_COLUMNS, "sheet")


def audit_long(spark: SparkSession, source_dir: str) -> DataFrame:
    """The data-quality counts of the raw lines, one row per measure."""
    return wh.audit_long(wh.quality_audit(read_invoice_lines(spark, source_dir)))


def merge_overlapping_sheets(spark: SparkSession, source_dir: str) -> DataFrame:
    """The invoice lines without those that a second sheet delivers again."""
    return wh.merge_sheets(read_source(spark, source_dir, "invoice_lines").select(*RAW_LINE_COLUMNS, "sheet"))


def match_cancellations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every cancelled line with the sale it most likely reverses."""
    raw = read_invoice_lines(spark, source_dir)
    return returns.match_cancellations(wh.fact_orders(raw), wh.valid_sales(raw))


def query_tables(spark: SparkSession, store: str, text: str) -> DataFrame:
    """Run SQL text that names stored tables; it sees them as last stored."""
    for name in STORED_TABLES:
        try:
            read_table(spark, store, name).createOrReplaceTempView(name)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            # Not stored yet; the name must not lead to another store's table.
            spark.catalog.dropTempView(name)
    return spark.sql(text)


def sql_product_sales(spark: SparkSession, source_dir: str, text: str = PRODUCT_SALES) -> DataFrame:
    """SQL over the stored tables; by default monthly sales, cancellations and net revenue per product."""
    return query_tables(spark, ensure_warehouse(spark, source_dir), text)


def persona_migration(spark: SparkSession, source_dir: str, days: int = 90) -> DataFrame:
    """How many customers moved from which persona to which in the last ``days`` days before the cutoff."""
    raw = read_invoice_lines(spark, source_dir)
    now = customer_tables(raw).segmented.select("customer_id", F.col("persona").alias("persona_now"))
    before = customer_tables(raw, HOLDOUT_DAYS + days).segmented.select("customer_id", F.col("persona").alias("persona_before"))
    moves = now.join(before, "customer_id", "left").groupBy("persona_before", "persona_now").agg(F.count(F.lit(1)).alias("customers"))
    return moves.withColumn("share", F.col("customers") / F.sum("customers").over(Window.partitionBy("persona_before")))


def repeat_purchase_interval(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median days between consecutive invoices of a customer, per persona."""
    raw = read_invoice_lines(spark, source_dir)
    personas = customer_tables(raw).segmented.select("customer_id", "persona")
    invoices = wh.valid_sales(raw).groupBy("customer_id", "invoice").agg(F.min("invoice_ts").alias("at"))
    previous = F.lag("at").over(Window.partitionBy("customer_id").orderBy("at"))
    gaps = invoices.withColumn("previous", previous).where("previous is not null")
    gaps = gaps.groupBy("customer_id", whole_days("previous", "at").alias("days")).agg(F.count(F.lit(1)).alias("times"))
    gaps = personas.join(gaps, "customer_id", "left")
    median = F.percentile("days", F.lit(0.5), F.col("times"))
    by_customer = gaps.groupBy("persona", "customer_id").agg(median.alias("own_median"))
    own = by_customer.groupBy("persona").agg(F.count("own_median").alias("repeat_customers"), F.percentile("own_median", F.lit(0.5)).alias("median_customer_days"))
    lengths = gaps.groupBy("persona", "days").agg(F.sum("times").alias("times"))
    every = lengths.groupBy("persona").agg(F.coalesce(F.sum("times"), F.lit(0)).alias("intervals"), median.alias("median_days"))
    return own.join(every, "persona").select("persona", "repeat_customers", "intervals", "median_days", "median_customer_days")
