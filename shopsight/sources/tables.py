"""Reading source tables, storing stage tables and exporting CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight import schema


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A source table stored as ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(source_dir, name))


def source_version(spark: SparkSession, source_dir: str, name: str) -> str:
    """A digest of the files of a source table: it changes when files are added, replaced or removed."""
    # Lists the files; their contents are not read.
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(table_path(source_dir, name))
    listed = files.select("path", "length", "modificationTime")
    digest = listed.agg(F.hex(F.bit_xor(F.xxhash64("*")))).first()[0]
    return (digest or "empty").lower()


def read_delivered_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw invoice lines with every column they were delivered with, declared ones in their declared types."""
    declared = {f.name: F.col(f.name).cast(f.dataType) for f in schema.RAW_LINE_FIELDS}
    return read_source(spark, source_dir, "invoice_lines").withColumns(declared)


def read_invoice_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw invoice lines with the declared columns only; others, such as the delivering sheet, are dropped."""
    return read_delivered_lines(spark, source_dir).select(schema.RAW_LINE_COLUMNS)


def read_table(spark: SparkSession, store: str, name: str) -> DataFrame:
    """A stage table written by :func:`replace_table`."""
    return spark.read.parquet(f"{store.rstrip('/')}/{name}")


def replace_table(df: DataFrame, store: str, name: str) -> DataFrame:
    """Write ``df`` as stage table ``name``, replacing any earlier version, and read it back.

    Reading back cuts the lineage, so later stages start from stored rows.
    """
    path = f"{store.rstrip('/')}/{name}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def export_csv(df: DataFrame, path: str, order_by: list | None = None) -> str:
    """CSV with a header row and double-quote escaping.

    With ``order_by`` the rows are range-partitioned and sorted, so the part
    files read in name order give the sorted list; without it the parts are
    written in parallel in no particular order.
    """
    out = df.orderBy(*order_by) if order_by else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("quoteAll", False)
        .csv(path)
    )
    return path
