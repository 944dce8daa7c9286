"""Uploaded sales workbooks (.xlsx) as typed raw invoice lines.

Workbook files arrive as rows of (file_name, written_at, content).  Spark
spreads the files over tasks; each task opens its files with ``zipfile`` and
streams the two yearly sheets with ``xml.etree.iterparse`` (one file's rows in
memory at a time), then types the cells by header name:

- invoice and stock code: the cell text, or a number cell's integer digits;
- description and country: the text unchanged;
- quantity and customer id: the cell's integer value (``22655.0`` is 22655);
- invoice time: a serial day number (days since 1899-12-30, rounded to the
  second) or text ``YYYY-MM-DD HH:MM:SS``;
- price: the value to 4 decimal places.

Columns are found by header, so extra columns and swapped columns are fine.
A file that cannot be opened yields no lines and one quarantine row.

The incremental job records which files a run took only after the run's
lines are written, and reads lines only through those records, so a run
stopped part-way leaves nothing visible and the next run takes its files
again.
"""

from __future__ import annotations

import uuid

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsight import schema
from shopsight.session import store_dir
from shopsight.sources import xlsx
from shopsight.sources.tables import read_source

PARSED = T.StructType([*schema.WORKBOOK_LINE.fields, T.StructField("error", T.StringType())])
_STORED_LINE = T.StructType([*schema.WORKBOOK_LINE.fields, T.StructField("run", T.StringType())])

# Ship the cell reader to the Python workers with the task, not by import.
cloudpickle.register_pickle_by_value(xlsx)


def parse_files(files: DataFrame) -> DataFrame:
    """Parsed lines of every file, plus one row with ``error`` set per unreadable file.

    Files are spread over tasks by name before parsing, one task holding a
    few files.
    """
    names = files.select("file_name")
    n = max(1, names.count())
    spread = files.select("file_name", "content").repartition(n, "file_name")
    return spread.mapInArrow(xlsx.parse_batches, PARSED)


def lines_of(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("error").isNull()).drop("error")


def quarantine_of(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("error").isNotNull()).select("file_name", "error")


def ingest(files: DataFrame, store: str) -> DataFrame:
    """Replace the stored raw workbook lines and quarantine list with those of ``files``."""
    spark = files.sparkSession
    staged = f"{store}/workbook_parsed"
    parse_files(files).write.mode("overwrite").parquet(staged)
    parsed = spark.read.parquet(staged)
    quarantine_of(parsed).write.mode("overwrite").parquet(f"{store}/workbook_quarantine")
    lines_of(parsed).write.mode("overwrite").parquet(f"{store}/workbook_lines")
    return spark.read.parquet(f"{store}/workbook_lines")


def ingest_new(files: DataFrame, store: str, run_id: str | None = None) -> DataFrame:
    """Parse the files no earlier successful run took, append their lines, then record them.

    Lines go to ``lines/run=<id>``; the run's file records go to
    ``taken/run=<id>`` only after that.  Readers see lines only through the
    records, so a stopped run leaves no visible lines.
    """
    spark = files.sparkSession
    run = run_id or uuid.uuid4().hex
    taken_path = f"{store}/taken"
    taken = _read_or_empty(spark, taken_path, "file_name string, run string")
    new = files.join(taken.select("file_name"), "file_name", "left_anti")
    parsed = parse_files(new).withColumn("run", F.lit(run))
    staged = f"{store}/staged/run={run}"
    parsed.write.mode("overwrite").parquet(staged)
    parsed = spark.read.parquet(staged).withColumn("run", F.lit(run))
    quarantine_of(parsed).withColumn("run", F.lit(run)).write.mode("overwrite").parquet(
        f"{store}/quarantine/run={run}"
    )
    lines_of(parsed).drop("run").write.mode("overwrite").parquet(f"{store}/lines/run={run}")
    # Every file taken, also one that gave no line.
    new.select("file_name").distinct().write.mode("overwrite").parquet(f"{taken_path}/run={run}")
    return stored_lines(spark, store)


def _read_or_empty(spark: SparkSession, path: str, ddl) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], ddl)
        raise


def stored_lines(spark: SparkSession, store: str) -> DataFrame:
    """Lines of every recorded (committed) run: one row per data row of each taken file."""
    taken = _read_or_empty(spark, f"{store}/taken", "file_name string, run string")
    lines = _read_or_empty(spark, f"{store}/lines", _STORED_LINE)
    # One row per taken file: the record table is small next to the lines.
    return lines.join(taken, ["file_name", "run"], "left_semi").drop("run")


def stored_quarantine(spark: SparkSession, store: str) -> DataFrame:
    taken = _read_or_empty(spark, f"{store}/taken", "file_name string, run string")
    bad = _read_or_empty(spark, f"{store}/quarantine", "file_name string, error string, run string")
    return bad.join(taken, ["file_name", "run"], "left_semi")


def ingest_workbooks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every uploaded workbook's yearly sheets as one typed raw line table."""
    store = store_dir(spark, source_dir, "workbooks")
    return ingest(read_source(spark, source_dir, "workbook_files"), store)


def incremental_workbook_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Take the workbooks no earlier run took, in upload order, and return the stored lines."""
    store = store_dir(spark, source_dir, "workbook-increments")
    files = read_source(spark, source_dir, "workbook_files")
    return ingest_new(files, store)
