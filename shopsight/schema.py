"""Declared schemas of the raw invoice-line tables."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)

# Raw invoice line as exported by the shop, one row per line.
RAW_LINE_FIELDS = [
    T.StructField("invoice", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("invoice_ts", T.TimestampNTZType()),
    T.StructField("price", MONEY),
    T.StructField("customer_id", T.LongType()),
    T.StructField("country", T.StringType()),
]
RAW_LINE = T.StructType(RAW_LINE_FIELDS)
RAW_LINE_COLUMNS = [f.name for f in RAW_LINE_FIELDS]

# A line read from an uploaded workbook, keyed by file, sheet and sheet row.
WORKBOOK_LINE = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("row_number", T.IntegerType()),
        T.StructField("invoice", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_ts", T.TimestampNTZType()),
        T.StructField("price", MONEY),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
    ]
)

# An accepted feed record, keyed by its feed offset.
FEED_LINE = T.StructType(
    [
        T.StructField("feed_offset", T.LongType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        T.StructField("till", T.StringType()),
        *RAW_LINE_FIELDS,
    ]
)

# The feed as delivered: one text record per row.
FEED_RECORD = T.StructType(
    [
        T.StructField("feed_offset", T.LongType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        T.StructField("till", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

WORKBOOK_FILE = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("written_at", T.TimestampNTZType()),
        T.StructField("content", T.BinaryType()),
    ]
)
