"""Parsing and validating the text records of the line feed, with native column expressions.

A payload is comma-separated; a double-quoted field may hold commas, and a
doubled quote inside it is one quote.  Fields are cut with one regular
expression and unquoted, then checked in a fixed order.  The first failed
check is the record's reject reason:

``empty``        payload empty or only white space
``field_count``  not exactly 8 fields
``invoice``      empty invoice
``quantity``     not an optional minus and digits
``timestamp``    not ``YYYY-MM-DD HH:MM:SS`` or not a real time
``price``        not an optional minus, digits and at most 4 decimals
``customer_id``  neither empty nor digits

Empty fields give null; other text is kept as written.  Two accepted records
with the same till and payload are the same sale delivered twice; the
``digest`` column identifies them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsight.schema import RAW_LINE_COLUMNS

# Possessive, so that a long field takes no stack.
QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
# Matched against the payload with a comma before it, so that every field begins with one.
# Quotes only count around a whole field.
FIELD = rf",({QUOTED}(?=,|\z)|[^,]*)"
FIELDS = [
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_ts",
    "price",
    "customer_id",
    "country",
]
REASONS = ["empty", "field_count", "invoice", "quantity", "timestamp", "price", "customer_id"]


def split_fields(payload: Column) -> Column:
    """Array of the payload's fields, quotes removed."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), payload), F.lit(FIELD), 1)

    def unquote(f: Column) -> Column:
        inner = F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
        return F.when(f.rlike(rf"\A{QUOTED}\z"), inner).otherwise(f)

    return F.transform(raw, unquote)


def _field(i: int) -> Column:
    return F.get(F.col("_fields"), i)


def parse_records(records: DataFrame) -> DataFrame:
    """Add ``reason`` (null when accepted), the typed line columns and ``digest``.

    ``records`` has feed_offset, arrived_at, till and payload.
    """
    payload = F.col("payload")
    with_fields = records.withColumn("_fields", split_fields(payload))
    f = {name: _field(i) for i, name in enumerate(FIELDS)}
    ts_ok = f["invoice_ts"].rlike(r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z") & f["invoice_ts"].try_cast(
        "timestamp_ntz"
    ).isNotNull()
    # A number too long for its column is null here, and so rejected.
    typed = {
        "quantity": f["quantity"].try_cast("bigint"),
        "price": f["price"].try_cast("decimal(18,4)"),
        "customer_id": f["customer_id"].try_cast("bigint"),
    }
    reason = (
        F.when(payload.isNull() | payload.rlike(r"\A\s*\z"), F.lit("empty"))
        .when(F.size("_fields") != len(FIELDS), F.lit("field_count"))
        .when(F.coalesce(f["invoice"], F.lit("")) == "", F.lit("invoice"))
        .when(~f["quantity"].rlike(r"\A-?\d+\z") | typed["quantity"].isNull(), F.lit("quantity"))
        .when(~ts_ok, F.lit("timestamp"))
        .when(~f["price"].rlike(r"\A-?\d+(\.\d{1,4})?\z") | typed["price"].isNull(), F.lit("price"))
        .when((f["customer_id"] != "") & (~f["customer_id"].rlike(r"\A\d+\z") | typed["customer_id"].isNull()), F.lit("customer_id"))
    )

    def text(name: str) -> Column:
        return F.when(f[name] == "", F.lit(None)).otherwise(f[name])

    return with_fields.select(
        "feed_offset",
        "arrived_at",
        "till",
        "payload",
        reason.alias("reason"),
        text("invoice").alias("invoice"),
        text("stock_code").alias("stock_code"),
        text("description").alias("description"),
        typed["quantity"].alias("quantity"),
        f["invoice_ts"].try_cast("timestamp_ntz").alias("invoice_ts"),
        typed["price"].alias("price"),
        typed["customer_id"].alias("customer_id"),
        text("country").alias("country"),
        F.sha2(F.concat_ws("\u0001", F.col("till"), payload), 256).alias("digest"),
    )


def rejects(parsed: DataFrame) -> DataFrame:
    """The quarantine rows: every record failing a check, with its reason."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "feed_offset", "arrived_at", "till", "payload", "reason"
    )


def accepted(parsed: DataFrame) -> DataFrame:
    """Records passing every check, typed as raw lines (redeliveries not yet removed)."""
    return parsed.where(F.col("reason").isNull()).select(
        "feed_offset", "arrived_at", "till", *RAW_LINE_COLUMNS, "digest"
    )


def first_deliveries(lines: DataFrame, tasks: int) -> DataFrame:
    """Keep, per (till, payload), only the record with the smallest feed offset.

    Lines are dealt to ``tasks`` by digest before they are sorted, so that no
    task sorts more than its share.
    """
    cols = [c for c in lines.columns if c != "digest"]
    return lines.repartition(tasks, "digest").groupBy("digest").agg(
        F.min_by(F.struct(*cols), F.col("feed_offset")).alias("r")
    ).select("r.*", "digest")
