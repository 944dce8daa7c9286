"""Which sale a cancelled line reverses.

A cancelled line looks for the latest earlier sale of the same customer and
product with at least its quantity.  Joining the lines of a customer and
product would compare all of them with each other.  Instead both sides are
sorted by time under a few shared labels, and a running maximum gives the
latest sale: a quantity v is at least q when both are equal, or when v has a 1
where q has a 0 and the bits above are the same.  A sale gets one label for
each 1 in its quantity, a cancelled line one for each 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_KEYS = ["customer_id", "stock_code", "invoice_ts", "needed"]


def _labels(quantity: Column, bits: int, bit: int) -> Column:
    """The bits above and including every place where ``quantity`` has ``bit``, that one read as 1."""
    places = [F.when(F.getbit(quantity, F.lit(k)) == bit, F.struct(F.lit(k).alias("place"), F.shiftright(quantity, k).bitwiseOR(F.lit(1)).alias("above"))) for k in range(bits)]
    equal = F.struct(F.lit(-1).alias("place"), quantity.alias("above"))
    return F.explode(F.array_compact(F.array(equal, *places)))


def match_cancellations(fact: DataFrame, sales: DataFrame) -> DataFrame:
    """Every cancelled line of ``fact`` with invoice and time of the sale it most likely reverses, or nulls.

    Of several sales at the latest time the greatest invoice is taken; lines
    without a product code match nothing, and repeated lines all stay.
    """
    cancelled = fact.where(F.col("is_cancelled") == 1).withColumn("needed", F.abs("quantity"))
    bits = int(sales.agg(F.max("quantity")).first()[0] or 0).bit_length()
    asked = cancelled.where(F.col("stock_code").isNotNull() & (F.col("needed") < 1 << bits)).select(*_KEYS).distinct()
    asked = asked.select(*_KEYS, F.lit(None).cast("string").alias("invoice"), _labels(F.col("needed"), bits, 0).alias("label"))
    sold = sales.select(*_KEYS[:3], F.col("quantity").alias("needed"), "invoice").distinct()
    sold = sold.select(*_KEYS, "invoice", _labels(F.col("needed"), bits, 1).alias("label"))
    so_far = Window.partitionBy("customer_id", "stock_code", "label").orderBy("invoice_ts")
    sale = F.when(F.col("invoice").isNotNull(), F.struct(F.col("invoice_ts").alias("sale_ts"), F.col("invoice").alias("sale_invoice")))
    found = (
        asked.unionByName(sold)
        .withColumn("sale", F.max(sale).over(so_far))
        .where("invoice is null and sale is not null")
        .groupBy(*_KEYS)
        .agg(F.max("sale").alias("sale"))
    )
    return cancelled.join(found, _KEYS, "left").select(
        "customer_id", "invoice", "stock_code", "invoice_ts", "quantity", "total_price", "sale.sale_invoice", "sale.sale_ts"
    )
