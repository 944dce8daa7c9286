"""Products bought together, and what to offer customers from them.

A basket is the set of products on one invoice.  Its pairs grow with the square
of its size, so products in too few baskets to matter are removed first, and
a large basket is cut into slices whose pairs are made in different tasks.
Pairs are counted where they are made before they are shuffled; what is left
has at most one row per pair of products and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsight.functions.rules import LOYAL, PROMISING

# Five digits and at most one letter; service codes such as shipping are no products.
PRODUCT_CODE = r"\A[0-9]{5}[A-Za-z]?\z"
LEAST_BASKETS = 5
COMPANIONS = 10
RECOMMENDATIONS = 3
CROSS_SELL_PERSONAS = (LOYAL, PROMISING)
SLICE_PRODUCTS = 200


def product_sales(sales: DataFrame) -> DataFrame:
    """The sale lines of real products."""
    return sales.where(F.col("stock_code").rlike(PRODUCT_CODE))


def pair_counts(baskets: DataFrame, slice_products: int = SLICE_PRODUCTS) -> DataFrame:
    """How many baskets hold both ``a`` and ``b``, for a < b, from one row per basket and product."""
    sets = baskets.groupBy("invoice").agg(F.collect_set("stock_code").alias("products"))
    small = F.size("products") <= slice_products
    slices = F.sequence(F.lit(0), F.expr(f"(size(products) - 1) div {slice_products}"))
    large = sets.where(~small).withColumn("slice", F.explode(slices)).repartition("invoice", "slice").select(
        "products", F.slice("products", F.col("slice") * slice_products + 1, slice_products).alias("some")
    )
    firsts = sets.where(small).select("products", F.col("products").alias("some")).union(large)
    pairs = firsts.select("products", F.explode("some").alias("a")).select("a", F.explode("products").alias("b")).where("a < b")
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("baskets"))


def product_companions(sales: DataFrame, least_baskets: int = LEAST_BASKETS, most: int = COMPANIONS) -> DataFrame:
    """For every product the ``most`` others found in the largest share of its baskets.

    Pairs in fewer than ``least_baskets`` baskets don't count; equal shares go
    to the smaller code.
    """
    baskets = product_sales(sales).select("invoice", "stock_code").distinct()
    sizes = baskets.groupBy("stock_code").agg(F.count(F.lit(1)).alias("all_baskets")).where(F.col("all_baskets") >= least_baskets)
    both = pair_counts(baskets.join(sizes, "stock_code", "left_semi")).where(F.col("baskets") >= least_baskets)
    directed = both.union(both.select("b", "a", "baskets")).toDF("stock_code", "companion", "baskets")
    order = Window.partitionBy("stock_code").orderBy(F.desc("baskets"), "companion")
    best = directed.withColumn("position", F.row_number().over(order)).where(F.col("position") <= most)
    return best.join(sizes, "stock_code").select("stock_code", "companion", (F.col("baskets") / F.col("all_baskets")).alias("confidence"))


def recommend_products(sales: DataFrame, customers: DataFrame, companions: DataFrame, most: int = RECOMMENDATIONS) -> DataFrame:
    """The ``most`` likeliest further products of each customer: companions of what they bought, less what they have.

    A product's score is the highest confidence that leads to it.  Customers
    for whom nothing is left have no row.
    """
    bought = product_sales(sales).select("customer_id", "stock_code").distinct().join(customers.select("customer_id"), "customer_id", "left_semi")
    offers = bought.join(companions, "stock_code").select("customer_id", F.col("companion").alias("stock_code"), "confidence", F.lit(False).alias("owned"))
    owned = bought.select("customer_id", "stock_code", F.lit(None).cast("double").alias("confidence"), F.lit(True).alias("owned"))
    fresh = offers.union(owned).groupBy("customer_id", "stock_code").agg(F.max("confidence").alias("score"), F.bool_or("owned").alias("owned")).where("not owned")
    order = Window.partitionBy("customer_id").orderBy(F.desc("score"), "stock_code")
    return fresh.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select("customer_id", "rank", "stock_code", "score")
