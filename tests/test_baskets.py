"""Products bought together and offers from them, against counting all pairs."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from shopsight.operators.baskets import pair_counts, product_companions, recommend_products


def test_pairs_of_small_and_huge_baskets(spark):
    rng = random.Random(4)
    codes = [f"{10_000 + k}" for k in range(700)]
    baskets = {f"i{k}": rng.sample(codes, rng.randrange(1, 9)) for k in range(60)} | {"huge": codes, "large": codes[:150]}
    rows = [(invoice, code) for invoice, products in baskets.items() for code in products]
    frame = spark.createDataFrame(rows, "invoice string, stock_code string")
    expected = Counter(pair for products in baskets.values() for pair in combinations(sorted(products), 2))
    assert {(r.a, r.b): r.baskets for r in pair_counts(frame, slice_products=100).collect()} == expected


def test_offers_leave_out_what_customers_have(spark):
    # 10001 and 10002 sell together six times, 10001 and 10003 five times, 10001 and 10004 only four.
    baskets = [["10001", "10002", "10003"]] * 5 + [["10001", "10002"]] + [["10001", "10004"]] * 4 + [["10005"], ["10001", "SHIP", "10001"]]
    rows = [(f"i{k}", k, code) for k, products in enumerate(baskets) for code in products]
    sales = spark.createDataFrame(rows, "invoice string, customer_id long, stock_code string")
    companions = product_companions(sales)
    shares = {(r.stock_code, r.companion): r.confidence for r in companions.collect()}
    assert shares == {
        ("10001", "10002"): 6 / 11, ("10001", "10003"): 5 / 11, ("10002", "10001"): 1.0,
        ("10002", "10003"): 5 / 6, ("10003", "10001"): 1.0, ("10003", "10002"): 1.0,
    }
    customers = spark.createDataFrame([(0,), (5,), (6,), (10,)], "customer_id long")
    offers = recommend_products(sales, customers, companions).orderBy("customer_id", "rank").collect()
    assert [tuple(r) for r in offers] == [(5, 1, "10003", 5 / 6), (6, 1, "10002", 6 / 11), (6, 2, "10003", 5 / 11)]
