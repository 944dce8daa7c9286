"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import re
from collections import Counter

from shopsight.llm.lexical_search import best_documents, shared_sums

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def plain_best(docs, items, most=50):
    counted = [(key, Counter(terms_of(text))) for key, text in docs]
    counted = [(key, c, c.total()) for key, c in counted if c]
    n_docs, words = len(counted), sum(n for *_, n in counted)
    df = Counter(t for _, c, _ in counted for t in c)
    out = []
    for item, text in items:
        scores = []
        for key, c, n in counted:
            m = 50 + 50 * n * n_docs // words
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1000000000 * c[t] // (1000 * c[t] + 20 * m))
                for t in set(terms_of(text)) if t in c
            )
            if score > 0:
                scores.append((-score, key is None, key))
        out += [(item, rank, key, -score) for rank, (score, _, key) in enumerate(sorted(scores)[:most], 1)]
    return sorted(out)


def test_benchmark_items_in_the_corpus(spark, odd):
    docs, items = spark.read.parquet(f"{odd}/documents.parquet"), spark.read.parquet(f"{odd}/benchmark.parquet")
    wanted: dict = {}
    for r in items.collect():
        wanted[r.item_id] = wanted.get(r.item_id, "") + " " + (r.text or "")
    expected = plain_best([(r.doc_id, r.text) for r in docs.collect()], wanted.items())
    assert sorted(tuple(r) for r in best_documents(docs, items).collect()) == expected


def test_ties_and_odd_texts(spark):
    # Made-up texts: one that 150 documents share, so that ranks depend on keys alone.
    docs = [(k * 37 % 151, "The same old Text") for k in range(150)] + [(500, None), (501, ""), (502, "é é old"), (None, "The same old Text"), (503, "text " * 4000)]
    items = [("a", "the OLD text"), ("b", None), ("c", "nowhere"), ("d", "é old text the"), ("e", "the old text same")]
    frame = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, query string, score int").repartition(7)
    queries = spark.createDataFrame(items, "item_id string, text string")
    assert sorted(tuple(r) for r in best_documents(frame, queries, most=20).collect()) == plain_best(docs, items, 20)
    assert best_documents(frame.limit(0), queries).count() == 0
    assert best_documents(frame, queries.limit(0)).count() == 0


def test_common_terms_are_summed_once():
    common = list(range(100, 120))
    plan = shared_sums([[*common, 1], [*common, 2], [*common, 1, 3], [5]], dict.fromkeys([*common, 1, 2, 3, 5], 1))
    # All twenty common terms are one sum; the pair of it and term 1 serves two queries.
    assert plan.first_sum[plan.terms >= 100].tolist() == [plan.first_sum[-1]] * 20
    assert len(plan.levels) == 1 and sum(map(len, plan.parts)) == 1 + 2 + 2 + 1
