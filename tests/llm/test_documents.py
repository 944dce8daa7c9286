"""Per-document operators against plain Python versions, on small made-up texts and the sample tables."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pytest

from shopsight.llm.decontamination import benchmark_overlap, contaminated_documents
from shopsight.llm.repetition import document_quality, drop_repetitive, repetition_measures

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def base_measures(text: str | None) -> tuple:
    text = text or ""
    words = SPACED.findall(text)
    seen, dup_lines = set(), 0
    for line in text.split("\n"):
        if SPACED.search(line):
            dup_lines += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup_lines, len(inside), failed


ODD_TEXTS = [None, "", " \n\t ", "one", "Ümläut ß|# x", "a b c " * 40, "same line here\n" * 30, "x" * 300_000 + " y", "the end\n\nthe end\n the end", "é è"]


@pytest.mark.parametrize("source", ["odd", "made"])
def test_repetition_measures_match_plain_python(spark, odd, source):
    if source == "odd":
        docs = spark.read.parquet(f"{odd}/documents.parquet")
    else:
        docs = spark.createDataFrame([(i % 7, t, True) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, kept boolean")
    texts = [(r.doc_id, *base_measures(r.text)) for r in docs.select("doc_id", "text").collect()]
    rows = repetition_measures(docs).collect()
    assert sorted(tuple(r[:7]) for r in rows) == sorted(texts)
    assert not any(r.kept and r.base_failed for r in rows)


def test_dropping_keeps_columns_and_clean_rows(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    kept = drop_repetitive(docs)
    assert kept.schema == docs.schema
    good = {r.doc_id for r in document_quality(spark, sf0001).where("kept").collect()}
    assert {r.doc_id for r in kept.collect()} == good
    labels = spark.read.parquet(f"{sf0001}/labels.parquet").join(repetition_measures(docs), "doc_id").where("not base_failed")
    assert labels.where("(quality = 1) <> kept").count() <= 0.02 * labels.count()
    assert drop_repetitive(docs.limit(0)).count() == 0


def plain_overlap(text: str | None, items: list[tuple]) -> tuple:
    words = PLAIN.findall((text or "").translate(LOWER))
    joined = {}
    hit, found = set(), set()
    for item, body in items:
        own = PLAIN.findall((body or "").translate(LOWER))
        n = min(13, len(own))
        if not n:
            continue
        if n not in joined:
            joined[n] = {}
            for i in range(len(words) - n + 1):
                joined[n].setdefault(tuple(words[i : i + n]), []).append(i)
        for w in range(len(own) - n + 1):
            for i in joined[n].get(tuple(own[w : w + n]), []):
                hit |= set(range(i, i + n))
                found.add(item)
    return len(words), len(hit), sorted(str(x) for x in found if x is not None), bool(hit) and 20 * len(hit) >= len(words)


def test_overlap_with_a_benchmark_matches_plain_python(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    items = spark.read.parquet(f"{odd}/benchmark.parquet")
    pairs = [tuple(r) for r in items.select("item_id", "text").collect()]
    expected = sorted((r.doc_id, *plain_overlap(r.text, pairs)) for r in docs.select("doc_id", "text").collect())
    assert sorted(tuple(r) for r in benchmark_overlap(docs, items).collect()) == expected
    assert any(x[-1] for x in expected)
    digests = {(r.doc_id, r.items_sha256) for r in contaminated_documents(spark, odd).collect()}
    assert digests == {(x[0], hashlib.sha256(",".join(x[3]).encode()).hexdigest()) for x in expected}


def test_overlap_of_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(40))
    items = [(1, "short item"), (1, "short item"), (2, None), (3, "..."), (None, long), (4, long), (5, "A b a b a b a b a b a b a b a b")]
    texts = [None, "", "a Short, ITEM! short item", f"x {long} y", long.replace("w20", "v"), "a b " * 30, "b"]
    docs = spark.createDataFrame([(i // 2, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    expected = sorted((i // 2, *plain_overlap(t, items)) for i, t in enumerate(texts))
    assert sorted(tuple(r) for r in benchmark_overlap(docs, bench).collect()) == expected
    assert benchmark_overlap(docs.limit(0), bench).count() == 0
    assert benchmark_overlap(docs, bench.limit(0)).where("n_hit > 0").count() == 0
