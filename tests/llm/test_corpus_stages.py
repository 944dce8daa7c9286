"""Stages of the corpus pipeline on documents with missing and repeated ids."""

from __future__ import annotations

import corpus_pipeline

ONE, TWO, THREE = (" ".join(f"{name}{k}" for k in range(40)) for name in ("red", "green", "blue"))


def left(stage, spark, rows, sf_dir):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = stage(spark, docs, sf_dir)
    assert kept.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in kept.collect()), key=str)


def test_one_document_of_each_group_stays(spark, odd):
    rows = [(None, ONE), (5, ONE), (None, ONE), (7, TWO), (7, TWO), (7, THREE), (None, None), (None, "")]
    expected = [(5, ONE), (7, TWO), (7, THREE), (None, None), (None, "")]
    assert left(corpus_pipeline.ngram_join, spark, rows, odd) == sorted(expected, key=str)


def test_only_contaminated_rows_go(spark, odd):
    items = spark.read.parquet(f"{odd}/benchmark.parquet").where("size(split(text, ' ')) > 20")
    item = items.orderBy("item_id").first().text
    rows = [(None, item), (1, item), (1, ONE), (None, TWO), (2, THREE), (2, THREE)]
    assert left(corpus_pipeline.decontamination, spark, rows, odd) == sorted(rows[2:], key=str)
