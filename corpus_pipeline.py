"""From raw documents to packed training sequences.

Every stage reads what the stage before it kept, and is stored before the next
one starts.  All but the last return documents with their own columns.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm.decontamination import benchmark_overlap
from shopsight.llm.lines import delete_repeated_lines
from shopsight.llm.near_duplicates import near_duplicates
from shopsight.llm.packing import pack_documents
from shopsight.llm.repetition import drop_repetitive
from shopsight.llm.tokens import read_tokenizer
from shopsight.session import store_dir
from shopsight.sources.tables import read_source


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are neither too short nor made of repeats or symbols."""
    return drop_repetitive(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without later copies of repeated passages; what has no word left goes."""
    kept = delete_repeated_lines(docs)
    return kept.where((F.col("deleted_lines") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(docs.columns)


def _numbered(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` with a number of its own for every row, stored so that all later reads see the same ones.

    Ids can be missing or repeated, so they don't tell which rows to remove.
    """
    path = f"{store_dir(spark, sf_dir, 'corpus')}/{uuid.uuid4().hex}"
    docs.withColumn("_number", F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def _without(docs: DataFrame, unwanted: DataFrame) -> DataFrame:
    return docs.join(unwanted.select("_number"), "_number", "left_anti").drop("_number")


def ngram_join(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id, if any has one."""
    rows = _numbered(spark, docs, sf_dir)
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "_number")
    groups = near_duplicates(rows.select(order.alias("_order"), "text"), key="_order")
    return _without(rows, groups.where("component_id <> _order").select("_order._number"))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a substantial part of the benchmark."""
    rows = _numbered(spark, docs, sf_dir)
    overlap = benchmark_overlap(rows, read_source(spark, sf_dir, "benchmark"), key="_number")
    return _without(rows, overlap.where("contaminated"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The places of all documents in training sequences."""
    return pack_documents(docs, read_tokenizer("byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("n-gram Jaccard join", ngram_join),
    ("benchmark decontamination", decontamination),
    ("best-fit packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; a run stores its stages in a folder of its own."""
    docs = read_source(spark, sf_dir, "documents")
    store = f"{store_dir(spark, sf_dir, 'corpus')}/{uuid.uuid4().hex}"
    for k, (_, stage) in enumerate(STAGES):
        path = f"{store}/{k}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
