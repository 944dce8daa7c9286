"""Assign the documents of a corpus to shards of limited size by extendible hashing.

A directory maps hash prefixes to shards.  It starts as one shard; a shard
above its byte limit splits on the next bit of the hash, and only such shards
split.  The sizes of all prefixes come from a histogram over ``STEP`` bits at a
time, so a level of splits costs no further pass over the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsight.session import freeze
from shopsight.sources.tables import read_source

SHARD_BYTES = 64 << 20
STEP = 12


def _split(cells: DataFrame, depth: int, bits: int, limit: int) -> DataFrame:
    """For every prefix of ``depth + bits`` bits: depth and size of its shard, null where it still has to split.

    ``cells`` holds rows ``under`` (the first ``depth`` bits), ``cell`` (the
    next ``bits``), ``bytes`` and ``docs``.
    """
    levels = cells.withColumn("level", F.explode(F.sequence(F.lit(0 if depth == 0 else 1), F.lit(bits))))
    node = Window.partitionBy("under", "level", F.expr(f"shiftright(cell, {bits} - level)"))
    sized = levels.select("under", "cell", "level", F.sum("bytes").over(node).alias("size"), F.sum("docs").over(node).alias("docs"))
    fits = (F.col("size") <= limit) | (F.col("docs") == 1) | (F.lit(depth) + F.col("level") == 64)
    leaf = F.min(F.when(fits, F.struct((F.lit(depth) + F.col("level")).alias("depth"), F.col("size"), F.col("docs"))))
    return sized.groupBy("under", "cell").agg(leaf.alias("leaf"))


def assign_shards(docs: DataFrame, key: str = "doc_id", text: str = "text", limit: int = SHARD_BYTES) -> DataFrame:
    """One row per row of ``docs``: its key, size and shard, with the shard's size and number of documents.

    A shard is named by the hash bits that its documents share, the only shard
    having an empty name.  Documents are placed by key and text, so that rows
    with one key can spread.  A document above the limit gets a shard of its
    own; only equal rows, which no hash can part, can exceed the limit together.
    Null texts count 0 bytes; null keys are keys like any other.
    """
    size = F.coalesce(F.octet_length(docs[text]), F.lit(0)).cast("long")
    rows = freeze(docs.select(docs[key].alias("_key"), size.alias("bytes"), F.xxhash64(docs[key], docs[text]).alias("_hash")))
    done, depth = None, 0
    while rows is not None:
        bits = min(STEP, 64 - depth)
        under = F.shiftrightunsigned("_hash", 64 - depth) if depth else F.lit(0).cast("long")
        cell = F.shiftrightunsigned("_hash", 64 - depth - bits).bitwiseAND((1 << bits) - 1)
        placed = rows.withColumns({"under": under, "cell": cell})
        cells = placed.groupBy("under", "cell").agg(F.sum("bytes").alias("bytes"), F.count("*").alias("docs"))
        placed = placed.join(_split(cells, depth, bits, limit), ["under", "cell"]).select("_key", "bytes", "_hash", "leaf")
        depth += bits
        rows = None
        if depth < 64:
            placed = freeze(placed)
            still = placed.where("leaf is null")
            rows = None if still.isEmpty() else still.drop("leaf")
        found = placed.where("leaf is not null")
        done = found if done is None else done.union(found)
    bits = F.lpad(F.bin("_hash"), 64, "0")
    return done.select(
        F.col("_key").alias(key), "bytes", F.substring(bits, F.lit(1), F.col("leaf.depth")).alias("shard"),
        F.col("leaf.size").alias("shard_bytes"), F.col("leaf.docs").alias("shard_docs"),
    )


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shard of every document of the corpus."""
    return assign_shards(read_source(spark, source_dir, "documents"))
