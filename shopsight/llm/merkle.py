"""A hash tree over a dataset, so that any document can be checked against one root hash.

Every row is a leaf: the SHA-256 of its fields.  Leaves are ordered within
their part (such as a source), and every 16 consecutive nodes of a level give
one node of the next until one is left; the parts' own roots are folded in the
same way into the root of the dataset.

A level is one equijoin of its nodes with themselves: each node sends its hash
to the computed places of the 15 others of its run, so each node receives its
siblings.  The nodes in slot zero then hold the whole run and emit the parents.
What a node received is also its part of every proof below it, which is handed
down level by level.  No step gathers more than 16 nodes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsight.operators.ranking import running_sums
from shopsight.session import freeze

RUN = 16
DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_STEP = "struct<left:binary,right:binary>"


def row_hash(fields: Sequence[Column]) -> Column:
    """SHA-256 of a row as lowercase hex: each field by its length in bytes and its value, ``-`` for null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]).cast("binary"), 256)


def _text(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def fold(leaf: Column, path: Column) -> Column:
    """The root hash that ``leaf`` leads to along the siblings of ``path``."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(_text(step.left), node, _text(step.right)).cast("binary"), 256))


def proof_hash(path: Column) -> Column:
    """One hash of all siblings on a path, from the leaf to the root."""
    siblings = F.array_join(F.transform(path, lambda step: _text(F.concat(step.left, step.right))), "")
    return F.sha2(siblings.cast("binary"), 256)


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """The hashes to the left and to the right of every node in its run of ``RUN``."""
    slot = F.col("i") % RUN
    sent = nodes.select("tree", "i", "n", "digest", F.explode(F.sequence(F.lit(1), F.lit(RUN - 1))).alias("shift")).select(
        "tree", (F.col("i") - slot + (slot + F.col("shift")) % RUN).alias("i"), "n", F.struct(slot.alias("slot"), "digest").alias("sibling")
    )
    sent = sent.where("i < n").drop("n")
    met = nodes.join(sent, ["tree", "i"], "left").groupBy("tree", "i").agg(
        F.first("n").alias("n"), F.first("digest").alias("digest"), F.first("row").alias("row"), F.array_sort(F.collect_list("sibling")).alias("run")
    )

    def side(keep):
        chosen = F.transform(F.filter("run", keep), lambda s: s.digest)
        return F.aggregate(chosen, F.lit(b""), lambda all_, one: F.concat(all_, one))

    return met.select(
        "tree", "i", "n", "digest", "row",
        F.struct(side(lambda s: s.slot < F.col("i") % RUN).alias("left"), side(lambda s: s.slot > F.col("i") % RUN).alias("right")).alias("step"),
    )


def _levels(leaves: DataFrame, most: int) -> list[DataFrame]:
    """The nodes of each level with their siblings; a tree ends at the level where it has one node."""
    levels, nodes = [], leaves
    while most > 1:
        level = freeze(_with_siblings(nodes.where("n > 1")).union(nodes.where("n = 1").withColumn("step", F.lit(None).cast(_STEP))))
        levels.append(level)
        whole = F.concat("step.left", "digest", "step.right")
        parents = level.where((F.col("n") > 1) & (F.col("i") % RUN == 0))
        nodes = parents.select(
            "tree", F.expr(f"i div {RUN}").alias("i"), F.expr(f"(n + {RUN - 1}) div {RUN}").alias("n"),
            F.unhex(F.sha2(_text(whole).cast("binary"), 256)).alias("digest"), F.lit(None).cast(leaves.schema["row"].dataType).alias("row"),
        )
        most = -(-most // RUN)
    return [*levels, nodes.withColumn("step", F.lit(None).cast(_STEP))]


def _with_paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with the steps up to the root: those of ``tops``, by tree, come last."""
    paths = None
    for level in reversed(levels):
        done = level.where("n = 1").join(tops, "tree").select("tree", "i", "digest", "row", "top", "path")
        if paths is not None:
            above = paths.select("tree", F.col("i").alias("parent"), "top", "path")
            inner = level.where("n > 1").withColumn("parent", F.expr(f"i div {RUN}")).join(above, ["tree", "parent"])
            done = done.union(inner.select("tree", "i", "digest", "row", "top", F.concat(F.array("step"), "path").alias("path")))
        paths = done
    return paths


def _roots(levels: list[DataFrame]) -> DataFrame:
    """The one node left of every tree."""
    found = [level.where("n = 1").select("tree", "digest") for level in levels]
    roots = found[0]
    for more in found[1:]:
        roots = roots.union(more)
    return roots


def dataset_proofs(
    docs: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    key: str = "doc_id",
    part: str = "source",
    received: Mapping[str, str] | None = None,
) -> DataFrame:
    """One row per row of ``docs``: its leaf, its part's root, the dataset's root and the siblings between them.

    ``received`` names, for some fields, columns with the values that a copy of
    the dataset holds.  ``received_leaf`` is the hash of the row with these, and
    ``verified`` tells whether it still leads to the root.

    Parts and rows are ordered with nulls first, rows with equal keys by their
    hashes.  Repeated rows are leaves of their own; null and empty texts hash
    differently; other columns are not read.  An empty table gives no rows.
    """
    received = received or {}
    rows = docs.select(
        docs[part].alias("part"), docs[key].alias("key"), row_hash([docs[f] for f in fields]).alias("leaf"),
        row_hash([docs[received.get(f, f)] for f in fields]).alias("received_leaf"), F.lit(1).cast("long").alias("one"),
    )
    placed = running_sums(rows, ["part", "key", "leaf"], ["one"]).withColumnRenamed("before_one", "place")
    # A part is known by the place of its first row, which also orders the parts.
    parts = freeze(placed.groupBy("part").agg(F.min("place").alias("tree"), F.count("*").alias("n")))
    leaves = placed.join(parts.withColumnRenamed("part", "_part"), F.col("part").eqNullSafe(F.col("_part"))).select(
        "tree", (F.col("place") - F.col("tree")).alias("i"), "n", F.unhex("leaf").alias("digest"), F.struct("key", "received_leaf").alias("row")
    )
    levels = _levels(leaves, parts.agg(F.max("n")).first()[0] or 0)
    roots = running_sums(_roots(levels).withColumn("one", F.lit(1).cast("long")), ["tree"], ["one"])
    n_parts = parts.count()
    upper = roots.select(F.lit(0).cast("long").alias("tree"), F.col("before_one").alias("i"), F.lit(n_parts).cast("long").alias("n"), "digest", F.col("tree").alias("row"))
    top_levels = _levels(upper, n_parts)
    whole = _roots(top_levels).select("tree", F.col("digest").alias("top"), F.array().cast(f"array<{_STEP}>").alias("path"))
    tops = _with_paths(top_levels, whole).select(F.col("row").alias("tree"), F.struct(F.col("digest").alias("subroot"), F.col("top").alias("root")).alias("top"), "path")
    found = _with_paths(levels, freeze(tops))
    return found.select(
        F.col("row.key").alias(key), _text(F.col("digest")).alias("leaf"), _text(F.col("top.subroot")).alias("subroot"),
        _text(F.col("top.root")).alias("root"), "path", "row.received_leaf",
    ).withColumn("received_root", fold(F.col("received_leaf"), F.col("path"))).withColumn("verified", F.col("received_root") == F.col("root"))
