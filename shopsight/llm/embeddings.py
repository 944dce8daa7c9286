"""Near duplicates among embedding vectors, found with an inverted multi-index.

Both halves of the vectors have a codebook of their own, and a pair of nearest
centroids is a vector's cell, so two small codebooks make a grid of many cells.
A vector visits the cells of the grid by growing distance of both halves, as
far as it takes to meet almost all vectors that are just similar enough.  How far
that is follows from a sample: each of its vectors gets made-up neighbours at
the least similarity, and the distance is that at which ``RECALL`` of them
would be found.  Vectors that meet are compared exactly.

Equal vectors count as one.  Of two cells only the lower one's vectors visit,
and the comparison counts for both sides.  Crowded cells are split into blocks,
and a block reports a count and one link for each vector instead of all pairs,
so a large group of near copies stays small outside the tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm.components import connected_components
from shopsight.session import freeze
from shopsight.sources.tables import read_source

SIMILAR = 0.95
RECALL = 0.998
# The codebooks and the visiting distance are fitted on about so many vectors; all are indexed.
SAMPLE = 20_000
CELL_VECTORS = 200
MOST_CENTROIDS = 1024
BLOCK_VECTORS = 4096
_STRIP = 512


def _unit_vectors(column: pa.Array, size: int) -> np.ndarray:
    """Vectors of length one in double precision, short ones filled up with zeros."""
    ends = column.offsets.to_numpy()
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out, lengths = np.zeros((len(column), size)), np.diff(ends)
    row = np.repeat(np.arange(len(column)), lengths)
    out[row, np.arange(len(values)) - np.repeat(ends[:-1] - ends[0], lengths)] = values
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances, less the part that is the same for all centroids."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _codebook(points: np.ndarray, size: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    """Centroids by k-means."""
    centroids = points[rng.choice(len(points), size, replace=False)]
    for _ in range(rounds):
        nearest = _distances(points, centroids).argmin(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        counts = np.bincount(nearest, minlength=size)
        centroids = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centroids)
    return centroids


@dataclass
class MultiIndex:
    """Codebooks of both halves, and how much farther than its own cell a vector visits."""

    left: np.ndarray
    right: np.ndarray
    reach: float = 0.0

    def gaps(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How much farther each centroid is than the nearest one, for both halves."""
        half = self.left.shape[1]
        both = _distances(vectors[:, :half], self.left), _distances(vectors[:, half:], self.right)
        return tuple(d - d.min(axis=1, keepdims=True) for d in both)

    def visits(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The vectors' own cells, then vector and cell of every visit to a cell that isn't lower."""
        left, right = self.gaps(vectors)
        n = right.shape[1]
        home = left.argmin(axis=1) * n + right.argmin(axis=1)
        left_order, right_order = left.argsort(axis=1), right.argsort(axis=1)
        left, right = np.take_along_axis(left, left_order, 1), np.take_along_axis(right, right_order, 1)
        found = []
        for k in range(left.shape[1]):
            going = np.flatnonzero(left[:, k] <= self.reach)
            if not len(going):
                break
            near = right[going] <= self.reach - left[going, k, None]
            row, place = np.nonzero(near)
            found.append((going[row], left_order[going[row], k] * n + right_order[going[row], place]))
        row, cell = (np.concatenate(x) for x in zip(*found, strict=True))
        some = cell >= home[row]
        order = np.argsort(row[some], kind="stable")
        return home, row[some][order], cell[some][order]


def fit_index(sample: np.ndarray, n_vectors: int, similar: float, cell_vectors: int = CELL_VECTORS) -> MultiIndex:
    """Codebooks for ``n_vectors`` vectors, and the reach that finds ``RECALL`` of neighbours at the least similarity."""
    rng = np.random.default_rng(11)
    half = -(-sample.shape[1] // 2)
    size = int(min(max(1, round((n_vectors / cell_vectors) ** 0.5)), MOST_CENTROIDS, len(sample)))
    index = MultiIndex(_codebook(sample[:, :half], size, rng), _codebook(sample[:, half:], size, rng))
    needed = []
    for low in range(0, len(sample), _STRIP):
        vectors = sample[low : low + _STRIP]
        aside = rng.standard_normal(vectors.shape)
        aside -= (aside * vectors).sum(axis=1, keepdims=True) * vectors
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-300)
        near = similar * vectors + (1 - similar**2) ** 0.5 * aside
        needed.append(sum(np.take_along_axis(own, there.argmin(axis=1)[:, None], 1)[:, 0] for own, there in zip(index.gaps(vectors), index.gaps(near), strict=True)))
    index.reach = float(np.quantile(np.concatenate(needed), RECALL, method="higher"))
    return index


def _placed(vectors: DataFrame, index: MultiIndex, size: int) -> DataFrame:
    """Every vector with its cell and the cells it visits."""

    def place(batches):
        for batch in batches:
            for low in range(0, len(batch), _STRIP):
                part = batch.slice(low, _STRIP)
                home, row, cell = index.visits(_unit_vectors(part.column("vector"), size))
                ends = np.searchsorted(row, np.arange(len(part) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(home), pa.ListArray.from_arrays(ends, pa.array(cell))], [*part.schema.names, "home", "visits"]
                )

    kind = vectors.schema["vector"].dataType.simpleString()
    return vectors.select("node", "copies", "vector").mapInArrow(place, f"node bigint, copies bigint, vector {kind}, home bigint, visits array<bigint>")


def _lowest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The lowest of ``n`` places that each is linked with, directly or not."""
    lowest = np.arange(n)
    while True:
        low = np.minimum(lowest[a], lowest[b])
        after = lowest.copy()
        for side in (a, b):
            np.minimum.at(after, lowest[side], low)
            np.minimum.at(after, side, low)
        after = after[after]
        if (after == lowest).all():
            return lowest
        lowest = after


def _compared(blocks: DataFrame, size: int, similar: float) -> DataFrame:
    """For the vectors of each block that have links there: how many, and one vector they are linked with."""

    def compare(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        visitor, node = block["visitor"].to_numpy(), block["node"].to_numpy()
        copies, home = block["copies"].to_numpy(), block["home"].to_numpy() == block["cell"].to_numpy()
        vectors = _unit_vectors(block["vector"].chunk(0), size)
        members = np.flatnonzero(~visitor)
        names, place = np.unique(node, return_inverse=True)
        links, joined = np.zeros(len(names), np.int64), [(np.zeros(0, np.int64),) * 2]
        visitors = np.flatnonzero(visitor)
        for low in range(0, len(visitors), _STRIP):
            some = visitors[low : low + _STRIP]
            alike = vectors[some] @ vectors[members].T >= similar
            alike &= ~home[some, None] | (node[some, None] < node[members])
            a, b = np.nonzero(alike)
            a, b = some[a], members[b]
            np.add.at(links, place[a], copies[b])
            np.add.at(links, place[b], copies[a])
            joined.append((np.arange(len(names)), _lowest(place[a], place[b], len(names))))
        lowest = _lowest(*(np.concatenate(x) for x in zip(*joined, strict=True)), len(names))
        some = links > 0
        return pa.table({"node": names[some], "links": links[some], "other": names[lowest[some]]})

    return blocks.groupBy("cell", "visitor_block", "member_block").applyInArrow(compare, "node bigint, links bigint, other bigint")


def _blocks(placed: DataFrame, most: int) -> DataFrame:
    """Visitors and members of each cell; where there are more than ``most``, every block of one meets every block of the other."""
    members = placed.select("node", "copies", "vector", "home", F.col("home").alias("cell"), F.lit(False).alias("visitor"))
    visitors = placed.select("node", "copies", "vector", "home", F.explode("visits").alias("cell"), F.lit(True).alias("visitor"))
    every = members.union(visitors)
    parts = [F.ceil(F.count_if(c) / most).alias(n) for c, n in ((F.col("visitor"), "visitor_blocks"), (~F.col("visitor"), "member_blocks"))]
    crowded = every.groupBy("cell").agg(*parts).where("visitor_blocks > 1 or member_blocks > 1")
    own = F.pmod(F.xxhash64("node"), F.greatest(F.when(F.col("visitor"), F.col("visitor_blocks")).otherwise(F.col("member_blocks")), F.lit(1)))
    others = F.sequence(F.lit(0), F.greatest(F.when(F.col("visitor"), F.col("member_blocks")).otherwise(F.col("visitor_blocks")), F.lit(1)) - 1)
    split = every.join(crowded, "cell", "left").withColumns({"own": F.coalesce(own, F.lit(0)), "other": F.explode(F.coalesce(others, F.array(F.lit(0).cast("long"))))})
    return split.select(
        "cell", "visitor", "node", "copies", "vector", "home",
        F.when(F.col("visitor"), F.col("own")).otherwise(F.col("other")).alias("visitor_block"),
        F.when(F.col("visitor"), F.col("other")).otherwise(F.col("own")).alias("member_block"),
    )


def near_vectors(
    rows: DataFrame, key: str = "vec_id", vector: str = "embedding", similar: float = SIMILAR, cell_vectors: int = CELL_VECTORS, block_vectors: int = BLOCK_VECTORS
) -> DataFrame:
    """One row per row of ``rows``: its number of links, the smallest key they lead to, and whether that is its own.

    Vectors are linked when their cosine is at least ``similar``.  Vectors that
    are null, empty, zero or hold null or non-finite components are linked with
    nothing.  A shorter vector counts as if filled up with zeros.  Repeated
    rows are linked like any copies.  Null keys give way to others; a group
    without any key keeps all its rows.  Other columns are not read.
    """
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    named = rows.select(
        rows[key].alias("key"), rows[vector].alias("vector"), F.coalesce(usable, F.lit(False)).alias("usable"),
        F.struct(F.xxhash64(vector).alias("a"), F.xxhash64(F.lit(1), vector).alias("b")).alias("name"),
    )
    distinct = named.where("usable").groupBy("name").agg(F.min("key").alias("key"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
    distinct = freeze(distinct.withColumn("node", F.monotonically_increasing_id()))
    n, size = distinct.agg(F.count("*"), F.max(F.size("vector"))).first()
    alone = named.where(~F.col("usable")).select("key", F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component_id"))
    if n:
        sample = distinct.where(F.pmod("name.a", F.lit(-(-n // SAMPLE))) == 0)
        sample = sample if n <= SAMPLE or not sample.isEmpty() else distinct.limit(SAMPLE)
        table = sample.select("vector").toArrow().combine_chunks()
        index = fit_index(_unit_vectors(table["vector"].chunk(0), size), n, similar, cell_vectors)
        placed = freeze(_placed(distinct, index, size))
        found = freeze(_compared(_blocks(placed, block_vectors), size, similar))
        links = found.groupBy("node").agg(F.sum("links").alias("links"))
        joined = connected_components(found.where("node <> other").select(F.col("node").alias("a"), F.col("other").alias("b")))
        grouped = distinct.select("name", "key", "copies", "node").join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
        smallest = grouped.groupBy("component").agg(F.min("key").alias("component_id"))
        facts = grouped.join(smallest, "component").join(links, "node", "left").select(
            "name", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
        )
        alone = named.where("usable").select("key", "name").join(facts, "name").select("key", "n_links", "component_id").union(alone)
    return alone.withColumn("kept", F.col("key").eqNullSafe(F.col("component_id"))).withColumnRenamed("key", key)


def near_duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near duplicates that every embedding belongs to."""
    return near_vectors(read_source(spark, source_dir, "embeddings"))
