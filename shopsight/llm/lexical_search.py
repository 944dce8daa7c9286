"""The best documents for each of many queries, with the work that queries share done once.

A document's score for a query is a sum over the query's terms, and what a term
adds depends on the document alone.  Queries that have terms in common can
therefore share sums:

1. One pass over the documents keeps, for each, how often the terms of any
   query occur in it.
2. Queries are taken in blocks.  Terms that the same queries hold are one sum.
   Then pairs of sums that several queries hold side by side become a sum of
   their own, again and again, which gives a graph of shared sums.
3. For every few documents all sums are computed once, level by level, and each
   query adds up the few that are left of it.

Tasks keep only their best documents for each query; those are ranked at last.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsight.llm.hashes import HashFilter, hash_filter
from shopsight.llm.words import RollingHash, find_words, lower_table, plain_words, slices
from shopsight.session import freeze
from shopsight.sources.tables import read_source

BEST = 50
# Terms of all queries of a block; a longer query is a block of its own.
BLOCK_TERMS = 20_000
# Sums held at once in a task.
CELLS = 1 << 22
# Partitions whose best documents are ranked together before all are.
GROUPS = 256


def _counted_terms(texts: pa.Array, wanted: HashFilter | None) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of texts: first and last row, number of words of each, then text, hash and count of every distinct word that may be wanted."""
    rolling, table, lower = RollingHash(), plain_words(), lower_table()
    for first, last, data, offsets in slices(texts):
        words = find_words(lower[data], offsets, table, rolling)
        owner, hashes = words.text_of(), words.hashes
        if wanted is not None:
            some = wanted(hashes)
            owner, hashes = owner[some], hashes[some]
        order = np.lexsort((hashes, owner))
        owner, hashes = owner[order], hashes[order]
        new = np.ones(len(owner), bool)
        new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
        starts = np.flatnonzero(new)
        yield first, last, np.diff(words.bounds), owner[starts], hashes[starts], np.diff(starts, append=len(owner))


def _term_lists(texts: DataFrame, wanted: HashFilter | None = None) -> DataFrame:
    """``key``, the number of words and the distinct terms with their counts, for a frame of key and text."""

    def count(batches):
        for batch in batches:
            with np.errstate(over="ignore"):
                for first, last, n_words, owner, hashes, times in _counted_terms(batch.column(1), wanted):
                    ends = np.searchsorted(owner, np.arange(last - first + 1)).astype(np.int32)
                    lists = [pa.ListArray.from_arrays(ends, pa.array(v)) for v in (hashes.view(np.int64), times.astype(np.int64))]
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), pa.array(n_words), *lists], ["key", "n_words", "terms", "times"])

    kind = texts.schema[0].dataType.simpleString()
    return texts.mapInArrow(count, f"key {kind}, n_words bigint, terms array<bigint>, times array<bigint>")


@dataclass
class SharedSums:
    """Sums over term sets.  The first ones are of terms that the same queries hold; each level adds pairs of earlier ones."""

    terms: np.ndarray
    weights: np.ndarray
    first_sum: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    parts: list[list[int]] = field(default_factory=list)

    @property
    def size(self) -> int:
        return int(self.first_sum.max()) + 1 + sum(len(a) for a, _ in self.levels)

    def scores(self, added: np.ndarray, at: np.ndarray, docs: np.ndarray, n_docs: int) -> np.ndarray:
        """Scores by query and document, from what the term at place ``at`` of ``terms`` adds to ``docs``."""
        sums = np.zeros((self.size, n_docs), np.int64)
        np.add.at(sums, (self.first_sum[at], docs), added)
        done = int(self.first_sum.max()) + 1
        for a, b in self.levels:
            np.add(sums[a], sums[b], out=sums[done : done + len(a)])
            done += len(a)
        starts = np.cumsum([0, *map(len, self.parts[:-1])])
        return np.add.reduceat(sums[np.concatenate(self.parts).astype(np.int64)], starts, axis=0)


def shared_sums(queries: list[list[int]], weights: dict[int, int]) -> SharedSums:
    """Plan the sums of queries given as lists of distinct term hashes; no query is empty."""
    holders = defaultdict(list)
    for number, terms in enumerate(queries):
        for term in terms:
            holders[term].append(number)
    sets = {held: k for k, held in enumerate(dict.fromkeys(sorted(map(tuple, holders.values()), key=lambda h: (-len(h), h))))}
    terms = sorted(holders)
    plan = SharedSums(np.array(terms, np.int64), np.array([weights[t] for t in terms], np.int64), np.array([sets[tuple(holders[t])] for t in terms]))
    parts: list[list[int]] = [[] for _ in queries]
    for held, k in sets.items():
        for number in held:
            parts[number].append(k)
    done = len(sets)
    while True:
        pairs = Counter(pair for p in parts for pair in zip(p, p[1:], strict=False))
        names: dict[tuple[int, int], int] = {}
        for number, p in enumerate(parts):
            shorter, k = [], 0
            while k < len(p):
                pair = tuple(p[k : k + 2])
                # A pair gives way to the next one if more queries share that.
                if pairs[pair] > 1 and pairs[pair] >= pairs[tuple(p[k + 1 : k + 3])]:
                    shorter.append(names.setdefault(pair, done + len(names)))
                    k += 2
                else:
                    shorter.append(p[k])
                    k += 1
            parts[number] = shorter
        if not names:
            plan.parts = parts
            return plan
        plan.levels.append(tuple(np.array(side) for side in zip(*names, strict=True)))
        done += len(names)


def _best_of(scores: np.ndarray, rows: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The highest scores of each query, earlier rows first among equals; what is left stays in order of rows."""
    best = np.sort(np.argsort(-scores, axis=1, kind="stable")[:, :most], axis=1)
    return np.take_along_axis(scores, best, 1), np.take_along_axis(rows, best, 1)


def _block_scores(found: DataFrame, names: pa.Array, plan: SharedSums, n_docs: int, all_words: int, most: int) -> DataFrame:
    """The best documents of every batch for the queries of a block."""

    def score(batches):
        for batch in batches:
            order = pc.sort_indices(batch.column(0), null_placement="at_end")
            batch = batch.take(order)
            n_words, lists = batch.column(1).to_numpy(), batch.column(2)
            ends = lists.offsets.to_numpy()
            hashes, times = lists.flatten().to_numpy(), batch.column(3).flatten().to_numpy()
            at = np.minimum(np.searchsorted(plan.terms, hashes), len(plan.terms) - 1)
            docs = np.repeat(np.arange(len(n_words)), np.diff(ends))
            known = plan.terms[at] == hashes
            at, docs, times = at[known], docs[known], times[known]
            length = 50 + 50 * n_words * n_docs // all_words
            added = plan.weights[at] * (1_000_000_000 * times // (1000 * times + 20 * length[docs]))
            held = np.zeros((len(names), 0), np.int64), np.zeros((len(names), 0), np.int64)
            step = max(1, CELLS // plan.size)
            for low in range(0, len(n_words), step):
                high = min(low + step, len(n_words))
                some = slice(*np.searchsorted(docs, [low, high]))
                scores = plan.scores(added[some], at[some], docs[some] - low, high - low)
                rows = np.broadcast_to(np.arange(low, high), scores.shape)
                held = _best_of(np.hstack([held[0], scores]), np.hstack([held[1], rows]), most)
            query, place = np.nonzero(held[0] > 0)
            yield pa.RecordBatch.from_arrays(
                [names.take(pa.array(query)), batch.column(0).take(pa.array(held[1][query, place])), pa.array(held[0][query, place])], ["query", "key", "score"]
            )

    kinds = found.schema["key"].dataType.simpleString()
    name_kind = "string" if pa.types.is_string(names.type) else "bigint"
    return found.mapInArrow(score, f"query {name_kind}, key {kinds}, score bigint")


def _blocks(queries: DataFrame) -> Iterator[tuple[list, list[list[int]], dict[int, int]]]:
    """Queries with their terms and the terms' weights, as many at a time as ``BLOCK_TERMS`` allows."""
    names, terms, weights, size = [], [], {}, 0
    for row in queries.toLocalIterator():
        if names and size + len(row.terms) > BLOCK_TERMS:
            yield names, terms, weights
            names, terms, weights, size = [], [], {}, 0
        names.append(row.query)
        terms.append([t.term for t in row.terms])
        weights.update((t.term, t.weight) for t in row.terms)
        size += len(row.terms)
    if names:
        yield names, terms, weights


def best_documents(
    docs: DataFrame, queries: DataFrame, key: str = "doc_id", text: str = "text", query_key: str = "item_id", query_text: str = "text", most: int = BEST
) -> DataFrame:
    """The ``most`` highest-scoring documents of every query: its key, rank, the document's key and the score.

    Terms are runs of letters, digits and characters beyond ASCII, A-Z in lower
    case.  Rare terms weigh more, and further occurrences add less, the more so
    in long documents.  Equal scores are ranked by the document's key, nulls last.

    Null and empty texts have no terms: such documents are never found and such
    queries find nothing.  Rows of ``queries`` with one key are one query with
    the terms of all.  Repeated documents are ranked side by side; other
    columns are not read.  Keys of queries are whole numbers or strings.
    """
    terms = freeze(_term_lists(queries.select(query_key, query_text)).select(F.col("key").alias("query"), F.explode("terms").alias("term")).distinct())
    found = freeze(_term_lists(docs.select(key, text), hash_filter(terms, "term")).where("n_words > 0"))
    n_docs, all_words = found.agg(F.count("*"), F.sum("n_words")).first()
    held_by = found.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(n_docs) + 2) / (2 * F.col("df") + 1)))
    weighted = terms.join(held_by, "term").groupBy("query").agg(F.collect_list(F.struct("term", weight.alias("weight"))).alias("terms"))
    kind = pa.string() if dict(terms.dtypes)["query"] == "string" else pa.int64()
    best = None
    for names, lists, weights in _blocks(weighted.orderBy("query")):
        part = _block_scores(found, pa.array(names, kind), shared_sums(lists, weights), n_docs, all_words, most)
        best = part if best is None else best.union(part)
    if best is None:
        best = terms.join(found.select("key"), F.lit(False)).select("query", "key", F.lit(0).cast("long").alias("score"))
    order = [F.desc("score"), F.asc_nulls_last("key")]
    best = best.withColumn("group", F.spark_partition_id() % GROUPS)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("query", "group").orderBy(*order))).where(F.col("rank") <= most)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("rank") <= most)
    return best.select(F.col("query").alias(query_key), "rank", F.col("key").alias(key), "score")


def benchmark_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 50 documents of the corpus that are closest to each benchmark item."""
    return best_documents(read_source(spark, source_dir, "documents"), read_source(spark, source_dir, "benchmark"))
