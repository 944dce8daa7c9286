"""Find documents that hold passages of benchmark items.

An item is cut into windows of 13 consecutive words; shorter items are one
window.  A window lies in a document when its words stand there in that order.
Testing every document against every window is a set join: a window can only
occur where all its five-word shingles occur, so it is enough to look where its
rarest one does.

1. Count in all documents how often each shingle of the benchmark occurs.
   Windows with a shingle that occurs nowhere are done.
2. Keep for every window the shingle with the fewest occurrences.
3. Join those with the documents' shingles.  A hit fixes where the window would
   start; if it fits into the document there, its words are compared.

Documents are read twice and never shuffled; only hits are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsight.llm.hashes import HashFilter, hash_filter
from shopsight.llm.words import RollingHash, Words, find_words, lower_table, mix, plain_words, slices
from shopsight.session import freeze
from shopsight.sources.tables import read_source

WINDOW_WORDS = 13
SHINGLE_WORDS = 5

_HIT = "struct<shingle:bigint,at:int,before:int,around:array<string>>"
_WINDOW = "words array<string>, shingles array<bigint>"


def _plain(column: pa.Array):
    """Runs of texts with their lower-cased bytes and words."""
    rolling, table, lower = RollingHash(), plain_words(), lower_table()
    for first, last, data, offsets in slices(column):
        data = lower[data]
        yield first, last, data, find_words(data, offsets, table, rolling)


def _shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    first, hashes = words.windows(size)
    return first, mix(hashes + np.uint64(size))


def _strings(data: np.ndarray, words: Words, start: int, end: int) -> list[str]:
    return [data[a:b].tobytes().decode() for a, b in zip(words.starts[start:end], words.ends[start:end], strict=True)]


def item_windows(items: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """The windows of every item with the hashes of their shingles, one row per item and window."""

    def cut(batches):
        for batch in batches:
            keys, rows, found, shingles = batch.column(0), [], [], []
            with np.errstate(over="ignore"):
                for first, last, data, words in _plain(batch.column(1)):
                    at = {n: dict(zip(*(x.tolist() for x in _signed(_shingles(words, n))), strict=True)) for n in range(1, SHINGLE_WORDS + 1)}
                    for item in range(last - first):
                        start, end = words.bounds[item : item + 2]
                        n = min(size, int(end - start))
                        q = min(n, SHINGLE_WORDS)
                        for w in range(start, end - n + 1) if n else ():
                            rows.append(first + item)
                            found.append(_strings(data, words, w, w + n))
                            shingles.append([at[q][k] for k in range(w, w + n - q + 1)])
            yield pa.RecordBatch.from_arrays(
                [keys.take(pa.array(rows, pa.int64())), pa.array(found, pa.list_(pa.string())), pa.array(shingles, pa.list_(pa.int64()))],
                ["item", "words", "shingles"],
            )

    kind = items.schema[key].dataType.simpleString()
    return items.select(items[key], items[text]).mapInArrow(cut, f"item {kind}, {_WINDOW}")


def _signed(pair):
    return pair[0], pair[1].view(np.int64)


def _occurring(texts: DataFrame, sizes: list[int], wanted: HashFilter) -> DataFrame:
    """How often each shingle that may be wanted occurs in all texts."""

    def count(batches):
        for batch in batches:
            found = [np.zeros(0, np.uint64)]
            with np.errstate(over="ignore"):
                for _, _, _, words in _plain(batch.column(0)):
                    for size in sizes:
                        hashes = _shingles(words, size)[1]
                        found.append(hashes[wanted(hashes)])
            hashes, times = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(times)], ["shingle", "times"])

    return texts.mapInArrow(count, "shingle bigint, times bigint").groupBy("shingle").agg(F.sum("times").alias("times"))


def _hits(docs: DataFrame, sizes: list[int], wanted: HashFilter, reach: int) -> DataFrame:
    """Every document with its number of words and its shingles that may be wanted, with the words around them."""

    def find(batches):
        for batch in batches:
            counts, ends, hits = [], [np.zeros(1, np.int64)], []
            with np.errstate(over="ignore"):
                for _, _, data, words in _plain(batch.column(1)):
                    owner, per_text = words.text_of(), np.zeros(len(words.bounds) - 1, np.int64)
                    found = [(f[ok], h[ok]) for f, h in (_shingles(words, n) for n in sizes) for ok in [wanted(h)]]
                    first, hashes = (np.concatenate([x[i] for x in found]) for i in (0, 1))
                    order = np.argsort(first, kind="stable")
                    for at, shingle in zip(first[order].tolist(), hashes[order].view(np.int64).tolist(), strict=True):
                        start, end = words.bounds[owner[at] : owner[at] + 2]
                        low, high = max(start, at - reach + 1), min(end, at + reach)
                        hits.append((shingle, int(at - start), int(at - low), _strings(data, words, low, high)))
                    per_text += np.bincount(owner[first], minlength=len(per_text))
                    counts.append(np.diff(words.bounds))
                    ends.append(ends[-1][-1] + np.cumsum(per_text))
            columns = list(zip(*hits, strict=True)) or [[], [], [], []]
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.string())]
            structs = pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["shingle", "at", "before", "around"])
            offsets = np.concatenate([ends[0], *ends[1:]]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate([np.zeros(0, np.int64), *counts])), pa.ListArray.from_arrays(offsets, structs)],
                [key, "n_words", "hits"],
            )

    key = docs.columns[0]
    kind = docs.schema[0].dataType.simpleString()
    return docs.mapInArrow(find, f"`{key}` {kind}, n_words bigint, hits array<{_HIT}>")


def benchmark_overlap(
    docs: DataFrame,
    items: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW_WORDS,
    least_percent: int = 5,
) -> DataFrame:
    """One row per row of ``docs``: how many of its words lie in windows of items, and of which items.

    A document is contaminated when such words make up ``least_percent`` of
    all.  Null and empty texts have no words and are clean; items without words
    match nothing; items with a null key count for words, not among the items;
    repeated rows are judged row by row; other columns are not read.
    """
    windows = freeze(item_windows(items, item_key, item_text, window))
    distinct = windows.select("words", "shingles").distinct()
    sizes = [r[0] for r in windows.select(F.least(F.size("words"), F.lit(SHINGLE_WORDS)).alias("n")).distinct().collect()] or [1]
    parts = distinct.select("words", F.posexplode("shingles").alias("offset", "shingle"))
    rows = docs.select(docs[key], docs[text])
    counts = _occurring(rows.select(text), sizes, hash_filter(parts, "shingle"))
    rarest = freeze(
        parts.join(counts, "shingle", "left")
        .groupBy("words")
        .agg(
            F.min(F.struct(F.coalesce("times", F.lit(0)).alias("times"), "offset", "shingle")).alias("rarest"),
        )
        .where("rarest.times > 0")
        .select("words", F.size("words").alias("size"), "rarest.offset", "rarest.shingle")
    )
    found = _hits(rows, sizes, hash_filter(rarest, "shingle"), window)
    found = freeze(found.withColumn("_row", F.monotonically_increasing_id()))
    hit = found.where(F.size("hits") > 0).select("_row", F.explode("hits").alias("hit")).select("_row", "hit.*")
    # The window would start ``offset`` words before the shingle: it has to fit, and to be the same.
    first = F.col("before") - F.col("offset")
    same = F.slice("around", F.greatest(first, F.lit(0)) + 1, F.col("size")) == F.col("words")
    places = (
        hit.join(rarest, (hit.shingle == rarest.shingle) & (first >= 0) & (first + F.col("size") <= F.size("around")) & same)
        .select("_row", "words", (F.col("at") - F.col("offset")).alias("start"), "size")
    )
    earlier = Window.partitionBy("_row").orderBy("start", "size").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("size")
    fresh = end - F.greatest("start", F.coalesce(F.max(end).over(earlier), F.lit(0)))
    words_hit = places.withColumn("fresh", F.greatest(fresh, F.lit(0))).groupBy("_row").agg(F.sum("fresh").alias("n_hit"))
    items_hit = (
        places.select("_row", "words").distinct()
        .join(windows.select("words", F.col("item").cast("string").alias("item")).distinct(), "words")
        .groupBy("_row")
        .agg(F.array_sort(F.collect_set("item")).alias("items"))
    )
    n_hit, none = F.coalesce("n_hit", F.lit(0)).cast("long"), F.array().cast("array<string>")
    return (
        found.drop("hits").join(words_hit, "_row", "left").join(items_hit, "_row", "left")
        .withColumns({"n_hit": n_hit, "items": F.coalesce("items", none)})
        .select(
            found[key], "n_words", "n_hit", "items",
            ((F.col("n_hit") > 0) & (100 * F.col("n_hit") >= least_percent * F.col("n_words"))).alias("contaminated"),
        )
    )


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark words and items in every document, the items as a count and a digest of their sorted keys."""
    docs, items = read_source(spark, source_dir, "documents"), read_source(spark, source_dir, "benchmark")
    return benchmark_overlap(docs, items).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated",
    )
