"""Group documents whose sets of five-word shingles are similar, by signatures of partitions.

Two sets are linked when their shared shingles are at least 80 % of all their
shingles.  Linked sets have similar sizes, so sets are compared within bands of
sizes and with the band above.  For each band, hashing deals the domain of all
shingles into partitions, more than linked sets can have different shingles.
What a set holds in one partition is a signature.

No link is lost.  Linked sets that differ in d shingles differ in at most d
partitions, so among the first d + 1 partitions that a set fills, one is equal
in both.  A set with fewer filled partitions is dealt again by another hash; so
is every set it could miss, since that one has too few as well.

Documents with equal sets are one node.  Nodes with a common signature are
first compared with one leader only: the node there that shares most of its
signatures with others, which tends to be the text that the others are edited
copies of.  That joins large groups of copies in a number of comparisons that
grows with the group, not with its square.  Then nodes that share a signature
and aren't joined yet are compared directly, once for all signatures that the
same nodes share.

Frequent passages can fill a partition of unrelated documents alike.  So every
node carries a sketch: the parity of its shingles in ``SKETCH_BITS`` places.
Two sketches differ in at most as many places as their sets differ in shingles,
which rules out such pairs where they meet, before their sets are read.  In
large sets most places even out, so the pairs that are left are then held against
sketches that grow with the sets.  Only what passes both needs the sets themselves,
by far the largest rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm.components import connected_components
from shopsight.llm.hashes import HashFilter, hash_filter
from shopsight.llm.words import RollingHash, find_words, lower_table, mix, slices, spaced_words
from shopsight.session import freeze
from shopsight.sources.tables import read_source

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
# Partitions beyond the most differing shingles, as a share of these, so that few sets are dealt again.
SPARE = 0.08
# How often a set can be dealt again before it meets all others that were dealt as often.
DEALS = 16
SKETCH_BITS = 512
# Signatures keep so many of their 64 bits; equal ones by chance only make sets meet that are then told apart.
SIGNATURE_BITS = 48
# Shingles whose signatures are counted together, in one task.
SHARD_SHINGLES = 1 << 22
# Signatures that a task holds before it sends them on.
PACKED_SIGNATURES = 1 << 21
_BELOW = np.uint64((1 << (64 - SIGNATURE_BITS)) - 1)
_SKETCH = [f"s{k}" for k in range(SKETCH_BITS // 64)]
_SKETCH_FIELDS = ", ".join(f"{c} bigint" for c in _SKETCH)


def _half_sums(at: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sums of 64-bit ``values`` by place, modulo 2**64; both halves stay exact as floats."""
    low = np.bincount(at, (values & np.uint64(0xFFFFFFFF)).astype(np.float64), size).astype(np.uint64)
    high = np.bincount(at, (values >> np.uint64(32)).astype(np.float64), size).astype(np.uint64)
    return low + (high << np.uint64(32))


def _bands(largest: int, similar: float) -> np.ndarray:
    """Smallest size of each band up to the second one above ``largest``; linked sets lie in one band or in neighbours."""
    lows = [1]
    while lows[-1] <= largest / similar**2:
        lows.append(int(lows[-1] / similar + 1e-9) + 1)
    return np.array([*lows, int(lows[-1] / similar + 1e-9) + 1])


def _differing(sizes: np.ndarray, similar: float) -> np.ndarray:
    """The most shingles in which two linked sets of ``sizes`` together can differ."""
    return (sizes * (1 - similar) / (1 + similar) + 1e-9).astype(np.int64)


class ShingleSets:
    """The distinct shingles of consecutive texts: ``owner`` and ``hashes`` of each, ``sizes`` by text."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, rolling: RollingHash) -> None:
        words = find_words(lower_table()[data], offsets, spaced_words(), rolling)
        owner, counts = words.text_of(), np.diff(words.bounds)
        first, hashes = words.windows(SHINGLE_WORDS)
        parts = [(owner[first], hashes)]
        for n in range(1, SHINGLE_WORDS):
            first, hashes = words.windows(n)
            short = counts[owner[first]] == n
            parts.append((owner[first][short], mix(hashes[short] + np.uint64(n))))
        owner, hashes = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
        single = np.unique(mix(hashes ^ mix(owner.astype(np.uint64) + np.uint64(1))), return_index=True)[1]
        self.owner, self.hashes, self.texts = owner[single], hashes[single], len(counts)
        self.sizes = np.bincount(self.owner, minlength=self.texts)

    def names(self) -> np.ndarray:
        """A hash of every set."""
        return mix(_half_sums(self.owner, mix(self.hashes * np.uint64(3)), self.texts) + self.sizes.astype(np.uint64))

    def sketches(self) -> np.ndarray:
        """For every set, the parity of the number of shingles in each place, as 64-bit cells."""
        cells = np.zeros(self.texts * len(_SKETCH), np.uint64)
        place = (mix(self.hashes + np.uint64(1)) % np.uint64(SKETCH_BITS)).astype(np.int64)
        np.bitwise_xor.at(cells, self.owner * len(_SKETCH) + (place >> 6), np.uint64(1) << (place & 63).astype(np.uint64))
        return cells.reshape(self.texts, -1)

    def wide_sketches(self) -> tuple[np.ndarray, np.ndarray]:
        """Like ``sketches`` with two to four places a shingle: the text of each cell, and the cells.

        Every set has a power of two of cells, so the sketch of a larger set folds to that of a smaller one.
        """
        n = 1 << np.ceil(np.log2(np.maximum(self.sizes / 32, 1))).astype(np.int64)
        start = np.cumsum(n) - n
        cells = np.zeros(int(n.sum()), np.uint64)
        place = mix(self.hashes + np.uint64(2)).astype(np.int64)
        np.bitwise_xor.at(cells, start[self.owner] + ((place >> 6) & (n[self.owner] - 1)), np.uint64(1) << (place & 63).astype(np.uint64))
        return np.repeat(np.arange(self.texts), n), cells

    def signatures(self, similar: float, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Text and value of every signature of the ``wanted`` texts."""
        lows = _bands(int(self.sizes.max(initial=1)), similar)
        band = np.searchsorted(lows, self.sizes, "right") - 1
        found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
        for tag in (band, band + 1):
            top = lows[tag + 1] - 1
            differing = _differing(self.sizes + np.minimum(top, (self.sizes / similar + 1e-9).astype(np.int64)), similar)
            most = _differing(2 * top, similar)
            partitions = most + 2 + np.ceil(SPARE * most).astype(np.int64)
            # Linked sets that can't differ are equal, hence one node.
            left = wanted & (self.sizes > 0) & (differing > 0)
            for deal in range(DEALS):
                if not left.any():
                    break
                some = left[self.owner]
                owner, n = self.owner[some], np.where(left, partitions, 0)
                start = np.concatenate([[0], np.cumsum(n)])
                dealt = mix(self.hashes[some] + np.uint64(deal * 2 + 1))
                cell = start[owner] + (dealt >> np.uint64(33)).astype(np.int64) % n[owner]
                filled = np.bincount(cell, minlength=start[-1]) > 0
                before = np.concatenate([[0], np.cumsum(filled)])
                text = np.repeat(np.arange(self.texts), n)
                used = np.flatnonzero(filled & (before[:-1] - before[start[text]] <= differing[text]))
                text = text[used]
                label = (tag[text] << 48) + (deal << 40) + used - start[text]
                found.append((text, mix(_half_sums(cell, mix(dealt), start[-1])[used] + mix(label.astype(np.uint64)))))
                left = left & (before[start[1:]] - before[start[:-1]] <= differing)
            text = np.flatnonzero(left)
            found.append((text, mix((tag[text] << 48).astype(np.uint64) + np.uint64(DEALS << 40))))
        text, values = (np.concatenate([f[i] for f in found]) for i in (0, 1))
        return text, values & ~_BELOW


def _lists(text: np.ndarray, values: np.ndarray, texts: int) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=texts))]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(values.view(np.int64)))


def _nodes(docs: DataFrame) -> DataFrame:
    """Every document with the size, hash and sketches of its set."""

    def describe(batches):
        for batch in batches:
            rolling = RollingHash()
            with np.errstate(over="ignore"):
                for first, last, data, offsets in slices(batch.column(1)):
                    sets = ShingleSets(data, offsets, rolling)
                    facts = [pa.array(sets.sizes), pa.array(sets.names().view(np.int64)), *map(pa.array, sets.sketches().view(np.int64).T.copy())]
                    facts.append(_lists(*sets.wide_sketches(), sets.texts))
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), *facts], ["key", "size", "node", *_SKETCH, "wide"])

    kind = docs.schema[0].dataType.simpleString()
    return docs.mapInArrow(describe, f"key {kind}, size bigint, node bigint, {_SKETCH_FIELDS}, wide array<bigint>")


def _unseen(names: np.ndarray, seen: set[int]) -> np.ndarray:
    """True at the first place of every name that isn't in ``seen`` yet; adds them."""
    new = np.isin(np.arange(len(names)), np.unique(names, return_index=True)[1])
    new &= np.array([n not in seen for n in names.tolist()], bool)
    seen.update(names[new].tolist())
    return new


def _signed(batches, similar: float):
    """The names of a task's sets, and text and value of the signatures of each distinct set once."""
    seen: set[int] = set()
    for batch in batches:
        rolling = RollingHash()
        for _, _, data, offsets in slices(batch.column(0)):
            with np.errstate(over="ignore"):
                sets = ShingleSets(data, offsets, rolling)
                names = sets.names()
                text, values = sets.signatures(similar, _unseen(names, seen))
            yield names, text, values


def _packed(values: np.ndarray) -> bytes:
    """64-bit numbers with their bytes of equal weight together, compressed."""
    return pa.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, count: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * count, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view(np.uint64).reshape(-1)


def _shared_signatures(texts: DataFrame, nodes: DataFrame, similar: float) -> DataFrame:
    """The signatures that more than one node has.

    Tasks send them sorted, as differences, dealt to shards by their first bits.
    A node of a single document gives each signature once, so counting tells
    such nodes apart; only signatures of nodes of several documents carry a mark
    of their node.
    """
    copied = hash_filter(nodes.groupBy("node").count().where("count > 1"), "node")
    bits = 1 + int((nodes.agg(F.sum("size")).first()[0] or 0) // SHARD_SHINGLES).bit_length()
    starts = np.arange(1, 1 << bits).astype(np.uint64) << np.uint64(64 - bits)
    below = np.uint64(64 - SIGNATURE_BITS)

    def pack(batches):
        def rows(values: np.ndarray, marks: np.ndarray) -> pa.RecordBatch:
            order = np.argsort(values)
            cuts = np.searchsorted(values[order], starts)
            parts = [(k, v, m) for k, (v, m) in enumerate(zip(*(np.split(x[order], cuts) for x in (values, marks)), strict=True)) if len(v)]
            steps = [_packed(np.diff(v >> below, prepend=np.uint64(0))) for _, v, _ in parts]
            columns = [k for k, _, _ in parts], [len(v) for _, v, _ in parts], steps, [_packed(m) for _, _, m in parts]
            kinds = pa.int64(), pa.int64(), pa.binary(), pa.binary()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["shard", "n", "steps", "marks"])

        held, waiting = [], 0
        for names, text, values in _signed(batches, similar):
            with np.errstate(over="ignore"):
                marks = np.where(copied(names)[text], mix(names[text] ^ values) >> below | np.uint64(1), np.uint64(0))
            held.append((values, marks))
            waiting += len(values)
            if waiting >= PACKED_SIGNATURES:
                yield rows(*map(np.concatenate, zip(*held, strict=True)))
                held, waiting = [], 0
        if waiting:
            yield rows(*map(np.concatenate, zip(*held, strict=True)))

    def shared(table: pa.Table) -> pa.Table:
        parts = table.to_pylist()
        values = np.concatenate([np.cumsum(_unpacked(p["steps"], p["n"]), dtype=np.uint64) for p in parts])
        marks = np.concatenate([_unpacked(p["marks"], p["n"]) for p in parts])
        order = np.argsort(values)
        values, marks = values[order], marks[order]
        first = np.flatnonzero(np.diff(values, prepend=~values[:1]))
        several = np.diff(first, append=len(values)) > 1
        low, high = np.minimum.reduceat(marks, first), np.maximum.reduceat(marks, first)
        found = values[first[several & ((low == 0) | (low < high))]] << below
        return pa.table({"signature": pa.array(found.view(np.int64))})

    packed = texts.mapInArrow(pack, "shard bigint, n bigint, steps binary, marks binary")
    return packed.groupBy("shard").applyInArrow(shared, "signature bigint")


def _signatures(texts: DataFrame, similar: float, shared: HashFilter) -> DataFrame:
    """Signature and node, once for each task, of the signatures that may be in ``shared``.

    ``weight`` is the number of the node's signatures among these.
    """

    def sign(batches):
        for names, text, values in _signed(batches, similar):
            some = shared(values)
            text, values = text[some], values[some]
            weight = np.bincount(text, minlength=len(names))[text]
            columns = [pa.array(values.view(np.int64)), pa.array(names[text].view(np.int64)), pa.array(weight)]
            yield pa.RecordBatch.from_arrays(columns, ["signature", "node", "weight"])

    return texts.mapInArrow(sign, "signature bigint, node bigint, weight bigint")


def _alike(other: str, percent: int) -> Column:
    """Whether sizes and sketches allow a row's node to be linked with the node whose columns begin with ``other``."""
    sizes = F.col("size") + F.col(f"{other}size")
    close = F.greatest("size", f"{other}size") * percent <= 100 * F.least("size", f"{other}size")
    apart = sum((F.bit_count(F.col(c).bitwiseXOR(F.col(other + c))) for c in _SKETCH), F.lit(0))
    return close & (apart * (100 + percent) <= sizes * (100 - percent))


def _halved(sketch: Column) -> Column:
    half = (F.size(sketch) / 2).cast("int")
    return F.zip_with(F.slice(sketch, 1, half), F.slice(sketch, half + 1, half), lambda x, y: x.bitwiseXOR(y))


def _still_alike(pairs: DataFrame, facts: DataFrame, percent: int) -> DataFrame:
    """The different pairs ``a``, ``b`` whose wide sketches allow a link."""
    ends = [facts.select(F.col("node").alias(c), F.col("size").alias(f"size_{c}"), F.col("wide").alias(f"wide_{c}")) for c in ("a", "b")]
    both = pairs.distinct().join(ends[0], "a").join(ends[1], "b")
    # Sets of similar sizes have sketches of the same length, or one is twice as long.
    a, b = F.col("wide_a"), F.col("wide_b")
    a, b = F.when(F.size(a) > F.size(b), _halved(a)).otherwise(a), F.when(F.size(b) > F.size(a), _halved(b)).otherwise(b)
    apart = F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)
    return both.where(apart * (100 + percent) <= (F.col("size_a") + F.col("size_b")) * (100 - percent)).select("a", "b")


def _sets(texts: DataFrame, wanted: HashFilter) -> DataFrame:
    """Node and sorted shingles of the sets that may be wanted, once for each task."""

    def collect(batches):
        seen: set[int] = set()
        for batch in batches:
            rolling = RollingHash()
            with np.errstate(over="ignore"):
                for _, _, data, offsets in slices(batch.column(0)):
                    sets = ShingleSets(data, offsets, rolling)
                    names = sets.names()
                    new = _unseen(names, seen) & wanted(names) & (sets.sizes > 0)
                    some = new[sets.owner]
                    order = np.argsort(sets.owner[some], kind="stable")
                    place = np.cumsum(new) - 1
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(names[new].view(np.int64)), _lists(place[sets.owner[some][order]], sets.hashes[some][order], int(new.sum()))],
                        ["node", "shingles"],
                    )

    return texts.mapInArrow(collect, "node bigint, shingles array<bigint>").dropDuplicates(["node"])


def _links(pairs: DataFrame, facts: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs of nodes ``a`` and ``b`` whose sets are similar enough."""
    pairs = freeze(_still_alike(pairs, facts, percent))
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node"))
    # Both joins read one shuffle of the sets, which are by far the largest rows here.
    sets = _sets(texts, hash_filter(ends, "node"))
    both = pairs.join(sets.toDF("a", "of_a"), "a").join(sets.toDF("b", "of_b"), "b")
    common = F.size(F.array_intersect("of_a", "of_b"))
    return freeze(both.where(100 * common >= percent * (F.size("of_a") + F.size("of_b") - common)).select("a", "b"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = SIMILAR_PERCENT) -> DataFrame:
    """One row per row of ``docs``: the size of its shingle set and the smallest key its links lead to.

    Words are separated by white space, A-Z in lower case; a text of fewer than
    five words is one shingle.  Null and empty texts have an empty set and are
    linked with nothing.  Repeated rows are linked like any copies; other
    columns are not read.
    """
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    texts, similar = rows.select("text"), percent / 100
    nodes = freeze(_nodes(rows))
    groups = freeze(_shared_signatures(texts, nodes, similar))
    members = _signatures(texts, similar, hash_filter(groups, "signature"))
    members = freeze(members.join(groups, "signature").distinct())
    wide = nodes.select("node", "size", *_SKETCH, "wide").dropDuplicates(["node"]).join(members.select("node").distinct(), "node")
    wide = freeze(wide)
    facts = wide.drop("wide")
    others = facts.select([F.col(c).alias(f"other_{c}") for c in facts.columns])
    leaders = members.groupBy("signature").agg(F.max(F.struct("weight", "node")).node.alias("leader"))
    members = freeze(members.drop("weight").join(leaders, "signature"))
    stars = members.where("node <> leader").select("node", F.col("leader").alias("other_node")).distinct()
    stars = stars.join(facts, "node").join(others, "other_node").where(_alike("other_", percent))
    links = _links(stars.select(F.col("other_node").alias("a"), F.col("node").alias("b")), wide, texts, percent)
    joined = connected_components(links)
    # Whoever shares a signature without being joined yet.  Leaders have met everyone there, and
    # of signatures with the same nodes one is enough.
    placed = members.where("node <> leader").join(joined, "node", "left").select("signature", "node", F.coalesce("component", "node").alias("component"))
    nodes_there = F.struct(F.count("*").alias("n"), *[F.bit_xor(F.xxhash64("node", F.lit(k))).alias(f"h{k}") for k in (1, 2)])
    apart = placed.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high"), nodes_there.alias("nodes"))
    apart = apart.where("low < high").groupBy("nodes").agg(F.min("signature").alias("signature"))
    placed = freeze(placed.join(apart.select("signature"), "signature").join(facts, "node"))
    others = placed.select("signature", *[F.col(c).alias(f"other_{c}") for c in placed.columns if c != "signature"])
    meet = (placed.signature == others.signature) & (F.col("node") < F.col("other_node")) & (F.col("component") != F.col("other_component"))
    pairs = placed.join(others, meet & _alike("other_", percent)).select(F.col("node").alias("a"), F.col("other_node").alias("b"))
    more = _links(pairs, wide, texts, percent)
    joined = joined if more.isEmpty() else connected_components(links.union(more))
    smallest = nodes.where("size > 0").groupBy("node").agg(F.min("key").alias("key")).join(joined, "node")
    best = smallest.groupBy("component").agg(F.min("key").alias("component_id"))
    by_node = smallest.select("node", "component").join(best, "component").select("node", "component_id")
    alone = nodes.where("size > 0").groupBy("node").agg(F.min("key").alias("own"))
    by_node = alone.join(by_node, "node", "left").select("node", F.coalesce("component_id", "own").alias("component_id"))
    filled = nodes.where("size > 0").select("key", "size", "node").join(by_node, "node").select("key", "size", "component_id")
    return filled.union(nodes.where("size = 0").select("key", "size", "key")).toDF(key, "n_shingles", "component_id")


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near duplicates that every document of the corpus belongs to."""
    return near_duplicates(read_source(spark, source_dir, "documents"))
