"""Groups of near duplicates against all pairs."""

from __future__ import annotations

import random
import re

import numpy as np

from shopsight.llm.components import connected_components
from shopsight.llm.near_duplicates import ShingleSets, _nodes, _still_alike, near_duplicates

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_groups(docs: list[tuple]) -> list[tuple]:
    sets = []
    for _, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        n = min(5, len(words))
        sets.append({tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if n else set())
    parent = list(range(len(docs)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    holders = {}
    for i, s in enumerate(sets):
        for x in s:
            holders.setdefault(x, []).append(i)
    pairs = {(i, j) for h in holders.values() for n, i in enumerate(h) for j in h[n + 1 :]}
    for i, j in pairs:
        common = len(sets[i] & sets[j])
        if 100 * common >= 80 * (len(sets[i]) + len(sets[j]) - common):
            parent[root(i)] = root(j)
    smallest = {}
    for i, (key, _) in enumerate(docs):
        smallest[root(i)] = min(smallest.get(root(i), key), key)
    return sorted((key, len(sets[i]), smallest[root(i)]) for i, (key, _) in enumerate(docs))


def test_groups_of_the_corpus(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    expected = plain_groups([(r.doc_id, r.text) for r in docs.collect()])
    assert sorted(tuple(r) for r in near_duplicates(docs).collect()) == expected
    assert any(key != group for key, _, group in expected)


def test_groups_of_edited_copies(spark):
    rng = random.Random(3)
    texts = [None, "", " ", "A b", "a B", "one two three four five six seven eight nine", "one two three four five six seven eight"]
    for size in (8, 9, 10, 14, 20, 33, 60, 120, 300, 900):
        base = [f"w{rng.randrange(10**6)}" for _ in range(size)]
        for _ in range(24):
            copy = list(base)
            for _ in range(rng.randrange(1, 2 + size // 25)):
                copy[rng.randrange(-3, 3) if rng.random() < 0.6 else rng.randrange(size)] = f"e{rng.randrange(10**6)}"
            texts.append(" ".join(copy[rng.randrange(1 + size // 20) :]))
    docs = list(enumerate(texts))
    frame = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, node int")
    assert sorted(tuple(r) for r in near_duplicates(frame).collect()) == plain_groups(docs)
    assert near_duplicates(frame.limit(0)).count() == 0


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_linked_sets_always_share_a_signature():
    rng = np.random.RandomState(5)
    sizes, common = [], []
    for _ in range(3000):
        both = rng.randint(1, 120)
        differing = int(both / 4 + 1e-9)
        more = rng.randint(0, differing + 1)
        sizes += [both + more, both + differing - more]
        common.append(both)
    sets = ShingleSets.__new__(ShingleSets)
    sets.sizes, sets.texts = np.array(sizes), len(sizes)
    sets.owner = np.repeat(np.arange(sets.texts), sets.sizes)
    sets.hashes = rng.randint(1, 1 << 62, len(sets.owner)).astype(np.uint64)
    start = np.concatenate([[0], np.cumsum(sets.sizes)])
    for k, both in enumerate(common):
        a, b = start[2 * k], start[2 * k + 1]
        sets.hashes[b : b + both] = sets.hashes[a : a + both]
    with np.errstate(over="ignore"):
        text, values = sets.signatures(0.8, np.ones(sets.texts, bool))
    found = [set() for _ in sizes]
    for t, v in zip(text.tolist(), values.tolist(), strict=True):
        found[t].add(v)
    for k, both in enumerate(common):
        equal = both == sizes[2 * k] == sizes[2 * k + 1]
        assert equal or found[2 * k] & found[2 * k + 1], (both, sizes[2 * k : 2 * k + 2])


def test_sets_of_texts_below_the_limit_are_not_read(spark):
    # Made-up words: copies of a long text that share about 70 %, 74 % and 90 % of their shingles with it.
    base = [f"w{k}" for k in range(4000)]
    texts = [" ".join(f"e{share}-{k}" if k % 4000 >= 4000 * share else w for k, w in enumerate(base)) for share in (1, 0.82, 0.85, 0.95)]
    nodes = _nodes(spark.createDataFrame(list(enumerate(texts)), "key long, text string"))
    name = {r.key: r.node for r in nodes.collect()}
    pairs = spark.createDataFrame([(name[0], name[k]) for k in (1, 2, 3, 3)], "a long, b long")
    assert [tuple(r) for r in _still_alike(pairs, nodes, 80).collect()] == [(name[0], name[3])]


def test_signatures_of_copies_count_once(spark):
    # Made-up texts: a copied one that resembles nothing, and two copied ones that resemble each other.
    words = [[f"{c}{k}" for k in range(60)] for c in "ab"]
    texts = [" ".join(words[0])] * 3 + [" ".join(words[1])] * 2 + [" ".join([*words[1][:-1], "end"])] * 2
    docs = list(enumerate(texts))
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    assert sorted(tuple(r) for r in near_duplicates(frame).collect()) == plain_groups(docs)
