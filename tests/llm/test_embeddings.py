"""Near duplicates among vectors against all pairs."""

from __future__ import annotations

import numpy as np

from shopsight.llm.embeddings import near_vectors


def plain_groups(rows):
    """Links and smallest key of each row's group, from all pairs."""
    size = max((len(v) for _, v in rows if v), default=1)
    good = [i for i, (_, v) in enumerate(rows) if v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    vectors = np.array([np.float32(rows[i][1] + [0] * (size - len(rows[i][1]))) for i in good], np.float64).reshape(-1, size)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    alike = vectors @ vectors.T >= 0.95
    low = np.arange(len(good))
    while len(good):
        after = np.where(alike, low, len(good)).min(axis=1)
        if (after == low).all():
            break
        low = after
    links, group = [0] * len(rows), [key for key, _ in rows]
    for n, i in enumerate(good):
        links[i] = int(alike[n].sum()) - 1
        group[i] = min((rows[good[m]][0] for m in np.flatnonzero(low == low[n]) if rows[good[m]][0] is not None), default=None)
    return sorted(((key, links[i], group[i], key == group[i]) for i, (key, _) in enumerate(rows)), key=str)


def found_groups(spark, rows, **more):
    frame = spark.createDataFrame([(k, v, "x", 1) for k, v in rows], "vec_id long, embedding array<float>, vector string, node int").repartition(6)
    return sorted((tuple(r) for r in near_vectors(frame, **more).collect()), key=str)


def made_vectors(rng, groups, size=32):
    rows = []
    for n in groups:
        centre = rng.standard_normal(size)
        for _ in range(n):
            rows.append((centre + rng.standard_normal(size) * rng.choice([0, 0.05, 0.15, 0.2]) * (n > 1)).tolist())
    return [(int(k), v) for k, v in zip(rng.permutation(len(rows)), rows, strict=True)]


def test_groups_in_many_cells(spark):
    rows = made_vectors(np.random.default_rng(5), [1] * 700 + [2, 3, 5] * 60 + [200])
    expected, found = plain_groups(rows), found_groups(spark, rows, cell_vectors=10, block_vectors=64)
    true_links, links = (sum(r[1] for r in x) for x in (expected, found))
    assert 0.99 * true_links <= links <= true_links
    assert sum(a == b for a, b in zip(expected, found, strict=True)) >= 0.98 * len(rows)


def test_vectors_that_are_missing_or_odd(spark):
    rng = np.random.default_rng(6)
    base = rng.standard_normal(9).tolist()
    odd = [None, [], [0.0] * 9, [None, *base[1:]], [float("nan"), *base[1:]], [float("inf"), *base[1:]], base[:8], [1.0], [2.0, 0.0], [1e30] * 9, [1e-30] * 9]
    rows = [*enumerate([*odd, base, base, [3 * x for x in base]], 1), (None, base), (None, [0.0, 1.0]), (12, base), (1, [-x for x in base])]
    assert found_groups(spark, rows) == plain_groups(rows)
    assert found_groups(spark, rows[:3]) == plain_groups(rows[:3])
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_many_equal_vectors(spark):
    rows = [(k, [1.0, 2.0, 3.0, 4.0]) for k in range(5, 900)] + [(1, [1.0, 2.0, 3.0, 4.1]), (2, [-1.0, 0.0, 0.0, 0.0])]
    assert found_groups(spark, rows) == plain_groups(rows)
