"""Exact global ranks, running sums and quantile scores without a one-task window.

A window with ``orderBy`` but no ``partitionBy`` moves every row into one
task, and partitioning by a score or a label is badly skewed.  Instead:

1. collapse equal keys to one row with their count (a hot value becomes one row),
2. range-partition the distinct keys and record each row's partition,
3. materialize that in the reliable checkpoint folder, since range bounds are
   sampled and could differ if the plan ran again,
4. add each partition's offset (a table with one row per partition, which is
   small and bounded by the partition count) to a window local to the partition.

Quantile scores only need ``q - 1`` order statistics: a value's bin is the
number of bin edges it lies above, so the scores of every row come from one
``CASE``-free comparison against a handful of constants.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsight.session import freeze

PART = "_rank_part"


def _sort_columns(order: Sequence[str], descending: bool) -> list[Column]:
    return [F.desc(c) if descending else F.asc(c) for c in order]


def running_sums(
    df: DataFrame,
    order: Sequence[str],
    weights: Sequence[str],
    prefix: str = "before_",
    descending: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``before_<w>``: the sum of ``w`` over all rows strictly earlier in ``order``.

    ``order`` must be unique per row (collapse duplicates first); with
    ``descending`` the rows are taken from the largest key down.
    """
    sort = _sort_columns(order, descending)
    # Without an explicit count, adaptive execution merges neighbouring range
    # partitions to fit the data; merged partitions stay in key order.
    ranged_plan = df.repartitionByRange(partitions, *sort) if partitions else df.repartitionByRange(*sort)
    ranged = freeze(ranged_plan.withColumn(PART, F.spark_partition_id()))
    totals = ranged.groupBy(PART).agg(*[F.sum(w).alias(f"_tot_{w}") for w in weights])
    earlier_parts = Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        PART,
        *[
            F.coalesce(F.sum(f"_tot_{w}").over(earlier_parts), F.lit(0)).alias(f"_off_{w}")
            for w in weights
        ],
    )
    local = Window.partitionBy(PART).orderBy(*sort).rowsBetween(Window.unboundedPreceding, -1)
    out = ranged
    for w in weights:
        out = out.withColumn(f"_loc_{w}", F.coalesce(F.sum(w).over(local), F.lit(0)))
    # One row per partition: bounded by the partition count, safe to broadcast.
    out = out.join(F.broadcast(offsets), PART)
    for w in weights:
        out = out.withColumn(f"{prefix}{w}", F.col(f"_off_{w}") + F.col(f"_loc_{w}"))
    drop = [PART] + [f"_off_{w}" for w in weights] + [f"_loc_{w}" for w in weights]
    return out.drop(*drop)


def order_statistics(
    df: DataFrame,
    order: Sequence[str],
    positions: Sequence[int],
    partitions: int | None = None,
) -> dict[int, tuple]:
    """The key of the row at each 1-based position of ``df`` sorted by ``order``.

    Duplicate keys are allowed; only one row per requested position reaches the
    driver.
    """
    names = list(order)
    counts = df.groupBy(*names).agg(F.count(F.lit(1)).alias("_cnt"))
    pref = running_sums(counts, order, ["_cnt"], partitions=partitions)
    hits = [
        (F.col("before__cnt") < F.lit(m)) & (F.col("before__cnt") + F.col("_cnt") >= F.lit(m))
        for m in positions
    ]
    rows = pref.where(reduce(lambda a, b: a | b, hits)).select(*names, "before__cnt", "_cnt").collect()
    found: dict[int, tuple] = {}
    for m in positions:
        for r in rows:
            if r["before__cnt"] < m <= r["before__cnt"] + r["_cnt"]:
                found[m] = tuple(r[c] for c in names)
    return found


def _greater(names: Sequence[str], key: tuple) -> Column:
    """Lexicographic ``(names) > key`` for ascending keys."""
    cond = None
    for i in reversed(range(len(names))):
        here = F.col(names[i]) > F.lit(key[i])
        if cond is not None:
            here = here | ((F.col(names[i]) == F.lit(key[i])) & cond)
        cond = here
    return cond


def edge_positions(n: int, q: int) -> list[int]:
    """Positions of the order statistics that bound quantile bins 2..q.

    With 1-based rank r, bin = max(1, ceil(q (r - 1) / (n - 1))); a row is in
    bin b or above exactly when more than (b - 1)(n - 1)/q rows sort before it,
    that is when it sorts after the row at position floor((b-1)(n-1)/q) + 1.
    """
    return [((b - 1) * (n - 1)) // q + 1 for b in range(2, q + 1)]


def quantile_bin(
    df: DataFrame,
    order: Sequence[str],
    q: int,
    out: str,
    n: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add the right-closed quantile bin (1..q) of each row by ascending ``order``.

    Rows with equal keys share the lowest rank and so the same bin; make the
    key unique (add an id) to split ties.  A single row gets bin 1, and
    repeated edges leave some bins empty rather than failing.
    """
    if n is None:
        n = df.count()
    if n <= 1:
        return df.withColumn(out, F.lit(1))
    positions = edge_positions(n, q)
    stats = order_statistics(df, order, sorted(set(positions)), partitions=partitions)
    expr = F.lit(1)
    for m in positions:
        expr = expr + _greater(order, stats[m]).cast("int")
    return df.withColumn(out, expr.cast("int"))


def row_positions(df: DataFrame, order: Sequence[str], out: str, partitions: int | None = None) -> DataFrame:
    """Add ``out``: the 1-based position of each row in ascending ``order`` (unique per row)."""
    with_one = df.withColumn("_one", F.lit(1).cast("long"))
    ranked = running_sums(with_one, order, ["_one"], partitions=partitions)
    return ranked.withColumn(out, (F.col("before__one") + 1).cast("int")).drop("_one", "before__one")


def quantile_bins(
    df: DataFrame,
    specs: dict[str, Sequence[str]],
    q: int,
    n: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Several quantile bins at once, with one distributed pass for all their edges.

    ``specs`` maps an output column to its ordering: a numeric column,
    optionally followed by a whole-number tie-breaking column.  The keys of all
    specs are stacked into one (spec, value, tie) table, so the order
    statistics of every spec come from a single running sum.
    """
    if n is None:
        n = df.count()
    if n <= 1:
        return df.withColumns({out: F.lit(1) for out in specs})
    parts = []
    for i, (out, order) in enumerate(specs.items()):
        tie = F.col(order[1]).cast("long") if len(order) > 1 else F.lit(0).cast("long")
        parts.append(df.select(F.lit(i).alias("_spec"), F.col(order[0]).cast("double").alias("_v"), tie.alias("_t")))
    stacked = reduce(lambda a, b: a.unionByName(b), parts)
    positions = edge_positions(n, q)
    wanted = sorted({i * n + m for i in range(len(specs)) for m in positions})
    stats = order_statistics(stacked, ["_spec", "_v", "_t"], wanted, partitions=partitions)
    bins = {}
    for i, (out, order) in enumerate(specs.items()):
        expr = F.lit(1)
        for m in positions:
            _, v, t = stats[i * n + m]
            key = (v, t) if len(order) > 1 else (v,)
            expr = expr + _greater(list(order), key).cast("int")
        bins[out] = expr.cast("int")
    return df.withColumns(bins)
