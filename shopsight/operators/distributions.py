"""Distribution summaries of the RFM features: equal-width histograms and kernel densities.

Both start from the long form (feature, value) and collapse equal values to
(value, count) pairs with map-side combining, so the work grows with the
number of distinct values.  Only per-feature parameters (a few numbers per
feature) reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsight.operators.ranking import order_statistics

RFM_FEATURES = ("recency", "frequency", "monetary")


def long_values(rfm: DataFrame, features=RFM_FEATURES) -> DataFrame:
    """One row per customer and feature: (feature, value as double)."""
    cols = [F.col(c).cast("double").alias(c) for c in features]
    return rfm.select(*cols).unpivot([], list(features), "feature", "value")


def _lerp(a: float, b: float, t: float) -> float:
    # Linear interpolation written the way NumPy evaluates it near each end.
    diff = b - a
    return b - diff * (1 - t) if t >= 0.5 else a + diff * t


def _percentile(stats: dict[int, tuple], offset: int, n: int, p: float) -> float:
    h = (n - 1) * p
    lo = math.floor(h)
    hi = min(lo + 1, n - 1)
    a = stats[offset + lo + 1][1]
    b = stats[offset + hi + 1][1]
    return _lerp(a, b, h - lo)


def histogram_bins(n: int, vmin: float, vmax: float, q25: float, q75: float) -> int:
    """Automatic bin count: width min(Sturges, max(Freedman-Diaconis, square-root / 2))."""
    span = vmax - vmin
    if n == 0 or span == 0:
        return 1
    sturges = span / (math.log2(n) + 1.0)
    sqrt_rule = span / math.sqrt(n)
    fd = 2.0 * (q75 - q25) * n ** (-1.0 / 3.0)
    width = min(max(fd, sqrt_rule / 2), sturges)
    if width == 0:
        return 1
    return int(math.ceil(span / width))


def feature_histogram(rfm: DataFrame, features=RFM_FEATURES) -> DataFrame:
    """Equal-width bin counts per feature, empty bins included.

    Bins are closed below and open above, except the last, which also holds
    the maximum.
    """
    spark = rfm.sparkSession
    values = long_values(rfm, features)
    per_value = values.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("cnt"))
    basics = {
        r["feature"]: (r["n"], r["vmin"], r["vmax"])
        for r in per_value.groupBy("feature")
        .agg(F.sum("cnt").alias("n"), F.min("value").alias("vmin"), F.max("value").alias("vmax"))
        .collect()
    }
    order = [f for f in features if f in basics]
    # Order statistics run over (feature, value), so features sort by name.
    by_name = sorted(order)
    name_offsets, off = {}, 0
    for f in by_name:
        name_offsets[f] = off
        off += basics[f][0]
    positions = []
    for f in order:
        n = basics[f][0]
        for p in (0.25, 0.75):
            h = (n - 1) * p
            lo = math.floor(h)
            positions += [name_offsets[f] + lo + 1, name_offsets[f] + min(lo + 1, n - 1) + 1]
    stats = order_statistics(values, ["feature", "value"], sorted(set(positions))) if positions else {}
    params = []
    for f in order:
        n, vmin, vmax = basics[f]
        q25 = _percentile(stats, name_offsets[f], n, 0.25)
        q75 = _percentile(stats, name_offsets[f], n, 0.75)
        bins = histogram_bins(n, vmin, vmax, q25, q75)
        params.append((f, int(bins), float(vmin), float(vmax)))
    schema = T.StructType(
        [
            T.StructField("feature", T.StringType()),
            T.StructField("bins", T.IntegerType()),
            T.StructField("vmin", T.DoubleType()),
            T.StructField("vmax", T.DoubleType()),
        ]
    )
    # One row per feature: a handful of rows, broadcast to the value table.
    p = spark.createDataFrame(params, schema).withColumn(
        "step", (F.col("vmax") - F.col("vmin")) / F.col("bins")
    )

    def edge(k):
        return F.when(k >= F.col("bins"), F.col("vmax")).otherwise(k * F.col("step") + F.col("vmin"))

    v = F.col("value")
    first = F.least(
        F.greatest(
            F.floor(
                F.try_divide((v - F.col("vmin")) * F.col("bins"), F.col("vmax") - F.col("vmin"))
            ),
            F.lit(0),
        ),
        F.col("bins") - 1,
    )
    first = F.coalesce(first, F.lit(0)).cast("int")
    lowered = F.when(v < edge(first), first - 1).otherwise(first)
    raised = F.when(
        (v >= edge(lowered + 1)) & (lowered != F.col("bins") - 1), lowered + 1
    ).otherwise(lowered)
    counted = (
        per_value.join(F.broadcast(p), "feature")
        .withColumn("bin", raised + 1)
        .groupBy("feature", "bin")
        .agg(F.sum("cnt").alias("customers"))
    )
    grid = p.select(
        "feature", "bins", "step", "vmin", "vmax", F.explode(F.sequence(F.lit(1), F.col("bins"))).alias("bin")
    ).select(
        "feature",
        "bin",
        edge(F.col("bin") - 1).alias("lower"),
        edge(F.col("bin")).alias("upper"),
    )
    return grid.join(counted, ["feature", "bin"], "left").select(
        "feature",
        F.col("bin").cast("int").alias("bin"),
        F.col("lower").cast("double"),
        F.col("upper").cast("double"),
        F.coalesce(F.col("customers"), F.lit(0)).cast("long").alias("customers"),
    )


def feature_density(rfm: DataFrame, features=RFM_FEATURES, points: int = 200) -> DataFrame:
    """Gaussian kernel density per feature on ``points`` equally spaced grid points.

    Bandwidth is Scott's rule, sample deviation x n^(-1/5).  A feature with
    fewer than two values or no spread has no rows.
    """
    values = long_values(rfm, features)
    per_value = values.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("cnt"))
    params = (
        values.groupBy("feature")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("value").alias("vmin"),
            F.max("value").alias("vmax"),
            F.stddev_samp("value").alias("sd"),
        )
        .where((F.col("n") >= 2) & (F.col("sd") > 0))
        .withColumn("h", F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
        .withColumn("step", (F.col("vmax") - F.col("vmin")) / F.lit(points - 1))
    )
    # One parameter row per feature, broadcast; each distinct value then
    # contributes to a fixed number of grid points, generated in place.
    k = F.col("point")
    x = F.when(k == points, F.col("vmax")).otherwise((k - 1) * F.col("step") + F.col("vmin"))
    z = (F.col("x") - F.col("value")) / F.col("h")
    kernel = F.col("cnt") * F.exp(F.lit(-0.5) * z * z) / (F.col("h") * F.lit(math.sqrt(2 * math.pi)))
    return (
        per_value.join(F.broadcast(params), "feature")
        .withColumn("point", F.explode(F.sequence(F.lit(1), F.lit(points))))
        .withColumn("x", x)
        .groupBy("feature", "point", "x", "n")
        .agg(F.sum(kernel).alias("_sum"))
        .select(
            "feature",
            F.col("point").cast("int"),
            F.col("x").cast("double"),
            (F.col("_sum") / F.col("n")).alias("density"),
        )
    )
