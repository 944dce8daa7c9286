"""Connected components of a graph whose edges lie in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.session import freeze


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for the nodes of links ``a``, ``b``.

    Every round gives a node the smallest component of its neighbours and then
    that component's own component, so the rounds grow with the logarithm of
    the longest path.
    """
    both = freeze(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = freeze(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("component")).withColumnRenamed("a", "node"))
    while True:
        near = both.join(labels.toDF("b", "component"), "b").groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near.withColumnRenamed("a", "node"), "node").select(
            "node", F.col("component").alias("before"), F.least("component", "near").alias("component")
        )
        above = labels.toDF("component", "above")
        lower = freeze(lower.join(above, "component").select("node", "before", F.least("component", "above").alias("component")))
        labels = lower.select("node", "component")
        if lower.where("component <> before").isEmpty():
            return labels
