"""Connected components of a graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulso.llm.staging import staged


def components(edges: DataFrame) -> DataFrame:
    """Map every ``node`` that has an edge to the smallest node it is connected with (``root``).

    ``edges`` holds ``high`` and ``low`` node numbers, high above low. Each round
    ties all neighbours of a node to the smallest of them, first to larger and
    then to smaller ones, until only stars are left; the number of rounds grows
    with the logarithm of the longest path. Smallest neighbours are found by
    aggregation, so a node with very many neighbours is no burden to one task.
    """
    edges = staged(edges.distinct(), "edges")
    while not _stars(edges):
        both = edges.union(edges.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
        larger = both.filter("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))
        larger = staged(larger.distinct(), "edges")
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        tied = larger.join(least, "high").select("low", "least").filter("low > least")
        edges = staged(least.union(tied).toDF("high", "low").distinct(), "edges")
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
        edges.select("low", "low").distinct()
    )


def _stars(edges: DataFrame) -> bool:
    """Whether every node hangs on one other node, which hangs on none."""
    hanging = edges.groupBy("high").agg(F.count("*").alias("n"))
    chained = edges.select("low").join(hanging, F.col("low") == F.col("high"), "left_semi")
    return hanging.filter("n > 1").isEmpty() and chained.isEmpty()
