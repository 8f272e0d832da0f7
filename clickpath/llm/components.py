"""Connected components of a graph given as a table of links.

Alternating star steps (Kiveris et al., "Connected Components in MapReduce and
Beyond", 2014): every node is linked to the smallest node it knows of, first
from its larger neighbours, then from its smaller ones, until each component
is a star around its smallest node. Each step is two aggregations and two
joins on node keys; minima are combined before the shuffle, so a node with a
huge number of neighbours costs one row per task. The links of each step are
written to shared storage, which keeps the plan short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.llm.tables import written


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node with a link to another node.

    ``component`` is the smallest node of the node's component. Links with a
    null end, from a node to itself, and repeated links change nothing; a node
    that has no other links is not returned.
    """
    a, b = F.col(left), F.col(right)
    links = written(links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                    .distinct(), "links")
    before = _state(links)
    while before[0]:
        both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
            links.select(F.col("low").alias("node"), F.col("high").alias("other")))
        nearest = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
        large = (both.where(F.col("other") > F.col("node")).join(nearest, "node")
                 .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct())
        root = large.groupBy("high").agg(F.min("low").alias("least"))
        small = (large.join(root, "high").where(F.col("low") != F.col("least"))
                 .select(F.col("low").alias("high"), F.col("least").alias("low"))
                 .unionByName(root.select("high", F.col("least").alias("low"))).distinct())
        links = written(small, "links")
        after = _state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
