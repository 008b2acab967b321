"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.sources.store import stored


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Each edge ``u -> v`` with ``low``, the smallest of ``u`` and its neighbours.

    The minimum is an aggregate joined back, not a window, so that a node with
    very many neighbours is folded before the shuffle and its rows can be split.
    """
    lows = edges.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
    return edges.join(lows, "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (``u``, ``v`` of one ordered type) with the smallest reachable node.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours to its smallest neighbour, then its smaller ones.  Chains
    shorten geometrically and the graph ends as stars.  Self loops and null
    ends are ignored.  Returns ``node``, ``component``; an isolated node has
    no row.
    """
    edges = stored(edges.select("u", "v").where("u != v").distinct(), "component-edges")
    state = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        low = _to_smallest(large)
        small = (low.select(F.col("v").alias("u"), F.col("low").alias("v"))
                 .union(low.select("u", F.col("low").alias("v"))).where("u != v").distinct())
        edges = stored(small, "component-edges")
        seen = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if seen == state:
            break
        state = seen
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
