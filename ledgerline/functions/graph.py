"""Connected components of an edge list by alternating star contraction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage

# Links that a task contracts at once.
CHUNK = 1 << 20


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node next to it."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    smallest = both.groupBy("high").agg(F.least("high", F.min("low")).alias("root"))
    return (both.where(F.col("low") > F.col("high")).join(smallest, "high")
            .select(F.col("low").alias("high"), F.col("root").alias("low")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node's smaller neighbours, and the node itself, on the smallest of them."""
    smallest = links.groupBy("high").agg(F.min("low").alias("root"))
    moved = links.join(smallest, "high").where(F.col("low") != F.col("root")) \
        .select(F.col("low").alias("high"), F.col("root").alias("low"))
    return moved.unionByName(smallest.withColumnRenamed("root", "low")).distinct()


def smallest_reachable(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of these links, in ascending order, and the smallest node that each is connected to."""
    nodes, places = np.unique(np.concatenate([high, low]), return_inverse=True)
    one, other = places[:len(high)], places[len(high):]
    root = np.arange(len(nodes))
    while (root[one] != root[other]).any():
        np.minimum.at(root, np.maximum(root[one], root[other]), np.minimum(root[one], root[other]))
        while (root[root] != root).any():
            root = root[root]
    return nodes, nodes[root]


def _contracted(links: DataFrame) -> DataFrame:
    """Links that connect the same nodes: each task hangs the nodes of its own links on the smallest they reach.

    What lies in one task is settled at once, so rounds over the whole graph
    are left for links that run between tasks.
    """
    def contract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= CHUNK:
                yield forest(pd.concat(held))
                held = []
        if held:
            yield forest(pd.concat(held))

    def forest(part: pd.DataFrame) -> pd.DataFrame:
        nodes, roots = smallest_reachable(part["high"].to_numpy(), part["low"].to_numpy())
        return pd.DataFrame({"high": nodes, "low": roots})[nodes != roots]

    return links.mapInPandas(contract, links.schema)


def _only_stars(links: DataFrame) -> bool:
    """Whether every node hangs on one other at most, and no node that others hang on hangs itself."""
    ends = F.array(F.struct(F.col("high").alias("node"), F.col("low").alias("on"), F.lit(False).alias("holds")),
                   F.struct(F.col("low").alias("node"), F.lit(None).alias("on"), F.lit(True).alias("holds")))
    nodes = links.select(F.inline(ends)).groupBy("node").agg(
        F.min("on").alias("first"), F.max("on").alias("last"), F.max("holds").alias("holds"))
    return nodes.where((F.col("first") < F.col("last")) | (F.col("holds") & F.col("first").isNotNull())).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) where component is the smallest node reachable from node.

    ``edges`` has (src, dst); direction is ignored, edges with a NULL end and
    loops are dropped, so a node without a neighbour is not in the result.
    Each round contracts stars twice and then settles what lies in one task,
    which shortens long paths by a factor rather than by a step, so the
    number of rounds grows with the logarithm of the longest path.  The loop
    ends when only stars are left; there is no limit on rounds.  Minima are
    combined map-side and links are checkpointed every round, so a hub node
    costs a partial aggregate per task and a lost executor recomputes one
    round.
    """
    ends = F.col("src"), F.col("dst")
    links = cut_lineage(_contracted(edges.where(F.col("src") != F.col("dst"))
                                    .select(F.greatest(*ends).alias("high"), F.least(*ends).alias("low"))
                                    .where(F.col("high").isNotNull() & F.col("low").isNotNull()).distinct()))
    while not _only_stars(links):
        links = cut_lineage(_contracted(_small_star(_large_star(links))))
    # Two tasks may have hung a node on the same root.
    pairs = F.array(F.struct(F.col("high").alias("node"), F.col("low").alias("component")),
                    F.struct(F.col("low").alias("node"), F.col("low").alias("component")))
    return links.select(F.inline(pairs)).distinct()
