"""Near-duplicate embeddings by an epsilon grid order join over principal coordinates."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.graph import connected_components
from ..session import cut_lineage
from ..tables import read_table

COSINE = 0.95

# Leading principal coordinates whose grid cells order the vectors.
GRID_DIMENSIONS = 4

# Vectors in a block, the unit that is sent between tasks; and in an interval that is compared without further splits.
BLOCK_VECTORS = 4_096
LEAF_VECTORS = 512

# Blocks that a task holds while others pass by, and parts that even few blocks are dealt over.
HELD_BLOCKS = 16
PARTS = 12


def unit_vectors(vectors) -> np.ndarray:
    """Rows of length one in double precision, scaled first so that no square overflows."""
    rows = np.array([np.asarray(v, np.float64) for v in vectors])
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame, dimensions: int) -> np.ndarray:
    """All principal axes of the unit vectors, the widest first; Spark adds up the covariance."""

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((dimensions + 1, dimensions))
        for batch in batches:
            rows = unit_vectors(batch["embedding"])
            total += np.vstack([rows.sum(axis=0), rows.T @ rows])
        yield pd.DataFrame({"place": range(total.size), "value": total.ravel()})

    cells = vectors.select("embedding").mapInPandas(products, "place int, value double")
    total = np.zeros((dimensions + 1) * dimensions)
    for r in cells.groupBy("place").agg(F.sum("value").alias("value")).collect():
        total[r.place] = r.value
    total, n = total.reshape(-1, dimensions), max(1, vectors.count())
    mean = total[0] / n
    return np.linalg.eigh(total[1:] / n - np.outer(mean, mean))[1][:, ::-1]


def apart(a: np.ndarray, b: np.ndarray, distance: float) -> bool:
    """Whether the bounding boxes of two intervals prove that no two of their vectors are within the distance."""
    gap = np.maximum(0, np.maximum(a.min(axis=0) - b.max(axis=0), b.min(axis=0) - a.max(axis=0)))
    return float(gap @ gap) > distance * distance


class IntervalJoin:
    """Joins two sequences in grid order and keeps, per vector, its links and one connected neighbour group."""

    def __init__(self, rows: np.ndarray, copies: np.ndarray, cosine: float):
        self.rows, self.copies, self.cosine = rows, copies, cosine
        # Rounding must not prove apart what lies exactly at the threshold.
        self.distance = float(np.sqrt(2 - 2 * cosine)) + 1e-9
        self.links = np.zeros(len(rows), np.int64)
        self.root = np.arange(len(rows))

    def find(self, i: int) -> int:
        while self.root[i] != i:
            self.root[i] = self.root[self.root[i]]
            i = self.root[i]
        return i

    def join(self, a: slice, b: slice) -> None:
        """Compare interval ``a`` with ``b``; an interval given twice is compared with itself."""
        if a != b and apart(self.rows[a], self.rows[b], self.distance):
            return
        size_a, size_b = a.stop - a.start, b.stop - b.start
        if max(size_a, size_b) <= LEAF_VECTORS:
            self._compare(a, b)
        elif a == b:
            middle = a.start + size_a // 2
            low, high = slice(a.start, middle), slice(middle, a.stop)
            self.join(low, low)
            self.join(low, high)
            self.join(high, high)
        elif size_a >= size_b:
            middle = a.start + size_a // 2
            self.join(slice(a.start, middle), b)
            self.join(slice(middle, a.stop), b)
        else:
            self.join(b, a)

    def _compare(self, a: slice, b: slice) -> None:
        close = self.rows[a] @ self.rows[b].T >= self.cosine
        if a == b:
            np.fill_diagonal(close, False)
        left, right = np.flatnonzero(close.any(axis=1)), np.flatnonzero(close.any(axis=0))
        if not len(left):
            return
        self.links[a] += close @ self.copies[b]
        if a != b:
            self.links[b] += self.copies[a] @ close
        # The smallest label spreads over links until nothing moves; then each vector hangs on its label.
        close = close[np.ix_(left, right)]
        left, right = left + a.start, right + b.start
        label, far = left.copy(), len(self.rows)
        while True:
            other = np.where(close, label[:, None], far).min(axis=0)
            following = np.minimum(label, np.where(close, other, far).min(axis=1))
            if (following == label).all():
                break
            label = following
        for node, root in zip([*left.tolist(), *right.tolist()], [*label.tolist(), *other.tolist()]):
            self.root[self.find(node)] = self.find(root)


def _blocks(vectors: DataFrame, axes: np.ndarray, cosine: float) -> DataFrame:
    """Vectors in grid order, packed into blocks with the range of their cells in each grid dimension."""
    width = float(np.sqrt(2 - 2 * cosine))

    def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = unit_vectors(batch["embedding"]) @ axes
            grid = np.floor(rows[:, :GRID_DIMENSIONS] / width).astype(np.int64)
            yield pd.DataFrame({"node": batch["node"], "copies": batch["copies"], "cell": list(grid),
                                "row": [r.tobytes() for r in rows]})

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, number, held = TaskContext.get().partitionId(), 0, None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch])
            while len(held) >= BLOCK_VECTORS:
                yield packed(held.iloc[:BLOCK_VECTORS], part, number)
                held, number = held.iloc[BLOCK_VECTORS:], number + 1
        if held is not None and len(held):
            yield packed(held, part, number)

    def packed(rows: pd.DataFrame, part: int, number: int) -> pd.DataFrame:
        grid = np.vstack(rows["cell"])
        return pd.DataFrame({"block": [part << 32 | number], "low": [grid.min(axis=0)], "high": [grid.max(axis=0)],
                             "nodes": [rows["node"].to_numpy(np.int64).tobytes()],
                             "copies": [rows["copies"].to_numpy(np.int64).tobytes()],
                             "vectors": [b"".join(rows["row"])]})

    parts = int(vectors.count() // BLOCK_VECTORS) + 1
    placed = vectors.mapInPandas(cells, "node long, copies long, cell array<long>, row binary")
    return placed.repartitionByRange(parts, "cell", "node").sortWithinPartitions("cell", "node").mapInPandas(
        pack, "block long, low array<long>, high array<long>, nodes binary, copies binary, vectors binary")


def _links(vectors: DataFrame, dimensions: int, cosine: float) -> DataFrame:
    """(node, links, root) of vectors of one length: link counts and connections, a few rows per vector."""
    blocks = cut_lineage(_blocks(vectors, principal_axes(vectors, dimensions), cosine))
    count = blocks.count()
    blocks = blocks.coalesce(max(PARTS, count // HELD_BLOCKS))

    def below(low, high):
        return F.forall(F.zip_with(low, high, lambda x, y: x <= y + 1), lambda near: near)

    # Each task reads the blocks of two parts where they are stored, so none is copied to disk for its pairs.
    pairs = blocks.alias("a").join(
        blocks.alias("b").hint("shuffle_replicate_nl"),
        (F.col("a.block") <= F.col("b.block")) & below("a.low", "b.high") & below("b.low", "a.high")).select(
        (F.col("a.block") == F.col("b.block")).alias("same"), *[F.col(f"{side}.{c}").alias(f"{c}_{side}")
                                                               for c in ("nodes", "copies", "vectors") for side in "ab"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples(index=False):
                yield linked(pair)

    def linked(pair) -> pd.DataFrame:
        sides = "a" if pair.same else "ab"

        def joined(name, dtype):
            return np.frombuffer(b"".join(getattr(pair, f"{name}_{side}") for side in sides), dtype)

        nodes = joined("nodes", np.int64)
        search = IntervalJoin(joined("vectors", np.float64).reshape(-1, dimensions), joined("copies", np.int64), cosine)
        first = slice(0, len(pair.nodes_a) // nodes.itemsize)
        search.join(first, first if pair.same else slice(first.stop, len(nodes)))
        found = np.flatnonzero(search.links)
        roots = [search.find(i) for i in found.tolist()]
        return pd.DataFrame({"node": nodes[found], "links": search.links[found], "root": nodes[roots]})

    return pairs.mapInPandas(compare, "node long, links long, root long")


def link_vectors(embeddings: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Link every two vectors whose cosine reaches the threshold.

    Returns one row per input row: vec_id, n_links (other rows linked
    directly), component_id (smallest vec_id reachable, itself included) and
    kept (vec_id = component_id).  Vectors that are missing, empty, all zero,
    or hold NULL or non-finite numbers link with nothing, nor do rows without
    a vec_id.  Vectors are compared with those of their own length.  Rows that
    repeat a vec_id count as separate vectors.

    Equal vectors are joined once and counted with their copies.  Blocks
    whose cells are neighbours meet in a task that reads both from where they
    are stored, so neither blocks nor pairs of vectors are written out for
    the join: a task returns link counts and at most one connection per
    vector and block.
    """
    usable = F.col("vec_id").isNotNull() & F.exists("embedding", lambda x: x != 0) \
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = embeddings.select("vec_id", "embedding").withColumn(
        "digest", F.when(usable, F.sha2(F.to_json("embedding"), 256)))
    vectors = cut_lineage(rows.where(F.col("digest").isNotNull()).groupBy("digest").agg(
        F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding")))
    lengths = vectors.groupBy(F.size("embedding").alias("n")).count().where(F.col("count") > 1).orderBy("n").collect()
    links = cut_lineage(reduce(DataFrame.unionByName, [
        _links(vectors.where(F.size("embedding") == n), n, cosine) for n in [r["n"] for r in lengths] or [1]]))
    groups = connected_components(links.select(F.col("node").alias("src"), F.col("root").alias("dst")))
    found = vectors.select("digest", "node", "copies") \
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(groups, "node", "left") \
        .select("digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "node").alias("component_id"))
    return rows.select("vec_id", "digest").join(found, "digest", "left") \
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                F.coalesce("component_id", "vec_id").alias("component_id")) \
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_vectors(read_table(spark, data_dir, "embeddings"))
