"""Hard negatives for contrastive training: rows of other labels that score nearly as high as an anchor's positives.

Scores are inner products of whole numbers.  Several rows are packed into the
fields of one wide integer per component, so that one multiplication with an
anchor's component serves them all, and the fields hold the exact scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ordering import first_per_group
from ..session import cut_lineage

# Components become whole numbers of this many to the unit.
SCALE = 256

# Bits of the integers that double-precision numbers hold exactly; matrix products of such numbers are fast.
EXACT_BITS = 53

# Larger components are multiplied as integers of any length, with this many rows in each.
LARGE = 2**15
LARGE_FIELDS = 16

# Numbers in a block of vectors, blocks of anchors that are broadcast at once, and anchors scored at once.
BLOCK_NUMBERS = 2**18
BROADCAST_BLOCKS = 16
SLICE = 256

TOP = 2**63 - 1


def _packed_scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of all anchors and rows, given as doubles that are whole numbers."""
    a_low, r_low = int(anchors.min()), int(rows.min())
    large = max(np.abs(anchors).max(), np.abs(rows).max()) >= LARGE
    kind = object if large else np.float64
    whole = np.frompyfunc(int, 1, 1) if large else np.asarray
    # Shifted by their minimum, all components are positive and no field borrows from the next.
    a, r = whole(anchors) - a_low, whole(rows) - r_low
    width = (int(a.sum(axis=1).max()) * int(r.max())).bit_length() + 1
    fields = LARGE_FIELDS if large else max(1, EXACT_BITS // width)
    padded = np.zeros((-(-len(r) // fields) * fields, r.shape[1]), kind)
    padded[:len(r)] = r
    shifts = [width * i for i in range(fields)]
    packed = sum(padded[i::fields] * (1 << shift) for i, shift in enumerate(shifts))
    products = a @ packed.T
    products = products if large else products.astype(np.int64)
    found = np.empty((len(a), len(padded)), products.dtype)
    for i, shift in enumerate(shifts):
        found[:, i::fields] = (products >> shift) & ((1 << width) - 1)
    sums = [whole(side).sum(axis=1).astype(found.dtype) for side in (anchors, rows)]
    exact = found[:, :len(r)] + r_low * sums[0][:, None] + a_low * sums[1] - a_low * r_low * rows.shape[1]
    return np.clip(exact, -TOP, TOP).astype(np.int64)


def inner_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """``_packed_scores``, with the few vectors of large components kept apart from all others."""
    found = np.empty((len(anchors), len(rows)), np.int64)
    sides = [np.abs(side).max(axis=1) >= LARGE for side in (anchors, rows)]
    for a in (np.flatnonzero(~sides[0]), np.flatnonzero(sides[0])):
        for r in (np.flatnonzero(~sides[1]), np.flatnonzero(sides[1])):
            if len(a) and len(r):
                found[np.ix_(a, r)] = _packed_scores(anchors[a], rows[r])
    return found


class Best:
    """The ``k`` highest scores of each of several anchors over all blocks seen, ties by smaller id."""

    def __init__(self, anchors: int, k: int):
        self.k, self.floor = k, np.full(anchors, -TOP)
        self.anchor, self.score, self.row = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray) -> None:
        possible = allowed & (scores >= self.floor[:, None])
        if self.k < len(ids) and possible.sum() > 4 * self.k * len(scores):
            last = np.partition(np.where(possible, scores, -TOP), -self.k, axis=1)[:, -self.k]
            possible &= scores >= last[:, None]
        anchor, place = np.nonzero(possible)
        if not len(anchor):
            return
        anchor = np.concatenate([self.anchor, anchor])
        score, row = np.concatenate([self.score, scores[possible]]), np.concatenate([self.row, ids[place]])
        order = np.lexsort((row, -score, anchor))
        anchor, score, row = anchor[order], score[order], row[order]
        rank = np.arange(len(anchor)) - np.searchsorted(anchor, anchor)
        kept = rank < self.k
        self.anchor, self.score, self.row = anchor[kept], score[kept], row[kept]
        full = rank == self.k - 1
        self.floor[anchor[full]] = score[full]


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """Rows packed into blocks of at most ``size``: ids, labels, scaled vectors and scores of positives."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), size):
                part = batch.iloc[start:start + size]
                vectors = np.zeros((len(part), max(map(len, part["embedding"]))))
                for vector, values in zip(vectors, part["embedding"]):
                    vector[:len(values)] = values
                yield pd.DataFrame({
                    "ids": [part["vec_id"].to_numpy(np.int64).tobytes()],
                    "labels": [part["label"].to_numpy(np.int64).tobytes()],
                    "vectors": [np.floor(vectors * SCALE).tobytes()],
                    "goals": [part["goals"].map(list).tolist()]})

    return rows.mapInPandas(pack, "ids binary, labels binary, vectors binary, goals array<array<long>>")


def _unpacked(ids: bytes, labels: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, np.int64)
    return ids, np.frombuffer(labels, np.int64), np.frombuffer(vectors).reshape(len(ids), -1)


def _best_rows(anchors: DataFrame, blocks: DataFrame, k: int, shares: tuple[int, int] | None) -> DataFrame:
    """(anchor_id, slot, row_id, score): each task's ``k`` best rows for every anchor.

    Without ``shares`` these are other rows of the anchor's label, in slot 0.
    With them they are rows of other labels whose score lies between the two
    percentages of a positive's score, with one slot for each positive.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: dict[tuple, Best] = {}
        names: dict[int, np.ndarray] = {}
        for batch in batches:
            for found in batch.itertuples():
                ids, labels, vectors = _unpacked(found.ids, found.labels, found.vectors)
                own_ids, own_labels, own = _unpacked(found.anchor_ids, found.anchor_labels, found.anchor_vectors)
                names[found.block] = own_ids
                width = max(vectors.shape[1], own.shape[1])
                vectors, own = (np.pad(v, ((0, 0), (0, width - v.shape[1]))) for v in (vectors, own))
                for start in range(0, len(own), SLICE):
                    part = slice(start, start + SLICE)
                    scores = inner_products(own[part], vectors)
                    same = own_labels[part, None] == labels
                    if shares is None:
                        choices = [same & (own_ids[part, None] != ids)]
                    else:
                        choices = [~same & (scores >= low[:, None]) & (scores <= high[:, None])
                                   for low, high in _bounds(found.goals[part], shares)]
                    for slot, allowed in enumerate(choices):
                        best.setdefault((found.block, start, slot), Best(len(scores), k)).add(scores, allowed, ids)
        for (block, start, slot), kept in best.items():
            yield pd.DataFrame({"anchor_id": names[block][start + kept.anchor], "slot": slot, "row_id": kept.row,
                                "score": kept.score})

    queries = cut_lineage(anchors.select(F.monotonically_increasing_id().alias("block"), F.col("ids").alias("anchor_ids"),
                                         F.col("labels").alias("anchor_labels"), F.col("vectors").alias("anchor_vectors"),
                                         "goals"))
    numbers = sorted(r.block for r in queries.select("block").collect())
    groups = [numbers[i:i + BROADCAST_BLOCKS] for i in range(0, len(numbers), BROADCAST_BLOCKS)] or [[]]
    # Every block of rows meets every block of anchors once; only a bounded number of anchors is broadcast at a time.
    return reduce(DataFrame.unionByName, [
        blocks.drop("goals").crossJoin(F.broadcast(queries.where(F.col("block").isin(group))))
        .mapInPandas(search, "anchor_id long, slot int, row_id long, score long") for group in groups])


def _bounds(goals, shares: tuple[int, int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Lowest and highest score allowed for each anchor, for its first positive, its second, and so on."""
    for slot in range(max(map(len, goals))):
        scores = [int(g[slot]) if slot < len(g) else None for g in goals]
        # An anchor without a positive in this slot allows nothing.
        yield (np.array([1 if s is None else -(-shares[0] * s // 100) for s in scores], np.int64),
               np.array([0 if s is None else shares[1] * s // 100 for s in scores], np.int64))


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "row_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(embeddings: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10,
                        shares: tuple[int, int] = (30, 90)) -> DataFrame:
    """Hard negatives of every anchor and each of its positives.

    ``embeddings`` has vec_id, embedding and a whole-number label; ``anchors``
    tells which rows are anchors.  A score is the inner product of two
    vectors whose components are floor(256 * x); higher scores come first,
    ties by smaller vec_id.  An anchor's positives are its first ``positives``
    other rows of the same label.  Its negatives for a positive are the first
    ``negatives`` rows of other labels whose score lies between the two
    percentages of the positive's score.

    Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score; an anchor without positives, or a
    positive without negatives, has no rows.

    Rows without a vec_id, label or vector, with an empty vector, or with a
    NULL or non-finite component take no part.  Of rows that repeat a vec_id,
    the one with the smallest label and vector counts.  Shorter vectors count
    as if they ended in zeros.  Scores beyond 64 bits count as the nearest
    64-bit number.

    Anchors meet all rows block by block, twice: for positives, then for
    negatives.  Tasks return only their best rows for each anchor.
    """
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) \
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    spark = embeddings.sparkSession
    total = embeddings.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("embedding")).alias("width")).first()
    size = max(1, BLOCK_NUMBERS // max(1, total.width or 1))
    parts = min(total.n // size + 1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = embeddings.where(usable).withColumn("anchor", F.coalesce(anchors, F.lit(False))) \
        .select("vec_id", F.col("label").cast("long").alias("label"), "embedding", "anchor").repartition(parts, "vec_id")
    rows = cut_lineage(first_per_group(rows, ["vec_id"], []).withColumn("goals", F.array().cast("array<long>")))
    blocks = cut_lineage(_blocks(rows, size))
    queries = rows.where("anchor")
    query_parts = queries.count() // size + 1

    best = _best_rows(_blocks(queries.repartition(query_parts), size), blocks, positives, None)
    chosen = cut_lineage(_ranked(best, positives).select(
        "anchor_id", (F.col("rank") - 1).alias("slot"), F.col("row_id").alias("positive_id"),
        F.col("score").alias("positive_score")))
    goals = chosen.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_list(F.struct("slot", "positive_score"))).alias("goals")) \
        .select("vec_id", F.col("goals.positive_score").alias("goals"))
    queries = queries.drop("goals").join(goals, "vec_id").repartition(query_parts)
    found = _ranked(_best_rows(_blocks(queries, size), blocks, negatives, shares), negatives)
    return found.join(chosen, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("row_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
