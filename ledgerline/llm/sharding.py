"""Shards of near-equal bytes by histogram sort: exact byte counts narrow the key boundaries, then one exchange."""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from operator import add, or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from ..tables import read_table

SHARDS = 40

# Bytes that a row costs beside its text.
ROW_BYTES = 16

# A boundary may lie this share of a shard's bytes away from its ideal place.
TOLERANCE = 0.001

# Keys have KEY_BITS; a round splits each range that still holds a boundary into 2**ROUND_BITS candidates.
KEY_BITS = 60
ROUND_BITS = 10

# The rows of a shard are numbered in this many independent parts.
PARTS = 64


def row_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text (none if it is missing) plus the fixed cost of its row."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def _key(*columns) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - KEY_BITS)


@dataclass(frozen=True)
class Boundary:
    """A candidate boundary (scope, edge) close to a target; ``key`` is set if one single key surrounds the target."""

    scope: int
    edge: int
    target: float
    key: int | None = None
    before: int = 0


def _narrow(rows: DataFrame, key: str, open_ranges: dict[tuple[int, int], tuple[int, list[float]]],
            tolerance: float) -> list[Boundary]:
    """Count exact bytes below candidate keys, round by round, until every target has a boundary.

    ``rows`` has scope, the key and size.  ``open_ranges`` maps (scope, leading
    bits of the key) to the bytes before that range and the target byte
    positions inside it.  A target is met once a candidate lies within the
    tolerance, or once all rows around it share one key.
    """
    found, bits = [], 0
    while open_ranges:
        prefix = F.shiftrightunsigned(key, KEY_BITS - bits)
        inside = reduce(or_, [(F.col("scope") == scope) & (prefix == lead) for scope, lead in open_ranges])
        bits += ROUND_BITS
        cells = defaultdict(list)
        for r in rows.where(inside).groupBy("scope", F.shiftrightunsigned(key, KEY_BITS - bits).alias("cell")) \
                .agg(F.sum("size").alias("size"), F.min(key).alias("low"), F.max(key).alias("high")).collect():
            cells[r.scope, r.cell >> ROUND_BITS].append(r)
        following = {}
        for place, (before, targets) in open_ranges.items():
            own = sorted(cells[place], key=lambda r: r.cell)
            below = list(accumulate((r["size"] for r in own), initial=before))
            for target in targets:
                i = min(bisect_right(below, target), len(own)) - 1
                cell = own[i]
                distance, edge = min((abs(target - below[i]), cell.cell), (abs(below[i + 1] - target), cell.cell + 1))
                single = cell.low if cell.low == cell.high else None
                if distance <= tolerance or single is not None:
                    found.append(Boundary(cell.scope, edge << (KEY_BITS - bits), target,
                                          None if distance <= tolerance else single, below[i]))
                else:
                    following.setdefault((cell.scope, cell.cell), (below[i], []))[1].append(target)
        open_ranges = following
    return found


def splitters(keys: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE) -> list[tuple[int, int]]:
    """Lower bounds (k1, k2) of the shards after the first, so that all shards hold nearly equal bytes.

    ``keys`` has k1, k2 and size.  Boundaries fall between values of k1; only
    where one k1 holds more bytes than the tolerance allows do they fall
    between values of k2.  The driver sees at most ``shards`` times
    2**ROUND_BITS counts at a time, whatever the number of rows.
    """
    total = keys.agg(F.sum("size")).first()[0]
    if not total:
        return []
    allowed = total / shards * tolerance
    found = _narrow(keys.withColumn("scope", F.lit(0).cast("long")), "k1",
                    {(0, 0): (0, [total * i / shards for i in range(1, shards)])}, allowed)
    bounds = [(b.edge, 0) for b in found if b.key is None]
    heavy = {}
    for b in found:
        if b.key is not None:
            heavy.setdefault((b.key, 0), (b.before, []))[1].append(b.target)
    if heavy:
        rows = keys.where(F.col("k1").isin([k for k, _ in heavy])).withColumn("scope", F.col("k1"))
        bounds += [(b.scope, b.edge) for b in _narrow(rows, "k2", heavy, allowed)]
    return sorted(bounds)


def shard_rows(rows: DataFrame, size: Column, group: Column, row_id: Column, shards: int = SHARDS) -> DataFrame:
    """All columns of ``rows`` with ``shard`` and ``slot``; columns of these names are replaced.

    Shards hold nearly equal sums of ``size``.  Rows of equal ``group`` lie
    next to each other, so a group is split only if it is too heavy for the
    tolerance; ``row_id`` then decides.  Slots number a shard's rows from 0
    without gaps.  NULL groups and ids are values like any other, and empty
    input gives no rows.  Rows are exchanged once, after the boundaries are known.
    """
    keyed = rows.withColumns({"_k1": _key(group), "_k2": _key(row_id, group), "_size": size})
    keys = cut_lineage(keyed.select(F.col("_k1").alias("k1"), F.col("_k2").alias("k2"), F.col("_size").alias("size")))
    bounds = splitters(keys, shards)

    def places(k1: Column, k2: Column) -> dict[str, Column]:
        above = [((k1 > a) | ((k1 == a) & (k2 >= b))).cast("int") for a, b in bounds]
        return {"shard": reduce(add, above, F.lit(0)), "_part": F.pmod(k2, F.lit(PARTS)).cast("int")}

    counts = keys.select(*[c.alias(n) for n, c in places(F.col("k1"), F.col("k2")).items()]) \
        .groupBy("shard", "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("shard", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    order = Window.partitionBy("shard", "_part").orderBy("_k1", "_k2")
    # At most shards * PARTS offsets are broadcast.
    return keyed.withColumns(places(F.col("_k1"), F.col("_k2"))).withColumn("slot", F.row_number().over(order)) \
        .join(F.broadcast(first), ["shard", "_part"]) \
        .select(*[c for c in rows.columns if c not in ("shard", "slot")], "shard",
                (F.col("_first") + F.col("slot") - 1).alias("slot"))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Documents with their shard and slot; equal texts stay together unless they outweigh the tolerance."""
    return shard_rows(docs, row_bytes(docs["text"]), docs["text"], docs["doc_id"], shards)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, with its size and a checksum instead of its text."""
    docs = read_table(spark, data_dir, "documents")
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    rows = docs.select("doc_id", row_bytes(F.col("text")).alias("size"), checksum.alias("text_crc32"),
                       F.xxhash64("text").alias("content"))
    return shard_rows(rows, F.col("size"), F.col("content"), F.col("doc_id")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
