"""Near-duplicate documents by b-bit MinHash: banded minima propose, packed low bits estimate, full sets confirm."""

from __future__ import annotations

import hashlib
import math
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.graph import connected_components
from ..session import cut_lineage
from ..tables import read_table
from .text import mix, run_hashes, word_hashes

SHINGLE_WORDS = 5

# Minima in a band, and the share of pairs right at the threshold that may meet in no band.
BAND_ROWS = 6
MISSED = 1e-6

# Low bits kept of each minimum, and the standard errors by which their estimate may fall short of the threshold.
LOW_BITS = 2
STANDARD_ERRORS = 5.5

# Shingles that one task compares at once; larger clusters are split into blocks of this size.
BLOCK_SHINGLES = 500_000

SIGNATURE = T.StructType([T.StructField("n_shingles", T.LongType()), T.StructField("digest", T.BinaryType()),
                          T.StructField("bands", T.ArrayType(T.LongType())), T.StructField("low_bits", T.BinaryType())])


def band_count(percent: int) -> int:
    """Bands that pairs at the threshold need to share one, but for MISSED of them: 30 at 85 percent, 46 at 80."""
    alike = (percent / 100) ** BAND_ROWS
    return math.ceil(math.log(MISSED) / math.log1p(-alike)) if alike < 1 else 1


def estimate_margin(percent: int) -> float:
    """How far below the threshold the estimate of a pair at the threshold may lie."""
    chance = 0.5**LOW_BITS
    agreeing = chance + (1 - chance) * percent / 100
    return STANDARD_ERRORS * math.sqrt(agreeing * (1 - agreeing) / (band_count(percent) * BAND_ROWS)) / (1 - chance)


@lru_cache(maxsize=2)
def _hash_functions(n: int) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(6)
    return (random.integers(0, 2**32, (n, 1), dtype=np.uint32),
            random.integers(0, 2**31, (n, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1))


def shingle_set(text) -> np.ndarray:
    """Sorted distinct hashes of the runs of 5 words; a shorter text is one shingle, an empty one has none."""
    words = word_hashes(text)
    return np.unique(run_hashes(words, min(SHINGLE_WORDS, len(words)))) if len(words) else words


def signature(text, n_bands: int) -> tuple:
    """Set size, digest of the set, one hash per band, and the packed low bits of all minima."""
    shingles = shingle_set(text)
    if not len(shingles):
        return 0, None, None, None
    flips, factors = _hash_functions(n_bands * BAND_ROWS)
    minima = np.full(len(flips), 2**32 - 1, np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(values), 2048):
        np.minimum(minima, ((values[start:start + 2048] ^ flips) * factors).min(axis=1), out=minima)
    bands = np.arange(n_bands, dtype=np.uint64)
    for column in minima.reshape(n_bands, BAND_ROWS).T:
        bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + column)
    low = (minima[:, None] >> np.arange(LOW_BITS, dtype=np.uint32)) & 1
    return (len(shingles), hashlib.blake2b(shingles.tobytes(), digest_size=16).digest(), bands.astype(np.int64),
            np.packbits(low.astype(np.uint8)).tobytes())


def estimated_similarity(left: np.ndarray, right: np.ndarray, minima: int) -> np.ndarray:
    """Estimated similarity of every pair of rows of packed low bits of so many minima, corrected for chance agreement."""
    differing = np.zeros((len(left), len(right)), np.uint16)
    odd = np.uint64(0x5555555555555555)
    for a, b in zip(left.T, right.T):
        bits = a[:, None] ^ b
        differing += np.bitwise_count((bits | (bits >> np.uint64(1))) & odd)
    chance = 0.5**LOW_BITS
    return ((1 - differing / minima) - chance) / (1 - chance)


def _packed(low_bits: list[bytes]) -> np.ndarray:
    width = -(-len(low_bits[0]) // 8) * 8
    return np.frombuffer(b"".join(bits.ljust(width, b"\0") for bits in low_bits), np.uint64).reshape(len(low_bits), -1)


def confirmed_links(nodes: list, sets: list[np.ndarray], bits: np.ndarray, sides: np.ndarray,
                    percent: int) -> list[tuple]:
    """Links that connect everything the similar pairs connect.

    ``sides`` is 0 for one block of rows and 1 for the other; with one side
    only, all its pairs count, else only pairs across.  Pairs whose estimate
    lies further below the threshold than chance explains are passed over, and
    pairs that earlier links connect already add nothing; all others are
    compared on their full sets.
    """
    root = list(range(len(nodes)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    links = []
    within = len(set(sides.tolist())) < 2
    left, right = (np.arange(len(nodes)),) * 2 if within else (np.flatnonzero(sides == 0), np.flatnonzero(sides == 1))
    size = np.array([len(s) for s in sets])
    minima, least = band_count(percent) * BAND_ROWS, percent / 100 - estimate_margin(percent)
    for start in range(0, len(left), 256):
        rows = left[start:start + 256]
        close = estimated_similarity(bits[rows], bits[right], minima)
        possible = (close >= least) & (100 * np.minimum(size[rows][:, None], size[right])
                                                       >= percent * np.maximum(size[rows][:, None], size[right]))
        if within:
            possible &= rows[:, None] < right
        i, j = np.nonzero(possible)
        for k in np.argsort(-close[i, j], kind="stable").tolist():
            a, b = int(rows[i[k]]), int(right[j[k]])
            if find(a) == find(b):
                continue
            shared = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
            if 100 * shared >= percent * (size[a] + size[b] - shared):
                root[find(a)] = find(b)
                links.append((nodes[a], nodes[b]))
    return links


def _block_pairs(clustered: DataFrame, percent: int) -> DataFrame:
    """Deal clustered documents to tasks: (task, cluster, side) beside each document's own columns.

    Clusters that fit one block go to shared tasks whole.  A larger cluster
    is split by set size into classes so that similar sets lie in the same or
    neighbouring classes, and each class at random into blocks; every pair of
    blocks that can hold a link is a task of its own.
    """
    weight = F.greatest(F.col("n_shingles"), F.lit(50))
    clusters = clustered.groupBy("cluster").agg(F.sum(weight).alias("weight"))
    total = clusters.agg(F.sum("weight")).first()[0] or 0
    tasks = int(total // BLOCK_SHINGLES) + 1
    rows = clustered.join(clusters, "cluster")
    small = rows.where(F.col("weight") <= BLOCK_SHINGLES) \
        .withColumn("task", F.concat_ws(":", F.lit("s"), F.pmod(F.xxhash64("cluster"), F.lit(tasks)))) \
        .withColumn("side", F.lit(0))
    large = rows.where(F.col("weight") > BLOCK_SHINGLES) \
        .withColumn("class", F.floor(F.log(F.col("n_shingles")) / float(np.log(100 / percent)) + 1e-9))
    classes = large.groupBy("cluster", "class").agg(F.ceil(F.sum(weight) / BLOCK_SHINGLES).cast("int").alias("blocks"))
    above = classes.select("cluster", (F.col("class") - 1).alias("class"), F.col("blocks").alias("above"))
    below = classes.select("cluster", (F.col("class") + 1).alias("class"), F.col("blocks").alias("below"))
    sizes = classes.join(above, ["cluster", "class"], "left").join(below, ["cluster", "class"], "left")
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")

    def name(kind: str, level: Column, low: Column, high: Column) -> Column:
        return F.concat_ws(":", F.lit(kind), F.col("cluster"), level, low, high)

    def upto(n: Column) -> Column:
        return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))

    same = F.transform(upto(F.col("blocks")), lambda other: F.struct(
        name("w", F.col("class"), F.least(other, block), F.greatest(other, block)).alias("task"),
        F.when(other < block, 1).otherwise(0).alias("side")))
    up = F.transform(upto(F.coalesce("above", F.lit(0))), lambda other: F.struct(
        name("a", F.col("class"), block, other).alias("task"), F.lit(0).alias("side")))
    down = F.transform(upto(F.coalesce("below", F.lit(0))), lambda other: F.struct(
        name("a", F.col("class") - 1, other, block).alias("task"), F.lit(1).alias("side")))
    dealt = large.join(sizes, ["cluster", "class"]).withColumn("_to", F.explode(F.concat(same, up, down))) \
        .withColumn("task", F.col("_to.task")).withColumn("side", F.col("_to.side"))
    columns = ["task", "cluster", "side", "node", "low_bits"]
    return small.select(columns).unionByName(dealt.select(columns))


def _signatures(percent: int):
    """A column function that signs texts for comparison at the threshold."""
    n_bands = band_count(percent)

    def sign(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([signature(text, n_bands) for text in texts], columns=SIGNATURE.names)

    return F.pandas_udf(sign, SIGNATURE)


def _comparison(percent: int):
    """A function that finds the confirmed links of one task, cluster by cluster."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, part in rows.groupby("cluster", sort=False):
            found += confirmed_links(part["node"].tolist(), [shingle_set(text) for text in part["text"]],
                                     _packed(part["low_bits"].tolist()), part["side"].to_numpy(), percent)
        return pd.DataFrame(found, columns=["src", "dst"])

    return compare


def link_documents(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` of their union or more.

    Returns one row per input row: doc_id, n_shingles (set size),
    component_id (smallest doc_id reachable over links, itself included) and
    kept (doc_id = component_id).  Documents without words are linked with
    nothing.  Rows that repeat a doc_id count as one document, so a link of
    either is a link of both; rows without a doc_id are not compared and have
    no component_id.

    Equal sets are reduced to one document first.  The others meet in bands
    of MinHash minima; each band value links its documents to the smallest of
    them, never to each other, and the connected clusters are what tasks then
    compare by packed low bits and full sets.
    """
    signed = cut_lineage(docs.select("doc_id", _signatures(percent)("text").alias("s")).select("doc_id", "s.*"))
    usable = signed.where(F.col("digest").isNotNull() & F.col("doc_id").isNotNull())
    sets = cut_lineage(usable.groupBy("digest").agg(F.min("doc_id").alias("node"), *[
        F.first(c).alias(c) for c in ("n_shingles", "bands", "low_bits")]))
    met = sets.select("node", F.explode("bands").alias("band"))
    leaders = met.groupBy("band").agg(F.min("node").alias("leader"), F.max("node").alias("last")) \
        .where(F.col("leader") < F.col("last")).select("band", "leader")
    pairs = met.join(leaders, "band").select(F.col("node").alias("src"), F.col("leader").alias("dst"))
    clustered = cut_lineage(connected_components(pairs).withColumnRenamed("component", "cluster")
                            .join(sets.select("node", "n_shingles", "low_bits"), "node"))
    texts = docs.select(F.col("doc_id").alias("node"), "text").where(F.col("text").isNotNull())
    links = _block_pairs(clustered, percent).join(texts, "node").groupBy("task") \
        .applyInPandas(_comparison(percent), "src long, dst long")
    owned = usable.select("doc_id", "digest").join(sets.select("digest", "node"), "digest")
    same_id = owned.groupBy("doc_id").agg(F.min("node").alias("dst"), F.max("node").alias("last")) \
        .where(F.col("dst") < F.col("last")).select("doc_id", "dst")
    links = links.unionByName(owned.join(same_id, "doc_id").select(F.col("node").alias("src"), "dst"))
    groups = sets.select("digest", "node").join(connected_components(links), "node", "left") \
        .select("digest", F.coalesce("component", "node").alias("component_id"))
    return signed.select("doc_id", "n_shingles", "digest").join(groups, "digest", "left") \
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
                .alias("component_id")) \
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """One document of each group of near-duplicates, with all columns; rows without a doc_id stay."""
    others = link_documents(docs, percent).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_documents(read_table(spark, data_dir, "documents"))
