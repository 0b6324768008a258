"""Benchmark decontamination by winnowing: shared fingerprints first, then exact extension of each hit."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage
from ..tables import read_table
from .text import ALPHANUMERIC, run_hashes, text_bytes, word_hashes

WINDOW_WORDS = 10

# A block of benchmark windows that every worker holds at once; a larger benchmark takes one pass per block.
BLOCK_WINDOWS = 200_000


def words_of(text) -> list[bytes]:
    return text_bytes(text).translate(ALPHANUMERIC).split()


def fingerprints(words: np.ndarray, length: int) -> np.ndarray:
    """For each run of ``length`` words, the smallest hash of the k-grams inside it.

    Two equal runs choose the same k-gram wherever they stand, so every
    shared span of ``length`` words or more shares a fingerprint.
    """
    k = (length + 1) // 2
    grams = run_hashes(words, k)
    span = length - k + 1
    n = max(0, len(grams) - span + 1)
    lowest = grams[:n].copy()
    for i in range(1, span):
        np.minimum(lowest, grams[i:i + n], out=lowest)
    return lowest


class WindowIndex:
    """Benchmark windows of one block, found by fingerprint and confirmed word by word."""

    def __init__(self, windows: list[tuple[str, bytes]]):
        self.items: dict[bytes, list[str]] = defaultdict(list)
        chosen: dict[int, list[np.ndarray]] = defaultdict(list)
        for item, window in windows:
            if window not in self.items:
                length = window.count(b" ") + 1
                chosen[length].append(fingerprints(word_hashes(window.decode("utf-8", "surrogatepass"), ALPHANUMERIC),
                                                   length))
            self.items[window].append(item)
        self.chosen = {length: np.unique(np.concatenate(found)) for length, found in chosen.items()}

    def find(self, text) -> tuple[int, list[int], list[str]]:
        """Number of words, places of the words hit, and items with a window in the text."""
        hashes = word_hashes(text, ALPHANUMERIC)
        hit, items, words = np.zeros(len(hashes), bool), set(), None
        for length, known in self.chosen.items():
            own = fingerprints(hashes, length)
            place = np.searchsorted(known, own)
            place[place == len(known)] = 0
            for start in np.flatnonzero(known[place] == own).tolist():
                words = words or words_of(text)
                if found := self.items.get(b" ".join(words[start:start + length])):
                    hit[start:start + length] = True
                    items.update(found)
        return len(hashes), np.flatnonzero(hit).tolist(), sorted(items)


def benchmark_windows(benchmark: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """(item_id, window) for each distinct run of ``length`` words of an item; a shorter item is one window."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for item, text in zip(batch["item_id"], batch["text"]):
                words = words_of(text)
                starts = range(max(1, len(words) - length + 1)) if words else ()
                found += {(item, b" ".join(words[i:i + length])) for i in starts}
            yield pd.DataFrame(found, columns=["item_id", "window"])

    rows = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text") \
        .where(F.col("item_id").isNotNull() & F.col("text").isNotNull())
    return rows.mapInPandas(cut, "item_id string, window binary").distinct()


def _search(index: Broadcast, kind: str):
    """A column function that adds what one block of windows finds to what earlier blocks found."""

    def search(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        known = WindowIndex(index.value)
        for texts, before in batches:
            found = []
            for text, hit, items in zip(texts, before["hit"], before["items"]):
                n, places, names = known.find(text)
                if hit is not None:
                    places, names = sorted({*places, *hit}), sorted({*names, *items})
                found.append((n, places, names))
            yield pd.DataFrame(found, columns=["n_words", "hit", "items"])

    return F.pandas_udf(search, kind)


def mark_contamination(docs: DataFrame, benchmark: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """All columns of ``docs`` and ``contamination``: n_words, the places of words hit, and the items found.

    A word is hit if it lies in any occurrence of a window of ``length``
    consecutive benchmark words.  Workers hold BLOCK_WINDOWS windows at a
    time; each further block is another pass over the documents, so memory
    does not grow with the benchmark.  Missing or empty texts have no words;
    benchmark rows without an id or a text are skipped; a column of ``docs``
    named contamination is replaced.
    """
    windows = cut_lineage(benchmark_windows(benchmark, length))
    blocks = max(1, -(-windows.count() // BLOCK_WINDOWS))
    kind = "struct<n_words:long,hit:array<int>,items:array<string>>"
    marked = docs.withColumn("contamination", F.lit(None).cast(kind))
    for block in range(blocks):
        rows = windows.where(F.pmod(F.xxhash64("item_id", "window"), F.lit(blocks)) == block).collect()
        index = docs.sparkSession.sparkContext.broadcast([(r.item_id, bytes(r.window)) for r in rows])

        marked = marked.withColumn("contamination", _search(index, kind)("text", "contamination"))
        if block + 1 < blocks:
            marked = cut_lineage(marked)
    return marked


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no window with the benchmark, with their own columns."""
    marked = mark_contamination(docs, benchmark)
    return marked.where(F.size("contamination.hit") == 0).select(*docs.columns)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words hit, benchmark items found and their digest."""
    found = mark_contamination(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                               read_table(spark, data_dir, "benchmark"))
    items = F.concat_ws(",", F.array_sort("contamination.items"))
    hit = F.size("contamination.hit").cast("long")
    return found.select("doc_id", "contamination.n_words", hit.alias("n_hit"),
                        F.size("contamination.items").cast("long").alias("n_items"),
                        F.sha2(items, 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
