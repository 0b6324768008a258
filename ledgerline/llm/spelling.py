"""Spelling variants of words: reduced to a few symbols, matched with all their one-edit neighbours, then verified."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .repeated_lines import LOWER, UPPER
from .text import mix

# Runs of Latin letters, accented ones included.
WORD = r"([A-Za-zÀ-ÿ]+)"

MIN_LETTERS = 5
MIN_COUNT = 3

# A word's form is its commonest near word, if that is at least this many times as common.
MARGIN = 2

# Neighbours that a task makes at once.
CHUNK = 2**19

_BASE = 0x2545F4914F6CDD1D
_DIGITS = np.random.default_rng(13).integers(0, 2**64, 64, dtype=np.uint64)


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): words of the column ``text`` with A-Z in lower case, and how often they occur.

    Shorter and rarer words are left out; missing texts have no words.
    """
    words = docs.select(F.explode(F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(WORD))).alias("word"))
    return words.where(F.char_length("word") >= min_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n")) \
        .where(F.col("n") >= min_count)


def symbols_for(vocabulary: int) -> int:
    """Symbols of the reduced alphabet: enough that few of so many words share a reduced word."""
    return int(min(len(_DIGITS), max(4, np.ceil(vocabulary ** (1 / 8)))))


def reduced(words: list[str], symbols: int) -> np.ndarray:
    """One row of symbols per word; all words have the same length."""
    letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(words), -1)
    return (mix(letters.astype(np.uint64)) % np.uint64(symbols)).astype(np.int64)


def _powers(n: int, base: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]))


def reduced_hashes(rows: np.ndarray) -> np.ndarray:
    """One 64-bit hash per reduced word."""
    return (_DIGITS[rows] * _powers(rows.shape[1] - 1, _BASE)).sum(axis=1, dtype=np.uint64)


def neighbour_hashes(rows: np.ndarray, symbols: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row numbers, hashes) of every reduced word within one edit of each row, itself included, each once.

    Hashes are sums of one term per place, so a neighbour's hash follows from
    the sums before and after the edit: even a word of millions of letters
    costs a few numbers per letter, never a copy of the word per edit.
    """
    n, length = rows.shape
    up, down = _powers(length, _BASE), np.uint64(pow(_BASE, -1, 2**64))
    terms = _DIGITS[rows] * up[:length]
    before = np.zeros((n, length + 1), np.uint64)
    np.cumsum(terms, axis=1, out=before[:, 1:])
    total = before[:, -1:]
    # In a run of equal symbols, only the first is deleted, and the same symbol is only inserted before it.
    first = np.ones((n, length + 1), bool)
    first[:, 1:-1] = rows[:, 1:] != rows[:, :-1]
    numbers = np.arange(n)
    yield numbers, total[:, 0]
    deleted = before[:, :-1] + (total - before[:, 1:]) * down
    row, place = np.nonzero(first[:, :-1])
    yield row, deleted[row, place]
    for symbol in range(symbols):
        row, place = np.nonzero(rows != symbol)
        yield row, (total + _DIGITS[symbol] * up[:length] - terms)[row, place]
        previous_differs = np.ones((n, length + 1), bool)
        previous_differs[:, 1:] = rows != symbol
        row, place = np.nonzero(previous_differs)
        yield row, (before + _DIGITS[symbol] * up + (total - before) * np.uint64(_BASE))[row, place]


def _by_length(words: pd.Series) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Words of equal length together, in chunks that keep the number of neighbours bounded."""
    lengths = words.str.len().to_numpy()
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        step = max(1, CHUNK // int(length * 16))
        for start in range(0, len(places), step):
            part = places[start:start + step]
            yield part, words.iloc[part].tolist()


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, near, near_n): each two words of ``vocabulary`` (word, n) that differ by one letter, in both directions.

    A letter more, less or replaced is one difference.  Words must be distinct.
    """
    symbols = symbols_for(vocabulary.count())

    def reduce_words(words: pd.Series) -> pd.Series:
        found = np.zeros(len(words), np.uint64)
        for places, part in _by_length(words):
            found[places] = reduced_hashes(reduced(part, symbols))
        return pd.Series(found.astype(np.int64))

    def neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch["reduced"].to_numpy()
            for places, part in _by_length(batch["word"]):
                for row, hashes in neighbour_hashes(reduced(part, symbols), symbols):
                    yield pd.DataFrame({"reduced": own[places[row]], "other": hashes.astype(np.int64)})

    words = cut_lineage(vocabulary.select("word", "n", F.pandas_udf(reduce_words, "long")("word").alias("reduced")))
    # Words that share a reduced word have the same neighbours: these are made once.
    samples = words.groupBy("reduced").agg(F.min("word").alias("word"))
    others = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("reduced").alias("other"))
    proposed = samples.mapInPandas(neighbours, "reduced long, other long").join(others, "other")
    return words.select("word", "reduced").join(proposed, "reduced") \
        .where(F.levenshtein("word", "near", 1) == 1).select("word", "near", "near_n")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the end of each chain of forms.  Every round doubles the steps taken."""
    steps = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = cut_lineage(steps.join(onward, "root", "left")
                            .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        steps = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return steps


def spelling_variants(vocabulary: DataFrame) -> DataFrame:
    """The common form of each word of ``vocabulary`` (distinct words with their counts n).

    Returns word, n, n_near (words that differ by one letter), form (the near
    word with the largest count, ties by smallest word, if it is at least
    twice as common; else NULL), form_n (the form's count) and root (the last
    word reached from form to form; the word itself if it has no form).
    Counts at least double from form to form, so chains are short and end.
    Rows without a word are left out.
    """
    words = cut_lineage(vocabulary.where(F.col("word").isNotNull() & (F.col("word") != "")).select("word", "n"))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    common = -F.col("best.order") >= MARGIN * F.col("n")
    found = cut_lineage(words.join(near, "word", "left").select(
        "word", F.when(common, F.col("best.near")).alias("form"), F.col("n").cast("long").alias("n"),
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, -F.col("best.order")).cast("long").alias("form_n")))
    return found.join(_roots(found.where(F.col("form").isNotNull())), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
