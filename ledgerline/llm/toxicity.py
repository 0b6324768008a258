"""Toxicity classifier: character n-grams scaled by naive Bayes log-count ratios, weighed by logistic regression."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .labels import fold
from .text import ALPHANUMERIC, mix, parts, text_bytes

# Hashed 5-grams fall into 2**BUCKET_BITS features, of which the FEATURES most telling ones get a weight.
BUCKET_BITS = 20
FEATURES = 1 << 14

# At most about this many labelled rows of each class are used for training.
SAMPLE_ROWS = {1: 2_500, 0: 5_000}


def gram_buckets(text) -> np.ndarray:
    """The hashed 5-grams (of bytes) of the whole text, repeats included.

    Letters A-Z count as a-z, and any run of other ASCII characters than
    letters and digits as one space, so n-grams see where words end.  Empty
    and missing texts have none.
    """
    found = [np.empty(0, np.uint32)]
    words = b" ".join(text_bytes(text).translate(ALPHANUMERIC).split())
    for part in parts(b" " + words + b" " if words else b""):
        codes = np.frombuffer(part, np.uint8).astype(np.uint32)
        pairs = (codes[:-1] << 8) | codes[1:]
        fours = (pairs[:-2] << 16) | pairs[2:]
        gram = fours[:-1] * np.uint32(0x9E3779B1) + codes[4:] * np.uint32(0x85EBCA6B)
        gram ^= gram >> np.uint32(15)
        found.append((gram * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - BUCKET_BITS))
    return np.concatenate(found)


@dataclass(frozen=True)
class ToxicityModel:
    """One weight per hashed n-gram, already multiplied by its log-count ratio."""

    weights: np.ndarray
    bias: float

    def score(self, text) -> float:
        """Probability that the text is toxic; each n-gram counts once however often it occurs."""
        grams = gram_buckets(text)
        margin = self.bias + float(self.weights[np.unique(grams[self.weights[grams] != 0])].sum())
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def fit_weights(rows: list[np.ndarray], toxic, steps: int = 40) -> ToxicityModel:
    """Logistic regression over n-grams scaled by their naive Bayes log-count ratio.

    ``rows`` holds the distinct n-grams of each text.  The ratio is the log
    of an n-gram's share among toxic texts over its share among clean ones;
    the n-grams kept are those whose ratio rests on most texts.  With one
    class only, or no rows, every text gets the share of toxic rows (one half
    without rows).
    """
    size, toxic = 1 << BUCKET_BITS, np.asarray(toxic, np.float64)
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    bias = float(np.log(share / (1 - share)))
    weights = np.zeros(size, np.float32)
    if not 0 < toxic.sum() < len(toxic):
        return ToxicityModel(weights, bias)
    present = [sum(np.bincount(r, minlength=size) for r in _joined(rows, toxic == c)) for c in (1, 0)]
    rates = [(n + 1) / ((toxic == c).sum() + 2) for n, c in zip(present, (1, 0))]
    ratio = np.log(rates[0] / rates[1])
    telling = np.abs(rates[0] - rates[1]) * np.abs(ratio)
    kept = np.argsort(-telling, kind="stable")[:FEATURES]
    place = np.full(size, -1)
    place[kept] = np.arange(len(kept))
    places = [p[p >= 0] for p in (place[r] for r in rows)]
    column, row = np.concatenate(places), np.repeat(np.arange(len(rows)), [len(p) for p in places])
    value = ratio[kept][column]
    balance = np.where(toxic == 1, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean())) / len(toxic)
    found, squares = np.zeros(len(kept) + 1), np.full(len(kept) + 1, 1e-9)
    for _ in range(steps):
        margin = found[-1] + np.bincount(row, found[column] * value, len(rows))
        error = balance * (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic)
        slope = np.append(np.bincount(column, error[row] * value, len(kept)) + 1e-6 * found[:-1], error.sum())
        squares += slope**2
        found -= 0.05 * slope / np.sqrt(squares)
    weights[kept] = found[:-1] * ratio[kept]
    return ToxicityModel(weights, float(found[-1]))


def _joined(rows: list[np.ndarray], chosen: np.ndarray, at_once: int = 500):
    """The chosen rows' n-grams, several hundred rows at a time."""
    picked = [r for r, c in zip(rows, chosen) if c]
    for start in range(0, len(picked), at_once):
        yield np.concatenate(picked[start:start + at_once])


def fit(docs: DataFrame, labels: DataFrame, sample_rows: dict[int, int] | None = None) -> ToxicityModel:
    """Train on a bounded sample of the labelled documents, about ``sample_rows`` of each class.

    The sample depends only on document ids.  Its rows are few enough to be
    broadcast, so the texts of other documents are never shuffled.  Rows
    without an id, a text or a 0/1 label are left out of training.
    """
    want = sample_rows or SAMPLE_ROWS
    labelled = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)) \
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    share = F.xxhash64("doc_id", F.lit("sample")) % 1_000_000 / 1_000_000.0
    picked = F.broadcast(labelled.where(F.abs(share) < F.when(F.col("toxic") == 1, want[1] / max(counts.get(1, 0), 1))
                                        .otherwise(want[0] / max(counts.get(0, 0), 1))))

    @F.pandas_udf("array<int>")
    def distinct_grams(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: np.unique(gram_buckets(text)).astype(np.int32))

    rows = docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(picked, "doc_id") \
        .select("toxic", distinct_grams("text").alias("grams")).toArrow()
    grams = [np.asarray(g.values) for g in rows["grams"]]
    return fit_weights(grams, rows["toxic"].to_numpy())


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """The probability that each text is toxic, for use in any select or filter."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.score, na_action=None).astype("float64")

    return score(text)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents whose score stays below the threshold, with all their columns."""
    return docs.where(toxicity_score(fit(docs, labels), docs["text"]) < threshold)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document by a model that saw none of the held-out fold's labels.

    Returns doc_id, held_out, score (0 to 1) and predicted (1 from 0.5), one
    row per input row.  Missing texts score as empty ones.
    """
    held_out = fold(F.col("doc_id")) == 0
    model = fit(docs, labels.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity_score(model, docs["text"]).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
