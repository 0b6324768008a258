"""Quality classifier: quadratic discriminant over document statistics, with shrunken class covariances."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..tables import read_table
from .labels import fold
from .text import text_bytes, word_hashes

STATISTICS = ("log_words", "log_word_bytes", "upper", "digits", "marks", "sentence_marks", "lines", "beyond_ascii",
              "table_bars", "same_as_before", "commonest_word", "distinct_words", "marked_ends")

# Ratios start from this many average observations, so short texts stay near the average.
PRIOR = 20.0

# Byte classes: 1 upper case, 2 digit, 3 comma and full stop, 4 other marks, 5 line feed, 6 beyond ASCII.
_CLASSES = np.zeros(256, np.uint8)
_CLASSES[ord("A"):ord("Z") + 1] = 1
_CLASSES[ord("0"):ord("9") + 1] = 2
for _mark in b"!\"#$%&'()*+-/:;<=>?@[\\]^_`{|}~":
    _CLASSES[_mark] = 4
_CLASSES[[ord(","), ord(".")]] = 3
_CLASSES[ord("\n")] = 5
_CLASSES[128:] = 6


def _ratio(part: float, whole: float, usual: float) -> float:
    """Square root of a share that leans on its usual value while ``whole`` is small."""
    return float(np.sqrt((part + PRIOR * usual) / (whole + PRIOR)))


def document_statistics(text) -> list[float]:
    """The transformed statistics of a whole text, in the order of STATISTICS; an empty text has the usual ratios."""
    data = text_bytes(text)
    kinds = _CLASSES[np.frombuffer(data, np.uint8)]
    upper, digits, stops, marks, lines, beyond = np.bincount(kinds, minlength=7)[1:].tolist()
    words = word_hashes(text)
    n, size = len(words), len(data)
    counts = np.unique(words, return_counts=True)[1]
    same = int((words[1:] == words[:-1]).sum())
    bars = data.count(b" | ")
    # A mark followed by a blank ends a word.
    marked = int(((kinds[:-1] == 4) & (np.frombuffer(data, np.uint8)[1:] <= 32)).sum()) if size else 0
    return [float(np.log1p(n)), float(np.log((size + 6 * PRIOR) / (n + PRIOR))), _ratio(upper, size, 0.02),
            _ratio(digits, size, 0.005), _ratio(marks, size, 0.005), _ratio(stops, size, 0.03),
            _ratio(lines, size, 0.005), _ratio(beyond, size, 0.02), _ratio(bars, n, 0.001), _ratio(same, n, 0.01),
            _ratio(int(counts.max(initial=0)), n, 0.1), _ratio(len(counts), max(n, 1) ** 0.9, 0.8),
            _ratio(marked, n, 0.01)]


@dataclass(frozen=True)
class GaussianClass:
    """Mean, inverse Cholesky factor and log weight of one class."""

    mean: np.ndarray
    whiten: np.ndarray
    log_weight: float

    def log_density(self, rows: np.ndarray) -> np.ndarray:
        """Log of weight times normal density, up to a constant that all classes share."""
        return self.log_weight - 0.5 * (((rows - self.mean) @ self.whiten.T) ** 2).sum(axis=1)


@dataclass(frozen=True)
class QualityModel:
    """Two Gaussian classes; without rows of both, a fixed score."""

    good: GaussianClass | None
    poor: GaussianClass | None
    share: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        if self.good is None or self.poor is None:
            return np.full(len(rows), self.share)
        margin = self.good.log_density(rows) - self.poor.log_density(rows)
        return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))


def fit_classes(moments: dict[int, tuple[float, np.ndarray, np.ndarray]], shrinkage: float = 0.1) -> QualityModel:
    """Build the model from each label's count, sum and sum of outer products.

    A class covariance is pulled by ``shrinkage`` towards the pooled one and
    a little towards a diagonal, so its Cholesky factor exists even for a
    class of one row.
    """
    moments = {label: m for label, m in moments.items() if m[0] > 0}
    total = sum(m[0] for m in moments.values())
    share = (moments[1][0] if 1 in moments else 0) / total if total else 0.5
    if len(moments) < 2:
        return QualityModel(None, None, share)
    scatter = {k: outer / n - np.outer(s / n, s / n) for k, (n, s, outer) in moments.items()}
    pooled = sum(moments[k][0] * scatter[k] for k in moments) / total
    floor = np.diag(np.diag(pooled) * 0.01 + 1e-6)
    classes = {}
    for k, (n, s, _) in moments.items():
        factor = np.linalg.cholesky((1 - shrinkage) * scatter[k] + shrinkage * pooled + floor)
        classes[k] = GaussianClass(s / n, np.linalg.inv(factor),
                                   float(np.log(n / total) - np.log(np.diag(factor)).sum()))
    return QualityModel(classes[1], classes[0], share)


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _statistics(texts: pd.Series) -> pd.Series:
    return texts.map(document_statistics, na_action=None)


def fit(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train on every labelled document.

    Statistics are summed per label and pair of statistics by Spark, so the
    driver receives one small row per label whatever the corpus holds.  Rows
    without an id, a text or a 0/1 label are left out.
    """
    labelled = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)) \
        .select("doc_id", F.col("quality").cast("int").alias("quality"))
    rows = docs.where(F.col("text").isNotNull()).select("doc_id", _statistics("text").alias("x")) \
        .join(labelled, "doc_id").select("quality", *[F.col("x")[i].alias(name) for i, name in enumerate(STATISTICS)])
    d = len(STATISTICS)
    sums = [F.sum(name) for name in STATISTICS]
    products = [F.sum(F.col(a) * F.col(b)) for a in STATISTICS for b in STATISTICS]
    found = rows.groupBy("quality").agg(F.count(F.lit(1)), F.array(*sums), F.array(*products)).collect()
    return fit_classes({r[0]: (r[1], np.array(r[2]), np.array(r[3]).reshape(d, d)) for r in found})


def quality_score(model: QualityModel, text: Column) -> Column:
    """The probability that each text is of good quality, for use in any select or filter."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        rows = np.array([document_statistics(text) for text in texts]).reshape(-1, len(STATISTICS))
        return pd.Series(model.score(rows))

    return score(text)


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents whose score reaches the threshold, with all their columns."""
    return docs.where(quality_score(fit(docs, labels), docs["text"]) >= threshold)


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Score every document by a model that saw none of the held-out fold's labels.

    Returns doc_id, held_out, score (0 to 1) and predicted (1 from the
    threshold), one row per input row.  Missing texts score as empty ones.
    """
    held_out = fold(F.col("doc_id")) == 0
    model = fit(docs, labels.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), quality_score(model, docs["text"]).alias("score")) \
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
