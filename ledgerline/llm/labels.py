"""Labelled rows and the split that keeps some of them out of training."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int = 5) -> Column:
    """A number below ``folds`` that depends only on the document id; NULL for a missing id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds
