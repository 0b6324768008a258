"""Lay loaded tables out for lookups by filing, amendment, filer, form and date.

Rows are ordered along a space-filling curve over all lookup columns a table
has, so each file covers a narrow range of every one of them.  Parquet's
min/max statistics then let a filter on any lookup column skip most files and
row groups, not only a filter on the first sort column; bloom filters on the
id columns answer point lookups inside the rest.  Rows are moved, never
changed: the copy holds the same multiset of rows.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import tables as tb
from ..session import run_dir
from ..sources.releases import new_release, publish

# Lookup columns, and those that number rows within a filing and order the rows of a file.
LOOKUP_KEYS = ("filing_id", "filer_id", "form_id", "form_type", "rec_type", "filing_date")
ROW_KEYS = ("filing_id", "amend_id", "line_item")
BLOOM_KEYS = ("filing_id", "filer_id")
LAID_OUT = (tb.FILING_INDEX, tb.FILER_NAMES, "rcpt", "expn", "debt", tb.MEMOS)

# Rows of a file as the task that writes it sorts them in memory; Parquet stores them in about an eighth of that.
FILE_BYTES = 512 << 20

# Memory of a value beside its text: its place in the row, and padding.
VALUE_BYTES = 16

# Rows read to find the ranges of each column, and bits that tell a column's ranges apart.
SAMPLE_ROWS = 20_000
RANGE_BITS = 7


def file_count(rows: int, row_bytes: float) -> int:
    """Files that a table of so many rows is written to."""
    return max(1, math.ceil(rows * row_bytes / FILE_BYTES))


def column_ranges(sample: list[tuple]) -> list[list]:
    """Per column: ascending, distinct lower bounds of ranges that hold about equally many of the sampled rows."""
    ranges, parts = [], 2**RANGE_BITS - 2
    for values in zip(*sample):
        known = sorted(v for v in values if v is not None)
        ranges.append(sorted({known[len(known) * i // parts] for i in range(parts)}) if known else [])
    return ranges


def _rank(value: Column, bounds: list, dtype: str) -> Column:
    """Number of bounds not above the value, by binary search; NULLs come last."""
    if not bounds:
        return F.lit(0)
    edges = F.array(*[F.lit(b) for b in bounds]).cast(f"array<{dtype}>")
    steps = F.array(*[F.lit(2**i) for i in reversed(range(len(bounds).bit_length()))])
    found = F.aggregate(steps, F.lit(0), lambda low, step: F.when(F.get(edges, low + step - 1) <= value, low + step)
                        .otherwise(low))
    return F.when(value.isNull(), F.lit(len(bounds) + 1)).otherwise(found)


def hilbert_positions(ranks: np.ndarray, bits: int = RANGE_BITS) -> np.ndarray:
    """Place of each column of ``ranks`` (one row per dimension) on a Hilbert curve.

    Points that follow each other on the curve are neighbours in space, so
    any stretch of it, such as a file, spans a small range in every dimension.
    """
    x, bit = ranks.astype(np.int64), 1 << (bits - 1)
    while bit > 1:
        low = bit - 1
        for i in range(len(x)):
            turned = (x[i] & bit) != 0
            swapped = np.where(turned, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(turned, low, swapped)
            x[i] ^= swapped
        bit >>= 1
    x = np.bitwise_xor.accumulate(x)
    flips = np.zeros_like(x[0])
    for b in range(1, bits):
        flips ^= np.where(x[-1] >> b & 1, (1 << b) - 1, 0)
    x ^= flips
    place = np.zeros_like(x[0])
    for b in reversed(range(bits)):
        for row in x:
            place = place << 1 | row >> b & 1
    return place


def _place(df: DataFrame, keys: list[str], ranges: list[list]) -> Column:
    """Place of each row on a Hilbert curve through the ranks of its lookup columns."""

    @F.pandas_udf("long")
    def place(*ranks: pd.Series) -> pd.Series:
        return pd.Series(hilbert_positions(np.array([r.to_numpy() for r in ranks])))

    # Ranks of columns with few ranges are stretched, so that their first bit halves the curve like any other.
    ranks = [_rank(F.col(k), bounds, df.schema[k].dataType.simpleString()) * 2**(RANGE_BITS - (len(bounds) + 1).bit_length())
             for k, bounds in zip(keys, ranges)]
    return place(*ranks) if ranks else F.lit(0)


def cluster_by_keys(df: DataFrame, path: str, partitions: int | None = None) -> DataFrame:
    """Write ``df`` to ``path`` clustered on its lookup columns; return the written table.

    The number of files follows from the table's size unless it is given.
    Column ranges come from a sample of SAMPLE_ROWS rows; they decide where
    rows lie, never which rows are kept.  A hash of the whole row is the last
    sort key, so equal keys, such as one filing with a tenth of the table,
    still spread over many files.
    """
    spark = df.sparkSession
    keys = [k for k in LOOKUP_KEYS if k in df.columns]
    rows = df.count()
    text = F.octet_length(F.concat_ws("", *[F.col(c).cast("string") for c in df.columns]))
    sample = df.select(*keys, text.alias("_bytes")).sample(min(1.0, SAMPLE_ROWS / max(1, rows)), 1).collect()
    row_bytes = sum(r["_bytes"] for r in sample) / max(1, len(sample)) + VALUE_BYTES * len(df.columns)
    ranges = column_ranges([tuple(r)[:-1] for r in sample]) or [[] for _ in keys]
    placed = df.withColumns({"_place": _place(df, keys, ranges), "_spread": F.xxhash64(*[F.col(c) for c in df.columns])})
    ordered = placed.repartitionByRange(partitions or file_count(rows, row_bytes), "_place", "_spread") \
        .sortWithinPartitions("_place", *[k for k in ROW_KEYS if k in df.columns], "_spread").select(*df.columns)
    writer = ordered.write.mode("overwrite")
    for k in BLOOM_KEYS:
        if k in df.columns:
            writer = writer.option(f"parquet.bloom.filter.enabled#{k}", "true")
    writer.parquet(path)
    return spark.read.parquet(path)


def cluster_tables(tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Lay out every table and replace those of the data folder ``out_dir`` together; row counts before and after."""
    spark, release = next(iter(tables.values())).sparkSession, new_release(out_dir)

    def one(name):
        df = tables[name]
        return name, df.count(), cluster_by_keys(df, tb.table_path(release, name)).count()

    # Tables are independent: their rewrites run as concurrent jobs.
    with ThreadPoolExecutor(max_workers=max(1, min(8, len(tables)))) as pool:
        rows = list(pool.map(one, list(tables)))
    publish(spark, out_dir, release, tables)
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint")


def cluster_by_keys_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return cluster_tables(tb.read_tables(spark, data_dir, LAID_OUT), out_dir or run_dir(spark, "clustered"))


CLUSTER_BY_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_before, count(*) AS rows_after FROM {t}" for t in LAID_OUT)
