"""Top-1 per group and consecutive numbering that hold up under skew."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import cut_lineage


@dataclass(frozen=True)
class By:
    """One sort key: a column, its direction and where NULLs go."""

    column: str
    descending: bool = False
    nulls_last: bool = True


def _key_fields(df: DataFrame, order: list[By]) -> list[Column]:
    fields = []
    for i, spec in enumerate(order):
        col = F.col(spec.column)
        dtype = df.schema[spec.column].dataType
        null_flag = col.isNull() if spec.nulls_last else col.isNotNull()
        fields.append(null_flag.alias(f"_n{i}"))
        if spec.descending:
            if isinstance(dtype, T.DateType):
                value = -F.unix_date(col)
            elif isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
                value = -F.unix_micros(col.cast("timestamp"))
            elif isinstance(dtype, T.NumericType):
                value = -col
            else:
                raise TypeError(f"descending order on {dtype} is not supported: {spec.column}")
        else:
            value = col
        fields.append(value.alias(f"_v{i}"))
    return fields


def first_per_group(df: DataFrame, keys: list[str], order: list[By]) -> DataFrame:
    """The first row of each key group in the given order, as one aggregation.

    The choice is ``min(struct(sort keys, row))``, which Spark aggregates
    partially on the map side, so a key holding a third of all rows is
    reduced in every task before the shuffle instead of being sorted in one
    task as a window would.  Whole rows break remaining ties, so identical
    candidates give identical output.  Columns must be orderable (no maps).
    """
    payload = [c for c in df.columns if c not in keys]
    packed = F.struct(*_key_fields(df, order), F.struct(*[F.col(c) for c in payload]).alias("_row"))
    best = df.groupBy(*keys).agg(F.min(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best._row.{c}").alias(c) for c in payload])


def number_rows(df: DataFrame, order: list[str], name: str = "record") -> DataFrame:
    """Number rows 1..n in ascending order of ``order`` (NULLs last), distributed.

    A range-partitioned sort orders the rows across tasks; each task numbers
    its rows in order, and a running total of the (few) per-partition counts
    shifts every partition.  Equal rows are split across partitions by a
    salt so one repeated row cannot land in a single task.  The sorted rows
    are checkpointed so the counts and the numbers come from one run.
    """
    salted = df.withColumn("_salt", F.monotonically_increasing_id())
    sort_cols = [F.col(c).asc_nulls_last() for c in order] + [F.col("_salt")]
    tagged = (salted.sort(*sort_cols)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()))
    tagged = cut_lineage(tagged)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    offsets = counts.withColumn(
        "_before", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0)))
    numbered = tagged.join(F.broadcast(offsets.select("_pid", "_first", "_before")), "_pid")
    return numbered.withColumn(name, (F.col("_pos") - F.col("_first") + F.col("_before") + 1).cast("int")) \
        .drop("_salt", "_pid", "_pos", "_first", "_before")
