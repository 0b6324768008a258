"""Data-quality reports on loaded tables: repeated rows and filings missing from the index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import tables as tb

DUPLICATE_CHECKED = (tb.FILING_INDEX, tb.FILER_NAMES, "rcpt", "expn", "debt", tb.MEMOS)
ORPHAN_CHECKED = ("rcpt", "expn", "debt", tb.MEMOS)


def duplicate_row_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows (NULL equal to NULL), surplus copies and repeated groups.

    Grouping by every column is combined map-side, so even a row repeated
    across a third of the table is counted without one task holding it.
    """
    parts = []
    for name, df in tables.items():
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        parts.append(per_row.agg(
            F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count_if(F.col("_copies") > 1).alias("groups"),
        ).select(F.lit(name).alias("table_name"), "rows", "distinct_rows",
                 (F.col("rows") - F.col("distinct_rows")).alias("surplus"), "groups"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def orphan_schedule_rows(filings: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and filing id: rows whose filing is absent from the filing index."""
    known = filings.select("filing_id").where(F.col("filing_id").isNotNull()).distinct()
    parts = []
    for name, df in tables.items():
        per_filing = df.where(F.col("filing_id").isNotNull()).groupBy("filing_id").agg(F.count(F.lit(1)).alias("rows"))
        parts.append(per_filing.join(known, "filing_id", "left_anti")
                     .select(F.lit(name).alias("table_name"), "filing_id", "rows"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def duplicate_row_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_row_report(tb.read_tables(spark, data_dir, DUPLICATE_CHECKED))


def orphan_schedule_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orphan_schedule_rows(tb.read_table(spark, data_dir, tb.FILING_INDEX),
                                tb.read_tables(spark, data_dir, ORPHAN_CHECKED))


DUPLICATE_ROW_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, sum(_copies)::BIGINT AS rows, count(*) AS distinct_rows,
       (sum(_copies) - count(*))::BIGINT AS surplus, count(*) FILTER (WHERE _copies > 1) AS groups
FROM (SELECT *, count(*) AS _copies FROM {t} GROUP BY ALL)""" for t in DUPLICATE_CHECKED)

ORPHAN_SCHEDULE_ROWS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, filing_id, count(*) AS rows FROM {t}
WHERE filing_id IS NOT NULL AND filing_id NOT IN (SELECT filing_id FROM filer_filings)
GROUP BY filing_id""" for t in ORPHAN_CHECKED)
