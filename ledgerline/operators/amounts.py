"""Amendment-aware money totals per filing.

Every amendment of a filing stays in the schedule tables.  Within one table
only the filing's latest amendment counts: its greatest non-NULL amend_id,
or every row (NULL amendments included) when that greatest is 0 or NULL.
Tables are judged separately, so receipts and expenses of one filing may
come from different amendments.

The sums are computed in two aggregations: first per (filing, amendment),
which Spark combines map-side so a filing holding a tenth of all rows costs
no more than a small one, then per filing over those few partial rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import tables as tb
from ..functions.money import SUM_TYPE, dollars
from ..functions.ordering import By, first_per_group

def empty_amounts():
    """An empty amount breakdown of the breakdown's map type."""
    return F.create_map().cast(f"map<string,{SUM_TYPE}>")
DEFAULT_TOP_K = 100


def max_amendment(tables: dict[str, DataFrame]) -> DataFrame:
    """Highest amend_id of each filing within each table (NULL when all are NULL)."""
    parts = [df.where(F.col("filing_id").isNotNull())
             .groupBy("filing_id").agg(F.max("amend_id").alias("max_amend_id"))
             .select(F.lit(name).alias("table_name"), "filing_id", "max_amend_id")
             for name, df in tables.items()]
    return _union(parts)


def _per_amendment(df: DataFrame, columns, filing_ids: DataFrame | None) -> DataFrame:
    src = df.where(F.col("filing_id").isNotNull())
    if filing_ids is not None:
        src = src.join(filing_ids.select("filing_id").distinct(), "filing_id", "left_semi")
    return src.groupBy("filing_id", "amend_id").agg(
        F.count(F.lit(1)).alias("_rows"), *[F.sum(c).alias(c) for c in columns])


def money_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Money columns of all schedule tables as long rows (table_name, filing_id, amend_id, item, amount).

    Every row keeps one entry per money column, NULL amounts included, so
    the amendments a table holds for a filing are the same for each item.
    """
    parts = []
    for table, df in tables.items():
        columns = tb.MONEY_COLUMNS.get(table, ())
        if not columns:
            continue
        entries = F.array(*[F.struct(F.lit(f"{table}-{c}").alias("item"),
                                     F.col(c).cast("decimal(12,2)").alias("amount")) for c in columns])
        parts.append(df.where(F.col("filing_id").isNotNull())
                     .select(F.lit(table).alias("table_name"), "filing_id", "amend_id", F.inline(entries)))
    return _union(parts)


def amendment_sums(tables: dict[str, DataFrame], filing_ids: DataFrame | None = None) -> DataFrame:
    """(filing_id, item, amount) over each table's latest amendment.

    ``item`` is ``<table>-<column>`` for every money column of the given
    tables.  NULL and zero sums are dropped.  ``filing_ids`` limits the
    work to those filings with one semi-join before any aggregation.
    """
    rows = money_rows(tables)
    if filing_ids is not None:
        rows = rows.join(filing_ids.select("filing_id").distinct(), "filing_id", "left_semi")
    per_amend = rows.groupBy("table_name", "filing_id", "amend_id", "item").agg(F.sum("amount").alias("amount"))
    per_item = per_amend.groupBy("table_name", "filing_id", "item").agg(
        F.max("amend_id").alias("_mx"), F.sum("amount").alias("_all"),
        F.max_by("amount", "amend_id").alias("_top"))
    latest = F.when(F.coalesce(F.col("_mx"), F.lit(0)) == 0, F.col("_all")).otherwise(F.col("_top"))
    items = per_item.select("filing_id", "item", latest.cast(SUM_TYPE).alias("amount"))
    return items.where(F.col("amount").isNotNull() & (F.col("amount") != 0))


def totals_by_filing(items: DataFrame) -> DataFrame:
    """Fold amendment_sums rows into (filing_id, amounts map, total)."""
    return items.groupBy("filing_id").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("item", "amount")))).alias("amounts"),
        F.sum("amount").cast(SUM_TYPE).alias("total"))


def filing_totals(filings: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per distinct filing of the index: amount breakdown and grand total.

    The total adds receipts, expenses and debts alike; it ranks filings by
    money moved and is not a balance.  Filings without amounts get an empty
    map and 0.
    """
    ids = filings.select("filing_id").where(F.col("filing_id").isNotNull()).distinct()
    per_filing = totals_by_filing(amendment_sums(tables))
    return ids.join(per_filing, "filing_id", "left").select(
        "filing_id",
        F.coalesce("amounts", empty_amounts()).alias("amounts"),
        F.coalesce("total", F.lit(0).cast(SUM_TYPE)).alias("total"))


def money_labels(totals: DataFrame) -> DataFrame:
    """Dollar text of each filing's grand total."""
    return totals.select("filing_id", "total", dollars(F.col("total")).alias("label"))


def top_filings_by_total(filings: DataFrame, totals: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The k filings with the largest total, with filer and form of their first index row.

    ``orderBy().limit(k)`` plans as a per-task top-k merged once, so only
    k rows per task move; the filer and form lookup then touches only the
    k chosen filings.
    """
    top = totals.select("filing_id", "total").orderBy(F.col("total").desc(), F.col("filing_id").asc()).limit(k)
    index_rows = filings.select("filing_id", "filing_sequence", "filer_id", "form_id") \
        .join(top.select("filing_id"), "filing_id", "left_semi")
    first_row = first_per_group(index_rows, ["filing_id"], [By("filing_sequence"), By("filer_id")])
    ranked = top.join(first_row, "filing_id", "left").withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("total").desc(), F.col("filing_id").asc())))
    return ranked.select(F.col("rank").cast("int"), "filing_id", "filer_id", "form_id", "total")


def filer_year_totals(filings: DataFrame, totals: DataFrame) -> DataFrame:
    """Per filer and year: filings (dated by their first filing_date) and their summed totals."""
    dated = filings.where(F.col("filing_date").isNotNull()) \
        .groupBy("filer_id", "filing_id").agg(F.min("filing_date").alias("first_date"))
    joined = dated.join(totals.select("filing_id", "total"), "filing_id", "left")
    return joined.groupBy("filer_id", F.year("first_date").alias("year")).agg(
        F.count(F.lit(1)).alias("filings"),
        F.coalesce(F.sum("total"), F.lit(0)).cast(SUM_TYPE).alias("total"))


def amendment_history(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table, filing, amendment and money item: rows, sum and whether it is the latest."""
    parts = []
    for table, df in tables.items():
        columns = tb.MONEY_COLUMNS.get(table)
        if not columns:
            continue
        per_amend = _per_amendment(df, columns, None)
        mx = F.max("amend_id").over(Window.partitionBy("filing_id"))
        flagged = per_amend.withColumn("_mx", mx).withColumn(
            "is_latest", (F.coalesce(F.col("_mx"), F.lit(0)) == 0)
            | F.coalesce(F.col("amend_id") == F.col("_mx"), F.lit(False)))
        entries = F.array(*[F.struct(F.lit(f"{table}-{c}").alias("item"),
                                     F.col(c).cast(SUM_TYPE).alias("amount")) for c in columns])
        parts.append(flagged.select(F.lit(table).alias("table_name"), "filing_id", "amend_id",
                                    F.inline(entries), F.col("_rows").alias("rows"), "is_latest"))
    return _union(parts).select("table_name", "filing_id", "amend_id", "item", "rows", "amount", "is_latest")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# ---- jobs over a data folder -------------------------------------------------

def _schedules(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return tb.read_tables(spark, data_dir, tb.SCHEDULES)


def max_amendment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return max_amendment(tb.read_tables(spark, data_dir, (*tb.SCHEDULES, tb.MEMOS)))


def amendment_sums_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return amendment_sums(_schedules(spark, data_dir))


def filing_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return filing_totals(tb.read_table(spark, data_dir, tb.FILING_INDEX), _schedules(spark, data_dir))


def money_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return money_labels(filing_totals_job(spark, data_dir))


def top_filings_by_total_job(spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    filings = tb.read_table(spark, data_dir, tb.FILING_INDEX)
    return top_filings_by_total(filings, filing_totals(filings, _schedules(spark, data_dir)), k)


def filer_year_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    filings = tb.read_table(spark, data_dir, tb.FILING_INDEX)
    return filer_year_totals(filings, filing_totals(filings, _schedules(spark, data_dir)))


def amendment_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return amendment_history(_schedules(spark, data_dir))


# ---- the same results stated as SQL (DuckDB), checked by the tests ----------

_LATEST_ITEMS_SQL = """
WITH items AS (
  SELECT 'rcpt-amount' AS item, filing_id, amend_id, amount AS v FROM rcpt
  UNION ALL SELECT 'expn-amount', filing_id, amend_id, amount FROM expn
  UNION ALL SELECT 'debt-amt_incur', filing_id, amend_id, amt_incur FROM debt
  UNION ALL SELECT 'debt-amt_paid', filing_id, amend_id, amt_paid FROM debt
), mx AS (
  SELECT split_part(item, '-', 1) AS tbl, filing_id, max(amend_id) AS mx FROM items GROUP BY 1, 2
), latest AS (
  SELECT i.filing_id, i.item, CAST(sum(i.v) AS DECIMAL(22,2)) AS amount
  FROM items i JOIN mx m ON m.tbl = split_part(i.item, '-', 1) AND m.filing_id = i.filing_id
  WHERE coalesce(m.mx, 0) = 0 OR i.amend_id = m.mx
  GROUP BY 1, 2
)
"""

AMENDMENT_SUMS_SQL = _LATEST_ITEMS_SQL + """
SELECT filing_id, item, amount FROM latest WHERE amount IS NOT NULL AND amount <> 0
"""

FILING_TOTALS_SQL = _LATEST_ITEMS_SQL + """
, agg AS (
  SELECT filing_id, map(list(item ORDER BY item), list(amount ORDER BY item)) AS amounts,
         CAST(sum(amount) AS DECIMAL(22,2)) AS total
  FROM latest WHERE amount IS NOT NULL AND amount <> 0 GROUP BY 1
)
SELECT f.filing_id, coalesce(a.amounts, MAP {}) AS amounts, coalesce(a.total, 0)::DECIMAL(22,2) AS total
FROM (SELECT DISTINCT filing_id FROM filer_filings) f LEFT JOIN agg a USING (filing_id)
"""

MAX_AMENDMENT_SQL = """
SELECT 'rcpt' AS table_name, filing_id, max(amend_id) AS max_amend_id FROM rcpt GROUP BY filing_id
UNION ALL SELECT 'expn', filing_id, max(amend_id) FROM expn GROUP BY filing_id
UNION ALL SELECT 'debt', filing_id, max(amend_id) FROM debt GROUP BY filing_id
UNION ALL SELECT 'text_memo', filing_id, max(amend_id) FROM text_memo GROUP BY filing_id
"""

_TOTALS_SQL = _LATEST_ITEMS_SQL + """
, tot AS (
  SELECT f.filing_id, coalesce(CAST(sum(l.amount) AS DECIMAL(22,2)), 0) AS total
  FROM (SELECT DISTINCT filing_id FROM filer_filings) f
  LEFT JOIN latest l ON l.filing_id = f.filing_id AND l.amount IS NOT NULL AND l.amount <> 0
  GROUP BY 1
)
"""

MONEY_LABELS_SQL = _TOTALS_SQL + """
SELECT filing_id, total, '$' || format('{:,.2f}', total::DOUBLE) AS label FROM tot
"""

TOP_FILINGS_BY_TOTAL_SQL = _TOTALS_SQL + f"""
, top AS (
  SELECT filing_id, total, row_number() OVER (ORDER BY total DESC, filing_id) AS rank FROM tot
), first_row AS (
  SELECT filing_id, filer_id, form_id, row_number() OVER (
    PARTITION BY filing_id ORDER BY filing_sequence NULLS LAST, filer_id NULLS LAST,
    form_id NULLS FIRST) AS rn
  FROM filer_filings
)
SELECT CAST(t.rank AS INTEGER) AS rank, t.filing_id, r.filer_id, r.form_id, t.total
FROM top t LEFT JOIN first_row r ON r.filing_id = t.filing_id AND r.rn = 1
WHERE t.rank <= {DEFAULT_TOP_K}
"""

FILER_YEAR_TOTALS_SQL = _TOTALS_SQL + """
, dated AS (
  SELECT filer_id, filing_id, min(filing_date) AS d FROM filer_filings
  WHERE filing_date IS NOT NULL GROUP BY 1, 2
)
SELECT d.filer_id, CAST(year(d.d) AS INTEGER) AS year, count(*) AS filings,
       CAST(coalesce(sum(t.total), 0) AS DECIMAL(22,2)) AS total
FROM dated d LEFT JOIN tot t USING (filing_id)
GROUP BY 1, 2
"""

AMENDMENT_HISTORY_SQL = """
WITH items AS (
  SELECT 'rcpt' AS table_name, 'rcpt-amount' AS item, filing_id, amend_id, amount AS v FROM rcpt
  UNION ALL SELECT 'expn', 'expn-amount', filing_id, amend_id, amount FROM expn
  UNION ALL SELECT 'debt', 'debt-amt_incur', filing_id, amend_id, amt_incur FROM debt
  UNION ALL SELECT 'debt', 'debt-amt_paid', filing_id, amend_id, amt_paid FROM debt
), g AS (
  SELECT table_name, filing_id, amend_id, item, count(*) AS rows,
         CAST(sum(v) AS DECIMAL(22,2)) AS amount
  FROM items GROUP BY 1, 2, 3, 4
), mx AS (
  SELECT table_name, filing_id, max(amend_id) AS mx FROM items GROUP BY 1, 2
)
SELECT g.table_name, g.filing_id, g.amend_id, g.item, g.rows, g.amount,
       (coalesce(m.mx, 0) = 0 OR coalesce(g.amend_id = m.mx, false)) AS is_latest
FROM g JOIN mx m USING (table_name, filing_id)
"""
