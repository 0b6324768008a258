"""Memo references: which memo texts are cited, which are orphans, and what they say."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import tables as tb
from ..session import cut_lineage, run_dir

# What a schedule row and its memo have in common.
MEMO_KEY = ["filing_id", "_amend", "_no_amend", "memo_refno"]

# Pairs of a citing row and a memo that one task puts together.
TASK_PAIRS = 5_000_000


def distinct_memo_refs(citing: dict[str, DataFrame], ignore_case: bool = False) -> DataFrame:
    """Distinct non-NULL memo_refno values over the citing tables.

    Values compare exactly; with ``ignore_case`` values equal after
    lower-casing are one and come back lower-cased.
    """
    parts = [df.select(F.col("memo_refno").alias("ref_no")) for df in citing.values()]
    refs = parts[0]
    for part in parts[1:]:
        refs = refs.unionByName(part)
    refs = refs.where(F.col("ref_no").isNotNull())
    if ignore_case:
        refs = refs.select(F.lower("ref_no").alias("ref_no"))
    return refs.distinct()


def orphan_memos(memos: DataFrame, citing: dict[str, DataFrame], ignore_case: bool = False) -> DataFrame:
    """Memo rows whose non-NULL ref_no no citing row uses, over all filings."""
    refs = distinct_memo_refs(citing, ignore_case)
    cited = memos.where(F.col("ref_no").isNotNull())
    key = F.lower("ref_no") if ignore_case else F.col("ref_no")
    keyed = cited.withColumn("_ref", key)
    orphans = keyed.join(refs.withColumnRenamed("ref_no", "_ref"), "_ref", "left_anti").drop("_ref")
    return orphans.select(*memos.columns)


def memo_ref_check(memos: DataFrame, citing: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """One row (missing, target) and the distinct references it counted.

    missing counts memo rows no schedule cites; target counts distinct
    references.  Both counts are scalar subqueries of one single-row plan.
    """
    refs = distinct_memo_refs(citing)
    missing = orphan_memos(memos, citing).select(F.count(F.lit(1))).scalar()
    target = refs.select(F.count(F.lit(1))).scalar()
    spark = memos.sparkSession
    return spark.range(1).select(missing.alias("missing"), target.alias("target")), refs


def _keyed(rows: DataFrame, ref: str, *columns) -> DataFrame:
    """``columns`` of rows that have a reference, with what a memo is cited by (amend_id NULL equals NULL) and a number."""
    return rows.where(F.col(ref).isNotNull()).select(
        "filing_id", F.coalesce("amend_id", F.lit(0)).alias("_amend"), F.col("amend_id").isNull().alias("_no_amend"),
        F.col(ref).alias("memo_refno"), *columns, F.monotonically_increasing_id().alias("_number"))


def _dealt(rows: DataFrame, parts: DataFrame, own: str, other: str) -> DataFrame:
    """Rows dealt to the ``own`` parts of their reference, with a copy for each of its ``other`` parts."""
    number = F.coalesce("_parts", F.lit(1).cast("long"))
    return rows.join(parts, MEMO_KEY, "left").withColumn(own, F.pmod("_number", number)) \
        .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), number - 1)))


def memo_text_for_filing(citing: dict[str, DataFrame], memos: DataFrame, filing_ids: DataFrame,
                         task_pairs: int = TASK_PAIRS) -> DataFrame:
    """Citing rows of the given filings joined to the memo texts they point to.

    A memo matches on filing_id, amend_id (NULL equal to NULL) and ref_no.
    The result has a row for each matching pair, which can be far more than
    the rows read.  The pairs are therefore counted first, and their number
    sets the number of tasks.  Where one reference has over ``task_pairs``
    pairs, its citing rows and its memos are both dealt to several parts, and
    each two parts meet in a task of their own.
    """
    cited = None
    for name, df in citing.items():
        rows = _keyed(df, "memo_refno", F.lit(name).alias("table_name"), "amend_id", "tran_id")
        cited = rows if cited is None else cited.unionByName(rows)
    cited = cited.join(filing_ids.select("filing_id").distinct(), "filing_id", "left_semi")
    texts = _keyed(memos, "ref_no", "text4000")
    pairs = cut_lineage(cited.groupBy(*MEMO_KEY).agg(F.count(F.lit(1)).alias("rows"))
                        .join(texts.groupBy(*MEMO_KEY).agg(F.count(F.lit(1)).alias("memos")), MEMO_KEY)
                        .select(*MEMO_KEY, (F.col("rows") * F.col("memos")).alias("pairs")))
    total = pairs.agg(F.sum("pairs")).first()[0] or 0
    tasks = max(int(memos.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // task_pairs))
    parts = pairs.where(F.col("pairs") > task_pairs) \
        .select(*MEMO_KEY, F.ceil(F.sqrt(F.col("pairs") / task_pairs)).alias("_parts"))
    key = [*MEMO_KEY, "_citing_part", "_memo_part"]
    return _dealt(cited, parts, "_citing_part", "_memo_part").repartition(tasks, *key) \
        .join(_dealt(texts, parts, "_memo_part", "_citing_part").repartition(tasks, *key), key) \
        .select("table_name", "filing_id", "amend_id", "tran_id", "memo_refno", "text4000")


# ---- jobs over a data folder -------------------------------------------------

def _citing(spark, data_dir):
    return tb.read_tables(spark, data_dir, tb.MEMO_CITING)


def distinct_memo_refs_job(spark: SparkSession, data_dir: str, ignore_case: bool = False) -> DataFrame:
    return distinct_memo_refs(_citing(spark, data_dir), ignore_case)


def orphan_memos_job(spark: SparkSession, data_dir: str, ignore_case: bool = False) -> DataFrame:
    return orphan_memos(tb.read_table(spark, data_dir, tb.MEMOS), _citing(spark, data_dir), ignore_case)


def memo_ref_check_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count orphan memos and cited references; write the references as a table."""
    check, refs = memo_ref_check(tb.read_table(spark, data_dir, tb.MEMOS), _citing(spark, data_dir))
    target = out_dir or run_dir(spark, "memo_ref_nos")
    refs.write.mode("overwrite").parquet(target)
    return check


def memo_text_for_filing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Memo texts of every indexed filing (the filing set is the whole index)."""
    filings = tb.read_table(spark, data_dir, tb.FILING_INDEX)
    return memo_text_for_filing(_citing(spark, data_dir), tb.read_table(spark, data_dir, tb.MEMOS), filings)


# ---- the same results stated as SQL (DuckDB), checked by the tests ----------

_REFS = """(SELECT memo_refno AS ref_no FROM rcpt UNION SELECT memo_refno FROM expn
            UNION SELECT memo_refno FROM debt)"""

DISTINCT_MEMO_REFS_SQL = f"SELECT DISTINCT ref_no FROM {_REFS} WHERE ref_no IS NOT NULL"

ORPHAN_MEMOS_SQL = f"""
SELECT * FROM text_memo WHERE ref_no IS NOT NULL
AND ref_no NOT IN (SELECT ref_no FROM {_REFS} WHERE ref_no IS NOT NULL)
"""

MEMO_REF_CHECK_SQL = f"""
SELECT (SELECT count(*) FROM ({ORPHAN_MEMOS_SQL})) AS missing,
       (SELECT count(*) FROM ({DISTINCT_MEMO_REFS_SQL})) AS target
"""

MEMO_TEXT_FOR_FILING_SQL = """
WITH ids AS (SELECT DISTINCT filing_id FROM filer_filings),
c AS (
  SELECT 'rcpt' AS table_name, filing_id, amend_id, tran_id, memo_refno FROM rcpt
  UNION ALL SELECT 'expn', filing_id, amend_id, tran_id, memo_refno FROM expn
  UNION ALL SELECT 'debt', filing_id, amend_id, tran_id, memo_refno FROM debt
)
SELECT c.table_name, c.filing_id, c.amend_id, c.tran_id, c.memo_refno, m.text4000
FROM c JOIN text_memo m ON m.filing_id = c.filing_id AND m.amend_id IS NOT DISTINCT FROM c.amend_id
  AND m.ref_no = c.memo_refno
WHERE c.memo_refno IS NOT NULL AND c.filing_id IN (SELECT filing_id FROM ids)
"""
