"""Jobs over one night's whole raw export: the filing report, a check of its references, lobbying spending.

Each takes the lines of all snapshots and works on the newest one's files.
The reports read the tables that the load has just written, so they show
what the night's files hold and nothing from an earlier load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import tables as tb
from ..functions.dates import snapshot_folder
from ..functions.money import SUM_TYPE
from ..functions.text import display_name
from ..operators.contributors import latest_rows
from ..operators.filings import REPORT_FROM, REPORT_TO, filing_report
from ..session import cut_lineage, run_dir
from ..sources.export import target_of
from .load import classified_lines, complete_registry, load_export, typed_rows

NIGHT_LINES = "night_lines"

# Columns that the reports need, for nights whose export lacks one of these tables.
REPORT_TABLES = {
    tb.FILING_INDEX: "filer_id string, filing_id int, period_id int, form_id string, filing_sequence int, "
                     "filing_date date, rpt_start date, rpt_end date",
    tb.FILER_NAMES: "filer_id string, filer_type string, status string, effect_dt date, naml string, namf string, "
                    "namt string, nams string",
    tb.PERIODS: "period_id int, start_date date, period_desc string",
    tb.EXPENSES: "filing_id int, amend_id int, amount decimal(12,2)",
    tb.LOBBYING: "filing_id int, amend_id int, emplr_namt string, emplr_namf string, emplr_naml string, "
                 "emplr_nams string, fees_amt decimal(12,2), reimb_amt decimal(12,2), advan_amt decimal(12,2)",
}
# Referring column: the table and column in which its values must occur.
REFERENCES = {"filing_id": (tb.FILING_INDEX, "filing_id"), "filer_id": (tb.FILER_NAMES, "filer_id"),
              "memo_refno": (tb.MEMOS, "ref_no")}


def newest_snapshot(lines: DataFrame) -> DataFrame:
    """Lines of the newest snapshot's files."""
    newest = lines.select(F.max(snapshot_folder(F.col("path")))).scalar()
    return lines.where(snapshot_folder(F.col("path")) == newest)


def _load(lines: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    load_export(newest_snapshot(lines), out_dir)
    folder = f"{out_dir}/tables"
    names = [name for name in tb.table_names(lines.sparkSession, folder) if name != tb.REJECTS]
    return tb.read_tables(lines.sparkSession, folder, names)


def _no_rows(spark: SparkSession, table: str) -> DataFrame:
    return spark.createDataFrame([], REPORT_TABLES[table])


def export_filing_report(lines: DataFrame, forms: DataFrame, out_dir: str, date_from=REPORT_FROM,
                         date_to=REPORT_TO) -> DataFrame:
    """Load the newest snapshot into ``out_dir`` and report its filings with the money of every money table."""
    loaded = _load(lines, out_dir)
    spark = lines.sparkSession
    filings, names, periods = (loaded[t] if t in loaded else _no_rows(spark, t)
                               for t in (tb.FILING_INDEX, tb.FILER_NAMES, tb.PERIODS))
    money = {t: loaded[t] for t in tb.MONEY_COLUMNS if t in loaded} or {tb.EXPENSES: _no_rows(spark, tb.EXPENSES)}
    return filing_report(filings.withColumn("filing_id", F.col("filing_id").cast("bigint")), names, periods, forms,
                         money, date_from, date_to)


def dangling_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and referring column: rows with a value, those whose value leads nowhere, and distinct such values.

    Every table is read once and its values are counted before they move, so
    a value on many rows costs one row in the join.
    """
    spark = next(iter(tables.values())).sparkSession
    checks, counted = [], []
    for table, df in tables.items():
        columns = [c for c, target in REFERENCES.items() if c in df.columns and target != (table, c)]
        if table == tb.MEMOS:
            columns.append("ref_no")
        if columns:
            checks += [(table, c) for c in columns]
            cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                              for c in columns])
            counted.append(df.select(F.lit(table).alias("table_name"), F.inline(cells)))
    values = cut_lineage(_union(counted).where(F.col("value").isNotNull())
                         .groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    known = [values.where(F.col("column_name") == "memo_refno").select(F.lit("ref_no").alias("column_name"), "value")]
    known += [tables[table].select(F.lit(c).alias("column_name"), F.col(key).cast("string").alias("value"))
              for c, (table, key) in REFERENCES.items() if table in tables]
    found = _union(known).distinct().withColumn("found", F.lit(True))
    lost = F.col("found").isNull()
    sums = values.join(found, ["column_name", "value"], "left").groupBy("table_name", "column_name").agg(
        F.sum("n").alias("rows"), F.sum(F.when(lost, F.col("n")).otherwise(0)).alias("dangling"),
        F.count_if(lost).alias("dangling_values"))
    listed = spark.createDataFrame(checks, "table_name string, column_name string")
    return listed.join(sums, ["table_name", "column_name"], "left").na.fill(0)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def lobbying_spending(payments: DataFrame, filings: DataFrame) -> DataFrame:
    """What each employer paid lobbying firms per year, from the latest amendment of each filing.

    Payments are summed per employer and filing before they meet the filing's
    year and firms.
    """
    employer = F.upper(display_name("emplr_namt", "emplr_namf", "emplr_naml", "emplr_nams"))
    money = {"fees": "fees_amt", "reimbursed": "reimb_amt", "advanced": "advan_amt"}
    paid = latest_rows(payments).withColumn("employer", employer).where(F.col("employer") != "")
    per_filing = paid.groupBy("employer", "filing_id").agg(
        F.count(F.lit(1)).alias("payments"),
        *[F.sum(F.coalesce(F.col(c), F.lit(0))).alias(name) for name, c in money.items()])
    years = filings.groupBy("filing_id").agg(F.year(F.min("filing_date")).alias("year"))
    dated = per_filing.join(years, "filing_id", "left")
    firms = (dated.select("employer", "year", "filing_id")
             .join(filings.select("filing_id", "filer_id").distinct(), "filing_id")
             .groupBy("employer", "year").agg(F.countDistinct("filer_id").alias("firms")))
    sums = dated.groupBy("employer", "year").agg(
        F.sum("payments").alias("payments"), *[F.sum(name).cast(SUM_TYPE).alias(name) for name in money])
    joined = sums.alias("s").join(firms.alias("f"), (F.col("s.employer") == F.col("f.employer"))
                                  & F.col("s.year").eqNullSafe(F.col("f.year")), "left")
    return joined.select("s.employer", "s.year", "payments", F.coalesce("firms", F.lit(0)).alias("firms"), *money,
                         (F.col("fees") + F.col("reimbursed") + F.col("advanced")).cast(SUM_TYPE).alias("amount"))


# ---- jobs over a data folder -------------------------------------------------

def export_filing_report_job(spark: SparkSession, data_dir: str, date_from=REPORT_FROM, date_to=REPORT_TO) -> DataFrame:
    return export_filing_report(tb.read_table(spark, data_dir, NIGHT_LINES), tb.read_table(spark, data_dir, tb.FORM_NAMES),
                                run_dir(spark, "night"), date_from, date_to)


def export_link_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dangling_references(_load(tb.read_table(spark, data_dir, NIGHT_LINES), run_dir(spark, "night")))


def export_lobbying_spending(lines: DataFrame) -> DataFrame:
    """``lobbying_spending`` of the newest snapshot; only the files of payments and of the filing index are typed."""
    needed = newest_snapshot(lines).where(target_of(F.col("path")).isin(tb.LOBBYING, tb.FILING_INDEX))
    classified = classified_lines(needed)
    registry = complete_registry(classified)
    payments = typed_rows(classified, tb.LOBBYING, registry) if tb.LOBBYING in registry \
        else _no_rows(lines.sparkSession, tb.LOBBYING)
    return lobbying_spending(payments, typed_rows(classified, tb.FILING_INDEX, registry))


def lobbying_spending_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_lobbying_spending(tb.read_table(spark, data_dir, NIGHT_LINES))
