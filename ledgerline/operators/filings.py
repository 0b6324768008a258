"""Filing-index reports: filtering, enrichment, one filing per filer, the filing report.

Period and form lookups are fixed-size reference tables (a few dozen rows),
so they are broadcast; the filer-name join is a shuffle join on filer_id that
AQE splits when one filer holds many rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import tables as tb
from ..functions.dates import coverage_label, quarter_label
from ..functions.ordering import By, first_per_group
from ..functions.text import display_name
from .amounts import SUM_TYPE, empty_amounts, amendment_sums, totals_by_filing

# Default report range: the years the export covers.
REPORT_FROM = "2015-01-01"
REPORT_TO = "2022-12-31"
# Form used by the single-form report job.
REPORT_FORM = "F460"
# Page of the browsable report served by default.
BROWSE_SEARCH = "a"
BROWSE_OFFSET = 20
BROWSE_LIMIT = 50

NAME_COLUMNS = ["effect_dt", "naml", "namf", "namt", "nams", "filer_type", "status"]


def _date(value) -> Column:
    return F.to_date(F.lit(value)) if isinstance(value, str) else F.lit(value)


def filter_filings(filings: DataFrame, date_from, date_to=None, form: str | None = None) -> DataFrame:
    """Index rows filed on ``date_from`` (or within [date_from, date_to]), optionally of one form."""
    if date_to is None:
        cond = F.col("filing_date") == _date(date_from)
    else:
        cond = F.col("filing_date").between(_date(date_from), _date(date_to))
    if form is not None:
        cond = cond & (F.col("form_id") == F.lit(form))
    return filings.where(cond)


def _periods(periods: DataFrame) -> DataFrame:
    return periods.select("period_id", "start_date", "period_desc")


def _forms(forms: DataFrame) -> DataFrame:
    return forms.select(F.col("form_type").alias("form_id"), "form_name")


def enrich_filings(filings: DataFrame, names: DataFrame, periods: DataFrame, forms: DataFrame,
                   date_from, date_to, form: str | None = None) -> DataFrame:
    """Filings in range joined to every name version of their filer, their period and form name.

    With a form the form-name join is inner, so a form missing from the
    lookup yields nothing.
    """
    chosen = filter_filings(filings, date_from, date_to, form)
    joined = (chosen.join(names.select("filer_id", *NAME_COLUMNS), "filer_id", "left")
              .join(_periods(periods), "period_id", "left")
              .join(_forms(forms), "form_id", "inner" if form is not None else "left"))
    return joined.select("filer_id", "filing_id", "filing_sequence", "period_id", "form_id", "filing_date",
                         "rpt_start", "rpt_end", "effect_dt", "naml", "namf", "namt", "nams", "filer_type",
                         "status", "start_date", "period_desc", "form_name")


# Order of filings and of name versions when one row per filer is kept.
FILING_ORDER = [By("filing_id"), By("filing_sequence")]
NAME_ORDER = [By("effect_dt", descending=True), By("naml"), By("namf")]


def _latest_pairs(filings: DataFrame, names: DataFrame, filing_cols: list[str]) -> DataFrame:
    """One (filing, newest name) pair per filer.

    Ranking every filing-name pair by (newest effect_dt, lowest filing_id,
    filing_sequence, naml, namf) picks the best filing and the best name
    independently, so each side is reduced per filer first and the two
    one-row-per-filer results are joined; the filings x versions product is
    never built.
    """
    best_filing = first_per_group(filings.select("filer_id", *filing_cols), ["filer_id"], FILING_ORDER)
    return best_filing.join(_best_names(names), "filer_id", "left")


def _best_names(names: DataFrame) -> DataFrame:
    return first_per_group(names.select("filer_id", *NAME_COLUMNS), ["filer_id"], NAME_ORDER)


def latest_per_filer(filings: DataFrame, names: DataFrame, date_from, date_to) -> DataFrame:
    """One joined filing-and-name row per filer with filings in range: the newest name version."""
    chosen = filter_filings(filings, date_from, date_to)
    pairs = _latest_pairs(chosen, names, ["filing_id", "filing_sequence", "form_id", "filing_date"])
    return pairs.select("filer_id", "filing_id", "filing_sequence", "form_id", "filing_date", "effect_dt",
                        "naml", "namf", "namt", "nams", "filer_type")


def filing_report(filings: DataFrame, names: DataFrame, periods: DataFrame, forms: DataFrame,
                  schedules: dict[str, DataFrame], date_from, date_to, form: str | None = None) -> DataFrame:
    """Per filer with filings in range: chosen filing, name, type, period, form and money.

    The money columns are each schedule table's latest-amendment sums for
    the chosen filing only: the schedules are semi-joined to the chosen
    filing ids before they are aggregated.
    """
    chosen = filter_filings(filings, date_from, date_to, form)
    if form is not None:
        chosen = chosen.join(_forms(forms).select("form_id"), "form_id", "left_semi")
    best_filing = first_per_group(
        chosen.select("filer_id", "filing_id", "filing_sequence", "form_id", "filing_date", "period_id",
                      "rpt_start", "rpt_end"), ["filer_id"], FILING_ORDER)
    pairs = best_filing.join(_best_names(names), "filer_id", "left")
    per_filing = totals_by_filing(amendment_sums(schedules, best_filing.select("filing_id")))
    report = (pairs.join(_periods(periods), "period_id", "left")
              .join(_forms(forms), "form_id", "left")
              .join(per_filing, "filing_id", "left"))
    return report.select(
        "filer_id", "filing_id", "filing_sequence", "form_id", "form_name", "filing_date", "rpt_start",
        "rpt_end", F.concat_ws(" ", "namt", "namf", "naml", "nams").alias("name"), "filer_type",
        quarter_label(F.col("start_date"), F.col("period_desc")).alias("period"),
        F.coalesce("amounts", empty_amounts()).alias("amounts"),
        F.coalesce("total", F.lit(0).cast(SUM_TYPE)).alias("total"))


# Default browse view of the filing report: biggest money first, columns searched, columns shown.
BROWSE_ORDER = (("total", True), ("filer_id", False))
BROWSE_SEARCHED = ("name", "form_id", "form_name", "filer_type", "period")
BROWSE_SHOWN = ("filer_id", "filing_id", "name", "form_id", "total")


def browse_results(report: DataFrame, search: str = "", offset: int = 0, limit: int = 50,
                   order=BROWSE_ORDER, searched=BROWSE_SEARCHED, shown=BROWSE_SHOWN) -> DataFrame:
    """Search, sort and page any report.

    Keeps rows where one of the ``searched`` columns contains ``search``
    ignoring case (an empty search keeps all); orders by ``order``, a list of
    (column, descending) pairs; returns positions offset+1 .. offset+limit
    with the ``shown`` columns.  Only offset+limit rows per task survive the
    top-k sort, so paging never sorts the whole report.  The defaults browse
    the filing report; the load status browses by ``(("target", False),)``.
    """
    needle = F.lower(F.lit(search))
    hit = F.lit(False)
    for c in searched:
        hit = hit | F.coalesce(F.lower(F.col(c).cast("string")).contains(needle), F.lit(False))
    kept = report.where(hit) if search else report
    sort = [F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_last() for c, desc in order]
    page = kept.orderBy(*sort).limit(offset + limit)
    numbered = page.withColumn("position", F.row_number().over(Window.orderBy(*sort)).cast("long"))
    return numbered.where(F.col("position") > offset).select("position", *shown)


def filer_names(names: DataFrame) -> DataFrame:
    """Display name of every filer-name row."""
    return names.select("filer_id", "effect_dt", "naml", "namf", "namt", "nams",
                        display_name("namt", "namf", "naml", "nams").alias("full_name"))


def period_labels(filings: DataFrame, periods: DataFrame) -> DataFrame:
    """Quarter label and report coverage of every index row."""
    joined = filings.join(_periods(periods), "period_id", "left")
    return joined.select("filer_id", "filing_id", "filing_sequence",
                         quarter_label(F.col("start_date"), F.col("period_desc")).alias("period"),
                         coverage_label(F.col("rpt_start"), F.col("rpt_end")).alias("coverage"))


def filer_name_history(names: DataFrame) -> DataFrame:
    """Each filer's name versions as intervals [effect_dt, valid_to).

    valid_to is the filer's next greater effect_dt, NULL for the newest.
    A filer's versions are few, so a window per filer is cheap.
    """
    versions = names.where(F.col("effect_dt").isNotNull()) \
        .select("filer_id", "effect_dt", "naml", "namf", "namt", "nams").distinct()
    by_filer = Window.partitionBy("filer_id")
    ordered = by_filer.orderBy(F.col("effect_dt").asc(), F.col("naml").asc_nulls_last(),
                               F.col("namf").asc_nulls_last(), F.col("namt").asc_nulls_last(),
                               F.col("nams").asc_nulls_last())
    later = by_filer.orderBy(F.unix_date("effect_dt")).rangeBetween(1, Window.unboundedFollowing)
    return versions.select(
        "filer_id", F.row_number().over(ordered).cast("int").alias("version"), "effect_dt",
        F.min("effect_dt").over(later).alias("valid_to"), "naml", "namf", "namt", "nams")


def filers_without_names(filings: DataFrame, names: DataFrame) -> DataFrame:
    """Filers that file but have no name record, with their filing counts and date span."""
    per_filer = filings.groupBy("filer_id").agg(
        F.count(F.lit(1)).alias("filings"), F.min("filing_date").alias("first_date"),
        F.max("filing_date").alias("last_date"))
    return per_filer.join(names.select("filer_id").distinct(), "filer_id", "left_anti")


# Quarterly reporting periods are described as 'YYYY Quarter N'.
QUARTER_PATTERN = r"^([0-9]{4}) Quarter ([1-4])$"


def filer_activity_gaps(filings: DataFrame, periods: DataFrame) -> DataFrame:
    """Filers whose quarterly filings skip reporting quarters.

    Each filer's filed quarters (index rows whose period is a quarter) are
    ordered; a step of more than one quarter between consecutive filed
    quarters is a gap.  One row per gap: the quarter filed before it, the
    quarter filed after it, and how many quarters are missing.  A filer's
    quarters are few (four a year), so a window per filer is cheap.
    """
    quarters = periods.where(F.col("period_desc").rlike(QUARTER_PATTERN)).select(
        "period_id", "period_desc",
        (F.regexp_extract("period_desc", QUARTER_PATTERN, 1).cast("int") * 4
         + F.regexp_extract("period_desc", QUARTER_PATTERN, 2).cast("int") - 1).alias("_q"))
    filed = filings.select("filer_id", "period_id").join(F.broadcast(quarters), "period_id") \
        .select("filer_id", "_q", "period_desc").distinct()
    w = Window.partitionBy("filer_id").orderBy("_q")
    stepped = filed.select("filer_id", "_q", "period_desc", F.lag("_q").over(w).alias("_prev_q"),
                           F.lag("period_desc").over(w).alias("filed_before"))
    gaps = stepped.where(F.col("_q") - F.col("_prev_q") > 1)
    return gaps.select("filer_id", "filed_before", F.col("period_desc").alias("filed_after"),
                       (F.col("_q") - F.col("_prev_q") - 1).cast("long").alias("missing_quarters"))


# ---- jobs over a data folder -------------------------------------------------

def _read(spark, data_dir, *names):
    return [tb.read_table(spark, data_dir, n) for n in names]


def filter_filings_job(spark: SparkSession, data_dir: str, date_from=REPORT_FROM, date_to=REPORT_TO,
                       form=None) -> DataFrame:
    return filter_filings(tb.read_table(spark, data_dir, tb.FILING_INDEX), date_from, date_to, form)


def enrich_filings_job(spark: SparkSession, data_dir: str, date_from=REPORT_FROM, date_to=REPORT_TO,
                       form=None) -> DataFrame:
    ff, fn, fp, fm = _read(spark, data_dir, tb.FILING_INDEX, tb.FILER_NAMES, tb.PERIODS, tb.FORM_NAMES)
    return enrich_filings(ff, fn, fp, fm, date_from, date_to, form)


def latest_per_filer_job(spark: SparkSession, data_dir: str, date_from=REPORT_FROM,
                         date_to=REPORT_TO) -> DataFrame:
    ff, fn = _read(spark, data_dir, tb.FILING_INDEX, tb.FILER_NAMES)
    return latest_per_filer(ff, fn, date_from, date_to)


def filing_report_job(spark: SparkSession, data_dir: str, date_from=REPORT_FROM, date_to=REPORT_TO,
                      form=None) -> DataFrame:
    ff, fn, fp, fm = _read(spark, data_dir, tb.FILING_INDEX, tb.FILER_NAMES, tb.PERIODS, tb.FORM_NAMES)
    schedules = tb.read_tables(spark, data_dir, tb.SCHEDULES)
    return filing_report(ff, fn, fp, fm, schedules, date_from, date_to, form)


def filing_report_by_form_job(spark: SparkSession, data_dir: str, date_from=REPORT_FROM,
                              date_to=REPORT_TO, form=REPORT_FORM) -> DataFrame:
    return filing_report_job(spark, data_dir, date_from, date_to, form)


def browse_results_job(spark: SparkSession, data_dir: str, search=BROWSE_SEARCH, offset=BROWSE_OFFSET,
                       limit=BROWSE_LIMIT) -> DataFrame:
    return browse_results(filing_report_job(spark, data_dir), search, offset, limit)


def filer_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return filer_names(tb.read_table(spark, data_dir, tb.FILER_NAMES))


def period_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ff, fp = _read(spark, data_dir, tb.FILING_INDEX, tb.PERIODS)
    return period_labels(ff, fp)


def filer_name_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return filer_name_history(tb.read_table(spark, data_dir, tb.FILER_NAMES))


def filer_activity_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ff, fp = _read(spark, data_dir, tb.FILING_INDEX, tb.PERIODS)
    return filer_activity_gaps(ff, fp)


def filers_without_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ff, fn = _read(spark, data_dir, tb.FILING_INDEX, tb.FILER_NAMES)
    return filers_without_names(ff, fn)


# ---- the same results stated as SQL (DuckDB), checked by the tests ----------

_RANGE = f"filing_date BETWEEN DATE '{REPORT_FROM}' AND DATE '{REPORT_TO}'"

FILTER_FILINGS_SQL = f"SELECT * FROM filer_filings WHERE {_RANGE}"

ENRICH_FILINGS_SQL = f"""
SELECT f.filer_id, f.filing_id, f.filing_sequence, f.period_id, f.form_id, f.filing_date, f.rpt_start,
       f.rpt_end, n.effect_dt, n.naml, n.namf, n.namt, n.nams, n.filer_type, n.status, p.start_date,
       p.period_desc, m.form_name
FROM filer_filings f
LEFT JOIN filername n ON n.filer_id = f.filer_id
LEFT JOIN filing_period p ON p.period_id = f.period_id
LEFT JOIN form_names m ON m.form_type = f.form_id
WHERE f.{_RANGE}
"""

_PAIR_ORDER = """ORDER BY n.effect_dt DESC NULLS LAST, f.filing_id, f.filing_sequence NULLS LAST,
       n.naml NULLS LAST, n.namf NULLS LAST"""

LATEST_PER_FILER_SQL = f"""
SELECT filer_id, filing_id, filing_sequence, form_id, filing_date, effect_dt, naml, namf, namt, nams,
       filer_type
FROM (
  SELECT f.filer_id, f.filing_id, f.filing_sequence, f.form_id, f.filing_date, n.effect_dt, n.naml,
         n.namf, n.namt, n.nams, n.filer_type,
         row_number() OVER (PARTITION BY f.filer_id {_PAIR_ORDER}) AS rn
  FROM filer_filings f LEFT JOIN filername n ON n.filer_id = f.filer_id
  WHERE f.{_RANGE}
) WHERE rn = 1
"""


def _report_sql(form: str | None) -> str:
    form_cond = f" AND f.form_id = '{form}' AND f.form_id IN (SELECT form_type FROM form_names)" if form else ""
    return f"""
WITH chosen AS (
  SELECT * FROM (
    SELECT f.*, n.effect_dt, n.naml, n.namf, n.namt, n.nams, n.filer_type,
           row_number() OVER (PARTITION BY f.filer_id {_PAIR_ORDER}) AS rn
    FROM filer_filings f LEFT JOIN filername n ON n.filer_id = f.filer_id
    WHERE f.{_RANGE}{form_cond}
  ) WHERE rn = 1
), items AS (
  SELECT 'rcpt' AS tbl, 'rcpt-amount' AS item, filing_id, amend_id, amount AS v FROM rcpt
  UNION ALL SELECT 'expn', 'expn-amount', filing_id, amend_id, amount FROM expn
  UNION ALL SELECT 'debt', 'debt-amt_incur', filing_id, amend_id, amt_incur FROM debt
  UNION ALL SELECT 'debt', 'debt-amt_paid', filing_id, amend_id, amt_paid FROM debt
), mx AS (SELECT tbl, filing_id, max(amend_id) AS mx FROM items GROUP BY 1, 2),
latest AS (
  SELECT i.filing_id, i.item, CAST(sum(i.v) AS DECIMAL(22,2)) AS amount
  FROM items i JOIN mx USING (tbl, filing_id)
  WHERE coalesce(mx.mx, 0) = 0 OR i.amend_id = mx.mx GROUP BY 1, 2
), agg AS (
  SELECT filing_id, map(list(item ORDER BY item), list(amount ORDER BY item)) AS amounts,
         CAST(sum(amount) AS DECIMAL(22,2)) AS total
  FROM latest WHERE amount IS NOT NULL AND amount <> 0 GROUP BY 1
)
SELECT c.filer_id, c.filing_id, c.filing_sequence, c.form_id, m.form_name, c.filing_date, c.rpt_start,
       c.rpt_end,
       concat_ws(' ', c.namt, c.namf, c.naml, c.nams) AS name,
       c.filer_type,
       CASE WHEN p.start_date IS NULL AND p.period_desc IS NULL THEN NULL
            ELSE coalesce(strftime(p.start_date, '%Y'), '????') || ' Q' || coalesce(right(p.period_desc, 1), '?')
       END AS period,
       coalesce(a.amounts, MAP {{}}) AS amounts, coalesce(a.total, 0)::DECIMAL(22,2) AS total
FROM chosen c
LEFT JOIN filing_period p ON p.period_id = c.period_id
LEFT JOIN form_names m ON m.form_type = c.form_id
LEFT JOIN agg a ON a.filing_id = c.filing_id
"""


FILING_REPORT_SQL = _report_sql(None)
FILING_REPORT_BY_FORM_SQL = _report_sql(REPORT_FORM)

BROWSE_RESULTS_SQL = f"""
WITH report AS ({FILING_REPORT_SQL}),
kept AS (
  SELECT * FROM report WHERE
    coalesce(contains(lower(name), lower('{BROWSE_SEARCH}')), false)
    OR coalesce(contains(lower(form_id), lower('{BROWSE_SEARCH}')), false)
    OR coalesce(contains(lower(form_name), lower('{BROWSE_SEARCH}')), false)
    OR coalesce(contains(lower(filer_type), lower('{BROWSE_SEARCH}')), false)
    OR coalesce(contains(lower(period), lower('{BROWSE_SEARCH}')), false)
), numbered AS (
  SELECT row_number() OVER (ORDER BY total DESC, filer_id) AS position, * FROM kept
)
SELECT position, filer_id, filing_id, name, form_id, total FROM numbered
WHERE position > {BROWSE_OFFSET} AND position <= {BROWSE_OFFSET + BROWSE_LIMIT}
"""

FILER_NAMES_SQL = """
SELECT filer_id, effect_dt, naml, namf, namt, nams,
       trim(regexp_replace(concat_ws(' ', namt, namf, naml, nams), ' +', ' ', 'g')) AS full_name
FROM filername
"""

PERIOD_LABELS_SQL = """
SELECT f.filer_id, f.filing_id, f.filing_sequence,
       CASE WHEN p.start_date IS NULL AND p.period_desc IS NULL THEN NULL
            ELSE coalesce(strftime(p.start_date, '%Y'), '????') || ' Q' || coalesce(right(p.period_desc, 1), '?')
       END AS period,
       CASE WHEN f.rpt_start IS NOT DISTINCT FROM f.rpt_end THEN strftime(f.rpt_start, '%Y-%m-%d')
            ELSE coalesce(strftime(f.rpt_start, '%Y-%m-%d'), '') || chr(10) || coalesce(strftime(f.rpt_end, '%Y-%m-%d'), '')
       END AS coverage
FROM filer_filings f LEFT JOIN filing_period p ON p.period_id = f.period_id
"""

FILER_NAME_HISTORY_SQL = """
WITH v AS (
  SELECT DISTINCT filer_id, effect_dt, naml, namf, namt, nams FROM filername WHERE effect_dt IS NOT NULL
), d AS (
  SELECT filer_id, effect_dt, lead(effect_dt) OVER (PARTITION BY filer_id ORDER BY effect_dt) AS valid_to
  FROM (SELECT DISTINCT filer_id, effect_dt FROM v)
)
SELECT v.filer_id,
       CAST(row_number() OVER (PARTITION BY v.filer_id ORDER BY v.effect_dt, v.naml NULLS LAST,
            v.namf NULLS LAST, v.namt NULLS LAST, v.nams NULLS LAST) AS INTEGER) AS version,
       v.effect_dt, d.valid_to, v.naml, v.namf, v.namt, v.nams
FROM v JOIN d USING (filer_id, effect_dt)
"""

FILERS_WITHOUT_NAMES_SQL = """
SELECT filer_id, count(*) AS filings, min(filing_date) AS first_date, max(filing_date) AS last_date
FROM filer_filings WHERE filer_id NOT IN (SELECT filer_id FROM filername WHERE filer_id IS NOT NULL)
GROUP BY filer_id
"""

FILER_ACTIVITY_GAPS_SQL = """
WITH q AS (
  SELECT period_id, period_desc,
         CAST(regexp_extract(period_desc, '^([0-9]{4}) Quarter ([1-4])$', 1) AS INTEGER) * 4
         + CAST(regexp_extract(period_desc, '^([0-9]{4}) Quarter ([1-4])$', 2) AS INTEGER) - 1 AS qn
  FROM filing_period WHERE regexp_matches(period_desc, '^([0-9]{4}) Quarter ([1-4])$')
), filed AS (
  SELECT DISTINCT f.filer_id, q.qn, q.period_desc FROM filer_filings f JOIN q USING (period_id)
), s AS (
  SELECT filer_id, qn, period_desc, lag(qn) OVER (PARTITION BY filer_id ORDER BY qn) AS prev_q,
         lag(period_desc) OVER (PARTITION BY filer_id ORDER BY qn) AS filed_before
  FROM filed
)
SELECT filer_id, filed_before, period_desc AS filed_after, CAST(qn - prev_q - 1 AS BIGINT) AS missing_quarters
FROM s WHERE qn - prev_q > 1
"""
