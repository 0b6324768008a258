"""Contributors and committees: totals, approximate statistics, transfer networks."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import tables as tb
from ..functions.graph import connected_components
from ..functions.money import SUM_TYPE
from ..functions.text import contributor_key, display_name, has_contributor
from ..session import run_dir

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Heavy-hitter share, and the error the report may make, both as shares of all counted rows.
TOP_SHARE = 0.001
TOP_ERROR = 0.0002


def latest_rows(rcpt: DataFrame) -> DataFrame:
    """Receipt rows of each filing's latest amendment (all rows when the greatest is 0 or NULL).

    The per-filing maximum is one small row per filing; the join back lets
    AQE broadcast it or split the partitions of a huge filing.
    """
    mx = rcpt.groupBy("filing_id").agg(F.max("amend_id").alias("_mx"))
    joined = rcpt.join(mx, "filing_id")
    return joined.where((F.coalesce(F.col("_mx"), F.lit(0)) == 0) | (F.col("amend_id") == F.col("_mx"))).drop("_mx")


def contributor_totals(rcpt: DataFrame) -> DataFrame:
    """Per contributor: latest-amendment receipt rows, filings, amount and date range."""
    rows = latest_rows(rcpt).where(has_contributor()).withColumn("ctrib_key", contributor_key())
    return rows.groupBy("ctrib_key").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("filing_id").alias("filings"),
        F.sum("amount").cast(SUM_TYPE).alias("amount"), F.min("rcpt_date").alias("first_date"),
        F.max("rcpt_date").alias("last_date"))


def names_in_force(dated: DataFrame, names: DataFrame) -> DataFrame:
    """(filer_id, filed, recipient) for each distinct filer and day: the filer's display name on that day.

    The name with the greatest effect date not after the day counts, else the
    earliest later one, else an undated one; ties go to the smallest name.
    """
    day = F.unix_date("effect_dt")
    choice = (F.when(F.col("effect_dt") <= F.col("filed"), F.struct(F.lit(0).alias("rank"), (-day).alias("day")))
              .when(day.isNotNull(), F.struct(F.lit(1).alias("rank"), day.alias("day")))
              .otherwise(F.struct(F.lit(2).alias("rank"), F.lit(0).alias("day"))))
    named = names.select("filer_id", "effect_dt", display_name("namt", "namf", "naml", "nams").alias("recipient"))
    return dated.select("filer_id", "filed").distinct().join(named.distinct(), "filer_id") \
        .groupBy("filer_id", "filed").agg(F.min(F.struct(choice.alias("choice"), "recipient"))["recipient"]
                                          .alias("recipient"))


def published_contributions(rcpt: DataFrame, filings: DataFrame, names: DataFrame) -> DataFrame:
    """Each receipt of a latest amendment with its filer, the filer's name when it filed, and a year.

    Filer, day and name are settled per filing, so receipts are joined once
    and co-filers or name versions never double them.
    """
    owners = filings.where(F.col("filing_id").isNotNull()).groupBy("filing_id").agg(
        F.min("filer_id").alias("filer_id"), F.min("filing_date").alias("filed"))
    forces = names_in_force(owners, names).withColumnsRenamed({"filer_id": "_filer", "filed": "_filed"})
    named = owners.join(forces, (F.col("filer_id") == F.col("_filer")) & F.col("filed").eqNullSafe(F.col("_filed")),
                        "left").drop("_filer", "_filed")
    return latest_rows(rcpt).join(named, "filing_id", "left").select(
        "filing_id", "tran_id", "filer_id", "recipient", "filed",
        display_name("ctrib_namt", "ctrib_namf", "ctrib_naml", "ctrib_nams").alias("contributor"),
        "ctrib_city", "ctrib_st", "ctrib_zip4", "ctrib_emp", "ctrib_occ", "rcpt_date", "amount",
        F.year(F.coalesce("rcpt_date", "filed")).alias("year"))


def approx_distinct_contributors(rcpt: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct contributors per filing, from a mergeable HyperLogLog++ sketch."""
    rows = rcpt.where(F.col("filing_id").isNotNull() & has_contributor())
    return rows.groupBy("filing_id").agg(
        F.approx_count_distinct(contributor_key(), rsd).cast("double").alias("contributors"))


def approx_amount_quantiles(rcpt: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per form type."""
    rows = rcpt.where(F.col("amount").isNotNull())
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy("form_type").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("form_type", "n", F.col("_q")[0].alias("q50"), F.col("_q")[1].alias("q90"),
                      F.col("_q")[2].alias("q99"))


def approx_top_contributors(rcpt: DataFrame, share: float = TOP_SHARE, error: float = TOP_ERROR) -> DataFrame:
    """Contributors on at least ``share`` of all counted receipt rows, and none below ``share - error``.

    Each task sums its rows up in a frequent-items sketch of fixed size, and
    only the sketches are shuffled and merged.  A sketch never counts too few
    rows, and too many by at most 3.5 / size of all rows; taking the allowed
    error off gives ``rows_est``, which is never above the true number and at
    most ``error`` of all rows below it.  ``error`` must be under half of ``share``.
    """
    if not 0 < 2 * error < share:
        raise ValueError(f"an error of {error} is too large for a share of {share}")
    most = math.ceil(1 / (share - error))
    # The sketch fills three quarters of its size.
    tracked = max(most, math.ceil(0.75 * 3.5 / error))
    rows = rcpt.where(has_contributor()).select(contributor_key().alias("ctrib_key"))
    summary = rows.agg(F.call_function("approx_top_k", F.col("ctrib_key"), F.lit(most), F.lit(tracked)).alias("top"),
                       F.count(F.lit(1)).alias("total"))
    return summary.select("total", F.inline("top").alias("ctrib_key", "counted")) \
        .where(F.col("counted") >= F.col("total") * F.lit(share)) \
        .select("ctrib_key", (F.col("counted") - F.floor(F.col("total") * F.lit(error))).alias("rows_est"))


def committee_edges(filings: DataFrame, schedules: dict[str, DataFrame]) -> DataFrame:
    """(src, dst) edges between filers and the committees their schedules name."""
    refs = None
    for df in schedules.values():
        part = df.where(F.col("cmte_id").isNotNull()).select("filing_id", "cmte_id").distinct()
        refs = part if refs is None else refs.unionByName(part)
    owners = filings.select("filing_id", "filer_id").distinct()
    edges = refs.distinct().join(owners, "filing_id")
    return edges.select(F.col("filer_id").alias("src"), F.col("cmte_id").alias("dst")) \
        .where(F.col("src") != F.col("dst")).distinct()


def committee_transfer_components(filings: DataFrame, schedules: dict[str, DataFrame]) -> DataFrame:
    """Per filer on a committee-to-committee edge: its component (smallest id) and the component size."""
    labels = connected_components(committee_edges(filings, schedules))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("node").alias("filer_id"), "component", "size")


# ---- jobs over a data folder -------------------------------------------------

def publish_contributions_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the published contributions split by year, and return them."""
    target = out_dir or run_dir(spark, "contributions")
    rows = published_contributions(*(tb.read_table(spark, data_dir, t) for t in ("rcpt", tb.FILING_INDEX, tb.FILER_NAMES)))
    rows.write.mode("overwrite").partitionBy("year").parquet(target)
    return spark.read.schema(rows.schema).parquet(target).select(*rows.columns)


def _rcpt(spark, data_dir):
    return tb.read_table(spark, data_dir, "rcpt")


def contributor_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return contributor_totals(_rcpt(spark, data_dir))


def approx_distinct_contributors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_contributors(_rcpt(spark, data_dir))


def approx_amount_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_amount_quantiles(_rcpt(spark, data_dir))


def approx_top_contributors_job(spark: SparkSession, data_dir: str, share: float = TOP_SHARE) -> DataFrame:
    return approx_top_contributors(_rcpt(spark, data_dir), share)


def committee_transfer_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return committee_transfer_components(tb.read_table(spark, data_dir, tb.FILING_INDEX),
                                         tb.read_tables(spark, data_dir, ("rcpt", "expn")))


# ---- the exact jobs above stated as SQL (DuckDB), checked by the tests ------

_KEY = """upper(trim(coalesce(ctrib_naml, ''))) || '|' || upper(trim(coalesce(ctrib_namf, ''))) || '|'
       || coalesce(substring(trim(ctrib_zip4), 1, 5), '')"""

CONTRIBUTOR_TOTALS_SQL = f"""
WITH mx AS (SELECT filing_id, max(amend_id) AS mx FROM rcpt GROUP BY 1),
latest AS (
  SELECT r.* FROM rcpt r JOIN mx USING (filing_id) WHERE coalesce(mx.mx, 0) = 0 OR r.amend_id = mx.mx
)
SELECT {_KEY} AS ctrib_key, count(*) AS rows, count(DISTINCT filing_id) AS filings,
       CAST(sum(amount) AS DECIMAL(22,2)) AS amount, min(rcpt_date) AS first_date, max(rcpt_date) AS last_date
FROM latest WHERE ctrib_naml IS NOT NULL AND trim(ctrib_naml) <> ''
GROUP BY 1
"""

COMMITTEE_TRANSFER_COMPONENTS_SQL = """
WITH RECURSIVE refs AS (
  SELECT DISTINCT filing_id, cmte_id FROM rcpt WHERE cmte_id IS NOT NULL
  UNION SELECT DISTINCT filing_id, cmte_id FROM expn WHERE cmte_id IS NOT NULL
), e AS (
  SELECT DISTINCT f.filer_id AS a, r.cmte_id AS b FROM refs r JOIN filer_filings f USING (filing_id)
  WHERE f.filer_id <> r.cmte_id
), u AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
reach(a, b) AS (SELECT a, a FROM u UNION SELECT r.a, u.b FROM reach r JOIN u ON u.a = r.b),
comp AS (SELECT a AS filer_id, min(b) AS component FROM reach GROUP BY a)
SELECT filer_id, component, count(*) OVER (PARTITION BY component) AS size FROM comp
"""


# Published contributions as SQL (DuckDB), checked by the tests.
PUBLISH_CONTRIBUTIONS_SQL = """
WITH owner AS (
  SELECT filing_id, min(filer_id) AS filer_id, min(filing_date) AS filed FROM filer_filings GROUP BY 1
), latest AS (
  SELECT r.* FROM rcpt r JOIN (SELECT filing_id, max(amend_id) AS mx FROM rcpt GROUP BY 1) m USING (filing_id)
  WHERE coalesce(m.mx, 0) = 0 OR r.amend_id = m.mx
), named AS (
  SELECT filer_id, effect_dt, trim(regexp_replace(concat_ws(' ', namt, namf, naml, nams), ' +', ' ', 'g')) AS recipient
  FROM filername
), force AS (
  SELECT o.filing_id, n.recipient, row_number() OVER (
           PARTITION BY o.filing_id
           ORDER BY CASE WHEN n.effect_dt <= o.filed THEN 0 WHEN n.effect_dt IS NOT NULL THEN 1 ELSE 2 END,
                    CASE WHEN n.effect_dt <= o.filed THEN o.filed - n.effect_dt
                         ELSE n.effect_dt - DATE '1900-01-01' END, n.recipient) AS place
  FROM owner o JOIN named n USING (filer_id)
)
SELECT r.filing_id, r.tran_id, o.filer_id, f.recipient, o.filed,
       trim(regexp_replace(concat_ws(' ', ctrib_namt, ctrib_namf, ctrib_naml, ctrib_nams), ' +', ' ', 'g')) AS contributor,
       ctrib_city, ctrib_st, ctrib_zip4, ctrib_emp, ctrib_occ, rcpt_date, amount,
       CAST(year(coalesce(rcpt_date, o.filed)) AS INTEGER) AS year
FROM latest r LEFT JOIN owner o USING (filing_id) LEFT JOIN force f ON f.filing_id = r.filing_id AND f.place = 1
"""
