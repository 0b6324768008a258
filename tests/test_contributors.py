"""Contributor jobs: exact ones against SQL, approximate ones against exact brute force."""

import collections

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ledgerline.operators import contributors as C

from .oracle import assert_matches_sql


def test_contributor_totals_matches_sql(spark, sf001, odd):
    for d in (sf001, odd):
        assert_matches_sql(C.contributor_totals_job(spark, d), d, C.CONTRIBUTOR_TOTALS_SQL)


def test_committee_components_match_sql(spark, odd, sf001):
    for d in (odd, sf001):
        assert_matches_sql(C.committee_transfer_components_job(spark, d), d, C.COMMITTEE_TRANSFER_COMPONENTS_SQL)


def _key(r):
    def up(v):
        return (v or "").strip(" ").upper()
    return f"{up(r['ctrib_naml'])}|{up(r['ctrib_namf'])}|{(r['ctrib_zip4'] or '').strip(' ')[:5]}"


def _rcpt(d):
    return pq.read_table(f"{d}/rcpt.parquet").to_pylist()


def test_approx_distinct_within_bounds(spark, sf001):
    exact = collections.defaultdict(set)
    for r in _rcpt(sf001):
        if r["filing_id"] is not None and r["ctrib_naml"] is not None and r["ctrib_naml"].strip(" "):
            exact[r["filing_id"]].add(_key(r))
    got = {r["filing_id"]: r["contributors"] for r in C.approx_distinct_contributors_job(spark, sf001).collect()}
    assert set(got) == set(exact)
    for fid, keys in exact.items():
        n = len(keys)
        assert abs(got[fid] - n) <= (1 if n < 20 else 0.05 * n), fid


def test_approx_quantiles_rank_condition(spark, odd):
    groups = collections.defaultdict(list)
    for r in _rcpt(odd):
        if r["amount"] is not None:
            groups[r["form_type"]].append(float(r["amount"]))
    for row in C.approx_amount_quantiles_job(spark, odd).collect():
        vals = sorted(groups[row["form_type"]])
        n = len(vals)
        assert row["n"] == n
        for q, v in ((0.5, row["q50"]), (0.9, row["q90"]), (0.99, row["q99"])):
            lo = sum(1 for x in vals if x < v) + 1
            hi = sum(1 for x in vals if x <= v)
            assert v in vals and lo <= (q + 0.01) * n and hi >= (q - 0.01) * n


def test_top_contributors_among_more_names_than_counters(spark):
    # Made-up receipts: 400,000 givers of one row each, and a few on many rows or just below the share.
    often = {"BIG": 100_000, "JUST": 701, "BELOW": 300}
    once = spark.range(0, 400_000, 1, 16).select(F.concat(F.lit("N"), "id").alias("ctrib_naml"))
    many = spark.createDataFrame(list(often.items()), "ctrib_naml string, n int") \
        .select("ctrib_naml", F.explode(F.sequence(F.lit(1), "n"))).select("ctrib_naml").repartition(8)
    rows = once.unionByName(many).withColumns({"ctrib_namf": F.lit(None).cast("string"),
                                               "ctrib_zip4": F.lit("95814-1234")})
    found = {r["ctrib_key"]: r["rows_est"] for r in C.approx_top_contributors(rows).collect()}
    assert set(found) == {"BIG||95814", "JUST||95814"}
    total = 400_000 + sum(often.values())
    for key, rows_est in found.items():
        true = often[key.split("|")[0]]
        assert true - C.TOP_ERROR * total <= rows_est <= true
    assert C.approx_top_contributors(rows.limit(0)).count() == 0


def test_top_contributors_bounds(spark, sf001):
    counts = collections.Counter(_key(r) for r in _rcpt(sf001)
                                 if r["ctrib_naml"] is not None and r["ctrib_naml"].strip(" "))
    total = sum(counts.values())
    got = {r["ctrib_key"]: r["rows_est"] for r in C.approx_top_contributors_job(spark, sf001).collect()}
    for k, f in counts.items():
        if f >= C.TOP_SHARE * total:
            assert k in got
        if f < (C.TOP_SHARE - C.TOP_ERROR) * total:
            assert k not in got
    for k, est in got.items():
        assert counts[k] - C.TOP_ERROR * total <= est <= counts[k]
