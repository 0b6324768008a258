"""Scores of money's sources against a dense solution of the same equations."""

from collections import defaultdict

import numpy as np
import pytest

from ledgerline.operators import funders

from .oracle import rows_of_sql

FLOWS_SQL = """
WITH latest AS (
  SELECT r.* FROM rcpt r JOIN (SELECT filing_id, max(amend_id) AS mx FROM rcpt GROUP BY 1) m USING (filing_id)
  WHERE coalesce(m.mx, 0) = 0 OR r.amend_id = m.mx
)
SELECT cmte_id, filer_id, sum(amount)::DOUBLE FROM latest
JOIN (SELECT DISTINCT filing_id, filer_id FROM filer_filings) USING (filing_id)
WHERE cmte_id IS NOT NULL AND amount > 0 AND cmte_id <> filer_id GROUP BY 1, 2
"""


def dense(flows):
    """(given, received, score) per id, from the scores' own definition."""
    ids = sorted({i for p, r, _ in flows for i in (p, r)})
    place, n = {i: k for k, i in enumerate(ids)}, len(ids)
    money = np.zeros((n, n))
    for payer, recipient, amount in flows:
        money[place[payer], place[recipient]] += amount
    received = money.sum(axis=0)
    spread = np.where(received > 0, money / np.where(received > 0, received, 1), 1 / n)
    scores = np.linalg.solve(np.eye(n) - 0.85 * spread, np.full(n, 0.15 / n))
    return {i: (money[k].sum(), received[k], scores[k]) for i, k in place.items()}


def assert_close(found, expected):
    assert {r.filer_id for r in found} == set(expected)
    for r in found:
        given, received, score = expected[r.filer_id]
        assert float(r.given) == pytest.approx(given) and float(r.received) == pytest.approx(received)
        assert r.score == pytest.approx(score, rel=1e-4)
    assert sum(r.score for r in found) == pytest.approx(1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scores_equal_dense_solution(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    flows = [(p, r, a) for p, r, (_, a) in rows_of_sql(data, FLOWS_SQL)]
    assert flows
    assert_close(funders.ultimate_funders_job(spark, data).collect(), dense(flows))


def test_money_in_circles_and_long_chains(spark):
    # Made-up committees: a circle of three, a chain of twenty, a hub paid by all, and repeated payments.
    pairs = [("a", "b"), ("b", "c"), ("c", "a"), ("d", "a")] + [(f"k{i}", f"k{i + 1}") for i in range(20)]
    pairs += [(f"k{i}", "hub") for i in range(20)] + [("c", "k3")]
    amounts = defaultdict(int)
    for i, pair in enumerate(pairs):
        amounts[pair] += 100 + i * i
    flows = [(p, r, a) for (p, r), a in amounts.items()]
    frame = spark.createDataFrame(flows, "payer string, recipient string, amount long") \
        .selectExpr("payer", "recipient", "cast(amount AS decimal(22,2)) AS amount")
    assert_close(funders.ultimate_funders(frame).collect(), dense(flows))
    assert funders.ultimate_funders(frame.limit(0)).count() == 0


def test_flows_follow_the_latest_amendment(spark):
    rcpt = spark.createDataFrame(
        [(1, 0, "p", 5.0), (1, 1, "p", 7.0), (1, 1, "p", 7.0), (1, 1, "own", 9.0), (1, 1, None, 9.0), (1, 1, "q", -3.0),
         (2, None, "p", 4.0), (3, 0, "p", 1.0)], "filing_id long, amend_id int, cmte_id string, amount double")
    filings = spark.createDataFrame([(1, "own"), (1, "own"), (1, "other"), (2, "own")], "filing_id long, filer_id string")
    found = funders.money_flows(rcpt.withColumn("amount", rcpt.amount.cast("decimal(12,2)")), filings).collect()
    assert {(r.payer, r.recipient): float(r.amount) for r in found} \
        == {("p", "own"): 18.0, ("p", "other"): 14.0, ("own", "other"): 9.0}

