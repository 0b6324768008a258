"""Where the money that moves between committees comes from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import tables as tb
from ..functions.money import SUM_TYPE
from ..session import cut_lineage
from .contributors import latest_rows

# Share of a committee's score that is passed on to those who funded it; the rest is spread evenly over all.
PASSED_ON = 0.85

# Scores are worked out to about this share of themselves, and this many steps run between two checks.
PRECISION = 1e-5
STEPS = 6


def money_flows(rcpt: DataFrame, filings: DataFrame) -> DataFrame:
    """(payer, recipient, amount): money received from committees, summed over latest amendments.

    A receipt counts in full for every filer of its filing.  Receipts are
    summed per filing and payer before they meet the filers.
    """
    paid = latest_rows(rcpt).where(F.col("cmte_id").isNotNull() & (F.col("amount") > 0)) \
        .groupBy("filing_id", F.col("cmte_id").alias("payer")).agg(F.sum("amount").cast(SUM_TYPE).alias("amount"))
    owners = filings.select("filing_id", F.col("filer_id").alias("recipient")).distinct()
    return paid.join(owners, "filing_id").where(F.col("payer") != F.col("recipient")) \
        .groupBy("payer", "recipient").agg(F.sum("amount").cast(SUM_TYPE).alias("amount"))


def _weights(flows: DataFrame, received: DataFrame) -> DataFrame:
    """(payer, weight): how much money traces back to each payer, relative to a committee that funds nobody.

    A payer's weight is 1 plus, for each recipient, the passed-on part of the
    recipient's weight in proportion to the payer's share of what it
    received.  Each step follows the money one committee further back, so
    weights only grow, and what all later steps can still add is at most a
    fixed part of what the last ones added.
    """
    shares = cut_lineage(flows.join(received.withColumnRenamed("amount", "total"), "recipient")
                         .select("payer", "recipient", (F.col("amount") / F.col("total")).cast("double").alias("share")))
    weights, total = shares.select("payer", F.lit(1.0).alias("weight")).distinct(), None
    left_over = PASSED_ON**STEPS / (1 - PASSED_ON**STEPS)
    while True:
        for _ in range(STEPS):
            known = weights.withColumnRenamed("payer", "recipient")
            passed = F.col("share") * F.coalesce("weight", F.lit(1.0))
            weights = shares.join(known, "recipient", "left").groupBy("payer") \
                .agg((1 + PASSED_ON * F.sum(passed)).alias("weight"))
        weights = cut_lineage(weights)
        before, total = total, weights.agg(F.sum("weight")).first()[0] or 0.0
        if before is not None and (total - before) * left_over <= PRECISION:
            return weights


def ultimate_funders(flows: DataFrame) -> DataFrame:
    """Per committee: money given to and received from others, and its score as an ultimate source of money.

    The score is the share of attention a reader gives a committee who
    starts anywhere, keeps following money back to a random dollar's payer,
    and starts again with a chance of 15 percent at each step, or when a
    committee received nothing.  Scores sum to 1.  Starting again is equally
    likely everywhere, so it scales all scores alike: the weights of
    ``_weights``, divided by their sum, are the scores.
    """
    flows = cut_lineage(flows)
    given = flows.groupBy(F.col("payer").alias("filer_id")).agg(F.sum("amount").cast(SUM_TYPE).alias("given"))
    received = flows.groupBy("recipient").agg(F.sum("amount").cast(SUM_TYPE).alias("amount"))
    weights = _weights(flows, received).withColumnRenamed("payer", "filer_id")
    all_filers = given.join(received.select(F.col("recipient").alias("filer_id"), F.col("amount").alias("received")),
                            "filer_id", "full").join(weights, "filer_id", "left")
    none = F.lit(0).cast(SUM_TYPE)
    weighed = cut_lineage(all_filers.select("filer_id", F.coalesce("given", none).alias("given"),
                                            F.coalesce("received", none).alias("received"),
                                            F.coalesce("weight", F.lit(1.0)).alias("weight")))
    total = weighed.select(F.sum("weight")).scalar()
    return weighed.select("filer_id", "given", "received", (F.col("weight") / total).alias("score"))


def ultimate_funders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank committees by how much of the money between committees traces back to them."""
    return ultimate_funders(money_flows(tb.read_table(spark, data_dir, "rcpt"), tb.read_table(spark, data_dir, tb.FILING_INDEX)))
