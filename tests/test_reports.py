"""Report jobs compared with SQL stating their results, on the sf0.01 tables and the odd tables."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import  memos


def test_memo_pairs_of_one_reference_are_spread_over_tasks(spark):
    rows = spark.range(40).selectExpr("1L AS filing_id", "CAST(NULL AS int) AS amend_id", "string(id) AS tran_id", "'R' AS memo_refno")
    texts = spark.range(30).selectExpr("1L AS filing_id", "CAST(NULL AS int) AS amend_id", "'R' AS ref_no", "string(id) AS text4000")
    found = memos.memo_text_for_filing({"rcpt": rows}, texts, rows, task_pairs=50).withColumn("task", F.spark_partition_id()).collect()
    assert sorted((int(r.tran_id), int(r.text4000)) for r in found) == [(i, j) for i in range(40) for j in range(30)]
    assert max(Counter(r.task for r in found).values()) < 400
