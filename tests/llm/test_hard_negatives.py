"""Hard negatives against a brute-force search over small made-up vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import hard_negatives
from ledgerline.llm.hard_negatives import inner_products, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, anchor string, slot int"


def brute_force(rows, is_anchor, positives, negatives, low, high):
    usable = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows}
    found = set()
    for anchor, (a, label) in usable.items():
        if not is_anchor(anchor):
            continue
        scores = sorted((-sum(x * y for x, y in zip(a, v)), i) for i, (v, _) in usable.items() if i != anchor)
        alike = [(i, -s) for s, i in scores if usable[i][1] == label][:positives]
        others = [(i, -s) for s, i in scores if usable[i][1] != label]
        for positive, goal in alike:
            fit = [(i, s) for i, s in others if low * goal <= 100 * s <= high * goal][:negatives]
            found |= {(anchor, positive, rank, i, goal, s) for rank, (i, s) in enumerate(fit, 1)}
    return found


@pytest.mark.parametrize("numbers", [80, 2**18])
def test_equals_brute_force(spark, monkeypatch, numbers):
    monkeypatch.setattr(hard_negatives, "BLOCK_NUMBERS", numbers)
    monkeypatch.setattr(hard_negatives, "BROADCAST_BLOCKS", 2)
    monkeypatch.setattr(hard_negatives, "SLICE", 3)
    rng = np.random.default_rng(11)
    rows = [(i, (np.round(rng.normal(size=8) + i % 3, 1) / 8).tolist(), int(rng.integers(0, 4))) for i in range(150)]
    # Many equal vectors, a short one, and one of very large numbers.
    rows += [(200 + i, rows[0][1], i % 2) for i in range(40)] + [(300, [0.5, 0.25], 1), (301, [3e5] * 8, 2)]
    odd = [(400, None, 1), (401, [], 1), (402, [None, 1.0], 1), (403, [float("nan")], 1), (404, [float("inf")], 1),
           (405, [1.0], None), (None, [1.0], 1), rows[3], rows[3]]
    frame = spark.createDataFrame([(*r, "own", 7) for r in rows + odd], SCHEMA)
    found = mine_hard_negatives(frame, F.col("vec_id") % 10 == 0, 3, 4).collect()
    assert len(found) == len(set(map(tuple, found)))
    assert set(map(tuple, found)) == brute_force(rows, lambda i: i % 10 == 0, 3, 4, 30, 90)


def test_no_anchor_and_no_rows_give_nothing(spark):
    frame = spark.createDataFrame([(1, [1.0], 1, "", 1), (2, [1.0], 2, "", 1)], SCHEMA)
    assert mine_hard_negatives(frame, F.lit(True)).count() == 0
    assert mine_hard_negatives(frame, F.lit(None).cast("boolean")).count() == 0
    assert mine_hard_negatives(frame.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("high", [5, 200, 30_000, 10**12])
def test_packed_products_are_exact(high):
    rng = np.random.default_rng(high % 97)
    a, b = rng.integers(-high, high + 1, (7, 24)), rng.integers(-high // 2, high + 1, (35, 24))
    expected = np.clip((a.astype(object) @ b.T.astype(object)).astype(object), -(2**63 - 1), 2**63 - 1)
    assert (inner_products(a.astype(float), b.astype(float)) == expected.astype(np.int64)).all()
