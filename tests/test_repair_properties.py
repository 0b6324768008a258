"""Random rows through the Spark repairs must match the plain-Python repairs."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.operators.repair import (PRESET_RULES, drop_stray_field, naml_positions, patch_known_rows,
                                         realign_name_fields, trim_trailing_fields)
from ledgerline.plans import load

from . import brute_load

FIELD = st.sampled_from(["", "", "", "A", "Bo", "7", "12", "C9", "Y", "N", " "])
HEADER_NAME = st.sampled_from(["x_naml", "x_namf", "id", "other", "y_naml", "city"])


def _frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.lists(HEADER_NAME, min_size=1, max_size=8), st.lists(FIELD, min_size=1, max_size=14)),
                min_size=40, max_size=40))
def test_realign_matches_python(spark, cases):
    rows = [(h, f) for h, f in cases]
    df = _frame(spark, rows, "header array<string>, fields array<string>")
    out = df.select(realign_name_fields(F.col("fields"), F.size("header"), naml_positions(F.col("header")))
                    .alias("r")).collect()
    for (h, f), r in zip(rows, out):
        assert r["r"] == brute_load.realign(f, h), (h, f)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.lists(FIELD, min_size=60, max_size=68), st.booleans()), min_size=40, max_size=40))
def test_rcpt_trim_matches_python(spark, cases):
    rows = []
    for f, digits in cases:
        f = list(f)
        if digits:
            for i in (0, 5, 20, 21):
                if i < len(f):
                    f[i] = "12"
        rows.append((f,))
    df = _frame(spark, rows, "fields array<string>")
    out = df.select(trim_trailing_fields(F.col("fields"), F.lit("rcpt"), PRESET_RULES).alias("r")).collect()
    for (f,), r in zip(rows, out):
        expected = list(f)
        if len(expected) > 63 and all(brute_load.re.match(r"^[0-9]+$", expected[i]) for i in (0, 5, 20, 21)):
            while len(expected) > 63 and expected[-1] == "":
                expected.pop()
        assert r["r"] == expected


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(FIELD, min_size=11, max_size=14), min_size=40, max_size=40))
def test_stray_field_matches_python(spark, cases):
    rows = [(f,) for f in cases]
    df = _frame(spark, rows, "fields array<string>")
    out = df.select(drop_stray_field(F.col("fields"), F.lit("cvr2_registration"), F.lit(12), PRESET_RULES)
                    .alias("r")).collect()
    for (f,), r in zip(rows, out):
        expected = list(f)
        if len(expected) == 13 and expected[7] == "" and brute_load.re.match(r"^[CLE]?[0-9]+$", expected[8]):
            expected.pop(7)
        assert r["r"] == expected


@pytest.mark.parametrize("rows_at_once, parts", [(1, 1), (2, 1), (3, 5), (1_000, 3), (1_000, 40)])
def test_records_are_rejoined_however_the_input_is_split(spark, rows_at_once, parts):
    # Made-up records of 2 and 9 fields, some with a neighbour of another width, a gap or a broken character between them.
    head, tail, other = b"7\tAMES\r", b"\t" * 8 + b"AMES \r", b"one"
    texts = [b"H", head, tail, head, head, tail, tail, other, head, other, tail, head, None, tail, head, b"\xff" + tail, head]
    path = "data/data_20230101/DATA/{}_CD.TSV"
    rows = [(path.format(name), i, t) for name in ("NAMES", "RCPT") for i, t in enumerate(texts * 3, 1) if t is not None]
    lines = spark.createDataFrame(rows, "path string, line_no long, line binary")
    split = lines.repartitionByRange(parts, "path", "line_no").sortWithinPartitions("path", "line_no")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_at_once)
    try:
        found = {(r.path, r.line_no): r.fields for r in load.stitched_lines(split).collect()}
        shuffled = {(r.path, r.line_no): r.fields for r in load.stitched_lines(lines.repartition(parts + 1)).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    known, expected = {(p, n): t for p, n, t in rows}, {}
    for (p, n), t in known.items():
        paired = "NAMES" in p and n > 1
        if paired and t == tail and known.get((p, n - 1)) == head:
            continue
        whole = paired and t == head and known.get((p, n + 1)) == tail
        expected[p, n] = None if t[:1] == b"\xff" else (["7", "AMES"] + [""] * 7 + ["AMES "] if whole
                                                        else t.strip(b"\r").decode().split("\t"))
    assert found == shuffled == expected


def test_known_rows_lose_their_surplus_field(spark):
    # Made-up rows: a known one that is one field too wide, a known one of the right width, and an unknown one.
    patch, width = PRESET_RULES.patches[0], 50
    wide = [patch.filing_id, patch.amend_id, *map(str, range(2, width + 1))]
    rows = [wide, wide[:-1], ["1", *wide[1:]]]
    fixed = _frame(spark, list(enumerate(rows)), "i int, fields array<string>").select(
        "i", patch_known_rows(F.col("fields"), F.lit(PRESET_RULES.patch_target), F.lit(width)))
    assert dict(map(tuple, fixed.collect())) == {
        0: wide[:patch.position] + wide[patch.position + 1:], 1: wide[:-1], 2: ["1", *wide[1:]]}
