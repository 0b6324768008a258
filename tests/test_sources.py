"""Reading raw export files: line numbers must not depend on how files are split."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import repair
from ledgerline.sources.export import read_export_files, scan_tsv_lines


def _write_files(root):
    folder = os.path.join(root, "data", "data_20230105", "DATA")
    os.makedirs(folder, exist_ok=True)
    # Made-up export content: a header, CRLF endings, a stray quote, an invalid byte, no final LF.
    names = [b"NAMID\tNAML\r\n"] + [f"{i}\tName {i} \"x\r\n".encode() for i in range(1, 400)]
    names.insert(57, b"58\t\xff\xfebad\r\n")
    with open(os.path.join(folder, "NAMES_CD.TSV"), "wb") as f:
        f.write(b"".join(names))
    rows = [b"FILER_ID\tNAML"] + [f"{i}\t{'n' * (i % 37)}".encode() for i in range(1, 700)]
    with open(os.path.join(folder, "FILERNAME_CD.TSV"), "wb") as f:
        f.write(b"\n".join(rows))
    return root


@pytest.mark.parametrize("split_bytes", ["512", "4096", "134217728"])
def test_line_numbers_follow_the_file(spark, scratch, split_bytes):
    root = _write_files(os.path.join(scratch, "raw-export"))
    expected = {}
    for dirpath, _, files in os.walk(root):
        for name in files:
            path = os.path.join(dirpath, name)
            with open(path, "rb") as f:
                data = f.read()
            lines = data.split(b"\n")
            if lines and lines[-1] == b"":
                lines = lines[:-1]
            rel = os.path.relpath(path, root)
            for n, line in enumerate(lines, start=1):
                expected[(rel, n)] = line
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        df = read_export_files(spark, os.path.join(root, "data", "*", "DATA", "*.TSV"), base=root)
        got = {(r["path"], r["line_no"]): bytes(r["line"]) for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == expected


def test_loading_from_disk_equals_loading_the_lines(spark, scratch):
    from ledgerline.plans import load as L
    root = _write_files(os.path.join(scratch, "raw-export-load"))
    from_disk = L.load_export_dir(spark, root, os.path.join(scratch, "raw-load-out"), load_time="2023-01-06 00:00:00")
    lines = read_export_files(spark, os.path.join(root, "data", "*", "DATA", "*.TSV"), base=root)
    from_lines = L.load_summary(L.classified_lines(lines))
    assert sorted(from_disk.collect()) == sorted(from_lines.select(*from_disk.columns).collect())
    names = [r for r in from_disk.collect() if r["target"] == "names"][0]
    assert names["num_rejected"] == 1 and names["num_loaded"] == 399


def test_only_line_ends_are_cut_and_checked(spark):
    # Made-up bytes: a CR before another line terminator belongs to the text.
    lines = spark.createDataFrame([("a", 1, "\ra\tb\r\u0085".encode()), ("a", 2, b"\r\ra\tb\r\r")],
                                  "path string, line_no bigint, line binary")
    got = {r["line_no"]: r["fields"] for r in scan_tsv_lines(lines).collect()}
    assert got == {1: ["a", "b\r\u0085"], 2: ["a", "b"]}
    row = [str(i) for i in range(7)] + ["", "123\r"] + ["x"] * 3
    fields = spark.createDataFrame([(row,)], "fields array<string>")
    fixed = fields.select(repair.drop_stray_field(F.col("fields"), F.lit("cvr2_registration"), F.lit(11)))
    assert fixed.first()[0] == row
