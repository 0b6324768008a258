"""Drill-down jobs: document links against SQL; lookups and sideways views against brute force."""

import decimal

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ledgerline import tables as tb
from ledgerline.plans import manifest as M

from .oracle import assert_matches_sql


def _text(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return f"{v:.2f}"
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return str(v)


def test_file_manifest_matches_python_hash(spark, odd, scratch):
    import hashlib
    lines = pq.read_table(f"{odd}/export_lines.parquet").to_pylist()
    files = {}
    for r in sorted(lines, key=lambda r: (r["path"], r["line_no"])):
        files.setdefault(r["path"], []).append(bytes(r["line"]))
    got = {r["filename"]: r for r in M.file_manifest_job(spark, odd).collect()}
    for path, ls in files.items():
        data = b"".join(x + b"\n" for x in ls)
        assert got[path]["sha1_digest"] == hashlib.sha1(data).hexdigest()
        assert got[path]["num_bytes"] == len(data)
        assert got[path]["num_lines"] == data.count(b"\n")


def test_register_new_files_twice_adds_nothing(spark, odd, scratch):
    target = f"{scratch}/manifest-twice/export_files"
    lines = tb.read_table(spark, odd, "export_lines")
    seed = tb.read_table(spark, odd, "export_files")
    first = M.register_into(lines, target, seed).collect()
    assert len(first) == lines.select("path").distinct().join(
        seed.select(F.col("filename").alias("path")), "path", "left_anti").count()
    assert min(r["pk"] for r in first) == seed.agg(F.max("pk")).first()[0] + 1
    assert M.register_into(lines, target, seed).count() == 0


def test_register_new_files_job_matches_sql(spark, sf001, odd):
    for d in (sf001, odd):
        assert_matches_sql(M.register_new_files_job(spark, d), d, M.REGISTER_NEW_FILES_SQL)
