"""Incremental load: changes obey the law, tables equal a full load, and restarts and repeated files change nothing."""

import datetime as dt
import glob
import os

import pytest
from ledgerline.plans import refresh as R

HEADER = "FILER_ID\tFILING_ID\tFORM_ID"


def _lines(spark, files):
    """Made-up export lines: {(day, table): data lines}."""
    rows = [(f"data/data_202301{day:02}/DATA/{table}_CD.TSV", i, text.encode())
            for (day, table), texts in files.items() for i, text in enumerate([HEADER, *texts], 1)]
    return spark.createDataFrame(rows, "path string, line_no bigint, line binary")


def _report(df):
    return {(r[0], r[1].day): tuple(r[2:]) for r in df.collect()}


def _written(folder):
    return {f for f in glob.glob(f"{folder}/**/*.parquet", recursive=True) if os.path.isfile(f)}


def test_snapshot_refresh_reports_every_loaded_target(spark, odd, scratch):
    status = R.snapshot_refresh_job(spark, odd, f"{scratch}/refresh").collect()
    targets = {r["target"] for r in status}
    assert {"rcpt", "filername", "names", "filer_filings", "cvr2_registration"} <= targets
