"""Nightly refresh: register new export files, load the newest snapshot, lay tables out, report status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import tables as tb
from ..functions.dates import snapshot_folder
from ..operators.imports import import_status
from ..session import run_dir
from .layout import cluster_tables
from .load import load_export
from .manifest import register_into


def snapshot_refresh(lines: DataFrame, manifest: DataFrame, load_log: DataFrame, out_dir: str,
                     load_time=None) -> DataFrame:
    """Run the nightly steps in order and return the load status per target.

    1. fingerprint the export's files and append unregistered ones to the manifest;
    2. load the newest snapshot's files into typed tables, with rejects and audit rows;
    3. rewrite the loaded tables clustered for lookups;
    4. report the latest load of each target from the manifest and the load log.
    """
    spark = lines.sparkSession
    manifest_dir = f"{out_dir}/export_files"
    register_into(lines, manifest_dir, manifest)
    newest = lines.select(F.max(snapshot_folder(F.col("path")))).scalar()
    todays = lines.where(snapshot_folder(F.col("path")) == newest)
    summary = load_export(todays, out_dir, load_log, load_time)
    loaded = [r["target"] for r in summary.where(F.col("num_loaded") > 0).select("target").distinct().collect()]
    cluster_tables(tb.read_tables(spark, f"{out_dir}/tables", loaded), f"{out_dir}/clustered")
    log = load_log.select("pk", "filename", "num_read", "error_count", "import_dt").unionByName(
        spark.read.parquet(f"{out_dir}/file_imports").select("pk", "filename", "num_read", "error_count",
                                                              "import_dt"))
    return import_status(spark.read.parquet(manifest_dir), log)


def snapshot_refresh_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    target = out_dir or run_dir(spark, "refresh")
    return snapshot_refresh(tb.read_table(spark, data_dir, tb.EXPORT_LINES), tb.read_table(spark, data_dir, tb.MANIFEST),
                            tb.read_table(spark, data_dir, tb.LOAD_LOG), target)
