"""File fingerprints: size, line count and SHA-1 of each export file, and manifest registration.

Sizes and line counts are plain aggregations.  SHA-1 is a sequential hash
that cannot be merged across pieces, so each file's lines are hashed in one
task, in line order, streaming Arrow batches through hashlib: memory stays
constant however large the file, and different files hash in parallel.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import tables as tb
from ..functions.dates import iso_text, snapshot_date
from ..session import path_exists, run_dir
from ..sources.export import target_of


def file_sha1(lines: DataFrame) -> DataFrame:
    """(path, sha1_digest) of each file rebuilt from its lines in line_no order."""
    def sha1_stream(batches):
        # Defined here so it travels to the Python workers by value: they
        # need hashlib and pandas, not this package.
        current, hasher = None, None
        for pdf in batches:
            for path, line in zip(pdf["path"], pdf["line"]):
                if path != current:
                    if current is not None:
                        yield pd.DataFrame({"path": [current], "sha1_digest": [hasher.hexdigest()]})
                    current, hasher = path, hashlib.sha1()
                hasher.update(bytes(line))
                hasher.update(b"\n")
        if current is not None:
            yield pd.DataFrame({"path": [current], "sha1_digest": [hasher.hexdigest()]})

    ordered = lines.select("path", "line_no", "line").repartition("path").sortWithinPartitions("path", "line_no")
    return ordered.select("path", "line").mapInPandas(sha1_stream, "path string, sha1_digest string")


def file_manifest(lines: DataFrame) -> DataFrame:
    """Per file: bytes, LF count, SHA-1, target table and snapshot date."""
    sizes = lines.groupBy("path").agg(
        F.sum(F.octet_length("line") + 1).cast("long").alias("num_bytes"),
        F.count(F.lit(1)).alias("num_lines"))
    joined = sizes.join(file_sha1(lines), "path")
    return joined.select(F.col("path").alias("filename"), "num_bytes", "num_lines", "sha1_digest",
                         target_of(F.col("path")).alias("target"), snapshot_date(F.col("path")).alias("snapshot"))


def register_new_files(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Manifest rows for files not yet registered, with keys continuing the manifest's."""
    known = manifest.select(F.col("filename").alias("path")).distinct()
    new_lines = lines.join(known, "path", "left_anti")
    fp = file_manifest(new_lines)
    base = manifest.select(F.coalesce(F.max("pk"), F.lit(0))).scalar()
    numbered = fp.withColumn("_rank", F.row_number().over(Window.orderBy("filename")))
    return numbered.select((base + F.col("_rank")).cast("long").alias("pk"), "filename", "num_bytes",
                           iso_text(F.col("snapshot")).alias("last_mod"), "num_lines", "sha1_digest", "target")


def register_into(lines: DataFrame, manifest_dir: str, seed: DataFrame | None = None) -> DataFrame:
    """Append new files to the manifest table at ``manifest_dir``; return the appended rows.

    The first call seeds the table from ``seed``.  A second call with the
    same lines appends nothing, as every path is then registered.
    """
    spark = lines.sparkSession
    if not path_exists(spark, manifest_dir):
        if seed is None:
            seed = spark.createDataFrame([], "pk bigint, filename string, num_bytes bigint, last_mod string, "
                                             "num_lines bigint, sha1_digest string, target string")
        seed.select("pk", "filename", "num_bytes", "last_mod", "num_lines", "sha1_digest", "target") \
            .write.mode("overwrite").parquet(manifest_dir)
    manifest = spark.read.parquet(manifest_dir)
    new_rows = register_new_files(lines, manifest)
    staged = f"{manifest_dir}_staging"
    new_rows.write.mode("overwrite").parquet(staged)
    appended = spark.read.parquet(staged)
    appended.write.mode("append").parquet(manifest_dir)
    return appended


# ---- jobs over a data folder -------------------------------------------------

def file_manifest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_manifest(tb.read_table(spark, data_dir, tb.EXPORT_LINES))


def register_new_files_job(spark: SparkSession, data_dir: str, manifest_dir: str | None = None) -> DataFrame:
    """Register the folder's export files into a manifest copy seeded from its export_files table."""
    target = manifest_dir or f"{run_dir(spark, 'manifest')}/export_files"
    return register_into(tb.read_table(spark, data_dir, tb.EXPORT_LINES), target,
                         tb.read_table(spark, data_dir, tb.MANIFEST))


# ---- the same results stated as SQL (DuckDB), checked by the tests ----------

FILE_MANIFEST_SQL = r"""
SELECT path AS filename, CAST(sum(octet_length(line) + 1) AS BIGINT) AS num_bytes, count(*) AS num_lines,
       sha1(list_reduce(list(line || '\x0A'::BLOB ORDER BY line_no), lambda a, b: a || b)) AS sha1_digest,
       lower(nullif(regexp_extract(path, '([^/]+)_CD\.TSV$', 1), '')) AS target,
       try_strptime(regexp_extract(split_part(path, '/', 2), '^data_(\d{8})$', 1), '%Y%m%d')::DATE AS snapshot
FROM export_lines GROUP BY path
"""

REGISTER_NEW_FILES_SQL = f"""
WITH m AS ({FILE_MANIFEST_SQL}),
fresh AS (SELECT * FROM m WHERE filename NOT IN (SELECT filename FROM export_files))
SELECT (SELECT coalesce(max(pk), 0) FROM export_files) + row_number() OVER (ORDER BY filename) AS pk,
       filename, num_bytes, strftime(snapshot, '%Y-%m-%d') AS last_mod, num_lines, sha1_digest, target
FROM fresh
"""
