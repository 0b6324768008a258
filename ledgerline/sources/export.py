"""Export lines: raw tab-separated files as numbered ragged rows.

An export file is UTF-8 text with a header line of upper-case column names,
tab-separated fields, no quoting and LF line ends (some files add CR).  The
loader keeps each line as an array of text fields so that broken rows can be
repaired before any column is typed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import snapshot_date
from ..session import broadcast_if_small

TSV_SUFFIX_PATTERN = r"([^/]+)_CD\.TSV$"


def target_of(path: Column) -> Column:
    """Table a file loads into: its name before _CD.TSV, lower-cased; NULL for other names."""
    stem = F.regexp_extract(path, TSV_SUFFIX_PATTERN, 1)
    return F.when(stem != "", F.lower(stem))


def split_line(line: Column) -> tuple[Column, Column]:
    """(utf8_ok, fields) of a binary line.

    CRs are removed from both ends only, the rest is split on every tab,
    keeping empty fields.  A line that is not valid UTF-8 gets NULL fields.
    """
    text = line.cast("string")
    ok = F.is_valid_utf8(text)
    fields = F.split(F.regexp_replace(text, r"^\r+|\r+\z", ""), "\t", -1)
    return ok, F.when(ok, fields)


def scan_tsv_lines(lines: DataFrame) -> DataFrame:
    """(path, line_no, utf8_ok, fields) for every export line."""
    ok, fields = split_line(F.col("line"))
    return lines.select("path", "line_no", ok.alias("utf8_ok"), fields.alias("fields"))


def file_headers(scanned: DataFrame) -> DataFrame:
    """Per file: target, lower-cased header names, width and snapshot date.

    One row per file: the header is line 1, and a file whose header is not
    valid UTF-8 gets a NULL header (its load fails).
    """
    heads = scanned.where(F.col("line_no") == 1)
    return heads.select(
        "path", target_of(F.col("path")).alias("target"),
        F.transform("fields", lambda x: F.lower(x)).alias("header"),
        F.size("fields").alias("width"), snapshot_date(F.col("path")).alias("snapshot"))


def bind_header(scanned: DataFrame) -> DataFrame:
    """One row per (data line, header column): the column's name and the line's value there.

    Surplus fields beyond the header are not returned; a short line gives
    NULL values.
    """
    headers = broadcast_if_small(file_headers(scanned).select("path", "header", "width"))
    data = scanned.where((F.col("line_no") > 1) & F.col("utf8_ok"))
    joined = data.join(headers, "path")
    pairs = joined.select("path", "line_no", F.posexplode("header").alias("pos", "column_name"), "fields")
    return pairs.select("path", "line_no", (F.col("pos") + 1).cast("int").alias("column_pos"), "column_name",
                        F.get("fields", F.col("pos")).alias("value"))


def read_export_files(spark: SparkSession, paths, base: str | None = None) -> DataFrame:
    """Read raw export files into (path, line_no, line) rows, numbering lines at scale.

    Lines end at LF only, as a line counter sees them; bytes are kept as
    read, so CRs and invalid UTF-8 survive for the scanner to judge.  Line
    numbers come without sorting a file in one task: each split's rows are
    numbered in read order, and a running total of the earlier splits' row
    counts (one row per split) shifts them.  ``base`` is stripped from the
    front of each path so paths read like the export's own
    (data/data_YYYYMMDD/DATA/NAME_CD.TSV).
    """
    raw = (spark.read.option("lineSep", "\n").text(paths)
           .select(F.col("_metadata.file_path").alias("_file"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_id"),
                   F.col("value").cast("binary").alias("line")))
    blocks = raw.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    numbered = raw.join(offsets.select("_file", "_block", "_first", "_before"), ["_file", "_block"])
    path = F.col("_file")
    if base:
        prefix = base.rstrip("/") + "/"
        path = F.regexp_replace(path, "^(file:)?" + _escape(prefix), "")
    return numbered.select(path.alias("path"),
                           (F.col("_id") - F.col("_first") + F.col("_before") + 1).alias("line_no"), "line")


def _escape(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in text)
