"""Load an export: repair, validate and type every file's lines, with rejects and an audit row.

One pass over the lines does all files at once:

1. rejoin split records whose two lines lie in one split of the input;
2. split each line into fields (invalid UTF-8 lines are rejected alone);
3. bind each file's header and declared types (one small row per file);
4. repair stray, surplus and shifted fields;
5. normalise dates, turn '' into NULL, check widths and types;
6. persist the classified lines once; typed tables, rejects and the audit
   row per file are all read from that copy.

Tables without declared columns are typed by the names in their header.  A
file with an unreadable header, or one naming a column that its declared table
lacks, fails alone: its lines are rejected with reason 'schema' and its audit
row carries NULL counts; the other files load.  Typed tables and rejects
are written beside the old ones and published together as the last step, and
audit rows are a partition keyed by the load time.  A load that stops leaves
the old tables as they were, and a restarted one replaces rather than repeats.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import tables as tb
from ..functions.dates import snapshot_folder
from ..operators.repair import (PRESET_RULES, RepairRules, blank_to_null, drop_stray_field, naml_positions,
                                normalize_dates, patch_known_rows, realign_name_fields, stitch_edges,
                                stitch_within_splits, trim_trailing_fields)
from ..operators.validate import WHITE_SPACE, bad_columns, typed_value, violations
from ..session import broadcast_if_small, cut_lineage, path_exists, run_dir
from ..sources import schemas
from ..sources.export import file_headers, read_export_files, scan_tsv_lines, split_line, target_of
from ..sources.releases import new_release, publish

MISSING = "MISSING"


def typed_headers(scanned: DataFrame, registry=None) -> DataFrame:
    """Per file: header, width, target, declared kinds and lengths, and whether the schema fits."""
    spark = scanned.sparkSession
    headers = file_headers(scanned)
    reg = schemas.REGISTRY if registry is None else registry
    cols = headers.select("path", "target", F.posexplode("header").alias("pos", "column_name"))
    by_name = ~F.col("target").isin(*reg)
    typed = cols.join(schemas.declared_frame(spark, reg), ["target", "column_name"], "left").withColumns({
        "kind": F.when(by_name, schemas.kind_by_name(F.col("target"), F.col("column_name"))).otherwise(F.col("kind")),
        "length": F.when(by_name, schemas.length_by_name(F.col("column_name"))).otherwise(F.col("length"))})
    per_file = typed.groupBy("path").agg(
        F.array_sort(F.collect_list(F.struct("pos", "kind", "length", "not_null"))).alias("_t"),
        F.count_if(F.col("kind").isNull()).alias("_unknown"))
    out = headers.join(per_file, "path", "left")
    return out.select(
        "path", "target", "header", "width", "snapshot",
        F.transform("_t", lambda s: s["kind"]).alias("kinds"),
        F.transform("_t", lambda s: s["length"]).alias("lengths"),
        F.transform("_t", lambda s: F.coalesce(s["not_null"], F.lit(False))).alias("not_null"),
        (F.col("target").isNotNull() & F.col("header").isNotNull() & (F.col("_unknown") == 0)
         & (F.size(F.array_distinct("header")) == F.col("width")) & ~F.array_contains("header", "")).alias("schema_ok"),
        naml_positions(F.col("header")).alias("naml_pos"))


def scan_stitched(lines: DataFrame, rules: RepairRules = PRESET_RULES) -> DataFrame:
    """Lines split into fields, after records split over two lines of one input split were rejoined."""
    ok, fields = split_line(F.col("line"))
    return stitch_within_splits(lines, rules.stitch).select(
        "path", "line_no", target_of(F.col("path")).alias("target"), ok.alias("utf8_ok"), fields.alias("fields"),
        "stitched", "absorbed", "edge")


def prepare_lines(lines: DataFrame, registry=None, rules: RepairRules = PRESET_RULES) -> DataFrame:
    """Every line with its file's header info and the repaired fields of its record.

    Columns: path, target, line_no, utf8_ok, fields (after stitching),
    repaired (after all field repairs), stitched, absorbed, edge, is_header,
    header, width, kinds, lengths, schema_ok.
    """
    headers = scan_tsv_lines(lines.where(F.col("line_no") == 1))
    info = typed_headers(headers, registry).drop("target")
    return repair_fields(scan_stitched(lines, rules).join(broadcast_if_small(info), "path", "left"), rules)


def repair_fields(rows: DataFrame, rules: RepairRules = PRESET_RULES) -> DataFrame:
    """``rows`` (fields and header info) with is_header and the repaired fields."""
    target, width = F.col("target"), F.col("width")
    staged = (rows
              .withColumn("is_header", F.col("line_no") == 1)
              .withColumn("_r1", drop_stray_field(F.col("fields"), target, width, rules))
              .withColumn("_r2", patch_known_rows(F.col("_r1"), target, width, rules))
              .withColumn("_r3", trim_trailing_fields(F.col("_r2"), target, rules)))
    realigned = realign_name_fields(F.col("_r3"), width, F.col("naml_pos")) if rules.realign else F.col("_r3")
    repaired = F.when(F.col("is_header") | ~F.col("utf8_ok"), F.col("fields")).otherwise(realigned)
    return staged.withColumn("repaired", repaired).drop("_r1", "_r2", "_r3")


def classify_lines(prepared: DataFrame, strict: bool = False) -> DataFrame:
    """Add normalised values, violation counts, non-converting columns and the reject reason.

    Reasons: 'utf8', 'schema' (the file cannot load), 'width', 'type'.
    ``strict`` also rejects over-long char values and NULLs in NOT NULL columns.
    """
    fits = F.size("repaired") == F.col("width")
    dated = F.when(fits, normalize_dates(F.col("repaired"), F.col("kinds")))
    out = (prepared.withColumn("values", blank_to_null(dated))
           .withColumn("violations", F.when(fits, violations(F.col("values"), F.col("kinds"), F.col("lengths"),
                                                             strict, F.col("not_null"))))
           .withColumn("bad_columns", F.when(fits, bad_columns(F.col("values"), F.col("header"), F.col("kinds")))))
    reason = (F.when(~F.col("utf8_ok"), "utf8")
              .when(~F.coalesce(F.col("schema_ok"), F.lit(False)), "schema")
              .when(~fits, "width")
              .when((F.col("violations") > 0) | (F.size("bad_columns") > 0), "type"))
    return out.withColumn("reason", F.when(~F.col("is_header") & ~F.col("absorbed"), reason))


def settle_edges(classified: DataFrame, rules: RepairRules = PRESET_RULES, strict: bool = False) -> DataFrame:
    """Rejoin the records that were split between two splits of the input, and classify only their lines again.

    ``classified`` must be stored: it is read once for the edges and once for all other lines.
    """
    if not rules.stitch:
        return classified
    edges = cut_lineage(stitch_edges(classified.where("edge"), rules.stitch))
    settled = cut_lineage(classify_lines(repair_fields(edges, rules), strict))
    return classified.where(~F.col("edge")).unionByName(settled)


def classified_lines(lines: DataFrame, registry=None, rules: RepairRules = PRESET_RULES,
                     strict: bool = False) -> DataFrame:
    """Classified lines, materialised once in the checkpoint folder.

    The repairs are large array expressions; every report derived from
    them (rejects, widths, typed rows, rates) reads this one copy, so the
    lines are repaired once and the optimizer never copies the expressions
    into each consumer's filters.
    """
    return settle_edges(cut_lineage(classify_lines(prepare_lines(lines, registry, rules), strict)), rules, strict)


def data_lines(classified: DataFrame) -> DataFrame:
    """Records of data lines: not the header, not a tail absorbed into its head."""
    return classified.where(~F.col("is_header") & ~F.col("absorbed"))


def load_summary(classified: DataFrame) -> DataFrame:
    """Per file: target, lines read (header included), loaded, rejected and absorbed lines."""
    is_data = ~F.col("is_header") & ~F.col("absorbed")
    return classified.groupBy("path").agg(
        F.first("target", ignorenulls=True).alias("target"),
        F.count(F.lit(1)).alias("num_read"),
        F.count_if(is_data & F.col("reason").isNull()).alias("num_loaded"),
        F.count_if(is_data & F.col("reason").isNotNull()).alias("num_rejected"),
        F.count_if(F.col("absorbed")).alias("num_absorbed"))


def reject_report(classified: DataFrame) -> DataFrame:
    """Field-by-field view of each rejected line; absent values and surplus fields read MISSING."""
    rejected = data_lines(classified).where(F.col("reason").isNotNull())
    utf8 = rejected.where(~F.col("utf8_ok")).select(
        "path", "line_no", F.lit(0).alias("pos"), F.lit(None).cast("string").alias("column_name"),
        F.lit(None).cast("string").alias("value"), "reason")
    text = rejected.where(F.col("utf8_ok"))
    n = F.greatest(F.coalesce(F.col("width"), F.lit(0)), F.size("repaired"))
    exploded = text.select("path", "line_no", "reason", "header", "repaired", "width",
                           F.explode(F.sequence(F.lit(0), n - 1)).alias("pos"))
    view = exploded.select(
        "path", "line_no", F.col("pos").cast("int").alias("pos"),
        F.when(F.col("pos") < F.coalesce(F.col("width"), F.lit(0)), F.get("header", F.col("pos")))
        .otherwise(F.lit(MISSING)).alias("column_name"),
        F.when(F.col("pos") < F.size("repaired"), F.get("repaired", F.col("pos")))
        .otherwise(F.lit(MISSING)).alias("value"),
        "reason")
    return view.unionByName(utf8)


def complete_registry(classified: DataFrame, registry=None) -> dict[str, list[schemas.Column]]:
    """The registry plus the columns of each loaded table it lacks, as its newest header names them."""
    reg = schemas.REGISTRY if registry is None else registry
    heads = classified.where(F.col("is_header") & F.col("schema_ok") & ~F.col("target").isin(*reg))
    newest = heads.groupBy("target").agg(F.max_by(F.struct("header", "kinds", "lengths"), "path").alias("_h"))
    return {**reg, **{row["target"]: [schemas.Column(*c) for c in zip(*row["_h"])] for row in newest.collect()}}


def typed_rows(classified: DataFrame, target: str, registry=None, header: list[str] | None = None) -> DataFrame:
    """Accepted records of one target as typed rows (path, line_no, declared columns).

    When all of the target's files share one header (the usual case, or
    ``header`` is given for the rows passed in) each column's position is a
    constant; otherwise it is looked up per row.
    """
    reg = schemas.REGISTRY if registry is None else registry
    columns = (reg if target in reg else complete_registry(classified, reg))[target]
    accepted = data_lines(classified).where((F.col("target") == target) & F.col("reason").isNull())
    if header is not None:
        headers = [header]
    else:
        headers = [r[0] for r in classified.where((F.col("target") == target) & F.col("is_header"))
                   .select("header").distinct().limit(2).collect()]
    out = [F.col("path"), F.col("line_no")]
    for c in columns:
        dtype = c.spark_type().simpleString()
        if len(headers) == 1:
            pos = F.lit(headers[0].index(c.name) if c.name in headers[0] else -1)
        else:
            pos = F.array_position("header", F.lit(c.name)) - 1
        out.append(typed_value(F.get("values", pos), c.kind, dtype).cast(dtype).alias(c.name))
    return accepted.select(*out)


def import_audit(summary: DataFrame, failed: DataFrame, load_log: DataFrame, load_time) -> DataFrame:
    """One load-log row per file: pk continuing the log, path, lines read, rejects, load time.

    A failed file keeps its row with NULL counts.
    """
    base = load_log.select(F.coalesce(F.max("pk"), F.lit(0))).scalar()
    flagged = summary.join(failed, "path", "left")
    ok = F.coalesce(~F.col("_failed"), F.lit(True))
    numbered = flagged.withColumn("_rank", F.row_number().over(Window.orderBy("path")))
    return numbered.select(
        (base + F.col("_rank")).cast("long").alias("pk"), F.col("path").alias("filename"),
        F.when(ok, F.col("num_read")).alias("num_read"), F.when(ok, F.col("num_rejected")).alias("error_count"),
        F.lit(load_time).cast("timestamp_ntz").alias("import_dt"))


def failed_files(classified: DataFrame) -> DataFrame:
    """Files whose load fails as a whole (no declared schema for the header)."""
    return classified.where(F.col("is_header")).select(
        "path", (~F.coalesce(F.col("schema_ok"), F.lit(False))).alias("_failed"))


def default_load_time(lines: DataFrame) -> Column:
    """Midnight of the newest snapshot in the lines: a load time that depends only on the data."""
    from ..functions.dates import snapshot_date
    newest = lines.select(F.max(snapshot_date(F.col("path")))).scalar()
    return newest.cast("timestamp_ntz")


def continued_log(spark: SparkSession, load_log: DataFrame | None, written: str, load_time: Column) -> DataFrame:
    """The highest key in use, as a one-row log: of the given log and of earlier loads into the same folder.

    Rows of this very load time are about to be replaced, so repeating the
    newest load gives the same keys again.
    """
    keys = [0]
    if load_log is not None:
        keys.append(load_log.agg(F.max("pk")).first()[0] or 0)
    if path_exists(spark, written):
        others = spark.read.parquet(written).where(F.col("import_dt") != load_time.cast("timestamp_ntz"))
        keys.append(others.agg(F.max("pk")).first()[0] or 0)
    return spark.createDataFrame([(max(keys),)], "pk bigint")


def load_export(lines: DataFrame, out_dir: str, load_log: DataFrame | None = None, load_time=None,
                registry=None, rules: RepairRules = PRESET_RULES, strict: bool = False) -> DataFrame:
    """Load every export file: write typed tables, rejects and audit rows; return the per-file summary.

    ``<out_dir>/tables`` becomes a data folder for the reports: ``read_table``
    finds each target's newest loaded snapshot there, and the table ``rejects``.
    A load replaces all of these in one step once everything is written;
    tables of targets that the lines lack stay.  ``<out_dir>/file_imports``
    receives the audit rows, one partition per load time.  Paths not ending in
    _CD.TSV only get an audit row.  ``lines`` has (path, line_no, line).
    """
    spark = lines.sparkSession
    reg = schemas.REGISTRY if registry is None else registry
    staging = f"{out_dir}/_staging/classified"
    classify_lines(prepare_lines(lines, reg, rules), strict).write.mode("overwrite") \
        .option("partitionOverwriteMode", "static").partitionBy("target").parquet(staging)
    classified = settle_edges(spark.read.parquet(staging), rules, strict)

    summary = load_summary(classified)
    failed = failed_files(classified)
    reg = complete_registry(classified, reg)

    newest = (classified.where(F.col("is_header") & F.col("schema_ok"))
              .select("target", F.struct("path", "header").alias("_file"),
                      snapshot_folder(F.col("path")).alias("_folder"))
              .groupBy("target").agg(F.max_by("_file", "_folder").alias("_file")))
    data_dir = f"{out_dir}/tables"
    release, writes, names = new_release(data_dir), [], [tb.REJECTS]
    for row in newest.collect():
        path, header = row["_file"]["path"], list(row["_file"]["header"])
        own = classified.where((F.col("target") == row["target"]) & (F.col("path") == path))
        rows = typed_rows(own, row["target"], reg, header).drop("path", "line_no")
        writes.append((rows.write, tb.table_path(release, row["target"])))
        names.append(row["target"])
    exported = F.col("target").isNotNull()
    writes.append((reject_report(classified.where(exported)).write, tb.table_path(release, tb.REJECTS)))

    when = F.lit(load_time) if load_time is not None else default_load_time(lines)
    log = continued_log(spark, load_log, f"{out_dir}/file_imports", when)
    audit = import_audit(summary, failed, log, when)
    writes.append((audit.withColumn("load_run", F.date_format("import_dt", "yyyyMMddHHmmss")).write
                   .mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load_run"),
                   f"{out_dir}/file_imports"))
    write_all(writes)
    publish(spark, data_dir, release, names)
    return summary.where(exported).select("path", "target", "num_read", "num_loaded", "num_rejected", "num_absorbed")


def write_all(writes, threads: int = 8) -> None:
    """Run independent writes as concurrent Spark jobs; every write finishes before an error is raised.

    The typed tables, rejects and audit rows read the same staged lines and
    write different folders, so the scheduler can run them side by side and a
    small target does not wait behind a large one.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(threads, len(writes)))) as pool:
        futures = [pool.submit(writer.parquet, path) for writer, path in writes]
    errors = [f.exception() for f in futures if f.exception() is not None]
    if errors:
        raise errors[0]


def load_export_dir(spark: SparkSession, export_root: str, out_dir: str, load_log: DataFrame | None = None,
                    load_time=None, pattern: str = "data/*/DATA/*_CD.TSV", **options) -> DataFrame:
    """Load export files straight from disk (``<export_root>/data/data_YYYYMMDD/DATA/*_CD.TSV``)."""
    lines = read_export_files(spark, f"{export_root.rstrip('/')}/{pattern}", base=export_root)
    return load_export(lines, out_dir, load_log, load_time, **options)


def reject_rate_by_table(classified: DataFrame) -> DataFrame:
    """Per target over all files: lines read, rejected lines by reason, and the reject share."""
    is_data = ~F.col("is_header") & ~F.col("absorbed")
    rej = is_data & F.col("reason").isNotNull()
    per = classified.where(F.col("target").isNotNull()).groupBy("target").agg(
        F.countDistinct("path").alias("files"), F.count(F.lit(1)).alias("num_read"),
        F.count_if(rej).alias("rejected"), F.count_if(rej & (F.col("reason") == "utf8")).alias("utf8"),
        F.count_if(rej & (F.col("reason") == "width")).alias("width"),
        F.count_if(rej & (F.col("reason") == "type")).alias("type"))
    data_count = F.col("num_read") - F.col("files")
    return per.select("target", "files", "num_read", "rejected", "utf8", "width", "type",
                      F.when(data_count > 0, F.col("rejected") / data_count).otherwise(F.lit(0.0))
                      .alias("reject_share"))


def reject_rate_by_snapshot(classified: DataFrame) -> DataFrame:
    """Per target and snapshot: data lines, rejected lines and the reject share.

    Shows whether one day's export is worse than the others before its
    tables replace the previous day's.
    """
    from ..functions.dates import snapshot_date
    data = data_lines(classified).where(F.col("target").isNotNull())
    per = data.groupBy("target", snapshot_date(F.col("path")).alias("snapshot")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("reason").isNotNull()).alias("rejected"))
    return per.select("target", "snapshot", "lines", "rejected",
                      F.when(F.col("lines") > 0, F.col("rejected") / F.col("lines")).otherwise(F.lit(0.0))
                      .alias("reject_share"))


# ---- per-step views of the same pipeline ---------------------------------------

def stitched_lines(lines: DataFrame, rules: RepairRules = PRESET_RULES) -> DataFrame:
    """Every line with split records rejoined: heads carry their tails, tails disappear."""
    scanned = cut_lineage(scan_stitched(lines, rules))
    settled = stitch_edges(scanned.where("edge"), rules.stitch)
    return scanned.where(~F.col("edge")).unionByName(settled).where(~F.col("absorbed")).select("path", "line_no", "fields")


def _raw_with_headers(lines: DataFrame, registry=None) -> DataFrame:
    scanned = scan_tsv_lines(lines).withColumn("target", target_of(F.col("path")))
    info = typed_headers(scanned, registry).drop("target")
    return scanned.where(F.col("utf8_ok")).join(broadcast_if_small(info), "path", "left")


def stray_field_view(lines: DataFrame, rules: RepairRules = PRESET_RULES) -> DataFrame:
    """Lines of the stray-field files (header included) after the stray-field repair, with a changed flag."""
    rows = _raw_with_headers(lines).where(F.col("target").isin(*rules.stray_targets))
    fixed = F.when(F.col("line_no") > 1, drop_stray_field(F.col("fields"), F.col("target"), F.col("width"), rules)) \
        .otherwise(F.col("fields"))
    return rows.select("path", "line_no", fixed.alias("_f"), "fields").select(
        "path", "line_no", F.col("_f").alias("fields"), (F.size("_f") != F.size("fields")).alias("changed"))


def patch_view(lines: DataFrame, rules: RepairRules = PRESET_RULES) -> DataFrame:
    """Lines of the patched file (header included) after deleting listed surplus fields, with a changed flag."""
    rows = _raw_with_headers(lines).where(F.col("target") == rules.patch_target)
    fixed = F.when(F.col("line_no") > 1, patch_known_rows(F.col("fields"), F.col("target"), F.col("width"), rules)) \
        .otherwise(F.col("fields"))
    return rows.select("path", "line_no", fixed.alias("_f"), "fields").select(
        "path", "line_no", F.col("_f").alias("fields"), (F.size("_f") != F.size("fields")).alias("changed"))


def trim_view(lines: DataFrame, rules: RepairRules = PRESET_RULES) -> DataFrame:
    """Lines of the trimmed files (header included) after dropping surplus trailing fields, with a changed flag."""
    targets = [r.target for r in rules.trims]
    rows = _raw_with_headers(lines).where(F.col("target").isin(*targets))
    fixed = F.when(F.col("line_no") > 1, trim_trailing_fields(F.col("fields"), F.col("target"), rules)) \
        .otherwise(F.col("fields"))
    return rows.select("path", "line_no", fixed.alias("_f"), "fields").select(
        "path", "line_no", F.col("_f").alias("fields"), (F.size("_f") != F.size("fields")).alias("changed"))


def realign_view(lines: DataFrame) -> DataFrame:
    """Data lines of every file after deleting empty runs before last-name columns, with a changed flag."""
    rows = _raw_with_headers(lines).where(F.col("line_no") > 1)
    fixed = realign_name_fields(F.col("fields"), F.col("width"), F.col("naml_pos"))
    return rows.select("path", "line_no", fixed.alias("_f"), "fields").select(
        "path", "line_no", F.col("_f").alias("fields"), (F.size("_f") != F.size("fields")).alias("changed"))


def check_width(classified: DataFrame) -> DataFrame:
    """Per data record after all repairs: its width, the header's width, and whether they agree."""
    rows = data_lines(classified).where(F.col("utf8_ok"))
    return rows.select("path", "line_no", F.size("repaired").alias("width_now"), F.col("width").alias("expected")) \
        .select("path", "line_no", F.col("width_now").cast("int").alias("width"),
                F.col("expected").cast("int").alias("expected"),
                (F.col("width_now") == F.col("expected")).alias("ok"))


def normalize_dates_view(lines: DataFrame) -> DataFrame:
    """Data lines as split, with M/D/YYYY values in declared date columns rewritten as yyyy-MM-dd."""
    rows = _raw_with_headers(lines).where(F.col("line_no") > 1)
    kinds = F.coalesce(F.col("kinds"), F.array().cast("array<string>"))
    return rows.select("path", "line_no", normalize_dates(F.col("fields"), kinds).alias("fields"))


def blank_to_null_view(lines: DataFrame) -> DataFrame:
    """Data lines as split, with exactly empty fields turned into NULL."""
    rows = _raw_with_headers(lines).where(F.col("line_no") > 1)
    return rows.select("path", "line_no", blank_to_null(F.col("fields")).alias("fields"))


def validate_types_view(classified: DataFrame) -> DataFrame:
    """Per repaired record of the header's width: how many values break their declared shape."""
    rows = data_lines(classified).where(F.col("utf8_ok") & (F.size("repaired") == F.col("width")))
    return rows.select("path", "line_no", F.col("violations").cast("int").alias("violations"),
                       (F.col("violations") == 0).alias("ok"))


def apply_schema_view(lines: DataFrame, registry=None) -> DataFrame:
    """Per data line of the header's width, as split: the columns whose text will not convert."""
    rows = _raw_with_headers(lines, registry).where((F.col("line_no") > 1) & (F.size("fields") == F.col("width")))
    values = blank_to_null(F.col("fields"))
    kinds = F.coalesce(F.col("kinds"), F.array_repeat(F.lit(None).cast("string"), F.col("width")))
    return rows.select("path", "line_no", bad_columns(values, F.col("header"), kinds).alias("bad_columns"))


# ---- jobs over a data folder -------------------------------------------------

def _lines(spark, data_dir):
    return tb.read_table(spark, data_dir, tb.EXPORT_LINES)


def _classified(spark, data_dir):
    return classified_lines(_lines(spark, data_dir))


def scan_tsv_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_tsv_lines(_lines(spark, data_dir))


def bind_header_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..sources.export import bind_header
    return bind_header(scan_tsv_lines(_lines(spark, data_dir)))


def stitch_broken_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stitched_lines(_lines(spark, data_dir))


def drop_stray_field_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stray_field_view(_lines(spark, data_dir))


def patch_known_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return patch_view(_lines(spark, data_dir))


def trim_trailing_fields_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trim_view(_lines(spark, data_dir))


def realign_name_fields_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return realign_view(_lines(spark, data_dir))


def check_width_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_width(_classified(spark, data_dir))


def normalize_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_dates_view(_lines(spark, data_dir))


def blank_to_null_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return blank_to_null_view(_lines(spark, data_dir))


def validate_types_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_types_view(_classified(spark, data_dir))


def apply_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return apply_schema_view(_lines(spark, data_dir))


def reject_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reject_report(_classified(spark, data_dir))


def reject_rate_by_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reject_rate_by_table(_classified(spark, data_dir))


def reject_rate_by_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reject_rate_by_snapshot(_classified(spark, data_dir))


def load_export_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, load_time=None) -> DataFrame:
    """Load the folder's export lines into a fresh output folder; return the per-file summary."""
    target = out_dir or run_dir(spark, "load_export")
    summary = load_export(_lines(spark, data_dir), target, tb.read_table(spark, data_dir, tb.LOAD_LOG), load_time)
    return summary


def import_audit_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, load_time=None) -> DataFrame:
    """Run the load and return the audit rows it appended to the load log."""
    target = out_dir or run_dir(spark, "load_export")
    load_export(_lines(spark, data_dir), target, tb.read_table(spark, data_dir, tb.LOAD_LOG), load_time)
    return spark.read.parquet(f"{target}/file_imports").drop("load_run")


def load_file(lines: DataFrame, target: str, paths=None, registry=None,
              rules: RepairRules = PRESET_RULES) -> DataFrame:
    """Typed rows (path, line_no, declared columns) of one target's files, or of the given paths."""
    chosen = lines.where(target_of(F.col("path")) == target)
    if paths is not None:
        chosen = chosen.where(F.col("path").isin(*list(paths)))
    return typed_rows(classified_lines(chosen, registry, rules), target, registry)


def load_filername_file_job(spark: SparkSession, data_dir: str, paths=None) -> DataFrame:
    return load_file(_lines(spark, data_dir), "filername", paths)


def load_names_file_job(spark: SparkSession, data_dir: str, paths=None) -> DataFrame:
    return load_file(_lines(spark, data_dir), "names", paths)


def load_cvr2_registration_file_job(spark: SparkSession, data_dir: str, paths=None) -> DataFrame:
    return load_file(_lines(spark, data_dir), "cvr2_registration", paths)


def load_filer_filings_file_job(spark: SparkSession, data_dir: str, paths=None) -> DataFrame:
    return load_file(_lines(spark, data_dir), "filer_filings", paths)



# ---- the line-level steps stated as SQL (DuckDB), checked by the tests -------------

_SPLIT_SQL = r"""
WITH s AS (
  SELECT path, line_no, try(decode(line)) IS NOT NULL AS utf8_ok,
         CASE WHEN try(decode(line)) IS NOT NULL
              THEN string_split(regexp_replace(try(decode(line)), '^\r+|\r+$', '', 'g'), chr(9)) END AS fields,
         lower(regexp_extract(path, '([^/]+)_CD\.TSV$', 1)) AS target
  FROM export_lines
)"""

SCAN_TSV_LINES_SQL = _SPLIT_SQL + "\nSELECT path, line_no, utf8_ok, fields FROM s"

BLANK_TO_NULL_SQL = _SPLIT_SQL + """
SELECT path, line_no, list_transform(fields, lambda x: nullif(x, '')) AS fields FROM s
WHERE utf8_ok AND line_no > 1
"""

BIND_HEADER_SQL = _SPLIT_SQL + """
, h AS (SELECT path, list_transform(fields, lambda x: lower(x)) AS header FROM s WHERE line_no = 1 AND utf8_ok)
SELECT s.path, s.line_no, CAST(p AS INTEGER) AS column_pos, h.header[p] AS column_name, s.fields[p] AS value
FROM s JOIN h USING (path), generate_series(1, len(h.header)) g(p)
WHERE s.line_no > 1 AND s.utf8_ok
"""

STITCH_BROKEN_ROWS_SQL = _SPLIT_SQL + """
, r AS (
  SELECT *, lead(fields) OVER w AS next_fields, lead(line_no) OVER w AS next_no,
         lag(fields) OVER w AS prev_fields, lag(line_no) OVER w AS prev_no
  FROM s WINDOW w AS (PARTITION BY path ORDER BY line_no)
), m AS (
  SELECT *,
    coalesce(line_no > 1 AND next_no = line_no + 1 AND (
      (target = 'filername' AND len(fields) = 6 AND len(next_fields) = 12)
      OR (target = 'names' AND len(fields) = 2 AND len(next_fields) = 9)), false) AS is_head,
    coalesce(prev_no > 1 AND prev_no = line_no - 1 AND (
      (target = 'filername' AND len(prev_fields) = 6 AND len(fields) = 12)
      OR (target = 'names' AND len(prev_fields) = 2 AND len(fields) = 9)), false) AS is_tail
  FROM r
)
SELECT path, line_no, CASE WHEN is_head THEN list_concat(fields, next_fields[2:]) ELSE fields END AS fields
FROM m WHERE NOT is_tail
"""

DROP_STRAY_FIELD_SQL = _SPLIT_SQL + """
, h AS (SELECT path, len(fields) AS w FROM s WHERE line_no = 1 AND utf8_ok)
, c AS (
  SELECT s.path, s.line_no, s.fields,
         coalesce(s.line_no > 1 AND len(s.fields) = h.w + 1 AND s.fields[8] = ''
                  AND regexp_full_match(s.fields[9], '[CLE]?[0-9]+'), false) AS changed
  FROM s JOIN h USING (path)
  WHERE s.utf8_ok AND s.target = 'cvr2_registration'
)
SELECT path, line_no, CASE WHEN changed THEN list_concat(fields[1:7], fields[9:]) ELSE fields END AS fields,
       changed
FROM c
"""


def _declared_values_sql() -> str:
    rows = ", ".join(f"('{t}', '{c.name}', '{c.kind}')" for t, cols in schemas.REGISTRY.items() for c in cols)
    return f"(VALUES {rows}) AS d(target, column_name, kind)"


_MDY_ISO_SQL = r"""(regexp_extract({v}, '^([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{4}})', 3) || '-'
  || lpad(regexp_extract({v}, '^([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{4}})', 1), 2, '0') || '-'
  || lpad(regexp_extract({v}, '^([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{4}})', 2), 2, '0'))"""
_IS_MDY_SQL = r"regexp_matches({v}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')"

_CONVERTS_SQL = r"""(v IS NULL
  OR (kind = 'int' AND regexp_full_match(trim(v), '-?[0-9]+') AND try_cast(trim(v) AS INTEGER) IS NOT NULL)
  OR (kind = 'bigint' AND regexp_full_match(trim(v), '-?[0-9]+') AND try_cast(trim(v) AS BIGINT) IS NOT NULL)
  OR (kind = 'decimal' AND regexp_full_match(trim(v), '-?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})')
      AND try_cast(trim(v) AS DECIMAL(12,2)) IS NOT NULL)
  OR (kind IN ('date', 'datetime') AND (
      (regexp_full_match(trim(v), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(trim(v), '%Y-%m-%d') IS NOT NULL)
      OR (""" + _IS_MDY_SQL.format(v="trim(v)").replace("{{", "{").replace("}}", "}") + """
          AND try_strptime(""" + _MDY_ISO_SQL.format(v="trim(v)").replace("{{", "{").replace("}}", "}") + """,
                           '%Y-%m-%d') IS NOT NULL)))
  OR kind IS NULL OR kind IN ('varchar', 'char'))"""

APPLY_SCHEMA_SQL = _SPLIT_SQL + f"""
, h AS (SELECT path, list_transform(fields, lambda x: lower(x)) AS header FROM s WHERE line_no = 1 AND utf8_ok)
, cells AS (
  SELECT s.path, s.line_no, p, h.header[p] AS column_name, nullif(s.fields[p], '') AS v, d.kind
  FROM s JOIN h USING (path) CROSS JOIN generate_series(1, len(h.header)) g(p)
  LEFT JOIN {_declared_values_sql()} ON d.target = s.target AND d.column_name = h.header[p]
  WHERE s.line_no > 1 AND s.utf8_ok AND len(s.fields) = len(h.header)
)
SELECT path, line_no, coalesce(list(column_name ORDER BY p) FILTER (WHERE NOT {_CONVERTS_SQL}), []) AS bad_columns
FROM cells GROUP BY path, line_no
"""

NORMALIZE_DATES_SQL = _SPLIT_SQL + f"""
, h AS (SELECT path, list_transform(fields, lambda x: lower(x)) AS header FROM s WHERE line_no = 1 AND utf8_ok)
, cells AS (
  SELECT s.path, s.line_no, p, s.fields[p] AS f, d.kind
  FROM s LEFT JOIN h USING (path) CROSS JOIN generate_series(1, len(s.fields)) g(p)
  LEFT JOIN {_declared_values_sql()} ON d.target = s.target AND d.column_name = h.header[p]
  WHERE s.line_no > 1 AND s.utf8_ok
)
SELECT path, line_no,
       list(CASE WHEN kind IN ('date', 'datetime') AND {_IS_MDY_SQL.format(v='f').replace('{{', '{').replace('}}', '}')}
                 THEN {_MDY_ISO_SQL.format(v='f').replace('{{', '{').replace('}}', '}')} ELSE f END ORDER BY p) AS fields
FROM cells GROUP BY path, line_no
"""


def _typed_load_sql(target: str) -> str:
    """Typed rows of one target's files as SQL, for targets whose only repair is stitching."""
    cols = schemas.REGISTRY[target]
    checks, outs = [], []
    for c in cols:
        raw = f"r.fields[list_position(h.header, '{c.name}')]"
        v = f"nullif({raw}, '')"
        if c.kind in ("date", "datetime"):
            v = f"nullif(CASE WHEN {_IS_MDY_SQL.format(v=raw)} THEN {_MDY_ISO_SQL.format(v=raw)} ELSE {raw} END, '')"
        t = f"trim({v})"
        if c.kind == "varchar":
            checks.append(f"coalesce(length({v}) <= {c.length}, true)")
            outs.append(f"{v} AS {c.name}")
        elif c.kind == "int":
            checks.append(f"({v} IS NULL OR (regexp_full_match({t}, '-?[0-9]+') "
                          f"AND try_cast({t} AS INTEGER) IS NOT NULL))")
            outs.append(f"CAST({t} AS INTEGER) AS {c.name}")
        elif c.kind == "date":
            checks.append(f"({v} IS NULL OR (regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                          f"AND try_strptime({t}, '%Y-%m-%d') IS NOT NULL))")
            outs.append(f"CAST(strptime({t}, '%Y-%m-%d') AS DATE) AS {c.name}")
        else:
            outs.append(f"{v} AS {c.name}")
    valid = " AND ".join(checks) if checks else "true"
    stitched = STITCH_BROKEN_ROWS_SQL.replace("SELECT path, line_no, CASE WHEN is_head",
                                              "SELECT path, line_no, target, CASE WHEN is_head")
    return f"""
WITH stitched AS ({stitched}),
h AS (SELECT path, list_transform(fields, lambda x: lower(x)) AS header FROM stitched WHERE line_no = 1),
r AS (
  SELECT st.path, st.line_no, st.fields FROM stitched st JOIN h USING (path)
  WHERE st.target = '{target}' AND st.line_no > 1 AND st.fields IS NOT NULL AND len(st.fields) = len(h.header)
)
SELECT r.path, r.line_no, {", ".join(outs)}
FROM r JOIN h USING (path)
WHERE {valid}
"""


LOAD_FILER_FILINGS_FILE_SQL = _typed_load_sql("filer_filings")
LOAD_FILERNAME_FILE_SQL = _typed_load_sql("filername")
LOAD_NAMES_FILE_SQL = _typed_load_sql("names")


TRIM_TRAILING_FIELDS_SQL = _SPLIT_SQL + r"""
, c AS (
  SELECT path, line_no, fields,
         CASE target WHEN 'rcpt' THEN 63 WHEN 'cvr_campaign_disclosure' THEN 86 END AS w,
         coalesce(line_no > 1 AND CASE target
           WHEN 'rcpt' THEN len(fields) > 63 AND regexp_full_match(fields[1], '[0-9]+')
                AND regexp_full_match(fields[6], '[0-9]+') AND regexp_full_match(fields[21], '[0-9]+')
                AND regexp_full_match(fields[22], '[0-9]+')
           WHEN 'cvr_campaign_disclosure' THEN len(fields) > 86 AND fields[38] IN ('Y', 'N')
                AND fields[39] IN ('Y', 'N') AND fields[40] IN ('Y', 'N') AND fields[41] IN ('Y', 'N')
         END, false) AS applies
  FROM s WHERE utf8_ok AND target IN ('rcpt', 'cvr_campaign_disclosure')
), t AS (
  SELECT *, coalesce(len(fields) - list_position(list_reverse(list_transform(fields, lambda x: x <> '')), true) + 1,
                     0) AS last_text
  FROM c
)
SELECT path, line_no,
       CASE WHEN applies THEN fields[1:greatest(w, last_text)] ELSE fields END AS fields,
       applies AND greatest(w, last_text) < len(fields) AS changed
FROM t
"""


REALIGN_NAME_FIELDS_SQL = r"""
WITH RECURSIVE s AS (
  SELECT path, line_no, try(decode(line)) IS NOT NULL AS utf8_ok,
         CASE WHEN try(decode(line)) IS NOT NULL
              THEN string_split(regexp_replace(try(decode(line)), '^\r+|\r+$', '', 'g'), chr(9)) END AS fields
  FROM export_lines
), h AS (
  SELECT path, list_transform(fields, lambda x: lower(x)) AS header FROM s WHERE line_no = 1 AND utf8_ok
), base AS (
  SELECT s.path, s.line_no, s.fields AS orig, s.fields AS f, len(s.fields) - len(h.header) AS sur,
         list_filter(range(0, len(h.header)), lambda i: suffix(h.header[i + 1], '_naml')) AS pos
  FROM s JOIN h USING (path) WHERE s.line_no > 1 AND s.utf8_ok
), fold(path, line_no, orig, f, sur, pos, k) AS (
  SELECT path, line_no, orig, f, sur, pos, 1 FROM base
  UNION ALL
  SELECT path, line_no, orig,
         CASE WHEN ok THEN list_concat(f[1:p], f[p + run + 1:]) ELSE f END,
         CASE WHEN ok THEN sur - run ELSE sur END, pos, k + 1
  FROM (
    SELECT *, coalesce(f[p + 1] = '' AND first_text > 0 AND first_text - 1 <= sur, false) AS ok,
           first_text - 1 AS run
    FROM (
      SELECT *, pos[k] AS p,
             coalesce(list_position(list_transform(f[pos[k] + 1:], lambda x: x <> ''), true), 0) AS first_text
      FROM fold WHERE k <= len(pos) AND sur > 0
    )
  )
)
SELECT path, line_no, arg_max(f, k) AS fields, len(arg_max(f, k)) <> len(any_value(orig)) AS changed
FROM fold GROUP BY path, line_no
"""


_REPAIRED_SQL = r"""
, h AS (SELECT path, list_transform(fields, lambda x: lower(x)) AS header FROM stitched WHERE line_no = 1)
, d AS (
  SELECT st.path, st.line_no, st.target, st.fields AS f0, h.header
  FROM stitched st JOIN h USING (path) WHERE st.line_no > 1 AND st.fields IS NOT NULL
), r1 AS (
  SELECT *, CASE WHEN target = 'cvr2_registration' AND len(f0) = len(header) + 1 AND f0[8] = ''
                      AND regexp_full_match(f0[9], '[CLE]?[0-9]+') THEN list_concat(f0[1:7], f0[9:])
                 ELSE f0 END AS f1
  FROM d
), r2 AS (
  SELECT *, CASE WHEN target = 'cvr_registration' AND len(f1) = len(header) + 1
                      AND ((f1[1] = '1719434' AND f1[2] = '0') OR (f1[1] = '2329423' AND f1[2] = '0'))
                 THEN list_concat(f1[1:38], f1[40:]) ELSE f1 END AS f2
  FROM r1
), r3 AS (
  SELECT *, coalesce(len(f2) - list_position(list_reverse(list_transform(f2, lambda x: x <> '')), true) + 1, 0)
              AS last_text
  FROM r2
), r4 AS (
  SELECT path, line_no, header,
         CASE WHEN target = 'rcpt' AND len(f2) > 63 AND regexp_full_match(f2[1], '[0-9]+')
                   AND regexp_full_match(f2[6], '[0-9]+') AND regexp_full_match(f2[21], '[0-9]+')
                   AND regexp_full_match(f2[22], '[0-9]+') THEN f2[1:greatest(63, last_text)]
              WHEN target = 'cvr_campaign_disclosure' AND len(f2) > 86 AND f2[38] IN ('Y', 'N')
                   AND f2[39] IN ('Y', 'N') AND f2[40] IN ('Y', 'N') AND f2[41] IN ('Y', 'N')
                   THEN f2[1:greatest(86, last_text)]
              ELSE f2 END AS f
  FROM r3
), base AS (
  SELECT path, line_no, header, f, len(f) - len(header) AS sur,
         list_filter(range(0, len(header)), lambda i: suffix(header[i + 1], '_naml')) AS pos
  FROM r4
), fold(path, line_no, header, f, sur, pos, k) AS (
  SELECT path, line_no, header, f, sur, pos, 1 FROM base
  UNION ALL
  SELECT path, line_no, header,
         CASE WHEN ok THEN list_concat(f[1:p], f[p + run + 1:]) ELSE f END,
         CASE WHEN ok THEN sur - run ELSE sur END, pos, k + 1
  FROM (
    SELECT *, coalesce(f[p + 1] = '' AND first_text > 0 AND first_text - 1 <= sur, false) AS ok,
           first_text - 1 AS run
    FROM (
      SELECT *, pos[k] AS p,
             coalesce(list_position(list_transform(f[pos[k] + 1:], lambda x: x <> ''), true), 0) AS first_text
      FROM fold WHERE k <= len(pos) AND sur > 0
    )
  )
), repaired AS (
  SELECT path, line_no, any_value(header) AS header, arg_max(f, k) AS f FROM fold GROUP BY path, line_no
)"""

CHECK_WIDTH_SQL = "WITH RECURSIVE stitched AS (" + STITCH_BROKEN_ROWS_SQL.replace(
    "SELECT path, line_no, CASE WHEN is_head", "SELECT path, line_no, target, CASE WHEN is_head") + ")" \
    + _REPAIRED_SQL + """
SELECT path, line_no, CAST(len(f) AS INTEGER) AS width, CAST(len(header) AS INTEGER) AS expected,
       len(f) = len(header) AS ok
FROM repaired
"""


def _declared_lengths_sql() -> str:
    rows = ", ".join(f"('{t}', '{c.name}', '{c.kind}', {c.length if c.length is not None else 'NULL'})"
                     for t, cols in schemas.REGISTRY.items() for c in cols)
    return f"(VALUES {rows}) AS d(target, column_name, kind, max_len)"


_STRIPPED_SQL = f"trim(v, '{WHITE_SPACE}')"

_VALUES_SQL = f"""
, cells AS (
  SELECT r.path, r.line_no, p, d.kind, d.max_len,
         nullif(CASE WHEN d.kind IN ('date', 'datetime') AND {_IS_MDY_SQL.format(v='r.f[p]')}
                     THEN {_MDY_ISO_SQL.format(v='r.f[p]')} ELSE r.f[p] END, '') AS v
  FROM repaired r CROSS JOIN generate_series(1, len(r.header)) g(p)
  LEFT JOIN {_declared_lengths_sql()}
    ON d.target = lower(regexp_extract(r.path, '([^/]+)_CD\\.TSV$', 1)) AND d.column_name = r.header[p]
  WHERE len(r.f) = len(r.header)
)"""

VALIDATE_TYPES_SQL = CHECK_WIDTH_SQL[:CHECK_WIDTH_SQL.rindex("SELECT path, line_no, CAST(len(f)")] \
    .rstrip() + _VALUES_SQL + rf"""
, flagged AS (
  SELECT path, line_no,
         CASE WHEN v IS NULL THEN 0
              WHEN kind = 'date' AND NOT regexp_full_match({_STRIPPED_SQL}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN 1
              WHEN kind = 'varchar' AND length({_STRIPPED_SQL}) > max_len THEN 1
              WHEN kind = 'int' AND NOT regexp_full_match({_STRIPPED_SQL}, '-?[0-9]*') THEN 1
              ELSE 0 END AS bad
  FROM cells
)
SELECT path, line_no, CAST(sum(bad) AS INTEGER) AS violations, sum(bad) = 0 AS ok
FROM flagged GROUP BY path, line_no
"""


_BREAKS_SQL = rf"""(v IS NOT NULL AND (
  (kind = 'date' AND NOT regexp_full_match({_STRIPPED_SQL}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'))
  OR (kind = 'varchar' AND length({_STRIPPED_SQL}) > max_len)
  OR (kind = 'int' AND NOT regexp_full_match({_STRIPPED_SQL}, '-?[0-9]*'))))"""

_OUTCOME_SQL = CHECK_WIDTH_SQL[:CHECK_WIDTH_SQL.rindex("SELECT path, line_no, CAST(len(f)")].rstrip() \
    + _VALUES_SQL + f"""
, typed_bad AS (
  SELECT path, line_no, bool_or({_BREAKS_SQL} OR NOT {_CONVERTS_SQL}) AS bad FROM cells GROUP BY path, line_no
), schema_ok AS (
  SELECT h.path, bool_and(d.kind IS NOT NULL) AS ok
  FROM h CROSS JOIN unnest(h.header) AS u(column_name)
  LEFT JOIN {_declared_values_sql()}
    ON d.target = lower(regexp_extract(h.path, '([^/]+)_CD\\.TSV$', 1)) AND d.column_name = u.column_name
  GROUP BY h.path
), rec AS (
  SELECT st.path, st.line_no, st.target,
         CASE WHEN st.fields IS NULL THEN 'utf8'
              WHEN NOT coalesce(so.ok, false) THEN 'schema'
              WHEN len(r.f) <> len(r.header) THEN 'width'
              WHEN tb.bad THEN 'type' END AS reason
  FROM stitched st LEFT JOIN repaired r USING (path, line_no) LEFT JOIN typed_bad tb USING (path, line_no)
  LEFT JOIN schema_ok so USING (path)
  WHERE st.line_no > 1
), per_file AS (
  SELECT path, count(*) AS num_read, any_value(lower(nullif(regexp_extract(path, '([^/]+)_CD\\.TSV$', 1), '')))
           AS target
  FROM export_lines GROUP BY path
)"""

LOAD_EXPORT_SQL = _OUTCOME_SQL + """
SELECT f.path, f.target, f.num_read, count(r.line_no) FILTER (WHERE r.reason IS NULL) AS num_loaded,
       count(r.line_no) FILTER (WHERE r.reason IS NOT NULL) AS num_rejected,
       f.num_read - 1 - count(r.line_no) AS num_absorbed
FROM per_file f LEFT JOIN rec r USING (path)
GROUP BY f.path, f.target, f.num_read
"""

REJECT_RATE_BY_TABLE_SQL = _OUTCOME_SQL + """
, files AS (
  SELECT target, count(*) AS files, sum(num_read) AS num_read FROM per_file WHERE target IS NOT NULL GROUP BY target
), rej AS (
  SELECT target, count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
         count(*) FILTER (WHERE reason = 'utf8') AS utf8, count(*) FILTER (WHERE reason = 'width') AS width,
         count(*) FILTER (WHERE reason = 'type') AS type
  FROM rec WHERE target IS NOT NULL GROUP BY target
)
SELECT f.target, f.files, CAST(f.num_read AS BIGINT) AS num_read, coalesce(r.rejected, 0) AS rejected,
       coalesce(r.utf8, 0) AS utf8, coalesce(r.width, 0) AS width, coalesce(r.type, 0) AS type,
       CASE WHEN f.num_read - f.files > 0 THEN coalesce(r.rejected, 0) / (f.num_read - f.files) ELSE 0.0 END
         AS reject_share
FROM files f LEFT JOIN rej r USING (target)
"""

IMPORT_AUDIT_SQL = _OUTCOME_SQL + r"""
, summary AS (
  SELECT f.path, f.num_read, count(r.line_no) FILTER (WHERE r.reason IS NOT NULL) AS num_rejected
  FROM per_file f LEFT JOIN rec r USING (path) GROUP BY f.path, f.num_read
)
SELECT (SELECT coalesce(max(pk), 0) FROM file_imports) + row_number() OVER (ORDER BY s.path) AS pk,
       s.path AS filename,
       CASE WHEN coalesce(so.ok, false) THEN s.num_read END AS num_read,
       CASE WHEN coalesce(so.ok, false) THEN s.num_rejected END AS error_count,
       CAST((SELECT max(try_strptime(regexp_extract(split_part(path, '/', 2), '^data_(\d{8})$', 1), '%Y%m%d'))
             FROM export_lines) AS TIMESTAMP) AS import_dt
FROM summary s LEFT JOIN schema_ok so USING (path)
"""

REJECT_REPORT_SQL = _OUTCOME_SQL + """
, bad AS (
  SELECT r.path, r.line_no, r.reason, p.header, p.f
  FROM rec r LEFT JOIN repaired p USING (path, line_no) WHERE r.reason IS NOT NULL
)
SELECT path, line_no, 0 AS pos, NULL::VARCHAR AS column_name, NULL::VARCHAR AS value, reason
FROM bad WHERE f IS NULL
UNION ALL
SELECT path, line_no, CAST(i AS INTEGER) AS pos,
       CASE WHEN i < len(header) THEN header[i + 1] ELSE 'MISSING' END AS column_name,
       CASE WHEN i < len(f) THEN f[i + 1] ELSE 'MISSING' END AS value, reason
FROM bad CROSS JOIN range(0, greatest(len(header), len(f))) AS g(i)
WHERE f IS NOT NULL
"""


PATCH_KNOWN_ROWS_SQL = _SPLIT_SQL + """
, h AS (SELECT path, len(fields) AS w FROM s WHERE line_no = 1 AND utf8_ok)
, c AS (
  SELECT s.path, s.line_no, s.fields,
         coalesce(s.line_no > 1 AND len(s.fields) = h.w + 1
                  AND ((s.fields[1] = '1719434' AND s.fields[2] = '0')
                       OR (s.fields[1] = '2329423' AND s.fields[2] = '0')), false) AS changed
  FROM s JOIN h USING (path)
  WHERE s.utf8_ok AND s.target = 'cvr_registration'
)
SELECT path, line_no, CASE WHEN changed THEN list_concat(fields[1:38], fields[40:]) ELSE fields END AS fields,
       changed
FROM c
"""


def _accepted_rows_sql(target: str) -> str:
    """Typed accepted records of one target after every repair, as SQL."""
    outs = []
    for c in schemas.REGISTRY[target]:
        raw = f"r.f[list_position(r.header, '{c.name}')]"
        v = f"nullif({raw}, '')"
        if c.kind in ("date", "datetime"):
            v = f"nullif(CASE WHEN {_IS_MDY_SQL.format(v=raw)} THEN {_MDY_ISO_SQL.format(v=raw)} ELSE {raw} END, '')"
        t = f"trim({v})"
        if c.kind == "int":
            outs.append(f"CAST({t} AS INTEGER) AS {c.name}")
        elif c.kind == "bigint":
            outs.append(f"CAST({t} AS BIGINT) AS {c.name}")
        elif c.kind == "decimal":
            outs.append(f"CAST({t} AS DECIMAL(12,2)) AS {c.name}")
        elif c.kind == "date":
            outs.append(f"CAST(strptime({t}, '%Y-%m-%d') AS DATE) AS {c.name}")
        elif c.kind == "datetime":
            outs.append(f"CAST(strptime({t}, '%Y-%m-%d') AS TIMESTAMP) AS {c.name}")
        else:
            outs.append(f"{v} AS {c.name}")
    return _OUTCOME_SQL + f"""
SELECT r.path, r.line_no, {", ".join(outs)}
FROM repaired r JOIN rec USING (path, line_no)
WHERE rec.reason IS NULL AND rec.target = '{target}'
"""


LOAD_CVR2_REGISTRATION_FILE_SQL = _accepted_rows_sql("cvr2_registration")

REJECT_RATE_BY_SNAPSHOT_SQL = _OUTCOME_SQL + r"""
SELECT target, try_strptime(regexp_extract(split_part(path, '/', 2), '^data_(\d{8})$', 1), '%Y%m%d')::DATE
         AS snapshot,
       count(*) AS lines, count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE reason IS NOT NULL) / count(*) ELSE 0.0 END
         AS reject_share
FROM rec WHERE nullif(target, '') IS NOT NULL GROUP BY 1, 2
"""
