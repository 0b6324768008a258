"""The export loader against a brute-force loader, fixtures of known damage, and load laws."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from ledgerline import tables as tb
from ledgerline.operators.repair import PRESET_RULES, realign_name_fields, naml_positions
from ledgerline.plans import load as L
from ledgerline.plans import manifest as M

from . import brute_load


@pytest.fixture(scope="module", params=["sf001", "odd"])
def case(request, spark):
    data_dir = request.getfixturevalue(request.param)
    lines = tb.read_table(spark, data_dir, "export_lines")
    return data_dir, lines, L.classified_lines(lines), brute_load.load(data_dir)


def test_summary_matches_brute_force(case):
    data_dir, lines, classified, expected = case
    got = {r["path"]: r.asDict() for r in L.load_summary(classified).collect()}
    assert set(got) == set(expected)
    for path, exp in expected.items():
        g = got[path]
        assert (g["num_read"], g["num_loaded"], g["num_rejected"], g["num_absorbed"]) == \
            (exp["num_read"], exp["num_loaded"], exp["num_rejected"], exp["num_absorbed"]), path
        assert g["num_read"] == 1 + g["num_loaded"] + g["num_rejected"] + g["num_absorbed"]


def test_reject_reasons_match_brute_force(case):
    _, _, classified, expected = case
    got = {(r["path"], r["line_no"]): r["reason"]
           for r in L.data_lines(classified).where(F.col("reason").isNotNull()).collect()}
    exp = {(p, n): reason for p, e in expected.items() for n, reason in e["reasons"].items()}
    assert got == exp


def _text(v):
    if v is None:
        return None
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return f"{v:.2f}"
    return str(v)


def _exp_text(v, kind):
    if v is None:
        return None
    t = v.strip(" ")
    if kind in ("int", "bigint"):
        return str(int(t))
    if kind == "decimal":
        return f"{decimal.Decimal(t):.2f}"
    if kind in ("date",):
        return brute_load.mdy_iso(t)
    return v


@pytest.mark.parametrize("target,job", [("filername", L.load_filername_file_job), ("names", L.load_names_file_job),
                                        ("cvr2_registration", L.load_cvr2_registration_file_job),
                                        ("filer_filings", L.load_filer_filings_file_job)])
def test_typed_rows_match_brute_force(spark, case, target, job):
    data_dir, _, _, expected = case
    from ledgerline.sources.schemas import REGISTRY
    cols = REGISTRY[target]
    got = {(r["path"], r["line_no"]): tuple(_text(r[c.name]) for c in cols) for r in job(spark, data_dir).collect()}
    exp = {}
    for path, e in expected.items():
        if e["target"] != target:
            continue
        for n, rec in e["accepted"].items():
            exp[(path, n)] = tuple(_exp_text(rec.get(c.name), c.kind) for c in cols)
    assert got == exp


def test_check_width_and_validate_types_are_consistent(case):
    _, _, classified, expected = case
    widths = {(r["path"], r["line_no"]): r["ok"] for r in L.check_width(classified).collect()}
    for path, e in expected.items():
        for n, reason in e["reasons"].items():
            if reason == "width":
                assert widths[(path, n)] is False
    for r in L.validate_types_view(classified).collect():
        assert r["ok"] == (r["violations"] == 0)


def test_reject_report_covers_every_reject(case):
    _, _, classified, expected = case
    rows = L.reject_report(classified).collect()
    lines = {(r["path"], r["line_no"]) for r in rows}
    assert lines == {(p, n) for p, e in expected.items() for n in e["reasons"]}
    for r in rows:
        if r["reason"] == "utf8":
            assert r["pos"] == 0 and r["column_name"] is None


def test_load_export_writes_tables_and_is_repeatable(spark, scratch, sf001):
    out = f"{scratch}/load-repeat"
    lines = tb.read_table(spark, sf001, "export_lines")
    log = tb.read_table(spark, sf001, "file_imports")
    first = sorted(L.load_export(lines, out, log, "2023-01-04 00:00:00").collect())
    tables_once = {t: tb.read_table(spark, f"{out}/tables", t).count() for t in ("rcpt", "filername", "names")}
    second = sorted(L.load_export(lines, out, log, "2023-01-04 00:00:00").collect())
    assert first == second
    assert tables_once == {t: tb.read_table(spark, f"{out}/tables", t).count() for t in ("rcpt", "filername", "names")}
    audit = spark.read.parquet(f"{out}/file_imports")
    assert audit.count() == len(first)
    assert audit.agg(F.min("pk")).first()[0] == log.agg(F.max("pk")).first()[0] + 1


# Header and rows below are made up for the test; they imitate the export's damage.
NAME_HEADER = ["FILING_ID", "A_NAML", "A_NAMF", "OTHER", "B_NAML", "B_NAMF", "NEXT", "C_NAML", "C_NAMF", "LAST"]
CLEAN = ["7", "Ames", "Jo", "y", "Bell", "Al", "n", "Cruz", "Di", "z"]


@pytest.mark.parametrize("fields", [
    CLEAN,
    ["7", "", "Ames", "Jo", "y", "Bell", "Al", "n", "Cruz", "Di", "z"],
    ["7", "", "Ames", "Jo", "y", "", "Bell", "Al", "n", "", "", "Cruz", "Di", "z"],
])
def test_realign_shifted_names(spark, fields):
    df = spark.createDataFrame([(fields, [h.lower() for h in NAME_HEADER])], "fields array<string>, header array<string>")
    out = df.select(realign_name_fields(F.col("fields"), F.size("header"), naml_positions(F.col("header")))).first()[0]
    assert out == CLEAN


def _lines_frame(spark, path, texts):
    rows = [(path, i + 1, t.encode("utf-8") if isinstance(t, str) else t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "path string, line_no bigint, line binary")


def test_names_split_record_fixture(spark):
    # Made-up committee name split over two lines, as the export does.
    header = "NAMID\tNAML\tNAMF\tNAMT\tNAMS\tMONIKER\tMONIKER_POS\tNAMM\tFULLNAME\tNAML_SEARCH\r"
    lines = _lines_frame(spark, "data/data_20230101/DATA/NAMES_CD.TSV",
                         [header, "501\tRIVER FUND\r", "\t\t\t\t\t\t\t\tRIVER FUND\r"])
    rows = L.load_file(lines, "names").collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["line_no"], r["namid"], r["naml"], r["naml_search"]) == (2, 501, "RIVER FUND", "RIVER FUND")
    assert all(r[c] is None for c in ("namf", "namt", "nams", "moniker", "moniker_pos", "namm", "fullname"))


def test_filername_split_record_keeps_padding(spark):
    # Made-up filer, address and contact details; the padding is deliberate.
    header = "\t".join(["XREF_FILER_ID", "FILER_ID", "FILER_TYPE", "STATUS", "EFFECT_DT", "NAML", "NAMF", "NAMT",
                        "NAMS", "ADR1", "ADR2", "CITY", "ST", "ZIP4", "PHON", "FAX", "EMAIL"])
    head = "900\t900\tCOMMITTEE\tACTIVE\t07/15/2022\tFRIENDS OF AMES"
    tail = "\t".join(["", "", "", "", "", "", "ELM ", "CA", "90000    ", "5550100", "", "a@example.org"])
    lines = _lines_frame(spark, "data/data_20230101/DATA/FILERNAME_CD.TSV", [header, head, tail])
    r = L.load_file(lines, "filername").collect()
    assert len(r) == 1
    r = r[0]
    assert r["effect_dt"] == dt.date(2022, 7, 15)
    assert (r["city"], r["zip4"]) == ("ELM ", "90000    ")
    assert all(r[c] is None for c in ("namf", "namt", "nams", "adr1", "adr2", "fax"))


def test_bad_utf8_and_impossible_dates_are_rejected_alone(spark):
    header = "\t".join(["FILER_ID", "FILING_ID", "PERIOD_ID", "FORM_ID", "FILING_SEQUENCE", "FILING_DATE",
                        "STMNT_TYPE", "STMNT_STATUS", "SESSION_ID", "USER_ID", "SPECIAL_AUDIT", "FINE_AUDIT",
                        "RPT_START", "RPT_END", "RPT_DATE", "FILING_TYPE"])

    # Made-up filing rows; the invalid bytes, impossible day and bad integers are deliberate.
    def row(date, filing="1"):
        return "\t".join(["100", filing, "1", "F460", "0", date, "1", "1", "1", "", "0", "0", "", "", "", ""])

    lines = _lines_frame(spark, "data/data_20230101/DATA/FILER_FILINGS_CD.TSV",
                         [header, row("2/3/2000 12:00:00 AM"), b"\xff\xfe" + row("1/1/2000").encode(),
                          row("2/30/2022"), row("2/3/00"), row("2000-02-03", "-"), row("2000-02-03", "1O"), ""])
    classified = L.classified_lines(lines)
    reasons = {r["line_no"]: r["reason"] for r in L.data_lines(classified).collect()}
    assert reasons == {2: None, 3: "utf8", 4: "type", 5: "type", 6: "type", 7: "type", 8: "width"}
    typed = L.typed_rows(classified, "filer_filings").first()
    assert typed["filing_date"] == dt.date(2000, 2, 3)


def test_rcpt_trailing_fields_trimmed_only_with_guard(spark):
    rules = PRESET_RULES
    base = [str(i) for i in range(63)]
    ok = base + ["", ""]
    bad_guard = list(base)
    bad_guard[20] = "100.50"
    bad_guard = bad_guard + ["", ""]
    df = spark.createDataFrame([(ok,), (bad_guard,)], "fields array<string>")
    from ledgerline.operators.repair import trim_trailing_fields
    out = [r[0] for r in df.select(trim_trailing_fields(F.col("fields"), F.lit("rcpt"), rules)).collect()]
    assert len(out[0]) == 63 and len(out[1]) == 65


def test_strict_checks_char_length_only_when_asked(spark):
    header = "\t".join(["XREF_FILER_ID", "FILER_ID", "FILER_TYPE", "STATUS", "EFFECT_DT", "NAML", "NAMF", "NAMT",
                        "NAMS", "ADR1", "ADR2", "CITY", "ST", "ZIP4", "PHON", "FAX", "EMAIL"])
    # Made-up filer row whose two-letter state code has three letters.
    row = "\t".join(["1", "1", "COMMITTEE", "ACTIVE", "1/2/2020", "AMES", "", "", "", "", "", "ELM", "CAX", "",
                     "", "", ""])
    lines = _lines_frame(spark, "data/data_20230101/DATA/FILERNAME_CD.TSV", [header, row])
    assert L.data_lines(L.classified_lines(lines)).first()["reason"] is None
    assert L.data_lines(L.classified_lines(lines, strict=True)).first()["reason"] == "type"


def test_schema_text_round_trip(tmp_path):
    from ledgerline.sources import schemas
    path = tmp_path / "declared.txt"
    path.write_text("ballot_measures\npk int primary key\nelection_date date\nfiler_id varchar(11)\n"
                    "measure_no char(2)\nmeasure_name varchar(200)\nmeasure_short_name varchar(50)\n"
                    "jurisdiction varchar(50)\n")
    reg = {}
    assert schemas.register_schema_file(str(path), reg) == ["ballot_measures"]
    cols = reg["ballot_measures"]
    assert len(cols) == 6 and cols[0].name == "election_date" and cols[0].kind == "date"


def test_reject_rate_by_snapshot_adds_up(case):
    _, _, classified, expected = case
    rows = L.reject_rate_by_snapshot(classified).collect()
    assert sum(r["rejected"] for r in rows) == sum(len(e["reasons"]) for e in expected.values())
    assert sum(r["lines"] for r in rows) == sum(e["num_loaded"] + len(e["reasons"]) for e in expected.values())


@pytest.mark.parametrize("job,sql", [
    (L.scan_tsv_lines_job, L.SCAN_TSV_LINES_SQL), (L.blank_to_null_job, L.BLANK_TO_NULL_SQL),
    (L.bind_header_job, L.BIND_HEADER_SQL), (L.stitch_broken_rows_job, L.STITCH_BROKEN_ROWS_SQL),
    (L.drop_stray_field_job, L.DROP_STRAY_FIELD_SQL), (L.apply_schema_job, L.APPLY_SCHEMA_SQL),
    (L.normalize_dates_job, L.NORMALIZE_DATES_SQL), (L.load_filer_filings_file_job, L.LOAD_FILER_FILINGS_FILE_SQL),
    (L.load_filername_file_job, L.LOAD_FILERNAME_FILE_SQL), (L.load_names_file_job, L.LOAD_NAMES_FILE_SQL),
    (L.trim_trailing_fields_job, L.TRIM_TRAILING_FIELDS_SQL), (M.file_manifest_job, M.FILE_MANIFEST_SQL),
    (L.realign_name_fields_job, L.REALIGN_NAME_FIELDS_SQL), (L.check_width_job, L.CHECK_WIDTH_SQL),
    (L.validate_types_job, L.VALIDATE_TYPES_SQL), (L.reject_rate_by_table_job, L.REJECT_RATE_BY_TABLE_SQL),
    (L.load_export_job, L.LOAD_EXPORT_SQL), (L.import_audit_job, L.IMPORT_AUDIT_SQL),
    (L.reject_report_job, L.REJECT_REPORT_SQL), (L.patch_known_rows_job, L.PATCH_KNOWN_ROWS_SQL),
    (L.load_cvr2_registration_file_job, L.LOAD_CVR2_REGISTRATION_FILE_SQL),
    (L.reject_rate_by_snapshot_job, L.REJECT_RATE_BY_SNAPSHOT_SQL)],
    ids=lambda x: getattr(x, "__name__", "sql"))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_line_steps_match_sql(spark, request, folder, job, sql):
    from .oracle import assert_matches_sql
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_second_load_into_same_folder_keeps_earlier_audit_rows(spark, scratch, sf001):
    out = f"{scratch}/load-two-days"
    lines = tb.read_table(spark, sf001, "export_lines")
    first_day = lines.where(F.col("path").contains("data_20230102"))
    second_day = lines.where(F.col("path").contains("data_20230103"))
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    try:
        L.load_export(first_day, out, None, "2023-01-02 06:00:00")
        L.load_export(second_day, out, None, "2023-01-03 06:00:00")
        once = sorted(r.pk for r in spark.read.parquet(f"{out}/file_imports").collect())
        L.load_export(second_day, out, None, "2023-01-03 06:00:00")
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    audit = spark.read.parquet(f"{out}/file_imports")
    assert audit.select("load_run").distinct().count() == 2
    files = lines.select("path").distinct().count()
    assert once == sorted(r.pk for r in audit.collect()) == list(range(1, files + 1))
    staged = spark.read.parquet(f"{out}/_staging/classified")
    assert staged.where(F.col("path").contains("data_20230102")).count() == 0
