import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.operators import contributors as C
from ledgerline.plans import load, night
from ledgerline.sources import schemas

from .oracle import assert_matches_sql

# Made-up export files of one night: two amendments of one filing, a memo, and references that lead nowhere.
FILES = {
    "FILER_FILINGS": ["FILER_ID\tFILING_ID\tFORM_ID\tFILING_SEQUENCE\tFILING_DATE\tPERIOD_ID\tRPT_START\tRPT_END",
                      "F1\t7\tF460\t0\t3/4/2020 12:00:00 AM\t5\t\t", "F1\t9\tF460\t0\t3/4/2019\t5\t\t"],
    "FILERNAME": ["FILER_ID\tFILER_TYPE\tEFFECT_DT\tNAML\tNAMF\tNAMT\tNAMS", "F1\tCOMMITTEE\t1/1/2019\tAmes\tJo\t\t"],
    "FILING_PERIOD": ["PERIOD_ID\tSTART_DATE\tEND_DATE\tPERIOD_DESC", "5\t1/1/2020\t3/31/2020\tQ1"],
    "EXPN": ["FILING_ID\tAMEND_ID\tAMOUNT\tMEMO_REFNO", "7\t0\t10.00\t", "7\t1\t2.50\tM1", "7\t1\t4\tM2", "8\t0\t1\tM2",
             "7\t1\tten\tM1"],
    "DEBT": ["FILING_ID\tAMEND_ID\tAMT_INCUR\tAMT_PAID", "7\t0\t100\t"],
    "RCPT": ["FILING_ID\tAMEND_ID\tAMOUNT\tMEMO_REFNO", "7\t0\t1.00\t", "7\t0\t1.00\t"],
    "LOAN": ["FILING_ID\tAMEND_ID\t" + "\t".join(f"LOAN_AMT{i}" for i in range(1, 9)), "7\t0\t5" + "\t" * 7],
    "TEXT_MEMO": ["FILING_ID\tREF_NO", "7\tM1", "7\tM9"],
    "IMAGE_LINKS": ["FILING_ID\tFILING_ID", "7\t7"],
}


def _night(spark):
    rows = [(f"data/data_20230105/DATA/{name}_CD.TSV", 10 * i + 1, line.encode())
            for name, lines in FILES.items() for i, line in enumerate(lines)]
    rows.append(("data/data_20230104/DATA/RCPT_CD.TSV", 1, b"FILING_ID"))
    return spark.createDataFrame(rows, "path string, line_no bigint, line binary")


def test_report_comes_from_the_loaded_files(spark, scratch):
    forms = spark.createDataFrame([("F460", "Campaign Statement")], "form_type string, form_name string")
    rows = night.export_filing_report(_night(spark), forms, f"{scratch}/night-report").collect()
    assert len(rows) == 1
    row = rows[0]
    assert (row["filer_id"], row["filing_id"], row["name"], row["filing_date"]) == ("F1", 7, "Jo Ames", dt.date(2020, 3, 4))
    assert row["amounts"] == {"expn-amount": Decimal("6.50"), "debt-amt_incur": Decimal("100.00"),
                              "rcpt-amount": Decimal("2.00"), "loan-loan_amt1": Decimal("5.00")}
    assert row["total"] == Decimal("113.50")
    audit = {r["filename"].split("/")[-1]: r["num_read"] for r in
             spark.read.parquet(f"{scratch}/night-report/file_imports").collect()}
    assert len(audit) == len(FILES) and audit["IMAGE_LINKS_CD.TSV"] is None


def test_references_that_lead_nowhere_are_counted(spark, scratch):
    tables = night._load(_night(spark), f"{scratch}/night-links")
    got = {(r[0], r[1]): tuple(r[2:]) for r in night.dangling_references(tables).collect()}
    assert got == {("filer_filings", "filer_id"): (2, 0, 0), ("expn", "filing_id"): (4, 1, 1),
                   ("expn", "memo_refno"): (3, 2, 1), ("debt", "filing_id"): (1, 0, 0), ("rcpt", "filing_id"): (2, 0, 0),
                   ("rcpt", "memo_refno"): (0, 0, 0), ("loan", "filing_id"): (1, 0, 0),
                   ("text_memo", "filing_id"): (2, 0, 0), ("text_memo", "ref_no"): (2, 1, 1)}


def test_lobbying_spending_sums_latest_amendments(spark):
    # Made-up employers and payments.
    paid = spark.createDataFrame(
        [(1, 0, "Ames", 9.0), (1, 1, "Ames ", 1.0), (1, 1, "AMES", None), (2, None, "ames", 4.0), (3, 0, " ", 5.0)],
        "filing_id int, amend_id int, emplr_naml string, fees double").select(
        "*", F.col("fees").cast("decimal(12,2)").alias("fees_amt"),
        *[F.lit(None).cast("decimal(12,2)").alias(c) for c in ("reimb_amt", "advan_amt")],
        *[F.lit(None).cast("string").alias(c) for c in ("emplr_namt", "emplr_namf", "emplr_nams")])
    filings = spark.createDataFrame([(1, "A", dt.date(2020, 1, 1)), (1, "B", dt.date(2021, 1, 1))],
                                    "filing_id int, filer_id string, filing_date date")
    got = sorted(map(tuple, night.lobbying_spending(paid, filings).collect()), key=str)
    zero = Decimal("0.00")
    assert got == [("AMES", 2020, 2, 2, Decimal("1.00"), zero, zero, Decimal("1.00")),
                   ("AMES", None, 1, 0, Decimal("4.00"), zero, zero, Decimal("4.00"))]


def test_reports_of_a_night_without_their_tables(spark, scratch):
    night_lines = _night(spark)
    forms = spark.createDataFrame([], "form_type string, form_name string")
    only_index = night_lines.where(F.col("path").contains("FILER_FILINGS"))
    rows = night.export_filing_report(only_index, forms, f"{scratch}/night-bare").collect()
    assert [(r["filer_id"], r["name"], r["amounts"], r["total"]) for r in rows] == [("F1", "", {}, Decimal("0.00"))]
    assert night.export_lobbying_spending(night_lines).collect() == []


def test_column_types_follow_the_naming(spark):
    cases = {("expn", "amount"): "decimal", ("lexp", "bene_amt"): "decimal", ("expn", "payee_namt"): "varchar",
             ("loan", "loan_date1"): "date", ("smry", "line_item"): "varchar", ("expn", "line_item"): "int",
             ("filers", "filer_id"): "varchar", ("splt", "filing_id"): "int", ("cvr_so", "cum_beg_dt"): "date"}
    df = spark.createDataFrame(list(cases), "t string, c string")
    got = {(r[0], r[1]): r[2] for r in df.select("t", "c", schemas.kind_by_name(F.col("t"), F.col("c"))).collect()}
    assert got == cases


def test_lines_are_read_once_and_not_shuffled(spark, tiny):
    lines = spark.read.parquet(f"{tiny}/night_lines.parquet")
    plan = load.scan_stitched(lines)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan parquet") == 1
    assert "Exchange" not in plan and "Join" not in plan


def test_published_contributions_match_sql(spark, odd, tiny):
    for folder in (odd, tiny):
        assert_matches_sql(C.publish_contributions_job(spark, folder), folder, C.PUBLISH_CONTRIBUTIONS_SQL)
