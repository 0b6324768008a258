"""Lines shared by many documents: SQL over the test tables, and small rows with every odd case."""

import pytest

from ledgerline.llm.repeated_lines import REPEATED_LINES_SQL, drop_repeated_lines, repeated_line_report
from tests.oracle import assert_matches_sql

NOTICE = "All rights reserved by the owners of this site."


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_equals_sql(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    assert_matches_sql(repeated_line_report(spark, data), data, REPEATED_LINES_SQL)


def test_lines_go_everywhere_but_in_the_last_document(spark):
    texts = {
        1: f"{NOTICE}\nfirst\n \t{NOTICE.upper()}\r",
        2: f"one\n{NOTICE}\n{NOTICE}\ntwo\n\nthree\n{NOTICE}",
        3: NOTICE,
        4: f"\n{NOTICE}\n",
        9: f"{NOTICE}\nlast\n{NOTICE}",
        10: None,
        11: "",
        12: "short\nshort",
    }
    rows = [(i, t, i, "own") for i, t in texts.items()] + [(None, NOTICE, 0, "own"), (3, f"{NOTICE}\nagain", 3, "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_lines int, version string")
    found = {(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in drop_repeated_lines(docs).collect()}
    assert found == {
        (1, "first", 3, 2), (2, "one\ntwo\n\nthree", 7, 3), (3, "", 1, 1), (3, "again", 2, 1), (4, "\n", 3, 1),
        (9, texts[9], 3, 0), (10, None, 1, 0), (11, "", 1, 0), (12, "short\nshort", 2, 0), (None, NOTICE, 1, 0)}
    assert drop_repeated_lines(docs).columns == ["doc_id", "text", "version", "n_lines", "n_dropped"]


def test_four_documents_are_too_few_and_empty_tables_stay_empty(spark):
    docs = spark.createDataFrame([(i, NOTICE) for i in range(4)] * 3, "doc_id long, text string")
    assert {(r.text, r.n_dropped) for r in drop_repeated_lines(docs).collect()} == {(NOTICE, 0)}
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_no_python_worker_takes_part(spark, tiny):
    plan = repeated_line_report(spark, tiny)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Pandas" not in plan and "Arrow" not in plan
