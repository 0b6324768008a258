"""Spellings of givers, and gifts over the limit.  All names are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerline.operators import givers

from .oracle import assert_matches_sql

COLUMNS = "ctrib_naml string, ctrib_namf string, ctrib_zip4 string"


def entities(spark, rows):
    df = spark.createDataFrame(rows, COLUMNS)
    found = givers.match_givers(givers.spellings(df, "ctrib_naml", "ctrib_namf", "ctrib_zip4")).collect()
    assert all(r.spellings == sum(o.entity == r.entity for o in found) for r in found)
    assert all(r.entity == min(o.spelling for o in found if o.entity == r.entity) for r in found)
    return {r.spelling: r.entity for r in found}


def test_links_variants(spark):
    out = entities(spark, [("Smith", "John", "90001"), ("SMYTH ", "john", "90001-1234"), ("John", "Smith", "90001"),
                           ("Garcia", "Ana", "90210"), (None, "Nobody", "90000")])
    assert out["SMITH|JOHN|90001"] == out["SMYTH|JOHN|90001"] == out["JOHN|SMITH|90001"]
    assert out["GARCIA|ANA|90210"] != out["SMITH|JOHN|90001"]
    assert len(out) == 4


@pytest.mark.parametrize("one, other", [
    (("Johnson", "Robert", "90001"), ("Jonhson", "Robert", "90002")),
    (("Johnson", "Robert", "90001"), ("Johnson", "Roberrt", "90001-7788")),
    (("Johnson", "Robert", "90001"), ("Robert", "Jhnson", "90001")),
    (("O'Neil & Sons", None, "94301"), ("ONEIL  SONS.", "", "94301")),
    (("Citizens for Better Schools", None, "94301"), ("Citizens for Beter Schools", None, "94301")),
    (("Grünwald", "Zoë", "94301"), ("Grünwald", "Zoë", None)),
    (("Johnson", "Robert", "90001"), ("Jonhson", "Robert", None)),
])
def test_slips_are_one_giver(spark, one, other):
    assert len(set(entities(spark, [one, other]).values())) == 1


@pytest.mark.parametrize("one, other", [
    (("Smith", "John", "90001"), ("Smith", "Jane", "90001")),
    (("Belmab", "Mabbra", "90001"), ("Belnevar", "Mor", "90001")),
    (("Smith", "John", "90001"), ("Smith", "John", "95814")),
    (("Smith", "J", "90001"), ("Smith", "K", "90001")),
    (("Teachers Local 12", None, "90001"), ("Teachers Local 13", None, "90001")),
])
def test_different_givers_stay_apart(spark, one, other):
    assert len(set(entities(spark, [one, other]).values())) == 2


def test_names_in_common_use_are_no_slips(spark):
    others = [(name, first, f"9{i}111") for i, name in enumerate(["Baker", "Cole", "Dunn", "Eaton"]) for first in ("Maria", "Mario")]
    out = entities(spark, [("Lopez", "Maria", "90001"), ("Lopez", "Mario", "90001"), ("Lopez", "Marria", "90001"), *others])
    assert out["LOPEZ|MARIA|90001"] == out["LOPEZ|MARRIA|90001"] != out["LOPEZ|MARIO|90001"]


def test_giver_without_zip_joins_only_a_single_namesake(spark):
    out = entities(spark, [("Smith", "John", "90001"), ("Smith", "John", "95814"), ("Smith", "John", None),
                           ("Reed", "Ada", "90001"), ("Reed", "Ada", None)])
    assert len({v for k, v in out.items() if k.startswith("SMITH")}) == 3
    assert len({v for k, v in out.items() if k.startswith("REED")}) == 1


def test_gifts_over_the_limit(spark):
    day, later = dt.date(2022, 3, 1), dt.date(2023, 1, 1)
    rows = [(1, 0, "Johnson", "Robert", "90001", day, 3000), (1, 0, "Jonhson", "Robert", "90001", day, 1500),
            (2, 0, "Robert", "Johnson", "90001", day, 401), (2, 0, "Johnson", "Robert", "90001", later, 4900),
            (3, 0, "Reed", "Ada", "90001", day, 9000), (3, 1, "Reed", "Ada", "90001", day, 9000),
            (3, 1, "Reed", "Ada", "90001", day, -4500), (4, 0, "Reed", "Ada", "90001", day, 9000),
            (1, None, "Old", "Amendment", "90001", day, 9000), (1, 0, None, "Unnamed", "90001", day, 9000),
            (1, 0, "Undated", "Gift", "90001", None, 9000), (1, 0, "No", "Amount", "90001", day, None)]
    gifts = spark.createDataFrame([(*r[:6], None if r[6] is None else Decimal(r[6])) for r in rows],
                                  "filing_id long, amend_id int, enty_naml string, enty_namf string, enty_zip4 string, "
                                  "ctrib_date date, amount decimal(12,2)")
    filings = spark.createDataFrame([(1, "A"), (1, "A"), (2, "A"), (3, "A"), (3, "B")], "filing_id long, filer_id string")
    known = givers.match_givers(givers.spellings(gifts, *givers.GIVER_COLUMNS["late_gifts"]))
    found = {tuple(r) for r in givers.over_limit_givers(gifts, filings, known).collect()}
    assert found == {("A", "JOHNSON|ROBERT|90001", 2022, 3, 3, Decimal("4901.00")),
                     ("A", "OLD|AMENDMENT|90001", 2022, 1, 1, Decimal("9000.00"))}


SUMS_SQL = """
WITH latest AS (
  SELECT g.* FROM late_gifts g JOIN (SELECT filing_id, max(amend_id) AS mx FROM late_gifts GROUP BY 1) m USING (filing_id)
  WHERE coalesce(m.mx, 0) = 0 OR g.amend_id = m.mx
), spelled AS (
  SELECT *, upper(trim(coalesce(enty_naml, ''))) || '|' || upper(trim(coalesce(enty_namf, ''))) || '|'
            || coalesce(substring(trim(enty_zip4), 1, 5), '') AS spelling
  FROM latest WHERE trim(coalesce(enty_naml, '')) <> '' AND amount IS NOT NULL AND ctrib_date IS NOT NULL
)
SELECT filer_id, spelling AS entity, year(ctrib_date)::INTEGER AS year, count(*) AS gifts, 1 AS spellings,
       sum(amount)::DECIMAL(22,2) AS amount
FROM spelled JOIN (SELECT DISTINCT filing_id, filer_id FROM filer_filings) USING (filing_id)
GROUP BY ALL HAVING sum(amount) > 4900
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sums_equal_sql_where_each_spelling_stands_alone(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    gifts = spark.read.parquet(f"{data}/late_gifts.parquet")
    alone = givers.spellings(gifts, *givers.GIVER_COLUMNS["late_gifts"]).selectExpr("spelling", "spelling AS entity")
    filings = spark.read.parquet(f"{data}/filer_filings.parquet")
    assert_matches_sql(givers.over_limit_givers(gifts, filings, alone), data, SUMS_SQL)


def test_names_are_compared_once_however_many_bear_them(spark):
    people = [("JOHNSON", "ROBERT", f"9{i:04}") for i in range(60)] + [("JONHSON", "ROBERT", f"9{i:04}") for i in range(2)]
    slips = givers._slips(spark.createDataFrame(people, "a string, b string, zip string")).collect()
    assert [tuple(r) for r in slips] == [("JONHSON", "JOHNSON")]


def test_a_spelling_found_in_two_tables_is_one_giver_wherever_its_bar_stands(spark):
    receipts, gifts = (givers.spellings(spark.createDataFrame([row], COLUMNS), "ctrib_naml", "ctrib_namf", "ctrib_zip4")
                       for row in [("Ames|Bo", "Cy", "90001"), ("Ames", "Bo|Cy", "90001")])
    assert [tuple(r) for r in givers.match_givers(receipts.unionByName(gifts)).collect()] == \
        [("AMES|BO|CY|90001", "AMES|BO|CY|90001", 1, 2)]
