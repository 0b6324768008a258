"""Declared column types of export tables.

The export's file header picks a file's columns and their order; the
declared schema gives each column its type.  Types are the export
documentation's: int, bigint, varchar(n), char(n), decimal(p,s), date and
datetime, optionally followed by NOT NULL.  The registry ships the tables with
exceptions to the export's naming; columns of every other table get their type
from their name (``kind_by_name``), as the export names dates, money and
numbers alike in all tables.  ``register_schema_file`` adds exact declarations,
text lengths included, from the same ``table`` / ``column type`` text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column as SqlColumn
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared types of the export files a snapshot load reads, one column per line
# after the table name, in the export documentation's order.
DECLARED_TEXT = """
filer_filings
filer_id varchar(11)
filing_id int
period_id int
form_id varchar(7)
filing_sequence int
filing_date date
stmnt_type int
stmnt_status int
session_id int
user_id varchar(12)
special_audit int
fine_audit int
rpt_start date
rpt_end date
rpt_date date
filing_type varchar(6)

filername
xref_filer_id varchar(20)
filer_id varchar(11)
filer_type varchar(55)
status varchar(20)
effect_dt date
naml varchar(200)
namf varchar(45)
namt varchar(128)
nams varchar(10)
adr1 varchar(55)
adr2 varchar(55)
city varchar(30)
st char(2)
zip4 varchar(10)
phon varchar(20)
fax varchar(20)
email varchar(60)

names
namid int
naml varchar(200)
namf varchar(50)
namt varchar(100)
nams varchar(30)
moniker varchar(30)
moniker_pos int
namm varchar(30)
fullname varchar(200)
naml_search varchar(200)

cvr2_registration
filing_id int
amend_id int
line_item int
rec_type varchar(4)
form_type varchar(8)
tran_id varchar(20)
entity_cd varchar(3)
entity_id varchar(9)
enty_naml varchar(200)
enty_namf varchar(45)
enty_namt varchar(10)
enty_nams varchar(10)

rcpt
filing_id int
amend_id int
line_item int
rec_type char(4)
form_type varchar(8)
tran_id varchar(20)
entity_cd char(3)
ctrib_naml varchar(200)
ctrib_namf varchar(45)
ctrib_namt varchar(10)
ctrib_nams varchar(10)
ctrib_city varchar(30)
ctrib_st char(2)
ctrib_zip4 varchar(10)
ctrib_emp varchar(200)
ctrib_occ varchar(60)
ctrib_self char(1)
tran_type char(1)
rcpt_date date
date_thru date
amount decimal(12,2)
cum_ytd decimal(12,2)
cum_oth decimal(12,2)
ctrib_dscr varchar(90)
cmte_id varchar(9)
tres_naml varchar(200)
tres_namf varchar(45)
tres_namt varchar(10)
tres_nams varchar(10)
tres_city varchar(30)
tres_st char(2)
tres_zip4 varchar(10)
intr_naml varchar(200)
intr_namf varchar(45)
intr_namt varchar(10)
intr_nams varchar(10)
intr_city varchar(30)
intr_st char(2)
intr_zip4 varchar(10)
intr_emp varchar(200)
intr_occ varchar(60)
intr_self char(1)
cand_naml varchar(200)
cand_namf varchar(45)
cand_namt varchar(10)
cand_nams varchar(10)
office_cd char(3)
offic_dscr varchar(40)
juris_cd char(3)
juris_dscr varchar(40)
dist_no char(3)
off_s_h_cd char(1)
bal_name varchar(200)
bal_num varchar(7)
bal_juris varchar(40)
sup_opp_cd char(1)
memo_code char(1)
memo_refno varchar(20)
bakref_tid varchar(20)
xref_schnm char(2)
xref_match char(1)
int_rate varchar(9)
intr_cmteid varchar(9)
"""

# How the export names its date and money columns, in every table.
DATE_NAMES = r"(date|dt)[0-9]?$|^date_|_eff$|^rpt_(start|end)$|^deadline$"
MONEY_NAMES = r"(?<!n)amt[0-9]?$|^amt_|amount|^aggregate$|_bal$|^(qtr|column)_[a-z0-9]$|^cum_|_total$|_ytd_"
# Columns that hold whole numbers in every table.
INT_NAMES = ("add_type", "adrid", "amend_id", "category", "category_type", "change_no", "code_id", "code_type",
             "contributor_id", "county_cd", "district_cd", "elec_type", "election_type", "employer_id", "entity_type",
             "filing_id", "filing_sequence", "fine_audit", "grace_period", "grp_id", "grp_type", "img_id",
             "img_link_id", "img_link_type", "img_type", "interest_cd", "line_number", "link_type", "lobbyist_id",
             "namid", "parm_definition", "per_grp_type", "period_id", "period_type", "race", "recipient_id", "rpt_id",
             "rpt_type", "session_id", "session_yr_1", "session_yr_2", "show_b", "show_c", "special_audit",
             "stmnt_status", "stmnt_type", "sub_category", "sub_category_type", "yr_of_elec")
# Columns that hold whole numbers in tables matching the pattern and text elsewhere.
INT_IN_TABLES = {
    "entity_cd": "^f501_502$",
    "entity_id": "^lobbying_chg_log$",
    "filer_type": "^(filer_to_filer_type|filer_types|lobbying_chg_log)$",
    "filing_type": "^filings$",
    "firm_id": "^lobbyist_",
    "line_item": "^(?!smry$)",
    "moniker_pos": "^names$",
    "office_cd": "^cvr_e530$",
    "party_cd": "^filer_to_filer_type$",
    "stmt_type": "^f501_502$",
}
# Longest text of columns whose names end alike, where all tables agree.
TEXT_LENGTHS = {"_naml": 200, "_zip4": 10, "_phon": 20, "_fax": 20, "_email": 60, "_refno": 20, "_tid": 20}

_TYPE = re.compile(r"^(int|bigint|varchar|char|decimal|date|datetime)\s*(?:\((\d+)(?:,\s*(\d+))?\))?"
                   r"(\s+not\s+null)?(?:\s+primary\s+key)?$", re.IGNORECASE)


@dataclass(frozen=True)
class Column:
    name: str
    kind: str  # int, bigint, varchar, char, decimal, date, datetime
    length: int | None = None
    scale: int | None = None
    not_null: bool = False

    def spark_type(self) -> T.DataType:
        if self.kind == "int":
            return T.IntegerType()
        if self.kind == "bigint":
            return T.LongType()
        if self.kind == "decimal":
            return T.DecimalType(self.length or 12, self.scale if self.scale is not None else 2)
        if self.kind == "date":
            return T.DateType()
        if self.kind == "datetime":
            return T.TimestampNTZType()
        return T.StringType()


def parse_type(name: str, text: str) -> Column:
    m = _TYPE.match(text.strip())
    if not m:
        raise ValueError(f"unknown declared type for {name}: {text!r}")
    kind = m.group(1).lower()
    length = int(m.group(2)) if m.group(2) else None
    scale = int(m.group(3)) if m.group(3) else None
    if kind == "decimal" and length is None:
        length, scale = 12, 2
    return Column(name, kind, length, scale, bool(m.group(4)))


def read_schema_text(text: str) -> dict[str, list[Column]]:
    """Parse ``table`` lines followed by ``column type`` lines; a row id ``pk`` is left out."""
    out: dict[str, list[Column]] = {}
    current = None
    for raw in text.splitlines():
        line = raw.strip()
        if not line:
            continue
        parts = line.split(None, 1)
        if len(parts) == 1:
            current = parts[0].lower()
            out[current] = []
            continue
        if current is None:
            raise ValueError(f"column before any table: {line!r}")
        name = parts[0].lower()
        if name == "pk":
            continue
        out[current].append(parse_type(name, parts[1]))
    return out


REGISTRY: dict[str, list[Column]] = read_schema_text(DECLARED_TEXT)


def register_schema(table: str, columns_text: str, registry: dict | None = None) -> None:
    """Add or replace a table's declared columns from ``column type`` lines."""
    reg = REGISTRY if registry is None else registry
    reg.update(read_schema_text(f"{table}\n{columns_text}"))


def register_schema_file(path: str, registry: dict | None = None) -> list[str]:
    """Add every table of a declarations file (``table`` lines, then ``column type`` lines).

    Point it at the export documentation's full list of table declarations
    to load any table of the export.  Returns the table names added.
    """
    with open(path, encoding="utf-8") as handle:
        tables = read_schema_text(handle.read())
    reg = REGISTRY if registry is None else registry
    reg.update(tables)
    return sorted(tables)


def declared_frame(spark: SparkSession, registry: dict[str, list[Column]] | None = None) -> DataFrame:
    """The registry as a small DataFrame: (target, column_name, kind, length, not_null)."""
    reg = REGISTRY if registry is None else registry
    rows = [(t, c.name, c.kind, c.length if c.kind in ("varchar", "char") else None, c.not_null)
            for t, cols in reg.items() for c in cols]
    return spark.createDataFrame(rows, "target string, column_name string, kind string, length int, "
                                       "not_null boolean")


def struct_type(table: str, registry: dict[str, list[Column]] | None = None) -> T.StructType:
    reg = REGISTRY if registry is None else registry
    return T.StructType([T.StructField(c.name, c.spark_type(), True) for c in reg[table]])


def kind_by_name(table: SqlColumn, name: SqlColumn) -> SqlColumn:
    """Type of a column of a table without declarations, by the export's naming."""
    whole = name.isin(*INT_NAMES)
    for column, tables in INT_IN_TABLES.items():
        whole = whole | ((name == column) & table.rlike(tables))
    return (F.when(name.rlike(DATE_NAMES), "date").when(whole, "int")
            .when(name.rlike(MONEY_NAMES), "decimal").otherwise("varchar"))


def length_by_name(name: SqlColumn) -> SqlColumn:
    """Longest text of a column of a table without declarations; NULL for no limit."""
    out = F.lit(None).cast("int")
    for ending, length in TEXT_LENGTHS.items():
        out = F.when(name.endswith(ending), length).otherwise(out)
    return out
