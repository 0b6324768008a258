"""Names, links and money columns of the disclosure tables, and how to read them.

Loaded tables carry no key: the export drops its row ids, so repeated rows
are data and every job counts them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .sources.releases import published

# Tables of a loaded export that the reports read.
FILING_INDEX = "filer_filings"
FILER_NAMES = "filername"
PERIODS = "filing_period"
FORM_NAMES = "form_names"
MEMOS = "text_memo"
EXPENSES = "expn"
LOBBYING = "lpay"

# Schedule tables of the loaded data whose rows belong to a filing and carry money.
SCHEDULES = ("rcpt", "expn", "debt")

# Tables with a filing_id column, in alphabetical order.
FILING_ID_TABLES = ("debt", "expn", "filer_filings", "rcpt", "text_memo")

# Tables with a filer_id column, in alphabetical order.
FILER_ID_TABLES = ("filer_filings", "filername")

# Tables whose rows cite a memo through memo_refno.
MEMO_CITING = ("rcpt", "expn", "debt")

# Money columns summed per filing, by table.  These are the amount columns of
# the full export; a job uses the entries whose table it is given.
MONEY_COLUMNS = {
    "cvr_e530": ("pmnt_amount",),
    "debt": ("amt_incur", "amt_paid"),
    "expn": ("amount",),
    "f495p2": ("contribamt",),
    "latt": ("amount",),
    "lccm": ("amount",),
    "lexp": ("amount", "bene_amt"),
    "loan": ("loan_amt1", "loan_amt2", "loan_amt3", "loan_amt4",
             "loan_amt5", "loan_amt6", "loan_amt7", "loan_amt8"),
    "loth": ("amount",),
    "lpay": ("fees_amt", "reimb_amt", "advan_amt"),
    "rcpt": ("amount",),
    "s401": ("amount",),
    "s496": ("amount",),
    "s497": ("amount",),
    "s498": ("amt_rcvd", "amt_attrib"),
    "smry": ("amount_a", "amount_b", "amount_c"),
    "splt": ("elec_amount",),
}

# Load log and file manifest kept by the loader.
MANIFEST = "export_files"
LOAD_LOG = "file_imports"
EXPORT_LINES = "export_lines"

# Rejected lines, which a load writes beside its typed tables.
REJECTS = "rejects"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder: as last published there, else ``<data_dir>/<name>.parquet``."""
    return read_tables(spark, data_dir, [name])[name]


def read_tables(spark: SparkSession, data_dir: str, names) -> dict[str, DataFrame]:
    """Read several tables of a data folder, all as of one moment."""
    paths = published(spark, data_dir)
    return {name: spark.read.parquet(paths.get(name, table_path(data_dir, name))) for name in names}


def table_names(spark: SparkSession, data_dir: str) -> list[str]:
    """Names of the tables in a data folder, in alphabetical order, on any file system."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(data_dir)
    entries = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)
    names = [entry.getPath().getName() for entry in entries]
    return sorted({name.removesuffix(".parquet") for name in names if name.endswith(".parquet")}
                  | set(published(spark, data_dir)))


def money_items(tables) -> list[tuple[str, str, str]]:
    """(table, column, item name) for the money columns of the given tables.

    An item is named ``<table>-<column>``, as in the amount breakdowns.
    """
    items = []
    for table in tables:
        for column in MONEY_COLUMNS.get(table, ()):
            items.append((table, column, f"{table}-{column}"))
    return items
