"""Givers under several spellings: which spellings name one giver, and whose late gifts exceed the legal limit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import tables as tb
from ..functions.graph import connected_components
from ..functions.money import SUM_TYPE
from ..functions.text import contributor_key, has_contributor
from ..session import cut_lineage
from .contributors import latest_rows

LATE_GIFTS = "late_gifts"

# Columns that hold last or organisation name, first name and ZIP code.
GIVER_COLUMNS = {"rcpt": ("ctrib_naml", "ctrib_namf", "ctrib_zip4"), LATE_GIFTS: ("enty_naml", "enty_namf", "enty_zip4")}

# Dollars that one giver may give a candidate for the legislature (2021 and 2022).
GIFT_LIMIT = 4_900

# ZIP codes that share this many digits are neighbours.
AREA_DIGITS = 4

# A name borne by this many others is no slip of the pen, unless the other name is this many times as common.
KNOWN_BEARERS = 3
COMMONER = 20

# Shorter names are initials; one letter tells them apart.
MIN_LETTERS = 3


def spellings(rows: DataFrame, naml: str, namf: str, zip4: str) -> DataFrame:
    """Each spelling of a giver and the number of its rows."""
    return rows.where(has_contributor(naml)).groupBy(contributor_key(naml, namf, zip4).alias("spelling")) \
        .agg(F.count(F.lit(1)).alias("rows"))


def _letters(name: Column) -> Column:
    return F.regexp_replace(name, r"[^\p{L}\p{N}]", "")


def _named(spelled: DataFrame) -> DataFrame:
    """Spellings with the letters and digits of both names in a fixed order, ``a`` and ``b``, and the ZIP code.

    They are read from the spelling itself, once for all its rows; a bar
    within a name counts as part of the last name.
    """
    end = F.substring_index("spelling", "|", -2)
    last = _letters(F.substring("spelling", F.lit(1), F.char_length("spelling") - F.char_length(end)))
    first = _letters(F.substring_index(end, "|", 1))
    return spelled.select("spelling", F.least(last, first).alias("a"), F.greatest(last, first).alias("b"),
                          F.substring_index("spelling", "|", -1).alias("zip"), "rows")


def _roles(people: DataFrame, *columns: str) -> DataFrame:
    """``columns`` with each of the two names as ``part`` and the other as ``same``; one row if they are equal."""
    return people.select(*columns, F.inline(F.array_distinct(F.array(
        F.struct(F.col("a").alias("same"), F.col("b").alias("part")),
        F.struct(F.col("b").alias("same"), F.col("a").alias("part"))))))


def _digits(name: str) -> Column:
    return F.regexp_replace(name, r"\P{N}", "")


def _slips(people: DataFrame) -> DataFrame:
    """(part, other): names that are ``other`` with one letter more, less, changed or out of place.

    ``part`` is the rarer of the two.  Names with different digits are
    different, and so are two names that both are in common use: borne by
    many others, that is distinct other names and ZIP codes beside them.
    Only distinct names are compared.  Those that differ by one slip have a
    key in common, the name whole or with one letter deleted.
    """
    names = _roles(people).groupBy("part").agg(F.count(F.lit(1)).alias("bearers")) \
        .where(F.char_length("part") >= MIN_LETTERS)
    keys = F.transform(F.sequence(F.lit(0), F.char_length("part")), lambda i: F.xxhash64(_digits("part"), F.concat(
        F.substring("part", F.lit(1), i - 1), F.substring("part", i + 1, F.char_length("part")))))
    keyed = names.select("part", "bearers", F.explode(F.array_distinct(keys)).alias("key"))

    def letters(name):
        return F.array_sort(F.split(name, ""))

    part, other, fewer, more = F.col("l.part"), F.col("r.part"), F.col("l.bearers"), F.col("r.bearers")
    distance = F.levenshtein(part, other)
    return keyed.alias("l").join(keyed.alias("r"), "key").where(
        ((fewer < more) | ((fewer == more) & (part < other)))
        & ((fewer < KNOWN_BEARERS) | (fewer * COMMONER <= more)) & (_digits("l.part") == _digits("r.part"))
        & ((distance == 1) | ((distance == 2) & (letters(part) == letters(other))))) \
        .select(part.alias("part"), other.alias("other")).distinct()


def _corrected(people: DataFrame, slips: DataFrame, *columns: str) -> DataFrame:
    """``columns`` with the names ``a`` and ``b`` that people may have meant: one name as it is, the other without its slip."""
    return _roles(people, *columns).join(slips, "part").select(
        *columns, F.least("same", "other").alias("a"), F.greatest("same", "other").alias("b"))


def match_givers(spelled: DataFrame) -> DataFrame:
    """Group the spellings that name the same person or organisation.

    ``spelled`` has the columns of ``spellings``; the result has spelling,
    entity (the group's smallest spelling), spellings (their number) and rows.

    Case, spaces, punctuation and the order of first and last name never
    matter.  Beyond that, two givers are one if they live in the same or a
    neighbouring ZIP code and one of their names differs by one slip, as
    ``_slips`` finds them; members of a household, whose first names differ
    by more or are both in common use, stay apart.  A giver without a ZIP
    code is one with the only giver of that name, if there is only one.
    """
    area = F.substring("zip", 1, AREA_DIGITS)
    spelled = cut_lineage(_named(spelled.groupBy("spelling").agg(F.sum("rows").alias("rows")))
                          .withColumn("person", F.concat_ws("|", "a", "b", area)))
    slips = cut_lineage(_slips(spelled.select("a", "b", "zip").distinct()))
    # Namesakes in neighbouring ZIP codes are one person from the start.
    people = spelled.select("person", "a", "b", area.alias("area")).distinct()
    settled, lost = people.where(F.col("area") != ""), people.where(F.col("area") == "")
    groups = cut_lineage(connected_components(
        _corrected(settled, slips, "person", "area").withColumnRenamed("person", "src")
        .join(settled.withColumnRenamed("person", "dst"), ["area", "a", "b"]).select("src", "dst"))
        .select(F.col("node").alias("person"), F.col("component").alias("entity")))
    named = cut_lineage(settled.join(groups, "person", "left").groupBy("a", "b").agg(
        F.min(F.coalesce("entity", "person")).alias("first"), F.max(F.coalesce("entity", "person")).alias("last")))
    meant = lost.select("person", "a", "b").unionByName(_corrected(lost, slips, "person")).join(named, ["a", "b"])
    slipped = _corrected(named, slips, "first", "last").join(lost, ["a", "b"])
    only = meant.select("person", "first", "last").unionByName(slipped.select("person", "first", "last")) \
        .groupBy("person").agg(F.min("first").alias("entity"), F.max("last").alias("last")) \
        .where(F.col("entity") == F.col("last")).drop("last")
    owned = spelled.join(groups.unionByName(only), "person", "left") \
        .select("spelling", F.coalesce("entity", "person").alias("entity"), "rows")
    sizes = owned.groupBy("entity").agg(F.min("spelling").alias("name"), F.count(F.lit(1)).alias("spellings"))
    return owned.join(sizes, "entity").select("spelling", F.col("name").alias("entity"), "spellings", "rows")


def over_limit_givers(gifts: DataFrame, filings: DataFrame, entities: DataFrame, limit=GIFT_LIMIT) -> DataFrame:
    """Givers whose gifts to one filer within a calendar year exceed the limit, under all their spellings together.

    ``entities`` tells the entity of each spelling.  Gifts are those of each
    filing's latest amendment; each counts in full for every filer of its
    filing, and refunds lower the sum.
    """
    naml, namf, zip4 = GIVER_COLUMNS[LATE_GIFTS]
    counted = latest_rows(gifts).where(has_contributor(naml) & F.col("amount").isNotNull() & F.col("ctrib_date").isNotNull())
    per_filing = counted.groupBy("filing_id", contributor_key(naml, namf, zip4).alias("spelling"),
                                 F.year("ctrib_date").alias("year")).agg(
        F.count(F.lit(1)).alias("gifts"), F.sum("amount").alias("amount"))
    owners = filings.select("filing_id", "filer_id").distinct()
    return per_filing.join(owners, "filing_id").join(entities.select("spelling", "entity"), "spelling") \
        .groupBy("filer_id", "entity", "year").agg(
            F.sum("gifts").alias("gifts"), F.countDistinct("spelling").alias("spellings"),
            F.sum("amount").cast(SUM_TYPE).alias("amount")).where(F.col("amount") > limit)


# ---- jobs over a data folder -------------------------------------------------

def contributor_name_matching_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which spellings of contributors on receipts name the same person or organisation."""
    return match_givers(spellings(tb.read_table(spark, data_dir, "rcpt"), *GIVER_COLUMNS["rcpt"]))


def over_limit_givers_job(spark: SparkSession, data_dir: str, limit=GIFT_LIMIT) -> DataFrame:
    """Late gifts above the legal limit; spellings are matched over all receipts and late gifts."""
    tables = tb.read_tables(spark, data_dir, [*GIVER_COLUMNS, tb.FILING_INDEX])
    known, late = (spellings(tables[name], *columns) for name, columns in GIVER_COLUMNS.items())
    return over_limit_givers(tables[LATE_GIFTS], tables[tb.FILING_INDEX], match_givers(known.unionByName(late)), limit)
