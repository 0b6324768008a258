"""Type checks of export fields against the declared column types.

Two checks reject a row.  The pattern check counts values that break the
declared shape: a date that is not yyyy-MM-dd, text longer than its
varchar length, an int that is not an optional minus and digits.  The
conversion check names columns whose text will not convert to the declared
type: integers must fit 32 bits, decimals must fit (12,2) without more
than two decimals, dates must name a real day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..functions.dates import MDY_PATTERN, mdy_to_iso

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Characters that count as white space around a value: ASCII, the separators, next line and no-break space.
WHITE_SPACE = " \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0"
INT_SHAPE = r"^-?[0-9]*\z"
INT_TEXT = r"^-?[0-9]+\z"
DECIMAL_TEXT = r"^-?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})\z"


def breaks_pattern(value: Column, kind: Column, length: Column, strict: bool = False,
                   not_null: Column | None = None) -> Column:
    """True when a value, without white space around it, breaks its declared shape (dates, varchar length, int).

    ``strict`` adds the checks the export's own loader never made: char
    length, and NULL in a column declared NOT NULL.
    """
    trimmed = F.trim(value, F.lit(WHITE_SPACE))
    missing = F.coalesce(not_null, F.lit(False)) if strict and not_null is not None else F.lit(False)
    chain = (F.when(value.isNull(), missing)
             .when(kind == "date", ~trimmed.rlike(ISO_DATE))
             .when(kind == "varchar", F.char_length(trimmed) > length)
             .when(kind == "int", ~trimmed.rlike(INT_SHAPE)))
    if strict:
        chain = chain.when(kind == "char", F.char_length(value) > length)
    return chain.otherwise(F.lit(False))


def _real_day(text: Column) -> Column:
    return F.try_to_date(text, "yyyy-MM-dd").isNotNull()


def converts(value: Column, kind: Column) -> Column:
    """True when a value (NULL counts as converting) converts to its declared type."""
    t = F.trim(value)
    iso = t.rlike(ISO_DATE) & _real_day(t)
    mdy = t.rlike(MDY_PATTERN) & _real_day(mdy_to_iso(t))
    return (F.when(value.isNull(), F.lit(True))
            .when(kind == "int", t.rlike(INT_TEXT) & t.try_cast("int").isNotNull())
            .when(kind == "bigint", t.rlike(INT_TEXT) & t.try_cast("bigint").isNotNull())
            .when(kind == "decimal", t.rlike(DECIMAL_TEXT) & t.try_cast("decimal(12,2)").isNotNull())
            .when(kind.isin("date", "datetime"), iso | mdy)
            .otherwise(F.lit(True)))


def violations(values: Column, kinds: Column, lengths: Column, strict: bool = False,
               not_null: Column | None = None) -> Column:
    """Number of values of a row that break their declared shape."""
    def flag(x, i):
        nn = F.get(not_null, i) if not_null is not None else None
        return breaks_pattern(x, F.get(kinds, i), F.get(lengths, i), strict, nn).cast("int")

    return F.aggregate(F.transform(values, flag), F.lit(0), lambda acc, x: acc + x)


def bad_columns(values: Column, header: Column, kinds: Column) -> Column:
    """Names, in header order, of the columns whose value will not convert."""
    positions = F.sequence(F.lit(0), F.size(values) - 1)
    bad = F.filter(positions, lambda i: ~converts(F.get(values, i), F.get(kinds, i)))
    return F.transform(bad, lambda i: F.get(header, i))


def typed_value(value: Column, kind: str, dtype: str) -> Column:
    """Convert validated text to the declared type; strings keep their padding."""
    t = F.trim(value)
    if kind in ("int", "bigint", "decimal"):
        return t.try_cast(dtype)
    if kind == "date":
        return F.try_to_date(mdy_to_iso(t), "yyyy-MM-dd")
    if kind == "datetime":
        return F.try_to_date(mdy_to_iso(t), "yyyy-MM-dd").cast("timestamp_ntz")
    return value
