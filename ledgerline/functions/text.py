"""Name and key expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def display_name(namt, namf, naml, nams) -> Column:
    """Title, first, last and suffix joined by single spaces.

    NULL and empty parts are skipped, runs of spaces collapse to one and the
    ends are trimmed, so the result is what a reader sees; '' when no part
    has text.
    """
    parts = [F.col(c) if isinstance(c, str) else c for c in (namt, namf, naml, nams)]
    joined = F.concat_ws(" ", *parts)
    return F.trim(F.regexp_replace(joined, " +", " "))


def contributor_key(naml="ctrib_naml", namf="ctrib_namf", zip4="ctrib_zip4") -> Column:
    """Identity of a contributor across filings.

    Upper-cased trimmed last name, '|', upper-cased trimmed first name, '|',
    first five characters of the trimmed ZIP code; NULL parts count as ''.
    Case and outer spaces therefore do not split one contributor in two.
    """
    last = F.coalesce(F.upper(F.trim(F.col(naml))), F.lit(""))
    first = F.coalesce(F.upper(F.trim(F.col(namf))), F.lit(""))
    zip5 = F.coalesce(F.substring(F.trim(F.col(zip4)), 1, 5), F.lit(""))
    return F.concat_ws("|", last, first, zip5)


def has_contributor(naml="ctrib_naml") -> Column:
    """True when the row names a contributor (last name not NULL or blank)."""
    return F.col(naml).isNotNull() & (F.trim(F.col(naml)) != "")
