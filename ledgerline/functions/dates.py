"""Date expressions for export text, snapshot paths and reporting periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Export dates look like 7/15/2022 12:00:00 AM; the time part is dropped.
MDY_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4})"


def mdy_to_iso(value: Column) -> Column:
    """Rewrite a leading M/D/YYYY as yyyy-MM-dd; other text passes unchanged.

    The day is not checked here (2/30/2022 becomes 2022-02-30); type
    validation rejects impossible days later.
    """
    year = F.regexp_extract(value, MDY_PATTERN, 3)
    month = F.lpad(F.regexp_extract(value, MDY_PATTERN, 1), 2, "0")
    day = F.lpad(F.regexp_extract(value, MDY_PATTERN, 2), 2, "0")
    return F.when(value.rlike(MDY_PATTERN), F.concat_ws("-", year, month, day)).otherwise(value)


def iso_text(value: Column) -> Column:
    """A date as yyyy-MM-dd text."""
    return F.date_format(value, "yyyy-MM-dd")


def snapshot_folder(path: Column) -> Column:
    """Second segment of an export path, such as data_20220103."""
    return F.split_part(path, F.lit("/"), F.lit(2))


def snapshot_date(path: Column) -> Column:
    """Date of the data_YYYYMMDD folder of a path; NULL when absent or not a real day."""
    digits = F.regexp_extract(snapshot_folder(path), r"^data_(\d{8})$", 1)
    return F.try_to_date(F.nullif(digits, F.lit("")), "yyyyMMdd")


def quarter_label(start_date: Column, period_desc: Column) -> Column:
    """'<year of start> Q<last character of description>' for a reporting period.

    A missing start gives '????' for the year, a missing description '?' for
    the quarter, and NULL when both are missing.
    """
    year = F.coalesce(F.date_format(start_date, "yyyy"), F.lit("????"))
    quarter = F.coalesce(F.substring(period_desc, -1, 1), F.lit("?"))
    return F.when(start_date.isNull() & period_desc.isNull(), F.lit(None).cast("string")) \
        .otherwise(F.concat(year, F.lit(" Q"), quarter))


def coverage_label(rpt_start: Column, rpt_end: Column) -> Column:
    """Report coverage: one date when start equals end, else both joined by a line feed."""
    return F.when(rpt_start.eqNullSafe(rpt_end), iso_text(rpt_start)).otherwise(
        F.concat(F.coalesce(iso_text(rpt_start), F.lit("")), F.lit("\n"),
                 F.coalesce(iso_text(rpt_end), F.lit(""))))
