"""Money expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Precision of sums of decimal(12,2) money columns.
SUM_TYPE = "decimal(22,2)"


def dollars(value: Column) -> Column:
    """'$1,234.50' text; a negative keeps its minus after the sign ('$-1,234.50')."""
    rounded = F.round(value.cast("decimal(38,4)"), 2)
    return F.concat(F.lit("$"), F.format_number(rounded, 2))
