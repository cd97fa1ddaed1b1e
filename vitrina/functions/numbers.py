"""Number expressions: exact rounding, percents, safe casts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_half_up(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` rounded half up to 2 places, as decimal(5,2).

    Done in integer arithmetic so the rounding is exact for any count:
    hundredths = ``(20000 * part + whole) div (2 * whole)``.  Null when
    ``whole`` is 0 or null.
    """
    num = F.lit(20000).cast("long") * part.cast("long") + whole.cast("long")
    den = F.lit(2).cast("long") * whole.cast("long")
    hundredths = ((num - num % den) / den).cast("long")
    return F.when(whole > 0, (hundredths.cast("decimal(20,0)") / 100).cast("decimal(5,2)"))


def digits_number(col: Column) -> Column:
    """The first run of digits of a text as a double, null when none."""
    found = F.regexp_extract(col, r"[0-9]+", 0)
    return F.when(found != "", found.try_cast("double"))
