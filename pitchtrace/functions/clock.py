"""The match clock ``HH:mm:ss.SS`` as elapsed time.

A clock may have any number of hour digits, so hours stay text: a shift adds
to the minutes, seconds and hundredths as a whole number and carries at most
one hour, which is added to the digits. There is no time zone and no wrap at
24 hours, and an invalid clock becomes null instead of failing the query.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hours of two or more digits, minutes and seconds 00-59, two fraction digits, and nothing after them.
CLOCK_PATTERN = r"^[0-9]{2,}:[0-5][0-9]:[0-5][0-9]\.[0-9]{2}\z"

CENTIS_PER_SECOND = 100
CENTIS_PER_HOUR = 3600 * CENTIS_PER_SECOND


def is_valid_clock(clock: Column) -> Column:
    """True when the clock has the HH:mm:ss.SS form (null for a null clock)."""
    return F.regexp_like(clock, F.lit(CLOCK_PATTERN))


def _next_number(digits: Column) -> Column:
    """The digits of the number that follows, however many digits there are."""
    kept = F.regexp_replace(digits, "9+$", "")
    zeros = F.repeat(F.lit("0"), F.length(digits) - F.length(kept))
    raised = (F.right(kept, F.lit(1)).try_cast("int") + 1).cast("string")
    return F.concat(F.when(kept == "", F.lit("1")).otherwise(
        F.concat(F.left(kept, F.length(kept) - 1), raised)), zeros)


def normalize_clock(clock: Column) -> Column:
    """The clock cut to whole seconds, still HH:mm:ss.SS (fraction ``.00``)."""
    return F.when(is_valid_clock(clock), F.concat(F.substring_index(clock, ".", 1), F.lit(".00")))


def shift_clock(clock: Column, seconds: int, truncate: bool = False) -> Column:
    """The clock plus ``seconds`` (at most an hour); cut to whole seconds first when ``truncate``."""
    if not 0 <= seconds <= 3600:
        raise ValueError("a clock is shifted by 0 to 3600 seconds")
    minute, second, centi = (F.substring(clock, start, 2).try_cast("int") for start in (-8, -5, -2))
    centis = (minute * 60 + second + seconds) * CENTIS_PER_SECOND
    if not truncate:
        centis = centis + centi
    hours = F.substring_index(clock, ":", 1)
    hours = F.when(centis >= CENTIS_PER_HOUR, _next_number(hours)).otherwise(hours)
    left = centis % CENTIS_PER_HOUR
    shifted = F.concat(F.regexp_replace(hours, "^0+(?=[0-9]{2})", ""), F.format_string(
        ":%02d:%02d.%02d", F.floor(left / 6000).cast("int"), F.floor(left % 6000 / 100).cast("int"), left % 100))
    return F.when(is_valid_clock(clock), shifted)
