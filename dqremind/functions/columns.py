"""Column expressions used throughout the package.

All of them are built from Spark's own functions, so they run inside
whole-stage code generation and never leave the JVM. Timestamps are
zone-less wall-clock values (``timestamp_ntz``); the helpers below truncate
and shift them field by field, so results do not depend on the session
time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Grace days and frequencies are free text; absurd values are clamped to
# this many days (about 270,000 years), the most that timestamps can hold.
MAX_DAYS = 100_000_000

_INT_MAX = 2_147_483_647
_INT_MIN = -2_147_483_648


def ts_literal(value: str | _dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal from a datetime or ``YYYY-MM-DD HH:MM:SS`` text."""
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")


def is_exactly(col: Column, value: str) -> Column:
    """True when ``col`` equals ``value`` exactly (case and blanks count), never null."""
    return F.coalesce(col == F.lit(value), F.lit(False))


def nonempty(col: Column) -> Column:
    """True when a text is neither null nor the empty string (blanks still count)."""
    return F.coalesce(col != F.lit(""), F.lit(False))


def is_blank_token(col: Column) -> Column:
    """True for the values the settings treat as "empty": null, ``""`` and ``"0"``."""
    return F.coalesce(col.isin("", "0"), F.lit(True))


def leading_int(col: Column) -> Column:
    """Lenient integer reading of free text, null only for a null input.

    Leading white space is skipped, then an optional sign and decimal digits
    are read; text without digits reads as 0 (``"14h"`` is 14, ``" 6 "`` is
    6, ``"365 days"`` is 365, ``""`` is 0). Values beyond the integer range
    saturate.
    """
    digits = F.regexp_extract(col, r"^\s*([+-]?[0-9]+)", 1)
    saturated = F.when(digits.startswith("-"), F.lit(_INT_MIN)).otherwise(F.lit(_INT_MAX))
    value = F.when(digits == "", F.lit(0)).otherwise(F.coalesce(digits.try_cast("int"), saturated))
    return F.when(col.isNull(), F.lit(None).cast("int")).otherwise(value)


def clamp_days(col: Column) -> Column:
    """Keeps a day count inside +-MAX_DAYS so that date arithmetic cannot overflow."""
    return F.least(F.greatest(col, F.lit(-MAX_DAYS)), F.lit(MAX_DAYS))


def plus_days(ts: Column, days: Column) -> Column:
    """Wall-clock ``ts`` plus a whole number of days (null if either is null)."""
    return F.timestamp_add("DAY", clamp_days(days), ts)


def plus_hours(ts: Column, hours: Column) -> Column:
    return F.timestamp_add("HOUR", hours, ts)


def trunc_minute(ts: Column) -> Column:
    """``ts`` cut to the minute, as ``timestamp_ntz``."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.lit(0)
    )


def trunc_hour(ts: Column) -> Column:
    """``ts`` cut to the hour, as ``timestamp_ntz``."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def day_start(ts: Column) -> Column:
    """Midnight at the start of the day of ``ts``, as ``timestamp_ntz``."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.lit(0), F.lit(0), F.lit(0)
    )


_WALLCLOCK = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2})(:([0-9]{2}))?$"


def parse_wallclock(text: Column) -> Column:
    """Reads ``YYYY-MM-DD HH:MM`` with optional ``:SS`` as ``timestamp_ntz``.

    Anything else, impossible dates and times included, gives null.
    """

    def part(i: int) -> Column:
        return F.regexp_extract(text, _WALLCLOCK, i).try_cast("int")

    seconds = F.coalesce(F.nullif(F.regexp_extract(text, _WALLCLOCK, 7), F.lit("")).try_cast("int"), F.lit(0))
    built = F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), seconds)
    return F.when(text.rlike(_WALLCLOCK), built)


def html_escape(col: Column) -> Column:
    """Escapes ``& < > " '`` for HTML; ``&`` first so nothing is escaped twice."""
    out = F.replace(col, F.lit("&"), F.lit("&amp;"))
    out = F.replace(out, F.lit("<"), F.lit("&lt;"))
    out = F.replace(out, F.lit(">"), F.lit("&gt;"))
    out = F.replace(out, F.lit('"'), F.lit("&quot;"))
    return F.replace(out, F.lit("'"), F.lit("&#39;"))
