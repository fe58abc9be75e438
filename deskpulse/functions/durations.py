"""Resolution-time helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskpulse.functions.text import _col, strip_ws

# 'D days HH:MM:SS', 'D day HH:MM:SS' or plain 'HH:MM:SS'.
_BUSINESS_DURATION = r"^(?:(\d+) days? )?([01]\d|2[0-3]):([0-5]\d):([0-5]\d)$"


def seconds_to_hours(c) -> Column:
    """Seconds as hours; null stays null."""
    return _col(c).cast("double") / F.lit(3600.0)


def business_duration_hours(c) -> Column:
    """Hours from a ``D days HH:MM:SS`` text; any other text gives null."""
    s = strip_ws(_col(c))
    ok = s.rlike(_BUSINESS_DURATION)

    def part(i):
        return F.regexp_extract(s, _BUSINESS_DURATION, i)

    days = F.when(part(1) == "", F.lit(0.0)).otherwise(part(1).cast("double"))
    hours = (days * 24.0 + part(2).cast("double") + part(3).cast("double") / 60.0
             + part(4).cast("double") / 3600.0)
    return F.when(ok, hours)


def duration_hours(df, seconds_col: str = "duration_sec",
                   fallback_col: str = "business_duration") -> Column:
    """Hours of resolution time for a frame.

    Uses the seconds column when the frame has one; only a frame that lacks
    that column altogether falls back to parsing the business-duration text.
    There is no per-row fallback.
    """
    if seconds_col in df.columns:
        return seconds_to_hours(seconds_col)
    if fallback_col in df.columns:
        return business_duration_hours(fallback_col)
    return F.lit(None).cast("double")
