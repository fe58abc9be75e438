"""Timestamp parsing and calendar keys.

The time rule: a time text, stripped of edge white space, is valid only as
``yyyy-MM-dd HH:mm:ss``, ``yyyy-MM-ddTHH:mm:ss``, ``M/d/yyyy H:mm`` or
``M/d/yyyy H:mm:ss`` (month, day and hour with one or two digits) naming a real
date and time.  Anything else, the empty text included, is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskpulse.functions.text import _col, strip_ws

# (shape guard, Spark datetime pattern) for each accepted layout.  The guard
# pins digit counts exactly; the pattern then checks the calendar.
TIME_FORMATS = [
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "yyyy-MM-dd HH:mm:ss"),
    (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$", "yyyy-MM-dd'T'HH:mm:ss"),
    (r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}$", "M/d/yyyy H:mm"),
    (r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2}$", "M/d/yyyy H:mm:ss"),
]

_YEAR_FIRST = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$"
_MONTH_FIRST = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}(:\d{2})?$"


def _by_time_rule(s: Column) -> Column:
    """Stripped texts read by the time rule.

    A cast reads year-first texts many times faster than a datetime pattern
    does, so month-first ones are put in that order; it checks the calendar too.
    """
    rest = F.substring_index(s, "/", -1)                    # yyyy H:mm[:ss]
    month_day = F.substring_index(s, "/", 2)
    year_first = F.concat(F.substring(rest, 1, 4), F.lit("-"), F.substring_index(month_day, "/", 1), F.lit("-"),
                          F.substring_index(month_day, "/", -1), F.substring(rest, 5, 9))
    return (F.when(s.rlike(_YEAR_FIRST), s.try_cast("timestamp_ntz"))
            .when(s.rlike(_MONTH_FIRST), year_first.try_cast("timestamp_ntz")))


def parse_timestamp(c, formats=None) -> Column:
    """Parse a time text by the time rule into ``timestamp_ntz``; invalid gives null.

    The format is chosen per value, so one column may mix layouts.  ``formats``
    replaces the layouts of the time rule by others, in the form of ``TIME_FORMATS``.
    """
    s = strip_ws(_col(c))
    if formats is None:
        return _by_time_rule(s)
    branches = None
    for guard, pattern in formats:
        fmt = F.lit(pattern)
        # try_to_timestamp checks that the text names a real date and time;
        # to_timestamp_ntz then reads the wall-clock value without any time
        # zone conversion.
        ok = s.rlike(guard) & F.try_to_timestamp(s, fmt).isNotNull()
        value = F.to_timestamp_ntz(s, fmt)
        branches = F.when(ok, value) if branches is None else branches.when(ok, value)
    return branches.otherwise(F.lit(None).cast("timestamp_ntz"))


def parse_mixed_timestamp(c, formats=None, strict: bool = False) -> Column:
    """Like :func:`parse_timestamp`; with ``strict`` a non-blank invalid text raises."""
    parsed = parse_timestamp(c, formats)
    if not strict:
        return parsed
    s = strip_ws(_col(c))
    bad = parsed.isNull() & s.isNotNull() & (s != "")
    return F.when(bad, F.raise_error(F.concat(F.lit("unparseable time: "), s))).otherwise(parsed)


def calendar_keys(ts) -> dict[str, Column]:
    """``month_year`` (yyyy-MM) and ``month_num`` (1-12) of a timestamp."""
    ts = _col(ts)
    return {"month_year": F.date_format(ts, "yyyy-MM"), "month_num": F.month(ts)}


def week_end(ts) -> Column:
    """The Sunday closing the Monday-to-Sunday week that holds ``ts``."""
    return F.next_day(F.date_sub(F.to_date(_col(ts)), 1), "Sun")


def month_end(ts) -> Column:
    """Last day of the month that holds ``ts``."""
    return F.last_day(F.to_date(_col(ts)))


def format_timestamp(c, pattern: str = "MM-dd-yyyy HH:mm", missing: str = "-") -> Column:
    """Render a timestamp for a printed table, ``-`` when null."""
    return F.coalesce(F.date_format(_col(c), pattern), F.lit(missing))
