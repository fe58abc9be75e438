"""Text normalisation helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskpulse import rules

# Characters Python's str.strip() removes: Unicode white space plus the ASCII
# information separators.  Spark's trim() removes only spaces.
WHITESPACE_CLASS = r"[\s\x1c-\x1f]"
# The same characters one by one: trimming a set only looks at the ends of a text.
WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
              "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove white space (Unicode included) at both ends."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def normalize_text(c, null_token: str | None = rules.NULL_TOKEN) -> Column:
    """Stringify, strip and upper-case, turning null into ``null_token``.

    Upper-casing follows Unicode rules (``ß`` becomes ``SS``), so the text
    ``nan`` and a missing value both end up as ``NAN``.  Pass
    ``null_token=None`` to keep SQL nulls.
    """
    out = F.upper(strip_ws(c))
    if null_token is None:
        return out
    return F.coalesce(out, F.lit(null_token.upper()))


def is_blank(c) -> Column:
    """True when the text is null or only white space."""
    c = _col(c)
    return c.isNull() | (strip_ws(c) == "")


def replace_sentinels(c, sentinels=None, replacement: str = "-") -> Column:
    """Whole values such as ``nan``, ``None`` and ``null`` become a dash."""
    sentinels = rules.SENTINELS if sentinels is None else sentinels
    c = _col(c)
    return F.when(c.isin(*sentinels), F.lit(replacement)).otherwise(c)
