"""White space handling for free-text job fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from the ends of text: the 25 Unicode White_Space
# characters plus the four separators U+001C to U+001F (the set Python's
# str.strip removes by default).
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d"
    "\u001c\u001d\u001e\u001f"
    "\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space; inner text, case and null are kept.

    Most text begins and ends with a visible ASCII character and is returned
    as it is, because comparing its ends with all white space takes far longer.
    """
    c = _col(c)
    last = F.substring(c, -1, 1)
    visible = (c >= "!") & (c < "\x7f") & (last >= "!") & (last < "\x7f")  # texts compare by their bytes
    return F.when(visible, c).otherwise(F.btrim(c, F.lit(WHITESPACE)))


def is_padded(c: str | Column) -> Column:
    """True when a non-null value starts or ends with white space (null gives false)."""
    c = _col(c)
    return F.coalesce(c != strip_ws(c), F.lit(False))


def case_key(c: str | Column) -> Column:
    """Matching key for case-blind lookups: outer white space removed, lower case."""
    return F.lower(strip_ws(c))
