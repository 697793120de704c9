"""Text cleaning expressions.

``strip_ws`` removes every kind of leading and trailing white space (tabs, line breaks,
non-breaking and other Unicode spaces), which Spark's ``trim`` does not: ``trim`` only
removes the space character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space plus the four ASCII separators (FS, GS, RS, US) that
# Python's str.strip also removes.
_WS = r"[\s\x{1c}-\x{1f}]"
STRIP_PATTERN = rf"(?U)^{_WS}+|{_WS}+$"

_UPPER_ASCII = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER_ASCII = "abcdefghijklmnopqrstuvwxyz"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space; NULL stays NULL."""
    return F.regexp_replace(_col(c), STRIP_PATTERN, "")


def blank_to_null(c) -> Column:
    """NULL for text that is empty after stripping."""
    stripped = strip_ws(c)
    return F.when(stripped != "", _col(c))


def ascii_lower(c) -> Column:
    """Lower-case ASCII letters only; other letters keep their case."""
    return F.translate(_col(c), _UPPER_ASCII, _LOWER_ASCII)


def title_case(c) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest.

    ``corvid-13b-chat`` becomes ``Corvid-13B-Chat``; ``initcap`` would give
    ``Corvid-13b-chat`` because it only capitalises after white space.
    """
    runs = F.regexp_extract_all(_col(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    fixed = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
        ).otherwise(r),
    )
    return F.when(_col(c).isNotNull(), F.array_join(fixed, ""))


def any_null(cols) -> Column:
    """True when any of the columns is NULL."""
    out = F.lit(False)
    for c in cols:
        out = out | _col(c).isNull()
    return out


def fill_missing(c, text: str = "Not Available") -> Column:
    """The value as text, or ``text`` when it is NULL or empty after stripping."""
    s = strip_ws(_col(c).cast("string"))
    return F.when(s.isNull() | (s == ""), F.lit(text)).otherwise(s)
