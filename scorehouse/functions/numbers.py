"""Number parsing expressions for numbers stored as text.

Source cells hold numbers as text next to verdicts and markers such as
``Not Available``. Spark's own cast accepts forms that are not decimal numbers
(``1d``, ``Infinity``) and, under ANSI mode, raises on others, so every parse goes
through a regular-expression guard and ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scorehouse.functions.text import _col, strip_ws

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.
DECIMAL_BODY = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
DECIMAL_PATTERN = rf"^{DECIMAL_BODY}$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
REAL_PREFIX_PATTERN = rf"^({DECIMAL_BODY})"


def decimal_or_null(c) -> Column:
    """The double a text cell spells after stripping, or NULL when it is not a decimal number."""
    s = strip_ws(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def is_decimal(c) -> Column:
    """True when the stripped text is a decimal number; NULL text gives false."""
    return F.coalesce(strip_ws(c).rlike(DECIMAL_PATTERN), F.lit(False))


def int_or_null(c) -> Column:
    """The integer a text cell spells after stripping; decimals and other text give NULL."""
    s = strip_ws(c)
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("bigint"))


def real_prefix(c) -> Column:
    """Numeric value as a store's REAL cast reads text: the longest decimal prefix after
    leading white space, 0.0 when there is none. NULL stays NULL."""
    lead = F.regexp_replace(_col(c), r"(?U)^[\s\x{1c}-\x{1f}]+", "")
    prefix = F.regexp_extract(lead, REAL_PREFIX_PATTERN, 1)
    return F.when(_col(c).isNotNull(), F.coalesce(F.when(prefix != "", prefix.try_cast("double")), F.lit(0.0)))


def nan_to_null(c) -> Column:
    """NULL for NaN doubles; other values unchanged."""
    col = _col(c)
    return F.when(~F.isnan(col), col)


def unit_interval_or_null(c) -> Column:
    """The score when it lies in [0, 1]; NULL for NaN, NULL or out-of-range values."""
    col = _col(c)
    return F.when(~F.isnan(col) & (col >= 0.0) & (col <= 1.0), col)
