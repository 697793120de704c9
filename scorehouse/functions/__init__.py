"""Column expressions used across the library; all run inside the JVM."""

from scorehouse.functions.numbers import decimal_or_null, int_or_null, nan_to_null, real_prefix
from scorehouse.functions.text import ascii_lower, blank_to_null, strip_ws, title_case
from scorehouse.functions.times import observed_at, observed_at_form

__all__ = [
    "ascii_lower", "blank_to_null", "decimal_or_null", "int_or_null", "nan_to_null",
    "observed_at", "observed_at_form", "real_prefix", "strip_ws", "title_case",
]
