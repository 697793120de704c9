"""Observation times written as text in three forms, all meaning UTC.

``2025-06-17T07:05:05Z``, ``2025-05-14T21:46:18+0000`` and ``2026-01-07 03:27:26``
(no zone). Each form is parsed with an explicit zone, so the result does not depend on
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scorehouse.functions.text import _col

FORM_Z = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"
FORM_OFFSET = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\+0000$"
FORM_NAIVE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def _parsed(c) -> Column:
    text = _col(c)
    return (
        F.when(text.rlike(FORM_Z), F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssX")))
        .when(text.rlike(FORM_OFFSET), F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssZ")))
        .when(text.rlike(FORM_NAIVE),
              F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z")))
    )


def observed_at(c) -> Column:
    """The instant the text names, or NULL for NULL or unreadable text."""
    return _parsed(c)


def observed_at_form(c) -> Column:
    """'Z', 'offset' or 'naive' for text that parses in that form, else NULL."""
    text = _col(c)
    form = (F.when(text.rlike(FORM_Z), F.lit("Z"))
            .when(text.rlike(FORM_OFFSET), F.lit("offset"))
            .when(text.rlike(FORM_NAIVE), F.lit("naive")))
    return F.when(_parsed(c).isNotNull(), form)


def utc_month(c) -> Column:
    """'YYYY-MM' of a readable observation time; every form is written in UTC, so the
    month is the text's own prefix."""
    return F.when(_parsed(c).isNotNull(), F.substring(_col(c), 1, 7))
