"""Strict integer parsing of text fields.

A field is an integer when, after trimming surrounding spaces, it is an
optionally signed run of decimal digits that fits a BIGINT.  Everything else
('x', '3.5', '1e3', 'NaN', '', '--', out of range) is not.  The check is a
regular expression plus ``try_cast``, so it stays inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed run of decimal digits, nothing else (\z, unlike $,
# does not accept a trailing line break).
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def integer_or_null(c: Column | str) -> Column:
    """The BIGINT a text field spells after trimming spaces, else null."""
    trimmed = F.trim(_col(c))
    return F.when(trimmed.rlike(INTEGER_PATTERN), trimmed.try_cast("bigint"))


def is_integer_text(c: Column | str) -> Column:
    """True when the field is a strict integer; false otherwise, null included."""
    return F.coalesce(integer_or_null(c).isNotNull(), F.lit(False))
