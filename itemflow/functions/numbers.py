"""Strict reading of numbers written as text.

Spark's own string-to-number cast is lenient in ways that hide dirty data (it accepts
``NaN``, ``Infinity``, Java suffixes such as ``1d``, and with ANSI mode on it fails the job).
These helpers first check the text against an explicit pattern of ASCII digits and only then
cast, so the result never depends on the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal or scientific notation in ASCII digits: optional sign, digits with an optional
# point (or a leading point), optional exponent.  White space around it is allowed.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# An integer in ASCII digits with an optional sign; white space around it is allowed.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def is_decimal_text(c: Column) -> Column:
    """True when the text reads as a decimal or scientific number (NULL stays NULL)."""
    return c.rlike(DECIMAL_TEXT)


def decimal_text_to_double(c: Column) -> Column:
    """Text -> double when it is a decimal or scientific number, else NULL."""
    return F.when(is_decimal_text(c), _strip(c).try_cast("double"))


def integer_text_to_long(c: Column) -> Column:
    """Text -> bigint when it is an integer in ASCII digits that fits, else NULL."""
    return F.when(c.rlike(INTEGER_TEXT), _strip(c).try_cast("bigint"))
