"""Text-to-number casts of the season files.

A numeric cell is trimmed text of an optional sign and digits with at most one
'.' and at least one digit ('3', '+4', '1.', '.5', '-0.25'). Integer columns
truncate such a value toward zero; double columns keep it, and take the text
'NaN' as NaN. Anything else, blanks included, becomes null. Every step is a
built-in expression, so the casts stay inside generated code.

The check runs once per cell of every season file, so it avoids a regular
expression: text made only of digits, signs and dots that Spark's double cast
accepts is exactly text of the form above (the cast rejects '.', '-', '1.2.3',
'+-1'); the character check rules out exponents, 'Infinity', type suffixes and
hexadecimal forms the cast would otherwise accept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trimmed numeric text accepted by the casts.
NUMERIC_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"


NUMERIC_CHARS = "0123456789+-."


def _trimmed(col: Column) -> Column:
    return F.trim(col)


def _only_numeric_chars(t: Column) -> Column:
    return F.translate(t, NUMERIC_CHARS, "") == F.lit("")


def is_numeric_text(col: Column) -> Column:
    """Whether the trimmed text has the numeric form (same as ``NUMERIC_TEXT``)."""
    t = _trimmed(col)
    return _only_numeric_chars(t) & t.try_cast("double").isNotNull()


def text_to_int(col: Column) -> Column:
    """Truncate numeric text toward zero; null when malformed or out of range."""
    t = _trimmed(col)
    return F.when(_only_numeric_chars(t), t.try_cast("double").try_cast("int"))


def text_to_double(col: Column) -> Column:
    """Numeric text as a double, 'NaN' as NaN, anything else null."""
    t = _trimmed(col)
    return (F.when(_only_numeric_chars(t), t.try_cast("double"))
             .when(t == F.lit("NaN"), F.lit(float("nan"))))
