"""Strict integer parsing for years and saved counts.

A valid integer is an optional ``+`` or ``-`` followed by one or more ASCII
digits, with nothing else around it, and its value must fit the target width.
Spark's own cast trims spaces and accepts forms such as ``2002.0``, so the text
is checked against a pattern first and only then cast with ``try_cast``, which
returns NULL instead of raising on overflow under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from castbook.functions.util import as_column

# Optional sign and ASCII digits only, anchored at both ends of the string.
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"


def _parse(text: Column | str, spark_type: str) -> Column:
    c = as_column(text)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast(spark_type))


def parse_int32(text: Column | str) -> Column:
    """The 32-bit value of the text, or NULL when the text is not a valid integer."""
    return _parse(text, "int")


def parse_int64(text: Column | str) -> Column:
    """The 64-bit value of the text, or NULL when the text is not a valid integer."""
    return _parse(text, "bigint")


def is_int32(text: Column | str) -> Column:
    """True when the text is a valid 32-bit integer; NULL text is not valid."""
    return F.coalesce(parse_int32(text).isNotNull(), F.lit(False))


def is_int64(text: Column | str) -> Column:
    return F.coalesce(parse_int64(text).isNotNull(), F.lit(False))


def _checked(text: Column | str, spark_type: str, what: str) -> Column:
    c = as_column(text)
    value = _parse(c, spark_type)
    message = F.concat(F.lit(f"invalid {what}: '"), F.coalesce(c, F.lit("NULL")), F.lit("'"))
    return F.when(value.isNotNull(), value).otherwise(F.raise_error(message).cast(spark_type))


def checked_int32(text: Column | str, what: str = "integer") -> Column:
    """The 32-bit value of the text; the Spark job fails on the first invalid value."""
    return _checked(text, "int", what)


def checked_int64(text: Column | str, what: str = "integer") -> Column:
    """The 64-bit value of the text; the Spark job fails on the first invalid value."""
    return _checked(text, "bigint", what)
