"""Column expressions shared by every job.

Everything here returns a ``pyspark.sql.Column`` built from Spark's built-in
functions, so it runs inside whole-stage code generation on the executors and
never sends a row to a Python worker.
"""

from castbook.functions.fields import field_count, strip_trailing_tabs, tab_fields
from castbook.functions.numbers import (
    checked_int32,
    checked_int64,
    is_int32,
    is_int64,
    parse_int32,
    parse_int64,
)

__all__ = [
    "checked_int32",
    "checked_int64",
    "field_count",
    "is_int32",
    "is_int64",
    "parse_int32",
    "parse_int64",
    "strip_trailing_tabs",
    "tab_fields",
]
