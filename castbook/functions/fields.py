"""Splitting a tab-separated line into fields.

A credit line is ``actor<TAB>title<TAB>year``. Tabs at the very end of a line
do not make fields, so ``a<TAB>b<TAB>1<TAB><TAB>`` has three fields while
``a<TAB>b<TAB>`` has two. Every other tab separates fields, empty ones
included, and an empty line is one empty field.

The field count is the number of tabs left after trimming the trailing ones,
plus one, and the fields of a line with a known count are cut out with
``substring_index``: both run on every landed line and avoid building an
array per line. :func:`tab_fields` gives the general array form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from castbook.functions.util import as_column


def strip_trailing_tabs(line: Column | str) -> Column:
    """The line without the tabs at its end."""
    return F.rtrim(as_column(line), F.lit("\t"))


def field_count(line: Column | str) -> Column:
    """Number of fields of the line, at least 1."""
    body = strip_trailing_tabs(line)
    return (F.length(body) - F.length(F.replace(body, F.lit("\t"), F.lit(""))) + 1).cast("int")


def tab_fields(line: Column | str) -> Column:
    """The line's fields as an array; an empty line gives one empty field."""
    return F.split(strip_trailing_tabs(line), "\t", -1)


def first_field(line: Column | str) -> Column:
    """Text before the first tab (the whole line if it has none)."""
    return F.substring_index(strip_trailing_tabs(line), "\t", 1)


def second_field(line: Column | str) -> Column:
    """Text between the first and second tab of a line with at least three fields."""
    return F.substring_index(F.substring_index(strip_trailing_tabs(line), "\t", 2), "\t", -1)


def last_field(line: Column | str) -> Column:
    """Text after the last tab left once trailing tabs are trimmed."""
    return F.substring_index(strip_trailing_tabs(line), "\t", -1)
