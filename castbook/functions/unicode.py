"""Unicode normalization, the one text step Spark has no built-in for.

``nfc`` is a pandas UDF: Spark ships Arrow batches of strings to a Python
worker, which normalizes each batch with :func:`unicodedata.normalize`. Apply
it to already-deduplicated values (distinct actor strings, not credit lines).
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from castbook.functions.util import as_column


@pandas_udf(T.StringType())
def _nfc(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: None if t is None else unicodedata.normalize("NFC", t))


def nfc(text: Column | str) -> Column:
    """The text in Unicode normalization form C (composed accents)."""
    return _nfc(as_column(text))


def spelling_key(actor: Column | str) -> Column:
    """A key under which spellings of one actor name meet.

    Normalized to NFC, lower-cased, whitespace runs collapsed to one space,
    outer whitespace and trailing commas removed, and commas written as
    ``", "``. Homonym suffixes such as ``(I)`` stay, since they mark
    different people.
    """
    t = F.lower(nfc(actor))
    t = F.regexp_replace(t, r"\s+", " ")
    t = F.regexp_replace(t, r"[\s,]+$", "")
    t = F.regexp_replace(t, r"^\s+", "")
    return F.regexp_replace(t, r"\s*,\s*", ", ")
