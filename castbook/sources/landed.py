"""Landed credit lines: one row per line of a landed tab-separated file.

The landing table holds every delivery of every file. A line is identified by
``(file_name, byte_offset)``, which always carries the same text; redelivered
files and rows stored twice repeat such pairs and must count once.

Deduplication is the one shuffle every job over landed lines pays. To keep it
small, lines are parsed and filtered *before* the shuffle, only the fields a
job needs travel, and the deduplication is a plain ``distinct`` on the line key
plus those fields (the key fixes the fields, so this is exact). Spark plans it
as a hash aggregate with a map-side partial step, so copies inside one input
split never reach the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castbook.functions import field_count, is_int32
from castbook.functions.fields import first_field, last_field, second_field

LINE_KEY = ("file_name", "byte_offset")
CREDIT_FIELDS = ("actor", "title", "year_raw")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per landed line: file_name, byte_offset, value, first_landed_at.

    ``first_landed_at`` is the earliest landing of the line's file copies.
    """
    return lines.groupBy("file_name", "byte_offset", "value").agg(
        F.min("landed_at").alias("first_landed_at")
    )


def credit_fields(lines: DataFrame, fields: Sequence[str] = CREDIT_FIELDS, *others: str) -> DataFrame:
    """Lines with exactly three fields, cut into the chosen fields; no deduplication.

    Returns ``file_name, byte_offset`` and the requested subset of
    ``actor, title, year_raw``, verbatim, then the columns named in ``others``.
    """
    unknown = set(fields) - set(CREDIT_FIELDS)
    if unknown:
        raise ValueError(f"unknown credit fields: {sorted(unknown)}")
    cut = {"actor": first_field("value"), "title": second_field("value"), "year_raw": last_field("value")}
    kept = lines.where(field_count("value") == 3)
    return kept.select(*LINE_KEY, *[cut[name].alias(name) for name in fields], *others)


def parsed_credits(lines: DataFrame, fields: Sequence[str] = CREDIT_FIELDS) -> DataFrame:
    """Credit lines kept by ingest, one row per line, with the chosen fields.

    A line is kept when, after its trailing tabs are removed, it splits into
    exactly three fields. Fields are verbatim: nothing is trimmed or checked.
    Returns ``file_name, byte_offset`` and the requested subset of
    ``actor, title, year_raw``.
    """
    return credit_fields(lines, fields).distinct()


def first_landed_credits(lines: DataFrame, fields: Sequence[str] = CREDIT_FIELDS) -> DataFrame:
    """:func:`parsed_credits` with ``first_landed_at``, the earliest landing of each line."""
    found = credit_fields(lines, fields, "landed_at")
    return found.groupBy(*LINE_KEY, *fields).agg(F.min("landed_at").alias("first_landed_at"))


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Lines that ingest drops: file_name, byte_offset, value, field_count (not 3)."""
    counted = lines.select(*LINE_KEY, "value", field_count("value").alias("field_count"))
    return counted.where(F.col("field_count") != 3).distinct()


def classified_lines(lines: DataFrame) -> DataFrame:
    """Every distinct line with what ingest makes of it.

    Columns: file_name, byte_offset, copies (stored rows of the line),
    first_landed_at, kept (three fields) and valid_year (kept with a valid
    32-bit year). Feeds the monitoring jobs. Lines are judged as they are read,
    so their text isn't shuffled.
    """
    kept = field_count("value") == 3
    judged = lines.select(
        *LINE_KEY, "landed_at", kept.alias("kept"), (kept & is_int32(last_field("value"))).alias("valid_year")
    )
    per_line = judged.groupBy(*LINE_KEY, "kept", "valid_year").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("landed_at").alias("first_landed_at"),
    )
    return per_line.select(*LINE_KEY, "copies", "first_landed_at", "kept", "valid_year")


# Reference SQL (DuckDB) for the views above, over a table ``credit_lines``.
# Each is a chain of CTEs that later statements extend with ``, name AS (...)``
# or finish with a SELECT.
DISTINCT_LINES_SQL = """
WITH lines AS (
  SELECT file_name, byte_offset, any_value(value) AS value, min(landed_at) AS first_landed_at
  FROM credit_lines GROUP BY file_name, byte_offset
),
line_fields AS (
  SELECT *, string_split(regexp_replace(value, '\\t+$', ''), chr(9)) AS fields FROM lines
)"""

PARSED_CREDITS_SQL = DISTINCT_LINES_SQL + """,
credits AS (
  SELECT file_name, byte_offset, fields[1] AS actor, fields[2] AS title, fields[3] AS year_raw
  FROM line_fields WHERE len(fields) = 3
),
valid_credits AS (
  SELECT *, CAST(year_raw AS INTEGER) AS year FROM credits
  WHERE regexp_full_match(year_raw, '[+-]?[0-9]+') AND TRY_CAST(year_raw AS INTEGER) IS NOT NULL
),
named_credits AS (
  SELECT *, CASE WHEN len(parts) = 2 THEN parts[2] || ' ' || parts[1] END AS display_name
  FROM (SELECT *, regexp_split_to_array(
          regexp_replace(actor, '[ \\t\\n\\x0B\\f\\r]*,[ \\t\\n\\x0B\\f\\r,]*$', ''),
          '[ \\t\\n\\x0B\\f\\r]*,[ \\t\\n\\x0B\\f\\r]*') AS parts
        FROM credits)
)"""

SCAN_LANDED_LINES_SQL = DISTINCT_LINES_SQL + """
SELECT file_name, byte_offset, value, first_landed_at FROM lines"""

PARSE_CREDITS_SQL = PARSED_CREDITS_SQL + """
SELECT file_name, byte_offset, actor, title, year_raw FROM credits"""

MALFORMED_LINE_QUARANTINE_SQL = DISTINCT_LINES_SQL + """
SELECT file_name, byte_offset, value, CAST(len(fields) AS INTEGER) AS field_count
FROM line_fields WHERE len(fields) <> 3"""
