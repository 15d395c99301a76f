"""Saved ``actor<TAB>count`` lines written by earlier counting runs.

Each line is one reducer's subtotal for one actor. A line is kept when, after
its trailing tabs are removed, it has exactly two fields; cut-off last lines
are dropped. A kept line whose count is not a 32-bit integer fails the job,
since it means the saved files are not what they claim to be. Negative counts
(wrapped 32-bit sums of old runs) are valid and are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castbook.functions import checked_int32, tab_fields

SAVED_LINE_KEY = ("run_name", "byte_offset")


def saved_actor_counts(count_lines: DataFrame) -> DataFrame:
    """Per-line partial counts: run_name, byte_offset, actor, credit_count (bigint).

    Each ``(run_name, byte_offset)`` is one stored line however often it was
    stored.
    """
    split = count_lines.select(*SAVED_LINE_KEY, tab_fields("value").alias("_fields"))
    kept = (
        split.where(F.size("_fields") == 2)
        .select(
            *SAVED_LINE_KEY,
            F.get(F.col("_fields"), 0).alias("actor"),
            F.get(F.col("_fields"), 1).alias("count_text"),
        )
        .distinct()
    )
    return kept.select(
        *SAVED_LINE_KEY,
        "actor",
        checked_int32("count_text", "saved count").cast("bigint").alias("credit_count"),
    )


# Reference SQL (DuckDB): saved count lines over a table ``count_lines``.
SAVED_COUNTS_CTES = """
saved_lines AS (
  SELECT run_name, byte_offset, any_value(value) AS value FROM count_lines GROUP BY run_name, byte_offset
),
saved_fields AS (
  SELECT *, string_split(regexp_replace(value, '\\t+$', ''), chr(9)) AS fields FROM saved_lines
),
saved_counts AS (
  SELECT run_name, byte_offset, fields[1] AS actor,
         CAST(CASE WHEN regexp_full_match(fields[2], '[+-]?[0-9]+')
                    AND TRY_CAST(fields[2] AS INTEGER) IS NOT NULL
                   THEN CAST(fields[2] AS INTEGER)
                   ELSE error('invalid saved count: ' || fields[2]) END AS BIGINT) AS credit_count
  FROM saved_fields WHERE len(fields) = 2
)"""

SAVED_COUNTS_SQL = "WITH" + SAVED_COUNTS_CTES

READ_ACTOR_COUNTS_SQL = SAVED_COUNTS_SQL + """
SELECT run_name, byte_offset, actor, credit_count FROM saved_counts"""

MERGE_ACTOR_COUNTS_SQL = SAVED_COUNTS_SQL + """
SELECT actor, CAST(sum(credit_count) AS BIGINT) AS credit_count FROM saved_counts GROUP BY actor"""
