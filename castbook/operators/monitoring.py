"""Ingest monitoring over the landing table: files, deliveries and landing days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from castbook.functions import date_in_name, utc_day
from castbook.operators.credits import valid_years
from castbook.operators.skew import lookup_join
from castbook.sources.landed import DISTINCT_LINES_SQL, PARSED_CREDITS_SQL


def _flag(c) -> F.Column:
    return F.sum(c.cast("bigint"))


def ingest_quality_by_file(classified: DataFrame) -> DataFrame:
    """Per file: stored rows, distinct lines, kept, dropped and bad-year lines.

    ``classified`` is :func:`castbook.sources.landed.classified_lines`: one row
    per distinct line with its stored copies, so a file whose lines are all
    malformed still has a row.
    """
    return classified.groupBy("file_name").agg(
        F.sum("copies").cast("bigint").alias("stored_rows"),
        F.count(F.lit(1)).alias("line_count"),
        _flag(F.col("kept")).alias("kept_count"),
        _flag(~F.col("kept")).alias("dropped_count"),
        _flag(F.col("kept") & ~F.col("valid_year")).alias("bad_year_count"),
    )


def landing_volume_alerts(lines: DataFrame, spreads: float = 4.0) -> DataFrame:
    """Per UTC day, missing days included: day, line_count, expected_lines, spread and alert.

    ``lines`` has one row per landed line with ``first_landed_at``. What is expected is
    the median of all days with the same weekday, and the spread is their median
    distance from it, so that a few odd days don't move the range. ``alert`` is
    ``low`` or ``high`` beyond ``spreads`` times the spread, else ``normal``.
    """
    counts = lines.groupBy(utc_day("first_landed_at").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    days = counts.agg(F.sequence(F.min("day"), F.max("day")).alias("days")).select(F.explode("days").alias("day"))
    days = days.join(counts, "day", "left").select("day", F.coalesce("n", F.lit(0)).cast("bigint").alias("line_count"), F.weekday("day").alias("weekday"))
    days = days.withColumn("expected_lines", F.median("line_count").over(Window.partitionBy("weekday")))
    away = F.abs(F.col("line_count") - F.col("expected_lines"))
    days = days.withColumn("spread", F.median(away).over(Window.partitionBy("weekday")))
    beyond = F.col("spread") * spreads
    alert = F.when(F.col("line_count") < F.col("expected_lines") - beyond, "low").when(F.col("line_count") > F.col("expected_lines") + beyond, "high")
    return days.select("day", "line_count", "expected_lines", "spread", F.coalesce(alert, F.lit("normal")).alias("alert"))


def suspect_files(classified: DataFrame, share: float = 0.5) -> DataFrame:
    """Files whose kept lines mostly have invalid years: likely not credit files.

    A file of another shape (a roster of ``name<TAB>age<TAB>grade``, a
    spreadsheet export) passes the three-field check and then fails the year
    report line by line. Columns: file_name, kept_count, bad_year_count and
    bad_year_share, for files with ``bad_year_share >= share``.
    """
    per_file = classified.where(F.col("kept")).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("kept_count"),
        _flag(~F.col("valid_year")).alias("bad_year_count"),
    )
    with_share = per_file.withColumn("bad_year_share", F.col("bad_year_count") / F.col("kept_count"))
    return with_share.where(F.col("bad_year_share") >= share)


def credits_landed_per_day(classified: DataFrame) -> DataFrame:
    """Per UTC day of first landing: lines, kept lines and kept lines with a valid year."""
    dated = classified.select(utc_day("first_landed_at").alias("day"), "kept", "valid_year")
    return dated.groupBy("day").agg(
        F.count(F.lit(1)).alias("line_count"),
        _flag(F.col("kept")).alias("kept_count"),
        _flag(F.col("valid_year")).alias("valid_year_count"),
    )


def redelivered_files(lines: DataFrame) -> DataFrame:
    """Files with two or more distinct landing times, with the first and last."""
    deliveries = lines.select("file_name", "landed_at").distinct()
    per_file = deliveries.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("delivery_count"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    return per_file.where(F.col("delivery_count") >= 2)


def landing_lag_per_file(lines: DataFrame) -> DataFrame:
    """Days from the date in each file's name to its first landing (UTC).

    Files whose name holds no ``YYYY-MM-DD`` date are left out.
    """
    first = lines.groupBy("file_name").agg(F.min("landed_at").alias("first_landed_at"))
    dated = first.select(
        "file_name", date_in_name("file_name").alias("name_date"), "first_landed_at"
    ).where(F.col("name_date").isNotNull())
    return dated.withColumn(
        "lag_days", F.datediff(utc_day("first_landed_at"), F.col("name_date")).cast("int")
    )


def late_credit_share(credits: DataFrame, lags: DataFrame, days: int = 7) -> DataFrame:
    """Per valid year, how many credits came from files that landed late.

    ``credits`` are parsed credits (file_name, year_raw); ``lags`` is
    :func:`landing_lag_per_file`. A credit is late when its file first landed
    more than ``days`` days after the date in the file's name; credits of
    files without a date in their name are left out. Columns: year,
    credit_count, late_count, late_share. The lag table has one row per file,
    so it is broadcast after a size check rather than shuffling credits by
    file.
    """
    dated = valid_years(credits).select("file_name", "year")
    joined = lookup_join(dated, lags.select("file_name", "lag_days"), "file_name", how="inner")
    per_year = joined.groupBy("year").agg(
        F.count(F.lit(1)).alias("credit_count"),
        _flag(F.col("lag_days") > days).alias("late_count"),
    )
    return per_year.withColumn("late_share", F.col("late_count") / F.col("credit_count"))


# Reference SQL (DuckDB) over ``credit_lines``.
_CLASSIFIED_SQL = DISTINCT_LINES_SQL + """,
classified AS (
  SELECT l.file_name, l.byte_offset, l.first_landed_at, c.copies, len(l.fields) = 3 AS kept,
         len(l.fields) = 3 AND regexp_full_match(l.fields[3], '[+-]?[0-9]+')
           AND TRY_CAST(l.fields[3] AS INTEGER) IS NOT NULL AS valid_year
  FROM line_fields l
  JOIN (SELECT file_name, byte_offset, count(*) AS copies FROM credit_lines GROUP BY ALL) c
    USING (file_name, byte_offset)
)"""

INGEST_QUALITY_BY_FILE_SQL = _CLASSIFIED_SQL + """
SELECT file_name, CAST(sum(copies) AS BIGINT) AS stored_rows, count(*) AS line_count,
       CAST(count_if(kept) AS BIGINT) AS kept_count, CAST(count_if(NOT kept) AS BIGINT) AS dropped_count,
       CAST(count_if(kept AND NOT valid_year) AS BIGINT) AS bad_year_count
FROM classified GROUP BY file_name"""

CREDITS_LANDED_PER_DAY_SQL = _CLASSIFIED_SQL + """
SELECT CAST(timezone('UTC', first_landed_at) AS DATE) AS day, count(*) AS line_count,
       CAST(count_if(kept) AS BIGINT) AS kept_count, CAST(count_if(valid_year) AS BIGINT) AS valid_year_count
FROM classified GROUP BY 1"""

SUSPECT_FILES_SQL = _CLASSIFIED_SQL + """
SELECT file_name, count(*) AS kept_count, CAST(count_if(NOT valid_year) AS BIGINT) AS bad_year_count,
       count_if(NOT valid_year) / count(*) AS bad_year_share
FROM classified WHERE kept GROUP BY file_name HAVING count_if(NOT valid_year) / count(*) >= 0.5"""

REDELIVERED_FILES_SQL = """
SELECT file_name, count(DISTINCT landed_at) AS delivery_count,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM credit_lines GROUP BY file_name HAVING count(DISTINCT landed_at) >= 2"""

LANDING_LAG_PER_FILE_SQL = """
SELECT file_name, name_date, first_landed_at,
       CAST(CAST(timezone('UTC', first_landed_at) AS DATE) - name_date AS INTEGER) AS lag_days
FROM (SELECT file_name, TRY_CAST(regexp_extract(file_name, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS name_date,
             min(landed_at) AS first_landed_at
      FROM credit_lines GROUP BY file_name)
WHERE name_date IS NOT NULL"""

LATE_CREDIT_SHARE_PER_YEAR_SQL = PARSED_CREDITS_SQL + """,
lags AS (
  SELECT file_name,
         CAST(timezone('UTC', min(landed_at)) AS DATE)
           - TRY_CAST(regexp_extract(file_name, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS lag_days
  FROM credit_lines GROUP BY file_name
)
SELECT v.year, count(*) AS credit_count, CAST(count_if(l.lag_days > 7) AS BIGINT) AS late_count,
       count_if(l.lag_days > 7) / count(*) AS late_share
FROM valid_credits v JOIN lags l USING (file_name)
WHERE l.lag_days IS NOT NULL
GROUP BY v.year"""


LANDING_VOLUME_ALERTS_SQL = DISTINCT_LINES_SQL + """,
counts AS (SELECT CAST(first_landed_at AS DATE) AS day, count(*) AS n FROM lines GROUP BY 1),
days AS (
  SELECT CAST(d AS DATE) AS day, coalesce(n, 0) AS line_count, dayofweek(d) AS weekday
  FROM generate_series((SELECT min(day) FROM counts), (SELECT max(day) FROM counts), INTERVAL 1 DAY) s(d) LEFT JOIN counts ON counts.day = CAST(d AS DATE)
),
expected AS (SELECT *, median(line_count) OVER (PARTITION BY weekday) AS expected_lines FROM days),
spreads AS (SELECT *, median(abs(line_count - expected_lines)) OVER (PARTITION BY weekday) AS spread FROM expected)
SELECT day, line_count, expected_lines, spread,
  CASE WHEN line_count < expected_lines - 4 * spread THEN 'low' WHEN line_count > expected_lines + 4 * spread THEN 'high' ELSE 'normal' END AS alert
FROM spreads"""
