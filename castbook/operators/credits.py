"""Counting credits: per year, per actor, per decade, per actor and year.

Every operator takes a DataFrame of credits (at least the columns it names)
and returns a DataFrame; none collects anything. Counts are 64-bit. Grouped
counts use Spark's two-phase hash aggregation, so a key that holds a third of
all credits is pre-counted in every map task and reaches its reducer as one
partial row per task, not as a third of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castbook.functions import checked_int32, display_name, is_int32, parse_int32
from castbook.functions.unicode import spelling_key
from castbook.sources.landed import PARSED_CREDITS_SQL


def with_year(credits: DataFrame) -> DataFrame:
    """Adds ``year`` (int) and fails the Spark job on the first invalid ``year_raw``."""
    return credits.withColumn("year", checked_int32("year_raw", "year"))


def valid_years(credits: DataFrame) -> DataFrame:
    """Credits whose ``year_raw`` is a valid 32-bit integer, with ``year`` added."""
    return credits.where(is_int32("year_raw")).withColumn("year", parse_int32("year_raw"))


def invalid_years(credits: DataFrame) -> DataFrame:
    """Credits whose ``year_raw`` is not a valid 32-bit integer (NULL included)."""
    return credits.where(~is_int32("year_raw"))


def with_display_name(credits: DataFrame) -> DataFrame:
    """Adds ``display_name``: ``First Last`` for two-part actor strings, else NULL."""
    return credits.withColumn("display_name", display_name("actor"))


def count_by(df: DataFrame, *keys: str, name: str = "credit_count") -> DataFrame:
    """Rows per distinct key as a 64-bit count; NULL keys form their own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def credits_per_year(credits: DataFrame, strict: bool = True) -> DataFrame:
    """Credit rows per year: (year, credit_count).

    With ``strict`` the job fails if any credit has an invalid year, as the
    year report requires; otherwise invalid years are left out.
    """
    typed = with_year(credits) if strict else valid_years(credits)
    return count_by(typed.select("year"), "year")


def credits_per_actor(credits: DataFrame) -> DataFrame:
    """Credit rows per raw actor string: (actor, credit_count)."""
    return count_by(credits.select("actor"), "actor")


def merge_counts(counts: DataFrame) -> DataFrame:
    """Sums partial per-actor counts: (actor, credit_count).

    Associative and commutative, so merging any split of the input and merging
    the results again gives the same totals.
    """
    return counts.groupBy("actor").agg(F.sum("credit_count").cast("bigint").alias("credit_count"))


def credits_per_actor_year(credits: DataFrame) -> DataFrame:
    """Credit rows per (actor, year) over credits with a valid year."""
    return count_by(valid_years(credits).select("actor", "year"), "actor", "year")


def actor_year_span(per_actor_year: DataFrame) -> DataFrame:
    """First and last year, distinct years and credits per actor, from per-(actor, year) counts."""
    return per_actor_year.groupBy("actor").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count(F.lit(1)).alias("year_count"),
        F.sum("credit_count").cast("bigint").alias("credit_count"),
    )


def credits_per_decade(credits: DataFrame) -> DataFrame:
    """Credits and distinct titles per decade (10 * floor(year / 10)) over valid years."""
    decade = (F.floor(F.col("year") / 10) * 10).cast("int")
    dated = valid_years(credits).select(decade.alias("decade"), "title")
    return dated.groupBy("decade").agg(
        F.count(F.lit(1)).alias("credit_count"),
        F.count_distinct("title").alias("title_count"),
    )


def titles_per_year(credits: DataFrame) -> DataFrame:
    """Distinct titles per valid year: (year, title_count)."""
    pairs = valid_years(credits).select("year", "title").distinct()
    return count_by(pairs, "year", name="title_count")


def filmography_by_actor(credits: DataFrame) -> DataFrame:
    """Per actor: its distinct titles sorted by UTF-8 bytes and its credit count.

    Titles are first reduced to one row per (actor, title) with a count, so an
    actor's reducer receives its distinct titles, never its raw credit rows.
    """
    per_title = count_by(credits.select("actor", "title"), "actor", "title", name="n")
    return per_title.groupBy("actor").agg(
        F.sort_array(F.collect_list("title")).alias("titles"),
        F.sum("n").cast("bigint").alias("credit_count"),
    )


def remade_titles(credits: DataFrame) -> DataFrame:
    """Titles credited in two or more valid years: title, years (ascending), credit_count."""
    per_year = count_by(valid_years(credits).select("title", "year"), "title", "year", name="n")
    per_title = per_year.groupBy("title").agg(
        F.sort_array(F.collect_list("year")).alias("years"),
        F.sum("n").cast("bigint").alias("credit_count"),
    )
    return per_title.where(F.size("years") >= 2)


def repeated_credits(credits: DataFrame) -> DataFrame:
    """Credit texts found at two or more line positions, with how many."""
    counted = count_by(credits.select("actor", "title", "year_raw"), "actor", "title", "year_raw", name="occurrences")
    return counted.where(F.col("occurrences") >= 2)


def unnamed_credits(credits: DataFrame) -> DataFrame:
    """Actor strings that give no display name, with their credit counts.

    The name test refers to the count as well, so Spark evaluates it once per
    distinct actor after counting instead of pushing it below the
    aggregation onto every credit line.
    """
    counts = credits_per_actor(credits)
    unnamed = F.when(display_name("actor").isNull(), F.col("credit_count") > 0).otherwise(F.lit(False))
    return counts.where(unnamed)


def display_name_variants(credits: DataFrame) -> DataFrame:
    """Display names produced by two or more distinct actor strings.

    Columns: display_name, spellings (sorted distinct actor strings) and
    credit_count. Counting per actor first keeps a reducer's input to the
    distinct spellings of one name.
    """
    per_actor = credits_per_actor(credits).withColumn("display_name", display_name("actor"))
    grouped = per_actor.groupBy("display_name").agg(
        F.sort_array(F.collect_list("actor")).alias("spellings"),
        F.sum("credit_count").cast("bigint").alias("credit_count"),
    )
    # One condition on the key and the aggregate: it cannot be pushed below
    # the aggregations, so display names are computed once per actor.
    named_twice = F.when(F.col("display_name").isNotNull(), F.size("spellings") >= 2).otherwise(F.lit(False))
    return grouped.where(named_twice)


def actor_spelling_variants(credits: DataFrame) -> DataFrame:
    """Raw actor strings that differ only by case, spacing, commas or Unicode form.

    One row per spelling key (see :func:`castbook.functions.unicode.spelling_key`)
    held by at least two distinct raw actor strings: spelling_key, spellings
    (sorted raw strings) and credit_count. The key is computed once per
    distinct actor string, after counting, never per credit line.
    """
    per_actor = credits_per_actor(credits)
    keyed = per_actor.withColumn("spelling_key", spelling_key("actor"))
    grouped = keyed.groupBy("spelling_key").agg(
        F.sort_array(F.collect_list("actor")).alias("spellings"),
        F.sum("credit_count").cast("bigint").alias("credit_count"),
    )
    return grouped.where(F.size("spellings") >= 2)


def titles_per_actor(credits: DataFrame) -> DataFrame:
    """Distinct (title, year_raw) films per actor: (actor, title_count)."""
    films = credits.select("actor", "title", "year_raw").distinct()
    return count_by(films.select("actor"), "actor", name="title_count")


def heavy_titles(credits: DataFrame, fraction: float = 0.01) -> DataFrame:
    """Titles holding at least ``fraction`` of all credits: title, credit_count, share."""
    per_title = credits_per_title(credits)
    # The total is summed from the per-title counts, so both uses share one
    # aggregation (its exchange is reused) instead of reading the credits twice.
    n = per_title.select(F.sum("credit_count")).scalar()
    return per_title.where(F.col("credit_count") >= F.lit(fraction) * n).select(
        "title", "credit_count", (F.col("credit_count") / n).alias("share")
    )


def credits_per_title(credits: DataFrame) -> DataFrame:
    return count_by(credits.select("title"), "title")


# Reference SQL (DuckDB) over ``credit_lines``.
TYPED_YEARS_SQL = PARSED_CREDITS_SQL + """
SELECT file_name, byte_offset, actor, title, year_raw,
       CASE WHEN regexp_full_match(year_raw, '[+-]?[0-9]+') AND TRY_CAST(year_raw AS INTEGER) IS NOT NULL
            THEN CAST(year_raw AS INTEGER) ELSE error('invalid year: ' || year_raw) END AS year
FROM credits"""

DISPLAY_NAMES_SQL = PARSED_CREDITS_SQL + """
SELECT file_name, byte_offset, actor, display_name FROM named_credits"""

CREDITS_PER_ACTOR_SQL = PARSED_CREDITS_SQL + """
SELECT actor, count(*) AS credit_count FROM credits GROUP BY actor"""

BAD_YEAR_QUARANTINE_SQL = PARSED_CREDITS_SQL + """
SELECT file_name, byte_offset, actor, title, year_raw FROM credits
WHERE NOT (regexp_full_match(year_raw, '[+-]?[0-9]+') AND TRY_CAST(year_raw AS INTEGER) IS NOT NULL)"""

CREDITS_PER_YEAR_VALID_SQL = PARSED_CREDITS_SQL + """
SELECT year, count(*) AS credit_count FROM valid_credits GROUP BY year"""

CREDITS_PER_YEAR_SQL = PARSED_CREDITS_SQL + """
SELECT CASE WHEN regexp_full_match(year_raw, '[+-]?[0-9]+') AND TRY_CAST(year_raw AS INTEGER) IS NOT NULL
            THEN CAST(year_raw AS INTEGER) ELSE error('invalid year: ' || year_raw) END AS year,
       count(*) AS credit_count
FROM credits GROUP BY 1"""

CREDITS_PER_ACTOR_YEAR_SQL = PARSED_CREDITS_SQL + """
SELECT actor, year, count(*) AS credit_count FROM valid_credits GROUP BY actor, year"""

ACTOR_YEAR_SPAN_SQL = PARSED_CREDITS_SQL + """
SELECT actor, min(year) AS first_year, max(year) AS last_year,
       count(DISTINCT year) AS year_count, count(*) AS credit_count
FROM valid_credits GROUP BY actor"""

CREDITS_PER_DECADE_SQL = PARSED_CREDITS_SQL + """
SELECT CAST(10 * floor(year / 10) AS INTEGER) AS decade, count(*) AS credit_count,
       count(DISTINCT title) AS title_count
FROM valid_credits GROUP BY 1"""

TITLES_PER_YEAR_SQL = PARSED_CREDITS_SQL + """
SELECT year, count(DISTINCT title) AS title_count FROM valid_credits GROUP BY year"""

FILMOGRAPHY_BY_ACTOR_SQL = PARSED_CREDITS_SQL + """
SELECT actor, list_sort(list(DISTINCT title)) AS titles, count(*) AS credit_count
FROM credits GROUP BY actor"""

REMADE_TITLES_SQL = PARSED_CREDITS_SQL + """
SELECT title, list_sort(list(DISTINCT year)) AS years, count(*) AS credit_count
FROM valid_credits GROUP BY title HAVING count(DISTINCT year) >= 2"""

REPEATED_CREDITS_SQL = PARSED_CREDITS_SQL + """
SELECT actor, title, year_raw, count(*) AS occurrences
FROM credits GROUP BY actor, title, year_raw HAVING count(*) >= 2"""

UNNAMED_CREDITS_SQL = PARSED_CREDITS_SQL + """
SELECT actor, count(*) AS credit_count FROM named_credits WHERE display_name IS NULL GROUP BY actor"""

DISPLAY_NAME_VARIANTS_SQL = PARSED_CREDITS_SQL + """
SELECT display_name, list_sort(list(DISTINCT actor)) AS spellings, count(*) AS credit_count
FROM named_credits WHERE display_name IS NOT NULL
GROUP BY display_name HAVING count(DISTINCT actor) >= 2"""

TITLES_PER_ACTOR_LEADERBOARD_SQL = PARSED_CREDITS_SQL + """
SELECT count(DISTINCT (title, year_raw)) AS title_count, actor FROM credits
GROUP BY actor ORDER BY title_count DESC, actor"""

HEAVY_TITLES_SQL = PARSED_CREDITS_SQL + """
SELECT title, count(*) AS credit_count, count(*) / (SELECT count(*) FROM credits) AS share
FROM credits GROUP BY title HAVING count(*) >= 0.01 * (SELECT count(*) FROM credits)"""


CREDITS_PER_ACTOR_WITHOUT_MISC_SQL = PARSED_CREDITS_SQL + """
SELECT actor, count(*) AS credit_count FROM credits WHERE NOT starts_with(file_name, 'misc/') GROUP BY actor"""
