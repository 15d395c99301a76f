"""Cast lists: the display names credited under each title.

A cast list keeps repeats and is sorted by UTF-8 bytes. Titles without any
usable display name still get a row, with an empty list.

Scale: a title's list is one output row, so its names must meet in one task.
What travels there is kept small: credits are first counted per
``(title, display_name)`` with map-side partial aggregation, so the reducer of
a title that holds a tenth of all credits receives each distinct name once with
its multiplicity, and the repeats are expanded only when the final array is
built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castbook.functions import display_name, is_int32, parse_int32
from castbook.operators.credits import count_by
from castbook.sources.landed import PARSED_CREDITS_SQL


def _named_counts(credits: DataFrame, keys: list[str]) -> DataFrame:
    named = credits.select(*keys, display_name("actor").alias("display_name"))
    return count_by(named, *keys, "display_name", name="n")


def expand_sorted_names(pairs: Column) -> Column:
    """array<struct<display_name, n>> -> the names sorted, each repeated n times."""
    ordered = F.sort_array(pairs)
    return F.flatten(F.transform(ordered, lambda p: F.array_repeat(p["display_name"], p["n"].cast("int"))))


def cast_lists(credits: DataFrame, keys: tuple[str, ...] = ("title",)) -> DataFrame:
    """One row per key: ``actors``, the sorted display names with repeats.

    ``credits`` needs ``actor`` and the key columns. NULL display names are
    left out of the list; a key with none gets an empty array.
    """
    counted = _named_counts(credits, list(keys))
    entry = F.when(
        F.col("display_name").isNotNull(), F.struct("display_name", F.col("n"))
    )
    grouped = counted.groupBy(*keys).agg(F.collect_list(entry).alias("_pairs"))
    return grouped.select(*keys, expand_sorted_names(F.col("_pairs")).alias("actors"))


def cast_by_title_year(credits: DataFrame) -> DataFrame:
    """Cast lists per (title, year) over credits with a valid year, so remakes stay apart."""
    dated = credits.where(is_int32("year_raw")).select(
        "title", parse_int32("year_raw").alias("year"), "actor"
    )
    return cast_lists(dated, ("title", "year"))


def render_cast(actors: Column | str, separator: str = ", ", terminated: bool = True) -> Column:
    """A cast array as text.

    ``terminated`` puts the separator after every name, the last included
    (the classic report layout); otherwise names are only joined.
    """
    a = F.col(actors) if isinstance(actors, str) else actors
    if terminated:
        return F.array_join(F.transform(a, lambda n: F.concat(n, F.lit(separator))), "")
    return F.array_join(a, separator)


def cast_size_per_title(credits: DataFrame) -> DataFrame:
    """Per title: credit_count, named_count (with a display name) and distinct_names."""
    counted = _named_counts(credits, ["title"])
    return counted.groupBy("title").agg(
        F.sum("n").cast("bigint").alias("credit_count"),
        F.coalesce(F.sum(F.when(F.col("display_name").isNotNull(), F.col("n"))), F.lit(0))
        .cast("bigint")
        .alias("named_count"),
        F.count("display_name").alias("distinct_names"),
    )


def cast_size_histogram(sizes: DataFrame) -> DataFrame:
    """Titles per credit count: (credit_count, title_count)."""
    return count_by(sizes.select("credit_count"), "credit_count", name="title_count")


def cast_size_quantiles(sizes: DataFrame, quantiles=(0.5, 0.9, 0.99, 1.0), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of credits per title: rows (q, credit_count).

    ``percentile_approx`` keeps a bounded summary per partition and merges
    them, so the rank error is at most 1/accuracy of the number of titles. The
    maximum is exact.
    """
    approx = [q for q in quantiles if q < 1.0]
    aggs = [F.max("credit_count").alias("_max")]
    if approx:
        aggs.append(F.percentile_approx("credit_count", approx, accuracy).alias("_approx"))
    summary = sizes.agg(*aggs)
    rows = [
        F.struct(
            F.lit(float(q)).alias("q"),
            (F.col("_max") if q >= 1.0 else F.col("_approx")[approx.index(q)]).cast("bigint").alias("credit_count"),
        )
        for q in quantiles
    ]
    return summary.select(F.inline(F.array(*rows)))


def title_case_variants(credits: DataFrame) -> DataFrame:
    """Titles that differ only by letter case or trailing spaces.

    The title reports keep ``Big``, ``BIG`` and ``Big `` apart. This groups
    raw titles by their upper-cased form without trailing spaces: one row per
    such form held by at least two distinct raw titles, with ``titles`` (the
    raw titles sorted by UTF-8 bytes) and ``credit_count`` (their credits).
    Titles are counted per distinct raw title first, so a reducer receives
    one row per spelling, not the credits of the hot title.
    """
    per_title = count_by(credits.select("title"), "title", name="n")
    keyed = per_title.withColumn("title_key", F.upper(F.rtrim("title", F.lit(" "))))
    grouped = keyed.groupBy("title_key").agg(
        F.sort_array(F.collect_list("title")).alias("titles"),
        F.sum("n").cast("bigint").alias("credit_count"),
    )
    return grouped.where(F.size("titles") >= 2)


# An episode title: the series name in double quotes, then {Episode #season.episode}.
EPISODE_TITLE = r'^"(.+)" \{Episode #[0-9]+\.[0-9]+\}$'


def series_credits(credits: DataFrame) -> DataFrame:
    """Credits of series episodes rolled up per series.

    Episode titles read ``"Series" {Episode #s.e}``; each episode is its own
    title in the title reports. One row per series: series, episode_count
    (distinct episode titles), credit_count and actor_count (distinct actor
    strings). Titles of other shapes are left out.
    """
    series = F.regexp_extract("title", EPISODE_TITLE, 1)
    episodes = credits.select(series.alias("series"), "title", "actor").where(F.col("series") != "")
    return episodes.groupBy("series").agg(
        F.count_distinct("title").alias("episode_count"),
        F.count(F.lit(1)).alias("credit_count"),
        F.count_distinct("actor").alias("actor_count"),
    )


# Writing systems told apart, as Unicode script classes of Java regular
# expressions, checked in this order; "CJK" covers Han, kana and Hangul.
TITLE_SCRIPTS = [
    ("Latin", r"\p{IsLatin}"),
    ("Greek", r"\p{IsGreek}"),
    ("Cyrillic", r"\p{IsCyrillic}"),
    ("Arabic", r"\p{IsArabic}"),
    ("CJK", r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsHangul}]"),
]


def title_script(title) -> Column:
    """The writing system of a title's first letter; 'other', or 'none' without letters."""
    first = F.regexp_extract(title, r"(\p{L})", 1)
    script = F.when(first == "", F.lit("none"))
    for name, pattern in TITLE_SCRIPTS:
        script = script.when(first.rlike(pattern), F.lit(name))
    return script.otherwise(F.lit("other"))


def titles_per_script(credits: DataFrame) -> DataFrame:
    """Distinct titles and credits per writing system of the title.

    Counted per title first, so each title's script is computed once.
    """
    per_title = count_by(credits.select("title"), "title", name="n")
    scripted = per_title.select(title_script(F.col("title")).alias("script"), "n")
    return scripted.groupBy("script").agg(
        F.count(F.lit(1)).alias("title_count"),
        F.sum("n").cast("bigint").alias("credit_count"),
    )


# Reference SQL (DuckDB) over ``credit_lines``.
CAST_BY_TITLE_SQL = PARSED_CREDITS_SQL + """
SELECT title, coalesce(list_sort(list(display_name) FILTER (WHERE display_name IS NOT NULL)), []) AS actors
FROM named_credits GROUP BY title"""

CAST_BY_TITLE_YEAR_SQL = PARSED_CREDITS_SQL + """,
named_valid AS (
  SELECT n.title, CAST(n.year_raw AS INTEGER) AS year, n.display_name FROM named_credits n
  WHERE regexp_full_match(n.year_raw, '[+-]?[0-9]+') AND TRY_CAST(n.year_raw AS INTEGER) IS NOT NULL
)
SELECT title, year, coalesce(list_sort(list(display_name) FILTER (WHERE display_name IS NOT NULL)), []) AS actors
FROM named_valid GROUP BY title, year"""

CAST_BY_TITLE_SEMICOLON_SQL = PARSED_CREDITS_SQL + """
SELECT title, coalesce(array_to_string(list_sort(list(display_name) FILTER (WHERE display_name IS NOT NULL)), '; '), '')
       AS cast_list
FROM named_credits GROUP BY title"""

CAST_BY_TITLE_REPORT_SQL = PARSED_CREDITS_SQL + """
SELECT title, coalesce(array_to_string(list_transform(
         list_sort(list(display_name) FILTER (WHERE display_name IS NOT NULL)), lambda x: x || ', '), ''), '')
       AS cast_list
FROM named_credits GROUP BY title"""

CAST_SIZE_PER_TITLE_SQL = PARSED_CREDITS_SQL + """
SELECT title, count(*) AS credit_count, count(display_name) AS named_count,
       count(DISTINCT display_name) AS distinct_names
FROM named_credits GROUP BY title"""

CAST_SIZE_HISTOGRAM_SQL = PARSED_CREDITS_SQL + """
SELECT credit_count, count(*) AS title_count
FROM (SELECT title, count(*) AS credit_count FROM credits GROUP BY title) GROUP BY credit_count"""

TITLE_CASE_VARIANTS_SQL = PARSED_CREDITS_SQL + """
SELECT upper(rtrim(title, ' ')) AS title_key, list_sort(list(DISTINCT title)) AS titles, count(*) AS credit_count
FROM credits GROUP BY 1 HAVING count(DISTINCT title) >= 2"""

SERIES_CREDITS_SQL = PARSED_CREDITS_SQL + """
SELECT series, count(DISTINCT title) AS episode_count, count(*) AS credit_count,
       count(DISTINCT actor) AS actor_count
FROM (SELECT regexp_extract(title, '^"(.+)" \\{Episode #[0-9]+\\.[0-9]+\\}$', 1) AS series, title, actor
      FROM credits)
WHERE series <> ''
GROUP BY series"""

TITLES_PER_SCRIPT_SQL = PARSED_CREDITS_SQL + """,
firsts AS (
  SELECT title, count(*) AS n, regexp_extract(title, '(\\pL)', 1) AS first FROM credits GROUP BY title
)
SELECT CASE WHEN first = '' THEN 'none'
            WHEN regexp_matches(first, '\\p{Latin}') THEN 'Latin'
            WHEN regexp_matches(first, '\\p{Greek}') THEN 'Greek'
            WHEN regexp_matches(first, '\\p{Cyrillic}') THEN 'Cyrillic'
            WHEN regexp_matches(first, '\\p{Arabic}') THEN 'Arabic'
            WHEN regexp_matches(first, '[\\p{Han}\\p{Hiragana}\\p{Katakana}\\p{Hangul}]') THEN 'CJK'
            ELSE 'other' END AS script,
       count(*) AS title_count, CAST(sum(n) AS BIGINT) AS credit_count
FROM firsts GROUP BY 1"""
