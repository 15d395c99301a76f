"""Every job as a function of (spark, tables_dir) returning a DataFrame.

``tables_dir`` is a folder holding ``credit_lines.parquet``,
``count_lines.parquet`` and ``credit_rows.parquet``. Jobs that write tables or
reports put them in a fresh folder under the session's ``spark.checkpoint.dir``
and return what they read back from it.
"""

from __future__ import annotations

import datetime
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castbook import tables
from castbook.operators import approx, casts, communities, credits, graph, identities, impute, leaderboard, monitoring, near_titles, troupes
from castbook.plans import release, reports
from castbook.sources import feed, landed, saved_counts
from castbook.sources.shared import new_output_dir
from castbook.streaming import incremental, star


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.credit_lines(spark, tables_dir)


def _credits(spark: SparkSession, tables_dir: str, *fields: str) -> DataFrame:
    return landed.parsed_credits(_lines(spark, tables_dir), fields or landed.CREDIT_FIELDS)


def _current_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.latest_versions(tables.credit_rows(spark, tables_dir))


def _saved(spark: SparkSession, tables_dir: str) -> DataFrame:
    return saved_counts.saved_actor_counts(tables.count_lines(spark, tables_dir))


def _write_table(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` as a Parquet table in a fresh shared folder and reads it back."""
    path = new_output_dir(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# ----------------------------------------------------------- ingest and lines


def scan_landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed line once: file_name, byte_offset, value, first_landed_at."""
    return landed.distinct_lines(_lines(spark, tables_dir))


def parse_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept credit lines split into actor, title and raw year."""
    return _credits(spark, tables_dir)


def typed_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credits with a 32-bit ``year``; fails on any invalid year.

    The table is written whole and read back, so that a reader of a few rows or
    columns can't miss the failure.
    """
    return _write_table(spark, credits.with_year(_credits(spark, tables_dir)), "typed-years")


def display_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each credit's actor string with its ``First Last`` display name or NULL."""
    return credits.with_display_name(_credits(spark, tables_dir, "actor"))


def malformed_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines without exactly three fields, written to their own table."""
    return _write_table(spark, landed.malformed_lines(_lines(spark, tables_dir)), "malformed-lines")


def bad_year_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept credit lines whose year is invalid, written to their own table."""
    return _write_table(spark, credits.invalid_years(_credits(spark, tables_dir)), "bad-years")


def repeated_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return credits.repeated_credits(_credits(spark, tables_dir))


# ------------------------------------------------------------------ per year


def credits_per_year_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit rows per valid year; invalid years are quarantined, not fatal.

    Writes the quarantine table and the ``year<TAB>count`` report, and returns
    the report read back. Each is a pass of its own: all fields of the few bad
    rows, and only the years of the others.
    """
    bad_year_quarantine(spark, tables_dir)
    out = new_output_dir(spark, "credits-per-year-valid")
    reports.write_year_report(credits.credits_per_year(_credits(spark, tables_dir, "year_raw"), strict=False), out)
    return reports.read_year_report(spark, out)


def credits_per_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    return credits.credits_per_decade(_credits(spark, tables_dir, "title", "year_raw"))


def titles_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return credits.titles_per_year(_credits(spark, tables_dir, "title", "year_raw"))


def approx_distinct_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that landed twice don't change the sketches, so they aren't removed first."""
    return approx.distinct_per_year(landed.credit_fields(_lines(spark, tables_dir)))


# ----------------------------------------------------------------- per actor


def credits_per_actor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return credits.credits_per_actor(_credits(spark, tables_dir, "actor"))


def credits_per_actor_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return credits.credits_per_actor_year(_credits(spark, tables_dir, "actor", "year_raw"))


def actor_year_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    return credits.actor_year_span(credits_per_actor_year(spark, tables_dir))


def top_actors_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leaderboard.top_per_group(credits_per_actor_year(spark, tables_dir), "year", 10)


def filmography_by_actor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return credits.filmography_by_actor(_credits(spark, tables_dir, "actor", "title"))


def unnamed_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return credits.unnamed_credits(_credits(spark, tables_dir, "actor"))


def display_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return credits.display_name_variants(_credits(spark, tables_dir, "actor"))


def actor_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actor strings that differ only by case, spacing, commas or Unicode form, grouped."""
    return credits.actor_spelling_variants(_credits(spark, tables_dir, "actor"))


def titles_per_actor_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = credits.titles_per_actor(_credits(spark, tables_dir))
    return leaderboard.leaderboard(counts, "title_count")


def approx_heavy_actors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.heavy_actors(_credits(spark, tables_dir, "actor"))


# --------------------------------------------------------------- leaderboards


def actor_leaderboard_top_k(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    return leaderboard.top_k(credits_per_actor(spark, tables_dir), k)


def leaderboard_with_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaderboard with a dense rank; the counts feed both the rank table and
    the rows, so they are written once to the shared folder."""
    counts = _write_table(spark, credits_per_actor(spark, tables_dir), "actor-counts")
    return leaderboard.with_dense_rank(counts)


def leaderboard_changes(spark: SparkSession, tables_dir: str, day: datetime.date | None = None) -> DataFrame:
    """What the credits that first landed on ``day`` (the latest, by default) or later changed on the leaderboard."""
    counts = leaderboard.counts_before(landed.first_landed_credits(_lines(spark, tables_dir), ["actor"]), day)
    return leaderboard.rank_changes(_write_table(spark, counts, "actor-counts-before"))


def sharded_leaderboard_export(spark: SparkSession, tables_dir: str, shards: int = 4) -> DataFrame:
    """The leaderboard written as ``shards`` ordered shards; returns them read back."""
    out = new_output_dir(spark, "sharded-leaderboard")
    reports.write_sharded_leaderboard(credits_per_actor(spark, tables_dir), out, shards)
    return reports.read_sharded_leaderboard(spark, out)


def _leaderboard_file(spark: SparkSession, counts: DataFrame, label: str) -> DataFrame:
    out = new_output_dir(spark, label)
    reports.write_leaderboard(counts, out)
    return reports.read_leaderboard(spark, out)


def read_actor_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved count lines as typed partial counts; fails on a non-integer count, whatever is read of it."""
    return _write_table(spark, _saved(spark, tables_dir), "actor-counts")


def merge_actor_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return credits.merge_counts(_saved(spark, tables_dir))


def saved_counts_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leaderboard rebuilt from saved count files alone, written as text."""
    return _leaderboard_file(spark, merge_actor_counts(spark, tables_dir), "saved-counts-leaderboard")


def archive_plus_current_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved archive subtotals plus fresh counts from landed lines, as one leaderboard."""
    archive = _saved(spark, tables_dir).select("actor", "credit_count")
    fresh = credits_per_actor(spark, tables_dir)
    merged = credits.merge_counts(archive.unionByName(fresh))
    return _leaderboard_file(spark, merged, "archive-plus-current-leaderboard")


# ---------------------------------------------------------------- cast lists


def cast_by_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    return casts.cast_lists(_credits(spark, tables_dir, "actor", "title"))


def cast_by_title_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return casts.cast_by_title_year(_credits(spark, tables_dir))


def cast_by_title_semicolon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cast lists joined by ``"; "`` with no trailing separator, written as text."""
    out = new_output_dir(spark, "cast-semicolon")
    return reports.cast_by_title_report(spark, _lines(spark, tables_dir), out, separator="; ", terminated=False, blank_line=False)


def cast_size_per_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    return casts.cast_size_per_title(_credits(spark, tables_dir, "actor", "title"))


def cast_size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return casts.cast_size_histogram(credits.credits_per_title(_credits(spark, tables_dir, "title")))


def approx_cast_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return casts.cast_size_quantiles(credits.credits_per_title(_credits(spark, tables_dir, "title")))


def title_case_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles that differ only by case or trailing spaces, grouped."""
    return casts.title_case_variants(_credits(spark, tables_dir, "title"))


def title_near_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of titles that are probably one title misspelt."""
    return near_titles.title_near_matches(_credits(spark, tables_dir, "title"))


def titles_per_script(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct titles and credits per writing system of the title."""
    return casts.titles_per_script(_credits(spark, tables_dir, "title"))


def series_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credits, episodes and actors per series, from quoted episode titles."""
    return casts.series_credits(_credits(spark, tables_dir, "actor", "title"))


def remade_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return credits.remade_titles(_credits(spark, tables_dir, "title", "year_raw"))


def heavy_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return credits.heavy_titles(_credits(spark, tables_dir, "title"))


# ------------------------------------------------------------- whole reports


def credits_per_year_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.credits_per_year_report(spark, _lines(spark, tables_dir), new_output_dir(spark, "credits-per-year"))


def cast_by_title_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.cast_by_title_report(spark, _lines(spark, tables_dir), new_output_dir(spark, "cast-by-title"))


def actor_leaderboard_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.actor_leaderboard_report(spark, _lines(spark, tables_dir), new_output_dir(spark, "actor-leaderboard"))


def report_command(spark: SparkSession, tables_dir: str, report: str = "actor_leaderboard") -> DataFrame:
    """Runs a report by name over the landing table, as the command line does."""
    source = tables.table_path(tables_dir, tables.CREDIT_LINES)
    return reports.run_report(spark, report, source, new_output_dir(spark, report))


def nightly_release(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """All three reports published together under ``root``, by default a fresh shared folder."""
    return release.publish_release(spark, _lines(spark, tables_dir), root or new_output_dir(spark, "nightly-release"))


# ---------------------------------------------------------------- monitoring


def landing_volume_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which far fewer or far more lines landed than is usual for their weekday."""
    return monitoring.landing_volume_alerts(landed.distinct_lines(_lines(spark, tables_dir)))


def ingest_quality_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.ingest_quality_by_file(landed.classified_lines(_lines(spark, tables_dir)))


def credits_landed_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.credits_landed_per_day(landed.classified_lines(_lines(spark, tables_dir)))


def suspect_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files whose kept lines mostly have invalid years."""
    return monitoring.suspect_files(landed.classified_lines(_lines(spark, tables_dir)))


def late_credit_share_per_year(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Per year, the share of credits whose file landed more than ``days`` days late."""
    lines = _lines(spark, tables_dir)
    lags = monitoring.landing_lag_per_file(lines)
    return monitoring.late_credit_share(landed.parsed_credits(lines, ["year_raw"]), lags, days)


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.redelivered_files(_lines(spark, tables_dir))


def landing_lag_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.landing_lag_per_file(_lines(spark, tables_dir))


# ------------------------------------------------------------ typed feed


def current_credit_rows(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The feed merged into a table keyed by row_id at ``root``, latest load winning.

    Call again with the same ``root`` to merge only what was loaded since.
    """
    root = root or new_output_dir(spark, "current-credit-rows")
    return incremental.current_rows_upsert(spark, tables.credit_rows(spark, tables_dir), root)


def credit_feed_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state of every credit of the feed, written as a table."""
    return _write_table(spark, feed.history(tables.credit_rows(spark, tables_dir)), "credit-feed-history")


def reconcile_lines_with_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed credits against the current feed, film by film, over valid years."""
    lines = credits.valid_years(_credits(spark, tables_dir))
    return feed.reconcile(lines, credits.valid_years(_current_rows(spark, tables_dir)))


def credits_per_actor_from_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return credits.credits_per_actor(_current_rows(spark, tables_dir))


def cast_by_title_from_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return casts.cast_lists(_current_rows(spark, tables_dir).select("actor", "title"))


def credits_per_year_from_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit rows per year of the current feed; fails on any invalid or NULL year."""
    return credits.credits_per_year(_current_rows(spark, tables_dir), strict=True)


def _combined(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _credits(spark, tables_dir).select(
        F.lit("credit_lines").alias("source"), "actor", "title", "year_raw"
    )
    rows = _current_rows(spark, tables_dir).select(
        F.lit("credit_rows").alias("source"), "actor", "title", "year_raw"
    )
    return lines.unionByName(rows)


def combined_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed credits and current feed rows in one table with their origin."""
    return _write_table(spark, _combined(spark, tables_dir), "combined-credits")


def combined_actor_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leaderboard.leaderboard(credits.credits_per_actor(_combined(spark, tables_dir)))


# -------------------------------------------------------------------- graph


def co_star_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actor pairs sharing titles; memberships feed four parts of the plan, so
    they are written once to the shared folder."""
    members = _write_table(spark, graph.memberships(_credits(spark, tables_dir, "actor", "title")), "memberships")
    return graph.co_star_pairs(members)


def co_star_pairs_top_k(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k actor pairs sharing the most titles, without enumerating every pair."""
    return graph.top_pairs(graph.memberships(_credits(spark, tables_dir, "actor", "title")), k)


def title_cast_overlap_top_k(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k title pairs sharing the most actors (episodes and remakes credited apart)."""
    return graph.top_title_pairs(graph.memberships(_credits(spark, tables_dir, "actor", "title")), k)


def recurring_troupes(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k ensembles of three or more actors who share the most titles."""
    return troupes.recurring_troupes(graph.memberships(_credits(spark, tables_dir, "actor", "title")), k)


def co_star_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.components(graph.memberships(_credits(spark, tables_dir, "actor", "title")))


def co_star_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every actor with a community of actors who mostly work with each other."""
    return communities.co_star_communities(graph.memberships(_credits(spark, tables_dir, "actor", "title")))


def actor_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The person that each actor string of the landed lines and the feed means."""
    return identities.actor_identities(_combined(spark, tables_dir))


def degrees_of_separation(spark: SparkSession, tables_dir: str, source: str = "Barbar, Aldo") -> DataFrame:
    return graph.hops_from(graph.memberships(_credits(spark, tables_dir, "actor", "title")), source)


def co_star_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.pagerank(graph.memberships(_credits(spark, tables_dir, "actor", "title")))


# ------------------------------------------------------------------- models


def impute_invalid_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    return impute.impute_years(_credits(spark, tables_dir))


# -------------------------------------------------------------- incremental


def actor_counts_upsert(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Per-actor counts stored at ``root`` and merged with each landing day.

    Without ``root`` the store starts empty in a fresh shared folder; with an
    existing ``root`` the job resumes after its last committed day.
    """
    root = root or new_output_dir(spark, "actor-counts")
    return incremental.actor_counts_upsert(spark, _lines(spark, tables_dir), root)


def cast_lists_upsert(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Cast lists per title stored at ``root`` and merged with each landing day."""
    root = root or new_output_dir(spark, "cast-lists")
    return incremental.cast_lists_upsert(spark, _lines(spark, tables_dir), root)


def restartable_actor_counts(spark: SparkSession, tables_dir: str, root: str | None = None,
                             max_batches: int | None = None) -> DataFrame:
    """Per-actor counting in landing batches with durable progress.

    Call again with the same ``root`` after a stop (or with ``max_batches``
    to stop on purpose): committed batches are skipped, applied lines are
    never counted again, and the final table equals the one-shot count.
    """
    root = root or new_output_dir(spark, "restartable-actor-counts")
    return incremental.actor_counts_upsert(spark, _lines(spark, tables_dir), root, max_batches)


def withdraw_files(spark: SparkSession, tables_dir: str, prefix: str = "misc/",
                   counts_root: str | None = None, casts_root: str | None = None) -> DataFrame:
    """The stored actor counts after all files whose names start with ``prefix`` were taken back out.

    Brings both stores up to date first, and corrects the cast lists too.
    """
    counts_root = counts_root or new_output_dir(spark, "actor-counts")
    casts_root = casts_root or new_output_dir(spark, "cast-lists")

    def correct_casts() -> None:
        cast_lists_upsert(spark, tables_dir, casts_root)
        incremental.withdraw_from_casts(spark, casts_root, prefix)

    with ThreadPoolExecutor(1) as pool:  # the stores don't depend on each other
        casts_done = pool.submit(correct_casts)
        actor_counts_upsert(spark, tables_dir, counts_root)
        counts = incremental.withdraw_from_counts(spark, counts_root, prefix)
        casts_done.result()
    return counts


def credit_star_tables(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Actor, film and credit tables linked by lasting ids at ``root``; returns the credit table."""
    return star.load_star_tables(spark, _lines(spark, tables_dir), root or new_output_dir(spark, "credit-star"))
