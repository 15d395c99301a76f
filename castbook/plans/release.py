"""The nightly release: all three reports from the same lines, published together.

A release is a folder with the reports as text, the credits with invalid years that
the year report leaves out, and ``records``, the reports as one table. It counts once
its name is appended to ``published/``, the last step of a run. Until then, and if a
run fails anywhere, readers get the release before it, complete as it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castbook.operators.casts import cast_lists, render_cast
from castbook.operators.credits import credits_per_actor, credits_per_year, invalid_years
from castbook.plans.reports import saved, write_actor_counts, write_cast_report, write_leaderboard, write_year_report
from castbook.sources.landed import PARSED_CREDITS_SQL, parsed_credits
from castbook.streaming.store import path_exists


def last_release(spark: SparkSession, root: str) -> str | None:
    """The folder of the newest published release under ``root``."""
    if not path_exists(spark, f"{root}/published"):
        return None
    names = spark.read.schema("number long, name string").parquet(f"{root}/published")
    return f"{root}/releases/{names.orderBy(F.desc('number')).first().name}"


def released_records(spark: SparkSession, root: str) -> DataFrame:
    """(report, record_key, record_value) of the newest published release."""
    folder = last_release(spark, root)
    if folder is None:
        raise FileNotFoundError(f"nothing is published under {root}")
    return spark.read.parquet(f"{folder}/records")


def publish_release(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Writes and publishes a new release of ``lines`` under ``root``, and returns its records.

    The lines are parsed once and saved, so files that land meanwhile are in all
    reports or in none.
    """
    name = uuid.uuid4().hex
    folder = f"{root}/releases/{name}"
    credits = saved(parsed_credits(lines), "release-credits")
    invalid_years(credits).write.parquet(f"{folder}/quarantine")
    years = saved(credits_per_year(credits, strict=False), "release-years")
    casts = saved(cast_lists(credits), "release-casts")
    actors = saved(credits_per_actor(credits), "release-actors")
    write_year_report(years, f"{folder}/credits_per_year")
    write_cast_report(casts, f"{folder}/cast_by_title")
    write_actor_counts(actors, f"{folder}/actor_counts")
    write_leaderboard(actors, f"{folder}/actor_leaderboard")

    def records(report: str, rows: DataFrame, key: str, value: Column) -> DataFrame:
        return rows.select(F.lit(report).alias("report"), F.col(key).cast("string").alias("record_key"), value.cast("string").alias("record_value"))

    count = F.col("credit_count")
    found = records("credits_per_year", years, "year", count).unionByName(records("cast_by_title", casts, "title", render_cast("actors")))
    found.unionByName(records("actor_leaderboard", actors, "actor", count)).write.parquet(f"{folder}/records")
    number = 0
    if path_exists(spark, f"{root}/published"):
        number = spark.read.schema("number long").parquet(f"{root}/published").agg(F.max("number")).first()[0] + 1
    spark.createDataFrame([(number, name)], "number long, name string").coalesce(1).write.mode("append").parquet(f"{root}/published")
    return released_records(spark, root)


NIGHTLY_RELEASE_SQL = PARSED_CREDITS_SQL + """
SELECT 'credits_per_year' AS report, CAST(year AS VARCHAR) AS record_key, CAST(count(*) AS VARCHAR) AS record_value
FROM valid_credits GROUP BY year
UNION ALL
SELECT 'cast_by_title', title, coalesce(string_agg(display_name || ', ', '' ORDER BY display_name), '') FROM named_credits GROUP BY title
UNION ALL
SELECT 'actor_leaderboard', actor, CAST(count(*) AS VARCHAR) FROM credits GROUP BY actor"""
