"""Predicting a year for credits whose year is invalid.

The model is learned from the credits with a valid year and is made of
grouped counts, so it trains and predicts as ordinary Spark aggregations and
joins:

1. **title**: the most frequent valid year among the title's credits.
2. **cast**: when the title has no valid year at all, the most frequent
   valid year among all credits of the actors credited under that title.
3. **overall**: otherwise, the median valid year of all credits.

Ties between equally frequent years go to the earlier year. Picking the top
year per key uses ``row_number() = 1`` over a window keyed by the title, which
Spark plans with a partial per-key limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from castbook.operators.credits import invalid_years, valid_years
from castbook.sources.shared import RoundTables


def most_frequent_year(counts: DataFrame, key: str, name: str) -> DataFrame:
    """(key, name): the year with the largest count ``n`` per key, earliest on ties."""
    w = Window.partitionBy(key).orderBy(F.col("n").desc(), F.col("year").asc())
    top = counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    return top.select(key, F.col("year").alias(name))


def fit_year_model(known: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Year counts per title and per actor, and the overall median, from valid credits."""
    per_title = known.groupBy("title", "year").agg(F.count(F.lit(1)).alias("n"))
    per_actor = known.groupBy("actor", "year").agg(F.count(F.lit(1)).alias("n"))
    median = known.agg(F.percentile_approx("year", 0.5, 10_000).alias("overall_year"))
    return per_title, per_actor, median


def predict_years(unknown: DataFrame, known: DataFrame, memberships: DataFrame) -> DataFrame:
    """Adds ``year`` (int) and ``basis`` ('title', 'cast' or 'overall') to ``unknown``.

    ``unknown`` needs ``actor`` and ``title``; ``known`` has ``actor, title,
    year``; ``memberships`` is distinct ``(actor, title)`` of all credits.
    """
    per_title, per_actor, median = fit_year_model(known)
    # Written first, so that Spark can split a title with very many credits in the joins.
    models = RoundTables(known.sparkSession, "year-models")
    title_year = models.keep_forever(most_frequent_year(per_title, "title", "title_year"), "by-title")
    wanted = unknown.select("title").distinct().join(title_year, "title", "left_anti")
    cast_counts = (
        memberships.join(wanted, "title", "left_semi")
        .join(per_actor, "actor")
        .groupBy("title", "year")
        .agg(F.sum("n").alias("n"))
    )
    cast_year = models.keep_forever(most_frequent_year(cast_counts, "title", "cast_year"), "by-cast")
    overall = median.select(F.col("overall_year").cast("int")).scalar()
    predicted = unknown.join(title_year, "title", "left").join(cast_year, "title", "left")
    return predicted.select(
        *unknown.columns,
        F.coalesce("title_year", "cast_year", overall).cast("int").alias("year"),
        F.when(F.col("title_year").isNotNull(), F.lit("title"))
        .when(F.col("cast_year").isNotNull(), F.lit("cast"))
        .otherwise(F.lit("overall"))
        .alias("basis"),
    )


def impute_years(credits: DataFrame) -> DataFrame:
    """Every credit with an invalid year, with a predicted ``year`` and its ``basis``.

    Columns: file_name, byte_offset, actor, title, year_raw, year, basis.
    """
    known = valid_years(credits).select("actor", "title", "year")
    members = credits.select("actor", "title").distinct()
    return predict_years(invalid_years(credits), known, members)
