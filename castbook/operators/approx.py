"""Approximate and threshold statistics for sizing and skew detection.

Distinct counts use HyperLogLog++ (``approx_count_distinct``): each task keeps a
fixed-size sketch per group and only sketches are shuffled, so the cost does
not grow with the number of distinct values.

Heavy hitters are found with an exact two-phase count: every task pre-counts
its keys, so the shuffle carries one partial row per key and task, and the
threshold is compared with the exact total. The result holds at most
1 / fraction keys, which is what makes it safe to broadcast when used to split
hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castbook.operators.credits import count_by, valid_years
from castbook.sources.landed import PARSED_CREDITS_SQL

# Relative standard deviation of the distinct-count sketches: 1% keeps the
# error of every estimate well inside 5% (five standard deviations).
DISTINCT_RSD = 0.01


def distinct_per_year(credits: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per valid year: estimated distinct actors and distinct titles."""
    return valid_years(credits).groupBy("year").agg(
        F.approx_count_distinct("actor", rsd).cast("double").alias("actors_estimate"),
        F.approx_count_distinct("title", rsd).cast("double").alias("titles_estimate"),
    )


def heavy_keys(df: DataFrame, key: str, fraction: float, name: str = "key_count") -> DataFrame:
    """Keys holding at least ``fraction`` of the rows of ``df``, with their counts.

    At most ``1 / fraction`` rows come back, whatever the size of ``df``.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    counted = count_by(df.select(key), key, name=name)
    total = counted.select(F.sum(name)).scalar()
    return counted.where(F.col(name) >= F.lit(fraction) * total)


def heavy_actors(credits: DataFrame, fraction: float = 0.01) -> DataFrame:
    """Actor strings with at least ``fraction`` of all credits: actor, count_estimate."""
    heavy = heavy_keys(credits, "actor", fraction, name="n")
    return heavy.select("actor", F.col("n").cast("double").alias("count_estimate"))


# Reference SQL (DuckDB) over ``credit_lines``: exact values, within any tolerance.
APPROX_HEAVY_ACTORS_SQL = PARSED_CREDITS_SQL + """
SELECT actor, CAST(count(*) AS DOUBLE) AS count_estimate FROM credits GROUP BY actor
HAVING count(*) >= 0.01 * (SELECT count(*) FROM credits)"""
