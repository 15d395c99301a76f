"""Approximate jobs within their stated error, and year imputation on held-out years."""

import pytest
from pyspark.sql import functions as F

from castbook import tables
from castbook.operators import approx, casts, credits, impute
from castbook.sources.landed import parsed_credits


@pytest.fixture(scope="module")
def credit_table(spark, data_root):
    return parsed_credits(tables.credit_lines(spark, f"{data_root}/sf0.01")).cache()


def test_distinct_per_year_within_five_percent(credit_table):
    got = {r.year: r for r in approx.distinct_per_year(credit_table).collect()}
    exact = credits.valid_years(credit_table).groupBy("year").agg(
        F.count_distinct("actor").alias("a"), F.count_distinct("title").alias("t")
    )
    rows = exact.collect()
    assert set(got) == {r.year for r in rows}
    for r in rows:
        assert abs(got[r.year].actors_estimate - r.a) <= 0.05 * r.a
        assert abs(got[r.year].titles_estimate - r.t) <= 0.05 * r.t


def test_cast_size_quantiles_within_rank_error(credit_table):
    sizes = credits.credits_per_title(credit_table)
    values = sorted(r.credit_count for r in sizes.collect())
    n = len(values)
    got = {r.q: r.credit_count for r in casts.cast_size_quantiles(sizes).collect()}
    assert got[1.0] == values[-1]
    for q in (0.5, 0.9, 0.99):
        v = got[q]
        assert sum(1 for x in values if x < v) <= (q + 0.01) * n
        assert sum(1 for x in values if x <= v) >= (q - 0.01) * n


def test_heavy_actors_thresholds(credit_table):
    n = credit_table.count()
    exact = {r.actor: r.credit_count for r in credits.credits_per_actor(credit_table).collect()}
    got = {r.actor: r.count_estimate for r in approx.heavy_actors(credit_table).collect()}
    assert {a for a, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[a] >= 0.005 * n for a in got)
    assert all(abs(got[a] - exact[a]) <= 0.01 * exact[a] for a in got)


def test_imputed_years_beat_the_overall_median(credit_table):
    known = credits.valid_years(credit_table)
    held = known.where(F.xxhash64("file_name", "byte_offset") % 10 == 0)
    train = known.join(held.select("file_name", "byte_offset"), ["file_name", "byte_offset"], "left_anti")
    members = credit_table.select("actor", "title").distinct()
    predicted = impute.predict_years(
        held.select("file_name", "byte_offset", "actor", "title", F.col("year").alias("true_year")),
        train.select("actor", "title", "year"),
        members,
    )
    scored = predicted.select(
        F.avg((F.col("year") == F.col("true_year")).cast("double")).alias("hit"),
        F.avg((F.col("true_year") == F.lit(train.agg(F.percentile_approx("year", 0.5)).first()[0])).cast("double"))
        .alias("baseline"),
    ).first()
    assert scored.hit > 0.5
    assert scored.hit > 2 * scored.baseline


def test_impute_covers_every_invalid_year(credit_table):
    out = impute.impute_years(credit_table)
    assert out.count() == credits.invalid_years(credit_table).count()
    assert out.where(F.col("year").isNull()).count() == 0
    assert {r.basis for r in out.select("basis").distinct().collect()} <= {"title", "cast", "overall"}
