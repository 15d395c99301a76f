"""Structured Streaming jobs: restarting on the same checkpoint neither loses
nor repeats a line, and the results equal the batch jobs."""

import os

from castbook.operators.casts import cast_lists
from castbook.operators.credits import credits_per_actor, credits_per_year, invalid_years
from castbook.operators.leaderboard import top_k
from castbook.sources.landed import parsed_credits
from castbook.streaming import landing
from conftest import landed


def deliveries(spark):
    # Made-up landing files: two days, then a redelivery of day one and a late file.
    day1 = landed(spark, ["A, x\tT\t2001", "B, y\tT\t2001", "bad"], "landing/2026-01-01/a.tsv", "2026-01-01 01:00:00")
    day2 = landed(spark, ["A, x\tU\t1999", "A, x\tU\t1999", "C\tU\t????"], "landing/2026-01-02/b.tsv",
                  "2026-01-02 01:00:00")
    redelivery = landed(spark, ["A, x\tT\t2001", "B, y\tT\t2001", "bad"], "landing/2026-01-01/a.tsv",
                        "2026-01-05 01:00:00")
    late = landed(spark, ["D, z\tT\t2001", "Cher\tV\t1985"], "landing/2025-12-01/c.tsv", "2026-01-06 01:00:00")
    return [day1, day2], [redelivery, late]


def land(frames, folder, start):
    for i, df in enumerate(frames):
        df.write.parquet(os.path.join(folder, f"part-{start + i:03d}"))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_actor_counts_survive_restart(spark, out_dir):
    first, second = deliveries(spark)
    source, root = os.path.join(out_dir, "landing"), os.path.join(out_dir, "job")
    land(first, source, 0)
    partial = landing.streaming_actor_counts(spark, source, root)
    assert rows(partial) == [("A, x", 3), ("B, y", 1), ("C", 1)]
    land(second, source, 2)
    final = landing.streaming_actor_counts(spark, source, root)
    everything = first[0].unionByName(first[1]).unionByName(second[0]).unionByName(second[1])
    assert rows(final) == rows(credits_per_actor(parsed_credits(everything)))


def test_other_streams_equal_batch_jobs(spark, out_dir):
    first, second = deliveries(spark)
    source = os.path.join(out_dir, "landing")
    land(first + second, source, 0)
    everything = first[0].unionByName(first[1]).unionByName(second[0]).unionByName(second[1])
    credits = parsed_credits(everything)

    casts = landing.streaming_cast_lists(spark, source, os.path.join(out_dir, "casts"))
    assert rows(casts) == rows(cast_lists(credits))

    years, quarantine = landing.streaming_credits_per_year(spark, source, os.path.join(out_dir, "years"))
    assert rows(years) == rows(credits_per_year(credits, strict=False))
    assert rows(quarantine.select("actor", "title", "year_raw")) == rows(
        invalid_years(credits).select("actor", "title", "year_raw")
    )

    top = landing.streaming_top_actors(spark, source, os.path.join(out_dir, "top"), k=2)
    assert rows(top) == rows(top_k(credits_per_actor(credits), 2, position="rank"))


def test_nothing_has_landed_yet(spark, out_dir):
    source = os.path.join(out_dir, "landing")
    os.makedirs(source)
    casts = landing.streaming_cast_lists(spark, source, os.path.join(out_dir, "casts"))
    assert casts.columns == ["title", "actors"] and casts.isEmpty()
    per_year, bad = landing.streaming_credits_per_year(spark, source, os.path.join(out_dir, "years"))
    assert per_year.columns == ["year", "credit_count"] and per_year.isEmpty() and bad.isEmpty()
    assert landing.streaming_actor_counts(spark, source, os.path.join(out_dir, "actors")).isEmpty()


def test_streams_remember_only_the_lines_and_fields_they_use(spark, out_dir):
    first, _ = deliveries(spark)
    source = os.path.join(out_dir, "landing")
    land(first, source, 0)
    landing.streaming_credits_per_year(spark, source, os.path.join(out_dir, "years"))
    state = spark.read.format("statestore").load(os.path.join(out_dir, "years", "quarantine-checkpoint"))
    assert state.count() == 1  # the one line without a valid year
    assert landing.new_credit_lines(first[0], ["actor"]).columns == ["file_name", "byte_offset", "actor"]
