"""Ingest monitoring on made-up deliveries with edge cases."""

import datetime

from castbook.operators import monitoring
from castbook.sources.landed import classified_lines
from conftest import landed


def deliveries(spark):
    # Made-up landing rows: a late file, an early file, a name with an
    # impossible date, a name without a date, a file of malformed lines only,
    # a redelivery and a row stored twice with the same landing time.
    late = landed(spark, ["A, x\tT\t2001", "B, y\tT\t????"], "landing/2026-01-01/late.tsv", "2026-01-20 23:59:59")
    early = landed(spark, ["C, z\tU\t1999"], "landing/2026-02-10/early.tsv", "2026-02-09 00:00:01")
    odd_date = landed(spark, ["D, w\tV\t1990"], "landing/2026-02-30/odd.tsv", "2026-03-01 05:00:00")
    no_date = landed(spark, ["name\tage\tgrade", "ann\t23\t3.10"], "misc/roster.tsv", "2026-01-05 00:00:00")
    broken = landed(spark, ["only\ttwo", "", "a\tb\tc\td"], "landing/2026-01-03/broken.tsv", "2026-01-03 12:00:00")
    again = landed(spark, ["A, x\tT\t2001", "B, y\tT\t????"], "landing/2026-01-01/late.tsv", "2026-01-25 08:00:00")
    frames = [late, early, odd_date, no_date, broken, again, late.limit(1)]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def test_landing_lag(spark):
    got = {r.file_name: (r.name_date, r.lag_days) for r in monitoring.landing_lag_per_file(deliveries(spark)).collect()}
    assert got == {
        "landing/2026-01-01/late.tsv": (datetime.date(2026, 1, 1), 19),
        "landing/2026-02-10/early.tsv": (datetime.date(2026, 2, 10), -1),
        "landing/2026-01-03/broken.tsv": (datetime.date(2026, 1, 3), 0),
    }


def test_redelivered_files(spark):
    got = [(r.file_name, r.delivery_count) for r in monitoring.redelivered_files(deliveries(spark)).collect()]
    assert got == [("landing/2026-01-01/late.tsv", 2)]


def test_ingest_quality(spark):
    got = {r.file_name: tuple(r)[1:] for r in monitoring.ingest_quality_by_file(classified_lines(deliveries(spark))).collect()}
    assert got["landing/2026-01-01/late.tsv"] == (5, 2, 2, 0, 1)
    assert got["landing/2026-01-03/broken.tsv"] == (3, 3, 0, 3, 0)
    assert got["misc/roster.tsv"] == (2, 2, 2, 0, 2)


def test_suspect_files(spark):
    got = {r.file_name: r.bad_year_share for r in monitoring.suspect_files(classified_lines(deliveries(spark))).collect()}
    assert got == {"misc/roster.tsv": 1.0, "landing/2026-01-01/late.tsv": 0.5}


def test_first_landing_day(spark):
    got = {r.day: tuple(r)[1:] for r in monitoring.credits_landed_per_day(classified_lines(deliveries(spark))).collect()}
    assert got[datetime.date(2026, 1, 20)] == (2, 2, 1)
    assert datetime.date(2026, 1, 25) not in got
    assert got[datetime.date(2026, 1, 3)] == (3, 0, 0)


def test_late_credit_share(spark):
    from castbook.sources.landed import parsed_credits

    lines = deliveries(spark)
    lags = monitoring.landing_lag_per_file(lines)
    got = {r.year: tuple(r)[1:] for r in monitoring.late_credit_share(parsed_credits(lines), lags).collect()}
    # 2001 comes from the file landing 19 days late, 1999 from the early one;
    # the odd-date and undated files are left out.
    assert got == {2001: (1, 1, 1.0), 1999: (1, 0, 0.0)}
