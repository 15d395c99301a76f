"""Reading raw text files and saved count lines."""

import gzip
import os

import pytest

from castbook.operators.casts import cast_lists
from castbook.operators.credits import credits_per_actor, credits_per_year
from castbook.sources.landed import parsed_credits
from castbook.sources.saved_counts import saved_actor_counts


def saved(spark, lines, run="archive/run-2025-10-01/p000/part-r-00000"):
    rows, offset = [], 0
    for line in lines:
        rows.append((run, offset, line))
        offset += len(line.encode()) + 1
    return spark.createDataFrame(rows, "run_name string, byte_offset long, value string")


def test_saved_count_lines(spark):
    # Made-up saved counts: a wrapped negative subtotal and a cut-off last line.
    df = saved(spark, ["Zayas, David\t5", "\t2", "Hanks, Tom\t-2147483648", "Hanks, Tom\t7\t", "Hank"])
    got = sorted((r.actor, r.credit_count) for r in saved_actor_counts(df).collect())
    assert got == [("", 2), ("Hanks, Tom", -2147483648), ("Hanks, Tom", 7), ("Zayas, David", 5)]


def test_saved_count_lines_repeated_storage_counts_once(spark):
    df = saved(spark, ["Zayas, David\t5"])
    assert saved_actor_counts(df.unionByName(df)).count() == 1


@pytest.mark.parametrize("bad", ["Zayas, David\t5.0", "Zayas, David\t2147483648", "Zayas, David\t 5"])
def test_saved_count_lines_fail_on_bad_count(spark, bad):
    with pytest.raises(Exception, match="invalid saved count"):
        saved_actor_counts(saved(spark, ["Abe\t1", bad])).collect()


def test_right_shape_wrong_content(spark):
    """Three-field rows that are not credits (made-up name, age, grade rows)."""
    from conftest import landed

    lines = landed(spark, ["pim oakham\t31\t2.5", "rea tulley\t58\t1.25", "odo finch\t47\t3.75"])
    credits = parsed_credits(lines)
    assert credits.count() == 3
    with pytest.raises(Exception, match="invalid year"):
        credits_per_year(credits).collect()
    assert sorted(tuple(r) for r in cast_lists(credits).collect()) == [("31", []), ("47", []), ("58", [])]
    assert credits_per_actor(credits).count() == 3
