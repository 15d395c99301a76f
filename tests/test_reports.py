"""The three reports on hand-written lines, down to the bytes of the files."""

import glob
import os

import pytest

from castbook.operators.casts import cast_lists
from castbook.operators.credits import credits_per_actor, credits_per_year, merge_counts
from castbook.operators.leaderboard import leaderboard
from castbook.sources.landed import malformed_lines, parsed_credits
from conftest import landed

# Made-up credit lines for the tests, with deliberately malformed ones: a
# repeat, trailing tabs, one- and three-part names, empty fields, a two-field,
# a four-field and an empty line.
EDGE_LINES = [
    "Hanks, Tom\tBig\t1988",
    "Perkins, Elizabeth\tBig\t1988",
    "Hanks, Tom\tBig\t1988",
    "Hanks, Tom\tCast Away\t2000",
    "Hunt ,Helen\tCast Away\t2000\t\t",
    "Cher\tMask\t1985",
    "Downey, Robert, Jr.\tChaplin\t1992",
    "Wray, Fay\tKing Kong\t1933",
    "Watts, Naomi,\tKing Kong\t2005",
    "de Niro, Robert\t\"Heat\"\t1995",
    "Álvarez, Ana\t\t1995",
    "\tBig\t1988",
    "Short, Row\tBig",
    "No, Year\tBig\t",
    "Long, Row\tBig\t1988\textra",
    "",
]


def read_parts(path):
    parts = sorted(p for p in glob.glob(os.path.join(path, "part-*")))
    return "".join(open(p, encoding="utf-8").read() for p in parts)


@pytest.fixture
def edge(spark):
    return landed(spark, EDGE_LINES)


def test_parse_keeps_twelve(edge):
    assert parsed_credits(edge).count() == 12
    dropped = {r.value: r.field_count for r in malformed_lines(edge).collect()}
    assert dropped == {"Short, Row\tBig": 2, "No, Year\tBig\t": 2, "Long, Row\tBig\t1988\textra": 4, "": 1}


def test_redelivered_lines_count_once(spark):
    first = landed(spark, EDGE_LINES, landed_at="2026-01-02 00:00:00")
    again = landed(spark, EDGE_LINES, landed_at="2026-01-09 00:00:00")
    both = first.unionByName(again).unionByName(first)
    assert parsed_credits(both).count() == 12


def test_credits_per_year(edge):
    got = sorted(tuple(r) for r in credits_per_year(parsed_credits(edge)).collect())
    assert got == [(1933, 1), (1985, 1), (1988, 4), (1992, 1), (1995, 2), (2000, 2), (2005, 1)]


def test_cast_lists(edge):
    got = {r.title: r.actors for r in cast_lists(parsed_credits(edge)).collect()}
    assert got == {
        "": ["Ana Álvarez"],
        '"Heat"': ["Robert de Niro"],
        "Big": ["Elizabeth Perkins", "Tom Hanks", "Tom Hanks"],
        "Cast Away": ["Helen Hunt", "Tom Hanks"],
        "Chaplin": [],
        "King Kong": ["Fay Wray", "Naomi Watts"],
        "Mask": [],
    }


def test_leaderboard_order(edge):
    got = [tuple(r) for r in leaderboard(credits_per_actor(parsed_credits(edge))).collect()]
    assert got == [
        (3, "Hanks, Tom"), (1, ""), (1, "Cher"), (1, "Downey, Robert, Jr."), (1, "Hunt ,Helen"),
        (1, "Perkins, Elizabeth"), (1, "Watts, Naomi,"), (1, "Wray, Fay"), (1, "de Niro, Robert"),
        (1, "Álvarez, Ana"),
    ]


def test_merge_partial_counts(spark):
    parts = spark.createDataFrame([("Tom Hanks", 5), ("Tom Hanks", 2), ("Zayas, David", -3)],
                                  "actor string, credit_count long")
    assert sorted(map(tuple, merge_counts(parts).collect())) == [("Tom Hanks", 7), ("Zayas, David", -3)]


def test_command_line(spark, out_dir):
    from castbook.__main__ import main

    src = os.path.join(out_dir, "in")
    os.makedirs(src)
    with open(os.path.join(src, "credits.tsv"), "w", encoding="utf-8") as f:
        f.write("\n".join(EDGE_LINES) + "\n")
    assert main(["cast_by_title", src, os.path.join(out_dir, "casts"), "--format", "text"]) == 0
    assert read_parts(os.path.join(out_dir, "casts")).startswith("\tAna Álvarez, \n\n")
    assert main(["credits_per_year", src, os.path.join(out_dir, "years"), "--format", "text"]) == 0
    assert main(["cast_by_title", src, os.path.join(out_dir, "casts"), "--format", "text"]) == 1
    with pytest.raises(SystemExit):
        main(["movies", src, os.path.join(out_dir, "x")])


def test_single_line_counts_once(spark):
    lines = landed(spark, ["Morris, Kathryn (I)\tMinority Report\t2002"])
    assert [tuple(r) for r in credits_per_actor(parsed_credits(lines)).collect()] == [("Morris, Kathryn (I)", 1)]


def test_leaderboard_puts_count_first(spark):
    counts = spark.createDataFrame([("Zayas, David", 4)], "actor string, credit_count long")
    assert [tuple(r) for r in leaderboard(counts).collect()] == [(4, "Zayas, David")]


def test_series_credits(spark):
    from castbook.operators.casts import series_credits

    # Made-up episode titles: two episodes of one series, a repeat, a
    # trailing-space copy (another title shape) and a plain title.
    lines = landed(spark, [
        'A, x\t"Night Desk" {Episode #1.1}\t2001',
        'B, y\t"Night Desk" {Episode #1.2}\t2001',
        'A, x\t"Night Desk" {Episode #1.2}\t2001',
        'A, x\t"Night Desk" {Episode #1.2}\t2001',
        'C, z\t"Night Desk" {Episode #1.3} \t2001',
        'C, z\tNight Desk\t2001',
    ])
    got = [tuple(r) for r in series_credits(parsed_credits(lines)).collect()]
    assert got == [("Night Desk", 2, 4, 2)]
