"""Line splitting, strict integers and display names, row by row."""

import pytest
from pyspark.sql import functions as F

from castbook.functions import field_count, parse_int32, parse_int64, tab_fields

# Made-up actor strings and years for the tests, odd shapes included.
NAMES = [
    ("Morris, Kathryn (I)", "Kathryn (I) Morris"),
    ("Hunt ,Helen", "Helen Hunt"),
    ("Watts, Naomi,", "Naomi Watts"),
    (", Tom", "Tom "),
    (" Hanks, Tom ", "Tom   Hanks"),
    ("Hanks,", None),
    ("a,,b", None),
    ("Tom Hanks", None),
    ("", None),
    ("Cher", None),
    ("Downey, Robert, Jr.", None),
    ("Hanks, Tom , ,", "Tom Hanks"),
    ("Hanks,\tTom", "Tom Hanks"),
    ("Hanks, Tom", " Tom Hanks"),
    (None, None),
]

YEARS = [
    ("2002", 2002), ("02002", 2002), ("+2002", 2002), ("-5", -5),
    (" 2002", None), ("2002 ", None), ("2002.0", None), ("2002/I", None), ("????", None),
    ("1.90", None), ("2147483648", None), ("2147483647", 2147483647), ("-2147483648", -2147483648),
    ("2002 ", None), ("٢٠٠٢", None), ("", None), ("+", None), (None, None),
]


def test_strict_years(spark):
    df = spark.createDataFrame([(y,) for y, _ in YEARS], "y string")
    got = [r.v for r in df.select(parse_int32("y").alias("v")).collect()]
    assert got == [want for _, want in YEARS]


def test_int64_range(spark):
    df = spark.createDataFrame([("2147483648",), ("9223372036854775808",)], "y string")
    assert [r.v for r in df.select(parse_int64("y").alias("v")).collect()] == [2147483648, None]


@pytest.mark.parametrize(
    "line, fields",
    [
        ("a\tb\t1", ["a", "b", "1"]),
        ("a\tb\t1\t\t", ["a", "b", "1"]),
        ("a\tb\t", ["a", "b"]),
        ("\tb\t1", ["", "b", "1"]),
        ("a\t\t1", ["a", "", "1"]),
        ("", [""]),
        ("\t\t", [""]),
        ("a\tb\t1\tx", ["a", "b", "1", "x"]),
        ("a \t b \t 1 ", ["a ", " b ", " 1 "]),
    ],
)
def test_tab_fields(spark, line, fields):
    row = spark.createDataFrame([(line,)], "v string").select(
        tab_fields("v").alias("f"), field_count("v").alias("n")
    ).first()
    assert row.f == fields
    assert row.n == len(fields)


def regex_display_name(actor):
    """The display-name rule written with regular expressions, row by row."""
    import re

    if actor is None:
        return None
    rest = re.sub(r"[ \t\n\x0b\f\r]*,[ \t\n\x0b\f\r,]*\Z", "", actor, count=1)
    parts = re.split(r"[ \t\n\x0b\f\r]*,[ \t\n\x0b\f\r]*", rest)
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    return parts[1] + " " + parts[0] if len(parts) == 2 else None


def test_spelling_key_brute_force(spark):
    import re
    import unicodedata

    from castbook.functions.unicode import spelling_key

    def brute(a):
        t = unicodedata.normalize("NFC", a).lower()
        t = re.sub(r"\s+", " ", t)
        t = re.sub(r"[\s,]+$", "", t)
        t = re.sub(r"^\s+", "", t)
        return re.sub(r"\s*,\s*", ", ", t)

    # Made-up spellings: decomposed accents, spacing around commas, case.
    names = ["Álvarez, Ana", "Álvarez, Ana", "ÁLVAREZ ,Ana", " Álvarez,  Ana ,", "Morris, Kathryn (I)",
             "Morris, Kathryn (II)", "Cher", "", "a\tb,c"]
    got = {r.a: r.k for r in spark.createDataFrame([(n,) for n in names], "a string")
           .select("a", spelling_key("a").alias("k")).collect()}
    assert got == {n: brute(n) for n in names}
    assert len({got[n] for n in names[:4]}) == 1
    assert got["Morris, Kathryn (I)"] != got["Morris, Kathryn (II)"]


def test_field_cutting_matches_split_rule(spark):
    import random

    from castbook.functions.fields import first_field, last_field, second_field

    rng = random.Random(11)
    alphabet = ["a", "\t", " ", ",", "é", "\r"]
    lines = {"".join(rng.choice(alphabet) for _ in range(rng.randint(0, 9))) for _ in range(3000)}
    df = spark.createDataFrame([(v,) for v in sorted(lines)], "v string")
    got = df.select(
        "v", field_count("v").alias("n"), first_field("v").alias("a"), second_field("v").alias("b"),
        last_field("v").alias("c"),
    ).collect()
    for r in got:
        fields = r.v.rstrip("\t").split("\t")
        assert r.n == len(fields)
        if len(fields) == 3:
            assert (r.a, r.b, r.c) == tuple(fields)


def test_title_script(spark):
    from castbook.operators.casts import title_script

    # Made-up titles, one per writing system, plus titles without letters.
    cases = [("Le Dernier Été", "Latin"), ("Σιωπηλό Λιμάνι", "Greek"), ("Тихая гавань", "Cyrillic"),
             ("دروازه شمالی", "Arabic"), ("青い灯台", "CJK"), ("바다", "CJK"), ("\"99\" {1}", "none"),
             ("", "none"), ("אור", "other"), ("12 Άγγελοι", "Greek")]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r.s for r in df.select(title_script(F.col("t")).alias("s")).collect()]
    assert got == [want for _, want in cases]
