"""Pairs of titles that are probably one title misspelt.

A title that one or two edits turn into another keeps at least one of its parts when it
is cut into one part more than there may be edits. So each title offers its parts, and
looks for those that titles of about its length may have, around the same place. Titles
that meet are compared in full. Both sides must have the same digits, which travel with
the parts and keep the episodes of a series from meeting each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castbook.operators.credits import count_by
from castbook.sources.shared import new_output_dir

#: A pair may differ by one edit for so many characters of the shorter title, MOST_EDITS in all.
PER_EDIT = 10
MOST_EDITS = 2


def parts(size: Column, edits: Column) -> Column:
    """(number, start, length) of the parts of a title of ``size`` characters that ``edits`` can't all touch."""
    def part(i: Column) -> Column:
        start = F.floor(i * size / (edits + 1))
        return F.struct(i.alias("i"), start.alias("start"), (F.floor((i + 1) * size / (edits + 1)) - start).alias("length"))

    return F.transform(F.sequence(F.lit(0), edits), part)


def near_title_pairs(titles: DataFrame) -> DataFrame:
    """(a, b, edits) for each pair of distinct lower-case ``titles`` (column ``t``) within the allowed edits."""
    size = F.length("t")
    titles = titles.where(size >= PER_EDIT).select("t", size.alias("size"), F.regexp_replace("t", "[^0-9]", "").alias("digits"))
    most = lambda n: F.least(F.floor(n / PER_EDIT), F.lit(MOST_EDITS)).cast("int")
    key = lambda n, part, text: F.xxhash64("digits", n, part["i"], text)
    own = titles.select("t", "size", "digits", F.explode(parts(F.col("size"), most(F.col("size")))).alias("p"))
    own = own.select(F.col("t").alias("a"), key(F.col("size"), F.col("p"), F.expr("substring(t, CAST(p.start AS INT) + 1, CAST(p.length AS INT))")).alias("key"))
    # The other title is as long or longer, and its part may have moved by as many places as there are edits.
    sought = titles.select("t", "size", "digits", F.explode(F.expr(f"sequence(greatest({PER_EDIT}, size - {MOST_EDITS}), size)")).alias("n"))
    sought = sought.where(F.col("size") - F.col("n") <= most(F.col("n")))
    sought = sought.select("t", "digits", "n", most(F.col("n")).alias("edits"), F.explode(parts(F.col("n"), most(F.col("n")))).alias("p"))
    sought = sought.select("t", "digits", "n", "p", F.explode(F.expr("sequence(greatest(0, p.start - edits), p.start + edits)")).alias("at"))
    found = F.expr("substring(t, CAST(at AS INT) + 1, CAST(p.length AS INT))")
    sought = sought.select(F.col("t").alias("b"), key(F.col("n"), F.col("p"), found).alias("key")).distinct()
    pairs = own.join(sought, "key").where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    shorter = F.least(F.length("a"), F.length("b"))
    same_digits = F.regexp_replace("a", "[^0-9]", "") == F.regexp_replace("b", "[^0-9]", "")
    return pairs.withColumn("edits", F.levenshtein("a", "b", MOST_EDITS)).where((F.col("edits") > 0) & (F.col("edits") <= most(shorter)) & same_digits)


def title_near_matches(credits: DataFrame) -> DataFrame:
    """title_a, title_b, edits, credits_a and credits_b for titles that one or two edits
    tell apart, at most one for each ten characters of the shorter one.

    Case is no edit, and titles that differ in nothing else are no pair; spaces and
    accents count. title_a is the smaller string. Titles of any length take part.
    """
    path = new_output_dir(credits.sparkSession, "titles")
    count_by(credits.select("title"), "title").withColumn("t", F.lower("title")).write.parquet(path)
    titles = credits.sparkSession.read.parquet(path)
    one = titles.select(F.col("t").alias("a"), F.col("title").alias("x"), F.col("credit_count").alias("n_x"))
    other = titles.select(F.col("t").alias("b"), F.col("title").alias("y"), F.col("credit_count").alias("n_y"))
    pairs = near_title_pairs(titles.select("t").distinct()).join(one, "a").join(other, "b")
    first = F.col("x") < F.col("y")
    pick = lambda a, b, name: F.when(first, F.col(a)).otherwise(F.col(b)).alias(name)
    return pairs.select(pick("x", "y", "title_a"), pick("y", "x", "title_b"), "edits", pick("n_x", "n_y", "credits_a"), pick("n_y", "n_x", "credits_b"))

