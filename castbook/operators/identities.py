"""Which actor strings mean the same person.

Strings that differ only in case, spacing, commas, invisible characters or Unicode form
are one name. A mark at its end, as in ``Ray, Ann (II)`` or ``Ray, Ann, Jr.``, was added
to tell people apart, so names with different marks never become one person.

A name can say less than another: ``Ray, Ann`` has no mark, ``Ann`` and ``Ray`` are only a
part of it. Whether such a short form means the longer one follows from their films (title
and year): if two deliveries name the same credit differently, the film has both. A short
form joins the one longer name that it shares the most films with, provided that these are
``LEAST_FILMS`` or more and at least ``LEAST_SHARE`` of the films of both. With two such
names that share equally many, it stays alone.

Each short form joins one longer name and no marked name joins another, so a person has
one mark at most, however many forms meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castbook.functions.unicode import spelling_key
from castbook.operators.components import connected_components
from castbook.sources.shared import RoundTables

LEAST_FILMS = 2
LEAST_SHARE = 0.5
#: A numeral in brackets, or junior and senior, at the end of a spelling key.
MARK = r"( \([ivxlc]+\)|, (jr|sr)\.?)$"


def shorter_forms(name: Column, mark: Column) -> Column:
    """The names that say less than this one: without its mark, its parts, and both in spoken order."""
    last, first = F.split_part(name, F.lit(", "), F.lit(1)), F.split_part(name, F.lit(", "), F.lit(2))
    parts = F.when(first != "", F.array(last, first, F.concat_ws(" ", first, last))).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.when(mark != "", F.array_append(parts, name)).otherwise(parts))


def actor_identities(credits: DataFrame) -> DataFrame:
    """(actor, person, credit_count) for each actor string of ``credits`` (actor, title,
    year_raw); ``person`` is the string with the most credits among those that mean the
    same person, the smallest of equals. Null actors are left out, and an empty or
    blank name means nobody else.
    """
    rounds = RoundTables(credits.sparkSession, "identities")
    credits = rounds.keep_forever(credits.where("actor IS NOT NULL").groupBy("actor", "title", "year_raw").agg(F.count("*").alias("n")), "credits")
    actors = credits.groupBy("actor").agg(F.sum("n").alias("credit_count"))
    actors = actors.withColumn("key", spelling_key(F.regexp_replace("actor", r"\p{Cf}", "")))
    mark = F.regexp_extract("key", MARK, 1)
    actors = actors.select("actor", "credit_count", "key", F.regexp_replace("key", MARK, "").alias("name"), F.regexp_replace(mark, "[ ,.()]", "").alias("mark"))
    # The mark alone tells names apart, so "Jr" and "Jr." are one.
    actors = rounds.keep_forever(actors.withColumn("key", F.concat_ws("|", "name", "mark")), "actors")

    # Found among the names first, so that only films of names with a short form in use are compared.
    names = actors.where("name <> ''").select("key", "name", "mark").distinct()
    forms = names.select(F.col("key").alias("long"), F.explode(shorter_forms(F.col("name"), F.col("mark"))).alias("name"))
    forms = forms.join(names.where("mark = ''").select(F.col("key").alias("short"), "name"), "name")
    forms = rounds.keep_forever(forms.where("short <> long").select("short", "long"), "forms")

    films = credits.where("title IS NOT NULL").join(actors.where("name <> ''").select("actor", "key"), "actor")
    films = rounds.keep_forever(films.select("key", "title", F.coalesce("year_raw", F.lit("")).alias("year")).distinct(), "films")
    sizes = rounds.keep_forever(films.groupBy("key").agg(F.count("*").alias("films")), "sizes")
    # A film has each short form once, so this join has few rows for each credit, also in a film that names everybody.
    longer = films.withColumnRenamed("key", "long").join(forms, "long")
    shared = longer.join(films.withColumnRenamed("key", "short"), ["short", "title", "year"]).groupBy("short", "long").agg(F.count("*").alias("shared"))
    shared = shared.where(F.col("shared") >= LEAST_FILMS)
    for side in ("short", "long"):
        shared = shared.join(sizes.select(F.col("key").alias(side), F.col("films").alias(f"{side}_films")), side)
    shared = shared.where(F.col("shared") >= LEAST_SHARE * F.greatest("short_films", "long_films"))
    # Between a name with and without its mark, the latter comes first: it finds its mark by itself.
    shared = shared.select("short", "long", F.struct("shared", F.col("long").endswith("|")).alias("fit"))
    best = shared.groupBy("short", "fit").agg(F.count("*").alias("n"), F.min("long").alias("long"))
    best = best.groupBy("short").agg(F.max_by(F.struct("n", "long"), "fit").alias("best")).where("best.n = 1").select("short", "best.long")

    groups = connected_components(best.select(F.col("short").alias("a"), F.col("long").alias("b")), "identity-groups")
    actors = actors.join(groups, actors["key"] == groups["node"], "left").select("actor", "credit_count", F.coalesce("component", "key").alias("group"))
    actors = rounds.keep_forever(actors, "grouped")
    people = actors.groupBy("group").agg(F.min(F.struct(-F.col("credit_count"), "actor")).getField("actor").alias("person"))
    return actors.join(rounds.keep_forever(people, "people"), "group").select("actor", "person", "credit_count")
