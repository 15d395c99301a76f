"""Ensembles: sets of actors who appear together under many titles.

Two sets of actors with the same common titles are one ensemble with fewer or more of
its members named, so the search goes through sets of titles. It starts with the titles
of each actor. In each step the titles that a set shares with one more actor are a
smaller set; sets found before are dropped, and those under the least size too. The
actors who have all titles of a set are its ensemble, and nobody can be added to it.

Only actors with enough titles take part, so a title with countless actors adds few
rows. Sets are kept as rows, and told apart by their size and two digests of 64 bits
that don't depend on the order, so none has to fit into one row or task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from castbook.sources.shared import RoundTables

DIGEST = ["n", "x", "y"]


def digests() -> list:
    """The number of titles in a group and the two digests of their set."""
    return [F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("title")).alias("x"), F.bit_xor(F.xxhash64(F.lit(1), "title")).alias("y")]


def troupes_with(members: DataFrame, least_titles: int, least_actors: int = 3) -> DataFrame:
    """(actors, shared_titles) for each set of ``least_actors`` or more with at least
    ``least_titles`` titles in common that no actor can join without losing one.

    ``members`` has distinct rows (title, actor).
    """
    rounds = RoundTables(members.sparkSession, "troupes")
    frequent = members.groupBy("actor").agg(*digests()).where(F.col("n") >= least_titles)
    frequent = rounds.keep_forever(frequent, "frequent")
    members = rounds.keep_forever(members.join(frequent.select("actor"), "actor"), "members")
    first = frequent.groupBy(*DIGEST).agg(F.min("actor").alias("by"))
    seen = [rounds.keep_forever(first.select(*DIGEST), "seen-0")]
    sets = rounds.keep_forever(members.join(first, F.col("actor") == F.col("by")).select(*DIGEST, "title"), "sets-0")
    found = None
    while not sets.isEmpty():
        step = len(seen)
        of = [F.col(c).alias(f"of_{c}") for c in DIGEST]
        shared = sets.select(*of, "title").join(members, "title").groupBy("of_n", "of_x", "of_y", "actor").agg(*digests())
        shared = rounds.keep_forever(shared.where(F.col("n") >= least_titles), f"shared-{step}")
        whole = shared.where("n = of_n").groupBy(*DIGEST).agg(F.sort_array(F.collect_list("actor")).alias("actors"))
        whole = whole.where(F.size("actors") >= least_actors).select("actors", F.col("n").alias("shared_titles"))
        found = whole if found is None else found.unionByName(whole)
        new = shared.where("n < of_n").groupBy(*DIGEST).agg(F.min(F.struct("of_n", "of_x", "of_y", "actor")).alias("by"))
        for before in seen:
            new = new.join(before, DIGEST, "left_anti")
        new = rounds.keep_forever(new.select(*DIGEST, "by.*"), f"new-{step}")
        seen.append(new.select(*DIGEST))
        parents = sets.withColumnsRenamed({c: f"of_{c}" for c in DIGEST})
        sets = rounds.keep_forever(new.join(parents, ["of_n", "of_x", "of_y"]).join(members, ["title", "actor"]).select(*DIGEST, "title"), f"sets-{step}")
    return found if found is not None else members.sparkSession.createDataFrame([], "actors array<string>, shared_titles long")


def recurring_troupes(members: DataFrame, k: int = 100) -> DataFrame:
    """position, actors and shared_titles of the ``k`` ensembles of three or more actors
    with the most common titles (2 at least), then the most actors, then by name.

    The least number of titles starts high, where few actors have so many, and is
    lowered until ``k`` ensembles reach it, so the many small ones are never built.
    """
    members = RoundTables(members.sparkSession, "troupe-members").keep_forever(members, "members")
    most = members.groupBy("actor").count().orderBy(F.desc("count")).limit(3).agg(F.min("count")).first()[0] or 2
    least = max(2, most // 2)
    while True:
        found = troupes_with(members, least)
        if least == 2 or found.count() >= k:
            break
        least = max(2, least * 2 // 3)
    order = [F.desc("shared_titles"), F.desc(F.size("actors")), F.col("actors")]
    first = found.orderBy(*order).limit(k)
    return first.select(F.row_number().over(Window.orderBy(*order)).alias("position"), "actors", "shared_titles")
