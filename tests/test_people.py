"""Identities and communities of actors in made-up casts with known answers."""

import itertools
import random

from castbook.operators import identities


def people(spark, rows):
    found = identities.actor_identities(spark.createDataFrame(rows, "actor string, title string, year_raw string")).collect()
    return {r.actor: r.person for r in found}


def test_spellings_meet_and_marks_keep_people_apart(spark):
    spellings = ["Ray, Ann", "RAY, ANN", "Ray ,Ann", " Ray, Ann,", "Ray, Ann​"]
    rows = [(a, f"t{i}", "1990") for i, a in enumerate(spellings)] + [("Ray, Ann", "t9", None)]
    rows += [(f"Ray, Ann{mark}", f"u{i}", "1990") for i, mark in enumerate([" (I)", " (II)", ", Jr.", ", Jr"])]
    got = people(spark, rows + [(None, "t", "1990"), ("", "t", "1990"), (" ", "t", None)])
    assert {got[a] for a in spellings} == {"Ray, Ann"}
    assert got["Ray, Ann, Jr."] == got["Ray, Ann, Jr"]
    assert len({got[a] for a in ("Ray, Ann", "Ray, Ann (I)", "Ray, Ann (II)", "Ray, Ann, Jr.")}) == 4
    assert None not in got and "" in got


def test_short_forms_join_by_films(spark):
    films = [("a", "1990"), ("b", "1991"), ("c", "1992")]
    rows = [(who, *film) for who in ("Cole, Cher (II)", "Cole, Cher", "Cher", "Cher Cole") for film in films]
    rows += [("Cole, Cher (I)", "a", "2020"), ("Cole, Cher (I)", "b", "2021")]  # remakes
    rows += [(who, *film) for who in ("Moss, Kim (I)", "Moss, Kim (II)", "Moss, Kim") for film in films]  # can't be told
    got = people(spark, rows)
    assert len({got[a] for a in ("Cole, Cher (II)", "Cole, Cher", "Cher Cole")}) == 1
    assert got["Cole, Cher (I)"] != got["Cole, Cher (II)"]
    assert len({got[a] for a in ("Moss, Kim (I)", "Moss, Kim (II)", "Moss, Kim")}) == 3


def modularity(casts, of):
    weight, pairs, total = {}, 0.0, 0
    for cast in casts:
        if len(cast) > 1:
            total += len(cast)
            pairs += sum(2 / (len(cast) - 1) for a, b in itertools.combinations(cast, 2) if of[a] == of[b])
            for a in cast:
                weight[of[a]] = weight.get(of[a], 0) + 1
    return pairs / total - sum((w / total) ** 2 for w in weight.values())
