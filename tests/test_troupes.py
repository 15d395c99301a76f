"""Recurring ensembles against a search through all sets of titles."""

import random
from itertools import combinations

import pytest

from castbook.operators import troupes


def expected(casts, k):
    found = {}
    names = sorted(casts)
    for size in range(2, len(names) + 1):
        for titles in combinations(names, size):
            actors = frozenset.intersection(*(casts[t] for t in titles))
            if len(actors) >= 3:
                found[actors] = max(found.get(actors, 0), size)
    rows = sorted((-n, -len(a), sorted(a)) for a, n in found.items())[:k]
    return [(i + 1, a, -n) for i, (n, _, a) in enumerate(rows)]


@pytest.mark.parametrize("k", [5, 1000])
def test_troupes_equal_a_full_search(spark, k):
    """One title names everybody, and two ensembles return with changing guests."""
    rng = random.Random(8)
    actors = [f"Actor {i}" for i in range(14)] + ["actor 1", " Actor 1"]
    casts = {f"t{i}": frozenset(rng.sample(actors, rng.randrange(1, 5)) + (actors[:4] if i % 2 else actors[3:8])[: rng.randrange(3, 6)]) for i in range(11)}
    casts["everybody"] = frozenset(actors)
    members = spark.createDataFrame([(t, a) for t, cast in casts.items() for a in cast], "title string, actor string")
    got = troupes.recurring_troupes(members, k).orderBy("position").collect()
    want = expected(casts, k)
    assert [tuple(r) for r in got] == want and len(want) >= 5


def test_no_troupes(spark):
    lone = spark.createDataFrame([("t", "a"), ("u", "a")], "title string, actor string")
    assert troupes.recurring_troupes(lone).count() == 0
    assert troupes.recurring_troupes(lone.limit(0)).count() == 0
