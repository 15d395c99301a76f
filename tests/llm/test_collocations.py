"""Collocations against a direct count of all phrases."""

import random
import re
from collections import Counter

import pytest

from castbook.llm import collocations


def expected(rows, least, most):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for i in range(len(words)) for k in range(1, 6) if i + k <= len(words))
    found = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    inside = {(p[0], *p[i:j]) for p, a in found.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
              if j - i < len(p) - 1 and a == counts[p[0], *p[i:j]]}
    per_lang = {}
    for (lang, *words), a in found.items():
        if (lang, *words) in inside:
            continue
        cuts = [(1000 * a * totals[lang] // (counts[lang, *words[:k]] * counts[lang, *words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        phrase = " ".join(words)
        per_lang.setdefault(lang, []).append((-score, -a, phrase.encode(), (phrase, a, counts[lang, *words[:k]], counts[lang, *words[k:]], totals[lang], score)))
    return sorted((lang, i + 1, *row[3]) for lang, of in per_lang.items() for i, row in enumerate(sorted(of)[:most]))


def made_up_texts():
    rng = random.Random(4)
    words = ["the", "of", "Ab", "é", "x", "rare", "old", "house", "w" * 700]
    rows = []
    for i in range(500):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ",", "  "]) for _ in range(rng.randrange(40)))
        rows.append((text + rng.choice(["", "by the old house of Ab", " word%d" % i]), rng.choice(["en", "en", "de", None, "und"])))
    return [*rows, (None, "en"), ("", "en"), (" . ", None), *[("one text that is there often. end", "fr")] * 150]


@pytest.mark.parametrize("budget", [250_000, 2])
def test_collocations_equal_a_direct_count(spark, monkeypatch, budget):
    """With the small budget, prefixes are extended up to whole phrases."""
    monkeypatch.setattr(collocations, "BUDGET", budget)
    monkeypatch.setattr(collocations, "TOGETHER", 5_000)
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, 0, "x") for r in rows], "text string, lang string, code int, n string").repartition(3)
    got = collocations.collocations(docs, least=20, most=40)
    assert sorted(map(tuple, got.collect())) == expected(rows, 20, 40)


def test_scores_beyond_64_bits(spark):
    """Made-up counts whose products need up to 110 bits."""
    a, left, right, n = 3 * 10**13 + 7, 4 * 10**14 + 1, 5 * 10**13 + 3, 8 * 10**15 + 9
    phrases = spark.createDataFrame([([1, 2], a), ([1], left), ([2], right)], "codes array<long>, n long")
    words = spark.createDataFrame([("en", 1), ("en", 2)], "lang string, code long")
    got = collocations.scored(phrases, words, spark.createDataFrame([("en", n)], "lang string, n long")).collect()
    assert [r.score for r in got] == [1000 * a * n // (left * right)]


def test_no_texts(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
