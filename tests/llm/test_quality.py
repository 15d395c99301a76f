"""Quality scores: accuracy on documents that weren't learned from, and odd rows."""

import random

import numpy as np
import pytest

from castbook.llm import quality


def prose(seed, n=60):
    rng = random.Random(seed)
    return " ".join(rng.choice(["the", "of", "a", "house", "river", "old", "green", "walks", "sees"]) + rng.choice(["", "", ",", "."]) for _ in range(n))


def test_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    scored = quality.document_quality(spark, folder)
    rows = scored.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out").collect()
    right = np.array([r.predicted == r.quality for r in rows])
    assert len(rows) > 30 and right.mean() > 0.95 and {r.quality for r in rows} == {0, 1}
    assert scored.count() == spark.read.parquet(f"{folder}/documents.parquet").count()


def test_odd_texts_and_clashing_columns(spark):
    """Made-up junk: words that stutter or end in signs."""
    junk = lambda i: " ".join(f"{w}%%%" for w in prose(i).split()) if i % 2 else "na " * 60
    rows = [(prose(i), 1) for i in range(120)] + [(junk(i), 0) for i in range(120)]
    docs = spark.createDataFrame([(*r, "old", 3) for r in rows], "text string, quality int, score string, x int")
    odd = spark.createDataFrame([(None, None, "", 0), ("", 1, "", 1), (" \n", 0, "", 2), ("one", None, "", 3), (prose(900, 300_000), 1, "", 4), (None, None, "", 0)], docs.schema)
    vectors = quality.word_vectors(docs.unionByName(odd))
    network = quality.learn_quality(docs.unionByName(odd.where("x < 2")), vectors)
    got = {r.x: r for r in quality.score_quality(odd, vectors, network).collect()}
    assert [got[i].score for i in range(3)] == [0, 0, 0] and 0 <= got[3].score <= 1 and got[4].score > 0.3
    tests = spark.createDataFrame([(prose(500 + i), 1) for i in range(40)] + [(junk(500 + i), 0) for i in range(40)], "text string, quality int")
    assert all((r.score >= 0.3) == (r.quality == 1) for r in quality.score_quality(tests, vectors, network).collect())
    assert quality.learn_quality(docs.where("quality = 1"), vectors) is None
    assert quality.score_quality(odd.limit(0), vectors, None).count() == 0


def test_word_vectors_do_not_depend_on_partitions(spark, monkeypatch):
    docs = spark.createDataFrame([(prose(i),) for i in range(200)] + [(None,)], "text string")
    one = quality.word_vectors(docs.coalesce(1))
    monkeypatch.setattr(quality, "MOST_WORDS", 500)
    assert np.array_equal(one, quality.word_vectors(docs.repartition(7)))


@pytest.mark.parametrize("labels", [[0, 1] * 3, [1, 0]])
def test_fit_with_few_rows(labels):
    x = np.array(labels, float)[:, None] + np.zeros((1, 3))
    chances = quality.fit(x, np.array(labels, float)).chances(x)
    assert all((c > 0.5) == (y == 1) for c, y in zip(chances, labels, strict=True))
