"""What each stage of the corpus pipeline takes out, and what it must leave."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from castbook.llm import packing, suffix_dedup

WORDS = ["".join(random.Random(i).choices("abcdefghiklmnoprstu", k=3 + i % 5)) for i in range(400)]
#: Columns that the stages use themselves, and one more.
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score string, density int, n_removed int, `__score` int"


def prose(seed, n=60):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def table(spark, texts):
    rows = [(i, t, "en", "s", len(t) if t else None, "mine", 1, 2, 3) for i, t in texts]
    return spark.createDataFrame(rows, COLUMNS)


def left(docs, found):
    assert found.columns == docs.columns
    rows = found.collect()
    assert all((r.score, r.density, r.n_removed, r["__score"]) == ("mine", 1, 2, 3) for r in rows)
    return sorted(((r.doc_id, r.text) for r in rows), key=str)


def test_toxic_documents_go(spark, small_tables):
    docs = table(spark, [(1, prose(1)), (2, f"you stupid idiot, {prose(2, 5)} you worthless idiot"), (3, None), (4, ""), (1, prose(3))])
    assert {i for i, _ in left(docs, corpus_pipeline.drop_toxic(spark, docs, small_tables))} == {1, 3, 4}


def test_repeated_lines_go_and_layout_stays(spark):
    passage = "\n".join(prose(i, 12) for i in (5, 6, 7))
    code = "int f() {\n  return %d;\n}\n\nint g;"
    texts = [(1, f"{prose(1)}\n{passage}\n{prose(2)}"), (2, f"{prose(3)}\n{passage}\n{prose(4)}"), (3, code % 1), (4, code % 2),
             (5, "c\n\n\n\nd"), (6, "e\n\n\n\nf"), (7, passage), (8, None), (9, "")]
    docs = table(spark, texts)
    got = dict(left(docs, corpus_pipeline.drop_repeated_lines(spark, docs, "")))
    assert got.pop(2) == f"{prose(3)}\n{prose(4)}"
    assert got == {i: t for i, t in texts if i not in (2, 7)}


def test_one_of_the_near_duplicates_stays(spark):
    """Two texts share the id 5, and only one of them is a copy."""
    words = prose(1, 200).split()
    near = " ".join([*words[:100], "other", *words[101:]])
    docs = table(spark, [(1, " ".join(words)), (5, near), (5, prose(2)), (None, prose(3)), (None, prose(3)), (7, None), (8, "")])
    got = left(docs, corpus_pipeline.drop_near_duplicates(spark, docs, ""))
    assert {(i, t) for i, t in got} == {(1, " ".join(words)), (5, prose(2)), (None, prose(3)), (7, None), (8, "")}


def test_documents_with_benchmark_passages_go(spark, small_tables):
    item = next(r.text for r in spark.read.parquet(f"{small_tables}/benchmark.parquet").collect() if len(r.text.split()) > 15)
    docs = table(spark, [(1, f"{prose(1)} {item} {prose(2)}"), (1, prose(3)), (2, None), (3, "")])
    assert {t for _, t in left(docs, corpus_pipeline.drop_contaminated(spark, docs, small_tables))} == {prose(3), None, ""}


def test_long_white_space_is_packed(spark):
    """A million blanks in a row, as in broken exports."""
    texts = [f"a{' ' * 1_100_000}b", "\n" * 1_200_000, "plain"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = corpus_pipeline.pack(spark, docs, "").collect()
    file = f"{corpus_pipeline.os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    for i, text in enumerate(texts):
        assert sum(r.length for r in rows if r.doc_id == i) == len(packing.slow_encoder(file).encode(text, add_special_tokens=False).ids) + 1


@pytest.mark.parametrize("n", [60])
def test_passages_below_the_length_are_left(spark, monkeypatch, n):
    """Many texts share a passage that is too short to go, so blocks are compared without any match."""
    monkeypatch.setattr(suffix_dedup, "BLOCK", 2_000)
    docs = spark.createDataFrame([(i, f"{prose(i, 50)} {prose('shared', 60)[:330]} {prose(-i - 1, 50)}") for i in range(n)], "doc_id long, text string")
    assert suffix_dedup.remove_repeated_strings(docs).where("n_removed > 0").count() == 0


def test_no_documents(spark, small_tables):
    docs = table(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small_tables).count() == 0


def test_packing_limits_pieces_of_a_sequence(spark):
    docs = spark.range(300).selectExpr("id AS doc_id", "IF(id % 3 = 0, repeat('long text ', 150), 'hi') AS text")
    counts = corpus_pipeline.pack(spark, docs, "").groupBy("sequence_id").agg(F.count("*").alias("n"), F.sum("length").alias("tokens")).collect()
    assert sum(r.n for r in counts) == 300
    assert max(r.n for r in counts) <= 64 and max(r.tokens for r in counts) <= 2048
