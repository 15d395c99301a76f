"""Turns documents into packed training sequences in five stages.

``run`` applies the stages to the documents table. Each stage takes what the
one before it kept, written as Parquet, and all but the last return the columns
of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castbook.llm.common import table
from castbook.llm.decontamination import find_benchmark_passages
from castbook.llm.line_dedup import remove_repeated_lines
from castbook.llm.near_dedup import near_duplicates
from castbook.llm.packing import pack_documents
from castbook.llm.toxicity import labelled, learn_lexicon, score_toxicity
from castbook.sources.shared import new_output_dir

ROW = "__row"
OTHERS = "__others"


def only(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ROW is not in ``chosen``."""
    return docs.join(chosen.select(ROW).distinct(), ROW, "left_anti").drop(ROW)


def with_row(docs: DataFrame) -> DataFrame:
    """``docs`` with a number that names id and text together, so that rows
    without an id, or with a repeated one, are told apart. It has the order of
    the ids, with missing ones last."""
    digits = 1 << 48
    first = F.coalesce(F.col("doc_id").cast("decimal(20,0)"), F.lit(str(1 << 63)).cast("decimal(20,0)"))
    last = F.pmod(F.xxhash64("text"), F.lit(digits)).cast("decimal(15,0)")
    return docs.withColumn(ROW, (first * F.lit(digits).cast("decimal(15,0)") + last).cast("decimal(38,0)"))


def narrow(docs: DataFrame) -> DataFrame:
    """doc_id, text and all else in one column, whose names meet no others there."""
    return docs.select("doc_id", "text", F.struct(*[F.col(c) for c in docs.columns if c not in ("doc_id", "text")]).alias(OTHERS))


def widened(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, after :func:`narrow`."""
    return found.select("doc_id", "text", f"{OTHERS}.*").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents scored 0.7 or more go; the lexicon is learned from the labels."""
    lexicon = learn_lexicon(labelled(docs, table(spark, sf_dir, "labels")))
    return widened(score_toxicity(narrow(docs), lexicon).where("score < 0.7"), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Later copies of repeated blocks of lines go; a document of which nothing
    is left goes with them."""
    cut = widened(remove_repeated_lines(narrow(docs)).where("n_removed < n_bytes OR n_bytes = 0"), docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents linked by a similarity of 0.8 or more of their five-word
    shingles, the one with the smallest id stays."""
    docs = with_row(docs)
    return only(docs, near_duplicates(docs, id_col=ROW).where("NOT kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold ten words in a row of a benchmark item go."""
    docs = with_row(docs)
    found = find_benchmark_passages(docs, table(spark, sf_dir, "benchmark"), id_col=ROW)
    return only(docs, found.where("n_hit > 0"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces with their token ids in sequences of at most 2048 tokens and 64 pieces.

    Room for pieces and attention cost counts a little in the choice of a
    sequence, so that short pieces spread out instead of filling a few alone."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(docs, tokenizer, most_documents=64, weights=(1.0, 0.1, 0.1))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_output_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
