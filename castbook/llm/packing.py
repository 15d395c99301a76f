"""Packing tokenized documents into training sequences by vector best fit.

A sequence has room for so many tokens, documents and units of attention cost
(the sum of squared lengths). Pieces are placed longest first, each into the
open sequence that it fills best among those where it fits in every respect.
Pieces are dealt at random to groups of bounded size that are packed side by
side; each group wastes at most its last few sequences.
"""

from __future__ import annotations

import json
import os
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from castbook.llm.common import column_type, table
from castbook.sources.shared import new_output_dir

#: Pieces that one task packs together, on average.
GROUP_PIECES = 20_000
#: What the vocabulary takes as a word; no token reaches across two.
WORDS = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
END = (0).to_bytes(4, "little")


@lru_cache(1)
def encoding(tokenizer_file: str) -> tiktoken.Encoding:
    """The byte-level vocabulary of a tokenizer file, kept for the process's next
    tasks. Its ids rank the merges, so they serve a faster encoder as they are."""
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    # The file writes a visible Latin-1 byte as that character, the others as U+0100 and on.
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in visible}
    byte_of |= {chr(0x100 + i): b for i, b in enumerate(sorted(set(range(256)) - set(visible)))}
    ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("vocabulary", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(1)
def slow_encoder(tokenizer_file: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file)


def token_ids(text: str, tokenizer_file: str) -> np.ndarray:
    try:
        return encoding(tokenizer_file).encode_to_numpy(text, allowed_special="all")
    except ValueError:  # the fast encoder gives up on a million blanks in a row
        return np.array(slow_encoder(tokenizer_file).encode(text, add_special_tokens=False).ids)


def token_pieces(docs: DataFrame, id_col: str, text_col: str, tokenizer_file: str, most_tokens: int) -> DataFrame:
    """(id, piece, start, length, ids_crc32, ids) for each piece of at most
    ``most_tokens`` tokens; only the first of several may be shorter. ``ids``
    holds little-endian unsigned 32-bit numbers and ends with id 0."""

    def cut(batches):
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch = whole.slice(at, 500)
                of, rows = [], []
                for i, text in enumerate(batch.column(1).to_pylist()):
                    ids = token_ids(text or "", tokenizer_file).astype("<u4").tobytes() + END
                    n, start, piece = len(ids) // 4, 0, 0
                    stop = n % most_tokens or most_tokens
                    while start < n:
                        part = ids[4 * start : 4 * stop]
                        of.append(i)
                        rows.append((piece, start, stop - start, zlib.crc32(part), part))
                        start, stop, piece = stop, stop + most_tokens, piece + 1
                columns = list(zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(of)), pa.array(columns[0], pa.int32()), *(pa.array(c, pa.int64()) for c in columns[1:4]),
                     pa.array(columns[4], pa.binary())], names=["id", "piece", "start", "length", "ids_crc32", "ids"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        cut, f"id {column_type(docs, id_col)}, piece int, start long, length long, ids_crc32 long, ids binary")


def best_fit(lengths: np.ndarray, capacity: np.ndarray, weights: np.ndarray, rule: str) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the place in it of each piece.

    ``capacity``: tokens, documents, attention cost. Among the bins where a
    piece fits in all three, rule "norm" takes the one with the smallest
    weighted norm of what would be left, "dot" the one with the smallest
    weighted dot product of the piece and what is left. Ties: the oldest bin.
    """
    of, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    left, names = np.zeros((64, 3)), np.zeros(64, np.int64)
    used = made = 0
    order = np.argsort(-lengths, kind="stable")
    smallest = lengths.min(initial=1)
    for k, i in enumerate(order):
        need = np.array([lengths[i], 1, float(lengths[i]) ** 2])
        if k % 256 == 0:  # full bins take no more part
            stay = np.flatnonzero((left[:used] >= [smallest, 1, float(smallest) ** 2]).all(axis=1))
            left[: len(stay)], names[: len(stay)] = left[stay], names[stay]
            used = len(stay)
        open_bins = left[:used]
        fits = np.flatnonzero((open_bins[:, 0] >= need[0]) & (open_bins[:, 1] >= 1) & (open_bins[:, 2] >= need[2]))
        if len(fits):
            rest = open_bins[fits] / capacity
            score = ((rest - need / capacity) ** 2) @ weights if rule == "norm" else rest @ (weights * need / capacity)
            b = fits[np.argmin(score)]
        else:
            if used == len(left):
                left, names = np.concatenate([left, np.zeros_like(left)]), np.concatenate([names, np.zeros_like(names)])
            b, used = used, used + 1
            left[b], names[b] = capacity, made
            made += 1
        of[i], offsets[i] = names[b], capacity[0] - left[b, 0]
        left[b] -= need
    return of, offsets


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", most_tokens: int = 2048,
                   most_documents: int | None = None, most_attention: int | None = None,
                   weights: tuple[float, float, float] = (1.0, 0.0, 0.0), rule: str = "norm", with_ids: bool = True) -> DataFrame:
    """One row per piece of a document: id, piece, start (tokens of the document
    before it), length, ids_crc32, sequence_id, offset (its place there) and,
    unless ``with_ids`` is False, ids.

    By default only tokens limit a sequence: documents and attention cost get
    room for whatever fits into ``most_tokens``. ``most_attention`` must have
    room for one full piece. Null text packs as empty: one end token. Rows that
    repeat an id are packed each.
    """
    most_documents, full = most_documents or most_tokens, float(most_tokens) ** 2
    most_attention = most_attention or full
    if most_attention < full or most_documents < 1 or rule not in ("norm", "dot"):
        raise ValueError("a sequence must have room for one full piece, and the rule be norm or dot")
    spark = docs.sparkSession
    pieces = token_pieces(docs, id_col, text_col, tokenizer_file, most_tokens)
    path = new_output_dir(spark, "token-pieces")
    (pieces if with_ids else pieces.drop("ids")).write.parquet(path)
    pieces = spark.read.parquet(path).withColumn("row", F.monotonically_increasing_id())
    whole = pieces.where(F.col("length") == most_tokens)
    short = pieces.where(F.col("length") < most_tokens)
    groups = max(1, round(short.count() / GROUP_PIECES))
    capacity, weights = np.array([most_tokens, most_documents, most_attention], float), np.array(weights, float)

    def pack(found: pa.Table) -> pa.Table:
        found = found.combine_chunks()
        of, offsets = best_fit(found["length"].to_numpy(), capacity, weights, rule)
        group = found["group"].to_numpy()[:1]
        return found.drop_columns(["row", "group"]).append_column("sequence_id", pa.array((group << 32) + of)).append_column("offset", pa.array(offsets))

    kinds = ", ".join(f"`{n}` {column_type(pieces, n)}" for n in pieces.columns if n != "row")
    dealt = short.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups)))
    packed = dealt.groupBy("group").applyInArrow(pack, f"{kinds}, sequence_id long, offset long")
    # A full piece is a sequence by itself; the numbers of the others aren't negative.
    alone = whole.withColumns({"sequence_id": -1 - F.col("row"), "offset": F.lit(0).cast("long")}).drop("row")
    return packed.unionByName(alone).withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's pieces in sequences of at most 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(table(spark, sf_dir, "documents"), tokenizer, with_ids=False)
