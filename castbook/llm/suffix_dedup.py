"""Removing repeated byte strings with suffix order.

A string of ``length`` bytes that starts at two places is a factor with an
earlier match, seen from the later place, and with a later match, seen from the
earlier one. In suffix order the suffixes that share their first ``length``
bytes are neighbours; with ties in order of place, the previous smaller and the
next larger place are the ones right before and after.

To find all matches without sorting all suffixes of a corpus in one place, each
window of ``length`` bytes has an anchor, its 64-byte string of smallest hash.
Equal windows have equal anchors, so windows are compared per anchor:

* Neighbouring windows with one anchor are a run. Equal runs are found by digest.
* Different runs with one anchor are put in suffix order together.
* Where an anchor has more than MOST_RUNS different runs, as the edges of very
  common passages do, their windows are grouped by digest instead, so that no
  task gets them all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castbook.llm.common import column_type, keep_text_rest, table, utf8
from castbook.sources.shared import RoundTables

GRAM = 64
MOST_RUNS = 2000
#: Bytes that are hashed, or put in suffix order, at once.
BLOCK = 4_000_000
MULTIPLIER = 0x9E3779B97F4A7C15


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the GRAM bytes from each place on; the last places hash what is there."""
    h, k = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93), 1
    while k < GRAM:
        h[:-k] = h[:-k] * np.uint64(pow(MULTIPLIER, k, 1 << 64)) + h[k:]
        k *= 2
    h ^= h >> np.uint64(32)
    return h * np.uint64(MULTIPLIER)


def window_anchors(hashes: np.ndarray, width: int) -> np.ndarray:
    """Place of the smallest hash, leftmost of equal ones, among the ``width``
    from each place on: the smaller of the rest of a block and the start of the next."""
    n = len(hashes)
    bits = np.uint64(max(1, n.bit_length()))
    keys = np.full(-(-n // width) * width + width, np.iinfo(np.uint64).max)
    keys[:n] = (hashes >> bits << bits) | np.arange(n, dtype=np.uint64)
    blocks = keys.reshape(-1, width)
    starts = np.minimum.accumulate(blocks, axis=1).ravel()
    rests = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    best = np.minimum(rests[:n], starts[width - 1 : width - 1 + n])
    return (best & np.uint64((1 << int(bits)) - 1)).astype(np.int64)


def window_runs(data: np.ndarray, bounds: np.ndarray, length: int):
    """(document, first window, number of windows, anchor hash, anchor's place in
    the run) of each run, as arrays; places count from the start of ``data``."""
    hashes = gram_hashes(data)
    anchors = window_anchors(hashes, length - GRAM + 1)
    sizes = np.maximum(np.diff(bounds) - length + 1, 0)
    doc = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(doc)) + np.repeat(bounds[:-1] - np.cumsum(sizes) + sizes, sizes)
    if not len(at):
        return (np.zeros(0, np.int64),) * 5
    first = np.flatnonzero(np.concatenate([[True], (np.diff(anchors[at]) != 0) | (np.diff(doc) != 0)]))
    anchor = anchors[at[first]]
    return doc[first], at[first], np.diff(first, append=len(at)), hashes[anchor].view(np.int64), anchor - at[first]


def runs_of(docs: DataFrame, id_col: str, text_col: str, length: int) -> DataFrame:
    """(anchor, d1, d2, id, start, text_key, n): the digest covers a run's bytes
    and where its anchor is."""

    def split(batches):
        for batch in batches:
            data, bounds = utf8(batch.column(1))
            first = 0
            while first < len(batch):
                last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + BLOCK, "right")) - 1)
                low = bounds[first]
                part = data[low : bounds[last]]
                if len(part) >= length:
                    doc, at, n, anchor, offset = window_runs(part, bounds[first : last + 1] - low, length)
                    raw = memoryview(part.tobytes())
                    digests = b"".join([xxhash.xxh3_128_digest(raw[a : a + k + length - 1], seed=o) for a, k, o in zip(at.tolist(), n.tolist(), offset.tolist(), strict=True)])
                    d, of = np.frombuffer(digests, np.int64).reshape(-1, 2), pa.array(doc + first)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(anchor), pa.array(d[:, 0].copy()), pa.array(d[:, 1].copy()), batch.column(0).take(of),
                         pa.array(at + low - bounds[doc + first]), batch.column(2).take(of), pa.array(n)],
                        names=["anchor", "d1", "d2", "id", "start", "text_key", "n"])
                first = last

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_key")).mapInArrow(
        split, f"anchor long, d1 long, d2 long, id {column_type(docs, id_col)}, start long, text_key long, n long")


def matches(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(place, has an earlier match, has a later match) of all windows of
    ``length`` bytes in ``texts``; places count through the joined texts.

    Suffixes are ranked by their first 1, 2, 4, ... bytes, each time from the
    ranks of the two halves, and last by two overlapping parts of ``length``.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    rank, known = data.astype(np.int64), 1
    while known < 4:  # up to four bytes fit into a number as they are
        rank, known = (rank << (8 * known)) + np.append(rank[known:], np.zeros(known, np.int64)), known * 2
    while known < length:
        step = min(known, length - known)
        rank = np.unique(rank, return_inverse=True)[1]
        rank, known = rank * (len(rank) + 1) + np.append(rank[step:], np.zeros(step, np.int64)), known + step
    sizes = np.array([len(t) for t in texts])
    windows = sizes - length + 1
    at = np.arange(windows.sum()) + np.repeat(np.cumsum(sizes) - sizes - np.cumsum(windows) + windows, windows)
    order = at[np.argsort(rank[at], kind="stable")]
    same = np.diff(rank[order]) == 0
    earlier, later = np.zeros(len(data), bool), np.zeros(len(data), bool)
    earlier[order[1:][same]] = True
    later[order[:-1][same]] = True
    return at, earlier[at], later[at]


def matched_spans(rows: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """(id, text_key, start, stop) of what ``rows`` (anchor, id, start, text_key,
    block) repeat of each other's bytes, per anchor."""

    def compare(batches):
        held, size = [], 0
        for batch in batches:
            kinds.append(batch.schema.field(1).type)
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if size > BLOCK and row[0] != held[-1][0]:
                    yield solved(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[4])
        if held:
            yield solved(held)

    kinds: list = []

    def solved(held):
        at, earlier, later = matches([r[4] for r in held], length)
        found = at[earlier if keep_first else earlier | later]
        first = np.cumsum([0, *(len(r[4]) for r in held)])
        row = np.searchsorted(first, found, "right") - 1
        cut = np.flatnonzero(np.concatenate([np.ones(min(1, len(found)), bool), (np.diff(found) != 1) | (np.diff(row) != 0)]))
        ends = np.append(cut[1:], len(found)) - 1 if len(cut) else cut
        rows = [held[i] for i in row[cut]]
        start = found[cut] - first[row[cut]] + np.array([r[2] for r in rows], np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array([r[1] for r in rows], kinds[-1]), pa.array([r[3] for r in rows], pa.int64()),
             pa.array(start, pa.int64()), pa.array(start + found[ends] - found[cut] + length, pa.int64())], names=["id", "text_key", "start", "stop"])

    ordered = rows.repartition("anchor").sortWithinPartitions("anchor", "id", "start")
    return ordered.select("anchor", "id", "start", "text_key", "block").mapInArrow(
        compare, f"id {column_type(rows, 'id')}, text_key long, start long, stop long")


def window_spans(rows: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """As :func:`matched_spans`, by a digest of each window."""

    def digest(batches):
        for batch in batches:
            blocks = [memoryview(b) for b in batch.column(3).to_pylist()]
            n = [len(b) - length + 1 for b in blocks]
            d = np.frombuffer(b"".join([xxhash.xxh3_128_digest(b[i : i + length]) for b, k in zip(blocks, n, strict=True) for i in range(k)]), np.int64).reshape(-1, 2)
            of = pa.array(np.repeat(np.arange(len(n)), n))
            start = np.concatenate([np.arange(s, s + k) for s, k in zip(batch.column(1).to_pylist(), n, strict=True)])
            yield pa.RecordBatch.from_arrays([pa.array(d[:, 0].copy()), pa.array(d[:, 1].copy()), batch.column(0).take(of), pa.array(start), batch.column(2).take(of)],
                                             names=["w1", "w2", "id", "start", "text_key"])

    windows = rows.select("id", "start", "text_key", "block").mapInArrow(digest, f"w1 long, w2 long, id {column_type(rows, 'id')}, start long, text_key long")
    place = F.struct("id", "start")
    again = windows.groupBy("w1", "w2").agg(F.count("*").alias("copies"), F.min(place).alias("first")).where("copies > 1")
    found = windows.join(again, ["w1", "w2"])
    found = found.where(place != F.col("first")) if keep_first else found
    return found.select("id", "text_key", "start", (F.col("start") + length).alias("stop"))


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400, keep_first: bool = True) -> DataFrame:
    """``docs`` without the bytes covered by a ``length``-byte string that starts
    elsewhere too, in the same document or another.

    With ``keep_first`` the copy in the document with the smallest id, at its
    earliest place, stays; without, all copies go. Strings are judged on the
    text as given, in UTF-8, and may overlap. The result is that of
    :func:`keep_text_rest` with the text as binary, since a cut can fall inside
    a character. Null text stays null; a null id comes before all others; a row
    that repeats an id and text is a copy of it, but of equal first places both stay.
    """
    if length <= GRAM:
        raise ValueError(f"length must be over {GRAM}")
    rounds = RoundTables(docs.sparkSession, "repeated-strings")
    runs = rounds.keep_forever(runs_of(docs, id_col, text_col, length), "runs")
    place = F.struct("id", "start", "text_key", "n")
    texts = runs.groupBy("anchor", "d1", "d2").agg(F.count("*").alias("copies"), F.min(place).alias("first"))
    shared = runs.groupBy("anchor").agg(F.count("*").alias("all")).where("all > 1").select("anchor")
    texts = rounds.keep_forever(texts.join(shared, "anchor"), "texts")
    copies = runs.join(texts.where("copies > 1").select("anchor", "d1", "d2", "first"), ["anchor", "d1", "d2"])
    copies = copies.where(F.struct("id", "start") != F.struct("first.id", "first.start")) if keep_first else copies
    spans = copies.select("id", "text_key", "start", (F.col("start") + F.col("n") + length - 1).alias("stop"))

    differ = texts.groupBy("anchor").agg(F.count("*").alias("runs")).where("runs > 1")
    wanted = texts.join(differ, "anchor").select("anchor", "runs", "first.*")
    wanted = wanted.groupBy(F.col("id").alias("__id"), F.col("text_key").alias("__key")).agg(F.collect_list(F.struct("anchor", "runs", "start", "n")).alias("runs"))
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("raw"), F.xxhash64(text_col).alias("text_key"))
    source = source.join(wanted, F.col("id").eqNullSafe(F.col("__id")) & (F.col("text_key") == F.col("__key")))
    blocks = source.select("id", "text_key", "raw", F.explode("runs").alias("run")).select(
        "id", "text_key", "run.*", F.substring("raw", F.col("run.start").cast("int") + 1, (F.col("run.n") + length - 1).cast("int")).alias("block"))
    blocks = rounds.keep_forever(blocks, "blocks")
    spans = spans.unionByName(matched_spans(blocks.where(F.col("runs") <= MOST_RUNS), length, keep_first))
    spans = spans.unionByName(window_spans(blocks.where(F.col("runs") > MOST_RUNS), length, keep_first))
    return keep_text_rest(docs, spans, id_col, text_col, as_bytes=True)


def documents_without_repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and the digest of what is left, with
    every copy of each repeated 400-byte string removed."""
    docs = table(spark, sf_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = remove_repeated_strings(docs, keep_first=False)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))
