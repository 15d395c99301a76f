"""Near-duplicate documents by circulant MinHash.

A document is its set of word shingles. One permutation scatters the shingles
over 32-bit places. A second one, shifted by 0, 1, 2, ... places, gives the
coordinates of the signature: each is the smallest value in the set. Documents
that agree on a whole band of coordinates meet in a bucket and are compared by
their full sets.

Documents with equal sets are one class and compared once. At first, each bucket's
classes are compared with the one that shares most buckets with others: copies
of a text with a few changes each are linked through it, whatever their number.

What is left in more than one component is compared only where linking is still
possible. With shingles in order of their frequency, rarest first, two sets that are
similar enough share one of their first few; how few follows from both sizes. Copies
that have changed too much to be linked have shingles of their own there, so they meet
nobody. Classes that share such a shingle are compared in steps, a few of them with all
others not yet in their component, until all are done: no link is passed over.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castbook.llm.common import column_type, table, utf8
from castbook.operators.components import connected_components
from castbook.sources.shared import RoundTables

#: Classes with a shingle in common that are compared with all others in the first step; then 32 times as many each.
FIRST_CENTRES = 64
#: Cells in which shingles are counted, to order them and to leave out those that meet no other.
#: On large data many share a cell: the order is less exact then and fewer are left out, with the same result.
CELLS = 1 << 20
#: Sets are grouped by size; each group's upper end is at most 2 % above its lower one.
SIZE_GROUPS = np.unique((1.02 ** np.arange(1200)).astype(np.int64))


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        h = self[word] = xxhash.xxh3_64_intdigest(word)
        return h


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The distinct hashes of all runs of ``size`` word hashes, sorted; of the
    whole sequence if it is shorter, of nothing if it is empty."""
    if not len(words):
        return words
    size = min(size, len(words))
    h = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        h = (h ^ words[i : len(words) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(29)
    return np.unique(h)


def signature(shingles: np.ndarray, length: int) -> np.ndarray:
    """``length`` coordinates from two permutations of the 32-bit numbers: the
    first scatters the shingles, the second is shifted circularly by 0, 1, ..."""
    places = (shingles ^ (shingles >> np.uint64(32))).astype(np.uint32) * np.uint32(0x9E3779B1)
    places ^= places >> np.uint32(15)
    best = np.full(length, 0xFFFFFFFF, np.uint32)
    shifts = np.arange(length, dtype=np.uint32)[:, None]
    for start in range(0, len(places), 512):
        x = places[None, start : start + 512] + shifts
        x *= np.uint32(0x85EBCA6B)
        x ^= x >> np.uint32(13)
        x *= np.uint32(0xC2B2AE35)
        x ^= x >> np.uint32(16)
        np.minimum(best, x.min(axis=1), out=best)
    return best


def signatures(docs: DataFrame, id_col: str, text_col: str, size: int, bands: int, rows: int) -> DataFrame:
    """(id, n_shingles, h1, h2, bands) per document; h1 and h2 digest the set and
    are null, like ``bands``, for documents without words."""

    def sign(batches):
        for batch in batches:
            data, bounds = utf8(batch.column(1))
            raw, hashes = data.tobytes(), WordHashes()
            sizes, digests, buckets = [], [], []
            for i in range(len(batch)):
                words = raw[bounds[i] : bounds[i + 1]].lower().split()
                found = shingle_hashes(np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words)), size)
                sizes.append(len(found))
                if not len(found):
                    digests.append((None, None))
                    buckets.append(None)
                    continue
                digests.append(np.frombuffer(xxhash.xxh3_128_digest(found), np.int64).tolist())
                of = signature(found, bands * rows).reshape(bands, rows)
                buckets.append([xxhash.xxh3_64_intdigest(b.tobytes(), seed=k) - (1 << 63) for k, b in enumerate(of)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array([d[0] for d in digests], pa.int64()),
                 pa.array([d[1] for d in digests], pa.int64()), pa.array(buckets, pa.list_(pa.int64()))],
                names=["id", "n_shingles", "h1", "h2", "bands"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        sign, f"id {column_type(docs, id_col)}, n_shingles long, h1 long, h2 long, bands array<long>")


def similar_pairs(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Of ``pairs`` (a, b), those whose full shingle sets have an intersection of
    at least ``percent`` hundredths of their union."""

    def shingles(text: str) -> frozenset:
        words = text.encode().lower().split()
        return frozenset(zip(*(words[i:] for i in range(size)), strict=False)) or frozenset([tuple(words)])

    def compare(batches):
        cached = lru_cache(64)(shingles)
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                x, y = cached(x), cached(y)
                both = len(x & y) if 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)) else 0
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    kind = column_type(pairs, "a")
    with_b = pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    with_both = with_b.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    return with_both.select("a", "b", "text_a", "text_b").mapInArrow(compare, f"a {kind}, b {kind}")


def text_shingles(texts: pa.Array, size: int):
    """The shingle hashes of each text, in turn."""
    data, bounds = utf8(texts)
    raw, hashes = data.tobytes(), WordHashes()
    for i in range(len(texts)):
        words = raw[bounds[i] : bounds[i + 1]].lower().split()
        yield shingle_hashes(np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words)), size)


def shingle_cells(shingles: np.ndarray, group: int) -> np.ndarray:
    """A cell for each shingle in sets of a size group; -1 stands for all sizes."""
    mixed = (shingles + np.uint64(group + 1)) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(44)).astype(np.int64) + (CELLS if group >= 0 else 0)


def shared_rare_shingles(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """(key, side, class) such that any two ``texts`` (id, text) whose sets have an
    intersection of at least ``percent`` hundredths of their union share a key
    and have different sides there, or both side 0.

    Such sets of x and y shingles have at least o = percent * (x + y) / (100 + percent)
    in common, so one of them is among the first x - o + 1 of one and the first
    y - o + 1 of the other. A key is a shingle with the groups of both sizes; if
    these differ, the smaller sets are side 1 and the larger ones side 2.
    """

    def count(batches):
        total = np.zeros(2 * CELLS, np.int64)
        for batch in batches:
            for found in text_shingles(batch.column(0), size):
                own = int(np.searchsorted(SIZE_GROUPS, len(found), "right")) - 1
                np.add.at(total, shingle_cells(found, -1), 1)
                np.add.at(total, shingle_cells(found, own), 1)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], names=["cell", "n"])

    counted = texts.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(2 * CELLS, np.int64)
    counts[counted["cell"].to_numpy()] = counted["n"].to_numpy()
    sent = texts.sparkSession.sparkContext.broadcast(counts)

    def rarest(batches):
        counted_cells = sent.value
        for batch in batches:
            of, keys, sides = [], [], []
            for i, found in enumerate(text_shingles(batch.column(1), size)):
                n = len(found)
                found = found[np.lexsort((found, counted_cells[shingle_cells(found, -1)]))]
                least, most = -(-percent * n // 100), 100 * n // percent
                own, low, high = (np.searchsorted(SIZE_GROUPS, [n, least, most], "right") - 1).tolist()
                for other in range(low, high + 1):
                    common = -(-percent * (n + max(least, int(SIZE_GROUPS[other]))) // (100 + percent))
                    first = found[: n - common + 1]
                    first = first[counted_cells[shingle_cells(first, other)] > (other == own)]
                    mixed = np.uint64((min(own, other) * len(SIZE_GROUPS) + max(own, other) + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
                    keys.append((first ^ mixed).view(np.int64))
                    of.append(np.full(len(keys[-1]), i))
                    sides.append(np.full(len(keys[-1]), 0 if other == own else 1 if own < other else 2))
            of, keys, sides = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (of, keys, sides))
            for start in range(0, len(of), 100_000):
                part = slice(start, start + 100_000)
                yield pa.RecordBatch.from_arrays([pa.array(keys[part]), pa.array(sides[part]), batch.column(0).take(pa.array(of[part]))],
                                                 names=["key", "side", "class"])

    return texts.select("id", "text").mapInArrow(rarest, f"key long, side long, class {column_type(texts, 'id')}")


def with_component(members: DataFrame, found: DataFrame) -> DataFrame:
    """``members`` with the component ``of`` each class: itself if it has no link in ``found``."""
    return members.join(found, F.col("class") == F.col("node"), "left").withColumn(
        "of", F.coalesce("component", "class")).drop("node", "component")


def in_several_components(members: DataFrame, key: list[str]) -> DataFrame:
    """(key, n) for keys whose ``members`` are in more than one component and don't all have the same side, 0 excepted."""
    sizes = members.groupBy(*key).agg(F.count("*").alias("n"), F.min("of").alias("low"), F.max("of").alias("high"),
                                      F.min("side").alias("one"), F.max("side").alias("other"))
    return sizes.where("low <> high AND (one = 0 OR one <> other)").select(*key, "n")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                    percent: int = 80, bands: int = 25, rows: int = 5) -> DataFrame:
    """(id, n_shingles, component_id, kept) for each row of ``docs``.

    Two documents are linked if 100 * intersection >= ``percent`` * union of
    their shingle sets; ``component_id`` is the smallest id reachable by links
    and ``kept`` marks the document that has it. Null, empty and wordless texts
    link with nothing. Rows without an id link with nothing, have no component
    and are kept; rows that repeat an id and text stand or fall together. With
    the defaults, a pair at the threshold shares no band, and is missed, with a
    probability of about 5 in 100,000; from 0.85 on it is below 1 in a million.
    """
    spark = docs.sparkSession
    rounds = RoundTables(spark, "near-duplicates")
    signed = rounds.keep_forever(signatures(docs, id_col, text_col, shingle_words, bands, rows), "signatures")
    named = signed.where("id IS NOT NULL AND h1 IS NOT NULL")
    classes = rounds.keep_forever(
        named.groupBy("h1", "h2").agg(F.min("id").alias("class"), F.first("bands").alias("bands")), "classes")
    bucket = ["band", "bucket"]
    members = classes.select("class", F.posexplode("bands").alias("band", "bucket"))
    shared = rounds.keep_forever(members.groupBy(*bucket).agg(F.count("*").alias("n")).where("n > 1"), "bucket-sizes")
    members = rounds.keep_forever(members.join(shared, bucket), "buckets")
    company = members.groupBy("class").agg(F.sum("n").alias("company"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    texts = texts.join(company.select(F.col("class").alias("id")), "id").dropDuplicates(["id"])
    texts = rounds.keep_forever(texts, "texts")
    centres = members.join(company, "class").groupBy(*bucket).agg(F.max(F.struct("company", "class"))["class"].alias("centre"))
    centres = rounds.save(centres, keep=5)
    pairs = members.join(centres, bucket).where("class <> centre")
    pairs = rounds.save(pairs.select(F.least("centre", "class").alias("a"), F.greatest("centre", "class").alias("b")).distinct(), keep=5)
    found = connected_components(similar_pairs(pairs, texts, shingle_words, percent))

    state = rounds.save(with_component(members.join(centres, bucket).where("class <> centre").select(*bucket, "class", F.lit(0).alias("side")), found), keep=5)
    apart = rounds.save(in_several_components(state, bucket), keep=5)
    left = state.join(apart, bucket).select(F.col("class").alias("id")).distinct()
    left = rounds.keep_forever(texts.join(left, "id"), "texts-left")
    members = rounds.save(shared_rare_shingles(left, shingle_words, percent), keep=5)
    few = FIRST_CENTRES
    while True:
        state = rounds.save(with_component(members, found), keep=5)
        apart = rounds.save(in_several_components(state, ["key"]), keep=5)
        # Where no more classes than centres are left, all are compared.
        state = rounds.save(state.join(apart, "key").withColumn("centre", F.pmod(F.xxhash64("class"), F.col("n")) < few), keep=5)
        if state.isEmpty():
            break
        one = state.where("centre").select("key", F.col("class").alias("a"), F.col("of").alias("of_a"), F.col("side").alias("side_a"))
        pairs = state.join(one, "key").where("of <> of_a AND (side = 0 OR side <> side_a) AND NOT (centre AND class < a)")
        pairs = rounds.save(pairs.select(F.least("a", "class").alias("a"), F.greatest("a", "class").alias("b")).distinct(), keep=5)
        links = similar_pairs(pairs, texts, shingle_words, percent)
        found = connected_components(links.unionByName(found.select(F.col("node").alias("a"), F.col("component").alias("b"))))
        members = state.where("NOT centre").select("key", "side", "class")
        few *= 32
    known = classes.select("h1", "h2", "class")
    known = with_component(known, found).select(F.col("h1").alias("k1"), F.col("h2").alias("k2"), F.col("of").alias("class"))
    joined = signed.join(known, (F.col("h1") == F.col("k1")) & (F.col("h2") == F.col("k2")) & F.col("id").isNotNull(), "left")
    component = F.coalesce("class", "id")
    return joined.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                         F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every document, linked from
    a similarity of 0.85 of their sets of three-word shingles."""
    return near_duplicates(table(spark, sf_dir, "documents"), shingle_words=3, percent=85)
