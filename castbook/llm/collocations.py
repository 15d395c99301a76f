"""Phrases whose words stand together far more often than by chance.

The phrases of up to MOST_WORDS words are the nodes of a suffix tree over words,
cut at that depth: a node's count is the sum of its leaves. The tree of a corpus fits
no memory, so it is partitioned vertically. The suffixes that begin with the same
words are a subtree; a prefix with too many suffixes is extended by a word until each
part is within a budget, and prefixes are grouped into tasks of about that size. Every
group is built by itself, by sorting.

Only what can matter gets that far. A phrase is at most as frequent as the words, pairs
and triples in it, so text is read as numbers, one for each word and language, and
suffixes end where one of these is too rare. To know which are, their hashes are counted
in CELLS cells, and a bitmap of the cells that reach the least count is sent to all
tasks. It may pass a rare one that shares a cell, but never stops a frequent one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from castbook.llm.common import span_hashes, table, text_blocks, token_spans, utf8
from castbook.sources.shared import RoundTables

MOST_WORDS = 5
#: Suffixes that one task builds a subtree of, on average.
BUDGET = 250_000
#: Bits of each bitmap of frequent words, pairs or triples, and of one of its parts.
CELLS = 1 << 26
PART = 1 << 20
#: Words, pairs or suffixes counted together before they leave a task.
TOGETHER = 300_000
#: Bytes of text that are turned into numbers at once.
BLOCK = 500_000
CODES = [f"c{i}" for i in range(1, MOST_WORDS + 1)]
#: Letters A-Z become a-z.
LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)
#: 1: part of a word, 2: ends a piece of text, 0: stands between words.
CLASSES = np.array([2 if chr(c) in ".,;:!?\n\v\f\r" else 0 if chr(c) in " \t" else 1 for c in range(256)], np.uint8)


def coded(data: np.ndarray, bounds: np.ndarray, keys: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(codes, starts, ends, texts) of the words of lower-case ``data``. A code of 0
    ends a piece; words of texts with different ``keys`` have different codes."""
    starts, ends, kind = token_spans(data, bounds, CLASSES)
    of = np.searchsorted(bounds, starts, "right") - 1
    codes = (span_hashes(data, starts, ends, seed) ^ keys.view(np.uint64)[of]) * np.uint64(0x9E3779B97F4A7C15)
    codes ^= codes >> np.uint64(29)
    codes[codes == 0] = 1
    codes[kind == 2] = 0
    return codes, starts, ends, of


def substrings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    sizes = ends - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[at])]).cast(pa.binary())


def read_words(docs: DataFrame, text_col: str, lang_col: str, seed: int) -> DataFrame:
    """Two kinds of rows: (codes) of some neighbouring texts, as bytes, and (lang,
    word, code, n) for the different words in them."""

    names = ["codes", "lang", "word", "code", "n"]

    def vocabulary(held: list[tuple]) -> pa.RecordBatch:
        codes, n = (np.concatenate([h[i] for h in held]) for i in (0, 1))
        langs, words = (pa.concat_arrays([h[i] for h in held]) for i in (2, 3))
        codes, at, of = np.unique(codes, return_index=True, return_inverse=True)
        return pa.RecordBatch.from_arrays(
            [pa.nulls(len(codes), pa.binary()), langs.take(pa.array(at)), words.take(pa.array(at)), pa.array(codes.view(np.int64)),
             pa.array(np.bincount(of, n, len(codes)).astype(np.int64))], names=names)

    def read(batches):
        held, size = [], 0
        for batch in batches:
            data, bounds = utf8(batch.column(0))
            langs, keys = batch.column(1), batch.column(2).to_numpy()
            for first, last in text_blocks(bounds, BLOCK):
                low = bounds[first]
                part = LOWER[data[low : bounds[last]]]
                codes, starts, ends, of = coded(part, bounds[first : last + 1] - low, keys[first:last], seed)
                # The next text begins a new piece.
                blob = np.insert(codes, np.flatnonzero(of[1:] != of[:-1]) + 1, 0).tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([blob], pa.binary()), *(pa.nulls(1, t) for t in (pa.string(), pa.binary(), pa.int64(), pa.int64()))], names=names)
                words = np.flatnonzero(codes)
                found, at, n = np.unique(codes[words], return_index=True, return_counts=True)
                at = words[at]
                held.append((found, n, langs.take(pa.array(of[at] + first)), substrings(part, starts[at], ends[at])))
                size += len(found)
                if size >= TOGETHER:
                    yield vocabulary(held)
                    held, size = [], 0
        if held:
            yield vocabulary(held)

    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit("und"))
    texts = docs.select(F.col(text_col).alias("text"), lang.alias("lang"), F.xxhash64(lang).alias("key"))
    return texts.mapInArrow(read, "codes binary, lang string, word binary, code long, n long")


def frequent_cells(blobs: DataFrame, hashes_of, least: int) -> np.ndarray:
    """A bitmap of CELLS bits, set where ``least`` or more of the hashes that
    ``hashes_of`` finds in ``blobs`` fall on the same cell."""

    def planes(numbers: np.ndarray) -> bytes:  # the bytes of equal weight together, so that zeros compress well
        return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()

    def numbers(planes: bytes) -> np.ndarray:
        return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view("<u4").ravel()

    def count(batches):
        held, size = [], 0

        def rows():
            cells, n = np.unique(np.concatenate(held), return_counts=True)
            cuts = np.searchsorted(cells, np.arange(0, CELLS + 1, PART))
            parts = np.flatnonzero(np.diff(cuts))
            found = [(cells[cuts[i] : cuts[i + 1]] - i * PART, n[cuts[i] : cuts[i + 1]]) for i in parts]
            return pa.RecordBatch.from_arrays(
                [pa.array(parts, pa.int32()), pa.array([planes(np.diff(c, prepend=0)) for c, _ in found], pa.binary()),
                 pa.array([planes(np.minimum(k, least)) for _, k in found], pa.binary())], names=["part", "steps", "n"])

        for batch in batches:
            for blob in batch.column(0):
                held.append((hashes_of(np.frombuffer(blob.as_buffer(), np.uint64)) % np.uint64(CELLS)).astype(np.int64))
                size += len(held[-1])
                if size >= 2 * TOGETHER:
                    yield rows()
                    held, size = [], 0
        if size:
            yield rows()

    def add(batches):
        at, total = None, np.zeros(PART, np.int64)
        done = lambda: pa.RecordBatch.from_arrays([pa.array([at], pa.int32()), pa.array([np.packbits(total >= least).tobytes()], pa.binary())], names=["part", "bits"])
        for batch in batches:
            for part, steps, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if part != at:
                    if at is not None:
                        yield done()
                    at, total[:] = part, 0
                total[np.cumsum(numbers(steps))] += numbers(n)
        if at is not None:
            yield done()

    counts = blobs.mapInArrow(count, "part int, steps binary, n binary").repartition("part").sortWithinPartitions("part")
    found = np.zeros((CELLS // PART, PART // 8), np.uint8)
    for row in counts.mapInArrow(add, "part int, bits binary").toLocalIterator():
        found[row.part] = np.frombuffer(row.bits, np.uint8)
    return found.ravel()


def frequent_in(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    cell = (hashes % np.uint64(CELLS)).astype(np.int64)
    return (bits[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8)) & 1 == 1


def counted(rows: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different rows of a matrix, sorted, and the sum of ``n`` over each."""
    order = np.lexsort(rows.T[::-1])
    rows, n = rows[order], n[order]
    first = np.flatnonzero(np.concatenate([np.ones(min(1, len(rows)), bool), (rows[1:] != rows[:-1]).any(axis=1)]))
    return rows[first], np.add.reduceat(n, first) if len(first) else n


def suffixes(blobs: DataFrame, cut) -> DataFrame:
    """(c1, ..., n): the different suffixes, as rows of codes, that ``cut`` finds in ``blobs``."""

    def count(batches):
        held, size = [], 0

        def rows():
            found, n = counted(np.concatenate(held), np.ones(size, np.int64))
            return pa.RecordBatch.from_arrays([*(pa.array(np.ascontiguousarray(c).view(np.int64)) for c in found.T), pa.array(n)], names=[*CODES, "n"])

        for batch in batches:
            for blob in batch.column(0):
                held.append(cut(np.frombuffer(blob.as_buffer(), np.uint64)))
                size += len(held[-1])
                if size >= TOGETHER:
                    yield rows()
                    held, size = [], 0
        if size:
            yield rows()

    found = blobs.mapInArrow(count, ", ".join(f"{n} long" for n in [*CODES, "n"]))
    return found.groupBy(*CODES).agg(F.sum("n").alias("n"))


def subtrees(leaves: DataFrame, groups: int, prefix: int, least: int) -> DataFrame:
    """(codes, n) of the tree nodes with ``least`` or more occurrences, from leaves
    grouped by their first ``prefix`` words. Shorter nodes aren't whole in a group and are left out."""

    def build(found: pa.Table) -> pa.Table:
        rows = np.column_stack([found[c].to_numpy() for c in CODES])
        order = np.lexsort(rows.T[::-1])
        rows, n = rows[order], found["n"].to_numpy()[order]
        new, codes, counts = np.ones(len(rows), bool), [], []
        new[1:] = (rows[1:, : prefix - 1] != rows[:-1, : prefix - 1]).any(axis=1)
        for depth in range(prefix, MOST_WORDS + 1):
            new[1:] |= rows[1:, depth - 1] != rows[:-1, depth - 1]
            first = np.flatnonzero(new)
            total = np.add.reduceat(n, first)
            kept = (total >= least) & (rows[first, depth - 1] != 0)
            codes += rows[first[kept], :depth].tolist()
            counts.append(total[kept])
        return pa.table({"codes": pa.array(codes, pa.list_(pa.int64())), "n": pa.array(np.concatenate(counts), pa.int64())})

    group = F.pmod(F.xxhash64(*CODES[:prefix]), F.lit(groups)).alias("group")
    return leaves.groupBy(group).applyInArrow(build, "codes array<long>, n long")


def frequent_phrases(blobs: DataFrame, words: DataFrame, rounds: RoundTables, least: int) -> DataFrame:
    """(codes, n) for each phrase of 1 to MOST_WORDS words with ``least`` or more occurrences."""
    context = blobs.sparkSession.sparkContext
    known = []  # bitmaps of frequent words, pairs and triples

    def hashes_of(codes: np.ndarray, n: int) -> np.ndarray:
        """For each word, a hash of the ``n`` from it on."""
        found = codes[: max(0, len(codes) - n + 1)]
        for i in range(1, n):
            found = (found ^ (found >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93) + codes[i : len(codes) - n + 1 + i]
        return found ^ (found >> np.uint64(32))

    def frequent_from(codes: np.ndarray, n: int) -> np.ndarray:
        """Whether the ``n`` words from each on, and all shorter runs in them, may be frequent."""
        if n == 0:
            return codes != 0
        shorter = frequent_from(codes, n - 1)
        found = np.zeros(len(codes), bool)
        at = np.flatnonzero(shorter[:-1] & shorter[1:] if n > 1 else shorter)
        at = at[at <= len(codes) - n]
        found[at] = frequent_in(known[n - 1].value, hashes_of(codes, n)[at])
        return found

    def candidates(codes: np.ndarray, n: int) -> np.ndarray:
        shorter = frequent_from(codes, n - 1)
        at = np.flatnonzero(shorter[:-1] & shorter[1:] if n > 1 else shorter)
        return hashes_of(codes, n)[at[at <= len(codes) - n]]

    for n in (1, 2, 3):
        known.append(context.broadcast(frequent_cells(blobs, lambda codes, n=n: candidates(codes, n), least)))

    def suffixes_of(codes: np.ndarray) -> np.ndarray:
        pairs, triples = frequent_from(codes, 2), np.append(frequent_from(codes, 3), np.zeros(MOST_WORDS, bool))
        at, padded = np.flatnonzero(pairs), np.append(codes, np.zeros(MOST_WORDS, np.uint64))
        found, goes_on = [codes[at], codes[at + 1]], np.ones(len(at), bool)
        for i in range(2, MOST_WORDS):
            goes_on &= triples[at + i - 2]
            found.append(np.where(goes_on, padded[at + i], np.uint64(0)))
        return np.column_stack(found)

    left = rounds.keep_forever(suffixes(blobs, suffixes_of), "suffixes")
    found = [words.where(F.col("n") >= least).select(F.array("code").alias("codes"), "n")]
    for prefix in range(2, MOST_WORDS + 1):
        names, small = CODES[:prefix], left
        if prefix < MOST_WORDS:
            sizes = left.groupBy(*names).agg(F.count("*").alias("leaves"), F.sum("n").alias("n"))
            large = rounds.keep_forever(sizes.where(F.col("leaves") > BUDGET), f"large-{prefix}")
            small = left if large.isEmpty() else left.join(large, names, "left_anti")
        found.append(subtrees(small, max(1, -(-small.count() // BUDGET)), prefix, least))
        if small is left:
            break
        found.append(large.where(F.col("n") >= least).select(F.array(*names).alias("codes"), "n"))
        left = rounds.keep_forever(left.join(large, names, "left_semi"), f"suffixes-{prefix}")
    phrases = found[0]
    for more in found[1:]:
        phrases = phrases.unionByName(more)
    return rounds.keep_forever(phrases, "phrases")


def scored(phrases: DataFrame, words: DataFrame, totals: DataFrame) -> DataFrame:
    """Each phrase of two or more words with its weakest cut: (codes, lang, a, l, r, n, score).

    A cut's score is floor(1000 * a * n / (l * r)) with a, l and r the counts of the
    phrase and of its two parts, and n the number of words in its language.
    """
    cuts = phrases.where(F.size("codes") > 1).select("codes", F.col("n").alias("a"), F.explode(F.expr("sequence(1, size(codes) - 1)")).alias("k"))
    left = phrases.select(F.col("codes").alias("left"), F.col("n").alias("l"))
    right = phrases.select(F.col("codes").alias("right"), F.col("n").alias("r"))
    cuts = cuts.withColumns({"left": F.expr("slice(codes, 1, k)"), "right": F.expr("slice(codes, k + 1, size(codes))")})
    lang = words.select(F.col("code").alias("first"), "lang").join(totals, "lang")
    cuts = cuts.join(left, "left").join(right, "right").withColumn("first", F.col("codes")[0]).join(lang, "first")
    cuts = cuts.withColumn("score", F.expr("1000 * CAST(a AS DECIMAL(16,0)) * CAST(n AS DECIMAL(16,0)) DIV (CAST(l AS DECIMAL(16,0)) * CAST(r AS DECIMAL(16,0)))"))
    weakest = cuts.groupBy("codes").agg(F.min(F.struct("score", "k", "l", "r", "a", "n", "lang")).alias("x"))
    return weakest.select("codes", "x.lang", "x.a", "x.l", "x.r", "x.n", "x.score")


def without_parts(found: DataFrame) -> DataFrame:
    """Phrases that aren't inside a longer one as often as anywhere. A longer one by
    several words holds one by a single word that is as frequent, so that is enough."""
    longer = found.where(F.size("codes") > 2)
    parts = longer.select("a", F.explode(F.expr("array(slice(codes, 1, size(codes) - 1), slice(codes, 2, size(codes) - 1))")).alias("codes"))
    return found.join(parts.distinct(), ["codes", "a"], "left_anti")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 100, most: int = 2000) -> DataFrame:
    """The ``most`` highest-scoring phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Words are in lower case (A-Z only) and end at blanks; phrases have 2 to
    MOST_WORDS words, ``least`` or more occurrences, and don't cross line ends or any
    of ``. , ; : ! ?``. See :func:`scored` for the numbers. Phrases that are only ever
    part of one longer phrase are left out. Ties go by count, then by phrase. Null and
    empty texts have no words; texts without a language are one, ``und``; repeated
    rows count each.
    """
    for seed in range(10):
        rounds = RoundTables(docs.sparkSession, "collocations")
        found = rounds.keep_forever(read_words(docs, text_col, lang_col, seed), "words-and-codes")
        words = found.where("n IS NOT NULL").groupBy("lang", "word", "code").agg(F.sum("n").alias("n"))
        words = rounds.keep_forever(words, "words")
        if words.groupBy("code").count().where("count > 1").isEmpty():
            break
    else:
        raise RuntimeError("some words have the same code with every seed")
    totals = rounds.keep_forever(words.groupBy("lang").agg(F.sum("n").alias("n")), "totals")
    phrases = frequent_phrases(found.where("codes IS NOT NULL").select("codes"), words, rounds, least)
    frequent = words.where(F.col("n") >= least)
    candidates = without_parts(rounds.keep_forever(scored(phrases, frequent.drop("n"), totals), "scored"))
    first = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    candidates = rounds.keep_forever(candidates.withColumn("rank", F.rank().over(first)).where(F.col("rank") <= most), "candidates")
    spelled = candidates.select("codes", F.posexplode("codes").alias("at", "code")).join(frequent.select("code", F.col("word").cast("string").alias("word")), "code")
    spelled = spelled.groupBy("codes").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ").alias("phrase"))
    final = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = candidates.join(spelled, "codes").withColumn("rank", F.row_number().over(final).cast("long"))
    return ranked.where(F.col("rank") <= most).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first 2000 collocations of each language of the documents."""
    return collocations(table(spark, sf_dir, "documents"))
