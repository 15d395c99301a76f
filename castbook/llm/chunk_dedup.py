"""Removing repeated passages by content-defined chunks.

A gear hash rolls over each document's bytes: shift the hash left by one, add
the table value of the next byte. After 32 steps a byte has left the 32-bit
hash, so a cut depends on the last 32 bytes only and an insertion moves the
cuts near it, not those after it. Chunks with equal 128-bit digests are the
same bytes; the first copy (smallest id, then earliest place) stays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castbook.llm.common import column_type, keep_text_rest, table, utf8

WINDOW = 32


def gear_table() -> np.ndarray:
    """One 32-bit value for each byte value, from a multiplicative mixing rule."""
    x = (np.arange(1, 257, dtype=np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (x >> np.uint64(32)).astype(np.uint32)


GEAR = gear_table()


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The rolling gear hash after each byte, all positions at once: sums over
    1, 2, 4, 8, 16 and 32 bytes are put together from those over half as many."""
    h = GEAR[data]
    for k in (1, 2, 4, 8, 16):
        h[k:] = h[k:] + (h[:-k] << np.uint32(k))
    return h


def chunk_ends(data: np.ndarray, bounds: np.ndarray, least: int, bits: int) -> list[list[int]]:
    """Where each document's chunks end: where the top ``bits`` bits of the hash
    are zero, at least ``least`` bytes on, never inside a UTF-8 character."""
    hits = np.flatnonzero(gear_hashes(data) < np.uint32(1 << (32 - bits))) + 1
    hits = hits[hits < len(data)]
    hits = hits[(data[hits] & 0xC0) != 0x80]
    cuts = np.searchsorted(hits, bounds)
    hits, out = hits.tolist(), []
    for i in range(len(bounds) - 1):
        last, end, ends = int(bounds[i]), int(bounds[i + 1]), []
        for at in hits[cuts[i] : cuts[i + 1]]:
            if at - last >= least:
                ends.append(at)
                last = at
        if last < end:
            ends.append(end)
        out.append(ends)
    return out


def chunks(docs: DataFrame, id_col: str, text_col: str, least: int, bits: int) -> DataFrame:
    """(h1, h2, id, text_key, start, stop, again) for each chunk; ``again``: the
    document has the same chunk earlier."""

    def split(batches):
        for batch in batches:
            data, bounds = utf8(batch.column(1))
            raw = memoryview(data.tobytes())
            digests, rows, starts, stops, again = [], [], [], [], []
            for i, ends in enumerate(chunk_ends(data, bounds, least, bits)):
                first = last = int(bounds[i])
                seen = set()
                for end in ends:
                    d = xxhash.xxh3_128_digest(raw[last:end])
                    digests.append(d)
                    starts.append(last - first)
                    stops.append(end - first)
                    again.append(d in seen)
                    seen.add(d)
                    last = end
                rows.append(len(ends))
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            of = pa.array(np.repeat(np.arange(len(rows)), rows))
            yield pa.RecordBatch.from_arrays(
                [pa.array(halves[:, 0].copy()), pa.array(halves[:, 1].copy()), batch.column(0).take(of),
                 batch.column(2).take(of), pa.array(starts, pa.int64()), pa.array(stops, pa.int64()),
                 pa.array(again, pa.bool_())],
                names=["h1", "h2", "id", "text_key", "start", "stop", "again"])

    kind = column_type(docs, id_col)
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_key")).mapInArrow(
        split, f"h1 long, h2 long, id {kind}, text_key long, start long, stop long, again boolean")


def remove_repeated_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           least_chunk: int = WINDOW, bits: int = 5, least_run: int = 96) -> DataFrame:
    """``docs`` without the passages that an earlier document, or an earlier
    place of the same one, already has.

    ``least_chunk`` (32 or more) and ``bits`` set the chunk size, on average
    least_chunk + 2**bits bytes; runs of repeated chunks under ``least_run``
    bytes stay, since a few common words repeat by chance, but a document that is
    repeated as a whole goes, however short. Columns as in :func:`keep_text_rest`. Null text stays null, empty text stays empty. A
    null id comes after all others; copies that only such documents share, or
    only rows with one and the same id, all stay.
    """
    if least_chunk < WINDOW:
        raise ValueError(f"least_chunk must be {WINDOW} or more, the reach of the rolling hash")
    found = chunks(docs, id_col, text_col, least_chunk, bits)
    repeated = found.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first")).where("n > 1")
    later = found.join(repeated.drop("n"), ["h1", "h2"]).where(
        F.col("again") | F.coalesce(F.col("id") > F.col("first"), F.col("first").isNotNull()))
    return keep_text_rest(docs, later.select("id", "text_key", "start", "stop"), id_col, text_col, least_run)


def documents_without_repeated_chunks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """doc_id, text without repeated passages, n_bytes before, n_removed and
    n_spans, for every document."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    return remove_repeated_chunks(docs)
