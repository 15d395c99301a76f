"""Helpers shared by the corpus jobs: reading tables, looking at a batch's text
as bytes, and cutting byte spans out of documents.

A document is named by its id column together with a hash of its text, so rows
that repeat an id, or have none, never receive each other's spans.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TEXT_KEY = "__text_key"
SPANS = "__spans"


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def column_type(df: DataFrame, name: str) -> str:
    return df.schema[name].dataType.simpleString()


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column's values, end to end, and where each value
    starts (one more entry than values). Null reads as empty."""
    column = column.fill_null("").cast(pa.large_string())
    n = len(column)
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + n + 1]
    data = column.buffers()[2]
    if data is None or n == 0:
        return np.zeros(0, np.uint8), np.zeros(n + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def text_blocks(bounds: np.ndarray, most: int = 2_000_000):
    """(first, last) of neighbouring values that hold up to ``most`` bytes together; a longer value is alone."""
    first = 0
    while first < len(bounds) - 1:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + most, "right")) - 1)
        yield first, last
        first = last


def token_spans(data: np.ndarray, bounds: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, class) of the longest runs of bytes of one class. Class 0 is
    left out, and no run crosses the ``bounds`` of texts."""
    of = classes[data]
    cut = np.concatenate([np.ones(min(1, len(data)), bool), of[1:] != of[:-1]])
    cut[bounds[bounds < len(data)]] = True
    starts = np.flatnonzero(cut)
    ends = np.append(starts[1:], len(data))[: len(starts)]
    kept = of[starts] > 0
    return starts[kept], ends[kept], of[starts[kept]]


def powers(base: int, n: int) -> np.ndarray:
    found = np.full(n, base % (1 << 64), np.uint64)
    found[:1] = 1
    return np.cumprod(found, dtype=np.uint64)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of the bytes of each span: a polynomial over random numbers for
    the 256 bytes. It can't tell some very long spans apart, so these are hashed by themselves."""
    odd = 0x9E3779B97F4A7C15
    values = np.random.default_rng(seed).integers(1, 1 << 63, 256).astype(np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers(odd, len(data)), out=sums[1:])
    h = (sums[ends] - sums[starts]) * powers(pow(odd, -1, 1 << 64), len(data) + 1)[starts]
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    for i in np.flatnonzero(ends - starts > 500):
        h[i] = xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]].tobytes(), seed)
    return h


def merged_spans(spans: list[tuple[int, int]], least: int = 1) -> list[tuple[int, int]]:
    """(start, end) pairs as maximal runs in order; runs shorter than ``least`` are left out."""
    runs: list[list[int]] = []
    for start, end in sorted(spans):
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([start, end])
    return [(a, b) for a, b in runs if b - a >= least]


def keep_text_rest(docs: DataFrame, spans: DataFrame, id_col: str, text_col: str,
                   least: int = 1, as_bytes: bool = False) -> DataFrame:
    """``docs`` with the bytes in ``spans`` cut out of the text.

    ``spans`` has rows (id, text_key, start, stop): byte positions in the
    document with that id and ``xxhash64`` of its text. Touching spans are one
    run, and runs under ``least`` bytes stay, unless they are the whole text. The
    result has the columns of ``docs``, the text replaced (null stays null), and
    n_bytes (size before), n_removed and n_spans, which replace input columns of
    those names.
    ``as_bytes`` returns the text as binary, for cuts inside a character.
    """
    stats = ["n_bytes", "n_removed", "n_spans"]
    docs = docs.drop(*[c for c in stats if c not in (id_col, text_col)])
    names = docs.columns
    per_doc = spans.groupBy("id", "text_key").agg(
        F.collect_list(F.struct("start", "stop")).alias(SPANS))
    per_doc = per_doc.select(F.col("id").alias("__id"), F.col("text_key").alias("__key"), SPANS)
    joined = docs.withColumn(TEXT_KEY, F.xxhash64(text_col))
    joined = joined.join(per_doc, joined[id_col].eqNullSafe(F.col("__id")) & (joined[TEXT_KEY] == F.col("__key")), "left")
    at = names.index(text_col)
    kind = pa.binary() if as_bytes else pa.string()

    def cut(batches):
        for batch in batches:
            data, bounds = utf8(batch.column(at))
            raw, texts, counts = data.tobytes(), [], []
            valid = batch.column(at).is_valid().to_pylist()
            for i, found in enumerate(batch.column(len(names)).to_pylist()):
                lo, hi = int(bounds[i]), int(bounds[i + 1])
                runs = merged_spans([(s["start"], s["stop"]) for s in found or ()], min(least, hi - lo))
                parts, last = [], lo
                for a, b in runs:
                    parts.append(raw[last : lo + a])
                    last = lo + b
                parts.append(raw[last:hi])
                texts.append(b"".join(parts) if valid[i] else None)
                counts.append((hi - lo, sum(b - a for a, b in runs), len(runs)))
            columns = [batch.column(i) for i in range(len(names))]
            columns[at] = pa.array(texts, pa.binary()).cast(kind)
            columns += [pa.array([c[k] for c in counts], pa.int64()) for k in range(3)]
            yield pa.RecordBatch.from_arrays(columns, names=[*names, *stats])

    schema = ", ".join(
        f"`{n}` {('binary' if as_bytes else 'string') if n == text_col else column_type(docs, n)}" for n in names)
    return joined.select(*names, SPANS).mapInArrow(cut, f"{schema}, n_bytes long, n_removed long, n_spans long")
