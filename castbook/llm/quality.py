"""Quality scores from random-indexing word vectors and a small network.

Each word and each run of signs has a sparse random index vector. The vector of
a word is the sum of the index vectors of its neighbours in the whole corpus, so
words used alike have like vectors, and nothing has to be trained for them. A
document is the mean of its words' vectors. A network of two layers, fitted to
labelled documents, turns it into a probability, whose temperature is set on
labelled documents that the network hasn't seen.

Words share a table of WORD_CELLS vectors by hash, so the model has one size
whatever the corpus. A word that follows itself counts as a word of its own, which
tells stuttering text from prose.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castbook.llm.common import column_type, span_hashes, table, text_blocks, token_spans, utf8

WORD_CELLS = 4096
DIMENSIONS = 32
#: Places of an index vector that aren't 0, half of them 1 and half -1.
NONZERO = 4
#: Neighbours on each side that count as context.
REACH = 2
#: Rows of the vector table that travel together.
PART = 256
#: A task's sums are sent on after so many words, long before they could leave 32 bits.
MOST_WORDS = 1 << 26
HIDDEN = 32


def word_cells(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The table row of each word or run of signs, and the text that it is in."""
    classes = np.array([0 if chr(c).isspace() and c < 128 else 1 if chr(c).isalnum() or c >= 128 else 2 for c in range(256)], np.uint8)
    starts, ends, _ = token_spans(data, bounds, classes)
    hashes, of = span_hashes(data, starts, ends), np.searchsorted(bounds, starts, "right") - 1
    again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (of[1:] == of[:-1])) + 1
    hashes[again] = 1
    return (hashes % np.uint64(WORD_CELLS)).astype(np.int64), of


def index_places() -> np.ndarray:
    """For each word cell, the NONZERO places of its index vector; the first half are 1, the others -1."""
    rng = np.random.default_rng(11)
    return np.argsort(rng.random((WORD_CELLS, DIMENSIONS)), axis=1)[:, :NONZERO]


def add_contexts(total: np.ndarray, cells: np.ndarray, of: np.ndarray, places: np.ndarray) -> None:
    """Adds the index vectors of all neighbours to the vectors of their words, and 1 to the words' counts in the last column."""
    wide = DIMENSIONS + 1
    for step in range(1, REACH + 1):
        near = of[step:] == of[:-step]
        left, right = cells[:-step][near], cells[step:][near]
        for k in range(NONZERO):
            found = np.bincount(np.concatenate([left * wide + places[right, k], right * wide + places[left, k]]), minlength=total.size)
            total += found if k < NONZERO // 2 else -found
    total[DIMENSIONS::wide] += np.bincount(cells, minlength=WORD_CELLS)


def word_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """The vectors of all word cells, of length 1 less the mean over all words of
    ``docs``. Null and empty texts add nothing."""

    def count(batches):
        places, total, words = index_places(), np.zeros(WORD_CELLS * (DIMENSIONS + 1), np.int64), 0

        def parts():
            rows = total.astype("<i4").reshape(-1, PART * (DIMENSIONS + 1))
            used = np.flatnonzero(rows.any(axis=1))
            return pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array([rows[i].tobytes() for i in used], pa.binary())], names=["part", "sums"])

        for batch in batches:
            data, bounds = utf8(batch.column(0))
            for first, last in text_blocks(bounds):
                low = bounds[first]
                cells, of = word_cells(data[low : bounds[last]], bounds[first : last + 1] - low)
                add_contexts(total, cells, of, places)
                words += len(cells)
                if words >= MOST_WORDS:
                    yield parts()
                    total[:], words = 0, 0
        yield parts()

    def add(batches):
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, sums in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                total[part] = total.get(part, 0) + np.frombuffer(sums, "<i4").astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.int32()), pa.array([t.tobytes() for t in total.values()], pa.binary())], names=["part", "sums"])

    sums = docs.select(text_col).mapInArrow(count, "part int, sums binary").repartition("part").mapInArrow(add, "part int, sums binary")
    total = np.zeros((WORD_CELLS // PART, PART * (DIMENSIONS + 1)))
    for row in sums.collect():  # one row for each of the WORD_CELLS / PART parts
        total[row.part] = np.frombuffer(row.sums, np.int64)
    total = total.reshape(WORD_CELLS, -1)
    vectors, times = total[:, :-1], total[:, -1:]
    vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    return (vectors - (vectors * times).sum(axis=0) / max(1, times.sum())).astype(np.float32)


def pooled(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """The mean vector of the words of each text; zeros for texts without any."""
    data, bounds = utf8(column)
    found = np.zeros((len(column), DIMENSIONS))
    for first, last in text_blocks(bounds):
        low = bounds[first]
        cells, of = word_cells(data[low : bounds[last]], bounds[first : last + 1] - low)
        if len(cells):
            start = np.flatnonzero(np.concatenate([[True], of[1:] != of[:-1]]))
            sums = np.add.reduceat(vectors[cells], start, axis=0, dtype=float)
            found[first + of[start]] = sums / np.diff(start, append=len(cells))[:, None]
    return found


@dataclass(frozen=True)
class Network:
    """Two layers after a shift and scale of the input; ``temperature`` divides the last sum."""

    shift: np.ndarray
    scale: np.ndarray
    first: np.ndarray
    first_bias: np.ndarray
    last: np.ndarray
    last_bias: float
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        return np.tanh((x - self.shift) / self.scale @ self.first + self.first_bias) @ self.last + self.last_bias

    def chances(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, epochs: int = 60, rate: float = 0.01, decay: float = 1e-4) -> Network:
    """A network fitted to rows ``x`` with labels ``y`` (0 or 1) by gradient steps of
    adaptive size. A fifth of the rows only sets the temperature."""
    rng = np.random.default_rng(3)
    shift, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    order = rng.permutation(len(x))
    kept, seen = order[: len(x) // 5], order[len(x) // 5 :]
    z, target = (x[seen] - shift) / scale, y[seen]
    weights = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(())]
    mean, square, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs):
        mixed = rng.permutation(len(z))
        for at in range(0, len(z), 64):
            rows = mixed[at : at + 64]
            hidden = np.tanh(z[rows] @ weights[0] + weights[1])
            error = (1 / (1 + np.exp(-np.clip(hidden @ weights[2] + weights[3], -30, 30))) - target[rows]) / len(rows)
            back = np.outer(error, weights[2]) * (1 - hidden**2)
            slopes = [z[rows].T @ back + decay * weights[0], back.sum(axis=0), hidden.T @ error + decay * weights[2], error.sum()]
            step += 1
            for k, slope in enumerate(slopes):
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                square[k] = 0.999 * square[k] + 0.001 * slope**2
                weights[k] = weights[k] - rate * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    found = Network(shift, scale, *weights[:3], float(weights[3]))
    if not len(kept):
        return found
    heat, logits = np.geomspace(1, 8, 25), found.logits(x[kept])
    loss = [np.logaddexp(0, np.where(y[kept] == 1, -logits, logits) / t).mean() for t in heat]
    return Network(shift, scale, *weights[:3], float(weights[3]), float(heat[np.argmin(loss)]))


def learn_quality(examples: DataFrame, vectors: np.ndarray, text_col: str = "text", label_col: str = "quality") -> Network | None:
    """A network from a bounded number of texts labelled 1 (good) or 0. Null texts
    and labels are left out; None if only one label is there."""
    kept = examples.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label")).dropna()

    def pool(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(list(pooled(batch.column(0), vectors)), pa.list_(pa.float64())), batch.column(1)], names=["x", "label"])

    rows = kept.mapInArrow(pool, "x array<double>, label int").collect()
    rows.sort()  # the same network however the table was read
    labels = np.array([r.label == 1 for r in rows], float)
    return fit(np.array([r.x for r in rows]), labels) if len(set(labels)) == 2 else None


def score_quality(docs: DataFrame, vectors: np.ndarray, network: Network | None, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with ``score_col``, the probability that a text is good; it replaces
    a column of that name. Texts without words score 0, and all others 1 without a network."""
    docs = docs.drop(score_col)
    at = docs.columns.index(text_col)

    def score(batches):
        for batch in batches:
            x = pooled(batch.column(at), vectors)
            found = np.ones(len(x)) if network is None else network.chances(x)
            found[~x.any(axis=1)] = 0
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], names=[*batch.schema.names, score_col])

    schema = ", ".join(f"`{n}` {column_type(docs, n)}" for n in docs.columns)
    return docs.mapInArrow(score, f"{schema}, `{score_col}` double")


def labelled(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> DataFrame:
    """(text, quality) of at most ``most`` documents that may be learned from, chosen
    by a hash of their ids; the documents in :func:`held_out` are for testing."""
    chosen = labels.select("doc_id", "quality").dropna().where(~held_out("doc_id")).orderBy(F.xxhash64("doc_id"), "quality").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality")


def held_out(id_col: str):
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from a score of 0.3) of every
    document. Word vectors come from all texts, labels from those not held out."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    vectors = word_vectors(docs)
    network = learn_quality(labelled(docs, table(spark, sf_dir, "labels")), vectors)
    return score_quality(docs, vectors, network).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
