"""Removing repeated runs of lines.

A hash rolls over the hashes of neighbouring lines, so each run of a given
number of lines has one wherever it starts, and a repeated passage is found
whatever stands around it. Of lines in repeated runs the earliest copy stays: in
the document with the smallest id, at its earliest place there. Runs are compared
by their bytes: a hash counts only when all runs that have it are one and the
same text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castbook.llm.common import column_type, keep_text_rest, table, utf8
from castbook.sources.shared import RoundTables

MULTIPLIER = 0x9E3779B97F4A7C15


def run_hashes(lines: list[bytes], length: int) -> np.ndarray:
    """The hash of each run of ``length`` lines, by its first line."""
    hashes = np.array([xxhash.xxh3_64_intdigest(x) for x in lines], np.uint64)
    found = np.zeros(len(lines) - length + 1, np.uint64)
    for i in range(length):
        found = found * np.uint64(MULTIPLIER) + hashes[i : i + len(found)]
    return found


def line_runs(docs: DataFrame, length: int) -> DataFrame:
    """(hash, id, text_key, start, stop, again) for each run of ``length`` lines,
    overlapping ones too; ``again``: the document has the same run earlier, and
    the two share no line. ``docs``: id, text, text_key."""

    def split(batches):
        for batch in batches:
            data, bounds = utf8(batch.column(1))
            raw = data.tobytes()
            of, found = [np.zeros(0, np.int64)], [(np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 2, np.zeros(0, bool))]
            for i in range(len(batch)):
                lines = raw[bounds[i] : bounds[i + 1]].split(b"\n")
                if lines[-1] == b"":
                    lines.pop()
                if len(lines) < length:
                    continue
                ends = np.cumsum([len(x) + 1 for x in lines])
                hashes = run_hashes(lines, length)
                _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
                starts = np.concatenate([[0], ends])[: len(hashes)]
                stops = np.minimum(ends[length - 1 :], bounds[i + 1] - bounds[i])
                filled = np.cumsum([0, *(not x.isspace() and x != b"" for x in lines)])
                some = filled[length:] > filled[:-length]
                found.append((hashes[some], starts[some], stops[some], (np.arange(len(hashes)) - first[which] >= length)[some]))
                of.append(np.full(some.sum(), i))
            hashes, starts, stops, again = (np.concatenate(c) for c in zip(*found, strict=True))
            take = pa.array(np.concatenate(of))
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), batch.column(0).take(take), batch.column(2).take(take),
                 pa.array(starts), pa.array(stops), pa.array(again)],
                names=["hash", "id", "text_key", "start", "stop", "again"])

    return docs.mapInArrow(
        split, f"hash long, id {column_type(docs, 'id')}, text_key long, start long, stop long, again boolean")


def shared_hashes(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """Each ``hash`` of ``runs`` that runs of different bytes have."""
    per_doc = runs.groupBy("id", "text_key").agg(F.collect_list(F.struct("hash", "start", "stop")).alias("runs"))
    per_doc = per_doc.withColumnsRenamed({"id": "__id", "text_key": "__key"})
    joined = docs.join(per_doc, docs["id"].eqNullSafe(F.col("__id")) & (docs["text_key"] == F.col("__key")))

    def cut(batches):
        for batch in batches:
            data, bounds = utf8(batch.column(0))
            raw, hashes, texts = data.tobytes(), [], []
            for i, found in enumerate(batch.column(1).to_pylist()):
                text = raw[bounds[i] : bounds[i + 1]]
                for run in found:
                    part = text[run["start"] : run["stop"]]
                    hashes.append(run["hash"])
                    texts.append(part if part.endswith(b"\n") else part + b"\n")
            yield pa.RecordBatch.from_arrays([pa.array(hashes, pa.int64()), pa.array(texts, pa.binary())], names=["hash", "run"])

    texts = joined.select("text", "runs").mapInArrow(cut, "hash long, run binary").distinct()
    return texts.groupBy("hash").count().where("count > 1").select("hash")


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_lines: int = 2, least_bytes: int = 60) -> DataFrame:
    """``docs`` without the runs of ``least_lines`` or more lines that stand
    earlier in the corpus.

    Columns as in :func:`keep_text_rest`. Lines end at a line feed; a last line
    without one equals the same line with one. Runs under ``least_bytes`` stay, unless
    they are a whole document, and so do blank lines by themselves: they are layout,
    not content. Null text stays null, and single lines are never removed by themselves. A null id comes after all others;
    copies that only such documents share, or only rows with one and the same
    id, all stay.
    """
    keyed = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_key"))
    runs = line_runs(keyed, least_lines)
    repeated = runs.groupBy("hash").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first")).where("n > 1")
    found = RoundTables(docs.sparkSession, "line-runs").save(runs.join(repeated.drop("n"), "hash"))
    later = found.where(F.col("again") | F.coalesce(F.col("id") > F.col("first"), F.col("first").isNotNull()))
    later = later.join(shared_hashes(keyed, found), "hash", "left_anti")
    return keep_text_rest(docs, later.select("id", "text_key", "start", "stop"), id_col, text_col, least_bytes)


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """doc_id, text without repeated runs of lines, n_bytes before, n_removed
    and n_spans, for every document."""
    return remove_repeated_lines(table(spark, sf_dir, "documents").select("doc_id", "text"))
