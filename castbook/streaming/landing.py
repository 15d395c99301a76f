"""Structured Streaming jobs over landing files.

The source is a folder where landing rows arrive as files (Parquet with the
``credit_lines`` columns). Every job:

- drops rows whose ``(file_name, byte_offset)`` was seen before, with
  ``dropDuplicates`` on the line key. Redeliveries can come weeks later, so
  this state has no watermark; on a cluster run it on the RocksDB state store
  provider so it lives on local disk and in the checkpoint, not in memory;
- parses kept lines exactly as the batch ingest does;
- keeps running aggregates in streaming state, emitted in ``update`` mode
  and appended to a result log by ``foreachBatch`` (see :class:`ResultTable`).
  Updates are running totals, not increments, so a batch replayed after a
  restart appends the same values again and nothing is counted twice. The
  checkpoint folder holds source offsets and state; restarting with the same
  folder resumes where the job stopped.

Cast lists keep one state row per (title, display name) with its count, not
a growing list per title, so the hot title's state is its distinct names and
the lists are expanded only when read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from castbook.functions import display_name, is_int32, parse_int32
from castbook.operators.casts import expand_sorted_names
from castbook.operators.leaderboard import top_k
from castbook.sources.landed import CREDIT_FIELDS, LINE_KEY, credit_fields
from castbook.streaming.store import path_exists

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("byte_offset", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)


def landing_stream(spark: SparkSession, path: str, files_per_batch: int = 1000) -> DataFrame:
    """Landing rows as a stream, oldest files first, ``files_per_batch`` per micro-batch."""
    return (
        spark.readStream.schema(LANDING_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(path)
    )


def new_credit_lines(stream: DataFrame, fields: Sequence[str] = CREDIT_FIELDS, kept: Column | None = None) -> DataFrame:
    """Kept credit lines, each line key once: file_name, byte_offset and ``fields``.

    Only lines for which ``kept`` holds are remembered. A key fixes its line's
    fields, so choosing lines first gives the same ones.
    """
    lines = credit_fields(stream, fields)
    return (lines if kept is None else lines.where(kept)).dropDuplicates(list(LINE_KEY))


class ResultTable:
    """Result rows keyed by ``keys``, kept as a log of updated rows.

    Each micro-batch appends only the rows it updated, tagged with its batch
    id, so a batch costs its own size, not the size of the whole result. The
    current table is the newest row per key (a ``row_number`` window keyed by
    the result keys, planned with a per-key limit before the shuffle).
    Updates carry running totals, so a batch replayed after a restart appends
    the same values again and the newest row per key is unchanged.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys

    def merge(self, updates: DataFrame, batch_id: int) -> None:
        updates.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(
            f"{self.root}/updates"
        )

    def read(self) -> DataFrame | None:
        path = f"{self.root}/updates"
        if not path_exists(self.spark, path):
            return None
        log = self.spark.read.parquet(path)
        newest = Window.partitionBy(*self.keys).orderBy(F.col("_batch").desc())
        latest = log.withColumn("_r", F.row_number().over(newest)).where(F.col("_r") == 1)
        return latest.drop("_r", "_batch")


def _run(query_df: DataFrame, table: ResultTable, checkpoint: str, mode: str = "update") -> DataFrame:
    """Takes in all landed files; returns the result table, empty if none has landed yet."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, batch_id)

    q = (
        query_df.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(each_batch)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    latest = table.read()
    return table.spark.createDataFrame([], query_df.schema) if latest is None else latest


def streaming_actor_counts(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Running credit count per actor; returns the result table after all landed files."""
    counts = new_credit_lines(landing_stream(spark, source), ["actor"]).groupBy("actor").agg(
        F.count(F.lit(1)).alias("credit_count")
    )
    table = ResultTable(spark, f"{root}/result", ["actor"])
    return _run(counts, table, f"{root}/checkpoint")


def streaming_top_actors(spark: SparkSession, source: str, root: str, k: int = 100) -> DataFrame:
    """Running per-actor counts and, after every micro-batch, the current top k.

    Running counts only grow, so an actor outside the previous top k can only
    enter it if this micro-batch updated it: the new top k is the top k of
    the previous top k (with updated actors replaced) and the updated rows.
    Each micro-batch therefore costs its own size plus k, not a pass over all
    actors.
    """
    counts = new_credit_lines(landing_stream(spark, source), ["actor"]).groupBy("actor").agg(
        F.count(F.lit(1)).alias("credit_count")
    )
    table = ResultTable(spark, f"{root}/counts", ["actor"])
    top_log = f"{root}/top"

    def current_top() -> DataFrame | None:
        if not path_exists(spark, top_log):
            return None
        log = spark.read.parquet(top_log)
        newest = log.where(F.col("_batch") == log.select(F.max("_batch")).scalar())
        return newest.dropDuplicates(["rank"]).select("rank", "credit_count", "actor")

    def publish(updates: DataFrame, batch_id: int) -> None:
        table.merge(updates, batch_id)
        previous = current_top()
        candidates = updates.select("actor", "credit_count")
        if previous is not None:
            kept = previous.select("actor", "credit_count").join(candidates.select("actor"), "actor", "left_anti")
            candidates = kept.unionByName(candidates)
        top = top_k(candidates, k, position="rank")
        top.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(top_log)

    q = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    latest = current_top()
    if latest is None:
        return top_k(spark.createDataFrame([], "actor string, credit_count long"), k, position="rank")
    return latest


def streaming_cast_lists(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Running cast lists; state is one count per (title, display name)."""
    lines = new_credit_lines(landing_stream(spark, source), ["actor", "title"])
    named = lines.select("title", display_name("actor").alias("display_name"))
    counts = named.groupBy("title", "display_name").agg(F.count(F.lit(1)).alias("n"))
    table = ResultTable(spark, f"{root}/name-counts", ["title", "display_name"])
    return expand_cast_counts(_run(counts, table, f"{root}/checkpoint"))


def expand_cast_counts(counts: DataFrame) -> DataFrame:
    """(title, display_name, n) rows to (title, actors): sorted names, repeated n times."""
    entry = F.when(F.col("display_name").isNotNull(), F.struct("display_name", "n"))
    grouped = counts.groupBy("title").agg(F.collect_list(entry).alias("_p"))
    return grouped.select("title", expand_sorted_names(F.col("_p")).alias("actors"))


def streaming_credits_per_year(spark: SparkSession, source: str, root: str) -> tuple[DataFrame, DataFrame]:
    """Running credits per valid year, and a quarantine of invalid-year lines.

    Returns (counts per year, quarantined lines). The quarantine is a second
    query on the same source that appends each invalid line once to Parquet.
    """
    valid = new_credit_lines(landing_stream(spark, source), ["year_raw"], is_int32("year_raw"))
    valid = valid.select(parse_int32("year_raw").alias("year"))
    counts = valid.groupBy("year").agg(F.count(F.lit(1)).alias("credit_count"))
    table = ResultTable(spark, f"{root}/result", ["year"])
    per_year = _run(counts, table, f"{root}/checkpoint")

    bad = new_credit_lines(landing_stream(spark, source), kept=~is_int32("year_raw"))
    q = (
        bad.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{root}/quarantine")
        .option("checkpointLocation", f"{root}/quarantine-checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if not path_exists(spark, f"{root}/quarantine"):
        return per_year, spark.createDataFrame([], bad.schema)
    return per_year, spark.read.schema(bad.schema).parquet(f"{root}/quarantine")
