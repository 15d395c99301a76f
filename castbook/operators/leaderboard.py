"""Ordering per-actor counts into leaderboards.

The leaderboard order is credit count descending, then actor ascending by
UTF-8 bytes (Spark's default string order), with a NULL actor after the
strings of equal count. A full ordering is a range-partitioned sort, so no
single task sorts everything; a top-k keeps k rows per partition and merges
them.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from castbook.functions import utc_day
from castbook.sources.landed import PARSED_CREDITS_SQL
from castbook.sources.saved_counts import SAVED_COUNTS_CTES, SAVED_COUNTS_SQL


def leaderboard_order(count_column: str = "credit_count") -> list[Column]:
    return [F.col(count_column).desc(), F.col("actor").asc_nulls_last()]


def leaderboard(counts: DataFrame, count_column: str = "credit_count", distinct_rows: bool = False) -> DataFrame:
    """(count, actor) in leaderboard order.

    Counts keyed by actor (any grouped count) have one row per actor already.
    ``distinct_rows`` keeps one row per distinct (count, actor) for inputs
    that may repeat a line, such as saved count files read back; it costs a
    shuffle, so it is off otherwise.
    """
    rows = counts.select(count_column, "actor")
    if distinct_rows:
        rows = rows.distinct()
    return rows.orderBy(*leaderboard_order(count_column))


def top_k(counts: DataFrame, k: int = 100, position: str = "position") -> DataFrame:
    """The first k leaderboard rows with their 1-based position.

    Spark plans ``orderBy(...).limit(k)`` as a per-partition top-k followed by
    a merge of k rows per partition; the numbering then runs over at most k rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    first = counts.select("credit_count", "actor").orderBy(*leaderboard_order()).limit(k)
    numbered = first.withColumn(position, F.row_number().over(Window.orderBy(*leaderboard_order())))
    return numbered.select(position, "credit_count", "actor")


def count_ranks(counts: DataFrame, count_column: str = "credit_count", rank: str = "rank") -> DataFrame:
    """(count, rank): the dense rank of every distinct count above 0, the highest being 1.

    Counts of distinct
    actors sum to the number of credits N, so there are at most sqrt(2N)
    distinct values (about 775,000 for 3e11 credits): that table is safely
    broadcast to every task, and the ranking window over it is small.
    """
    values = counts.where(F.col(count_column) > 0).select(count_column).distinct()
    return values.withColumn(rank, F.row_number().over(Window.orderBy(F.col(count_column).desc())))


def with_dense_rank(counts: DataFrame) -> DataFrame:
    """Leaderboard rows with ``rank``, the dense rank of the count (highest is 1)."""
    joined = counts.join(F.broadcast(count_ranks(counts)), "credit_count")
    return joined.select("rank", "credit_count", "actor").orderBy(*leaderboard_order())


def counts_before(first_landed: DataFrame, day: datetime.date | None = None) -> DataFrame:
    """(actor, credit_count, previous_count): credits now, and those that landed before ``day``.

    ``first_landed`` has actor and first_landed_at per credit. Without ``day``
    it is the latest UTC day among them. Credits are counted per actor and day
    first, so the latest day comes from the small table.
    """
    per_day = first_landed.groupBy("actor", utc_day("first_landed_at").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    since = F.lit(day) if day else per_day.select(F.max("day")).scalar()
    return per_day.withColumn("before", F.col("day") < since).groupBy("actor").agg(
        F.sum("n").alias("credit_count"), F.sum(F.when(F.col("before"), F.col("n")).otherwise(0)).alias("previous_count"))


def rank_changes(counts: DataFrame) -> DataFrame:
    """Every actor's rank and count now and before; ``counts`` as from :func:`counts_before`.

    An actor without earlier credits has no previous rank.
    """
    now, before = count_ranks(counts), count_ranks(counts, "previous_count", "previous_rank")
    joined = counts.join(F.broadcast(now), "credit_count").join(F.broadcast(before), "previous_count", "left")
    return joined.select("actor", "rank", "credit_count", "previous_rank", "previous_count")


def shard_of(count: Column | str, shards: int) -> Column:
    """|count * 127| mod shards in 64 bits, so equal counts always share a shard."""
    c = F.col(count) if isinstance(count, str) else count
    return F.pmod(F.abs(c.cast("bigint") * F.lit(127)), F.lit(shards)).cast("int")


def top_per_group(counts: DataFrame, group: str, k: int = 10) -> DataFrame:
    """The first k actors of each group in leaderboard order, with ``rank`` 1..k.

    ``row_number() <= k`` over a window keyed by the group is planned with a
    partial per-group limit before the shuffle, so a year that holds a third
    of all rows still sends only k rows per map task.
    """
    w = Window.partitionBy(group).orderBy(*leaderboard_order())
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(group, "rank", "actor", "credit_count")


# Reference SQL (DuckDB) over ``credit_lines``.
ACTOR_LEADERBOARD_SQL = PARSED_CREDITS_SQL + """
SELECT count(*) AS credit_count, actor FROM credits GROUP BY actor ORDER BY credit_count DESC, actor"""

ACTOR_LEADERBOARD_TOP_K_SQL = PARSED_CREDITS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY credit_count DESC, actor) AS INTEGER) AS position, credit_count, actor
FROM (SELECT actor, count(*) AS credit_count FROM credits GROUP BY actor)
ORDER BY position LIMIT 100"""

LEADERBOARD_WITH_RANK_SQL = PARSED_CREDITS_SQL + """
SELECT CAST(dense_rank() OVER (ORDER BY credit_count DESC) AS INTEGER) AS rank, credit_count, actor
FROM (SELECT actor, count(*) AS credit_count FROM credits GROUP BY actor)
ORDER BY credit_count DESC, actor"""

LEADERBOARD_CHANGES_SQL = PARSED_CREDITS_SQL + """,
dated AS (
  SELECT actor, CAST(timezone('UTC', first_landed_at) AS DATE) AS day
  FROM credits JOIN lines USING (file_name, byte_offset)
),
counts AS (
  SELECT actor, count(*) AS credit_count,
         count(*) FILTER (WHERE day < (SELECT max(day) FROM dated)) AS previous_count
  FROM dated GROUP BY actor
)
SELECT actor, CAST(dense_rank() OVER (ORDER BY credit_count DESC) AS INTEGER) AS rank, credit_count,
       CASE WHEN previous_count > 0
            THEN CAST(dense_rank() OVER (ORDER BY previous_count DESC) AS INTEGER) END AS previous_rank,
       previous_count
FROM counts"""

SHARDED_LEADERBOARD_EXPORT_SQL = PARSED_CREDITS_SQL + """
SELECT CAST(abs(credit_count * 127) % 4 AS INTEGER) AS shard, credit_count, actor
FROM (SELECT actor, count(*) AS credit_count FROM credits GROUP BY actor)
ORDER BY shard, credit_count DESC, actor"""

TOP_ACTORS_PER_YEAR_SQL = PARSED_CREDITS_SQL + """
SELECT year, CAST(rank AS INTEGER) AS rank, actor, credit_count FROM (
  SELECT year, actor, credit_count,
         row_number() OVER (PARTITION BY year ORDER BY credit_count DESC, actor) AS rank
  FROM (SELECT year, actor, count(*) AS credit_count FROM valid_credits GROUP BY year, actor))
WHERE rank <= 10"""

SAVED_COUNTS_LEADERBOARD_SQL = SAVED_COUNTS_SQL + """
SELECT CAST(sum(credit_count) AS BIGINT) AS credit_count, actor FROM saved_counts
GROUP BY actor ORDER BY credit_count DESC, actor"""

ARCHIVE_PLUS_CURRENT_LEADERBOARD_SQL = PARSED_CREDITS_SQL + "," + SAVED_COUNTS_CTES + """
SELECT CAST(sum(credit_count) AS BIGINT) AS credit_count, actor FROM (
  SELECT actor, credit_count FROM saved_counts
  UNION ALL SELECT actor, 1 AS credit_count FROM credits)
GROUP BY actor ORDER BY credit_count DESC, actor"""

STREAMING_TOP_ACTORS_SQL = PARSED_CREDITS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY credit_count DESC, actor) AS INTEGER) AS rank, credit_count, actor
FROM (SELECT actor, count(*) AS credit_count FROM credits GROUP BY actor)
ORDER BY rank LIMIT 100"""
