"""Landed credits as an actor table, a film table and a credit table linked by ids.

An id, once given, never changes: each run loads only what the stored tables lack,
and numbers new actors and films on from the last id. A run adds one part to each
table and then appends its row to ``progress/``, which is the commit; parts of a run
that stopped before are never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castbook.functions import is_int32, parse_int32
from castbook.sources.landed import LINE_KEY, PARSED_CREDITS_SQL, first_landed_credits
from castbook.sources.shared import new_output_dir
from castbook.streaming.store import path_exists

SCHEMAS = {
    "actors": "actor_id long, actor string",
    "films": "film_id long, title string, year int",
    "credits": "file_name string, byte_offset long, actor_id long, film_id long",
}


def stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` as of the last committed run (empty before the first)."""
    if not path_exists(spark, f"{root}/progress"):
        return spark.createDataFrame([], SCHEMAS[name])
    parts = spark.read.schema(f"{SCHEMAS[name]}, part string").parquet(f"{root}/{name}")
    return parts.join(F.broadcast(spark.read.schema("part string").parquet(f"{root}/progress")), "part", "left_semi").drop("part")


def numbered(rows: DataFrame, order: list[Column], first: int, name: str) -> DataFrame:
    """``rows`` with ``name``: ``first``, ``first`` + 1, ... in ``order``, without gaps.

    The rows are sorted over all tasks and numbered from the counts of the tasks
    before theirs, so no task numbers them all; the counts are one small row for each.
    """
    path = new_output_dir(rows.sparkSession, "numbered")
    rows.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()).write.parquet(path)
    rows = rows.sparkSession.read.parquet(path).withColumn("_task", F.shiftright("_at", 33))
    starts, next_id = [], first
    for task in rows.groupBy("_task").agg(F.count("*").alias("n"), F.min("_at").alias("low")).orderBy("_task").collect():
        starts.append((task._task, next_id - task.low))
        next_id += task.n
    starts = rows.sparkSession.createDataFrame(starts, "_task long, _shift long")
    return rows.join(F.broadcast(starts), "_task").withColumn(name, F.col("_at") + F.col("_shift")).drop("_task", "_at", "_shift")


def load_star_tables(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Adds what ``lines`` has beyond the tables at ``root``, and returns the credit table.

    Actors are numbered from 1 by the earliest landing among their credits, then by
    name; films (title and year, null for an invalid one) likewise, then by title and
    year. Each credit line is one row, however often it was delivered.
    """
    year = F.when(is_int32("year_raw"), parse_int32("year_raw")).alias("year")
    actors, films, credits = (stored(spark, root, name) for name in SCHEMAS)
    path = new_output_dir(spark, "new-credits")
    found = first_landed_credits(lines).select(*LINE_KEY, "actor", "title", year, "first_landed_at")
    found.join(credits.select(*LINE_KEY), list(LINE_KEY), "left_anti").write.parquet(path)
    found = spark.read.parquet(path)
    if found.isEmpty():
        return credits
    part, landing = uuid.uuid4().hex, F.min("first_landed_at").alias("landed")

    def add(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{root}/{name}/part={part}")
        return spark.read.parquet(f"{root}/{name}/part={part}")

    def last(table: DataFrame, name: str) -> int:
        return table.agg(F.max(name)).first()[0] or 0

    new = found.groupBy("actor").agg(landing).join(actors, "actor", "left_anti")
    new = numbered(new, [F.col("landed"), F.col("actor")], last(actors, "actor_id") + 1, "actor_id")
    actors = actors.unionByName(add("actors", new.select("actor_id", "actor")))

    known = films.select(F.col("title").alias("t"), F.col("year").alias("y"), "film_id")
    same = (F.col("title") == F.col("t")) & F.col("year").eqNullSafe(F.col("y"))
    new = found.groupBy("title", "year").agg(landing).join(known, same, "left_anti")
    new = numbered(new, [F.col("landed"), F.col("title"), F.col("year").asc_nulls_first()], last(films, "film_id") + 1, "film_id")
    known = known.unionByName(add("films", new.select("film_id", "title", "year")).select(F.col("title").alias("t"), F.col("year").alias("y"), "film_id"))

    add("credits", found.join(actors, "actor").join(known, same).select(*LINE_KEY, "actor_id", "film_id"))
    spark.createDataFrame([(part,)], "part string").coalesce(1).write.mode("append").parquet(f"{root}/progress")
    return stored(spark, root, "credits")


CREDIT_STAR_TABLES_SQL = PARSED_CREDITS_SQL + """,
typed AS (
  SELECT c.*, l.first_landed_at, v.year
  FROM credits c JOIN lines l USING (file_name, byte_offset) LEFT JOIN valid_credits v USING (file_name, byte_offset)
),
actor_ids AS (
  SELECT actor, row_number() OVER (ORDER BY min(first_landed_at), actor) AS actor_id FROM typed GROUP BY actor
),
film_ids AS (
  SELECT title, year, row_number() OVER (ORDER BY min(first_landed_at), title, year NULLS FIRST) AS film_id FROM typed GROUP BY title, year
)
SELECT file_name, byte_offset, actor_id, film_id
FROM typed t JOIN actor_ids USING (actor) JOIN film_ids f ON t.title = f.title AND t.year IS NOT DISTINCT FROM f.year"""
