"""Connected components of a graph given as a table of links.

Alternates two steps until only stars are left: every vertex links its larger
neighbours to its smallest one, then its smaller neighbours and itself to its
smallest one. Each component becomes a star around its smallest vertex in a
number of steps that grows with the logarithm of its size, however long its
chains are. Both steps group by one end of the links; each result is written
and read back, so a lost executor costs one step and Spark can split hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castbook.sources.shared import RoundTables


def all_stars(links: DataFrame) -> bool:
    """Whether each vertex with a smaller neighbour has no other one; ``links`` are distinct and a > b."""
    ends = links.select("a", F.lit(1).alias("below")).unionByName(links.select(F.col("b").alias("a"), F.lit(0).alias("below")))
    ends = ends.groupBy("a").agg(F.max("below").alias("below"), F.count("*").alias("n"))
    return ends.agg(F.count_if(F.expr("below = 1 AND n > 1"))).first()[0] == 0


def connected_components(links: DataFrame, label: str = "components") -> DataFrame:
    """(node, component) for every vertex of ``links`` (a, b) that has a link to
    another one; ``component`` is the smallest vertex reachable. Null ends are
    left out."""
    rounds = RoundTables(links.sparkSession, label)
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")
    links = rounds.save(links.distinct())
    while not all_stars(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        least = rounds.save(least, keep=3)  # read back, so that a vertex with many links can be split
        large = rounds.save(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct(), keep=3)
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("m").alias("b")), F.struct("a", F.col("m").alias("b")))).alias("x"))
        links = rounds.save(small.select("x.a", "x.b").where("a <> b").distinct())
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
