"""Joins of a large table with per-key facts, where one key may hold many rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from castbook.sources.shared import new_output_dir


def lookup_join(big: DataFrame, small: DataFrame, on: list[str] | str, how: str = "left") -> DataFrame:
    """``big`` joined with ``small``, which is written first.

    Its size in bytes is then known, so Spark broadcasts it only if it is small
    enough; otherwise both sides come straight to the join, where adaptive
    execution can split a hot key.
    """
    path = new_output_dir(big.sparkSession, "lookup")
    small.write.parquet(path)
    return big.join(big.sparkSession.read.parquet(path), on, how)
