"""Loading the input tables by name from a folder of Parquet files.

Each table is stored as ``<folder>/<name>.parquet``. Only the columns a job
names are read, so the Parquet scan prunes the rest.

A Parquet file is split by row groups, so write large tables with many of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CREDIT_LINES = "credit_lines"
COUNT_LINES = "count_lines"
CREDIT_ROWS = "credit_rows"

CREDIT_LINES_COLUMNS = ("file_name", "byte_offset", "value", "landed_at")
COUNT_LINES_COLUMNS = ("run_name", "byte_offset", "value")
CREDIT_ROWS_COLUMNS = ("row_id", "actor", "title", "year_raw", "loaded_at")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, columns=None) -> DataFrame:
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def credit_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw landed credit lines: file_name, byte_offset, value, landed_at."""
    return read_table(spark, tables_dir, CREDIT_LINES, CREDIT_LINES_COLUMNS)


def count_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines of saved actor-count files: run_name, byte_offset, value."""
    return read_table(spark, tables_dir, COUNT_LINES, COUNT_LINES_COLUMNS)


def credit_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed credit feed with every loaded version of each credit."""
    return read_table(spark, tables_dir, CREDIT_ROWS, CREDIT_ROWS_COLUMNS)
