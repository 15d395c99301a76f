"""Command line: run one report from an input location to an output folder.

    python -m castbook credits_per_year   <input> <output> [--format parquet|text]
    python -m castbook cast_by_title      <input> <output> --format text
    python -m castbook actor_leaderboard  <input> <output>

On a cluster, submit this module with ``spark-submit`` the same way; the
session takes its master and settings from the submission.

<input> is a Parquet table of landed lines (file_name, byte_offset, value,
landed_at) or, with --format text, a file or folder of tab-separated credit
lines. The output folder must not exist. Exit status is 0 on success, 1 if
the report failed and 2 for bad arguments.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from castbook.plans.reports import REPORTS, run_report


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="castbook", description="Run a film-credit report.")
    parser.add_argument("report", choices=REPORTS)
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--format", choices=("parquet", "text"), default="parquet")
    args = parser.parse_args(argv)
    own_session = SparkSession.getActiveSession() is None
    spark = (
        SparkSession.builder.appName(f"castbook-{args.report}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    try:
        result = run_report(spark, args.report, args.input, args.output, args.format)
        print(f"{args.report}: {result.count()} rows written to {args.output}")
        return 0
    except Exception as exc:
        print(f"{args.report} failed: {exc}", file=sys.stderr)
        return 1
    finally:
        if own_session:
            spark.stop()


if __name__ == "__main__":
    sys.exit(main())
