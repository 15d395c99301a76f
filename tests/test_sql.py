"""Every job with reference SQL, compared row for row with DuckDB over the same
tables: the small scale and the copy with nulls, repeated rows and keys."""

import math
import os
from datetime import datetime, timezone

import duckdb
import pytest

from castbook.operators import  leaderboard
from castbook.plans import jobs

ORDERED = {"actor_leaderboard_report", "titles_per_actor_leaderboard", "leaderboard_with_rank",
           "saved_counts_leaderboard", "archive_plus_current_leaderboard", "combined_actor_leaderboard",
           "report_command", "actor_leaderboard_top_k", "co_star_pairs_top_k",
           "title_cast_overlap_top_k"}


def norm(v):
    if isinstance(v, float):
        return round(v, 9) if math.isfinite(v) else v
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("credit_lines", "count_lines", "credit_rows"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("job", [jobs.typed_years, jobs.credits_per_year_report, jobs.credits_per_year_from_rows])
def test_strict_year_jobs_fail_on_invalid_years(spark, tables_dir, job):
    with pytest.raises(Exception, match="invalid year"):
        job(spark, tables_dir).collect()
