"""Plan checks: no Python in the jobs, pruned scans, and bounded exchanges."""

import pytest

from castbook.plans import jobs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [jobs.parse_credits, jobs.credits_per_actor, jobs.cast_by_title, jobs.display_name_variants,
     jobs.top_actors_per_year, jobs.ingest_quality_by_file, jobs.current_credit_rows, jobs.leaderboard_with_rank],
)
def test_no_python_evaluation(spark, small_tables, job):
    text = plan_text(job(spark, small_tables))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_scan_reads_only_needed_columns(spark, small_tables):
    text = plan_text(jobs.credits_per_actor(spark, small_tables))
    assert "ReadSchema: struct<file_name:string,byte_offset:bigint,value:string>" in text
    assert "landed_at" not in text.split("ReadSchema")[1].split("\n")[0]


def test_counting_is_two_phase(spark, small_tables):
    text = plan_text(jobs.credits_per_actor(spark, small_tables))
    assert "partial_count" in text


def test_top_per_year_limits_before_shuffle(spark, small_tables):
    text = plan_text(jobs.top_actors_per_year(spark, small_tables))
    assert "WindowGroupLimit" in text


def test_reports_shuffle_at_most_twice_per_stage_chain(spark, small_tables):
    text = plan_text(jobs.credits_per_actor(spark, small_tables))
    hash_exchanges = text.count("Exchange hashpartitioning")
    assert hash_exchanges <= 2


def test_monitoring_shuffles_no_line_text(spark, small_tables):
    exchanges = [x for x in plan_text(jobs.ingest_quality_by_file(spark, small_tables)).splitlines() if "Exchange hash" in x]
    assert exchanges and not any("value" in x for x in exchanges)


def test_sketches_need_no_deduplication(spark, small_tables):
    assert "hashpartitioning(file_name" not in plan_text(jobs.approx_distinct_per_year(spark, small_tables))
