"""Physical plans: the shapes the jobs rely on to scale."""

from __future__ import annotations

import pytest

from blotter.plans import jobs

PURE_JOBS = [
    "incident_csv_scan", "ingest_path_difference", "incident_preview", "sort_incidents",
    "dedup_incidents", "dedup_offense_codes", "unmatched_offense_codes", "token_counts",
    "token_frequency_preview", "count_by_date", "count_by_category", "count_by_week",
    "density_grid", "district_daily_counts", "approx_distinct_incidents_by_month",
    "approx_daily_count_quantiles", "extract_scan", "fuzzy_score", "incident_search",
    "fuzzy_search_batch", "preview_search", "date_filtered_extract", "word_vector_scan",
    "concept_vocabulary", "word_anchor_distance", "kmeans_assign", "kmeans_step",
    "weighted_moving_average", "centered_moving_average", "hw_fit", "district_forecast",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PURE_JOBS)
def test_no_row_at_a_time_python(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("name", ["count_by_date", "count_by_category", "token_counts", "density_grid"])
def test_counts_aggregate_before_the_shuffle(spark, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    text = df._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in text
    assert "partial_count" in _plan(df)


def test_search_is_a_per_task_top_k(spark, small_dir):
    assert "TakeOrderedAndProject" in _plan(jobs.incident_search(spark, small_dir))


def test_batch_search_limits_rows_before_the_shuffle(spark, small_dir):
    df = jobs.fuzzy_search_batch(spark, small_dir)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in final


def test_code_join_broadcasts_the_code_list(spark, small_dir):
    plan = _plan(jobs.incident_code_join(spark, small_dir))
    assert "BroadcastHashJoin" in plan
    assert "FullOuter" not in plan


def test_concept_distance_broadcasts_text_table(spark, small_dir):
    assert "BroadcastHashJoin" in _plan(jobs.extract_concept_distance(spark, small_dir))


def test_parsing_reads_only_needed_columns(spark, small_dir):
    plan = _plan(jobs.count_by_date(spark, small_dir))
    assert "ReadSchema: struct<line_no:int,line:string>" in plan
    assert "PushedFilters: [IsNotNull(line_no), Not(EqualTo(line_no,1))]" in plan
