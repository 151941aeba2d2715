"""Joins, deduplication, merging and the reference SQL comparisons."""

from __future__ import annotations

import datetime
import os

import pytest

from blotter.operators import codes, dedup
from blotter.plans import jobs
from blotter.plans import reference_sql as ref
from tests.compare import differences

REFERENCE = {
    "incident_ingest": ref.TYPED_INCIDENTS_SQL,
    "incident_line_quarantine": ref.INCIDENT_LINE_QUARANTINE_SQL,
    "incident_preview": ref.INCIDENT_PREVIEW_SQL,
    "dedup_incidents": ref.DEDUP_INCIDENTS_SQL,
    "dedup_offense_codes": ref.DEDUP_OFFENSE_CODES_SQL,
    "token_counts": ref.TOKEN_COUNTS_SQL,
    "token_frequency_preview": ref.TOKEN_FREQUENCY_PREVIEW_SQL,
    "count_by_date": ref.COUNT_BY_DATE_SQL,
    "count_by_category": ref.COUNT_BY_CATEGORY_SQL,
    "count_by_month": ref.COUNT_BY_MONTH_SQL,
    "count_by_weekday": ref.COUNT_BY_WEEKDAY_SQL,
    "count_by_hour": ref.COUNT_BY_HOUR_SQL,
    "count_by_week": ref.COUNT_BY_WEEK_SQL,
    "density_grid": ref.DENSITY_GRID_SQL,
    "density_grid_by_category": ref.DENSITY_GRID_BY_CATEGORY_SQL,
    "weekday_hour_matrix": ref.WEEKDAY_HOUR_MATRIX_SQL,
    "category_month_trend": ref.CATEGORY_MONTH_TREND_SQL,
    "district_daily_counts": ref.DISTRICT_DAILY_COUNTS_SQL,
    "extract_scan": ref.EXTRACT_SCAN_SQL,
    "date_filtered_extract": ref.DATE_FILTERED_EXTRACT_SQL,
    "fuzzy_score": ref.FUZZY_SCORE_SQL,
    "weighted_moving_average": ref.WEIGHTED_MOVING_AVERAGE_SQL,
    "centered_moving_average": ref.CENTERED_MOVING_AVERAGE_SQL,
    "kmeans_assign": ref.KMEANS_ASSIGN_SQL,
    "kmeans_step": ref.KMEANS_STEP_SQL,
    "word_vector_scan": ref.WORD_VECTOR_SCAN_SQL,
    "vocabulary_size": ref.VOCABULARY_SIZE_SQL,
    "word_anchor_distance": ref.WORD_ANCHOR_DISTANCE_SQL,
    "concept_vocabulary": ref.CONCEPT_VOCABULARY_SQL,
    "extract_concept_distance": ref.EXTRACT_CONCEPT_DISTANCE_SQL,
    "concept_filter_export": ref.CONCEPT_FILTER_EXPORT_SQL,
    "incident_merge_upsert": ref.INCIDENT_MERGE_UPSERT_SQL,
    "incident_search": ref.INCIDENT_SEARCH_SQL,
    "export_lateness_report": ref.EXPORT_LATENESS_REPORT_SQL,
    "hw_sse": ref.HW_SSE_SQL,
    "hw_components_additive": ref.HW_COMPONENTS_ADDITIVE_SQL,
    "hw_forecast": ref.HW_FORECAST_SQL,
    "hw_initial_state": ref.HW_INITIAL_STATE_SQL,
    "hw_components_multiplicative": ref.HW_COMPONENTS_MULTIPLICATIVE_SQL,
    "incident_csv_scan": ref.INCIDENT_CSV_SCAN_SQL,
    "incident_code_join": ref.INCIDENT_CODE_JOIN_SQL,
    "unmatched_offense_codes": ref.UNMATCHED_OFFENSE_CODES_SQL,
    "ingest_path_difference": ref.INGEST_PATH_DIFFERENCE_SQL,
    "sort_incidents": ref.SORT_INCIDENTS_SQL,
    "profile_json_export": ref.PROFILE_JSON_EXPORT_SQL,
    "preview_search": ref.PREVIEW_SEARCH_SQL,
    "concept_search": ref.CONCEPT_SEARCH_SQL,
    "offense_pairs": ref.OFFENSE_PAIRS_SQL,
    "near_repeat_report": ref.NEAR_REPEAT_REPORT_SQL,
    "incident_location_repair": ref.INCIDENT_LOCATION_REPAIR_SQL,
    "concept_tags": ref.CONCEPT_TAGS_SQL,
    "unusual_days": ref.UNUSUAL_DAYS_SQL,
}


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_job_matches_reference_sql(spark, small_dir, name):
    only_spark, only_sql = differences(getattr(jobs, name)(spark, small_dir), small_dir, REFERENCE[name])
    assert not only_spark and not only_sql, (only_spark, only_sql)


@pytest.mark.parametrize("name", ["incident_ingest", "token_counts", "kmeans_step", "fuzzy_score", "hw_sse"])
def test_job_matches_reference_sql_medium(spark, medium_dir, name):
    only_spark, only_sql = differences(getattr(jobs, name)(spark, medium_dir), medium_dir, REFERENCE[name])
    assert not only_spark and not only_sql, (only_spark, only_sql)


def test_code_join_keys_compare_as_text(spark):
    incidents = spark.createDataFrame(
        [("I1", "00619", "G", "D", "1", "2"), ("I2", "289", "G", "D", "1", "2"), ("I3", None, "G", "D", "1", "2")],
        "INCIDENT_NUMBER string, OFFENSE_CODE string, OFFENSE_CODE_GROUP string, DISTRICT string, Lat string, Long string",
    )
    code_list = spark.createDataFrame([("619", "A"), ("289", "B")], "code string, name string")
    got = [(r.INCIDENT_NUMBER, r.NAME) for r in codes.incident_code_join(incidents, code_list).collect()]
    assert got == [(None, "A"), ("I1", None), ("I2", "B"), ("I3", None)]
    unmatched = {(r.code, r.side, r.n) for r in codes.unmatched_offense_codes(incidents, code_list).collect()}
    assert unmatched == {("00619", "incidents_only", 1), ("619", "list_only", 1)}


def test_code_join_equals_full_outer_join(spark, small_dir):
    fast = [tuple(r) for r in jobs.incident_code_join(spark, small_dir).collect()]
    scan = jobs.incident_csv_scan(spark, small_dir)
    first = dedup.keep_first(scan, ["INCIDENT_NUMBER"], ["line_id"])
    code_list = dedup.keep_first(jobs.read_table(spark, small_dir, "offense_codes"), ["code"], ["name"])
    outer = first.join(code_list.withColumnRenamed("name", "NAME"), first["OFFENSE_CODE"] == code_list["code"], "full")
    plain = [tuple(r) for r in outer.select(*codes.JOIN_COLUMNS).collect()]
    assert sorted(fast, key=repr) == sorted(plain, key=repr)
    assert [r[0] for r in fast] == sorted((r[0] for r in fast), key=lambda v: (v is not None, v or ""))


def test_merge_is_idempotent_and_latest_wins(spark):
    t = datetime.datetime
    rows = [("I1", 1, 1, t(2020, 1, 1), "a.csv", 2, "old"), ("I1", 1, 9, t(2020, 2, 1), "b.csv", 5, "new"),
            ("I2", 1, 3, t(2020, 1, 1), "a.csv", 3, "only")]
    df = spark.createDataFrame(rows, "id string, offense_code int, line_id bigint, received_at timestamp_ntz, "
                                     "file_name string, line_no int, street string")
    once = dedup.merge_upsert(None, df)
    twice = dedup.merge_upsert(once, df.where("file_name = 'b.csv'"))
    expected = {("I1", "new"), ("I2", "only")}
    assert {(r.id, r.street) for r in once.collect()} == expected
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_dedup_offense_codes_counts(spark):
    df = spark.createDataFrame([("289", "B"), ("289", "A"), ("289", "A"), (" 289", "C")], "code string, name string")
    got = {r.code: (r.name, r.n_rows, r.n_names) for r in dedup.dedup_offense_codes(df).collect()}
    assert got == {"289": ("A", 3, 2), " 289": ("C", 1, 1)}


def test_odd_tables_run(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    for name in ["incident_ingest", "incident_csv_scan", "incident_code_join", "unmatched_offense_codes",
                 "dedup_offense_codes", "count_by_weekday", "fuzzy_search_batch", "word_vector_scan",
                 "extract_concept_distance", "kmeans_step", "hw_sse"]:
        getattr(jobs, name)(spark, odd).collect()
    only_spark, only_sql = differences(jobs.incident_ingest(spark, odd), odd, ref.TYPED_INCIDENTS_SQL)
    assert not only_spark and not only_sql


def test_profile_export_counts(spark, small_dir):
    got = {r.profile: r.n_rows for r in jobs.profile_json_export(spark, small_dir).collect()}
    assert got["count_by_date"] == jobs.count_by_date(spark, small_dir).count()
    assert got["count_by_category"] == jobs.count_by_category(spark, small_dir).count()
    assert set(got) == set(jobs.PROFILES)
