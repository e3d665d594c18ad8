"""Profile and patient jobs against independent SQL restatements, run by DuckDB."""

import pytest

from lablake.plans import cohorts, patients, profiles, studies
from lablake.streaming import notifications
from tests.oracle import assert_same

CASES = {
    "normalize_text": (profiles.result_cleaning, profiles.RESULT_CLEANING_SQL),
    "qualitative_filter": (profiles.result_classes, profiles.RESULT_CLASSES_SQL),
    "result_value_profile": (profiles.result_value_profile, profiles.RESULT_VALUE_PROFILE_SQL),
    "numeric_result_stats": (profiles.numeric_result_stats, profiles.NUMERIC_RESULT_STATS_SQL),
    "out_of_reference_range": (profiles.out_of_reference_range, profiles.OUT_OF_REFERENCE_RANGE_SQL),
    "positivity_by_day": (profiles.positivity_by_day, profiles.POSITIVITY_BY_DAY_SQL),
    "collection_date_quality": (profiles.collection_date_quality, profiles.COLLECTION_DATE_QUALITY_SQL),
    "exams_per_site": (profiles.exams_per_site, profiles.EXAMS_PER_SITE_SQL),
    "load_lag_profile": (profiles.load_lag_profile, profiles.LOAD_LAG_PROFILE_SQL),
    "unit_usage_by_analyte": (profiles.unit_usage_by_analyte, profiles.UNIT_USAGE_BY_ANALYTE_SQL),
    "exams_per_patient_top": (profiles.exams_per_patient_top, profiles.EXAMS_PER_PATIENT_TOP_SQL),
    "analyte_value_counts": (profiles.analyte_value_counts, profiles.ANALYTE_VALUE_COUNTS_SQL),
    "recollection_rate": (profiles.recollection_rate, profiles.RECOLLECTION_RATE_SQL),
    "exam_catalog": (profiles.exam_catalog, profiles.EXAM_CATALOG_SQL),
    "exam_dedup": (profiles.exam_dedup, profiles.EXAM_DEDUP_SQL),
    "qualitative_share_by_analyte": (
        profiles.qualitative_share_by_analyte,
        profiles.QUALITATIVE_SHARE_BY_ANALYTE_SQL,
    ),
    "relabel_masked": (patients.marker_relabelling, patients.RELABEL_MASKED_SQL),
    "positivity_by_age_band": (profiles.positivity_by_age_band, profiles.POSITIVITY_BY_AGE_BAND_SQL),
    "load_delay_by_site": (profiles.load_delay_by_site, profiles.LOAD_DELAY_BY_SITE_SQL),
    "conversions_by_analyte": (profiles.conversions_by_analyte, profiles.CONVERSIONS_BY_ANALYTE_SQL),
    "reference_range_changes": (profiles.reference_range_changes, profiles.REFERENCE_RANGE_CHANGES_SQL),
    "age_from_year": (patients.birth_year_ages, patients.AGE_FROM_YEAR_SQL),
    "patients_per_state": (patients.patients_per_state, patients.PATIENTS_PER_STATE_SQL),
    "masked_share_by_state": (patients.masked_share_by_state, patients.MASKED_SHARE_BY_STATE_SQL),
    "duplicate_patient_rows": (patients.duplicate_patient_rows, patients.DUPLICATE_PATIENT_ROWS_SQL),
    "patient_latest_snapshot": (patients.patient_latest_snapshot, patients.PATIENT_LATEST_SNAPSHOT_SQL),
    "patient_address_history": (patients.patient_address_history, patients.PATIENT_ADDRESS_HISTORY_SQL),
    "patient_exam_timeline": (patients.patient_exam_timeline, patients.PATIENT_EXAM_TIMELINE_SQL),
    "age_distribution": (patients.age_distribution, patients.AGE_DISTRIBUTION_SQL),
    "care_episodes": (cohorts.care_episodes, cohorts.CARE_EPISODES_SQL),
    "epidemic_curve_by_state": (cohorts.epidemic_curve_by_state, cohorts.EPIDEMIC_CURVE_BY_STATE_SQL),
    "marker_course_after_positive": (cohorts.marker_course_after_positive, cohorts.MARKER_COURSE_AFTER_POSITIVE_SQL),
    "release_patients": (cohorts.release_patients, cohorts.RELEASE_PATIENTS_SQL),
    "result_turnaround_outliers": (profiles.result_turnaround_outliers, profiles.RESULT_TURNAROUND_OUTLIERS_SQL),
    "time_to_intensive_care": (studies.time_to_intensive_care, studies.TIME_TO_INTENSIVE_CARE_SQL),
    "lab_control_chart": (studies.lab_control_chart, studies.LAB_CONTROL_CHART_SQL),
    "marker_panel": (studies.marker_panel, studies.MARKER_PANEL_SQL),
    "stream_case_notifications": (notifications.stream_case_notifications, notifications.STREAM_CASE_NOTIFICATIONS_SQL),
    "history_replay_by_day": (patients.history_replay_by_day, patients.HISTORY_REPLAY_BY_DAY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf_small, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, data_root, name):
    odd = f"{data_root}/odd"
    job, sql = CASES[name]
    assert_same(job(spark, odd), odd, sql)
