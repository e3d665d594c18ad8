"""Jobs against independent SQL restatements of their rules, run by DuckDB."""

import pytest

from lablake.plans import curation, service
from tests.oracle import assert_same

CASES = {
    "curate_patients": (curation.curate_patients, curation.CURATE_PATIENTS_SQL),
    "curate_exams": (curation.curate_exams, curation.CURATE_EXAMS_SQL),
    "curate_lake": (curation.curate_lake, curation.CURATE_LAKE_SQL),
    "rejection_reasons": (curation.rejection_reasons, curation.REJECTION_REASONS_SQL),
    "load_quality_by_day": (curation.load_quality_by_day, curation.LOAD_QUALITY_BY_DAY_SQL),
    "service_mart": (service.service_mart, service.SERVICE_MART_SQL),
    "sp_extract": (service.sp_extract, service.SP_EXTRACT_SQL),
    "qualitative_report": (service.qualitative_report, service.QUALITATIVE_REPORT_SQL),
    "qualitative_report_by_state": (
        service.qualitative_report_by_state,
        service.QUALITATIVE_REPORT_BY_STATE_SQL,
    ),
    "mart_partition_counts": (service.mart_partition_counts, service.MART_PARTITION_COUNTS_SQL),
    "exams_per_city": (service.exams_per_city, service.EXAMS_PER_CITY_SQL),
    "service_mart_as_of": (service.service_mart_as_of, service.SERVICE_MART_AS_OF_SQL),
    "join_fanout": (service.join_fanout, service.JOIN_FANOUT_SQL),
    "orphan_exams": (service.orphan_exams, service.ORPHAN_EXAMS_SQL),
    "patients_without_exams": (service.patients_without_exams, service.PATIENTS_WITHOUT_EXAMS_SQL),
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
