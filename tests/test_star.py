import pytest

from response_mart.plans import star_jobs as j
from tests.conftest import data_dir
from tests.oracle import assert_same

CASES = [
    (j.build_dim_locations, j.BUILD_DIM_LOCATIONS_SQL),
    (j.build_dim_alarm_levels, j.BUILD_DIM_ALARM_LEVELS_SQL),
    (j.build_fact_response_times, j.BUILD_FACT_RESPONSE_TIMES_SQL),
    (j.avg_response_time_view, j.AVG_RESPONSE_TIME_VIEW_SQL),
    (j.avg_response_time_per_incident, j.AVG_RESPONSE_TIME_PER_INCIDENT_SQL),
    (j.star_schema_key_tests, j.STAR_SCHEMA_KEY_TESTS_SQL),
    (j.star_join_row_counts, j.STAR_JOIN_ROW_COUNTS_SQL),
    (j.star_referential_integrity, j.STAR_REFERENTIAL_INTEGRITY_SQL),
    (j.alarm_box_variant_report, j.ALARM_BOX_VARIANT_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_star_job_matches_reference(spark, job, sql, tables):
    root = data_dir(tables)
    assert_same(job(spark, root), sql, root)
