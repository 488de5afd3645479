import pytest

from response_mart.plans import report_jobs as j
from tests.conftest import data_dir
from tests.oracle import assert_same

CASES = [
    (j.latest_incident_version, j.LATEST_INCIDENT_VERSION_SQL),
    (j.monthly_incident_volume, j.MONTHLY_INCIDENT_VOLUME_SQL),
    (j.response_time_percentiles, j.RESPONSE_TIME_PERCENTILES_SQL),
    (j.dispatch_delay_by_hour, j.DISPATCH_DELAY_BY_HOUR_SQL),
    (j.alarm_escalation_rate, j.ALARM_ESCALATION_RATE_SQL),
    (j.unit_commitment_summary, j.UNIT_COMMITMENT_SUMMARY_SQL),
    (j.valid_response_share, j.VALID_RESPONSE_SHARE_SQL),
    (j.top_alarm_boxes_per_borough, j.TOP_ALARM_BOXES_PER_BOROUGH_SQL),
    (j.response_time_rollup, j.RESPONSE_TIME_ROLLUP_SQL),
    (j.year_over_year_response_change, j.YEAR_OVER_YEAR_RESPONSE_CHANGE_SQL),
    (j.rolling_28_day_response_mean, j.ROLLING_28_DAY_RESPONSE_MEAN_SQL),
    (j.response_time_histogram, j.RESPONSE_TIME_HISTOGRAM_SQL),
    (j.late_landing_report, j.LATE_LANDING_REPORT_SQL),
    (j.response_outliers, j.RESPONSE_OUTLIERS_SQL),
    (j.classification_pivot_by_month, j.CLASSIFICATION_PIVOT_BY_MONTH_SQL),
    (j.busiest_day_per_zip, j.BUSIEST_DAY_PER_ZIP_SQL),
    (j.alarm_source_mix, j.ALARM_SOURCE_MIX_SQL),
    (j.concurrent_open_incidents, j.CONCURRENT_OPEN_INCIDENTS_SQL),
    (j.hourly_unit_load, j.HOURLY_UNIT_LOAD_SQL),
    (j.repeat_alarm_episodes, j.REPEAT_ALARM_EPISODES_SQL),
    (j.response_time_by_unit_mix, j.RESPONSE_TIME_BY_UNIT_MIX_SQL),
    (j.close_duration_by_classification, j.CLOSE_DURATION_BY_CLASSIFICATION_SQL),
    (j.dispatch_delay_percentiles, j.DISPATCH_DELAY_PERCENTILES_SQL),
    (j.response_trend_by_zip5, j.RESPONSE_TREND_BY_ZIP5_SQL),
    (j.monthly_figure_restatements, j.MONTHLY_FIGURE_RESTATEMENTS_SQL),
    (j.response_time_by_open_incidents, j.RESPONSE_TIME_BY_OPEN_INCIDENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_report_matches_reference(spark, job, sql, tables):
    root = data_dir(tables)
    assert_same(job(spark, root), sql, root)
