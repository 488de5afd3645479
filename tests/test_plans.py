"""Physical plans: pruned scans, bounded broadcasts, partition pruning, no Python or all-pairs joins."""

from response_mart.operators import star
from response_mart.plans import report_jobs, star_jobs
from tests.conftest import data_dir

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan(spark):
    _, fact, dates, locations, alarms = star_jobs.star_tables(spark, data_dir("sf0.001"))
    plan = plan_of(star.avg_response_time(fact, dates, locations, alarms))
    assert not [k for k in FORBIDDEN if k in plan]
    assert "BroadcastHashJoin" in plan
    # Column pruning: the scans never read columns the flagship does not use.
    for unused in ["incident_classification", "valid_dispatch_rspns_time_indc",
                   "engines_assigned_quantity", "incident_close_datetime"]:
        assert unused not in plan
    # Map-side partial aggregation before every shuffle of facts.
    assert "partial_sum" in plan


def test_reports_have_no_all_pairs_joins(spark):
    root = data_dir("sf0.001")
    for job in [report_jobs.concurrent_open_incidents, report_jobs.repeat_alarm_episodes,
                report_jobs.response_time_percentiles, report_jobs.rolling_28_day_response_mean,
                report_jobs.response_outliers]:
        plan = plan_of(job(spark, root))
        assert not [k for k in FORBIDDEN if k in plan], job.__name__


def test_percentile_reports_read_the_records_once(spark):
    for job in [report_jobs.response_time_percentiles, report_jobs.response_time_by_unit_mix,
                report_jobs.close_duration_by_classification, report_jobs.dispatch_delay_percentiles]:
        assert plan_of(job(spark, data_dir("sf0.001"))).count("FileScan") == 1, job.__name__
