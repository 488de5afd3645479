import pytest

from response_mart.operators.quality import duplicate_incident_report
from response_mart.plans import quality_jobs as j
from response_mart.sources.tables import read_source
from tests.conftest import data_dir
from tests.oracle import assert_same

CASES = [
    (j.quarantine_invalid_records, j.QUARANTINE_INVALID_RECORDS_SQL),
    (j.duplicate_incident_report, j.DUPLICATE_INCIDENT_REPORT_SQL),
    (j.reported_duration_mismatch, j.REPORTED_DURATION_MISMATCH_SQL),
    (j.lifecycle_order_violations, j.LIFECYCLE_ORDER_VIOLATIONS_SQL),
    (j.column_profile, j.COLUMN_PROFILE_SQL),
    (j.geography_code_conflicts, j.GEOGRAPHY_CODE_CONFLICTS_SQL),
    (j.normalized_location_dimension, j.NORMALIZED_LOCATION_DIMENSION_SQL),
    (j.alarm_box_history_scd2, j.ALARM_BOX_HISTORY_SCD2_SQL),
    (j.apply_change_feed, j.APPLY_CHANGE_FEED_SQL),
    (j.incident_revision_log, j.INCIDENT_REVISION_LOG_SQL),
    (j.incident_state_as_of, j.INCIDENT_STATE_AS_OF_SQL),
    (j.csv_landing_audit, j.CSV_LANDING_AUDIT_SQL),
    (j.manifest_reconciliation, j.MANIFEST_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_quality_job_matches_reference(spark, job, sql, tables):
    root = data_dir(tables)
    assert_same(job(spark, root), sql, root)


def test_versions_are_compared_without_keeping_their_records(spark, capsys):
    records = read_source(spark, data_dir("sf0.001"), "dispatch_incidents")
    # Made-up deliveries: a missing and an empty ZIP, and text that moves to the next field, are versions of their own.
    one = records.limit(1).drop("starfire_incident_id", "zipcode", "alarm_box_location")
    values = spark.createDataFrame([("a", None, "x"), ("a", "", "x"), ("a", "", "x"), ("a", "x", ""), ("b", "", "")],
                                   "starfire_incident_id string, zipcode string, alarm_box_location string")
    found = duplicate_incident_report(one.crossJoin(values).select(*records.columns)).collect()
    assert [(row.starfire_incident_id, row["rows"], row.versions) for row in found] == [("a", 4, 3)]
    duplicate_incident_report(records).explain()
    grouped = [line for line in capsys.readouterr().out.splitlines() if "HashAggregate" in line]
    assert grouped and not any("alarm_box_number" in line for line in grouped)


def test_distinct_values_are_read_column_by_column(spark, capsys):
    j.column_profile(spark, data_dir("sf0.001")).explain()
    assert "ReadSchema: struct<zipcode:string>" in capsys.readouterr().out
