import pytest

from response_mart.operators import timeline
from response_mart.plans import timeline_jobs as j
from tests.conftest import data_dir
from tests.oracle import assert_same

CASES = [
    (j.incident_box_location_as_of, j.INCIDENT_BOX_LOCATION_AS_OF_SQL),
    (j.arrival_waiting_curve, j.ARRIVAL_WAITING_CURVE_SQL),
    (j.response_change_causes, j.RESPONSE_CHANGE_CAUSES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_timeline_job_matches_reference(spark, job, sql, tables):
    root = data_dir(tables)
    assert_same(job(spark, root), sql, root)


def test_incidents_that_close_unreached_count_while_they_wait(spark):
    v = spark.sql("""select borough, timestamp_seconds(0) as t_assign, if(reached, timestamp_seconds(s), null) as t_scene, timestamp_seconds(s) as t_close
                     from values ('B', true, 10), ('B', false, 20), ('B', true, 30), ('B', true, 30), ('B', false, -5), (null, true, 1) as t(borough, reached, s)""")
    rows = timeline.arrival_waiting_curve(v).orderBy("seconds").collect()
    assert [(row.seconds, row.at_risk, row.arrived, row.waiting_share) for row in rows] == [(10, 4, 1, 0.75), (30, 2, 2, 0.0)]


def test_a_later_renaming_does_not_change_earlier_incidents(spark):
    history = spark.sql("""select * from values ('B', 1, date'2020-01-03', date'2020-03-03', 'old'), ('B', 1, date'2020-03-03', null, 'new')
                           as t(borough, alarm_box_number, valid_from, valid_to, alarm_box_location)""")
    v = spark.sql("""select id as starfire_incident_id, ' b' as alarm_box_borough, 1 as alarm_box_number, cast(day as timestamp) as t_incident
                     from values ('1', '2020-01-02'), ('2', '2020-01-03'), ('3', '2020-03-02'), ('4', '2020-03-03'), ('5', '2031-01-01'), ('6', null) as t(id, day)""")
    found = {row.starfire_incident_id: row.box_location for row in timeline.box_locations_as_of(v, history).collect()}
    assert found == {"1": None, "2": "old", "3": "old", "4": "new", "5": "new", "6": None}
