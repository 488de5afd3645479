"""Eight hand-checkable incidents (made up for the test) through the star schema."""

import pytest

from response_mart.operators import star
from response_mart.operators.calendar import build_dim_dates
from response_mart.schemas import SOURCE_COLUMNS
from response_mart.sources.tables import curate_records

# id, incident date (MM/dd/yyyy or None), box, source, level, ZIP, seconds from assignment to scene
GOLDEN = [
    ("1", "01/04/2021", 1, "Phone", "Initial", "10001", 100),
    ("2", "01/04/2021", 1, "EMS", "Initial", "10001", 200),
    ("3", "01/04/2021", 1, "Phone", "Second", "10001", 600),
    ("4", "01/04/2021", 2, "Phone", "Initial", "10001", 60),
    ("5", "01/05/2021", 2, "Phone", "Initial", "10001", None),
    ("6", "01/06/2021", 2, "Phone", "Initial", None, -30),
    ("7", "12/31/2023", 2, "Phone", "Initial", "10001", 50),
    ("8", None, 2, "Phone", "Initial", "10001", 50),
]


def _clock(seconds):
    return f"{10 + seconds // 3600:02d}:{seconds // 60 % 60:02d}:{seconds % 60:02d} AM"


def golden_records(spark):
    rows = []
    for i, day, box, source, level, zipcode, secs in GOLDEN:
        assigned = 60
        rec = dict.fromkeys(SOURCE_COLUMNS)
        rec.update({
            "starfire_incident_id": i,
            "incident_datetime": f"{day} 10:00:00 AM" if day else None,
            "alarm_box_borough": "M", "alarm_box_number": box, "alarm_box_location": "MAIN ST",
            "incident_borough": "M", "zipcode": zipcode, "policeprecinct": 10,
            "citycouncildistrict": 1, "communitydistrict": 101, "communityschooldistrict": 2,
            "congressionaldistrict": 10, "alarm_source_description_tx": source,
            "alarm_level_index_description": level, "highest_alarm_level": "First Alarm",
            "incident_classification": "Medical - X", "incident_classification_group": "Medical",
            "first_assignment_datetime": f"{day or '01/04/2021'} {_clock(assigned)}",
            "first_on_scene_datetime": (f"{day or '01/04/2021'} {_clock(assigned + secs)}"
                                        if secs is not None else None),
            "valid_dispatch_rspns_time_indc": "Y", "valid_incident_rspns_time_indc": "Y",
        })
        rows.append(tuple(rec[c] for c in SOURCE_COLUMNS) + ("2021-02-03",))
    ddl = ", ".join(f"{c} {'int' if c in INTS else 'string'}" for c in SOURCE_COLUMNS)
    df = spark.createDataFrame(rows, ddl + ", landed_on string")
    return curate_records(df.withColumn("landed_on", df.landed_on.cast("date")))


INTS = {"alarm_box_number", "policeprecinct", "citycouncildistrict", "communitydistrict",
        "communityschooldistrict", "congressionaldistrict", "dispatch_response_seconds_qy",
        "incident_response_seconds_qy", "incident_travel_tm_seconds_qy",
        "engines_assigned_quantity", "ladders_assigned_quantity", "other_units_assigned_quantity"}


def test_flagship_credits_every_alarm_variant(spark):
    serving = golden_records(spark)
    out = star.avg_response_time(star.fact_response_times(serving), build_dim_dates(spark),
                                 star.dim_locations(serving), star.dim_alarm_levels(serving))
    got = {(r.day_of_week, r.zipcode, r.alarm_level_index_description): r.avg_response_time_seconds
           for r in out.collect()}
    assert set(got) == {(2, "10001", "Initial"), (2, "10001", "Second"), (3, "10001", "Initial"),
                        (4, "none", "Initial")}
    assert got[(2, "10001", "Initial")] == pytest.approx((2 * 900 + 60) / 7)
    assert got[(2, "10001", "Second")] == pytest.approx(300.0)
    assert got[(3, "10001", "Initial")] is None
    assert got[(4, "none", "Initial")] == pytest.approx(-30.0)
    assert {(r.year_number, r.month_of_year, r.incident_borough, r.police_precinct)
            for r in out.collect()} == {(2021, 1, "M", 10)}


def test_per_incident_variant_counts_each_record_once(spark):
    out = star.avg_response_time_per_incident(golden_records(spark))
    got = {(r.day_of_week, r.zipcode, r.alarm_level_index_description): r.avg_response_time_seconds
           for r in out.collect()}
    assert got[(2, "10001", "Initial")] == pytest.approx(120.0)
    assert got[(2, "10001", "Second")] == pytest.approx(600.0)
    assert got[(3, "10001", "Initial")] is None
    assert got[(4, "none", "Initial")] == pytest.approx(-30.0)


def test_star_join_counts_follow_multiplicities(spark):
    serving = golden_records(spark)
    fact = star.fact_response_times(serving)
    dates, locs, alarms = (build_dim_dates(spark), star.dim_locations(serving),
                           star.dim_alarm_levels(serving))
    flagship = star.avg_response_time(fact, dates, locs, alarms)
    got = {r.stage: r.rows for r in
           star.star_join_row_counts(fact, dates, locs, alarms, flagship).collect()}
    # Six rows reach the calendar; box 1 has three alarm variants, box 2 one.
    assert got == {"facts": 8, "date_join": 6, "location_join": 6, "alarm_join": 3 * 3 + 3,
                   "groups": 4}


def test_six_field_alarm_key_counts_each_record_once(spark):
    from response_mart.operators.star import ALARM_FIELDS
    serving = golden_records(spark)
    six = [src for src, _ in ALARM_FIELDS]
    alarms = star.dim_alarm_levels(serving, six)
    assert alarms.groupBy("alarm_key").count().where("count > 1").count() == 0
    out = star.avg_response_time(star.fact_response_times(serving, six), build_dim_dates(spark),
                                 star.dim_locations(serving), alarms)
    got = {(r.day_of_week, r.zipcode, r.alarm_level_index_description): r.avg_response_time_seconds
           for r in out.collect()}
    assert got[(2, "10001", "Initial")] == pytest.approx(120.0)
    assert got[(2, "10001", "Second")] == pytest.approx(600.0)
