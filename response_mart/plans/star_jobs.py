"""Jobs of the star schema: dimensions, fact, flagship and their checks.

Each job reads the dispatch records under a folder and returns a DataFrame.
The build jobs store their table as a fully rebuilt table under the session's
shared folder and return what was stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from response_mart.functions import sql_snippets as q
from response_mart.operators import star
from response_mart.operators.calendar import build_dim_dates
from response_mart.operators.checks import key_test_report
from response_mart.session import new_run_dir, prepare, shared_root, stored
from response_mart.sources.tables import curate_records, read_source
from response_mart.sources.warehouse import Warehouse, materialize


def serving_rows(spark: SparkSession, root: str) -> DataFrame:
    """All dispatch records as curated rows, repeats kept."""
    return curate_records(read_source(spark, root, "dispatch_incidents"))


def star_tables(spark: SparkSession, root: str):
    serving = serving_rows(spark, root)
    return (serving, star.fact_response_times(serving), build_dim_dates(spark),
            star.dim_locations(serving), star.dim_alarm_levels(serving))


def stored_star_tables(spark: SparkSession, root: str):
    """Fact, calendar, location and alarm tables, each written once for checks that read them several times."""
    _, fact, dates, locations, alarms = star_tables(spark, root)
    return (stored(fact, "fact_response_times"), dates, stored(locations, "dim_locations"),
            stored(alarms, "dim_alarm_levels"))


def build_dim_locations(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    dim = star.dim_locations(serving_rows(spark, root))
    return materialize(spark, dim, new_run_dir(spark, "star"), "dim_locations")


def build_dim_alarm_levels(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    dim = star.dim_alarm_levels(serving_rows(spark, root))
    return materialize(spark, dim, new_run_dir(spark, "star"), "dim_alarm_levels")


def build_fact_response_times(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    fact = star.fact_response_times(serving_rows(spark, root))
    return materialize(spark, fact, new_run_dir(spark, "star"), "fact_response_times")


def avg_response_time_view(spark: SparkSession, root: str) -> DataFrame:
    """Mean response seconds over star tables built from every record.

    There is one stored aggregate under the shared root. Every refresh builds it anew,
    puts the new rows in the old ones' place and returns them.
    """
    prepare(spark)
    _, fact, dates, locations, alarms = star_tables(spark, root)
    agg = star.avg_response_time(fact, dates, locations, alarms)
    return Warehouse(spark, f"{shared_root(spark)}/response_mart/mart").store_version(agg, "avg_response_time")


def avg_response_time_per_incident(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return star.avg_response_time_per_incident(serving_rows(spark, root))


def star_schema_key_tests(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    fact, dates, locations, alarms = stored_star_tables(spark, root)
    return key_test_report({
        "dim_locations": (locations, "location_key"),
        "dim_alarm_levels": (alarms, "alarm_key"),
        "dim_dates": (dates, "date_day"),
        "fact_response_times": (fact, "fact_response_time_key"),
    })


def star_join_row_counts(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    fact, dates, locations, alarms = stored_star_tables(spark, root)
    flagship = star.avg_response_time(fact, dates, locations, alarms)
    return star.star_join_row_counts(fact, dates, locations, alarms, flagship)


def star_referential_integrity(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    fact, dates, locations, alarms = stored_star_tables(spark, root)
    return star.star_referential_integrity(fact, dates, locations, alarms)


def alarm_box_variant_report(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    serving = serving_rows(spark, root)
    return star.alarm_box_variant_report(serving, star.dim_alarm_levels(serving))


# Reference SQL (DuckDB) for the star jobs, over the source tables as views.

def _key(parts: list[str]) -> str:
    return "md5(concat_ws('-', " + ", ".join(f"coalesce(CAST({p} AS VARCHAR), '')" for p in parts) + "))"


_T = {c: q.parse_time(c) for c in ("incident_datetime", "first_assignment_datetime",
                                   "first_on_scene_datetime")}
_LOC_KEY = _key([s for s, _ in star.LOCATION_FIELDS])
_ALARM_KEY = _key(star.ALARM_KEY_FIELDS)
_FACT_KEY = _key(["starfire_incident_id",
                  f"strftime({_T['incident_datetime']}, '%Y-%m-%d %H:%M:%S') || '+00'"])

STAR_CTES = f"""
fact AS (
  SELECT {_FACT_KEY} AS fact_response_time_key, {_LOC_KEY} AS location_key,
         {_ALARM_KEY} AS alarm_key,
         {_T['incident_datetime']} AS incident_datetime,
         {_T['first_assignment_datetime']} AS first_assignment_datetime,
         {_T['first_on_scene_datetime']} AS first_on_scene_datetime
  FROM dispatch_incidents),
dim_locations AS (
  SELECT DISTINCT {_LOC_KEY} AS location_key,
    coalesce(incident_borough, 'none') AS incident_borough, coalesce(zipcode, 'none') AS zipcode,
    coalesce(policeprecinct, -1) AS police_precinct,
    coalesce(citycouncildistrict, -1) AS city_council_district,
    coalesce(communitydistrict, -1) AS community_district,
    coalesce(communityschooldistrict, -1) AS community_school_district,
    coalesce(congressionaldistrict, -1) AS congressional_district
  FROM dispatch_incidents),
dim_alarm_levels AS (
  SELECT DISTINCT {_ALARM_KEY} AS alarm_key,
    coalesce(alarm_box_borough, 'none') AS alarm_box_borough,
    coalesce(alarm_box_number, -1) AS alarm_box_number,
    coalesce(alarm_box_location, 'none') AS alarm_box_location,
    coalesce(alarm_source_description_tx, 'none') AS alarm_source_description,
    coalesce(alarm_level_index_description, 'none') AS alarm_level_index_description,
    coalesce(highest_alarm_level, 'none') AS highest_alarm_level
  FROM dispatch_incidents),
dim_dates AS (
  SELECT CAST(d AS DATE) AS date_day, CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week,
         CAST(year(d) AS INTEGER) AS year_number, CAST(month(d) AS INTEGER) AS month_of_year
  FROM range(DATE '2005-01-01', DATE '2023-12-31', INTERVAL 1 DAY) t(d))"""

BUILD_DIM_LOCATIONS_SQL = f"WITH {STAR_CTES} SELECT * FROM dim_locations"
BUILD_DIM_ALARM_LEVELS_SQL = f"WITH {STAR_CTES} SELECT * FROM dim_alarm_levels"
BUILD_FACT_RESPONSE_TIMES_SQL = f"WITH {STAR_CTES} SELECT * FROM fact"

AVG_RESPONSE_TIME_VIEW_SQL = f"""WITH {STAR_CTES}
SELECT d.year_number, d.month_of_year, d.day_of_week, l.incident_borough, l.zipcode,
       l.police_precinct, a.alarm_level_index_description,
       avg({q.seconds('f.first_assignment_datetime', 'f.first_on_scene_datetime')})::DOUBLE
         AS avg_response_time_seconds
FROM fact f
JOIN dim_dates d ON CAST(f.incident_datetime AS DATE) = d.date_day
JOIN dim_locations l ON f.location_key = l.location_key
JOIN dim_alarm_levels a ON f.alarm_key = a.alarm_key
GROUP BY ALL"""

AVG_RESPONSE_TIME_PER_INCIDENT_SQL = f"""
SELECT CAST(year(d) AS INTEGER) AS year_number, CAST(month(d) AS INTEGER) AS month_of_year,
       CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week,
       coalesce(incident_borough, 'none') AS incident_borough, coalesce(zipcode, 'none') AS zipcode,
       coalesce(policeprecinct, -1) AS police_precinct,
       coalesce(alarm_level_index_description, 'none') AS alarm_level_index_description,
       avg(secs)::DOUBLE AS avg_response_time_seconds
FROM (SELECT *, CAST({_T['incident_datetime']} AS DATE) AS d,
             {q.seconds(_T['first_assignment_datetime'], _T['first_on_scene_datetime'])} AS secs
      FROM dispatch_incidents)
WHERE d >= DATE '2005-01-01' AND d < DATE '2023-12-31'
GROUP BY ALL"""

STAR_SCHEMA_KEY_TESTS_SQL = f"""WITH {STAR_CTES}
SELECT 'dim_locations' AS model, 'location_key' AS column_name, 'unique' AS test,
       location_key AS value, count(*) AS failures
FROM dim_locations WHERE location_key IS NOT NULL GROUP BY location_key HAVING count(*) > 1
UNION ALL
SELECT 'dim_alarm_levels', 'alarm_key', 'unique', alarm_key, count(*)
FROM dim_alarm_levels WHERE alarm_key IS NOT NULL GROUP BY alarm_key HAVING count(*) > 1
UNION ALL
SELECT 'dim_dates', 'date_day', 'unique', CAST(date_day AS VARCHAR), count(*)
FROM dim_dates GROUP BY date_day HAVING count(*) > 1
UNION ALL
SELECT 'fact_response_times', 'fact_response_time_key', 'unique', fact_response_time_key, count(*)
FROM fact WHERE fact_response_time_key IS NOT NULL GROUP BY fact_response_time_key
HAVING count(*) > 1
UNION ALL
SELECT 'fact_response_times', 'fact_response_time_key', 'not_null', NULL, count(*)
FROM fact WHERE fact_response_time_key IS NULL HAVING count(*) > 0"""

STAR_JOIN_ROW_COUNTS_SQL = f"""WITH {STAR_CTES},
dj AS (SELECT f.* FROM fact f JOIN dim_dates d ON CAST(f.incident_datetime AS DATE) = d.date_day),
lj AS (SELECT dj.* FROM dj JOIN dim_locations l ON dj.location_key = l.location_key),
aj AS (SELECT lj.* FROM lj JOIN dim_alarm_levels a ON lj.alarm_key = a.alarm_key),
g AS (SELECT DISTINCT d.year_number, d.month_of_year, d.day_of_week, l.incident_borough,
             l.zipcode, l.police_precinct, a.alarm_level_index_description
      FROM fact f JOIN dim_dates d ON CAST(f.incident_datetime AS DATE) = d.date_day
      JOIN dim_locations l ON f.location_key = l.location_key
      JOIN dim_alarm_levels a ON f.alarm_key = a.alarm_key)
SELECT 'facts' AS stage, (SELECT count(*) FROM fact) AS rows
UNION ALL SELECT 'date_join', (SELECT count(*) FROM dj)
UNION ALL SELECT 'location_join', (SELECT count(*) FROM lj)
UNION ALL SELECT 'alarm_join', (SELECT count(*) FROM aj)
UNION ALL SELECT 'groups', (SELECT count(*) FROM g)"""

STAR_REFERENTIAL_INTEGRITY_SQL = f"""WITH {STAR_CTES},
fd AS (SELECT CAST(incident_datetime AS DATE) AS k, count(*) AS facts FROM fact GROUP BY 1),
dd AS (SELECT date_day AS k, count(*) AS members FROM dim_dates GROUP BY 1),
fl AS (SELECT location_key AS k, count(*) AS facts FROM fact GROUP BY 1),
dl AS (SELECT location_key AS k, count(*) AS members FROM dim_locations GROUP BY 1),
fa AS (SELECT alarm_key AS k, count(*) AS facts FROM fact GROUP BY 1),
da AS (SELECT alarm_key AS k, count(*) AS members FROM dim_alarm_levels GROUP BY 1)
SELECT 'dim_dates' AS dimension,
  (SELECT coalesce(sum(facts), 0) FROM fd WHERE k IS NULL OR k NOT IN (SELECT k FROM dd))::BIGINT AS orphan_facts,
  (SELECT coalesce(sum(members), 0) FROM dd WHERE k NOT IN (SELECT k FROM fd WHERE k IS NOT NULL))::BIGINT AS unused_members,
  (SELECT count(*) FROM fd WHERE k IS NULL OR k NOT IN (SELECT k FROM dd))::BIGINT AS distinct_orphan_keys
UNION ALL SELECT 'dim_locations',
  (SELECT coalesce(sum(facts), 0) FROM fl WHERE k NOT IN (SELECT k FROM dl))::BIGINT,
  (SELECT coalesce(sum(members), 0) FROM dl WHERE k NOT IN (SELECT k FROM fl))::BIGINT,
  (SELECT count(*) FROM fl WHERE k NOT IN (SELECT k FROM dl))::BIGINT
UNION ALL SELECT 'dim_alarm_levels',
  (SELECT coalesce(sum(facts), 0) FROM fa WHERE k NOT IN (SELECT k FROM da))::BIGINT,
  (SELECT coalesce(sum(members), 0) FROM da WHERE k NOT IN (SELECT k FROM fa))::BIGINT,
  (SELECT count(*) FROM fa WHERE k NOT IN (SELECT k FROM da))::BIGINT"""

ALARM_BOX_VARIANT_REPORT_SQL = f"""WITH {STAR_CTES},
v AS (SELECT alarm_key, count(*) AS variants FROM dim_alarm_levels GROUP BY 1 HAVING count(*) > 1),
f AS (SELECT {_ALARM_KEY} AS alarm_key, count(*) AS fact_rows,
             min((alarm_box_borough, alarm_box_number, alarm_box_location)) AS raw
      FROM dispatch_incidents GROUP BY 1)
SELECT v.alarm_key, f.raw[1] AS alarm_box_borough, f.raw[2] AS alarm_box_number,
       f.raw[3] AS alarm_box_location, v.variants::BIGINT AS variants,
       f.fact_rows::BIGINT AS fact_rows, (f.fact_rows * v.variants)::BIGINT AS joined_rows,
       (f.fact_rows * v.variants - f.fact_rows)::BIGINT AS extra_rows
FROM v JOIN f USING (alarm_key)"""
