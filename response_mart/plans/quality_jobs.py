"""Data-quality, change-feed, sketch and graph jobs over the dispatch tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from response_mart.functions import sql_snippets as q
from response_mart.functions.text import norm_upper
from response_mart.operators import changes as ch
from response_mart.operators import graph
from response_mart.operators import landing_audit as la
from response_mart.operators import quality
from response_mart.operators import sketches as sk
from response_mart.operators.incidents import incident_view
from response_mart.operators.versions import latest_versions
from response_mart.schemas import SOURCE_COLUMNS
from response_mart.session import new_run_dir, prepare
from response_mart.sources.tables import curate_records, read_source
from response_mart.sources.warehouse import Warehouse

# The instant at which incident_state_as_of reconstructs the records.
STATE_INSTANT = "2020-01-01 00:00:00"
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20240601


def _records(spark, root):
    prepare(spark)
    return read_source(spark, root, "dispatch_incidents")


def quarantine_invalid_records(spark: SparkSession, root: str) -> DataFrame:
    """Routes records with unparseable times to a quarantine table, the rest to curation.

    Both tables are written; the quarantine table is returned.
    """
    valid, bad = quality.split_valid(_records(spark, root))
    wh = Warehouse(spark, new_run_dir(spark, "quarantine"))
    wh.replace(curate_records(valid), "curated_valid")
    return wh.replace(bad.select("starfire_incident_id", "landed_on", "reasons"), "quarantine")


def duplicate_incident_report(spark, root):
    return quality.duplicate_incident_report(_records(spark, root))


def reported_duration_mismatch(spark, root):
    return quality.reported_duration_mismatch(_records(spark, root))


def lifecycle_order_violations(spark, root):
    return quality.lifecycle_order_violations(_records(spark, root))


def column_profile(spark, root):
    return quality.column_profile(_records(spark, root))


def geography_code_conflicts(spark, root):
    return quality.geography_code_conflicts(_records(spark, root))


def normalized_location_dimension(spark, root):
    return quality.normalized_location_dimension(_records(spark, root))


def alarm_box_history_scd2(spark, root):
    return quality.alarm_box_history(_records(spark, root))


INCIDENT_STATE = "incident_state"


def merge_feed(wh: Warehouse, changes: DataFrame) -> DataFrame:
    """Merges changes into the stored incidents and returns those that are left; a second run changes nothing."""
    merged = ch.merge_changes(wh.table(INCIDENT_STATE), changes)
    return ch.live_rows(wh.store_version(merged, INCIDENT_STATE))


def apply_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Stores the deduplicated incidents, merges the whole change feed into them, returns the table."""
    base = latest_versions(_records(spark, root))
    wh = Warehouse(spark, new_run_dir(spark, "incidents"))
    wh.store_version(ch.initial_state(base), INCIDENT_STATE)
    return merge_feed(wh, read_source(spark, root, "dispatch_changes"))


def incident_revision_log(spark, root):
    """Every field that a later batch or change altered in an incident."""
    return ch.revision_log(_records(spark, root), read_source(spark, root, "dispatch_changes"))


def incident_state_as_of(spark, root):
    base = latest_versions(_records(spark, root))
    return ch.state_as_of(base, read_source(spark, root, "dispatch_changes"), STATE_INSTANT)


def approx_response_percentiles(spark, root):
    v = incident_view(latest_versions(_records(spark, root)))
    rows = v.where(F.col("t_incident").isNotNull() & F.col("response_seconds").isNotNull())
    return sk.approx_percentiles(rows, ["borough", "year_number"], "response_seconds",
                                 {"p50": 0.5, "p90": 0.9})


def approx_distinct_incidents_per_month(spark, root):
    r = _records(spark, root)
    return sk.approx_distinct(
        r, [F.trunc("landed_on", "month").alias("landed_month"),
            norm_upper("incident_borough").alias("borough")], "starfire_incident_id")


def approx_heavy_hitter_boxes(spark, root):
    r = _records(spark, root)
    return sk.heavy_hitters(r, [norm_upper("alarm_box_borough").alias("borough"),
                                "alarm_box_number"], 0.01)


def stratified_incident_sample(spark, root):
    """A 1% sample of incidents; each is kept independently, by a seeded hash of its id."""
    latest = latest_versions(_records(spark, root))
    rows = latest.select("starfire_incident_id", norm_upper("incident_borough").alias("borough"),
                         "landed_on")
    return sk.bernoulli_sample(rows, "starfire_incident_id", SAMPLE_FRACTION, SAMPLE_SEED)


def zip_connected_components(spark, root):
    r = _records(spark, root)
    z = F.trim("zipcode")
    rows = r.where(z.isNotNull() & (z != "")).select(
        z.alias("zip"), norm_upper("alarm_box_borough").alias("b"), "alarm_box_number")
    links = (rows.where(F.col("b").isNotNull() & F.col("alarm_box_number").isNotNull())
                 .select(F.struct("b", "alarm_box_number").alias("box"), "zip"))
    return graph.connected_components(rows.select("zip"), links, "zip", "box")


def csv_landing_audit(spark, root):
    prepare(spark)
    return la.csv_landing_audit(read_source(spark, root, "dispatch_csv_lines"))


def manifest_reconciliation(spark, root):
    prepare(spark)
    return la.manifest_reconciliation(read_source(spark, root, "landing_manifest"),
                                      read_source(spark, root, "dispatch_csv_lines"))


# Reference SQL (DuckDB).

_TIMES = ["incident_datetime", "first_assignment_datetime", "first_activation_datetime",
          "first_on_scene_datetime", "incident_close_datetime"]
_T = {c: q.parse_time(c) for c in _TIMES}

QUARANTINE_INVALID_RECORDS_SQL = "SELECT * FROM (SELECT starfire_incident_id, landed_on, " + \
    "list_sort(list_filter([" + ", ".join(
        f"CASE WHEN {c} IS NOT NULL AND {_T[c]} IS NULL THEN '{r}' END"
        for c, r in quality.TIME_REASONS) + "], lambda x: x IS NOT NULL)) AS reasons " + \
    "FROM dispatch_incidents) WHERE len(reasons) > 0"

DUPLICATE_INCIDENT_REPORT_SQL = """
SELECT starfire_incident_id, count(*) AS rows, count(DISTINCT landed_on) AS batches,
       count(DISTINCT (""" + ", ".join(q.SOURCE_COLUMNS) + """)) AS versions,
       min(landed_on) AS first_landed_on, max(landed_on) AS last_landed_on
FROM dispatch_incidents GROUP BY starfire_incident_id HAVING count(*) > 1"""

REPORTED_DURATION_MISMATCH_SQL = f"""
WITH m AS (
  SELECT starfire_incident_id, landed_on, 'dispatch' AS metric,
         dispatch_response_seconds_qy AS reported,
         {q.seconds(_T['incident_datetime'], _T['first_assignment_datetime'])} AS computed
  FROM dispatch_incidents
  UNION ALL
  SELECT starfire_incident_id, landed_on, 'response', incident_response_seconds_qy,
         {q.seconds(_T['incident_datetime'], _T['first_on_scene_datetime'])}
  FROM dispatch_incidents
  UNION ALL
  SELECT starfire_incident_id, landed_on, 'travel', incident_travel_tm_seconds_qy,
         {q.seconds(_T['first_activation_datetime'], _T['first_on_scene_datetime'])}
  FROM dispatch_incidents)
SELECT *, (reported - computed)::BIGINT AS difference FROM m
WHERE reported IS NOT NULL AND computed IS NOT NULL AND reported <> computed"""

LIFECYCLE_ORDER_VIOLATIONS_SQL = f"""
WITH c AS (
  SELECT starfire_incident_id, landed_on, 'assignment_before_incident' AS violation,
         {q.seconds(_T['incident_datetime'], _T['first_assignment_datetime'])} AS seconds
  FROM dispatch_incidents
  UNION ALL
  SELECT starfire_incident_id, landed_on, 'activation_before_assignment',
         {q.seconds(_T['first_assignment_datetime'], _T['first_activation_datetime'])}
  FROM dispatch_incidents
  UNION ALL
  SELECT starfire_incident_id, landed_on, 'on_scene_before_assignment',
         {q.seconds(_T['first_assignment_datetime'], _T['first_on_scene_datetime'])}
  FROM dispatch_incidents
  UNION ALL
  SELECT starfire_incident_id, landed_on, 'close_before_incident',
         {q.seconds(_T['incident_datetime'], _T['incident_close_datetime'])}
  FROM dispatch_incidents)
SELECT * FROM c WHERE seconds < 0"""

_INT_COLS = {"alarm_box_number", "policeprecinct", "citycouncildistrict", "communitydistrict",
             "communityschooldistrict", "congressionaldistrict", "dispatch_response_seconds_qy",
             "incident_response_seconds_qy", "incident_travel_tm_seconds_qy",
             "engines_assigned_quantity", "ladders_assigned_quantity",
             "other_units_assigned_quantity"}


def _profile_part(c: str) -> str:
    text = f"strftime({c}, '%Y-%m-%d')" if c == "landed_on" else f"CAST({c} AS VARCHAR)"
    lo = f"strftime(min({c}), '%Y-%m-%d')" if c == "landed_on" else f"CAST(min({c}) AS VARCHAR)"
    hi = f"strftime(max({c}), '%Y-%m-%d')" if c == "landed_on" else f"CAST(max({c}) AS VARCHAR)"
    return (f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, "
            f"count(DISTINCT {text}) AS distinct_values, {lo} AS min_value, {hi} AS max_value "
            f"FROM dispatch_incidents")


COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(_profile_part(c) for c in q.SOURCE_COLUMNS + ["landed_on"])

GEOGRAPHY_CODE_CONFLICTS_SQL = """
WITH r AS (SELECT trim(zipcode) AS zip, upper(trim(incident_borough)) AS borough
           FROM dispatch_incidents
           WHERE zipcode IS NOT NULL AND trim(zipcode) <> '' AND incident_borough IS NOT NULL),
c AS (SELECT zip, borough, count(*) AS n FROM r GROUP BY ALL),
t AS (SELECT zip, borough, row_number() OVER (PARTITION BY zip ORDER BY n DESC, borough) AS rk,
             sum(n) OVER (PARTITION BY zip) AS total, n FROM c)
SELECT zip, (SELECT list_sort(list(c.borough)) FROM c WHERE c.zip = t.zip) AS boroughs,
       total::BIGINT AS rows, borough AS top_borough, (n / total)::DOUBLE AS top_share
FROM t WHERE rk = 1 AND (SELECT count(*) FROM c WHERE c.zip = t.zip) >= 2"""

_ZIP5 = ("CASE WHEN regexp_full_match(trim(zipcode), '\\d{5}(-\\d{4})?') THEN substr(trim(zipcode), 1, 5) "
         "WHEN regexp_full_match(trim(zipcode), '\\d{1,4}') THEN lpad(trim(zipcode), 5, '0') END")

NORMALIZED_LOCATION_DIMENSION_SQL = f"""
WITH r AS (SELECT upper(trim(incident_borough)) AS borough, {_ZIP5} AS zip5,
                  policeprecinct AS police_precinct, citycouncildistrict AS city_council_district,
                  communitydistrict AS community_district,
                  communityschooldistrict AS community_school_district,
                  congressionaldistrict AS congressional_district FROM dispatch_incidents),
k AS (SELECT md5(concat_ws('-', coalesce(borough, ''), coalesce(zip5, ''),
        coalesce(CAST(police_precinct AS VARCHAR), ''), coalesce(CAST(city_council_district AS VARCHAR), ''),
        coalesce(CAST(community_district AS VARCHAR), ''),
        coalesce(CAST(community_school_district AS VARCHAR), ''),
        coalesce(CAST(congressional_district AS VARCHAR), ''))) AS location_key, * FROM r)
SELECT location_key, borough, zip5, police_precinct, city_council_district, community_district,
       community_school_district, congressional_district, count(*) OVER (PARTITION BY location_key)
       AS rows
FROM (SELECT *, row_number() OVER (PARTITION BY location_key ORDER BY borough NULLS FIRST,
        zip5 NULLS FIRST, police_precinct NULLS FIRST, city_council_district NULLS FIRST,
        community_district NULLS FIRST, community_school_district NULLS FIRST,
        congressional_district NULLS FIRST) AS rn FROM k)
QUALIFY rn = 1"""

ALARM_BOX_HISTORY_SCD2_SQL = """
WITH r AS (SELECT upper(trim(alarm_box_borough)) AS borough, alarm_box_number, alarm_box_location,
                  landed_on FROM dispatch_incidents
           WHERE alarm_box_borough IS NOT NULL AND alarm_box_number IS NOT NULL
             AND alarm_box_location IS NOT NULL),
c AS (SELECT borough, alarm_box_number, landed_on, alarm_box_location, count(*) AS n FROM r GROUP BY ALL),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY borough, alarm_box_number, landed_on
                     ORDER BY n DESC, alarm_box_location) AS rk FROM c) WHERE rk = 1),
v AS (SELECT *, lag(alarm_box_location) OVER (PARTITION BY borough, alarm_box_number
                                              ORDER BY landed_on) AS prev FROM b),
s AS (SELECT * FROM v WHERE prev IS NULL OR prev <> alarm_box_location)
SELECT borough, alarm_box_number, landed_on AS valid_from,
       lead(landed_on) OVER (PARTITION BY borough, alarm_box_number ORDER BY landed_on) AS valid_to,
       lead(landed_on) OVER (PARTITION BY borough, alarm_box_number ORDER BY landed_on) IS NULL
         AS is_current,
       alarm_box_location
FROM s"""

_SRC = ", ".join(q.SOURCE_COLUMNS)
_CHANGE_MERGE = f"""{q.LATEST_CTE},
c AS (SELECT DISTINCT * FROM dispatch_changes {{where}}),
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY starfire_incident_id
                     ORDER BY change_id DESC) AS rk FROM c) WHERE rk = 1)
SELECT {_SRC}, NULL::BIGINT AS last_change_id FROM latest
WHERE starfire_incident_id NOT IN (SELECT starfire_incident_id FROM d)
UNION ALL
SELECT {_SRC}, change_id AS last_change_id FROM d WHERE change_type <> 'delete'"""

APPLY_CHANGE_FEED_SQL = "WITH " + _CHANGE_MERGE.format(where="")
INCIDENT_STATE_AS_OF_SQL = "WITH " + _CHANGE_MERGE.format(
    where=f"WHERE changed_at <= TIMESTAMPTZ '{STATE_INSTANT}+00'")

CSV_LANDING_AUDIT_SQL = """
WITH l AS (SELECT file_name, landed_on, regexp_replace(line, '\\r$', '') AS t FROM dispatch_csv_lines),
c AS (SELECT *, t = '' AS blank,
             t <> '' AND coalesce(upper(trim(regexp_replace(split_part(t, ',', 1), '^\\s*"(.*)"\\s*$', '\\1'))) = 'STARFIRE_INCIDENT_ID', false) AS header,
             len(string_split(regexp_replace(t, '"(?:[^"]|"")*"', 'q', 'g'), ',')) AS fields
      FROM l)
SELECT file_name, min(landed_on) AS landed_on, count(*) AS lines,
       count(*) FILTER (WHERE blank) AS blank_lines, count(*) FILTER (WHERE header) AS header_lines,
       count(*) FILTER (WHERE NOT blank AND NOT header) AS data_lines,
       count(*) FILTER (WHERE NOT blank AND NOT header AND fields < 29) AS short_lines,
       count(*) FILTER (WHERE NOT blank AND NOT header AND fields > 29) AS long_lines
FROM c GROUP BY file_name"""

MANIFEST_RECONCILIATION_SQL = """
WITH l AS (SELECT file_name, line, regexp_replace(line, '\\r$', '') AS t FROM dispatch_csv_lines),
c AS (SELECT file_name,
             count(*) FILTER (WHERE t <> '' AND NOT coalesce(upper(trim(regexp_replace(split_part(t, ',', 1), '^\\s*"(.*)"\\s*$', '\\1'))) = 'STARFIRE_INCIDENT_ID', false))::BIGINT AS counted_rows,
             sum(octet_length(encode(line)) + 1)::BIGINT AS counted_bytes
      FROM l GROUP BY file_name),
m AS (SELECT DISTINCT file_name, declared_rows, file_bytes FROM landing_manifest)
SELECT coalesce(m.file_name, c.file_name) AS file_name, m.declared_rows, c.counted_rows,
       m.file_bytes, c.counted_bytes,
       CASE WHEN c.counted_rows IS NULL THEN 'missing_file'
            WHEN m.declared_rows IS NULL THEN 'unlisted_file'
            WHEN m.declared_rows <> c.counted_rows THEN 'count_mismatch'
            WHEN m.file_bytes <> c.counted_bytes THEN 'bytes_mismatch' ELSE 'match' END AS status
FROM m FULL JOIN c ON m.file_name = c.file_name"""

_REVISED = [c for c in SOURCE_COLUMNS if c != "starfire_incident_id"]
INCIDENT_REVISION_LOG_SQL = f"""
WITH landed AS (SELECT *, row_number() OVER (PARTITION BY starfire_incident_id, landed_on ORDER BY {q.TIE_ORDER}) AS place
                FROM dispatch_incidents),
versions AS (
  SELECT 'batch' AS source, landed_on, NULL::BIGINT AS change_id, false AS deleted, {", ".join(SOURCE_COLUMNS)}
  FROM landed WHERE place = 1
  UNION ALL SELECT DISTINCT 'change', NULL::DATE, change_id, change_type = 'delete', {", ".join(SOURCE_COLUMNS)}
  FROM dispatch_changes),
numbered AS (
  SELECT *, row_number() OVER o::INTEGER AS version, lag(deleted) OVER o AS was_deleted,
         {", ".join(f"lag({c}) OVER o AS old_{c}" for c in _REVISED)}
  FROM versions WINDOW o AS (PARTITION BY starfire_incident_id ORDER BY source, landed_on, change_id))
SELECT starfire_incident_id, version, source, 'deleted' AS column_name, NULL::VARCHAR AS old_value, NULL::VARCHAR AS new_value
FROM numbered WHERE deleted
""" + "".join(f"""UNION ALL SELECT starfire_incident_id, version, source, '{c}', old_{c}::VARCHAR, {c}::VARCHAR
FROM numbered WHERE NOT deleted AND NOT was_deleted AND old_{c} IS DISTINCT FROM {c}
""" for c in _REVISED)
