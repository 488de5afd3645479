"""Jobs on incidents against the history of their places and times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from response_mart.functions import sql_snippets as q
from response_mart.operators import timeline
from response_mart.operators.quality import alarm_box_history
from response_mart.plans.quality_jobs import ALARM_BOX_HISTORY_SCD2_SQL
from response_mart.plans.report_jobs import records, view
from response_mart.session import stored


def incident_box_location_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Every incident with the location text its alarm box had when it happened."""
    v = view(spark, root)
    return timeline.box_locations_as_of(v, stored(alarm_box_history(records(spark, root)), "box_history"))


def arrival_waiting_curve(spark: SparkSession, root: str) -> DataFrame:
    """How long incidents wait for the first unit, those that closed without one included."""
    return timeline.arrival_waiting_curve(view(spark, root))


def response_change_causes(spark: SparkSession, root: str) -> DataFrame:
    """Each borough's yearly change in mean response, split into slower responses and a shift between places and kinds."""
    return timeline.response_change_causes(view(spark, root))


# Reference SQL (DuckDB).

_VIEW = f"""WITH {q.LATEST_CTE},
v AS (SELECT *, {q.norm('incident_borough')} AS borough, {q.parse_time('incident_datetime')} AS t_incident,
             {q.parse_time('first_assignment_datetime')} AS t_assign, {q.parse_time('first_on_scene_datetime')} AS t_scene,
             {q.parse_time('incident_close_datetime')} AS t_close FROM latest)"""

INCIDENT_BOX_LOCATION_AS_OF_SQL = f"""{_VIEW},
h AS ({ALARM_BOX_HISTORY_SCD2_SQL})
SELECT v.starfire_incident_id, upper(trim(v.alarm_box_borough)) AS borough, v.alarm_box_number,
       h.alarm_box_location AS box_location, h.valid_from
FROM v LEFT JOIN h ON h.borough = upper(trim(v.alarm_box_borough)) AND h.alarm_box_number = v.alarm_box_number
                  AND h.valid_from <= v.t_incident::DATE AND (h.valid_to IS NULL OR v.t_incident::DATE < h.valid_to)"""

ARRIVAL_WAITING_CURVE_SQL = f"""{_VIEW},
w AS (SELECT borough, t_scene IS NOT NULL AS arrived, {q.seconds('t_assign', 'coalesce(t_scene, t_close)')} AS seconds FROM v
      WHERE borough IS NOT NULL),
c AS (SELECT a.borough, a.seconds, (SELECT count(*) FROM w WHERE w.borough = a.borough AND w.seconds >= a.seconds) AS at_risk,
             count(*) AS arrived FROM w a WHERE a.arrived AND a.seconds >= 0 GROUP BY ALL)
SELECT *, product(1 - arrived / at_risk) OVER (PARTITION BY borough ORDER BY seconds) AS waiting_share FROM c"""

RESPONSE_CHANGE_CAUSES_SQL = f"""{_VIEW},
r AS (SELECT borough, year(t_incident) AS y, incident_classification_group AS kind,
             CASE WHEN regexp_full_match(trim(zipcode), '\\d{{5}}(-\\d{{4}})?') THEN substr(trim(zipcode), 1, 5)
                  WHEN regexp_full_match(trim(zipcode), '\\d{{1,4}}') THEN lpad(trim(zipcode), 5, '0') END AS zip5,
             {q.seconds('t_assign', 't_scene')} AS s
      FROM v WHERE borough IS NOT NULL AND t_incident IS NOT NULL AND t_assign IS NOT NULL AND t_scene IS NOT NULL),
b AS (SELECT borough, y, count(*) AS n, avg(s) AS m FROM r GROUP BY ALL),
c AS (SELECT borough, y, kind, zip5, count(*) AS n, avg(s) AS m FROM r GROUP BY ALL),
p AS (SELECT b.borough, b.y, b.m AS avg_seconds, b.m - o.m AS change, b.n AS n1, o.n AS n0
      FROM b JOIN b o ON o.borough = b.borough AND o.y = b.y - 1),
k AS (SELECT DISTINCT p.*, kind, zip5 FROM p JOIN c ON c.borough = p.borough AND c.y IN (p.y, p.y - 1)),
j AS (SELECT k.*, coalesce(a.n, 0) / n1 AS w1, coalesce(e.n, 0) / n0 AS w0, coalesce(a.m, e.m) AS m1, coalesce(e.m, a.m) AS m0
      FROM k LEFT JOIN c a ON a.borough = k.borough AND a.y = k.y AND a.kind IS NOT DISTINCT FROM k.kind AND a.zip5 IS NOT DISTINCT FROM k.zip5
             LEFT JOIN c e ON e.borough = k.borough AND e.y = k.y - 1 AND e.kind IS NOT DISTINCT FROM k.kind AND e.zip5 IS NOT DISTINCT FROM k.zip5)
SELECT borough, y AS year_number, avg_seconds, round(change, 6) AS change_seconds, round(sum((m1 - m0) * (w1 + w0) / 2), 6) AS pace_seconds,
       round(sum((w1 - w0) * (m1 + m0) / 2), 6) AS mix_seconds
FROM j GROUP BY borough, y, avg_seconds, change"""
