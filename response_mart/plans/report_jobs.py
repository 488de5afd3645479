"""Report jobs over the dispatch records.

Most reports count each incident once, at its latest delivered version; the
rest read every delivered row. Each job takes the folder holding the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from response_mart.functions import sql_snippets as q
from response_mart.operators import episodes as ep
from response_mart.operators import incidents as inc
from response_mart.operators import intervals as iv
from response_mart.operators import trends
from response_mart.operators.versions import latest_versions
from response_mart.session import prepare, stored
from response_mart.sources.tables import read_source


def records(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, "dispatch_incidents")


def latest(spark: SparkSession, root: str) -> DataFrame:
    return latest_versions(records(spark, root))


def view(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return inc.incident_view(latest(spark, root))


def latest_incident_version(spark, root):
    prepare(spark)
    return latest(spark, root)


def monthly_incident_volume(spark, root):
    return inc.monthly_incident_volume(view(spark, root))


def response_time_percentiles(spark, root):
    return inc.response_time_percentiles(view(spark, root))


def dispatch_delay_by_hour(spark, root):
    return inc.dispatch_delay_by_hour(view(spark, root))


def alarm_escalation_rate(spark, root):
    return inc.alarm_escalation_rate(view(spark, root))


def unit_commitment_summary(spark, root):
    return inc.unit_commitment_summary(view(spark, root))


def valid_response_share(spark, root):
    return inc.valid_response_share(view(spark, root))


def top_alarm_boxes_per_borough(spark, root):
    return inc.top_alarm_boxes(view(spark, root), 10)


def response_time_rollup(spark, root):
    return inc.response_time_rollup(view(spark, root))


def year_over_year_response_change(spark, root):
    return inc.year_over_year_response_change(view(spark, root))


def rolling_28_day_response_mean(spark, root):
    return inc.rolling_response_mean(view(spark, root), 28)


def response_time_histogram(spark, root):
    return inc.response_time_histogram(view(spark, root))


def late_landing_report(spark, root):
    prepare(spark)
    return inc.late_landing_report(records(spark, root))


def response_outliers(spark, root):
    return inc.response_outliers(view(spark, root))


def classification_pivot_by_month(spark, root):
    return inc.classification_pivot_by_month(view(spark, root))


def busiest_day_per_zip(spark, root):
    return inc.busiest_day_per_zip(view(spark, root))


def alarm_source_mix(spark, root):
    return inc.alarm_source_mix(view(spark, root))


def response_time_by_unit_mix(spark, root):
    return inc.response_time_by_unit_mix(view(spark, root))


def close_duration_by_classification(spark, root):
    return inc.close_duration_by_classification(view(spark, root))


def dispatch_delay_percentiles(spark, root):
    return inc.dispatch_delay_percentiles(view(spark, root))


def concurrent_open_incidents(spark, root):
    v = view(spark, root)
    open_ = v.where(F.col("t_incident").isNotNull() & F.col("t_close").isNotNull()
                    & (F.col("t_close") > F.col("t_incident")) & F.col("borough").isNotNull())
    return iv.peak_open_per_day(open_, "borough", "t_incident", "t_close")


def hourly_unit_load(spark, root):
    v = view(spark, root)
    units = (F.coalesce("engines_assigned_quantity", F.lit(0))
             + F.coalesce("ladders_assigned_quantity", F.lit(0))
             + F.coalesce("other_units_assigned_quantity", F.lit(0)))
    busy = (v.withColumn("units", units)
             .where(F.col("t_assign").isNotNull() & F.col("t_close").isNotNull()
                    & (F.col("t_close") > F.col("t_assign")) & (F.col("units") != 0)
                    & F.col("borough").isNotNull()))
    return iv.load_per_hour(busy, "borough", "t_assign", "t_close", "units")


def repeat_alarm_episodes(spark, root):
    v = view(spark, root)
    boxes = (v.select(F.upper(F.trim("alarm_box_borough")).alias("borough"), "alarm_box_number",
                      "t_incident")
              .where(F.col("borough").isNotNull() & F.col("alarm_box_number").isNotNull()
                     & F.col("t_incident").isNotNull()))
    out = ep.episodes(boxes, ["borough", "alarm_box_number"], "t_incident", 3600)
    return (out.where(F.col("incidents") >= 2)
               .select("borough", "alarm_box_number", "episode_start", "episode_end",
                       F.col("incidents").cast("long")))


def response_trend_by_zip5(spark, root):
    return trends.response_trend_by_zip5(view(spark, root))


def monthly_figure_restatements(spark, root):
    prepare(spark)
    rows = records(spark, root)
    # One entry per landed batch: a short list.
    days = [r[0].isoformat() for r in rows.select("landed_on").distinct().orderBy("landed_on").collect()]
    return trends.monthly_figure_restatements(rows, days)


def response_time_by_open_incidents(spark, root):
    """Mean response seconds by how many other incidents of the borough were open at assignment."""
    v = stored(view(spark, root).where(F.col("borough").isNotNull())
               .select("borough", "t_incident", "t_assign", "t_close", "response_seconds"), "incident_times")
    is_open = F.coalesce(F.col("t_close") > F.col("t_incident"), F.lit(False))
    itself = is_open & F.col("t_assign").between(F.col("t_incident"), F.col("t_close")) & (F.col("t_assign") < F.col("t_close"))
    measured = v.where(F.col("response_seconds").isNotNull()).select(
        "borough", "t_assign", "response_seconds", itself.cast("int").alias("itself"))
    counted = iv.open_at(measured, v.where(is_open), "borough", "t_assign", "t_incident", "t_close")
    return counted.groupBy("borough", (F.col("open") - F.col("itself")).alias("open_incidents")).agg(
        F.count(F.lit(1)).alias("incidents"), F.avg("response_seconds").alias("avg_response_seconds"))


# Reference SQL (DuckDB) for the report jobs.

_TI = q.parse_time("incident_datetime")
_TA = q.parse_time("first_assignment_datetime")
_TS = q.parse_time("first_on_scene_datetime")
_TC = q.parse_time("incident_close_datetime")

_VIEW = f"""WITH {q.LATEST_CTE},
v AS (SELECT *, {_TI} AS t_incident, {_TA} AS t_assign, {_TS} AS t_scene, {_TC} AS t_close,
             {q.norm('incident_borough')} AS borough,
             {q.seconds(_TA, _TS)} AS response_seconds,
             CAST(year({_TI}) AS INTEGER) AS year_number,
             CAST(month({_TI}) AS INTEGER) AS month_of_year
      FROM latest)"""

LATEST_INCIDENT_VERSION_SQL = f"WITH {q.LATEST_CTE} SELECT * FROM latest"

MONTHLY_INCIDENT_VOLUME_SQL = f"""{_VIEW}
SELECT year_number, month_of_year, borough, incident_classification_group, count(*) AS incidents
FROM v WHERE t_incident IS NOT NULL GROUP BY ALL"""

RESPONSE_TIME_PERCENTILES_SQL = f"""{_VIEW},
r AS (SELECT borough, year_number, response_seconds AS s FROM v
      WHERE t_incident IS NOT NULL AND response_seconds IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY borough, year_number ORDER BY s) AS rk,
                  count(*) OVER (PARTITION BY borough, year_number) AS n FROM r)
SELECT borough, year_number, max(n)::BIGINT AS n,
       min(CASE WHEN rk * 100 >= n * 50 THEN s END)::BIGINT AS p50,
       min(CASE WHEN rk * 100 >= n * 90 THEN s END)::BIGINT AS p90,
       avg(s)::DOUBLE AS mean_seconds
FROM ranked GROUP BY borough, year_number"""

DISPATCH_DELAY_BY_HOUR_SQL = f"""{_VIEW}
SELECT CAST(dayofweek(t_incident) + 1 AS INTEGER) AS day_of_week,
       CAST(hour(t_incident) AS INTEGER) AS hour_of_day, count(*) AS incidents,
       count(t_assign) AS assigned,
       avg({q.seconds('t_incident', 't_assign')})::DOUBLE AS mean_dispatch_seconds
FROM v WHERE t_incident IS NOT NULL GROUP BY ALL"""

ALARM_ESCALATION_RATE_SQL = f"""{_VIEW}
SELECT incident_classification_group, year_number, count(*) AS incidents,
       count(highest_alarm_level) AS rated,
       count(CASE WHEN lower(trim(highest_alarm_level)) <> 'first alarm' THEN 1 END) AS escalated,
       CASE WHEN count(highest_alarm_level) > 0 THEN
         count(CASE WHEN lower(trim(highest_alarm_level)) <> 'first alarm' THEN 1 END)
         / count(highest_alarm_level) END::DOUBLE AS escalation_rate
FROM v WHERE t_incident IS NOT NULL GROUP BY ALL"""

UNIT_COMMITMENT_SUMMARY_SQL = f"""{_VIEW}
SELECT year_number, month_of_year, incident_classification_group, count(*) AS incidents,
       coalesce(sum(engines_assigned_quantity), 0)::BIGINT AS engines,
       coalesce(sum(ladders_assigned_quantity), 0)::BIGINT AS ladders,
       coalesce(sum(other_units_assigned_quantity), 0)::BIGINT AS other_units,
       ((coalesce(sum(engines_assigned_quantity), 0) + coalesce(sum(ladders_assigned_quantity), 0)
         + coalesce(sum(other_units_assigned_quantity), 0)) / count(*))::DOUBLE AS units_per_incident
FROM v WHERE t_incident IS NOT NULL GROUP BY ALL"""

VALID_RESPONSE_SHARE_SQL = f"""{_VIEW}
SELECT borough, year_number, count(*) AS incidents,
  (count(CASE WHEN upper(trim(valid_dispatch_rspns_time_indc)) = 'Y' THEN 1 END) / count(*))::DOUBLE
    AS valid_dispatch_share,
  (count(CASE WHEN upper(trim(valid_incident_rspns_time_indc)) = 'Y' THEN 1 END) / count(*))::DOUBLE
    AS valid_incident_share
FROM v WHERE t_incident IS NOT NULL GROUP BY ALL"""

TOP_ALARM_BOXES_PER_BOROUGH_SQL = f"""{_VIEW},
b AS (SELECT upper(trim(alarm_box_borough)) AS borough, alarm_box_number, count(*) AS incidents
      FROM v WHERE alarm_box_borough IS NOT NULL AND alarm_box_number IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY borough ORDER BY incidents DESC,
                                   alarm_box_number) AS rank FROM b)
SELECT borough, CAST(rank AS INTEGER) AS rank, alarm_box_number, incidents FROM r WHERE rank <= 10"""

RESPONSE_TIME_ROLLUP_SQL = f"""{_VIEW}
SELECT CAST(3 - (grouping(borough) + grouping(zipcode) + grouping(policeprecinct)) AS INTEGER)
         AS level,
       borough, zipcode, policeprecinct AS police_precinct, count(*) AS incidents,
       avg(response_seconds)::DOUBLE AS avg_response_seconds
FROM v GROUP BY ROLLUP (borough, zipcode, policeprecinct)"""

YEAR_OVER_YEAR_RESPONSE_CHANGE_SQL = f"""{_VIEW},
m AS (SELECT borough, year_number, month_of_year, avg(response_seconds)::DOUBLE AS a FROM v
      WHERE t_incident IS NOT NULL AND response_seconds IS NOT NULL AND borough IS NOT NULL
      GROUP BY ALL)
SELECT c.borough, c.year_number, c.month_of_year, c.a AS avg_response_seconds,
       p.a AS prior_year_avg, c.a - p.a AS change_seconds
FROM m c LEFT JOIN m p ON c.borough = p.borough AND c.month_of_year = p.month_of_year
  AND p.year_number = c.year_number - 1"""

ROLLING_28_DAY_RESPONSE_MEAN_SQL = f"""{_VIEW},
r AS (SELECT borough, CAST(t_incident AS DATE) AS day, response_seconds FROM v
      WHERE t_incident IS NOT NULL AND borough IS NOT NULL),
d AS (SELECT borough, day, count(*) AS day_incidents FROM r GROUP BY ALL)
SELECT d.borough, d.day, d.day_incidents,
       (SELECT count(r.response_seconds) FROM r WHERE r.borough = d.borough
          AND r.day BETWEEN d.day - 27 AND d.day)::BIGINT AS window_responses,
       (SELECT avg(r.response_seconds) FROM r WHERE r.borough = d.borough
          AND r.day BETWEEN d.day - 27 AND d.day)::DOUBLE AS rolling_mean_seconds
FROM d"""

RESPONSE_TIME_HISTOGRAM_SQL = f"""{_VIEW},
h AS (SELECT borough, CASE WHEN response_seconds >= 3600 THEN 3600
                           ELSE 60 * floor(response_seconds / 60) END::BIGINT AS bin_start,
             count(*) AS incidents
      FROM v WHERE response_seconds IS NOT NULL GROUP BY ALL)
SELECT borough, bin_start, incidents,
       (incidents / sum(incidents) OVER (PARTITION BY borough))::DOUBLE AS share FROM h"""

LATE_LANDING_REPORT_SQL = f"""
SELECT landed_on,
       CAST((year(landed_on) * 12 + month(landed_on)) - (year({_TI}) * 12 + month({_TI}))
            AS INTEGER) AS lag_months,
       count(*) AS rows, count(DISTINCT starfire_incident_id) AS incidents
FROM dispatch_incidents GROUP BY ALL"""

RESPONSE_OUTLIERS_SQL = f"""{_VIEW},
r AS (SELECT * FROM v WHERE t_incident IS NOT NULL AND response_seconds IS NOT NULL
      AND borough IS NOT NULL),
s AS (SELECT borough, year_number, avg(response_seconds) AS m, stddev_pop(response_seconds) AS sd
      FROM r GROUP BY ALL)
SELECT starfire_incident_id, borough, year_number, response_seconds::BIGINT AS response_seconds,
       ((response_seconds - m) / sd)::DOUBLE AS z
FROM r JOIN s USING (borough, year_number)
WHERE sd > 0 AND abs((response_seconds - m) / sd) > 3"""

_G = "lower(trim(incident_classification_group))"
CLASSIFICATION_PIVOT_BY_MONTH_SQL = f"""{_VIEW}
SELECT year_number, month_of_year,
  count(CASE WHEN {_G} = 'structure fire' THEN 1 END) AS structure_fire,
  count(CASE WHEN {_G} = 'outdoor fire' THEN 1 END) AS outdoor_fire,
  count(CASE WHEN {_G} = 'medical' THEN 1 END) AS medical,
  count(CASE WHEN {_G} = 'hazard' THEN 1 END) AS hazard,
  count(CASE WHEN {_G} = 'false alarm' THEN 1 END) AS false_alarm,
  count(CASE WHEN {_G} = 'service call' THEN 1 END) AS service_call,
  count(CASE WHEN {_G} IS NULL OR {_G} NOT IN ('structure fire', 'outdoor fire', 'medical',
        'hazard', 'false alarm', 'service call') THEN 1 END) AS other,
  count(*) AS total
FROM v WHERE t_incident IS NOT NULL GROUP BY ALL"""

BUSIEST_DAY_PER_ZIP_SQL = f"""{_VIEW},
d AS (SELECT trim(zipcode) AS zipcode, CAST(t_incident AS DATE) AS day, count(*) AS c FROM v
      WHERE t_incident IS NOT NULL AND zipcode IS NOT NULL AND trim(zipcode) <> '' GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY zipcode ORDER BY c DESC, day) AS rk,
             sum(c) OVER (PARTITION BY zipcode) AS total FROM d)
SELECT zipcode, day AS busiest_day, c::BIGINT AS day_incidents, total::BIGINT AS total_incidents
FROM r WHERE rk = 1"""

ALARM_SOURCE_MIX_SQL = f"""{_VIEW},
c AS (SELECT borough, year_number,
             coalesce(upper(trim(alarm_source_description_tx)), 'UNKNOWN') AS source,
             count(*) AS incidents
      FROM v WHERE t_incident IS NOT NULL GROUP BY ALL)
SELECT *, (incidents / sum(incidents) OVER (PARTITION BY borough, year_number))::DOUBLE AS share
FROM c"""

CONCURRENT_OPEN_INCIDENTS_SQL = f"""{_VIEW},
i AS (SELECT borough, t_incident AS s, t_close AS e FROM v
      WHERE t_incident IS NOT NULL AND t_close IS NOT NULL AND t_close > t_incident
        AND borough IS NOT NULL),
days AS (SELECT DISTINCT borough, CAST(unnest(generate_series(CAST(s AS DATE),
             CAST(e - INTERVAL 1 MICROSECOND AS DATE), INTERVAL 1 DAY)) AS DATE) AS day FROM i),
pts AS (SELECT d.borough, d.day, greatest(i.s, CAST(d.day AS TIMESTAMP)) AS p
        FROM days d JOIN i ON i.borough = d.borough
         AND i.s < CAST(d.day AS TIMESTAMP) + INTERVAL 1 DAY AND i.e > CAST(d.day AS TIMESTAMP))
SELECT borough, day, max((SELECT count(*) FROM i WHERE i.borough = pts.borough
                           AND i.s <= pts.p AND i.e > pts.p))::BIGINT AS peak_open
FROM pts GROUP BY borough, day"""

HOURLY_UNIT_LOAD_SQL = f"""{_VIEW},
i AS (SELECT borough, t_assign AS s, t_close AS e,
             coalesce(engines_assigned_quantity, 0) + coalesce(ladders_assigned_quantity, 0)
             + coalesce(other_units_assigned_quantity, 0) AS units FROM v),
k AS (SELECT * FROM i WHERE s IS NOT NULL AND e IS NOT NULL AND e > s AND units <> 0
      AND borough IS NOT NULL),
h AS (SELECT borough, s, e, units, unnest(generate_series(date_trunc('hour', s),
             date_trunc('hour', e - INTERVAL 1 MICROSECOND), INTERVAL 1 HOUR)) AS hour_start
      FROM k)
SELECT borough, hour_start,
  sum(units * (epoch(least(e, hour_start + INTERVAL 1 HOUR)) - epoch(greatest(s, hour_start))))
    / 3600.0 AS unit_load
FROM h GROUP BY borough, hour_start"""

REPEAT_ALARM_EPISODES_SQL = f"""{_VIEW},
b AS (SELECT upper(trim(alarm_box_borough)) AS borough, alarm_box_number, t_incident AS t
      FROM v WHERE alarm_box_borough IS NOT NULL AND alarm_box_number IS NOT NULL
      AND t_incident IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(t) OVER w IS NULL OR epoch(t) - epoch(lag(t) OVER w) > 3600
                THEN 1 ELSE 0 END AS st
      FROM b WINDOW w AS (PARTITION BY borough, alarm_box_number ORDER BY t)),
e AS (SELECT *, sum(st) OVER (PARTITION BY borough, alarm_box_number ORDER BY t
                              ROWS UNBOUNDED PRECEDING) AS eid FROM g)
SELECT borough, alarm_box_number, min(t) AS episode_start, max(t) AS episode_end,
       count(*)::BIGINT AS incidents
FROM e GROUP BY borough, alarm_box_number, eid HAVING count(*) >= 2"""

RESPONSE_TIME_BY_UNIT_MIX_SQL = f"""{_VIEW},
r AS (SELECT engines_assigned_quantity AS engines, ladders_assigned_quantity AS ladders,
             response_seconds AS s FROM v
      WHERE t_incident IS NOT NULL AND response_seconds IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY engines, ladders ORDER BY s) AS rk,
             count(*) OVER (PARTITION BY engines, ladders) AS n FROM r)
SELECT engines, ladders, max(n)::BIGINT AS incidents, avg(s)::DOUBLE AS mean_response_seconds,
       min(CASE WHEN rk * 100 >= n * 50 THEN s END)::BIGINT AS median_response_seconds
FROM k GROUP BY engines, ladders"""

CLOSE_DURATION_BY_CLASSIFICATION_SQL = f"""{_VIEW},
r AS (SELECT borough, incident_classification_group, {q.seconds('t_incident', 't_close')} AS s
      FROM v WHERE t_incident IS NOT NULL AND t_close IS NOT NULL AND t_close >= t_incident),
k AS (SELECT *, row_number() OVER (PARTITION BY borough, incident_classification_group ORDER BY s)
               AS rk,
             count(*) OVER (PARTITION BY borough, incident_classification_group) AS n FROM r)
SELECT borough, incident_classification_group, max(n)::BIGINT AS incidents,
       (avg(s) / 60.0)::DOUBLE AS mean_close_minutes,
       min(CASE WHEN rk * 100 >= n * 50 THEN s END)::BIGINT AS p50_close_seconds,
       min(CASE WHEN rk * 100 >= n * 90 THEN s END)::BIGINT AS p90_close_seconds
FROM k GROUP BY borough, incident_classification_group"""

DISPATCH_DELAY_PERCENTILES_SQL = f"""{_VIEW},
r AS (SELECT borough, CAST(hour(t_incident) AS INTEGER) AS hour_of_day,
             {q.seconds('t_incident', 't_assign')} AS s
      FROM v WHERE t_incident IS NOT NULL AND t_assign IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY borough, hour_of_day ORDER BY s) AS rk,
             count(*) OVER (PARTITION BY borough, hour_of_day) AS n FROM r)
SELECT borough, hour_of_day, max(n)::BIGINT AS incidents, avg(s)::DOUBLE AS mean_dispatch_seconds,
       min(CASE WHEN rk * 100 >= n * 50 THEN s END)::BIGINT AS p50_dispatch_seconds,
       min(CASE WHEN rk * 100 >= n * 90 THEN s END)::BIGINT AS p90_dispatch_seconds
FROM k GROUP BY borough, hour_of_day"""

RESPONSE_TREND_BY_ZIP5_SQL = f"""{_VIEW},
z AS (SELECT CASE WHEN regexp_full_match(trim(zipcode), '\\d{{5}}(-\\d{{4}})?') THEN substr(trim(zipcode), 1, 5)
                  WHEN regexp_full_match(trim(zipcode), '\\d{{1,4}}') THEN lpad(trim(zipcode), 5, '0') END AS zip5,
             date_trunc('month', t_incident)::DATE AS month, response_seconds FROM v),
m AS (SELECT zip5, month, count(*) AS responses, avg(response_seconds) AS avg_response_seconds FROM z
      WHERE zip5 IS NOT NULL AND month IS NOT NULL AND response_seconds IS NOT NULL GROUP BY ALL)
SELECT m.*, p.avg_response_seconds AS prior_avg_seconds,
       m.avg_response_seconds - p.avg_response_seconds AS change_seconds
FROM m LEFT JOIN m p ON p.zip5 = m.zip5 AND p.month + INTERVAL 12 MONTH = m.month"""

MONTHLY_FIGURE_RESTATEMENTS_SQL = f"""
WITH days AS (SELECT landed_on AS published_on, lag(landed_on) OVER (ORDER BY landed_on) AS day_before
              FROM (SELECT DISTINCT landed_on FROM dispatch_incidents)),
known AS (SELECT r.*, published_on, row_number() OVER (
            PARTITION BY published_on, starfire_incident_id ORDER BY landed_on DESC, {q.TIE_ORDER}) AS place
          FROM days JOIN dispatch_incidents r ON landed_on <= published_on),
figures AS (SELECT date_trunc('month', {_TI})::DATE AS month, published_on, count(*) AS incidents,
                   avg({q.seconds(_TA, _TS)}) AS avg_response_seconds
            FROM known WHERE place = 1 AND {_TI} IS NOT NULL GROUP BY ALL)
SELECT f.*, p.avg_response_seconds AS previous_avg_seconds
FROM figures f JOIN days USING (published_on)
LEFT JOIN figures p ON p.month = f.month AND p.published_on = day_before"""

RESPONSE_TIME_BY_OPEN_INCIDENTS_SQL = f"""{_VIEW},
counted AS (SELECT m.borough, m.starfire_incident_id, any_value(m.response_seconds) AS s,
                   count(o.starfire_incident_id) AS open_incidents
            FROM v m LEFT JOIN v o ON o.borough = m.borough AND o.t_incident <= m.t_assign AND m.t_assign < o.t_close
                                  AND o.t_incident < o.t_close AND o.starfire_incident_id <> m.starfire_incident_id
            WHERE m.borough IS NOT NULL AND m.response_seconds IS NOT NULL GROUP BY ALL)
SELECT borough, open_incidents, count(*) AS incidents, avg(s) AS avg_response_seconds FROM counted GROUP BY ALL"""
