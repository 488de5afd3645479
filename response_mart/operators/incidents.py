"""Reports over incidents: one row per incident id, its latest delivered version.

``incident_view`` adds the parsed times and normalised names the reports share.
Every report aggregates with partial (map-side) aggregation first; windows only
run over already-aggregated rows or over bounded partitions, never over all the
rows of a borough or a box.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from response_mart.functions.text import norm_upper
from response_mart.functions.times import parse_dispatch_time, seconds_between
from response_mart.session import stored


def incident_view(incidents: DataFrame) -> DataFrame:
    """Parsed times, response seconds and trimmed upper-case borough per record."""
    return incidents.withColumns({
        "t_incident": parse_dispatch_time("incident_datetime"),
        "t_assign": parse_dispatch_time("first_assignment_datetime"),
        "t_activate": parse_dispatch_time("first_activation_datetime"),
        "t_scene": parse_dispatch_time("first_on_scene_datetime"),
        "t_close": parse_dispatch_time("incident_close_datetime"),
        "borough": norm_upper("incident_borough"),
    }).withColumns({
        "response_seconds": seconds_between("t_assign", "t_scene"),
        "year_number": F.year("t_incident"),
        "month_of_year": F.month("t_incident"),
    })


def monthly_incident_volume(v: DataFrame) -> DataFrame:
    return (v.where(F.col("t_incident").isNotNull())
             .groupBy("year_number", "month_of_year", "borough", "incident_classification_group")
             .agg(F.count(F.lit(1)).alias("incidents")))


def nearest_rank_percentiles(values: DataFrame, keys: list[str], value: str,
                             percents: dict[str, int]) -> DataFrame:
    """Exact nearest-rank percentiles per group, with the group's ``n`` and ``mean``.

    For percent p the result is the smallest value v with at least
    ceil(p * n / 100) values <= v. Values are first counted per (group, value),
    so each group shrinks to its distinct values before a running count over
    them picks each percentile; no group is ever gathered whole. Count and mean
    come from the same counts, so the rows are read once.
    """
    hist = values.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy(*keys)
    ranked = hist.withColumns({"_cum": F.sum("_c").over(w), "_n": F.sum("_c").over(total)})
    aggs = [F.min(F.when(F.col("_cum") * 100 >= F.col("_n") * p, F.col(value))).alias(name)
            for name, p in percents.items()]
    return ranked.groupBy(*keys).agg(
        F.sum("_c").alias("n"), (F.sum(F.col(value) * F.col("_c")) / F.sum("_c")).alias("mean"), *aggs)


def response_time_percentiles(v: DataFrame) -> DataFrame:
    rows = v.where(F.col("t_incident").isNotNull() & F.col("response_seconds").isNotNull())
    keys = ["borough", "year_number"]
    pct = nearest_rank_percentiles(rows, keys, "response_seconds", {"p50": 50, "p90": 90})
    return pct.select(*keys, "n", F.col("p50").cast("long"), F.col("p90").cast("long"),
                      F.col("mean").cast("double").alias("mean_seconds"))


def dispatch_delay_by_hour(v: DataFrame) -> DataFrame:
    rows = v.where(F.col("t_incident").isNotNull())
    delay = seconds_between("t_incident", "t_assign")
    return (rows.groupBy(F.dayofweek("t_incident").alias("day_of_week"),
                         F.hour("t_incident").alias("hour_of_day"))
                .agg(F.count(F.lit(1)).alias("incidents"),
                     F.count("t_assign").alias("assigned"),
                     F.avg(delay).cast("double").alias("mean_dispatch_seconds")))


def alarm_escalation_rate(v: DataFrame) -> DataFrame:
    rows = v.where(F.col("t_incident").isNotNull())
    level = F.lower(F.trim("highest_alarm_level"))
    out = rows.groupBy("incident_classification_group", "year_number").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count("highest_alarm_level").alias("rated"),
        F.count(F.when(level != "first alarm", 1)).alias("escalated"))
    return out.withColumn("escalation_rate", F.when(
        F.col("rated") > 0, F.col("escalated") / F.col("rated")).cast("double"))


def unit_commitment_summary(v: DataFrame) -> DataFrame:
    rows = v.where(F.col("t_incident").isNotNull())
    out = rows.groupBy("year_number", "month_of_year", "incident_classification_group").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.coalesce(F.sum("engines_assigned_quantity"), F.lit(0)).cast("long").alias("engines"),
        F.coalesce(F.sum("ladders_assigned_quantity"), F.lit(0)).cast("long").alias("ladders"),
        F.coalesce(F.sum("other_units_assigned_quantity"), F.lit(0)).cast("long")
         .alias("other_units"))
    return out.withColumn("units_per_incident", (
        (F.col("engines") + F.col("ladders") + F.col("other_units")) / F.col("incidents"))
        .cast("double"))


def valid_response_share(v: DataFrame) -> DataFrame:
    rows = v.where(F.col("t_incident").isNotNull())

    def valid(c):
        return F.count(F.when(norm_upper(c) == "Y", 1))

    out = rows.groupBy("borough", "year_number").agg(
        F.count(F.lit(1)).alias("incidents"),
        valid("valid_dispatch_rspns_time_indc").alias("_vd"),
        valid("valid_incident_rspns_time_indc").alias("_vi"))
    return out.select("borough", "year_number", "incidents",
                      (F.col("_vd") / F.col("incidents")).cast("double").alias("valid_dispatch_share"),
                      (F.col("_vi") / F.col("incidents")).cast("double").alias("valid_incident_share"))


def top_alarm_boxes(v: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest boxes per alarm-box borough (ties by box number)."""
    boxes = (v.select(norm_upper("alarm_box_borough").alias("borough"), "alarm_box_number")
              .where(F.col("borough").isNotNull() & F.col("alarm_box_number").isNotNull())
              .groupBy("borough", "alarm_box_number").agg(F.count(F.lit(1)).alias("incidents")))
    w = Window.partitionBy("borough").orderBy(F.col("incidents").desc(), "alarm_box_number")
    return (boxes.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
                 .select("borough", F.col("rank").cast("int"), "alarm_box_number", "incidents"))


def response_time_rollup(v: DataFrame) -> DataFrame:
    rows = v.select("borough", "zipcode", F.col("policeprecinct").alias("police_precinct"),
                    "response_seconds")
    out = rows.rollup("borough", "zipcode", "police_precinct").agg(
        F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("incidents"),
        F.avg("response_seconds").cast("double").alias("avg_response_seconds"))
    level = (F.when(F.col("_g") == 0, 3).when(F.col("_g") == 1, 2)
              .when(F.col("_g") == 3, 1).otherwise(0))
    return out.select(level.cast("int").alias("level"), "borough", "zipcode", "police_precinct",
                      "incidents", "avg_response_seconds")


def year_over_year_response_change(v: DataFrame) -> DataFrame:
    rows = v.where(F.col("t_incident").isNotNull() & F.col("response_seconds").isNotNull()
                   & F.col("borough").isNotNull())
    cur = rows.groupBy("borough", "year_number", "month_of_year").agg(
        F.avg("response_seconds").cast("double").alias("avg_response_seconds"))
    prior = cur.select("borough", (F.col("year_number") + 1).alias("year_number"),
                       "month_of_year", F.col("avg_response_seconds").alias("prior_year_avg"))
    out = cur.join(prior, ["borough", "year_number", "month_of_year"], "left")
    return out.withColumn("change_seconds", F.col("avg_response_seconds") - F.col("prior_year_avg"))


def rolling_response_mean(v: DataFrame, days: int = 28) -> DataFrame:
    """Trailing mean over ``days`` calendar days per borough, for each day with incidents.

    Days are summarised first (count, sum and count of responses), then a range
    window over day numbers adds up each trailing span; gaps need no filling.
    """
    rows = v.where(F.col("t_incident").isNotNull() & F.col("borough").isNotNull())
    daily = rows.groupBy("borough", F.to_date("t_incident").alias("day")).agg(
        F.count(F.lit(1)).alias("day_incidents"), F.sum("response_seconds").alias("_s"),
        F.count("response_seconds").alias("_n"))
    w = (Window.partitionBy("borough").orderBy(F.unix_date("day"))
               .rangeBetween(-(days - 1), 0))
    out = daily.withColumns({"window_responses": F.sum("_n").over(w), "_ws": F.sum("_s").over(w)})
    return out.select("borough", "day", "day_incidents",
                      F.col("window_responses").cast("long"),
                      F.when(F.col("window_responses") > 0,
                             F.col("_ws") / F.col("window_responses")).cast("double")
                       .alias("rolling_mean_seconds"))


def response_time_histogram(v: DataFrame, width: int = 60, top: int = 3600) -> DataFrame:
    s = F.col("response_seconds")
    rows = v.where(s.isNotNull())
    bin_start = F.when(s >= top, F.lit(top)).otherwise(F.floor(s / width) * width)
    hist = rows.groupBy("borough", bin_start.cast("long").alias("bin_start")).agg(
        F.count(F.lit(1)).alias("incidents"))
    per_borough = Window.partitionBy("borough")
    return hist.withColumn("share", (F.col("incidents") / F.sum("incidents").over(per_borough))
                           .cast("double"))


def late_landing_report(records: DataFrame) -> DataFrame:
    t = parse_dispatch_time("incident_datetime")
    lag = (F.year("landed_on") * 12 + F.month("landed_on")) - (F.year(t) * 12 + F.month(t))
    return (records.groupBy("landed_on", lag.cast("int").alias("lag_months"))
                   .agg(F.count(F.lit(1)).alias("rows"),
                        F.count_distinct("starfire_incident_id").alias("incidents")))


def response_outliers(v: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Incidents beyond ``threshold`` population deviations from their borough-year mean.

    Mean and deviation come from a grouped aggregate (one small row per group)
    joined back to the incidents, not from a window over each whole group.
    """
    rows = stored(v.where(F.col("t_incident").isNotNull() & F.col("response_seconds").isNotNull()
                          & F.col("borough").isNotNull())
                   .select("starfire_incident_id", "borough", "year_number", "response_seconds"), "responses")
    stats = stored(rows.groupBy("borough", "year_number").agg(
        F.avg("response_seconds").alias("_mean"), F.stddev_pop("response_seconds").alias("_sd")), "response_stats")
    j = rows.join(stats, ["borough", "year_number"]).where(F.col("_sd") > 0)
    z = (F.col("response_seconds") - F.col("_mean")) / F.col("_sd")
    return (j.withColumn("z", z).where(F.abs("z") > threshold)
             .select("starfire_incident_id", "borough", "year_number",
                     F.col("response_seconds").cast("long"), F.col("z").cast("double")))


# Classification groups with their own pivot column; anything else counts as other.
PIVOT_GROUPS = [("structure fire", "structure_fire"), ("outdoor fire", "outdoor_fire"),
                ("medical", "medical"), ("hazard", "hazard"), ("false alarm", "false_alarm"),
                ("service call", "service_call")]


def classification_pivot_by_month(v: DataFrame) -> DataFrame:
    rows = v.where(F.col("t_incident").isNotNull())
    g = F.lower(F.trim("incident_classification_group"))
    known = [name for name, _ in PIVOT_GROUPS]
    aggs = [F.count(F.when(g == name, 1)).alias(col) for name, col in PIVOT_GROUPS]
    aggs.append(F.count(F.when(g.isNull() | ~g.isin(*known), 1)).alias("other"))
    aggs.append(F.count(F.lit(1)).alias("total"))
    return rows.groupBy("year_number", "month_of_year").agg(*aggs)


def busiest_day_per_zip(v: DataFrame) -> DataFrame:
    z = F.trim("zipcode")
    rows = v.where(F.col("t_incident").isNotNull() & z.isNotNull() & (z != ""))
    daily = rows.groupBy(z.alias("zipcode"), F.to_date("t_incident").alias("day")).agg(
        F.count(F.lit(1)).alias("c"))
    best = F.min(F.struct((-F.col("c")).alias("neg"), F.col("day").alias("day")))
    out = daily.groupBy("zipcode").agg(best.alias("b"), F.sum("c").alias("total_incidents"))
    return out.select("zipcode", F.col("b.day").alias("busiest_day"),
                      (-F.col("b.neg")).cast("long").alias("day_incidents"),
                      F.col("total_incidents").cast("long"))


def alarm_source_mix(v: DataFrame) -> DataFrame:
    rows = v.where(F.col("t_incident").isNotNull())
    source = F.coalesce(norm_upper("alarm_source_description_tx"), F.lit("UNKNOWN"))
    counts = rows.groupBy("borough", "year_number", source.alias("source")).agg(
        F.count(F.lit(1)).alias("incidents"))
    w = Window.partitionBy("borough", "year_number")
    return counts.withColumn("share", (F.col("incidents") / F.sum("incidents").over(w))
                             .cast("double"))


def response_time_by_unit_mix(v: DataFrame) -> DataFrame:
    """Response seconds by the number of engines and ladders assigned (NULL its own group).

    Shows whether larger assignments arrive later. Mean and exact median per mix.
    """
    rows = v.where(F.col("t_incident").isNotNull() & F.col("response_seconds").isNotNull()).select(
        F.col("engines_assigned_quantity").alias("engines"),
        F.col("ladders_assigned_quantity").alias("ladders"), "response_seconds")
    keys = ["engines", "ladders"]
    med = nearest_rank_percentiles(rows, keys, "response_seconds", {"median_response_seconds": 50})
    return med.select(*keys, F.col("n").alias("incidents"),
                      F.col("mean").cast("double").alias("mean_response_seconds"),
                      F.col("median_response_seconds").cast("long"))


def close_duration_by_classification(v: DataFrame) -> DataFrame:
    """How long incidents stay open, per borough and classification group.

    Duration is close minus incident time in seconds, for incidents with both
    times and a close not before the incident. Mean in minutes; exact
    nearest-rank median and 90th percentile in seconds.
    """
    secs = seconds_between("t_incident", "t_close")
    rows = (v.where(F.col("t_incident").isNotNull() & F.col("t_close").isNotNull()
                    & (F.col("t_close") >= F.col("t_incident")))
             .select("borough", "incident_classification_group", secs.alias("close_seconds")))
    keys = ["borough", "incident_classification_group"]
    pct = nearest_rank_percentiles(rows, keys, "close_seconds",
                                   {"p50_close_seconds": 50, "p90_close_seconds": 90})
    return pct.select(*keys, F.col("n").alias("incidents"),
                      (F.col("mean") / 60.0).cast("double").alias("mean_close_minutes"),
                      F.col("p50_close_seconds").cast("long"), F.col("p90_close_seconds").cast("long"))


def dispatch_delay_percentiles(v: DataFrame) -> DataFrame:
    """Seconds from incident to first assignment per borough and hour of day.

    Exact nearest-rank median and 90th percentile plus the mean, over incidents
    with both times; hours with slow dispatch point at understaffed shifts.
    """
    rows = (v.where(F.col("t_incident").isNotNull() & F.col("t_assign").isNotNull())
             .select("borough", F.hour("t_incident").alias("hour_of_day"),
                     seconds_between("t_incident", "t_assign").alias("dispatch_seconds")))
    keys = ["borough", "hour_of_day"]
    pct = nearest_rank_percentiles(rows, keys, "dispatch_seconds",
                                   {"p50_dispatch_seconds": 50, "p90_dispatch_seconds": 90})
    return pct.select(*keys, F.col("n").alias("incidents"),
                      F.col("mean").cast("double").alias("mean_dispatch_seconds"),
                      F.col("p50_dispatch_seconds").cast("long"), F.col("p90_dispatch_seconds").cast("long"))
