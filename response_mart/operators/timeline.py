"""Reports on how incidents, places and response times relate over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from response_mart.functions.text import norm_upper, zip5


def box_locations_as_of(v: DataFrame, history: DataFrame) -> DataFrame:
    """The location text that each incident's alarm box had on the incident's day, if known.

    ``history`` has the validity ranges of ``quality.alarm_box_history``. Box, month and
    range are joined together, so that a box with many incidents is spread over its months.
    After the last month in which any text changed, only open ranges count, so later
    incidents look there.
    """
    last = F.broadcast(history.agg(F.trunc(F.max("valid_from"), "month").alias("last_month")))
    until = F.least(F.trunc("valid_to", "month"), F.col("last_month"))
    ranges = history.crossJoin(last).select(
        F.col("borough").alias("_borough"), F.col("alarm_box_number").alias("_number"), "valid_from", "valid_to",
        F.col("alarm_box_location").alias("box_location"),
        F.explode(F.sequence(F.trunc("valid_from", "month"), until, F.expr("interval 1 month"))).alias("_month"))
    incidents = v.crossJoin(last).select(
        "starfire_incident_id", norm_upper("alarm_box_borough").alias("borough"), "alarm_box_number",
        F.to_date("t_incident").alias("day"), F.least(F.trunc("t_incident", "month"), "last_month").alias("month"))
    fits = F.expr("borough = _borough and alarm_box_number = _number and month = _month and valid_from <= day and (valid_to is null or day < valid_to)")
    return incidents.join(ranges, fits, "left").select(
        "starfire_incident_id", "borough", "alarm_box_number", "box_location", "valid_from")


def arrival_waiting_curve(v: DataFrame) -> DataFrame:
    """Share of incidents still waiting for a first unit after so many seconds, by borough.

    An incident that closed without an arrival counts among those waiting until it closed
    (the Kaplan-Meier estimate). Windows run over one row per borough and second.
    """
    waited = v.where("borough is not null").select(
        "borough", F.col("t_scene").isNotNull().cast("long").alias("arrived"),
        (F.unix_seconds(F.coalesce("t_scene", "t_close")) - F.unix_seconds("t_assign")).alias("seconds")).where("seconds >= 0")
    counts = waited.groupBy("borough", "seconds").agg(F.count("*").alias("ended"), F.sum("arrived").alias("arrived"))
    borough = Window.partitionBy("borough")
    steps = counts.withColumn("at_risk", F.sum("ended").over(borough.orderBy(F.desc("seconds")))).where("arrived > 0")
    so_far = borough.orderBy("seconds").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return steps.select("borough", "seconds", "at_risk", "arrived",
                        F.product(1 - F.col("arrived") / F.col("at_risk")).over(so_far).alias("waiting_share"))


def response_change_causes(v: DataFrame) -> DataFrame:
    """Yearly change in a borough's mean response, split into pace and mix.

    Cells are incident kind and ZIP code. pace is what the cells' own means contribute, mix
    what comes from responses moving between cells; a cell without responses in one of the
    two years takes its mean from the other.
    """
    cells = v.where("borough is not null and response_seconds is not null and year_number is not null").groupBy(
        "borough", "year_number", F.col("incident_classification_group").alias("kind"), zip5("zipcode").alias("zip5")).agg(
        F.count("*").alias("n"), F.sum("response_seconds").alias("s"))
    none = F.lit(0).cast("long")
    both = cells.select("borough", "year_number", "kind", "zip5", F.col("n").alias("n1"), F.col("s").alias("s1"), none.alias("n0"), none.alias("s0")).union(
        cells.select("borough", F.col("year_number") + 1, "kind", "zip5", none, none, "n", "s"))
    sums = [F.sum(name).alias(name) for name in ("n1", "s1", "n0", "s0")]
    paired = both.groupBy("borough", "year_number", "kind", "zip5").agg(*sums)
    totals = both.groupBy("borough", "year_number").agg(*[F.sum(name).alias(f"all_{name}") for name in ("n1", "s1", "n0", "s0")]).where(
        "all_n1 > 0 and all_n0 > 0")
    now, before = F.try_divide("s1", "n1"), F.try_divide("s0", "n0")
    means = paired.join(totals, ["borough", "year_number"]).withColumns({
        "mean1": F.coalesce(now, before), "mean0": F.coalesce(before, now),
        "share1": F.col("n1") / F.col("all_n1"), "share0": F.col("n0") / F.col("all_n0")})
    pace = (F.col("mean1") - F.col("mean0")) * (F.col("share1") + F.col("share0")) / 2
    mix = (F.col("share1") - F.col("share0")) * (F.col("mean1") + F.col("mean0")) / 2
    whole, earlier = F.col("all_s1") / F.col("all_n1"), F.col("all_s0") / F.col("all_n0")
    return means.groupBy("borough", "year_number", whole.alias("avg_seconds"), (whole - earlier).alias("change")).agg(
        F.sum(pace).alias("pace"), F.sum(mix).alias("mix")).select(
        "borough", "year_number", "avg_seconds", F.round("change", 6).alias("change_seconds"),
        F.round("pace", 6).alias("pace_seconds"), F.round("mix", 6).alias("mix_seconds"))
