"""The response-time star schema and its flagship aggregate.

Dimensions and fact are built from curated rows (parsed times). All three keys
hash raw values with NULL as empty text, before any NULL is filled, so fact and
dimensions always agree on a key.

The alarm dimension deliberately keys three alarm-box fields but keeps one row
per distinct combination of seven columns, so its key is not unique: the star
join credits a fact row to every alarm variant seen at its box. The flagship
keeps that meaning without materialising the fan-out (see ``avg_response_time``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from response_mart.functions.keys import fill_sentinels, surrogate_key, timestamp_key_text
from response_mart.functions.times import seconds_between
from response_mart.operators.calendar import CALENDAR_END, CALENDAR_START, in_calendar

# Source geography columns and their names in the location dimension.
LOCATION_FIELDS = [
    ("incident_borough", "incident_borough"),
    ("zipcode", "zipcode"),
    ("policeprecinct", "police_precinct"),
    ("citycouncildistrict", "city_council_district"),
    ("communitydistrict", "community_district"),
    ("communityschooldistrict", "community_school_district"),
    ("congressionaldistrict", "congressional_district"),
]
ALARM_KEY_FIELDS = ["alarm_box_borough", "alarm_box_number", "alarm_box_location"]
ALARM_FIELDS = [
    ("alarm_box_borough", "alarm_box_borough"),
    ("alarm_box_number", "alarm_box_number"),
    ("alarm_box_location", "alarm_box_location"),
    ("alarm_source_description_tx", "alarm_source_description"),
    ("alarm_level_index_description", "alarm_level_index_description"),
    ("highest_alarm_level", "highest_alarm_level"),
]
FLAGSHIP_GROUPS = ["year_number", "month_of_year", "day_of_week", "incident_borough",
                   "zipcode", "police_precinct", "alarm_level_index_description"]


def location_key(prefix: str = ""):
    return surrogate_key(*[F.col(prefix + src) for src, _ in LOCATION_FIELDS])


def alarm_key(prefix: str = "", fields=None):
    """Key of an alarm box; ``fields`` (source column names) defaults to the three box fields."""
    return surrogate_key(*[F.col(prefix + c) for c in (fields or ALARM_KEY_FIELDS)])


def fact_key():
    return surrogate_key(F.col("starfire_incident_id"), timestamp_key_text("incident_datetime"))


def dim_locations(serving: DataFrame) -> DataFrame:
    """Distinct rows of the location key plus the seven geography fields, NULLs filled."""
    rows = serving.select(location_key().alias("location_key"),
                          *[F.col(s).alias(d) for s, d in LOCATION_FIELDS])
    return fill_sentinels(rows, [d for _, d in LOCATION_FIELDS]).distinct()


def dim_alarm_levels(serving: DataFrame, alarm_key_fields=None) -> DataFrame:
    """Distinct rows of the alarm key plus six alarm attributes, NULLs filled.

    With the default three-field key a box seen with several sources or levels
    has several rows per key. Passing all six source fields of ``ALARM_FIELDS``
    as ``alarm_key_fields`` makes the key unique, so each fact row joins once.
    """
    rows = serving.select(alarm_key(fields=alarm_key_fields).alias("alarm_key"),
                          *[F.col(s).alias(d) for s, d in ALARM_FIELDS])
    return fill_sentinels(rows, [d for _, d in ALARM_FIELDS]).distinct()


def fact_response_times(serving: DataFrame, alarm_key_fields=None) -> DataFrame:
    """Three keys and three times for every serving row; no filter, no deduplication."""
    return serving.select(
        fact_key().alias("fact_response_time_key"),
        location_key().alias("location_key"),
        alarm_key(fields=alarm_key_fields).alias("alarm_key"),
        "incident_datetime", "first_assignment_datetime", "first_on_scene_datetime")


def _calendar_facts(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Facts joined to their calendar day; the calendar is small and bounded, so broadcast."""
    cal = F.broadcast(dates.select("date_day", "year_number", "month_of_year", "day_of_week"))
    f = fact.select(F.to_date("incident_datetime").alias("date_day"), "location_key", "alarm_key",
                    seconds_between("first_assignment_datetime",
                                    "first_on_scene_datetime").alias("secs"))
    return f.join(cal, "date_day")


def _location_multiplicity(locations: DataFrame) -> DataFrame:
    """Location rows per (key, grouping attributes); a key can carry several rows."""
    return (locations.groupBy("location_key", "incident_borough", "zipcode", "police_precinct")
                     .agg(F.count(F.lit(1)).alias("loc_rows")))


def _alarm_multiplicity(alarms: DataFrame) -> DataFrame:
    """Alarm rows per (key, level): how many joined rows one fact row makes at that level."""
    return (alarms.groupBy("alarm_key", "alarm_level_index_description")
                  .agg(F.count(F.lit(1)).alias("alarm_rows")))


def avg_response_time(fact: DataFrame, dates: DataFrame, locations: DataFrame,
                      alarms: DataFrame) -> DataFrame:
    """Flagship: mean assignment-to-arrival seconds over the star joins.

    The result equals averaging over ``fact ⋈ dates ⋈ locations ⋈ alarms``, where
    a fact row repeats once per matching dimension row. Instead of building
    that fan-out (a busy alarm box with many variants multiplies its rows many
    times), facts are first reduced to sum and count per calendar grain and key
    pair, map-side, and each partial is weighted by its dimension multiplicities.
    Sums stay exact integers until the one final division.
    """
    grain = (_calendar_facts(fact, dates)
             .groupBy("year_number", "month_of_year", "day_of_week", "location_key", "alarm_key")
             .agg(F.sum("secs").alias("s"), F.count("secs").alias("n")))
    joined = (grain.join(_location_multiplicity(locations), "location_key")
                   .join(_alarm_multiplicity(alarms), "alarm_key"))
    weight = F.col("loc_rows") * F.col("alarm_rows")
    out = joined.groupBy(*FLAGSHIP_GROUPS).agg(
        F.sum(F.col("s") * weight).alias("s"), F.sum(F.col("n") * weight).alias("n"))
    return out.select(*FLAGSHIP_GROUPS,
                      F.when(F.col("n") > 0, F.col("s") / F.col("n"))
                       .cast("double").alias("avg_response_time_seconds"))


def avg_response_time_per_incident(serving: DataFrame, start: str = CALENDAR_START,
                                   end: str = CALENDAR_END) -> DataFrame:
    """Flagship variant: each row counts once, at its own alarm level."""
    day = F.to_date("incident_datetime")
    rows = serving.where(in_calendar(day, start, end)).select(
        F.year(day).alias("year_number"), F.month(day).alias("month_of_year"),
        F.dayofweek(day).alias("day_of_week"),
        F.coalesce("incident_borough", F.lit("none")).alias("incident_borough"),
        F.coalesce("zipcode", F.lit("none")).alias("zipcode"),
        F.coalesce("policeprecinct", F.lit(-1)).alias("police_precinct"),
        F.coalesce("alarm_level_index_description", F.lit("none")).alias(
            "alarm_level_index_description"),
        seconds_between("first_assignment_datetime", "first_on_scene_datetime").alias("secs"))
    return rows.groupBy(*FLAGSHIP_GROUPS).agg(
        F.avg("secs").cast("double").alias("avg_response_time_seconds"))


def star_join_row_counts(fact: DataFrame, dates: DataFrame, locations: DataFrame,
                         alarms: DataFrame, flagship: DataFrame) -> DataFrame:
    """Rows through each star join, counted from key multiplicities, not by joining rows."""
    facts = fact.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(
        F.lit("facts").alias("stage"), "rows")
    per_pair = (_calendar_facts(fact, dates).groupBy("location_key", "alarm_key")
                .agg(F.count(F.lit(1)).alias("c")))
    loc = locations.groupBy("location_key").agg(F.count(F.lit(1)).alias("lm"))
    alarm = alarms.groupBy("alarm_key").agg(F.count(F.lit(1)).alias("am"))
    j = per_pair.join(loc, "location_key", "left").join(alarm, "alarm_key", "left")
    lm = F.coalesce("lm", F.lit(0))
    am = F.coalesce("am", F.lit(0))
    sums = j.agg(F.sum("c").alias("date_join"), F.sum(F.col("c") * lm).alias("location_join"),
                 F.sum(F.col("c") * lm * am).alias("alarm_join"))
    joins = sums.select(F.explode(F.array(*[
        F.struct(F.lit(stage).alias("stage"),
                 F.coalesce(F.col(stage), F.lit(0)).cast("long").alias("rows"))
        for stage in ("date_join", "location_join", "alarm_join")])).alias("r")
    ).select("r.stage", "r.rows")
    groups = flagship.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(
        F.lit("groups").alias("stage"), "rows")
    return facts.unionByName(joins).unionByName(groups)


def star_referential_integrity(fact: DataFrame, dates: DataFrame, locations: DataFrame,
                               alarms: DataFrame) -> DataFrame:
    """Per dimension: fact rows without a member, members no fact uses, distinct orphan keys.

    Works on distinct keys with their fact counts, so the joins carry one row per
    key value rather than one per fact.
    """
    def integrity(name, fact_keys, dim_keys):
        dim_distinct = dim_keys.groupBy("k").agg(F.count(F.lit(1)).alias("members"))
        j = fact_keys.join(dim_distinct, "k", "full")
        # NULL keys never match; the full join keeps them as their own orphan row.
        return j.agg(
            F.sum(F.when(F.col("members").isNull(), F.col("facts")).otherwise(0))
             .cast("long").alias("orphan_facts"),
            F.sum(F.when(F.col("facts").isNull(), F.col("members")).otherwise(0))
             .cast("long").alias("unused_members"),
            F.count(F.when(F.col("members").isNull() & F.col("facts").isNotNull(), 1))
             .cast("long").alias("distinct_orphan_keys"),
        ).select(F.lit(name).alias("dimension"), "*")

    fact_dates = (fact.select(F.to_date("incident_datetime").alias("k"))
                  .groupBy("k").agg(F.count(F.lit(1)).alias("facts")))
    fact_locs = fact.groupBy(F.col("location_key").alias("k")).agg(F.count(F.lit(1)).alias("facts"))
    fact_alarms = fact.groupBy(F.col("alarm_key").alias("k")).agg(F.count(F.lit(1)).alias("facts"))
    return (integrity("dim_dates", fact_dates, dates.select(F.col("date_day").alias("k")))
            .unionByName(integrity("dim_locations", fact_locs,
                                   locations.select(F.col("location_key").alias("k"))))
            .unionByName(integrity("dim_alarm_levels", fact_alarms,
                                   alarms.select(F.col("alarm_key").alias("k")))))


def alarm_box_variant_report(serving: DataFrame, alarms: DataFrame) -> DataFrame:
    """Alarm keys with several dimension rows and the extra joined rows they cause."""
    variants = (alarms.groupBy("alarm_key").agg(F.count(F.lit(1)).alias("variants"))
                .where(F.col("variants") > 1))
    facts = (serving.select(alarm_key().alias("alarm_key"), *ALARM_KEY_FIELDS)
             .groupBy("alarm_key")
             .agg(F.count(F.lit(1)).alias("fact_rows"),
                  F.min(F.struct(*ALARM_KEY_FIELDS)).alias("raw")))
    j = variants.join(facts, "alarm_key")
    return j.select(
        "alarm_key", "raw.alarm_box_borough", "raw.alarm_box_number", "raw.alarm_box_location",
        F.col("variants").cast("long").alias("variants"),
        F.col("fact_rows").cast("long").alias("fact_rows"),
        (F.col("fact_rows") * F.col("variants")).cast("long").alias("joined_rows"),
        (F.col("fact_rows") * F.col("variants") - F.col("fact_rows")).cast("long")
         .alias("extra_rows"))
