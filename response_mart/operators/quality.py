"""Data-quality operators over the raw dispatch records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from response_mart.functions.keys import surrogate_key
from response_mart.functions.text import norm_upper, zip5
from response_mart.functions.times import parse_dispatch_time, seconds_between
from response_mart.schemas import SOURCE_COLUMNS

# Time columns and the reason a bad value in each gives.
TIME_REASONS = [
    ("incident_datetime", "bad_incident_time"),
    ("first_assignment_datetime", "bad_assignment_time"),
    ("first_activation_datetime", "bad_activation_time"),
    ("first_on_scene_datetime", "bad_on_scene_time"),
    ("incident_close_datetime", "bad_close_time"),
]


def with_reasons(records: DataFrame) -> DataFrame:
    """Adds ``reasons``: sorted reasons for every time text that is present but unparseable.

    A NULL time is not a bad time: lifecycle steps that did not happen are NULL.
    """
    checks = [F.when(F.col(column).isNotNull() & parse_dispatch_time(column).isNull(),
                     F.lit(reason)) for column, reason in TIME_REASONS]
    return records.withColumn("reasons", F.array_sort(F.array_compact(F.array(*checks))))


def split_valid(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows unchanged, quarantined rows with their reasons); every row in one of them."""
    tagged = with_reasons(records)
    valid = tagged.where(F.size("reasons") == 0).drop("reasons")
    quarantined = tagged.where(F.size("reasons") > 0)
    return valid, quarantined


def duplicate_incident_report(records: DataFrame) -> DataFrame:
    """Ids delivered more than once: rows, batches, distinct versions, first and last batch.

    Versions are told apart by a SHA-256 digest of all their fields, so that a task keeps
    32 bytes for each and not the whole record.
    """
    version = F.unhex(F.sha2(F.to_json(F.struct(*SOURCE_COLUMNS)), 256))
    out = records.select("starfire_incident_id", "landed_on", version.alias("version")).groupBy("starfire_incident_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("landed_on").alias("batches"),
        F.count_distinct("version").alias("versions"),
        F.min("landed_on").alias("first_landed_on"), F.max("landed_on").alias("last_landed_on"))
    return out.where(F.col("rows") > 1).select(
        "starfire_incident_id", F.col("rows").cast("long"), F.col("batches").cast("long"),
        F.col("versions").cast("long"), "first_landed_on", "last_landed_on")


def reported_duration_mismatch(records: DataFrame) -> DataFrame:
    t = {c: parse_dispatch_time(c) for c, _ in TIME_REASONS}
    metrics = [
        ("dispatch", "dispatch_response_seconds_qy",
         seconds_between(t["incident_datetime"], t["first_assignment_datetime"])),
        ("response", "incident_response_seconds_qy",
         seconds_between(t["incident_datetime"], t["first_on_scene_datetime"])),
        ("travel", "incident_travel_tm_seconds_qy",
         seconds_between(t["first_activation_datetime"], t["first_on_scene_datetime"])),
    ]
    rows = records.select("starfire_incident_id", "landed_on", F.explode(F.array(*[
        F.struct(F.lit(name).alias("metric"), F.col(reported).alias("reported"),
                 computed.alias("computed")) for name, reported, computed in metrics])).alias("m"))
    rows = rows.select("starfire_incident_id", "landed_on", "m.metric", "m.reported", "m.computed")
    return (rows.where(F.col("reported").isNotNull() & F.col("computed").isNotNull()
                       & (F.col("reported") != F.col("computed")))
                .withColumn("difference", (F.col("reported") - F.col("computed")).cast("long")))


def lifecycle_order_violations(records: DataFrame) -> DataFrame:
    t = {c: parse_dispatch_time(c) for c, _ in TIME_REASONS}
    checks = [
        ("assignment_before_incident", "incident_datetime", "first_assignment_datetime"),
        ("activation_before_assignment", "first_assignment_datetime", "first_activation_datetime"),
        ("on_scene_before_assignment", "first_assignment_datetime", "first_on_scene_datetime"),
        ("close_before_incident", "incident_datetime", "incident_close_datetime"),
    ]
    rows = records.select("starfire_incident_id", "landed_on", F.explode(F.array(*[
        F.struct(F.lit(name).alias("violation"),
                 seconds_between(t[earlier], t[later]).alias("seconds"))
        for name, earlier, later in checks])).alias("c"))
    return (rows.select("starfire_incident_id", "landed_on", "c.violation", "c.seconds")
                .where(F.col("seconds") < 0))


def _as_text(c: str, kind) -> F.Column:
    if isinstance(kind, T.DateType):
        return F.date_format(F.col(c), "yyyy-MM-dd")
    return F.col(c).cast("string")


def column_profile(records: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, distinct non-NULL values, and min and max in the column's order.

    Counts, minima and maxima come from one pass that returns a single row. For distinct
    counts each column is read on its own, so that a task holds the values of one column
    only; map-side partial aggregation collapses repeated values before the shuffle.
    """
    fields = records.schema.fields
    one = records.agg(F.count(F.lit(1)).alias("_rows"), *[
        x for f in fields for x in (
            F.count(f.name).alias(f"n_{f.name}"),
            F.min(f.name).alias(f"lo_{f.name}"), F.max(f.name).alias(f"hi_{f.name}"))])
    stats = one.select(F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col("_rows").cast("long").alias("rows"),
                 (F.col("_rows") - F.col(f"n_{f.name}")).cast("long").alias("nulls"),
                 _as_text(f"lo_{f.name}", f.dataType).alias("min_value"),
                 _as_text(f"hi_{f.name}", f.dataType).alias("max_value"))
        for f in fields])).alias("s")).select("s.*")
    pairs = reduce(DataFrame.union, [
        records.select(F.lit(f.name).alias("column_name"), _as_text(f.name, f.dataType).alias("value"))
        for f in fields]).where(F.col("value").isNotNull())
    distinct = (pairs.distinct().groupBy("column_name")
                     .agg(F.count(F.lit(1)).cast("long").alias("distinct_values")))
    return (stats.join(distinct, "column_name", "left")
                 .select("column_name", "rows", "nulls",
                         F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"),
                         "min_value", "max_value"))


def geography_code_conflicts(records: DataFrame) -> DataFrame:
    z = F.trim("zipcode")
    rows = (records.where(z.isNotNull() & (z != "") & F.col("incident_borough").isNotNull())
                   .select(z.alias("zip"), norm_upper("incident_borough").alias("borough")))
    per = rows.groupBy("zip", "borough").agg(F.count(F.lit(1)).alias("c"))
    out = per.groupBy("zip").agg(
        F.array_sort(F.collect_list("borough")).alias("boroughs"),
        F.sum("c").alias("rows"),
        F.min(F.struct((-F.col("c")).alias("neg"), F.col("borough").alias("b"))).alias("top"))
    return (out.where(F.size("boroughs") >= 2)
               .select("zip", "boroughs", F.col("rows").cast("long"),
                       F.col("top.b").alias("top_borough"),
                       ((-F.col("top.neg")) / F.col("rows")).cast("double").alias("top_share")))


def normalized_location_dimension(records: DataFrame) -> DataFrame:
    cols = {
        "borough": norm_upper("incident_borough"),
        "zip5": zip5("zipcode"),
        "police_precinct": F.col("policeprecinct"),
        "city_council_district": F.col("citycouncildistrict"),
        "community_district": F.col("communitydistrict"),
        "community_school_district": F.col("communityschooldistrict"),
        "congressional_district": F.col("congressionaldistrict"),
    }
    rows = records.select(*[c.alias(n) for n, c in cols.items()])
    rows = rows.withColumn("location_key", surrogate_key(*[F.col(n) for n in cols]))
    out = rows.groupBy("location_key").agg(
        F.min(F.struct(*[F.col(n) for n in cols])).alias("v"), F.count(F.lit(1)).alias("rows"))
    return out.select("location_key", *[F.col("v")[n].alias(n) for n in cols],
                      F.col("rows").cast("long"))


def alarm_box_history(records: DataFrame) -> DataFrame:
    """Type-2 history of each box's location text across landing batches.

    The batch location is the text on most of that batch's rows for the box
    (ties to the smallest). A new version starts whenever it changes from the
    previous batch. Windows run over one row per (box, batch).
    """
    rows = (records.select(norm_upper("alarm_box_borough").alias("borough"), "alarm_box_number",
                           "alarm_box_location", "landed_on")
                   .where(F.col("borough").isNotNull() & F.col("alarm_box_number").isNotNull()
                          & F.col("alarm_box_location").isNotNull()))
    per = rows.groupBy("borough", "alarm_box_number", "landed_on", "alarm_box_location").agg(
        F.count(F.lit(1)).alias("c"))
    batch = per.groupBy("borough", "alarm_box_number", "landed_on").agg(
        F.min(F.struct((-F.col("c")).alias("neg"),
                       F.col("alarm_box_location").alias("loc"))).alias("top"))
    batch = batch.select("borough", "alarm_box_number", "landed_on",
                         F.col("top.loc").alias("alarm_box_location"))
    box = Window.partitionBy("borough", "alarm_box_number").orderBy("landed_on")
    batch = batch.withColumn("_prev", F.lag("alarm_box_location").over(box))
    versions = batch.where(F.col("_prev").isNull() | (F.col("_prev") != F.col("alarm_box_location")))
    versions = versions.withColumn("valid_to", F.lead("landed_on").over(box))
    return versions.select("borough", "alarm_box_number", F.col("landed_on").alias("valid_from"),
                           "valid_to", F.col("valid_to").isNull().alias("is_current"),
                           "alarm_box_location")
