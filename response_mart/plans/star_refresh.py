"""A stored star schema that follows its incidents change by change.

A full rebuild reads every incident for any correction. Here a feed of changes reads and
rewrites only the buckets that its incidents, locations and alarm boxes fall in:

- ``incident_state``, with the fields that the star is made of, and ``fact_response_times``, in buckets by incident id;
- ``location_rows`` and ``alarm_rows``: each dimension row with the number of incidents
  that have it, so that a row is known to be gone once no incident is left;
- ``response_sums``: seconds and counts by calendar grain, location and alarm box, from
  which the flagship aggregate is added up.

New buckets are written once, to a folder of their refresh, and logged before the tables are
pointed to them. A refresh finishes what an earlier one has logged, so a stop at any point
loses and repeats nothing. Replaced buckets stay in their folders until someone removes them.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from response_mart.functions.times import parse_dispatch_time, seconds_between
from response_mart.operators import star
from response_mart.operators.calendar import CALENDAR_END, CALENDAR_START, in_calendar
from response_mart.schemas import INCIDENT_ID, TIME_COLUMNS
from response_mart.session import path_exists, unique_name
from response_mart.sources.warehouse import Warehouse, written_partitions

#: For up to some million incidents. With more, choose as many as make a bucket fill a file or a few.
BUCKETS = 16
STATE, FACTS, LOCATIONS, ALARMS, SUMS = TABLES = (
    "incident_state", "fact_response_times", "location_rows", "alarm_rows", "response_sums")
AGGREGATE = "avg_response_time"
MEASURES = {"location_rows": ["incidents"], "alarm_rows": ["incidents"], "response_sums": ["facts", "seconds", "responses"]}
GRAIN = ["year_number", "month_of_year", "day_of_week", "location_key", "alarm_key"]
FACT_TIMES = ["incident_datetime", "first_assignment_datetime", "first_on_scene_datetime"]
#: The source columns that the star is made of.
STAR_FIELDS = [INCIDENT_ID, *FACT_TIMES, *(source for source, _ in star.LOCATION_FIELDS + star.ALARM_FIELDS)]
LOG_SCHEMA = "refresh string, state string, at long"


def _in_bucket(df: DataFrame, key: str, buckets: int) -> DataFrame:
    return df.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int"))


def _state(records: DataFrame, change_id, deleted) -> DataFrame:
    """Records as rows of the state: the star's fields with parsed times, and the change that set them."""
    fields = [parse_dispatch_time(name).alias(name) if name in TIME_COLUMNS else F.col(name) for name in STAR_FIELDS]
    return records.select(*fields, change_id.cast("long").alias("last_change_id"), deleted.alias("deleted"))


def _latest(state: DataFrame) -> DataFrame:
    """One row per incident: the greatest change id decides, and deleted incidents stay as marks."""
    rest = [*STAR_FIELDS[1:], "deleted"]
    return state.groupBy(INCIDENT_ID).agg(F.max(F.struct("last_change_id", *rest)).alias("row")).select(INCIDENT_ID, "row.*")


def _live(state: DataFrame, sign: int) -> DataFrame:
    """The star's fields of incidents that are not deleted, to count ``sign`` times each."""
    return state.where("not deleted").select(*STAR_FIELDS, F.lit(sign).alias("sign"))


def _of(table: DataFrame, buckets: list[int]) -> DataFrame:
    return table.where(F.col("bucket").isin(buckets))


def _fill(wh: Warehouse, rows: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write tables' new buckets to a refresh's folder."""
    for name, df in rows.items():
        df.write.partitionBy(*[column for column in df.columns if column == "bucket"]).option("compression", "zstd").parquet(f"{folder}/{name}")
    return {name: wh.spark.read.schema(df.schema).parquet(f"{folder}/{name}").select(df.columns) for name, df in rows.items()}


def _sum_up(rows: DataFrame, buckets: int) -> dict[str, DataFrame]:
    """Dimension rows and response sums of curated rows that count ``sign`` times each."""
    rows = rows.withColumns({"location_key": star.location_key(), "alarm_key": star.alarm_key()})

    def members(fields: list[tuple[str, str]], key: str) -> DataFrame:
        names = [name for _, name in fields]
        named = star.fill_sentinels(rows.select(key, *[F.col(source).alias(name) for source, name in fields], "sign"), names)
        return _in_bucket(named.groupBy(key, *names).agg(F.sum("sign").alias("incidents")), key, buckets)

    day, seconds = F.to_date("incident_datetime"), seconds_between("first_assignment_datetime", "first_on_scene_datetime")
    grain = rows.where(in_calendar(day, CALENDAR_START, CALENDAR_END)).select(
        F.year(day).alias("year_number"), F.month(day).alias("month_of_year"), F.dayofweek(day).alias("day_of_week"),
        "location_key", "alarm_key", "sign", seconds.alias("seconds"))
    sums = grain.groupBy(*GRAIN).agg(
        F.sum("sign").alias("facts"), F.sum(F.col("sign") * F.col("seconds")).alias("seconds"),
        F.sum(F.when(F.col("seconds").isNotNull(), F.col("sign")).otherwise(0)).alias("responses"))
    return {LOCATIONS: members(star.LOCATION_FIELDS, "location_key"), ALARMS: members(star.ALARM_FIELDS, "alarm_key"),
            SUMS: _in_bucket(sums.fillna(0, ["seconds"]), "alarm_key", buckets)}


def _add(table: DataFrame, change: DataFrame, buckets: list[int], measures: list[str]) -> DataFrame:
    """The ``buckets`` that ``change`` touches, with its measures added. Rows that reach zero stay, so that no bucket is ever left out."""
    both = _of(table, buckets).select(change.columns).union(change)
    return both.groupBy(*[name for name in change.columns if name not in measures]).agg(*[F.sum(name).alias(name) for name in measures])


def _aggregate(sums: DataFrame, locations: DataFrame, alarms: DataFrame) -> DataFrame:
    """The flagship aggregate: each sum counts once for every location row and alarm row of its keys."""
    places = locations.where("incidents > 0").groupBy("location_key", "incident_borough", "zipcode", "police_precinct").agg(F.count("*").alias("places"))
    levels = alarms.where("incidents > 0").groupBy("alarm_key", "alarm_level_index_description").agg(F.count("*").alias("levels"))
    weight = F.col("places") * F.col("levels")
    totals = sums.where("facts > 0").join(places, "location_key").join(levels, "alarm_key").groupBy(*star.FLAGSHIP_GROUPS).agg(
        *[F.sum(F.col(name) * weight).alias(name) for name in ("seconds", "responses")])
    return totals.select(*star.FLAGSHIP_GROUPS, F.when(F.col("responses") > 0, F.col("seconds") / F.col("responses"))
                         .cast("double").alias("avg_response_time_seconds"))


def _log(wh: Warehouse) -> str:
    return wh.path("star_refresh_log")


def _note(wh: Warehouse, refresh: str, state: str) -> None:
    wh.spark.createDataFrame([(refresh, state, time.time_ns())], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(_log(wh))


def _put_in_place(wh: Warehouse, folder: str) -> None:
    for name in TABLES:
        reader = wh.spark.read.schema(wh.table(name).schema) if wh.exists(name) else wh.spark.read
        wh.overwrite_partitions(reader.parquet(f"{folder}/{name}"), name, "bucket", f"{folder}/{name}")
    # Where all incidents of a bucket are deleted, it has no facts left.
    states, facts = ({*written_partitions(wh.spark, f"{folder}/{name}", "bucket")} for name in (STATE, FACTS))
    wh.point_partitions(FACTS, "bucket", sorted(states - facts), f"{folder}/{FACTS}")
    wh.store_version(_aggregate(*(wh.table(name) for name in (SUMS, LOCATIONS, ALARMS))), AGGREGATE)
    _note(wh, folder, "in place")


def finish_refreshes(wh: Warehouse) -> None:
    """Put in place what an earlier refresh has written but not finished; everything, if the catalog doesn't know the tables."""
    if path_exists(wh.spark, _log(wh)):
        known = all(wh.exists(name) for name in (*TABLES, AGGREGATE))
        states = wh.spark.read.schema(LOG_SCHEMA).parquet(_log(wh)).groupBy("refresh").agg(
            F.max(F.col("state") == "in place").alias("done"), F.min("at").alias("at"))
        for row in states.orderBy("at").collect():
            if not (known and row["done"]):
                _put_in_place(wh, row["refresh"])


def _commit(wh: Warehouse, folder: str) -> DataFrame:
    _note(wh, folder, "written")
    _put_in_place(wh, folder)
    return wh.table(AGGREGATE)


def dimension(wh: Warehouse, table: str) -> DataFrame:
    """The rows of a dimension that some incident has."""
    return wh.table(table).where("incidents > 0").drop("incidents", "bucket")


def _new_folder(wh: Warehouse) -> str:
    return f"{wh.path('star_refreshes')}/{unique_name('refresh')}"


def _facts(state: DataFrame, buckets: int) -> DataFrame:
    """Facts of the state's incidents, in their buckets."""
    return _in_bucket(state.where("not deleted"), INCIDENT_ID, buckets).select(
        star.fact_key().alias("fact_response_time_key"), star.location_key().alias("location_key"), star.alarm_key().alias("alarm_key"), *FACT_TIMES, "bucket")


def start_star(wh: Warehouse, incidents: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Build all tables from one row per incident, in so many buckets; returns the aggregate."""
    folder = _new_folder(wh)
    state = _fill(wh, {STATE: _in_bucket(_state(incidents, F.lit(None), F.lit(False)), INCIDENT_ID, buckets)}, folder)[STATE]
    made = _fill(wh, {FACTS: _facts(state, buckets), **_sum_up(state.withColumn("sign", F.lit(1)), buckets)}, folder)
    for name, df in {STATE: state, **made}.items():
        wh.create_partitioned(name, df.schema, "bucket")
    return _commit(wh, folder)


def refresh_star(wh: Warehouse, changes: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Carry changes of incidents into the star and its aggregate, and return that.

    Per incident the greatest change id decides. Applying changes again, in any order or
    split, gives the same tables. ``buckets`` is the number that the star was started with.
    """
    finish_refreshes(wh)
    folder = _new_folder(wh)

    def written(name: str) -> list[int]:
        return written_partitions(wh.spark, f"{folder}/{name}", "bucket")

    latest = _latest(_state(changes, F.col("change_id"), F.col("change_type") == "delete"))
    latest = _fill(wh, {"changes": _in_bucket(latest, INCIDENT_ID, buckets)}, folder)["changes"]
    if not written("changes"):
        return wh.table(AGGREGATE)
    before = _of(wh.table(STATE), written("changes")).select(latest.columns)
    after = _fill(wh, {STATE: _in_bucket(_latest(before.union(latest)), INCIDENT_ID, buckets)}, folder)[STATE]
    # What the sums lose and gain follows from the changed incidents alone. One without an id is in no sum.
    old = _fill(wh, {"replaced": before.drop("bucket").join(latest.select(INCIDENT_ID), INCIDENT_ID, "left_semi")}, folder)["replaced"]
    new = _latest(old.union(latest.drop("bucket").where(F.col(INCIDENT_ID).isNotNull())))
    delta = _fill(wh, {"delta": _live(old, -1).union(_live(new, 1))}, folder)["delta"]
    parts = _fill(wh, {f"{name}_change": change for name, change in _sum_up(delta, buckets).items()}, folder)
    _fill(wh, {FACTS: _facts(after, buckets), **{
        name: _add(wh.table(name), parts[f"{name}_change"], written(f"{name}_change"), measures) for name, measures in MEASURES.items()}}, folder)
    return _commit(wh, folder)
