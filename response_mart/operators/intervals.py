"""Overlap measures over time intervals: peak concurrency per day, load per clock hour.

Intervals are split at day (or hour) boundaries first, so every later step works
inside one (key, day) or (key, hour) cell. A borough's whole history never has
to be ordered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _micro():
    return F.expr("INTERVAL 1 MICROSECOND")


def split_by_day(intervals: DataFrame, start: str, end: str) -> DataFrame:
    """One row per (interval, day it overlaps) with the interval clipped to that day.

    Intervals are half-open [start, end) with end after start.
    """
    days = F.sequence(F.to_date(start), F.to_date(F.col(end) - _micro()))
    pieces = intervals.withColumn("day", F.explode(days))
    day_start = F.to_timestamp(F.col("day"))
    day_end = F.to_timestamp(F.date_add("day", 1))
    return pieces.withColumns({"piece_start": F.greatest(F.col(start), day_start),
                               "piece_end": F.least(F.col(end), day_end)})


def peak_open_per_day(intervals: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Largest number of a key's intervals open at one instant, per key and day.

    Within a day, a sweep adds one at each piece start and removes one at each
    piece end, ends before starts at the same instant (half-open intervals
    touching end to start do not overlap). The running count's maximum is the peak.
    """
    pieces = split_by_day(intervals.select(key, start, end), start, end)
    events = pieces.select(
        key, "day", F.explode(F.array(
            F.struct(F.col("piece_start").alias("at"), F.lit(1).alias("delta")),
            F.struct(F.col("piece_end").alias("at"), F.lit(-1).alias("delta")))).alias("e"))
    w = (Window.partitionBy(key, "day").orderBy("e.at", "e.delta")
               .rowsBetween(Window.unboundedPreceding, 0))
    running = events.withColumn("open", F.sum("e.delta").over(w))
    return running.groupBy(key, "day").agg(F.max("open").cast("long").alias("peak_open"))


def load_per_hour(intervals: DataFrame, key: str, start: str, end: str,
                  weight: str) -> DataFrame:
    """Sum over intervals of weight x overlapping seconds / 3600, per key and clock hour."""
    hours = F.sequence(F.date_trunc("hour", start), F.date_trunc("hour", F.col(end) - _micro()),
                       F.expr("INTERVAL 1 HOUR"))
    pieces = intervals.select(key, start, end, weight, F.explode(hours).alias("hour_start"))
    hour_end = F.col("hour_start") + F.expr("INTERVAL 1 HOUR")
    overlap = (F.unix_micros(F.least(F.col(end), hour_end))
               - F.unix_micros(F.greatest(F.col(start), F.col("hour_start")))) / 1e6
    return pieces.groupBy(key, "hour_start").agg(
        (F.sum(F.col(weight) * overlap) / 3600.0).cast("double").alias("unit_load"))


def open_at(points: DataFrame, intervals: DataFrame, key: str, at: str, start: str, end: str) -> DataFrame:
    """``points`` with ``open``: how many of the key's intervals hold the instant ``at``.

    An interval holds its start but not its end. Starts less ends up to an instant
    are the open intervals, so each interval is two events wherever it reaches. A
    day's events are summed up within the day; the balance of all days before comes
    from daily totals.
    """
    point = F.struct(*points.columns)
    events = points.select(key, F.col(at).alias("instant"), F.lit(0).alias("delta"), point.alias("point")).unionByName(
        intervals.select(key, F.explode(F.array(
            F.struct(F.col(start).alias("instant"), F.lit(1).alias("delta")),
            F.struct(F.col(end).alias("instant"), F.lit(-1).alias("delta")))).alias("e")).select(key, "e.*"),
        allowMissingColumns=True).withColumn("day", F.to_date("instant"))
    daily = events.groupBy(key, "day").agg(F.sum("delta").alias("change"))
    days_before = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = daily.select(key, "day", F.coalesce(F.sum("change").over(days_before), F.lit(0)).alias("carried"))
    # The range frame takes in all events of the same instant.
    so_far = Window.partitionBy(key, "day").orderBy("instant").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (events.withColumn("within", F.sum("delta").over(so_far)).where("point is not null")
            .join(carried, [key, "day"]).select("point.*", (F.col("carried") + F.col("within")).alias("open")))
