"""Gaps-and-islands: runs of events per key separated by more than a quiet gap.

A busy key (one alarm box can report a tenth of all records) must not be ordered
in one task, so events are first joined into runs inside each (key, day). Runs that
touch across midnight are then joined per key. A day has at most as many runs as
gaps fit into it (24 for a gap of an hour), however many events there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _numbered(rows: DataFrame, parts: list[str], start: str, end: str, gap_seconds: int, name: str) -> DataFrame:
    """Numbers the runs of rows in order of ``start``: one begins more than the gap after the row before has ended."""
    order = Window.partitionBy(*parts).orderBy(start)
    quiet = F.unix_seconds(start) - F.unix_seconds(F.lag(end).over(order)) > gap_seconds
    return rows.withColumn("begins", F.coalesce(quiet, F.lit(True)).cast("int")).withColumn(
        name, F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))


def episodes(events: DataFrame, keys: list[str], at: str, gap_seconds: int) -> DataFrame:
    """One row per episode: keys, start, end (last event time) and event count.

    Consecutive events of a key at most ``gap_seconds`` apart (equal times
    included) belong to the same episode. Events without a key or time are left out.
    """
    dated = events.select(*keys, F.col(at).alias("at")).dropna().withColumn("day", F.to_date("at"))
    runs = _numbered(dated, [*keys, "day"], "at", "at", gap_seconds, "run").groupBy(*keys, "day", "run").agg(
        F.min("at").alias("run_start"), F.max("at").alias("run_end"), F.count(F.lit(1)).alias("events"))
    return _numbered(runs, keys, "run_start", "run_end", gap_seconds, "episode").groupBy(*keys, "episode").agg(
        F.min("run_start").alias("episode_start"), F.max("run_end").alias("episode_end"), F.sum("events").alias("incidents")).drop("episode")
