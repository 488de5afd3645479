"""Streams over the change feed of incident records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from response_mart.functions.text import norm_upper
from response_mart.operators.changes import initial_state, live_rows, merge_changes
from response_mart.schemas import INCIDENT_ID
from response_mart.session import path_exists
from response_mart.streaming.batchlog import (BatchLog, RunningMax, TwoSlotTable, max_micros,
                                              micros_literal, run_foreach_batch)

CHANGE_FIELDS = ["change_id", "change_type", "changed_at", "received_at", "starfire_incident_id"]


class DeliveryDedupe:
    """Passes each change on once, dropping repeated deliveries of a change_id.

    The output itself is the memory, so no repeat passes however late it comes.
    Deliveries of one change carry the same ``received_at``; the output is kept in its
    order, and a batch reads only the span that its own rows were received in.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.passed = BatchLog(spark, f"{path}/passed", "change_id long, change_type string, changed_at timestamp, "
                               "received_at timestamp, starfire_incident_id string, batch_id int")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*CHANGE_FIELDS)
        first = rows.groupBy("change_id").agg(F.min(F.struct(*rows.columns)).alias("r")).select("r.*")
        prior = self.passed.read(before=batch_id)
        if prior is not None:
            received = F.unix_micros("received_at")
            low, high, undated = rows.agg(F.min(received), F.max(received), F.count_if(received.isNull())).collect()[0]
            known = F.col("received_at").between(micros_literal(low), micros_literal(high))
            if undated:
                known = known | F.col("received_at").isNull()
            first = first.join(prior.where(known).select("change_id"), "change_id", "left_anti")
        self.passed.write(first.select(*rows.columns).sortWithinPartitions("received_at"), batch_id)

    def deliveries(self) -> DataFrame:
        return self.passed.read().select(*CHANGE_FIELDS)


class ChangeUpsert:
    """Merges each micro-batch of changes into a stored incident state.

    A change applies to its id only when its change_id is greater than the one
    that last set the id, so repeated or older changes never overwrite newer
    ones, in any batching or arrival order. Deleted ids stay as tombstones.

    The state is stored in two parts: the rows it started with, written once, and
    those of the ids changed since. A batch is merged into the second part, which takes
    the place of the first part's rows, so its cost follows the changes and not the table.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = TwoSlotTable(spark, path)
        self.start = f"{self.table.path}/_start"

    def initialise(self, base: DataFrame | None) -> None:
        """Stores the starting state as the version before the first batch."""
        if self.table.version_in_slot(-1) is None and self.table.version_in_slot(0) is None:
            changed = _empty_state(self.table.spark)
            if base is not None:
                initial_state(base).write.mode("overwrite").parquet(self.start)
                changed = initial_state(self.table.spark.createDataFrame([], base.schema))
            self.table.write(changed, -1)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # Reads the previous slot and writes the other one, so the plan never
        # overwrites the files it reads.
        self.table.write(merge_changes(self.table.read(batch_id - 1), batch), batch_id)

    def state(self, version: int | None = None) -> DataFrame:
        """The whole state after a batch, by default after the latest one."""
        changed = self.table.latest() if version is None else self.table.read(version)
        if not path_exists(self.table.spark, self.start):
            return changed
        start = self.table.spark.read.parquet(self.start)
        return start.join(changed.select(INCIDENT_ID), INCIDENT_ID, "left_anti").select(*changed.columns).union(changed)


def _empty_state(spark: SparkSession) -> DataFrame:
    from response_mart.schemas import SOURCE_FIELDS
    ddl = ", ".join(f"{n} {'string' if k == 'timestamp' else k}" for n, k in SOURCE_FIELDS)
    return initial_state(spark.createDataFrame([], ddl))


def upsert_stream(spark: SparkSession, changes: DataFrame, base: DataFrame | None, path: str,
                  checkpoint: str, available_now: bool = True) -> tuple[StreamingQuery, ChangeUpsert]:
    sink = ChangeUpsert(spark, path)
    sink.initialise(base)
    return run_foreach_batch(changes, checkpoint, sink, available_now), sink


def upserted_table(sink: ChangeUpsert) -> DataFrame:
    return live_rows(sink.state())


def open_incident_counts(state: DataFrame) -> DataFrame:
    """Incidents per (borough, status) from the latest change of each id."""
    close = F.trim("incident_close_datetime")
    status = (F.when(F.col("deleted"), "deleted")
               .when(close.isNull() | (close == ""), "open").otherwise("closed"))
    borough = F.when(~F.col("deleted"), norm_upper("incident_borough"))
    return (state.select(borough.alias("borough"), status.alias("status"))
                 .groupBy("borough", "status").agg(F.count(F.lit(1)).alias("incidents")))


class OpenIncidentTracker(ChangeUpsert):
    """Keeps the latest change per incident and, after every batch, the live counts."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, f"{path}/state")
        self.counts = BatchLog(spark, f"{path}/counts")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        super().__call__(batch, batch_id)
        self.counts.write(open_incident_counts(self.state(batch_id)), batch_id)

    def live_counts(self) -> DataFrame:
        latest = self.counts.read()
        top = latest.agg(F.max("batch_id")).collect()[0][0]
        return latest.where(F.col("batch_id") == top).drop("batch_id")


# Lateness buckets of the arrival monitor: (name, lower bound in seconds), ascending.
LAG_BUCKETS = [("under_2m", None), ("2m_to_1h", 120), ("1h_to_1d", 3600), ("over_1d", 86400)]


def lag_bucket(lag: F.Column) -> F.Column:
    expr = F.lit(LAG_BUCKETS[0][0])
    for name, low in LAG_BUCKETS[1:]:
        expr = F.when(lag >= low, F.lit(name)).otherwise(expr)
    return expr


class LateChangeMonitor:
    """Per micro-batch: deliveries and largest lag per (arrival day, bucket), and the change ids seen."""

    def __init__(self, spark: SparkSession, path: str):
        self.totals = BatchLog(spark, f"{path}/totals")
        self.ids = BatchLog(spark, f"{path}/ids")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        lag = F.unix_seconds("received_at") - F.unix_seconds("changed_at")
        rows = batch.select(F.to_date("received_at").alias("arrival_day"),
                            lag_bucket(lag).alias("bucket"), lag.alias("lag"), "change_id")
        self.totals.write(rows.groupBy("arrival_day", "bucket").agg(
            F.count(F.lit(1)).alias("deliveries"), F.max("lag").alias("max_lag_seconds")), batch_id)
        self.ids.write(rows.select("arrival_day", "bucket", "change_id").distinct(), batch_id)

    def report(self) -> DataFrame:
        totals = self.totals.read().groupBy("arrival_day", "bucket").agg(
            F.sum("deliveries").cast("long").alias("deliveries"),
            F.max("max_lag_seconds").cast("long").alias("max_lag_seconds"))
        changes = (self.ids.read().select("arrival_day", "bucket", "change_id").distinct()
                   .groupBy("arrival_day", "bucket").agg(F.count(F.lit(1)).alias("changes")))
        return totals.join(changes, ["arrival_day", "bucket"]).select(
            "arrival_day", "bucket", "deliveries", "changes", "max_lag_seconds")


class HourlyChangeCounts:
    """Counts distinct changes per event-time hour and type, dropping late changes.

    A change is late when its ``changed_at`` is more than ``allowed_lateness``
    before the greatest ``changed_at`` among changes received strictly earlier.
    That watermark is kept durably: the greatest ``changed_at`` of each committed
    batch, plus a running maximum inside the batch. Batches must not split one
    arrival instant. The in-batch maximum is computed per received hour and
    then carried across hours, so no single task orders a whole batch.
    """

    def __init__(self, spark: SparkSession, path: str, allowed_lateness_seconds: int = 15 * 86400):
        self.marks = RunningMax(spark, f"{path}/watermark", "max_changed_at")
        self.counted = BatchLog(spark, f"{path}/counted")
        self.lateness = allowed_lateness_seconds

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        prev = self.marks.before(batch_id)
        rows = batch.select("change_id", "change_type", "changed_at", "received_at",
                            F.date_trunc("hour", "received_at").alias("rh"),
                            F.unix_micros("received_at").alias("rx"))
        hours = rows.groupBy("rh").agg(F.max("changed_at").alias("hmax"))
        hours = hours.withColumn("before_hour", F.max("hmax").over(
            Window.orderBy("rh").rowsBetween(Window.unboundedPreceding, -1)))
        in_hour = Window.partitionBy("rh").orderBy("rx").rangeBetween(Window.unboundedPreceding, -1)
        rows = rows.withColumn("before_in_hour", F.max("changed_at").over(in_hour))
        rows = rows.join(hours.select("rh", "before_hour"), "rh")
        earlier = F.greatest("before_in_hour", "before_hour", micros_literal(prev))
        late = (F.unix_micros("changed_at") < F.unix_micros(earlier) - self.lateness * 1_000_000)
        counted = rows.where(~F.coalesce(late, F.lit(False)))
        self.counted.write(counted.select(
            F.date_trunc("hour", "changed_at").alias("window_start"), "change_type",
            "change_id").distinct(), batch_id)
        self.marks.record(batch_id, max_micros(batch, "changed_at"))

    def report(self) -> DataFrame:
        counted = self.counted.read()
        if counted is None:
            return None
        out = (counted.select("window_start", "change_type", "change_id").distinct()
                      .groupBy("window_start", "change_type")
                      .agg(F.count(F.lit(1)).alias("changes")))
        return out.select("window_start",
                          (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                          "change_type", "changes")


__all__ = ["DeliveryDedupe", "ChangeUpsert", "upsert_stream", "upserted_table",
           "OpenIncidentTracker", "open_incident_counts", "LateChangeMonitor",
           "HourlyChangeCounts"]
