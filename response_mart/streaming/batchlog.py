"""Durable, replay-safe outputs for ``foreachBatch`` streams.

A micro-batch can be run again after a failure, with the same batch id and the
same input. Every output here is written under a folder named by the batch id
and replaces that folder, so a replayed batch leaves exactly what one run
leaves. Together with the stream's checkpoint this gives exactly-once results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from response_mart.session import path_exists


class BatchLog:
    """Rows written per micro-batch under ``<path>/batch_id=<n>``.

    ``schema`` is needed where a batch may leave no file, as an empty one with
    partitions does.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int, *partitions: str) -> None:
        df.write.mode("overwrite").partitionBy(*partitions).parquet(f"{self.path}/batch_id={batch_id}")

    def read(self, before: int | None = None) -> DataFrame | None:
        """All batches' rows (or those of batches before ``before``); None if nothing was written."""
        if not path_exists(self.spark, self.path):
            return None
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        df = reader.parquet(self.path)
        if before is not None:
            df = df.where(F.col("batch_id") < before)
        return df

    def max_before(self, column: str, batch_id: int):
        """Largest value of ``column`` over earlier batches (one aggregated value), or None."""
        df = self.read(before=batch_id)
        if df is None:
            return None
        return df.agg(F.max(column)).collect()[0][0]


class RunningMax:
    """The greatest timestamp over committed batches, kept durably per batch.

    Values are epoch microseconds, so they never pass through a host time zone.
    The running value is also held in memory for the next batch, so it is read
    back from storage only after a restart (or when batches arrive out of turn).
    """

    def __init__(self, spark: SparkSession, path: str, column: str):
        self.log = BatchLog(spark, path)
        self.column = column
        self._after = None  # (batch_id, max over batches <= batch_id)

    def before(self, batch_id: int):
        if self._after is not None and self._after[0] == batch_id - 1:
            return self._after[1]
        return self.log.max_before(self.column, batch_id)

    def record(self, batch_id: int, batch_max) -> None:
        prev = self.before(batch_id)
        self.log.write(self.log.spark.createDataFrame(
            [(batch_max,)], f"{self.column} long"), batch_id)
        values = [v for v in (prev, batch_max) if v is not None]
        self._after = (batch_id, max(values) if values else None)


class TwoSlotTable:
    """A table rewritten by every micro-batch, kept in two alternating slots.

    Batch ``n`` reads the version written by batch ``n - 1`` and writes its own
    into the other slot, so a replay of batch ``n`` still finds its input intact.
    A one-row mark beside each slot records which batch wrote it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _slot(self, version: int) -> str:
        return f"{self.path}/slot={version % 2}"

    def _mark(self, version: int) -> str:
        return f"{self.path}/_marks/slot={version % 2}"

    def write(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(self._slot(version))
        self.spark.createDataFrame([(version,)], "version long").write.mode(
            "overwrite").parquet(self._mark(version))

    def version_in_slot(self, version: int):
        if not path_exists(self.spark, self._mark(version)):
            return None
        return self.spark.read.parquet(self._mark(version)).collect()[0][0]

    def read(self, version: int) -> DataFrame:
        found = self.version_in_slot(version)
        if found != version:
            raise RuntimeError(f"version {version} of {self.path} is not stored (found {found})")
        return self.spark.read.parquet(self._slot(version))

    def latest(self) -> DataFrame:
        versions = [v for v in (self.version_in_slot(0), self.version_in_slot(1)) if v is not None]
        return self.read(max(versions))


def max_micros(df: DataFrame, column: str):
    """Largest value of a timestamp column as epoch microseconds (one aggregated value)."""
    return df.agg(F.max(F.unix_micros(column))).collect()[0][0]


def micros_literal(value) -> F.Column:
    """A timestamp literal from epoch microseconds; NULL when ``value`` is None."""
    if value is None:
        return F.lit(None).cast("timestamp")
    return F.timestamp_micros(F.lit(value))


def run_foreach_batch(stream: DataFrame, checkpoint: str, handler, available_now: bool = True,
                      processing_time: str = "30 seconds") -> StreamingQuery:
    """Starts ``handler(batch_df, batch_id)`` over a stream with a durable checkpoint."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time))
    return writer.start()
