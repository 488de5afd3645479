"""Streaming sources: landed incident batches and the change feed, as Parquet file streams.

Both read with the table's fixed schema (never inferred). Files are taken in
arrival order; ``files_per_trigger`` bounds each micro-batch. Each stream
declares its event time with a watermark so progress reports show how far
event time has advanced; the lateness rules themselves are applied by the
consumers, per record, so results never depend on trigger size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from response_mart.functions.times import parse_dispatch_time

#: File streams skip files this much older than the newest one; far beyond any delay, so that none is lost.
MAX_FILE_AGE = "36500d"


def parquet_stream(spark: SparkSession, folder: str, schema: StructType,
                   files_per_trigger: int = 1) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", str(files_per_trigger))
                 .option("maxFileAge", MAX_FILE_AGE)
                 .option("recursiveFileLookup", "true").parquet(folder))


def change_feed_stream(spark: SparkSession, folder: str, schema: StructType,
                       files_per_trigger: int = 1, delay: str = "15 days") -> DataFrame:
    """Change records in arrival order; event time is ``changed_at``, which can be two weeks back."""
    return parquet_stream(spark, folder, schema, files_per_trigger).withWatermark(
        "changed_at", delay)


def landing_batches_stream(spark: SparkSession, folder: str, schema: StructType,
                           files_per_trigger: int = 1, delay: str = "60 days") -> DataFrame:
    """Dispatch records, one landing batch per file; event time is the parsed incident time."""
    stream = parquet_stream(spark, folder, schema, files_per_trigger)
    return (stream.withColumn("_event_time", parse_dispatch_time("incident_datetime"))
                  .withWatermark("_event_time", delay))
