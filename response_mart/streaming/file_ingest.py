"""Incremental, exactly-once ingestion of landed CSV files.

Files are picked up by a text stream over the landing root, which splits large
files over tasks. The stream's checkpoint records which files each micro-batch
holds, and a batch replaces its own folder of the table, so each file's lines are
stored exactly once however often the ingest is stopped and started. Run it
continuously, or with ``available_now=True`` to process what has landed and stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from response_mart.sources.landing import file_lines, ingest_lines
from response_mart.streaming.batchlog import BatchLog
from response_mart.streaming.sources import MAX_FILE_AGE


def landed_lines_stream(spark: SparkSession, landing_root: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """The lines of each new CSV file, with the piece of the file that each comes from."""
    reader = (spark.readStream.format("text").option("lineSep", "\n")
                   .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
                   .option("maxFileAge", MAX_FILE_AGE))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing_root).select("value", "_metadata.file_path", "_metadata.file_block_start")


def start_file_ingest(spark: SparkSession, landing_root: str, table_path: str, checkpoint: str,
                      available_now: bool = True, max_files_per_trigger: int | None = None,
                      processing_time: str = "30 seconds") -> StreamingQuery:
    """Starts the ingest: adds typed records to ``table_path``, partitioned by batch_id and ingest_on."""
    table = BatchLog(spark, table_path)

    def store(lines: DataFrame, batch_id: int) -> None:
        table.write(ingest_lines(file_lines(lines, landing_root)), batch_id, "ingest_on")

    writer = (landed_lines_stream(spark, landing_root, max_files_per_trigger).writeStream
              .foreachBatch(store).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def ingest_new_files(spark: SparkSession, landing_root: str, table_path: str,
                     checkpoint: str) -> DataFrame:
    """Processes every file landed since the last run, then returns the whole stored table."""
    start_file_ingest(spark, landing_root, table_path, checkpoint).awaitTermination()
    return spark.read.parquet(table_path).drop("batch_id")
