"""Loading lines of landed files into one partitioned table, in pieces and exactly once.

Files may arrive in parts. Each data line is told by its file and its number there, and a
load adds only lines that the table does not have, so a load that was stopped is simply
run again. The many small files that such loads leave are merged day by day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from response_mart.session import stored
from response_mart.sources.compaction import FILE_BYTES, compact, partition_files
from response_mart.sources.landing import ingest_lines
from response_mart.sources.warehouse import Warehouse

INGESTED = "ingested_dispatch"
LINE = ["source_file", "line_number"]


def load_lines(wh: Warehouse, lines: DataFrame, table: str = INGESTED) -> None:
    """Add typed rows for the data lines in ``lines`` (source_file, line_number, line) that are new to the table.

    Only the days that the lines belong to are looked at.
    """
    rows = stored(ingest_lines(lines), "lines")
    if wh.exists(table):
        days = [row[0] for row in rows.select("ingest_on").distinct().collect()]
        there = wh.table(table).where(F.col("ingest_on").isin(days)).select(*LINE)
        rows = rows.join(there, LINE, "left_anti")
    wh.append(rows.dropDuplicates(LINE), table, "ingest_on")
    wh.spark.catalog.refreshTable(wh.name(table))


def load_and_merge(wh: Warehouse, lines: DataFrame, table: str = INGESTED, file_bytes: int = FILE_BYTES) -> None:
    """Load new lines, then merge the small files of each day."""
    load_lines(wh, lines, table)
    compact(wh, table, "ingest_on", file_bytes)


def ingested_days(wh: Warehouse, table: str = INGESTED) -> DataFrame:
    """Rows, source files and data files of each day."""
    wh.spark.catalog.refreshTable(wh.name(table))
    rows = wh.table(table).groupBy("ingest_on").agg(F.count("*").alias("rows"), F.count_distinct("source_file").alias("source_files"))
    return rows.join(partition_files(wh.table(table), "ingest_on").select("ingest_on", F.col("files").alias("data_files")), "ingest_on")
