"""Reading the dispatch tables and turning raw records into curated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from response_mart.functions.times import parse_dispatch_time
from response_mart.schemas import SOURCE_COLUMNS, SOURCE_FROM, TIME_COLUMNS


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One source table, stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def curate_records(records: DataFrame, batch_column: str = "landed_on",
                   source_from: str = SOURCE_FROM) -> DataFrame:
    """Raw dispatch records to curated rows: five parsed times, lineage stamped.

    The 29 source columns keep their order; ``ingest_on`` is the batch date and
    ``source_from`` the lineage label.
    """
    cols = [parse_dispatch_time(c).alias(c) if c in TIME_COLUMNS else F.col(c)
            for c in SOURCE_COLUMNS]
    return records.select(*cols, F.col(batch_column).cast("date").alias("ingest_on"),
                          F.lit(source_from).alias("source_from"))
