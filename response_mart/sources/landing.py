"""The landing zone: source CSV exports, landed day folders and typed batches.

Landing copies one source export into ``<landing_root>/ingest_on=yyyy_MM_dd``
as headerless CSV, replacing only that day's folder. Curation reads a landed
day with an explicit 29-field schema (never inferred), types it and loads it
into the curated table. File ingestion reads landed files line by line, a large
file in several tasks, and every record keeps its file and line number.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from response_mart.functions.text import strict_int, strip_space
from response_mart.functions.times import parse_dispatch_time
from response_mart.operators.landing_audit import CSV_OPTIONS, classify_lines
from response_mart.schemas import (INT_COLUMNS, MISSPELLED_COLUMNS, SOURCE_COLUMNS,
                                   SOURCE_FROM, TIME_COLUMNS, raw_text_schema)

FIELD_COUNT = len(SOURCE_COLUMNS)
POSITIONAL = [f"c{i}" for i in range(1, FIELD_COUNT + 1)]


def positional_schema() -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in POSITIONAL])


def day_folder(landing_root: str, day: str) -> str:
    """``<landing_root>/ingest_on=yyyy_MM_dd`` for a ``yyyy-MM-dd`` day."""
    d = dt.date.fromisoformat(day)
    return f"{landing_root.rstrip('/')}/ingest_on={d:%Y_%m_%d}"


def clean_fields(df: DataFrame) -> DataFrame:
    """Trim every field of surrounding white space; empty text becomes NULL."""
    return df.select(*[F.nullif(strip_space(c), F.lit("")).alias(c) for c in df.columns])


def read_source_export(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """A source CSV export as positional text, 29 fields.

    By default a header line is read as a data row, as the landing zone keeps
    it; ``header=True`` skips the first line of each file. Blank lines are
    skipped; short lines get NULLs, extra fields are dropped.
    """
    raw = (spark.read.schema(positional_schema()).options(**CSV_OPTIONS)
                .option("header", header).option("mode", "PERMISSIVE").csv(path))
    return clean_fields(raw)


def land_source_extract(spark: SparkSession, source_path: str, landing_root: str,
                        day: str, header: bool = False) -> DataFrame:
    """Writes one export to that day's landing folder (replacing it) and returns the landed rows."""
    target = day_folder(landing_root, day)
    (read_source_export(spark, source_path, header).write.mode("overwrite").options(**CSV_OPTIONS)
        .option("header", False).csv(target))
    return read_landed_day(spark, landing_root, day, positional=True)


def read_landed_day(spark: SparkSession, landing_root: str, day: str,
                    positional: bool = False) -> DataFrame:
    """One landed day, read with the fixed 29-field schema."""
    schema = positional_schema() if positional else raw_text_schema()
    return (spark.read.schema(schema).options(**CSV_OPTIONS).option("mode", "PERMISSIVE")
                 .csv(day_folder(landing_root, day)))


def type_records(text: DataFrame, keep: list[str] = ()) -> DataFrame:
    """29 text fields to typed columns: strict 32-bit integers, parsed times, other text kept.

    The misspelled tenth field is renamed to its proper name.
    """
    text = text.withColumnsRenamed(
        {k: v for k, v in MISSPELLED_COLUMNS.items() if k in text.columns})
    cols = []
    for c in SOURCE_COLUMNS:
        if c in INT_COLUMNS:
            cols.append(strict_int(c).alias(c))
        elif c in TIME_COLUMNS:
            cols.append(parse_dispatch_time(c).alias(c))
        else:
            cols.append(F.col(c))
    return text.select(*keep, *cols)


def curated_batch(spark: SparkSession, landing_root: str, day: str,
                  source_from: str = SOURCE_FROM) -> DataFrame:
    """A landed day as curated rows: typed, with ingest_on and source_from."""
    typed = type_records(read_landed_day(spark, landing_root, day))
    return typed.select("*", F.to_date(F.lit(day)).alias("ingest_on"),
                        F.lit(source_from).alias("source_from"))


def file_lines(pieces: DataFrame, landing_root: str) -> DataFrame:
    """One row per line of each file: source_file (path under the landing root), line_number, line.

    ``pieces`` has the lines as Spark's text reader yields them, with ``file_path`` and
    ``file_block_start`` of the piece of a file each was read from. Lines keep their order
    inside a piece, so a line's number is its place there plus the lines of earlier pieces;
    only one row per piece is shuffled, and sent to the tasks that read the lines.
    """
    root = landing_root.rstrip("/")
    piece = ["file_path", "file_block_start"]
    rows = pieces.withColumn("row", F.monotonically_increasing_id())
    earlier = Window.partitionBy("file_path").orderBy("file_block_start").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(*piece).agg(F.min("row").alias("first_row"), F.count(F.lit(1)).alias("n")).select(
        *piece, "first_row", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("lines_before"))
    # The path comes percent-encoded; a plus sign in it is a plus sign.
    path = F.url_decode(F.replace("file_path", F.lit("+"), F.lit("%2B")))
    return rows.join(F.broadcast(starts), piece).select(
        F.regexp_replace(path, r"^.*?\Q" + root + r"\E/", "").alias("source_file"),
        (F.col("lines_before") + F.col("row") - F.col("first_row") + 1).cast("int").alias("line_number"),
        F.col("value").alias("line"))


def ingest_lines(lines: DataFrame) -> DataFrame:
    """Data lines (non-blank, not a header) typed into curated rows with file and line kept.

    Fields are CSV-unquoted, trimmed, empty as NULL, typed as in curation.
    ``ingest_on`` is the file's landing day, from its ``ingest_on=yyyy_MM_dd`` folder.
    """
    c = classify_lines(lines).where(F.col("data"))
    ddl = ", ".join(f"{p} string" for p in POSITIONAL)
    parsed = F.from_csv(F.col("text"), ddl, CSV_OPTIONS)
    day = F.to_date(F.regexp_extract("source_file", r"ingest_on=(\d{4}_\d{2}_\d{2})", 1),
                    "yyyy_MM_dd")
    fields = c.select("source_file", "line_number", day.alias("ingest_on"), parsed.alias("r"))
    cleaned = fields.select("source_file", "line_number", "ingest_on", *[
        F.nullif(strip_space(F.col("r")[p]), F.lit("")).alias(n)
        for p, n in zip(POSITIONAL, SOURCE_COLUMNS)])
    return type_records(cleaned, keep=["source_file", "line_number", "ingest_on"])
