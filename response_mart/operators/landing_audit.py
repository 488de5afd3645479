"""Line-level audit of landed CSV files and reconciliation with the landing manifest.

Lines are classified with built-in expressions: a final carriage return is
dropped, quoted runs (which may hold commas and doubled quotes) are masked
before commas are counted, and the first field is read with Spark's CSV parser.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEADER_FIRST_FIELD = "STARFIRE_INCIDENT_ID"
SOURCE_FIELD_COUNT = 29
CSV_OPTIONS = {"quote": '"', "escape": '"'}


def line_text(c="line") -> F.Column:
    """The line without a final carriage return."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, "\r$", "")


def field_count(text: F.Column) -> F.Column:
    """Fields of a line. Quoted fields of any length are matched without backtracking."""
    masked = F.regexp_replace(text, r'"[^"]*+(?:""[^"]*+)*+"', "q")
    return F.size(F.split(masked, ",", -1))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Adds text, blank, header, data and field count to each landed line."""
    text = line_text()
    first = F.from_csv(text, "f1 string", CSV_OPTIONS)["f1"]
    blank = text == ""
    header = ~blank & (F.upper(F.trim(first)) == HEADER_FIRST_FIELD)
    header = F.coalesce(header, F.lit(False))
    return lines.withColumns({"text": text, "blank": blank, "header": header}).withColumns({
        "data": ~F.col("blank") & ~F.col("header"), "fields": field_count(F.col("text"))})


def csv_landing_audit(lines: DataFrame) -> DataFrame:
    c = classify_lines(lines)

    def n(cond):
        return F.count(F.when(cond, 1)).cast("long")

    return c.groupBy("file_name").agg(
        F.min("landed_on").alias("landed_on"), F.count(F.lit(1)).cast("long").alias("lines"),
        n(F.col("blank")).alias("blank_lines"), n(F.col("header")).alias("header_lines"),
        n(F.col("data")).alias("data_lines"),
        n(F.col("data") & (F.col("fields") < SOURCE_FIELD_COUNT)).alias("short_lines"),
        n(F.col("data") & (F.col("fields") > SOURCE_FIELD_COUNT)).alias("long_lines"))


def manifest_reconciliation(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    listed = manifest.select("file_name", "declared_rows", "file_bytes").distinct()
    counted = classify_lines(lines).groupBy("file_name").agg(
        F.count(F.when(F.col("data"), 1)).cast("long").alias("counted_rows"),
        F.sum(F.octet_length("line") + 1).cast("long").alias("counted_bytes"))
    j = listed.join(counted, "file_name", "full")
    status = (F.when(F.col("counted_rows").isNull(), "missing_file")
               .when(F.col("declared_rows").isNull(), "unlisted_file")
               .when(F.col("declared_rows") != F.col("counted_rows"), "count_mismatch")
               .when(F.col("file_bytes") != F.col("counted_bytes"), "bytes_mismatch")
               .otherwise("match"))
    return j.select("file_name", "declared_rows", "counted_rows", "file_bytes", "counted_bytes",
                    status.alias("status"))
