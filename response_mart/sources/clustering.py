"""Storing a table so that filters on any of several columns skip most of its files.

Each column is cut into bands of about equal weight, and rows are ordered along a curve
that goes through neighbouring bands of all columns in turn (their band numbers' bits
interleaved). A file then holds a narrow range of each column, which Parquet's own
statistics tell a reader.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bands per column as a power of two.
BITS = 4


def band(df: DataFrame, value: Column, bits: int = BITS) -> Column:
    """Number of the band that ``value`` falls in; NULL is in the first.

    Bands are cut from the counts of distinct values, so ``value`` should have few, such
    as days or postal codes.
    """
    counts = df.select(value.alias("value")).where("value is not null").groupBy("value").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("value")) - F.col("n")
    share = before / F.sum("n").over(Window.partitionBy())
    cuts = counts.select("value", F.floor(share * (1 << bits)).alias("band")).groupBy("band").agg(F.min("value").alias("start"))
    starts = [F.lit(row["start"]) for row in cuts.orderBy("band").collect()][1:]
    passed = [F.when(value >= start, 1).otherwise(0) for start in starts]
    return reduce(Column.__add__, passed, F.lit(0))


def cluster(df: DataFrame, values: list[Column], files: int, bits: int = BITS) -> DataFrame:
    """``df`` dealt to ``files`` partitions of like size, each narrow in all ``values``; write it as it is."""
    bands = [band(df, value, bits) for value in values]
    curve = reduce(Column.bitwiseOR, [
        F.shiftleft(F.shiftright(number, bit).bitwiseAND(F.lit(1)), bit * len(bands) + i)
        for i, number in enumerate(bands) for bit in range(bits)])
    names = df.columns
    # A hash of the row parts what one place on the curve has too much of.
    placed = df.withColumns({"_curve": curve, "_row": F.xxhash64(*names)})
    return placed.repartitionByRange(files, "_curve", "_row").sortWithinPartitions("_curve").select(names)


def files_to_read(table: DataFrame, filters: dict[str, Column]) -> DataFrame:
    """For each filter column and value: its rows, the table's files, and those whose range of the column has the value.

    ``filters`` names text expressions over the table's columns, each with few values.
    """
    rows = table.select(F.col("_metadata.file_path").alias("file"), F.explode(F.array(*[
        F.struct(F.lit(name).alias("filter_column"), value.alias("filter_value")) for name, value in filters.items()])).alias("f")).select("file", "f.*")
    counts = rows.groupBy("file", "filter_column", "filter_value").agg(F.count("*").alias("n"))
    files = counts.agg(F.count_distinct("file").alias("files"))
    ranges = counts.groupBy("file", "filter_column").agg(F.min("filter_value").alias("least"), F.max("filter_value").alias("most"))
    values = counts.where("filter_value is not null").groupBy("filter_column", "filter_value").agg(F.sum("n").alias("rows"))
    met = values.join(ranges, "filter_column").where("filter_value between least and most")
    return met.groupBy("filter_column", "filter_value", "rows").agg(F.count("*").alias("files_to_read")).crossJoin(F.broadcast(files)).select(
        "filter_column", "filter_value", "rows", "files", "files_to_read")
