"""Declared data tests, as operators that return the violating rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values that occur more than once, with their row counts."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
              .agg(F.count(F.lit(1)).alias("failures"))
              .where(F.col("failures") > 1))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where the column is NULL."""
    return df.where(F.col(column).isNull())


def key_test_report(models: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Unique and not-null tests on each model's key, one row per violation.

    ``models`` maps a model name to (table, key column). A unique failure is a
    repeated non-NULL value with its row count; a not-null failure is one row
    with a NULL value and the number of NULL rows, only when positive.
    """
    parts = []
    for model, (df, column) in models.items():
        unique = check_unique(df, column).select(
            F.lit(model).alias("model"), F.lit(column).alias("column_name"),
            F.lit("unique").alias("test"), F.col(column).cast("string").alias("value"),
            F.col("failures").cast("long").alias("failures"))
        nulls = (df.agg(F.count(F.when(F.col(column).isNull(), 1)).alias("failures"))
                   .where(F.col("failures") > 0)
                   .select(F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                           F.lit("not_null").alias("test"), F.lit(None).cast("string").alias("value"),
                           F.col("failures").cast("long").alias("failures")))
        parts += [unique, nulls]
    return reduce(DataFrame.unionByName, parts)
