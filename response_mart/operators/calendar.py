"""The generated calendar dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Calendar bounds: first day included, last bound excluded, so 2023-12-31 is not a calendar day.
CALENDAR_START = "2005-01-01"
CALENDAR_END = "2023-12-31"


def date_spine(spark: SparkSession, start: str = CALENDAR_START,
               end: str = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` up to the day before ``end``."""
    return spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.date_sub(F.to_date(F.lit(end)), 1),
                             F.expr("INTERVAL 1 DAY"))).alias("date_day"))


def dim_dates(spine: DataFrame) -> DataFrame:
    """Calendar attributes: Sunday-based weekday and week, full month name."""
    d = F.col("date_day")
    return spine.select(
        d,
        F.dayofweek(d).alias("day_of_week"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("int").alias("week_of_year"),
        F.month(d).alias("month_of_year"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter_of_year"),
        F.year(d).alias("year_number"),
    )


def build_dim_dates(spark: SparkSession, start: str = CALENDAR_START,
                    end: str = CALENDAR_END) -> DataFrame:
    return dim_dates(date_spine(spark, start, end))


def in_calendar(date_col, start: str = CALENDAR_START, end: str = CALENDAR_END):
    """True when the date is a calendar day; NULL dates are not."""
    return (date_col >= F.to_date(F.lit(start))) & (date_col < F.to_date(F.lit(end)))
