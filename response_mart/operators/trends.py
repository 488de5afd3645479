"""How response figures move: by area over the years, and by publication as records arrive late."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from response_mart.functions.text import zip5
from response_mart.operators.incidents import incident_view
from response_mart.schemas import BATCH_DATE, INCIDENT_ID


def response_trend_by_zip5(v: DataFrame) -> DataFrame:
    """Monthly mean response seconds per five-digit ZIP and the change over twelve months.

    Incidents are counted up per ZIP and month first; the window that looks
    twelve months back runs over those few rows.
    """
    rows = v.select(zip5("zipcode").alias("zip5"), F.trunc("t_incident", "month").alias("month"), "response_seconds")
    monthly = rows.dropna().groupBy("zip5", "month").agg(
        F.count(F.lit(1)).alias("responses"), F.avg("response_seconds").alias("avg_response_seconds"))
    month_number = F.year("month") * 12 + F.month("month")
    year_before = Window.partitionBy("zip5").orderBy(month_number).rangeBetween(-12, -12)
    return (monthly.withColumn("prior_avg_seconds", F.max("avg_response_seconds").over(year_before))
            .withColumn("change_seconds", F.col("avg_response_seconds") - F.col("prior_avg_seconds")))


def monthly_figure_restatements(records: DataFrame, days: list[str]) -> DataFrame:
    """Each month's incidents and mean response as known on every landing day.

    ``days`` are all landing days, ascending. A version of an incident counts from
    the day it lands until the next version does, so it adds to its month on the one
    day and is taken off again on the other. Summed up by month and day, these steps
    give the figures of every publication without ranking the history anew for each.
    """
    versions = incident_view(
        records.groupBy(INCIDENT_ID, BATCH_DATE).agg(F.max(F.struct(*records.columns)).alias("best")).select("best.*"))
    versions = versions.select(
        BATCH_DATE, F.trunc("t_incident", "month").alias("month"), "response_seconds",
        F.lead(BATCH_DATE).over(Window.partitionBy(INCIDENT_ID).orderBy(BATCH_DATE)).alias("replaced_on"))
    steps = versions.where("month is not null").select("month", "response_seconds", F.explode(F.array(
        F.struct(F.col(BATCH_DATE).alias("day"), F.lit(1).alias("sign")),
        F.struct(F.col("replaced_on").alias("day"), F.lit(-1).alias("sign")))).alias("step"))
    daily = steps.where("step.day is not null").groupBy("month", "step.day").agg(
        F.sum("step.sign").alias("incidents"), F.sum(F.col("step.sign") * F.col("response_seconds")).alias("seconds"),
        F.sum(F.when(F.col("response_seconds").isNotNull(), F.col("step.sign"))).alias("responses"))

    by_day = Window.partitionBy("month").orderBy("day")
    known = daily.select("month", "day", F.lead("day").over(by_day).alias("until"),
                         *(F.sum(name).over(by_day).alias(name) for name in ("incidents", "seconds", "responses")))
    calendar = F.array(*(F.struct(F.lit(day).cast("date").alias("day"), F.lit(number).alias("number"))
                         for number, day in enumerate(days)))
    published = known.where("incidents > 0").withColumn("on", F.explode(F.filter(calendar, lambda on: (
        on["day"] >= F.col("day")) & (F.col("until").isNull() | (on["day"] < F.col("until"))))))
    before = Window.partitionBy("month").orderBy("on.number").rangeBetween(-1, -1)
    mean = F.when(F.col("responses") > 0, F.col("seconds") / F.col("responses"))
    return published.withColumn("avg_response_seconds", mean).select(
        "month", F.col("on.day").alias("published_on"), "incidents", "avg_response_seconds",
        F.max("avg_response_seconds").over(before).alias("previous_avg_seconds"))
