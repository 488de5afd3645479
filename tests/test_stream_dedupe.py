import os

from pyspark.sql import functions as F

from response_mart.streaming.changes import CHANGE_FIELDS, DeliveryDedupe


def test_a_repeat_never_passes_again_however_late(spark, tmp_path):
    def batch(*deliveries):
        rows = [(change_id, "update", received, received, "1") for change_id, received in deliveries]
        return spark.createDataFrame(rows, "change_id long, change_type string, changed_at string, received_at string, "
                                     "starfire_incident_id string").withColumns(
            {name: F.to_timestamp(name) for name in ("changed_at", "received_at")})

    sink = DeliveryDedupe(spark, str(tmp_path))
    batches = [batch((1, "2024-01-01 10:00:00"), (1, "2024-01-01 10:00:00"), (2, None)),
               batch((3, "2024-06-01 10:00:00")),
               batch((1, "2024-01-01 10:00:00"), (2, None), (3, "2024-06-01 10:00:00")),
               batch((1, "2024-01-01 10:00:00"), (4, "2020-01-01 10:00:00"))]
    for number, rows in enumerate(batches):
        sink(rows, number)
    # A batch that runs again after a failure leaves the same rows.
    sink(batches[3], 3)
    passed = sink.deliveries()
    assert passed.columns == CHANGE_FIELDS
    assert sorted(row.change_id for row in passed.collect()) == [1, 2, 3, 4]


def test_changes_of_many_days_are_stored_in_few_files(spark, tmp_path):
    batch = spark.range(0, 600, 1, 4).select(
        F.col("id").alias("change_id"), F.lit("update").alias("change_type"), F.timestamp_seconds(F.col("id") * 86400).alias("changed_at"),
        F.timestamp_seconds(F.col("id") * 86400).alias("received_at"), F.col("id").cast("string").alias("starfire_incident_id"))
    sink = DeliveryDedupe(spark, str(tmp_path))
    sink(batch.where("change_id < 400"), 0)
    sink(batch.where("change_id >= 200"), 1)
    assert sink.deliveries().count() == 600
    files = [name for _, _, names in os.walk(tmp_path) for name in names if name.endswith(".parquet")]
    assert len(files) <= 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
