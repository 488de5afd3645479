"""A stream that fails in the middle of a micro-batch and restarts from its checkpoint
gives the same result as a clean run."""

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from response_mart.schemas import SOURCE_COLUMNS
from response_mart.streaming.batchlog import run_foreach_batch
from response_mart.streaming.changes import ChangeUpsert, upserted_table
from response_mart.streaming.sources import change_feed_stream


class Crash(RuntimeError):
    pass


def _stage(spark, batches, folder):
    """Writes each list of rows as one Parquet file, in order (made-up rows for the test)."""
    base = time.time() - 3600
    for k, df in enumerate(batches):
        path = os.path.join(folder, f"mb={k:04d}")
        df.coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.utime(os.path.join(path, name), (base + k, base + k))


def _records(spark, rows):
    ddl = ", ".join(f"{c} {'int' if c == 'alarm_box_number' else 'string'}" for c in SOURCE_COLUMNS)
    full = []
    for rid, when, borough, assign, scene, landed in rows:
        rec = dict.fromkeys(SOURCE_COLUMNS)
        rec.update({"starfire_incident_id": rid, "incident_datetime": when,
                    "incident_borough": borough, "first_assignment_datetime": assign,
                    "first_on_scene_datetime": scene})
        full.append(tuple(rec[c] for c in SOURCE_COLUMNS) + (landed,))
    df = spark.createDataFrame(full, ddl + ", landed_on string")
    return df.withColumn("landed_on", F.col("landed_on").cast("date"))


def _run(spark, stream, sink, checkpoint, crash_batch=None):
    def handler(df, batch_id):
        if batch_id == crash_batch:
            sink(df, batch_id)
            raise Crash("stopped after writing this batch's outputs")
        sink(df, batch_id)
    q = run_foreach_batch(stream, checkpoint, handler)
    try:
        q.awaitTermination()
    except Exception as err:
        if "stopped after writing" not in str(err):
            raise


BATCHES = [
    [("1", "01/04/2021 10:00:00 AM", "A", "01/04/2021 10:01:00 AM", "01/04/2021 10:05:00 AM", "2021-02-03"),
     ("2", "01/04/2021 11:00:00 AM", "A", "01/04/2021 11:01:00 AM", "01/04/2021 11:02:00 AM", "2021-02-03")],
    [("3", "03/20/2021 10:00:00 AM", "A", "03/20/2021 10:01:00 AM", "03/20/2021 10:03:00 AM", "2021-04-03"),
     ("4", "10/01/2020 10:00:00 AM", "A", "10/01/2020 10:01:00 AM", "10/01/2020 10:09:00 AM", "2021-04-03")],
    [("5", "03/21/2021 10:00:00 AM", "b ", "03/21/2021 10:01:00 AM", None, "2021-05-03")],
]


def _changes(spark, rows):
    ddl = ", ".join(["change_id bigint", "change_type string", "changed_at timestamp",
                     "received_at timestamp"]
                    + [f"{c} {'int' if c == 'alarm_box_number' else 'string'}" for c in SOURCE_COLUMNS])
    data = []
    for cid, kind, iid, borough in rows:
        rec = dict.fromkeys(SOURCE_COLUMNS)
        rec.update({"starfire_incident_id": iid, "incident_borough": borough})
        data.append((cid, kind, None, None) + tuple(rec[c] for c in SOURCE_COLUMNS))
    df = spark.createDataFrame(data, ddl)
    return df.withColumn("received_at", F.timestamp_seconds(F.col("change_id") + 1_600_000_000)) \
             .withColumn("changed_at", F.col("received_at"))


@pytest.mark.parametrize("crash_batch", [None, 0, 1])
def test_upsert_survives_a_crash_and_repeated_changes(spark, crash_batch):
    work = tempfile.mkdtemp(prefix="run-upsert-")
    batches = [_changes(spark, [(5, "update", "1", "X"), (6, "insert", "2", "Y")]),
               _changes(spark, [(6, "insert", "2", "Y"), (3, "update", "1", "OLD"),
                                (7, "delete", "2", None)]),
               _changes(spark, [(4, "insert", "2", "LATE"), (8, "insert", "3", "Z")])]
    _stage(spark, batches, f"{work}/in")
    base = spark.createDataFrame([("1", "B"), ("9", "C")], "starfire_incident_id string, incident_borough string")
    for c in SOURCE_COLUMNS:
        if c not in base.columns:
            base = base.withColumn(c, F.lit(None).cast("int" if c == "alarm_box_number" else "string"))
    base = base.select(*SOURCE_COLUMNS)
    sink = ChangeUpsert(spark, f"{work}/state")
    sink.initialise(base)
    _run(spark, change_feed_stream(spark, f"{work}/in", batches[0].schema), sink, f"{work}/ck",
         crash_batch)
    sink = ChangeUpsert(spark, f"{work}/state")
    _run(spark, change_feed_stream(spark, f"{work}/in", batches[0].schema), sink, f"{work}/ck")
    got = {(r.starfire_incident_id, r.incident_borough, r.last_change_id)
           for r in upserted_table(sink).collect()}
    # Older change 3 never overwrites 5; the late insert 4 never revives the id deleted by 7.
    assert got == {("1", "X", 5), ("9", "C", None), ("3", "Z", 8)}


def test_a_batch_stores_only_what_has_changed(spark):
    work = tempfile.mkdtemp(prefix="run-upsert-")
    base = _changes(spark, [(0, "insert", str(i), "B") for i in range(50)]).select(*SOURCE_COLUMNS)
    sink = ChangeUpsert(spark, f"{work}/state")
    sink.initialise(base)
    sink(_changes(spark, [(5, "update", "1", "X"), (6, "delete", "2", None)]), 0)
    sink(_changes(spark, [(7, "insert", "60", "Y"), (4, "update", "1", "OLD")]), 1)
    assert {r.starfire_incident_id for r in sink.table.read(1).collect()} == {"1", "2", "60"}
    found = {r.starfire_incident_id: r.incident_borough for r in upserted_table(sink).collect()}
    assert found == {**{str(i): "B" for i in range(50) if i != 2}, "1": "X", "60": "Y"}
