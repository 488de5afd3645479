"""The star that follows its changes against one built anew from the merged incidents."""

import pytest
from pyspark.sql import functions as F

from response_mart.operators import star
from response_mart.operators.calendar import build_dim_dates
from response_mart.operators.changes import apply_change_feed
from response_mart.operators.versions import latest_versions
from response_mart.plans import star_refresh
from response_mart.session import new_run_dir
from response_mart.sources.tables import curate_records, read_source
from response_mart.sources.warehouse import Warehouse
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def feed(spark, request):
    root = data_dir(request.param)
    return latest_versions(read_source(spark, root, "dispatch_incidents")), read_source(spark, root, "dispatch_changes")


def rows(df):
    return sorted(map(str, df.collect()))


def rebuilt(spark, incidents, changes):
    serving = curate_records(apply_change_feed(incidents, changes).withColumn("landed_on", F.lit(None).cast("date")))
    tables = star.fact_response_times(serving), star.dim_locations(serving), star.dim_alarm_levels(serving)
    return *tables, star.avg_response_time(tables[0], build_dim_dates(spark), *tables[1:])


def stored(wh):
    facts = wh.table(star_refresh.FACTS).drop("bucket")
    return (facts, *(star_refresh.dimension(wh, name) for name in (star_refresh.LOCATIONS, star_refresh.ALARMS)), wh.table(star_refresh.AGGREGATE))


def test_refreshed_star_equals_a_rebuilt_one(spark, feed):
    incidents, changes = feed
    wh = Warehouse(spark, new_run_dir(spark, "refresh-test"))
    star_refresh.start_star(wh, incidents)
    for third in (2, 0, 1, 0):
        star_refresh.refresh_star(wh, changes.where(F.col("change_id") % 3 == third))
    for found, want in zip(stored(wh), rebuilt(spark, incidents, changes)):
        assert found.columns == want.columns and rows(found) == rows(want)


def test_few_changes_rewrite_few_buckets_and_a_stop_loses_nothing(spark, feed, monkeypatch):
    incidents, changes = feed
    wh = Warehouse(spark, new_run_dir(spark, "refresh-test"))
    star_refresh.start_star(wh, incidents)
    ids = [row[0] for row in changes.select("starfire_incident_id").distinct().orderBy("starfire_incident_id").limit(3).collect()]
    few = changes.where(F.col("starfire_incident_id").isin(ids))
    files = {name: set(wh.table(name).inputFiles()) for name in star_refresh.TABLES}
    overwrite, calls = Warehouse.overwrite_partitions, []

    def stop(self, *args):
        calls.append(args)
        if len(calls) == 3:
            raise KeyboardInterrupt
        overwrite(self, *args)

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "overwrite_partitions", stop)
        with pytest.raises(KeyboardInterrupt):
            star_refresh.refresh_star(wh, few)
    star_refresh.finish_refreshes(wh)
    for found, want in zip(stored(wh), rebuilt(spark, incidents, few)):
        assert rows(found) == rows(want)
    kept = files[star_refresh.STATE] & set(wh.table(star_refresh.STATE).inputFiles())
    assert len(kept) >= len(files[star_refresh.STATE]) * (star_refresh.BUCKETS - 3) / star_refresh.BUCKETS - 1


def test_a_place_written_in_two_ways_counts_twice_only_while_both_are_used(spark):
    # Made-up incidents: a missing and an empty ZIP give the same key but two location rows.
    template = read_source(spark, data_dir("sf0.001"), "dispatch_incidents").limit(1).drop("zipcode", "starfire_incident_id", "alarm_box_number")
    keys = spark.createDataFrame([("a", None, 1), ("b", None, 2), ("c", "", 3)], "starfire_incident_id string, zipcode string, alarm_box_number int")
    incidents = template.crossJoin(keys).withColumn("incident_datetime", F.lit("01/02/2020 03:04:05 AM")).select(
        *read_source(spark, data_dir("sf0.001"), "dispatch_incidents").columns)
    wh = Warehouse(spark, new_run_dir(spark, "refresh-test"))
    star_refresh.start_star(wh, incidents)
    deleted = incidents.where("starfire_incident_id = 'c'").select(F.lit(1).cast("long").alias("change_id"), F.lit("delete").alias("change_type"), "*")
    for changes in (deleted.limit(0), deleted):
        star_refresh.refresh_star(wh, changes)
        for found, want in zip(stored(wh), rebuilt(spark, incidents, changes)):
            assert rows(found) == rows(want)


def test_stored_buckets_are_written_once(spark, feed):
    wh = Warehouse(spark, new_run_dir(spark, "refresh-test"))
    star_refresh.start_star(wh, feed[0])
    for name in star_refresh.TABLES:
        files = wh.table(name).inputFiles()
        assert files and all("/star_refreshes/" in file for file in files)


def test_tables_are_pointed_to_written_buckets_without_reading_them(spark):
    wh = Warehouse(spark, new_run_dir(spark, "refresh-test"))
    folder = wh.path("written")
    spark.range(5).selectExpr("id", "cast(id % 2 as int) as bucket").write.partitionBy("bucket").parquet(folder)
    unreadable = spark.range(1).selectExpr("id", "cast(raise_error('rows were read') as int) as bucket")
    wh.overwrite_partitions(unreadable, "t", "bucket", folder)
    assert sorted(map(tuple, wh.table("t").collect())) == [(0, 0), (1, 1), (2, 0), (3, 1), (4, 0)]


def test_a_refresh_reads_changes_once_and_the_state_three_times(spark, feed, monkeypatch):
    incidents, changes = feed
    wh = Warehouse(spark, new_run_dir(spark, "refresh-test"))
    star_refresh.start_star(wh, incidents)
    read, fill = [], star_refresh._fill

    def watched(wh, rows, folder):
        for df in rows.values():
            read.extend({file.split("/bucket=")[0].split("/part-")[0] for file in df.inputFiles()})
        return fill(wh, rows, folder)

    monkeypatch.setattr(star_refresh, "_fill", watched)
    star_refresh.refresh_star(wh, changes)
    assert sum("dispatch_changes" in folder for folder in read) == 1
    # The old state for the new one and for the replaced rows, the new state for the facts.
    assert sum(folder.endswith("/incident_state") for folder in read) == 3


def test_changes_without_an_id_are_facts_but_in_no_sum(spark, feed):
    # Made-up changes: a missing incident id, a missing change type, and an incident changed twice by one change id.
    incidents, changes = feed
    some = changes.where("change_type != 'delete'").orderBy("change_id").limit(3).drop("change_id", "change_type", "starfire_incident_id")
    keys = spark.createDataFrame([(1, "insert", None), (2, None, "new-a"), (3, "insert", "new-b")],
                                 "change_id long, change_type string, starfire_incident_id string")
    odd = some.crossJoin(keys).select(changes.columns)
    wh = Warehouse(spark, new_run_dir(spark, "refresh-test"))
    star_refresh.start_star(wh, incidents)
    facts, sums = wh.table(star_refresh.FACTS).count(), wh.table(star_refresh.ALARMS).agg(F.sum("incidents")).first()[0]
    for _ in range(2):
        star_refresh.refresh_star(wh, odd)
        assert wh.table(star_refresh.FACTS).count() == facts + 2
        assert wh.table(star_refresh.ALARMS).agg(F.sum("incidents")).first()[0] == sums + 1
