"""Late files, long fields, replaced tables, restarted backfills and long chains."""

import os

from pyspark.sql import functions as F

from response_mart.operators.changes import initial_state
from response_mart.operators.graph import connected_components
from response_mart.operators.landing_audit import field_count
from response_mart.operators.sketches import approx_distinct
from response_mart.operators.versions import latest_versions
from response_mart.plans import quality_jobs, star_jobs
from response_mart.session import new_run_dir, shared_root
from response_mart.sources.tables import read_source
from response_mart.sources.warehouse import Warehouse
from response_mart.streaming.sources import parquet_stream
from tests.conftest import data_dir


def test_a_much_older_file_is_still_read(spark, tmp_path):
    rows = spark.range(1)
    for day, name in ((0, "a"), (30, "b")):
        rows.coalesce(1).write.mode("append").parquet(str(tmp_path / "in" / name))
        for path in (tmp_path / "in" / name).glob("*.parquet"):
            os.utime(path, (1_700_000_000 - day * 86_400,) * 2)
        stream = parquet_stream(spark, str(tmp_path / "in"), rows.schema).writeStream.format("parquet")
        stream.option("checkpointLocation", str(tmp_path / "log")).trigger(availableNow=True).start(
            str(tmp_path / "out")).awaitTermination()
    assert spark.read.parquet(str(tmp_path / "out")).count() == 2


def test_a_very_long_quoted_field_counts_as_one(spark):
    lines = spark.createDataFrame([('a,"' + 'x,""' * 20_000 + '",b',), ('"a""b",,',)], "line string")
    assert [row.n for row in lines.select(field_count(F.col("line")).alias("n")).collect()] == [3, 3]


def test_a_replaced_table_starts_empty(spark):
    warehouse = Warehouse(spark, new_run_dir(spark, "test"))
    rows = spark.sql("select 1 as id, date'2024-01-03' as day")
    warehouse.append(rows, "replaced", "day")
    warehouse.create_partitioned("replaced", rows.schema, "day", replace=True)
    warehouse.append(rows, "replaced", "day")
    assert warehouse.table("replaced").count() == 1


def test_a_long_chain_is_one_component(spark):
    links = spark.range(1000).select(F.col("id").alias("box"), F.explode(F.array("id", F.col("id") + 1)).alias("zip"))
    found = connected_components(links.select("zip"), links, "zip", "box")
    assert found.select("component", "component_size").distinct().collect() == [(0, 1001)]


def test_distinct_counts_do_not_depend_on_partitions(spark):
    rows = spark.range(5000).select(F.when(F.col("id") < 5, "few").otherwise("many").alias("k"), F.col("id").cast("string").alias("v"))
    counts = [{row.k: row.approx_incidents for row in approx_distinct(rows.repartition(n), ["k"], "v").collect()} for n in (1, 7)]
    assert counts[0] == counts[1]
    assert counts[0]["few"] == 5 and abs(counts[0]["many"] / 4995 - 1) < 0.05


def test_refreshes_keep_one_stored_aggregate(spark):
    first = star_jobs.avg_response_time_view(spark, data_dir("sf0.001"))
    rows = first.count()
    assert star_jobs.avg_response_time_view(spark, data_dir("odd")).count() != rows
    assert first.count() == rows
    mart = Warehouse(spark, f"{shared_root(spark)}/response_mart/mart")
    assert [t.name for t in spark.catalog.listTables(mart.database) if not t.isTemporary] == ["avg_response_time"]
    assert mart.table("avg_response_time").count() == star_jobs.avg_response_time_view(spark, data_dir("odd")).count()


def test_merging_the_same_changes_again_changes_nothing(spark):
    warehouse = Warehouse(spark, new_run_dir(spark, "test"))
    base, changes = (read_source(spark, data_dir("sf0.001"), name) for name in ("dispatch_incidents", "dispatch_changes"))
    warehouse.store_version(initial_state(latest_versions(base)), quality_jobs.INCIDENT_STATE)
    once = quality_jobs.merge_feed(warehouse, changes)
    twice = quality_jobs.merge_feed(warehouse, changes)
    assert once.count() == twice.count() and once.exceptAll(twice).isEmpty()
