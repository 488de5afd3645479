"""Compaction keeps every row, leaves large files alone and survives a stop at any point."""

import pytest

from response_mart.session import new_run_dir
from response_mart.sources import compaction
from response_mart.sources.warehouse import Warehouse
from response_mart.streaming import line_loads


@pytest.fixture
def loaded(spark):
    wh = Warehouse(spark, new_run_dir(spark, "test"))
    for load in range(3):
        wh.append(spark.sql(f"select id % 50 as v, date_add(date'2024-01-01', cast(id % 2 as int)) as day "
                            f"from range({load * 100}, {load * 100 + 100})").repartition(2), "t", "day")
    return wh


def contents(wh):
    wh.spark.catalog.refreshTable(wh.name("t"))
    return sorted(map(tuple, wh.table("t").collect()))


def files(wh):
    return sorted(wh.table("t").inputFiles())


def test_small_files_merge_once(loaded):
    before = contents(loaded)
    report = compaction.compaction_report(loaded, "t", "day").collect()
    assert [(r.rows, r.files_after) for r in report] == [(150, 1)] * 2 and all(r.files_before > 1 for r in report)
    assert contents(loaded) == before
    merged = files(loaded)
    compaction.compact(loaded, "t", "day")
    assert files(loaded) == merged


def test_files_reach_the_asked_size(loaded):
    before = contents(loaded)
    compaction.compact(loaded, "t", "day", file_bytes=1000)
    pairs = compaction.partition_files(loaded.table("t"), "day").collect()
    assert all(p.smallest_pair is None or p.smallest_pair >= 1000 for p in pairs)
    assert contents(loaded) == before


def test_rows_are_dealt_anew_once_only(loaded, monkeypatch):
    frame, calls = type(loaded.table("t")), []
    repartition = frame.repartition
    monkeypatch.setattr(frame, "repartition", lambda self, *args: calls.append(args) or repartition(self, *args))
    before = contents(loaded)
    compaction.compact(loaded, "t", "day")
    assert len(calls) == 1 and contents(loaded) == before and len(files(loaded)) == 2


def test_files_are_listed_once_before_and_after_each_step(loaded, monkeypatch):
    listed, files_of = [], compaction._files
    monkeypatch.setattr(compaction, "_files", lambda *args: listed.append(args) or files_of(*args))
    report = compaction.compaction_report(loaded, "t", "day").collect()
    # At the start, between the copy and the merge, and at the end.
    assert len(listed) == 3 and sum(row.rows for row in report) == 300
    listed.clear()
    compaction.compaction_report(loaded, "t", "day").collect()
    assert len(listed) == 1


def test_an_empty_file_is_left_alone(loaded):
    rows = loaded.spark.sql("select 1 as v, date'2024-01-03' as day")
    loaded.overwrite_partition(rows.limit(0), "t", "day", "2024-01-03")
    before = contents(loaded)
    report = compaction.compaction_report(loaded, "t", "day").collect()
    assert sorted((str(row.day), row.rows, row.files_after) for row in report) == [("2024-01-01", 150, 1), ("2024-01-02", 150, 1)]
    assert contents(loaded) == before


@pytest.mark.parametrize("emptied", [False, True])
def test_a_stopped_run_is_finished_by_the_next(loaded, monkeypatch, emptied):
    before = contents(loaded)

    def stop(self, df, table, partition_column):
        if emptied:
            self._insert(df.limit(0), table, overwrite=True, mode="static")
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "overwrite_partitions", stop)
        with pytest.raises(KeyboardInterrupt):
            compaction.compact(loaded, "t", "day")
    compaction.compact(loaded, "t", "day")
    assert contents(loaded) == before and len(files(loaded)) == 2


def test_rows_loaded_after_a_stop_stay(loaded, monkeypatch):
    before = contents(loaded)
    more = loaded.spark.sql("select 1000 as v, date'2024-01-01' as day union all select 1, date'2024-01-02'")
    for emptied in (False, True):
        def stop(self, df, table, partition_column):
            if emptied:
                self._insert(df.limit(0), table, overwrite=True, mode="static")
            raise KeyboardInterrupt

        with monkeypatch.context() as patch:
            patch.setattr(Warehouse, "overwrite_partitions", stop)
            with pytest.raises(KeyboardInterrupt):
                compaction.compact(loaded, "t", "day")
        loaded.append(more, "t", "day")
        before = sorted(before + [tuple(row) for row in more.collect()])
        compaction.compact(loaded, "t", "day")
        assert contents(loaded) == before and len(files(loaded)) == 2
        loaded.append(more, "t", "day")
        before = sorted(before + [tuple(row) for row in more.collect()])


def test_a_stop_after_the_copy_is_in_place_repeats_nothing(loaded, monkeypatch):
    before = contents(loaded)
    overwrite = Warehouse.overwrite_partitions

    def stop(self, *args):
        overwrite(self, *args)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "overwrite_partitions", stop)
        with pytest.raises(KeyboardInterrupt):
            compaction.compact(loaded, "t", "day")
    compaction.compact(loaded, "t", "day")
    assert contents(loaded) == before


def test_a_partition_without_a_day_is_merged_too(spark):
    wh = Warehouse(spark, new_run_dir(spark, "test"))
    for load in range(3):
        wh.append(spark.sql(f"select {load} as v, cast(null as date) as day union all select {load}, date'2024-01-01'"), "t", "day")
    report = compaction.compaction_report(wh, "t", "day").collect()
    assert sorted((str(row.day), row.rows, row.files_after) for row in report) == [("2024-01-01", 3, 1), ("None", 3, 1)]


def test_lines_in_pieces_are_loaded_once(spark):
    # Made-up lines of two files, delivered with repeats.
    header = "STARFIRE_INCIDENT_ID,INCIDENT_DATETIME"
    rows = [(f"ingest_on=2024_01_0{day}/a.csv", n, header if n == 1 else f"{day}{n},x") for day in (1, 2) for n in range(1, 7)]
    lines = spark.createDataFrame(rows, "source_file string, line_number int, line string")
    wh = Warehouse(spark, new_run_dir(spark, "test"))
    for condition in ("line_number < 4", "line_number between 3 and 5", "line_number = 6", "true"):
        line_loads.load_and_merge(wh, lines.where(condition))
    assert sorted((str(row.ingest_on), row.rows, row.source_files, row.data_files) for row in line_loads.ingested_days(wh).collect()) == [
        ("2024-01-01", 5, 1, 1), ("2024-01-02", 5, 1, 1)]
