"""Landed files: split over tasks, numbered lines, late files and restarts."""

import os

import pytest

from response_mart.session import new_run_dir
from response_mart.sources.landing import file_lines
from response_mart.streaming.file_ingest import ingest_new_files


@pytest.fixture
def small_pieces(spark):
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "2000")
    yield
    spark.conf.set(key, before)


def land(root, name: str, ids: list[str], age_days: int = 0) -> None:
    path = root / "ingest_on=2024_01_03" / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{i}{',' * 28}\n" if i else "\n" for i in ids))
    os.utime(path, (1_700_000_000 - age_days * 86_400,) * 2)


def test_lines_keep_their_numbers_when_a_file_is_split(spark, tmp_path, small_pieces):
    landing, table = tmp_path / "landing", new_run_dir(spark, "test")
    # Every seventh line is blank; the others hold their own number.
    land(landing, "big file+1.csv", [str(i) if i % 7 else "" for i in range(1, 2001)])
    land(landing, "empty.csv", [])
    pieces = spark.read.text(str(landing), recursiveFileLookup=True).rdd.getNumPartitions()
    assert pieces > 4
    ingest_new_files(spark, str(landing), table, f"{table}-log")
    land(landing, "late.csv", ["1", "2"], age_days=30)
    for _ in range(2):
        rows = ingest_new_files(spark, str(landing), table, f"{table}-log").select(
            "source_file", "line_number", "starfire_incident_id").collect()
    folder = "ingest_on=2024_01_03"
    assert sorted(tuple(r) for r in rows) == sorted(
        [(f"{folder}/big file+1.csv", i, str(i)) for i in range(1, 2001) if i % 7]
        + [(f"{folder}/late.csv", i, str(i)) for i in (1, 2)])


def test_lines_are_numbered_without_shuffling_them(spark, tmp_path):
    land(tmp_path, "a.csv", ["1", "2"])
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        pieces = spark.read.text(str(tmp_path), recursiveFileLookup=True).select("value", "_metadata.file_path", "_metadata.file_block_start")
        plan = file_lines(pieces, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
