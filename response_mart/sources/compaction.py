"""Merging the small files that frequent loads leave in a partitioned table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from response_mart.session import path_exists, stored, unique_name
from response_mart.sources.warehouse import Warehouse

FILE_BYTES = 128 * 1024 * 1024
LOG_SCHEMA = "copy string, state string"


def _files(rows: DataFrame, partition_column: str) -> DataFrame:
    """The files that hold ``rows``: partition, path, bytes and number of rows."""
    return rows.select(F.col(partition_column).alias("part"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes")).groupBy(
        "part", "file", "bytes").agg(F.count(F.lit(1)).alias("rows"))


def _by_partition(files: DataFrame) -> DataFrame:
    by_size = Window.partitionBy("part").orderBy("bytes", "file")
    return files.withColumn("pair", F.col("bytes") + F.lag("bytes").over(by_size)).groupBy("part").agg(
        F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"), F.min("pair").alias("smallest_pair"))


def partition_files(rows: DataFrame, partition_column: str) -> DataFrame:
    """Files of each partition: their number, bytes, and the bytes of the two smallest together (NULL for one file)."""
    return _by_partition(_files(rows, partition_column)).withColumnRenamed("part", partition_column)


def _current_files(wh: Warehouse, table: str, partition_column: str) -> DataFrame:
    wh.spark.catalog.refreshTable(wh.name(table))
    return _files(wh.table(table), partition_column)


def _of_parts(rows: DataFrame, parts: DataFrame, partition_column: str) -> DataFrame:
    """Rows of the partitions in ``parts``, a NULL one included."""
    return rows.join(parts.select("part"), F.col(partition_column).eqNullSafe(F.col("part")), "left_semi")


def compact(wh: Warehouse, table: str, partition_column: str, file_bytes: int = FILE_BYTES) -> tuple[DataFrame, DataFrame]:
    """Merges files within each partition until no two together are smaller than ``file_bytes``.

    The rows of partitions that need it are copied aside first, and the copy is logged with
    the files it stands for before it replaces them. A partition that has got other files
    since is left for a fresh copy. A run that finds a logged copy not yet put in place looks
    at each of its partitions: those that still have their files need nothing; where the
    files are gone without the copy's rows in their place, it adds them to whatever has been
    loaded since. So a stop at any point loses and repeats nothing. Loads and merges of one
    partition take turns; other partitions are left untouched.

    Returns the table's files before and after, with their partitions, bytes and rows.
    """
    spark, log = wh.spark, wh.path(f"{table}_compaction_log")
    kind = wh.table(table).schema[partition_column].dataType

    def note(copy: str, state: str) -> None:
        spark.createDataFrame([(copy, state)], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log)

    def rows_of(copy: str) -> DataFrame:
        return spark.read.parquet(f"{copy}/rows").withColumn(partition_column, F.col(partition_column).cast(kind))

    def compare(copy: str) -> DataFrame:
        """For each partition of a copy the files it stands for, how many are left, and how many others there are."""
        listed = spark.read.parquet(f"{copy}/files").withColumn("listed", F.lit(1))
        now = _current_files(wh, table, partition_column).select("part", "file", F.lit(1).alias("there"))
        both = listed.join(now.withColumnsRenamed({"part": "part_now", "file": "file_now"}), F.expr("part <=> part_now and file = file_now"), "full")
        parts = both.select(F.when(F.col("listed").isNull(), F.col("part_now")).otherwise(F.col("part")).alias("part"), "listed", "there")
        return parts.groupBy("part").agg(F.count("listed").alias("listed"), F.count(F.expr("listed + there")).alias("left"),
                                         F.count("there").alias("there")).where("listed > 0")

    def replace(copy: str, sizes: DataFrame) -> None:
        same = stored(compare(copy).where("left = listed and there = listed"), "unchanged_parts")
        rows = _of_parts(rows_of(copy), same, partition_column)
        pieces = stored(sizes.join(same.select(F.col("part").alias("of")), F.expr("part <=> of"), "left_semi").select(
            "part", F.greatest(F.floor(F.col("bytes") / file_bytes), F.lit(1)).alias("_files")), "pieces")
        tasks = pieces.agg(F.sum("_files")).collect()[0][0]
        if tasks:
            # A row's place in the copy spreads large partitions evenly, and the same way if a task runs again.
            place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
            dealt = rows.withColumn("_place", place).join(pieces, F.col(partition_column).eqNullSafe(F.col("part"))).withColumn(
                "_piece", F.pmod("_place", "_files"))
            wh.overwrite_partitions(dealt.repartition(tasks, partition_column, "_piece"), table, partition_column)
        note(copy, "in place")

    def recover(copy: str) -> None:
        gone = stored(compare(copy).where("left < listed"), "replaced_parts")
        copied = _of_parts(rows_of(copy), gone, partition_column).select(wh.table(table).columns)
        missing = copied.exceptAll(_of_parts(wh.table(table), gone, partition_column))
        lost = stored(missing.select(F.col(partition_column).alias("part")).distinct(), "lost_parts")
        if not lost.isEmpty():
            wh.append(_of_parts(copied, lost, partition_column), table, partition_column)
        note(copy, "in place")

    files = before = stored(_current_files(wh, table, partition_column), "files")
    if path_exists(spark, log):
        left = spark.read.schema(LOG_SCHEMA).parquet(log).groupBy("copy").agg(F.max(F.col("state") == "in place").alias("done"))
        unfinished = left.where(~F.col("done")).collect()
        for row in unfinished:
            recover(row["copy"])
        if unfinished:
            files = stored(_current_files(wh, table, partition_column), "files")
    while True:
        small = stored(_by_partition(files).where(F.col("smallest_pair") < file_bytes).select("part", "bytes"), "small_parts")
        if small.isEmpty():
            return before, files
        copy = f"{wh.path(table)}_compaction/{unique_name('copy')}"
        files.join(small.select(F.col("part").alias("of")), F.expr("part <=> of"), "left_semi").select("part", "file").write.parquet(f"{copy}/files")
        _of_parts(wh.table(table), small, partition_column).write.parquet(f"{copy}/rows")
        note(copy, "copied")
        replace(copy, small)
        # Only the copy that this very call has made.
        path = spark._jvm.org.apache.hadoop.fs.Path(copy)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        files = stored(_current_files(wh, table, partition_column), "files")


def compaction_report(wh: Warehouse, table: str, partition_column: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Compacts the table; one row per partition with its rows and its number of files before and after."""
    before, after = compact(wh, table, partition_column, file_bytes)
    were = before.groupBy(F.col("part").alias("of")).agg(F.count(F.lit(1)).alias("files_before"))
    are = after.groupBy("part").agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files_after"))
    return are.join(were, F.expr("part <=> of")).select(F.col("part").alias(partition_column), "rows", "files_before", "files_after")
