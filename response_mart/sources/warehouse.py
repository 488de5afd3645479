"""Tables kept as Parquet under one root folder and named in the session catalog.

A ``Warehouse`` holds the curated table (partitioned by ingest date), the
serving table, the star tables and the stored aggregate. Every write replaces
its target as a whole, or replaces exactly one ingest-date partition, so a
rerun or a retried task never adds rows. Tables are external: their files live
under the root, which should be a folder every executor can reach.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from response_mart.session import path_exists, unique_name


def _quoted(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def written_partitions(spark: SparkSession, folder: str, partition_column: str) -> list[int]:
    """The numbered partitions that Spark has written to a folder, by the names of their folders."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    names = [status.getPath().getName() for status in path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)]
    return sorted(int(name.split("=")[1]) for name in names if name.startswith(f"{partition_column}="))


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        # One catalog database per root, so reopening a root finds the same tables.
        self.database = database or "mart_" + hashlib.sha1(self.root.encode()).hexdigest()[:12]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} "
                  f"LOCATION '{self.root}/_catalog/{self.database}.db'")

    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(table))

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def replace(self, df: DataFrame, table: str, fmt: str = "parquet",
                options: dict[str, str] | None = None) -> DataFrame:
        """Store ``df`` as a fully rebuilt table and return the stored table.

        ``fmt`` and ``options`` choose the storage format (any file source Spark
        can write, Parquet by default).
        """
        (df.write.mode("overwrite").format(fmt).options(**(options or {}))
           .option("path", self.path(table)).saveAsTable(self.name(table)))
        return self.table(table)

    def store_version(self, df: DataFrame, table: str) -> DataFrame:
        """Store ``df`` as the table's next version, then point the table's name at it.

        ``df`` may read the table itself. Readers see the old version or the new one,
        never a part; a stop before the last step leaves the old one in place. Files of
        old versions stay until someone removes them.
        """
        path = f"{self.path(table)}_versions/{unique_name('version')}"
        df.write.parquet(path)
        if self.exists(table):
            self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{path}'")
        else:
            self.spark.sql(f"CREATE TABLE {self.name(table)} USING parquet LOCATION '{path}'")
        return self.table(table)

    def rebuild(self, df: DataFrame, table: str) -> DataFrame:
        """Drop the table, then store ``df`` under its name: a full refresh of a derived table."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")
        return self.replace(df, table)

    def create_partitioned(self, table: str, schema, partition_column: str,
                           properties: dict[str, str] | None = None,
                           replace: bool = False) -> None:
        """Create a partitioned table from a schema if missing; ``replace`` empties and drops it first."""
        if replace:
            if not self.exists(table) and path_exists(self.spark, self.path(table)):
                self.create_partitioned(table, schema, partition_column)
            if self.exists(table):
                # The table lies at its own path, so dropping it alone would leave its rows there.
                self._insert(self.spark.createDataFrame([], self.table(table).schema), table, overwrite=True, mode="static")
                self.spark.sql(f"DROP TABLE {self.name(table)}")
        props = ""
        if properties:
            props = " TBLPROPERTIES (" + ", ".join(
                f"{_quoted(k)} = {_quoted(v)}" for k, v in properties.items()) + ")"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({schema.toDDL()}) USING parquet "
            f"PARTITIONED BY ({partition_column}) LOCATION '{self.path(table)}'{props}")
        if not replace and path_exists(self.spark, self.path(table)):
            # A table re-registered over existing files must learn its partitions.
            self.spark.sql(f"ALTER TABLE {self.name(table)} RECOVER PARTITIONS")

    def overwrite_partition(self, df: DataFrame, table: str, partition_column: str,
                            value: str | int) -> None:
        """Replace exactly one partition with ``df`` (its columns in table order).

        ``value`` is a day or a number. The static partition spec limits the overwrite
        to that one partition; every other one is untouched, and loading the same day
        again leaves one copy.
        """
        literal = str(value) if isinstance(value, int) else f"DATE'{value}'"
        cols = [c for c in self.table(table).columns if c != partition_column]
        view = unique_name("load")
        df.select(*cols).createOrReplaceTempView(view)
        try:
            self.spark.sql(
                f"INSERT OVERWRITE TABLE {self.name(table)} "
                f"PARTITION ({partition_column} = {literal}) SELECT * FROM {view}")
        finally:
            self.spark.catalog.dropTempView(view)

    def reload(self, df: DataFrame, table: str, partition_column: str,
               properties: dict[str, str] | None = None) -> None:
        """Replace the whole contents of a partitioned table with ``df``, creating it with ``properties`` if missing."""
        if not self.exists(table):
            self.create_partitioned(table, df.schema, partition_column, properties)
        self._insert(df, table, overwrite=True, mode="static")

    def append(self, df: DataFrame, table: str, partition_column: str) -> None:
        """Append rows into their partitions, creating the table if missing."""
        if not self.exists(table):
            self.create_partitioned(table, df.schema, partition_column)
        self._insert(df, table, overwrite=False, mode="static")

    def overwrite_partitions(self, df: DataFrame, table: str, partition_column: str, folder: str | None = None) -> None:
        """Replace exactly the partitions present in ``df``; others stay. Idempotent.

        If ``folder`` already holds the rows of ``df`` in partitions, nothing is read or copied:
        the table is pointed to them.
        """
        if not self.exists(table):
            self.create_partitioned(table, df.schema, partition_column)
        if folder is None:
            self._insert(df, table, overwrite=True, mode="dynamic")
        else:
            self.point_partitions(table, partition_column, written_partitions(self.spark, folder, partition_column), folder)

    def point_partitions(self, table: str, partition_column: str, values: list[int], folder: str) -> None:
        """Let numbered partitions lie in ``folder``, as Spark writes them there; one without a file is empty.

        Their former files stay until someone removes them.
        """
        places = {str(value): _quoted(f"{folder}/{partition_column}={value}") for value in values}
        known = {*self.partitions(table)} & {*places}
        for value in known:
            self.spark.sql(f"ALTER TABLE {self.name(table)} PARTITION ({partition_column} = {value}) SET LOCATION {places[value]}")
        added = " ".join(f"PARTITION ({partition_column} = {value}) LOCATION {path}" for value, path in places.items() if value not in known)
        if added:
            self.spark.sql(f"ALTER TABLE {self.name(table)} ADD {added}")
        self.spark.catalog.refreshTable(self.name(table))

    def _insert(self, df: DataFrame, table: str, overwrite: bool, mode: str) -> None:
        cols = self.table(table).columns
        view = unique_name("load")
        df.select(*cols).createOrReplaceTempView(view)
        key = "spark.sql.sources.partitionOverwriteMode"
        before = self.spark.conf.get(key)
        self.spark.conf.set(key, mode)
        try:
            verb = "INSERT OVERWRITE TABLE" if overwrite else "INSERT INTO"
            self.spark.sql(f"{verb} {self.name(table)} SELECT * FROM {view}")
        finally:
            self.spark.conf.set(key, before)
            self.spark.catalog.dropTempView(view)

    def definition(self, table: str, properties: list[str]) -> DataFrame:
        """What the catalog holds on a table: its columns, partition columns and the named properties.

        One row per (item, name) with the column's type or the property's value.
        """
        columns = self.spark.catalog.listColumns(self.name(table))
        stored = {row["key"]: row["value"] for row in self.spark.sql(f"SHOW TBLPROPERTIES {self.name(table)}").collect()}
        return self.spark.createDataFrame(
            [("column", c.name.lower(), c.dataType) for c in columns]
            + [("partition_column", c.name.lower(), c.dataType) for c in columns if c.isPartition]
            + [("property", name, stored[name]) for name in properties if name in stored],
            "item string, name string, value string")

    def partition(self, table: str, partition_column: str, value: str) -> DataFrame:
        """Rows of one partition, read through the table so only its files are listed."""
        return self.table(table).where(F.col(partition_column) == F.lit(value).cast("date"))

    def partitions(self, table: str) -> list[str]:
        """Partition values present in the catalog (small: one per loaded day)."""
        return [r[0].split("=", 1)[1] for r in
                self.spark.sql(f"SHOW PARTITIONS {self.name(table)}").collect()]


def materialize(spark: SparkSession, df: DataFrame, root: str, table: str) -> DataFrame:
    """Store ``df`` as a fully rebuilt table under ``root`` and return the stored rows."""
    return Warehouse(spark, root).replace(df, table)
