"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from response_mart.session import new_run_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    The written table cuts the lineage: a lost executor costs a re-read, not a
    recomputation. The folder stays for as long as results may still read it.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file's path; the folder defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def map_rows(df: DataFrame, schema: str, start: Callable[[], Callable[..., tuple]],
             rows_per_batch: int = 2000) -> DataFrame:
    """Apply a row function inside Arrow batches.

    ``start()`` runs once per task and returns the function, which gets one
    row's values in the order of ``df``'s columns and returns the output values
    in the order of ``schema``. Values leave Arrow one row at a time, so Python
    holds one text and one output batch.
    """
    names = [field.split()[0] for field in schema.split(",")]
    probe = df.sparkSession.createDataFrame([], schema)

    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(probe.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = start()
        for batch in batches:
            for at in range(0, batch.num_rows, rows_per_batch):
                part = batch.slice(at, rows_per_batch)
                out = [row(*(column[i].as_py() for column in part.columns)) for i in range(part.num_rows)]
                columns = zip(*out) if out else ([] for _ in names)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, field.type) for values, field in zip(columns, arrow)], schema=arrow)

    return df.mapInArrow(run, schema)


def join_documents(docs: DataFrame, found: DataFrame, how: str = "left") -> DataFrame:
    """Bring findings back to whole documents.

    ``found`` has one row per document, told by doc_id and text_hash (xxhash64 of
    the text). Returns each row of ``docs`` as the struct ``document``, so that its
    columns cannot clash with those of ``found``.
    """
    packed = docs.select(F.struct(*docs.columns).alias("document"))
    found = found.withColumnsRenamed({"doc_id": "found_id", "text_hash": "found_hash"})
    return packed.join(found, F.expr(
        "document.doc_id <=> found_id and xxhash64(document.text) = found_hash"), how).drop("found_id", "found_hash")
