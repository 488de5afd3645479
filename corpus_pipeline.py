"""From crawled documents to token ids, in five stages.

Each stage gets what the one before it kept, writes its result as Parquet under
``spark.checkpoint.dir`` and hands the written table on, so a stage never runs twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from response_mart.llm import byte_bpe, co_training, decontamination, near_duplicates, repeated_spans
from response_mart.llm.common import stored, table, tokenizer_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the co-trained classifier rejects."""
    return co_training.drop_low_quality(docs, table(spark, sf_dir, "labels"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def cut_repeated_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut spans that an earlier document has; a document that loses all its words goes."""
    cut = repeated_spans.remove_repeats(docs.withColumn("n_chars", F.char_length("text").cast("long")))
    emptied = (F.col("text") == "") & (F.col("n_chars") > 0)
    return cut.where(~F.coalesce(emptied, F.lit(False))).withColumn("n_chars", F.char_length("text").cast("long"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return decontamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document and the text decoded from them."""
    return byte_bpe.encode_documents(docs, tokenizer_path("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_copy),
    ("repeated spans", cut_repeated_spans),
    ("benchmark decontamination", drop_benchmark_text),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents table."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
