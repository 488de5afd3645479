"""Quality rules for documents and the hosts they come from.

Rules judge each document's own text. Hosts are judged by the share of their
documents that fail, shrunk towards the corpus by a beta prior fitted to all hosts,
so that a host with few documents is not condemned by chance. Documents of a
failing host go with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from response_mart.llm.common import stored, table

BLANKS = r"[\x20\x09-\x0D]+"
BLANK_CHARACTERS = " \t\n\x0b\f\r"


def _repeated_window_words(size: Column, hashes: str, windows: str) -> Column:
    """Words that lie in a 3-word window found more than once.

    ``windows`` names the array of (hash, position) sorted by hash, so equal
    windows are neighbours.
    """
    at = F.filter(F.transform(F.col(windows), lambda window, i: F.when(
        (F.get(F.col(windows), i - 1)["hash"] == window["hash"]) | (F.get(F.col(windows), i + 1)["hash"] == window["hash"]),
        window["at"])), lambda position: position.isNotNull())
    return F.size(F.array_distinct(F.flatten(F.transform(at, lambda i: F.array(i, i + 1, i + 2)))))


def measure_texts(docs: DataFrame) -> DataFrame:
    """The rules' counts for each document, with its doc_id and source. A NULL text has no words."""
    texts = docs.select("doc_id", "source", F.coalesce("text", F.lit("")).alias("text"))
    trimmed = texts.withColumn("body", F.btrim("text", F.lit(BLANK_CHARACTERS)))
    words = trimmed.withColumn("words", F.when(F.col("body") == "", F.array().cast("array<string>"))
                               .otherwise(F.split("body", BLANKS)))
    lines = words.withColumn("lines", F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(BLANK_CHARACTERS)) != ""))
    hashed = lines.withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))
    windows = hashed.withColumn("windows", F.when(F.size("words") >= 3, F.sort_array(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("words") - 3, F.lit(0))),
        lambda i: F.struct(F.xxhash64(*(F.get("hashes", i + j) for j in range(3))).alias("hash"), i.alias("at"))))))
    return windows.select(
        "doc_id", "source", F.size("words").cast("long").alias("n_words"),
        F.char_length(F.regexp_replace("body", BLANKS, "")).cast("long").alias("word_chars"),
        F.char_length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("words") >= 3, _repeated_window_words(F.size("words"), "hashes", "windows")).otherwise(0)
        .cast("long").alias("n_repeat_words"))


def failing_hosts(judged: DataFrame, most: float) -> DataFrame:
    """Hosts whose shrunk failure rate is above ``most``: source, n_docs, failure_rate.

    The beta prior has the mean and variance of the hosts' own rates. If the
    rates do not vary, or vary more than any beta distribution with that mean,
    the prior counts as one document.
    """
    hosts = judged.where(F.col("source").isNotNull()).groupBy("source").agg(
        F.count("*").alias("n_docs"), F.sum(F.col("base_failed").cast("long")).alias("n_failed"))
    rates = hosts.agg(F.avg(F.col("n_failed") / F.col("n_docs")).alias("mean"),
                      F.var_samp(F.col("n_failed") / F.col("n_docs")).alias("variance")).first()
    mean, variance = rates["mean"] or 0.0, rates["variance"] or 0.0
    weight = max(1.0, mean * (1 - mean) / variance - 1) if variance > 0 else 1.0
    rate = (F.col("n_failed") + mean * weight) / (F.col("n_docs") + weight)
    return hosts.select("source", "n_docs", rate.alias("failure_rate")).where(F.col("failure_rate") > most)


def judge_documents(docs: DataFrame, fewest_words: int = 50, most_repeated: int = 50,
                    most_failing: float = 0.5) -> DataFrame:
    """Apply the rules to documents and hosts.

    A document fails on its own with under ``fewest_words`` words, or with over
    ``most_repeated`` per cent of them in repeated 3-word windows. It is kept if it
    passes and at most a share ``most_failing`` of its host's documents fail, after
    shrinking. A document without a source is judged alone; repeated rows count
    each.
    """
    judged = stored(measure_texts(docs).withColumn(
        "base_failed", (F.col("n_words") < fewest_words)
        | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))), "host_rules")
    hosts = failing_hosts(judged, most_failing).select("source", F.lit(True).alias("host_failed"))
    return judged.join(hosts, "source", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("host_failed").isNull()).alias("kept"), "source",
        F.coalesce("host_failed", F.lit(False)).alias("host_failed"))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts and verdict for every document."""
    return judge_documents(table(spark, folder, "documents"))
