"""Benchmark decontamination by winnowing.

A window of 13 words holds seven 7-word grams. The smallest of their hashes is the
window's fingerprint; equal windows have equal fingerprints, so no shared span of 13
words is missed. Neighbouring windows mostly have the same fingerprint, so a document
sends out about one for every four words, with the words around it. Where the benchmark
has that fingerprint, the hit is extended to whole windows, which must be equal too.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from response_mart.llm.common import join_documents, stored, table

#: Everything in ASCII but digits and lower-case letters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: A word before A-Z are put into lower case.
RAW_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW, GRAM = 13, 7


def _word_hashes(text: Column) -> Column:
    """Hashes of the words of a text whose A-Z, and only those, are put into lower case."""
    lowered = F.when(text.rlike(r"[^\x00-\x7F]"), F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    words = F.array_remove(F.split(lowered.otherwise(F.lower(text)), SEPARATORS), "")
    return F.transform(words, lambda word: F.xxhash64(word))


def _positions(length: int) -> Column:
    return F.sequence(F.lit(0), F.size("words") - length)


def _gram(words: str | Column, at: Column) -> Column:
    return F.xxhash64(*(F.get(words, at + i) for i in range(GRAM)))


def _short_hash(length: int, at: Column) -> Column:
    """Hash of a window of a short item; it is its own fingerprint."""
    return F.xxhash64(F.lit(length), *(F.get("words", at + i) for i in range(length)))


def _short_mark(length: int) -> Callable[[Column], Column]:
    return lambda i: F.struct(i.alias("at"), F.lit(length).alias("length"), _short_hash(length, i).alias("mark"),
                              F.array().cast("array<bigint>").alias("around"))


def _with_fingerprints(texts: DataFrame) -> DataFrame:
    """Adds the hashes of words and grams, and the fingerprint of each window of WINDOW words."""
    long = F.size("words") >= WINDOW
    return (texts.withColumn("words", _word_hashes(F.col("text")))
            .withColumn("grams", F.when(long, F.transform(_positions(GRAM), lambda i: _gram("words", i))))
            .withColumn("marks", F.when(long, F.transform(_positions(WINDOW), lambda i: F.least(
                *(F.get("grams", i + j) for j in range(WINDOW - GRAM + 1)))))))


def _item_windows(items: DataFrame) -> DataFrame:
    """The distinct windows of each item: item_id, length, fingerprint and hash. A short item is one window."""
    whole = F.transform(_positions(WINDOW), lambda i: F.struct(
        F.lit(WINDOW).alias("length"), F.get("marks", i).alias("mark"),
        F.xxhash64(F.get("grams", i), F.get("grams", i + WINDOW - GRAM)).alias("window")))
    found = F.when(F.size("words") >= WINDOW, whole)
    for length in range(1, WINDOW):
        hashed = _short_hash(length, F.lit(0))
        found = found.when(F.size("words") == length, F.array(F.struct(
            F.lit(length).alias("length"), hashed.alias("mark"), hashed.alias("window"))))
    return _with_fingerprints(items).select("item_id", F.explode(found).alias("w")).select("item_id", "w.*").distinct()


def _document_marks(texts: DataFrame, short: list[int]) -> DataFrame:
    """Fingerprints of whole texts: length, fingerprint, and the words of all windows around it with their position.

    A gram is sent out once, if it is the fingerprint of any window that holds it.
    For lengths in ``short``, every window is its own fingerprint.
    """
    spare = WINDOW - GRAM
    chosen = F.filter(_positions(GRAM), lambda i: F.get("grams", i) == F.greatest(*(F.get("marks", i - j) for j in range(spare + 1))))
    parts = [F.when(F.size("words") >= WINDOW, F.transform(chosen, lambda i: F.struct(
        F.greatest(i - spare, F.lit(0)).alias("at"), F.lit(WINDOW).alias("length"), F.get("grams", i).alias("mark"),
        F.slice("words", F.greatest(i - spare, F.lit(0)) + 1, F.least(i, F.lit(spare)) + WINDOW).alias("around"))))]
    parts += [F.when(F.size("words") >= length, F.transform(_positions(length), _short_mark(length))) for length in short]
    none = F.array().cast("array<struct<at:int,length:int,mark:bigint,around:array<bigint>>>")
    found = F.concat(*(F.coalesce(part, none) for part in parts)) if short else parts[0]
    others = [name for name in texts.columns if name != "text"]
    return _with_fingerprints(texts).select(*others, F.explode(found).alias("m")).select(*others, "m.*")


def _extended(hits: DataFrame) -> DataFrame:
    """One row per window around each fingerprint that the benchmark has: position, length and hash."""
    whole = F.transform(F.sequence(F.lit(0), F.size("around") - WINDOW), lambda i: F.struct(
        (F.col("at") + i).alias("at"), F.xxhash64(_gram("around", i), _gram("around", i + WINDOW - GRAM)).alias("window")))
    windows = F.when(F.size("around") >= WINDOW, whole).otherwise(F.array(F.struct("at", F.col("mark").alias("window"))))
    return hits.select("doc_id", "text_hash", "length", F.explode(windows).alias("w")).select("doc_id", "text_hash", "length", "w.*")


def find_contamination(docs: DataFrame, benchmark: DataFrame, broadcast_bytes: int = 64 << 20) -> DataFrame:
    """Words of each document that occur in benchmark windows, and the items they come from.

    A window is 13 consecutive words of an item; an item of fewer words, but not
    none, is one window. Returns doc_id, text_hash, n_words, n_hit, n_items and item_ids (as
    sorted strings). NULL texts have no words; a NULL item_id hits words but is
    no item; rows that repeat a doc_id are judged by their own texts. Fingerprints
    are broadcast while their table is under ``broadcast_bytes``, else shuffled.
    """
    items = benchmark.select("item_id", "text").withColumn("size", F.size(_word_hashes(F.col("text"))))
    short = sorted(row["size"] for row in items.where(F.col("size").between(1, WINDOW - 1)).select("size").distinct().collect())
    wanted = stored(_item_windows(items), "benchmark_windows")
    small = sum(_file_sizes(wanted)) < broadcast_bytes
    fits = F.broadcast if small else (lambda frame: frame)

    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    hits = stored(_extended(_document_marks(texts, short).join(fits(wanted.select("length", "mark").distinct()), ["length", "mark"]))
                  .join(fits(wanted.select("length", "window").distinct()), ["length", "window"])
                  .select("doc_id", "text_hash", "at", "length", "window"), "benchmark_hits")
    key = ["doc_id", "text_hash"]
    words = hits.groupBy(key).agg(F.size(F.array_distinct(F.flatten(F.transform(
        F.collect_set(F.struct("at", "length")),
        lambda hit: F.sequence(hit["at"], hit["at"] + hit["length"] - 1))))).cast("long").alias("n_hit"))
    sources = (hits.select(*key, "length", "window").distinct()
               .join(fits(wanted.select("length", "window", "item_id")), ["length", "window"])
               .groupBy(key).agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids")))
    found = words.alias("w").join(sources.alias("s"), F.expr("w.doc_id <=> s.doc_id and w.text_hash = s.text_hash")) \
        .select("w.*", "s.item_ids").alias("f")
    counted = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                          F.coalesce(F.regexp_count("text", F.lit(RAW_WORD)), F.lit(0)).cast("long").alias("n_words")).alias("d")
    return counted.join(found, F.expr("d.doc_id <=> f.doc_id and d.text_hash = f.text_hash"), "left").select(
        "d.doc_id", "d.text_hash", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce(F.size("item_ids").cast("long"), F.lit(0)).alias("n_items"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))


def _file_sizes(frame: DataFrame) -> list[int]:
    """Bytes of the files behind a stored table."""
    spark = frame.sparkSession
    sizes = []
    for name in frame.inputFiles():
        path = spark._jvm.org.apache.hadoop.fs.Path(name)
        sizes.append(path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).getLen())
    return sizes


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """A document is contaminated if at least a twentieth of its words are hit."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold benchmark text."""
    found = find_contamination(docs, benchmark).where(is_contaminated(F.col("n_hit"), F.col("n_words")))
    return join_documents(docs, found.select("doc_id", "text_hash").distinct(), "left_anti").select("document.*")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Contamination of every document, with a digest of the items found in it."""
    found = find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
                        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))
