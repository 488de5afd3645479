"""Removal of repeated word spans through a compacted de Bruijn graph.

Each run of 20 words is an edge between its first and its last 19 words, so a text
is a path and repeated text repeats edges. Texts are cut into short paths at their
minimisers (the 6-word run with the smallest hash), which cuts equal text equally.

1. Paths of equal content are compacted: all but the first repeat whole.
2. A minimiser with paths of different content is a branch. The first occurrence
   of each such path is opened, by its source coordinates, into single edges, and
   edges that start earlier elsewhere repeat.
3. Each document's repeated edges cover the words to remove.

Only paths and branching edges are shuffled, not every edge.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from response_mart.llm.common import join_documents, map_rows, stored, table
from response_mart.llm.word_hashes import hash_runs, hash_spans, hash_words, mix

SPAN, MINIMISER = 20, 6
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
#: A document, told apart from others that repeat its doc_id by its text.
DOCUMENT = ["doc_id", "text_hash"]
COORDINATES = [*DOCUMENT, "start"]


def cut_paths(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A text's edges in paths that share one minimiser: start, number of edges, minimiser and content hash.

    Of equal minimisers in an edge the last counts, so a path never holds an
    edge twice.
    """
    n = len(words) - SPAN + 1
    if n < 1:
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),) * 2
    order = mix(hash_runs(words, MINIMISER))
    width = SPAN - MINIMISER + 1
    at = np.arange(n) + width - 1 - np.lib.stride_tricks.sliding_window_view(order, width)[:, ::-1].argmin(axis=1)
    starts = np.flatnonzero(np.diff(at, prepend=-1))
    edges = np.diff(starts, append=n)
    return starts, edges, order[at[starts]], hash_spans(words, starts, starts + edges + SPAN - 1)


def _emit(rows: list[tuple], keys: list[np.ndarray], counts: list[int]) -> pa.RecordBatch:
    """One batch of paths or edges with a mark on the first of each content in it.

    ``rows`` has (doc_id, text_hash) of the documents that the counts belong to.
    Later ones of the same content are known to repeat, so they need not be
    compared again.
    """
    owner = np.repeat(np.arange(len(rows)), counts)
    starts, edges, minimisers, contents = keys
    ranks = np.empty(len(rows), np.int64)
    ranks[sorted(range(len(rows)), key=lambda i: (rows[i][0] is not None, rows[i][0] or 0, rows[i][1]))] = np.arange(len(rows))
    order = np.lexsort((starts, ranks[owner], contents))
    first = np.zeros(len(owner), bool)
    first[order[np.flatnonzero(np.diff(contents[order], prepend=~contents[order[:1]]))]] = True
    doc_ids, hashes = zip(*rows)
    zero = np.uint64(0)
    return pa.RecordBatch.from_arrays([
        pa.array(doc_ids, "int64").take(pa.array(owner)), pa.array(hashes, "int64").take(pa.array(owner)),
        pa.array(starts.astype("i4")), pa.array(edges.astype("i4")),
        pa.array(np.where(first, minimisers, zero).view("i8")), pa.array(np.where(first, contents, zero).view("i8")),
        pa.array(first)], ["doc_id", "text_hash", "start", "edges", "minimiser", "content", "is_first"])


PATHS = ("doc_id bigint, text_hash bigint, start int, edges int, minimiser bigint, content bigint, is_first boolean")


def _map_texts(texts: DataFrame, cut) -> DataFrame:
    """``cut(text, *others)`` gives arrays as ``cut_paths`` does for each row of (doc_id, text_hash, text, *others).

    Rows that repeat a document within a batch are cut once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = {}, []
            for doc_id, text_hash, *values in zip(*batch.columns):
                row = doc_id.as_py(), text_hash.as_py()
                if row not in rows and len((parts := cut(*(value.as_py() for value in values)))[0]):
                    rows[row] = True
                    found.append(parts)
            if rows:
                yield _emit(list(rows), [np.concatenate(part) for part in zip(*found)], [len(parts[0]) for parts in found])

    return texts.mapInArrow(run, PATHS)


def _open_edges(text: str, paths: list[dict]) -> tuple[np.ndarray, ...]:
    """The single edges of some paths of a text."""
    words = hash_words(text)
    starts = np.concatenate([np.arange(path["start"], path["start"] + path["edges"]) for path in paths])
    contents = hash_spans(words, starts, starts + SPAN)
    return starts, np.ones(len(starts), np.int64), contents, contents


def find_repeats(docs: DataFrame) -> DataFrame:
    """Repeated edges by document: doc_id, text_hash and an array of (start, edges).

    An edge repeats if the same 20 words start earlier: in a smaller doc_id (NULL
    first), in the same document, or, where rows repeat a doc_id, in the text with
    the smaller hash. Rows equal in doc_id and text are one document.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    paths = stored(_map_texts(texts, lambda text: cut_paths(hash_words(text))), "paths")

    same = Window.partitionBy("minimiser").orderBy("content", *COORDINATES)
    ends = same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    compacted = stored(
        paths.where("is_first")
        .withColumns({"before": F.struct(F.lag("content").over(same).alias("content"), *(F.lag(c).over(same).alias(c) for c in COORDINATES)),
                      "least": F.first("content").over(ends), "most": F.last("content").over(ends)})
        .select(*DOCUMENT, "start", "edges",
                (F.col("before.content") == F.col("content")).alias("repeats"),
                (F.col("least") != F.col("most")).alias("branches"),
                F.expr("before.content = content and before.doc_id <=> doc_id and before.text_hash = text_hash "
                       "and before.start = start").alias("is_same_row"))
        .where("(repeats or branches) and not coalesce(is_same_row, false)"), "compacted_paths")

    branches = (compacted.where("branches and not coalesce(repeats, false)").groupBy(*DOCUMENT)
                .agg(F.collect_list(F.struct("start", "edges")).alias("paths")))
    opened = stored(_map_texts(join_documents(texts, branches, "inner").select("document.*", "paths"), _open_edges), "edges")
    again = Window.partitionBy("content").orderBy(*COORDINATES)
    repeated_edges = (opened.where("is_first").withColumn("place", F.dense_rank().over(again)).where("place > 1"))

    found = [frame.select(*DOCUMENT, "start", "edges") for frame in (
        paths.where("not is_first"), compacted.where("repeats"), repeated_edges, opened.where("not is_first"))]
    return (found[0].union(found[1]).union(found[2]).union(found[3])
            .groupBy(*DOCUMENT).agg(F.collect_list(F.struct("start", "edges")).alias("repeats")))


def split_repeats(text: str | None, repeats: list[dict] | None) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Byte ranges of a text's words, and which of them repeated edges cover."""
    words = [match.span() for match in WORD.finditer((text or "").encode())]
    change = np.zeros(len(words) + 1, np.int64)
    for run in repeats or ():
        change[run["start"]] += 1
        change[run["start"] + run["edges"] + SPAN - 1] -= 1
    return words, np.cumsum(change)[:-1] > 0


def cut_repeats(text: str | None, repeats: list[dict] | None) -> str | None:
    """The text without its repeated words and the white space after them."""
    if not repeats:
        return text
    words, covered = split_repeats(text, repeats)
    data, ends = text.encode(), [start for start, _ in words[1:]] + [len(text.encode())]
    kept = [data[start:end] for (start, _), end, gone in zip(words, ends, covered) if not gone]
    return (data[:words[0][0]] + b"".join(kept)).decode() if kept else ""


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated spans cut from ``text``; other columns stay as they are.

    Texts without repeats are left untouched, NULL ones stay NULL. A text that
    repeats throughout becomes empty.
    """
    cut = F.udf(cut_repeats, "string", useArrow=False)
    text = F.when(F.col("repeats").isNull(), F.col("document.text")).otherwise(cut("document.text", "repeats"))
    return join_documents(docs, find_repeats(docs)).select(
        *(text.alias(name) if name == "text" else F.col(f"document.`{name}`") for name in docs.columns))


def repeated_span_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Words, removed words and a digest of the kept words of every document."""
    docs = table(spark, folder, "documents")

    def start():
        def row(doc_id, text, repeats):
            if not repeats:
                kept = words = (text or "").encode().split()
            else:
                words, covered = split_repeats(text, repeats)
                data = text.encode()
                kept = [data[start:end] for (start, end), gone in zip(words, covered) if not gone]
            return doc_id, len(words), len(words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()

        return row

    return map_rows(join_documents(docs.select("doc_id", "text"), find_repeats(docs)).select("document.*", "repeats"),
                    "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string", start)
