"""Near-duplicate documents by Order MinHash.

Texts are compared on their runs of five words. A sketch takes the few runs with the
smallest hashes, repeated runs told apart by their occurrence, and keeps them in text
order; texts that agree on one of several sketches are candidates. A banded
alignment of their runs decides: the runs that align, over all runs of both, must
reach the similarity asked for.

Equal texts meet as one. Within a sketch's group every text is compared with one
leader, not with every other: with the text that most others have sketches in common
with, as copies with changes of their own resemble the original more than each other.
Where a leader leaves texts unmatched, as on pages of one site that share a long
template, the group's texts get fresh sketches. In those a run counts for less the more
texts have it, so copies meet on what only they share, again with one leader a group.
A text is compared at most once per sketch, however large its groups are.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from response_mart.llm.common import join_documents, map_rows, stored, table
from response_mart.llm.word_hashes import hash_runs, hash_spans, hash_words, mix
from response_mart.operators.graph import component_labels

RUN = 5
#: Sketches per text and runs per sketch. Texts that share 80 % of their runs agree on some sketch
#: with a chance of over 99.9 %, those of four and five runs too.
SKETCHES, PICKED = 16, 3
#: Fresh sketches, of one run each, for texts in groups that have unlike texts.
FRESH = 10
_seeds = np.random.default_rng(5)
_FACTORS = _seeds.integers(1, 1 << 63, SKETCHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _seeds.integers(1, 1 << 63, PICKED, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def word_runs(words: np.ndarray) -> np.ndarray:
    """Hashes of a text's 5-word runs; a shorter text is one run."""
    return hash_runs(words, RUN) if len(words) >= RUN else hash_spans(words, np.zeros(min(1, len(words)), int), np.array([len(words)][:len(words)]))


def tell_apart(runs: np.ndarray) -> np.ndarray:
    """Hashes of a text's runs in which repeated runs differ by their occurrence."""
    order = np.argsort(runs, kind="stable")
    ordered = runs[order]
    begins = np.flatnonzero(np.diff(ordered, prepend=~ordered[:1]))
    occurrence = np.empty(len(runs), np.uint64)
    occurrence[order] = np.arange(len(runs)) - np.repeat(begins, np.diff(begins, append=len(runs)))
    return mix(runs + mix(occurrence))


def sketch(runs: np.ndarray) -> np.ndarray:
    """The text's sketches, each a hash of its picked runs in text order."""
    labelled = tell_apart(runs)
    picked, block = min(PICKED, len(runs)), max(1, (1 << 20) // len(runs))
    found = []
    for at in range(0, SKETCHES, block):
        ranks = labelled * _FACTORS[at:at + block, None]
        chosen = np.sort(np.argpartition(ranks, picked - 1, axis=1)[:, :picked], axis=1)
        found.append((runs[chosen] * _PLACES[:picked]).sum(axis=1))
    return mix(np.concatenate(found) + _FACTORS)


def aligned_runs(a: np.ndarray, b: np.ndarray, band: int, rows: int = 256) -> int:
    """Longest common subsequence of two sequences within ``band`` places of the diagonal.

    A bit per place of ``b`` marks where the count does not rise; one row of the
    alignment is a few operations on the band's bits.
    """
    flat = (1 << len(b)) - 1
    places = b.tolist()
    for at in range(0, len(a), rows):
        low, high = max(0, at - band), min(len(b), at + rows + band)
        if low >= high:
            break
        where: dict[int, int] = {}
        for i, run in enumerate(places[low:high]):
            where[run] = where.get(run, 0) | 1 << i
        whole = (1 << high - low) - 1
        before = part = flat >> low & whole
        for run in a[at:at + rows].tolist():
            if run in where and (up := part & where[run]):
                part = (part + up | part - up) & whole
        flat ^= (before ^ part) << low
    return len(b) - flat.bit_count()


def are_similar(a: np.ndarray, b: np.ndarray, least: float) -> bool:
    """Whether aligned runs make up at least ``least`` of all runs of both texts."""
    total = len(a) + len(b)
    needed = int(np.ceil(least * total / (1 + least) - 1e-9))
    shorter = min(len(a), len(b))
    if shorter < needed:
        return False
    differ = np.flatnonzero(a[:shorter] != b[:shorter])
    head = int(differ[0]) if len(differ) else shorter
    a, b = a[head:], b[head:]
    shorter = min(len(a), len(b))
    differ = np.flatnonzero(a[::-1][:shorter] != b[::-1][:shorter])
    tail = int(differ[0]) if len(differ) else shorter
    a, b = a[:len(a) - tail], b[:len(b) - tail]
    missing = needed - head - tail
    if missing <= 0 or np.isin(a, b).sum() < missing:
        return missing <= 0
    return aligned_runs(a, b, total - 2 * needed) >= missing


def _compare(pairs: DataFrame, runs: DataFrame, least: float) -> DataFrame:
    """Pairs (node, leader) with whether their texts are similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, leader, *texts = batch.columns
            similar = [are_similar(np.frombuffer(a.as_py(), "<u8"), np.frombuffer(b.as_py(), "<u8"), least)
                       for a, b in zip(*texts)]
            yield pa.RecordBatch.from_arrays([node, leader, pa.array(similar, "bool")], ["node", "leader", "similar"])

    own = runs.select("node", F.col("runs").alias("own"))
    other = runs.select(F.col("node").alias("leader"), F.col("runs").alias("other"))
    return (pairs.join(own, "node").join(other, "leader").select("node", "leader", "own", "other")
            .mapInArrow(run, "node bigint, leader bigint, similar boolean"))


def _choose_leaders(groups: DataFrame) -> DataFrame:
    """(node, key) of keys that several texts have, with the key's texts and its leader.

    The leader is the text whose groups hold the most texts in all.
    """
    shared = groups.groupBy("key").agg(F.count("*").alias("texts")).where("texts > 1")
    live = stored(groups.join(shared, "key"), "shared_sketches")
    weights = live.groupBy("node").agg(F.sum("texts").alias("weight"))
    leaders = live.select("key", "node").join(weights, "node").groupBy("key").agg(F.max(F.struct("weight", "node")).alias("leader"))
    return stored(live.join(leaders, "key").select(
        "key", "node", "texts", F.col("leader.weight").alias("weight"), F.col("leader.node").alias("leader")), "led_sketches")


def _fresh_sketches(runs: DataFrame) -> DataFrame:
    """(node, key) from single runs, each drawn with a chance that falls with the number of texts that have it.

    Runs that only one text has cannot meet and do not count.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(tell_apart(np.frombuffer(text.as_py(), "<u8"))) for text in batch["runs"]]
            owners = np.repeat(np.arange(len(found)), [len(own) for own in found])
            yield pa.RecordBatch.from_arrays([batch["node"].take(pa.array(owners)), pa.array(np.concatenate(found).view("i8"))], ["node", "run"])

    each = runs.select("node", "runs").mapInArrow(spread, "node bigint, run bigint")
    texts = each.groupBy("run").agg(F.count("*").alias("texts")).where("texts > 1")

    def draw(i: int):
        even = (F.shiftrightunsigned(F.xxhash64("run", F.lit(i)), 11) + 0.5) / (1 << 53)
        return F.min_by("run", -F.log(even) * F.col("texts")).alias(f"run{i}")

    drawn = each.join(texts, "run").groupBy("node").agg(*map(draw, range(FRESH)))
    return drawn.select("node", F.posexplode(F.array(*[f"run{i}" for i in range(FRESH)])).alias("i", "run")).select(
        "node", F.xxhash64("i", "run").alias("key"))


def similar_links(nodes: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Links between similar texts that connect each group of them.

    ``nodes`` has node, sketches, doc_id and text_hash of one document with that text.
    """
    met = _choose_leaders(nodes.select("node", F.explode("sketches").alias("key")))

    def run_row():
        return lambda node, text: (node, word_runs(hash_words(text)).tobytes())

    wanted = met.select("node").distinct().join(nodes, "node").select(
        "node", F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash"))
    runs = stored(map_rows(
        texts.join(wanted, F.expr("doc_id <=> found_id and text_hash = found_hash")).select("node", "text"),
        "node bigint, runs binary", run_row).dropDuplicates(["node"]), "runs")

    others = met.where("node != leader")
    compared = stored(_compare(others.select("node", "leader").distinct(), runs, least), "compared")
    links = compared.where("similar").select("node", "leader")
    mixed = others.where("texts > 2").join(compared.where("not similar"), ["node", "leader"]).select("key").distinct()
    crowded = stored(runs.join(met.join(mixed, "key").select("node").distinct(), "node"), "crowded")
    if crowded.isEmpty():
        return links
    # Texts that match the same leader are in one class already.
    kin = stored(others.join(links, ["node", "leader"]).groupBy("node").agg(F.max_by("leader", F.struct("weight", "leader")).alias("kin")), "kin")
    pairs = (_choose_leaders(_fresh_sketches(crowded)).where("node != leader").select("node", "leader").distinct()
             .join(compared, ["node", "leader"], "left_anti").join(kin, "node", "left")
             .join(kin.select(F.col("node").alias("leader"), F.col("kin").alias("its_kin")), "leader", "left")
             .where(F.coalesce("kin", "node") != F.coalesce("its_kin", "leader")))
    return links.union(_compare(pairs.select("node", "leader"), runs, least).where("similar").select("node", "leader"))


def group_near_duplicates(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """Put near-duplicate documents into classes: doc_id, text_hash, class_id and component.

    class_id is the smallest doc_id of the class; a document like no other is its
    own class. Classes are connected: each member is similar to some other one. A
    text without words (NULL, empty, blank) is like no other. A NULL doc_id can
    belong to a class but gives it no name. component tells classes apart where
    doc_ids repeat; it is NULL for texts without words.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")

    def start():
        def row(doc_id, text_hash, text):
            words = hash_words(text)
            if not len(words):
                return doc_id, text_hash, None, None
            node = int.from_bytes(blake2b(words.tobytes(), digest_size=8).digest(), "little", signed=True)
            return doc_id, text_hash, node, sketch(word_runs(words)).view("i8")
        return row

    sketched = stored(map_rows(texts, "doc_id bigint, text_hash bigint, node bigint, sketches array<bigint>", start), "sketched")
    nodes = stored(sketched.where("node is not null").groupBy("node").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("source"), F.min("doc_id").alias("least_id"),
        F.first("sketches").alias("sketches")).select("node", "least_id", "source.*", "sketches"), "texts")
    labels = component_labels(similar_links(nodes.drop("least_id"), texts, least))
    labelled = nodes.select("node", "least_id").join(labels, "node", "left").select(
        "node", "least_id", F.coalesce("component", "node").alias("component"))
    classes = labelled.groupBy("component").agg(F.min("least_id").alias("class_id"))
    named = labelled.join(classes, "component").select("node", "class_id", "component")
    return sketched.select("doc_id", "text_hash", "node").join(named, "node", "left").select(
        "doc_id", "text_hash", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"), "component")


def keep_one_of_each(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """``docs`` with one document of each class of near duplicates: the smallest doc_id, NULL last.

    Of rows that repeat that document, one stays. Texts without words all stay.
    """
    rows = group_near_duplicates(docs, least).groupBy("component", "doc_id", "text_hash").agg(F.count("*").alias("copies"))
    first = rows.where("component is not null").groupBy("component").agg(F.min(F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash", "copies")).alias("kept")).select("kept.*").drop("unnamed")
    wordless = rows.where("component is null").select("doc_id", "text_hash", F.lit(1).cast("long").alias("copies"))
    found = join_documents(docs, first.union(wordless), "inner")
    single, repeated = found.where("copies = 1"), found.where("copies > 1")
    return single.select("document.*").union(repeated.select("document.*").dropDuplicates(["doc_id", "text"]))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return group_near_duplicates(table(spark, folder, "documents")).select("doc_id", "class_id")
