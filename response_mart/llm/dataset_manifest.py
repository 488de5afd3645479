"""A dataset's manifest as hash trees, and proofs that a row belongs to it.

Every row is a leaf. The leaves of each group form a tree in which consecutive nodes
become the hash of their digests joined, and the groups' roots form one more tree, whose
root names the whole dataset: any change to any row changes it.

The trees are stored by content. A record leads from a node's digest to the nodes below
it, several levels at a time, so equal subtrees are stored once. A proof starts at the
root and follows the digits of the leaf's rank from record to record; the children that
it passes by are the proof, in reverse. All proofs below one node share the way down to
it, so a step costs as many rows as there are nodes at its depth.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from response_mart.llm.common import stored, table

#: Children of a node, and levels that one record spans.
FANOUT, LEVELS = 2, 8
SPAN = FANOUT ** LEVELS


class Manifest(NamedTuple):
    """``leaves`` has group, rank, size and digest besides the columns of the rows it was built from."""

    root: str | None
    leaves: DataFrame
    starts: DataFrame
    records: DataFrame


def row_digest(*values: Column) -> Column:
    """SHA-256 of values, each with its length before it so that no two rows look alike; NULL is ``-``."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]), 256)


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their rank in their group, from 0, and the group's size.

    A group may hold most of the rows: they are sorted over many tasks, and only the
    counts of each task's rows are added up in a row.
    """
    ordered = stored(rows.repartitionByRange("group", *order).sortWithinPartitions("group", *order)
                     .withColumn("place", F.monotonically_increasing_id()).withColumn("part", F.shiftright("place", 33)), "leaves")
    group = Window.partitionBy("group")
    before = group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = ordered.groupBy("group", "part").agg(F.min("place").alias("first"), F.count("*").alias("n")).select(
        "group", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(group).alias("size"))
    return ordered.join(runs, ["group", "part"]).withColumn("rank", F.col("place") + F.col("shift")).drop("part", "place", "shift")


def _hash_up(nodes: Column, height: Column) -> Column:
    """The levels of a tree over ``nodes``, from its top to the nodes."""

    def add_level(levels: Column, _: Column) -> Column:
        below = levels[0]
        runs = F.sequence(F.lit(0), F.floor((F.size(below) - 1) / FANOUT).cast("int"))
        above = F.transform(runs, lambda i: F.sha2(F.array_join(F.slice(below, i * FANOUT + 1, FANOUT), ""), 256))
        return F.concat(F.array(above), levels)

    return F.aggregate(F.slice(F.array(*map(F.lit, range(LEVELS))), 1, height), F.array(nodes), add_level)


def _build_trees(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Roots (group, depth, digest) and records (digest, below) of the trees over group, rank, size and digest.

    depth counts the records between a root and its leaves.
    """
    largest = leaves.agg(F.max("size")).first()[0] or 1
    height = reduce(Column.__add__, [(F.col("size") > FANOUT ** level).cast("int") for level in range(LEVELS)])
    nodes, found = leaves, []
    while True:
        runs = nodes.groupBy("group", "size", F.expr(f"rank div {SPAN}").alias("rank")).agg(
            F.sort_array(F.collect_list(F.struct("rank", "digest")))["digest"].alias("nodes"))
        levels = runs.select("group", "size", "rank", _hash_up(F.col("nodes"), height).alias("levels"))
        made = stored(levels.select("group", "size", "rank", F.col("levels")[0][0].alias("digest"),
                                    F.slice("levels", 2, LEVELS).alias("below")), "records")
        found.append(made.withColumn("depth", F.lit(len(found) + 1)))
        if largest <= SPAN:
            break
        largest = -(-largest // SPAN)
        nodes = made.where(F.col("size") > SPAN).withColumn("size", F.ceil(F.col("size") / SPAN))
    found = reduce(DataFrame.union, found)
    return (found.where(F.col("size") <= SPAN).select("group", "depth", "digest"),
            found.select("digest", "below").dropDuplicates(["digest"]))


def _descend(starts: DataFrame, records: DataFrame, requests: DataFrame) -> DataFrame:
    """``requests`` (group and rank) with the way down to them, appended to that of their group.

    ``starts`` has group, depth, digest and way. Adds ``found``, the digest arrived at, and ``way``.
    """
    at = None
    for depth in range(starts.agg(F.max("depth")).first()[0] or 1, 0, -1):
        here = starts.where(F.col("depth") == depth).select("group", F.lit(0).cast("long").alias("above"), "digest", "way")
        at = here if at is None else at.union(here)
        node = F.expr(f"rank div {SPAN ** (depth - 1)}L")
        wanted = requests.withColumn("node", node)
        if depth > 1:
            wanted = wanted.select("group", "node").distinct()
        wanted = wanted.withColumn("above", F.expr(f"node div {SPAN}"))
        met = at.join(records, "digest").drop("digest").join(wanted, ["group", "above"])
        digits = F.col("node") % SPAN

        def passed_by(level: Column, i: Column) -> Column:
            place = F.floor(digits / F.pow(F.lit(FANOUT), F.size("below") - 1 - i)).cast("int")
            digit = place % FANOUT
            return F.struct(F.array_join(F.slice(level, place - digit + 1, digit), "").alias("before"),
                            F.array_join(F.slice(level, place + 2, FANOUT - 1 - digit), "").alias("after"))

        # A tree of one leaf has no levels below its root.
        found = F.when(F.size("below") > 0, F.element_at(F.element_at("below", -1), (digits + 1).cast("int")))
        met = met.withColumn("found", found).withColumn("way", F.concat("way", F.transform("below", passed_by))).drop("below", "above")
        at = met.select("group", F.col("node").alias("above"), F.col("found").alias("digest"), "way") if depth > 1 else met.drop("node")
    return at


def build_manifest(rows: DataFrame, *order: str) -> Manifest:
    """Build and store the trees over ``rows``, which have group and digest; ``order`` sorts each group's leaves.

    Groups are ordered by name. Rows equal in ``order`` are ordered by digest. Without rows, the root is None.
    """
    leaves = _numbered(rows, *order, "digest")
    roots, records = _build_trees(leaves)
    groups = _numbered(roots.select(F.lit("").alias("group"), F.col("group").alias("name"), "depth", "digest"), "name")
    top, top_records = _build_trees(groups)
    root = top.first()
    nothing = F.expr("CAST(array() AS array<struct<before: string, after: string>>)")
    ways = _descend(top.withColumn("way", nothing), top_records, groups.withColumnsRenamed({"digest": "subroot", "depth": "levels"}))
    starts = stored(ways.select(F.col("name").alias("group"), F.col("levels").alias("depth"), F.col("subroot").alias("digest"), "way"), "subroots")
    return Manifest(root and root["digest"], leaves, starts, records)


def prove(manifest: Manifest, requests: DataFrame) -> DataFrame:
    """``requests``, rows of the manifest's leaves, with ``proof`` and ``subroot``.

    proof lists the siblings that stand before and after each node on the way from the leaf to the root.
    """
    subroots = manifest.starts.select("group", F.col("digest").alias("subroot"))
    asked = requests.withColumnRenamed("digest", "leaf")
    ways = _descend(manifest.starts, manifest.records, asked)
    return ways.withColumn("proof", F.reverse("way")).drop("way", "found").join(subroots, "group")


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and a proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's proof, checked against a copy of the documents in which some lengths are wrong.

    Documents are grouped by language and ordered by doc_id. In the copy, n_chars is one too high where
    7 divides the CRC-32 of the doc_id, so exactly those documents fail, but for unknown lengths. Unknown
    languages are a group of their own; an unknown doc_id comes first.
    """
    docs = table(spark, folder, "documents").select("doc_id", "source", "lang", "n_chars", "text")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0

    def digest(n_chars: Column) -> Column:
        return row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    rows = stored(docs.select(
        "doc_id", F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("group"), digest(F.col("n_chars")).alias("digest"),
        F.when(changed, digest(F.col("n_chars") + 1)).alias("other")), "digests")
    manifest = build_manifest(rows, "doc_id")
    root = F.lit(manifest.root).cast("string")
    proven = prove(manifest, manifest.leaves)
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    return proven.select(
        "doc_id", "leaf", "subroot", root.alias("root"), F.sha2(siblings, 256).alias("proof_sha256"),
        fold(F.coalesce("other", "leaf"), F.col("proof")).alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
