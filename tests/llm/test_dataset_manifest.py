"""Hash trees and proofs against a plain tree over small rows, odd ones included."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from response_mart.llm import dataset_manifest

COLUMNS = "doc_id bigint, source string, lang string, n_chars bigint, text string, `group` string, rank string, digest string, leaf string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if value is None else f"{len(str(value).encode())}:{value}" for value in row))


def grow(nodes):
    """The root over ``nodes`` and each node's siblings on the way up."""
    siblings, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        pairs = [nodes[i:i + 2] for i in range(0, len(nodes), 2)]
        for i, at in enumerate(under):
            for start in at:
                siblings[start].append("".join(node for j, node in enumerate(pairs[i // 2]) if j != i % 2))
        nodes, under = [digest("".join(pair)) for pair in pairs], [sum(under[i:i + 2], []) for i in range(0, len(under), 2)]
    return nodes[0], siblings


def expected(rows):
    """(doc_id, leaf, subroot, root, proof, intact) of every row."""
    groups = {}
    for row in sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, leaf(row))):
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: grow([leaf(row) for row in groups[name]]) for name in names}
    root, upper = grow([trees[name][0] for name in names])
    return [(row[0], leaf(row), trees[name][0], root, digest("".join(own + above)),
             row[0] is None or row[3] is None or zlib.crc32(str(row[0]).encode()) % 7 != 0)
            for name, above in zip(names, upper) for row, own in zip(groups[name], trees[name][1])]


def store(spark, folder, rows):
    spark.createDataFrame([(*row, "x", "x", "x", "x") for row in rows], COLUMNS).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def found(df):
    return [(row.doc_id, row.leaf, row.subroot, row.root, row.proof_sha256, row.verified) for row in df.collect()]


def ordered(rows):
    return sorted(rows, key=str)


ODD_ROWS = [(None, "a", "en", 3, "no id"), (1, None, None, None, None), (2, "a", None, 0, ""), (3, "é", "", 2, "ß\n"), (4, "a", "fr", 1, "alone"),
            (9, "a", "en", 4, "same"), (9, "a", "en", 4, "same"), (9, "b", "en", 4, "other"), (10, "a", "en", None, "long " * 9000)]


def test_proofs_equal_those_of_a_plain_tree(spark, tmp_path):
    rows = [(i, f"site{i % 5}", "en" if i % 3 else "de", i, f"text {i}") for i in range(20, 620)] + ODD_ROWS
    assert ordered(found(dataset_manifest.document_proofs(spark, store(spark, tmp_path, rows)))) == ordered(expected(rows))


def test_trees_of_many_records_deep(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(dataset_manifest, "LEVELS", 2)
    monkeypatch.setattr(dataset_manifest, "SPAN", 4)
    rows = [(i, "a", f"l{i % 7}" if i < 30 else "en", i, "x") for i in range(130)]
    assert ordered(found(dataset_manifest.document_proofs(spark, store(spark, tmp_path, rows)))) == ordered(expected(rows))


@pytest.mark.parametrize("rows", [[], [(7, "a", "en", 1, "only")]])
def test_no_row_and_one_row(spark, tmp_path, rows):
    assert found(dataset_manifest.document_proofs(spark, store(spark, tmp_path, rows))) == (expected(rows) if rows else [])


def test_single_leaves_can_be_proven(spark):
    rows = spark.range(50).select(F.col("id").alias("key"), F.lit("all").alias("group"), F.sha2(F.col("id").cast("string"), 256).alias("digest"))
    manifest = dataset_manifest.build_manifest(rows, "key")
    proven = dataset_manifest.prove(manifest, manifest.leaves.where("key in (0, 33, 49)"))
    folded = proven.select("key", dataset_manifest.fold(F.col("leaf"), F.col("proof")).alias("root")).collect()
    assert sorted(folded) == [(key, manifest.root) for key in (0, 33, 49)]
