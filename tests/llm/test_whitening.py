"""Whitened vectors against a plain eigendecomposition."""

import numpy as np
import pytest

from response_mart.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, label int, component string, n string"


def store(spark, folder, vectors):
    spark.createDataFrame([(i, vector, 0, "x", "x") for i, vector in vectors], SCHEMA).write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


def make_vectors(seed, n, length):
    values = np.random.default_rng(seed).normal(size=(n, length)) @ np.diag(np.linspace(1, 0.1, length)) + 3
    return values.astype(np.float32).tolist()


def test_components_equal_those_of_the_covariance(spark, tmp_path):
    good = list(enumerate(make_vectors(1, 300, 12)))
    good += [(5, good[0][1]), (None, good[1][1])]
    odd = [(900, None), (901, [None, *good[0][1][1:]]), (902, [float("nan")] * 12), (903, [float("inf"), *good[0][1][1:]]), (904, []), (905, [1.0])]
    rows = whitening.whitened_embeddings(spark, store(spark, tmp_path, good + odd)).collect()
    codes = np.floor(1024 * np.array([vector for _, vector in good], dtype=float)).astype(int) + 100_000
    n, sums = len(codes), codes.sum(axis=0)
    variances, components = np.linalg.eigh(np.cov(codes.T, bias=True))
    variances, components = variances[::-1], components[:, ::-1]
    whitened = (codes - sums / n) @ components[:, :8] / np.sqrt(variances[:8])
    deviations = ((n * codes - sums) ** 2).sum(axis=1)
    want = sorted((str(i), j + 1, int(deviation), round(abs(value), 6))
                  for (i, _), deviation, values in zip(good, deviations, whitened) for j, value in enumerate(values))
    assert sorted((str(row.vec_id), row.component, row.deviation, round(abs(row.whitened), 6)) for row in rows) == want
    assert {row.n for row in rows} == {n} and max(row.identity_error for row in rows) < 1e-9
    shares = {row.component: row.explained for row in rows}
    assert [shares[i + 1] for i in range(8)] == pytest.approx((variances / variances.sum())[:8].tolist(), rel=1e-9)


def test_vectors_that_span_few_directions(spark, tmp_path):
    line = [(i, [float(i), 2.0 * i, 5.0]) for i in range(20)]
    rows = whitening.whitened_embeddings(spark, store(spark, tmp_path, line)).collect()
    assert len(rows) == 60
    assert all((row.whitened is None) == (row.component > 1) for row in rows)
    assert {round(row.explained, 9) for row in rows} == {0.0, 1.0} and max(row.identity_error for row in rows) < 1e-9


def test_equal_vectors_and_no_vectors(spark, tmp_path):
    rows = whitening.whitened_embeddings(spark, store(spark, tmp_path / "equal", [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).collect()
    assert [(row.whitened, row.explained, row.deviation) for row in rows] == [(None, 0.0, 0)] * 4
    assert whitening.whitened_embeddings(spark, store(spark, tmp_path / "none", [])).collect() == []
    assert whitening.whitened_embeddings(spark, store(spark, tmp_path / "null", [(1, None), (2, [None])])).collect() == []


def test_deviations_stay_exact_with_huge_entries():
    codes = np.array([[1 << 40, 0], [0, 1], [5, 7]], dtype=np.int64)
    sums = codes.sum(axis=0)
    model = whitening.Whitening(3, sums // 3, sums % 3, np.eye(2), np.zeros(2), 0.0)
    want = [sum((3 * int(x) - int(s)) ** 2 for x, s in zip(row, sums)) for row in codes]
    assert whitening._deviations(codes, model) == [value if value < 1 << 63 else None for value in want]
