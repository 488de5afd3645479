"""Whitening of embeddings by shifted Cholesky QR.

The centred vectors are a tall matrix A with one row per vector. Each pass over the rows
adds up their products (the Gram matrix), whose Cholesky factor R makes the rows nearly
orthogonal through a triangular solve; the first factor is shifted so that it exists for
any A. After three passes A = Q R with orthonormal Q, and R is as small as a vector is
long. Its singular values and right singular vectors are those of A: the components on
which the vectors are uncorrelated, with their variance.

Entries are read as whole numbers on a fixed grid, so that means are exact and do not
depend on the order in which tasks end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from response_mart.llm.common import table

#: An entry c stands for the whole number floor(STEPS * c) + OFFSET; STEPS * c beyond FARTHEST counts as that.
STEPS, OFFSET, FARTHEST = 1024, 100_000, 1 << 40
PASSES = 3


@dataclass
class Whitening:
    """``whole`` and ``rest`` give the mean: whole + rest / n, exactly. ``components`` are rows, largest variance first."""

    n: int
    whole: np.ndarray
    rest: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def known(self) -> np.ndarray:
        """Which components have a variance that is more than rounding error."""
        return self.variances > self.variances[:1].sum() * (len(self.whole) * 1e-13) ** 2


def _read(batch: pa.RecordBatch, length: int) -> tuple[pa.Array, np.ndarray]:
    """Ids and whole-number vectors of a batch, without vectors that have missing or infinite entries."""
    ids, vectors = batch.columns
    entries = pc.fill_null(vectors.flatten().cast("float64"), float("nan")).to_numpy(zero_copy_only=False).reshape(-1, length)
    finite = np.isfinite(entries).all(axis=1)
    return ids.filter(pa.array(finite)), np.floor(np.clip(STEPS * entries[finite], -FARTHEST, FARTHEST)).astype(np.int64) + OFFSET


def _centred(codes: np.ndarray, model: Whitening) -> np.ndarray:
    return (codes - model.whole) - model.rest / model.n


def _add_up(vectors: DataFrame, length: int, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``measure(codes)`` over all vectors; each task sends one such array."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            part = measure(_read(batch, length)[1]).ravel()
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["entry", "value"])

    sums = vectors.mapInArrow(run, f"entry bigint, value {kind}").groupBy("entry").agg(F.sum("value").alias("value")).toArrow()
    return sums.sort_by("entry")["value"].to_numpy()


def _cholesky(gram: np.ndarray, shift: float) -> np.ndarray:
    """Upper triangular R with R'R = gram, shifted as far as it takes."""
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, np.finfo(float).eps * len(gram) * np.trace(gram), np.finfo(float).tiny)


def usable_vectors(vectors: DataFrame, id_column: str = "vec_id", column: str = "embedding") -> tuple[DataFrame, int]:
    """Ids and vectors of the most common length (the greater one on ties), and that length."""
    sizes = vectors.where(F.col(column).isNotNull()).groupBy(F.size(column).alias("length")).agg(F.count("*").alias("n"))
    common = sizes.where("length > 0").orderBy(F.desc("n"), F.desc("length")).first()
    length = common["length"] if common else 0
    return vectors.where(F.size(column) == length).select(id_column, column), length


def fit_whitening(vectors: DataFrame, length: int) -> Whitening | None:
    """Components of all ``vectors`` (id and vector) without missing or infinite entries; None if there are none."""
    sums = _add_up(vectors, length, lambda codes: np.append(codes.sum(axis=0), len(codes)), "bigint") if length else []
    if not len(sums) or not sums[-1]:
        return None
    n = int(sums[-1])
    model = Whitening(n, sums[:-1] // n, sums[:-1] % n, np.eye(length), np.zeros(length), 0.0)
    factors: list[np.ndarray] = []

    def gram(codes: np.ndarray) -> np.ndarray:
        rows = _centred(codes, model).T
        for factor in factors:
            rows = np.linalg.solve(factor.T, rows)
        return rows @ rows.T

    for step in range(PASSES):
        products = _add_up(vectors, length, gram, "double").reshape(length, length)
        if not step:
            model.total_variance = float(np.trace(products)) / n
            if not model.total_variance:
                return model
            shift = 11 * (n * length + length * (length + 1)) * np.finfo(float).eps * np.linalg.norm(products, 2)
        factors.append(_cholesky(products, 0.0 if step else min(shift, np.linalg.norm(products, 2))))
    composed = np.eye(length)
    for factor in factors:
        composed = factor @ composed
    _, singular, model.components = np.linalg.svd(composed)
    model.variances = singular ** 2 / n
    return model


def _deviations(codes: np.ndarray, model: Whitening) -> list[int | None]:
    """Squared distance from the mean times n squared, exactly; None if it exceeds 64 bits."""
    apart = codes - model.whole
    farthest = int(np.abs(apart).max(initial=0))
    if farthest * max(farthest, model.n) * len(model.whole) >= 1 << 62:
        apart = apart.astype(object)
    squares, crossed, rest = (apart * apart).sum(axis=1), (apart * model.rest).sum(axis=1), sum(r * r for r in model.rest.tolist())
    exact = (model.n * (model.n * int(a) - 2 * int(b)) + rest for a, b in zip(squares, crossed))
    return [value if value < 1 << 63 else None for value in exact]


def whiten(vectors: DataFrame, length: int, model: Whitening, most: int = 8) -> DataFrame:
    """Each vector on the first ``most`` components: vec_id, component (from 1), deviation and whitened.

    whitened has mean 0 and variance 1 over the vectors of the fit. It is NULL on components without variance.
    """
    count = min(most, length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, codes = _read(batch, length)
            if not len(ids):
                continue
            known = model.known[:count]
            scale = np.where(known, np.sqrt(np.where(known, model.variances[:count], 1)), np.nan)
            values = (_centred(codes, model) @ model.components[:count].T / scale).ravel()
            yield pa.RecordBatch.from_arrays([
                ids.take(pa.array(np.repeat(np.arange(len(ids)), count))), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(ids))),
                pa.array(_deviations(codes, model), "int64").take(pa.array(np.repeat(np.arange(len(ids)), count))),
                pa.array(values, mask=np.isnan(values))], ["vec_id", "component", "deviation", "whitened"])

    return vectors.mapInArrow(run, "vec_id bigint, component int, deviation bigint, whitened double")


def identity_error(vectors: DataFrame, length: int, model: Whitening, most: int = 8) -> float:
    """How far the covariance of the whitened vectors is from the identity: its largest entry, over components with variance."""
    chosen = np.flatnonzero(model.known[:most])
    if not len(chosen):
        return 0.0
    directions = model.components[chosen] / np.sqrt(model.variances[chosen])[:, None]

    def products(codes: np.ndarray) -> np.ndarray:
        rows = np.column_stack([_centred(codes, model) @ directions.T, np.ones(len(codes))])
        return rows.T @ rows

    sums = _add_up(vectors, length, products, "double").reshape(len(chosen) + 1, -1) / model.n
    covariance = sums[:-1, :-1] - np.outer(sums[-1, :-1], sums[-1, :-1])
    return float(np.abs(covariance - np.eye(len(chosen))).max())


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on their eight strongest components, with each component's share of the variance.

    Vectors that are NULL, hold a NULL or non-finite entry, or differ in length from most are left out.
    """
    vectors, length = usable_vectors(table(spark, folder, "embeddings"))
    model = fit_whitening(vectors, length)
    if model is None:
        return spark.createDataFrame([], "vec_id bigint, component int, n bigint, deviation bigint, whitened double, "
                                         "explained double, identity_error double")
    shares = (model.variances / (model.total_variance or 1.0)).tolist()
    return whiten(vectors, length, model).select(
        "vec_id", "component", F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.array(*map(F.lit, shares))[F.col("component") - 1].alias("explained"),
        F.lit(identity_error(vectors, length, model)).alias("identity_error"))
