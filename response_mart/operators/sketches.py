"""Approximate summaries and sampling.

All of them are single aggregations with mergeable partial states, so they run
map-side and shuffle one small sketch per group and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from response_mart.functions.text import norm_upper

# Percentile sketch accuracy: rank error is at most 1/accuracy of the group size.
PERCENTILE_ACCURACY = 10000


def approx_percentiles(values: DataFrame, keys: list[str], value: str,
                       quantiles: dict[str, float]) -> DataFrame:
    """Per group: exact count and approximate quantiles that are values of the group."""
    qs = list(quantiles.values())
    out = values.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, qs, PERCENTILE_ACCURACY).alias("_q"))
    return out.select(*keys, F.col("n").cast("long"),
                      *[F.col("_q")[i].cast("long").alias(name) for i, name in enumerate(quantiles)])


#: Bits of the distinct-count sketch: 2^14 registers, a relative error of about 0.8 %.
SKETCH_BITS = 14


def approx_distinct(records: DataFrame, keys: list, value: str) -> DataFrame:
    """Exact rows and an estimate of distinct values per group, never above rows.

    One pass: sketches are built map-side and merged, whatever a group's size.
    """
    grouped = records.select(*keys, F.col(value).alias("_v"))
    names = [c for c in grouped.columns if c != "_v"]
    sketch = F.hll_sketch_agg("_v", SKETCH_BITS)
    # A merged sketch is estimated from its registers alone, so the order of rows does not matter.
    estimate = F.coalesce(F.hll_sketch_estimate(F.hll_union(sketch, sketch)), F.lit(0))
    return grouped.groupBy(*names).agg(F.count(F.lit(1)).cast("long").alias("rows"), estimate.alias("_estimate")).select(
        *names, "rows", F.least("_estimate", "rows").cast("long").alias("approx_incidents"))


def heavy_hitters(records: DataFrame, item_cols: list, share: float) -> DataFrame:
    """Items holding at least ``share`` of all rows, with their row counts.

    Items are counted with a partial aggregation (at most one row per item and
    task crosses the shuffle, however hot an item is) and compared with the total
    row count.
    Counts are exact, which meets any rank or count tolerance.
    """
    items = records.select(*item_cols)
    names = items.columns
    # The total is one number: fetched once and used as a literal bound.
    total = records.count()
    present = F.lit(True)
    for c in names:
        present = present & F.col(c).isNotNull()
    counts = items.where(present).groupBy(*names).agg(F.count(F.lit(1)).alias("approx_rows"))
    return (counts.where(F.col("approx_rows") >= F.lit(total * share))
                  .select(*names, F.col("approx_rows").cast("long")))


def unit_hash(seed: int, *cols) -> F.Column:
    """A uniform number in [0, 1) from a seeded 64-bit hash of the columns.

    It depends only on the seed and the values, never on partitioning or row
    order, so a sample drawn with it is the same on every run.
    """
    h = F.xxhash64(F.lit(seed), *cols)
    return (F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53))


def bernoulli_sample(df: DataFrame, id_col: str, fraction: float, seed: int) -> DataFrame:
    """Keeps each row independently with probability ``fraction``, decided by its id."""
    return df.where(unit_hash(seed, F.col(id_col)) < fraction)


def borough_of(c: str) -> F.Column:
    return norm_upper(c)
