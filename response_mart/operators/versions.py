"""Collapsing repeated deliveries of a record to one version."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from response_mart.schemas import BATCH_DATE, INCIDENT_ID


def latest_versions(df: DataFrame, id_column: str = INCIDENT_ID,
                    batch_column: str = BATCH_DATE) -> DataFrame:
    """One row per id: the row of the latest batch.

    Ties within a batch go to the row that is greatest column by column in table
    order (NULL lowest, text by code point), so exact repeats collapse and the
    choice never depends on row order. Implemented as one grouped ``max`` over a
    struct led by the batch date: partial aggregation runs map-side, so only one
    candidate per id and map task crosses the shuffle.
    """
    cols = df.columns
    order = [batch_column] + [c for c in cols if c != batch_column]
    best = F.max(F.struct(*order)).alias("_best")
    return (df.groupBy(id_column).agg(best)
              .select(*[F.col("_best")[c].alias(c) for c in cols]))
