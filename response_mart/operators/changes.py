"""Applying a change feed of incident records to a keyed table.

The stored table is a *state*: the 29 source columns, ``last_change_id`` (the
change that set the row, NULL for rows never changed) and ``deleted``, a
tombstone kept for removed ids. Per id, the change with the greatest change id
wins, whatever order changes arrive in; the tombstone stops an older change that
arrives after a delete from bringing the id back. Applying a feed twice, or in
any split into batches, gives the same state.

The merge is one grouped ``max`` over the union of state rows and change rows,
so it costs a single shuffle on the id with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from response_mart.schemas import BATCH_DATE, INCIDENT_ID, SOURCE_COLUMNS


def initial_state(base: DataFrame) -> DataFrame:
    """A state from one row per id, nothing applied yet."""
    return base.select(*SOURCE_COLUMNS, F.lit(None).cast("long").alias("last_change_id"),
                       F.lit(False).alias("deleted"))


def latest_changes(changes: DataFrame, change_id: str = "change_id") -> DataFrame:
    """The deciding change per id: the greatest change id (repeated deliveries are copies)."""
    best = F.max(F.struct(F.col(change_id).alias("_cid"), "change_type", *SOURCE_COLUMNS))
    return (changes.groupBy(INCIDENT_ID).agg(best.alias("_c"))
                   .select(*[F.col("_c")[c].alias(c) for c in SOURCE_COLUMNS],
                           F.col("_c._cid").alias("last_change_id"),
                           (F.col("_c.change_type") == "delete").alias("deleted")))


def merge_changes(state: DataFrame, changes: DataFrame, change_id: str = "change_id") -> DataFrame:
    """New state after applying ``changes`` (rows with change_id, change_type, 29 columns)."""
    cand = latest_changes(changes, change_id)

    def ranked(df: DataFrame, from_change: int) -> DataFrame:
        rank = F.struct(F.col("last_change_id").isNotNull().cast("int").alias("a"),
                        F.col("last_change_id").alias("b"), F.lit(from_change).alias("c"))
        return df.select(INCIDENT_ID, F.struct(
            rank.alias("rank"), F.col("deleted"), F.col("last_change_id"),
            *[F.col(c) for c in SOURCE_COLUMNS]).alias("_r"))

    both = ranked(state, 0).unionByName(ranked(cand, 1))
    best = both.groupBy(INCIDENT_ID).agg(F.max("_r").alias("_r"))
    return best.select(*[F.col("_r")[c].alias(c) for c in SOURCE_COLUMNS],
                       F.col("_r.last_change_id").alias("last_change_id"),
                       F.col("_r.deleted").alias("deleted"))


def live_rows(state: DataFrame) -> DataFrame:
    """The table as readers see it: surviving ids, 29 columns and last_change_id."""
    return state.where(~F.col("deleted")).select(*SOURCE_COLUMNS, "last_change_id")


def apply_change_feed(base: DataFrame, changes: DataFrame) -> DataFrame:
    return live_rows(merge_changes(initial_state(base), changes))


def state_as_of(base: DataFrame, changes: DataFrame, instant: str) -> DataFrame:
    """Every incident as it stood at ``instant``: only changes made by then apply."""
    made = changes.where(F.col("changed_at") <= F.to_timestamp(F.lit(instant)))
    return apply_change_feed(base, made)


def revision_log(records: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per field that a new version of an incident altered, with its old and new value as text.

    An incident's versions are its greatest row of each landing day, then its
    changes by change id, repeated deliveries once. A delete is one row named
    ``deleted``, and what follows it is a fresh start. Only an incident's own
    versions are put in order, one row at a time.
    """
    fields = [name for name in SOURCE_COLUMNS if name != INCIDENT_ID]
    row = F.struct(*fields).alias("row")
    delivered = records.select(INCIDENT_ID, F.lit("batch").alias("source"), F.col(BATCH_DATE).alias("landed"),
                               F.lit(None).cast("long").alias("change_id"), F.lit(False).alias("deleted"), row)
    changed = changes.select(INCIDENT_ID, F.lit("change").alias("source"), F.lit(None).cast("date").alias("landed"),
                             "change_id", (F.col("change_type") == "delete").alias("deleted"), row)
    versions = delivered.unionByName(changed).groupBy(INCIDENT_ID, "source", "landed", "change_id").agg(
        F.max(F.struct("deleted", "row")).alias("v")).select(INCIDENT_ID, "source", "landed", "change_id", "v.*")
    # 'batch' sorts before 'change'.
    order = Window.partitionBy(INCIDENT_ID).orderBy("source", "landed", "change_id")
    numbered = versions.withColumns({"version": F.row_number().over(order), "was_deleted": F.lag("deleted").over(order),
                                     "before": F.lag("row").over(order)})

    def entry(name: str, old, new):
        return F.struct(F.lit(name).alias("column_name"), old.cast("string").alias("old_value"), new.cast("string").alias("new_value"))

    altered = F.filter(F.array(*(
        F.when(~F.col("before")[name].eqNullSafe(F.col("row")[name]), entry(name, F.col("before")[name], F.col("row")[name]))
        for name in fields)), lambda found: found.isNotNull())
    found = F.when(F.col("deleted"), F.array(entry("deleted", F.lit(None), F.lit(None)))).when(~F.col("was_deleted"), altered)
    return numbered.select(INCIDENT_ID, "version", "source", F.explode(found).alias("e")).select(
        INCIDENT_ID, "version", "source", "e.*")
