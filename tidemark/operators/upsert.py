"""Keyed upsert resolved on read: the latest row per key wins whole.

Plain files have no MERGE, so keyed writes append rows with their ordering columns and the
current table is resolved by `max_by(row, order)` per key. `max_by` aggregates in two
phases, so a key that holds a large share of the rows is reduced map-side before the
shuffle and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER = ["timestamp", "partition", "offset", "position"]


def latest_per_key(
    df: DataFrame, key: str, columns: Sequence[str], order: Sequence[str] = ORDER
) -> DataFrame:
    """One row per key: the row with the greatest `order`, nulls included."""
    cols = [c for c in columns if c != key]
    return (
        df.groupBy(key)
        .agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_row"))
        .select(key, *[F.col("_row." + c).alias(c) for c in cols])
    )


def merge_over_store(
    store: DataFrame, updates: DataFrame, key: str, columns: Sequence[str],
    order: Sequence[str] = ORDER,
) -> DataFrame:
    """Store rows replaced whole by the latest update of their key; other rows stay.

    The updates are resolved to one row per key first (two-phase, so a hot key is reduced
    map-side), then full-outer-joined onto the store. When the store is a table bucketed
    by `key`, the join reads it in place and only the resolved updates are shuffled.
    """
    cols = list(columns)
    rest = [c for c in cols if c != key]
    latest = latest_per_key(updates, key, cols, order).withColumn("_upd", F.lit(True))
    j = store.select(*cols).alias("s").join(latest.alias("u"), key, "full_outer")
    taken = F.col("u._upd").isNotNull()
    return j.select(
        F.col(key), *[F.when(taken, F.col(f"u.{c}")).otherwise(F.col(f"s.{c}")).alias(c) for c in rest]
    ).select(*cols)
