"""Ordered versions per key with validity intervals, safe for hot keys.

Numbering versions with a window partitioned by key alone would put every row of a hot key
into one task. Rows are instead range-partitioned by key and order, which cuts a frequent key
into several parts however its rows lie in time. A small aggregate gives each part's version
offset, its first timestamp and its last row; the per-row window then runs within one part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import kept

ORDER = ["timestamp", "partition", "offset", "position"]


def in_ordered_parts(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Add `_part`, the number of the range that a row lies in; it never falls along a key's order.

    The rows are stored, so that all who read them see the same parts.
    """
    return kept(df.repartitionByRange(key, *order).withColumn("_part", F.spark_partition_id()))


def number_versions(df: DataFrame, key: str, values: Sequence[str], order: Sequence[str] = ORDER) -> DataFrame:
    """Add version (from 1), valid_from, valid_to, is_current and `_prev` (previous values).

    `order` must start with the timestamp column and be unique per key. `_prev` is a
    struct of `values` of the previous version, null for version 1.
    """
    ts = order[0]
    parts = in_ordered_parts(df, key, order)
    row = F.struct(*values)
    per_part = parts.groupBy(key, "_part").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(ts).alias("_first_ts"),
        F.max_by(row, F.struct(*order)).alias("_last"),
    )
    # At most one row for each key and part.
    of_key = Window.partitionBy(key).orderBy("_part")
    per_part = per_part.select(
        key, "_part",
        F.coalesce(F.sum("_n").over(of_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.lead("_first_ts").over(of_key).alias("_next_ts"),
        F.lag("_last").over(of_key).alias("_prev_last"),
    )
    within = Window.partitionBy(key, "_part").orderBy(*order)
    number = F.row_number().over(within)
    following = F.lead(ts).over(within)
    return parts.join(per_part, [key, "_part"]).select(
        *df.columns,
        (F.col("_before") + number).cast("int").alias("version"),
        F.col(ts).alias("valid_from"),
        F.coalesce(following, "_next_ts").alias("valid_to"),
        (following.isNull() & F.col("_next_ts").isNull()).alias("is_current"),
        F.when(number == 1, F.col("_prev_last")).otherwise(F.lag(row).over(within)).alias("_prev"),
    )
