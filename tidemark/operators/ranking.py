"""Distributed ranking under a total order, without a single-partition window.

A window with no PARTITION BY moves every row into one task. Instead the rows are
range-partitioned and sorted, each sorted partition is numbered locally, and a prefix sum
over the per-partition row counts (one row per partition, so a proven small table) turns
local numbers into global ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import work_root


def rank_rows(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based int rank following `order`, which must be a total order of the rows."""
    sorted_df = df.orderBy(*order).withColumns(
        {"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()}
    )
    # Fix the sorted layout so that the counts and the numbering see the same partitions.
    work_root(df.sparkSession)
    sorted_df = sorted_df.checkpoint(eager=True)
    per_part = sorted_df.groupBy("_pid").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    offsets = per_part.withColumn(
        "_before",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_pid", "_first", "_before")
    ranked = sorted_df.join(F.broadcast(offsets), "_pid")
    return ranked.withColumn(
        name, (F.col("_before") + F.col("_mid") - F.col("_first") + 1).cast("int")
    ).drop("_pid", "_mid", "_first", "_before")
