"""Running aggregates along an ordered sequence without one task per sequence.

A window partitioned only by a topic partition (or by one hot key) sends that whole
sequence to one task. Here the sequence is cut into fixed-size blocks of its integer order
column: each block is aggregated (a small table), a prefix over the block aggregates gives
the carry-in of every block, and the per-row window then runs within a block only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_max_before(
    df: DataFrame,
    group: Sequence[str],
    order: str,
    value: str,
    out: str,
    block_size: int = 1 << 20,
) -> DataFrame:
    """Add `out`: the max of `value` over rows of the same group with a smaller `order`.

    Null for the first row of a group. `order` must be an integer column unique within a
    group (such as a topic offset).
    """
    g = list(group)
    blocked = df.withColumn("_blk", F.floor(F.col(order) / F.lit(block_size)))
    per_block = blocked.groupBy(*g, "_blk").agg(F.max(value).alias("_bmax"))
    carry = per_block.withColumn(
        "_carry",
        F.max("_bmax").over(
            Window.partitionBy(*g).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).select(*g, "_blk", "_carry")
    inner = F.max(value).over(
        Window.partitionBy(*g, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        blocked.join(carry, [*g, "_blk"])
        # greatest() skips nulls: null only for the first row of a group.
        .withColumn(out, F.greatest(inner, F.col("_carry")))
        .drop("_blk", "_carry")
    )

