"""Categorical naive Bayes, trained and applied with joins and aggregates.

Training is one aggregate of (feature, value, class) counts; scoring explodes each row's
features, joins the count table and sums log-likelihoods per row. The count table holds one
row per distinct feature value, and the join planner broadcasts it only when its measured
size is under the broadcast threshold; a frequent value is split by adaptive skew handling.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def feature_array(features: dict[str, Column]) -> Column:
    """Array of (f, v) structs for the non-null feature values of a row."""
    items = F.array(*[F.struct(F.lit(k).alias("f"), c.cast("string").alias("v")) for k, c in features.items()])
    return F.filter(items, lambda x: x["v"].isNotNull())


def train(
    labelled: DataFrame, classes: Sequence[str], alpha: float = 1.0
) -> tuple[DataFrame, DataFrame, dict[str, int]]:
    """Count tables from rows (feats, label): (f, v, n_<class>...) and per-feature totals.

    Returns (value_counts, feature_stats, priors): feature_stats holds, per feature, the
    class totals and the vocabulary size used for smoothing; priors counts the labelled rows
    per class (one small aggregate, returned as numbers).
    """
    ex = labelled.select("label", F.explode("feats").alias("x")).select("label", "x.f", "x.v")
    sums = [F.count_if(F.col("label") == c).alias(f"n_{c}") for c in classes]
    value_counts = ex.groupBy("f", "v").agg(*sums)
    stats = value_counts.groupBy("f").agg(
        F.count(F.lit(1)).alias("vocab"), *[F.sum(f"n_{c}").alias(f"t_{c}") for c in classes]
    )
    row = labelled.agg(*[F.count_if(F.col("label") == c).alias(c) for c in classes]).first()
    return value_counts, stats, {c: int(row[c] or 0) for c in classes}


def predict(
    rows: DataFrame, key: Sequence[str], value_counts: DataFrame, stats: DataFrame,
    priors: dict[str, int], classes: Sequence[str], alpha: float = 1.0,
) -> DataFrame:
    """Most likely class per row of (key..., feats): (key..., prediction)."""
    k = list(key)
    ex = rows.select(*k, F.explode("feats").alias("x")).select(*k, "x.f", "x.v")
    scored = ex.join(value_counts, ["f", "v"], "left").join(F.broadcast(stats), "f")
    loglik = [
        F.sum(
            F.log((F.coalesce(F.col(f"n_{c}"), F.lit(0)) + alpha) / (F.col(f"t_{c}") + alpha * (F.col("vocab") + 1)))
        ).alias(f"s_{c}")
        for c in classes
    ]
    per_row = scored.groupBy(*k).agg(*loglik)
    total = sum(priors[c] for c in classes)
    allrows = rows.select(*k).join(per_row, k, "left")
    scores = [
        F.struct(
            (
                F.coalesce(F.col(f"s_{c}"), F.lit(0.0))
                + F.lit(math.log((priors[c] + alpha) / (total + alpha * len(classes))))
            ).alias("s"),
            F.lit(c).alias("c"),
        )
        for c in classes
    ]
    return allrows.select(*k, F.greatest(*scores)["c"].alias("prediction"))
