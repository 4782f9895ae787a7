"""Compact document fingerprints by one-permutation MinHash.

Each word shingle is hashed once. Its high bits choose a bin, and every bin keeps its smallest hash.
An empty bin takes the value of another bin, found by a sequence of probes that is the same for all
documents (optimal densification). The fingerprint stores the low BIN_BITS bits of each bin as
hexadecimal digits. Unlike bins agree by chance once in 2**BIN_BITS, which `likeness` corrects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
# 2**LOG_BINS bins of BIN_BITS bits.
LOG_BINS = 7
BIN_BITS = 4
BINS = 1 << LOG_BINS
PROBES = 8


def add_fingerprint(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Add the fingerprint of a text column.

    Texts that differ only in white space are equal; one with fewer than SHINGLE_WORDS words is a single
    shingle. A null or empty text gets only zeros. Working columns start with an underscore.
    """
    words = F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), r"\s+"), "")
    shingle = lambda w, i: F.xxhash64(w, *[F.get(F.col("_words"), i + k) for k in range(1, SHINGLE_WORDS)])
    first = F.slice("_words", 1, F.greatest(F.size("_words") - SHINGLE_WORDS + 1, F.least(F.size("_words"), F.lit(1))))
    bin_of = lambda h: F.shiftrightunsigned(h, 64 - LOG_BINS)
    # In order of hashes, the first one of each bin is its smallest.
    smallest = F.filter("_hashes", lambda h, i: (i == 0) | (bin_of(h) != bin_of(F.get(F.col("_hashes"), i - 1))))
    in_bin = lambda b: F.try_element_at(F.col("_bins"), b)
    probe = lambda b, k: F.pmod(F.xxhash64(b, F.lit(k)), F.lit(BINS))
    # After the probes, the filled bin that comes first in an order of the empty bin's own.
    nearest = lambda b: F.array_min(F.transform("_smallest", lambda h: F.struct(F.xxhash64(b, bin_of(h)), h.alias("h"))))["h"]
    filled = F.transform(
        F.sequence(F.lit(0).cast("long"), F.lit(BINS - 1).cast("long")),
        lambda b: F.coalesce(in_bin(b), *[in_bin(probe(b, k)) for k in range(PROBES)], nearest(b)),
    )
    # Hashed with its bin, so that texts of one or two shingles don't agree in all bins by chance.
    digits = F.transform(filled, lambda h, b: F.lower(F.hex(F.xxhash64(h, b).bitwiseAND(F.lit((1 << BIN_BITS) - 1)))))
    return (
        docs.withColumn("_words", words)
        .withColumn("_hashes", F.array_sort(F.transform(first, shingle)))
        .withColumn("_smallest", smallest)
        .withColumn("_bins", F.map_from_arrays(F.transform("_smallest", bin_of), F.col("_smallest")))
        .withColumn(name, F.when(F.size("_words") > 0, F.array_join(digits, "")).otherwise("0" * (BINS * BIN_BITS // 4)))
        .drop("_words", "_hashes", "_smallest", "_bins")
    )


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two fingerprints' shingle sets, from 0 to 1."""
    equal = F.size(F.filter(F.sequence(F.lit(1), F.lit(BINS)), lambda i: F.substring(a, i, F.lit(1)) == F.substring(b, i, F.lit(1))))
    chance = 1 / 2**BIN_BITS
    return F.greatest(F.lit(0.0), (equal / BINS - chance) / (1 - chance))
