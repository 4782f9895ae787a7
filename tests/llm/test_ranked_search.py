"""Ranked search against a plain loop over all documents."""

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm.ranked_search import Shard, benchmark_matches, rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(docs, items, top=10):
    counts = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs if i is not None]
    counts = [(i, c) for i, c in counts if c]
    n, total = len(counts), sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    found = []
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 100 - 90 + 90 * c.total() * n // total
            gain = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
            scores.append((-sum(gain(t) for t in set(TERM.findall((text or "").translate(LOWER))) if t in c), i))
        found += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:top], 1) if s < 0]
    return sorted(found)


def test_search_equals_a_plain_loop(spark, docs, texts):
    rng = random.Random(6)
    words = " ".join(t or "" for _, t in texts).split()
    # Made-up items: one with more terms than a machine word has bits, and odd ones.
    items = [(i, " ".join(rng.sample(words, 5 * i + 1))) for i in range(20)] + [(50, " ".join(words)), (51, None), (52, "?!"), (53, "unheard"), (54, "A b B")]
    asked = spark.createDataFrame([(i, t, 0, 0) for i, t in [*items, items[3], (None, "a")]], "item_id long, text string, item int, doc_id int")
    assert sorted(map(tuple, rank_documents(docs, asked).collect())) == plain(texts, items)


def test_search_of_stored_items(spark, sf001):
    rows = lambda name: [tuple(r)[:2] for r in spark.read.parquet(f"{sf001}/{name}.parquet").collect()]
    assert sorted(map(tuple, benchmark_matches(spark, sf001).collect())) == plain(rows("documents"), rows("benchmark"))


def test_groups_that_cannot_compete_are_not_scored():
    # Made up: 1,000 documents hold a common term that adds 1; ten of them also hold a rare one that adds 100.
    sizes = np.where(np.arange(1000) < 10, 2, 1)
    terms = np.concatenate([[0, 1]] * 10 + [[0]] * 990)
    shard = Shard(np.arange(1000), sizes, terms, np.where(terms == 1, 100, 1), 2)
    seen = []
    score = shard.scores
    shard.scores = lambda item, docs: (seen.append(len(docs)), score(item, docs))[1]
    best = shard.improve(np.array([0, 1]), (np.zeros(0, np.int64), np.zeros(0, np.int64)), 10)
    assert best[1].tolist() == list(range(10)) and set(best[0].tolist()) == {101} and sum(seen) < 100


def test_empty_tables(spark, docs, no_docs):
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rank_documents(no_docs, items).count() == 0
    assert rank_documents(docs, items.where(F.lit(False))).count() == 0
