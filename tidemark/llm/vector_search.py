"""Exact top-k inner products by MaxScore, shard by shard.

A vector's components are its terms. Within a shard, a term adds to a query's score at least its
floor and at most its floor plus its width. The widest terms are essential: a vector can only reach
the k-th best score known so far through them. Their postings are traversed for all vectors; the
other terms are only looked up for vectors that can still compete. The shards' best are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SCALE = 1024
TOP = 10
SHARD_VECTORS = 2048
BLOCK_QUERIES = 256


def best_of_shard(ids: np.ndarray, terms: np.ndarray, query_id: int, query: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of a query's `top` best vectors but itself, ties to the smaller id.

    terms: (components, vectors), one row of postings for each component.
    """
    ends = np.sort([query * terms.min(axis=1), query * terms.max(axis=1)], axis=0)
    floor, width = ends[0], ends[1] - ends[0]
    order = np.argsort(-width, kind="stable")
    rest = np.append(np.cumsum(width[order][::-1])[::-1], 0)
    alive = np.flatnonzero(ids != query_id)
    if len(alive) <= top:
        bound = np.iinfo(np.int64).min
    else:
        # Whole scores of the vectors that are best in the widest term give a first bound.
        widest = order[0]
        first = alive[np.argpartition(-query[widest] * terms[widest, alive], top - 1)[:top]]
        bound = (query @ terms[:, first]).min()
    scores = np.full(len(alive), floor.sum())
    for n, term in enumerate(order):
        scores += query[term] * terms[term, alive] - floor[term]
        essential = floor.sum() + rest[n + 1] >= bound
        if not essential:
            competes = scores + rest[n + 1] >= bound
            alive, scores = alive[competes], scores[competes]
    best = np.lexsort((ids[alive], -scores))[:top]
    return ids[alive[best]], scores[best]


def search(batches: Iterator[pa.RecordBatch], top: int) -> Iterator[pa.RecordBatch]:
    """Search each row's shard for each query of its block."""
    for batch in batches:
        found = []
        for row in range(batch.num_rows):
            shard, block = batch.column("shard_rows")[row].values, batch.column("block_rows")[row].values
            (ids, vectors), (query_ids, queries) = ((rows.field("id").to_numpy(), rows.field("v")) for rows in (shard, block))
            size = max(max(map(len, vectors)), max(map(len, queries)))
            terms, asked = (np.array([x + [0] * (size - len(x)) for x in v.to_pylist()], np.int64) for v in (vectors, queries))
            terms = np.ascontiguousarray(terms.T)
            for query_id, query in zip(query_ids.tolist(), asked):
                found += [(query_id, i, s) for i, s in zip(*(x.tolist() for x in best_of_shard(ids, terms, query_id, query, top)))]
        columns = list(zip(*found)) or [[], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])


def top_products(vectors: DataFrame, is_query: Column, top: int = TOP, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The `top` vectors with the highest integer inner product for each vector that `is_query` marks.

    Components become floor(SCALE * x). Returns (query_id, rank from 1, vec_id, score), ties to the smaller
    vec_id. Vectors that are null, empty or hold a null or non-finite component take no part, nor do those with
    a null key; a shorter vector counts as ended by zeros. Rows that repeat a key and vector count once.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = (
        vectors.where(F.col(key).isNotNull() & (F.size(vector) > 0) & F.forall(vector, lambda x: finite(x.cast("double"))))
        .select(F.col(key).cast("long").alias("id"), is_query.alias("asks"), F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE)).alias("v"))
        .distinct()
    )
    counts = rows.agg(F.count(F.lit(1)).alias("all"), F.count_if("asks").alias("asking")).first()
    shards, blocks = counts["all"] // SHARD_VECTORS + 1, counts["asking"] // BLOCK_QUERIES + 1
    grouped = lambda df, n, name: df.groupBy(F.pmod(F.xxhash64("id"), F.lit(n)).alias(name)).agg(
        F.collect_list(F.struct("id", "v")).alias(f"{name}_rows")
    )
    # Every shard meets every block of queries.
    pairs = (
        grouped(rows, shards, "shard")
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
        .join(grouped(rows.where("asks"), blocks, "block"), "block")
    )
    found = pairs.select("shard_rows", "block_rows").mapInArrow(partial(search, top=top), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all embeddings."""
    return top_products(spark.read.parquet(f"{tables}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
