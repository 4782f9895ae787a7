"""Exact ranked search: the best documents of each item by weighted term matches.

Documents keep only the terms that some item asks for. Of a batch of documents, each item sees who
holds which of its terms as bitmaps, one bit a term. Documents with equal bitmaps form a group, and no
document of a group can score more than the sum of its terms' highest gains. Groups are scored from the
highest such sum down, until the next one can't reach the worst of the best documents found so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.batches import characters, gather_runs, run_hasher, runs, text_numbers, text_slices, texts_of
from tidemark.session import new_work_dir

TOP = 10
# Items that are searched together. Their terms go to every task, and each block of items reads the documents once.
BLOCK_ITEMS = 1024
# Documents that are scored first; each further step takes twice as many.
FIRST_STEP = 64


def term_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms, which are runs of letters, digits and characters beyond ASCII, and the number of the
    text that each is in."""
    chars = characters(texts)
    starts, ends = runs((chars >= 128) | ((chars >= 97) & (chars <= 122)) | ((chars >= 48) & (chars <= 57)))
    return run_hasher()(chars, starts, ends), text_numbers(texts, starts)


def matched_terms(docs: DataFrame, asked: np.ndarray) -> DataFrame:
    """(doc_id, n_terms, terms, counts) of all documents with a term: how often each of the `asked` terms occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            hashes, text = term_hashes(texts_of(batch))
            size = np.bincount(text, minlength=batch.num_rows)
            at = np.minimum(np.searchsorted(asked, hashes), len(asked) - 1)
            known = asked[at] == hashes
            places, counts = np.unique(text[known] * len(asked) + at[known], return_counts=True)
            bounds = pa.array(np.searchsorted(places, np.arange(batch.num_rows + 1) * len(asked)), pa.int32())
            columns = [
                batch.column("doc_id"),
                pa.array(size, pa.int64()),
                pa.ListArray.from_arrays(bounds, pa.array(places % len(asked), pa.int32())),
                pa.ListArray.from_arrays(bounds, pa.array(counts, pa.int32())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_terms", "terms", "counts"]).filter(pa.array(size > 0))

    return docs.mapInArrow(run, "doc_id long, n_terms long, terms array<int>, counts array<int>")


class Shard:
    """Some documents with the gain that each of their terms adds to a score."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, gains: np.ndarray, n_terms: int):
        self.ids, self.sizes, self.terms, self.gains = ids, sizes, terms, gains
        self.first = np.cumsum(sizes) - sizes
        # The same by term: who holds it, and the most that it adds.
        order = np.argsort(terms, kind="stable")
        self.holders = np.repeat(np.arange(len(ids)), sizes)[order]
        self.bounds = np.searchsorted(terms[order], np.arange(n_terms + 1))
        self.most = np.zeros(n_terms, np.int64)
        np.maximum.at(self.most, terms, gains)
        self.asked = np.zeros(n_terms, bool)

    def groups(self, item: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents with a term of the item, sorted by the highest score that their bitmap allows, with that score."""
        masks = np.zeros((len(item) // 64 + 1, len(self.ids)), np.uint64)
        for bit, term in enumerate(item.tolist()):
            masks[bit // 64, self.holders[self.bounds[term] : self.bounds[term + 1]]] |= np.uint64(1 << bit % 64)
        held = np.flatnonzero(masks.any(axis=0))
        masks = masks[:, held]
        order = np.lexsort(masks)
        new = np.append(True, (masks[:, order[1:]] != masks[:, order[:-1]]).any(axis=0))[: len(order)]
        distinct = np.ascontiguousarray(masks[:, order[new]].T)
        bits = np.unpackbits(distinct.astype("<u8").view(np.uint8), axis=1, bitorder="little")[:, : len(item)]
        limits = (bits @ self.most[item])[np.cumsum(new) - 1]
        falling = np.argsort(-limits, kind="stable")
        return held[order[falling]], limits[falling]

    def scores(self, item: np.ndarray, docs: np.ndarray) -> np.ndarray:
        sizes = self.sizes[docs]
        self.asked[item] = True
        gains = np.where(
            self.asked[gather_runs(self.terms, self.first[docs], sizes)], gather_runs(self.gains, self.first[docs], sizes), 0
        )
        self.asked[item] = False
        sums = np.append(0, np.cumsum(gains))
        ends = np.cumsum(sizes)
        return sums[ends] - sums[ends - sizes]

    def improve(self, item: np.ndarray, best: tuple[np.ndarray, np.ndarray], top: int) -> tuple[np.ndarray, np.ndarray]:
        """The `top` best (scores, ids) among those found before and the documents here."""
        docs, limits = self.groups(item)
        at, step = 0, FIRST_STEP
        while at < len(docs):
            least = best[0][-1] if len(best[0]) == top else 1
            end = at + int(np.searchsorted(-limits[at : at + step], -least, side="right"))
            if end == at:
                break
            found = self.scores(item, docs[at:end])
            scores, ids = np.append(best[0], found), np.append(best[1], self.ids[docs[at:end]])
            order = np.lexsort((ids, -scores))[:top]
            order = order[scores[order] > 0]
            best = scores[order], ids[order]
            at, step = end, 2 * step
        return best


def best_documents(matched: DataFrame, items: list[np.ndarray], weights: np.ndarray, documents: int, terms: int, top: int) -> DataFrame:
    """(item, doc_id, score): for each item the `top` best documents of each task's share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in items]
        for batch in batches:
            ids, length, found, counts = batch.columns
            sizes = np.diff(found.offsets.to_numpy()).astype(np.int64)
            tf, term = counts.flatten().to_numpy().astype(np.int64), found.flatten().to_numpy()
            m = np.repeat(10 + 90 * length.to_numpy() * documents // terms, sizes)
            gains = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * m))
            shard = Shard(ids.to_numpy(), sizes, term, gains, len(weights))
            best = [shard.improve(item, b, top) for item, b in zip(items, best)]
        number = np.repeat(np.arange(len(items)), [len(scores) for scores, _ in best])
        columns = [number, *(np.concatenate([b[k] for b in best]) for k in (1, 0))]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item", "doc_id", "score"])

    return matched.mapInArrow(run, "item long, doc_id long, score long")


def search_block(docs: DataFrame, rows: list[tuple[int, str]], top: int) -> DataFrame:
    """Search a bounded number of items (item_id, text)."""
    spark = docs.sparkSession
    hashes, text = term_hashes([t for _, t in rows])
    # One more that no term has, so that there is always something to look up.
    asked = np.unique(np.append(hashes, np.uint64(0)))
    items = [np.searchsorted(asked, np.unique(hashes[text == i])) for i in range(len(rows))]
    folder = new_work_dir(spark, "matched_terms")
    matched_terms(docs, asked).write.parquet(folder)
    matched = spark.read.parquet(folder)
    totals = matched.agg(F.count(F.lit(1)).alias("documents"), F.coalesce(F.sum("n_terms"), F.lit(1)).alias("terms")).first()
    held = np.zeros(len(asked))
    for row in matched.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n")).collect():
        held[row["term"]] = row["n"]
    weights = np.floor(1000 * np.log((2 * totals["documents"] + 2) / (2 * held + 1))).astype(np.int64)
    found = best_documents(matched, items, weights, totals["documents"], totals["terms"], top)
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")))
    ids = F.broadcast(spark.createDataFrame([(n, i) for n, (i, _) in enumerate(rows)], "item long, item_id long"))
    return ranked.where(F.col("rank") <= top).join(ids, "item").select("item_id", "rank", "doc_id", "score")


def rank_documents(
    docs: DataFrame, items: DataFrame, top: int = TOP, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """The `top` documents with the highest scores above 0 for each item: (item_id, rank from 1, doc_id, score).

    A term counts once for an item. A document gains from each term that it holds: the more often, the more, but
    less if the document is long, and less if many documents hold the term. Equal scores rank by doc_id. All
    documents with a term count towards the statistics.

    A null text has no terms. Rows with a null key are left out, documents and items alike; so are other columns.
    Equal items count once; items that share an id but not their text are searched by all their terms. A document
    that stands in several rows is found as often.
    """
    docs = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text")).where("doc_id is not null")
    texts = items.select(F.col(item_key).cast("long").alias("item_id"), F.col(item_text).cast("string").alias("text")).where("item_id is not null")
    texts = texts.groupBy("item_id").agg(F.array_join(F.collect_set("text"), " ").alias("text"))
    found, block = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long"), []
    for row in texts.toLocalIterator():
        block.append((row["item_id"], row["text"]))
        if len(block) == BLOCK_ITEMS:
            found, block = found.union(search_block(docs, block, top)), []
    return found.union(search_block(docs, block, top)) if block else found


def benchmark_matches(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(*(spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "benchmark")))
