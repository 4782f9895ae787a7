"""Toxicity scores by a chain of linear classifiers.

The categories are predicted one after another. Each model sees the words of a document and the
probabilities of the categories before it. While training, these come from models that haven't seen
the document (out-of-fold predictions), so that later models don't trust them too much.

Models are fitted on at most MAX_LABELLED labelled documents, half of them of the last category where there are enough, and see
all of their words. Each word has one of WORD_PLACES weights by its hash.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import run_hasher, text_slices, texts_of
from tidemark.llm.bpe import LETTER, character_classes

CATEGORIES = ("quality", "toxic")
MAX_LABELLED = 10_000
WORD_PLACES = 1 << 18
FOLDS = 5


class Words(NamedTuple):
    """Which words occur in which texts: one pair of numbers for each."""

    text: np.ndarray
    word: np.ndarray
    texts: int


class Chain(NamedTuple):
    #: For each category: a weight for each word, then one for each category before it, and the constant.
    weights: list[np.ndarray]
    #: Probability from which a document belongs to the last category.
    threshold: float


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of letters, A-Z in lower case, and the number of the text that each is in."""
    chars = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    in_word = character_classes()[chars] == LETTER
    edges = np.flatnonzero(np.diff(np.concatenate([[False], in_word, [False]]).astype(np.int8)))
    hashes = run_hasher()(np.where((chars >= 65) & (chars <= 90), chars + 32, chars), edges[::2], edges[1::2])
    ends = np.cumsum([len(t) + 1 for t in texts])
    return hashes.view(np.int64), np.searchsorted(ends, edges[::2], side="right")


def words_of(texts: list[str]) -> Words:
    """The distinct words of each text, in order of the texts."""
    if not texts:
        return Words(np.zeros(0, np.int64), np.zeros(0, np.int64), 0)
    hashes, text = word_hashes(texts)
    pairs = np.unique(text * WORD_PLACES + (hashes.view(np.uint64) >> np.uint64(46)).astype(np.int64))
    return Words(pairs // WORD_PLACES, pairs % WORD_PLACES, len(texts))


def some_texts(words: Words, chosen: np.ndarray) -> Words:
    """The words of the chosen texts, which are numbered anew."""
    inside = chosen[words.text]
    return Words((np.cumsum(chosen) - 1)[words.text[inside]], words.word[inside], int(chosen.sum()))


def probabilities(words: Words, before: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """before: the probabilities of the categories before, and a column of ones."""
    sums = np.bincount(words.text, weights[words.word], words.texts) + before @ weights[WORD_PLACES:]
    return 1 / (1 + np.exp(-np.clip(sums, -30, 30)))


def fit(words: Words, before: np.ndarray, y: np.ndarray, share: np.ndarray, penalty: float = 1e-2, steps: int = 100) -> np.ndarray:
    """Logistic regression by accelerated gradient steps. `share` is how much each text counts, 1 on average.

    The more a word tells, the more easily it gets its weight. So many words that mean nothing don't outweigh a few that do.
    """
    used, word = np.unique(words.word, return_inverse=True)
    # How far a word's share of positive texts is from what chance would give, in standard errors.
    texts, positive, usual = np.bincount(word, minlength=len(used)), np.bincount(word, (share * y)[words.text], len(used)), (share * y).mean()
    telling = np.abs(positive - texts * usual) / np.sqrt(texts * max(usual * (1 - usual), 1e-6))
    scale = np.append(telling, np.ones(before.shape[1]))
    shrinks = np.append(np.full(len(scale) - 1, penalty), 0)

    def sums(w: np.ndarray) -> np.ndarray:
        w = w * scale
        return np.bincount(words.text, w[word], words.texts) + before @ w[len(used) :]

    def slopes(x: np.ndarray) -> np.ndarray:
        x = x * share / len(y)
        return np.append(np.bincount(word, x[words.text], len(used)), before.T @ x) * scale

    # The steepest direction limits the length of a step.
    steepest, size = np.ones(len(scale)), 1.0
    for _ in range(10):
        steepest = slopes(sums(steepest))
        size = max(float(np.linalg.norm(steepest)), 1e-9)
        steepest /= size
    rate = 1 / (0.3 * size + penalty)
    weights = ahead = np.zeros(len(scale))
    for step in range(steps):
        new = ahead - rate * (slopes(1 / (1 + np.exp(-np.clip(sums(ahead), -30, 30))) - y) + shrinks * ahead)
        ahead, weights = new + step / (step + 3) * (new - weights), new
    placed = np.zeros(WORD_PLACES + before.shape[1], np.float32)
    placed[used], placed[WORD_PLACES:] = (weights * scale)[: len(used)], weights[len(used) :]
    return placed


def fit_chain(words: Words, labels: np.ndarray, share: np.ndarray) -> Chain:
    """Fit one model for each column of `labels`, in order."""
    fold = np.arange(words.texts) % FOLDS
    before, weights = np.ones((words.texts, 1)), []
    for y in labels.T:
        unseen = np.zeros(words.texts)
        for k in range(FOLDS):
            out, rest = fold == k, fold != k
            if out.any() and rest.any():
                unseen[out] = probabilities(some_texts(words, out), before[out], fit(some_texts(words, rest), before[rest], y[rest], share[rest]))
        weights.append(fit(words, before, y, share))
        before = np.column_stack([unseen, before])
    # The best balance of found and false cases among predictions for unseen documents. A false one weighs more.
    steps = np.linspace(0.1, 0.9, 33)
    balance = [(share * y * (unseen >= t)).sum() / max((share * (0.25 * y + (unseen >= t))).sum(), 1e-9) for t in steps]
    good = steps[np.isclose(balance, max(balance))]
    return Chain(weights, float(good[len(good) // 2]))


def chain_scores(chain: Chain, texts: list[str]) -> list[np.ndarray]:
    """Each category's probability for every text."""
    words, before, scores = words_of(texts), np.ones((len(texts), 1)), []
    for weights in chain.weights:
        scores.append(probabilities(words, before, weights))
        before = np.column_stack([scores[-1], before])
    return scores


def train(docs: DataFrame, labels: DataFrame, categories: Sequence[str] = CATEGORIES) -> Chain | None:
    """Fit the chain on labelled documents; None if no label of the last category is positive.

    docs: (doc_id, text). labels: doc_id and one 0/1 column for each category; rows with nulls are left out.
    """

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = words_of(texts_of(batch))
            bounds = np.searchsorted(found.text, np.arange(batch.num_rows + 1))
            words = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(found.word, pa.int32()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", *categories)), words], ["doc_id", *categories, "words"])

    known = (
        labels.select(F.col("doc_id").cast("long").alias("doc_id"), *[F.col(c).cast("double").alias(c) for c in categories])
        .dropna()
        .dropDuplicates(["doc_id"])
    )
    order, last = [F.xxhash64("doc_id"), F.col("doc_id")], F.col(categories[-1]) > 0
    halves = [known.where(side).orderBy(*order).limit(MAX_LABELLED // 2) for side in (last, ~last)]
    schema = ", ".join(["doc_id long", *[f"{c} double" for c in categories], "words array<int>"])
    labelled = docs.join(F.broadcast(halves[0].union(halves[1])), "doc_id").select("doc_id", *categories, "text").mapInArrow(placed, schema)
    rows = labelled.orderBy(*order).toArrow()  # MAX_LABELLED documents at most
    y = np.column_stack([rows.column(c).to_numpy() for c in categories])
    positive = y[:, -1] > 0
    if not positive.any():
        return None
    # Each half counts as much as it weighs among all labels.
    counts = known.agg(F.count_if(last).alias("positive"), F.count_if(~last).alias("other")).first()
    share = np.where(positive, counts["positive"] / positive.sum(), counts["other"] / max((~positive).sum(), 1))
    words = rows.column("words").combine_chunks()
    sizes = words.value_lengths().to_numpy()
    found = Words(np.repeat(np.arange(len(rows)), sizes), words.flatten().to_numpy().astype(np.int64), len(rows))
    return fit_chain(found, y, share / share.mean())


def score_toxicity(
    docs: DataFrame, labels: DataFrame, categories: Sequence[str] = CATEGORIES, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Score every document with a chain trained on `labels`.

    Returns for each row of `docs`: doc_id, one probability p_<category> each, and rejected (whether it
    belongs to the last category). Without a positive label, probabilities are null and nothing is rejected.
    A null or empty text is scored as one without known words. Repeated rows get the same result, a null key stays
    null, and other columns are left out.
    """
    docs = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    chain = train(docs, labels, categories)
    names = [f"p_{c}" for c in categories]
    if chain is None:
        return docs.select("doc_id", *[F.lit(None).cast("double").alias(n) for n in names], F.lit(False).alias("rejected"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            scores = chain_scores(chain, texts_of(batch))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(s.astype(float)) for s in scores], pa.array(scores[-1] >= chain.threshold)],
                ["doc_id", *names, "rejected"],
            )

    return docs.mapInArrow(run, ", ".join(["doc_id long", *[f"{n} double" for n in names], "rejected boolean"]))


def drop_toxic(docs: DataFrame, labels: DataFrame, categories: Sequence[str] = CATEGORIES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of `docs` that don't belong to the last category, with all their columns, null keys included."""
    chain = train(docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")), labels, categories)
    if chain is None:
        return docs

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            yield batch.filter(pa.array(chain_scores(chain, texts_of(batch, text))[-1] < chain.threshold))

    return docs.mapInArrow(run, docs.schema)


def toxicity_report(spark: SparkSession, tables: str) -> DataFrame:
    """Quality and toxicity probabilities of every document, and whether it is toxic."""
    docs, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    return score_toxicity(docs, labels)
