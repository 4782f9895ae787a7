"""Scores of documents by word frequencies and by a causal self-attention model.

Documents are dealt into blocks of limited size. Each block lists its distinct words once, so that
word counts travel as one row for a word and block, not one for each occurrence.

The attention model works on subwords of the lower-case text. Each frequent subword is a class; the
others are grouped by the frequent subword that they follow most typically. At a word's start the
model gives the class of its first subword. Within the class, the word comes either from the counts
over all training documents or subword by subword, which also covers words never seen. Training is
spread over the documents and foretells each of their subwords: in each round, every task improves the
common weights on the next part of its own windows, and the weights are averaged.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.attention import STRIDE, WINDOW, Predictor, fit, initial_weights
from tidemark.llm.batches import run_hasher
from tidemark.llm.bpe import tokenizer_file
from tidemark.llm.packing import WholeWordEncoder
from tidemark.session import new_work_dir

BLOCK_CHARS = 8_000_000
SLICE_CHARS = 1_000_000
#: Frequent subwords with a class of their own. There are as many classes for others that start a word, and
#: for others within one.
FREQUENT = 32
#: Each window is used in one of the rounds.
ROUNDS = 3
LEAST_STEPS = 300
#: Windows stored in one row.
ROW_WINDOWS = 32
COUNTED_ROWS = 2048
#: Stands for places outside a text.
OUTSIDE = (1 << 16) - 1
END_WORD = 0
#: Share of words that the model spells by subwords rather than taking them from the counts.
SPELLED = 0.02
SCORED_WINDOWS = 256


class Model(NamedTuple):
    weights: dict[str, np.ndarray]
    #: Class and number of each subword, and whether it starts a word.
    classes: np.ndarray
    counts: np.ndarray
    initial: np.ndarray


@lru_cache(1)
def subword_encoder(path: str) -> WholeWordEncoder:
    bpe = WholeWordEncoder(path)
    bpe.end = next(iter(bpe.special.values()))
    bpe.special = {}
    return bpe


def is_held_out(doc_id: int | None) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 10 == 0


def normal_text(text: str | None) -> str:
    """Lower-case A-Z, and one blank before every word."""
    # Bytes know only ASCII letters and white space.
    return b" ".join([b"", *(text or "").encode().lower().split()]).decode()


def slices(table: pa.Table) -> Iterator[tuple[list, list[str]]]:
    """(ids, normal texts) of a block, some characters at a time."""
    ids, texts, size = [], [], 0
    for doc, text in zip(table["doc_id"].to_pylist(), table["text"].to_pylist()):
        ids.append(doc)
        texts.append(normal_text(text))
        size += len(texts[-1])
        if size >= SLICE_CHARS:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def words_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and each text's bounds in them."""
    chars = np.frombuffer("".join([*texts, " "]).encode("utf-32-le"), np.uint32)
    blanks = np.flatnonzero(chars == 32)
    hashes = run_hasher()(chars, blanks[:-1] + 1, blanks[1:])
    return hashes.view(np.int64), np.searchsorted(blanks[:-1], np.cumsum([0, *map(len, texts)]))


def training_windows(tokens: np.ndarray, bounds: np.ndarray, end: int) -> list[np.ndarray]:
    """Rows of windows, each with one place more, in which every subword and end of the texts is foretold once.

    As in scoring, a text starts in the middle of a window, right after an end.
    """
    sizes = np.diff(bounds)
    spans = -(-(sizes + STRIDE + 2) // WINDOW) * WINDOW
    starts = np.cumsum(spans) - spans + STRIDE
    ids = np.full(int(spans.sum()) + 1, OUTSIDE, "<u2")
    ids[starts] = ids[starts + sizes + 1] = end
    ids[np.repeat(starts + 1 - bounds[:-1], sizes) + np.arange(len(tokens))] = tokens
    step = ROW_WINDOWS * WINDOW
    return [ids[a : a + step + 1] for a in range(0, len(ids) - 1, step)]


FACTS = "block long, kind string, key long, n long, ids binary"


def gather(block: tuple[pa.Scalar, ...], table: pa.Table, tokenizer: str) -> pa.Table:
    """What a block knows: `word` and `subword` counts in training documents, and all their numbered `window` rows.

    Words that only held-out documents have are listed with a count of 0.
    """
    # The model must not depend on the order in which rows arrive.
    table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    bpe = subword_encoder(tokenizer)
    subwords, found, windows = np.zeros(bpe.end + 1, np.int64), [], []
    for ids, texts in slices(table):
        learn = np.array([not is_held_out(i) for i in ids])
        hashes, bounds = words_of(texts)
        words, at = np.unique(np.append(hashes, END_WORD), return_inverse=True)
        counted = np.append(np.repeat(learn, np.diff(bounds)), 0).astype(float)
        counts = np.bincount(at, counted, len(words)).astype(np.int64)
        counts[words == END_WORD] += learn.sum()
        found.append((words, counts))
        tokens, ends = bpe.encode([t for t, x in zip(texts, learn) if x])
        subwords += np.bincount(tokens, minlength=len(subwords))
        subwords[bpe.end] += learn.sum()
        windows += training_windows(tokens, ends, bpe.end)
    words, at = np.unique(np.concatenate([w for w, _ in found]), return_inverse=True)
    counts = np.bincount(at, np.concatenate([c for _, c in found]).astype(float)).astype(np.int64)
    seen = np.flatnonzero(subwords)
    sizes = [len(words), len(seen), len(windows)]
    empty = lambda n, kind: pa.nulls(n, kind)
    return pa.table(
        {
            "block": pa.array(np.full(sum(sizes), block[0].as_py()), pa.int64()),
            "kind": pa.array(np.repeat(["word", "subword", "window"], sizes), pa.string()),
            "key": pa.chunked_array([pa.array(words, pa.int64()), pa.array(seen, pa.int64()), pa.array(np.arange(sizes[2]))]),
            "n": pa.chunked_array([pa.array(counts), pa.array(subwords[seen]), empty(sizes[2], pa.int64())]),
            "ids": pa.chunked_array([empty(sizes[0] + sizes[1], pa.binary()), pa.array([w.tobytes() for w in windows], pa.binary())]),
        }
    )


def pair_counts(batches: Iterator[pa.RecordBatch], frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """(before, subword, n): how often a subword follows each frequent one, given by its place among them."""
    place = np.full(1 << 16, len(frequent), np.int32)
    place[frequent] = np.arange(len(frequent))
    counts = np.zeros((len(frequent) + 1) << 16, np.int64)
    for batch in batches:
        for start in range(0, len(batch), COUNTED_ROWS):
            found = [np.frombuffer(x, "<u2") for x in batch.column("ids")[start : start + COUNTED_ROWS].to_pylist()]
            counts += np.bincount(np.concatenate([(place[x[:-1]] << 16) + x[1:] for x in found]), minlength=len(counts))
    counts = counts.reshape(-1, 1 << 16)[:-1, :OUTSIDE]
    before, subword = np.nonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(before), pa.array(subword), pa.array(counts[before, subword])], ["before", "subword", "n"])


def subword_classes(facts: DataFrame, tokenizer: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Class, smoothed number in all training documents, and whether it starts a word, of each subword."""
    counts = np.zeros(1 << 16)
    for row in facts.where("kind = 'subword'").groupBy("key").agg(F.sum("n").alias("n")).collect():  # one row a subword
        counts[row["key"]] = row["n"]
    bpe = subword_encoder(tokenizer)
    end, initial = bpe.end, np.zeros(bpe.end + 1, bool)
    initial[[i for t, i in bpe.ids.items() if t.startswith(b" ")] + [end]] = True
    counts = counts[: end + 1] + 0.1
    order = np.argsort(-counts, kind="stable")
    frequent = np.concatenate([[end], order[order != end][: FREQUENT - 1]])
    pairs = facts.where("kind = 'window'").select("ids").mapInArrow(partial(pair_counts, frequent=frequent), "before long, subword long, n long")
    pairs = pairs.groupBy("before", "subword").agg(F.sum("n").alias("n"))
    # Which frequent subword comes before it more often than before others.
    lift = F.col("n") / F.sum("n").over(Window.partitionBy("before")) * F.col("n") / (F.col("n") + 2)
    typical = pairs.withColumn("lift", lift).groupBy("subword").agg(F.max_by("before", F.struct("lift", "before")).alias("before"))
    classes = np.where(initial, FREQUENT, 2 * FREQUENT)
    for row in typical.collect():  # one row a subword
        classes[row["subword"]] += row["before"]
    classes[frequent] = np.arange(FREQUENT)
    return classes, counts, initial


def train_share(batches: Iterator[pa.RecordBatch], weights: dict[str, np.ndarray], classes: np.ndarray, rate: float) -> Iterator[pa.RecordBatch]:
    """Improve the weights on the windows of one task; yields them with the number of windows."""
    known = np.full(1 << 16, -1, np.int8)
    known[: len(classes)] = classes
    parts = [
        np.lib.stride_tricks.sliding_window_view(known[np.frombuffer(ids, "<u2")], WINDOW + 1)[::WINDOW]
        for batch in batches
        for ids in batch.column("ids").to_pylist()
    ]
    if parts:
        windows = np.concatenate(parts)
        flat = np.concatenate([x.ravel() for x in fit(weights, windows, LEAST_STEPS, rate).values()])
        yield pa.RecordBatch.from_arrays([pa.array([len(windows)]), pa.array([flat.tolist()], pa.list_(pa.float32()))], ["windows", "weights"])


def train(facts: DataFrame, tokenizer: str) -> Model:
    classes, counts, initial = subword_classes(facts, tokenizer)
    weights = initial_weights(3 * FREQUENT)
    windows = facts.where("kind = 'window'")
    for n in range(ROUNDS):
        step = partial(train_share, weights=weights, classes=classes, rate=0.02 / (n + 1))
        found = windows.where(F.col("key") % ROUNDS == n).select("ids").mapInArrow(step, "windows long, weights array<float>").select("windows", F.posexplode("weights").alias("at", "weight"))
        means = found.groupBy("at").agg((F.sum(F.col("windows") * F.col("weight")) / F.sum("windows")).alias("weight")).orderBy("at").collect()
        if means:  # one row a weight
            flat, at = np.array([r["weight"] for r in means], np.float32), 0
            for name, x in weights.items():
                weights[name] = flat[at : at + x.size].reshape(x.shape)
                at += x.size
    return Model(weights, classes, counts, initial)


def subword_scores(model: Model, tokens: np.ndarray, bounds: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Subwords of all texts, each text followed by its end; log10 probability of each one's class, and that a word starts there."""
    sizes = np.diff(bounds) + 1
    windows = -(-sizes // STRIDE)
    # Each text lies between ends: enough before it for a whole window, and as many after it as fill the last one.
    starts = np.cumsum(windows * STRIDE + WINDOW) - windows * STRIDE
    ids = np.full(int(starts[-1] + windows[-1] * STRIDE), end)
    ids[np.repeat(starts - bounds[:-1], sizes - 1) + np.arange(len(tokens))] = tokens
    text = np.repeat(np.arange(len(sizes)), windows)
    step = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
    following = (starts[text] + step * STRIDE)[:, None] + np.arange(STRIDE)
    real = step[:, None] * STRIDE + np.arange(STRIDE) < sizes[text][:, None]
    classes = model.classes[ids]
    group = np.zeros(3 * FREQUENT, np.float32)
    group[model.classes[model.initial]] = 1
    predictor = Predictor(model.weights, group)
    chosen, begins = (np.zeros(following.shape, np.float32) for _ in range(2))
    for a in range(0, len(text), SCORED_WINDOWS):
        part = slice(a, a + SCORED_WINDOWS)
        # The last place of a window foretells what follows it.
        seen = classes[following[part, :1] + np.arange(STRIDE - WINDOW - 1, STRIDE - 1)]
        chosen[part], begins[part] = predictor.log_probabilities(seen, classes[following[part]])
    return ids[following[real]], chosen[real] / np.log(10), begins[real] / np.log(10)


def text_scores(model: Model, tokens: np.ndarray, bounds: np.ndarray, end: int, known: np.ndarray, words: np.ndarray) -> np.ndarray:
    """log10 probability of each text and its end.

    known: the training count of every word; words: each text's bounds in them.
    """
    ids, chosen, begins = subword_scores(model, tokens, bounds, end)
    mass = np.bincount(model.classes, model.counts, 3 * FREQUENT)[model.classes[ids]]
    share = np.log10(model.counts[ids] / mass)
    first = np.flatnonzero(model.initial[ids])
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds) + 1)[first]
    # A word's first subword is followed by those within it, and by the start of the next word.
    inner = np.where(model.initial[ids], begins, chosen + share)
    inner[first] = np.where(np.append(True, ids[first[:-1]] == end), 0, inner[first])
    spelled = share[first] + np.append(np.add.reduceat(inner, first)[:-1] - inner[first[:-1]] + inner[first[1:]], 0)
    is_end = ids[first] == end
    sizes = np.diff(words)
    # Words with white space of other kinds than ASCII's start more than once. Such texts are spelled throughout.
    counted = np.bincount(text[~is_end], minlength=len(sizes)) == sizes
    counts, weight = np.zeros(len(first)), np.where(counted, SPELLED, 1)[text]
    counts[~is_end & counted[text]] = known[np.repeat(counted, sizes)]
    # As in the plain counts, a word never seen weighs as much as a tenth of one occurrence.
    with np.errstate(divide="ignore"):
        scores = np.logaddexp2(np.log2((1 - weight) * (counts + 0.1) / mass[first]), np.log2(weight) + spelled * np.log2(10)) * np.log10(2)
    scores[is_end] = 0
    return np.bincount(text, chosen[first] - begins[first] + scores, len(bounds) - 1)


SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_sum double, score double"


def score_block(table: pa.Table, counts: pa.Table, model: Model, tokenizer: str) -> pa.Table:
    """Score a block's documents, given the training count of each of its words."""
    bpe = subword_encoder(tokenizer)
    order = np.argsort(words := counts["key"].to_numpy())
    words, n = words[order], counts["n"].to_numpy()[order]
    columns = [[] for _ in range(6)]
    ends = n[np.searchsorted(words, END_WORD)] if len(words) else 0
    for ids, texts in slices(table):
        hashes, bounds = words_of(texts)
        # Looking words up in their order is much faster: neighbours are found near each other.
        known, order = np.zeros(len(hashes)), np.argsort(hashes)
        known[order] = n[np.searchsorted(words, hashes[order])]
        sums = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[bounds])
        tokens, token_bounds = bpe.encode(texts)
        values = [
            ids, [is_held_out(i) for i in ids], np.diff(bounds) + 1, sums(known > 0) + (ends > 0),
            sums(np.log10(known + 0.1)) + np.log10(ends + 0.1), text_scores(model, tokens, token_bounds, bpe.end, known, bounds),
        ]
        for column, value in zip(columns, values):
            column.extend(value)
    names = [c.split()[0] for c in SCORES.split(", ")]
    kinds = [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def score_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every document, learning from those that `is_held_out` leaves for training.

    Returns for each row of `docs`: doc_id, held_out, n_tokens (words and the end), n_known (those that occur in
    training documents), train_tokens, base_score (log10 probability by word counts) and score (by the attention
    model). A null or empty text is only an end. Repeated rows are learnt from and scored each; a null key counts
    as the text None; other columns are left out.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    # Rows that repeat a key are spread by the start of their text only; texts of one key are few.
    blocked = docs.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(size // BLOCK_CHARS + 1)))
    folder = new_work_dir(spark, "counts")

    def learn(block: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return gather(block, table, tokenizer)

    def score(table: pa.Table, counts: pa.Table) -> pa.Table:
        return score_block(table, counts, model, tokenizer)

    blocked.groupBy("block").applyInArrow(learn, FACTS).write.option("compression", "zstd").parquet(folder)
    facts = spark.read.schema(FACTS).parquet(folder)
    model = train(facts, tokenizer)
    words = facts.where("kind = 'word'").select("block", "key", "n")
    totals = words.groupBy("key").agg(F.sum("n").alias("n")).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count_if(F.col("n") > 0).alias("distinct")).first()
    # A word has at most one row for each block.
    counts = words.withColumn("n", F.sum("n").over(Window.partitionBy("key")))
    scored = blocked.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(score, SCORES)
    weight = float(np.log10(totals["tokens"] + 0.1 * (totals["distinct"] + 1)))
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(totals["tokens"]).cast("long").alias("train_tokens"),
        (F.col("base_sum") - F.col("n_tokens") * weight).alias("base_score"), "score",
    )


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Log probabilities of all documents by word counts and by the attention model."""
    return score_documents(spark.read.parquet(f"{tables}/documents.parquet"), tokenizer_file())
