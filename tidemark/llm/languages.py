"""Languages of texts, span by span.

Each word gets a score for every language from its letters and their neighbours, as counted in texts of known
language. The script that a word is written in leaves only the languages that use it. Viterbi's algorithm then
finds the best sequence of languages for the words of a text, where each change costs SWITCH. So a text in two
languages is split where they meet, and a foreign word or name doesn't make a span.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import characters, runs, text_numbers, text_slices, texts_of
from tidemark.llm.bpe import LETTER, character_classes

# First and last code point of the main scripts' letters; what lies outside of all is one more script.
SCRIPTS = [
    ("latin", 0x0041, 0x024F), ("greek", 0x0370, 0x03FF), ("cyrillic", 0x0400, 0x052F), ("armenian", 0x0530, 0x058F),
    ("hebrew", 0x0590, 0x05FF), ("arabic", 0x0600, 0x06FF), ("devanagari", 0x0900, 0x097F), ("bengali", 0x0980, 0x09FF),
    ("gurmukhi", 0x0A00, 0x0A7F), ("gujarati", 0x0A80, 0x0AFF), ("tamil", 0x0B80, 0x0BFF), ("telugu", 0x0C00, 0x0C7F),
    ("kannada", 0x0C80, 0x0CFF), ("malayalam", 0x0D00, 0x0D7F), ("sinhala", 0x0D80, 0x0DFF), ("thai", 0x0E00, 0x0E7F),
    ("lao", 0x0E80, 0x0EFF), ("georgian", 0x10A0, 0x10FF), ("hangul", 0x1100, 0x11FF), ("ethiopic", 0x1200, 0x137F),
    ("khmer", 0x1780, 0x17FF), ("latin", 0x1E00, 0x1EFF), ("greek", 0x1F00, 0x1FFF), ("kana", 0x3040, 0x30FF),
    ("han", 0x3400, 0x9FFF), ("hangul", 0xAC00, 0xD7AF), ("han", 0x20000, 0x323AF),
]
# A language uses a script that so much of its letters are in.
LEAST_SHARE = 0.01
# Neighbourhoods of letters are counted by a hash below this number.
BUCKETS = 1 << 16
# What a change of language costs, in natural logarithms.
SWITCH = 12.0
UNKNOWN = "und"


class Model(NamedTuple):
    languages: list[str]
    #: Log probability of each neighbourhood in each language.
    letters: np.ndarray
    #: Which languages use each script.
    uses: np.ndarray
    #: The most frequent language, for texts in scripts that none uses.
    usual: int


@lru_cache(1)
def script_numbers() -> np.ndarray:
    names = sorted({name for name, _, _ in SCRIPTS})
    table = np.full(0x110000, len(names), np.uint8)
    for name, first, last in SCRIPTS:
        table[first : last + 1] = names.index(name)
    return table


def letter_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the bucket and script of each of their letters.

    Words are runs of letters. A letter's neighbours count only if they are in its word.
    """
    chars = characters(texts)
    is_letter = character_classes()[chars] == LETTER
    shown = np.concatenate([[0], np.where(is_letter, chars, 0), [0]]).astype(np.uint32)
    at = np.flatnonzero(is_letter)
    mixed = (shown[at] * np.uint32(0x9E3779B1) + shown[at + 1]) * np.uint32(0x85EBCA77) + shown[at + 2]
    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0xC2B2AE3D)
    return *runs(is_letter), mixed >> np.uint32(16), script_numbers()[chars[at]]


def learn_languages(docs: DataFrame, text: str = "text", language: str = "lang") -> Model | None:
    """Count the letters of all texts of known language; None if there are none. Every language has its column in
    memory, so their number should stay in the hundreds."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in text_slices(batches):
            texts, languages = texts_of(batch), batch.column("language").to_pylist()
            starts, ends, buckets, scripts = letter_buckets(texts)
            names = sorted(set(languages))
            numbers = np.array([names.index(x) for x in languages])
            letters = np.repeat(numbers[text_numbers(texts, starts)], ends - starts)
            for n, name in enumerate(names):
                here = letters == n
                new = np.concatenate([np.bincount(buckets[here], minlength=BUCKETS), np.bincount(scripts[here], minlength=256)])
                counts[name] = counts.get(name, 0) + new
        for name, found in counts.items():
            places = np.flatnonzero(found)
            columns = [pa.array([name] * len(places), pa.string()), pa.array(places, pa.int32()), pa.array(found[places], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["language", "place", "n"])

    known = docs.select(F.col(text).cast("string").alias("text"), F.col(language).cast("string").alias("language")).dropna()
    table = known.mapInArrow(count, "language string, place int, n long").groupBy("language", "place").agg(F.sum("n").alias("n")).toArrow()
    if not table.num_rows:
        return None
    names = sorted(set(table["language"].to_pylist()))
    counts = np.zeros((BUCKETS + 256, len(names)))
    counts[table["place"].to_numpy(), np.searchsorted(names, table["language"].to_pylist())] = table["n"].to_numpy()
    letters, scripts = counts[:BUCKETS], counts[BUCKETS:]
    totals = letters.sum(axis=0)
    shares = (letters + 0.5) / (totals + 0.5 * BUCKETS)
    return Model(names, np.log(shares).astype(np.float32), scripts > LEAST_SHARE * totals, int(totals.argmax()))


def best_languages(scores: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The best language of each word if every change within a text costs SWITCH.

    scores: (words, languages). sizes: how many words each text has. All texts take their next word together.
    """
    order = np.argsort(-sizes, kind="stable")
    first, sizes = (np.cumsum(sizes) - sizes)[order], sizes[order]
    going = np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)), side="left")
    came = np.zeros(scores.shape, np.uint16)
    stay = np.arange(scores.shape[1], dtype=np.uint16)
    state = np.zeros((len(sizes), scores.shape[1]), np.float64)
    ends = np.zeros(len(sizes), np.uint16)
    for step, texts in enumerate(going.tolist()):
        at, now = first[:texts] + step, state[:texts]
        if step:
            top = now.argmax(axis=1)
            changed = now[np.arange(texts), top][:, None] - SWITCH
            came[at] = np.where(now >= changed, stay, top[:, None])
            np.maximum(now, changed, out=now)
        now += scores[at]
    path = np.zeros(len(scores), np.uint16)
    ends[:] = state.argmax(axis=1)
    for step in range(len(going) - 1, -1, -1):
        at = first[: going[step]] + step
        path[at] = ends[: going[step]]
        ends[: going[step]] = came[at, path[at]]
    return path


def label_texts(model: Model, texts: list[str]) -> tuple[list[str], np.ndarray, pa.Array]:
    """The main language of each text, the share of its letters that are in it, and its spans."""
    starts, ends, buckets, scripts = letter_buckets(texts)
    text, sizes, n = text_numbers(texts, starts), ends - starts, len(model.languages)
    first = np.cumsum(sizes) - sizes
    scores = np.zeros((len(starts), n), np.float32)
    for k in range(n if len(starts) else 0):
        scores[:, k] = np.add.reduceat(model.letters[buckets, k], first)
    uses = model.uses[scripts[first]]
    scores[~uses & uses.any(axis=1)[:, None]] = -1e6
    # A word in a script that no language uses tells nothing.
    scores[~uses.any(axis=1)] = 0
    path = best_languages(scores, np.bincount(text, minlength=len(texts)))
    letters = np.bincount(text * n + path, weights=sizes * uses.any(axis=1), minlength=len(texts) * n).reshape(-1, n)
    totals = np.bincount(text, weights=sizes, minlength=len(texts))
    main = np.where(letters.any(axis=1), letters.argmax(axis=1), model.usual)
    share = letters[np.arange(len(texts)), main] / np.maximum(totals, 1)
    # Spans run from the first to the last of successive words in one language.
    new = np.flatnonzero(np.diff(text * n + path, prepend=-1)) if len(text) else np.zeros(0, np.int64)
    last = np.append(new[1:], len(text))[: len(new)] - 1
    offset = np.cumsum([0, *(len(t) + 1 for t in texts)])[text[new]]
    spans = pa.StructArray.from_arrays(
        [pa.array(starts[new] - offset, pa.int64()), pa.array(ends[last] - offset, pa.int64()), pa.array(np.array(model.languages)[path[new]], pa.string())],
        ["start", "end", "lang"],
    )
    bounds = pa.array(np.searchsorted(text[new], np.arange(len(texts) + 1)), pa.int32())
    names = [model.languages[k] if total else UNKNOWN for k, total in zip(main, totals)]
    return names, share, pa.ListArray.from_arrays(bounds, spans)


def label_languages(docs: DataFrame, model: Model | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The main language of each text: (doc_id, lang, share, spans).

    share is the part of the letters that stands in spans of that language. spans holds start, end (in characters,
    end exclusive) and lang. A text that is null or has no letter, and every text without a model, is `und`, with
    share 0 and no spans. A text in scripts that no known language uses counts as the most frequent language, with share 0.
    Each row of `docs` gives one row; null keys stay null, and other columns are left out.
    """
    docs = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    schema = "doc_id long, lang string, share double, spans array<struct<start:long,end:long,lang:string>>"
    if model is None:
        return docs.selectExpr("doc_id", f"'{UNKNOWN}' lang", "0d share", "from_json('[]', 'array<struct<start:long,end:long,lang:string>>') spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            names, share, spans = label_texts(model, texts_of(batch))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names), pa.array(share), spans], ["doc_id", "lang", "share", "spans"])

    return docs.mapInArrow(run, schema)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = label_languages(docs, learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), F.col("share").alias("score"))
