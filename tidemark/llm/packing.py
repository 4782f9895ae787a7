"""Packing of documents into training sequences, with similar documents side by side.

Each document's token counts are hashed into a short vector, projected to a few dimensions and
placed on a Hilbert curve, which keeps near points near. Documents are range-sorted by their place
on the curve and laid end to end, so that a sequence holds neighbours. Every partition of the
sorted documents is packed by itself. Its last tokens go into sequences whose lengths are powers of
two, so nothing is padded.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import text_slices, texts_of
from tidemark.llm.bpe import TrieEncoder, tokenizer_file
from tidemark.session import new_work_dir

SEQUENCE_TOKENS = 2048
END_ID = 1
FEATURES = 256
DIMENSIONS = 3
BITS = 20
# Rows that one Arrow batch of packed pieces holds.
PIECES = 4096


class WholeWordEncoder(TrieEncoder):
    """The same ids; new words are encoded by a compiled library."""

    def __init__(self, path: str):
        super().__init__(path)
        self.words = tiktoken.Encoding("words", pat_str=r"(?s).+", mergeable_ranks=self.ids, special_tokens={})

    def encode_words(self, words: list[bytes]) -> list[list[int]]:
        return [self.words.encode_ordinary(w.decode()) for w in words]


@lru_cache(2)
def word_encoder(path: str) -> WholeWordEncoder:
    return WholeWordEncoder(path)


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place of each point (a row of integers below 2**bits) on a Hilbert curve through all of them.

    From the highest bit down, each sub-cube's axes are turned and mirrored as the curve enters it
    (Skilling, 2004); the Gray code of the turned coordinates is then the place.
    """
    x = points.T.astype(np.int64).copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in x:
            high = (axis >> bit & 1).astype(bool)
            swapped = np.where(high, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(high, low, swapped)
            axis ^= swapped
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turned = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turned
    place = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            place = place << 1 | (axis >> bit & 1)
    return place


def curve_places(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Place on the curve of each document, given all documents' ids and their bounds."""
    n = len(bounds) - 1
    feature = (ids.astype(np.uint32) * np.uint32(2654435761)) >> np.uint32(24)
    counts = np.bincount(np.repeat(np.arange(n), np.diff(bounds)) * FEATURES + feature, minlength=n * FEATURES)
    vectors = np.log1p(counts.reshape(n, FEATURES))
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    axes = np.random.default_rng(11).normal(size=(FEATURES, DIMENSIONS))
    near = np.tanh(vectors @ (axes - axes.mean(0)))
    return hilbert_keys(((near + 1) / 2 * ((1 << BITS) - 1)).astype(np.int64))


def lay_out(rows: Iterable[tuple[object, np.ndarray]], tokens: int) -> Iterator[list[tuple]]:
    """Cut (document, ids) rows into full sequences: lists of (document, start, ids, all its tokens)."""
    held, filled = [], 0
    for doc, ids in rows:
        start = 0
        while start < len(ids):
            part = ids[start : start + tokens - filled]
            held.append((doc, start, part, len(ids)))
            start += len(part)
            filled += len(part)
            if filled == tokens:
                yield held
                held, filled = [], 0
    while filled:
        size = 1 << (filled.bit_length() - 1)
        filled -= size
        sequence, rest = [], []
        for doc, start, part, all_tokens in held:
            here = part[:size]
            size -= len(here)
            if len(here):
                sequence.append((doc, start, here, all_tokens))
            if len(here) < len(part):
                rest.append((doc, start + len(here), part[len(here) :], all_tokens))
        yield sequence
        held = rest


PIECE = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
     ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary())]
)


def pack_documents(
    docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Pack every document, ended by END_ID, into sequences of `tokens` tokens.

    Returns one row per piece of a document: doc_id, start (its place in the document), length,
    doc_tokens, sequence_id, offset (its place in the sequence) and ids (32-bit little-endian).
    A null or empty text is one end token. Repeated rows are packed as often as they occur, a null key
    stays null, and other columns are left out. Sequences are shorter, by powers of two, only at the
    end of a partition.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = word_encoder(tokenizer)
        for batch in text_slices(batches):
            ids, bounds = bpe.encode(texts_of(batch))
            stored = ids.astype("<u2").tobytes()
            ends = (2 * bounds).tolist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(curve_places(ids, bounds)), pa.array([stored[a:b] for a, b in zip(ends, ends[1:])], pa.binary())],
                ["doc_id", "place", "ids"],
            )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (doc, np.append(np.frombuffer(ids, "<u2"), END_ID).astype("<u4"))
            for batch in batches
            for doc, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist())
        )
        sequence_id, out = TaskContext.get().partitionId() << 36, []
        for sequence in lay_out(rows, tokens):
            offset = 0
            for doc, start, ids, all_tokens in sequence:
                out.append((doc, start, len(ids), all_tokens, sequence_id, offset, ids.tobytes()))
                offset += len(ids)
            sequence_id += 1
            if len(out) >= PIECES:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), PIECE)], schema=PIECE)
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), PIECE)], schema=PIECE)

    spark = docs.sparkSession
    placed = new_work_dir(spark, "curve")
    # Range partitioning reads its input twice; the ids are written once instead of encoded twice.
    docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text")).mapInArrow(
        encode, "doc_id long, place long, ids binary"
    ).write.parquet(placed)
    # The key splits documents with equal places, such as many copies of one text.
    return (
        spark.read.parquet(placed)
        .repartitionByRange("place", "doc_id")
        .sortWithinPartitions("place", "doc_id")
        .mapInArrow(pack, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
    )


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in training sequences, with a checksum of each piece's ids."""
    pieces = pack_documents(spark.read.parquet(f"{tables}/documents.parquet"), tokenizer_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
