"""Byte-level BPE encoding and decoding that shares work between words with equal prefixes.

In a BPE encoding, what precedes a token is itself an encoding, so a prefix of a word is fully
described by its last token. The distinct new words of a batch are sorted, which is the
depth-first order of their trie: each word keeps the last tokens of the prefix that it shares
with the word before it and only extends them. A candidate token may follow the last token of
the prefix before it if no merge would join them across their border.

Words are found for a whole batch at once by character classes, and recognised by a 64-bit hash.
Each Python worker keeps the encodings of words that it has met, up to a fixed amount.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import gather_runs, run_hasher, text_slices, texts_of

LETTER, NUMBER, SPACE, OTHER = range(4)
# White space in Unicode's sense, which differs from str.isspace.
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
# Endings that are words of their own after an apostrophe.
CONTRACTIONS = ("s", "t", "m", "d", "re", "ve", "ll")

CACHE_SLOTS = 1 << 22
CACHED_IDS = 1 << 24
CACHED_BORDERS = 1 << 20


def tokenizer_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(1)
def character_classes() -> np.ndarray:
    # Categories are two letters long, of which the first tells the kind.
    kinds = np.frombuffer("".join(map(unicodedata.category, map(chr, range(0x110000)))).encode(), "S1")[::2]
    table = np.select([kinds == b"L", kinds == b"N"], [LETTER, NUMBER], OTHER).astype(np.uint8)
    table[WHITE_SPACE] = SPACE
    return table


def word_starts(chars: np.ndarray, text: str, bounds: np.ndarray) -> np.ndarray:
    """Positions where words start in joined texts; `bounds` has each text's start, then the end.

    A word is a run of letters, of numbers or of other signs, with one blank before it if there is
    one; the rest of a run of white space; or an apostrophe with one of CONTRACTIONS.
    """
    kind = character_classes()[chars]
    starts = np.empty(len(chars), bool)
    starts[0] = True
    np.not_equal(kind[1:], kind[:-1], out=starts[1:])
    # The last of a run of white space leaves the run when a word follows in the same text.
    before = np.flatnonzero((kind[:-1] == SPACE) & starts[1:])
    before = before[~np.isin(before + 1, bounds)]
    starts[before] = True
    starts[before[chars[before] == 32] + 1] = False
    starts[bounds[bounds < len(chars)]] = True
    for at in np.flatnonzero((chars == 39) & starts).tolist():
        end = int(bounds[np.searchsorted(bounds, at, side="right")])
        rest = text[at + 1 : min(at + 3, end)]
        size = 1 if rest[:1] in CONTRACTIONS else 2 if rest in CONTRACTIONS else 0
        if size:
            starts[at + 1] = False
            if at + 1 + size < len(chars):
                starts[at + 1 + size] = True
    return np.flatnonzero(starts)


class TrieEncoder:
    """Encodes and decodes texts with the vocabulary and merges of a byte-level BPE file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        # The file writes each byte as a visible character: itself, or one from 256 on.
        plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        hidden = [b for b in range(256) if b not in plain]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(hidden)}
        as_bytes = lambda token: bytes(byte_of[c] for c in token)
        vocabulary = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ids = {as_bytes(t): i for t, i in vocabulary.items() if t not in self.special}
        texts = {i: t for t, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        ordered = [texts.get(i, b"") for i in range(max(texts) + 1)]
        self.token_length = np.array([len(t) for t in ordered], np.int64)
        self.token_start = np.cumsum(self.token_length) - self.token_length
        self.token_bytes = np.frombuffer(b"".join(ordered), np.uint8)

        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = (self.ids[as_bytes(t)] for t in (merge.split(" ") if isinstance(merge, str) else merge))
            self.rank[left, right] = rank
            self.parts.setdefault(self.ids[ordered[left] + ordered[right]], (left, right, rank))
        by_tail: dict[bytes, set[int]] = {}
        for token, i in self.ids.items():
            if len(token) == 1 or i in self.parts:
                by_tail.setdefault(token[-2:], set()).add(len(token))
        # Lengths of the tokens that end in given two bytes, longest first.
        self.lengths = {tail: sorted(sizes, reverse=True) for tail, sizes in by_tail.items()}
        self.borders: dict[tuple[int, int], bool] = {}

        self.hash_runs = run_hasher()
        self._forget()

    def _forget(self) -> None:
        self.slot_hash = np.zeros(CACHE_SLOTS, np.uint64)
        self.slot_start = np.zeros(CACHE_SLOTS, np.int32)
        self.slot_length = np.zeros(CACHE_SLOTS, np.int32)
        self.arena = np.zeros(1 << 16, np.int32)
        self.used = 0

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """Tokens that stand at one edge of `token` while it is built, each with the rank that ends it."""
        found, until = [], float("inf")
        while True:
            found.append((token, until))
            if token not in self.parts:
                return found
            left, right, until = self.parts[token]
            token = right if side else left

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether no merge joins two neighbouring tokens across their border.

        Merges happen by rank, equal ones from the left. One across the border comes first if its
        rank is below that of the merge that ends the token on its left, and not above the right one's.
        """
        for a, a_until in self._edge(left, 1):
            for b, b_until in self._edge(right, 0):
                rank = self.rank.get((a, b))
                if rank is not None and rank < a_until and rank <= b_until:
                    return False
        return True

    def encode_words(self, words: list[bytes]) -> list[list[int]]:
        """Token ids of each of some sorted words."""
        ids, lengths, borders = self.ids, self.lengths, self.borders
        if len(borders) > CACHED_BORDERS:
            borders.clear()
        last, size, encoded, previous = [-1], [0], [], b""
        for word in words:
            shared = 0
            for a, b in zip(previous, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :], size[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                for n in lengths.get(word[end - 2 : end] if end > 1 else word[:1], ()) if end > 1 else (1,):
                    if n > end or (token := ids.get(word[end - n : end])) is None:
                        continue
                    if n == end:
                        break
                    pair = last[end - n], token
                    apart = borders.get(pair)
                    if apart is None:
                        apart = borders[pair] = self._stay_apart(*pair)
                    if apart:
                        break
                else:
                    n, token = 1, ids[word[end - 1 : end]]
                last.append(token)
                size.append(n)
            out, end = [], len(word)
            while end:
                out.append(last[end])
                end -= size[end]
            encoded.append(out[::-1])
            previous = word
        return encoded

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, joined, and each text's bounds in them (one more than texts)."""
        joined = "".join(texts)
        if any(s in joined for s in self.special):
            return self._encode_with_special(texts)
        if not joined:
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        chars = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
        starts = word_starts(chars, joined, bounds)
        ends = np.append(starts[1:], len(chars))
        found = pa.array(self.hash_runs(chars, starts, ends)).dictionary_encode()
        word, hashes = found.indices.to_numpy(), found.dictionary.to_numpy()
        first = np.empty(len(hashes), np.int64)
        first[word[::-1]] = np.arange(len(word) - 1, -1, -1)
        start, length = self._look_up(hashes, joined, starts[first], ends[first])
        per_word = length[word]
        ids = gather_runs(self.arena, start[word], per_word)
        counts = np.concatenate([[0], np.cumsum(per_word)])
        return ids, counts[np.searchsorted(starts, bounds)]

    def _encode_with_special(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As encode(), for texts that hold the text of a special token, which becomes that token."""
        (special, token), *_ = self.special.items()
        parts = [t.split(special) for t in texts]
        ids, bounds = self.encode([p for x in parts for p in x])
        pieces, ends, at = [], [0], 0
        for x in parts:
            for k in range(len(x)):
                pieces += [[token]] * bool(k) + [ids[bounds[at] : bounds[at + 1]]]
                at += 1
            ends.append(ends[-1] + int(bounds[at] - bounds[at - len(x)]) + len(x) - 1)
        return np.concatenate(pieces).astype(np.int32), np.array(ends, np.int64)

    def _look_up(self, hashes, joined, starts, ends) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of distinct words lie in the arena; new words are encoded first."""
        if self.used > CACHED_IDS:
            self._forget()
        slots = (hashes >> np.uint64(38)).astype(np.int64) & (CACHE_SLOTS - 1)
        start, length = self.slot_start[slots], self.slot_length[slots]
        new = np.flatnonzero(self.slot_hash[slots] != hashes)
        if len(new):
            words = [joined[a:b].encode() for a, b in zip(starts[new].tolist(), ends[new].tolist())]
            order = sorted(range(len(words)), key=words.__getitem__)
            encoded = self.encode_words([words[i] for i in order])
            new = new[order]
            length[new] = sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
            flat = np.fromiter((i for x in encoded for i in x), np.int32, int(sizes.sum()))
            start[new] = self.used + np.cumsum(sizes) - sizes
            if self.used + len(flat) > len(self.arena):
                self.arena = np.concatenate([self.arena[: self.used], np.zeros(self.used + 2 * len(flat), np.int32)])
            self.arena[self.used : self.used + len(flat)] = flat
            self.used += len(flat)
            self.slot_hash[slots[new]], self.slot_start[slots[new]], self.slot_length[slots[new]] = hashes[new], start[new], length[new]
        return start, length

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The text of each run of ids; bytes that aren't UTF-8 become replacement characters."""
        lengths = self.token_length[ids]
        data = gather_runs(self.token_bytes, self.token_start[ids], lengths).tobytes()
        ends = np.concatenate([[0], np.cumsum(lengths)])[bounds].tolist()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:])]


@lru_cache(2)
def encoder(path: str) -> TrieEncoder:
    """One encoder per Python worker, which goes on from task to task."""
    return TrieEncoder(path)


def encode_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text and decode it again.

    Returns (doc_id, ids array<int>, decoded string), one row for each row of `docs`, repeated rows
    included. A null text counts as empty and has no ids; a null key stays null; other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(tokenizer)
        for batch in text_slices(batches):
            ids, bounds = bpe.encode(texts_of(batch))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32())), pa.array(bpe.decode(ids, bounds), pa.string())],
                ["doc_id", "ids", "decoded"],
            )

    return docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text")).mapInArrow(
        run, "doc_id long, ids array<int>, decoded string"
    )


def token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    encoded = encode_documents(spark.read.parquet(f"{tables}/documents.parquet"), tokenizer_file())
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
