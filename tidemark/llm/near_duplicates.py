"""Near-duplicate documents by an LSH forest over MinHash signatures.

A document is its set of word shingles. Documents with equal sets are one class, and one of them
stands for all. Each tree of the forest sorts these by another part of their signatures. Sorting
puts documents with the longest common prefix side by side, so the depth at which neighbours are
compared adapts to how crowded a region is. Neighbours whose signatures look alike are candidates;
their whole sets then decide. Links are followed to connected components.

Where more than NEIGHBOURS documents in a row look alike, each is compared with the next NEXT of its
run in every tree rather than with all of them. What such runs leave apart is then compared in full:
an original may be all that links thousands of copies, and stand far from most of them in every tree.
Documents that are linked by then are not compared with each other again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import gather_runs, run_hasher, text_slices, texts_of
from tidemark.operators.graph import connected_components
from tidemark.session import new_work_dir

SHINGLE_WORDS = 5
PERCENT = 80
TREES = 16
DEPTH = 8
NEIGHBOURS = 16
NEXT = 3
# Likeness by signature bits from which sets are compared: five standard errors below PERCENT.
SURELY_UNLIKE = 0.53
# Shingles in a block of documents that are compared in full; each document counts as LEAST_SHINGLES at least.
BLOCK_SHINGLES = 1 << 20
LEAST_SHINGLES = 512
# Links that one task looks through for those that join something.
LINKS = 1 << 20


def shingle_sets(texts: list[str], words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, with A-Z in lower case.

    Words are runs of anything but blanks, tabs and line ends. A text with fewer words than a
    shingle needs is one shingle; one without words has none.
    """
    chars = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    in_word = ~((chars == 32) | ((chars >= 9) & (chars <= 13)))
    edges = np.flatnonzero(np.diff(np.concatenate([[False], in_word, [False]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    hashes = run_hasher()(np.where((chars >= 65) & (chars <= 90), chars + 32, chars), starts, ends)
    first = np.searchsorted(starts, np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])]))
    mixed = np.zeros(len(hashes), np.uint64)
    padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
    for k in range(words):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + padded[k : k + len(hashes)]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    for a, b in zip(first.tolist(), first[1:].tolist()):
        if 0 < b - a < words:
            yield np.frombuffer(hashlib.blake2b(hashes[a:b].tobytes(), digest_size=8).digest(), np.uint64)
        else:
            yield np.unique(mixed[a : b - words + 1] if b > a else mixed[:0])


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of the set under each of TREES * DEPTH hash functions."""
    random = np.random.default_rng(3)
    factor = random.integers(0, 1 << 31, (TREES * DEPTH, 1), np.uint32) * np.uint32(2) + np.uint32(1)
    shift = random.integers(0, 1 << 32, (TREES * DEPTH, 1), np.uint32)
    low = (shingles & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    return np.min([(low[i : i + 512] * factor + shift).min(axis=1) for i in range(0, len(low), 512)], axis=0)


def sketch_documents(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, n_shingles, print, signature): a digest of the set and its signature, null if it is empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sizes, prints, signatures = [], [], []
            for s in shingle_sets(texts_of(batch), words):
                sizes.append(len(s))
                prints.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
                signatures.append(signature(s).astype(">u4").tobytes() if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), pa.array(signatures, pa.binary())],
                ["doc_id", "n_shingles", "print", "signature"],
            )

    return docs.mapInArrow(run, "doc_id long, n_shingles long, print binary, signature binary")


def neighbour_pairs(order: np.ndarray, sketch: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of sorted rows that are near each other and look alike, and whether their run may go on further.

    order: (rows, 1 + DEPTH), the tree and its part of the signature. sketch: (rows, bits / 64).
    """
    n, bits = len(order), 64 * sketch.shape[1]
    alike = np.zeros((NEIGHBOURS + 1, n), bool)
    for d in range(1, min(NEIGHBOURS, n - 1) + 1):
        agree = 1 - np.bitwise_count(sketch[d:] ^ sketch[:-d]).sum(axis=1) / bits
        alike[d, : n - d] = (2 * agree - 1 >= SURELY_UNLIKE) & (order[d:, 0] == order[:-d, 0])
    goes_on = alike[NEIGHBOURS // 2 + 1 :].any(axis=0)
    # In a run of more rows than are compared, only the nearest ones are paired.
    crowded = alike[1:].all(axis=0)
    alike[NEXT + 1 :, crowded] = False
    steps, left = np.nonzero(alike)
    return left, left + steps, goes_on[left]


def candidate_pairs(sketches: DataFrame) -> DataFrame:
    """(a, b, goes_on) with a < b: distinct documents next to each other in some tree that look alike.

    goes_on tells whether they are in a run that may hold more like them than were paired.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            # The last rows of a batch are compared with the next one's first.
            table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
            column = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind).reshape(table.num_rows, -1)
            ids = table["doc_id"].to_numpy()
            order = np.column_stack([table["tree"].to_numpy(), column("prefix", ">u4")])
            left, right, goes_on = neighbour_pairs(order, column("sketch", np.uint64))
            a, b = np.minimum(ids[left], ids[right]), np.maximum(ids[left], ids[right])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(goes_on)], ["a", "b", "goes_on"])
            held = table.slice(max(0, table.num_rows - NEIGHBOURS)).to_batches()[0]

    def add_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), ">u4").reshape(batch.num_rows, -1)
            bits = np.packbits(values >> 7 & 1, axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([b.tobytes() for b in bits], pa.binary())], ["doc_id", "signature", "sketch"])

    trees = sketches.select("doc_id", "signature").mapInArrow(add_bits, "doc_id long, signature binary, sketch binary").select(
        "doc_id", "sketch", "signature", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    )
    prefix = F.substring("signature", F.col("tree") * DEPTH * 4 + 1, F.lit(DEPTH * 4))
    return (
        trees.select("doc_id", "tree", prefix.alias("prefix"), "sketch")
        .repartitionByRange("tree", "prefix", "doc_id")
        .sortWithinPartitions("tree", "prefix", "doc_id")
        .mapInArrow(run, "a long, b long, goes_on boolean")
        .where("a < b")
        .groupBy("a", "b")
        .agg(F.max("goes_on").alias("goes_on"))
    )


def whole_sets(docs: DataFrame, asked: DataFrame, words: int) -> DataFrame:
    """(doc_id, shingles) of the documents in `asked`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = [s.view(np.int64) for s in shingle_sets(texts_of(batch), words)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"])

    return docs.join(asked, "doc_id", "left_semi").mapInArrow(run, "doc_id long, shingles array<long>")


def confirmed_links(docs: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose whole shingle sets share at least `percent` of their union."""
    sets = whole_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), words)
    both = pairs.join(sets.toDF("a", "of_a"), "a").join(sets.toDF("b", "of_b"), "b")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return both.where(100 * shared >= percent * (F.size("of_a") + F.size("of_b") - shared)).select("a", "b")


def joining(links: DataFrame) -> DataFrame:
    """Fewer links (a, b) that join the same documents: within each task, from a group's smallest id to all others.

    A crowded group has many more links than members. LINKS of them meet in a task, so that few are left.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        above: dict[int, int] = {}

        def top(x: int) -> int:
            while (up := above.setdefault(x, x)) != x:
                above[x] = above[up]
                x = up
            return x

        for batch in batches:
            for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()):
                low, high = sorted((top(a), top(b)))
                above[high] = low
        rows = [(top(x), x) for x in above if above[x] != x]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (list(zip(*rows)) or [[], []])], ["a", "b"])

    return links.coalesce(links.count() // LINKS + 1).mapInArrow(run, "a long, b long")


def linked_labels(links: DataFrame) -> DataFrame:
    """(id, label): the smallest id that links (a, b) lead to, for every id that has one. `links` is read twice."""
    links = joining(links.select("a", "b"))
    members = links.select(F.explode(F.array("a", "b")).alias("id"), F.col("a").alias("attr"))
    return connected_components(members.select("id"), members)


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set on the left shares with each one on the right."""
    shape = len(left), len(right)
    _, column = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    rows = [np.repeat(np.arange(len(sets)), [len(s) for s in sets]) for sets in (left, right)]
    columns = column[: len(rows[0])], column[len(rows[0]) :]
    held = [np.bincount(c, minlength=column.max(initial=-1) + 1) for c in columns]
    # Common shingles are counted by a matrix product, rare ones pair by pair.
    pairs = held[0] * held[1]
    common = np.flatnonzero(pairs * 256 > shape[0] * shape[1])
    shared = np.zeros(shape, np.float32)
    place = np.full(len(pairs), -1)
    place[common] = np.arange(len(common))
    for start in range(0, len(common), 1024):
        sides = []
        for n, row, col in zip(shape, rows, columns):
            at = place[col] - start
            here = (at >= 0) & (at < 1024)
            side = np.zeros((n, 1024), np.float32)
            side[row[here], at[here]] = 1
            sides.append(side)
        shared += sides[0] @ sides[1].T
    pairs[common] = 0
    asked = np.flatnonzero(pairs[columns[0]])
    order = np.argsort(columns[1], kind="stable")
    first = np.cumsum(held[1]) - held[1]
    step = np.cumsum(held[1][columns[0][asked]]) // (1 << 22)
    for part in np.split(asked, np.flatnonzero(np.diff(step)) + 1):
        col = columns[0][part]
        other = rows[1][gather_runs(order, first[col], held[1][col])]
        cells = np.repeat(rows[0][part], held[1][col]) * shape[1] + other
        shared += np.bincount(cells, minlength=shared.size).reshape(shape)
    return shared


def joining_links(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of labels that links join, without those that other pairs join already.

    linked: (rows, columns). left, right: the label of each row and of each column.
    """
    labels = np.concatenate([left, right])
    group, found = np.unique(labels, return_inverse=True)[1], []
    for row in range(len(left)):
        columns = len(left) + np.flatnonzero(linked[row])
        others, first = np.unique(group[columns], return_index=True)
        new = others != group[row]
        if new.any():
            found += [(int(labels[row]), int(labels[c])) for c in columns[first[new]]]
            group[np.isin(group, others[new])] = group[row]
    return found


def links_between(docs: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """(a, b): labels that links between their documents join, from comparing all documents of a region in full.

    members: (doc_id, n_shingles, label, region). Documents with the same label are taken as linked.
    """

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        i, j = table["i"][0].as_py(), table["j"][0].as_py()
        block, label = table["block"].to_numpy(), table["label"].to_numpy()
        sets = [s.values.to_numpy() for s in table["shingles"]]
        left, right = np.flatnonzero(block == i), np.flatnonzero(block == j)
        found = []
        if len(left) and len(right) and len(np.unique(label)) > 1:
            sizes = np.array([len(s) for s in sets])
            shared = shared_counts([sets[k] for k in left], [sets[k] for k in right])
            linked = (shared > 0) & (100 * shared >= percent * (sizes[left][:, None] + sizes[right] - shared))
            found = joining_links(linked, label[left], label[right])
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    # The largest label's documents have blocks of their own, which are not compared with each other.
    weight = F.sum(F.greatest("n_shingles", F.lit(LEAST_SHINGLES)))
    labels = members.groupBy("region", "label").agg(weight.alias("weight"))
    blocks = lambda size: F.ceil(size / BLOCK_SHINGLES).cast("int")
    regions = labels.groupBy("region").agg(
        F.max(F.struct("weight", "label")).alias("largest"), F.sum("weight").alias("weight")
    ).select(
        "region",
        F.col("largest.label").alias("largest"),
        blocks(F.col("largest.weight")).alias("own"),
        blocks(F.col("weight") - F.col("largest.weight")).alias("rest"),
    )
    is_largest = F.col("label") == F.col("largest")
    place = F.when(is_largest, F.col("rest") + F.pmod(F.xxhash64("doc_id"), "own")).otherwise(F.pmod(F.xxhash64("doc_id"), "rest"))
    last = F.when(is_largest, F.col("rest")).otherwise(F.col("rest") + F.col("own")) - 1
    placed = members.join(regions, "region").select(
        "region", "doc_id", "label", place.cast("int").alias("block"), F.explode(F.sequence(F.lit(0), last)).alias("other")
    )
    return (
        placed.join(whole_sets(docs, members.select("doc_id"), words), "doc_id")
        .select("region", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "label", "shingles")
        .groupBy("region", "i", "j")
        .applyInArrow(run, "a long, b long")
    )


def joined_labels(docs: DataFrame, classes: DataFrame, pairs: DataFrame, labels: DataFrame, words: int, percent: int) -> DataFrame | None:
    """(class_id, joined_id): what labels become once long runs are compared in full, or None if they stay as they are."""
    label_of = lambda side: F.coalesce(f"label_{side}", side).alias(side)
    named = pairs.where("goes_on").join(labels.toDF("a", "label_a"), "a", "left").join(labels.toDF("b", "label_b"), "b", "left")
    apart = named.select(label_of("a"), label_of("b")).where("a != b").distinct().checkpoint()
    if apart.isEmpty():
        return None
    regions = linked_labels(apart).toDF("label", "region")
    members = classes.select("doc_id", "n_shingles").join(labels.toDF("doc_id", "label"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("label", "doc_id").alias("label")
    )
    members = members.join(regions, "label").checkpoint()
    links = links_between(docs, members, words, percent).checkpoint()
    return None if links.isEmpty() else linked_labels(links).toDF("class_id", "joined_id")


def near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Group documents whose shingle sets share at least `percent` of their union.

    Returns for each row of `docs`: doc_id, n_shingles, component_id (the smallest doc_id that links
    lead to, itself included) and kept (whether it is that document). A null or empty text is linked with
    nothing. Rows that repeat a key count as one document if their texts are equal. A row with a null key is left
    out, as are other columns.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text")).where("doc_id is not null")
    # Several steps read the sketches; the texts behind them are hashed once.
    folder = new_work_dir(spark, "sketches")
    sketch_documents(docs, words).write.parquet(folder)
    sketches = spark.read.parquet(folder)
    classes = sketches.where("print is not null").groupBy("print").agg(F.min("doc_id").alias("doc_id"), F.any_value("signature").alias("signature"), F.max("n_shingles").alias("n_shingles"))
    pairs = candidate_pairs(classes).checkpoint()
    links = confirmed_links(docs, pairs, words, percent).checkpoint()
    labels = linked_labels(links)
    named = classes.select("print", F.col("doc_id").alias("id")).join(labels, "id", "left").select(
        "print", F.coalesce("label", "id").alias("class_id")
    )
    joined = joined_labels(docs, classes, pairs, labels, words, percent)
    if joined is not None:
        named = named.join(joined, "class_id", "left").select("print", F.coalesce("joined_id", "class_id").alias("class_id"))
    component = F.coalesce("class_id", "doc_id")
    return sketches.drop("signature").join(named, "print", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )


def near_duplicate_report(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share at least four fifths of their word pairs."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"), words=2)
