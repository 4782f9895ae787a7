"""Repair of conversations, so that they are an optional system turn and then pairs of user and assistant turns.

Each turn becomes one symbol: what its role starts with and what is wrong with it. Conversations are thus strings.
The most frequent pairs of symbols, counted over all conversations, become symbols of their own, again and again
(Re-Pair). For each symbol, a matrix holds the least cost of repairing the turns that it stands for, from
each state to each other, with the edits as a rope of shared parts. A pair's matrix is the min-plus product of its
parts' matrices, so turns that many conversations have in common are worked out once. A conversation costs one product for
each symbol that is left of it.

A conversation's turns are put in order block by block, so a very long one spreads over many tasks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import work_root

# Turns whose numbers differ by less stand in one block, and so many turns in one piece of it.
BLOCK_TURNS = 1024
PIECE_TURNS = 4096
# Pairs that get a symbol in one round, and rounds. With fewer symbols conversations stay longer; results are the same.
PAIRS = 64
ROUNDS = 8
FIRST_SYMBOL = 0xE000

BLANKS = r"\x20\x09-\x0D"
# States: nothing yet, after a system turn, after a user turn, after an assistant turn. A conversation may end in ENDS.
STATES = range(4)
ENDS = (0, 3)
# Where a kept turn leads from each state, by the first letter of its role.
KEPT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
# Where a turn leads that is inserted or gets another role, and which role that is.
NEXT = (2, 2, 3, 2)
ROLES = ("user", "user", "assistant", "user")
KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
UNFINISHED_COST = 1
# A turn that has to go, and any role but the three above.
GONE, OTHER = "x", "o"
FAULTS = ("blank", "duplicate", "truncated")
# First letters of the roles of neighbours that may follow each other.
JOINTS = ("su", "ua", "au")
# Conversations whose repairs a task remembers, in case they come again.
REMEMBERED = 1 << 16
KINDS = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string())


class Rope(NamedTuple):
    """A string put together from shared parts. Equal strings have equal digests."""

    size: int
    digest: int
    left: "Rope | None" = None
    right: "Rope | None" = None

    def __add__(self, other: Rope) -> Rope:
        if not self.size or not other.size:
            return self if self.size else other
        return Rope(self.size + other.size, (self.digest * pow(BASE, other.size, PRIME) + other.digest) % PRIME, self, other)

    def leaves(self) -> Iterator[str]:
        todo = [self] if self.size else []
        while todo:
            rope = todo.pop()
            if rope.left is None:
                yield chr(rope.digest)
            else:
                todo += [rope.right, rope.left]


BASE, PRIME = 1_000_003, (1 << 61) - 1
EMPTY = Rope(0, 0)
EDIT = {edit: Rope(1, ord(edit)) for edit in COST}


def comes_first(a: Rope, b: Rope) -> bool:
    """Whether `a` is less than `b` as a string. Parts that both have in the same place are skipped whole."""
    left, right = ([rope] if rope.size else [] for rope in (a, b))
    while left and right:
        x, y = left.pop(), right.pop()
        if x.digest == y.digest and x.size == y.size:
            continue
        if x.size == y.size == 1:
            return x.digest < y.digest
        if x.size >= y.size:
            left += [x.right, x.left]
            right.append(y)
        else:
            right += [y.right, y.left]
            left.append(x)
    return bool(right)


# For each pair of states that edits can lead between: the least cost, and the first such edits in ASCII order.
Matrix = dict[tuple[int, int], tuple[int, Rope]]


def least(ways: Iterator[tuple[tuple[int, int], int, Rope]]) -> Matrix:
    found: Matrix = {}
    for states, cost, edits in ways:
        known = found.get(states)
        if known is None or cost < known[0] or cost == known[0] and comes_first(edits, known[1]):
            found[states] = cost, edits
    return found


def product(a: Matrix, b: Matrix) -> Matrix:
    """Edits of one stretch of turns, and then of the next."""
    return least(
        ((i, j), cost + more, edits + rest) for (i, k), (cost, edits) in a.items() for (k2, j), (more, rest) in b.items() if k == k2
    )


def inserted() -> Matrix:
    """Turns that are inserted in one place; more than two never pay."""
    one = {(i, NEXT[i]): (COST[INSERT], EDIT[INSERT]) for i in STATES}
    none = {(i, i): (0, EMPTY) for i in STATES}
    return least((s, *w) for m in (none, one, product(one, one)) for s, w in m.items())


@cache
def turn_matrix(symbol: str) -> Matrix:
    """Insertions before a turn, and what is done with the turn itself. A capital letter stands for an unfinished turn."""
    ways = [((i, i), COST[DELETE], EDIT[DELETE]) for i in STATES]
    if symbol != GONE:
        more = UNFINISHED_COST if symbol.isupper() else 0
        ways += [((i, j), COST[KEEP] + more, EDIT[KEEP]) for i, j in KEPT.get(symbol.lower(), {}).items()]
        ways += [((i, NEXT[i]), COST[REROLE] + more, EDIT[REROLE]) for i in STATES]
    return product(inserted(), least(iter(ways)))


@cache
def matrices(pairs: tuple[str, ...]) -> dict[str, Matrix]:
    """The matrix of each symbol that stands for a pair."""
    found: dict[str, Matrix] = {}
    for n, (a, b) in enumerate(pairs):
        found[chr(FIRST_SYMBOL + n)] = product(*(found.get(x) or turn_matrix(x) for x in (a, b)))
    return found


def replace_pairs(strings: list[str], pairs: tuple[str, ...], first: int = 0) -> list[str]:
    """Put the symbols of pairs from the `first` on in place of the pairs."""
    text = "\n".join(strings)
    for n, pair in enumerate(pairs[first:], first):
        text = text.replace(pair, chr(FIRST_SYMBOL + n))
    return text.split("\n")


def cheapest_edits(strings: Iterator[str], pairs: tuple[str, ...]) -> tuple[int, str]:
    """The least cost of repairing a conversation, given piece by piece, and the first such edits in ASCII order."""
    of_pair, state = matrices(pairs), {(0, 0): (0, EMPTY)}
    for string in strings:
        for symbol in replace_pairs([string], pairs)[0]:
            state = product(state, of_pair.get(symbol) or turn_matrix(symbol))
    ends = product(state, inserted())
    cost, edits = least(((0, 0), *ends[0, end]) for end in ENDS if (0, end) in ends)[0, 0]
    return cost, "".join(edits.leaves())


def frequent_pairs(strings: DataFrame) -> tuple[str, ...]:
    """Pairs that get a symbol, in order: the most frequent ones over all distinct `symbols`, round by round."""
    pairs: tuple[str, ...] = ()
    for _ in range(ROUNDS):
        known = pairs

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found: Counter[str] = Counter()
                for string in replace_pairs(batch.column("symbols").to_pylist(), known):
                    found.update(map("".join, zip(string, string[1:])))
                yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["pair", "n"])

        counts = strings.mapInArrow(count, "pair string, n long").groupBy("pair").agg(F.sum("n").alias("n")).where("n > 1")
        new = [row["pair"] for row in counts.orderBy(F.desc("n"), "pair").limit(PAIRS).collect()]
        if not new:
            break
        pairs += tuple(new)
    return pairs


def ordered_turns(turns: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """(conv_id, turn, role, text) of all turns with a conversation; a null role or text is empty."""
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((role, "role"), (text, "text"))]
    return turns.select(F.col(key).cast("long").alias("conv_id"), F.col(turn).cast("long").alias("turn"), *said).where("conv_id is not null")


def pieces_of(turns: DataFrame) -> DataFrame:
    """The symbols of up to PIECE_TURNS turns in order, with what is wrong in them, as one row each."""
    same = ["conv_id", "role", "digest"]
    turns = turns.withColumn("digest", F.md5("text"))
    # Most texts occur once. The first turns of the others come from groups, so a frequent text needs no task of its own.
    first = turns.groupBy(same).agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("turn")).alias("first")).where("copies > 1")
    block = F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(-(1 << 62)))
    within = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text")
    placed = turns.join(first, same, "left").withColumn("block", block).withColumns(
        {"place": F.row_number().over(within), "before": F.lag(F.struct("turn", "role", "digest")).over(within)}
    )
    again = F.struct("turn", "role", "digest") == F.col("before")
    last = F.regexp_extract("text", rf"([^{BLANKS}])[{BLANKS}]*\z", 1)
    fault = (
        F.when(last == "", "blank")
        .when(F.col("first").isNotNull() & (again | (F.struct("turn") > F.col("first"))), "duplicate")
        .when(~last.isin(".", "!", "?"), "truncated")
    )
    letter = F.substring("role", 1, 1)
    known = F.when(letter.isin(*KEPT), letter).otherwise(OTHER)
    symbol = F.when(F.col("fault") == "truncated", F.upper(known)).when(F.col("fault").isNotNull(), GONE).otherwise(known)
    marked = placed.withColumn("fault", fault).select(
        "conv_id", "block", F.floor((F.col("place") - 1) / PIECE_TURNS).alias("piece"), "place", "turn", "fault",
        letter.alias("letter"), symbol.alias("symbol"), F.concat(F.substring("before.role", 1, 1), letter).alias("joint"),
        F.col("before.turn").alias("turn_before"),
    )
    new_turn = F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("turn_before"))
    symbols = F.transform(F.sort_array(F.collect_list(F.struct("place", "symbol"))), lambda x: x["symbol"])
    return marked.groupBy("conv_id", "block", "piece").agg(
        F.array_join(symbols, "").alias("symbols"),
        *[F.count_if(F.col("fault") == kind).alias(kind) for kind in FAULTS],
        F.count_if(~F.col("joint").isin(*JOINTS)).alias("illegal"),
        F.count_if(new_turn).alias("turns"), F.min("turn").alias("first_turn"), F.max("turn").alias("last_turn"),
        F.min_by("letter", "place").alias("first_letter"), F.max_by("letter", "place").alias("last_letter"),
    )


def conversation_strings(turns: DataFrame) -> DataFrame:
    """One row for each conversation: the counts of its faults, and its symbols as a list of pieces."""
    pieces = pieces_of(turns)
    # Pieces of one block know the turn before them; those of the next block don't.
    in_order = Window.partitionBy("conv_id").orderBy("block", "piece")
    joint = F.when(F.col("piece") == 0, F.concat(F.lag("last_letter").over(in_order), "first_letter"))
    listed = F.sort_array(F.collect_list(F.struct("block", "piece", "symbols")))
    return pieces.withColumn("joint", joint).groupBy("conv_id").agg(
        F.coalesce(F.max("last_turn") - F.min("first_turn") + 1 - F.sum("turns"), F.lit(0)).alias("gaps"),
        *[F.sum(kind).alias(kind) for kind in FAULTS],
        (F.sum("illegal") + F.count_if(~F.col("joint").isin(*JOINTS))).alias("illegal"),
        listed["symbols"].alias("strings"),
    )


def plan_repairs(
    turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """What is wrong with each conversation, and the cheapest way to mend it.

    Returns conv_id, gaps (turn numbers left out), blank, duplicate and truncated turns (a turn counts for the first
    that holds), illegal (neighbours that may not follow each other), cost, and audit: one letter for each edit, in order, K to keep a
    turn, R to give it the role that fits, D to delete it, I to insert an empty one. Of equally cheap ways it is the first in ASCII order.

    Turns are taken by number, nulls first, then by role and text. A null role or text is empty; rows without a
    conversation are left out, as are other columns. Repeated rows are duplicates.
    """
    work_root(turns.sparkSession)
    strings = conversation_strings(ordered_turns(turns, key, turn, role, text)).checkpoint()
    pairs = frequent_pairs(strings.select(F.explode("strings").alias("symbols")).distinct())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[tuple[str, ...], tuple[int, str]] = {}
        for batch in batches:
            found = []
            for pieces in map(tuple, batch.column("strings").to_pylist()):
                if pieces not in known:
                    if len(known) == REMEMBERED:
                        known.clear()
                    known[pieces] = cheapest_edits(iter(pieces), pairs)
                found.append(known[pieces])
            kept = batch.drop_columns(["strings"])
            cost, audit = (pa.array([f[k] for f in found], kind) for k, kind in enumerate((pa.int64(), pa.string())))
            yield pa.RecordBatch.from_arrays([*kept.columns, cost, audit], [*kept.schema.names, "cost", "audit"])

    counts = ", ".join(f"{c} long" for c in ("conv_id", "gaps", *FAULTS, "illegal", "cost"))
    return strings.mapInArrow(run, counts + ", audit string")


def repaired_turns(
    turns: DataFrame, repairs: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The turns of the mended conversations: (conv_id, place from 0, edit, role, text), without deleted ones.

    `repairs` comes from `plan_repairs` of the same turns. A conversation's turns stand one after another in one partition and
    pass through its task as a stream.
    """
    audits = repairs.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"))
    rows = ordered_turns(turns, key, turn, role, text).select("conv_id", F.lit(1).alias("kind"), "turn", "role", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, audit, at, place, state = None, "", 0, 0, 0
        names = ["conv_id", "place", "edit", "role", "text"]
        made: list[tuple] = []

        def insert() -> None:
            nonlocal at, place, state
            while audit[at : at + 1] == INSERT:
                made.append((conversation, place, INSERT, ROLES[state], ""))
                at, place, state = at + 1, place + 1, NEXT[state]

        def flush() -> pa.RecordBatch:
            columns = list(zip(*made)) or [[] for _ in names]
            made.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, KINDS)], names)

        for batch in batches:
            for conv_id, kind, said_by, said in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "kind", "role", "text"))):
                if kind == 0:
                    insert()
                    conversation, audit, at, place, state = conv_id, said, 0, 0, 0
                    continue
                insert()
                edit, at = audit[at], at + 1
                if edit == DELETE:
                    continue
                if edit == REROLE:
                    said_by, state = ROLES[state], NEXT[state]
                else:
                    state = KEPT[said_by[0]][state]
                made.append((conv_id, place, edit, said_by, said))
                place += 1
            yield flush()
        insert()
        yield flush()

    in_order = audits.union(rows).repartition("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "role", "text")
    return in_order.mapInArrow(run, "conv_id long, place long, edit string, role string, text string")
