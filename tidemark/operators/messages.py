"""Decoding, parsing and exploding topic records into profiles.

Parsing is Spark's permissive `from_json` against the envelope schema:

* a payload that is not one JSON object (including a leading byte-order mark), a missing,
  null or non-array `results`, or a differently cased key gives no profile;
* one scalar element in `results` voids the whole array;
* a null element or `{}` gives one profile whose leaves are all null;
* a leaf of the wrong kind (such as `name` sent as a string) is null, its siblings survive;
* a whole JSON number in a text leaf keeps its digits (`with_exact_results` keeps those of others too), a non-integer age is null;
* unknown keys are ignored.

Payloads that are not valid UTF-8 are rejected before parsing instead of being read with
replacement characters.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import schemas

RECORD_KEY = ["partition", "offset"]
PROFILE_KEY = ["partition", "offset", "position"]
# A landing is replayed within this time of processing, so that long a stream remembers a record's key.
COPIES_WITHIN = "7 days"


def decode_payload(value: Column) -> Column:
    """UTF-8 text of the payload bytes; null for a null payload or invalid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# A name that no payload can know.
SEAL = uuid.uuid4().hex


def _sealed(text: Column, element: str, seal: str) -> tuple[Column, Column]:
    """Whether a text is exactly one JSON value, and that value.

    The parser stops after the first value. So the text is put into an array, with a seal behind it: what follows
    the value breaks the array or parts it from its seal. The array's and the seal's names can't occur in the text.
    """
    wrapped = F.from_json(F.concat(F.lit(f'{{"{SEAL}":['), text, F.lit(f",{seal}]}}")), f"`{SEAL}` array<{element}>", STRICT_JSON)
    values = wrapped[SEAL]
    last = F.get(values, F.lit(1))
    sealed = last == F.lit(seal) if element == "string" else last[SEAL] == 1
    return F.coalesce((F.size(values) == 2) & sealed, F.lit(False)), F.get(values, F.lit(0))


def is_complete(text: Column) -> Column:
    """Whether a text is exactly one JSON value of any kind."""
    return _sealed(text, "string", f'{{"{SEAL}":1}}')[0]


def parse_complete(text: Column, fields: str) -> Column:
    """Struct of `fields` parsed from a text that is exactly one JSON object; null for any other text."""
    whole, value = _sealed(text, f"struct<`{SEAL}`:int,{fields}>", f'{{"{SEAL}":1}}')
    return F.when(whole, value)


def parse_envelope(text: Column, paths: Sequence[str] | None = None) -> Column:
    """Envelope struct parsed from JSON text against the (optionally pruned) schema."""
    return parse_complete(text, schemas.envelope_fields(list(paths) if paths else None))


def profile_count(value: Column) -> Column:
    """Number of profiles a payload yields, 0 when it yields none."""
    env = parse_complete(decode_payload(value), "results:array<struct<>>")
    return F.coalesce(F.size(env["results"]), F.lit(0)).cast("int")


def explode_profiles(
    records: DataFrame,
    paths: Sequence[str] | None = None,
    keep: Sequence[str] = ("partition", "offset", "timestamp"),
    once: bool | str = False,
    key: Sequence[str] = RECORD_KEY,
) -> DataFrame:
    """One row per profile: kept record columns, 0-based `position` and struct `p`.

    `paths` prunes the parsed leaves to those a job reads. A null or empty `results` gives
    no row; a null element gives one row whose leaves are all null. `once` drops records that repeat
    `key`, as `unique` does, between parsing and exploding.
    """
    results = parse_envelope(decode_payload(F.col("value")), paths)["results"]
    parsed = records.select(*dict.fromkeys([*keep, *(key if once else [])]), results.alias("results"))
    return unique(parsed, key, once).select(*keep, F.posexplode("results").alias("position", "p")).select(
        *keep, F.col("position").cast("int").alias("position"), "p"
    )


def leaf(path: str) -> Column:
    """Column of one profile leaf given its dotted path, e.g. 'location.city'."""
    return F.col("p." + path)


def unique(rows: DataFrame, key: Sequence[str] = RECORD_KEY, once: bool | str = True) -> DataFrame:
    """Drop replayed landing copies of records, which are identical.

    Apply it to the columns that a job needs, parsed already: then the payload is read once, and
    only those columns are shuffled.

    On a stream, `True` keeps every key seen as state, across micro-batches and restarts. A duration
    such as "1 day" keeps a key only that long in processing time: no record is ever discarded as
    late, and the state stays bounded by the records of one horizon. `False` keeps all rows, as suits
    a Kafka source, which never repeats a key.
    """
    if not once:
        return rows
    if once is True:
        return rows.dropDuplicates(list(key))
    seen = rows.withColumn("_arrival", F.current_timestamp()).withWatermark("_arrival", once)
    return seen.dropDuplicatesWithinWatermark(list(key)).drop("_arrival")


# Marks that end what was a text and what was a number, as JSON writes them.
TEXT_MARK, NUMBER_MARK = r"\u0001", r"\u0002"


def mark_kinds(text: Column) -> Column:
    """JSON text whose texts and numbers are all texts, told apart by a mark at their end.

    A parser that reads numbers and objects into text columns rewrites them, so that 48.10 becomes 48.1.
    Marked, each value keeps its digits and its kind. Null if the text holds control characters that JSON forbids.
    """
    # A text without its last quote, the colon that makes it a key, or a number, each followed by a separator.
    tokens = r'("[^"\\]*+(?:\\.[^"\\]*+)*+)"(\s*+:)?+|(-?\d[-+.eE\d]*+)'
    marked = F.regexp_replace(text, tokens, "$1\x01$2\x02$3\x03")
    for old, new in [("\x01\x02\x03", f'{TEXT_MARK}"'), ("\x02\x03", ""), ("\x01\x02", '"'), ("\x03", f'{NUMBER_MARK}"'), ("\x01", '"')]:
        marked = F.replace(marked, F.lit(old), F.lit(new))
    return F.when(~text.rlike("[\x01-\x03]"), marked)


def unmark_kinds(text: Column) -> Column:
    """The JSON text that `mark_kinds` was given, but for blanks and the form of escapes."""
    numbers = F.regexp_replace(text, r'"([^"\\]*)\\u0002"', "$1")
    return F.replace(numbers, F.lit(f'{TEXT_MARK}"'), F.lit('"'))


def unmarked(value: Column, kind: T.DataType) -> Column:
    """What was parsed from marked text, in its own types: a text or a number as written in a text leaf, a JSON
    integer in an integer leaf, and null for a leaf of any other kind."""
    if isinstance(kind, T.ArrayType):
        return F.transform(value, lambda x: unmarked(x, kind.elementType))
    if isinstance(kind, T.StructType):
        return F.when(value.isNotNull(), F.struct(*[unmarked(value[f.name], f.dataType).alias(f.name) for f in kind.fields]))
    mark, rest = F.right(value, F.lit(1)), F.left(value, F.length(value) - 1)
    if isinstance(kind, T.IntegerType):
        return F.when((mark == "\x02") & rest.rlike(r"^-?\d+\z"), rest.try_cast("int"))
    return F.when(mark.isin("\x01", "\x02"), rest)


# Numbers that the parser writes anew in text leaves, and how values of a wrong kind look there.
REWRITTEN = r":\s*+-?\d++[.eE][-+.eE\d]++\s*+[,}]"
WRONG_KIND = r"(?m)^(?:[{\[]|true$|false$)"


def with_exact_results(records: DataFrame, text: str = "text") -> DataFrame:
    """Replace the column `text` by `results`, the profiles of its envelope, with numbers in text leaves as written
    and leaves of a wrong kind null.

    Only payloads in which the plain parser could have changed a value are parsed with marks, which takes longer.
    """
    leaves = [path for path, kind in schemas.LEAF_TYPES.items() if isinstance(kind, T.StringType)]
    wrong_kind = lambda p: F.concat_ws("\n", *[reduce(Column.getField, path, p) for path in leaves]).rlike(WRONG_KIND)
    plain = records.withColumn("_plain", parse_envelope(F.col(text))["results"])
    changed = F.col("_plain").isNotNull() & (F.col(text).rlike(REWRITTEN) | F.exists("_plain", wrong_kind))
    judged = plain.withColumn("_changed", changed)
    marked = parse_complete(mark_kinds(F.col(text)), schemas.envelope_fields(text=True))["results"]
    exact = F.when(F.col("_changed"), unmarked(marked, schemas.envelope_schema()["results"].dataType)).otherwise(F.col("_plain"))
    return judged.withColumn("results", exact).drop(text, "_plain", "_changed")


def flat_profiles(records: DataFrame) -> DataFrame:
    """Every profile of the landed records as one flat row of all 34 leaves, copies dropped.

    A number in a text leaf keeps its digits as written; a leaf of another kind is null.
    """
    cols = [F.col("p." + ".".join(path)).alias(name) for path, name in zip(schemas.LEAF_PATHS, schemas.LEAF_COLUMNS)]
    text = records.select("partition", "offset", decode_payload(F.col("value")).alias("text"))
    return unique(with_exact_results(text)).select("partition", "offset", F.posexplode("results").alias("position", "p")).select(
        "partition", "offset", F.col("position").cast("int").alias("position"), *cols
    )


def quarantine_reason(value: Column) -> Column:
    """First reason a payload yields no profile (only meaningful when it yields none)."""
    text = decode_payload(value)
    raw = F.from_json(text, "results array<string>")["results"]
    return (
        F.when(value.isNull(), "null_value")
        .when(F.length(value) == 0, "empty_value")
        .when(text.isNull(), "not_utf8")
        .when(~is_complete(text), "not_json")
        .when(F.coalesce(F.size(raw), F.lit(0)) == 0, "no_results")
        .otherwise("bad_element")
    )


def quarantine(records: DataFrame) -> DataFrame:
    """(partition, offset, timestamp, reason, text) of records that yield no profile.

    text is the decoded payload, null when the payload is null, empty or not UTF-8.
    """
    v = F.col("value")
    reason = quarantine_reason(v)
    return records.where(profile_count(v) == 0).select(
        "partition", "offset", "timestamp", reason.alias("reason"),
        F.when(~reason.isin("null_value", "empty_value", "not_utf8"), decode_payload(v)).alias("text"),
    )
