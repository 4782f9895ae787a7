"""Schemas of the topic records, the profile envelope and the stored tables.

Every schema is declared once here. Parsing uses the full envelope schema or a pruned
copy of it: pruning keeps the parse semantics (fields are matched independently) while
letting the JSON parser skip work for leaves a job never reads.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()

# Columns of a topic record, in the layout of Spark's Kafka source.
TOPIC_DDL = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", S, True),
        T.StructField("partition", I, True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", I, True),
    ]
)

# One profile as sent by the feed: twelve top-level fields and 34 leaves, all nullable.
PROFILE_SCHEMA = _struct(
    ("gender", S),
    ("name", _struct(("title", S), ("first", S), ("last", S))),
    (
        "location",
        _struct(
            ("street", _struct(("number", S), ("name", S))),
            ("city", S),
            ("state", S),
            ("postcode", S),
            ("country", S),
            ("coordinates", _struct(("latitude", S), ("longitude", S))),
            ("timezone", _struct(("offset", S), ("description", S))),
        ),
    ),
    ("email", S),
    (
        "login",
        _struct(
            ("uuid", S), ("username", S), ("password", S), ("salt", S),
            ("md5", S), ("sha1", S), ("sha256", S),
        ),
    ),
    ("dob", _struct(("date", S), ("age", I))),
    ("registered", _struct(("date", S), ("age", I))),
    ("phone", S),
    ("cell", S),
    ("id", _struct(("name", S), ("value", S))),
    ("picture", _struct(("large", S), ("medium", S), ("thumbnail", S))),
    ("nat", S),
)

# The twelve top-level profile keys the schema knows.
PROFILE_KEYS = [f.name for f in PROFILE_SCHEMA.fields]


def _leaves(st: T.StructType, prefix: tuple[str, ...] = ()) -> dict[tuple[str, ...], T.DataType]:
    out: dict[tuple[str, ...], T.DataType] = {}
    for f in st.fields:
        if isinstance(f.dataType, T.StructType):
            out |= _leaves(f.dataType, prefix + (f.name,))
        else:
            out[prefix + (f.name,)] = f.dataType
    return out


# Type of each of the 34 leaves by its path, in schema order, e.g. ("location", "street", "number").
LEAF_TYPES = _leaves(PROFILE_SCHEMA)
LEAF_PATHS = list(LEAF_TYPES)
# Flat column name of each leaf: its path joined with "_".
LEAF_COLUMNS = ["_".join(p) for p in LEAF_PATHS]


def pruned_profile_schema(paths: list[str] | None = None) -> T.StructType:
    """Profile schema restricted to the given dotted leaf paths (all leaves when None)."""
    if paths is None:
        return PROFILE_SCHEMA
    wanted = {tuple(p.split(".")) for p in paths}

    def keep(st: T.StructType, prefix: tuple[str, ...]) -> T.StructType | None:
        fields = []
        for f in st.fields:
            path = prefix + (f.name,)
            if isinstance(f.dataType, T.StructType):
                if any(w[: len(path)] == path for w in wanted):
                    sub = keep(f.dataType, path)
                    if sub is not None:
                        fields.append(T.StructField(f.name, sub, True))
            elif path in wanted:
                fields.append(f)
        return T.StructType(fields) if fields else None

    pruned = keep(PROFILE_SCHEMA, ())
    unknown = wanted - set(LEAF_PATHS)
    if unknown:
        raise ValueError(f"unknown profile leaves: {sorted('.'.join(u) for u in unknown)}")
    return pruned if pruned is not None else T.StructType([])


def envelope_schema(paths: list[str] | None = None) -> T.StructType:
    """Envelope `{"results": [profile, ...]}` with an optionally pruned profile."""
    return _struct(("results", T.ArrayType(pruned_profile_schema(paths), True)))


def envelope_fields(paths: list[str] | None = None, text: bool = False) -> str:
    """The envelope's fields as the parser takes them, with text for every leaf if asked."""
    schema = envelope_schema(paths)
    return (all_text(schema) if text else schema).simpleString().removeprefix("struct<").removesuffix(">")


def all_text(kind: T.DataType) -> T.DataType:
    """The same structure with text in place of every plain type."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, all_text(f.dataType), True) for f in kind.fields])
    return T.ArrayType(all_text(kind.elementType), True) if isinstance(kind, T.ArrayType) else S


# Keyed profile table: profile_id is the key, age an int, every other column text.
PROFILE_COLUMNS = [
    "profile_id", "title", "gender", "birthday", "city", "country", "state", "full_name",
    "username", "email", "phone", "full_address", "age", "registered_at", "nationality",
]
PROFILE_TABLE_SCHEMA = _struct(*[(c, I if c == "age" else S) for c in PROFILE_COLUMNS])

# Append-only analytics table, as written by the ingest job.
ANALYTICS_COLUMNS = [
    "profile_id", "gender", "full_name", "username", "domain_name", "country", "age",
    "registered_at",
]
ANALYTICS_SCHEMA = _struct(*[(c, I if c == "age" else S) for c in ANALYTICS_COLUMNS])

# Analytics collection as exported from the document store: age is a whole-number double.
STORED_ANALYTICS_DDL = (
    "_id string, profile_id string, full_name string, domain_name string, gender string, "
    "country string, age double, username string, registered_at string"
)

# Documented combined layout: analytics domain plus the contact digests.
COMBINED_COLUMNS = [
    "title", "profile_id", "gender", "full_name", "username", "email", "domain_name",
    "phone", "full_address", "age", "registered_at", "nationality",
]

OFFSETS_DDL = (
    "batch_id bigint, partition int, end_offset bigint, batch_time timestamp, committed boolean"
)
