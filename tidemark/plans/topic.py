"""Batch jobs over the landed topic (`profile_messages`).

Each job first parses and selects what it needs of every record, then drops replayed landing
copies (same partition and offset), so the payload is read once and doesn't travel.
Jobs whose result cannot change under copies (distinct counts) read the landed topic as
is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import schemas
from tidemark.functions import (
    age_years,
    birth_date,
    canonical_uuid,
    email_domain,
    is_uuid,
    iso_instant,
    sha256_hex,
    utc_day,
    utc_hour,
)
from tidemark.operators import messages as M
from tidemark.operators import profiles as P
from tidemark.operators.ordered import running_max_before
from tidemark.operators.versions import number_versions
from tidemark.plans import DEFAULT_AS_OF
from tidemark.session import new_work_dir
from tidemark.sources.tables import read_topic, table_path

TOPIC = "profile_messages"


def landed(spark: SparkSession, base: str) -> DataFrame:
    """The topic exactly as landed, replayed copies included."""
    return read_topic(spark, table_path(base, TOPIC))


def _profiles(
    spark: SparkSession, base: str, paths: list[str] | None,
    keep=("partition", "offset", "timestamp"), distinct: bool = True,
) -> DataFrame:
    """Exploded profiles (struct `p`, `position`) of the distinct or the landed records."""
    return M.explode_profiles(landed(spark, base), paths, keep=keep, once=distinct)


# ---------------------------------------------------------------- record-level jobs


def raw_message_dump(spark: SparkSession, base: str | None, fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Every record once with its coordinates, byte length and UTF-8 text, unparsed.

    With another format than Parquet, `base` is the topic's own path, or None for a store that `options` name.
    """
    records = landed(spark, base) if fmt == "parquet" else read_topic(spark, base, fmt, options)
    recs = M.unique(records.select(
        "partition", "offset", "timestamp",
        F.length("value").cast("int").alias("n_bytes"),
        M.decode_payload(F.col("value")).alias("text"),
    ))
    return recs


def envelope_parse_status(spark: SparkSession, base: str) -> DataFrame:
    """Whether each record's payload yields profiles, and how many."""
    recs = M.unique(landed(spark, base).select(
        "partition", "offset", M.profile_count(F.col("value")).alias("n_profiles")
    ))
    return recs.select(
        "partition", "offset", (F.col("n_profiles") > 0).alias("usable"), "n_profiles"
    )


def quarantined_records(spark: SparkSession, base: str) -> DataFrame:
    """Records whose payload yields no profile, with the first reason and the text (batch)."""
    return M.unique(M.quarantine(landed(spark, base)))


def landed_duplicate_rows(spark: SparkSession, base: str) -> DataFrame:
    """(topic, partition, offset) groups landed more than once, with their copies."""
    return (
        landed(spark, base)
        .groupBy("topic", "partition", "offset")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def retried_duplicate_messages(spark: SparkSession, base: str) -> DataFrame:
    """Payloads published more than once under different offsets (producer retries).

    Records are grouped by the SHA-256 of their bytes rather than the bytes themselves, so
    the shuffle key is 32 bytes however large the payload.
    """
    recs = M.unique(
        landed(spark, base)
        .where(F.col("value").isNotNull() & (F.length("value") > 0))
        .select(
            "partition", "offset", "timestamp",
            sha256_hex(F.col("value")).alias("value_sha256"),
            F.length("value").cast("int").alias("n_bytes"),
        )
    )
    first = F.min(F.struct("timestamp", "partition", "offset"))
    return (
        recs.groupBy("value_sha256")
        .agg(
            F.count(F.lit(1)).alias("n_records"), first.alias("_first"),
            F.first("n_bytes").alias("n_bytes"),
        )
        .where(F.col("n_records") >= 2)
        .select(
            "value_sha256", "n_records",
            F.col("_first.partition").alias("first_partition"),
            F.col("_first.offset").alias("first_offset"), "n_bytes",
        )
    )


def late_records(spark: SparkSession, base: str, min_lateness_minutes: int = 10) -> DataFrame:
    """Records whose create time lags the latest earlier record of their partition."""
    recs = M.unique(landed(spark, base).select("partition", "offset", "timestamp"))
    with_hw = running_max_before(recs, ["partition"], "offset", "timestamp", "high_water")
    lateness = F.unix_micros("high_water") - F.unix_micros("timestamp")
    return with_hw.select(
        "partition", "offset", "timestamp", "high_water", lateness.alias("lateness_us")
    ).where(F.col("lateness_us") >= F.lit(min_lateness_minutes * 60_000_000))


def hourly_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """Records, profiles, bytes and keyed records per partition and UTC hour."""
    recs = M.unique(landed(spark, base).select(
        "partition", "offset",
        utc_hour(F.col("timestamp")).alias("hour"),
        M.profile_count(F.col("value")).alias("n_profiles"),
        F.coalesce(F.length("value"), F.lit(0)).alias("n_bytes"),
        F.col("key").isNotNull().cast("int").alias("keyed"),
    ))
    return (
        recs.groupBy("partition", "hour")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.sum("n_profiles").cast("long").alias("n_profiles"),
            F.sum("n_bytes").cast("long").alias("n_bytes"),
            F.sum("keyed").cast("long").alias("keyed"),
        )
    )


def partition_load(spark: SparkSession, base: str) -> DataFrame:
    """Load and key skew per topic partition, with its most frequent key and that key's share.

    Counting per (partition, key) first is two-phase, so a hot key is combined map-side.
    """
    recs = M.unique(landed(spark, base).select(
        "partition", "offset", "key", F.coalesce(F.length("value"), F.lit(0)).alias("n_bytes")
    ))
    per_key = recs.groupBy("partition", "key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("n_bytes").alias("b")
    )
    keyed_n = F.when(F.col("key").isNotNull(), F.col("n"))
    # Most frequent key, ties to the smallest bytes: the minimum of (-count, key).
    agg = per_key.groupBy("partition").agg(
        F.sum("n").alias("records"),
        F.sum("b").cast("long").alias("n_bytes"),
        F.coalesce(F.sum(keyed_n), F.lit(0)).cast("long").alias("keyed"),
        F.count("key").alias("distinct_keys"),
        F.min_by(
            F.col("key"), F.when(F.col("key").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("key")))
        ).alias("_top"),
        F.max(keyed_n).alias("_top_n"),
    )
    return agg.select(
        "partition", "records", "n_bytes", "keyed", "distinct_keys",
        F.col("_top").cast("string").alias("top_key"),
        F.when(F.col("keyed") > 0, F.col("_top_n") / F.col("keyed")).alias("top_key_share"),
    )


def dedupe_landed_records(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Compact the landed topic to one row per (topic, partition, offset), stored by UTC day.

    The compacted table is written partitioned by `day` under `out` (a fresh folder in the
    shared work area by default) and read back.
    """
    out = out or new_work_dir(spark, "landed_records")
    recs = M.unique(landed(spark, base), ["topic", "partition", "offset"])
    # Sorting each task's rows by day keeps one open file per task at a time, with no
    # shuffle of the payloads.
    dated = recs.withColumn("day", utc_day(F.col("timestamp"))).sortWithinPartitions("day")
    dated.write.partitionBy("day").parquet(out)
    # A new schema: StructType.add would change the shared topic schema in place.
    schema = T.StructType([*schemas.TOPIC_SCHEMA.fields, T.StructField("day", T.DateType(), True)])
    return spark.read.schema(schema).parquet(out)


# ---------------------------------------------------------------- profile-level jobs


def flatten_raw_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Every profile as one flat row of all 34 leaves with record coordinates and position."""
    return M.flat_profiles(landed(spark, base))


def profile_field_null_rates(spark: SparkSession, base: str) -> DataFrame:
    """For each of the 34 leaves, how often it is null across all profiles."""
    flat = M.flat_profiles(landed(spark, base))
    aggs = [F.count(F.lit(1)).alias("n")] + [
        F.count_if(F.col(c).isNull()).alias(c) for c in schemas.LEAF_COLUMNS
    ]
    wide = flat.agg(*aggs)
    stacked = wide.unpivot("n", schemas.LEAF_COLUMNS, "leaf", "n_null")
    return stacked.select(
        "leaf", "n", F.col("n_null").cast("long").alias("n_null"),
        F.when(F.col("n") > 0, F.col("n_null") / F.col("n")).alias("share_null"),
    )


def invalid_profile_ids(spark: SparkSession, base: str) -> DataFrame:
    """Profiles whose login uuid is missing, malformed or upper case."""
    ex = _profiles(spark, base, ["login.uuid"], keep=("partition", "offset"))
    u = F.col("p.login.uuid")
    issue = (
        F.when(u.isNull(), "missing")
        .when(~is_uuid(u), "malformed")
        .when(u != F.lower(u), "upper_case")
    )
    rows = ex.select("partition", "offset", "position", u.alias("login_uuid"), issue.alias("issue"))
    return rows.where(F.col("issue").isNotNull())


def email_issue(email: F.Column) -> F.Column:
    """First defect of an e-mail address, or null when it has none."""
    at = F.instr(email, "@")
    domain = F.substring_index(email, "@", -1)
    n_at = F.size(F.split(email, "@")) - 1
    return (
        F.when(email.isNull(), "missing")
        .when(email.rlike(r"^\s|\s\z"), "untrimmed")
        .when(at == 0, "no_at")
        .when(n_at > 1, "multiple_at")
        .when(at == 1, "empty_local")
        .when(domain == "", "empty_domain")
        .when(domain != F.lower(domain), "upper_case_domain")
    )


def invalid_emails(spark: SparkSession, base: str) -> DataFrame:
    """Profiles whose e-mail is missing or malformed, with the first defect found."""
    ex = _profiles(spark, base, ["email"], keep=("partition", "offset"))
    e = F.col("p.email")
    rows = ex.select("partition", "offset", "position", e.alias("email"), email_issue(e).alias("issue"))
    return rows.where(F.col("issue").isNotNull())


# yyyy, yyyy-mm or yyyy-mm-dd; a full date may be followed by a time, a zone or both.
WRITTEN_DATE = r"^\d{4}(-\d{2}(-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?(Z|[+-]\d{2}:?\d{2})?)?)?\z"


def unreadable_dates(spark: SparkSession, base: str) -> DataFrame:
    """Birth and registration dates that are null or cannot be read, per field.

    A birth date must be written as in WRITTEN_DATE; ages are computed from looser forms too.
    """
    ex = _profiles(spark, base, ["dob.date", "registered.date"], keep=("partition", "offset"))
    dob = F.col("p.dob.date")
    reg = F.col("p.registered.date")
    fields = F.array(
        F.struct(F.lit("dob").alias("field"), dob.alias("raw"), (~F.coalesce(dob.rlike(WRITTEN_DATE), F.lit(False)) | birth_date(dob).isNull()).alias("bad")),
        F.struct(F.lit("registered").alias("field"), reg.alias("raw"), iso_instant(reg).isNull().alias("bad")),
    )
    rows = ex.select("partition", "offset", "position", F.inline(F.filter(fields, lambda x: x["bad"])))
    return rows.select("partition", "offset", "position", "field", "raw")


def supplied_age_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Profiles whose supplied dob.age differs by more than 1 from the computed age.

    The computed age is taken on the UTC day the record was created.
    """
    ex = _profiles(spark, base, ["dob.date", "dob.age"])
    computed = age_years(birth_date(F.col("p.dob.date")), utc_day(F.col("timestamp")))
    rows = ex.select(
        "partition", "offset", "position",
        F.col("p.dob.age").alias("supplied_age"), computed.alias("computed_age"),
    ).where(F.abs(F.col("supplied_age") - F.col("computed_age")) > 1)
    return rows


def username_collisions(spark: SparkSession, base: str) -> DataFrame:
    """Usernames held by two or more valid profile ids.

    Distinct (username, id) pairs are formed first, so landed copies cannot inflate counts
    and the landed topic is read as is.
    """
    ex = _profiles(spark, base, ["login.uuid", "login.username"], keep=(), distinct=False)
    pairs = ex.select(
        F.col("p.login.username").alias("username"), canonical_uuid(F.col("p.login.uuid")).alias("id")
    ).where(F.col("username").isNotNull() & F.col("id").isNotNull())
    return (
        pairs.distinct()
        .groupBy("username")
        .agg(F.count(F.lit(1)).alias("n_ids"), F.min("id").alias("first_id"))
        .where(F.col("n_ids") >= 2)
    )


def most_updated_profiles(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k profile ids sent most often, with profile and record counts."""
    ex = _profiles(spark, base, ["login.uuid"], keep=("partition", "offset"))
    rows = ex.select("partition", "offset", "position", canonical_uuid(F.col("p.login.uuid")).alias("profile_id"))
    rows = rows.where(F.col("profile_id").isNotNull())
    per_record = rows.groupBy("profile_id", "partition", "offset").agg(F.count(F.lit(1)).alias("c"))
    per_id = per_record.groupBy("profile_id").agg(
        F.sum("c").alias("n"), F.count(F.lit(1)).alias("n_records")
    )
    order = [F.col("n").desc(), F.col("profile_id").asc()]
    top = per_id.orderBy(*order).limit(k)
    # At most k rows remain before the numbering window.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "profile_id", F.col("n").cast("long").alias("n"), "n_records",
    )


def approx_distinct_profiles_daily(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct valid profile ids per UTC day (HyperLogLog++, ~1% error).

    Copies of a record carry the same ids, so the landed topic is read as is.
    """
    ex = _profiles(spark, base, ["login.uuid"], keep=("timestamp",), distinct=False)
    rows = ex.select(
        utc_day(F.col("timestamp")).alias("day"), canonical_uuid(F.col("p.login.uuid")).alias("id")
    ).where(F.col("id").isNotNull())
    return rows.groupBy("day").agg(F.approx_count_distinct("id", rsd).cast("long").alias("approx_ids"))


def unknown_envelope_keys(spark: SparkSession, base: str) -> DataFrame:
    """Keys of envelopes and profile objects that the declared schema does not know."""
    text = M.decode_payload(F.col("value"))
    whole = M.parse_complete(text, "results:array<string>")
    # A text in `results` can look like an object; its first character tells once texts are marked.
    looks_like_text = text.rlike(r'[\[,]\s*+"\s*+\{')
    elements = F.when(looks_like_text, M.parse_complete(M.mark_kinds(text), "results:array<string>")["results"]).otherwise(whole["results"])
    known = F.array(*[F.lit(k) for k in schemas.PROFILE_KEYS])
    env_keys = F.when(whole.isNotNull(), F.array_distinct(F.json_object_keys(text)))
    objects = F.filter(elements, lambda e: ~e.endswith("\x01"))
    prof_keys = F.transform(objects, lambda e: F.array_except(F.array_distinct(F.json_object_keys(e)), known))
    recs = M.unique(landed(spark, base).select(
        "partition", "offset",
        F.array_remove(env_keys, "results").alias("env"),
        F.when(env_keys.isNotNull(), F.flatten(F.array_compact(prof_keys))).alias("prof"),
    ))
    named = lambda level, keys: F.transform(F.coalesce(keys, F.array().cast("array<string>")), lambda k: F.struct(F.lit(level).alias("level"), k.alias("key_name")))
    both = F.concat(named("envelope", F.col("env")), named("profile", F.col("prof")))
    return recs.select(F.inline(both)).groupBy("level", "key_name").agg(F.count(F.lit(1)).alias("n"))


def combined_projection(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The documented 12-column layout (domain plus digests) for adults, repeats kept."""
    leaves = sorted(set(P.PROFILE_LEAVES) | {"email"})
    ex = _profiles(spark, base, leaves, keep=("partition", "offset"))
    rows = ex.select("partition", "offset", "position", *P.combined_columns(as_of))
    rows = P.age_filter(rows)
    return rows.select(*schemas.COMBINED_COLUMNS)


def ingest_filter_counts(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """How many profiles the profile job drops at each filter and how many it keeps."""
    ex = _profiles(spark, base, ["dob.date", "login.uuid"], keep=("partition", "offset"))
    rows = ex.select(
        "partition", "offset", "position", P.profile_age(as_of).alias("age"),
        canonical_uuid(F.col("p.login.uuid")).alias("key"),
    )
    adult = F.col("age") > 13
    # One pass: per key (null included) the stage counts, then their totals and the number
    # of kept keys. The per-key aggregate is two-phase, so a hot key is combined map-side.
    per_key = rows.groupBy("key").agg(
        F.count(F.lit(1)).alias("profiles"),
        F.count_if(F.col("age").isNull()).alias("no_age"),
        F.count_if(F.col("age") <= 13).alias("underage"),
        F.count_if(adult & F.col("key").isNull()).alias("no_key"),
        F.count_if(adult & F.col("key").isNotNull()).alias("kept"),
    )
    both = per_key.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ["profiles", "no_age", "underage", "no_key", "kept"]],
        F.count_if(F.col("kept") > 0).alias("upserted"),
    )
    stages = ["profiles", "no_age", "underage", "no_key", "kept", "superseded", "upserted"]
    both = both.withColumn("superseded", F.col("kept") - F.col("upserted"))
    return both.select(
        F.inline(
            F.array(*[F.struct(F.lit(s).alias("stage"), F.col(s).cast("long").alias("n")) for s in stages])
        )
    )


def domain_migrations(spark: SparkSession, base: str) -> DataFrame:
    """Moves between e-mail providers: (old_domain, new_domain) transitions between
    consecutive sightings of the same valid profile id, with their count and people.

    Domains are compared lower-cased and trimmed; sightings without a domain are skipped,
    so a move is counted between the surrounding known domains. Sightings are ordered by
    (timestamp, partition, offset, position).
    """
    ex = _profiles(spark, base, ["login.uuid", "email"])
    rows = ex.select(
        canonical_uuid(F.col("p.login.uuid")).alias("profile_id"),
        "timestamp", "partition", "offset", "position",
        F.lower(F.trim(email_domain(F.col("p.email")))).alias("domain"),
    ).where(F.col("profile_id").isNotNull() & F.col("domain").isNotNull())
    v = number_versions(rows, "profile_id", ["domain"])
    moves = v.where(F.col("_prev").isNotNull() & (F.col("_prev.domain") != F.col("domain")))
    return moves.groupBy(F.col("_prev.domain").alias("old_domain"), F.col("domain").alias("new_domain")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("profile_id").alias("n_ids")
    )
