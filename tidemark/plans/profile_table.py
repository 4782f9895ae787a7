"""The keyed profile table: candidate rows from the topic, upsert, history and audits.

Candidate rows are adult profiles (rounded age above 13) with a valid key, lower-cased into
`profile_id`, with e-mail, phone and address replaced by their SHA-256 digests. The latest
candidate per key by (timestamp, partition, offset, position) replaces the stored row whole.
"""

from __future__ import annotations

import datetime as _dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions import canonical_uuid
from tidemark.operators import reports
from tidemark.operators.profiles import profile_candidates
from tidemark.operators.upsert import ORDER, latest_per_key, merge_over_store
from tidemark.operators.versions import number_versions
from tidemark.plans import DEFAULT_AS_OF
from tidemark.session import new_work_dir
from tidemark.sources.tables import read_analytics_docs, read_profile_store, read_rows, read_topic, table_path
from tidemark.sources.topic_sink import envelope_messages, publish

TOPIC = "profile_messages"
STORE = "profile_store"
COLS = schemas.PROFILE_COLUMNS


def store(spark: SparkSession, base: str) -> DataFrame:
    """The stored keyed profile table with its 15 columns in declared order."""
    return read_profile_store(spark, table_path(base, STORE)).select(*COLS)


def candidates(
    spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, until: str | _dt.datetime | None = None
) -> DataFrame:
    """Eligible keyed rows of the landed topic, optionally only records created by `until`."""
    recs = read_topic(spark, table_path(base, TOPIC))
    if until is not None:
        recs = recs.where(F.col("timestamp") <= F.lit(until).cast("timestamp"))
    return profile_candidates(recs, as_of)


def latest_profile_per_key(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One current row per valid profile id, resolved from the topic alone.

    Replayed copies of a record are identical, so they cannot change the winner and need
    no deduplication.
    """
    return latest_per_key(candidates(spark, base, as_of), "profile_id", COLS).select(*COLS)


def merged_profile_table(
    spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, until=None
) -> DataFrame:
    """The stored table with every key's latest eligible topic row applied (batch form)."""
    return merge_over_store(store(spark, base), candidates(spark, base, as_of, until), "profile_id", COLS)


def profile_table_as_of(
    spark: SparkSession, base: str, at: str = "2026-03-08T00:00:00Z", as_of=DEFAULT_AS_OF
) -> DataFrame:
    """The keyed table as it stood at instant `at`: only records created by then apply."""
    at_ts = _dt.datetime.fromisoformat(at.replace("Z", "+00:00"))
    return merged_profile_table(spark, base, as_of, until=at_ts)


def current_profile_country_counts(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """People (current rows, not messages) per country, ranked by count then country."""
    return reports.ranked_counts(merged_profile_table(spark, base, as_of), "country")


def store_vs_stream_diff(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """What the upsert would do to each stored or streamed id: new, untouched, same, changed.

    Both sides hold one row per id, so the full outer join on the key has no hot key.
    """
    s = store(spark, base).withColumn("_in", F.lit(True))
    t = latest_profile_per_key(spark, base, as_of).withColumn("_in", F.lit(True))
    others = sorted(c for c in COLS if c != "profile_id")
    j = s.alias("s").join(t.alias("t"), "profile_id", "full_outer")
    diffs = F.array_compact(
        F.array(*[F.when(~F.col(f"s.{c}").eqNullSafe(F.col(f"t.{c}")), F.lit(c)) for c in others])
    )
    status = (
        F.when(F.col("s._in").isNull(), "new")
        .when(F.col("t._in").isNull(), "untouched")
        .when(F.size(diffs) == 0, "same")
        .otherwise("changed")
    )
    return j.select(
        "profile_id", status.alias("status"),
        F.when(status == "changed", diffs).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    )


def store_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Whom the profile table and the analytics collection each lack, and where their values disagree.

    Only documents that belong in the profile table count: adults with a valid id. The latest insert of an
    id speaks for it. Both sides are brought to one row per id before they are joined.
    """
    values = ["country", "full_name", "gender", "registered_at", "username"]
    docs = read_analytics_docs(spark, table_path(base, "analytics_docs")).withColumn("profile_id", canonical_uuid(F.col("profile_id")))
    docs = docs.where(F.col("profile_id").isNotNull() & (F.col("age") > 13) & ~F.isnan("age")).groupBy("profile_id").agg(
        F.max_by(F.struct(*values), "_id").alias("doc"), F.count(F.lit(1)).alias("documents")
    )
    both = store(spark, base).select("profile_id", F.struct(*values).alias("row")).join(docs, "profile_id", "full_outer")
    differ = F.array_compact(F.array(*[F.when(~F.col(f"row.{c}").eqNullSafe(F.col(f"doc.{c}")), F.lit(c)) for c in values]))
    status = (
        F.when(F.col("doc").isNull(), "store_only").when(F.col("row").isNull(), "analytics_only")
        .when(F.size(differ) == 0, "equal").otherwise("different")
    )
    return both.select(
        "profile_id", status.alias("status"),
        F.when(status == "different", differ).otherwise(F.array().cast("array<string>")).alias("different_columns"),
        F.coalesce("documents", F.lit(0)).cast("long").alias("documents"),
    )


HISTORY_VALUES = ["country", "email", "phone", "full_address", "username", "age", "gender", "full_name"]


def versions(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every version of every valid adult profile, numbered in (timestamp, partition, offset,
    position) order, with validity intervals and the previous version's values."""
    cand = profile_candidates(read_topic(spark, table_path(base, TOPIC)), as_of, once=True)
    return number_versions(cand.select("profile_id", *ORDER, *HISTORY_VALUES), "profile_id", HISTORY_VALUES)


def profile_change_history(
    spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, out: str | None = None
) -> DataFrame:
    """Slowly changing history of the keyed table, written to `out` and read back."""
    out = out or new_work_dir(spark, "profile_history")
    hist = versions(spark, base, as_of).select(
        "profile_id", "version", "valid_from", "valid_to", "is_current",
        "country", "email", "phone", "full_address", "username", "age",
    )
    hist.write.parquet(out)
    return spark.read.parquet(out)


CHANGE_COLUMNS = ["country", "email", "phone", "full_address", "username", "gender", "full_name"]


def profile_field_changes(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per field that differs from the previous version of the same profile."""
    v = versions(spark, base, as_of).where(F.col("version") >= 2)
    changes = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col("_prev")[c].cast("string").alias("old_value"),
                F.col(c).cast("string").alias("new_value"),
            )
            for c in CHANGE_COLUMNS
        ]
    )
    diff = F.filter(changes, lambda x: ~x["old_value"].eqNullSafe(x["new_value"]))
    return v.select(
        "profile_id", "version", F.col("valid_from").alias("changed_at"), F.inline(diff)
    ).select("profile_id", "version", "column_name", "old_value", "new_value", "changed_at")


def ensure_profile_table(
    spark: SparkSession, base: str, namespace: str | None = None, table: str = "profile_table",
    location: str | None = None,
) -> DataFrame:
    """Create the namespace and typed keyed table when absent, twice in a row, over the
    stored table; both calls leave every existing row untouched.

    By default the table is registered over the stored profile table in place (nothing is
    copied or written), in a namespace named after that location so that calls for other
    folders do not meet it.
    """
    from tidemark.sources.catalog import ensure_table

    location = location or table_path(base, STORE)
    if namespace is None:
        namespace = "profiles_" + hashlib.sha1(location.encode("utf-8")).hexdigest()[:10]
    for _ in range(2):
        ensure_table(spark, namespace, table, schemas.PROFILE_TABLE_SCHEMA, location)
    return spark.table(f"{namespace}.{table}").select(*COLS)


def publish_profiles(
    spark: SparkSession, base: str, target: str | None = None, fmt: str = "parquet", options: dict[str, str] | None = None
) -> DataFrame:
    """Publish every stored profile as one keyless JSON envelope message.

    By default the messages go to `target`, a fresh folder in the work area; `fmt` and `options` name another format, or a
    topic (see `sources.topic_sink.publish`). Returns what was sent, with each row's profile_id so
    that messages can be matched to their source rows.
    """
    messages = envelope_messages(store(spark, base), COLS, keep=["profile_id"])
    if target is None and not options:
        target = new_work_dir(spark, "published")
    publish(messages if target else messages.select("key", "value"), target, fmt, options)
    return read_rows(spark, target, messages.schema, fmt) if target else messages
