"""Finding the people behind profiles: lost updates, one record for each person, and a topic keyed by person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import canonical_uuid, sha256_hex
from tidemark.operators import messages as M
from tidemark.operators.profiles import PROFILE_LEAVES, age_filter, profile_columns
from tidemark.operators.upsert import ORDER
from tidemark.plans import DEFAULT_AS_OF
from tidemark.plans import profile_table as PT
from tidemark.plans.identity import identity_clusters
from tidemark.plans.streams import profile_table_ingest
from tidemark.session import kept, new_work_dir
from tidemark.sources.tables import read_rows, read_topic, table_path
from tidemark.sources.topic_sink import publish
from tidemark.streaming import profile_keeper

CONTACT = ["email", "birth_date"]


def _birth_date(text: Column) -> Column:
    return F.substring(text, 1, 10)


def find_owners(lost: DataFrame, known: DataFrame) -> DataFrame:
    """Find the ids that profiles without a valid one belong to.

    Both tables have the profile columns. Adds `found_by` and replaces `profile_id`: by `id` if the given one only has its
    hyphens in wrong places, by `contact` if exactly one known id has the same e-mail digest and birth date. If `several`
    have, or `nobody`, the id is null.
    """
    digits = F.lower(F.replace("profile_id", F.lit("-"), F.lit("")))
    mended = F.when(digits.rlike(r"^[0-9a-f]{32}\z"), F.regexp_replace(digits, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"))
    owners = known.groupBy("email", _birth_date(F.col("birthday")).alias("birth_date")).agg(
        F.min("profile_id").alias("owner"), (F.min("profile_id") != F.max("profile_id")).alias("many")
    )
    joined = lost.withColumns({"birth_date": _birth_date(F.col("birthday")), "mended": mended}).join(owners, CONTACT, "left")
    found_by = F.when(F.col("mended").isNotNull(), "id").when(F.col("many"), "several").when(F.col("owner").isNotNull(), "contact").otherwise("nobody")
    return joined.withColumn("found_by", found_by).withColumn(
        "profile_id", F.when(F.col("found_by") == "id", F.col("mended")).when(F.col("found_by") == "contact", F.col("owner"))
    ).drop("mended", "owner", "many", "birth_date")


def keyless_profile_recovery(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, folder: str | None = None) -> DataFrame:
    """Find whom adult profiles without a valid id belong to, and bring their updates into the profile table.

    The table is the one that `profile_table_ingest` keeps in `folder`; it takes in the topic first. A recovered
    update never replaces a newer row. Returns every lost profile's place on the topic and what was found.
    """
    folder = folder or new_work_dir(spark, "recovered_profiles")
    profile_table_ingest(spark, base, as_of, folder)
    found = M.explode_profiles(read_topic(spark, table_path(base, PT.TOPIC)), PROFILE_LEAVES, once=True)
    lost = age_filter(found.where(canonical_uuid(M.leaf("login.uuid")).isNull()).select(*ORDER, *profile_columns(as_of)))
    known = [rows.select("profile_id", "email", "birthday") for rows in (PT.store(spark, base), PT.candidates(spark, base, as_of))]
    owned = kept(find_owners(lost, known[0].union(known[1])))
    profile_keeper.put(owned.where("profile_id is not null"), folder)
    profile_keeper.compact(spark, folder)
    return owned.select("partition", "offset", "position", "found_by", "profile_id")


# Values that are taken one by one, each from the newest version that has it.
SINGLE = ["title", "gender", "birthday", "full_name", "username", "email", "phone", "registered_at", "nationality"]
# Parts of an address, which are only right together.
ADDRESS = ["city", "state", "country", "full_address"]


def best_known(versions: DataFrame, people: DataFrame, order: list[str]) -> DataFrame:
    """Merge all versions of each person into one record that a missing value in the newest version doesn't harm.

    versions: profile_id, the profile columns, and `order`, greatest for the newest version. people:
    (profile_id, person_id). Versions are merged by id before they meet their person, so that a frequent
    profile is reduced where its rows are read.
    """
    usable = lambda c: F.col(c).isNotNull() & (F.col(c) != "")
    place = [F.col(c) for c in order]
    newest = {c: F.when(usable(c), F.struct(*place, F.col(c).alias("value"))) for c in SINGLE}
    newest["address"] = F.struct(usable("country").alias("usable"), *place, F.struct(*ADDRESS).alias("value"))
    by_id = versions.groupBy("profile_id").agg(*[F.max(c).alias(name) for name, c in newest.items()])
    by_person = people.join(by_id, "profile_id").groupBy("person_id").agg(
        F.array_sort(F.collect_list("profile_id")).alias("profile_ids"), *[F.max(name).alias(name) for name in newest]
    )
    values = {c: F.col(f"{c}.value").alias(c) for c in SINGLE} | {c: F.col(f"address.value.{c}").alias(c) for c in ADDRESS}
    return by_person.select("person_id", "profile_ids", *[values[c] for c in PT.COLS if c in values])


def one_record_per_person(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """One best-known record for each cluster of ids that share an e-mail address or phone number, written to `out`.

    Updates from the topic are newer than stored rows; of those, the one with the smallest id counts as the newest.
    """
    out = out or new_work_dir(spark, "persons")
    people = identity_clusters(spark, base, as_of).select("profile_id", F.col("cluster_id").alias("person_id"))
    # Ids in reverse order: each of their characters is swapped for its counterpart from the other end.
    characters = "-0123456789abcdef"
    stored = PT.store(spark, base).withColumn("stored", F.translate("profile_id", characters, characters[::-1]))
    versions = PT.candidates(spark, base, as_of).unionByName(stored, allowMissingColumns=True)
    best_known(versions, people, [*ORDER, "stored"]).write.parquet(out)
    return spark.read.parquet(out)


def person_messages(records: DataFrame, partitions: int = 16) -> DataFrame:
    """One message for each profile with a valid id, keyed by that id, with its place on a new topic.

    The message holds the profile as sent, members unknown to the schema included. All of a person's messages share a
    partition, where their offsets rise in the order of (timestamp, partition, offset, position). Offsets have gaps, as
    on a compacted topic: so a partition is sorted by many tasks, even if one person fills it.
    """
    text = M.decode_payload(F.col("value"))
    parsed = records.select(
        "timestamp", F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
        M.parse_envelope(text, ["login.uuid"])["results"].alias("p"),
        F.from_json(M.mark_kinds(text), "results array<string>")["results"].alias("sent"),
    )
    profiles = M.unique(parsed.where("p is not null"), ["source_partition", "source_offset"]).select(
        "timestamp", "source_partition", "source_offset", F.posexplode(F.arrays_zip("p", "sent")).alias("position", "x")
    )
    key = canonical_uuid(F.col("x.p.login.uuid"))
    keyed = profiles.where(key.isNotNull()).select(
        "source_partition", "source_offset", F.col("position").cast("int").alias("position"), F.encode(key, "UTF-8").alias("key"),
        F.encode(F.concat(F.lit('{"results":['), M.unmark_kinds(F.col("x.sent")), F.lit("]}")), "UTF-8").alias("value"),
        F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int").alias("partition"), "timestamp",
    )
    placed = keyed.orderBy("partition", "timestamp", "source_partition", "source_offset", "position")
    return placed.withColumn("offset", F.monotonically_increasing_id()).select(*keyed.columns[:6], "offset", "timestamp")


def person_keyed_topic(
    spark: SparkSession, base: str, records: DataFrame | None = None, target: str | None = None, fmt: str = "parquet", options: dict[str, str] | None = None
) -> DataFrame:
    """Publish the topic anew with one message for each profile, keyed by person, and read it back.

    `records` come from any topic (see `sources.tables.read_topic`), by default the landed one. `target`, `fmt` and
    `options` name the files to write. A broker assigns places of its own: send it `person_messages` with `publish`.
    """
    target = target or new_work_dir(spark, "person_keyed_topic")
    messages = person_messages(read_topic(spark, table_path(base, PT.TOPIC)) if records is None else records)
    publish(messages, target, fmt, options)
    return read_rows(spark, target, messages.schema, fmt, options)
