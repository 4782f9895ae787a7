"""Keeping less about people: erasure, an archive without secrets, and a release for outsiders."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions import email_domain
from tidemark.operators import messages as M
from tidemark.operators.profiles import PROFILE_LEAVES
from tidemark.plans import DEFAULT_AS_OF
from tidemark.plans.profile_table import merged_profile_table, store
from tidemark.session import new_work_dir, work_root
from tidemark.sources.tables import read_analytics_docs, read_topic, table_path

TOPICS = ("profile_messages", "profile_messages_later")
WITHDRAWN_DOMAIN = "nest.invalid"
# Position that stands for a record's key.
KEY = -1


def usable_id(text: Column) -> Column:
    """The 32 hex digits of an id in lower case, whatever its hyphens; null for other texts."""
    digits = F.lower(F.replace(text, F.lit("-"), F.lit("")))
    return F.when(digits.rlike(r"^[0-9a-f]{32}\z"), digits)


def without_positions(value: Column, positions: Column) -> Column:
    """The payload without some of its profiles. The others keep their values, digits included, and so does the rest
    of the envelope. Of members that an envelope names twice, the last stays."""
    marked = M.mark_kinds(M.decode_payload(value))
    kept = F.filter(F.from_json(marked, "results array<string>")["results"], lambda _, i: ~F.array_contains(positions, i))
    profiles = F.concat(F.lit("["), F.array_join(kept, ",", "null"), F.lit("]"))
    members = F.map_concat(F.map_filter(F.from_json(marked, "map<string,string>"), lambda name, _: name != "results"), F.create_map(F.lit("results"), profiles))
    # A member that is a text has lost its quotes, but not its mark.
    quoted = lambda x: F.when(x.rlike(r"[\x01\x02]\z"), F.regexp_extract(F.to_json(F.array(x)), r"(?s)^\[(.*)\]\z", 1)).otherwise(F.coalesce(x, F.lit("null")))
    name = lambda x: F.regexp_extract(F.to_json(F.array(x)), r"(?s)^\[(.*)\]\z", 1)
    written = F.transform(F.map_entries(members), lambda e: F.concat(name(e["key"]), F.lit(":"), quoted(e["value"])))
    return F.encode(M.unmark_kinds(F.concat(F.lit("{"), F.array_join(written, ","), F.lit("}"))), "UTF-8")


def erase_people(spark: SparkSession, base: str, domain: str = WITHDRAWN_DOMAIN, out: str | None = None) -> DataFrame:
    """Erase everyone known under an e-mail domain from the topic, the profile table and the analytics collection.

    A person is an id that any profile or document shows with the domain; everything under that id goes. So do
    profiles and documents with the domain but no usable id, reported under an empty profile_id. The cleaned
    tables are written to `out` under their own names. Returns what went, one row per person.
    """
    work_root(spark)
    out = out or new_work_dir(spark, "erased")
    topics = {name: read_topic(spark, table_path(base, name)) for name in TOPICS}
    docs = read_analytics_docs(spark, table_path(base, "analytics_docs"))
    stored = store(spark, base)
    shown = lambda c: F.coalesce(F.lower(F.trim(c)) == domain.strip().lower(), F.lit(False))

    records = reduce(DataFrame.unionByName, topics.values())
    results = M.parse_envelope(M.decode_payload(F.col("value")), ["login.uuid", "email"])["results"]
    found = F.transform(
        F.coalesce(results, F.array()),
        lambda p, i: F.struct(i.alias("position"), usable_id(p["login"]["uuid"]).alias("id"), shown(email_domain(p["email"])).alias("shown")),
    )
    key = F.struct(F.lit(KEY).alias("position"), usable_id(M.decode_payload(F.col("key"))).alias("id"), F.lit(False).alias("shown"))
    # Narrow rows: the payloads are parsed once here, and read again only to be cleaned.
    seen = M.unique(records.select("partition", "offset", F.concat(F.array(key), found).alias("found"))).select(
        "partition", "offset", F.inline("found")
    ).checkpoint()
    listed = docs.withColumns({"id": usable_id(F.col("profile_id")), "shown": shown(F.col("domain_name"))})
    people = (
        seen.where("shown").select("id").union(listed.where("shown").select("id"))
        .where("id is not null").distinct().withColumn("known", F.lit(True)).checkpoint()
    )
    goes = F.col("known").isNotNull() | F.col("shown")
    gone = seen.join(people, "id", "left").where(goes).checkpoint()

    positions = gone.groupBy("partition", "offset").agg(F.collect_set("position").alias("gone"))
    for name, topic in topics.items():
        cleaned = topic.join(positions, ["partition", "offset"], "left").withColumns({
            "key": F.when(F.array_contains("gone", KEY), None).otherwise(F.col("key")),
            "value": F.when(F.array_max("gone") > KEY, without_positions(F.col("value"), F.col("gone"))).otherwise(F.col("value")),
        })
        cleaned.select(schemas.TOPIC_SCHEMA.names).write.parquet(table_path(out, name))
    marked = listed.join(people, "id", "left")
    marked.where(~goes).select(docs.columns).write.parquet(table_path(out, "analytics_docs"))
    known = stored.withColumn("id", usable_id(F.col("profile_id"))).join(people, "id", "left")
    known.where("known is null").select(stored.columns).write.parquet(table_path(out, "profile_store"))

    counted = [
        gone.where(F.col("position") > KEY).select("id", F.lit("topic_profiles").alias("what")),
        known.where("known").select("id", F.lit("stored_rows").alias("what")),
        marked.where(goes).select("id", F.lit("documents").alias("what")),
    ]
    written = F.regexp_replace("id", "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")
    return reduce(DataFrame.union, counted).groupBy(F.coalesce(written, F.lit("")).alias("profile_id")).agg(
        *[F.count_if(F.col("what") == c).alias(c) for c in ("topic_profiles", "stored_rows", "documents")]
    )


def minimised_topic(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Archive the topic with only those profile fields that the profile and analytics jobs read.

    One row per record, with its number of profiles. Passwords, exact addresses, pictures and unknown keys
    are gone, and both jobs give the same results from the archive as from the topic.
    """
    out = out or new_work_dir(spark, "minimised_topic")
    results = M.parse_envelope(M.decode_payload(F.col("value")), PROFILE_LEAVES)["results"]
    parsed = read_topic(spark, table_path(base, "profile_messages")).withColumn("results", results)
    profiles = F.coalesce(F.size("results"), F.lit(0))
    value = F.when(profiles > 0, F.encode(F.to_json(F.struct("results")), "UTF-8"))
    kept = parsed.select("key", value.alias("value"), *schemas.TOPIC_SCHEMA.names[2:], profiles.cast("int").alias("profiles"))
    M.unique(kept, ["topic", "partition", "offset"]).write.parquet(out)
    return spark.read.parquet(out)


def anonymous_release(spark: SparkSession, base: str, k: int = 5, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Count people by place, gender and age band, so that every published row stands for at least `k`.

    People in groups that are too small are counted again with less of their place: without the city, then
    without the state, then without the country. Those still in too small a group are left out.
    """
    work_root(spark)
    out = out or new_work_dir(spark, "anonymous_release")
    place, rest = ["country", "state", "city"], ["gender", "age_band"]
    people = merged_profile_table(spark, base, as_of).withColumn("age_band", (F.floor(F.col("age") / 10) * 10).cast("int"))
    left = people.groupBy(*place, *rest).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    levels = []
    for level in range(1, 5):
        shown = place[: 4 - level]
        groups = left.groupBy(*shown, *rest).agg(F.sum("n").alias("n"))
        hidden = [F.lit(None).cast("string").alias(c) for c in place[4 - level :]]
        levels.append(groups.where(F.col("n") >= k).select(F.lit(level).alias("place_level"), *shown, *hidden, *rest, "n"))
        left = groups.where(F.col("n") < k)
    reduce(DataFrame.union, levels).write.parquet(out)
    return spark.read.parquet(out)
