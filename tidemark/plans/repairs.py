"""Repairing what earlier jobs left: quarantined messages, and the untyped analytics collection."""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions.dates import iso_instant, utc_day
from tidemark.operators import messages as M
from tidemark.operators.mending import mend
from tidemark.operators.profiles import age_filter, analytics_columns, key_not_null_filter, keyed_profile_columns
from tidemark.operators.upsert import ORDER
from tidemark.plans import DEFAULT_AS_OF
from tidemark.plans.profile_table import TOPIC
from tidemark.plans.streams import profile_table_ingest, quarantine_bad_messages
from tidemark.session import kept, new_work_dir
from tidemark.sources import catalog
from tidemark.sources.tables import read_analytics_docs, read_topic, table_path
from tidemark.streaming import profile_keeper


def mended(records: DataFrame) -> DataFrame:
    """(timestamp, partition, offset, position, p) of the profiles in those records that plainly yield none."""
    bad = M.unique(records.where(M.profile_count(F.col("value")) == 0).select(*ORDER[:3], "value"))
    found = bad.select(*ORDER[:3], F.inline(mend(F.col("value"))))
    fields = schemas.envelope_schema()["results"].dataType.elementType
    return found.select(*ORDER, F.from_json("text", fields, M.STRICT_JSON).alias("p"))


def mend_quarantined_messages(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, folder: str | None = None) -> DataFrame:
    """Mend messages that the jobs set aside, and send the profiles they hold to both stores.

    In `folder`, `analytics` gets the gained rows, `profiles` is the table of `profile_table_ingest`, in which they never replace
    a newer row, and `quarantine` lists what can't be mended. Returns the gained analytics rows with their places.
    """
    folder = folder or new_work_dir(spark, "mended_messages")
    set_aside = quarantine_bad_messages(spark, base, as_of)
    profile_table_ingest(spark, base, as_of, f"{folder}/profiles")
    found = kept(mended(read_topic(spark, table_path(base, TOPIC))))
    gained = found.select("partition", "offset", "position", *analytics_columns(as_of))
    gained.select(*schemas.ANALYTICS_COLUMNS).write.mode("append").parquet(f"{folder}/analytics")
    profile_keeper.put(key_not_null_filter(age_filter(found.select(*ORDER, *keyed_profile_columns(as_of)))), f"{folder}/profiles")
    profile_keeper.compact(spark, f"{folder}/profiles")
    set_aside.join(found, ["partition", "offset"], "left_anti").write.mode("append").parquet(f"{folder}/quarantine")
    return gained


def typed_documents(docs: DataFrame) -> DataFrame:
    """Documents of the analytics collection with an integer age, instants instead of texts, and the day of their insert.

    A text that can't be read gives null; `registered_text` keeps what was stored.
    """
    seconds = F.when(F.col("_id").rlike("^[0-9a-fA-F]{8}"), F.conv(F.substring("_id", 1, 8), 16, 10).cast("long"))
    age = F.when(F.col("age") == F.floor("age"), F.col("age").try_cast("int"))
    return docs.select(
        "_id", "profile_id", "full_name", "domain_name", "gender", "country", "username", age.alias("age"),
        iso_instant(F.col("registered_at")).alias("registered_at"), F.col("registered_at").alias("registered_text"),
        F.timestamp_seconds(seconds).alias("inserted_at"), utc_day(F.timestamp_seconds(seconds)).alias("day"),
    )


def contents(docs: DataFrame, registered: str) -> tuple:
    """Number of documents and a sum over digests of what is taken over unchanged, whatever the order of the rows."""
    columns = ["_id", "profile_id", "full_name", "domain_name", "gender", "country", "username", registered]
    # A null is told apart from a text, which xxhash64 skips.
    digest = F.xxhash64(*columns, reduce(lambda a, c: a * 2 + F.col(c).isNull().cast("int"), columns, F.lit(0)))
    return tuple(docs.agg(F.count(F.lit(1)), F.sum(digest.cast("decimal(20,0)"))).first())


def collection_migration(
    spark: SparkSession, base: str, docs: DataFrame | None = None, folder: str | None = None
) -> DataFrame:
    """Move the analytics collection into a typed table partitioned by insert day, and check that nothing is lost.

    `docs` come from any store (see `sources.tables.read_analytics_docs`), by default the exported one. A migration that is
    broken off can be repeated: the table's days only ever refer to files that were written in full.
    """
    folder = folder or new_work_dir(spark, "analytics_table")
    docs = read_analytics_docs(spark, table_path(base, "analytics_docs")) if docs is None else docs
    name = f"analytics_{hashlib.sha1(folder.encode()).hexdigest()[:10]}.documents"
    catalog.put_partitions(typed_documents(docs), name, "day", folder)
    table = spark.table(name)
    if contents(table, "registered_text") != contents(docs, "registered_at"):
        raise RuntimeError(f"the documents in {name} differ from those of the collection")
    return table
