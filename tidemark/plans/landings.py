"""What a new landing of the topic changes: drift of the feed, and a daily report kept right."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions import canonical_uuid
from tidemark.functions.dates import utc_day
from tidemark.operators.messages import explode_profiles, flat_profiles, leaf
from tidemark.session import kept, new_work_dir
from tidemark.sources import catalog
from tidemark.sources.tables import read_topic, table_path

TOPIC, LATER = "profile_messages", "profile_messages_later"
# What a value's form doesn't tell: which letters and digits it holds, and how many.
LETTERS_AND_DIGITS = r"[\p{L}\p{N}]+"


def field_drift(old: DataFrame, new: DataFrame, fields: list[str]) -> DataFrame:
    """How far the values of each field, and their forms, are spread differently over two tables.

    Returns (field, null_old, null_new, value_drift, form_drift). A drift is half the sum of the differences between
    a value's shares, from 0 (alike) to 1 (nothing in common); null counts as a value. Forms are values with each run
    of letters and digits shortened to an `x`. Without rows in a table, its null share and both drifts are null.
    """
    pairs = F.inline(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).cast("string").alias("value")) for c in fields]))
    rows = old.select(F.lit(1).alias("old"), pairs).unionByName(new.select(F.lit(0).alias("old"), pairs))
    counts = kept(rows.groupBy("field", "value").agg(F.sum("old").alias("old"), F.sum(1 - F.col("old")).alias("new")))
    totals = counts.where(F.col("field") == fields[0]).agg(F.sum("old").alias("old"), F.sum("new").alias("new")).first()
    share = {side: F.col(side) / F.lit(totals[side] or None).cast("double") for side in ("old", "new")}
    half_gap = F.abs(share["old"] - share["new"]) / 2
    forms = counts.groupBy("field", F.regexp_replace("value", LETTERS_AND_DIGITS, "x").alias("form")).agg(
        F.sum("old").alias("old"), F.sum("new").alias("new"), F.sum(half_gap).alias("value_gap")
    )
    nulls = {side: F.coalesce(F.sum(F.when(F.col("form").isNull(), share[side])), 0 * F.sum(share[side])) for side in share}
    drift = forms.groupBy("field").agg(
        nulls["old"].alias("null_old"), nulls["new"].alias("null_new"), F.sum("value_gap").alias("value_drift"), F.sum(half_gap).alias("form_drift")
    )
    return old.sparkSession.createDataFrame([(c,) for c in fields], "field string").join(drift, "field", "left")


def landing_drift(spark: SparkSession, base: str) -> DataFrame:
    """Compare the second landing with the first, field by field, to notice a changed feed before it reaches the stores."""
    old, new = (flat_profiles(read_topic(spark, table_path(base, name))) for name in (TOPIC, LATER))
    return field_drift(old, new, list(schemas.LEAF_COLUMNS))


def _people(records: DataFrame) -> DataFrame:
    """(day, country, id) of every profile with a valid id."""
    found = explode_profiles(records, ["login.uuid", "location.country"], once=True)
    rows = found.select(utc_day(F.col("timestamp")).alias("day"), leaf("location.country").alias("country"), canonical_uuid(leaf("login.uuid")).alias("id"))
    return rows.where("id is not null")


def _put_days(people: DataFrame, folder: str, refreshed: bool) -> None:
    report = people.groupBy("country", "day").agg(F.count(F.lit(1)).alias("profiles"), F.count_distinct("id").alias("people"))
    rows = report.select("country", "profiles", "people", F.lit(refreshed).alias("refreshed"), "day")
    catalog.put_partitions(rows, daily_report_name(folder), "day", folder)


def daily_report_name(folder: str) -> str:
    """Name of the daily report that is kept in a folder."""
    return f"reports_{hashlib.sha1(folder.encode()).hexdigest()[:10]}.people_per_day"


def make_daily_report(topic: DataFrame, folder: str) -> None:
    """Store profiles and people per UTC day and country as a table partitioned by day."""
    _put_days(_people(topic), folder, refreshed=False)


def refresh_daily_report(topic: DataFrame, landed: DataFrame, folder: str) -> None:
    """Bring a stored report up to date with newly landed records, rewriting only the days that they touch.

    These days are counted anew from the whole `topic`, since a person may be in old and new records of a day. Records
    that are in both tables count once, so a refresh can be repeated.
    """
    days = [r.day for r in _people(landed).select("day").distinct().collect()]  # one row a day
    touched = topic.unionByName(landed).where(utc_day(F.col("timestamp")).isin(days))
    _put_days(_people(touched), folder, refreshed=True)


def daily_report_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Report people per day and country from the first landing, then refresh the report with the second."""
    folder = new_work_dir(spark, "people_per_day")
    topic, landed = (read_topic(spark, table_path(base, name)) for name in (TOPIC, LATER))
    make_daily_report(topic, folder)
    refresh_daily_report(topic, landed, folder)
    return spark.table(daily_report_name(folder)).select("day", "country", "profiles", "people", "refreshed")
