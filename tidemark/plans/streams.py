"""Streaming jobs run end to end over the landed topic, returning their final tables.

Each function starts its queries with a bounded trigger (process everything present, then
stop), in fresh checkpoint and output folders under the shared work area, waits for them,
and reads back what the sinks wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.plans import DEFAULT_AS_OF
from tidemark.plans import offsets as O
from tidemark.plans import profile_table as PT
from tidemark.session import new_work_dir
from tidemark.sources.tables import table_path
from tidemark.streaming import jobs, profile_keeper, stateful
from tidemark.streaming.source import await_all, topic_stream

TOPIC = "profile_messages"
LATER = "profile_messages_later"

# Files per micro-batch: a backlog is worked off in bounded batches rather than one.
MAX_FILES_PER_TRIGGER = 1000


def _topic(spark: SparkSession, base: str) -> DataFrame:
    return topic_stream(spark, table_path(base, TOPIC), max_files_per_trigger=MAX_FILES_PER_TRIGGER)


def analytics_ingest(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Stream every profile from the earliest record into the append-only analytics table."""
    work = new_work_dir(spark, "analytics_ingest")
    q = jobs.analytics_ingest(_topic(spark, base), f"{work}/table", f"{work}/checkpoint", as_of)
    await_all([q])
    return spark.read.schema(schemas.ANALYTICS_SCHEMA).parquet(f"{work}/table")


def quarantine_bad_messages(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Set aside records that yield no profile, with the reason, while usable records flow
    on into the analytics table; returns the quarantine table."""
    work = new_work_dir(spark, "quarantine")
    q = jobs.ingest_with_quarantine(
        _topic(spark, base), f"{work}/analytics", f"{work}/quarantine", f"{work}/checkpoint", as_of
    )
    await_all([q])
    schema = "partition int, offset long, timestamp timestamp, reason string, text string, batch_id long"
    cols = ["partition", "offset", "timestamp", "reason", "text"]
    return spark.read.schema(schema).parquet(f"{work}/quarantine").select(*cols)


def profile_table_ingest(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, folder: str | None = None) -> DataFrame:
    """Stream the topic into the keyed profile table over the stored table.

    The table is created from the stored rows when absent. Called again with the same `folder`, the job
    takes in only what is new on the topic. The table stands in the catalog (see `streaming.profile_keeper`).
    """
    folder = folder or new_work_dir(spark, "profile_table_ingest")
    _take_in(spark, base, [TOPIC], folder, as_of)
    return profile_keeper.profiles(spark, folder).select(*schemas.PROFILE_COLUMNS)


def _take_in(spark: SparkSession, base: str, topics: list[str], folder: str, as_of) -> profile_keeper.Change:
    """One run of the profile job over some landings of the topic, and a compaction."""
    profile_keeper.create(PT.store(spark, base), folder)
    # A pattern, so that landings can be added between runs that share a checkpoint.
    landed = topic_stream(spark, table_path(base, f"{{{','.join(topics)}}}"), max_files_per_trigger=MAX_FILES_PER_TRIGGER)
    await_all([profile_keeper.take_in(landed, folder, as_of)])
    return profile_keeper.compact(spark, folder)


def continuous_profile_job(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Run the profile job three times: on the topic, with its second landing added, and with nothing new.

    The runs share a checkpoint and a table. Returns what each took in and did to the table.
    """
    folder = new_work_dir(spark, "continuous_profiles")
    runs = [[TOPIC], [TOPIC, LATER], [TOPIC, LATER]]
    rows = [(n, *_take_in(spark, base, topics, folder, as_of)) for n, topics in enumerate(runs, 1)]
    return spark.createDataFrame(rows, "run int, records long, kept long, inserted long, replaced long, table_rows long")


def profile_table_compaction(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Fold the upsert log into the stored profile table, landing by landing; the table afterwards.

    Each row carries the place on the topic that it came from, null for rows of the stored table.
    """
    folder = new_work_dir(spark, "compacted_profiles")
    for topics in ([TOPIC], [TOPIC, LATER]):
        _take_in(spark, base, topics, folder, as_of)
    return profile_keeper.profiles(spark, folder).withColumnRenamed("timestamp", "record_time")


def console_profile_preview(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Print each micro-batch of pseudonymised adult profiles; return every printed row."""
    work = new_work_dir(spark, "console_preview")
    q = jobs.console_preview(_topic(spark, base), f"{work}/capture", f"{work}/checkpoint", as_of)
    await_all([q])
    schema = ", ".join(
        f"{c} {'int' if c == 'age' else 'string'}" for c in schemas.PROFILE_COLUMNS
    )
    return spark.read.schema(schema).parquet(f"{work}/capture").select(*schemas.PROFILE_COLUMNS)


def json_batch_export(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Export each micro-batch as JSON lines under its batch id; return the lines read back."""
    work = new_work_dir(spark, "json_export")
    q = jobs.json_batch_export(_topic(spark, base), f"{work}/export", f"{work}/checkpoint", as_of)
    await_all([q])
    return jobs.read_json_export(spark, f"{work}/export")


def resume_after_stop(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Restart the stopped analytics stream from the offsets it last committed."""
    work = new_work_dir(spark, "resume")
    points = O.resume_points(O.offsets_log(spark, base))
    q = jobs.resume_analytics(_topic(spark, base), points, f"{work}/table", f"{work}/checkpoint", as_of)
    await_all([q])
    schema = "partition int, offset long, position int, " + ", ".join(
        f"{c} {'int' if c == 'age' else 'string'}" for c in schemas.ANALYTICS_COLUMNS
    )
    return spark.read.schema(schema).parquet(f"{work}/table")


def deduped_analytics_stream(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Analytics rows without payloads re-published under new offsets."""
    work = new_work_dir(spark, "deduped_analytics")
    q = jobs.deduped_analytics(_topic(spark, base), f"{work}/table", f"{work}/checkpoint", as_of)
    await_all([q])
    return spark.read.schema(schemas.ANALYTICS_SCHEMA).parquet(f"{work}/table")


def hot_key_alert_stream(spark: SparkSession, base: str, threshold: int = 20) -> DataFrame:
    """(hour, profile id) pairs sent at least `threshold` times."""
    work = new_work_dir(spark, "hot_keys")
    q = stateful.hot_key_alerts(_topic(spark, base), f"{work}/alerts", f"{work}/checkpoint", threshold)
    await_all([q])
    return stateful.read_latest_counts(
        spark, f"{work}/alerts", ["window_start", "profile_id"],
        "window_start timestamp, profile_id string, n long",
    )


def windowed_country_counts_stream(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Analytics rows per UTC hour and country, kept current as records arrive."""
    work = new_work_dir(spark, "country_windows")
    q = stateful.windowed_country_counts(_topic(spark, base), f"{work}/counts", f"{work}/checkpoint", as_of)
    await_all([q])
    df = spark.read.schema(
        "window_start timestamp, window_end timestamp, country string, n long, batch_id long"
    ).parquet(f"{work}/counts")
    return df.groupBy("window_start", "window_end", "country").agg(F.max("n").alias("n"))


def watermarked_hourly_counts(spark: SparkSession, base: str, lateness: str = "1 hour") -> DataFrame:
    """Profiles per closed UTC hour, dropping records later than `lateness`."""
    work = new_work_dir(spark, "hourly_watermarked")
    q = stateful.watermarked_hourly_counts(_topic(spark, base), f"{work}/table", f"{work}/checkpoint", lateness)
    await_all([q])
    return spark.read.schema("window_start timestamp, window_end timestamp, n long").parquet(f"{work}/table")


def new_vs_updated_profiles_stream(spark: SparkSession, base: str) -> DataFrame:
    """Per hour: ids seen for the first time, and repeat sightings of known ids."""
    work = new_work_dir(spark, "new_vs_updated")
    qs = [
        stateful.first_sightings(_topic(spark, base), f"{work}/first", f"{work}/ck_first"),
        stateful.hourly_profile_totals(_topic(spark, base), f"{work}/totals", f"{work}/ck_totals"),
    ]
    await_all(qs)
    return stateful.new_vs_updated(spark, f"{work}/first", f"{work}/totals")


def live_dashboard_stream(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The four dashboard reports, refreshed after every micro-batch; the final state."""
    work = new_work_dir(spark, "live_dashboard")
    await_all(stateful.live_dashboard(_topic(spark, base), f"{work}/reports", f"{work}/checkpoint", as_of))
    return stateful.latest_reports(spark, f"{work}/reports")


def stream_fan_out(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Feed the topic to the keyed profile sink and the analytics sink at once.

    Each sink has its own query and checkpoint; the job waits on both and fails when
    either fails. Returns the row count of each resulting table.
    """
    work = new_work_dir(spark, "fan_out")
    profile_keeper.create(PT.store(spark, base), f"{work}/profiles")
    qs = [
        profile_keeper.take_in(_topic(spark, base), f"{work}/profiles", as_of),
        jobs.analytics_ingest(_topic(spark, base), f"{work}/analytics", f"{work}/ck_analytics", as_of),
    ]
    await_all(qs)
    merged = profile_keeper.compact(spark, f"{work}/profiles")
    analytics = spark.read.schema(schemas.ANALYTICS_SCHEMA).parquet(f"{work}/analytics")
    # Two numbers, one per sink, even when a table is empty.
    counts = [("profile_table", merged.table_rows), ("analytics_table", analytics.count())]
    return spark.createDataFrame(counts, "sink string, rows long")


def stream_from_latest(spark: SparkSession, base: str) -> DataFrame:
    """Subscribe so that a first run sees only records published after it starts.

    A landed topic has no "latest" position, so the end offset of every partition is
    recorded at first start beside the checkpoint and only later records pass. With Kafka
    the same is `startingOffsets=latest`. Returns the records the run saw.
    """
    work = new_work_dir(spark, "from_latest")
    recs = jobs.start_from_latest(spark, _topic(spark, base), table_path(base, TOPIC), f"{work}/start")
    q = jobs.start_query(
        recs.select("partition", "offset", "timestamp", F.col("value").cast("string").alias("text"))
        .writeStream.format("parquet").option("path", f"{work}/seen"),
        f"{work}/checkpoint", True,
    )
    await_all([q])
    return spark.read.schema("partition int, offset long, timestamp timestamp, text string").parquet(f"{work}/seen")
