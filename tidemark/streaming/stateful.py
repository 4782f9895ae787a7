"""Stateful streaming jobs: windowed counts, first sightings, hot keys, live reports.

Except for the live reports, aggregates run in Spark's state store in update mode; each micro-batch's changed rows are
written to `<out>/batch_id=<id>` (replaced on replay), and the current result is the latest
value per key over those batches. Counts only grow, so the latest value is the maximum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators import reports
from tidemark.operators.messages import COPIES_WITHIN, profile_count
from tidemark.streaming.jobs import analytics_rows, start_query, update_log, valid_profiles


def hourly_window(ts: str = "timestamp") -> F.Column:
    """Tumbling UTC hour of a timestamp column (window start and end)."""
    return F.window(F.col(ts), "1 hour")


def _bounded_by(records: DataFrame, lateness: str | None) -> DataFrame:
    """With `lateness`, records later than that behind the newest record time are dropped
    and the state of closed hours is released; without it every record counts and the
    hourly state is kept."""
    return records if lateness is None else records.withWatermark("timestamp", lateness)


def hot_key_alerts(
    records: DataFrame, out: str, checkpoint: str, threshold: int = 20, bounded: bool = True,
    dedupe_records: bool | str = COPIES_WITHIN, lateness: str | None = None,
) -> StreamingQuery:
    """Alert on (hour, profile id) pairs with at least `threshold` profiles, as they fill."""
    prof = valid_profiles(_bounded_by(records, lateness), dedupe_records)
    agg = prof.groupBy(hourly_window().alias("w"), "profile_id").agg(F.count(F.lit(1)).alias("n"))
    agg = agg.select(F.col("w.start").alias("window_start"), "profile_id", "n")
    return update_log(agg, out, checkpoint, bounded, where=F.col("n") >= threshold)


def read_latest_counts(spark: SparkSession, out: str, key: list[str], schema: str) -> DataFrame:
    """Current counts from an update log: the greatest count per key over all batches."""
    df = spark.read.schema(schema + ", batch_id long").parquet(out)
    return df.groupBy(*key).agg(F.max("n").alias("n"))


def windowed_country_counts(
    records: DataFrame, out: str, checkpoint: str, as_of=None, bounded: bool = True,
    dedupe_records: bool | str = COPIES_WITHIN, lateness: str | None = None,
) -> StreamingQuery:
    """Analytics rows per UTC hour of record time and country, however late they arrive
    (unless `lateness` bounds it)."""
    rows = analytics_rows(_bounded_by(records, lateness), as_of, coordinates=True, once=dedupe_records)
    agg = rows.groupBy(hourly_window().alias("w"), "country").agg(F.count(F.lit(1)).alias("n"))
    agg = agg.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "country", "n"
    )
    return update_log(agg, out, checkpoint, bounded)


def watermarked_hourly_counts(
    records: DataFrame, table: str, checkpoint: str, lateness: str = "1 hour",
    bounded: bool = True,
) -> StreamingQuery:
    """Profiles per UTC hour of record time, emitted once the hour closes.

    Records later than `lateness` behind the greatest record time seen are dropped, and the
    watermark lets Spark drop the state of closed hours.
    """
    counted = records.select("partition", "offset", "timestamp", profile_count(F.col("value")).alias("n"))
    recs = counted.withWatermark("timestamp", lateness).dropDuplicatesWithinWatermark(["partition", "offset"])
    agg = recs.groupBy(hourly_window().alias("w")).agg(
        F.sum("n").cast("long").alias("n")
    )
    agg = agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n")
    return start_query(
        agg.writeStream.outputMode("append").format("parquet").option("path", table),
        checkpoint, bounded,
    )


def first_sightings(
    records: DataFrame, out: str, checkpoint: str, bounded: bool = True
) -> StreamingQuery:
    """Keep, per profile id, its smallest (timestamp, partition, offset, position) as state.

    A minimum is unchanged by replayed copies, so no record deduplication is needed.
    """
    prof = valid_profiles(records)
    agg = prof.groupBy("profile_id").agg(
        F.min(F.struct("timestamp", "partition", "offset", "position")).alias("first")
    )
    return update_log(agg, out, checkpoint, bounded)


def hourly_profile_totals(
    records: DataFrame, out: str, checkpoint: str, bounded: bool = True,
    dedupe_records: bool | str = COPIES_WITHIN,
) -> StreamingQuery:
    """Profiles with a valid key per UTC hour of record time."""
    prof = valid_profiles(records, dedupe_records)
    agg = prof.groupBy(hourly_window().alias("w")).agg(F.count(F.lit(1)).alias("n"))
    agg = agg.select(F.col("w.start").alias("window_start"), "n")
    return update_log(agg, out, checkpoint, bounded)


def new_vs_updated(spark: SparkSession, first_out: str, totals_out: str) -> DataFrame:
    """Per hour: ids first seen in it, and the remaining (repeat) sightings."""
    firsts = (
        spark.read.schema(
            "profile_id string, first struct<timestamp:timestamp,partition:int,offset:bigint,position:int>, "
            "batch_id long"
        ).parquet(first_out)
        .groupBy("profile_id")
        .agg(F.min("first").alias("first"))
        .select(F.window(F.col("first.timestamp"), "1 hour")["start"].alias("window_start"))
        .groupBy("window_start")
        .agg(F.count(F.lit(1)).alias("new_ids"))
    )
    totals = read_latest_counts(spark, totals_out, ["window_start"], "window_start timestamp, n long")
    return totals.join(firsts, "window_start", "left").select(
        "window_start",
        F.coalesce(F.col("new_ids"), F.lit(0)).alias("new_ids"),
        (F.col("n") - F.coalesce(F.col("new_ids"), F.lit(0))).alias("repeats"),
    )


def live_dashboard(
    records: DataFrame, out: str, checkpoint: str, as_of=None, bounded: bool | str = True,
    dedupe_records: bool | str = COPIES_WITHIN,
) -> list[StreamingQuery]:
    """Refresh the four dashboard reports after every micro-batch. Wait on both of the queries that this starts.

    One counts domains, countries and genders in complete mode: Spark's state store holds a count for each value, and
    each micro-batch writes the counted reports to `out/counted/batch_id=<id>`. The other notes the five
    earliest registrations of each micro-batch in `out/earliest/batch_id=<id>`, of which the earliest are the report.
    A micro-batch that is replayed replaces its folder.
    """
    rows = analytics_rows(records, as_of, once=dedupe_records)

    def count(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            reports.counted_reports(batch).write.mode("overwrite").parquet(f"{out}/counted/batch_id={batch_id}")
        finally:
            batch.unpersist()

    def note(batch: DataFrame, batch_id: int) -> None:
        reports.earliest_candidates(batch).write.mode("overwrite").parquet(f"{out}/earliest/batch_id={batch_id}")

    counts = reports.report_counts(rows).writeStream.outputMode("complete").foreachBatch(count)
    return [
        start_query(counts, f"{checkpoint}/counted", bounded),
        start_query(rows.writeStream.foreachBatch(note), f"{checkpoint}/earliest", bounded),
    ]


def latest_reports(spark: SparkSession, out: str) -> DataFrame:
    """The four reports as of the most recent micro-batch."""
    counted = spark.read.parquet(f"{out}/counted")
    last = counted.agg(F.max("batch_id").alias("batch_id"))
    earliest = reports.earliest_report(spark.read.parquet(f"{out}/earliest"))
    return counted.join(last, "batch_id").drop("batch_id").unionByName(earliest)
