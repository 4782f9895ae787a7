"""Streaming jobs: equal to batch over several micro-batches, and safe to restart."""

import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.plans import analytics as A
from tidemark.streaming import jobs, stateful
from tidemark.streaming.source import await_all, topic_stream

AS_OF = "2026-03-15"


def split_topic(src: str, parts: int) -> str:
    """Copy the landed topic into `parts` files so that a stream sees several batches."""
    folder = tempfile.mkdtemp(prefix="topic-")
    t = pq.read_table(src)
    step = (t.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), f"{folder}/part-{i:03d}.parquet")
    return folder


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def batch_analytics(spark, base):
    recs = spark.read.parquet(f"{base}/profile_messages.parquet").dropDuplicates(["partition", "offset"])
    return jobs.analytics_rows(recs, AS_OF)


def test_analytics_stream_equals_batch_and_restarts(spark, odd):
    folder = split_topic(f"{odd}/profile_messages.parquet", 4)
    work = tempfile.mkdtemp(prefix="stream-")
    src = topic_stream(spark, folder, max_files_per_trigger=1)
    await_all([jobs.analytics_ingest(src, f"{work}/t", f"{work}/ck", AS_OF)])
    first = spark.read.schema(schemas.ANALYTICS_SCHEMA).parquet(f"{work}/t").count()
    # A restart over the same input adds nothing.
    await_all([jobs.analytics_ingest(topic_stream(spark, folder), f"{work}/t", f"{work}/ck", AS_OF)])
    out = spark.read.schema(schemas.ANALYTICS_SCHEMA).parquet(f"{work}/t")
    assert out.count() == first
    assert multiset(out) == multiset(batch_analytics(spark, odd))


def test_live_dashboard_equals_batch_reports(spark, odd):
    folder = split_topic(f"{odd}/profile_messages.parquet", 3)
    work = tempfile.mkdtemp(prefix="stream-")
    src = topic_stream(spark, folder, max_files_per_trigger=1)
    await_all(stateful.live_dashboard(src, f"{work}/state", f"{work}/ck", AS_OF))
    live = stateful.latest_reports(spark, f"{work}/state")
    from tidemark.operators import reports

    want = reports.dashboard_reports(batch_analytics(spark, odd))
    assert multiset(live.select(*want.columns)) == multiset(want)
    # The reports after a batch are those of all rows so far: counts only grow.
    totals = spark.read.parquet(f"{work}/state/counted").where("report = 'gender_share'").groupBy("batch_id").agg(F.sum("n").alias("n")).orderBy("batch_id").collect()
    assert len(totals) >= 3 and [r.n for r in totals] == sorted(r.n for r in totals)


def test_windowed_counts_equal_batch(spark, odd):
    folder = split_topic(f"{odd}/profile_messages.parquet", 3)
    work = tempfile.mkdtemp(prefix="stream-")
    src = topic_stream(spark, folder, max_files_per_trigger=1)
    await_all([stateful.windowed_country_counts(src, f"{work}/c", f"{work}/ck", AS_OF)])
    got = stateful.read_latest_counts(
        spark, f"{work}/c", ["window_start", "country"], "window_start timestamp, window_end timestamp, country string, n long"
    )
    recs = spark.read.parquet(f"{odd}/profile_messages.parquet").dropDuplicates(["partition", "offset"])
    rows = jobs.analytics_rows(recs, AS_OF, coordinates=True)
    want = rows.groupBy(F.window("timestamp", "1 hour")["start"].alias("window_start"), "country").agg(F.count(F.lit(1)).alias("n"))
    assert multiset(got) == multiset(want)


def test_json_export_replay_safe(spark, odd):
    folder = split_topic(f"{odd}/profile_messages.parquet", 2)
    work = tempfile.mkdtemp(prefix="stream-")
    src = topic_stream(spark, folder, max_files_per_trigger=1)
    await_all([jobs.json_batch_export(src, f"{work}/x", f"{work}/ck", AS_OF)])
    back = jobs.read_json_export(spark, f"{work}/x")
    assert back.select("batch_id").distinct().count() == 2
    assert multiset(back.drop("batch_id")) == multiset(batch_analytics(spark, odd))


def test_reports_of_analytics_docs_unchanged_by_stream_helpers(spark, odd):
    assert A.dashboard_reports(spark, odd).count() > 0


def test_dedupe_with_processing_time_horizon(spark, odd):
    folder = split_topic(f"{odd}/profile_messages.parquet", 3)
    work = tempfile.mkdtemp(prefix="stream-")
    src = topic_stream(spark, folder, max_files_per_trigger=1)
    await_all([jobs.analytics_ingest(src, f"{work}/t", f"{work}/ck", AS_OF, dedupe_records="1 day")])
    out = spark.read.schema(schemas.ANALYTICS_SCHEMA).parquet(f"{work}/t")
    assert multiset(out) == multiset(batch_analytics(spark, odd))
