"""Sinks and remaining streaming jobs against batch statements of the same results."""

import collections
import datetime
import tempfile


from tests import brute
from tidemark import schemas
from tidemark.plans import profile_table as PT
from tidemark.plans import streams as S
from tidemark.plans import topic as T
from tidemark.streaming import jobs, stateful
from tidemark.streaming.source import await_all, topic_stream

AS_OF = "2026-03-15"


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_compacted_topic_by_day(spark, odd):
    out = tempfile.mkdtemp(prefix="compact-") + "/t"
    got = T.dedupe_landed_records(spark, odd, out=out)
    recs = brute.records(f"{odd}/profile_messages.parquet")
    assert got.count() == len(recs)
    assert {(r.partition, r.offset, r.day) for r in got.select("partition", "offset", "day").collect()} == {
        (r["partition"], r["offset"], r["timestamp"].date()) for r in recs
    }
    assert got.columns == ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType", "day"]


def test_fan_out_counts(spark, odd):
    got = {r.sink: r.rows for r in S.stream_fan_out(spark, odd).collect()}
    recs = spark.read.parquet(f"{odd}/profile_messages.parquet").dropDuplicates(["partition", "offset"])
    assert got == {
        "profile_table": PT.merged_profile_table(spark, odd).count(),
        "analytics_table": jobs.analytics_rows(recs, AS_OF).count(),
    }


def test_console_preview_prints_and_captures(spark, odd, capsys):
    got = S.console_profile_preview(spark, odd)
    assert "Batch: 0" in capsys.readouterr().out
    recs = spark.read.parquet(f"{odd}/profile_messages.parquet").dropDuplicates(["partition", "offset"])
    from tidemark.operators import messages as M
    from tidemark.operators import profiles as P

    ex = M.explode_profiles(recs.select("partition", "offset", "timestamp", "value"), P.PROFILE_LEAVES)
    want = P.age_filter(ex.select(*P.profile_columns(AS_OF)))
    assert multiset(got) == multiset(want)


def test_hot_key_alerts_equal_batch(spark, odd):
    work = tempfile.mkdtemp(prefix="hot-")
    src = topic_stream(spark, f"{odd}/profile_messages.parquet")
    await_all([stateful.hot_key_alerts(src, f"{work}/a", f"{work}/ck", threshold=2)])
    got = stateful.read_latest_counts(spark, f"{work}/a", ["window_start", "profile_id"],
                                      "window_start timestamp, profile_id string, n long")
    c = collections.Counter()
    for rec, _, e in brute.profiles(f"{odd}/profile_messages.parquet"):
        k = brute.canonical(brute.text_leaf(e, "login.uuid"))
        if k:
            c[(rec["timestamp"].replace(minute=0, second=0, microsecond=0), k)] += 1
    assert multiset(got) == sorted(((*key, n) for key, n in c.items() if n >= 2), key=repr)


def test_watermarked_counts_only_closed_hours(spark, odd):
    got = S.watermarked_hourly_counts(spark, odd).collect()
    recs = brute.records(f"{odd}/profile_messages.parquet")
    per_hour = collections.Counter()
    for r in recs:
        per_hour[r["timestamp"].replace(minute=0, second=0, microsecond=0)] += len(brute.elements(r["value"]) or [])
    newest = max(r["timestamp"] for r in recs)
    assert got
    for r in got:
        assert r.window_end - r.window_start == datetime.timedelta(hours=1)
        assert r.n <= per_hour[r.window_start]
        assert r.window_end <= newest


def test_profile_table_ingest_equals_batch_merge(spark, odd):
    got = S.profile_table_ingest(spark, odd)
    assert multiset(got) == multiset(PT.merged_profile_table(spark, odd).select(*schemas.PROFILE_COLUMNS))
    namespaces = [r[0] for r in spark.sql("SHOW DATABASES").collect()]
    assert any(n.startswith("profiles_") for n in namespaces)


def test_compaction_leaves_the_topic_schema_alone(spark, odd):
    before = list(schemas.TOPIC_SCHEMA.fieldNames())
    T.dedupe_landed_records(spark, odd, out=tempfile.mkdtemp(prefix="compact-") + "/t")
    assert schemas.TOPIC_SCHEMA.fieldNames() == before
