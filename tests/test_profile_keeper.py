"""The lasting profile table: runs that share a checkpoint, late rows, lost writes and failing sinks."""

import datetime as dt
import tempfile

import pytest

from tests.test_profile_table import candidates
from tidemark import schemas
from tidemark.plans import profile_table as PT
from tidemark.plans import streams
from tidemark.streaming import jobs
from tidemark.streaming.source import await_all, topic_stream

COLS = schemas.PROFILE_COLUMNS


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def base(request, odd, sf001):
    return odd if request.param == "odd" else sf001


def later_candidates(base, tmp_path):
    (tmp_path / "profile_messages.parquet").symlink_to(f"{base}/profile_messages_later.parquet")
    return candidates(str(tmp_path))


def test_runs_take_in_only_what_is_new(spark, base, tmp_path):
    landings = [candidates(base), later_candidates(base, tmp_path), []]
    held = {r["profile_id"]: (None, r.asDict()) for r in PT.store(spark, base).collect()}
    want = []
    for n, rows in enumerate(landings, 1):
        before = dict(held)
        for order, row in rows:
            old = held.get(row["profile_id"], (None,))[0]
            if old is None or order > old:
                held[row["profile_id"]] = (order, row)
        replaced = sum(held[k][0] != before[k][0] for k in before)
        want.append((n, len(rows), len(held) - len(before), replaced, len(held)))
    got = streams.continuous_profile_job(spark, base).collect()
    assert [(r.run, r.kept, r.inserted, r.replaced, r.table_rows) for r in got] == want
    assert got[2].records == 0
    table = streams.profile_table_compaction(spark, base).collect()
    place = lambda r: None if r.record_time is None else (r.record_time, r.partition, r.offset, r.position)
    assert {r.profile_id: (place(r), tuple(r[c] for c in COLS)) for r in table} == {
        k: (order, tuple(row[c] for c in COLS)) for k, (order, row) in held.items()
    }
    assert len(table) == len(held)


def test_running_the_ingest_again_changes_nothing(spark, sf001):
    folder = tempfile.mkdtemp(prefix="keeper-") + "/profiles"
    first = sorted(map(tuple, streams.profile_table_ingest(spark, sf001, folder=folder).collect()), key=repr)
    again = sorted(map(tuple, streams.profile_table_ingest(spark, sf001, folder=folder).collect()), key=repr)
    assert first == again and first


def test_a_failing_sink_ends_the_continuous_job(spark, sf001):
    work = tempfile.mkdtemp(prefix="keeper-")
    topic = topic_stream(spark, f"{sf001}/profile_messages.parquet")

    def fail(batch, batch_id):
        raise ValueError("the sink is gone")

    running = jobs.analytics_ingest(topic, f"{work}/a", f"{work}/ck_a", "2026-03-15", bounded="1 second")
    failing = jobs.start_query(topic.writeStream.foreachBatch(fail), f"{work}/ck_f", False)
    with pytest.raises(Exception, match="the sink is gone"):
        await_all([running, failing])
    assert not running.isActive


def test_the_caller_chooses_the_sink(spark, sf001):
    work = tempfile.mkdtemp(prefix="keeper-")
    topic = topic_stream(spark, f"{sf001}/profile_messages.parquet")
    await_all([jobs.keyed_profiles(topic, None, f"{work}/ck", "2026-03-15", fmt="json", options={"path": f"{work}/rows"})])
    assert spark.read.json(f"{work}/rows").count() >= len(candidates(sf001))
