"""The command line lists every job and runs one into an output folder."""

import os
import tempfile

from tests import brute
from tidemark import cli


def test_list_and_run(spark, sf001, capsys):
    names = set(cli.jobs())
    assert {"dashboard_reports", "latest_profile_per_key", "analytics_ingest", "domain_migrations"} <= names
    assert cli.main(["list"]) == 0
    assert "top_countries" in capsys.readouterr().out
    out = tempfile.mkdtemp(prefix="cli-") + "/top"
    assert cli.main(["run", "top_countries", "--tables", sf001, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 5


def test_a_second_stream_run_adds_only_new_records(spark, sf001):
    import pyarrow.parquet as pq

    work = tempfile.mkdtemp(prefix="cli-")
    topic = pq.read_table(f"{sf001}/profile_messages.parquet")
    half = topic.num_rows // 2
    command = ["stream", "analytics", "--path", f"{work}/topic", "--sink", "json", "--output", f"{work}/out", "--checkpoint", f"{work}/ck"]
    os.mkdir(f"{work}/topic")
    counts = []
    for n, part in enumerate([topic.slice(0, half), topic.slice(half), None]):
        if part is not None:
            pq.write_table(part, f"{work}/topic/{n}.parquet")
        assert cli.main(command) == 0
        counts.append(spark.read.json(f"{work}/out").count())
    assert 0 < counts[0] < counts[1] == counts[2] == len(brute.profiles(f"{sf001}/profile_messages.parquet"))


def test_every_job_runs_on_empty_tables(spark, sf001):
    import pyarrow.parquet as pq

    folder = tempfile.mkdtemp(prefix="empty-")
    for name in ["profile_messages", "profile_messages_later", "profile_store", "analytics_docs", "stream_offsets"]:
        t = pq.read_table(f"{sf001}/{name}.parquet")
        pq.write_table(t.slice(0, 0), f"{folder}/{name}.parquet")
    for name, job in sorted(cli.jobs().items()):
        rows = job(spark, folder).collect()
        if name == "stream_fan_out":
            assert sorted((r.sink, r.rows) for r in rows) == [("analytics_table", 0), ("profile_table", 0)]
        elif name == "continuous_profile_job":
            assert [tuple(r) for r in rows] == [(n, 0, 0, 0, 0, 0) for n in (1, 2, 3)]
        elif name == "ingest_filter_counts":
            assert all(r.n == 0 for r in rows)
        elif name == "profile_field_null_rates":
            assert all(r.n == 0 for r in rows)
        else:
            assert rows == [], name
