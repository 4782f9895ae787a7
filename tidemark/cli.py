"""Command line: list the jobs, run one over a folder of tables, or keep an ingest job running.

    python -m tidemark list
    python -m tidemark run dashboard_reports --tables /data/tables --show 20
    python -m tidemark run latest_profile_per_key --tables /data/tables --output /data/out/current
    python -m tidemark stream analytics --path /data/topic --output /data/analytics --checkpoint /data/ck --every "1 minute"
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from tidemark.plans import analytics, identity, offsets, privacy, profile_table, streams, topic
from tidemark.streaming.jobs import analytics_ingest, keyed_profiles
from tidemark.streaming.source import await_all, topic_stream

PLAN_MODULES = [analytics, topic, profile_table, identity, privacy, offsets, streams]
# Building blocks that take (spark, base) but are not jobs of their own.
HELPERS = {"topic", "landed", "store", "candidates", "versions", "offsets_log", "gender_profiles", "quarantined_records"}

STREAMS = {"profiles": keyed_profiles, "analytics": analytics_ingest}


def jobs() -> dict[str, Callable]:
    """Every job: public functions of the plan modules taking (spark, base, ...)."""
    found = {}
    for mod in PLAN_MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_") or name in HELPERS:
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "base"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments and list or run a job; returns the exit status."""
    p = argparse.ArgumentParser(prog="tidemark", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the jobs")
    r = sub.add_parser("run", help="run one job")
    r.add_argument("job")
    r.add_argument("--tables", required=True, help="folder holding <name>.parquet tables")
    r.add_argument("--output", help="write the result here (fails if it exists)")
    r.add_argument("--format", default="parquet")
    r.add_argument("--show", type=int, default=0, help="print this many rows")
    r.add_argument("--master", help="Spark master, e.g. local[8]; default from the environment")
    t = sub.add_parser("stream", help="run an ingest job over a topic; the same checkpoint goes on where the last run ended")
    t.add_argument("job", choices=sorted(STREAMS))
    t.add_argument("--source", default="parquet", help="format of the topic, e.g. kafka")
    t.add_argument("--path", default="", help="folder of a landed topic")
    t.add_argument("--source-option", action="append", default=[], metavar="NAME=VALUE")
    t.add_argument("--sink", default="parquet", help="format of the sink")
    t.add_argument("--output", help="folder of a file sink")
    t.add_argument("--sink-option", action="append", default=[], metavar="NAME=VALUE")
    t.add_argument("--checkpoint", required=True)
    t.add_argument("--every", help='run until stopped, with a micro-batch at each interval such as "1 minute"')
    t.add_argument("--master", help="Spark master, e.g. local[8]; default from the environment")
    args = p.parse_args(argv)
    registry = jobs()
    if args.cmd == "list":
        for name, fn in sorted(registry.items()):
            first = " ".join((fn.__doc__ or "").strip().split("\n\n")[0].split())
            print(f"{name:34s} {first}")
        return 0
    if args.cmd == "stream":
        return stream(args)
    if args.job not in registry:
        p.error(f"unknown job {args.job}; see `python -m tidemark list`")
    from tidemark.session import build_session

    spark = build_session(f"tidemark-{args.job}", master=args.master)
    df = registry[args.job](spark, args.tables)
    if args.output:
        df.write.format(args.format).save(args.output)
    if args.show:
        df.show(args.show, truncate=False)
    return 0


def stream(args: argparse.Namespace) -> int:
    """Run an ingest job until the topic is used up, or until stopped; a failing sink raises."""
    from tidemark.session import build_session

    spark = build_session(f"tidemark-{args.job}", master=args.master)
    options = lambda given: dict(x.split("=", 1) for x in given)
    records = topic_stream(spark, args.path, args.source, options(args.source_option))
    # Kafka never repeats a record's coordinates, so there is nothing to remember.
    more = {"dedupe_records": False} if args.job == "analytics" and args.source == "kafka" else {}
    await_all([STREAMS[args.job](
        records, args.output, args.checkpoint, bounded=args.every or True, fmt=args.sink, options=options(args.sink_option), **more
    )])
    return 0
