"""Drift between landings and the refreshed daily report against plain-Python versions."""

import collections
import re

import pytest

from tests import brute
from tidemark.plans import landings
from tidemark.sources.tables import read_topic


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def base(request, odd, sf001):
    return odd if request.param == "odd" else sf001


def test_drift_of_each_field(spark):
    old = spark.createDataFrame([("a1", 1, None), ("b-2", 1, None), (None, 2, None), ("a1", None, None)], "word string, n int, nothing string")
    new = spark.createDataFrame([("é1", 1, None), (None, 1, None)], old.schema)
    got = {r.field: tuple(r)[1:] for r in landings.field_drift(old, new, old.columns).collect()}
    assert got == {"word": (0.25, 0.5, 0.75, 0.25), "n": (0.25, 0.0, 0.5, 0.25), "nothing": (1.0, 1.0, 0.0, 0.0)}
    got = landings.field_drift(old, new.limit(0), old.columns).collect()
    assert {tuple(r) for r in got} == {("word", 0.25, None, None, None), ("n", 0.25, None, None, None), ("nothing", 1.0, None, None, None)}
    assert landings.field_drift(old.limit(0), new.limit(0), old.columns).count() == 3


def test_drift_between_landings(spark, base):
    got = {r.field: r for r in landings.landing_drift(spark, base).collect()}
    assert len(got) == 34
    sides = [[brute.text_leaf(e, "phone") for _, _, e in brute.profiles(f"{base}/{t}.parquet")] for t in (landings.TOPIC, landings.LATER)]
    form = lambda x: x if x is None else re.sub(r"[^\W_]+", "x", x)
    drift = lambda a, b: sum(abs(a[v] / a.total() - b[v] / b.total()) for v in a.keys() | b.keys()) / 2
    want = [drift(*(collections.Counter(map(f, side)) for side in sides)) for f in (lambda x: x, form)]
    assert [got["phone"].value_drift, got["phone"].form_drift] == pytest.approx(want)
    assert all(-1e-9 <= r.form_drift <= r.value_drift + 1e-9 <= 1 + 2e-9 for r in got.values())


def test_daily_report_after_late_records(spark, base, tmp_path):
    counts, people, touched = collections.Counter(), collections.defaultdict(set), set()
    for table in (landings.TOPIC, landings.LATER):
        for r, _, e in brute.profiles(f"{base}/{table}.parquet"):
            key = brute.canonical(brute.text_leaf(e, "login.uuid"))
            if key:
                group = r["timestamp"].date(), brute.text_leaf(e, "location.country")
                counts[group] += 1
                people[group].add(key)
                touched |= {group[0]} if table == landings.LATER else set()
    want = {(*g, n, len(people[g]), g[0] in touched) for g, n in counts.items()}
    got = landings.daily_report_refresh(spark, base).collect()
    assert set(map(tuple, got)) == want and len(got) == len(want)

    folder = str(tmp_path / "report")
    topic, landed = (read_topic(spark, f"{base}/{t}.parquet") for t in (landings.TOPIC, landings.LATER))
    landings.make_daily_report(topic, folder)
    for seen in (topic, topic.unionByName(landed)):
        landings.refresh_daily_report(seen, landed, folder)
        assert {(r.day, r.country, r.profiles, r.people, r.refreshed) for r in spark.table(landings.daily_report_name(folder)).collect()} == want
