"""Mended messages and the typed analytics table."""

import json

import pytest

from tests import brute
from tidemark.operators.mending import mended_profiles
from tidemark.plans import analytics, repairs


# Payloads with mistakes, made up for the test.
@pytest.mark.parametrize("payload, want", [
    ('﻿{"results":[{"a":1}]}', [(0, {"a": 1})]),
    ('{"RESULTS":1,"Results":{"a":1},"results":[]}', [(0, {"a": 1})]),
    ('{"results":[1,{"a":1},null,"x"]}', [(1, {"a": 1}), (2, None)]),
    ('{"results":[{"a":1},{"b":[2', [(0, {"a": 1})]),
    ('{"results":[{"a":1}', [(0, {"a": 1})]),
    ('{"results":[{"a":1},', [(0, {"a": 1})]),
    ('{"results":[null,nul', [(0, None)]),
    ('{"results":[{"a":"x\\u00', []),
    ('{"results":{"a":1', []),
    ('{"results":[{"a":"]}"}],"meta":{"b":"c\\', [(0, {"a": "]}"})]),
    ('{"results":[{"a":1}],"me', [(0, {"a": 1})]),
    ('{"results":[{"a":1}}', []),
    ('{"results":[{"a":1}]} x', []),
    ('{"results":[{"a":NaN}]}', []),
    ("[1]", []), ("", []), ("{", []),
])
def test_payloads_with_mistakes(payload, want):
    assert [(m["position"], m["text"] and json.loads(m["text"])) for m in mended_profiles(payload.encode())] == want


def test_payloads_cut_anywhere():
    sent = [{"a": 'é"\\', "b": [1.5, True, None, {"c": -2e3}]}, None, {"d": "x"}]
    payload = json.dumps({"results": sent, "meta": {"n": 1}}, ensure_ascii=False).encode()
    gained = [len(mended_profiles(payload[:n])) for n in range(len(payload) + 1)]
    assert gained == sorted(gained) and set(gained) == {0, 1, 2, 3}
    assert mended_profiles(b'{"results":[{}]}\xff') == mended_profiles(None) == []


def test_collection_becomes_a_typed_table(spark, odd, sf001, tmp_path):
    for base in (odd, sf001):
        table = repairs.collection_migration(spark, base)
        assert repairs.contents(table, "registered_text") == repairs.contents(analytics.read_analytics_docs(spark, f"{base}/analytics_docs.parquet"), "registered_at")
        assert all(r.registered_at == brute.iso_instant(r.registered_text) and (r.inserted_at is None) == (r.day is None) for r in table.collect())
        stored = table.withColumn("registered_at", table.registered_text)
        assert analytics.reports.dashboard_reports(stored).collect() == analytics.dashboard_reports(spark, base).collect()
    docs = [("0000000aX", 3.0), ("0000000bX", 3.5), ("not hex", 1e12), (None, None)]
    odd_docs = spark.createDataFrame([(i, a, *[None] * 7) for i, a in docs], "_id string, age double, " + ", ".join(
        f"{c} string" for c in ("profile_id", "full_name", "domain_name", "gender", "country", "username", "registered_at")))
    for _ in range(2):
        table = repairs.collection_migration(spark, "", odd_docs, str(tmp_path / "table"))
        assert sorted((r._id or "", r.age, r.day and str(r.day)) for r in table.collect()) == [
            ("", None, None), ("0000000aX", 3, "1970-01-01"), ("0000000bX", None, "1970-01-01"), ("not hex", None, None)]
