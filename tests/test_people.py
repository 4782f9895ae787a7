"""Recovered, merged and republished profiles against plain-Python versions."""

import collections
import datetime as dt
import json

import pyarrow.parquet as pq
import pytest

from tests import brute
from tidemark.plans import identity, people
from tidemark.plans import profile_table as PT
from tidemark.schemas import TOPIC_SCHEMA

AS_OF = dt.date(2026, 3, 15)


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def base(request, odd, sf001):
    return odd if request.param == "odd" else sf001


def place(row):
    return row["timestamp"], row["partition"], row["offset"], row["position"]


def test_one_record_per_person(spark, sf001):
    cluster = {r.profile_id: r.cluster_id for r in identity.identity_clusters(spark, sf001).collect()}
    updates = [r.asDict() for r in PT.candidates(spark, sf001).collect()]
    versions = sorted(updates, key=place, reverse=True) + sorted((r.asDict() for r in PT.store(spark, sf001).collect()), key=lambda r: r["profile_id"])
    of_person = collections.defaultdict(list)
    for v in versions:
        of_person[cluster[v["profile_id"]]].append(v)
    got = {r.person_id: r.asDict() for r in people.one_record_per_person(spark, sf001).collect()}
    assert got.keys() == of_person.keys()
    for person, mine in of_person.items():
        want = {c: next((v[c] for v in mine if v[c]), None) for c in people.SINGLE}
        home = next((v for v in mine if v["country"]), mine[0])
        want |= {c: home[c] for c in people.ADDRESS}
        assert got[person] == want | {"person_id": person, "profile_ids": sorted(i for i, c in cluster.items() if c == person)}


def test_topic_keyed_by_person(spark, base, tmp_path):
    got = people.person_keyed_topic(spark, base, target=str(tmp_path / "topic"), fmt="orc").collect()
    want = {(r["partition"], r["offset"], n): e for r, n, e in brute.profiles(f"{base}/profile_messages.parquet") if brute.canonical(brute.text_leaf(e, "login.uuid"))}
    assert len(got) == len(want) == len({(r.partition, r.offset) for r in got})
    of_key = collections.defaultdict(list)
    for r in got:
        sent = want[r.source_partition, r.source_offset, r.position]
        assert json.loads(r.value) == {"results": [sent]} and r.key.decode() == sent["login"]["uuid"].lower()
        of_key[r.key].append(r)
    for rows in of_key.values():
        assert len({r.partition for r in rows}) == 1
        by_source = sorted(rows, key=lambda r: (r.timestamp, r.source_partition, r.source_offset, r.position))
        assert by_source == sorted(rows, key=lambda r: r.offset)
    # Readers of the topic resolve the same people from it.
    topic = spark.read.schema(TOPIC_SCHEMA).orc(str(tmp_path / "topic"))
    resolved = PT.latest_per_key(PT.profile_candidates(topic, PT.DEFAULT_AS_OF), "profile_id", PT.COLS).select(*PT.COLS)
    assert sorted(map(repr, resolved.collect())) == sorted(map(repr, PT.latest_profile_per_key(spark, base).collect()))
