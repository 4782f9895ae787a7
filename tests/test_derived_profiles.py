"""End-to-end figures on profiles derived by fixed rules from customer, nation and region.

Every customer k gives a profile (three per message); every tenth also a second version in
its own later message that differs only in country. The rules and the expected figures
are stated independently of the library, so this checks parsing, projection, filters,
upsert and reports together. All personal values here are generated, not real.
"""

import datetime as dt
import hashlib
import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidemark.operators import reports
from tidemark.operators.profiles import profile_candidates
from tidemark.operators.upsert import latest_per_key
from tidemark.schemas import PROFILE_COLUMNS
from tidemark.streaming.jobs import analytics_rows

AS_OF = "2024-01-01"


def build_messages(base: str) -> list[tuple]:
    cust = pq.read_table(f"{base}/customer.parquet").to_pylist()
    nation = {n["n_nationkey"]: n for n in pq.read_table(f"{base}/nation.parquet").to_pylist()}
    region = {r["r_regionkey"]: r["r_name"] for r in pq.read_table(f"{base}/region.parquet").to_pylist()}

    def profile(c, country_override=None):
        k = c["c_custkey"]
        n = nation[c["c_nationkey"]]
        h = hashlib.md5(str(k).encode()).hexdigest()
        uuid = None if k % 47 == 5 else f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"
        email = None if k % 43 == 11 else (f"user{k}" if k % 53 == 13 else f"user{k}@{c['c_mktsegment'].lower()}.example")
        dob = None if k % 61 == 19 else (
            "unknown" if k % 71 == 29 else (dt.date(1950, 1, 1) + dt.timedelta(days=(k * 7919) % 25000)).isoformat() + "T08:30:00.000Z"
        )
        reg = None if k % 67 == 23 else (dt.date(2002, 1, 1) + dt.timedelta(days=(k * 4999) % 7300)).isoformat() + "T12:00:00.000Z"
        country = country_override or (None if k % 59 == 17 else n["n_name"])
        return {
            "gender": None if k % 41 == 7 else ("female" if k % 9 < 5 else "male"),
            "name": {"title": "Ms" if k % 9 < 5 else "Mr", "first": None if k % 37 == 3 else f"First{k % 97}", "last": c["c_name"]},
            "location": {"street": {"number": 1, "name": "Main"}, "city": f"City{k % 50}",
                         "state": None if k % 29 == 4 else region[n["n_regionkey"]], "postcode": 1000,
                         "country": country, "coordinates": {"latitude": "0", "longitude": "0"},
                         "timezone": {"offset": "0:00", "description": "UTC"}},
            "email": email,
            "login": {"uuid": uuid, "username": f"user{k}", "password": "p", "salt": "s", "md5": "m", "sha1": "s", "sha256": "s"},
            "dob": {"date": dob, "age": 0}, "registered": {"date": reg, "age": 0},
            "phone": None if k % 31 == 2 else f"555-{k}", "cell": "c", "id": {"name": "n", "value": "v"},
            "picture": {"large": "l", "medium": "m", "thumbnail": "t"}, "nat": f"N{c['c_nationkey']}",
        }

    by_offset = {}
    for c in sorted(cust, key=lambda c: c["c_custkey"]):
        k = c["c_custkey"]
        by_offset.setdefault(k // 3, []).append(profile(c))
        if k % 10 == 0:
            n = nation[c["c_nationkey"]]
            other = nation[(n["n_nationkey"] + 1) % 25]["n_name"]
            by_offset[1_000_000_000 + k] = [profile(c, country_override=other)]
    t0 = dt.datetime(2024, 1, 1)
    return [
        (json.dumps({"results": ps}).encode(), 0, off, t0 + dt.timedelta(milliseconds=off))
        for off, ps in sorted(by_offset.items())
    ]


EXPECTED = {
    "sf0.001": dict(messages=65, rows=165, null_age=7, young=18, adults=140, keyed=136, upserted=123,
                    genders={"female": 92, "male": 68},
                    domains=[("furniture", 43), ("building", 35), ("machinery", 29)],
                    countries=[("NATION_19", 14), ("NATION_11", 13), ("NATION_20", 10), ("NATION_10", 9), ("NATION_13", 8)],
                    earliest=["user0", "user0", "user92", "user19", "user111"]),
    "sf0.01": dict(messages=650, rows=1650, null_age=51, young=186, adults=1413, keyed=1382, upserted=1255,
                   genders={"female": 897, "male": 712},
                   domains=[("automobile", 322), ("building", 321), ("furniture", 319)],
                   countries=[("NATION_19", 82), ("NATION_7", 79), ("NATION_11", 77), ("NATION_3", 77), ("NATION_2", 75)],
                   earliest=["user0", "user0", "user993", "user92", "user1085"]),
}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_derived_profile_figures(spark, scale, sf001, sf01):
    base = sf001 if scale == "sf0.001" else sf01
    want = EXPECTED[scale]
    msgs = build_messages(base)
    records = spark.createDataFrame(msgs, "value binary, partition int, offset long, timestamp timestamp")
    assert records.count() == want["messages"]
    rows = analytics_rows(records, AS_OF).cache()
    assert rows.count() == want["rows"]
    assert rows.where(F.col("age").isNull()).count() == want["null_age"]
    assert rows.where(F.col("age") <= 13).count() == want["young"]
    assert rows.where(F.col("age") > 13).count() == want["adults"]
    assert profile_candidates(records, AS_OF).count() == want["keyed"]
    latest = latest_per_key(profile_candidates(records, AS_OF), "profile_id", PROFILE_COLUMNS)
    assert latest.count() == want["upserted"]
    genders = {r.gender: r.n for r in reports.value_counts(rows, "gender").collect()}
    assert genders == want["genders"]
    doms = [(r.domain_name.removesuffix(".example"), r.n) for r in reports.top_domains(rows, 3).orderBy("rank").collect()]
    assert doms == want["domains"]
    ctry = [(r.country, r.n) for r in reports.top_countries(rows, 5).orderBy("rank").collect()]
    assert ctry == want["countries"]
    early = [r.username for r in reports.earliest_registrations(rows, 5).orderBy("rank").collect()]
    assert early == want["earliest"]
    rows.unpersist()
