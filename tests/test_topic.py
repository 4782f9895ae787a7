"""Topic jobs against plain-Python statements of their rules on the odd and small tables."""

import collections
import datetime as dt
import hashlib
import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import brute
from tidemark import schemas
from tidemark.plans import topic as T

AS_OF = dt.date(2026, 3, 15)


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def base(request, odd, sf001):
    return odd if request.param == "odd" else sf001


def topic_path(base):
    return f"{base}/profile_messages.parquet"


def srt(rows):
    return sorted(rows, key=repr)


def rows_of(df):
    return srt(tuple(r) for r in df.collect())


def test_parse_status_and_flatten(spark, base):
    recs = brute.records(topic_path(base))
    expect = srt((r["partition"], r["offset"], len(brute.elements(r["value"]) or []) > 0, len(brute.elements(r["value"]) or [])) for r in recs)
    assert rows_of(T.envelope_parse_status(spark, base)) == expect
    flat = {(r[0], r[1], r[2]): r for r in (tuple(x) for x in T.flatten_raw_profiles(spark, base).collect())}
    profs = brute.profiles(topic_path(base))
    assert len(flat) == len(profs)
    for rec, i, e in profs:
        got = flat[(rec["partition"], rec["offset"], i)]
        want = []
        for path in schemas.LEAF_PATHS:
            p = ".".join(path)
            want.append(brute.int_leaf(e, p) if p in ("dob.age", "registered.age") else brute.text_leaf(e, p))
        assert list(got[3:]) == want


def test_raw_dump_and_duplicates(spark, base):
    all_rows = pq.read_table(topic_path(base)).to_pylist()
    recs = brute.records(topic_path(base))

    def text(v):
        if v is None:
            return None
        try:
            return v.decode("utf-8")
        except UnicodeDecodeError:
            return None

    want = sorted((r["partition"], r["offset"], len(r["value"]) if r["value"] is not None else None, text(r["value"])) for r in recs)
    got = sorted((r.partition, r.offset, r.n_bytes, r.text) for r in T.raw_message_dump(spark, base).collect())
    assert got == want
    c = collections.Counter((r["topic"], r["partition"], r["offset"]) for r in all_rows)
    assert rows_of(T.landed_duplicate_rows(spark, base)) == srt((*k, n) for k, n in c.items() if n > 1)
    groups = collections.defaultdict(list)
    for r in recs:
        if r["value"]:
            groups[r["value"]].append(r)
    want = []
    for v, g in groups.items():
        if len(g) >= 2:
            f = min(g, key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
            want.append((hashlib.sha256(v).hexdigest(), len(g), f["partition"], f["offset"], len(v)))
    assert rows_of(T.retried_duplicate_messages(spark, base)) == srt(want)


def test_late_records_and_loads(spark, base):
    recs = brute.records(topic_path(base))
    want = []
    by_part = collections.defaultdict(list)
    for r in recs:
        by_part[r["partition"]].append(r)
    for p, rs in by_part.items():
        rs.sort(key=lambda r: r["offset"])
        hw = None
        for r in rs:
            if hw is not None:
                lat = (hw - r["timestamp"]) // dt.timedelta(microseconds=1)
                if lat >= 600_000_000:
                    want.append((p, r["offset"], lat))
            hw = r["timestamp"] if hw is None else max(hw, r["timestamp"])
    got = sorted((r.partition, r.offset, r.lateness_us) for r in T.late_records(spark, base).collect())
    assert got == sorted(want)
    loads = {r.partition: r for r in T.partition_load(spark, base).collect()}
    for p, rs in by_part.items():
        keys = collections.Counter(r["key"] for r in rs if r["key"] is not None)
        row = loads[p]
        assert row.records == len(rs)
        assert row.keyed == sum(keys.values())
        assert row.distinct_keys == len(keys)
        if keys:
            top = min(keys, key=lambda k: (-keys[k], k))
            assert row.top_key == top.decode() and abs(row.top_key_share - keys[top] / row.keyed) < 1e-12
        else:
            assert row.top_key is None and row.top_key_share is None


def test_profile_issue_lists(spark, base):
    profs = brute.profiles(topic_path(base))
    ids = []
    for rec, i, e in profs:
        u = brute.text_leaf(e, "login.uuid")
        issue = "missing" if u is None else ("malformed" if not brute.UUID_RE.fullmatch(u) else ("upper_case" if u != u.lower() else None))
        if issue:
            ids.append((rec["partition"], rec["offset"], i, u, issue))
    assert rows_of(T.invalid_profile_ids(spark, base)) == srt(ids)
    dates = []
    for rec, i, e in profs:
        d = brute.text_leaf(e, "dob.date")
        g = brute.text_leaf(e, "registered.date")
        if not brute.is_written_date(d):
            dates.append((rec["partition"], rec["offset"], i, "dob", d))
        if brute.iso_instant(g) is None:
            dates.append((rec["partition"], rec["offset"], i, "registered", g))
    assert rows_of(T.unreadable_dates(spark, base)) == srt(dates)


def test_counts_and_keys(spark, base):
    profs = brute.profiles(topic_path(base))
    ages = [brute.age(brute.text_leaf(e, "dob.date"), AS_OF) for _, _, e in profs]
    keys = [brute.canonical(brute.text_leaf(e, "login.uuid")) for _, _, e in profs]
    kept = [(k, (rec["timestamp"], rec["partition"], rec["offset"], i)) for (rec, i, _), a, k in zip(profs, ages, keys) if a is not None and a > 13 and k]
    want = {
        "profiles": len(profs), "no_age": sum(a is None for a in ages),
        "underage": sum(a is not None and a <= 13 for a in ages),
        "no_key": sum(a is not None and a > 13 and k is None for a, k in zip(ages, keys)),
        "kept": len(kept), "upserted": len({k for k, _ in kept}),
    }
    want["superseded"] = want["kept"] - want["upserted"]
    assert dict((r.stage, r.n) for r in T.ingest_filter_counts(spark, base).collect()) == want
    n = collections.Counter(k for k in keys if k)
    top = sorted(n.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = [(r.profile_id, r.n) for r in T.most_updated_profiles(spark, base).orderBy("rank").collect()]
    assert got == top


def test_unknown_keys(spark, base):
    import json

    cnt = collections.Counter()
    for r in brute.records(topic_path(base)):
        try:
            o = json.loads(r["value"].decode("utf-8"))
        except Exception:
            continue
        if not isinstance(o, dict) or r["value"].startswith(b"\xef\xbb\xbf"):
            continue
        for k in set(o) - {"results"}:
            cnt[("envelope", k)] += 1
        if isinstance(o.get("results"), list):
            for e in o["results"]:
                if isinstance(e, dict):
                    for k in set(e) - set(schemas.PROFILE_KEYS):
                        cnt[("profile", k)] += 1
    assert rows_of(T.unknown_envelope_keys(spark, base)) == srt((*k, v) for k, v in cnt.items())


def test_hourly_arrivals(spark, base):
    want = collections.defaultdict(lambda: [0, 0, 0, 0])
    for r in brute.records(topic_path(base)):
        found = want[r["partition"], r["timestamp"].replace(minute=0, second=0, microsecond=0)]
        for i, n in enumerate((1, len(brute.elements(r["value"]) or []), len(r["value"] or b""), r["key"] is not None)):
            found[i] += n
    assert rows_of(T.hourly_arrivals(spark, base)) == srt((*k, *v) for k, v in want.items())


def test_combined_projection(spark, base):
    want = []
    for _, _, e in brute.profiles(topic_path(base)):
        leaf = lambda path: brute.text_leaf(e, path)
        age = brute.age(leaf("dob.date"), AS_OF)
        if age is not None and age > 13:
            want.append((
                leaf("name.title"), leaf("login.uuid"), leaf("gender"), brute.join_ws(" ", leaf("name.last"), leaf("name.first")),
                leaf("login.username"), brute.sha(leaf("email")), brute.domain(leaf("email")), brute.sha(leaf("phone")),
                brute.sha(brute.join_ws(", ", leaf("location.city"), leaf("location.state"), leaf("location.country"))),
                age, leaf("registered.date"), leaf("nat"),
            ))
    assert rows_of(T.combined_projection(spark, base)) == srt(want)


def test_written_forms_of_birth_dates(spark, tmp_path):
    # Dates made up for the test.
    good = ["1990", "1990-05", "1990-05-06", "1990-05-06T07:08:09.123Z", "1990-05-06 07:08+02:00"]
    bad = [" 1990-05-06", "1990-5-6", "12345-01-01", "1990-05-06 junk", "1990-02-30", "1990-13", "", None]
    rows = [(0, i, bytearray(json.dumps({"results": [{"dob": {"date": d}, "registered": {"date": "2020-01-01"}}]}).encode())) for i, d in enumerate(good + bad)]
    records = spark.createDataFrame(rows, "partition int, offset long, value binary")
    records.selectExpr("cast(null as binary) key", "value", "'t' topic", "partition", "offset", "timestamp'2026-03-01' timestamp", "0 timestampType").write.parquet(
        f"{tmp_path}/profile_messages.parquet"
    )
    assert [r.raw for r in T.unreadable_dates(spark, str(tmp_path)).orderBy("offset").collect()] == bad
