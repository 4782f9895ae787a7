"""More jobs against plain-Python statements of their rules on the odd and small tables."""

import collections
import datetime as dt
import json

import pyarrow.parquet as pq
import pytest

from tests import brute
from tidemark import schemas
from tidemark.plans import analytics as A
from tidemark.plans import profile_table as PT
from tidemark.plans import streams as S
from tidemark.plans import topic as T

AS_OF = dt.date(2026, 3, 15)


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def base(request, odd, sf001):
    return odd if request.param == "odd" else sf001


def srt(rows):
    return sorted(rows, key=repr)


def rows_of(df):
    return srt(tuple(r) for r in df.collect())


def path(base):
    return f"{base}/profile_messages.parquet"


def test_quarantine(spark, base):
    want = []
    for r in brute.records(path(base)):
        v = r["value"]
        if brute.elements(v):
            continue
        text = None
        if v is None:
            reason = "null_value"
        elif len(v) == 0:
            reason = "empty_value"
        else:
            try:
                text = v.decode("utf-8")
            except UnicodeDecodeError:
                reason = "not_utf8"
            else:
                try:
                    if text.startswith("﻿"):
                        raise ValueError
                    o = json.loads(text)
                except ValueError:
                    reason = "not_json"
                else:
                    res = o.get("results") if isinstance(o, dict) else None
                    reason = "no_results" if not isinstance(res, list) or not res else "bad_element"
        want.append((r["partition"], r["offset"], r["timestamp"], reason, text))
    assert rows_of(T.quarantined_records(spark, base)) == srt(want)
    assert rows_of(S.quarantine_bad_messages(spark, base)) == srt(want)


def test_null_rates_emails_ages_usernames(spark, base):
    profs = brute.profiles(path(base))
    n = len(profs)
    rates = {r.leaf: (r.n, r.n_null) for r in T.profile_field_null_rates(spark, base).collect()}
    for p, col in zip(schemas.LEAF_PATHS, schemas.LEAF_COLUMNS):
        dotted = ".".join(p)
        get = brute.int_leaf if dotted in ("dob.age", "registered.age") else brute.text_leaf
        assert rates[col] == (n, sum(get(e, dotted) is None for _, _, e in profs))
    want = []
    for rec, i, e in profs:
        m = brute.text_leaf(e, "email")
        if m is None:
            issue = "missing"
        elif m != m.strip():
            issue = "untrimmed"
        elif "@" not in m:
            issue = "no_at"
        elif m.count("@") > 1:
            issue = "multiple_at"
        elif m.startswith("@"):
            issue = "empty_local"
        elif m.endswith("@"):
            issue = "empty_domain"
        elif m.split("@")[1] != m.split("@")[1].lower():
            issue = "upper_case_domain"
        else:
            continue
        want.append((rec["partition"], rec["offset"], i, m, issue))
    assert rows_of(T.invalid_emails(spark, base)) == srt(want)
    want = []
    for rec, i, e in profs:
        day = rec["timestamp"].date()
        c = brute.age(brute.text_leaf(e, "dob.date"), day)
        s = brute.int_leaf(e, "dob.age")
        if c is not None and s is not None and abs(c - s) > 1:
            want.append((rec["partition"], rec["offset"], i, s, c))
    assert rows_of(T.supplied_age_mismatch(spark, base)) == srt(want)
    ids = collections.defaultdict(set)
    for _, _, e in profs:
        u, k = brute.text_leaf(e, "login.username"), brute.canonical(brute.text_leaf(e, "login.uuid"))
        if u is not None and k:
            ids[u].add(k)
    want = [(u, len(s), min(s)) for u, s in ids.items() if len(s) >= 2]
    assert rows_of(T.username_collisions(spark, base)) == srt(want)


def test_daily_distinct_and_record_counts(spark, base):
    per_day = collections.defaultdict(set)
    recs_of = collections.defaultdict(set)
    for rec, _, e in brute.profiles(path(base)):
        k = brute.canonical(brute.text_leaf(e, "login.uuid"))
        if k:
            per_day[rec["timestamp"].date()].add(k)
            recs_of[k].add((rec["partition"], rec["offset"]))
    got = {r.day: r.approx_ids for r in T.approx_distinct_profiles_daily(spark, base).collect()}
    assert set(got) == set(per_day)
    for d, s in per_day.items():
        assert abs(got[d] - len(s)) <= 0.05 * len(s)
    for r in T.most_updated_profiles(spark, base).collect():
        assert r.n_records == len(recs_of[r.profile_id])


def test_table_as_of(spark, base):
    from tests.test_profile_table import candidates, latest

    at = dt.datetime(2026, 3, 8)
    lat = latest([(o, r) for o, r in candidates(base) if o[0] <= at])
    store = {r["profile_id"]: r for r in pq.read_table(f"{base}/profile_store.parquet").to_pylist()}
    store.update(lat)
    want = sorted(tuple(r[c] for c in schemas.PROFILE_COLUMNS) for r in store.values())
    got = sorted(tuple(r) for r in PT.profile_table_as_of(spark, base).select(*schemas.PROFILE_COLUMNS).collect())
    assert got == want


def test_registrations_by_year(spark, odd):
    docs = pq.read_table(f"{odd}/analytics_docs.parquet").to_pylist()
    c = collections.Counter()
    for d in docs:
        ts = brute.iso_instant(d["registered_at"])
        c[(ts.year if ts else None, d["country"])] += 1
    assert rows_of(A.registrations_by_year_country(spark, odd)) == srt((*k, n) for k, n in c.items())


def test_publish_round_trip(spark, odd):
    rows = {r.profile_id: r for r in PT.publish_profiles(spark, odd).collect()}
    store = pq.read_table(f"{odd}/profile_store.parquet").to_pylist()
    assert len(rows) == len(store)
    for s in store:
        m = rows[s["profile_id"]]
        assert m.key is None
        o = json.loads(bytes(m.value).decode("utf-8"))
        assert list(o) == ["results"] and len(o["results"]) == 1
        assert o["results"][0] == {c: s[c] for c in schemas.PROFILE_COLUMNS}


def test_new_vs_updated_stream(spark, odd):
    first = {}
    per_hour = collections.Counter()
    for rec, i, e in brute.profiles(path(odd)):
        k = brute.canonical(brute.text_leaf(e, "login.uuid"))
        if not k:
            continue
        order = (rec["timestamp"], rec["partition"], rec["offset"], i)
        hour = rec["timestamp"].replace(minute=0, second=0, microsecond=0)
        per_hour[hour] += 1
        if k not in first or order < first[k]:
            first[k] = order
    new = collections.Counter(o[0].replace(minute=0, second=0, microsecond=0) for o in first.values())
    want = [(h, new[h], n - new[h]) for h, n in per_hour.items()]
    assert rows_of(S.new_vs_updated_profiles_stream(spark, odd)) == srt(want)


def test_deduped_analytics_stream(spark, odd):
    seen = set()
    want = []
    for rec in sorted(brute.records(path(odd)), key=lambda r: (r["partition"], r["offset"])):
        v = rec["value"]
        if v is None or v in seen:
            continue
        seen.add(v)
        for e in brute.elements(v) or []:
            def t(p, e=e):
                return brute.text_leaf(e, p)

            want.append((t("login.uuid"), t("gender"), brute.join_ws(" ", t("name.last"), t("name.first")),
                         t("login.username"), brute.domain(t("email")), t("location.country"),
                         brute.age(t("dob.date"), AS_OF), t("registered.date")))
    assert rows_of(S.deduped_analytics_stream(spark, odd)) == srt(want)


def test_domain_migrations(spark, base):
    seq = collections.defaultdict(list)
    for rec, i, e in brute.profiles(path(base)):
        k = brute.canonical(brute.text_leaf(e, "login.uuid"))
        d = brute.domain(brute.text_leaf(e, "email"))
        if k and d is not None:
            seq[k].append(((rec["timestamp"], rec["partition"], rec["offset"], i), d.strip().lower()))
    moves = collections.defaultdict(list)
    for k, xs in seq.items():
        xs.sort()
        for (_, a), (_, b) in zip(xs, xs[1:]):
            if a != b:
                moves[(a, b)].append(k)
    want = [(a, b, len(ks), len(set(ks))) for (a, b), ks in moves.items()]
    assert rows_of(T.domain_migrations(spark, base)) == srt(want)
