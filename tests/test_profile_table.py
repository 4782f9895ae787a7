"""Keyed profile table, history and identity jobs against brute-force Python versions."""

import collections
import datetime as dt

import pyarrow.parquet as pq
import pytest

from tests import brute
from tidemark import schemas
from tidemark.plans import identity as ID
from tidemark.plans import profile_table as PT

AS_OF = dt.date(2026, 3, 15)


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def base(request, odd, sf001):
    return odd if request.param == "odd" else sf001


def candidates(base):
    out = []
    for rec, i, e in brute.profiles(f"{base}/profile_messages.parquet"):
        def t(p, e=e):
            return brute.text_leaf(e, p)

        a = brute.age(t("dob.date"), AS_OF)
        k = brute.canonical(t("login.uuid"))
        if a is None or a <= 13 or k is None:
            continue
        row = {
            "profile_id": k, "title": t("name.title"), "gender": t("gender"), "birthday": t("dob.date"),
            "city": t("location.city"), "country": t("location.country"), "state": t("location.state"),
            "full_name": brute.join_ws(" ", t("name.last"), t("name.first")), "username": t("login.username"),
            "email": brute.sha(t("email")), "phone": brute.sha(t("phone")),
            "full_address": brute.sha(brute.join_ws(", ", t("location.city"), t("location.state"), t("location.country"))),
            "age": a, "registered_at": t("registered.date"), "nationality": t("nat"),
        }
        out.append(((rec["timestamp"], rec["partition"], rec["offset"], i), row))
    return out


def latest(cands):
    best = {}
    for order, row in cands:
        k = row["profile_id"]
        if k not in best or order > best[k][0]:
            best[k] = (order, row)
    return {k: v[1] for k, v in best.items()}


def as_tuples(rows):
    return sorted(tuple(r[c] for c in schemas.PROFILE_COLUMNS) for r in rows)


def test_latest_and_merged(spark, base):
    cands = candidates(base)
    lat = latest(cands)
    got = [r.asDict() for r in PT.latest_profile_per_key(spark, base).collect()]
    assert as_tuples(got) == as_tuples(lat.values())
    store = {r["profile_id"]: r for r in pq.read_table(f"{base}/profile_store.parquet").to_pylist()}
    merged = dict(store)
    merged.update(lat)
    got = [r.asDict() for r in PT.merged_profile_table(spark, base).collect()]
    assert as_tuples(got) == as_tuples(merged.values())
    diff = {r.profile_id: (r.status, list(r.changed_columns)) for r in PT.store_vs_stream_diff(spark, base).collect()}
    for k in set(store) | set(lat):
        if k not in store:
            assert diff[k] == ("new", [])
        elif k not in lat:
            assert diff[k] == ("untouched", [])
        else:
            ch = sorted(c for c in schemas.PROFILE_COLUMNS if store[k][c] != lat[k][c])
            assert diff[k] == (("changed", ch) if ch else ("same", []))


def test_history_and_changes(spark, base):
    cands = candidates(base)
    uniq = {}
    for order, row in cands:
        uniq[(order[1], order[2], order[3])] = (order, row)
    by_key = collections.defaultdict(list)
    for order, row in uniq.values():
        by_key[row["profile_id"]].append((order, row))
    want_hist, want_changes = [], []
    for k, vs in by_key.items():
        vs.sort(key=lambda x: x[0])
        for i, (order, row) in enumerate(vs):
            nxt = vs[i + 1][0][0] if i + 1 < len(vs) else None
            want_hist.append((k, i + 1, order[0], nxt, nxt is None, row["country"], row["email"]))
            if i:
                prev = vs[i - 1][1]
                for c in PT.CHANGE_COLUMNS:
                    if prev[c] != row[c]:
                        want_changes.append((k, i + 1, c, prev[c], row[c], order[0]))
    got = sorted(
        (r.profile_id, r.version, r.valid_from, r.valid_to, r.is_current, r.country, r.email)
        for r in PT.profile_change_history(spark, base).collect()
    )
    assert got == sorted(want_hist)
    got = [tuple(r) for r in PT.profile_field_changes(spark, base).collect()]
    assert sorted(got, key=repr) == sorted(want_changes, key=repr)


def test_identity_clusters_union_find(spark, base):
    store = pq.read_table(f"{base}/profile_store.parquet").to_pylist()
    rows = [(r["profile_id"], r["email"], r["phone"]) for r in store]
    rows += [(row["profile_id"], row["email"], row["phone"]) for _, row in candidates(base)]
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, _, _ in rows:
        parent.setdefault(i, i)
    owner = {}
    for i, e, p in rows:
        for attr in (("e", e), ("p", p)):
            if attr[1] is None:
                continue
            if attr in owner:
                a, b = find(owner[attr]), find(i)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[attr] = i
    comp = collections.defaultdict(list)
    for i in parent:
        comp[find(i)].append(i)
    want = sorted((i, min(m), len(m)) for m in comp.values() for i in m)
    assert sorted(tuple(r) for r in ID.identity_clusters(spark, base).collect()) == want


def test_reidentification(spark, base):
    raw = {brute.sha(brute.text_leaf(e, "email")) for _, _, e in brute.profiles(f"{base}/profile_messages.parquet")}
    store = pq.read_table(f"{base}/profile_store.parquet").to_pylist()
    want = sorted((r["profile_id"], r["email"] in raw) for r in store if r["email"] is not None)
    got = sorted((r.profile_id, r.reidentified) for r in ID.digest_reidentification_audit(spark, base).collect())
    assert got == want


def test_gender_holdout_accuracy(spark, sf001):
    from pyspark.sql import functions as F

    hold = ((F.col("partition") + F.col("offset") + F.col("position")) % 5) == 0
    rows = ID.gender_profiles(spark, sf001).where(F.col("label").isNotNull() & hold).select("partition", "offset", "position", "label")
    pred = ID.gender_imputation(spark, sf001, holdout=hold)
    j = rows.join(pred, ["partition", "offset", "position"])
    total = j.count()
    right = j.where(F.col("label") == F.col("predicted_gender")).count()
    assert total > 0 and right / total >= 0.85
