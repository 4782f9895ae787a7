"""Property test of the parse rules on generated envelopes (all values invented here)."""

import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute
from tidemark import schemas
from tidemark.operators import messages as M

texts = st.one_of(st.none(), st.text(alphabet="abcXYZ é@-", max_size=6), st.integers(-999, 99999))
ages = st.one_of(st.none(), st.integers(-5, 130), st.just("bad"))


def node(fields):
    """An object with a random subset of `fields`, or a wrong kind in its place."""
    obj = st.fixed_dictionaries({}, optional=fields)
    return st.one_of(obj, st.none(), st.text(max_size=3))


profile = st.fixed_dictionaries(
    {},
    optional={
        "gender": texts,
        "name": node({"title": texts, "first": texts, "last": texts}),
        "location": node({
            "street": node({"number": texts, "name": texts}),
            "city": texts, "state": texts, "postcode": texts, "country": texts,
        }),
        "email": texts,
        "login": node({"uuid": texts, "username": texts}),
        "dob": node({"date": texts, "age": ages}),
        "registered": node({"date": texts, "age": ages}),
        "phone": texts,
        "nat": texts,
        "extra_flags": st.booleans(),
    },
)
element = st.one_of(profile, st.none(), st.integers(0, 9))
envelope = st.one_of(
    st.fixed_dictionaries({"results": st.lists(element, max_size=4)}, optional={"meta": st.integers()}),
    st.fixed_dictionaries({"results": st.one_of(st.none(), st.integers(), profile)}),
    st.fixed_dictionaries({"RESULTS": st.lists(profile, max_size=2)}),
)


@settings(max_examples=40, deadline=None)
@given(st.lists(envelope, min_size=1, max_size=8))
def test_flatten_matches_rules(spark, envelopes):
    payloads = [json.dumps(e).encode("utf-8") for e in envelopes]
    rows = [(0, i, dt.datetime(2026, 3, 1), p) for i, p in enumerate(payloads)]
    recs = spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp, value binary")
    got = {(r[1], r[2]): tuple(r[3:]) for r in M.flat_profiles(recs).collect()}
    want = {}
    for i, p in enumerate(payloads):
        for pos, e in enumerate(brute.elements(p) or []):
            vals = []
            for path in schemas.LEAF_PATHS:
                dotted = ".".join(path)
                get = brute.int_leaf if dotted in ("dob.age", "registered.age") else brute.text_leaf
                vals.append(get(e, dotted))
            want[(i, pos)] = tuple(vals)
    assert got == want
    counts = dict(recs.select("offset", M.profile_count(recs["value"]).alias("n")).collect())
    assert counts == {i: len(brute.elements(p) or []) for i, p in enumerate(payloads)}


dates = st.one_of(
    st.none(), st.just("junk"), st.just("1990"), st.just("2010-13-01"),
    st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2030, 12, 31)).map(
        lambda d: d.isoformat() + "T08:30:00.000Z"
    ),
)
emails = st.one_of(st.none(), st.text(alphabet="ab@. X", max_size=8))
person = st.fixed_dictionaries(
    {},
    optional={
        "name": st.fixed_dictionaries({}, optional={"first": texts, "last": texts}),
        "email": emails,
        "dob": st.fixed_dictionaries({}, optional={"date": dates}),
        "login": st.fixed_dictionaries({}, optional={"uuid": texts, "username": texts}),
        "location": st.fixed_dictionaries({}, optional={"country": texts}),
        "registered": st.fixed_dictionaries({}, optional={"date": texts}),
        "gender": texts,
    },
)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.lists(person, min_size=1, max_size=3), min_size=1, max_size=6))
def test_analytics_projection_matches_rules(spark, groups):
    from tidemark.streaming.jobs import analytics_rows

    payloads = [json.dumps({"results": g}).encode("utf-8") for g in groups]
    rows = [(0, i, dt.datetime(2026, 3, 1), p) for i, p in enumerate(payloads)]
    recs = spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp, value binary")
    got = sorted((tuple(r) for r in analytics_rows(recs, "2026-03-15").collect()), key=repr)
    want = []
    for p in payloads:
        for e in brute.elements(p):
            def t(path, e=e):
                return brute.text_leaf(e, path)

            want.append((t("login.uuid"), t("gender"), brute.join_ws(" ", t("name.last"), t("name.first")),
                         t("login.username"), brute.domain(t("email")), t("location.country"),
                         brute.age(t("dob.date"), dt.date(2026, 3, 15)), t("registered.date")))
    assert got == sorted(want, key=repr)
