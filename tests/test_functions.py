"""Column functions and parse rules on hand-written payloads (all invented for the tests)."""

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from tidemark.functions import age_years, birth_date, canonical_uuid, email_domain, iso_instant
from tidemark.operators import messages as M
from tidemark.operators import profiles as P
from tidemark.plans.topic import email_issue

# An ordinary made-up profile with numbers in text leaves, a misleading dob.age and an
# unknown key.
ORDINARY = (
    '{"results": [{"gender": "female", "name": {"title": "Ms", "first": "Zoë", "last": "Martin"},'
    ' "location": {"street": {"number": 12, "name": "Rue Haute"}, "city": "Lyon", "state": "Rhône",'
    ' "postcode": 69001, "country": "France"}, "email": "zoe@alpha.example",'
    ' "login": {"uuid": "00000000-0000-4000-8000-000000000001", "username": "zmartin"},'
    ' "dob": {"date": "1990-05-06T23:30:00.000Z", "age": 99},'
    ' "registered": {"date": "2010-01-01T01:00:00.123Z", "age": 13}, "phone": "555-0100", "nat": "FR"}],'
    ' "extra": {"page": 1}}'
)

SHAPES = [
    (b"nope", 0), (b'{"results":[{"nat":"FR"}', 0), (b'{"error":"x"}', 0), (b'{"results":null}', 0),
    (b'{"results":[]}', 0), (b'{"RESULTS":[{"nat":"FR"}]}', 0), (b'{"results":{"nat":"FR"}}', 0),
    (b'{"results":[{"nat":"FR"},7]}', 0), (b'{"results":[null]}', 1), (b'{"results":[{}]}', 1),
    (b'{"results":[{"nat":"FR","name":"flat"}]}', 1),
    (b'{"results":[{"nat":"FR","dob":{"age":"bad"}},{"nat":"DE"}]}', 2),
    (b"\xef\xbb\xbf{\"results\":[{\"nat\":\"FR\"}]}", 0), (b'{"results":[{"nat":"\xff"}]}', 0),
    (b"", 0), (None, 0),
]


def _records(spark, payloads):
    rows = [(0, i, dt.datetime(2026, 3, 1), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp, value binary")


def test_payload_shapes(spark):
    df = _records(spark, [p for p, _ in SHAPES])
    got = dict(df.select("offset", M.profile_count(F.col("value")).alias("n")).collect())
    assert [got[i] for i in range(len(SHAPES))] == [n for _, n in SHAPES]
    ex = M.explode_profiles(df).groupBy("offset").count().collect()
    assert {r["offset"]: r["count"] for r in ex} == {i: n for i, (_, n) in enumerate(SHAPES) if n}


def test_wrong_kinds_null_only_their_leaf(spark):
    df = _records(spark, [SHAPES[10][0], SHAPES[11][0]])
    rows = M.explode_profiles(df).select("offset", "position", "p.name.first", "p.nat", "p.dob.age").orderBy("offset", "position").collect()
    assert [tuple(r) for r in rows] == [(0, 0, None, "FR", None), (1, 0, None, "FR", None), (1, 1, None, "DE", None)]


def test_ordinary_profile(spark):
    df = _records(spark, [ORDINARY.encode()])
    ex = M.explode_profiles(df, P.PROFILE_LEAVES + ["email"])
    a = ex.select(*P.analytics_columns("2024-01-01")).first()
    assert (a.full_name, a.domain_name, a.age) == ("Martin Zoë", "alpha.example", 34)
    p = ex.select(*P.profile_columns("2024-01-01")).first()
    assert p.email == "7fe1a3f009667cd91d7d13773a34a725dda32f8bc938ab981d34475602d44e74"
    assert p.phone == "6553afa64d1cd3aa6697b5947ff4e3389d237464e4cdcd1e7f83d2a40a5f348b"
    assert p.full_address == "d220bf2522e59e8ec3af26a9dda8db11240feee4f32602c6ee098f13c64ee57b"
    assert p.full_address == hashlib.sha256("Lyon, Rhône, France".encode()).hexdigest()


def test_ages_and_dates(spark):
    df = spark.createDataFrame(
        [("2010-07-06",), ("2010-07-05",), ("2000-02-29",), ("2030-01-01",), ("junk",), (None,), ("1990",), ("1990-13-01",)],
        "d string",
    )
    got = [r[0] for r in df.select(age_years(birth_date(F.col("d")), "2024-01-01")).collect()]
    assert got == [13, 14, 24, -6, None, None, 34, None]


def test_iso_instant(spark):
    texts = ["2010-01-01T01:00:00.123Z", "2010-01-01T01:00:00+02:00", "2010-01-01", "2010-01-01T01:00:00",
             "2010-02-30", "junk", None, "2010-01-01T25:00:00Z", "1990"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(F.unix_micros(iso_instant(F.col("t")))).collect()]
    epoch = dt.datetime(1970, 1, 1)

    def us(x):
        return int((x - epoch) / dt.timedelta(microseconds=1))

    assert got == [
        us(dt.datetime(2010, 1, 1, 1, 0, 0, 123000)), us(dt.datetime(2009, 12, 31, 23)),
        us(dt.datetime(2010, 1, 1)), us(dt.datetime(2010, 1, 1, 1)), None, None, None, None, None,
    ]


def test_domain_uuid_and_email_issues(spark):
    df = spark.createDataFrame(
        [("x",), ("x@",), ("a@b@c",), (None,), (" a@b.c",), ("@b.c",), ("a@B.c",), ("a@b.c",)], "e string"
    )
    rows = df.select(email_domain(F.col("e")), email_issue(F.col("e"))).collect()
    assert [tuple(r) for r in rows] == [
        (None, "no_at"), ("", "empty_domain"), ("b", "multiple_at"), (None, "missing"),
        ("b.c", "untrimmed"), ("b.c", "empty_local"), ("B.c", "upper_case_domain"), ("b.c", None),
    ]
    u = spark.createDataFrame(
        [("00000000-0000-4000-8000-00000000000A",), ("not-a-uuid",), ("0000000000004000800000000000000a",), (None,)], "u string"
    )
    assert [r[0] for r in u.select(canonical_uuid(F.col("u"))).collect()] == [
        "00000000-0000-4000-8000-00000000000a", None, None, None
    ]


def test_pseudonymise_and_conform(spark):
    df = spark.createDataFrame(
        [("00000000-0000-4000-8000-00000000000A", "a@b.c", None, "", 14.0), ("not-a-uuid", None, "1", "x", None)],
        "profile_id string, email string, phone string, full_address string, age double",
    )
    out = P.conform_types(P.pseudonymise(df)).collect()
    assert out[0].profile_id == "00000000-0000-4000-8000-00000000000a" and out[1].profile_id is None
    assert out[0].email == hashlib.sha256(b"a@b.c").hexdigest() and out[1].email is None
    assert out[0].full_address == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert out[0].age == 14 and out[1].age is None
