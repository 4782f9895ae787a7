"""Plan shape: stateless transforms stay in the JVM without shuffles, top-k is bounded,
scans read only the needed columns."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.operators import messages as M
from tidemark.operators import profiles as P
from tidemark.operators import reports
from tidemark.plans import analytics as A
from tidemark.sources.topic_sink import envelope_messages
from tidemark.sources.tables import read_topic

def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

def test_stateless_transforms_have_no_exchange_or_python(spark, sf001):
    recs = read_topic(spark, f"{sf001}/profile_messages.parquet")
    ex = M.explode_profiles(recs, P.PROFILE_LEAVES)
    rows = P.key_not_null_filter(P.age_filter(ex.select(*P.keyed_profile_columns("2026-03-15"))))
    text = plan(rows)
    assert "Exchange" not in text
    assert "Python" not in text and "ArrowEval" not in text
    assert "ReadSchema: struct<value:binary>" in text

def test_top_k_is_take_ordered(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/analytics_docs.parquet")
    top = reports.value_counts(docs, "country").orderBy(F.col("n").desc(), "country").limit(5)
    assert "TakeOrderedAndProject" in plan(top)

def test_report_scan_is_pruned(spark, sf001):
    text = plan(A.age_decade_by_gender(spark, sf001))
    assert "ReadSchema: struct<gender:string,age:double>" in text

names = st.one_of(st.none(), st.text(max_size=12))

@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(names, names, st.one_of(st.none(), st.integers(-5, 120))), min_size=1, max_size=5))
def test_envelope_round_trip(spark, rows):
    cols = ["profile_id", "gender", "age"]
    data = [(f"id{i}", g, a) for i, (_, g, a) in enumerate(rows)]
    df = spark.createDataFrame(data, "profile_id string, gender string, age int")
    msgs = envelope_messages(df, cols, keep=["profile_id"])
    schema = "results array<struct<profile_id:string,gender:string,age:int>>"
    back = msgs.select(F.inline(F.from_json(F.col("value").cast("string"), schema)["results"])).collect()
    assert sorted(tuple(r) for r in back) == sorted(data, key=lambda t: t[0])

@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(max_size=20)), min_size=1, max_size=6))
def test_digests_equal_hashlib(spark, texts):
    import hashlib

    from tidemark.functions import sha256_hex

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(sha256_hex(F.col("t"))).collect()]
    want = [None if t is None else hashlib.sha256(t.encode("utf-8")).hexdigest() for t in texts]
    assert got == want

def test_schema_has_34_leaves():
    assert len(schemas.LEAF_PATHS) == 34
    assert schemas.envelope_schema(["login.uuid"]).simpleString() == "struct<results:array<struct<login:struct<uuid:string>>>>"


def test_results_do_not_depend_on_session_time_zone(spark, odd):
    from pyspark.sql import types as T

    from tidemark.plans import topic

    def norm(df):
        cols = [
            F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
            for f in df.schema.fields
        ]
        return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)

    jobs = [A.registrations_by_year_country, A.daily_domain_counts, A.earliest_registrations,
            topic.hourly_arrivals, topic.supplied_age_mismatch]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for tz in ["UTC", "America/Los_Angeles", "Asia/Kolkata"]:
            spark.conf.set("spark.sql.session.timeZone", tz)
            results.append([norm(j(spark, odd)) for j in jobs])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]


def test_pruned_parse_equals_full_parse(spark, odd):
    from tidemark.operators import messages as M
    from tidemark.sources.tables import read_topic

    recs = read_topic(spark, f"{odd}/profile_messages.parquet").select("partition", "offset", "timestamp", "value")
    for leaves in (P.PROFILE_LEAVES, P.ANALYTICS_LEAVES, ["login.uuid"], ["name.first", "dob.age", "picture.large"]):
        cols = [F.col("p." + leaf).alias(leaf) for leaf in leaves]
        key = ["partition", "offset", "position"]
        full = M.explode_profiles(recs).select(*key, *cols)
        pruned = M.explode_profiles(recs, leaves).select(*key, *cols)
        assert sorted(map(tuple, full.collect()), key=repr) == sorted(map(tuple, pruned.collect()), key=repr)


def test_version_windows_run_within_parts(spark, sf001):
    from tidemark.plans import profile_table

    text = plan(profile_table.versions(spark, sf001))
    windows = [line for line in text.splitlines() if "Window [" in line and "row_number" in line]
    assert windows and all("_part" in line for line in windows)
