"""Analytics reports against their reference SQL, run by DuckDB over the same tables."""

import math

import duckdb
import pytest

from tidemark.plans import analytics as A

CASES = [
    ("stored_analytics_scan", A.STORED_ANALYTICS_SCAN_SQL),
    ("domain_counts", A.DOMAIN_COUNTS_SQL),
    ("country_counts", A.COUNTRY_COUNTS_SQL),
    ("gender_share", A.GENDER_SHARE_SQL),
    ("top_domain_share", A.TOP_DOMAIN_SHARE_SQL),
    ("top_countries", A.TOP_COUNTRIES_SQL),
    ("age_decade_by_gender", A.AGE_DECADE_BY_GENDER_SQL),
    ("gender_share_by_country", A.GENDER_SHARE_BY_COUNTRY_SQL),
    ("daily_domain_counts", A.DAILY_DOMAIN_COUNTS_SQL),
    ("analytics_duplicate_docs", A.ANALYTICS_DUPLICATE_DOCS_SQL),
    ("population_gap_report", A.POPULATION_GAP_REPORT_SQL),
]


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    return v


def canon(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def duck(base, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW analytics_docs AS SELECT * FROM read_parquet('{base}/analytics_docs.parquet')")
    return con.sql(sql).fetchall()


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_against_reference_sql(spark, name, sql, folder, sf01, odd):
    base = sf01 if folder == "sf0.01" else odd
    got = [tuple(r) for r in getattr(A, name)(spark, base).collect()]
    assert canon(got) == canon(duck(base, sql))


def test_shares_sum_to_one(spark, odd):
    rows = A.gender_share(spark, odd).collect()
    assert math.isclose(sum(r.share for r in rows), 1.0)


def test_earliest_and_dashboard(spark, odd):
    import pyarrow.parquet as pq

    from tests.brute import iso_instant

    docs = pq.read_table(f"{odd}/analytics_docs.parquet").to_pylist()
    key = [(iso_instant(d["registered_at"]), d["username"]) for d in docs]
    key.sort(key=lambda t: (t[0] is None, t[0] or 0, t[1] is None, t[1] or ""))
    got = [(r.registered_at, r.username) for r in A.earliest_registrations(spark, odd).orderBy("rank").collect()]
    assert got == key[:5]
    dash = A.dashboard_reports(spark, odd).collect()
    reports = {r.report for r in dash}
    assert reports == {"top_domains", "top_countries", "gender_share", "earliest_registrations"}
    assert [r.value for r in sorted((r for r in dash if r.report == "earliest_registrations"), key=lambda r: r.rank)] == [
        u for _, u in key[:5]
    ]


def test_approximate_reports(spark, sf01):
    import pyarrow.parquet as pq

    docs = pq.read_table(f"{sf01}/analytics_docs.parquet").to_pylist()
    ages = sorted(d["age"] for d in docs if d["age"] is not None)
    n = len(ages)
    for r in A.approx_age_quantiles(spark, sf01).collect():
        target = math.ceil(r.p * n)
        ranks = [i + 1 for i, a in enumerate(ages) if a == r.age]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n
    doms = [d["domain_name"] for d in docs if d["domain_name"] is not None]
    N = len(doms)
    heavy = {r.domain_name: r.approx_n for r in A.approx_heavy_domains(spark, sf01).collect()}
    for d in set(doms):
        c = doms.count(d)
        if c >= 0.05 * N:
            assert abs(heavy[d] - c) <= 0.005 * N
        if c < 0.04 * N:
            assert d not in heavy
