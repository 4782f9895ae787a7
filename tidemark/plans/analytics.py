"""Reports over the stored analytics collection (`analytics_docs`).

Every row counts, repeated documents included, unless a report says otherwise. Values are
compared exactly: case, surrounding spaces and the empty text make distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import is_uuid, iso_instant, utc_day
from tidemark.operators import reports
from tidemark.session import kept
from tidemark.sources.tables import read_analytics_docs, stored_analytics_scan as _scan, table_path

ANALYTICS = "analytics_docs"
DOC_COLUMNS = [
    "profile_id", "full_name", "domain_name", "gender", "country", "age", "username",
    "registered_at",
]


def _docs(spark: SparkSession, base: str) -> DataFrame:
    return read_analytics_docs(spark, table_path(base, ANALYTICS))


def stored_analytics_scan(spark: SparkSession, base: str | None, fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Every stored document with the declared schema and an integer age.

    With another format than Parquet, `base` is the collection's own path or table name, or None for a store that
    `options` name.
    """
    return _scan(spark, table_path(base, ANALYTICS) if fmt == "parquet" else base, fmt, options)


def domain_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows per non-null e-mail domain with rank (n descending, then domain)."""
    return reports.ranked_counts(_docs(spark, base), "domain_name")


def country_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows per non-null country with rank (n descending, then country)."""
    return reports.ranked_counts(_docs(spark, base), "country")


def gender_share(spark: SparkSession, base: str) -> DataFrame:
    """Count and share of each non-null gender value."""
    return reports.gender_share(_docs(spark, base))


def top_domain_share(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """Top k domains with their share among those k, as in the dashboard's domain pie."""
    return reports.top_domain_share(_docs(spark, base), k)


def top_countries(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The k countries with the most registrations."""
    return reports.top_countries(_docs(spark, base), k)


def earliest_registrations(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Usernames of the k earliest registrations."""
    return reports.earliest_registrations(_docs(spark, base), k)


def dashboard_reports(spark: SparkSession, base: str) -> DataFrame:
    """The dashboard's four reports in one table keyed by (report, rank)."""
    return reports.dashboard_reports(_docs(spark, base))


def age_decade_by_gender(spark: SparkSession, base: str) -> DataFrame:
    """Rows per age decade (floor(age / 10) * 10) and gender; nulls form their own groups."""
    df = _docs(spark, base)
    decade = (F.floor(F.col("age") / 10) * 10).cast("int")
    return df.groupBy(decade.alias("decade"), "gender").agg(F.count(F.lit(1)).alias("n"))


def gender_share_by_country(spark: SparkSession, base: str) -> DataFrame:
    """Within each country, count and share of each gender (non-null country and gender)."""
    df = _docs(spark, base).where(F.col("country").isNotNull() & F.col("gender").isNotNull())
    counts = df.groupBy("country", "gender").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("country").agg(F.sum("n").alias("_total"))
    return counts.join(totals, "country").select(
        "country", "gender", "n", (F.col("n") / F.col("_total")).alias("share")
    )


def registrations_by_year_country(spark: SparkSession, base: str) -> DataFrame:
    """Rows per UTC registration year (null when unreadable) and country."""
    df = _docs(spark, base)
    year = F.year(utc_day(iso_instant(F.col("registered_at")))).cast("int")
    return df.groupBy(year.alias("year"), "country").agg(F.count(F.lit(1)).alias("n"))


def insert_day(doc_id: str = "_id") -> F.Column:
    """UTC day of a document's insert time, encoded in the first 8 hex digits of its id."""
    seconds = F.conv(F.substring(F.col(doc_id), 1, 8), 16, 10).cast("long")
    return F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))


def daily_domain_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows per insert day and e-mail domain, to follow domain trends over time."""
    df = _docs(spark, base)
    return df.groupBy(insert_day().alias("day"), "domain_name").agg(
        F.count(F.lit(1)).alias("n")
    )


def analytics_duplicate_docs(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents identical in every column but _id (nulls equal), with copies.

    Grouping treats two nulls as equal and compares text byte for byte. The aggregate is
    two-phase, so a heavily repeated document is combined before the shuffle.
    """
    df = _docs(spark, base)
    return (
        df.groupBy(*DOC_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"), F.min("_id").alias("first_id"))
        .where(F.col("copies") >= 2)
    )


def population_gap_report(spark: SparkSession, base: str) -> DataFrame:
    """Why the analytics collection holds more rows than the keyed table would.

    Each row takes the first matching category: repeat, no_key, no_age, child, eligible.
    All rows of a group of identical documents share the later categories, and all but the
    one with the smallest _id are repeats, so one aggregate per group yields the counts
    without a window over a possibly large group.
    """
    df = _docs(spark, base)
    groups = df.groupBy(*DOC_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    category = (
        F.when(F.col("profile_id").isNull() | ~is_uuid(F.col("profile_id")), "no_key")
        .when(F.col("age").isNull(), "no_age")
        .when(F.col("age") <= 13, "child")
        .otherwise("eligible")
    )
    first = F.struct(category.alias("category"), F.lit(1).cast("long").alias("n"))
    repeats = F.struct(F.lit("repeat").alias("category"), (F.col("copies") - 1).alias("n"))
    return (
        groups.select(F.inline(F.array(first, repeats)))
        .groupBy("category")
        .agg(F.sum("n").cast("long").alias("n"))
        .where(F.col("n") > 0)
    )


def approx_age_quantiles(
    spark: SparkSession, base: str, accuracy: int = 10_000
) -> DataFrame:
    """Age quantiles at 0.1, 0.25, 0.5, 0.75 and 0.9 with rank error at most n / accuracy.

    `percentile_approx` keeps a bounded-size summary per partition and merges them, so no
    task ever sorts the whole population.
    """
    probs = [0.1, 0.25, 0.5, 0.75, 0.9]
    df = _docs(spark, base).where(F.col("age").isNotNull())
    agg = df.agg(
        F.percentile_approx("age", probs, accuracy).alias("q"), F.count(F.lit(1)).alias("n")
    ).where(F.col("n") > 0)
    return agg.select(
        F.posexplode(F.col("q")).alias("i", "age")
    ).select(
        F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1).alias("p"),
        F.col("age").cast("double").alias("age"),
    )


def approx_heavy_domains(
    spark: SparkSession, base: str, min_share: float = 0.05
) -> DataFrame:
    """Domains holding at least `min_share` of the rows with a non-null domain.

    The per-domain counts are combined map-side, so the shuffle carries one row per
    distinct domain and task; the counts are then exact, well inside the allowed error.
    """
    counts = kept(reports.value_counts(_docs(spark, base), "domain_name"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.where(F.col("n") >= F.lit(min_share * total)).select(
        "domain_name", F.col("n").alias("approx_n")
    )


# Reference SQL (DuckDB) stating the results of the exact analytics reports.
DOMAIN_COUNTS_SQL = """
SELECT domain_name, n, CAST(row_number() OVER (ORDER BY n DESC, domain_name) AS INTEGER) AS rank
FROM (SELECT domain_name, count(*) AS n FROM analytics_docs
      WHERE domain_name IS NOT NULL GROUP BY domain_name)
"""

COUNTRY_COUNTS_SQL = """
SELECT country, n, CAST(row_number() OVER (ORDER BY n DESC, country) AS INTEGER) AS rank
FROM (SELECT country, count(*) AS n FROM analytics_docs
      WHERE country IS NOT NULL GROUP BY country)
"""

GENDER_SHARE_SQL = """
SELECT gender, n, n / sum(n) OVER () AS share
FROM (SELECT gender, count(*) AS n FROM analytics_docs WHERE gender IS NOT NULL GROUP BY gender)
"""

TOP_COUNTRIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, country) AS INTEGER) AS rank, country, n
FROM (SELECT country, count(*) AS n FROM analytics_docs
      WHERE country IS NOT NULL GROUP BY country)
ORDER BY n DESC, country LIMIT 5
"""

TOP_DOMAIN_SHARE_SQL = """
WITH top AS (
  SELECT domain_name, count(*) AS n FROM analytics_docs WHERE domain_name IS NOT NULL
  GROUP BY domain_name ORDER BY n DESC, domain_name LIMIT 3)
SELECT CAST(row_number() OVER (ORDER BY n DESC, domain_name) AS INTEGER) AS rank,
       domain_name, n, n / sum(n) OVER () AS share
FROM top
"""

AGE_DECADE_BY_GENDER_SQL = """
SELECT CAST(floor(age / 10) * 10 AS INTEGER) AS decade, gender, count(*) AS n
FROM analytics_docs GROUP BY ALL
"""

GENDER_SHARE_BY_COUNTRY_SQL = """
SELECT country, gender, n, n / sum(n) OVER (PARTITION BY country) AS share
FROM (SELECT country, gender, count(*) AS n FROM analytics_docs
      WHERE country IS NOT NULL AND gender IS NOT NULL GROUP BY ALL)
"""

DAILY_DOMAIN_COUNTS_SQL = """
SELECT CAST(to_timestamp(CAST(('0x' || substr(_id, 1, 8)) AS BIGINT)) AT TIME ZONE 'UTC' AS DATE)
         AS day,
       domain_name, count(*) AS n
FROM analytics_docs GROUP BY ALL
"""

ANALYTICS_DUPLICATE_DOCS_SQL = """
SELECT profile_id, full_name, domain_name, gender, country, age, username, registered_at,
       count(*) AS copies, min(_id) AS first_id
FROM analytics_docs
GROUP BY profile_id, full_name, domain_name, gender, country, age, username, registered_at
HAVING count(*) >= 2
"""

POPULATION_GAP_REPORT_SQL = """
WITH t AS (
  SELECT *, _id > min(_id) OVER (PARTITION BY profile_id, full_name, domain_name, gender,
                                 country, age, username, registered_at) AS is_repeat
  FROM analytics_docs)
SELECT CASE WHEN is_repeat THEN 'repeat'
            WHEN profile_id IS NULL OR NOT regexp_full_match(profile_id,
              '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
              THEN 'no_key'
            WHEN age IS NULL THEN 'no_age'
            WHEN age <= 13 THEN 'child'
            ELSE 'eligible' END AS category,
       count(*) AS n
FROM t GROUP BY 1
"""

STORED_ANALYTICS_SCAN_SQL = """
SELECT _id, profile_id, full_name, domain_name, gender, country, CAST(age AS INTEGER) AS age,
       username, registered_at
FROM analytics_docs
"""
