"""Frequency reports over the analytics table: counts, ranks, top-k, shares, earliest rows.

Counts are two-phase hash aggregates, so a value that holds a large share of the rows is
combined map-side before the shuffle. Top-k is `orderBy().limit(k)`, planned as a
per-partition top-k followed by one small merge. Ties are broken by value (ascending by
code point), so every ranking is deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import iso_instant
from tidemark.operators.ranking import rank_rows
from tidemark.session import kept


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per non-null value of `column`: (column, n). Values compare exactly."""
    return df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))


def _count_order(column: str) -> list[Column]:
    return [F.col("n").desc(), F.col(column).asc()]


def ranked_counts(df: DataFrame, column: str) -> DataFrame:
    """Every non-null value with its count and rank (n descending, then value ascending)."""
    return rank_rows(value_counts(df, column), _count_order(column)).select(
        column, "n", "rank"
    )


def top_counts(df: DataFrame, column: str, k: int) -> DataFrame:
    """The k most frequent non-null values with rank 1..k (fewer when fewer exist)."""
    top = value_counts(df, column).orderBy(*_count_order(column)).limit(k)
    # At most k rows remain, so a window without partitioning is bounded here.
    return top.withColumn(
        "rank", F.row_number().over(_rank_window(column)).cast("int")
    )


def _rank_window(column: str) -> Window:
    return Window.orderBy(*_count_order(column))


def with_share(counts: DataFrame) -> DataFrame:
    """Add share = n / sum(n) over all rows of `counts`.

    The total is one number, computed by a two-phase aggregate and passed back as a literal. `counts` is
    read twice for that, so pass stored rows.
    """
    total = counts.agg(F.sum("n")).first()[0]
    return counts.withColumn("share", (F.col("n") / F.lit(total or 0)).cast("double"))


def gender_share(df: DataFrame) -> DataFrame:
    """Count and fraction of each non-null gender value; shares sum to 1."""
    return with_share(kept(value_counts(df, "gender"))).select("gender", "n", "share")


def top_domain_share(df: DataFrame, k: int = 3) -> DataFrame:
    """The k most frequent domains, each with its share among those k rows only."""
    top = kept(top_counts(df, "domain_name", k))
    return with_share(top).select("rank", "domain_name", "n", "share")


def top_domains(df: DataFrame, k: int = 3) -> DataFrame:
    """The k most frequent e-mail domains."""
    return top_counts(df, "domain_name", k).select("rank", "domain_name", "n")


def top_countries(df: DataFrame, k: int = 5) -> DataFrame:
    """The k countries with the most rows."""
    return top_counts(df, "country", k).select("rank", "country", "n")


def earliest_registrations(df: DataFrame, k: int = 5) -> DataFrame:
    """The k earliest registrations: instant ascending, nulls last, then username.

    Every row is a candidate, so a username can appear twice.
    """
    order = [F.col("registered_at").asc_nulls_last(), F.col("username").asc_nulls_last()]
    rows = df.select("username", iso_instant(F.col("registered_at")).alias("registered_at"))
    top = rows.orderBy(*order).limit(k)
    # At most k rows remain before the numbering window.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "username", "registered_at"
    )


def report_counts(df: DataFrame) -> DataFrame:
    """(report, value, n) for the three counted reports: domains, countries and genders.

    One aggregate serves all three: each row contributes one (report, value) pair per
    report whose value is non-null.
    """
    pairs = F.array(
        F.struct(F.lit("top_domains").alias("report"), F.col("domain_name").alias("value")),
        F.struct(F.lit("top_countries").alias("report"), F.col("country").alias("value")),
        F.struct(F.lit("gender_share").alias("report"), F.col("gender").alias("value")),
    )
    return (
        df.select(F.inline(pairs))
        .where(F.col("value").isNotNull())
        .groupBy("report", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def earliest_candidates(df: DataFrame, k: int = 5) -> DataFrame:
    """The k earliest (registered_at instant, username) rows; merging candidate sets of
    disjoint inputs and taking the k earliest again gives the k earliest of their union."""
    rows = df.select("username", iso_instant(F.col("registered_at")).alias("registered_at"))
    return earliest_of(rows, k)


def earliest_of(rows: DataFrame, k: int = 5) -> DataFrame:
    """The k earliest rows of (username, registered_at instant), nulls last."""
    order = [F.col("registered_at").asc_nulls_last(), F.col("username").asc_nulls_last()]
    return rows.select("username", "registered_at").orderBy(*order).limit(k)


def counted_reports(counts: DataFrame) -> DataFrame:
    """The three counted reports from `report_counts` output, which is read several times."""
    def top(report: str, k: int | None) -> DataFrame:
        c = counts.where(F.col("report") == report).select(F.col("value"), F.col("n"))
        if k is not None:
            c = c.orderBy(F.col("n").desc(), F.col("value").asc()).limit(k)
            # At most k rows remain before the numbering window.
            c = c.withColumn(
                "rank", F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("value").asc())).cast("int")
            )
        else:
            c = rank_rows(c, [F.col("n").desc(), F.col("value").asc()])
        return c.withColumn("report", F.lit(report))

    doms = with_share(top("top_domains", 3))
    ctry = top("top_countries", 5).withColumn("share", F.lit(None).cast("double"))
    gend = with_share(top("gender_share", None))
    return (
        doms.unionByName(ctry).unionByName(gend)
        .withColumn("registered_at", F.lit(None).cast("timestamp"))
        .select("report", "rank", "value", F.col("n").cast("long").alias("n"), "share", "registered_at")
    )


def earliest_report(earliest: DataFrame, k: int = 5) -> DataFrame:
    """The report of the k earliest registrations, from the candidates of disjoint inputs."""
    order = [F.col("registered_at").asc_nulls_last(), F.col("username").asc_nulls_last()]
    return earliest_of(earliest, k).select(
        F.lit("earliest_registrations").alias("report"),
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        F.col("username").alias("value"), F.lit(None).cast("long").alias("n"),
        F.lit(None).cast("double").alias("share"), "registered_at",
    )


def dashboard_reports(df: DataFrame) -> DataFrame:
    """The four dashboard reports in one long table keyed by (report, rank).

    top_domains (share among the three shown), top_countries (share null), gender_share
    (all non-null genders) and earliest_registrations (value is the username).
    """
    # The counts hold one row per distinct value; materialise them once so that the three
    # counted reports and their totals read the small table instead of rescanning the input.
    counts = kept(report_counts(df))
    return counted_reports(counts).unionByName(earliest_report(earliest_candidates(df)))
