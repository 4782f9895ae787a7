"""Projections of exploded profiles into the stored layouts, and the ingest filters.

Each projection takes rows from `messages.explode_profiles` (a struct column `p`) and
returns flat columns. The leaf lists let the parser skip every leaf a layout never reads.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import (
    age_years,
    birth_date,
    canonical_uuid,
    email_domain,
    full_address,
    full_name,
    sha256_hex,
)
from tidemark.operators.messages import explode_profiles, leaf
from tidemark.operators.upsert import ORDER

AsOf = str | _dt.date | Column | None

# Leaves read by the keyed profile layout.
PROFILE_LEAVES = [
    "name.title", "name.first", "name.last", "login.uuid", "login.username", "gender",
    "dob.date", "location.city", "location.country", "location.state", "email", "phone",
    "registered.date", "nat",
]
# Leaves read by the analytics layout.
ANALYTICS_LEAVES = [
    "login.uuid", "gender", "name.first", "name.last", "login.username", "email",
    "location.country", "dob.date", "registered.date",
]


def profile_age(as_of: AsOf) -> Column:
    """Rounded age in years from the date written at the start of dob.date."""
    return age_years(birth_date(leaf("dob.date")), as_of)


def analytics_columns(as_of: AsOf = None) -> list[Column]:
    """The eight analytics columns, unfiltered: raw key, derived name, domain and age."""
    return [
        leaf("login.uuid").alias("profile_id"),
        leaf("gender").alias("gender"),
        full_name(leaf("name.last"), leaf("name.first")).alias("full_name"),
        leaf("login.username").alias("username"),
        email_domain(leaf("email")).alias("domain_name"),
        leaf("location.country").alias("country"),
        profile_age(as_of).alias("age"),
        leaf("registered.date").alias("registered_at"),
    ]


def profile_columns(as_of: AsOf = None, key: Column | None = None) -> list[Column]:
    """The 15 keyed-table columns with e-mail, phone and address pseudonymised.

    `key` defaults to the raw login.uuid; the keyed table passes the canonical form.
    """
    return [
        (key if key is not None else leaf("login.uuid")).alias("profile_id"),
        leaf("name.title").alias("title"),
        leaf("gender").alias("gender"),
        leaf("dob.date").alias("birthday"),
        leaf("location.city").alias("city"),
        leaf("location.country").alias("country"),
        leaf("location.state").alias("state"),
        full_name(leaf("name.last"), leaf("name.first")).alias("full_name"),
        leaf("login.username").alias("username"),
        sha256_hex(leaf("email")).alias("email"),
        sha256_hex(leaf("phone")).alias("phone"),
        sha256_hex(
            full_address(leaf("location.city"), leaf("location.state"), leaf("location.country"))
        ).alias("full_address"),
        profile_age(as_of).alias("age"),
        leaf("registered.date").alias("registered_at"),
        leaf("nat").alias("nationality"),
    ]


def combined_columns(as_of: AsOf = None) -> list[Column]:
    """The documented 12-column layout: domain taken from the raw e-mail before hashing."""
    return [
        leaf("name.title").alias("title"),
        leaf("login.uuid").alias("profile_id"),
        leaf("gender").alias("gender"),
        full_name(leaf("name.last"), leaf("name.first")).alias("full_name"),
        leaf("login.username").alias("username"),
        sha256_hex(leaf("email")).alias("email"),
        email_domain(leaf("email")).alias("domain_name"),
        sha256_hex(leaf("phone")).alias("phone"),
        sha256_hex(
            full_address(leaf("location.city"), leaf("location.state"), leaf("location.country"))
        ).alias("full_address"),
        profile_age(as_of).alias("age"),
        leaf("registered.date").alias("registered_at"),
        leaf("nat").alias("nationality"),
    ]


def keyed_profile_columns(as_of: AsOf = None) -> list[Column]:
    """Profile columns keyed by the canonical (lower-cased, validated) UUID."""
    return profile_columns(as_of, key=canonical_uuid(leaf("login.uuid")))


def pseudonymise(df: DataFrame, columns=("email", "phone", "full_address")) -> DataFrame:
    """Replace the given text columns with their SHA-256 hex digests; nulls stay null."""
    return df.withColumns({c: sha256_hex(F.col(c)) for c in columns})


def conform_types(df: DataFrame, key: str = "profile_id") -> DataFrame:
    """Types the keyed table declares: the key as a canonical lower-case UUID (null when
    malformed, so that the key filter drops it) and age as int."""
    return df.withColumns({key: canonical_uuid(F.col(key)), "age": F.col("age").cast("int")})


def age_filter(df: DataFrame, above: int = 13) -> DataFrame:
    """Keep rows with age greater than `above`; a null age is dropped."""
    return df.where(F.col("age") > above)


def key_not_null_filter(df: DataFrame, key: str = "profile_id") -> DataFrame:
    """Drop rows without a key ahead of a keyed write."""
    return df.where(F.col(key).isNotNull())


def profile_candidates(records: DataFrame, as_of: AsOf = None, once: bool = False) -> DataFrame:
    """Eligible keyed rows of a topic DataFrame, with their ordering columns.

    Works on batch and streaming DataFrames alike. `once` drops landing copies.
    """
    ex = explode_profiles(records, PROFILE_LEAVES, once=once)
    rows = ex.select(*ORDER, *keyed_profile_columns(as_of))
    return key_not_null_filter(age_filter(rows))
