"""Identity audits: linked ids, same-person candidates, digest re-identification, gender.

Pairs are formed only where the result is pairs (same-person candidates); components are
found by label propagation over shared digests instead of pairing every id of a digest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import sha256_hex
from tidemark.functions.names import name_key
from tidemark.operators import classify
from tidemark.operators import messages as M
from tidemark.operators.graph import connected_components
from tidemark.plans import DEFAULT_AS_OF
from tidemark.plans import profile_table as PT
from tidemark.session import kept
from tidemark.sources.tables import read_topic, table_path


def identity_clusters(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Connected clusters of ids sharing an e-mail or phone digest, named by their smallest id."""
    st = PT.store(spark, base).select("profile_id", "email", "phone")
    hist = PT.candidates(spark, base, as_of).select("profile_id", "email", "phone")
    rows = kept(st.unionByName(hist).distinct())
    nodes = rows.select(F.col("profile_id").alias("id"))
    memberships = rows.select(
        F.col("profile_id").alias("id"),
        F.explode(
            F.array_compact(F.array(F.concat(F.lit("e:"), "email"), F.concat(F.lit("p:"), "phone")))
        ).alias("attr"),
    )
    labels = connected_components(nodes, memberships)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("id").alias("profile_id"), F.col("label").alias("cluster_id"), "cluster_size"
    )


def _name_birth_keys(current: DataFrame) -> DataFrame:
    """(profile_id, name_key, birth_date) for rows with a usable name and birthday."""
    return current.select(
        "profile_id", name_key(F.col("full_name")).alias("name_key"),
        F.substring("birthday", 1, 10).alias("birth_date"),
    ).where(
        F.col("name_key").isNotNull() & (F.col("name_key") != "") & F.col("birth_date").isNotNull()
    )


def name_birth_groups(current: DataFrame) -> DataFrame:
    """One row per id with a usable name and birthday: its group (smallest id sharing the
    normalised name and birth date) and the group's size.

    Unlike the pairs, the output grows linearly with the ids: the group aggregate is
    two-phase and joined back on the group key, whose skew adaptive execution splits.
    """
    keys = _name_birth_keys(current)
    groups = keys.groupBy("name_key", "birth_date").agg(
        F.min("profile_id").alias("group_id"), F.count(F.lit(1)).alias("group_size")
    )
    return keys.join(groups, ["name_key", "birth_date"]).select(
        "profile_id", "group_id", "group_size", "name_key", "birth_date"
    )


def name_birth_pairs(current: DataFrame) -> DataFrame:
    """Pairs of distinct ids (id_a < id_b) with equal normalised full name and birth date.

    `current` holds (profile_id, full_name, birthday). Rows without a usable name or
    birthday are left out. The output is the pairs themselves, so its size is inherent
    to the question; the self-join is an equi-join on (name_key, birth_date).
    """
    cur = _name_birth_keys(current)
    a = cur.select(F.col("profile_id").alias("id_a"), "name_key", "birth_date")
    b = cur.select(F.col("profile_id").alias("id_b"), "name_key", "birth_date")
    return a.join(b, ["name_key", "birth_date"]).where(F.col("id_a") < F.col("id_b")).select(
        "id_a", "id_b", "name_key", "birth_date"
    )


def same_person_candidates(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Pairs of current ids that share a normalised full name and birth date."""
    return name_birth_pairs(PT.merged_profile_table(spark, base, as_of))


def name_groups(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Current ids grouped by normalised full name and birth date, with group id and size."""
    return name_birth_groups(PT.merged_profile_table(spark, base, as_of))


def digest_reidentification_audit(spark: SparkSession, base: str) -> DataFrame:
    """Stored e-mail digests that equal the digest of an address seen in clear on the topic."""
    recs = read_topic(spark, table_path(base, PT.TOPIC)).select("value")
    raw = M.explode_profiles(recs, ["email"], keep=()).select(F.col("p.email").alias("email"))
    known = (
        raw.where(F.col("email").isNotNull()).distinct()
        .groupBy(sha256_hex(F.col("email")).alias("digest"))
        .agg(F.count(F.lit(1)).alias("matches"))
    )
    st = PT.store(spark, base).where(F.col("email").isNotNull()).select("profile_id", F.col("email").alias("digest"))
    return st.join(known, "digest", "left").select(
        "profile_id",
        (F.coalesce(F.col("matches"), F.lit(0)) > 0).alias("reidentified"),
        F.coalesce(F.col("matches"), F.lit(0)).cast("long").alias("matches"),
    )


GENDERS = ["female", "male"]


def gender_features(p: str = "p") -> dict[str, F.Column]:
    """Fields that carry gender: title, first name, portrait folder and nationality."""
    return {
        "title": F.lower(F.trim(F.col(f"{p}.name.title"))),
        "first": F.lower(F.trim(F.col(f"{p}.name.first"))),
        "picture": F.regexp_extract(F.col(f"{p}.picture.large"), r"/(men|women)/", 1),
        "nat": F.col(f"{p}.nat"),
    }


def gender_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct profile with its label (female/male or null) and feature array."""
    recs = read_topic(spark, table_path(base, PT.TOPIC))
    ex = M.explode_profiles(
        recs, ["gender", "name.title", "name.first", "picture.large", "nat"], keep=("partition", "offset"), once=True
    )
    feats = {k: F.when(v != "", v) for k, v in gender_features().items()}
    g = F.lower(F.trim(F.col("p.gender")))
    rows = ex.select(
        "partition", "offset", "position",
        F.when(g.isin(*GENDERS), g).alias("label"),
        classify.feature_array(feats).alias("feats"),
    )
    return rows


def gender_imputation(spark: SparkSession, base: str, holdout=None) -> DataFrame:
    """Predicted gender for every profile whose gender is missing or unusable.

    Trained on all labelled profiles except those matching `holdout` (a Column predicate),
    which are then predicted too so that accuracy can be measured on them.
    """
    # Parsed once and written to the shared work area: training and scoring both read it.
    rows = kept(gender_profiles(spark, base))
    labelled = rows.where(F.col("label").isNotNull())
    train_rows = labelled if holdout is None else labelled.where(~holdout)
    target = rows.where(F.col("label").isNull())
    if holdout is not None:
        target = target.unionByName(labelled.where(holdout))
    counts, stats, priors = classify.train(train_rows, GENDERS)
    pred = classify.predict(target, M.PROFILE_KEY, counts, stats, priors, GENDERS)
    return pred.select("partition", "offset", "position", F.col("prediction").alias("predicted_gender"))
