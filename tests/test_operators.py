"""Distributed helpers against brute force on small invented inputs with a hot key."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tidemark.operators.ordered import running_max_before
from tidemark.operators.ranking import rank_rows
from tidemark.operators.versions import ORDER, in_ordered_parts, number_versions


def test_rank_rows_matches_sort(spark):
    rnd = random.Random(7)
    rows = [(f"v{i}", rnd.randint(1, 5)) for i in range(300)]
    df = spark.createDataFrame(rows, "value string, n long").repartition(6)
    got = rank_rows(df, [F.col("n").desc(), F.col("value").asc()]).collect()
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert sorted((r.rank, r.value) for r in got) == [(i + 1, v) for i, (v, _) in enumerate(want)]


def test_running_max_across_blocks(spark):
    rnd = random.Random(3)
    base = dt.datetime(2026, 3, 1)
    rows = [(p, o, base + dt.timedelta(minutes=rnd.randint(0, 500))) for p in range(2) for o in range(200)]
    df = spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp")
    got = running_max_before(df, ["partition"], "offset", "timestamp", "hw", block_size=7).collect()
    want = {}
    for p in range(2):
        hw = None
        for _, o, t in sorted(r for r in rows if r[0] == p):
            want[(p, o)] = hw
            hw = t if hw is None else max(hw, t)
    assert {(r.partition, r.offset): r.hw for r in got} == want


def test_versions_of_a_hot_key(spark):
    base = dt.datetime(2026, 3, 1)
    rows = []
    for i in range(400):
        key = "hot" if i % 3 else f"k{i % 7}"
        rows.append((key, base + dt.timedelta(minutes=17 * i % 3000), i % 4, i, 0, f"c{i % 5}"))
    df = spark.createDataFrame(rows, "id string, timestamp timestamp, partition int, offset long, position int, country string")
    got = number_versions(df, "id", ["country"]).collect()
    by = {}
    for r in rows:
        by.setdefault(r[0], []).append(r)
    want = {}
    for k, rs in by.items():
        rs.sort(key=lambda r: (r[1], r[2], r[3], r[4]))
        for i, r in enumerate(rs):
            nxt = rs[i + 1][1] if i + 1 < len(rs) else None
            prev = rs[i - 1][5] if i else None
            want[(k, r[3])] = (i + 1, nxt, nxt is None, prev)
    assert {
        (r.id, r.offset): (r.version, r.valid_to, r.is_current, r._prev.country if r._prev else None) for r in got
    } == want


def test_name_birth_pairs(spark):
    from tidemark.plans.identity import name_birth_pairs

    # Invented people: width, case and spacing variants of one name, and near misses.
    rows = [
        ("a", "Ｚoë  MARTIN", "1990-05-06T00:00:00Z"),
        ("b", " zoë martin", "1990-05-06T11:00:00Z"),
        ("c", "Zoë Martin", "1990-05-07T00:00:00Z"),
        ("d", "zoë martin\t", "1990-05-06"),
        ("e", "   ", "1990-05-06"),
        ("f", None, "1990-05-06"),
        ("g", "Zoë Martin", None),
    ]
    df = spark.createDataFrame(rows, "profile_id string, full_name string, birthday string")
    got = sorted((r.id_a, r.id_b, r.name_key, r.birth_date) for r in name_birth_pairs(df).collect())
    assert got == [
        ("a", "b", "zoë martin", "1990-05-06"),
        ("a", "d", "zoë martin", "1990-05-06"),
        ("b", "d", "zoë martin", "1990-05-06"),
    ]


def test_components_of_a_long_chain(spark):
    from tidemark.operators.graph import connected_components

    # Invented ids: a chain of 64 linked pairwise through shared attributes, plus a loner.
    ids = [f"n{i:03d}" for i in range(64)]
    members = [(ids[i], f"a{i}") for i in range(63)] + [(ids[i + 1], f"a{i}") for i in range(63)]
    nodes = spark.createDataFrame([(i,) for i in ids + ["z"]], "id string")
    mem = spark.createDataFrame(members, "id string, attr string")
    got = {r.id: r.label for r in connected_components(nodes, mem, max_iterations=15).collect()}
    assert got == {**{i: "n000" for i in ids}, "z": "z"}


def test_naive_bayes_without_labels_falls_back_to_priors(spark):
    from tidemark.operators import classify

    # Invented rows: nothing labelled, two rows to predict.
    rows = spark.createDataFrame(
        [(1, None, [("title", "mr")]), (2, None, [])],
        "id int, label string, feats array<struct<f:string,v:string>>",
    )
    counts, stats, priors = classify.train(rows.where("label is not null"), ["female", "male"])
    assert priors == {"female": 0, "male": 0}
    got = classify.predict(rows, ["id"], counts, stats, priors, ["female", "male"]).collect()
    assert sorted(r.id for r in got) == [1, 2] and all(r.prediction in ("female", "male") for r in got)


def test_versions_of_a_bursting_key_are_split(spark):
    base = dt.datetime(2026, 3, 1)
    # Invented burst: one key sends 300 rows within a few minutes, some at the same time.
    rows = [("burst", base + dt.timedelta(seconds=i // 2), i % 2, i, 0, f"c{i % 4}") for i in range(300)]
    df = spark.createDataFrame(rows, "id string, timestamp timestamp, partition int, offset long, position int, country string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        parts = in_ordered_parts(df, "id", ORDER).groupBy("_part").count().collect()
        got = {r["offset"]: r for r in number_versions(df, "id", ["country"]).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(parts) > 4 and max(r["count"] for r in parts) < 100
    for i, row in enumerate(rows):
        later = rows[i + 1][1] if i < 299 else None
        assert (got[i].version, got[i].valid_to, got[i].is_current) == (i + 1, later, i == 299)
        assert (got[i]["_prev"] and got[i]["_prev"].country) == (rows[i - 1][5] if i else None)


def test_name_birth_groups(spark):
    from tidemark.plans.identity import name_birth_groups

    # Invented people, as in the pairs test.
    rows = [
        ("a", "Ｚoë  MARTIN", "1990-05-06T00:00:00Z"),
        ("b", " zoë martin", "1990-05-06T11:00:00Z"),
        ("c", "Zoë Martin", "1990-05-07T00:00:00Z"),
        ("d", "zoë martin\t", "1990-05-06"),
        ("e", "   ", "1990-05-06"),
    ]
    df = spark.createDataFrame(rows, "profile_id string, full_name string, birthday string")
    got = sorted((r.profile_id, r.group_id, r.group_size) for r in name_birth_groups(df).collect())
    assert got == [("a", "a", 3), ("b", "a", 3), ("c", "c", 1), ("d", "a", 3)]
