"""Payloads count only if they are exactly one JSON object, and are read once."""

import json

import pytest
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.operators import messages as M
from tidemark.plans import topic
from tidemark.plans.privacy import without_positions
from tidemark.streaming.source import await_all

# Deliberately broken payloads, made up for this test.
ONE = '{"results":[{"gender":"female","gender":"male"}]}'
WRAPPED = ['{"results":[{}]}],"b":[{}', '{"results":[{}]}],"end":1} junk', '{"results":[{}]},{}']
BROKEN = [*WRAPPED, ONE + " junk", ONE + ONE, ONE.replace('"', "'"), '{"results":[{"dob":{"age":NaN}}]}', ONE[:-1], "﻿" + ONE, ONE + ","]


def test_only_complete_payloads_yield_profiles(spark):
    rows = [(0, n, t.encode()) for n, t in enumerate([ONE, f" {ONE}\n", *BROKEN])]
    records = spark.createDataFrame(rows, "partition int, offset long, value binary").withColumn("timestamp", F.current_timestamp())
    assert {r.offset for r in M.explode_profiles(records).collect()} == {0, 1}
    assert {r.offset for r in records.where(M.profile_count(F.col("value")) > 0).collect()} == {0, 1}
    assert {r.offset for r in M.quarantine(records).collect()} == set(range(2, 2 + len(BROKEN)))


@pytest.mark.parametrize("job", [topic.flatten_raw_profiles, topic.hourly_arrivals, topic.unknown_envelope_keys])
def test_payloads_are_scanned_once(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") <= 1


def test_a_failing_sink_ends_a_continuous_job(spark):
    def fail(batch, batch_id):
        raise ValueError("sink is full")

    source = lambda: spark.readStream.format("rate").option("rowsPerSecond", 5).load()
    endless = source().writeStream.format("noop").start()
    failing = source().writeStream.foreachBatch(fail).start()
    with pytest.raises(Exception, match="sink is full"):
        await_all([endless, failing])
    assert not endless.isActive


def landed(spark, folder, *payloads):
    rows = [(None, t.encode(), "t", 0, n, None, 0) for n, t in enumerate(payloads)]
    spark.createDataFrame(rows, schemas.TOPIC_SCHEMA).write.parquet(f"{folder}/profile_messages.parquet")
    return str(folder)


def test_values_keep_their_digits_and_kind(spark, tmp_path):
    # Made up: numbers, objects and truth values where texts belong, and texts that look like them.
    first = '{"email":48.10,"phone":{"a":1},"nat":true,"gender":"{x","cell":"true","dob":{"age":7,"date":-1.50e3},"name":"flat"}'
    second = '{"email":"a\\"b: 1.50,","location":{"postcode":0123.0},"dob":{"age":"7"},"registered":{"age":7.5}}'
    third = '{"email":"a\\"b: 1.50,","location":{"postcode":12.00},"dob":{"age":"7"},"registered":{"age":7.5}}'
    base = landed(spark, tmp_path, f'{{"results":[{first},null]}}', f'{{"results":[{second}]}}', f'{{"results":[{third}]}}')
    rows = {(r.offset, r.position): r.asDict() for r in topic.flatten_raw_profiles(spark, base).collect()}
    got = {k: {c: v for c, v in r.items() if v is not None and c not in ("partition", "offset", "position")} for k, r in rows.items()}
    assert got == {
        (0, 0): {"email": "48.10", "gender": "{x", "cell": "true", "dob_age": 7, "dob_date": "-1.50e3"},
        (0, 1): {},
        (2, 0): {"email": 'a"b: 1.50,', "location_postcode": "12.00"},
    }


def test_only_objects_have_keys(spark, tmp_path):
    base = landed(spark, tmp_path, r'{"results":["{\"zzz\":1}", {"yyy":1,"nat":"{"}],"more":1}', '{"results":[{"yyy":2}]}')
    assert {tuple(r) for r in topic.unknown_envelope_keys(spark, base).collect()} == {("envelope", "more", 1), ("profile", "yyy", 2)}


def test_repeated_names_are_json(spark, tmp_path):
    base = landed(spark, tmp_path, '{"a":1,"a":2}', "{", "7", "null")
    assert {r.offset: r.reason for r in topic.quarantined_records(spark, base).collect()} == {0: "no_results", 1: "not_json", 2: "no_results", 3: "no_results"}


def test_erasing_a_profile_leaves_the_rest_as_written(spark):
    text = r'{"v":1.10,"t":"a\u0002\"b","results":[{"x":1},{"price":2.50,"s":"\\ é"},null],"n":null,"o":{"k":[1.0,"2"]}}'
    value = spark.createDataFrame([(text.encode(), [0])], "v binary, gone array<int>").select(without_positions(F.col("v"), F.col("gone"))).first()[0]
    as_written = lambda t: json.loads(t, parse_float=str)
    want = as_written(text)
    assert as_written(value) == want | {"results": want["results"][1:]}
