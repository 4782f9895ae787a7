"""Topics and stores in formats of the caller's choice."""

import pytest

from tidemark import schemas
from tidemark.plans import analytics, topic
from tidemark.plans import profile_table as PT
from tidemark.sources.tables import read_analytics_docs, read_topic
from tidemark.sources.topic_sink import envelope_messages, publish
from tidemark.streaming.source import await_all


def multiset(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("fmt", ["json", "orc"])
def test_published_profiles_are_read_back(spark, odd, tmp_path, fmt):
    sent = PT.publish_profiles(spark, odd, str(tmp_path / "batch"), fmt)
    messages = envelope_messages(PT.store(spark, odd), schemas.PROFILE_COLUMNS, keep=["profile_id"])
    assert multiset(sent) == multiset(messages) and sent.columns == messages.columns
    assert multiset(read_topic(spark, str(tmp_path / "batch"), fmt).select("key", "value")) == multiset(messages.select("key", "value"))


def test_streamed_messages_reach_the_topic(spark, odd, tmp_path):
    stored = spark.readStream.schema(schemas.PROFILE_TABLE_SCHEMA).option("pathGlobFilter", "profile_store.parquet").parquet(odd)
    messages = envelope_messages(stored, schemas.PROFILE_COLUMNS)
    await_all([publish(messages, str(tmp_path / "topic"), "json", checkpoint=str(tmp_path / "checkpoint"))])
    want = envelope_messages(PT.store(spark, odd), schemas.PROFILE_COLUMNS)
    assert multiset(read_topic(spark, str(tmp_path / "topic"), "json").select("key", "value")) == multiset(want)


def test_scans_read_other_formats_and_tables(spark, odd, tmp_path):
    topic.landed(spark, odd).write.orc(str(tmp_path / "topic"))
    assert multiset(topic.raw_message_dump(spark, str(tmp_path / "topic"), "orc")) == multiset(topic.raw_message_dump(spark, odd))
    docs = read_analytics_docs(spark, f"{odd}/analytics_docs.parquet")
    docs.write.orc(str(tmp_path / "docs"))
    docs.write.option("path", str(tmp_path / "table")).saveAsTable("stored_docs")
    want = multiset(analytics.stored_analytics_scan(spark, odd))
    assert multiset(analytics.stored_analytics_scan(spark, str(tmp_path / "docs"), "orc")) == want
    assert multiset(analytics.stored_analytics_scan(spark, "stored_docs", "table")) == want
