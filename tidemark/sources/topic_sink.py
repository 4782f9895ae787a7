"""Publishing rows to a topic as JSON envelopes.

Each row becomes one keyless message whose value is `{"results": [row]}` in UTF-8 JSON,
null fields written as JSON null. Messages go to Kafka (`fmt="kafka"`) or to a folder in
Kafka's column layout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.streaming.jobs import start_query


def encode_envelope(columns: Sequence[str]) -> F.Column:
    """UTF-8 bytes of `{"results": [{...columns...}]}`, keeping null fields."""
    env = F.struct(F.array(F.struct(*[F.col(c) for c in columns])).alias("results"))
    return F.encode(F.to_json(env, {"ignoreNullFields": "false"}), "UTF-8")


def envelope_messages(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """(keep..., key, value) with a null key and one envelope per row."""
    return df.select(*keep, F.lit(None).cast("binary").alias("key"), encode_envelope(columns).alias("value"))


def publish(
    messages: DataFrame, path: str | None = None, fmt: str = "parquet", options: dict[str, str] | None = None,
    checkpoint: str | None = None, bounded: bool | str = True,
) -> StreamingQuery | None:
    """Send messages to a topic, or add them to a folder of files.

    For Kafka, `options` name the servers and the topic (`kafka.bootstrap.servers`, `topic`), and `path` is None.
    Streamed messages need a checkpoint; the query that sends them is returned.
    """
    options = (options or {}) | ({"path": path} if path else {})
    if messages.isStreaming:
        return start_query(messages.writeStream.format(fmt).options(**options), checkpoint, bounded)
    messages.write.format(fmt).options(**options).mode("append").save()
