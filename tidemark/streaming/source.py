"""Streaming sources and query helpers.

The topic is read either from Kafka (`fmt="kafka"`) or from landed files in Kafka's column
layout. A path ending in `.parquet` that names one landed file is read as its folder with
a file-name filter, since the file source watches folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidemark import schemas


def topic_stream(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming DataFrame of topic records, from the earliest retained record.

    For Kafka, pass `kafka.bootstrap.servers` and `subscribe` in `options`; the default
    `startingOffsets` there is set to earliest unless given. The trigger limits bound each
    micro-batch so that a backlog is worked off in steps.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("startingOffsets", "earliest")
        if max_offsets_per_trigger:
            opts.setdefault("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        return spark.readStream.format("kafka").options(**opts).load()
    reader = spark.readStream.format(fmt).schema(schemas.TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    folder = path
    if path.endswith(".parquet") and "/" in path:
        folder, name = path.rsplit("/", 1)
        if _is_file(spark, path):
            reader = reader.option("pathGlobFilter", name)
        else:
            folder = path
    return reader.options(**opts).load(folder)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait until every query has ended; the first failure stops the others and is raised."""
    try:
        while any(q.isActive for q in queries):
            for q in queries:
                q.awaitTermination(1)  # raises what ended the query
        for q in queries:
            q.awaitTermination()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
