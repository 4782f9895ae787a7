"""Batch readers of the stored tables, each with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import schemas


def table_path(base: str, name: str) -> str:
    """Path of a table stored as `<base>/<name>.parquet`."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_rows(
    spark: SparkSession, path: str | None, schema: T.StructType | str | None, fmt: str = "parquet", options: dict[str, str] | None = None
) -> DataFrame:
    """Rows from files or a store, whichever Spark has a reader for.

    `path` is left out for stores that are named by `options`, `schema` for those that have their own. With the
    format "table", `path` is the name of a table in the catalog.
    """
    if fmt == "table":
        return spark.table(path)
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path) if path else reader.load()


def read_topic(spark: SparkSession, path: str | None, fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """All records of a topic as they stand: landed files in Kafka's column layout, or the topic itself.

    For Kafka, `options` name the servers and the topic (`kafka.bootstrap.servers`, `subscribe`), and `path` is None.
    """
    return read_rows(spark, path, None if fmt in ("kafka", "table") else schemas.TOPIC_SCHEMA, fmt, options)


def read_profile_store(spark: SparkSession, path: str) -> DataFrame:
    """Keyed profile table as stored, columns in their declared order."""
    return spark.read.schema(schemas.PROFILE_TABLE_SCHEMA).parquet(path)


def read_analytics_docs(spark: SparkSession, path: str | None, fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Analytics collection as exported from the document store, or in the store itself (age as double)."""
    return read_rows(spark, path, schemas.STORED_ANALYTICS_DDL, fmt, options)


def read_offsets_log(spark: SparkSession, path: str) -> DataFrame:
    """Offsets log of an earlier streaming run: one row per batch and partition."""
    return spark.read.schema(schemas.OFFSETS_DDL).parquet(path)


def stored_analytics_scan(spark: SparkSession, path: str | None, fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Every stored analytics document with age converted to int (whole numbers exactly).

    Nothing is filtered, trimmed or deduplicated; repeated documents stay.
    """
    df = read_analytics_docs(spark, path, fmt, options)
    return df.select(
        "_id", "profile_id", "full_name", "domain_name", "gender", "country",
        F.col("age").cast("int").alias("age"), "username", "registered_at",
    )
