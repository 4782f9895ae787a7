"""Streaming jobs: ingest into the analytics and keyed tables, previews, exports, resume.

Every job takes a streaming DataFrame of topic records (see `streaming.source`), its
output folders and a checkpoint folder, and runs with
`trigger(availableNow=True)` when `bounded` (process what is there, then stop) or with the
default micro-batch trigger otherwise. Landed topics may hold replayed copies of a record;
`dedupe_records` drops them with a keyed streaming deduplication on (partition, offset):
a duration such as "1 day" remembers a key that long in processing time, which bounds the state
(COPIES_WITHIN by default); `True` remembers every key for good; and `False` turns it off, as suits a
Kafka source, which never repeats a (partition, offset).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark import schemas
from tidemark.functions import canonical_uuid
from tidemark.operators import messages as M
from tidemark.operators import profiles as P
from tidemark.operators.profiles import profile_candidates


def start_query(writer, checkpoint: str, bounded: bool | str) -> StreamingQuery:
    """Start a configured stream writer with its checkpoint.

    `bounded`: True takes in what is there and stops; False runs until stopped; an interval such as
    "1 minute" does so too, with a micro-batch at each interval.
    """
    w = writer.option("checkpointLocation", checkpoint)
    if isinstance(bounded, str):
        w = w.trigger(processingTime=bounded)
    elif bounded:
        w = w.trigger(availableNow=True)
    return w.start()


def stream_pipeline(
    records: DataFrame, transform, fmt: str, checkpoint: str, bounded: bool | str = True,
    output_mode: str = "append", options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Run `transform` over a streaming source into a sink of format `fmt`.

    The checkpoint records offsets and commits per micro-batch, so a restart resumes after
    the last committed batch. Sink options (path, topic, ...) pass through `options`.
    """
    rows = transform(records)
    w = rows.writeStream.format(fmt).outputMode(output_mode).options(**(options or {}))
    return start_query(w, checkpoint, bounded)


def analytics_rows(
    records: DataFrame, as_of=None, coordinates: bool = False, once: bool | str = False
) -> DataFrame:
    """The eight analytics columns for every profile of every record, no filter."""
    keep = ("partition", "offset", "timestamp")
    ex = M.explode_profiles(records.select(*keep, "value"), P.ANALYTICS_LEAVES, keep=keep, once=once)
    extra = ["partition", "offset", "position", "timestamp"] if coordinates else []
    return ex.select(*extra, *P.analytics_columns(as_of))


def analytics_ingest(
    records: DataFrame, table: str | None, checkpoint: str, as_of=None, bounded: bool | str = True,
    dedupe_records: bool | str = M.COPIES_WITHIN, fmt: str = "parquet", options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Append every profile of the topic to the analytics table.

    By default that is a folder of Parquet files. The file sink commits each batch in its own
    metadata log, so a restart from the checkpoint neither loses nor re-inserts committed rows.
    Another sink is named by `fmt` and `options`; one without a path takes None as `table`.
    """
    return stream_pipeline(
        records, lambda r: analytics_rows(r, as_of, once=dedupe_records), fmt,
        checkpoint, bounded, options=({"path": table} if table else {}) | (options or {}),
    )


def ingest_with_quarantine(
    records: DataFrame, table: str, quarantine: str, checkpoint: str, as_of=None,
    bounded: bool = True, dedupe_records: bool | str = M.COPIES_WITHIN,
) -> StreamingQuery:
    """Split every micro-batch: records that yield no profile go to the quarantine table
    with their reason, the profiles of the others flow on into the analytics table.

    Both are written to `<folder>/batch_id=<id>` and replaced when a batch is replayed.
    """
    recs = M.unique(records, once=dedupe_records)

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            M.quarantine(batch).write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
            analytics_rows(batch, as_of).write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return start_query(recs.writeStream.foreachBatch(each), checkpoint, bounded)


def keyed_profiles(
    records: DataFrame, table: str | None, checkpoint: str, as_of=None, bounded: bool | str = True,
    fmt: str = "parquet", options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Append eligible keyed rows with their ordering columns to a sink of the caller's choice.

    Suits stores that replace a row by its key themselves; `profile_keeper` keeps the table on plain
    files. Copies of a record are not dropped: they can't change which row is a key's latest, so the
    job keeps no state.
    """
    return stream_pipeline(
        records, lambda r: profile_candidates(r, as_of), fmt,
        checkpoint, bounded, options=({"path": table} if table else {}) | (options or {}),
    )


def console_preview(
    records: DataFrame, capture: str | None, checkpoint: str, as_of=None, bounded: bool = True,
    num_rows: int = 20, dedupe_records: bool | str = M.COPIES_WITHIN,
) -> StreamingQuery:
    """Print each micro-batch of pseudonymised adult profiles, keyless ones included.

    With `capture`, each batch is also written to `capture/batch_id=<id>` (replaced when
    the batch is replayed) so that the printed rows can be read back.
    """
    ex = M.explode_profiles(records, P.PROFILE_LEAVES, once=dedupe_records)
    rows = P.age_filter(ex.select(*P.profile_columns(as_of)))

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            print(f"-------------------------------------------\nBatch: {batch_id}\n"
                  "-------------------------------------------")
            batch.show(num_rows, truncate=False)
            if capture:
                batch.write.mode("overwrite").parquet(f"{capture}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return start_query(rows.writeStream.foreachBatch(each), checkpoint, bounded)


def json_batch_export(
    records: DataFrame, root: str, checkpoint: str, as_of=None, bounded: bool = True,
    dedupe_records: bool | str = M.COPIES_WITHIN,
) -> StreamingQuery:
    """Write each micro-batch's analytics rows as JSON lines into `root/<batch_id>/`.

    The folder is overwritten when a batch is replayed, so a replay adds nothing.
    """
    rows = analytics_rows(records, as_of, once=dedupe_records)

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").json(f"{root}/{batch_id}")

    return start_query(rows.writeStream.foreachBatch(each), checkpoint, bounded)


def read_json_export(spark: SparkSession, root: str) -> DataFrame:
    """Every exported line with the batch id of its folder."""
    df = spark.read.schema(schemas.ANALYTICS_SCHEMA).json(f"{root}/*/")
    batch = F.regexp_extract(F.col("_metadata.file_path"), r"/(\d+)/[^/]*$", 1).cast("long")
    return df.select(batch.alias("batch_id"), *schemas.ANALYTICS_COLUMNS)


def resume_analytics(
    records: DataFrame, resume_points: DataFrame, table: str, checkpoint: str, as_of=None,
    bounded: bool = True, dedupe_records: bool | str = M.COPIES_WITHIN,
) -> StreamingQuery:
    """Analytics rows of records at or after each partition's resume offset.

    `resume_points` (partition, resume_offset) has one row per topic partition, so the
    stream-static join broadcasts a table whose size is fixed by the topic layout.
    Partitions without a committed position start at 0.
    """
    recs = records.join(F.broadcast(resume_points), "partition", "left")
    recs = recs.where(F.col("offset") >= F.coalesce(F.col("resume_offset"), F.lit(0)))
    rows = analytics_rows(recs, as_of, coordinates=True, once=dedupe_records).drop("timestamp")
    return start_query(rows.writeStream.format("parquet").option("path", table), checkpoint, bounded)


def deduped_analytics(
    records: DataFrame, table: str, checkpoint: str, as_of=None, bounded: bool = True,
) -> StreamingQuery:
    """Analytics rows, keeping one record per distinct payload across batches and restarts.

    Deduplication is keyed by the payload's SHA-256, so state holds 32 bytes per distinct
    payload; replayed landing copies have equal bytes and are dropped by the same state.
    """
    recs = records.where(F.col("value").isNotNull()).withColumn("_digest", F.sha2(F.col("value"), 256))
    rows = M.explode_profiles(recs, P.ANALYTICS_LEAVES, keep=(), once=True, key=["_digest"]).select(*P.analytics_columns(as_of))
    return start_query(rows.writeStream.format("parquet").option("path", table), checkpoint, bounded)


def update_log(agg: DataFrame, out: str, checkpoint: str, bounded: bool, where=None) -> StreamingQuery:
    """Run a streaming aggregate in update mode, writing each batch's updated rows to
    `out/batch_id=<id>` (replaced on replay)."""

    def each(batch: DataFrame, batch_id: int) -> None:
        b = batch if where is None else batch.where(where)
        b.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return start_query(agg.writeStream.outputMode("update").foreachBatch(each), checkpoint, bounded)


def valid_profiles(records: DataFrame, once: bool | str = False) -> DataFrame:
    """(partition, offset, timestamp, position, profile_id) for profiles with a valid key."""
    ex = M.explode_profiles(records, ["login.uuid"], once=once)
    return ex.select(
        "partition", "offset", "timestamp", "position",
        canonical_uuid(F.col("p.login.uuid")).alias("profile_id"),
    ).where(F.col("profile_id").isNotNull())


def start_from_latest(spark: SparkSession, records: DataFrame, topic_path: str, marker: str) -> DataFrame:
    """Keep only records after the end of the topic as it stood at first start.

    The end offset per partition is written to `marker` once; later restarts reuse it. The
    marker holds one row per topic partition, so broadcasting it is bounded.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(marker).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    written = [f.getPath() for f in fs.listStatus(path(marker))] if fs.exists(path(marker)) else []
    # A run that ended while it wrote has left a folder without its success file.
    complete = sorted(f.toString() for f in written if fs.exists(path(f, "_SUCCESS")))
    if not complete:
        ends = spark.read.schema(schemas.TOPIC_SCHEMA).parquet(topic_path).groupBy("partition").agg(
            F.max("offset").alias("start_after")
        )
        complete = [f"{marker}/{uuid.uuid4().hex}"]
        ends.write.parquet(complete[0])
    starts = spark.read.parquet(complete[0])
    joined = records.join(F.broadcast(starts), "partition", "left")
    return joined.where(
        F.col("start_after").isNull() | (F.col("offset") > F.col("start_after"))
    ).drop("start_after")
