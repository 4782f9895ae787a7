"""Session construction and the shared working folder for checkpoints and job tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution for runtime re-planning and skew
# splitting, and UTC so that printed timestamps read as the stored instants.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpoints cut lineage for rankings and iterative jobs; drop their files once unused.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state (deduplication keys, windowed counts, first sightings) can outgrow
    # executor memory; RocksDB keeps it on local disk with the checkpoint as its backup.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(
    app: str = "tidemark",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the library's default settings."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Read from the session's `spark.checkpoint.dir`, which a cluster points at shared storage.
    Only a local-mode session without that setting gets a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="tidemark-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def kept(df: DataFrame) -> DataFrame:
    """The rows written to the shared work folder, so that what reads them twice computes them once."""
    work_root(df.sparkSession)
    return df.checkpoint()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder under the work root for one run of one job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written to a table of their own in the shared work folder.

    Suits loops better than a checkpoint: that keeps the size estimated from the whole plan behind it, which joins
    multiply in each round until the planner drowns in it. The table's size is known from its files.
    """
    folder = new_work_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
