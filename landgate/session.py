"""Session helpers: a tuned local session, a shared work folder, bounded broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dimension tables (flows, contracts) hold one row per configured flow or field.
# A broadcast of more rows than this is refused and left to the planner.
MAX_BROADCAST_ROWS = 100_000
# File-id sets (one row per landed file) are broadcast up to this many rows,
# a few tens of megabytes; larger sets fall back to a shuffle join.
MAX_BROADCAST_FILES = 2_000_000


def build_session(master: str = "local[*]", app: str = "landgate", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session with UTC time, adaptive execution and no UI."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def cluster_settings(total_cores: int, input_bytes: int, target_partition_bytes: int = 256 << 20) -> dict:
    """Spark settings sized for a cluster and an input volume.

    Shuffles start with enough partitions that each holds about
    ``target_partition_bytes`` of input (at least two per core) and adaptive
    execution coalesces the small ones; skewed join partitions are split;
    scans read splits of the same size; streaming state goes to RocksDB. Use
    with ``build_session(extra=...)`` or a cluster's defaults.
    """
    partitions = max(2 * total_cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.session.timeZone": "UTC",
        # Streaming state (per-message keys in windowed counts and de-duplication)
        # lives in RocksDB on local disk rather than on the executor heap.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name shared storage. Only a local-mode
    session without the setting gets a private folder, so tests and
    single-machine runs work out of the box. The folder also becomes the
    checkpoint directory of the session's context when none is set.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running landgate jobs")
        root = tempfile.mkdtemp(prefix="landgate-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job run under the shared checkpoint folder."""
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only after checking that it holds at most ``max_rows`` rows.

    Above the bound the frame is returned unchanged, so the planner falls back
    to a shuffle join (and adaptive execution may still broadcast it at run time).
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a checkpoint in the shared folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def task_count(spark: SparkSession) -> int:
    """Tasks for work that rows stand for, such as opening a file, whose size their few bytes don't tell."""
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def spread(files: DataFrame) -> DataFrame:
    """Deal rows out evenly over all tasks; adaptive execution would put thousands of files into one."""
    return files.repartition(task_count(files.sparkSession))


def keep_keys(rows: DataFrame, keys: DataFrame, on: str | list[str], max_rows: int = MAX_BROADCAST_FILES) -> DataFrame:
    """Rows whose key appears in ``keys`` (a semi join).

    The key set is broadcast when its checked size allows, so the large side
    is filtered where it is read instead of being shuffled; past the bound the
    planner's shuffle join (with its runtime filters) takes over.
    """
    return rows.join(bounded_broadcast(keys, max_rows), on, "left_semi")
