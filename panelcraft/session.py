"""Session-level helpers: shared work folders and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dimension tables within both bounds are broadcast to every executor; larger
# ones fall back to a shuffled join that Spark plans on its own.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 * 1024 * 1024


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    On a cluster the folder comes from ``spark.checkpoint.dir`` (or an earlier
    ``setCheckpointDir``) and must be visible to every executor.  Only a
    ``local`` master without one gets a fresh temporary folder, as in tests.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="panelcraft-checkpoint-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError(
        "spark.checkpoint.dir is not set; a cluster job needs a shared folder "
        "for checkpoints and intermediate tables"
    )


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/panelcraft-{purpose}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used for small intermediate tables that later stages read more than once
    and that must not change if an executor is lost and work is recomputed.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back.

    For large intermediate tables of which later stages read some columns or
    rows each; like a checkpoint this cuts the lineage.
    """
    path = work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def estimated_size(df: DataFrame) -> tuple[int, int]:
    """``(rows, bytes)`` of ``df`` from one aggregate job: text columns count
    their UTF-8 length, arrays eight bytes per element, maps sixteen per entry, other columns eight
    bytes, plus a per-row overhead."""
    text = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    fixed = len(df.columns) - len(text)
    row_bytes = F.lit(16 + 8 * fixed)
    for name in text:
        row_bytes = row_bytes + F.coalesce(F.octet_length(F.col(name)), F.lit(0))
    for name in (f.name for f in df.schema.fields if f.dataType.typeName() == "array"):
        row_bytes = row_bytes + 8 * F.coalesce(F.array_size(F.col(name)), F.lit(0))
    for name in (f.name for f in df.schema.fields if f.dataType.typeName() == "map"):
        row_bytes = row_bytes + 16 * F.coalesce(F.size(F.map_keys(F.col(name))), F.lit(0))
    rows, size = df.agg(F.count(F.lit(1)), F.sum(row_bytes)).first()
    return int(rows or 0), int(size or 0)


def broadcast_if_small(
    df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES
) -> DataFrame:
    """Hint a broadcast only after measuring ``df``'s rows and bytes.

    The measurement is one cheap job on a dimension table.  Above either
    bound the frame is returned unhinted and Spark plans a shuffled join,
    which adaptive execution may still turn into a broadcast from runtime
    sizes.
    """
    rows, size = estimated_size(df)
    if rows <= max_rows and size <= max_bytes:
        return F.broadcast(df)
    return df


def spread_small_scan(df: DataFrame) -> DataFrame:
    """Round-robin a scan that yields fewer partitions than the cluster has
    task slots, so the CPU-heavy reshape after it runs on every core.

    Large inputs already arrive in many splits and pass through unchanged,
    so this never adds a shuffle to a big scan.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, for shuffles whose
    partitions adaptive execution must not join."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def recommended_settings(input_bytes: int, task_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Session settings for running the panel jobs on ``input_bytes`` of data.

    Shuffles start with enough partitions for ``task_bytes`` per task and let
    adaptive execution coalesce small ones and split skewed joins; scans
    split files into ``task_bytes`` pieces; streams keep their (large)
    deduplication state in RocksDB.  Apply when building the session, for
    example ``SparkSession.builder.config(map=recommended_settings(n))``.
    """
    partitions = max(200, -(-input_bytes // task_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(task_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(task_bytes),
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.session.timeZone": "UTC",
    }
