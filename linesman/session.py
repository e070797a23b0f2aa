"""Spark session helpers and shared working locations."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the engine relies on.  Adaptive execution re-plans joins from
# measured shuffle sizes (broadcasting only sides that turn out small) and
# splits skewed join partitions; the UTC session zone keeps timestamp
# arithmetic free of daylight-saving gaps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def sizing_conf(input_bytes: int, partition_bytes: int = 128 * 1024 * 1024,
                min_partitions: int = 200) -> dict[str, str]:
    """Settings that keep scan splits and shuffle partitions near ``partition_bytes``.

    The initial shuffle partition count follows the input size (adaptive
    execution then merges partitions that come out small and splits skewed
    ones), so a 100 TB run starts with enough partitions that none has to
    spill heavily, while a small run is coalesced down.
    """
    wanted = -(-input_bytes // partition_bytes)
    partitions = max(min_partitions, wanted)
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
    }


def build_session(app_name: str = "linesman", master: str | None = None,
                  conf: dict[str, str] | None = None,
                  input_bytes: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the engine expects.

    With ``input_bytes``, the size of the tables to read, partitions are sized for it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    sized = sizing_conf(input_bytes) if input_bytes is not None else {}
    for key, value in {**RECOMMENDED_CONF, **sized, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir``; falls back to the folder set with
    ``SparkContext.setCheckpointDir``.  A machine-local temporary folder is
    never chosen silently, because executors on other hosts could not see it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df.checkpoint()`` into the shared folder, cutting its lineage.

    Makes sure the SparkContext writes checkpoints below ``spark.checkpoint.dir``
    (set when the setting was given after the context started).
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_root(spark)}/checkpoints")
    return df.checkpoint()


def fresh_location(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared root for one job's outputs."""
    return f"{shared_root(spark)}/linesman/{purpose}/{uuid.uuid4().hex}"
