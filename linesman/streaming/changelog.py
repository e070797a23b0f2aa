"""Replay-safe per-batch outputs and "latest row per key" reads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from linesman.operators.dedup import keep_first
from linesman.sinks.files import overwrite_partitions

BATCH = "batch"


#: Batches after which the latest rows are gathered into a snapshot.
SNAPSHOT_EVERY = 10
UPTO = "upto"


def write_batch(df: DataFrame, path: str, batch_id: int, keys: Sequence[str] | None = None) -> None:
    """Store one micro-batch's rows under ``batch=<batch_id>``, replacing a replay.

    With ``keys``, every tenth batch also stores the latest row per key of all batches so
    far next to ``path``, so that :func:`latest` reads the last snapshot and what came
    after it, however long the stream has run.
    """
    overwrite_partitions(df.withColumn(BATCH, F.lit(batch_id).cast("long")), path, BATCH)
    if keys is not None and (batch_id + 1) % SNAPSHOT_EVERY == 0:
        rows = _since_snapshot(df.sparkSession, path, before=batch_id)
        overwrite_partitions(keep_first(rows, list(keys), BATCH, descending=True)
                             .withColumn(UPTO, F.lit(batch_id).cast("long")), _snapshots(path), UPTO)


def _snapshots(path: str) -> str:
    return f"{path.rstrip('/')}-snapshots"


def _since_snapshot(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The last snapshot (of those before batch ``before``) and all later batches."""
    batches, snapshots = read_all(spark, path), read_all(spark, _snapshots(path))
    if batches is None or snapshots is None:
        return batches
    usable = snapshots if before is None else snapshots.filter(F.col(UPTO) < before)
    last = usable.agg(F.max(UPTO)).first()[0]
    if last is None:
        return batches
    return (snapshots.filter(F.col(UPTO) == last).drop(UPTO)
            .unionByName(batches.filter(F.col(BATCH) > last)))


def read_all(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """Everything written at ``path`` so far, or None before the first batch."""
    try:
        reader = spark.read.schema(schema) if schema else spark.read
        return reader.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def rows(spark: SparkSession, path: str, columns: Sequence[str], like: DataFrame) -> DataFrame:
    """All rows written so far, without the batch column.

    Without any, an empty table with the columns' types in ``like``.
    """
    df = read_all(spark, path)
    if df is None:
        df = spark.createDataFrame([], like.schema)
    return df.select(*columns)


def latest(spark: SparkSession, path: str, keys: Sequence[str],
           columns: Sequence[str]) -> DataFrame | None:
    """The most recent row per key across all batches written so far."""
    df = _since_snapshot(spark, path)
    if df is None:
        return None
    return keep_first(df, list(keys), BATCH, descending=True).select(*columns)
