"""File sinks.

Writes go through Spark's commit protocol: task outputs become visible only
when the job commits, and a failed or lost task is simply re-run, so a
retried write never leaves duplicate files behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from linesman.session import fresh_location


def overwrite_parquet(df: DataFrame, path: str) -> str:
    """Replace everything at ``path`` with ``df``; returns ``path``."""
    df.write.mode("overwrite").parquet(path)
    return path


def overwrite_partitions(df: DataFrame, path: str, *columns: str) -> None:
    """Replace the partitions of the table at ``path`` that ``df`` has rows for, no others."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*columns).parquet(path))


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new folder on the shared storage and read back.

    Cuts the lineage at a copy that no lost executor can take away, computes
    ``df`` once for several uses, and gives later joins its real size.
    """
    path = fresh_location(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
