"""The append-only issue log.

The log is a Parquet table partitioned by ``RunID``.  A run writes only its
own partition, with dynamic partition overwrite, so a restarted run replaces
whatever it wrote before and never touches other runs: each run's issues are
logged once however often it is retried.  Rows inherited from older logs
(without a run id) live in the default partition and are never rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

LOG_SCHEMA = ("ErrorID bigint, TableName string, ErrorType string, ErrorDescription string, "
              "ErrorDateTime timestamp_ntz, Seq int, AffectedRows bigint, RunID string")
LOG_COLUMNS = ["ErrorID", "TableName", "ErrorType", "ErrorDescription", "ErrorDateTime",
               "RunID", "Seq", "AffectedRows"]


def read_log(spark: SparkSession, path: str) -> DataFrame | None:
    """The issue log at ``path``, or None when it does not exist yet."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(path).select(*LOG_COLUMNS)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return None
        raise


def _write_partitions(df: DataFrame, path: str) -> None:
    (df.select(*LOG_COLUMNS).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("RunID").parquet(path))


def ensure_issue_log(spark: SparkSession, path: str, history: DataFrame | None = None) -> DataFrame:
    """Create the log at ``path`` if it does not exist, seeded with ``history``.

    ``history`` holds earlier entries (ErrorID, TableName, ErrorType,
    ErrorDescription, ErrorDateTime); they are stored without run id, Seq or
    affected-row count.  An existing log is left as it is.
    """
    existing = read_log(spark, path)
    if existing is not None:
        return existing
    if history is None:
        history = spark.createDataFrame([], LOG_SCHEMA)
    seeded = history.select(
        F.col("ErrorID").cast("long"), "TableName", "ErrorType", "ErrorDescription",
        F.col("ErrorDateTime").cast("timestamp_ntz"),
        F.lit(None).cast("string").alias("RunID"), F.lit(None).cast("int").alias("Seq"),
        F.lit(None).cast("long").alias("AffectedRows"))
    _write_partitions(seeded, path)
    return read_log(spark, path)


def append_run(spark: SparkSession, path: str, issues: DataFrame, run_id: str,
               logged_at) -> DataFrame:
    """Append one run's issues, numbering them after the largest existing ErrorID.

    ``issues`` has Seq, TableName, ErrorType, ErrorDescription, AffectedRows.
    Entries the same run wrote before (a restart) are replaced, not doubled,
    and do not count towards the numbering.  Returns the new entries.
    """
    log = read_log(spark, path)
    others = log.filter(F.col("RunID").isNull() | (F.col("RunID") != run_id))
    base = others.agg(F.max("ErrorID")).first()[0] or 0
    # A run has at most one entry per catalogue rule, so ordering them needs
    # no partitioning.
    rank = F.row_number().over(Window.orderBy("Seq"))
    entries = issues.select(
        (F.lit(base) + rank).cast("long").alias("ErrorID"), "TableName", "ErrorType",
        "ErrorDescription", logged_at.cast("timestamp_ntz").alias("ErrorDateTime"),
        F.lit(run_id).alias("RunID"), F.col("Seq").cast("int"),
        F.col("AffectedRows").cast("long"))
    _write_partitions(entries, path)
    return read_log(spark, path).filter(F.col("RunID") == run_id)
