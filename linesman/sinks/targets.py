"""Full-refresh target tables with row-count reconciliation."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linesman.session import shared_root
from linesman.sinks.files import staged

#: Property of a named table: the folder that holds its rows.
VERSION = "linesman.version"

LOAD_SUMMARY_SCHEMA = "table_name string, expected bigint, actual bigint, success boolean, error string"


@dataclass(frozen=True)
class LoadResult:
    table_name: str
    expected: int
    actual: int
    success: bool
    error: str | None

    def as_row(self) -> tuple:
        return (self.table_name, self.expected, self.actual, self.success, self.error)


@dataclass(frozen=True)
class Target:
    """Where a table is loaded: a named table, a Parquet path or a JDBC table.

    ``kind`` is ``"catalog"`` (``location`` is a table name), ``"parquet"`` (a path) or
    ``"jdbc"`` (a table name; ``options`` carry ``url`` and credentials, and the table is
    truncated rather than dropped, so its constraints and grants survive).
    ``partition_by`` lays Parquet and catalog targets out by those columns.

    A load that breaks off leaves the former rows readable.  A named table has two folders
    below ``folder`` (by default below the shared root): the new rows go to the one that is
    not in use, and only when they are complete does the name lead there, in one step.  The
    name is a view, so readers never find the table missing or partly replaced, and what a
    broken load left is overwritten by the next.  For the other kinds, the rows are first
    computed and stored elsewhere, then copied; readers may notice the copying.
    """

    kind: str
    location: str
    options: Mapping[str, str] | None = None
    partition_by: tuple[str, ...] = ()
    folder: str | None = None

    def _write_files(self, df: DataFrame, path: str) -> None:
        writer = df.write.mode("overwrite")
        if self.partition_by:
            # Readers filtering on these columns then skip whole folders.
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(path)

    def _in_use(self, spark: SparkSession) -> str | None:
        """The folder that the name leads to."""
        if not spark.catalog.tableExists(self.location):
            return None
        found = spark.sql(f"SHOW TBLPROPERTIES {self.location} ('{VERSION}')").first()
        return found["value"] if found else None

    def write(self, df: DataFrame) -> None:
        spark = df.sparkSession
        if self.kind == "catalog":
            folder = self.folder or f"{shared_root(spark)}/tables/{self.location}"
            version = f"{folder}/{'b' if self._in_use(spark) == f'{folder}/a' else 'a'}"
            self._write_files(df, version)
            spark.sql(f"CREATE OR REPLACE VIEW {self.location} TBLPROPERTIES ('{VERSION}' = '{version}') "
                      f"AS SELECT * FROM parquet.`{version}`")
        elif self.kind == "parquet":
            self._write_files(staged(df, "loads"), self.location)
        elif self.kind == "jdbc":
            (staged(df, "loads").write.mode("overwrite").format("jdbc").option("truncate", "true")
             .option("dbtable", self.location).options(**dict(self.options or {})).save())
        else:
            raise ValueError(f"unknown target kind {self.kind!r}")

    def read(self, spark: SparkSession) -> DataFrame:
        if self.kind == "parquet":
            return spark.read.parquet(self.location)
        if self.kind == "catalog":
            return spark.table(self.location)
        return (spark.read.format("jdbc").option("dbtable", self.location)
                .options(**dict(self.options or {})).load())


def refresh_table(spark: SparkSession, df: DataFrame, path: str | Target,
                  name: str) -> LoadResult:
    """Replace everything in the target with ``df`` and reconcile the row count.

    ``path`` is a Parquet location or a :class:`Target`.  ``expected`` is
    counted while the rows are written (an ``Observation``, so the data is
    not scanned twice); ``actual`` is counted by reading the target back.  A
    failure is returned, not raised, so later tables still load.
    """
    target = path if isinstance(path, Target) else Target("parquet", path)
    observation = Observation(f"load_{name}")
    try:
        target.write(df.observe(observation, F.count(F.lit(1)).alias("rows")))
        expected = int(observation.get["rows"])
        actual = target.read(spark).count()
        return LoadResult(name, expected, actual, expected == actual, None)
    except Exception as exc:  # the load summary reports the failure text
        try:
            expected = df.count()
        except Exception:
            expected = 0
        return LoadResult(name, expected, 0, False, f"{type(exc).__name__}: {exc}")


def refresh_tables(spark: SparkSession, tables: Mapping[str, DataFrame],
                   root: str) -> list[LoadResult]:
    """Load every table in order into ``<root>/<name>``, continuing past failures."""
    return [refresh_table(spark, df, f"{root}/{name}", name) for name, df in tables.items()]


def refresh_tables_concurrently(spark: SparkSession,
                                targets: Mapping[str, tuple[DataFrame, str | Target]]
                                ) -> list[LoadResult]:
    """Load independent tables at the same time; results in the given order.

    Each load is its own Spark job; submitting them together lets small
    tables share the cluster instead of waiting for each other.  A failure
    stays with its table.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(targets))) as pool:
        futures = [pool.submit(refresh_table, spark, df, path, name)
                   for name, (df, path) in targets.items()]
        return [f.result() for f in futures]


def load_summary(spark: SparkSession, results: list[LoadResult]) -> DataFrame:
    """Load results as a DataFrame (one row per target)."""
    return spark.createDataFrame([r.as_row() for r in results], LOAD_SUMMARY_SCHEMA)


def run_status(results: list[LoadResult]) -> str:
    """``SUCCESS`` only when there were loads and every one succeeded."""
    return "SUCCESS" if results and all(r.success for r in results) else "PARTIAL SUCCESS"
