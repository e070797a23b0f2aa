"""The daily full refresh and its parts.

A refresh cleans the five tables, appends the run's issues to the issue log,
replaces every target table, reconciles written against expected row counts,
audits the foreign keys of the loaded targets, publishes the player view and
reports a status per table.  Targets and the log live below one root folder
that every executor can reach (by default a fresh folder below
``spark.checkpoint.dir``).

Restarts are safe: targets are overwritten whole and the log is written per
run id, so running again with the same inputs and run id converges to the
state of one uninterrupted run.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesman.operators import integrity as fk
from linesman.plans import football as fb
from linesman.session import fresh_location
from linesman.sinks import issue_log
from linesman.sinks.targets import (LoadResult, Target, load_summary, refresh_table,
                                    refresh_tables_concurrently, run_status)
from linesman.sources.tables import QUALITY_ERRORS, read_football, read_table

VIEW_NAME = "PlayerDenormalizedView"

# The published reporting view, over the loaded tables by name: a reload changes what the
# view returns without publishing it again.  {clock} is the expression for "now".
PLAYER_VIEW_SQL = """
WITH stats AS (
  SELECT PlayerID, sum(Goals) AS goals, sum(Assists) AS assists,
         sum(MinutesPlayed) AS minutes, count(MinutesPlayed) AS minute_rows,
         max(Goals) AS max_goals
  FROM {stats} GROUP BY PlayerID),
arrivals AS (
  SELECT t.PlayerID,
         min(CASE WHEN lower(rtrim(d.Country)) = 'france' THEN t.TransferDate END) AS french,
         min(CASE WHEN lower(rtrim(d.Country)) = 'germany' THEN t.TransferDate END) AS german
  FROM {transfers} t JOIN {teams} d ON d.TeamID = t.ToTeamID
  GROUP BY t.PlayerID),
averaged AS (
  SELECT PlayerID, goals, assists, minutes, max_goals,
         CAST((200 * minutes + minute_rows - pmod(200 * minutes + minute_rows, 2 * minute_rows))
              div (2 * minute_rows) AS DOUBLE) / 100 AS average
  FROM stats)
SELECT p.PlayerID,
       p.Name AS PlayerName,
       tm.TeamName AS CurrentTeam,
       CAST(coalesce(s.goals, 0) AS BIGINT) AS TotalGoals,
       CAST(coalesce(s.assists, 0) AS BIGINT) AS TotalAssists,
       coalesce(s.average, 0.0D) AS AverageMinutesPlayed,
       CASE WHEN coalesce(s.minutes, 0) > 300 THEN 1 ELSE 0 END AS PlayedOver300Min,
       CASE WHEN year({clock}) - year(p.DateOfBirth) BETWEEN 25 AND 30 THEN 1 ELSE 0 END
         AS AgeBetween25And30,
       CASE WHEN s.max_goals >= 3 THEN 1 ELSE 0 END AS Scored3PlusGoalsInMatch,
       format_string('%d match %d min', coalesce(s.minutes, 0) div 90, coalesce(s.minutes, 0) % 90)
         AS EstimatedMatchesPlayed,
       CASE WHEN lower(rtrim(tm.Country)) = 'france' THEN 1 ELSE 0 END AS PlayedInFrance,
       a.french AS DateJoinedFrenchTeam,
       CASE WHEN lower(rtrim(tm.Country)) = 'germany' THEN 1 ELSE 0 END AS PlayedInGermany,
       a.german AS DateJoinedGermanTeam
FROM {players} p
LEFT JOIN (SELECT TeamID, TeamName, Country FROM {teams} WHERE TeamID IS NOT NULL) tm
  ON tm.TeamID = p.TeamID
LEFT JOIN averaged s ON s.PlayerID = p.PlayerID
LEFT JOIN arrivals a ON a.PlayerID = p.PlayerID
"""


@dataclass(frozen=True)
class RefreshLayout:
    """Where one deployment keeps its tables and its issue log.

    The files lie below ``root``; the tables and the view are named in ``database``, by
    default the current one.  Deployments that share a catalog need a database each.
    """

    root: str
    database: str | None = None

    def name(self, table: str) -> str:
        return f"{self.database}.{table}" if self.database else table

    def target(self, table: str) -> Target:
        return Target("catalog", self.name(table), folder=f"{self.root}/targets/{table}")

    @property
    def issue_log(self) -> str:
        return f"{self.root}/issue_log"


def _clock_sql(as_of: str | None) -> str:
    return "localtimestamp()" if as_of is None else f"TIMESTAMP_NTZ '{as_of}'"


def publish_view(spark: SparkSession, layout: RefreshLayout,
                 as_of: str | None = None, name: str = VIEW_NAME) -> DataFrame:
    """Create or replace the catalog view over the loaded targets; return it.

    ``as_of=None`` keeps the clock at query time, as a published view
    should; pass a fixed time for reproducible output.
    """
    sql = PLAYER_VIEW_SQL.format(
        teams=layout.target(fb.TEAMS).location, players=layout.target(fb.PLAYERS).location,
        stats=layout.target(fb.PLAYER_STATS).location,
        transfers=layout.target(fb.PLAYER_TRANSFERS).location, clock=_clock_sql(as_of))
    spark.sql(f"CREATE OR REPLACE VIEW {layout.name(name)} AS {sql}")
    return spark.table(layout.name(name))


def _children() -> list[tuple[str, list[fk.ForeignKey]]]:
    out = []
    for child in fb.TABLE_ORDER:
        keys = [k for k in fb.FOREIGN_KEYS if k.child == child]
        if keys:
            out.append((child, keys))
    return out


def orphan_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per child table, rows with a dangling key and dangling rows per key.

    Columns: ``child_table``, ``orphan_rows`` and ``per_key`` (an array of
    ``(fk_column, parent_table, orphan_rows)``).  Each child is read once.
    """
    parts = []
    for child, keys in _children():
        checks = [(k.column, fk.key_domain(tables[k.parent], k.parent_column)) for k in keys]
        # The stat rows, by far the most, stay where they are.
        counts = fk.orphan_counts(tables[child], checks, in_place=child == fb.PLAYER_STATS)
        per_key = F.array(*[F.struct(F.lit(k.column).alias("fk_column"),
                                     F.lit(k.parent).alias("parent_table"),
                                     F.col(f"orphans_{k.column}").alias("orphan_rows"))
                            for k in keys])
        parts.append(counts.select(F.lit(child).alias("child_table"), "orphan_rows",
                                   per_key.alias("per_key")))
    return reduce(DataFrame.unionByName, parts)


def audit_from_report(report: DataFrame) -> DataFrame:
    """The eight-row orphan audit (one row per foreign key) from :func:`orphan_report`."""
    return report.select("child_table", F.explode("per_key").alias("k")).select(
        "child_table", "k.fk_column", "k.parent_table", "k.orphan_rows")


def orphan_audit_of(tables: dict[str, DataFrame]) -> DataFrame:
    """For each of the eight foreign keys, child rows whose non-null key has no parent."""
    return audit_from_report(orphan_report(tables))


def approx_orphans_of(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphan estimates per foreign key, by 64-bit hashes of the keys.

    An orphan whose hash equals that of a parent key is missed, so estimates never
    exceed the exact count.
    """
    parts = []
    for key in fb.FOREIGN_KEYS:
        parents = tables[key.parent].filter(F.col(key.parent_column).isNotNull()).select(
            F.xxhash64(key.parent_column).alias("hash"))
        children = (tables[key.child].filter(F.col(key.column).isNotNull())
                    .groupBy(F.xxhash64(key.column).alias("hash")).agg(F.count(F.lit(1)).alias("n")))
        # An anti-join could be moved below the counts, to every row.
        parts.append(fk.mark_missing(children, "hash", parents, "missing").filter("missing").agg(
            F.lit(key.child).alias("child_table"), F.lit(key.column).alias("fk_column"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("double").alias("orphan_estimate")))
    return reduce(DataFrame.unionByName, parts)


def _cleaned_tables(st: fb.Staged, mode: str = fb.SNAPSHOT) -> dict[str, DataFrame]:
    return fb.clean(st, mode).by_table()


def load_tables(spark: SparkSession, tables: dict[str, DataFrame], layout: RefreshLayout) -> DataFrame:
    """Replace the named tables in order; one row each, with the rows readers now find.

    A table whose load fails keeps its former rows, and the later ones still load.
    """
    loads = [refresh_table(spark, df, layout.target(name), name) for name, df in tables.items()]
    readable = [(name, _loaded(spark, layout.target(name), df).count()) for name, df in tables.items()]
    return load_summary(spark, loads).join(
        spark.createDataFrame(readable, "table_name string, readable_rows bigint"), "table_name")


def _log_issues(spark: SparkSession, layout: RefreshLayout, issues: DataFrame, run_id: str,
                st: fb.Staged, history: DataFrame | None) -> str | None:
    """Append the run's issues; a failure is returned, not raised.

    Losing the log entries must not stop the data load.  A rerun with the
    same run id writes them again (and replaces any partial attempt).
    """
    try:
        issue_log.ensure_issue_log(spark, layout.issue_log, history)
        issue_log.append_run(spark, layout.issue_log, issues, run_id, st.as_of)
        return None
    except Exception as exc:  # reported in RefreshReport.log_error
        return f"{type(exc).__name__}: {exc}"


@dataclass(frozen=True)
class RefreshReport:
    loads: list[LoadResult]
    issues: DataFrame
    orphans: DataFrame
    summary: DataFrame
    log_error: str | None = None
    view_error: str | None = None


def _loaded(spark: SparkSession, target: Target, like: DataFrame) -> DataFrame:
    """The target as it stands; there is nothing to read if its first load failed."""
    try:
        return target.read(spark)
    except Exception:  # the load summary has the reason
        return spark.createDataFrame([], like.schema)


def run_refresh(spark: SparkSession, st: fb.Staged, layout: RefreshLayout, run_id: str,
                history: DataFrame | None = None, mode: str = fb.SNAPSHOT,
                view_clock: str | None = None) -> RefreshReport:
    """One full refresh run.

    1. Compute the run's issues.  This parses every contract date, so an
       unparseable one fails here, before anything is written.
    2. Append the issues to the log (created from ``history`` if absent)
       and, at the same time, replace each target, reconciling counts; a
       failed table does not stop the others.
    3. Audit the foreign keys of what was loaded and publish the view.  A view
       that cannot be published (say, over a table that failed) is reported.
    """
    st.persist()
    try:
        issue_rows = fb.quality_issues(st).collect()  # at most one row per catalogue rule
        issues = spark.createDataFrame(
            issue_rows, "Seq int, TableName string, ErrorType string, ErrorDescription string, "
                        "AffectedRows bigint")
        targets = {name: (df, layout.target(name))
                   for name, df in _cleaned_tables(st, mode).items()}
        # The log append and the loads are independent once the issues are
        # known, so they run side by side.
        with ThreadPoolExecutor(max_workers=1) as pool:
            logged = pool.submit(_log_issues, spark, layout, issues, run_id, st, history)
            loads = refresh_tables_concurrently(spark, targets)
            log_error = logged.result()
    finally:
        st.unpersist()
    loaded = {name: _loaded(spark, layout.target(name), df) for name, (df, _) in targets.items()}
    # The report describes this run, so it is taken now (a handful of rows)
    # rather than left lazy over targets a later run may replace.
    report = orphan_report(loaded)
    report = spark.createDataFrame(report.collect(), report.schema)
    orphans = audit_from_report(report)
    view_error = None
    try:
        publish_view(spark, layout, view_clock)
    except Exception as exc:  # reported in RefreshReport.view_error
        view_error = f"{type(exc).__name__}: {exc}"

    per_child = report.select(F.col("child_table").alias("table_name"),
                              F.col("orphan_rows").alias("orphans"))
    status = run_status(loads)
    summary = (load_summary(spark, loads).join(per_child, "table_name", "left")
               .select("table_name", "expected", "actual", "success", "error",
                       F.coalesce(F.col("orphans"), F.lit(0)).cast("long").alias("orphans"),
                       F.lit(status).alias("run_status")))
    summary = spark.createDataFrame(summary.collect(), summary.schema)
    return RefreshReport(loads, issues, orphans, summary, log_error, view_error)


# ---------------------------------------------------------------------------
# Jobs


def _layout(spark: SparkSession, root: str | None, purpose: str) -> RefreshLayout:
    return RefreshLayout(root or fresh_location(spark, purpose))


def _history(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, QUALITY_ERRORS)


def orphan_audit(spark: SparkSession, source: str) -> DataFrame:
    """Orphans per foreign key in the snapshot-mode cleaned tables (always eight rows)."""
    st = fb.stage(read_football(spark, source))
    return orphan_audit_of(_cleaned_tables(st))


def approx_orphan_counts(spark: SparkSession, source: str) -> DataFrame:
    """Orphan estimates per foreign key by hashes of the parent keys."""
    st = fb.stage(read_football(spark, source))
    return approx_orphans_of(_cleaned_tables(st))


def full_refresh_load(spark: SparkSession, source: str, root: str | None = None,
                      as_of: str | None = fb.PINNED_AS_OF) -> DataFrame:
    """Replace the five targets with the cleaned tables and reconcile counts."""
    layout = _layout(spark, root, "full_refresh")
    st = fb.stage(read_football(spark, source), as_of)
    fb.check_contracts(st)
    loads = [refresh_table(spark, df, layout.target(name), name)
             for name, df in _cleaned_tables(st).items()]
    return load_summary(spark, loads)


def issue_log_append(spark: SparkSession, source: str, root: str | None = None,
                     run_id: str = "run-1", as_of: str | None = fb.PINNED_AS_OF) -> DataFrame:
    """Append one run's issues to the existing log and return the whole log."""
    layout = _layout(spark, root, "issue_log")
    st = fb.stage(read_football(spark, source), as_of)
    issue_log.ensure_issue_log(spark, layout.issue_log, _history(spark, source))
    issue_log.append_run(spark, layout.issue_log, fb.quality_issues(st), run_id, st.as_of)
    return issue_log.read_log(spark, layout.issue_log)


def issue_log_rerun(spark: SparkSession, source: str, root: str | None = None,
                    as_of: str | None = fb.PINNED_AS_OF) -> DataFrame:
    """Two runs in one session; returns only the rows the two runs added."""
    layout = _layout(spark, root, "issue_log_rerun")
    st = fb.stage(read_football(spark, source), as_of)
    issue_log.ensure_issue_log(spark, layout.issue_log, _history(spark, source))
    for run_id in ("run-1", "run-2"):
        issue_log.append_run(spark, layout.issue_log, fb.quality_issues(st), run_id, st.as_of)
    log = issue_log.read_log(spark, layout.issue_log)
    return log.filter(F.col("RunID").isNotNull()).select(
        "RunID", "Seq", "ErrorID", "TableName", "ErrorType", "ErrorDescription",
        "ErrorDateTime", "AffectedRows")


def refresh_end_to_end(spark: SparkSession, source: str, root: str | None = None,
                       run_id: str = "run-1",
                       as_of: str | None = fb.PINNED_AS_OF) -> DataFrame:
    """The daily refresh; one status row per target in load order."""
    layout = _layout(spark, root, "refresh")
    st = fb.stage(read_football(spark, source), as_of)
    report = run_refresh(spark, st, layout, run_id, _history(spark, source), view_clock=as_of)
    return report.summary


def refresh_restart(spark: SparkSession, source: str, root: str | None = None,
                    run_id: str = "run-1", as_of: str | None = fb.PINNED_AS_OF,
                    loaded_before_stop: int = 2) -> DataFrame:
    """Resume a refresh that stopped part-way and return the run's log entries.

    The first attempt logs its issues and replaces the first
    ``loaded_before_stop`` targets, then stops.  The second attempt runs the
    whole refresh again with the same run id: it replaces the run's log
    partition rather than adding to it, and overwrites every target.
    """
    layout = _layout(spark, root, "refresh_restart")
    st = fb.stage(read_football(spark, source), as_of)
    history = _history(spark, source)
    issue_log.ensure_issue_log(spark, layout.issue_log, history)
    issue_log.append_run(spark, layout.issue_log, fb.quality_issues(st), run_id, st.as_of)
    for name, df in list(_cleaned_tables(st).items())[:loaded_before_stop]:
        refresh_table(spark, df, layout.target(name), name)
    run_refresh(spark, st, layout, run_id, history, view_clock=as_of)
    log = issue_log.read_log(spark, layout.issue_log)
    return log.filter(F.col("RunID") == run_id).select(
        "Seq", "TableName", "ErrorType", "ErrorDescription", "AffectedRows")


def publish_player_view(spark: SparkSession, source: str, root: str | None = None,
                        as_of: str | None = fb.PINNED_AS_OF) -> DataFrame:
    """Load the targets, publish the view over them and return its rows."""
    layout = _layout(spark, root, "publish")
    st = fb.stage(read_football(spark, source), as_of)
    fb.check_contracts(st)
    for name, df in _cleaned_tables(st).items():
        refresh_table(spark, df, layout.target(name), name)
    return publish_view(spark, layout, as_of)


def run_summary(spark: SparkSession, source: str, root: str | None = None,
                run_id: str = "run-1", as_of: str | None = fb.PINNED_AS_OF) -> DataFrame:
    """One-line final report of a refresh run."""
    layout = _layout(spark, root, "run_summary")
    st = fb.stage(read_football(spark, source), as_of)
    report = run_refresh(spark, st, layout, run_id, _history(spark, source), view_clock=as_of)
    succeeded = sum(1 for r in report.loads if r.success)
    status = run_status(report.loads)
    totals = report.orphans.agg(F.sum("orphan_rows").cast("long").alias("orphans"))
    return totals.select(
        F.lit(succeeded).cast("int").alias("tables_succeeded"),
        F.lit(len(fb.TABLE_ORDER) - succeeded).cast("int").alias("tables_failed"),
        F.lit(report.issues.count()).cast("int").alias("issues"),
        "orphans", F.lit(status).alias("status"))
