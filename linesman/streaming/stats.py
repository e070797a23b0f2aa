"""Streaming jobs over arriving PlayerStats rows.

Players, matches, teams and transfers are static.  Their key domains and
lookups are taken once at start and checkpointed to the shared folder, so
every micro-batch joins against small materialized tables instead of
re-running the dedup windows.  Stat rows are only ever aggregated with
partial (map-side) aggregation before state is updated, so a player who
owns a large share of the rows costs one state update per partition.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linesman.functions.dates import whole_hours_between
from linesman.operators import integrity as fk
from linesman.plans import football as fb
from linesman.plans.cleaning import STATS_COLUMNS
from linesman.session import checkpointed, fresh_location
from linesman.sources.tables import FootballInputs, PLAYER_STATS, read_football, table_glob
from linesman.streaming import changelog

TOTALS_COLUMNS = ["PlayerID", "stat_rows", "goals", "assists", "minutes", "last_recorded"]
MATCH_DAY_COLUMNS = ["match_day", "stat_rows", "goals", "minutes"]
PROFILE_COLUMNS = ["PlayerID", "PlayerName", "CurrentTeam", "TotalGoals", "TotalAssists",
                   "AverageMinutesPlayed", "PlayedOver300Min", "AgeBetween25And30",
                   "Scored3PlusGoalsInMatch", "EstimatedMatchesPlayed", "PlayedInFrance",
                   "DateJoinedFrenchTeam", "PlayedInGermany", "DateJoinedGermanTeam"]


def stats_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None
                 ) -> DataFrame:
    """Stat rows arriving as Parquet files at ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


@dataclass(frozen=True)
class StaticSide:
    """Materialized lookups of the static tables."""

    player_keys: DataFrame
    match_keys: DataFrame
    match_dates: DataFrame
    staged: fb.Staged


# Largest static lookup shipped whole to every executor.  Micro-batches are
# planned without adaptive execution, so the choice is made here from the
# lookup's measured size.
MAX_BROADCAST_ROWS = 4_000_000


def sized_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialize a static lookup and mark it for broadcast if it is small enough.

    Lookups above ``max_rows`` rows are joined by shuffle instead.
    """
    materialized = checkpointed(df)
    return F.broadcast(materialized) if materialized.count() <= max_rows else materialized


def static_side(inputs: FootballInputs, as_of: str | None = fb.PINNED_AS_OF) -> StaticSide:
    """Take the static key sets and lookups once, materialized and size-checked."""
    st = fb.stage(inputs, as_of)
    return StaticSide(
        player_keys=sized_broadcast(st.player_keys),
        match_keys=sized_broadcast(st.match_keys),
        match_dates=sized_broadcast(st.matches_dedup.select("MatchID", "MatchDate")),
        staged=st)


def marked(stream: DataFrame, side: StaticSide) -> DataFrame:
    """Capped stat rows with ``capped``, ``player_missing`` and ``match_missing``."""
    rows = fb.prepare_stats(stream)
    rows = fk.mark_missing(rows, "PlayerID", side.player_keys, "player_missing")
    return fk.mark_missing(rows, "MatchID", side.match_keys, "match_missing")


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def clean_stats_stream(stream: DataFrame, side: StaticSide, out: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Kept rows to ``<out>/kept``, rejected rows (with markers) to ``<out>/quarantine``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        missing = F.col("player_missing") | F.col("match_missing")
        changelog.write_batch(batch.filter(~missing).select(*STATS_COLUMNS),
                              f"{out}/kept", batch_id)
        changelog.write_batch(batch.filter(missing).select(*STATS_COLUMNS, "player_missing",
                                                           "match_missing"),
                              f"{out}/quarantine", batch_id)
        batch.unpersist()

    writer = (marked(stream, side).writeStream.foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def rule_counts_stream(stream: DataFrame, side: StaticSide, out: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Running counters: rows seen, red cards capped, rows rejected for unknown keys."""
    counts = marked(stream, side).agg(
        F.count(F.lit(1)).alias("rows_seen"),
        F.count_if("capped").alias("red_cards_capped"),
        F.count_if(F.col("player_missing") | F.col("match_missing")).alias("fk_rejected"))

    def write(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(batch, out, batch_id, keys=[])

    writer = (counts.writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def totals_stream(stream: DataFrame, side: StaticSide, out: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Per-player running totals of kept rows; each batch logs the players it changed."""
    kept = marked(stream, side).filter(~F.col("player_missing") & ~F.col("match_missing"))
    totals = kept.groupBy("PlayerID").agg(
        F.count(F.lit(1)).alias("stat_rows"),
        F.coalesce(F.sum("Goals"), F.lit(0)).alias("goals"),
        F.coalesce(F.sum("Assists"), F.lit(0)).alias("assists"),
        F.coalesce(F.sum("MinutesPlayed"), F.lit(0)).alias("minutes"),
        F.max("RecordedAt").alias("last_recorded"))

    def write(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(batch.select(*TOTALS_COLUMNS), out, batch_id, keys=["PlayerID"])

    writer = (totals.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def match_day_stream(stream: DataFrame, side: StaticSide, out: str, checkpoint: str,
                     max_lateness_days: int = 30, available_now: bool = True
                     ) -> tuple[StreamingQuery, StreamingQuery]:
    """Per match day totals of on-time rows; late rows go to ``<out>/late``.

    Two queries share the source: the late rows are appended through the
    file sink (exactly once via its own log), the on-time rows update the
    per-day state.
    """
    timed = stream.join(side.match_dates, "MatchID", "inner").filter(
        F.col("MatchDate").isNotNull())
    late_cond = F.col("RecordedAt") > F.col("MatchDate") + F.make_dt_interval(
        F.lit(max_lateness_days))
    late = timed.filter(late_cond).select(
        "PlayerID", "MatchID", "MatchDate", "RecordedAt",
        whole_hours_between(F.col("MatchDate"), F.col("RecordedAt")).alias("lateness_hours"))
    late_writer = (late.writeStream.format("parquet").option("path", f"{out}/late")
                   .option("checkpointLocation", f"{checkpoint}/late"))
    per_day = timed.filter(~late_cond).groupBy(F.to_date("MatchDate").alias("match_day")).agg(
        F.count(F.lit(1)).alias("stat_rows"),
        F.coalesce(F.sum("Goals"), F.lit(0)).cast("long").alias("goals"),
        F.coalesce(F.sum("MinutesPlayed"), F.lit(0)).cast("long").alias("minutes"))

    def write(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(batch.select(*MATCH_DAY_COLUMNS), f"{out}/days", batch_id,
                              keys=["match_day"])

    day_writer = (per_day.writeStream.outputMode("update").foreachBatch(write)
                  .option("checkpointLocation", f"{checkpoint}/days"))
    if available_now:
        late_writer, day_writer = (late_writer.trigger(availableNow=True),
                                   day_writer.trigger(availableNow=True))
    return late_writer.start(), day_writer.start()


def profile_stream(stream: DataFrame, side: StaticSide, out: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Keep the per-player reporting table current as stat rows arrive.

    The table starts with every cleaned player at zero (batch -1); each
    micro-batch then rewrites the rows of the players whose totals changed.
    Reading the latest row per player gives the current profile.
    """
    st = side.staged
    players = checkpointed(fb.clean(st).players)
    transfers = checkpointed(fk.keep_all_known(st.transfers, [("FromTeamID", st.team_keys),
                                                              ("ToTeamID", st.team_keys)]))
    teams = checkpointed(st.teams)
    empty = players.sparkSession.createDataFrame(
        [], "PlayerID bigint, stat_rows bigint, goals bigint, assists bigint, minutes bigint, "
            "minute_rows bigint, max_goals int")
    base = fb.profile_from_totals(teams, players, empty, transfers, st.as_of)
    changelog.write_batch(base.select(*PROFILE_COLUMNS), out, -1)

    rows = fk.keep_known(fb.prepare_stats(stream), "MatchID", side.match_keys)
    totals = fb.stats_by_player(rows)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # read twice: for the changed players and for their totals
        try:
            changed = players.join(batch.select("PlayerID"), "PlayerID", "left_semi")
            profile = fb.profile_from_totals(teams, changed, batch, transfers, st.as_of)
            changelog.write_batch(profile.select(*PROFILE_COLUMNS), out, batch_id, keys=["PlayerID"])
        finally:
            batch.unpersist()

    writer = (totals.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


# ---------------------------------------------------------------------------
# Jobs: stream the source's stat rows through to completion, return the result


@dataclass(frozen=True)
class StreamLayout:
    root: str

    @property
    def output(self) -> str:
        return f"{self.root}/output"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"


def _setup(spark: SparkSession, source: str, root: str | None, purpose: str
           ) -> tuple[DataFrame, StaticSide, StreamLayout]:
    inputs = read_football(spark, source)
    stream = stats_stream(spark, table_glob(source, PLAYER_STATS), inputs.stats.schema)
    return stream, static_side(inputs), StreamLayout(root or fresh_location(spark, purpose))


def stream_player_stats_clean(spark: SparkSession, source: str, root: str | None = None
                              ) -> DataFrame:
    """Stream the stat rows through cleaning; return the kept rows written."""
    stream, side, layout = _setup(spark, source, root, "stream_stats_clean")
    _run(clean_stats_stream(stream, side, layout.output, layout.checkpoint))
    return changelog.rows(spark, f"{layout.output}/kept", STATS_COLUMNS, side.staged.stats)


def stream_rule_counts(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Stream the stat rows through the running counters; return the final counts."""
    stream, side, layout = _setup(spark, source, root, "stream_rule_counts")
    _run(rule_counts_stream(stream, side, layout.output, layout.checkpoint))
    counts = changelog.latest(spark, layout.output, [], ["rows_seen", "red_cards_capped",
                                                         "fk_rejected"])
    return counts.select(
        F.col("rows_seen").cast("long"), F.col("red_cards_capped").cast("long"),
        F.col("fk_rejected").cast("long"),
        (F.col("rows_seen") - F.col("fk_rejected")).cast("long").alias("rows_kept"))


def stream_player_totals(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Stream the stat rows through running per-player totals; return them."""
    stream, side, layout = _setup(spark, source, root, "stream_player_totals")
    _run(totals_stream(stream, side, layout.output, layout.checkpoint))
    totals = changelog.latest(spark, layout.output, ["PlayerID"], TOTALS_COLUMNS)
    return totals.select("PlayerID", *[F.col(c).cast("long") for c in TOTALS_COLUMNS[1:5]],
                         "last_recorded")


def stream_stats_by_match_day(spark: SparkSession, source: str, root: str | None = None
                              ) -> DataFrame:
    """Stream the stat rows into per-day totals, late rows set aside; return the days."""
    stream, side, layout = _setup(spark, source, root, "stream_match_day")
    for query in match_day_stream(stream, side, layout.output, layout.checkpoint):
        _run(query)
    return changelog.latest(spark, f"{layout.output}/days", ["match_day"], MATCH_DAY_COLUMNS)


def stream_player_profile(spark: SparkSession, source: str, root: str | None = None
                          ) -> DataFrame:
    """Keep the reporting view current while stat rows stream in; return it."""
    stream, side, layout = _setup(spark, source, root, "stream_profile")
    _run(profile_stream(stream, side, layout.output, layout.checkpoint))
    return changelog.latest(spark, layout.output, ["PlayerID"], PROFILE_COLUMNS)
