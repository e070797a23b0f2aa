"""Cleaning jobs: cleaned tables, rejected rows, counts and key diagnostics.

Each job takes a Spark session and the folder holding the source tables and
returns a lazy DataFrame.  Jobs that must persist something write below the
shared root (``spark.checkpoint.dir``) and return what they read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesman.functions.dates import year_difference
from linesman.functions.text import is_blank
from linesman.operators.dedup import key_groups
from linesman.plans import football as fb
from linesman.session import fresh_location
from linesman.sinks.files import overwrite_parquet
from linesman.sinks.targets import refresh_tables_concurrently
from linesman.sources.tables import FOOTBALL_TABLES, read_football

STATS_COLUMNS = ["PlayerID", "MatchID", "Goals", "Assists", "YellowCards", "RedCards",
                 "MinutesPlayed", "RecordedAt"]


def _staged(spark: SparkSession, source: str, as_of: str | None = fb.PINNED_AS_OF) -> fb.Staged:
    return fb.stage(read_football(spark, source), as_of)


# ---------------------------------------------------------------------------
# Cleaned tables


def clean_teams(spark: SparkSession, source: str) -> DataFrame:
    """Teams, first row per TeamID; incomplete teams are kept."""
    return _staged(spark, source).teams


def clean_players(spark: SparkSession, source: str) -> DataFrame:
    """Players, first row per PlayerID, contract parsed, team must exist.

    A contract end that does not parse fails the job, also on a player whose
    team is unknown, so all contracts are parsed before any player is left out.
    """
    st = _staged(spark, source)
    fb.check_contracts(st)
    return fb.clean(st).players


def clean_matches(spark: SparkSession, source: str) -> DataFrame:
    """Matches, first row per MatchID, no self-matches, both teams known."""
    return fb.clean(_staged(spark, source)).matches


def clean_player_stats(spark: SparkSession, source: str) -> DataFrame:
    """Stat rows with red cards capped and known player and match keys."""
    return fb.clean(_staged(spark, source)).stats.select(*STATS_COLUMNS)


def clean_transfers(spark: SparkSession, source: str) -> DataFrame:
    """Transfers, first row per TransferID, no self-transfers, keys known."""
    return fb.clean(_staged(spark, source)).transfers


def dedup_players(spark: SparkSession, source: str) -> DataFrame:
    """Players, first row per PlayerID in source order, contract text untouched."""
    return _staged(spark, source).players_raw


def dedup_matches(spark: SparkSession, source: str) -> DataFrame:
    """Matches, first row per MatchID, before the self-match and team checks."""
    return _staged(spark, source).matches_dedup


def dedup_transfers(spark: SparkSession, source: str) -> DataFrame:
    """Transfers, first row per TransferID, before the self-transfer and key checks."""
    return _staged(spark, source).transfers_dedup


def drop_self_matches(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicated matches without those where a team plays itself."""
    return _staged(spark, source).matches


def drop_self_transfers(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicated transfers without moves into the team left."""
    return _staged(spark, source).transfers


# ---------------------------------------------------------------------------
# Row rules


def cap_red_cards(spark: SparkSession, source: str) -> DataFrame:
    """Every stat row with red cards above one set to one, and a ``capped`` marker."""
    return _staged(spark, source).stats_flagged.select(*STATS_COLUMNS, "capped")


def parse_contract_dates(spark: SparkSession, source: str) -> DataFrame:
    """Contract end text of every player row parsed; bad text fails the job."""
    players = read_football(spark, source).players
    parsed = fb.parse_contracts(players.withColumn("contract_text", F.col("ContractUntil")))
    return parsed.select("_row", "PlayerID", "contract_text",
                         F.col("ContractUntil").alias("contract_until"))


def expired_contracts(spark: SparkSession, source: str,
                      as_of: str | None = fb.PINNED_AS_OF) -> DataFrame:
    """Deduplicated players whose contract ended before the run time (kept as they are)."""
    st = _staged(spark, source, as_of)
    return (st.players.filter(F.col("ContractUntil") < st.as_of)
            .select("PlayerID", "ContractUntil", "_row"))


def required_team_fields(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicated teams lacking a name or a country (reported, not removed)."""
    teams = _staged(spark, source).teams
    return (teams.filter(fb.missing_name_or_country())
            .select("_row", "TeamID", F.col("TeamName").isNull().alias("missing_name"),
                    F.col("Country").isNull().alias("missing_country")))


def age_year_difference(spark: SparkSession, source: str,
                        as_of: str | None = fb.PINNED_AS_OF) -> DataFrame:
    """Calendar-year age at the run time and the 25-to-30 flag."""
    st = _staged(spark, source, as_of)
    diff = year_difference("DateOfBirth", st.as_of)
    return st.players_raw.select(
        "PlayerID", "DateOfBirth", diff.alias("year_diff"),
        fb.flag(diff.between(*fb.AGE_RANGE)).alias("in_25_30"))


def rule_violation_counts(spark: SparkSession, source: str,
                          as_of: str | None = fb.PINNED_AS_OF) -> DataFrame:
    """How many rows each of the five row rules flags, zeros included."""
    counts = fb.stage_counts(_staged(spark, source, as_of))
    measure = (F.when(F.col("table_name").isin(fb.MATCHES, fb.PLAYER_TRANSFERS),
                      F.col("after_dedup") - F.col("after_self"))
               .otherwise(F.col("flagged")))
    per_table = counts.select("table_name", measure.alias("violations"))
    rules = spark.createDataFrame(list(fb.ROW_RULES), "rule string, table_name string, action string")
    return (F.broadcast(rules).join(per_table, "table_name")
            .select("rule", "table_name", "action", F.col("violations").cast("long")))


# ---------------------------------------------------------------------------
# Foreign keys


def key_domains(spark: SparkSession, source: str) -> DataFrame:
    """The parent key sets the snapshot-mode checks compare against."""
    st = _staged(spark, source)
    return reduce(DataFrame.unionByName, [
        st.team_keys.select(F.lit("team").alias("domain"), F.col("TeamID").alias("id")),
        st.player_keys.select(F.lit("player").alias("domain"), F.col("PlayerID").alias("id")),
        st.match_keys.select(F.lit("match").alias("domain"), F.col("MatchID").alias("id")),
    ])


def fk_filter_players(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicated players removed because their team is null or unknown."""
    return fb.rejected_players(_staged(spark, source)).select(
        "PlayerID", "TeamID", "_row", F.col("TeamID").isNull().alias("team_null"))


def fk_filter_matches(spark: SparkSession, source: str) -> DataFrame:
    """Matches removed because a team is null or unknown, with the failing side."""
    return fb.rejected_matches(_staged(spark, source)).select(
        "MatchID", "HomeTeamID", "AwayTeamID", "home_missing", "away_missing")


def fk_filter_player_stats(spark: SparkSession, source: str) -> DataFrame:
    """Stat rows removed because their player or match is null or unknown."""
    return fb.rejected_stats(_staged(spark, source)).select(
        *STATS_COLUMNS, "player_missing", "match_missing")


def fk_filter_transfers(spark: SparkSession, source: str) -> DataFrame:
    """Transfers removed because their player or a team is null or unknown."""
    return fb.rejected_transfers(_staged(spark, source)).select(
        "TransferID", "PlayerID", "FromTeamID", "ToTeamID",
        "player_missing", "from_missing", "to_missing")


def fk_rejection_counts(spark: SparkSession, source: str) -> DataFrame:
    """Rows removed by the foreign-key step, per table and in total, in both modes."""
    counts = fb.stage_counts(_staged(spark, source), cascade=True).filter(
        F.col("table_name") != fb.TEAMS)
    per_table = counts.select(
        "table_name",
        (F.col("after_self") - F.col("after_fk")).alias("snapshot_removed"),
        (F.col("after_self") - F.col("after_cascade")).alias("cascade_removed"))
    total = per_table.agg(F.lit("ALL").alias("table_name"),
                          F.sum("snapshot_removed").alias("snapshot_removed"),
                          F.sum("cascade_removed").alias("cascade_removed"))
    return per_table.unionByName(total).select(
        "table_name", F.col("snapshot_removed").cast("long"),
        F.col("cascade_removed").cast("long"))


def fk_cascade_counts(spark: SparkSession, source: str) -> DataFrame:
    """Rows per table after snapshot-mode and after cascade-mode key checks."""
    counts = fb.stage_counts(_staged(spark, source), cascade=True)
    return counts.select(
        "table_name", F.col("after_fk").alias("snapshot_rows"),
        F.col("after_cascade").alias("cascade_rows"),
        (F.col("after_fk") - F.col("after_cascade")).alias("removed_by_cascade"))


def fk_cascade_fixpoint(spark: SparkSession, source: str) -> DataFrame:
    """Remove dangling rows round by round, over all eight keys, until nothing changes.

    Each round checks every table against its parents as they stood at the
    start of the round.  The tables of each round are checkpointed to the
    shared folder so the lineage stays one round deep however many rounds run.
    """
    from linesman.operators.fixpoint import prune_until_stable

    st = _staged(spark, source)
    tables = {fb.TEAMS: st.teams, fb.PLAYERS: st.players_raw, fb.MATCHES: st.matches,
              fb.PLAYER_STATS: st.stats, fb.PLAYER_TRANSFERS: st.transfers}
    parent_keys = {fb.TEAMS: "TeamID", fb.PLAYERS: "PlayerID", fb.MATCHES: "MatchID"}
    result = prune_until_stable(spark, tables, fb.FOREIGN_KEYS, parent_keys)
    order = {name: i for i, name in enumerate(fb.TABLE_ORDER)}
    rows = [(t, result.rows[t], result.last_round[t], result.rounds)
            for t in sorted(tables, key=order.get)]
    return spark.createDataFrame(rows, "table_name string, rows bigint, last_round int, rounds int")


# ---------------------------------------------------------------------------
# Counts and reports


def stage_counts(spark: SparkSession, source: str) -> DataFrame:
    """Rows per table as extracted, after dedup and row rules, and after the key check."""
    counts = fb.stage_counts(_staged(spark, source))
    return counts.select("table_name", F.col("rows_in").alias("extracted"),
                         F.col("after_self").alias("cleaned"), "after_fk")


def quality_issues(spark: SparkSession, source: str,
                   as_of: str | None = fb.PINNED_AS_OF) -> DataFrame:
    """The issues one cleaning run records, in catalogue order and wording."""
    return fb.quality_issues(_staged(spark, source, as_of))


def data_quality_scorecard(spark: SparkSession, source: str,
                           as_of: str | None = fb.PINNED_AS_OF) -> DataFrame:
    """Per table, rows in and out of every cleaning stage and the surviving share."""
    c = fb.stage_counts(_staged(spark, source, as_of))
    return c.select(
        "table_name", "rows_in",
        (F.col("rows_in") - F.col("after_dedup")).alias("duplicates_removed"),
        (F.col("after_dedup") - F.col("after_self")).alias("self_removed"),
        (F.col("after_self") - F.col("after_fk")).alias("fk_removed"),
        F.col("flagged"),
        F.col("after_fk").alias("rows_out"),
        F.try_divide("after_fk", "rows_in").cast("double").alias("kept_share"))


def clean_dataset(spark: SparkSession, source: str, target: str | None = None,
                  as_of: str | None = fb.PINNED_AS_OF) -> DataFrame:
    """Clean all five tables, write them and this run's issues, summarize per table.

    Output rows come from the written tables, so they describe what was
    stored.  The summary itself is read back from ``<target>/summary``.
    """
    target = target or fresh_location(spark, "clean_dataset")
    st = _staged(spark, source, as_of)
    counts = fb.stage_counts(st)
    counts = spark.createDataFrame(counts.collect(), counts.schema)  # five rows, used twice
    issues = fb.quality_issues(st, counts)
    overwrite_parquet(issues, f"{target}/issues")
    cleaned = fb.clean(st).by_table()
    written = {name: f"{target}/{name}" for name in cleaned}
    loads = refresh_tables_concurrently(
        spark, {name: (df, written[name]) for name, df in cleaned.items()})
    failed = [r for r in loads if not r.success]
    if failed:
        raise RuntimeError(f"could not write {failed[0].table_name}: {failed[0].error}")
    out_rows = reduce(DataFrame.unionByName, [
        spark.read.parquet(path).agg(F.lit(name).alias("table_name"),
                                     F.count(F.lit(1)).alias("rows_out"))
        for name, path in written.items()])
    issue_rows = (spark.read.parquet(f"{target}/issues").groupBy("TableName")
                  .agg(F.count(F.lit(1)).cast("int").alias("issues"))
                  .withColumnRenamed("TableName", "table_name"))
    summary = (counts.select("table_name", "rows_in").join(out_rows, "table_name")
               .join(issue_rows, "table_name", "left")
               .select("table_name", "rows_in", "rows_out",
                       (F.col("rows_in") - F.col("rows_out")).alias("rows_dropped"),
                       F.coalesce(F.col("issues"), F.lit(0)).alias("issues")))
    return spark.read.parquet(overwrite_parquet(summary, f"{target}/summary"))


def quarantine_rejected_rows(spark: SparkSession, source: str,
                             target: str | None = None) -> DataFrame:
    """Every dropped input row with the first reason it was dropped.

    The rows are written to ``<target>/quarantine`` and read back.
    Duplicates are found by joining on the unique ``_row`` against the kept
    rows, which spreads evenly however skewed the keys are.
    """
    target = target or fresh_location(spark, "quarantine")
    st = _staged(spark, source)
    i = st.inputs

    def shape(df: DataFrame, table: str, key: str | None, reason) -> DataFrame:
        return df.select(
            F.lit(table).alias("table_name"),
            (F.col("_row") if key else F.lit(None)).cast("long").alias("source_row"),
            (F.col(key) if key else F.lit(None)).cast("long").alias("key_value"),
            (F.lit(None) if key else F.col("PlayerID")).cast("long").alias("player_id"),
            (F.lit(None) if key else F.col("MatchID")).cast("long").alias("match_id"),
            reason.alias("reason"))

    def duplicates(raw: DataFrame, kept: DataFrame) -> DataFrame:
        return raw.join(kept.select("_row"), "_row", "left_anti")

    parts = []
    for table, raw, kept in [(fb.TEAMS, i.teams, st.teams),
                             (fb.PLAYERS, i.players, st.players_raw),
                             (fb.MATCHES, i.matches, st.matches_dedup),
                             (fb.PLAYER_TRANSFERS, i.transfers, st.transfers_dedup)]:
        parts.append(shape(duplicates(raw, kept), table, fb.PRIMARY_KEYS[table],
                           F.lit("duplicate_key")))
    parts.append(shape(st.matches_dedup.filter(F.coalesce(fb.same_team_match(), F.lit(False))),
                       fb.MATCHES, "MatchID", F.lit("self_reference")))
    parts.append(shape(st.transfers_dedup.filter(
        F.coalesce(fb.same_team_transfer(), F.lit(False))),
        fb.PLAYER_TRANSFERS, "TransferID", F.lit("self_reference")))
    parts.append(shape(fb.rejected_players(st), fb.PLAYERS, "PlayerID", F.lit("foreign_key")))
    parts.append(shape(fb.rejected_matches(st), fb.MATCHES, "MatchID", F.lit("foreign_key")))
    parts.append(shape(fb.rejected_transfers(st), fb.PLAYER_TRANSFERS, "TransferID",
                       F.lit("foreign_key")))
    parts.append(shape(fb.rejected_stats(st), fb.PLAYER_STATS, None, F.lit("foreign_key")))
    rejected = reduce(DataFrame.unionByName, parts)
    return spark.read.parquet(overwrite_parquet(rejected, f"{target}/quarantine"))


# ---------------------------------------------------------------------------
# Key diagnostics


def _keyed_inputs(spark: SparkSession, source: str) -> list[tuple[str, str, DataFrame]]:
    i = read_football(spark, source)
    return [(fb.TEAMS, "TeamID", i.teams), (fb.PLAYERS, "PlayerID", i.players),
            (fb.MATCHES, "MatchID", i.matches), (fb.PLAYER_TRANSFERS, "TransferID", i.transfers)]


def _all_key_groups(spark: SparkSession, source: str) -> DataFrame:
    return reduce(DataFrame.unionByName, [
        key_groups(df, key).withColumn("table_name", F.lit(table))
        for table, key, df in _keyed_inputs(spark, source)])


def dedup_keep_first(spark: SparkSession, source: str) -> DataFrame:
    """Per table and key: the surviving source row and how many copies were discarded."""
    g = _all_key_groups(spark, source)
    return g.select("table_name", "key_value", "kept_row", "copies",
                    (F.col("copies") - 1).alias("discarded"), "conflicting")


def duplicate_key_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Repeated keys and the columns whose values differ between the copies."""
    g = _all_key_groups(spark, source).filter(F.col("copies") > 1)
    return g.select("table_name", "key_value", "copies", "kept_row", "differing_columns")


def primary_key_check(spark: SparkSession, source: str) -> DataFrame:
    """Null and repeated primary keys of the four keyed tables, zeros listed."""
    g = _all_key_groups(spark, source)
    nonnull = F.col("key_value").isNotNull()
    dup = nonnull & (F.col("copies") > 1)
    per_table = g.groupBy("table_name").agg(
        F.sum("copies").alias("rows"),
        F.coalesce(F.sum(F.when(~nonnull, F.col("copies"))), F.lit(0)).alias("null_keys"),
        F.count_if(dup).alias("duplicate_keys"),
        F.coalesce(F.sum(F.when(dup, F.col("copies") - 1)), F.lit(0)).alias("extra_rows"),
        F.count_if(dup & F.col("conflicting")).alias("conflicting_keys"))
    return per_table.select("table_name", *[F.col(c).cast("long") for c in
                                            ["rows", "null_keys", "duplicate_keys",
                                             "extra_rows", "conflicting_keys"]])


def exact_duplicate_stat_rows(spark: SparkSession, source: str) -> DataFrame:
    """Groups of identical stat rows (nulls equal) with their number of copies."""
    stats = read_football(spark, source).stats
    cols = stats.columns
    return (stats.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


# ---------------------------------------------------------------------------
# Column profiles


def _profile_parts(spark: SparkSession, source: str, distinct: bool) -> DataFrame:
    inputs = read_football(spark, source).as_dict()
    parts = []
    for table in FOOTBALL_TABLES:
        df = inputs[table]
        measures = [F.count(F.lit(1)).alias("rows")]
        names = []
        for i, f in enumerate(df.schema.fields):
            c = F.col(f.name)
            measures.append(F.count_if(c.isNull()).alias(f"n{i}"))
            if distinct:
                measures.append(F.approx_count_distinct(c, 0.01).alias(f"d{i}"))
            elif f.dataType.typeName() == "string":
                measures.append(F.count_if(is_blank(c)).alias(f"b{i}"))
            else:
                measures.append(F.lit(None).cast("long").alias(f"b{i}"))
            names.append(f.name)
        wide = df.agg(*measures)
        second = "d" if distinct else "b"
        stack = ", ".join(f"'{n}', n{i}, {second}{i}" for i, n in enumerate(names))
        parts.append(wide.selectExpr(
            f"'{table}' as table_name", "rows",
            f"stack({len(names)}, {stack}) as (column_name, nulls, second)"))
    return reduce(DataFrame.unionByName, parts)


def column_null_profile(spark: SparkSession, source: str) -> DataFrame:
    """Null and blank counts for every column of the five typed tables."""
    p = _profile_parts(spark, source, distinct=False)
    return p.select("table_name", "column_name", F.col("rows").cast("long"),
                    F.col("nulls").cast("long"), F.col("second").cast("long").alias("blanks"))


def approx_column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Exact null counts and HyperLogLog distinct-value estimates per column.

    The sketch has a 1% relative standard deviation and merges map-side, so
    the cost is one pass with a few kilobytes of state per column.
    """
    p = _profile_parts(spark, source, distinct=True)
    return p.select("table_name", "column_name", F.col("nulls").cast("long"),
                    F.col("second").cast("double").alias("approx_distinct"))

