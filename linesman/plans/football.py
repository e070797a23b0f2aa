"""The football dataset as one configuration of the generic operators.

Cleaning happens in a fixed order, per table: keep-first dedup on the key,
then row rules (report, repair or drop), then foreign keys.

Foreign keys run in one of two modes:

* ``snapshot`` (the default): every child is checked against its parents'
  key sets as they stood before any foreign-key filtering.  Stats of a
  player who is later removed for a bad team survive.
* ``cascade``: children are checked against parents that were already
  filtered, so nothing dangles afterwards.

Only this module knows table names, keys, thresholds and countries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import cached_property, reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linesman.functions.dates import as_of_literal, parse_timestamp_strict, year_difference
from linesman.functions.numbers import mean_half_up, units_and_rest
from linesman.functions.text import same_name
from linesman.operators import integrity as fk
from linesman.operators import rules
from linesman.operators.dedup import keep_first
from linesman.sources.tables import FootballInputs

SNAPSHOT = "snapshot"
CASCADE = "cascade"

# Clock used when a run pins its time (tests, reruns, published examples).
PINNED_AS_OF = "2025-01-15 12:00:00"

# Display names of the five tables, in load order.
TEAMS, PLAYERS, MATCHES, PLAYER_STATS, PLAYER_TRANSFERS = (
    "Teams", "Players", "Matches", "PlayerStats", "PlayerTransfers")
TABLE_ORDER = (TEAMS, PLAYERS, MATCHES, PLAYER_STATS, PLAYER_TRANSFERS)

# Primary keys used for keep-first dedup (PlayerStats has none).
PRIMARY_KEYS = {TEAMS: "TeamID", PLAYERS: "PlayerID", MATCHES: "MatchID",
                PLAYER_TRANSFERS: "TransferID"}

# The eight foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS = (
    fk.ForeignKey(PLAYERS, "TeamID", TEAMS, "TeamID"),
    fk.ForeignKey(MATCHES, "HomeTeamID", TEAMS, "TeamID"),
    fk.ForeignKey(MATCHES, "AwayTeamID", TEAMS, "TeamID"),
    fk.ForeignKey(PLAYER_STATS, "PlayerID", PLAYERS, "PlayerID"),
    fk.ForeignKey(PLAYER_STATS, "MatchID", MATCHES, "MatchID"),
    fk.ForeignKey(PLAYER_TRANSFERS, "PlayerID", PLAYERS, "PlayerID"),
    fk.ForeignKey(PLAYER_TRANSFERS, "FromTeamID", TEAMS, "TeamID"),
    fk.ForeignKey(PLAYER_TRANSFERS, "ToTeamID", TEAMS, "TeamID"),
)

# The issue catalogue: Seq, TableName, ErrorType and the ErrorDescription
# template ({n} is the affected row count).  These texts are written to the
# issue log and downstream reports match on them, so the wording is fixed.
ISSUE_CATALOGUE = (
    (1, "Teams", "Missing Data", "{n} teams with missing name/country"),
    (2, "Players", "Expired Contracts", "{n} players with expired contracts"),
    (3, "PlayerStats", "Invalid Red Cards", "{n} records with >1 red card"),
    (4, "Matches", "Same Team Match", "{n} matches where team plays itself"),
    (5, "PlayerTransfers", "Same Team Transfer", "{n} transfers to same team"),
    (6, "PlayerStats", "Invalid Foreign Key", "{n} records with invalid PlayerID/MatchID removed"),
    (7, "PlayerTransfers", "Invalid Foreign Key", "{n} records with invalid PlayerID/TeamID removed"),
    (8, "Players", "Invalid Foreign Key", "{n} records with invalid TeamID removed"),
    (9, "Matches", "Invalid Foreign Key", "{n} records with invalid TeamID removed"),
)

# The five row rules: (rule name, table, action).
ROW_RULES = (
    ("missing_name_or_country", TEAMS, rules.REPORT),
    ("expired_contract", PLAYERS, rules.REPORT),
    ("red_cards_over_one", PLAYER_STATS, rules.REPAIR),
    ("same_team_match", MATCHES, rules.DROP),
    ("same_team_transfer", PLAYER_TRANSFERS, rules.DROP),
)

MAX_RED_CARDS = 1
MINUTES_THRESHOLD = 300
MINUTES_PER_MATCH = 90
AGE_RANGE = (25, 30)
HAT_TRICK_GOALS = 3

# Countries of the reporting view: (country as written, adjective for the
# DateJoined<adjective>Team column).
VIEW_COUNTRIES = (("France", "French"), ("Germany", "German"))

missing_name_or_country = rules.any_null(["TeamName", "Country"])
same_team_match = rules.both_equal("HomeTeamID", "AwayTeamID")
same_team_transfer = rules.both_equal("FromTeamID", "ToTeamID")


@dataclass
class Staged:
    """Every intermediate table of one cleaning run, as lazy DataFrames."""

    inputs: FootballInputs
    as_of: Column
    teams: DataFrame                 # deduplicated; this is the cleaned Teams
    players_raw: DataFrame           # deduplicated, contract still text
    players: DataFrame               # deduplicated, contract parsed
    matches_dedup: DataFrame
    matches: DataFrame               # deduplicated, self-matches removed
    transfers_dedup: DataFrame
    transfers: DataFrame             # deduplicated, self-transfers removed
    stats: DataFrame                 # Assists ensured, red cards capped
    stats_flagged: DataFrame         # as ``stats`` plus a ``capped`` marker
    team_keys: DataFrame = field(init=False)
    player_keys: DataFrame = field(init=False)
    match_keys: DataFrame = field(init=False)
    _stat_keys: dict[str, DataFrame] = field(init=False, default_factory=dict)

    def persist(self) -> "Staged":
        """Keep the deduplicated tables, which a run reads several times.

        Only the deduplicated parent tables are kept (memory, spilling to
        disk); the stat rows are read from the source each time.
        """
        for df in (self.teams, self.players_raw, self.matches_dedup, self.transfers_dedup):
            df.persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def unpersist(self) -> None:
        for df in (self.teams, self.players_raw, self.matches_dedup, self.transfers_dedup):
            df.unpersist()

    def __post_init__(self) -> None:
        # Keys are unique after keep-first dedup, so no distinct is needed.
        self.team_keys = fk.key_domain(self.teams, "TeamID", unique=True)
        self.player_keys = fk.key_domain(self.players, "PlayerID", unique=True)
        self.match_keys = fk.key_domain(self.matches, "MatchID", unique=True)

    def stat_keys(self, column: str) -> DataFrame:
        """The distinct keys in a column of the stat rows, gathered once for all checks."""
        if column not in self._stat_keys:
            self._stat_keys[column] = fk.used_keys(self.stats, column)
        return self._stat_keys[column]

    def known_stats(self, column: str, keys: DataFrame, stats: DataFrame | None = None) -> DataFrame:
        """The stat rows, or those of ``stats``, whose ``column`` is one of ``keys``."""
        return fk.keep_known_in_place(self.stats if stats is None else stats, column, keys,
                                      used=self.stat_keys(column))


def prepare_stats(stats: DataFrame) -> DataFrame:
    """Row rules of PlayerStats: NaN to null, default Assists, flag over-cap red cards."""
    stats = rules.nan_to_null(stats)
    stats = rules.ensure_column(stats, "Assists", 0, "int")
    return rules.cap(stats, "RedCards", MAX_RED_CARDS, marker="capped")


def parse_contracts(players: DataFrame) -> DataFrame:
    """Players with ``ContractUntil`` parsed strictly (bad text fails the job)."""
    return players.withColumn(
        "ContractUntil", parse_timestamp_strict("ContractUntil", "ContractUntil"))


def check_contracts(staged: Staged) -> None:
    """Fail if any deduplicated player has a contract end that does not parse.

    Players of unknown teams are left out later, which would hide their bad text.
    """
    staged.players.agg(F.max("ContractUntil")).collect()


def stage(inputs: FootballInputs, as_of: str | None = PINNED_AS_OF) -> Staged:
    """Dedup and row rules for all five tables (no foreign keys yet)."""
    players_raw = keep_first(rules.nan_to_null(inputs.players), ["PlayerID"])
    matches_dedup = keep_first(rules.nan_to_null(inputs.matches), ["MatchID"])
    transfers_dedup = keep_first(rules.nan_to_null(inputs.transfers), ["TransferID"])
    flagged = prepare_stats(inputs.stats)
    return Staged(
        inputs=inputs,
        as_of=as_of_literal(as_of),
        teams=keep_first(rules.nan_to_null(inputs.teams), ["TeamID"]),
        players_raw=players_raw,
        players=parse_contracts(players_raw),
        matches_dedup=matches_dedup,
        matches=rules.drop_flagged(matches_dedup, same_team_match()),
        transfers_dedup=transfers_dedup,
        transfers=rules.drop_flagged(transfers_dedup, same_team_transfer()),
        stats=flagged.drop("capped"),
        stats_flagged=flagged,
    )


@dataclass(frozen=True)
class Cleaned:
    teams: DataFrame
    players: DataFrame
    matches: DataFrame
    transfers: DataFrame
    check_stats: Callable[[], DataFrame]

    @cached_property
    def stats(self) -> DataFrame:
        """The stat rows; their keys are checked when they are first asked for."""
        return self.check_stats()

    def by_table(self) -> dict[str, DataFrame]:
        return {TEAMS: self.teams, PLAYERS: self.players, MATCHES: self.matches,
                PLAYER_STATS: self.stats, PLAYER_TRANSFERS: self.transfers}


def clean(staged: Staged, mode: str = SNAPSHOT) -> Cleaned:
    """Apply the foreign-key step in ``snapshot`` or ``cascade`` mode."""
    if mode not in (SNAPSHOT, CASCADE):
        raise ValueError(f"unknown foreign-key mode {mode!r}")
    s = staged
    players = fk.keep_known(s.players, "TeamID", s.team_keys)
    matches = fk.keep_all_known(s.matches, [("HomeTeamID", s.team_keys),
                                            ("AwayTeamID", s.team_keys)])
    if mode == SNAPSHOT:
        player_keys, match_keys = s.player_keys, s.match_keys
    else:
        player_keys = fk.key_domain(players, "PlayerID", unique=True)
        match_keys = fk.key_domain(matches, "MatchID", unique=True)

    def stats() -> DataFrame:
        return s.known_stats("PlayerID", player_keys, s.known_stats("MatchID", match_keys))

    transfers = fk.keep_all_known(s.transfers, [("PlayerID", player_keys),
                                                ("FromTeamID", s.team_keys),
                                                ("ToTeamID", s.team_keys)])
    return Cleaned(s.teams, players, matches, transfers, stats)


# ---------------------------------------------------------------------------
# Rejected rows with the key that failed


def rejected_players(staged: Staged) -> DataFrame:
    """Deduplicated players whose team is null or unknown, marked ``team_missing``."""
    marked = fk.mark_missing(staged.players_raw, "TeamID", staged.team_keys, "team_missing")
    return marked.filter("team_missing")


def rejected_matches(staged: Staged) -> DataFrame:
    """Matches failing the team check, with ``home_missing`` and ``away_missing``."""
    m = fk.mark_missing(staged.matches, "HomeTeamID", staged.team_keys, "home_missing")
    m = fk.mark_missing(m, "AwayTeamID", staged.team_keys, "away_missing")
    return m.filter(F.col("home_missing") | F.col("away_missing"))


def rejected_stats(staged: Staged) -> DataFrame:
    """Stat rows failing the key check, with ``player_missing`` and ``match_missing``."""
    m = fk.mark_missing_in_place(staged.stats, "PlayerID", staged.player_keys, "player_missing",
                                 used=staged.stat_keys("PlayerID"))
    m = fk.mark_missing_in_place(m, "MatchID", staged.match_keys, "match_missing",
                                 used=staged.stat_keys("MatchID"))
    return m.filter(F.col("player_missing") | F.col("match_missing"))


def rejected_transfers(staged: Staged) -> DataFrame:
    """Transfers failing the key check, with a marker per key."""
    m = fk.mark_missing(staged.transfers, "PlayerID", staged.player_keys, "player_missing")
    m = fk.mark_missing(m, "FromTeamID", staged.team_keys, "from_missing")
    m = fk.mark_missing(m, "ToTeamID", staged.team_keys, "to_missing")
    return m.filter(F.col("player_missing") | F.col("from_missing") | F.col("to_missing"))


# ---------------------------------------------------------------------------
# Counts per table and stage


def _count_row(df: DataFrame, table: str, **measures: Column) -> DataFrame:
    cols = [F.lit(table).alias("table_name")]
    cols += [m.cast("long").alias(name) for name, m in measures.items()]
    return df.agg(*cols)


def _stats_by_player(staged: Staged, match_checks: dict[str, DataFrame]) -> DataFrame:
    """Stat rows counted per player, in all and by each check of the match key.

    The match keys are checked where the rows lie; the player keys then meet one row
    per player, however many stat rows a player owns.
    """
    marked = staged.stats_flagged.select("PlayerID", "MatchID", "capped")
    for name, keys in match_checks.items():
        marked = fk.mark_missing_in_place(marked, "MatchID", keys, f"{name}_missing",
                                          used=staged.stat_keys("MatchID"))
    return marked.groupBy("PlayerID").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("capped").alias("n_capped"),
        *[F.count_if(~F.col(f"{name}_missing")).alias(f"n_{name}") for name in match_checks])


def stage_counts(staged: Staged, cascade: bool = False) -> DataFrame:
    """Row counts per table and stage, plus rule and foreign-key counts.

    Columns: table_name, rows_in, after_dedup, after_self, after_fk, flagged
    (rows a report or repair rule counted) and, with ``cascade=True``,
    after_cascade.  Five small aggregations, one per table, in one job.
    """
    s = staged
    as_of = s.as_of

    teams = _count_row(
        s.teams, TEAMS, rows_in=F.lit(None),
        after_dedup=F.count(F.lit(1)),
        after_self=F.count(F.lit(1)), after_fk=F.count(F.lit(1)),
        flagged=F.count_if(F.coalesce(missing_name_or_country(), F.lit(False))))
    players_m = fk.mark_missing(s.players, "TeamID", s.team_keys, "team_missing")
    players = _count_row(
        players_m, PLAYERS, rows_in=F.lit(None),
        after_dedup=F.count(F.lit(1)), after_self=F.count(F.lit(1)),
        after_fk=F.count_if(~F.col("team_missing")),
        flagged=F.count_if(F.coalesce(F.col("ContractUntil") < as_of, F.lit(False))))
    matches_m = fk.mark_missing(s.matches_dedup, "HomeTeamID", s.team_keys, "home_missing")
    matches_m = fk.mark_missing(matches_m, "AwayTeamID", s.team_keys, "away_missing")
    self_match = F.coalesce(same_team_match(), F.lit(False))
    matches = _count_row(
        matches_m, MATCHES, rows_in=F.lit(None),
        after_dedup=F.count(F.lit(1)), after_self=F.count_if(~self_match),
        after_fk=F.count_if(~self_match & ~F.col("home_missing") & ~F.col("away_missing")),
        flagged=F.lit(0))
    match_checks = {"known": s.match_keys}
    if cascade:
        cleaned = clean(s, SNAPSHOT)
        kept_players = fk.key_domain(cleaned.players, "PlayerID", unique=True)
        match_checks["kept"] = fk.key_domain(cleaned.matches, "MatchID", unique=True)
    by_player = fk.mark_missing(_stats_by_player(s, match_checks),
                                "PlayerID", s.player_keys, "player_missing")

    def total(column: str, where: Column = F.lit(True)) -> Column:
        return F.coalesce(F.sum(F.when(where, F.col(column))), F.lit(0))

    stats_measures = dict(
        rows_in=total("n"), after_dedup=total("n"), after_self=total("n"),
        after_fk=total("n_known", ~F.col("player_missing")), flagged=total("n_capped"))
    transfers_m = fk.mark_missing(s.transfers_dedup, "PlayerID", s.player_keys, "player_missing")
    transfers_m = fk.mark_missing(transfers_m, "FromTeamID", s.team_keys, "from_missing")
    transfers_m = fk.mark_missing(transfers_m, "ToTeamID", s.team_keys, "to_missing")
    self_transfer = F.coalesce(same_team_transfer(), F.lit(False))
    transfer_ok = (~self_transfer & ~F.col("player_missing") & ~F.col("from_missing")
                   & ~F.col("to_missing"))
    transfer_measures = dict(
        rows_in=F.lit(None), after_dedup=F.count(F.lit(1)), after_self=F.count_if(~self_transfer),
        after_fk=F.count_if(transfer_ok), flagged=F.lit(0))

    if cascade:
        by_player = fk.mark_missing(by_player, "PlayerID", kept_players, "player_gone")
        stats_measures["after_cascade"] = total("n_kept", ~F.col("player_gone"))
        transfers_m = fk.mark_missing(transfers_m, "PlayerID", kept_players, "player_gone")
        transfer_measures["after_cascade"] = F.count_if(transfer_ok & ~F.col("player_gone"))
        teams = teams.withColumn("after_cascade", F.col("after_fk"))
        players = players.withColumn("after_cascade", F.col("after_fk"))
        matches = matches.withColumn("after_cascade", F.col("after_fk"))

    stats = _count_row(by_player, PLAYER_STATS, **stats_measures)
    transfers = _count_row(transfers_m, PLAYER_TRANSFERS, **transfer_measures)
    per_stage = reduce(DataFrame.unionByName, [teams, players, matches, stats, transfers])

    # Stat rows are counted from the per-player aggregate above, so the
    # largest table is scanned once; the others need one cheap count each.
    raw = s.inputs
    rows_in = reduce(DataFrame.unionByName, [
        _count_row(df, name, rows_in=F.count(F.lit(1)))
        for name, df in [(TEAMS, raw.teams), (PLAYERS, raw.players), (MATCHES, raw.matches),
                         (PLAYER_TRANSFERS, raw.transfers)]])
    joined = per_stage.join(rows_in.withColumnRenamed("rows_in", "__raw"), "table_name", "left")
    return joined.select(
        "table_name", F.coalesce(F.col("rows_in"), F.col("__raw")).cast("long").alias("rows_in"),
        *[c for c in per_stage.columns if c not in ("table_name", "rows_in")])


def issue_counts(counts: DataFrame) -> DataFrame:
    """Affected rows for each catalogue entry, from :func:`stage_counts`."""
    c = counts
    per_table = c.select(
        "table_name",
        F.when(F.col("table_name").isin(TEAMS, PLAYERS, PLAYER_STATS), F.col("flagged"))
        .alias("report_or_repair"),
        (F.col("after_dedup") - F.col("after_self")).alias("self_removed"),
        (F.col("after_self") - F.col("after_fk")).alias("fk_removed"),
    )
    seq_of = {  # (table, measure) -> Seq, following the catalogue
        (TEAMS, "report_or_repair"): 1, (PLAYERS, "report_or_repair"): 2,
        (PLAYER_STATS, "report_or_repair"): 3, (MATCHES, "self_removed"): 4,
        (PLAYER_TRANSFERS, "self_removed"): 5, (PLAYER_STATS, "fk_removed"): 6,
        (PLAYER_TRANSFERS, "fk_removed"): 7, (PLAYERS, "fk_removed"): 8,
        (MATCHES, "fk_removed"): 9,
    }
    long = per_table.unpivot("table_name", ["report_or_repair", "self_removed", "fk_removed"],
                             "measure", "AffectedRows")
    seq = F.lit(None).cast("int")
    for (table, measure), n in seq_of.items():
        seq = F.when((F.col("table_name") == table) & (F.col("measure") == measure),
                     F.lit(n)).otherwise(seq)
    return (long.withColumn("Seq", seq).filter(F.col("Seq").isNotNull())
            .select("Seq", F.col("AffectedRows").cast("long")))


def catalogue_frame(spark) -> DataFrame:
    """The issue catalogue as a small DataFrame (nine rows)."""
    return spark.createDataFrame(
        list(ISSUE_CATALOGUE),
        "Seq int, TableName string, ErrorType string, template string")


def quality_issues(staged: Staged, counts: DataFrame | None = None) -> DataFrame:
    """The issues one cleaning run records: one row per rule that fired."""
    counts = counts if counts is not None else stage_counts(staged)
    spark = staged.teams.sparkSession
    fired = issue_counts(counts).filter(F.col("AffectedRows") > 0)
    return (fired.join(F.broadcast(catalogue_frame(spark)), "Seq")
            .select("Seq", "TableName", "ErrorType",
                    F.replace(F.col("template"), F.lit("{n}"),
                              F.col("AffectedRows").cast("string")).alias("ErrorDescription"),
                    "AffectedRows"))


# ---------------------------------------------------------------------------
# The per-player reporting view


def stats_by_player(stats: DataFrame) -> DataFrame:
    """Per-player totals over stat rows, with partial (map-side) aggregation.

    A player owning a large share of the rows is reduced to one row per map
    task before the shuffle.
    """
    return stats.groupBy("PlayerID").agg(
        F.count(F.lit(1)).alias("stat_rows"),
        F.sum("Goals").alias("goals"),
        F.sum("Assists").alias("assists"),
        F.sum("MinutesPlayed").alias("minutes"),
        F.count("MinutesPlayed").alias("minute_rows"),
        F.max("Goals").alias("max_goals"),
    )


def profile_stats(staged: Staged, mode: str = SNAPSHOT) -> DataFrame:
    """Per-player totals over the stat rows a mode keeps, for cleaned players.

    The player-key check is left to the caller's join from the cleaned
    players (only their ids can match), so the stat rows are never shuffled
    by player id; they are aggregated per player instead.
    """
    if mode == SNAPSHOT:
        match_keys = staged.match_keys
    else:
        matches = clean(staged, SNAPSHOT).matches
        match_keys = fk.key_domain(matches, "MatchID", unique=True)
    return stats_by_player(staged.known_stats("MatchID", match_keys))


def arrivals(teams: DataFrame, transfers: DataFrame,
             countries: Sequence[tuple[str, str]] = VIEW_COUNTRIES) -> DataFrame:
    """Earliest transfer date into a team of each country, per player."""
    dest = teams.filter(F.col("TeamID").isNotNull()).select(
        F.col("TeamID").alias("ToTeamID"), "Country")
    joined = transfers.select("PlayerID", "ToTeamID", "TransferDate").join(dest, "ToTeamID")
    return joined.groupBy("PlayerID").agg(*[
        F.min(F.when(same_name("Country", country), F.col("TransferDate")))
        .alias(f"DateJoined{adjective}Team")
        for country, adjective in countries])


def current_team(staged: Staged, players: DataFrame) -> DataFrame:
    """Attach each player's current team name and country."""
    return attach_team(staged.teams, players)


def attach_team(teams: DataFrame, players: DataFrame) -> DataFrame:
    """Left join of players to teams on TeamID (``CurrentTeam``, ``Country``)."""
    teams = teams.filter(F.col("TeamID").isNotNull()).select(
        "TeamID", F.col("TeamName").alias("CurrentTeam"), "Country")
    return players.join(teams, "TeamID", "left")


def flag(cond: Column) -> Column:
    """A 0/1 integer flag; a null condition gives 0."""
    return F.when(F.coalesce(cond, F.lit(False)), F.lit(1)).otherwise(F.lit(0))


def assemble_profile(teams: DataFrame, players: DataFrame, stats: DataFrame,
                     transfers: DataFrame, as_of: Column,
                     countries: Sequence[tuple[str, str]] = VIEW_COUNTRIES) -> DataFrame:
    """The 14-column reporting view from tables that are already clean.

    ``players`` decides the rows (one per player).  ``stats`` and
    ``transfers`` may hold rows of other players; they are aggregated per
    player before the left joins, so no stat row is ever joined on its own.
    """
    return profile_from_totals(teams, players, stats_by_player(stats), transfers, as_of,
                               countries)


def profile_from_totals(teams: DataFrame, players: DataFrame, totals: DataFrame,
                        transfers: DataFrame, as_of: Column,
                        countries: Sequence[tuple[str, str]] = VIEW_COUNTRIES) -> DataFrame:
    """The reporting view from per-player totals (see :func:`stats_by_player`)."""
    players = players.select("PlayerID", "Name", "TeamID", "DateOfBirth")
    joined = (attach_team(teams, players)
              .join(totals, "PlayerID", "left")
              .join(arrivals(teams, transfers, countries), "PlayerID", "left"))
    minutes = F.coalesce(F.col("minutes"), F.lit(0))
    age = year_difference("DateOfBirth", as_of)
    cols = [
        F.col("PlayerID"),
        F.col("Name").alias("PlayerName"),
        F.col("CurrentTeam"),
        F.coalesce(F.col("goals"), F.lit(0)).cast("long").alias("TotalGoals"),
        F.coalesce(F.col("assists"), F.lit(0)).cast("long").alias("TotalAssists"),
        F.coalesce(mean_half_up(F.col("minutes"), F.col("minute_rows")),
                   F.lit(0.0)).alias("AverageMinutesPlayed"),
        flag(minutes > MINUTES_THRESHOLD).alias("PlayedOver300Min"),
        flag(age.between(*AGE_RANGE)).alias("AgeBetween25And30"),
        flag(F.col("max_goals") >= HAT_TRICK_GOALS).alias("Scored3PlusGoalsInMatch"),
        units_and_rest(minutes, MINUTES_PER_MATCH, "match", "min").alias("EstimatedMatchesPlayed"),
    ]
    for country, adjective in countries:
        cols.append(flag(same_name("Country", country)).alias(f"PlayedIn{country}"))
        cols.append(F.col(f"DateJoined{adjective}Team"))
    return joined.select(*cols)


def player_profile(staged: Staged, mode: str = SNAPSHOT,
                   countries: Sequence[tuple[str, str]] = VIEW_COUNTRIES) -> DataFrame:
    """The per-player reporting view, one row per cleaned player.

    Stat rows only need their match check here: the left join from the
    cleaned players keeps exactly the rows whose player is known, so the
    large stats table is never shuffled by player id.  Transfers need their
    team checks; in both modes the surviving transfers of cleaned players
    are the same.
    """
    players = clean(staged, mode).players
    if mode == SNAPSHOT:
        match_keys = staged.match_keys
    else:
        match_keys = fk.key_domain(clean(staged, SNAPSHOT).matches, "MatchID", unique=True)
    stats = staged.known_stats("MatchID", match_keys)
    transfers = fk.keep_all_known(staged.transfers, [("FromTeamID", staged.team_keys),
                                                     ("ToTeamID", staged.team_keys)])
    return assemble_profile(staged.teams, players, stats, transfers, staged.as_of, countries)
