"""Reporting jobs over the cleaned football tables.

The per-player reporting view and its parts, team and country rollups,
match participation, and distribution summaries.  Stat rows are always
aggregated before they are joined to players, so a player who owns a large
share of all rows never concentrates a join on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linesman.functions.dates import whole_hours_between
from linesman.functions.numbers import mean_half_up, units_and_rest
from linesman.functions.text import fold_name
from linesman.operators import integrity as fk
from linesman.plans import football as fb
from linesman.sinks.files import staged
from linesman.sources.tables import read_football


def _staged(spark: SparkSession, source: str, as_of: str | None = fb.PINNED_AS_OF) -> fb.Staged:
    return fb.stage(read_football(spark, source), as_of)


def player_profile(spark: SparkSession, source: str,
                   as_of: str | None = fb.PINNED_AS_OF) -> DataFrame:
    """The 14-column per-player reporting view (snapshot-mode cleaning)."""
    st = _staged(spark, source, as_of)
    fb.check_contracts(st)
    return fb.player_profile(st, fb.SNAPSHOT)


def player_profile_cascade(spark: SparkSession, source: str,
                           as_of: str | None = fb.PINNED_AS_OF) -> DataFrame:
    """The reporting view over cascade-mode cleaned tables."""
    st = _staged(spark, source, as_of)
    fb.check_contracts(st)
    return fb.player_profile(st, fb.CASCADE)


def current_team(spark: SparkSession, source: str) -> DataFrame:
    """Each cleaned player's current team name and country."""
    st = _staged(spark, source)
    players = fb.clean(st).players.select("PlayerID", "TeamID")
    return fb.current_team(st, players).select("PlayerID", "TeamID", "CurrentTeam", "Country")


def _players_with_totals(st: fb.Staged) -> DataFrame:
    players = fb.clean(st).players.select("PlayerID", "TeamID", "DateOfBirth")
    return players.join(fb.profile_stats(st), "PlayerID", "left")


def player_stat_totals(spark: SparkSession, source: str) -> DataFrame:
    """Per cleaned player: row count, totals, exact half-up average, best single-row goals."""
    t = _players_with_totals(_staged(spark, source))
    zero = F.lit(0)
    return t.select(
        "PlayerID",
        F.coalesce(F.col("stat_rows"), zero).cast("long").alias("stat_rows"),
        F.coalesce(F.col("goals"), zero).cast("long").alias("TotalGoals"),
        F.coalesce(F.col("assists"), zero).cast("long").alias("TotalAssists"),
        F.coalesce(F.col("minutes"), zero).cast("long").alias("total_minutes"),
        F.coalesce(mean_half_up(F.col("minutes"), F.col("minute_rows")),
                   F.lit(0.0)).alias("AverageMinutesPlayed"),
        F.col("max_goals").cast("int"))


def player_flags(spark: SparkSession, source: str,
                 as_of: str | None = fb.PINNED_AS_OF) -> DataFrame:
    """The three 0/1 condition flags of the reporting view per cleaned player."""
    return fb.player_profile(_staged(spark, source, as_of)).select(
        "PlayerID", "PlayedOver300Min", "AgeBetween25And30", "Scored3PlusGoalsInMatch")


def estimated_matches(spark: SparkSession, source: str) -> DataFrame:
    """Total minutes as whole 90-minute matches plus leftover minutes."""
    t = _players_with_totals(_staged(spark, source))
    minutes = F.coalesce(F.col("minutes"), F.lit(0)).cast("long")
    return t.select("PlayerID", minutes.alias("total_minutes"),
                    units_and_rest(minutes, fb.MINUTES_PER_MATCH, "match", "min")
                    .alias("EstimatedMatchesPlayed"))


def country_flags(spark: SparkSession, source: str) -> DataFrame:
    """Whether each cleaned player's current team is French or German."""
    return fb.player_profile(_staged(spark, source)).select(
        "PlayerID", "PlayedInFrance", "PlayedInGermany")


def first_arrival_by_country(spark: SparkSession, source: str) -> DataFrame:
    """Earliest move of each cleaned player into a French and into a German team."""
    return fb.player_profile(_staged(spark, source)).select(
        "PlayerID", "DateJoinedFrenchTeam", "DateJoinedGermanTeam")


def first_arrival_all_countries(spark: SparkSession, source: str) -> DataFrame:
    """Per cleaned player and destination country: first arrival and number of moves."""
    st = _staged(spark, source)
    cleaned = fb.clean(st)
    transfers = fk.keep_known(cleaned.transfers, "PlayerID",
                              fk.key_domain(cleaned.players, "PlayerID", unique=True))
    dest = st.teams.select(F.col("TeamID").alias("ToTeamID"),
                           fold_name("Country").alias("country"))
    joined = transfers.select("PlayerID", "ToTeamID", "TransferDate").join(dest, "ToTeamID")
    return (joined.filter(F.col("country").isNotNull())
            .groupBy("PlayerID", "country")
            .agg(F.min("TransferDate").alias("first_arrival"),
                 F.count(F.lit(1)).alias("transfers")))


def top_scorers(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """The k cleaned players with the most goals, ties broken by smaller PlayerID.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by one
    small merge, so only k rows per partition move.
    """
    top = (fb.player_profile(_staged(spark, source))
           .select("PlayerID", "PlayerName", "CurrentTeam", "TotalGoals")
           .orderBy(F.desc("TotalGoals"), F.asc("PlayerID")).limit(k))
    rank = F.row_number().over(Window.orderBy(F.desc("TotalGoals"), F.asc("PlayerID")))
    return top.select(rank.cast("int").alias("rank"), "PlayerID", "PlayerName",
                      "CurrentTeam", "TotalGoals")


def team_profile_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Per cleaned team: its current players and their combined totals."""
    st = _staged(spark, source)
    t = _players_with_totals(st)
    per_team = t.groupBy("TeamID").agg(
        F.count(F.lit(1)).alias("players"),
        F.sum(F.coalesce("goals", F.lit(0))).alias("total_goals"),
        F.sum(F.coalesce("assists", F.lit(0))).alias("total_assists"),
        F.sum(F.coalesce("minutes", F.lit(0))).alias("total_minutes"),
        F.count_if(F.coalesce(F.col("minutes"), F.lit(0)) > fb.MINUTES_THRESHOLD)
        .alias("players_over_300"))
    teams = st.teams.filter(F.col("TeamID").isNotNull()).select("TeamID", "TeamName")
    zero = F.lit(0)
    return teams.join(per_team, "TeamID", "left").select(
        "TeamID", "TeamName",
        *[F.coalesce(F.col(c), zero).cast("long").alias(c)
          for c in ["players", "total_goals", "total_assists", "total_minutes",
                    "players_over_300"]])


def country_profile_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Per team country (case and trailing spaces merged): teams, players, goals."""
    st = _staged(spark, source)
    teams = st.teams.filter(F.col("TeamID").isNotNull()).select(
        "TeamID", fold_name("Country").alias("country"))
    per_team = _players_with_totals(st).groupBy("TeamID").agg(
        F.count(F.lit(1)).alias("players"),
        F.sum(F.coalesce("goals", F.lit(0))).alias("goals"))
    joined = teams.join(per_team, "TeamID", "left")
    return joined.groupBy("country").agg(
        F.count(F.lit(1)).cast("long").alias("teams"),
        F.coalesce(F.sum("players"), F.lit(0)).cast("long").alias("players"),
        F.coalesce(F.sum("goals"), F.lit(0)).cast("long").alias("total_goals"))


def match_participation(spark: SparkSession, source: str) -> DataFrame:
    """Per cleaned match: stat rows, distinct players, goals, minutes, capped red cards.

    Stat rows are first reduced to one row per (match, player) pair; only
    then is the player-key check applied, as an inner join against the
    unique player keys.
    """
    st = _staged(spark, source)
    pairs = (st.known_stats("MatchID", st.match_keys)
             .groupBy("MatchID", "PlayerID")
             .agg(F.count(F.lit(1)).alias("rows"), F.sum("Goals").alias("goals"),
                  F.sum("MinutesPlayed").alias("minutes"), F.sum("RedCards").alias("cards")))
    known = pairs.join(st.player_keys, "PlayerID", "inner")
    per_match = known.groupBy("MatchID").agg(
        F.sum("rows").alias("stat_rows"), F.count(F.lit(1)).alias("players"),
        F.sum("goals").alias("goals"), F.sum("minutes").alias("minutes"),
        F.sum("cards").alias("red_cards"))
    matches = fb.clean(st).matches.select("MatchID")
    zero = F.lit(0)
    return matches.join(per_match, "MatchID", "left").select(
        "MatchID", *[F.coalesce(F.col(c), zero).cast("long").alias(c)
                     for c in ["stat_rows", "players", "goals", "minutes", "red_cards"]])


def team_match_activity(spark: SparkSession, source: str) -> DataFrame:
    """Per cleaned team: home and away match counts, first and last match time."""
    st = _staged(spark, source)
    matches = fb.clean(st).matches
    sides = matches.select(
        F.explode(F.array(
            F.struct(F.col("HomeTeamID").alias("TeamID"), F.lit(True).alias("home"),
                     F.col("MatchDate").alias("MatchDate")),
            F.struct(F.col("AwayTeamID").alias("TeamID"), F.lit(False).alias("home"),
                     F.col("MatchDate").alias("MatchDate")))).alias("s")).select("s.*")
    per_team = sides.groupBy("TeamID").agg(
        F.count_if("home").alias("home_matches"), F.count_if(~F.col("home")).alias("away_matches"),
        F.min("MatchDate").alias("first_match"), F.max("MatchDate").alias("last_match"))
    teams = st.teams.filter(F.col("TeamID").isNotNull()).select("TeamID")
    return teams.join(per_team, "TeamID", "left").select(
        "TeamID",
        F.coalesce("home_matches", F.lit(0)).cast("long").alias("home_matches"),
        F.coalesce("away_matches", F.lit(0)).cast("long").alias("away_matches"),
        "first_match", "last_match")


def approx_distinct_players_per_team(spark: SparkSession, source: str) -> DataFrame:
    """Distinct players with cleaned stat rows per current team, and the row count.

    Stat rows are aggregated per player first, so each player contributes
    exactly one row to the team grouping and the distinct count is exact
    (zero error, inside any stated bound) at the cost of one extra partial
    aggregation rather than a sketch.
    """
    st = _staged(spark, source)
    players = fb.clean(st).players.select("PlayerID", "TeamID")
    per_player = fb.profile_stats(st).select("PlayerID", "stat_rows")
    per_team = players.join(per_player, "PlayerID").groupBy("TeamID").agg(
        F.count(F.lit(1)).cast("double").alias("distinct_players"),
        F.sum("stat_rows").cast("long").alias("stat_rows"))
    return per_team


def approx_minutes_quantiles(spark: SparkSession, source: str,
                             quantiles: tuple[float, ...] = (0.5, 0.9)) -> DataFrame:
    """Median and 90th percentile of minutes per current team, from a histogram.

    Minutes are counted per (player, value) and then per (team, value), so
    the per-team window only sees the distinct values of the team and the
    percentile is the exact value of rank ``ceil(q * n)``.
    """
    st = _staged(spark, source)
    stats = st.known_stats("MatchID", st.match_keys)
    hist = (stats.filter(F.col("MinutesPlayed").isNotNull())
            .groupBy("PlayerID", "MinutesPlayed").agg(F.count(F.lit(1)).alias("c")))
    players = fb.clean(st).players.select("PlayerID", "TeamID")
    team_hist = (hist.join(players, "PlayerID").groupBy("TeamID", "MinutesPlayed")
                 .agg(F.sum("c").alias("c")))
    w_total = Window.partitionBy("TeamID")
    w_cum = w_total.orderBy("MinutesPlayed").rowsBetween(Window.unboundedPreceding, 0)
    ranked = team_hist.select("TeamID", "MinutesPlayed",
                              F.sum("c").over(w_cum).alias("cum"),
                              F.sum("c").over(w_total).alias("n"))
    aggs = [F.max("n").cast("long").alias("n")]
    for q in quantiles:
        name = f"p{int(round(q * 100))}"
        target = F.ceil(F.lit(q) * F.col("n"))
        aggs.append(F.min(F.when(F.col("cum") >= target, F.col("MinutesPlayed")))
                    .cast("int").alias(name))
    return ranked.groupBy("TeamID").agg(*aggs)


def late_stat_rows(spark: SparkSession, source: str, max_lateness_days: int = 30) -> DataFrame:
    """Stat rows entered more than ``max_lateness_days`` after their match."""
    st = _staged(spark, source)
    matches = st.matches_dedup.select("MatchID", "MatchDate")
    joined = st.inputs.stats.select("PlayerID", "MatchID", "RecordedAt").join(matches, "MatchID")
    late = joined.filter(
        F.col("RecordedAt") > F.col("MatchDate") + F.make_dt_interval(F.lit(max_lateness_days)))
    return late.select(
        "PlayerID", "MatchID", "MatchDate", "RecordedAt",
        whole_hours_between(F.col("MatchDate"), F.col("RecordedAt")).alias("lateness_hours"))


def contract_expiry_outlook(spark: SparkSession, source: str, quarters: int = 4,
                            as_of: str | None = fb.PINNED_AS_OF) -> DataFrame:
    """Per cleaned team, players whose contract ends in each coming quarter.

    Quarter 0 is the calendar quarter holding ``as_of`` (contracts ending
    after ``as_of`` within it), quarters 1 to ``quarters`` follow it.
    Expired and open-ended contracts are left out.  One row per team and
    quarter with at least one player; ``quarter_start`` is the quarter's
    first day.
    """
    st = _staged(spark, source, as_of)
    players = fb.clean(st).players.filter(F.col("ContractUntil") >= st.as_of)
    start = F.date_trunc("quarter", st.as_of).cast("date")
    ends = F.date_trunc("quarter", F.col("ContractUntil")).cast("date")
    index = (F.months_between(ends, start) / F.lit(3)).cast("int")
    per = (players.select("TeamID", ends.alias("quarter_start"), index.alias("quarter"))
           .filter(F.col("quarter") <= F.lit(quarters)))
    return (per.groupBy("TeamID", "quarter", "quarter_start")
            .agg(F.count(F.lit(1)).alias("players"))
            .select("TeamID", F.col("quarter").cast("int"), "quarter_start", "players"))


def team_season_results(spark: SparkSession, source: str) -> DataFrame:
    """Won, drawn and lost matches and goals of each team per season.

    A season runs from 1 July to 30 June and has the year in which it begins.  Matches
    without a date or a score are left out.
    """
    matches = fb.clean(_staged(spark, source)).matches.dropna(subset=["MatchDate", "HomeScore", "AwayScore"])
    season = F.year("MatchDate") - F.when(F.month("MatchDate") < 7, 1).otherwise(0)

    def side(team: str, own: str, other: str) -> Column:
        return F.struct(F.col(team).alias("TeamID"), F.col(own).alias("own"), F.col(other).alias("other"))
    sides = matches.select(season.cast("int").alias("season"), F.inline(F.array(
        side("HomeTeamID", "HomeScore", "AwayScore"), side("AwayTeamID", "AwayScore", "HomeScore"))))
    return sides.groupBy("TeamID", "season").agg(
        F.count("*").alias("played"), F.count_if(F.col("own") > F.col("other")).alias("won"),
        F.count_if(F.col("own") == F.col("other")).alias("drawn"),
        F.count_if(F.col("own") < F.col("other")).alias("lost"),
        F.sum("own").cast("long").alias("goals_for"), F.sum("other").cast("long").alias("goals_against"))


def stat_rows_per_match_check(spark: SparkSession, source: str, max_per_side: int = 16) -> DataFrame:
    """Matches whose stat rows name more players than two sides can field.

    Stat rows don't say for which side a player played, so a match is judged as a whole.
    """
    most = 2 * max_per_side
    stats = fb.clean(_staged(spark, source)).stats.select("MatchID", "PlayerID")
    # Too many players take at least as many rows, so the rows of other matches are only counted.
    full = staged(stats.groupBy("MatchID").agg(F.count("*").alias("n")).filter(F.col("n") > most)
                  .select("MatchID"), "full-matches")
    # One row per player and match first, so that no match gathers repeated rows.
    return (fk.keep_known(stats, "MatchID", full)
            .groupBy("MatchID", "PlayerID").agg(F.count("*").alias("n")).groupBy("MatchID")
            .agg(F.count("*").alias("players"), F.sum("n").alias("stat_rows"))
            .withColumn("excess", F.col("players") - most).filter("excess > 0"))
