"""Transfer-history jobs: career paths, chain breaks, country flows, team clusters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linesman.functions.text import fold_name
from linesman.operators import integrity as fk
from linesman.operators.dedup import keep_first
from linesman.operators.graph import connected_components
from linesman.plans import football as fb
from linesman.sources.tables import read_football


def _cleaned(spark: SparkSession, source: str) -> tuple[fb.Staged, fb.Cleaned]:
    st = fb.stage(read_football(spark, source))
    return st, fb.clean(st)


def career_path(transfers: DataFrame) -> DataFrame:
    """Number each player's transfers in time order (null dates last, ties by id)."""
    w = Window.partitionBy("PlayerID").orderBy(F.col("TransferDate").asc_nulls_last(),
                                               F.col("TransferID").asc())
    prev_date = F.lag("TransferDate").over(w)
    return transfers.select(
        "TransferID", "PlayerID",
        F.row_number().over(w).cast("int").alias("step"),
        "FromTeamID", "ToTeamID", "TransferDate",
        F.datediff(F.col("TransferDate"), prev_date).cast("int").alias("days_since_previous"),
        F.lag("ToTeamID").over(w).alias("previous_to_team"))


def player_career_path(spark: SparkSession, source: str) -> DataFrame:
    """Each cleaned player's transfers numbered in time order, with gaps in days."""
    return career_path(_cleaned(spark, source)[1].transfers)


def transfer_chain_breaks(spark: SparkSession, source: str) -> DataFrame:
    """Transfers that leave a team other than the one the previous move joined."""
    path = career_path(_cleaned(spark, source)[1].transfers)
    return (path.filter((F.col("step") > 1) & (F.col("FromTeamID") != F.col("previous_to_team")))
            .select("TransferID", "PlayerID", "step",
                    F.col("previous_to_team").alias("expected_from"), "FromTeamID"))


def current_team_mismatch(spark: SparkSession, source: str) -> DataFrame:
    """Cleaned players whose team differs from the destination of their latest transfer."""
    _, c = _cleaned(spark, source)
    dated = c.transfers.filter(F.col("TransferDate").isNotNull()).select(
        "PlayerID", "ToTeamID", "TransferDate", "TransferID")
    w = Window.partitionBy("PlayerID").orderBy(F.col("TransferDate").desc(),
                                               F.col("TransferID").desc())
    latest = (dated.withColumn("__rank", F.row_number().over(w))
              .filter(F.col("__rank") == 1)
              .select("PlayerID", F.col("ToTeamID").alias("last_to_team"),
                      F.col("TransferDate").alias("last_transfer_date"),
                      F.col("TransferID").alias("last_transfer_id")))
    players = c.players.select("PlayerID", "TeamID")
    return (players.join(latest, "PlayerID")
            .filter(F.col("TeamID") != F.col("last_to_team"))
            .select("PlayerID", "TeamID", "last_to_team", "last_transfer_date",
                    "last_transfer_id"))


def transfer_country_flows(spark: SparkSession, source: str) -> DataFrame:
    """Transfer counts, fees and date range between pairs of (normalized) countries."""
    st, c = _cleaned(spark, source)
    countries = st.teams.filter(F.col("TeamID").isNotNull()).select(
        "TeamID", fold_name("Country").alias("country"))
    src = countries.select(F.col("TeamID").alias("FromTeamID"),
                           F.col("country").alias("from_country"))
    dst = countries.select(F.col("TeamID").alias("ToTeamID"),
                           F.col("country").alias("to_country"))
    flows = c.transfers.join(src, "FromTeamID").join(dst, "ToTeamID")
    return flows.groupBy("from_country", "to_country").agg(
        F.count(F.lit(1)).alias("transfers"),
        F.sum("Fee").cast("decimal(28,2)").alias("total_fee"),
        F.min("TransferDate").alias("first_date"),
        F.max("TransferDate").alias("last_date"))


def transfer_network_components(spark: SparkSession, source: str) -> DataFrame:
    """Clusters of teams connected by cleaned transfers (direction ignored)."""
    st, c = _cleaned(spark, source)
    nodes = st.teams.filter(F.col("TeamID").isNotNull()).select(F.col("TeamID").alias("id"))
    edges = c.transfers.select(F.col("FromTeamID").alias("src"), F.col("ToTeamID").alias("dst"))
    comp = connected_components(nodes, edges)
    # Sizes come from an aggregation joined back, not a window over the
    # component, so a component holding most teams is never buffered in one task.
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("id").alias("TeamID"), F.col("component").alias("component_id"), "component_size")


def merge_by_key(target: DataFrame, delivery: DataFrame, key: str,
                 order_by: str = "_row") -> DataFrame:
    """Upsert a delivery into a target, by key.

    Delivery rows are applied in ascending ``order_by``; each replaces the
    target row with its key or is inserted.  The result has one row per key
    and an ``action`` column: ``updated`` (key in both), ``inserted``
    (delivery only) or ``unchanged`` (target only).  Applying the same
    delivery twice gives the same rows.
    """
    last = keep_first(delivery, [key], order_by, descending=True)
    in_target = target.select(key).distinct().withColumn("__in_target", F.lit(True))
    applied = (last.join(in_target, key, "left")
               .withColumn("action", F.when(F.col("__in_target"), F.lit("updated"))
                           .otherwise(F.lit("inserted")))
               .drop("__in_target").select(*target.columns, "action"))
    untouched = (target.join(last.select(key), key, "left_anti")
                 .select(*target.columns).withColumn("action", F.lit("unchanged")))
    return applied.unionByName(untouched)



def club_on_day(days: DataFrame, transfers: DataFrame) -> DataFrame:
    """``days`` (``PlayerID``, ``day``, ``own_team`` and others) with the club of that day.

    An as-of join: both tables are merged in time order, and each day takes the club of
    the last transfer on or before it.  Before the first transfer, it is the club that this
    one left; without any, ``own_team``.  ``days`` should have one row per player and day,
    so that no player has more rows than there are days.
    """
    rest = [c for c in days.columns if c != "PlayerID"]
    moves = transfers.filter(F.col("TransferDate").isNotNull()).select(
        "PlayerID", F.col("TransferDate").alias("day"), F.col("TransferID").alias("move"),
        F.struct("FromTeamID", "ToTeamID").alias("clubs"))
    events = moves.unionByName(days.select("PlayerID", "day", F.struct(*rest).alias("row")),
                               allowMissingColumns=True)
    # On one day, transfers come first, by their id.
    order = Window.partitionBy("PlayerID").orderBy("day", F.col("move").asc_nulls_last())
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    club = F.coalesce(F.last("clubs", ignorenulls=True).over(so_far)["ToTeamID"],
                      F.first("clubs", ignorenulls=True).over(whole)["FromTeamID"], F.col("row.own_team"))
    return (events.withColumn("club", club).filter(F.col("row").isNotNull())
            .select("PlayerID", "row.*", "club"))


def player_club_record(spark: SparkSession, source: str) -> DataFrame:
    """Goals, assists and minutes of each player per club, by the club on match day."""
    st, cleaned = _cleaned(spark, source)
    matches = keep_first(st.inputs.matches, ["MatchID"]).select("MatchID", "MatchDate").filter(
        F.col("MatchDate").isNotNull())
    # The key check of the players follows from the join with the cleaned ones below.
    stats = fk.keep_known(st.stats, "MatchID", st.match_keys)

    def total(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast("long")
    # Summed per day first, which leaves a player at most one row a day.
    days = (stats.join(matches, "MatchID").groupBy("PlayerID", F.to_date("MatchDate").alias("day"))
            .agg(F.count("*").alias("stat_rows"), total("Goals").alias("goals"),
                 total("Assists").alias("assists"), total("MinutesPlayed").alias("minutes"),
                 F.min("MatchDate").alias("first_match"), F.max("MatchDate").alias("last_match"))
            .join(cleaned.players.select("PlayerID", F.col("TeamID").alias("own_team")), "PlayerID"))
    return (club_on_day(days, cleaned.transfers).groupBy("PlayerID", F.col("club").alias("TeamID"))
            .agg(*[F.sum(c).alias(c) for c in ("stat_rows", "goals", "assists", "minutes")],
                 F.min("first_match").alias("first_match"), F.max("last_match").alias("last_match")))
