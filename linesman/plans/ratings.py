"""Team ratings that allow for the strength of the opponents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linesman.operators.graph import connected_components
from linesman.operators.strengths import fitted_strengths
from linesman.plans import football as fb
from linesman.sinks.files import staged
from linesman.sources.tables import read_football

#: Mean rating of each group of teams.
MEAN_RATING = 100.0


def rate_teams(matches: DataFrame) -> DataFrame:
    """``TeamID``, ``rating`` in goals, ``matches`` and ``group_id``.

    The home team's rating less the away team's, plus the mean advantage of home teams,
    predicts a match's margin with the least squared error.  Matches lacking a score are
    left out.  Ratings compare within a group of teams that matches link; ``group_id`` is
    the group's smallest TeamID.
    """
    margin = F.col("HomeScore") - F.col("AwayScore")

    def side(team: str, other: str, sign: int) -> Column:
        return F.struct(F.col(team).alias("id"), F.col(other).alias("other"),
                        (sign * margin).alias("margin"), F.lit(sign).alias("home"))
    # One row for each pair of opponents, however often they meet.
    pairs = staged(matches.dropna(subset=["HomeScore", "AwayScore"]).select(F.inline(F.array(
        side("HomeTeamID", "AwayTeamID", 1), side("AwayTeamID", "HomeTeamID", -1))))
        .groupBy("id", "other").agg(
            F.count("*").alias("games"), F.sum("margin").alias("margin"), F.sum("home").alias("home"),
            F.sum(F.when(F.col("home") == 1, F.col("margin")).otherwise(0)).alias("home_margin")), "ratings")
    total = pairs.agg(F.sum("home_margin").alias("margin"), F.sum("games").alias("sides")).first()
    edge = 2 * total["margin"] / total["sides"] if total["sides"] else 0.0
    fitted = fitted_strengths(pairs.select(
        "id", "other", "games", (F.col("margin") - edge * F.col("home")).alias("margin")))
    groups = connected_components(fitted.select("id"), pairs.select(
        F.col("id").alias("src"), F.col("other").alias("dst")))
    rated = staged(fitted.join(groups, "id"), "ratings")
    means = rated.groupBy("component").agg(F.avg("strength").alias("mean"))
    return rated.join(means, "component").select(
        F.col("id").alias("TeamID"), (F.col("strength") - F.col("mean") + MEAN_RATING).alias("rating"),
        F.col("games").alias("matches"), F.col("component").alias("group_id"))


def team_strength_ratings(spark: SparkSession, source: str) -> DataFrame:
    """Rate every team by the margins of its cleaned matches and its opponents' ratings."""
    return rate_teams(fb.clean(fb.stage(read_football(spark, source))).matches)
