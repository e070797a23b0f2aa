"""Stat rows that are unusual for their player, or cannot all be true."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linesman.functions.dates import microseconds
from linesman.operators.anomaly import robust_scores
from linesman.operators.dedup import keep_first
from linesman.plans import football as fb
from linesman.sources.tables import PLAYER_STATS, read_football, read_table

METRICS = ["Goals", "Assists", "YellowCards", "RedCards", "MinutesPlayed"]
THRESHOLD = 4.0


def stat_anomaly_scores(spark: SparkSession, source: str, threshold: float = THRESHOLD
                        ) -> DataFrame:
    """Every stat row with its anomaly score and flag.

    Scores compare each raw value (before red-card capping) with the
    player's own median and spread, so a 3 from a player who never gets
    carded stands out while a busy defender's 1 does not.  Rows without a player
    are compared with the whole table.
    """
    scored = robust_scores(read_table(spark, source, PLAYER_STATS), "PlayerID", METRICS)
    return scored.select("PlayerID", "MatchID", "RecordedAt", *METRICS, "anomaly_score",
                         "worst_column", (F.col("anomaly_score") > threshold).alias("is_anomaly"))


def clashing(appearances: DataFrame, minutes: int) -> DataFrame:
    """Appearances that start less than ``minutes`` after or before another of the player.

    ``appearances`` has ``PlayerID``, ``MatchDate`` and others, one row per appearance;
    ``clashes`` counts the others.  Time is cut into spans of that length, and a row
    is also laid into the spans beside its own, so three spans of a player come together,
    however long a career is.
    """
    width = minutes * 60_000_000
    timed = appearances.withColumn("at", microseconds(F.col("MatchDate")))
    span = F.floor(F.col("at") / width)
    placed = timed.withColumn("own_span", span).withColumn(
        "span", F.explode(F.array(span - 1, span, span + 1)))
    near = Window.partitionBy("PlayerID", "span").orderBy("at").rangeBetween(1 - width, width - 1)
    return (placed.withColumn("clashes", F.count("*").over(near) - 1).filter("span = own_span and clashes > 0")
            .drop("at", "own_span", "span"))


def overlapping_appearances(spark: SparkSession, source: str, match_minutes: int = 90) -> DataFrame:
    """Appearances of players whom the stat rows place in two matches at once."""
    st = fb.stage(read_football(spark, source))
    matches = keep_first(st.inputs.matches, ["MatchID"]).select("MatchID", "MatchDate").filter(
        F.col("MatchDate").isNotNull())
    appearances = (fb.clean(st).stats.groupBy("PlayerID", "MatchID").agg(F.count("*").alias("stat_rows"))
                   .join(matches, "MatchID"))
    return clashing(appearances, match_minutes).select("PlayerID", "MatchID", "MatchDate", "clashes", "stat_rows")
