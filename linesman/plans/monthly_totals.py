"""Monthly player totals, kept current by rewriting only the months a delivery touches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from linesman.operators.dedup import keep_first
from linesman.plans import football as fb
from linesman.session import fresh_location
from linesman.sinks.files import overwrite_partitions, staged
from linesman.sources.tables import read_football

SUMS = ("stat_rows", "goals", "assists", "minutes")
SCHEMA = ("month date, PlayerID bigint, stat_rows bigint, goals bigint, assists bigint, minutes bigint, "
          "deliveries array<string>")


def totals_by_month(stats: DataFrame, matches: DataFrame) -> DataFrame:
    """Per match month and player: number of stat rows, goals, assists and minutes.

    ``matches`` has one row for each match.  A match without a date counts for the null
    month.  Stat rows are first summed per player and match, so the join meets no hot player.
    """
    def total(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast("long")
    per_match = stats.groupBy("PlayerID", "MatchID").agg(
        F.count("*").alias("stat_rows"), total("Goals").alias("goals"),
        total("Assists").alias("assists"), total("MinutesPlayed").alias("minutes"))
    dated = matches.select("MatchID", F.to_date(F.date_trunc("month", F.to_date("MatchDate"))).alias("month"))
    return (per_match.join(dated, "MatchID", "left").groupBy("month", "PlayerID")
            .agg(*[F.sum(c).alias(c) for c in SUMS]))


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    """The totals at ``path``; no rows before the first delivery."""
    try:
        return spark.read.schema(SCHEMA).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], SCHEMA)
        raise


def take_in(spark: SparkSession, path: str, totals: DataFrame, delivery: str) -> DataFrame:
    """Add a delivery's ``totals`` to the table at ``path``; returns the months it holds.

    Only the files of these months are read and replaced.  A month remembers the
    deliveries it has, so taking one in again, also after a run that stopped half-way,
    changes no total.
    """
    new = staged(totals, "monthly-totals")
    months = staged(new.select("month").distinct(), "monthly-totals")
    # One value a month, at most a few thousand, so that only their folders are listed.
    touched = [r["month"] for r in months.collect()]
    known = F.col("month").isin([m for m in touched if m is not None])
    if None in touched:
        known = known | F.col("month").isNull()
    old = read_totals(spark, path).filter(known)
    has = F.array_contains("deliveries", delivery)
    done = old.filter(has).select(F.col("month").alias("done")).distinct()
    due = new.join(done, F.col("month").eqNullSafe(F.col("done")), "left_anti")
    before = old.filter(~has)
    others = before.groupBy(F.col("month").alias("of")).agg(F.first("deliveries").alias("deliveries"))
    merged = (due.unionByName(before.drop("deliveries")).groupBy("month", "PlayerID")
              .agg(*[F.sum(c).alias(c) for c in SUMS])
              .join(others, F.col("month").eqNullSafe(F.col("of")), "left")
              .withColumn("deliveries", F.array_append(F.coalesce(
                  "deliveries", F.array().cast("array<string>")), F.lit(delivery))).drop("of"))
    overwrite_partitions(staged(merged, "monthly-totals").repartition("month"), path, "month")
    return months


def monthly_totals_backfill(spark: SparkSession, source: str, loaded_until: str = fb.PINNED_AS_OF,
                            root: str | None = None) -> DataFrame:
    """The monthly totals after the stat rows entered since ``loaded_until`` came in.

    ``rewritten`` marks the months that this delivery touched.
    """
    path = root or fresh_location(spark, "monthly_totals")
    st = fb.stage(read_football(spark, source))
    stats, matches = fb.clean(st).stats, keep_first(st.inputs.matches, ["MatchID"])
    late = F.col("RecordedAt") >= F.lit(loaded_until).cast("timestamp_ntz")
    take_in(spark, path, totals_by_month(stats.filter(~late), matches), "before")
    months = take_in(spark, path, totals_by_month(stats.filter(late), matches), f"since {loaded_until}")
    marked = months.select(F.col("month").alias("touched"), F.lit(True).alias("rewritten"))
    return (read_totals(spark, path).join(marked, F.col("month").eqNullSafe(F.col("touched")), "left")
            .select("month", "PlayerID", *SUMS, F.coalesce("rewritten", F.lit(False)).alias("rewritten")))
