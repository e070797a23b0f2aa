"""Player identity matching across deliveries.

Deliveries spell the same person differently (case, blanks, accents, typos)
and give them their own ids, so ids cannot link records.  The match model
is learned without hand labels: every table record is paired with a
deterministic respelling of itself (a positive), and distinct records that
share a blocking key are negatives.  Repeated ids in the table are not used
as positives: they are key collisions between different people.  The model
then links the players of workbook deliveries to the table's players and to
each other.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesman.operators import linkage
from linesman.session import checkpointed
from linesman.sources import workbooks
from linesman.sources.tables import PLAYERS, SHEET_ROWS, read_table

HOLDOUT_BUCKETS = 5
MATCH_THRESHOLD = 0.5


def table_records(players: DataFrame) -> DataFrame:
    """Linkage records of the players table (id ``players/<_row>``)."""
    return linkage.prepare(players.select(
        F.format_string("players/%d", "_row").alias("record_id"),
        F.col("PlayerID").alias("player_id"), F.col("Name").alias("name"),
        F.col("DateOfBirth").alias("dob"), F.col("TeamID").alias("team")))


def workbook_records(sheet_rows: DataFrame) -> DataFrame:
    """Linkage records of the typed Players sheets (id ``<file>#<row>``)."""
    rows, _ = workbooks.extract(sheet_rows)
    players = rows.filter(F.col("SheetName") == "Players")
    return linkage.prepare(players.select(
        F.format_string("%s#%d", "SourceFile", "RowNumber").alias("record_id"),
        F.col("PlayerID").alias("player_id"), F.col("Name").alias("name"),
        F.col("DateOfBirth").alias("dob"), F.col("TeamID").alias("team")))


def _origin(record_id: str):
    return F.regexp_replace(F.col(record_id), "~v$", "")


def labelled_pairs(records: DataFrame) -> DataFrame:
    """Record/respelling pairs (label 1) and blocked pairs of distinct records (label 0).

    A pair is held out for evaluation by a hash of its left record's origin,
    so a record and its respelling never sit on both sides of the split.
    """
    variants = linkage.respelled(records)
    positives = linkage.features(_self_pairs(records, variants))
    negatives = linkage.features(linkage.candidates(records.unionByName(variants))).filter(
        _origin("l_record_id") != _origin("r_record_id"))
    pairs = positives.withColumn("label", F.lit(1.0)).unionByName(
        negatives.withColumn("label", F.lit(0.0)))
    holdout = F.pmod(F.xxhash64(_origin("l_record_id")), F.lit(HOLDOUT_BUCKETS)) == 0
    return pairs.withColumn("holdout", holdout)


def _self_pairs(records: DataFrame, variants: DataFrame) -> DataFrame:
    left = records.select(*[F.col(c).alias(f"l_{c}") for c in records.columns])
    right = variants.select(*[F.col(c).alias(f"r_{c}") for c in variants.columns])
    return left.join(right, F.concat(F.col("l_record_id"), F.lit("~v")) == F.col("r_record_id"))


@dataclass(frozen=True)
class Matcher:
    model: linkage.MatchModel
    holdout_accuracy: float
    holdout_recall: float
    holdout_pairs: int


def learn(records: DataFrame) -> Matcher:
    """Fit the match model on labelled pairs and measure it on the held-out pairs."""
    pairs = checkpointed(labelled_pairs(records))
    model = linkage.fit(pairs.filter(~F.col("holdout")))
    tested = linkage.score(model, pairs.filter("holdout"))
    predicted = (F.col("match_probability") >= MATCH_THRESHOLD).cast("double")
    m = tested.agg(F.count(F.lit(1)).alias("n"),
                   F.avg((predicted == F.col("label")).cast("double")).alias("accuracy"),
                   F.sum(F.col("label")).alias("positives"),
                   F.sum(predicted * F.col("label")).alias("found")).first()
    recall = (m["found"] / m["positives"]) if m["positives"] else 1.0
    return Matcher(model, float(m["accuracy"] or 0.0), float(recall), int(m["n"]))


def links(matcher: Matcher, left: DataFrame, right: DataFrame | None = None) -> DataFrame:
    """Scored candidate pairs between ``left`` and ``right`` (or within ``left``)."""
    pairs = linkage.candidates(left, right)
    scored = linkage.score(matcher.model, pairs)
    return scored.select(
        F.col("l_record_id").alias("left_record"), F.col("r_record_id").alias("right_record"),
        F.col("l_player_id").alias("left_player_id"),
        F.col("r_player_id").alias("right_player_id"),
        "match_probability",
        (F.col("match_probability") >= MATCH_THRESHOLD).alias("is_match"))


def player_identity_matching(spark: SparkSession, source: str) -> DataFrame:
    """Links of workbook players to table players and to each other, with probabilities."""
    table = table_records(read_table(spark, source, PLAYERS))
    delivered = workbook_records(read_table(spark, source, SHEET_ROWS))
    matcher = learn(table)
    return links(matcher, delivered, table).unionByName(links(matcher, delivered))
