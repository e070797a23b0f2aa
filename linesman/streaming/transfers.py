"""Transfers as they stream in: keep-first deduplication and every player's current club."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linesman.operators import integrity as fk
from linesman.plans import football as fb
from linesman.session import fresh_location
from linesman.sources.tables import PLAYER_TRANSFERS, read_football, read_table, table_glob
from linesman.streaming import changelog
from linesman.streaming.stats import StreamLayout, _run, sized_broadcast


def dedup_stream(stream: DataFrame, key: str, out: str, checkpoint: str,
                 order_by: str = "_row", available_now: bool = True) -> StreamingQuery:
    """Per key, the row with the smallest ``order_by`` seen so far.

    The state holds one row per key (the minimum of a struct that starts
    with the order column); a copy with a smaller order value arriving later
    replaces the kept row.  Partial aggregation reduces copies within a
    micro-batch before the state update.
    """
    others = [c for c in stream.columns if c not in (key, order_by)]
    best = stream.groupBy(key).agg(F.min(F.struct(order_by, *others)).alias("__best"))
    columns = stream.columns

    def write(batch: DataFrame, batch_id: int) -> None:
        flat = batch.select(key, "__best.*").select(*columns)
        changelog.write_batch(flat, out, batch_id, keys=[key])

    writer = (best.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def stream_transfer_dedup(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Stream the transfers through keep-first dedup; return the kept rows."""
    schema = read_table(spark, source, PLAYER_TRANSFERS).schema
    stream = spark.readStream.schema(schema).parquet(table_glob(source, PLAYER_TRANSFERS))
    layout = StreamLayout(root or fresh_location(spark, "stream_transfer_dedup"))
    _run(dedup_stream(stream, "TransferID", layout.output, layout.checkpoint))
    return changelog.latest(spark, layout.output, ["TransferID"], schema.fieldNames())


CLUB_COLUMNS = ["PlayerID", "TeamID", "since", "transfers"]
_MOVE_KEYS = ["PlayerID", "TransferID"]


def _moves(kept: DataFrame, player_keys: DataFrame, team_keys: DataFrame) -> DataFrame:
    """Per player that a transfer's copies name: whether the transfer counts for them."""
    marked = fk.mark_missing(kept, "PlayerID", player_keys, "no_player")
    marked = fk.mark_missing(marked, "FromTeamID", team_keys, "no_from")
    marked = fk.mark_missing(marked, "ToTeamID", team_keys, "no_to")
    clean = ~(F.col("no_player") | F.col("no_from") | F.col("no_to") | fb.same_team_transfer())
    return (marked.withColumn("clean", clean).withColumn("named", F.explode("named"))
            .select(F.col("named").alias("PlayerID"), "TransferID", "ToTeamID", "TransferDate",
                    (F.col("clean") & (F.col("named") == F.col("PlayerID"))).alias("counts")))


def current_club_stream(stream: DataFrame, staged: fb.Staged, out: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Keep ``<out>/clubs`` current: each player's last move and number of transfers.

    The state holds, per TransferID, its first copy in source order and the players that
    any copy names.  When an earlier copy arrives late, all of these players are worked out
    again from ``<out>/moves``, so what the later copy had changed is taken back.  A batch
    states what holds after it and adds nothing up, so a repeated one changes nothing.
    """
    player_keys, team_keys = sized_broadcast(staged.player_keys), sized_broadcast(staged.team_keys)
    first = stream.groupBy("TransferID").agg(
        F.min(F.struct("_row", "PlayerID", "FromTeamID", "ToTeamID", "TransferDate")).alias("first"),
        F.collect_set("PlayerID").alias("named"))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, moves = batch.sparkSession, f"{out}/moves"
        changelog.write_batch(_moves(batch.select("TransferID", "first.*", "named"), player_keys, team_keys),
                              moves, batch_id, keys=_MOVE_KEYS)
        written = changelog.read_all(spark, moves)
        if written is None:
            return
        touched = written.filter(F.col(changelog.BATCH) == batch_id).select("PlayerID").distinct()
        known = changelog.latest(spark, moves, _MOVE_KEYS, [*_MOVE_KEYS, "ToTeamID", "TransferDate", "counts"])
        dated = F.col("counts") & F.col("TransferDate").isNotNull()
        clubs = (known.join(touched, "PlayerID", "left_semi").groupBy("PlayerID").agg(
            F.max(F.when(dated, F.struct("TransferDate", "TransferID", "ToTeamID"))).alias("last"),
            F.count_if("counts").alias("transfers"))
            .select("PlayerID", F.col("last.ToTeamID").alias("TeamID"), F.col("last.TransferDate").alias("since"),
                    "transfers"))
        changelog.write_batch(clubs, f"{out}/clubs", batch_id, keys=["PlayerID"])

    writer = (first.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_clubs(players: DataFrame, out: str) -> DataFrame:
    """Each player's current club, by what :func:`current_club_stream` has written so far.

    Players without a dated transfer are at the club that ``players`` names.
    """
    clubs = changelog.latest(players.sparkSession, f"{out}/clubs", ["PlayerID"], CLUB_COLUMNS)
    own = players.select("PlayerID", F.col("TeamID").alias("own"))
    if clubs is None:
        return own.select("PlayerID", F.col("own").alias("TeamID"), F.lit(None).cast("date").alias("since"),
                          F.lit(0).cast("long").alias("transfers"))
    return own.join(clubs, "PlayerID", "left").select(
        "PlayerID", F.coalesce("TeamID", "own").alias("TeamID"), "since",
        F.coalesce("transfers", F.lit(0)).alias("transfers"))


def stream_current_club(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Stream the transfers into the table of current clubs; return it for all cleaned players."""
    inputs = read_football(spark, source)
    stream = spark.readStream.schema(inputs.transfers.schema).parquet(table_glob(source, PLAYER_TRANSFERS))
    layout, staged = StreamLayout(root or fresh_location(spark, "stream_current_club")), fb.stage(inputs)
    _run(current_club_stream(stream, staged, layout.output, layout.checkpoint))
    return current_clubs(fb.clean(staged).players, layout.output)
