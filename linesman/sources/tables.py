"""Typed source tables.

A source is a folder holding one Parquet dataset per table
(``<folder>/<name>.parquet``).  Parquet gives Catalyst column pruning and
filter pushdown, so every job reads only the columns it uses.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Names of the football tables as they are stored.
TEAMS = "teams"
PLAYERS = "players"
MATCHES = "matches"
PLAYER_STATS = "player_stats"
PLAYER_TRANSFERS = "player_transfers"
SHEET_ROWS = "sheet_rows"
QUALITY_ERRORS = "quality_errors"

FOOTBALL_TABLES = (TEAMS, PLAYERS, MATCHES, PLAYER_STATS, PLAYER_TRANSFERS)


def table_path(source: str, name: str) -> str:
    """Location of table ``name`` in a source folder."""
    return f"{source.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read one table of a source folder."""
    return spark.read.parquet(table_path(source, name))


@dataclass(frozen=True)
class FootballInputs:
    """The five raw football tables, as delivered (nothing cleaned)."""

    teams: DataFrame
    players: DataFrame
    matches: DataFrame
    stats: DataFrame
    transfers: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {TEAMS: self.teams, PLAYERS: self.players, MATCHES: self.matches,
                PLAYER_STATS: self.stats, PLAYER_TRANSFERS: self.transfers}


def read_football(spark: SparkSession, source: str) -> FootballInputs:
    """Read the five football tables of a source folder."""
    return FootballInputs(
        teams=read_table(spark, source, TEAMS),
        players=read_table(spark, source, PLAYERS),
        matches=read_table(spark, source, MATCHES),
        stats=read_table(spark, source, PLAYER_STATS),
        transfers=read_table(spark, source, PLAYER_TRANSFERS),
    )


def table_glob(source: str, name: str) -> str:
    """A glob matching exactly one table, usable as a streaming file source.

    File stream sources take folders or globs, not single files; the
    one-character class keeps the pattern equal to the table's own name.
    """
    return f"{source.rstrip('/')}/{name}.parque[t]"
