"""A small hand-written table set exercising the cleaning edge cases.

All rows are made up for the tests.  ``write_golden`` stores them as Parquet
tables in a folder, the way a real delivery is laid out.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

D = dt.date
T = dt.datetime

AS_OF = "2025-01-15 12:00:00"

TEAMS_SCHEMA = ("TeamID bigint, TeamName string, Country string, City string, Stadium string, "
                "Manager string, _row bigint")
TEAMS = [
    (1, "Lyon Nord", "France", None, None, None, 1),
    (2, "Rhein Sud", "Germany", None, None, None, 2),
    (3, "Costa Azul", "Spain", None, None, None, 3),
    (1, "Lyon Copy", "Italy", None, None, None, 4),      # duplicate key, loses
    (4, None, "france ", None, None, None, 5),           # missing name; trailing space
    (5, "Nomads", None, None, None, None, 6),            # missing country
]

PLAYERS_SCHEMA = ("PlayerID bigint, Name string, TeamID bigint, DateOfBirth date, "
                  "ContractUntil string, Nationality string, MarketValue decimal(18,2), _row bigint")
PLAYERS = [
    (10, "Ada", 1, D(2000, 12, 31), "2027-06-30", None, Decimal("1.50"), 1),
    (11, "Bo", 2, D(1994, 12, 31), "2024-06-30", None, None, 2),           # expired
    (12, "Cy", 3, D(1995, 1, 1), None, None, None, 3),                     # no stats
    (13, "Di", 4, None, "2025-01-15", None, None, 4),                      # expired at midnight
    (10, "Ada Copy", 2, D(1990, 1, 1), "2020-01-01", None, None, 5),       # duplicate
    (14, "Ed", 99, D(1998, 5, 5), "2023-01-01 00:00:00", None, None, 6),   # expired, bad team
    (15, "Flo", None, D(1999, 9, 9), "2028-01-01", None, None, 7),         # null team
]

MATCHES_SCHEMA = ("MatchID bigint, HomeTeamID bigint, AwayTeamID bigint, MatchDate timestamp_ntz, "
                  "HomeScore int, AwayScore int, Referee string, _row bigint")
MATCHES = [
    (100, 1, 2, T(2024, 8, 1, 20), 1, 0, None, 1),
    (101, 2, 3, T(2024, 8, 8, 20), 2, 2, None, 2),
    (102, 3, 1, T(2024, 8, 15, 20), 0, 1, None, 3),
    (103, 1, 4, T(2024, 8, 22, 20), 3, 3, None, 4),
    (104, 2, 2, T(2024, 8, 29, 20), None, None, None, 5),   # first row is a self-match
    (104, 2, 5, T(2024, 8, 30, 20), None, None, None, 6),   # valid copy loses dedup
    (105, 1, 99, T(2024, 9, 5, 20), None, None, None, 7),   # unknown away team
    (106, None, None, T(2024, 9, 12, 20), None, None, None, 8),  # nulls: not a self-match
]

STATS_SCHEMA = ("PlayerID bigint, MatchID bigint, Goals int, Assists int, YellowCards int, "
                "RedCards int, MinutesPlayed int, RecordedAt timestamp_ntz")
R = T(2024, 9, 30)
STATS = [
    (10, 100, 3, 1, 0, 0, 90, R),
    (10, 101, 0, 0, 0, 2, 90, R),        # capped to 1
    (10, 102, 1, None, 0, 0, 90, R),     # null assist stays null
    (10, 103, 0, 2, 0, None, 31, R),     # null card stays null; 301 minutes in total
    (11, 100, 2, 0, 0, 0, 100, R),
    (11, 100, 2, 0, 0, 0, 100, R),       # exact copy kept; two rows of 2 goals: no flag
    (11, 101, 1, 1, 0, 1, 100, R),       # exactly 300 minutes
    (13, 103, None, None, 0, 0, None, R),
    (11, 104, 5, 0, 0, 3, 90, R),        # capped, then dropped: match 104 is gone
    (99, 100, 1, 0, 0, 0, 90, R),        # unknown player
    (14, 100, 1, 0, 0, 0, 45, R),        # player later dropped: survives snapshot
    (13, 105, 4, 0, 0, 0, 10, R),        # match later dropped: survives snapshot
]

TRANSFERS_SCHEMA = ("TransferID bigint, PlayerID bigint, FromTeamID bigint, ToTeamID bigint, "
                    "TransferDate date, Fee decimal(18,2), _row bigint")
TRANSFERS = [
    (1, 10, 3, 1, D(2022, 7, 1), Decimal("100.00"), 1),
    (2, 10, 2, 4, D(2020, 7, 1), None, 2),        # earliest French move, via case folding
    (3, 11, 3, 1, D(2019, 1, 15), None, 3),       # French date while not at a French club
    (4, 11, 1, 2, D(2021, 8, 1), None, 4),
    (4, 11, 3, 2, D(2015, 1, 1), None, 5),        # duplicate key, loses
    (5, 12, 2, 2, D(2018, 1, 1), None, 6),        # self-transfer
    (6, 12, None, 1, D(2017, 1, 1), None, 7),     # from no club: dropped
    (7, 14, 1, 2, D(2023, 3, 1), None, 8),        # survives snapshot
]

QUALITY_ERRORS_SCHEMA = ("ErrorID bigint, TableName string, ErrorType string, "
                         "ErrorDescription string, ErrorDateTime timestamp_ntz")
QUALITY_ERRORS = [
    (1, "Teams", "Missing Data", "2 teams with missing name/country", T(2024, 1, 1, 2)),
    (2, "Teams", "Missing Data", "2 teams with missing name/country", T(2024, 1, 2, 2)),
]


def write_golden(spark, folder: str, players=None, stats=None, drop_assists: bool = False) -> str:
    tables = {
        "teams": (TEAMS, TEAMS_SCHEMA),
        "players": (players or PLAYERS, PLAYERS_SCHEMA),
        "matches": (MATCHES, MATCHES_SCHEMA),
        "player_stats": (stats or STATS, STATS_SCHEMA),
        "player_transfers": (TRANSFERS, TRANSFERS_SCHEMA),
        "quality_errors": (QUALITY_ERRORS, QUALITY_ERRORS_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        df = spark.createDataFrame(rows, schema)
        if name == "player_stats" and drop_assists:
            df = df.drop("Assists")
        df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
