"""Laws that hold on any input: kept plus dropped is the input; a brute-force check."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from linesman.plans import cleaning
from linesman.plans import football as fb
from linesman.sources.tables import read_football
from tests import golden
from tests.compare import data_dir


def test_kept_plus_quarantined_is_input(spark, scratch):
    source = data_dir("odd")
    quarantine = cleaning.quarantine_rejected_rows(spark, source, target=scratch)
    dropped = {r["table_name"]: r["count"]
               for r in quarantine.groupBy("table_name").count().collect()}
    inputs = read_football(spark, source)
    cleaned = fb.clean(fb.stage(inputs)).by_table()
    raw = {fb.TEAMS: inputs.teams, fb.PLAYERS: inputs.players, fb.MATCHES: inputs.matches,
           fb.PLAYER_STATS: inputs.stats, fb.PLAYER_TRANSFERS: inputs.transfers}
    for table in fb.TABLE_ORDER:
        assert cleaned[table].count() + dropped.get(table, 0) == raw[table].count(), table


# Brute-force reading of the snapshot-mode rules, row by row in Python.
def brute_force(teams, players, matches, stats, transfers):
    def first(rows, key):
        seen = {}
        for r in sorted(rows, key=lambda r: r["_row"]):
            seen.setdefault(r[key], r)
        return list(seen.values())

    def differs(a, b):
        return a is None or b is None or a != b

    teams_d = first(teams, "TeamID")
    players_d = first(players, "PlayerID")
    matches_s = [m for m in first(matches, "MatchID") if differs(m["HomeTeamID"], m["AwayTeamID"])]
    transfers_s = [t for t in first(transfers, "TransferID")
                   if differs(t["FromTeamID"], t["ToTeamID"])]
    team_keys = {t["TeamID"] for t in teams_d if t["TeamID"] is not None}
    player_keys = {p["PlayerID"] for p in players_d}
    match_keys = {m["MatchID"] for m in matches_s}
    return {
        "Players": sum(p["TeamID"] in team_keys for p in players_d),
        "Matches": sum(m["HomeTeamID"] in team_keys and m["AwayTeamID"] in team_keys
                       for m in matches_s),
        "PlayerStats": sum(s["PlayerID"] in player_keys and s["MatchID"] in match_keys
                           for s in stats),
        "PlayerTransfers": sum(t["PlayerID"] in player_keys and t["FromTeamID"] in team_keys
                               and t["ToTeamID"] in team_keys for t in transfers_s),
        "Teams": len(teams_d),
    }


small_id = st.one_of(st.none(), st.integers(1, 4))


@st.composite
def table_sets(draw):
    n = draw(st.integers(1, 6))
    teams = [dict(TeamID=draw(small_id), TeamName="t", Country=None, City=None, Stadium=None,
                  Manager=None, _row=i) for i in range(n)]
    players = [dict(PlayerID=draw(st.integers(1, 4)), Name="p", TeamID=draw(small_id),
                    DateOfBirth=None, ContractUntil=None, Nationality=None, MarketValue=None,
                    _row=i) for i in range(draw(st.integers(1, 6)))]
    matches = [dict(MatchID=draw(st.integers(1, 4)), HomeTeamID=draw(small_id),
                    AwayTeamID=draw(small_id), MatchDate=None, HomeScore=None, AwayScore=None,
                    Referee=None, _row=i) for i in range(draw(st.integers(1, 6)))]
    stats = [dict(PlayerID=draw(small_id), MatchID=draw(small_id), Goals=1, Assists=None,
                  YellowCards=0, RedCards=draw(st.integers(0, 3)), MinutesPlayed=90,
                  RecordedAt=dt.datetime(2024, 1, 1)) for _ in range(draw(st.integers(0, 8)))]
    transfers = [dict(TransferID=draw(st.integers(1, 4)), PlayerID=draw(small_id),
                      FromTeamID=draw(small_id), ToTeamID=draw(small_id), TransferDate=None,
                      Fee=None, _row=i) for i in range(draw(st.integers(1, 6)))]
    return teams, players, matches, stats, transfers


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(table_sets())
def test_snapshot_counts_match_brute_force(spark, tmp_path_factory, tables):
    teams, players, matches, stats, transfers = tables
    folder = str(tmp_path_factory.mktemp("prop"))
    for name, rows, schema in [
            ("teams", teams, golden.TEAMS_SCHEMA), ("players", players, golden.PLAYERS_SCHEMA),
            ("matches", matches, golden.MATCHES_SCHEMA),
            ("player_stats", stats, golden.STATS_SCHEMA),
            ("player_transfers", transfers, golden.TRANSFERS_SCHEMA)]:
        cols = [c.split()[0] for c in schema.split(", ")]
        spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema) \
            .write.parquet(f"{folder}/{name}.parquet")
    got = {r["table_name"]: r["after_fk"] for r in cleaning.stage_counts(spark, folder).collect()}
    assert got == brute_force(teams, players, matches, stats, transfers)
