"""Expected results on the hand-written table set, derived by hand."""

import datetime as dt

import pytest

from linesman.plans import cleaning, refresh, reports
from tests import golden


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    return golden.write_golden(spark, str(tmp_path_factory.mktemp("golden")))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_stage_counts(spark, source):
    got = {r["table_name"]: (r["extracted"], r["cleaned"], r["after_fk"])
           for r in cleaning.stage_counts(spark, source).collect()}
    assert got == {"Teams": (6, 5, 5), "Players": (7, 6, 4), "Matches": (8, 6, 4),
                   "PlayerStats": (12, 12, 10), "PlayerTransfers": (8, 6, 5)}


def test_cascade_counts(spark, source):
    got = {r["table_name"]: r["cascade_rows"]
           for r in cleaning.fk_cascade_counts(spark, source).collect()}
    assert got == {"Teams": 5, "Players": 4, "Matches": 4, "PlayerStats": 8,
                   "PlayerTransfers": 4}


def test_quality_issues(spark, source):
    got = rows(cleaning.quality_issues(spark, source), "Seq", "TableName", "AffectedRows",
               "ErrorDescription")
    assert got == [
        (1, "Teams", 2, "2 teams with missing name/country"),
        (2, "Players", 3, "3 players with expired contracts"),
        (3, "PlayerStats", 2, "2 records with >1 red card"),
        (4, "Matches", 1, "1 matches where team plays itself"),
        (5, "PlayerTransfers", 1, "1 transfers to same team"),
        (6, "PlayerStats", 2, "2 records with invalid PlayerID/MatchID removed"),
        (7, "PlayerTransfers", 1, "1 records with invalid PlayerID/TeamID removed"),
        (8, "Players", 2, "2 records with invalid TeamID removed"),
        (9, "Matches", 2, "2 records with invalid TeamID removed"),
    ]


def test_orphans_survive_snapshot(spark, source):
    got = {(r["child_table"], r["fk_column"]): r["orphan_rows"]
           for r in refresh.orphan_audit(spark, source).collect()}
    assert sum(got.values()) == 3
    assert got[("PlayerStats", "PlayerID")] == 1
    assert got[("PlayerStats", "MatchID")] == 1
    assert got[("PlayerTransfers", "PlayerID")] == 1


PROFILE_COLUMNS = ["PlayerID", "PlayerName", "CurrentTeam", "TotalGoals", "TotalAssists",
                   "AverageMinutesPlayed", "PlayedOver300Min", "AgeBetween25And30",
                   "Scored3PlusGoalsInMatch", "EstimatedMatchesPlayed", "PlayedInFrance",
                   "DateJoinedFrenchTeam", "PlayedInGermany", "DateJoinedGermanTeam"]
D = dt.date
EXPECTED_PROFILE = [
    (10, "Ada", "Lyon Nord", 4, 3, 75.25, 1, 1, 1, "3 match 31 min", 1, D(2020, 7, 1), 0, None),
    (11, "Bo", "Rhein Sud", 5, 1, 100.0, 0, 0, 0, "3 match 30 min", 0, D(2019, 1, 15), 1,
     D(2021, 8, 1)),
    (12, "Cy", "Costa Azul", 0, 0, 0.0, 0, 1, 0, "0 match 0 min", 0, None, 0, None),
    (13, "Di", None, 4, 0, 10.0, 0, 0, 1, "0 match 10 min", 1, None, 0, None),
]


def test_player_profile(spark, source):
    df = reports.player_profile(spark, source)
    assert df.columns == PROFILE_COLUMNS
    assert rows(df, *PROFILE_COLUMNS) == EXPECTED_PROFILE


def test_player_profile_cascade_changes_only_orphan_stats(spark, source):
    got = rows(reports.player_profile_cascade(spark, source), *PROFILE_COLUMNS)
    expected = list(EXPECTED_PROFILE)
    expected[3] = (13, "Di", None, 0, 0, 0.0, 0, 0, 0, "0 match 0 min", 1, None, 0, None)
    assert got == expected


def test_published_view_matches_profile(spark, source, scratch):
    view = refresh.publish_player_view(spark, source, root=scratch)
    assert rows(view, *PROFILE_COLUMNS) == EXPECTED_PROFILE


def test_missing_assists_column_defaults_to_zero(spark, tmp_path):
    src = golden.write_golden(spark, str(tmp_path), drop_assists=True)
    got = {r["PlayerID"]: r["TotalAssists"] for r in reports.player_profile(spark, src).collect()}
    assert got == {10: 0, 11: 0, 12: 0, 13: 0}
    issues = rows(cleaning.quality_issues(spark, src), "Seq")
    assert len(issues) == 9


def test_unparseable_contract_fails(spark, tmp_path):
    # A made-up junk contract date.
    bad = [p if p[0] != 12 else p[:4] + ("junk",) + p[5:] for p in golden.PLAYERS]
    src = golden.write_golden(spark, str(tmp_path), players=bad)
    with pytest.raises(Exception, match="unparseable ContractUntil"):
        cleaning.quality_issues(spark, src).collect()


def test_half_up_average(spark, tmp_path):
    # 23 minutes over 40 rows: 0.575 exactly, rounded up to 0.58.
    stats = [(10, 100, 0, 0, 0, 0, 1 if i < 23 else 0, golden.R) for i in range(40)]
    src = golden.write_golden(spark, str(tmp_path), stats=stats)
    got = {r["PlayerID"]: r["AverageMinutesPlayed"]
           for r in reports.player_profile(spark, src).collect()}
    assert got[10] == 0.58


def test_null_keys_form_one_group(spark, tmp_path):
    teams = spark.createDataFrame(
        [(None, "A", "X", None, None, None, 1), (None, "B", "Y", None, None, None, 2)],
        golden.TEAMS_SCHEMA)
    src = golden.write_golden(spark, str(tmp_path))
    teams.write.mode("overwrite").parquet(f"{src}/teams.parquet")
    got = cleaning.clean_teams(spark, src).collect()
    assert [(r["TeamName"], r["_row"]) for r in got] == [("A", 1)]


def test_fixpoint_reaches_cascade_counts(spark, source):
    got = {r["table_name"]: (r["rows"], r["last_round"], r["rounds"])
           for r in cleaning.fk_cascade_fixpoint(spark, source).collect()}
    assert got == {"Teams": (5, 0, 2), "Players": (4, 1, 2), "Matches": (4, 1, 2),
                   "PlayerStats": (8, 2, 2), "PlayerTransfers": (4, 2, 2)}


def test_clean_dataset_summary(spark, source, scratch):
    got = {r["table_name"]: (r["rows_in"], r["rows_out"], r["rows_dropped"], r["issues"])
           for r in cleaning.clean_dataset(spark, source, target=scratch).collect()}
    assert got == {"Teams": (6, 5, 1, 1), "Players": (7, 4, 3, 2), "Matches": (8, 4, 4, 2),
                   "PlayerStats": (12, 10, 2, 2), "PlayerTransfers": (8, 5, 3, 2)}
    assert spark.read.parquet(f"{scratch}/PlayerStats").count() == 10


def test_quarantine_reasons(spark, source, scratch):
    got = sorted((r["table_name"], r["reason"], r["source_row"], r["player_id"])
                 for r in cleaning.quarantine_rejected_rows(spark, source, target=scratch)
                 .collect())
    assert got == sorted([
        ("Teams", "duplicate_key", 4, None), ("Players", "duplicate_key", 5, None),
        ("Players", "foreign_key", 6, None), ("Players", "foreign_key", 7, None),
        ("Matches", "duplicate_key", 6, None), ("Matches", "self_reference", 5, None),
        ("Matches", "foreign_key", 7, None), ("Matches", "foreign_key", 8, None),
        ("PlayerTransfers", "duplicate_key", 5, None),
        ("PlayerTransfers", "self_reference", 6, None),
        ("PlayerTransfers", "foreign_key", 7, None),
        ("PlayerStats", "foreign_key", None, 11), ("PlayerStats", "foreign_key", None, 99)])
