"""Queries without reference SQL, checked against plain Python over the same rows."""

import math
from collections import defaultdict

import pandas as pd
import pyarrow.parquet as pq

from pyspark.sql import functions as F

from linesman.plans import football as fb
from linesman.plans import cleaning, refresh, reports, transfers
from tests import golden
from tests.compare import data_dir

SOURCE = data_dir("odd")


def table(name):
    return pq.read_table(f"{SOURCE}/{name}.parquet").to_pandas()


def test_components_equal_union_find(spark):
    got = {r["TeamID"]: (r["component_id"], r["component_size"])
           for r in transfers.transfer_network_components(spark, SOURCE).collect()}
    teams = [r["TeamID"] for r in cleaning.clean_teams(spark, SOURCE).collect()
             if r["TeamID"] is not None]
    parent = {t: t for t in teams}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in cleaning.clean_transfers(spark, SOURCE).collect():
        a, b = find(r["FromTeamID"]), find(r["ToTeamID"])
        parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for t in teams:
        members[find(t)].append(t)
    want = {t: (min(m), len(m)) for m in members.values() for t in m}
    assert got == want


def clean_stats_with_team(spark):
    stats = cleaning.clean_player_stats(spark, SOURCE).toPandas()
    players = cleaning.clean_players(spark, SOURCE).select("PlayerID", "TeamID").toPandas()
    return stats.merge(players, on="PlayerID")


def test_quantiles_are_within_rank_error(spark):
    got = {r["TeamID"]: r for r in reports.approx_minutes_quantiles(spark, SOURCE).collect()}
    merged = clean_stats_with_team(spark).dropna(subset=["MinutesPlayed"])
    assert set(got) == set(merged["TeamID"])
    for team, group in merged.groupby("TeamID"):
        values = sorted(group["MinutesPlayed"].astype(int))
        n = len(values)
        assert got[team]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[team][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_distinct_players_within_five_percent(spark):
    got = {r["TeamID"]: r for r in reports.approx_distinct_players_per_team(spark, SOURCE).collect()}
    merged = clean_stats_with_team(spark)
    for team, group in merged.groupby("TeamID"):
        exact = group["PlayerID"].nunique()
        assert abs(got[team]["distinct_players"] - exact) <= 0.05 * exact
        assert got[team]["stat_rows"] == len(group)
    assert set(got) == set(merged["TeamID"])


def test_orphan_estimates_never_exceed_exact(spark):
    exact = {(r["child_table"], r["fk_column"]): r["orphan_rows"]
             for r in refresh.orphan_audit(spark, SOURCE).collect()}
    est = {(r["child_table"], r["fk_column"]): r["orphan_estimate"]
           for r in refresh.approx_orphan_counts(spark, SOURCE).collect()}
    assert set(est) == set(exact)
    for key, n in exact.items():
        assert 0.99 * n <= est[key] <= n, key


def test_orphan_estimates_keep_one_row_per_key(spark):
    keys = spark.createDataFrame([(i,) for i in range(5)], "id int")
    tables = {name: keys.select(*[F.col("id").alias(c) for c in sorted(
        {k.column for k in fb.FOREIGN_KEYS if k.child == name}
        | {k.parent_column for k in fb.FOREIGN_KEYS if k.parent == name})])
        for name in {n for k in fb.FOREIGN_KEYS for n in (k.child, k.parent)}}
    estimates = refresh.approx_orphans_of(tables)
    assert {r["orphan_estimate"] for r in estimates.collect()} == {0.0}
    assert "Generate" not in estimates._jdf.queryExecution().optimizedPlan().toString()


def profile_expectations():
    for name in ("teams", "players", "matches", "player_stats", "player_transfers"):
        df = table(name)
        for col in df.columns:
            s = df[col]
            nulls = int(s.isna().sum())
            blanks = None
            if s.dtype == object and all(isinstance(v, str) for v in s.dropna()):
                blanks = int(sum(v.strip(" ") == "" for v in s.dropna()))
            yield name, col, len(df), nulls, blanks, s.dropna().nunique()


def test_column_profiles(spark):
    nulls = {(r["table_name"], r["column_name"]): r
             for r in cleaning.column_null_profile(spark, SOURCE).collect()}
    approx = {(r["table_name"], r["column_name"]): r
              for r in cleaning.approx_column_profile(spark, SOURCE).collect()}
    expected = list(profile_expectations())
    assert len(nulls) == len(approx) == len(expected)
    for name, col, rows, n_null, blanks, distinct in expected:
        row = nulls[(name, col)]
        assert (row["rows"], row["nulls"], row["blanks"]) == (rows, n_null, blanks), (name, col)
        assert approx[(name, col)]["nulls"] == n_null
        assert abs(approx[(name, col)]["approx_distinct"] - distinct) <= 0.05 * distinct


def key_groups_brute_force():
    out = {}
    for table_name, name, key in (("Teams", "teams", "TeamID"), ("Players", "players", "PlayerID"),
                                  ("Matches", "matches", "MatchID"),
                                  ("PlayerTransfers", "player_transfers", "TransferID")):
        df = table(name)
        others = sorted(c for c in df.columns if c != "_row")
        for k, group in df.groupby(key, dropna=False):
            k = None if pd.isna(k) else int(k)
            differing = [c for c in others
                         if group[c].astype(object).where(group[c].notna(), None)
                         .map(repr).nunique() > 1]
            out[(table_name, k)] = (len(group), int(group["_row"].min()), differing)
    return out


def test_key_diagnostics(spark):
    want = key_groups_brute_force()
    kept = {(r["table_name"], r["key_value"]): r
            for r in cleaning.dedup_keep_first(spark, SOURCE).collect()}
    assert set(kept) == set(want)
    for k, (copies, first, differing) in want.items():
        r = kept[k]
        assert (r["copies"], r["kept_row"], r["discarded"], r["conflicting"]) == (
            copies, first, copies - 1, bool(differing)), k
    conflicts = {(r["table_name"], r["key_value"]): r
                 for r in cleaning.duplicate_key_conflicts(spark, SOURCE).collect()}
    assert set(conflicts) == {k for k, v in want.items() if v[0] > 1}
    for k, r in conflicts.items():
        assert list(r["differing_columns"]) == want[k][2], k


def test_run_summary_and_log_append_on_golden(spark, tmp_path):
    src = golden.write_golden(spark, str(tmp_path / "src"))
    summary = refresh.run_summary(spark, src, root=str(tmp_path / "run")).collect()[0]
    assert (summary["tables_succeeded"], summary["tables_failed"], summary["issues"],
            summary["orphans"], summary["status"]) == (5, 0, 9, 3, "SUCCESS")
    log = refresh.issue_log_append(spark, src, root=str(tmp_path / "log")).collect()
    old = sorted(r["ErrorID"] for r in log if r["RunID"] is None)
    new = sorted((r["ErrorID"], r["Seq"]) for r in log if r["RunID"] == "run-1")
    assert old == [1, 2]
    assert new == [(2 + s, s) for s in range(1, 10)]
