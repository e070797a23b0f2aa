"""Physical plans stay on the JVM and never pair rows without a key."""

import pytest

from linesman.plans import cleaning, refresh, reports, transfers
from tests.compare import data_dir

JOBS = [reports.player_profile, reports.player_profile_cascade, cleaning.clean_player_stats,
        cleaning.clean_players, cleaning.clean_matches, cleaning.clean_transfers,
        cleaning.quality_issues, cleaning.stage_counts, cleaning.fk_filter_player_stats,
        cleaning.dedup_keep_first, refresh.orphan_audit, reports.match_participation,
        reports.approx_minutes_quantiles, transfers.player_career_path,
        transfers.transfer_country_flows]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
             "BroadcastNestedLoopJoin", "CartesianProduct")


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_has_no_python_or_unkeyed_join(spark, job):
    plan = job(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    for node in FORBIDDEN:
        assert node not in plan, f"{job.__name__} plans {node}"


def test_scans_read_only_needed_columns(spark):
    df = reports.player_profile(spark, data_dir("sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "MarketValue" not in plan and "Nationality" not in plan
    assert "YellowCards" not in plan and "RecordedAt" not in plan


def test_dedup_limits_rows_before_the_shuffle(spark):
    plan = cleaning.dedup_players(spark, data_dir("sf0.01"))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "WindowGroupLimit" in plan
