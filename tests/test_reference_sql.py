"""Every job with reference SQL returns exactly what the SQL states."""

import pytest

from linesman.plans import (anomalies, cleaning, history, monthly_totals, refresh, reference_sql,
                            reports, transfers)
from linesman.streaming import stats as stream_stats
from linesman.streaming import transfers as stream_transfers
from tests.compare import assert_same, data_dir

JOBS = {
    "overlapping_appearances": anomalies.overlapping_appearances,
    "team_season_results": reports.team_season_results,
    "stream_current_club": stream_transfers.stream_current_club,
    "stat_rows_per_match_check": reports.stat_rows_per_match_check,
    "player_club_record": transfers.player_club_record,
    "monthly_totals_backfill": monthly_totals.monthly_totals_backfill,
    "issue_log_latest_run": history.issue_log_latest_run,
    "player_profile": reports.player_profile,
    "player_profile_cascade": reports.player_profile_cascade,
    "clean_teams": cleaning.clean_teams,
    "clean_players": cleaning.clean_players,
    "clean_matches": cleaning.clean_matches,
    "clean_player_stats": cleaning.clean_player_stats,
    "clean_transfers": cleaning.clean_transfers,
    "dedup_players": cleaning.dedup_players,
    "dedup_matches": cleaning.dedup_matches,
    "dedup_transfers": cleaning.dedup_transfers,
    "drop_self_matches": cleaning.drop_self_matches,
    "drop_self_transfers": cleaning.drop_self_transfers,
    "cap_red_cards": cleaning.cap_red_cards,
    "expired_contracts": cleaning.expired_contracts,
    "required_team_fields": cleaning.required_team_fields,
    "age_year_difference": cleaning.age_year_difference,
    "key_domains": cleaning.key_domains,
    "fk_filter_players": cleaning.fk_filter_players,
    "fk_filter_matches": cleaning.fk_filter_matches,
    "fk_filter_player_stats": cleaning.fk_filter_player_stats,
    "fk_filter_transfers": cleaning.fk_filter_transfers,
    "stage_counts": cleaning.stage_counts,
    "fk_cascade_counts": cleaning.fk_cascade_counts,
    "fk_rejection_counts": cleaning.fk_rejection_counts,
    "data_quality_scorecard": cleaning.data_quality_scorecard,
    "rule_violation_counts": cleaning.rule_violation_counts,
    "quality_issues": cleaning.quality_issues,
    "orphan_audit": refresh.orphan_audit,
    "current_team": reports.current_team,
    "player_stat_totals": reports.player_stat_totals,
    "player_flags": reports.player_flags,
    "estimated_matches": reports.estimated_matches,
    "country_flags": reports.country_flags,
    "first_arrival_by_country": reports.first_arrival_by_country,
    "top_scorers": reports.top_scorers,
    "team_profile_rollup": reports.team_profile_rollup,
    "country_profile_rollup": reports.country_profile_rollup,
    "first_arrival_all_countries": reports.first_arrival_all_countries,
    "match_participation": reports.match_participation,
    "team_match_activity": reports.team_match_activity,
    "late_stat_rows": reports.late_stat_rows,
    "player_career_path": transfers.player_career_path,
    "transfer_chain_breaks": transfers.transfer_chain_breaks,
    "current_team_mismatch": transfers.current_team_mismatch,
    "transfer_country_flows": transfers.transfer_country_flows,
    "exact_duplicate_stat_rows": cleaning.exact_duplicate_stat_rows,
    "issue_history_trend": history.issue_history_trend,
    "issue_log_repeats": history.issue_log_repeats,
    "primary_key_check": cleaning.primary_key_check,
    "contract_expiry_outlook": reports.contract_expiry_outlook,
    "approx_distinct_players_per_team": reports.approx_distinct_players_per_team,
    "approx_minutes_quantiles": reports.approx_minutes_quantiles,
    "column_null_profile": cleaning.column_null_profile,
    "dedup_keep_first": cleaning.dedup_keep_first,
    "duplicate_key_conflicts": cleaning.duplicate_key_conflicts,
    "issue_log_append": refresh.issue_log_append,
    "issue_log_rerun": refresh.issue_log_rerun,
    "refresh_restart": refresh.refresh_restart,
    "full_refresh_load": refresh.full_refresh_load,
    "refresh_end_to_end": refresh.refresh_end_to_end,
    "publish_player_view": refresh.publish_player_view,
    "stream_player_stats_clean": stream_stats.stream_player_stats_clean,
    "stream_transfer_dedup": stream_transfers.stream_transfer_dedup,
    "stream_player_profile": stream_stats.stream_player_profile,
    "stream_rule_counts": stream_stats.stream_rule_counts,
    "stream_player_totals": stream_stats.stream_player_totals,
    "stream_stats_by_match_day": stream_stats.stream_stats_by_match_day,
    "run_summary": refresh.run_summary,
    "clean_dataset": cleaning.clean_dataset,
    "quarantine_rejected_rows": cleaning.quarantine_rejected_rows,
    "fk_cascade_fixpoint": cleaning.fk_cascade_fixpoint,
}


def test_every_reference_has_a_job():
    assert set(reference_sql.ORACLES) == set(JOBS)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, name, tables):
    source = data_dir(tables)
    assert_same(JOBS[name](spark, source), reference_sql.ORACLES[name], source)


def test_published_view_equals_profile(spark, scratch):
    source = data_dir("sf0.001")
    view = refresh.publish_player_view(spark, source, root=scratch)
    assert_same(view, reference_sql.PLAYER_PROFILE, source)
