"""Every analytic with a SQL statement of what it returns must agree with it.

The SQL runs in DuckDB over the same Parquet tables; rows are compared as
multisets, with floats rounded to nine decimals.
"""

from __future__ import annotations

import pytest

from paddock import commands
from paddock.plans import dashboard, ingest, jobs, marts, quality, records, rollups
from paddock.streaming import jobs as streams
from tests.conftest import duck_rows, rows_of

CASES = {
    "driver_standings": (commands.driver_standings, marts.DRIVER_STANDINGS_SQL),
    "constructor_standings": (commands.constructor_standings, marts.CONSTRUCTOR_STANDINGS_SQL),
    "driver_wins": (commands.driver_wins, marts.DRIVER_WINS_SQL),
    "driver_points_progression": (commands.driver_points_progression, marts.DRIVER_POINTS_PROGRESSION_SQL),
    "driver_points_progression_by_season": (
        commands.driver_points_progression_by_season, marts.DRIVER_POINTS_PROGRESSION_BY_SEASON_SQL),
    "driver_consistency": (commands.driver_consistency, marts.DRIVER_CONSISTENCY_SQL),
    "constructor_reliability": (commands.constructor_reliability, marts.CONSTRUCTOR_RELIABILITY_SQL),
    "points_efficiency": (commands.points_efficiency, marts.POINTS_EFFICIENCY_SQL),
    "driver_standings_by_season": (commands.driver_standings_by_season, marts.DRIVER_STANDINGS_BY_SEASON_SQL),
    "constructor_standings_by_season": (
        commands.constructor_standings_by_season, marts.CONSTRUCTOR_STANDINGS_BY_SEASON_SQL),
    "constructor_champions": (commands.constructor_champions, marts.CONSTRUCTOR_CHAMPIONS_SQL),
    "constructor_points_progression_by_season": (
        commands.constructor_points_progression_by_season, marts.CONSTRUCTOR_POINTS_PROGRESSION_BY_SEASON_SQL),
    "team_title_trajectory": (commands.team_title_trajectory, dashboard.TEAM_TITLE_TRAJECTORY_SQL),
    "team_champions": (commands.team_champions, rollups.TEAM_CHAMPIONS_SQL),
    "master_table": (commands.master_table, dashboard.MASTER_TABLE_SQL),
    "active_drivers": (commands.active_drivers, dashboard.ACTIVE_DRIVERS_SQL),
    "driver_career": (commands.driver_career, dashboard.DRIVER_CAREER_SQL),
    "driver_yearly": (commands.driver_yearly, dashboard.DRIVER_YEARLY_SQL),
    "grid_vs_finish": (commands.grid_vs_finish, dashboard.GRID_VS_FINISH_SQL),
    "places_gained_summary": (commands.places_gained_summary, dashboard.PLACES_GAINED_SUMMARY_SQL),
    "finish_distribution": (commands.finish_distribution, dashboard.FINISH_DISTRIBUTION_SQL),
    "best_circuits": (commands.best_circuits, dashboard.BEST_CIRCUITS_SQL),
    "team_list": (commands.team_list, dashboard.TEAM_LIST_SQL),
    "team_summary": (commands.team_summary, dashboard.TEAM_SUMMARY_SQL),
    "team_dnf_rate": (commands.team_dnf_rate, dashboard.TEAM_DNF_RATE_SQL),
    "driver_contribution": (commands.driver_contribution, dashboard.DRIVER_CONTRIBUTION_SQL),
    "teammate_points_share": (commands.teammate_points_share, dashboard.TEAMMATE_POINTS_SHARE_SQL),
    "season_list": (commands.season_list, dashboard.SEASON_LIST_SQL),
    "season_standings": (commands.season_standings, dashboard.SEASON_STANDINGS_SQL),
    "season_champions": (commands.season_champions, dashboard.SEASON_CHAMPIONS_SQL),
    "title_margin": (commands.title_margin, dashboard.TITLE_MARGIN_SQL),
    "title_trajectory": (commands.title_trajectory, dashboard.TITLE_TRAJECTORY_SQL),
    "round_by_round_standings": (commands.round_by_round_standings, dashboard.ROUND_BY_ROUND_STANDINGS_SQL),
    "season_points_matrix": (commands.season_points_matrix, dashboard.SEASON_POINTS_MATRIX_SQL),
    "title_decider_round": (commands.title_decider_round, dashboard.TITLE_DECIDER_ROUND_SQL),
    "driver_headline_metrics": (commands.driver_headline_metrics, dashboard.DRIVER_HEADLINE_METRICS_SQL),
    "team_headline_metrics": (commands.team_headline_metrics, dashboard.TEAM_HEADLINE_METRICS_SQL),
    "grid_finish_correlation": (commands.grid_finish_correlation, dashboard.GRID_FINISH_CORRELATION_SQL),
    "finish_from_grid_model": (commands.finish_from_grid_model, dashboard.FINISH_FROM_GRID_MODEL_SQL),
    "race_winners": (commands.race_winners, records.RACE_WINNERS_SQL),
    "circuit_win_leaders": (commands.circuit_win_leaders, records.CIRCUIT_WIN_LEADERS_SQL),
    "driver_first_win": (commands.driver_first_win, records.DRIVER_FIRST_WIN_SQL),
    "age_at_first_win": (commands.age_at_first_win, records.AGE_AT_FIRST_WIN_SQL),
    "career_span": (commands.career_span, records.CAREER_SPAN_SQL),
    "dnf_causes": (commands.dnf_causes, records.DNF_CAUSES_SQL),
    "driver_team_seasons": (commands.driver_team_seasons, records.DRIVER_TEAM_SEASONS_SQL),
    "driver_season_summary": (commands.driver_season_summary, records.DRIVER_SEASON_SUMMARY_SQL),
    "team_season_summary": (commands.team_season_summary, records.TEAM_SEASON_SUMMARY_SQL),
    "season_overview": (commands.season_overview, records.SEASON_OVERVIEW_SQL),
    "teammate_head_to_head": (commands.teammate_head_to_head, records.TEAMMATE_HEAD_TO_HEAD_SQL),
    "longest_scoring_streak": (commands.longest_scoring_streak, records.LONGEST_SCORING_STREAK_SQL),
    "pole_conversion": (commands.pole_conversion, records.POLE_CONVERSION_SQL),
    "wins_by_nationality": (commands.wins_by_nationality, records.WINS_BY_NATIONALITY_SQL),
    "validate_results": (commands.validate_results, quality.VALIDATE_RESULTS_SQL),
    "duplicate_result_ids": (commands.duplicate_result_ids, quality.DUPLICATE_RESULT_IDS_SQL),
    "namesake_drivers": (commands.namesake_drivers, quality.NAMESAKE_DRIVERS_SQL),
    "finish_rule_disagreement": (commands.finish_rule_disagreement, quality.FINISH_RULE_DISAGREEMENT_SQL),
    "refetched_documents": (commands.refetched_documents, quality.REFETCHED_DOCUMENTS_SQL),
    "late_documents": (commands.late_documents, quality.LATE_DOCUMENTS_SQL),
    "bad_document_report": (commands.bad_document_report, quality.BAD_DOCUMENT_REPORT_SQL),
    "ingest_drivers": (commands.ingest_drivers, ingest.INGEST_DRIVERS_SQL),
    "ingest_constructors": (commands.ingest_constructors, ingest.INGEST_CONSTRUCTORS_SQL),
    "ingest_races": (commands.ingest_races, ingest.INGEST_RACES_SQL),
    "ingest_results": (commands.ingest_results, ingest.INGEST_RESULTS_SQL),
    "ingest_refresh": (commands.ingest_refresh, jobs.INGEST_REFRESH_SQL),
    "refresh_marts": (commands.refresh_marts, jobs.REFRESH_MARTS_SQL),
    "full_refresh": (commands.full_refresh, jobs.FULL_REFRESH_SQL),
    "publish_views": (commands.publish_views, jobs.PUBLISH_VIEWS_SQL),
    "export_raw_tables_csv": (commands.export_raw_tables_csv, jobs.EXPORT_RAW_TABLES_CSV_SQL),
    "stream_ingest_drivers": (commands.stream_ingest_drivers, ingest.INGEST_DRIVERS_SQL),
    "stream_ingest_results": (commands.stream_ingest_results, ingest.INGEST_RESULTS_SQL),
    "stream_driver_standings": (commands.stream_driver_standings, marts.DRIVER_STANDINGS_SQL),
    "feed_arrivals_daily": (commands.feed_arrivals_daily, streams.FEED_ARRIVALS_DAILY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_agrees_with_sql(spark, name, folder):
    from tests.conftest import data_root

    root = f"{data_root()}/{folder}"
    fn, sql = CASES[name]
    df = fn(spark, root)
    cols, expected = duck_rows(sql, root)
    assert df.columns == cols
    got = rows_of(df)
    assert len(got) == len(expected)
    assert got == expected
