"""Plan checks: no Python UDFs, no cartesian products and no window over the
whole data set in any analytic; filters and column pruning reach the scan."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from paddock import commands
from paddock.plans import dashboard, quality
from paddock.sources.tables import load_tables

LAZY = [
    "driver_standings", "constructor_standings", "driver_wins", "driver_points_progression",
    "driver_points_progression_by_season", "driver_consistency", "constructor_reliability",
    "points_efficiency", "driver_standings_by_season", "constructor_standings_by_season",
    "constructor_champions", "master_table", "active_drivers", "driver_career", "driver_headline_metrics",
    "driver_yearly", "grid_vs_finish", "places_gained_summary", "finish_distribution", "best_circuits",
    "team_list", "team_summary", "team_dnf_rate", "team_headline_metrics", "driver_contribution",
    "teammate_points_share", "season_list", "season_champions", "title_margin", "title_trajectory",
    "title_decider_round", "season_points_matrix", "grid_finish_correlation", "finish_from_grid_model",
    "race_winners", "circuit_win_leaders", "driver_first_win", "age_at_first_win", "career_span", "dnf_causes",
    "driver_team_seasons", "team_season_summary", "season_overview", "teammate_head_to_head",
    "longest_scoring_streak", "pole_conversion", "wins_by_nationality", "approx_distinct_drivers_per_season",
    "approx_finish_quantiles", "validate_results", "duplicate_result_ids", "namesake_drivers",
    "finish_rule_disagreement", "bad_document_report", "refetched_documents", "ingest_drivers",
    "ingest_constructors", "ingest_races", "ingest_results",
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", LAZY)
def test_plan_has_no_slow_operators(spark, sf0001, name):
    plan = plan_text(getattr(commands, name)(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"
    # every window is partitioned by some key
    for spec in re.findall(r"windowspecdefinition\(([^)]*)", plan):
        assert not spec.lstrip().startswith(("specifiedwindowframe", "unspecifiedframe")), f"{name}: {spec}"


def test_loading_pushes_entity_and_season_into_the_scan(spark, sf0001):
    from paddock.plans import ingest
    from paddock.sources.tables import load_feed

    plan = plan_text(ingest.ingest_drivers(load_feed(spark, sf0001)))
    pushed = " ".join(re.findall(r"PushedFilters: \[([^\]]*)\]", plan))
    assert "EqualTo(entity,drivers)" in pushed
    assert "GreaterThanOrEqual(season,2018)" in pushed and "LessThanOrEqual(season,2024)" in pushed
    read = re.findall(r"ReadSchema: struct<([^>]*)>", plan)[0]
    assert "http_status" not in read and "fetched_at" not in read


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = plan_text(commands.driver_wins(spark, sf0001))
    schema = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    results_scan = [s for s in schema if "position" in s][0]
    assert set(x.split(":")[0] for x in results_scan.split(",")) == {"driver_id", "position"}
    assert "PushedFilters: [IsNotNull(position), EqualTo(position,1)" in plan


def test_one_season_of_the_master_table_reads_its_folder_alone(spark, sf0001, tmp_path):
    master = commands.master_table(spark, sf0001, str(tmp_path))
    plan = plan_text(master.where("year = 2021"))
    assert re.search(r"PartitionFilters: \[.*year#\d+ = 2021", plan)


def scans(df) -> int:
    """How often the plan reads the results table."""
    return len(re.findall(r"Location: \S+ \[\S*race_results", plan_text(df)))


def test_results_meet_the_rosters_one_row_per_id(spark, sf0001):
    """With broadcasts off, no join shuffles result rows: each follows an aggregate over the same key."""
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        assert scans(commands.wins_by_nationality(spark, sf0001)) == 1
        # one for each roster, and two to find and group rows that share a result id
        assert scans(commands.validate_results(spark, sf0001)) == 5
    finally:
        spark.conf.set(threshold, before)


def test_team_names_do_not_gather_a_teams_races(spark, sf0001):
    """With broadcasts off, nothing is dealt out by team alone: one may race everywhere."""
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        plan = plan_text(commands.constructor_points_progression_by_season(spark, sf0001))
        assert not re.search(r"hashpartitioning\(constructor_id#\d+, \d+\)", plan)
    finally:
        spark.conf.set(threshold, before)


def test_season_progression_shuffles_by_driver_once(spark, sf0001):
    """With broadcasts off, the running totals and the roster share one shuffle of the results."""
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        plan = plan_text(commands.driver_points_progression_by_season(spark, sf0001))
        # two to meet the calendar, one for the results by driver, one for the roster
        assert len(re.findall(r"Arguments: hashpartitioning", plan)) == 4
    finally:
        spark.conf.set(threshold, before)


def test_quarantine_moves_whole_rows_once(spark, sf0001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(quality.judged_results(load_tables(spark, sf0001)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    moved = [node for node in plan.split("\n\n") if ") Exchange" in node.split("\n")[0]]
    assert len(moved) > 1
    assert sum("laps#" in node for node in moved) == 1


def test_stored_master_table_moves_whole_rows_once(spark, sf0001):
    """With broadcasts off, neither the calendar, the rosters nor storing by year shuffles whole results again."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(dashboard.master_table_by_block(load_tables(spark, sf0001)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    moved = [node for node in plan.split("\n\n") if ") Exchange" in node.split("\n")[0]]
    assert len(moved) > 1
    assert sum("laps#" in node for node in moved) == 1


def test_title_trajectory_sums_rounds_for_leaders_alone(spark, sf0001, tmp_path):
    plan = plan_text(dashboard.title_trajectory(commands.master_table(spark, sf0001, str(tmp_path))))
    sums = [node for node in plan.split("\n\n") if re.search(r"Keys \[3\]: \[year#\d+, driver#\d+, round#\d+\]", node)]
    assert sums and "LeftSemi" in plan
