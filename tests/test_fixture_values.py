"""Hand-worked expected values on the small fixture, including row order."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paddock.plans import dashboard, marts
from tests.fixture_tables import fixture_tables


@pytest.fixture(scope="module")
def t(spark):
    return fixture_tables(spark)


@pytest.fixture(scope="module")
def master(t):
    return dashboard.master_table(t).cache()


def rounded(rows, digits=4):
    return [tuple(round(v, digits) if isinstance(v, float) else v for v in r) for r in rows]


def test_driver_standings_values_and_order(t):
    rows = [(r.driver_id, r.total_points, r.races_entered) for r in marts.driver_standings(t).collect()]
    assert rows == [("ada", 71.0, 4), ("bo", 55.5, 3), ("cy", 18.0, 2), ("di", None, 1)]


def test_constructor_standings(t):
    rows = [(r.constructor_id, r.total_points) for r in marts.constructor_standings(t).collect()]
    assert rows == [("red", 96.0), ("blue", 48.5)]


def test_driver_wins(t):
    assert [(r.driver_id, r.wins) for r in marts.driver_wins(t).collect()] == [("ada", 2), ("bo", 2)]


def test_points_progression_all_time(t):
    rows = sorted((r.driver_id, r.round, r.cumulative_points) for r in
                  marts.driver_points_progression(t).collect())
    assert rows == [("ada", 1, 25.0), ("ada", 1, 50.0), ("ada", 2, 59.0), ("bo", 1, 18.0), ("bo", 2, 30.5),
                    ("bo", 2, 55.5), ("cy", 1, 0.0), ("cy", 2, 18.0), ("di", 1, None)]


def test_points_progression_by_season(t):
    rows = sorted((r.driver_id, r.year, r.round, r.cumulative_points) for r in
                  marts.driver_points_progression(t, by_season=True).collect())
    assert rows == [("ada", 2020, 1, 25.0), ("ada", 2020, 2, 34.0), ("ada", 2021, 1, 25.0),
                    ("bo", 2020, 1, 18.0), ("bo", 2020, 2, 30.5), ("bo", 2021, 2, 25.0),
                    ("cy", 2020, 1, 0.0), ("cy", 2021, 2, 18.0), ("di", 2021, 1, None)]


def test_driver_consistency_order_puts_null_deviation_first(t):
    rows = rounded((r.driver_id, r.avg_position, r.position_variance) for r in
                   marts.driver_consistency(t).collect())
    assert rows == [("di", 3.0, None), ("bo", 1.3333, 0.5774), ("cy", 2.5, 0.7071), ("ada", 2.0, 1.4142)]


def test_constructor_reliability(t):
    rows = [(r.constructor_id, r.reliability_score) for r in marts.constructor_reliability(t).collect()]
    assert rows == [("red", 100.0), ("blue", 60.0)]


def test_points_efficiency(t):
    rows = [(r.driver_id, r.points_efficiency) for r in marts.points_efficiency(t).collect()]
    assert rows == [("bo", 18.5), ("ada", 17.75), ("cy", 9.0), ("di", None)]


def test_master_table_rows(master):
    assert master.count() == 10


def test_driver_career(master):
    rows = sorted((r.driver, r.entries, r.total_points, r.wins, r.podiums) for r in
                  dashboard.driver_career(master).collect())
    assert rows == [("Ada Alder", 3, 59.0, 2, 3), ("Bo Birch", 3, 55.5, 2, 3), ("Cy Cédar", 2, 18.0, 0, 2),
                    ("Unknown Driver", 2, 18.0, 0, 2)]


def test_driver_yearly_for_one_driver(master):
    rows = sorted((r.year, r.points, r.avg_finish, r.entries) for r in
                  dashboard.driver_yearly(master, "Ada Alder").collect())
    assert rows == [(2020, 34.0, 1.5, 2), (2021, 25.0, 1.0, 1)]


def test_grid_vs_finish(master):
    rows = sorted((r.year, r.race_name, r.places_gained) for r in
                  dashboard.grid_vs_finish(master, "Ada Alder").collect())
    assert rows == [(2020, "Alpha GP", 1), (2020, "Beta GP", -2), (2021, "Alpha GP", 0)]


def test_finish_distribution(master):
    rows = sorted((r.bin_start, r.bin_end, r.entries) for r in
                  dashboard.finish_distribution(master, "Ada Alder").collect())
    assert rows == [(1, 2, 2), (2, 3, 1)]


def test_best_circuits(master):
    rows = [(r.race_name, r.points, r.avg_finish) for r in
            dashboard.best_circuits(master, "Ada Alder").orderBy(F.desc("points")).collect()]
    assert rows == [("Alpha GP", 50.0, 1.0), ("Beta GP", 9.0, 2.0)]


def test_team_summary(master):
    rows = sorted((r.team, r.entries, r.total_points, r.wins) for r in dashboard.team_summary(master).collect())
    assert rows == [("Blue Team", 5, 48.5, 1), ("Red Team", 4, 84.0, 3), ("Unknown Team", 1, 18.0, 0)]


def test_team_dnf_rate(master):
    rows = sorted((r.team, r.dnf_count, r.dnf_rate) for r in dashboard.team_dnf_rate(master).collect())
    assert rows == [("Blue Team", 4, 80.0), ("Red Team", 0, 0.0), ("Unknown Team", 0, 0.0)]


def test_driver_contribution(master):
    rows = sorted((r.year, r.driver, r.points) for r in
                  dashboard.driver_contribution(master, "Blue Team").collect())
    assert rows == [(2020, "Bo Birch", 30.5), (2020, "Cy Cédar", 0.0), (2021, "Cy Cédar", 18.0),
                    (2021, "Unknown Driver", 0.0)]


def test_season_standings(master):
    rows = [(r.rank, r.driver, r.points, r.wins) for r in
            dashboard.season_standings(master, 2021).orderBy("rank").collect()]
    assert rows == [(1, "Ada Alder", 25.0, 1), (2, "Bo Birch", 25.0, 1), (3, "Cy Cédar", 18.0, 0),
                    (4, "Unknown Driver", 18.0, 0)]


def test_title_trajectory_carries_missed_rounds(master):
    rows = sorted((r.driver, r.round, r.total_points) for r in
                  dashboard.title_trajectory(master, 2021).collect())
    assert rows == [("Ada Alder", 1, 25.0), ("Ada Alder", 2, 25.0), ("Bo Birch", 1, 0.0), ("Bo Birch", 2, 25.0),
                    ("Cy Cédar", 1, 0.0), ("Cy Cédar", 2, 18.0), ("Unknown Driver", 1, 18.0),
                    ("Unknown Driver", 2, 18.0)]


def test_trajectory_last_round_equals_standings(master):
    last = dashboard.title_trajectory(master).groupBy("year", "driver").agg(
        F.max_by("total_points", "round").alias("p"))
    standings = dashboard.season_standings(master).where("rank <= 5").select("year", "driver", "points")
    joined = last.join(standings, ["year", "driver"], "full")
    assert joined.where(F.col("p").isNull() | F.col("points").isNull() | (F.col("p") != F.col("points"))).count() == 0


def test_title_decider_round_tie_gives_null(master):
    rows = {r.year: (r.driver, r.decided_round, r.rounds) for r in dashboard.title_decider_round(master).collect()}
    # 2020: Ada leads alone from round 1 (25 vs 18) and ends 34 vs 30.5.
    assert rows[2020] == ("Ada Alder", 1, 2)
    # 2021 ends in a 25-25 tie, so the champion never leads alone at the end.
    assert rows[2021] == ("Ada Alder", None, 2)


def test_id_first_views_equal_master_views(t, master):
    from paddock.plans import rollups

    pairs = [
        (rollups.driver_career(t), dashboard.driver_career(master)),
        (rollups.driver_yearly(t), dashboard.driver_yearly(master)),
        (rollups.active_drivers(t), dashboard.active_drivers(master)),
        (rollups.team_summary(t), dashboard.team_summary(master)),
        (rollups.team_dnf_rate(t), dashboard.team_dnf_rate(master)),
        (rollups.team_headline_metrics(t), dashboard.team_headline_metrics(master)),
        (rollups.driver_contribution(t), dashboard.driver_contribution(master)),
        (rollups.season_standings(t), dashboard.season_standings(master)),
        (rollups.places_gained_summary(t), dashboard.places_gained_summary(master)),
        (rollups.best_circuits(t), dashboard.best_circuits(master)),
        (rollups.team_list(t), dashboard.team_list(master)),
        (rollups.title_trajectory(t), dashboard.title_trajectory(master)),
        (rollups.team_title_trajectory(t), dashboard.team_title_trajectory(master)),
        (rollups.round_by_round_standings(t), dashboard.round_by_round_standings(master)),
        (rollups.title_decider_round(t), dashboard.title_decider_round(master)),
        (rollups.season_points_matrix(t), dashboard.season_points_matrix(master)),
        (rollups.finish_distribution(t), dashboard.finish_distribution(master)),
        (rollups.teammate_points_share(t), dashboard.teammate_points_share(master)),
        (rollups.season_champions(t), dashboard.season_champions(master)),
        (rollups.title_margin(t), dashboard.title_margin(master)),
        (rollups.season_list(t), dashboard.season_list(master)),
        (rollups.grid_finish_correlation(t), dashboard.grid_finish_correlation(master)),
        (rollups.finish_from_grid_model(t), dashboard.finish_from_grid_model(master)),
    ]
    for by_id, by_master in pairs:
        assert by_id.columns == by_master.columns
        # sums may be added in another order, so floats agree to rounding
        assert rounded(sorted(map(tuple, by_id.collect())), 9) == rounded(sorted(map(tuple, by_master.collect())), 9)


def test_dashboard_counts_nan_points_as_zero(spark, t):
    from paddock.sources.tables import RacingTables

    extra = spark.createDataFrame([("2020_2_3", 202002, "cy", "blue", 3, 4, 3, "3", 3, float("nan"), 25, "Finished")],
                                  t.results.schema)
    with_nan = RacingTables(results=t.results.unionByName(extra), races=t.races, drivers=t.drivers, teams=t.teams)
    career = {r.driver: (r.entries, r.total_points) for r in
              dashboard.driver_career(dashboard.master_table(with_nan)).collect()}
    assert career["Cy Cédar"] == (3, 18.0)


def test_headline_metrics_round_half_even(spark):
    from paddock.functions.columns import round_half_even

    df = spark.createDataFrame([(12.25,), (0.35,), (0.25,), (2.5,), (None,)], "v double")
    got = [r[0] for r in df.select(round_half_even("v", 1)).collect()]
    assert got == [12.2, 0.4, 0.2, 2.5, None]
    assert [r[0] for r in df.select(round_half_even("v", 0)).collect()] == [12.0, 0.0, 0.0, 2.0, None]
