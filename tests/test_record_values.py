"""Hand-worked expected values of the season, record and check tables on the small fixture."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from paddock.plans import marts, quality, records, rollups
from paddock.sources import schemas
from paddock.sources.tables import RacingTables
from tests.conftest import normalise, rows_of
from tests.fixture_tables import RACES, RESULTS, TEAMS, fixture_tables

# made-up people: two share a name, one has a birthday on 29 February, one is younger than 20 by a day
PEOPLE = [
    ("ada", None, None, None, "Ada", "Alder", date(2000, 3, 2), "Norse"),
    ("ada2", None, None, None, "Ada", "Alder", None, "Norse"),
    ("bo", None, None, None, "Bo", "Birch", date(1992, 2, 29), "Norse"),
    ("cy", None, None, None, "Cy", "Cédar", date(1990, 1, 1), "Welsh"),
    ("di", None, None, None, "Di", None, None, None),
]


@pytest.fixture(scope="module")
def t(spark):
    return fixture_tables(spark)


@pytest.fixture(scope="module")
def odd_rows(spark):
    """The fixture with a repeated row, a result id given to two drivers, and the people above."""
    second = list(RESULTS[1])
    second[2] = "cy"
    return RacingTables(
        results=spark.createDataFrame([*RESULTS, RESULTS[0], tuple(second)], schemas.RESULTS),
        races=spark.createDataFrame(RACES, schemas.RACES), drivers=spark.createDataFrame(PEOPLE, schemas.DRIVERS),
        teams=spark.createDataFrame(TEAMS, schemas.TEAMS))


EXPECTED = {
    records.race_winners: [
        (202001, "ada", "red", 2020, 1, "Alpha GP", 1), (202002, "bo", "blue", 2020, 2, "Beta GP", 1),
        (202101, "ada", "red", 2021, 1, "Alpha GP", 1), (202102, "bo", "red", 2021, 2, "Gamma GP", 1)],
    records.circuit_win_leaders: [("north", 3, "ada", 2), ("south", 1, "bo", 1)],
    records.driver_first_win: [
        ("ada", 2020, 1, 202001, "Alpha GP", date(2020, 3, 1), 2), ("bo", 2020, 2, 202002, "Beta GP", date(2020, 3, 8), 2)],
    records.career_span: [
        ("ada", 2020, 2021, 2, 3, 1), ("bo", 2020, 2021, 2, 3, 2), ("cy", 2020, 2021, 2, 2, 1),
        ("di", 2021, 2021, 1, 1, 1), ("ghost", 2021, 2021, 1, 1, 1)],
    records.dnf_causes: [("Engine", 1, 1, 12), ("Disqualified", 1, 1, 50)],
    records.driver_team_seasons: [
        ("ada", 2020, "red", 2, 34.0), ("ada", 2021, "red", 1, 25.0), ("bo", 2020, "blue", 2, 30.5),
        ("bo", 2021, "red", 1, 25.0), ("cy", 2020, "blue", 1, 0.0), ("cy", 2021, "blue", 1, 18.0),
        ("di", 2021, "blue", 1, None), ("ghost", 2021, "void", 1, 18.0)],
    records.driver_season_summary: [
        ("ada", 2020, 2, 34.0, 1, 2, 2, 1.5, 1), ("bo", 2020, 2, 30.5, 1, 2, 2, 1.5, 2), ("cy", 2020, 1, 0.0, 0, 1, 0, 3.0, 3),
        ("ada", 2021, 1, 25.0, 1, 1, 1, 1.0, 1), ("bo", 2021, 1, 25.0, 1, 1, 1, 1.0, 2), ("cy", 2021, 1, 18.0, 0, 1, 1, 2.0, 3),
        ("ghost", 2021, 1, 18.0, 0, 1, 1, 2.0, 4), ("di", 2021, 1, None, 0, 1, 0, 3.0, 5)],
    records.team_season_summary: [
        ("red", 2020, 2, 34.0, 1, 1, 100.0), ("blue", 2020, 3, 30.5, 1, 2, 200 / 3), ("red", 2021, 2, 50.0, 2, 2, 100.0),
        ("blue", 2021, 2, 18.0, 0, 2, 50.0), ("void", 2021, 1, 18.0, 0, 1, 100.0)],
    records.season_overview: [(2020, 2, 2, 5, 3, 2), (2021, 3, 2, 5, 5, 3)],
    records.teammate_head_to_head: [(2020, "blue", "bo", "cy", 1, 1, 0)],
    records.longest_scoring_streak: [
        ("ada", 3, 3, 3), ("bo", 3, 3, 3), ("cy", 2, 1, 1), ("di", 1, 0, 0), ("ghost", 1, 1, 1)],
    records.pole_conversion: [(2020, 2, 1, 50.0), (2021, 2, 1, 50.0)],
    quality.finish_rule_disagreement: [("red", 5, 5, 5, 0, 0), ("blue", 5, 3, 1, 2, 0), ("void", 1, 1, 1, 0, 0)],
    marts.driver_standings_by_season: [
        ("ada", 2020, "Ada", "Alder", 34.0, 2), ("bo", 2020, "Bo", "Birch", 30.5, 2), ("cy", 2020, "Cy", "Cédar", 0.0, 1),
        ("ada", 2021, "Ada", "Alder", 25.0, 1), ("bo", 2021, "Bo", "Birch", 25.0, 1), ("cy", 2021, "Cy", "Cédar", 18.0, 1),
        ("di", 2021, "Di", None, None, 1)],
    marts.constructor_standings_by_season: [
        ("red", 2020, "Red Team", 34.0), ("blue", 2020, "Blue Team", 30.5), ("red", 2021, "Red Team", 50.0),
        ("blue", 2021, "Blue Team", 18.0)],
    marts.constructor_champions: [(2020, "red", "Red Team", 34.0), (2021, "red", "Red Team", 50.0)],
    marts.constructor_points_progression_by_season: [
        ("red", "Red Team", 2020, 1, 202001, "Alpha GP", 25.0, 25.0), ("red", "Red Team", 2020, 2, 202002, "Beta GP", 9.0, 34.0),
        ("red", "Red Team", 2021, 1, 202101, "Alpha GP", 25.0, 25.0), ("red", "Red Team", 2021, 2, 202102, "Gamma GP", 25.0, 50.0),
        ("blue", "Blue Team", 2020, 1, 202001, "Alpha GP", 18.0, 18.0), ("blue", "Blue Team", 2020, 2, 202002, "Beta GP", 12.5, 30.5),
        ("blue", "Blue Team", 2021, 1, 202101, "Alpha GP", None, None), ("blue", "Blue Team", 2021, 2, 202102, "Gamma GP", 18.0, 18.0)],
    rollups.team_champions: [(2020, "Red Team", 34.0), (2021, "Red Team", 50.0)],
    rollups.team_title_trajectory: [
        (2020, 1, "Red Team", 25.0), (2020, 2, "Red Team", 34.0), (2020, 1, "Blue Team", 18.0), (2020, 2, "Blue Team", 30.5),
        (2021, 1, "Red Team", 25.0), (2021, 2, "Red Team", 50.0), (2021, 1, "Blue Team", 0.0), (2021, 2, "Blue Team", 18.0),
        (2021, 1, "Unknown Team", 18.0), (2021, 2, "Unknown Team", 18.0)],
    rollups.season_champions: [(2020, "Ada Alder", 34.0, 1), (2021, "Ada Alder", 25.0, 1)],
    rollups.season_list: [(2020,), (2021,)],
    rollups.team_list: [("Blue Team",), ("Red Team",), ("Unknown Team",)],
    rollups.active_drivers: [("Ada Alder", 2021), ("Bo Birch", 2021), ("Cy Cédar", 2021), ("Unknown Driver", 2021)],
    rollups.places_gained_summary: [
        ("Ada Alder", 3, -1, -1 / 3), ("Bo Birch", 3, 1, 1 / 3), ("Cy Cédar", 2, -1, -0.5), ("Unknown Driver", 2, 1, 0.5)],
    rollups.teammate_points_share: [
        ("Red Team", 2020, "Ada Alder", 34.0, 34.0, 100.0), ("Blue Team", 2020, "Bo Birch", 30.5, 30.5, 100.0),
        ("Blue Team", 2020, "Cy Cédar", 0.0, 30.5, 0.0), ("Red Team", 2021, "Ada Alder", 25.0, 50.0, 50.0),
        ("Red Team", 2021, "Bo Birch", 25.0, 50.0, 50.0), ("Blue Team", 2021, "Cy Cédar", 18.0, 18.0, 100.0),
        ("Blue Team", 2021, "Unknown Driver", 0.0, 18.0, 0.0), ("Unknown Team", 2021, "Unknown Driver", 18.0, 18.0, 100.0)],
    # starts and places: 2-1, 1-2, 3-3, 1-1, 0-2 in 2020 and 1-1, 4-2, 2-3, 3-1, 1-2 in 2021
    rollups.grid_finish_correlation: [(2020, 5, 7 / (26 * 14) ** 0.5), (2021, 5, 1 / (34 * 14) ** 0.5)],
    # the start from the pit lane is left out
    rollups.finish_from_grid_model: [(2020, 4, 7 / 11, 7 / 11, 49 / 121), (2021, 5, 1 / 34, 59 / 34, 1 / 476)],
}


def _sorted(rows):
    return sorted((tuple(normalise(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("build", EXPECTED, ids=lambda f: f.__name__)
def test_values(t, build):
    assert rows_of(build(t)) == _sorted(EXPECTED[build])


def test_a_tied_title_has_no_margin(t):
    rows = {r.year: (r.champion, r.runner_up, r.margin) for r in rollups.title_margin(t).collect()}
    assert rows == {2020: ("Ada Alder", "Bo Birch", 3.5), 2021: ("Ada Alder", "Bo Birch", 0.0)}


def test_finishing_texts_can_be_chosen(t):
    """With '+1 lap' and '+2 laps' as finishes, only the engine failure and the disqualification are left."""
    rows = {r.team: r.dnf_count for r in rollups.team_dnf_rate(t, ["finished", "lap"]).collect()}
    assert rows == {"Blue Team": 2, "Red Team": 0, "Unknown Team": 0}


ON_ODD_ROWS = {
    records.age_at_first_win: [
        ("ada", date(2020, 3, 1), date(2000, 3, 2), 7304, 19), ("bo", date(2020, 3, 8), date(1992, 2, 29), 10235, 28)],
    # the repeated row counts again, as does the row that shares its result id
    records.wins_by_nationality: [("Norse", 2, 8, 5, 151.5), ("Welsh", 1, 3, 0, 36.0), (None, 1, 1, 0, None)],
    quality.validate_results: [
        ("null_points", 1), ("null_position", 0), ("position_mismatch", 0), ("unclassified", 2), ("unknown_driver", 1),
        ("unknown_team", 1), ("unknown_race", 1), ("repeated_row", 1), ("shared_result_id", 2)],
    quality.duplicate_result_ids: [("2020_1_1", 2, 1, 1), ("2020_1_2", 2, 2, 2)],
    quality.namesake_drivers: [("Ada Alder", 2, ["ada", "ada2"])],
}


@pytest.mark.parametrize("build", ON_ODD_ROWS, ids=lambda f: f.__name__)
def test_values_on_odd_rows(odd_rows, build):
    assert rows_of(build(odd_rows)) == _sorted(ON_ODD_ROWS[build])


@pytest.fixture(scope="module")
def fetched(spark):
    """Made-up documents: one request fetched three times, twice late, and one that failed twice."""
    rows = [(1, datetime(2020, 12, 31, 23, 59), "drivers", 2020, 1, "a"), (2, datetime(2021, 1, 2), "drivers", 2020, 1, "b"),
            (3, datetime(2021, 3, 1), "drivers", 2020, 1, "a"), (4, datetime(2020, 5, 1), "drivers", 2020, 2, None),
            (5, datetime(2020, 5, 2), "drivers", 2020, 2, None), (6, datetime(2021, 6, 1), "races", 2021, 1, "c")]
    return spark.createDataFrame([(d, 7, e, s, p, at, 200, body) for d, at, e, s, p, body in rows], schemas.FEED_DOCUMENTS)


def test_late_documents(fetched):
    assert rows_of(quality.late_documents(fetched)) == _sorted([("drivers", 2020, 5, 2, 60), ("races", 2021, 1, 0, None)])


def test_refetched_documents(fetched):
    assert rows_of(quality.refetched_documents(fetched)) == _sorted([
        (7, "drivers", 2020, 1, 3, 2, datetime(2020, 12, 31, 23, 59), datetime(2021, 3, 1)),
        (7, "drivers", 2020, 2, 2, 0, datetime(2020, 5, 1), datetime(2020, 5, 2))])
