"""A tiny hand-made racing data set with the awkward cases spelled out.

All names and values are invented for the tests.  'di' has no surname, 'eve'
has no results, 'ghost' is missing from the driver roster, team 'void' from
the team roster, race 202103 has no results and 202109 is missing from the
calendar; there are half points, a NULL points value, a pit-lane start and
a missed round.
"""

from __future__ import annotations

from datetime import date

from paddock.sources import schemas
from paddock.sources.tables import RacingTables

DRIVERS = [
    ("ada", None, None, None, "Ada", "Alder", None, None),
    ("bo", None, None, None, "Bo", "Birch", None, None),
    ("cy", None, None, None, "Cy", "Cédar", None, None),
    ("di", None, None, None, "Di", None, None, None),
    ("eve", None, None, None, "Eve", "Elm", None, None),
]
TEAMS = [("red", None, "Red Team", None), ("blue", None, "Blue Team", None)]
RACES = [
    (202001, 2020, 1, "north", "Alpha GP", date(2020, 3, 1)),
    (202002, 2020, 2, "north", "Beta GP", date(2020, 3, 8)),
    (202101, 2021, 1, "north", "Alpha GP", date(2021, 3, 7)),
    (202102, 2021, 2, "south", "Gamma GP", date(2021, 3, 14)),
    (202103, 2021, 3, "east", "Delta GP", date(2021, 3, 21)),
]
RESULTS = [
    ("2020_1_1", 202001, "ada", "red", 1, 2, 1, "1", 1, 25.0, 50, "Finished"),
    ("2020_1_2", 202001, "bo", "blue", 2, 1, 2, "2", 2, 18.0, 49, "+1 Lap"),
    ("2020_1_3", 202001, "cy", "blue", 3, 3, 3, "R", 3, 0.0, 12, "Engine"),
    ("2020_2_1", 202002, "bo", "blue", 2, 1, 1, "1", 1, 12.5, 25, "Finished"),
    ("2020_2_2", 202002, "ada", "red", 1, 0, 2, "2", 2, 9.0, 25, "Finished"),
    ("2021_1_1", 202101, "ada", "red", 1, 1, 1, "1", 1, 25.0, 50, "Finished"),
    ("2021_1_2", 202101, "ghost", "void", None, 4, 2, "2", 2, 18.0, 50, "Finished"),
    ("2021_1_3", 202101, "di", "blue", 4, 2, 3, "D", 3, None, 50, "Disqualified"),
    ("2021_2_1", 202102, "bo", "red", 2, 3, 1, "1", 1, 25.0, 60, "finished"),
    ("2021_2_2", 202102, "cy", "blue", 3, 1, 2, "2", 2, 18.0, 58, "+2 Laps"),
    ("2021_9_4", 202109, "ada", "red", 1, 5, 4, "4", 4, 12.0, 50, "Finished"),
]


def fixture_tables(spark) -> RacingTables:
    return RacingTables(
        results=spark.createDataFrame(RESULTS, schemas.RESULTS),
        races=spark.createDataFrame(RACES, schemas.RACES),
        drivers=spark.createDataFrame(DRIVERS, schemas.DRIVERS),
        teams=spark.createDataFrame(TEAMS, schemas.TEAMS),
    )
