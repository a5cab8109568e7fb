"""Builders of small landed feed documents for the loading tests.

Every driver, team, race and result in them is made up for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime

from paddock.sources import schemas


def drivers_doc(season: int, drivers: list[dict]) -> str:
    return json.dumps({"MRData": {"series": "s1", "DriverTable": {"season": str(season), "Drivers": drivers}}})


def constructors_doc(season: int, teams: list[dict]) -> str:
    return json.dumps({"MRData": {"ConstructorTable": {"season": str(season), "Constructors": teams}}})


def races_doc(season: int, races: list[dict]) -> str:
    return json.dumps({"MRData": {"RaceTable": {"season": str(season), "Races": races}}})


def race(season: int, rnd: int, name: str = "Alpha GP", circuit: str = "north", results=None) -> dict:
    out = {"season": str(season), "round": str(rnd), "raceName": name, "date": f"{season}-03-{rnd:02d}",
           "Circuit": {"circuitId": circuit, "circuitName": "Made-up Ring"}}
    if results is not None:
        out["Results"] = results
    return out


def result(position: int, driver: str, team: str, points: float = 0.0, number: int | None = 7,
           text: str | None = None, **overrides) -> dict:
    out = {"position": str(position), "positionText": text or str(position), "points": str(points),
           "grid": "3", "laps": "50", "status": "Finished",
           "Driver": {"driverId": driver, "givenName": "Made", "familyName": "Up"},
           "Constructor": {"constructorId": team, "name": "Made-up Team"}}
    if number is not None:
        out["number"] = str(number)
    out.update(overrides)
    return {k: v for k, v in out.items() if v is not None}


def feed_frame(spark, docs: list[tuple]):
    """docs: (doc_id, feed_id, entity, season, page, http_status, body)."""
    rows = [(d, f, e, s, p, datetime(2024, 1, 1, 12, 0) if s is None else datetime(s, 12, 1, 12, d % 60), h, b)
            for d, f, e, s, p, h, b in docs]
    return spark.createDataFrame(rows, schemas.FEED_DOCUMENTS)
