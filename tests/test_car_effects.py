"""Drivers' and cars' effects against a plain solver."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from paddock.plans import car_effects
from paddock.plans.car_effects import car_adjusted_positions
from paddock.sources.tables import RacingTables


def test_effects_match_a_plain_solver(spark):
    """Made-up results with a team that enters a third of all cars, a lone driver, repeated and unplaced rows."""
    rng = random.Random(1)
    rows = [(race, f"d{rng.randint(0, 30)}", "works" if rng.random() < 0.3 else f"t{rng.randint(0, 8)}", rng.randint(1, 20))
            for race in range(60) for _ in range(20)]
    rows += [(3, "alone", "own", 2), rows[0], rows[0], (4, "d1", "t1", None), (999, "d1", "t1", 1)]
    placed = [(d, (c, 2000 + race // 10), p) for race, d, c, p in rows if p is not None and race < 60]
    names = [*dict.fromkeys([*(d for d, _, _ in placed), *(c for _, c, _ in placed)])]
    at = {name: i for i, name in enumerate(names)}
    mean = np.mean([p for *_, p in placed])
    equations, right = np.eye(len(names)) * 10, np.zeros(len(names))
    for d, c, p in placed:
        for i in (at[d], at[c]):
            right[i] += p - mean
            for j in (at[d], at[c]):
                equations[i, j] += 1
    effects = np.linalg.solve(equations, right)

    tables = RacingTables(
        results=spark.createDataFrame(rows, "race_id long, driver_id string, constructor_id string, position int"),
        races=spark.createDataFrame([(r, 2000 + r // 10) for r in range(60)], "race_id long, year int"), drivers=None, teams=None)
    drivers, cars = car_adjusted_positions(tables)
    entries, places = Counter(d for d, _, _ in placed), defaultdict(int)
    for d, _, p in placed:
        places[d] += p
    got = {r.driver_id: r for r in drivers.collect()}
    assert got.keys() == entries.keys()
    for d, row in got.items():
        assert (row.entries, row.avg_position) == (entries[d], pytest.approx(places[d] / entries[d]))
        assert row.adjusted_position == pytest.approx(mean + effects[at[d]], rel=0.001)
    for row in cars.collect():
        assert row.adjusted_position == pytest.approx(mean + effects[at[row.constructor_id, row.year]], rel=0.001)
    none = RacingTables(results=tables.results.limit(0), races=tables.races, drivers=None, teams=None)
    assert [df.count() for df in car_adjusted_positions(none)] == [0, 0]


def test_rounds_do_not_shuffle_the_cells_again(spark, monkeypatch):
    """Made-up results: with broadcasts off, the cars' effects of a round shuffle their sums and the drivers alone."""
    rows = [(race, f"d{i}", f"t{i % 7}", i % 20 + 1) for race in range(20) for i in range(race, race + 20)]
    tables = RacingTables(
        results=spark.createDataFrame(rows, "race_id long, driver_id string, constructor_id string, position int"),
        races=spark.createDataFrame([(r, 2000 + r // 10) for r in range(20)], "race_id long, year int"), drivers=None, teams=None)
    plans, effects = [], car_effects._car_effects

    def watched(cells, *args, **kwargs):
        found = effects(cells, *args, **kwargs)
        plans.append(found._jdf.queryExecution().executedPlan().toString())
        return found

    monkeypatch.setattr(car_effects, "_car_effects", watched)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        car_adjusted_positions(tables)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # the first plan finds cars without drivers' effects; an exchange within the cache ran before
    for plan in plans[1:]:
        assert len(re.findall(r"Exchange hashpartitioning\(.*ENSURE_REQUIREMENTS", plan)) == 2
