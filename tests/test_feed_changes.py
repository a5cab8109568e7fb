"""Elements that are not objects, drivers' history, corrected results and championships from the feed.

All documents are made up for the tests, some deliberately broken.
"""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from paddock.plans import changes, championships, ingest
from tests.conftest import duck_rows, rows_of
from tests.feed_docs import constructors_doc, drivers_doc, feed_frame, race, races_doc, result


def test_a_bad_element_costs_only_itself(spark):
    results = ["text", result(1, "ada", "north"), None, 7, result(2, "bo", "south")]
    docs = feed_frame(spark, [
        (1, 1, "results", 2020, 1, 200, races_doc(2020, [race(2020, 1, results=results), None, race(2020, 2), "x",
                                                         race(2020, 3, results=[result(1, "bo", "south"), None])])),
        (2, 1, "races", 2020, 1, 200, races_doc(2020, [None, race(2020, 1)])),
        (3, 1, "drivers", 2020, 1, 200, drivers_doc(2020, [None, {"driverId": "ada"}, "x"])),
        (4, 1, "drivers", 2020, 1, 200, drivers_doc(2020, [None, {"driverId": "bo"}])),
        (5, 1, "constructors", 2020, 1, 200, constructors_doc(2020, [{"constructorId": "north"}, None]))])
    assert sorted(r.result_id for r in ingest.ingest_results(docs).collect()) == ["2020_1_1", "2020_1_2", "2020_3_1"]
    assert [r.race_id for r in ingest.ingest_races(docs).collect()] == [202001]
    assert sorted(r.driver_id for r in ingest.ingest_drivers(docs).collect()) == ["ada", "bo"]
    assert [r.constructor_id for r in ingest.ingest_constructors(docs).collect()] == ["north"]


def test_driver_history(spark):
    def doc(doc_id, season, *drivers):
        return doc_id, doc_id % 3, "drivers", season, 1, 200, drivers_doc(season, list(drivers))

    ada = {"driverId": "ada", "givenName": "Ada", "familyName": "Alder", "permanentNumber": "7"}
    docs = [doc(1, 2011, ada), doc(2, 2012, ada, ada | {"code": "ADA"}), doc(3, 2012, ada | {"code": "LAT"}),
            doc(4, 2014, ada), doc(5, 2015, ada | {"permanentNumber": "8"}, {"driverId": None}, {"code": "X"}),
            doc(6, 2016, ada), doc(7, 2030, {"driverId": "bo"})]
    expected = [("ada", 2011, 2014, 3, 7, None, "Ada", "Alder", None, False), ("ada", 2015, 2015, 1, 8, None, "Ada", "Alder", None, False),
                ("ada", 2016, 2016, 1, 7, None, "Ada", "Alder", None, True), ("bo", 2030, 2030, 1, None, None, None, None, None, True)]
    for order in (docs, docs[::-1]):
        assert sorted(map(tuple, changes.driver_history(feed_frame(spark, order)).collect())) == expected


def test_result_corrections(spark):
    """Changed and absent fields, letter case, a value changed back, a repeated and a lone result."""
    def doc(doc_id, *results, feed=1):
        return doc_id, feed, "results", 2030, 1, 200, races_doc(2030, [race(2030, 1, results=list(results))])

    docs = [doc(1, result(1, "ada", "north", 25), result(2, "bo", "south"), result(3, "cy", "south"), result(9, "ada", "x")),
            doc(2, result(2, "ada", "north", 18), result(3, "cy", "south", 99)),
            doc(3, result(1, "ada", "east", 25, number=None), result(2, "bo", "south", status="finished"), result(3, "cy", "south")),
            doc(4, result(1, "dee", "north")), doc(5, result(2, "dee", "north"), feed=2)]
    got = sorted(tuple(r)[3:] for r in changes.result_corrections(feed_frame(spark, docs)).collect())
    assert got == [("ada", "constructorId", "north", "east", 1, 3), ("ada", "number", "7", None, 1, 3),
                   ("bo", "status", "Finished", "finished", 1, 3)]


@pytest.mark.parametrize("build, sql", [(changes.driver_history, changes.DRIVER_HISTORY_SQL),
                                        (changes.result_corrections, changes.RESULT_CORRECTIONS_SQL)])
def test_changes_agree_with_sql(spark, sf0001, build, sql):
    from paddock.sources.tables import load_feed

    columns, expected = duck_rows(sql, sf0001)
    got = build(load_feed(spark, sf0001))
    assert got.columns == columns
    assert rows_of(got) == expected


def test_rescored_titles_agree_with_sql(spark, sf0001):
    from paddock.sources.tables import load_feed

    sql = f"WITH results AS ({ingest.INGEST_RESULTS_SQL}) {championships.RESCORED_TITLES_SQL.replace('WITH', ',', 1)}"
    columns, expected = duck_rows(sql, sf0001)
    got = championships.rescored_titles(ingest.ingest_results(load_feed(spark, sf0001)))
    assert got.columns == columns
    assert rows_of(got) == expected


def _all_ways(points: np.ndarray, remaining: int) -> list[float]:
    won = [0] * points.shape[1]
    for way in itertools.product(range(len(points)), repeat=remaining):
        totals = [sum(column) + sum(column[w] for w in way) for column in points.T]
        won[totals.index(max(totals))] += 1
    return [w / len(points) ** remaining for w in won]


def test_title_chances_match_all_ways():
    rng = np.random.default_rng(3)
    for _ in range(20):
        played, remaining = int(rng.integers(1, 5)), int(rng.integers(1, 5))
        points = rng.choice([0, 0, 1, 4, 6, 10, 12.5], (played, 4))
        expected = _all_ways(points, remaining)
        assert championships.title_chances(points, remaining).tolist() == pytest.approx(expected)
        assert np.abs(championships.title_chances(points, remaining, seed=(1, 2)) - expected).max() < 0.03
    points = rng.choice([0, 1, 4, 6, 10], (7, 5))  # 7 ** 5 ways are more than the draws
    assert np.abs(championships.title_chances(points, 5) - _all_ways(points, 5)).max() < 0.03


def test_midseason_title_odds(spark):
    """A late starter wins; another championship has a single round and is left out."""
    rows = [(1, 202000 + r, d, float(p)) for r, ps in enumerate([(10, 6), (6, 10), (10, 0), (0, 6)], 1)
            for d, p in zip(("ada", "bo"), ps)] + [(1, 202003, "cy", 99.0), (2, 202001, "ada", 5.0)]
    results = spark.createDataFrame(rows, "feed_id long, race_id int, driver_id string, points double")
    got = sorted(map(tuple, championships.midseason_title_odds(results).collect()))
    # after 16 points each, only two repeats of the second round leave bo ahead
    assert got == [(1, 2020, "ada", 16.0, 0.75, False), (1, 2020, "bo", 16.0, 0.25, False)]
