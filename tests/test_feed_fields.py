"""Fields of landed documents, races missing after a load, and drivers under several ids.  All documents are made up."""

from __future__ import annotations

import random
from datetime import date

from paddock.plans import jobs, people
from tests.conftest import rows_of
from tests.feed_docs import drivers_doc, feed_frame, race, races_doc, result


def test_load_gaps(spark, tmp_path):
    """A cancelled race, one whose results failed to load, one that the calendar lacks, and a failure mended later."""
    docs = feed_frame(spark, [
        (1, 1, "races", 2020, 1, 200, races_doc(2020, [race(2020, 1), race(2020, 2)])),
        (2, 1, "results", 2020, 1, 200, races_doc(2020, [race(2020, 1, results=[result(1, "ada", "red")])])),
        (3, 1, "races", 2021, 1, 502, "<html>"), (4, 1, "results", 2021, 1, 200, races_doc(2021, [race(2021, 1, results=[result(1, "ada", "red")])])),
        (5, 2, "races", 2020, 1, 200, races_doc(2020, [race(2020, 1)])), (6, 2, "results", 2020, 1, 429, None),
        (7, 2, "results", 2020, 2, 502, ""), (8, 2, "drivers", 2020, 1, 502, None), (9, 2, "drivers", 2020, 1, 200, drivers_doc(2020, []))])
    got = jobs.find_load_gaps(docs, str(tmp_path))
    assert rows_of(got) == [(1, 202002, 2020, "results", 0), (1, 202101, 2021, "races", 1), (2, 202001, 2020, "results", 2)]
    assert rows_of(spark.read.parquet(f"{tmp_path}/requests.parquet")) == [
        (1, "races", 2021, 1), (2, "results", 2020, 1), (2, "results", 2020, 2)]


def _slips(a: str, b: str) -> int:
    row = [*range(len(b) + 1)]
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_people_match_all_pairs(spark):
    """Made-up drivers with chains of slips, accents, namesakes and missing parts."""
    rng = random.Random(7)
    rows = []
    for i in range(70):
        name = [rng.choice("abé ") for _ in range(rng.randint(1, 5))]
        rows.append((f"d{i:02d}", "".join(name) + rng.choice(["", " ", "́"]), rng.choice(["Li", "LI", "l i"]), date(1990, 1, rng.randint(1, 4))))
    rows += [("x1", None, "Li", date(1990, 1, 1)), ("x2", "a", "Li", None), ("x3", "Solo", "Driver", date(1970, 5, 5))]
    texts = {}
    for driver_id, forename, surname, born in rows:
        if None not in (forename, surname, born):
            texts[driver_id] = (forename + surname).lower().replace(" ", "").replace("é", "e").replace("́", "") + str(born)
    group = {d: d for d in texts}
    for _ in texts:  # the least id spreads along links
        for a in texts:
            group[a] = min(group[b] for b in texts if _slips(texts[a], texts[b]) <= 1)
    sizes = {g: sum(v == g for v in group.values()) for g in group.values()}
    expected = sorted((d, g, sizes[g]) for d, g in group.items() if sizes[g] > 1)
    roster = spark.createDataFrame(rows, "driver_id string, forename string, surname string, dateOfBirth date").repartition(3)
    assert sorted(map(tuple, people.same_person_drivers(roster).collect())) == expected


def test_people_meet_without_a_broadcast(spark):
    """What is left of the texts is many times the roster, however small Spark takes it for."""
    plan = people.alike_texts(spark.range(9).selectExpr("cast(id as string) as text"))._jdf.queryExecution().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
