"""Batch jobs: written datasets equal their analytics, reruns are stable, CSV round trips."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.plans import dashboard, jobs, marts
from paddock.sources import schemas
from paddock.sources.files import read_csv
from paddock.sources.tables import RacingTables
from tests.conftest import rows_of
from tests.fixture_tables import fixture_tables


def test_refresh_marts_writes_each_mart(spark, tmp_path):
    t = fixture_tables(spark)
    out = str(tmp_path / "marts")
    report = {r.mart: r.rows for r in jobs.refresh_marts(t, out).collect()}
    assert list(report) == list(marts.MARTS)
    for name, build in marts.MARTS.items():
        stored = spark.read.parquet(f"{out}/{name}.parquet")
        assert rows_of(stored) == rows_of(build(t))
        assert report[name] == stored.count()
    again = {r.mart: r.rows for r in jobs.refresh_marts(t, out).collect()}
    assert again == report


def test_publish_views_reads_the_stored_master(spark, tmp_path):
    t = fixture_tables(spark)
    out = str(tmp_path / "views")
    report = {r.dataset: r.rows for r in jobs.publish_views(t, out).collect()}
    assert report["master_table"] == 10
    assert set(report) == {"master_table", *dashboard.VIEWS}
    master = dashboard.master_table(t)
    for name, view in dashboard.VIEWS.items():
        assert rows_of(spark.read.parquet(f"{out}/{name}")) == rows_of(view(master)), name
    years = {p.name for p in (tmp_path / "views" / "master_table").iterdir() if p.name.startswith("year=")}
    assert years == {"year=2020", "year=2021"}


def test_master_table_by_block_has_the_same_rows(spark):
    """Made-up rows with missing and unknown ids, repeated results and a driver listed twice."""
    t = fixture_tables(spark)
    driver, team = F.col("driver_id"), F.col("constructor_id")
    results = reduce(DataFrame.unionByName, [
        t.results, t.results.limit(2), t.results.withColumn("driver_id", F.lit(None).cast("string")),
        t.results.withColumn("constructor_id", F.lit(None).cast("string")),
        t.results.withColumn("race_id", F.lit(None).cast("long")),
        t.results.withColumns({"driver_id": F.concat(driver, F.lit("?")), "constructor_id": F.concat(team, F.lit("?"))})])
    for rows in (results.cache(), results.limit(0)):
        tables = RacingTables(results=rows, races=t.races, drivers=t.drivers.union(t.drivers.limit(1)), teams=t.teams)
        blocks = dashboard.master_table_by_block(tables)
        assert blocks.schema == dashboard.master_table(tables).schema
        assert rows_of(blocks) == rows_of(dashboard.master_table(tables))


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    # made-up names with a comma, quotes, a line break, edge blanks, an empty string and 'NA'
    drivers = spark.createDataFrame([
        ("a", 1, "AAA", None, "Zoë", "O'Neil, Jr.", None, "NA"),
        ("b", None, "", "http://x", ' "Quoted" ', "Line\nBreak", None, " lead"),
        ("c", None, None, None, None, None, None, None),
    ], schemas.DRIVERS)
    t = fixture_tables(spark)
    t = RacingTables(results=t.results, races=t.races, drivers=drivers, teams=t.teams)
    report = {r.table: (r.rows, r.mismatched) for r in jobs.export_raw_tables_csv(t, str(tmp_path)).collect()}
    assert report == {"race_results": (11, 0), "race_calendar": (5, 0), "driver_roster": (3, 0), "team_roster": (2, 0)}
    back = {r.driver_id: r for r in read_csv(spark, str(tmp_path / "driver_roster"), schemas.DRIVERS).collect()}
    assert back["b"].code == "" and back["c"].code is None
    assert back["a"].nationality == "NA" and back["b"].forename == ' "Quoted" '


def test_csv_rows_are_compared_by_a_short_digest(spark):
    rows = spark.createDataFrame([("a", None), ("a", ""), (None, "a"), ("", "a"), ("a", None)], "x string, y string")
    digests = [bytes(r.digest) for r in jobs._row_digests(rows).collect()]
    assert {len(d) for d in digests} == {16}
    assert len(set(digests)) == 4 and digests[0] == digests[4]
