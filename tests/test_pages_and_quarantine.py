"""Dashboard pages from one stored master table, and results set aside with their reasons."""

from __future__ import annotations

import pytest

from paddock import commands
from paddock.plans import dashboard, jobs, quality
from paddock.sources.tables import RacingTables, load_tables
from tests.conftest import duck_rows, rows_of
from tests.fixture_tables import fixture_tables


def test_pages_show_what_the_views_have(spark):
    master = dashboard.master_table(fixture_tables(spark)).cache()
    rows = dashboard.dashboard_pages(master, "Bo Birch", "Blue Team", 2020).collect()
    pages = {(r["view"], r["item"], r["metric"]): r["value"] for r in rows}
    assert len(pages) == len(rows)
    assert pages["driver_headline_metrics", "", "total_points"] == 55.5
    assert pages["driver_yearly", "2021", "points"] == 25.0
    assert pages["grid_vs_finish", "2021 | Gamma GP", "places_gained"] == 2.0
    assert pages["finish_distribution", "1", "entries"] == 2.0
    assert pages["best_circuits", "Gamma GP", "avg_finish"] == 1.0
    assert pages["driver_contribution", "2020 | Cy Cédar", "points"] == 0.0
    assert pages["season_standings", "Ada Alder", "rank"] == 1.0
    assert pages["title_trajectory", "2 | Bo Birch", "total_points"] == 30.5
    assert pages["team_headline_metrics", "", "dnf_rate"] == 80.0
    lenient = dashboard.dashboard_pages(master, "nobody", "Blue Team", 1900, finished=["finished", "lap"]).collect()
    assert {r["view"] for r in lenient} == {"team_headline_metrics", "driver_contribution"}
    assert [r["value"] for r in lenient if r["metric"] == "dnf_rate"] == [40.0]
    assert dashboard.dashboard_pages(master.limit(0)).count() == 0


def test_pages_find_the_stored_master_table_again(spark, sf0001, tmp_path, monkeypatch):
    first = commands.dashboard_pages(spark, sf0001, str(tmp_path))
    monkeypatch.setattr(jobs, "store_master", None)  # a second write would fail
    chosen = {"driver": dashboard.active_drivers, "team": dashboard.team_list, "year": dashboard.season_list}
    master = dashboard.master_table(load_tables(spark, sf0001))
    again = commands.dashboard_pages(spark, sf0001, str(tmp_path), **{k: f(master).first()[0] for k, f in chosen.items()})
    assert rows_of(again) == rows_of(first)


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_quarantine(spark, tables, request, tmp_path):
    folder = request.getfixturevalue(tables)
    t = load_tables(spark, folder)
    judged = jobs.quarantine_results(t, str(tmp_path))
    columns, expected = duck_rows(quality.QUARANTINE_RESULTS_SQL, folder)
    assert judged.columns == columns
    got = rows_of(judged)
    assert got == expected
    assert sum(r[-2] for r in got) == t.results.count()
    clean = spark.read.parquet(f"{tmp_path}/results.parquet")
    assert clean.count() + spark.read.parquet(f"{tmp_path}/quarantine.parquet").count() == len(got)
    again = jobs.quarantine_results(RacingTables(clean, t.races, t.drivers, t.teams), str(tmp_path / "again"))
    assert again.where("copies <> 1 or size(reasons) > 0").isEmpty() and again.count() == clean.count()
