"""The command line lists the analytics and runs one over a folder."""

from __future__ import annotations

from paddock.__main__ import available, main


def test_lists_every_analytic(capsys):
    assert main(["--list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    listed = [line.split()[0] for line in lines]
    assert "driver_standings" in listed and "refresh_marts" in listed and "stream_ingest_results" in listed
    assert set(listed) == set(available())
    assert all(len(line.split()) > 1 for line in lines)  # every analytic says what it does


def test_runs_an_analytic_and_saves_it(spark, sf0001, tmp_path):
    out = str(tmp_path / "wins")
    assert main(["driver_wins", sf0001, "--save", out]) == 0
    saved = spark.read.parquet(out)
    assert saved.columns == ["driver_id", "forename", "surname", "wins"]
    assert saved.count() > 0


def test_selects_a_season_and_a_driver(spark, sf0001, tmp_path):
    whole, chosen = str(tmp_path / "whole"), str(tmp_path / "chosen")
    main(["driver_yearly", sf0001, "--save", whole])
    some = spark.read.parquet(whole).first()
    main(["driver_yearly", sf0001, "--season", str(some.year), "--driver", some.driver, "--save", chosen])
    assert spark.read.parquet(chosen).collect() == [some]
