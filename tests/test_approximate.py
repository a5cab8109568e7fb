"""Approximate analytics against exact answers, and results that must not depend on
how the input is partitioned."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from paddock.plans import dashboard, marts, records
from paddock.sources.tables import RacingTables, load_tables
from tests.conftest import rows_of


def test_distinct_driver_estimate_within_five_percent(spark, sf001):
    t = load_tables(spark, sf001)
    got = {r.year: (r.entries, r.drivers) for r in records.approx_distinct_drivers_per_season(t).collect()}
    exact = {r.year: (r.entries, r.drivers) for r in t.results.join(t.races.select("race_id", "year"), "race_id")
             .groupBy("year").agg(F.count(F.lit(1)).alias("entries"),
                                  F.countDistinct("driver_id").alias("drivers")).collect()}
    assert set(got) == set(exact)
    for year, (entries, drivers) in exact.items():
        assert got[year][0] == entries
        assert abs(got[year][1] - drivers) <= 0.05 * drivers


def _quantile(sorted_values, q):
    q = min(max(q, 0.0), 1.0)
    need = q * len(sorted_values)
    for i, v in enumerate(sorted_values, start=1):
        if i >= need:
            return v
    return sorted_values[-1]


def test_finish_quantiles_within_rank_tolerance(spark, sf001):
    t = load_tables(spark, sf001)
    got = {r.driver_id: r for r in records.approx_finish_quantiles(t).collect()}
    positions = {}
    for r in t.results.where("position IS NOT NULL").select("driver_id", "position").collect():
        positions.setdefault(r.driver_id, []).append(r.position)
    assert set(got) == set(positions)
    for driver, values in positions.items():
        values.sort()
        row = got[driver]
        assert row.entries == len(values)
        for q, est in ((0.5, row.p50), (0.9, row.p90)):
            lo, hi = _quantile(values, q - 0.01), _quantile(values, q + 0.01)
            assert est in values and lo <= est <= hi, (driver, q, est, lo, hi)
    assert not math.isnan(len(got))


def test_results_do_not_depend_on_partitioning(spark, sf001):
    t = load_tables(spark, sf001)
    shuffled = RacingTables(results=t.results.repartition(13, "result_id"), races=t.races.repartition(3),
                            drivers=t.drivers.repartition(5), teams=t.teams.coalesce(1))
    for build in (marts.driver_points_progression, records.longest_scoring_streak, records.driver_season_summary):
        assert rows_of(build(t)) == rows_of(build(shuffled))
    assert rows_of(dashboard.round_by_round_standings(dashboard.master_table(t))) == rows_of(
        dashboard.round_by_round_standings(dashboard.master_table(shuffled)))


def test_matrix_running_sum_equals_dense_trajectory(spark, sf001):
    master = dashboard.master_table(load_tables(spark, sf001))
    year = master.agg(F.max("year")).first()[0]
    wide = dashboard.season_points_matrix_wide(master, year)
    from paddock.operators.shapes import unpivot_long

    long = unpivot_long(wide, ["round"], "driver", "points")
    from pyspark.sql import Window

    w = Window.partitionBy("driver").orderBy("round").rowsBetween(Window.unboundedPreceding, 0)
    running = long.select(F.lit(year).alias("year"), "round", "driver", F.sum("points").over(w).alias("total"))
    dense = dashboard.round_by_round_standings(master).where(F.col("year") == year).select(
        "year", "round", "driver", F.col("total_points").alias("total"))
    assert rows_of(running) == rows_of(dense)
