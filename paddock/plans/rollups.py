"""Dashboard views computed by id first, display names last.

The views in ``dashboard`` read the wide master table, which joins every
result row to the driver and team rosters.  The same views are computed
here from the raw tables: results of calendar races are aggregated by
driver and team *id* (so the rosters meet one row per id, not one per
result), the ids are then labelled with display names, and the partial
aggregates are combined per name -- namesakes and unknown ids merge exactly
as in the master table.  Results are identical; only the join volume
differs, which matters when a roster is too large to broadcast.

Use these when a view is wanted on its own; ``publish_views`` builds the
master table once and computes every view from the stored copy instead.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.functions.columns import (
    FINISHED_TEXTS, UNKNOWN_DRIVER, UNKNOWN_TEAM, count_if, driver_label, is_finished, percent, points_or_zero,
    round_half_even, team_label,
)
from paddock.operators.shapes import binned_counts, top_k_per_group
from paddock.plans import dashboard
from paddock.plans.dashboard import rank_season_points
from paddock.session import materialize
from paddock.sources.tables import RacingTables

# How partial aggregates combine: counts and sums add, maxima take the max.
ADD: Callable[[str], Column] = F.sum
MAX: Callable[[str], Column] = F.max

_IDS = {"driver": "driver_id", "team": "constructor_id"}


def calendar_rows(t: RacingTables) -> DataFrame:
    """Results of calendar races with year, round and race name; points as the dashboard counts them."""
    races = t.races.select(*t.race_key, "year", "round", F.col("name").alias("race_name"))
    return t.results.join(races, list(t.race_key), "inner").withColumn("points", points_or_zero())


def by_label(t: RacingTables, keys: list[str], aggs: dict[str, tuple[Column, Callable[[str], Column]]]) -> DataFrame:
    """Aggregate calendar results per ``keys``, where 'driver' and 'team' mean display names.

    ``aggs`` maps each output to (partial aggregate over result rows, how
    partials combine).  Grouping happens per id first; labels are attached
    to the much smaller id-level rows.
    """
    id_keys = [_IDS.get(k, k) for k in keys]
    partial = calendar_rows(t).groupBy(*id_keys).agg(*[expr.alias(name) for name, (expr, _) in aggs.items()])
    if "driver" in keys:
        names = t.drivers.select("driver_id", driver_label().alias("driver"))
        partial = partial.join(names, "driver_id", "left").withColumn(
            "driver", F.coalesce("driver", F.lit(UNKNOWN_DRIVER)))
    if "team" in keys:
        names = t.teams.select("constructor_id", team_label("name").alias("team"))
        partial = partial.join(names, "constructor_id", "left").withColumn(
            "team", F.coalesce("team", F.lit(UNKNOWN_TEAM)))
    return partial.groupBy(*keys).agg(*[combine(name).alias(name) for name, (_, combine) in aggs.items()])


def _career(t: RacingTables) -> DataFrame:
    return by_label(t, ["driver"], {
        "entries": (F.count(F.lit(1)), ADD),
        "total_points": (F.sum("points"), ADD),
        "wins": (count_if(F.col("position_order") == 1), ADD),
        "podiums": (count_if(F.col("position_order") <= 3), ADD),
    })


def driver_career(t: RacingTables) -> DataFrame:
    """Career entries, points, wins and podiums per driver display name."""
    return _career(t).select("driver", "entries", "total_points", "wins", "podiums")


def driver_headline_metrics(t: RacingTables) -> DataFrame:
    """Career figures with points rounded to one decimal for display."""
    return driver_career(t).withColumn("total_points", round_half_even("total_points", 1))


def active_drivers(t: RacingTables) -> DataFrame:
    """Drivers by their most recent season, newest first."""
    return (by_label(t, ["driver"], {"last_year": (F.max("year"), MAX)})
            .orderBy(F.desc("last_year"), "driver"))


def driver_yearly(t: RacingTables) -> DataFrame:
    """Points, mean finish and entries per driver display name and season."""
    agg = by_label(t, ["driver", "year"], {
        "points": (F.sum("points"), ADD),
        "_finish_sum": (F.sum("position_order"), ADD),
        "_finish_n": (F.count("position_order"), ADD),
        "entries": (F.count(F.lit(1)), ADD),
    })
    return agg.select("driver", "year", "points",
                      F.try_divide(F.col("_finish_sum").cast("double"), F.col("_finish_n").cast("double"))
                      .alias("avg_finish"), "entries")


def _team_figures(t: RacingTables, finished: Sequence[str] = FINISHED_TEXTS) -> DataFrame:
    return by_label(t, ["team"], {
        "entries": (F.count(F.lit(1)), ADD),
        "total_points": (F.sum("points"), ADD),
        "wins": (count_if(F.col("position_order") == 1), ADD),
        "dnf_count": (count_if(~is_finished(texts=finished)), ADD),
    })


def team_summary(t: RacingTables) -> DataFrame:
    """Entries, points and wins per team display name."""
    return _team_figures(t).select("team", "entries", "total_points", "wins")


def team_dnf_rate(t: RacingTables, finished: Sequence[str] = FINISHED_TEXTS) -> DataFrame:
    """DNFs by the dashboard's status rule per team display name, as a count and a percentage.

    An entry whose status contains one of the ``finished`` texts, in any case, is no DNF.
    """
    return _team_figures(t, finished).select("team", "dnf_count", percent("dnf_count", "entries").alias("dnf_rate"))


def team_headline_metrics(t: RacingTables) -> DataFrame:
    """Team figures rounded for display: points to 0 decimals, DNF rate to 1."""
    return _team_figures(t).select(
        "team", "entries", round_half_even("total_points", 0).alias("total_points"), "wins",
        round_half_even(percent("dnf_count", "entries"), 1).alias("dnf_rate"))


def driver_contribution(t: RacingTables) -> DataFrame:
    """A team's points split by season and driver, by display names."""
    return by_label(t, ["team", "year", "driver"], {"points": (F.sum("points"), ADD)}).select(
        "team", "year", "driver", "points")


def places_gained_summary(t: RacingTables) -> DataFrame:
    """Mean places gained from start to finish per driver display name."""
    both = F.col("grid").isNotNull() & F.col("position_order").isNotNull()
    agg = by_label(t, ["driver"], {
        "entries": (count_if(both), ADD),
        "total_gained": (F.sum(F.col("grid") - F.col("position_order")), ADD),
    })
    return agg.where(F.col("entries") > 0).select(
        "driver", "entries", F.col("total_gained").cast("long").alias("total_gained"),
        (F.col("total_gained") / F.col("entries")).alias("avg_gained"))


def best_circuits(t: RacingTables, k: int = 10) -> DataFrame:
    """Each driver name's ``k`` race names with the most points, with the mean finish there."""
    agg = by_label(t, ["driver", "race_name"], {
        "points": (F.sum("points"), ADD),
        "_finish_sum": (F.sum("position_order"), ADD),
        "_finish_n": (F.count("position_order"), ADD),
    })
    per_race = agg.select("driver", "race_name", "points",
                          F.try_divide(F.col("_finish_sum").cast("double"), F.col("_finish_n").cast("double"))
                          .alias("avg_finish"))
    return top_k_per_group(per_race, ["driver"], [F.desc("points"), F.asc("race_name")], k)


def team_list(t: RacingTables) -> DataFrame:
    """Distinct team display names, ascending."""
    return by_label(t, ["team"], {"_n": (F.count(F.lit(1)), ADD)}).select("team").orderBy("team")


def finish_distribution(t: RacingTables, max_bins: int = 20) -> DataFrame:
    """Histogram of finishing places per driver name, counted per id and place first."""
    counts = by_label(t, ["driver", "position_order"], {"_n": (F.count(F.lit(1)), ADD)})
    return binned_counts(counts, ["driver"], "position_order", max_bins, weight="_n")


def teammate_points_share(t: RacingTables) -> DataFrame:
    """Each driver name's share of their team's season points."""
    return dashboard.points_share(driver_contribution(t))


def _season_points(t: RacingTables) -> DataFrame:
    return by_label(t, ["year", "driver"], {
        "points": (F.sum("points"), ADD),
        "wins": (count_if(F.col("position_order") == 1), ADD),
    })


def season_champions(t: RacingTables) -> DataFrame:
    """The champion of every season by the dashboard's standings."""
    return dashboard.champions_of(_season_points(t))


def title_margin(t: RacingTables) -> DataFrame:
    """The champion's points margin over the runner-up in every season."""
    return dashboard.margins_of(_season_points(t))


def team_champions(t: RacingTables) -> DataFrame:
    """The best-scoring team display name of every season by the dashboard's rules.

    Unknown teams count (as 'Unknown Team'), teams sharing a name merge and
    NULL points count as 0 -- unlike ``constructor_champions``, which keeps
    known team ids only.  Ties go to the name first in code-point order.
    """
    points = by_label(t, ["year", "team"], {"points": (F.sum("points"), ADD)})
    best = top_k_per_group(points, ["year"], [F.desc("points"), F.asc("team")], 1)
    return best.select("year", "team", "points").orderBy("year")


TEAM_CHAMPIONS_SQL = dashboard._WITH_MASTER + """
SELECT year, team, points FROM (
  SELECT year, team, sum(points) AS points,
         row_number() OVER (PARTITION BY year ORDER BY sum(points) DESC, team) AS rn
  FROM master_table GROUP BY year, team) s
WHERE rn = 1
ORDER BY year
"""


def season_list(t: RacingTables) -> DataFrame:
    """Seasons that have results, newest first (no names needed, so no roster is read)."""
    return dashboard.season_list(calendar_rows(t))


def grid_finish_correlation(t: RacingTables) -> DataFrame:
    """Correlation of starting and finishing place per season, from calendar results alone."""
    return dashboard.grid_finish_correlation(calendar_rows(t))


def finish_from_grid_model(t: RacingTables) -> DataFrame:
    """Least-squares finish-from-grid line per season, from calendar results alone."""
    return dashboard.finish_from_grid_model(calendar_rows(t))


def round_points(t: RacingTables, who: str = "driver") -> DataFrame:
    """Points per (year, display name, round) with results, aggregated by id first.

    Stored, since grids take their members, rounds and points from it.
    """
    return materialize(by_label(t, ["year", who, "round"], {"_p": (F.sum("points"), ADD)}))


def title_trajectory(t: RacingTables, k: int = 5) -> DataFrame:
    """Running points in every round of each season for its final top ``k`` drivers."""
    return dashboard.trajectory(round_points(t), k)


def team_title_trajectory(t: RacingTables, k: int = 5) -> DataFrame:
    """Running points in every round of each season for its final top ``k`` teams."""
    return dashboard.trajectory(round_points(t, "team"), k, "team")


def round_by_round_standings(t: RacingTables) -> DataFrame:
    """Dense cumulative standings after every round of every season."""
    return dashboard.standings_by_round(round_points(t))


def title_decider_round(t: RacingTables) -> DataFrame:
    """The round from which each season's champion led alone to the end."""
    return dashboard.decider_round(round_points(t))


def season_points_matrix(t: RacingTables) -> DataFrame:
    """Every season's round-by-driver points matrix in long form."""
    return dashboard.points_matrix(round_points(t))


def season_standings(t: RacingTables) -> DataFrame:
    """Championship table of every season with a 1-based place per driver name."""
    return rank_season_points(_season_points(t))
