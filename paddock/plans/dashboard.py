"""The dashboard's data: one wide master table and the views computed from it.

The dashboard's rules differ from the processing job's: results are widened
with a *left* join to the rosters, so unknown drivers and teams stay (as
'Unknown Driver' / 'Unknown Team'); rows are grouped by display name, so
namesakes merge; NULL points count as 0.  Only results of races in the
calendar are kept.

Every view answers for all drivers, teams and seasons at once; the optional
selector argument narrows a view to one of them, which is what a single page
of the dashboard shows.  These functions read a (stored) master table;
``paddock.plans.rollups`` computes the same views from the raw tables by id
first, for when a view is wanted on its own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.columns import (
    FINISHED_TEXTS, count_if, driver_label, is_finished, percent, points_or_zero, round_half_even, team_label,
)
from paddock.operators.blocks import block_sets, each_block, neighbour_blocks
from paddock.operators.ranking import sorted_row_number
from paddock.operators.shapes import binned_counts, pivot_wide, top_k_per_group
from paddock.sources.tables import RacingTables

RESULT_COLUMNS = [
    "result_id", "race_id", "driver_id", "constructor_id", "number", "grid", "position",
    "position_text", "position_order", "points", "laps", "status",
]


def _labels(t: RacingTables) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What the master table takes from the calendar and the two rosters."""
    return (t.races.select(*t.race_key, F.col("name").alias("race_name"), F.col("date").alias("race_date"), "year", "round"),
            t.drivers.select("driver_id", "forename", "surname"),
            t.teams.select("constructor_id", F.col("name").alias("team_name")))


def _master_columns(t: RacingTables, joined: DataFrame) -> DataFrame:
    extra = ["feed_id"] if "feed_id" in t.race_key else []
    return joined.select(
        *extra,
        *[points_or_zero().alias("points") if c == "points" else F.col(c) for c in RESULT_COLUMNS],
        "race_name", "race_date", "year", "round", "forename", "surname",
        driver_label().alias("driver"), team_label("team_name").alias("team"),
    )


def master_table(t: RacingTables) -> DataFrame:
    """Results of calendar races widened with race, driver and team labels.

    Points default to 0; ``driver`` is '<forename> <surname>' or 'Unknown
    Driver'; ``team`` is the roster name or 'Unknown Team'.
    """
    races, drivers, teams = _labels(t)
    return _master_columns(t, (
        t.results.join(races, list(t.race_key), "inner")
        .join(drivers, "driver_id", "left")
        .join(teams, "constructor_id", "left")
    ))


def master_table_by_block(t: RacingTables) -> DataFrame:
    """The rows of ``master_table``, for storing all of them: whole results are shuffled only once.

    They are dealt into blocks of neighbouring races.  Each block is sent its races and the
    labels of the drivers and teams that it holds; these are looked up once for many blocks.
    """
    races, drivers, teams = _labels(t)
    with_block, blocks = neighbour_blocks(t.results, "race_id")
    results = with_block(t.results)
    labelled = (block_sets(results, ["driver_id", "constructor_id"])
                .join(drivers, "driver_id", "left").join(teams, "constructor_id", "left"))
    entrants = each_block(labelled).select(
        F.col("block").alias("_block"), F.col("driver_id").alias("_driver"), F.col("constructor_id").alias("_team"),
        "forename", "surname", "team_name")
    same_entrant = ((F.col("block") == F.col("_block")) & F.col("driver_id").eqNullSafe(F.col("_driver"))
                    & F.col("constructor_id").eqNullSafe(F.col("_team")))
    return _master_columns(t, (
        results.repartitionById(blocks, F.col("block"))
        .join(with_block(races).repartitionById(blocks, F.col("block")), ["block", *t.race_key], "inner")
        .join(entrants.repartitionById(blocks, F.col("_block")), same_entrant, "left")
    ))


MASTER_TABLE_SQL = """
SELECT r.result_id, r.race_id, r.driver_id, r.constructor_id, r.number, r.grid, r.position,
       r.position_text, r.position_order,
       coalesce(CASE WHEN isnan(r.points) THEN NULL ELSE r.points END, 0.0) AS points, r.laps, r.status,
       c.name AS race_name, c.date AS race_date, c.year, c.round, d.forename, d.surname,
       coalesce(d.forename || ' ' || d.surname, 'Unknown Driver') AS driver,
       coalesce(t.name, 'Unknown Team') AS team
FROM race_results r
JOIN race_calendar c ON c.race_id = r.race_id
LEFT JOIN driver_roster d ON d.driver_id = r.driver_id
LEFT JOIN team_roster t ON t.constructor_id = r.constructor_id
"""

_WITH_MASTER = "WITH master_table AS (" + MASTER_TABLE_SQL + ")\n"


def _select(df: DataFrame, column: str, value) -> DataFrame:
    return df if value is None else df.where(F.col(column) == value)


def active_drivers(master: DataFrame) -> DataFrame:
    """Drivers by their most recent season, newest first."""
    return (master.groupBy("driver").agg(F.max("year").alias("last_year"))
            .orderBy(F.desc("last_year"), "driver"))


ACTIVE_DRIVERS_SQL = _WITH_MASTER + """
SELECT driver, max(year) AS last_year FROM master_table GROUP BY driver
ORDER BY last_year DESC, driver
"""


def driver_career(master: DataFrame, driver: str | None = None) -> DataFrame:
    """Career entries, points, wins (place 1) and podiums (place <= 3) per driver name."""
    return _select(master, "driver", driver).groupBy("driver").agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum("points").alias("total_points"),
        count_if(F.col("position_order") == 1).alias("wins"),
        count_if(F.col("position_order") <= 3).alias("podiums"),
    )


DRIVER_CAREER_SQL = _WITH_MASTER + """
SELECT driver, count(*) AS entries, sum(points) AS total_points,
       count(*) FILTER (WHERE position_order = 1) AS wins,
       count(*) FILTER (WHERE position_order <= 3) AS podiums
FROM master_table GROUP BY driver
"""


def driver_headline_metrics(master: DataFrame, driver: str | None = None) -> DataFrame:
    """The career figures as the driver page prints them: points to one decimal."""
    return driver_career(master, driver).withColumn(
        "total_points", round_half_even("total_points", 1))


def driver_yearly(master: DataFrame, driver: str | None = None) -> DataFrame:
    """Points, mean finish and entries per driver name and season."""
    return _select(master, "driver", driver).groupBy("driver", "year").agg(
        F.sum("points").alias("points"),
        F.avg("position_order").alias("avg_finish"),
        F.count(F.lit(1)).alias("entries"),
    )


DRIVER_YEARLY_SQL = _WITH_MASTER + """
SELECT driver, year, sum(points) AS points, avg(position_order) AS avg_finish, count(*) AS entries
FROM master_table GROUP BY driver, year
"""


def grid_vs_finish(master: DataFrame, driver: str | None = None) -> DataFrame:
    """Start against finish for every entry; ``places_gained = grid - position_order``."""
    return _select(master, "driver", driver).select(
        "driver", "year", "race_name", "grid", "position_order",
        (F.col("grid") - F.col("position_order")).alias("places_gained"),
    )


GRID_VS_FINISH_SQL = _WITH_MASTER + """
SELECT driver, year, race_name, grid, position_order, grid - position_order AS places_gained
FROM master_table
"""


def places_gained_summary(master: DataFrame) -> DataFrame:
    """Mean places gained from start to finish per driver name."""
    return (grid_vs_finish(master).where(F.col("places_gained").isNotNull())
            .groupBy("driver").agg(
                F.count(F.lit(1)).alias("entries"),
                F.sum("places_gained").cast("long").alias("total_gained"))
            .withColumn("avg_gained", F.col("total_gained") / F.col("entries")))


PLACES_GAINED_SUMMARY_SQL = _WITH_MASTER + """
SELECT driver, count(*) AS entries, CAST(sum(grid - position_order) AS BIGINT) AS total_gained,
       sum(grid - position_order) / count(*) AS avg_gained
FROM master_table WHERE grid IS NOT NULL AND position_order IS NOT NULL
GROUP BY driver
"""


def finish_distribution(master: DataFrame, driver: str | None = None, max_bins: int = 20) -> DataFrame:
    """Histogram of finishing places per driver name, in at most ``max_bins`` bins."""
    return binned_counts(_select(master, "driver", driver), ["driver"], "position_order", max_bins)


FINISH_DISTRIBUTION_SQL = _WITH_MASTER + """, steps AS (
  SELECT v.m * CAST(10 ** e.e AS BIGINT) AS step FROM range(0, 13) e(e), (VALUES (1), (2), (5)) v(m)),
bounds AS (SELECT driver, min(position_order) AS lo, max(position_order) AS hi
           FROM master_table WHERE position_order IS NOT NULL GROUP BY driver),
chosen AS (SELECT b.driver, min(s.step) AS step FROM bounds b, steps s
           WHERE floor(b.hi / s.step) - floor(b.lo / s.step) + 1 <= 20 GROUP BY b.driver)
SELECT m.driver, CAST(floor(m.position_order / c.step) * c.step AS INTEGER) AS bin_start,
       CAST(floor(m.position_order / c.step) * c.step + c.step AS INTEGER) AS bin_end, count(*) AS entries
FROM master_table m JOIN chosen c ON c.driver = m.driver
WHERE m.position_order IS NOT NULL
GROUP BY 1, 2, 3
"""


def best_circuits(master: DataFrame, driver: str | None = None, k: int = 10) -> DataFrame:
    """Each driver's ``k`` race names with the most points, with the mean finish there.

    Grouped by race *name* as the dashboard does, so a renamed race or two
    events at one circuit stay apart.
    """
    per_race = _select(master, "driver", driver).groupBy("driver", "race_name").agg(
        F.sum("points").alias("points"), F.avg("position_order").alias("avg_finish"))
    return top_k_per_group(per_race, ["driver"], [F.desc("points"), F.asc("race_name")], k)


BEST_CIRCUITS_SQL = _WITH_MASTER + """
SELECT driver, race_name, points, avg_finish FROM (
  SELECT driver, race_name, sum(points) AS points, avg(position_order) AS avg_finish,
         row_number() OVER (PARTITION BY driver ORDER BY sum(points) DESC, race_name) AS rn
  FROM master_table GROUP BY driver, race_name) s
WHERE rn <= 10
"""


def team_list(master: DataFrame) -> DataFrame:
    """Distinct team display names, ascending."""
    return master.select("team").distinct().orderBy("team")


TEAM_LIST_SQL = _WITH_MASTER + "SELECT DISTINCT team FROM master_table ORDER BY team\n"


def team_summary(master: DataFrame, team: str | None = None) -> DataFrame:
    """Entries, points and wins per team display name."""
    return _select(master, "team", team).groupBy("team").agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum("points").alias("total_points"),
        count_if(F.col("position_order") == 1).alias("wins"),
    )


TEAM_SUMMARY_SQL = _WITH_MASTER + """
SELECT team, count(*) AS entries, sum(points) AS total_points,
       count(*) FILTER (WHERE position_order = 1) AS wins
FROM master_table GROUP BY team
"""


def team_dnf_rate(master: DataFrame, team: str | None = None, finished=FINISHED_TEXTS) -> DataFrame:
    """Entries that did not finish by the dashboard's status rule, count and percentage.

    Finished means the status contains one of the ``finished`` texts in any case: by
    default 'finished' or the literal 'x lap', so '+1 Lap' and a NULL status are DNFs.
    """
    return (_select(master, "team", team).groupBy("team").agg(
        count_if(~is_finished(texts=finished)).alias("dnf_count"), F.count(F.lit(1)).alias("_rows"))
        .select("team", "dnf_count", percent("dnf_count", "_rows").alias("dnf_rate")))


_NOT_FINISHED_SQL = ("NOT coalesce(lower(status) LIKE '%finished%' OR lower(status) LIKE '%x lap%', false)")

TEAM_DNF_RATE_SQL = _WITH_MASTER + f"""
SELECT team, count(*) FILTER (WHERE {_NOT_FINISHED_SQL}) AS dnf_count,
       100.0 * count(*) FILTER (WHERE {_NOT_FINISHED_SQL}) / count(*) AS dnf_rate
FROM master_table GROUP BY team
"""


def team_headline_metrics(master: DataFrame, team: str | None = None, finished=FINISHED_TEXTS) -> DataFrame:
    """The team page's figures: points to 0 decimals, DNF rate to 1 decimal."""
    summary = team_summary(master, team)
    dnf = team_dnf_rate(master, team, finished).select("team", "dnf_rate")
    return summary.join(dnf, "team", "inner").select(
        "team", "entries", round_half_even("total_points", 0).alias("total_points"), "wins",
        round_half_even("dnf_rate", 1).alias("dnf_rate"))


def driver_contribution(master: DataFrame, team: str | None = None) -> DataFrame:
    """A team's points split by season and driver name."""
    return _select(master, "team", team).groupBy("team", "year", "driver").agg(
        F.sum("points").alias("points"))


DRIVER_CONTRIBUTION_SQL = _WITH_MASTER + """
SELECT team, year, driver, sum(points) AS points FROM master_table GROUP BY team, year, driver
"""


def teammate_points_share(master: DataFrame) -> DataFrame:
    """Each driver's share of their team's season points (NULL when the team scored 0)."""
    return points_share(driver_contribution(master))


def points_share(contrib: DataFrame) -> DataFrame:
    """Shares of team season points from (team, year, driver, points) rows."""
    team_points = contrib.groupBy("team", "year").agg(F.sum("points").alias("team_points"))
    return contrib.join(team_points, ["team", "year"], "inner").select(
        "team", "year", "driver", "points", "team_points",
        F.when(F.col("team_points") == 0, F.lit(None).cast("double"))
        .otherwise(F.col("points") * 100.0 / F.col("team_points")).alias("share_pct"))


TEAMMATE_POINTS_SHARE_SQL = _WITH_MASTER + """
SELECT team, year, driver, points, team_points,
       CASE WHEN team_points = 0 THEN NULL ELSE points * 100.0 / team_points END AS share_pct
FROM (SELECT team, year, driver, sum(points) AS points,
             sum(sum(points)) OVER (PARTITION BY team, year) AS team_points
      FROM master_table GROUP BY team, year, driver) s
"""


def season_list(master: DataFrame) -> DataFrame:
    """Seasons that have results, newest first."""
    return master.select("year").distinct().orderBy(F.desc("year"))


SEASON_LIST_SQL = _WITH_MASTER + "SELECT DISTINCT year FROM master_table ORDER BY year DESC\n"


def season_standings(master: DataFrame, year: int | None = None) -> DataFrame:
    """Championship table per season: points, wins and a 1-based place.

    Places follow points, then driver name; tied points still get different
    places and wins never break ties.
    """
    return rank_season_points(_season_points(master, year))


def rank_season_points(points: DataFrame) -> DataFrame:
    """Number (year, driver, points, wins) rows within each season: points, then name."""
    ranked = sorted_row_number(points, ["year"], _standings_order(), "rank")
    return ranked.select("year", "rank", "driver", "points", "wins")


# Championship order: points, then driver name; wins never break ties.
def _standings_order():
    return [F.desc("points"), F.asc("driver")]


def _season_points(master: DataFrame, year: int | None = None) -> DataFrame:
    return _select(master, "year", year).groupBy("year", "driver").agg(
        F.sum("points").alias("points"), count_if(F.col("position_order") == 1).alias("wins"))


def season_leaders(master: DataFrame, k: int, year: int | None = None) -> DataFrame:
    """The first ``k`` rows of every season's standings.

    A grouped limit: each task keeps only its ``k`` best rows per season
    before the shuffle, so this stays cheap however large a season is.
    """
    return leaders_of(_season_points(master, year), k)


def leaders_of(points: DataFrame, k: int) -> DataFrame:
    """The first ``k`` of each season from (year, driver, points, wins) rows."""
    top = top_k_per_group(points, ["year"], _standings_order(), k, rank_col="rank")
    return top.select("year", F.col("rank").cast("int").alias("rank"), "driver", "points", "wins")


_STANDINGS_CTE = """, standings AS (
  SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY sum(points) DESC, driver) AS INTEGER) AS rank,
         driver, sum(points) AS points, count(*) FILTER (WHERE position_order = 1) AS wins
  FROM master_table GROUP BY year, driver)
"""

SEASON_STANDINGS_SQL = _WITH_MASTER + _STANDINGS_CTE + """
SELECT year, rank, driver, points, wins FROM standings ORDER BY year, rank
"""


def season_champions(master: DataFrame) -> DataFrame:
    """The rank-1 driver of every season's standings."""
    return champions_of(_season_points(master))


def champions_of(points: DataFrame) -> DataFrame:
    """Season champions from (year, driver, points, wins) rows."""
    return leaders_of(points, 1).select("year", "driver", "points", "wins").orderBy("year")


SEASON_CHAMPIONS_SQL = _WITH_MASTER + _STANDINGS_CTE + """
SELECT year, driver, points, wins FROM standings WHERE rank = 1 ORDER BY year
"""


def title_margin(master: DataFrame) -> DataFrame:
    """Champion's points margin over the runner-up in every season."""
    return margins_of(_season_points(master))


def margins_of(points: DataFrame) -> DataFrame:
    """Title margins from (year, driver, points, wins) rows."""
    top2 = leaders_of(points, 2)
    agg = top2.groupBy("year").agg(
        F.max(F.when(F.col("rank") == 1, F.col("driver"))).alias("champion"),
        F.max(F.when(F.col("rank") == 1, F.col("points"))).alias("champion_points"),
        F.max(F.when(F.col("rank") == 2, F.col("driver"))).alias("runner_up"),
        F.max(F.when(F.col("rank") == 2, F.col("points"))).alias("_second"),
    )
    return agg.select("year", "champion", "champion_points", "runner_up",
                      (F.col("champion_points") - F.col("_second")).alias("margin")).orderBy("year")


TITLE_MARGIN_SQL = _WITH_MASTER + _STANDINGS_CTE + """
SELECT year,
       max(driver) FILTER (WHERE rank = 1) AS champion,
       max(points) FILTER (WHERE rank = 1) AS champion_points,
       max(driver) FILTER (WHERE rank = 2) AS runner_up,
       max(points) FILTER (WHERE rank = 1) - max(points) FILTER (WHERE rank = 2) AS margin
FROM standings WHERE rank <= 2 GROUP BY year ORDER BY year
"""


def _round_points(master: DataFrame, who: str = "driver") -> DataFrame:
    """Points per (year, ``who``, round) with results: the input of every dense grid.

    The grids, their members and their rounds all derive from this one
    aggregate, so the master table is read once per view.
    """
    return master.groupBy("year", who, "round").agg(F.sum("points").alias("_p"))


def _season_rounds(per_round: DataFrame) -> DataFrame:
    """One row per season with the sorted array of its rounds that have results.

    A season has a bounded number of rounds, so this table is tiny: one row
    per season.
    """
    return per_round.groupBy("year").agg(F.array_sort(F.collect_set("round")).alias("rounds"))


def _top_by_points(per_round: DataFrame, k: int, who: str = "driver") -> DataFrame:
    """The ``k`` best (year, ``who``) of each season by points, then name."""
    season = per_round.groupBy("year", who).agg(F.sum("_p").alias("points"))
    return top_k_per_group(season, ["year"], [F.desc("points"), F.asc(who)], k).select("year", who)


def _dense_totals(per_round: DataFrame, members: DataFrame | None = None, who: str = "driver",
                  rounds: DataFrame | None = None) -> DataFrame:
    """Running season points of ``members`` (year, ``who``) at every round of their season.

    Each member is expanded over the season's rounds, points per round are
    joined back (0 where it has none) and summed in round order, so a missed
    round carries the previous total.  Without ``members``, every (year,
    ``who``) with points rows is expanded.  ``rounds`` gives the seasons' rounds where
    ``per_round`` holds only some of their rows.
    """
    if members is None:
        members = per_round.select("year", who).distinct()
    grid = members.join(_season_rounds(per_round) if rounds is None else rounds, "year", "inner").select(
        "year", who, F.explode("rounds").alias("round"))
    w = Window.partitionBy("year", who).orderBy("round").rowsBetween(Window.unboundedPreceding, 0)
    return (grid.join(per_round, ["year", who, "round"], "left")
            .withColumn("total_points", F.sum(F.coalesce("_p", F.lit(0.0))).over(w))
            .drop("_p"))


def team_title_trajectory(master: DataFrame, year: int | None = None, k: int = 5) -> DataFrame:
    """Running points in every round of a season for its final top ``k`` teams.

    The constructors' counterpart of ``title_trajectory``: teams by display
    name, ranked by season points then name, over the season's rounds.
    """
    return trajectory(_round_points(_select(master, "year", year), "team"), k, "team")


def trajectory(per_round: DataFrame, k: int = 5, who: str = "driver") -> DataFrame:
    """Dense running totals of each season's top ``k`` from (year, ``who``, round, _p) points."""
    top = _top_by_points(per_round, k, who)
    return _dense_totals(per_round, top, who).select("year", "round", who, "total_points")


TEAM_TITLE_TRAJECTORY_SQL = _WITH_MASTER + """,
rounds AS (SELECT DISTINCT year, round FROM master_table),
season AS (SELECT year, team, row_number() OVER (PARTITION BY year ORDER BY sum(points) DESC, team) AS rk
           FROM master_table GROUP BY year, team),
per_round AS (SELECT year, team, round, sum(points) AS p FROM master_table GROUP BY year, team, round)
SELECT s.year, r.round, s.team,
       sum(coalesce(p.p, 0.0)) OVER (PARTITION BY s.year, s.team ORDER BY r.round
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total_points
FROM season s JOIN rounds r ON r.year = s.year
LEFT JOIN per_round p ON p.year = s.year AND p.team = s.team AND p.round = r.round
WHERE s.rk <= 5
"""


def title_trajectory(master: DataFrame, year: int | None = None, k: int = 5) -> DataFrame:
    """Running points at every round of a season for its final top ``k`` drivers.

    The rounds are those of the whole season, taken before the drivers are
    filtered, so a leader who missed a round still has a row for it.  Points are
    summed by round for the leaders alone; being ``k`` a season, they are broadcast.
    """
    seasons = _select(master, "year", year)
    top = season_leaders(seasons, k).select("year", "driver")
    per_round = _round_points(seasons.join(F.broadcast(top), ["year", "driver"], "left_semi"))
    return _dense_totals(per_round, top, rounds=_season_rounds(seasons)).select("year", "round", "driver", "total_points")


_DENSE_SQL = """, rounds AS (SELECT DISTINCT year, round FROM master_table),
per_round AS (SELECT year, driver, round, sum(points) AS p FROM master_table GROUP BY year, driver, round),
dense AS (
  SELECT d.year, r.round, d.driver,
         sum(coalesce(p.p, 0.0)) OVER (PARTITION BY d.year, d.driver ORDER BY r.round
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total_points
  FROM (SELECT DISTINCT year, driver FROM master_table) d
  JOIN rounds r ON r.year = d.year
  LEFT JOIN per_round p ON p.year = d.year AND p.driver = d.driver AND p.round = r.round)
"""

TITLE_TRAJECTORY_SQL = _WITH_MASTER + _STANDINGS_CTE + _DENSE_SQL + """
SELECT x.year, x.round, x.driver, x.total_points
FROM dense x JOIN standings s ON s.year = x.year AND s.driver = x.driver AND s.rank <= 5
"""


def round_by_round_standings(master: DataFrame) -> DataFrame:
    """Cumulative standings after every round of every season, for every driver.

    Dense: each driver of a season has a row at each of its rounds; the rank
    orders by total points, then driver name.
    """
    return standings_by_round(_round_points(master))


def standings_by_round(per_round: DataFrame) -> DataFrame:
    """Dense, ranked running totals from (year, driver, round, _p) points."""
    dense = _dense_totals(per_round)
    return sorted_row_number(dense.select("year", "round", "driver", "total_points"), ["year", "round"],
                             _round_order(), "rank")


def _round_order():
    return [F.desc("total_points"), F.asc("driver")]


ROUND_BY_ROUND_STANDINGS_SQL = _WITH_MASTER + _DENSE_SQL + """
SELECT year, round, driver, total_points,
       CAST(row_number() OVER (PARTITION BY year, round ORDER BY total_points DESC, driver) AS INTEGER) AS rank
FROM dense
"""


def title_decider_round(master: DataFrame) -> DataFrame:
    """The round from which each champion led the standings alone to the season's end.

    NULL when the champion never led alone through the last round (a tie at
    the end, for instance).
    """
    return decider_round(_round_points(master))


def decider_round(per_round: DataFrame) -> DataFrame:
    """``title_decider_round`` from (year, driver, round, _p) points."""
    champions = _top_by_points(per_round, 1).withColumnRenamed("driver", "champion")
    dense = _dense_totals(per_round)
    rounds = top_k_per_group(dense, ["year", "round"], _round_order(), 2, rank_col="rank")
    # Per (year, round): the champion leads alone when ranked first with a
    # total strictly above the second place (or nobody else is ranked).
    top2 = rounds.groupBy("year", "round").agg(
        F.max(F.when(F.col("rank") == 1, F.col("driver"))).alias("leader"),
        F.max(F.when(F.col("rank") == 1, F.col("total_points"))).alias("first"),
        F.max(F.when(F.col("rank") == 2, F.col("total_points"))).alias("second"),
    )
    leads = top2.join(champions, "year", "inner").withColumn(
        "alone", (F.col("leader") == F.col("champion"))
        & (F.col("second").isNull() | (F.col("first") > F.col("second"))))
    per_year = leads.groupBy("year", "champion").agg(
        F.max(F.when(~F.col("alone"), F.col("round"))).alias("_last_behind"),
        F.count(F.lit(1)).alias("rounds"),
    )
    first_alone = leads.join(per_year.select("year", "_last_behind"), "year", "inner").where(
        F.col("alone") & (F.col("_last_behind").isNull() | (F.col("round") > F.col("_last_behind")))
    ).groupBy("year").agg(F.min("round").alias("decided_round"))
    return per_year.join(first_alone, "year", "left").select(
        "year", F.col("champion").alias("driver"), "decided_round", "rounds").orderBy("year")


TITLE_DECIDER_ROUND_SQL = _WITH_MASTER + _STANDINGS_CTE + _DENSE_SQL + """,
champ AS (SELECT year, driver FROM standings WHERE rank = 1),
lead AS (SELECT d.year, d.round,
                max(d.total_points) FILTER (WHERE d.driver = c.driver) AS ct,
                max(d.total_points) FILTER (WHERE d.driver <> c.driver) AS ot
         FROM dense d JOIN champ c ON c.year = d.year GROUP BY d.year, d.round),
flags AS (SELECT year, round, ot IS NULL OR ct > ot AS alone FROM lead)
SELECT c.year, c.driver,
       CAST((SELECT min(f.round) FROM flags f WHERE f.year = c.year AND f.alone
               AND f.round > coalesce((SELECT max(g.round) FROM flags g WHERE g.year = c.year AND NOT g.alone), -1))
            AS INTEGER) AS decided_round,
       (SELECT count(*) FROM flags f WHERE f.year = c.year) AS rounds
FROM champ c
"""


def _display_round_sql(expr: str, digits: int) -> str:
    return f"CAST(round_even(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38, 18)), {digits}) AS DOUBLE)"


DRIVER_HEADLINE_METRICS_SQL = _WITH_MASTER + f"""
SELECT driver, count(*) AS entries, {_display_round_sql('sum(points)', 1)} AS total_points,
       count(*) FILTER (WHERE position_order = 1) AS wins,
       count(*) FILTER (WHERE position_order <= 3) AS podiums
FROM master_table GROUP BY driver
"""

TEAM_HEADLINE_METRICS_SQL = _WITH_MASTER + f"""
SELECT team, count(*) AS entries, {_display_round_sql('sum(points)', 0)} AS total_points,
       count(*) FILTER (WHERE position_order = 1) AS wins,
       {_display_round_sql(f'100.0 * count(*) FILTER (WHERE {_NOT_FINISHED_SQL}) / count(*)', 1)} AS dnf_rate
FROM master_table GROUP BY team
"""


def season_points_matrix(master: DataFrame) -> DataFrame:
    """Every season's round-by-driver points matrix, one row per cell.

    One row per (year, round, driver) for each round of the season that has
    results and each driver of that season: the points scored in that
    round, 0 where the driver scored nothing or did not race.  This is the
    dashboard's matrix in long form, which scales with the data; turn one
    season into columns with ``season_points_matrix_wide``.
    """
    return points_matrix(_round_points(master))


def points_matrix(per_round: DataFrame) -> DataFrame:
    """The long-form points matrix from (year, driver, round, _p) points."""
    drivers = per_round.select("year", "driver").distinct()
    grid = drivers.join(_season_rounds(per_round), "year", "inner").select(
        "year", F.explode("rounds").alias("round"), "driver")
    return grid.join(per_round, ["year", "round", "driver"], "left").select(
        "year", "round", "driver", F.coalesce("_p", F.lit(0.0)).alias("points"))


def season_points_matrix_wide(master: DataFrame, year: int) -> DataFrame:
    """One season's matrix with one column per driver name, gaps filled with 0.

    The driver names become columns, so Spark first finds them with a
    distinct query over that season (at most ``spark.sql.pivotMaxValues``).
    """
    scoped = _select(master, "year", year).select("round", "driver", "points")
    return pivot_wide(scoped, ["round"], "driver", "points").orderBy("round")


SEASON_POINTS_MATRIX_SQL = _WITH_MASTER + """
SELECT r.year, r.round, d.driver, coalesce(p.points, 0.0) AS points
FROM (SELECT DISTINCT year, driver FROM master_table) d
JOIN (SELECT DISTINCT year, round FROM master_table) r ON r.year = d.year
LEFT JOIN (SELECT year, round, driver, sum(points) AS points FROM master_table GROUP BY ALL) p
  ON p.year = r.year AND p.round = r.round AND p.driver = d.driver
"""


def grid_finish_correlation(master: DataFrame) -> DataFrame:
    """Pearson correlation of starting and finishing place, per season."""
    rows = master.where(F.col("grid").isNotNull() & F.col("position_order").isNotNull())
    agg = rows.groupBy("year").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.corr("grid", "position_order").alias("_r"),
        F.var_pop("grid").alias("_vx"), F.var_pop("position_order").alias("_vy"))
    return agg.select("year", "pairs", F.when(
        (F.col("pairs") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0), F.col("_r")).alias("correlation"))


GRID_FINISH_CORRELATION_SQL = _WITH_MASTER + """
SELECT year, count(*) AS pairs,
       CASE WHEN count(*) >= 2 AND var_pop(grid) > 0 AND var_pop(position_order) > 0
            THEN corr(grid, position_order) END AS correlation
FROM master_table WHERE grid IS NOT NULL AND position_order IS NOT NULL
GROUP BY year
"""


def finish_from_grid_model(master: DataFrame) -> DataFrame:
    """Least-squares line ``position_order = intercept + slope * grid`` per season.

    Pit-lane starts (grid 0) are left out.  The fit uses the closed form from
    grouped sums, so it is one aggregation however many rows a season has.
    """
    rows = master.where(F.col("position_order").isNotNull() & (F.col("grid") > 0))
    y, x = F.col("position_order").cast("double"), F.col("grid").cast("double")
    agg = rows.groupBy("year").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(y, x).alias("_slope"), F.regr_intercept(y, x).alias("_icpt"),
        F.regr_r2(y, x).alias("_r2"), F.var_pop(x).alias("_vx"), F.var_pop(y).alias("_vy"))
    ok = (F.col("n") >= 2) & (F.col("_vx") > 0)
    return agg.select(
        "year", "n",
        F.when(ok, F.col("_slope")).alias("slope"),
        F.when(ok, F.col("_icpt")).alias("intercept"),
        F.when(ok & (F.col("_vy") > 0), F.col("_r2")).alias("r2"))


FINISH_FROM_GRID_MODEL_SQL = _WITH_MASTER + """
SELECT year, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(grid) > 0 THEN regr_slope(position_order, grid) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(grid) > 0 THEN regr_intercept(position_order, grid) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_pop(grid) > 0 AND var_pop(position_order) > 0
            THEN regr_r2(position_order, grid) END AS r2
FROM master_table WHERE position_order IS NOT NULL AND grid > 0
GROUP BY year
"""

# The views the dashboard publishes, keyed by their dataset names.
VIEWS = {
    "active_drivers": active_drivers,
    "driver_career": driver_career,
    "driver_yearly": driver_yearly,
    "grid_vs_finish": grid_vs_finish,
    "finish_distribution": finish_distribution,
    "best_circuits": best_circuits,
    "team_list": team_list,
    "team_summary": team_summary,
    "team_dnf_rate": team_dnf_rate,
    "driver_contribution": driver_contribution,
    "season_list": season_list,
    "season_standings": season_standings,
    "title_trajectory": title_trajectory,
}

# what names a row within a view, as far as the view has it
ITEM_COLUMNS = ("year", "round", "race_name", "driver", "bin_start")


def dashboard_pages(master: DataFrame, driver: str | None = None, team: str | None = None, season: int | None = None,
                    finished=FINISHED_TEXTS) -> DataFrame:
    """All figures of the driver, team and season pages for one choice of each.

    Returns a row for every figure: its ``view``, the ``item`` it belongs to (such as a
    season or race), the ``metric`` and its ``value``.  Without a choice, a page shows the
    driver who raced last, the first team by name and the latest season.  An unknown
    choice has no figures.
    """
    def first_of(choices: DataFrame):
        row = choices.first()
        return row[0] if row else None

    driver = first_of(active_drivers(master)) if driver is None else driver
    team = first_of(team_list(master)) if team is None else team
    season = first_of(season_list(master)) if season is None else season
    if None in (driver, team, season):  # an empty master table
        master = master.limit(0)
    views = {
        "driver": (driver_headline_metrics, driver_yearly, grid_vs_finish, finish_distribution, best_circuits),
        "team": (team_headline_metrics, driver_contribution),
        "year": (season_standings, title_trajectory)}
    choice = {"driver": driver, "team": team, "year": season}
    pages = []
    for chosen, functions in views.items():
        for view in functions:
            rows = view(master, choice[chosen], **{"finished": finished} if view is team_headline_metrics else {})
            named = [c for c in ITEM_COLUMNS if c in rows.columns and c != chosen]
            figures = [c for c in rows.columns if c not in (*named, chosen)]
            item = F.concat_ws(" | ", *[F.col(c).cast("string") for c in named])
            pages.append(rows.select(item.alias("item"), *[F.col(c).cast("double").alias(c) for c in figures])
                         .unpivot("item", figures, "metric", "value")
                         .select(F.lit(view.__name__).alias("view"), "item", "metric", "value"))
    return reduce(DataFrame.unionByName, pages)
