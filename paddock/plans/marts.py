"""The seven summary datasets of the processing job, and their per-season forms.

Rules of the processing job, which differ from the dashboard's on purpose:
results are grouped by driver or team *id*; unknown drivers and teams are
dropped by an inner join with the roster; points stay NULL when every value
is NULL; only the progression joins the calendar, dropping unknown races.

Every mart aggregates before it joins a roster, so the join sees one row per
driver or team rather than one per result, and the roster join is left to
Spark (it broadcasts when the runtime size is under its threshold, otherwise
sort-merges).  Final ``orderBy`` clauses carry an id tie-breaker so the order
is total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.columns import count_if, is_classified, percent
from paddock.operators.running import running_total
from paddock.sources.tables import RacingTables


def _with_year(t: RacingTables, *cols: str) -> DataFrame:
    """Results of known races, each taking the race's year (unknown races dropped)."""
    races = t.races.select(*t.race_key, "year")
    return t.results.select(*set(cols) | set(t.race_key)).join(races, list(t.race_key), "inner")


def driver_totals(results: DataFrame) -> DataFrame:
    """Everything the datasets need of a driver id; figures a caller leaves out are not computed."""
    return results.groupBy("driver_id").agg(
        F.sum("points").alias("total_points"), F.count(F.lit(1)).alias("races_entered"),
        count_if(F.col("position") == 1).alias("wins"), F.count("position").alias("placed"),
        F.avg("position").alias("avg_position"), F.stddev_samp("position").alias("position_variance"))


def team_totals(results: DataFrame) -> DataFrame:
    """Everything the datasets need of a team id."""
    return results.groupBy("constructor_id").agg(
        F.sum("points").alias("total_points"), F.count(F.lit(1)).alias("entries"),
        count_if(is_classified()).alias("classified"))


def driver_standings(t: RacingTables, totals: DataFrame | None = None) -> DataFrame:
    """All-time points and entries per known driver, best first."""
    agg = totals or driver_totals(t.results)
    return (
        agg.join(t.drivers.select("driver_id", "forename", "surname"), "driver_id", "inner")
        .select("driver_id", "forename", "surname", "total_points", "races_entered")
        .orderBy(F.desc_nulls_last("total_points"), "driver_id")
    )


DRIVER_STANDINGS_SQL = """
SELECT r.driver_id, d.forename, d.surname, r.total_points, r.races_entered
FROM (SELECT driver_id, sum(points) AS total_points, count(*) AS races_entered
      FROM race_results GROUP BY driver_id) r
JOIN driver_roster d ON d.driver_id = r.driver_id
ORDER BY r.total_points DESC NULLS LAST, r.driver_id
"""


def constructor_standings(t: RacingTables, totals: DataFrame | None = None) -> DataFrame:
    """All-time points per known team, best first."""
    agg = totals or team_totals(t.results)
    return (
        agg.join(t.teams.select("constructor_id", "name"), "constructor_id", "inner")
        .select("constructor_id", "name", "total_points")
        .orderBy(F.desc_nulls_last("total_points"), "constructor_id")
    )


CONSTRUCTOR_STANDINGS_SQL = """
SELECT r.constructor_id, c.name, r.total_points
FROM (SELECT constructor_id, sum(points) AS total_points FROM race_results GROUP BY constructor_id) r
JOIN team_roster c ON c.constructor_id = r.constructor_id
ORDER BY r.total_points DESC NULLS LAST, r.constructor_id
"""


def driver_wins(t: RacingTables, totals: DataFrame | None = None) -> DataFrame:
    """Wins (rows with position 1) per known driver, most first; winless drivers absent."""
    agg = totals.where("wins > 0") if totals else driver_totals(t.results.where(F.col("position") == 1))
    return (
        agg.join(t.drivers.select("driver_id", "forename", "surname"), "driver_id", "inner")
        .select("driver_id", "forename", "surname", "wins")
        .orderBy(F.desc("wins"), "driver_id")
    )


DRIVER_WINS_SQL = """
SELECT r.driver_id, d.forename, d.surname, r.wins
FROM (SELECT driver_id, count(*) AS wins FROM race_results WHERE position = 1 GROUP BY driver_id) r
JOIN driver_roster d ON d.driver_id = r.driver_id
ORDER BY r.wins DESC, r.driver_id
"""


def driver_points_progression(t: RacingTables, by_season: bool = False) -> DataFrame:
    """Each known driver's running points after every result of a known race.

    All-time form: ordered by round, then year, then result id, then points
    (NULL first) -- round 1 of every year comes before round 2 of any year,
    which is the summary dataset's long-standing order.  ``by_season=True`` restarts the total every year and adds ``year``.
    A driver's rows are bounded by the races of a career, so a plain window does.
    """
    races = t.races.select(*t.race_key, "year", "round", F.col("name").alias("race_name"))
    rows = t.results.select(*t.race_key, "driver_id", "result_id", "points").join(
        races, list(t.race_key), "inner")
    tail = [F.col("result_id")]
    if "feed_id" in t.race_key:
        tail.append(F.col("feed_id"))
    tail.append(F.col("points").asc_nulls_first())
    if by_season:
        # dealt out by driver, the rows need no second shuffle to meet the roster
        ranked = running_total(rows.repartition("driver_id"), ["driver_id", "year"], [], ["round", *tail], "points", "cumulative_points")
        cols = ["driver_id", "forename", "surname", "year", "round", "race_name", "cumulative_points"]
    else:
        ranked = running_total(rows, ["driver_id"], [], ["round", "year", *tail], "points", "cumulative_points")
        cols = ["driver_id", "forename", "surname", "round", "race_name", "cumulative_points"]
    return ranked.join(t.drivers.select("driver_id", "forename", "surname"), "driver_id", "inner").select(*cols)


DRIVER_POINTS_PROGRESSION_SQL = """
SELECT p.driver_id, d.forename, d.surname, p.round, p.race_name, p.cumulative_points
FROM (SELECT r.driver_id, c.round, c.name AS race_name,
             sum(r.points) OVER (PARTITION BY r.driver_id
                 ORDER BY c.round, c.year, r.result_id, r.points ASC NULLS FIRST
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_points
      FROM race_results r JOIN race_calendar c ON c.race_id = r.race_id) p
JOIN driver_roster d ON d.driver_id = p.driver_id
"""

DRIVER_POINTS_PROGRESSION_BY_SEASON_SQL = """
SELECT p.driver_id, d.forename, d.surname, p.year, p.round, p.race_name, p.cumulative_points
FROM (SELECT r.driver_id, c.year, c.round, c.name AS race_name,
             sum(r.points) OVER (PARTITION BY r.driver_id, c.year
                 ORDER BY c.round, r.result_id, r.points ASC NULLS FIRST
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_points
      FROM race_results r JOIN race_calendar c ON c.race_id = r.race_id) p
JOIN driver_roster d ON d.driver_id = p.driver_id
"""


def driver_consistency(t: RacingTables, totals: DataFrame | None = None) -> DataFrame:
    """Mean place and its sample standard deviation per known driver, steadiest first.

    The deviation is published under the established column name
    ``position_variance``; it is NULL for a single placed entry, and NULLs
    sort first.
    """
    agg = totals.where("placed > 0") if totals else driver_totals(t.results.where(F.col("position").isNotNull()))
    return (
        agg.join(t.drivers.select("driver_id", "forename", "surname"), "driver_id", "inner")
        .select("driver_id", "forename", "surname", "avg_position", "position_variance")
        .orderBy(F.asc_nulls_first("position_variance"), "driver_id")
    )


DRIVER_CONSISTENCY_SQL = """
SELECT r.driver_id, d.forename, d.surname, r.avg_position, r.position_variance
FROM (SELECT driver_id, avg(position) AS avg_position, stddev_samp(position) AS position_variance
      FROM race_results WHERE position IS NOT NULL GROUP BY driver_id) r
JOIN driver_roster d ON d.driver_id = r.driver_id
ORDER BY r.position_variance ASC NULLS FIRST, r.driver_id
"""


def constructor_reliability(t: RacingTables, totals: DataFrame | None = None) -> DataFrame:
    """Percentage of a known team's entries that were classified, best first."""
    agg = totals or team_totals(t.results)
    return (
        agg.join(t.teams.select("constructor_id", "name"), "constructor_id", "inner")
        .select("constructor_id", "name", percent("classified", "entries").alias("reliability_score"))
        .orderBy(F.desc_nulls_last("reliability_score"), "constructor_id")
    )


CONSTRUCTOR_RELIABILITY_SQL = """
SELECT r.constructor_id, c.name, 100.0 * r.classified / r.entries AS reliability_score
FROM (SELECT constructor_id,
             count(*) FILTER (WHERE regexp_full_match(position_text, '[0-9]+')) AS classified,
             count(*) AS entries
      FROM race_results GROUP BY constructor_id) r
JOIN team_roster c ON c.constructor_id = r.constructor_id
ORDER BY reliability_score DESC NULLS LAST, r.constructor_id
"""


def points_efficiency(t: RacingTables, totals: DataFrame | None = None) -> DataFrame:
    """All-time points per entry of each known driver, best first.

    Total points over *all* rows, so an entry with NULL points still counts
    in the denominator; this is not the mean of the non-NULL points.
    """
    agg = totals or driver_totals(t.results)
    return (
        agg.join(t.drivers.select("driver_id", "forename", "surname"), "driver_id", "inner")
        .select("driver_id", "forename", "surname",
                F.try_divide("total_points", F.col("races_entered").cast("double")).alias("points_efficiency"))
        .orderBy(F.desc_nulls_last("points_efficiency"), "driver_id")
    )


POINTS_EFFICIENCY_SQL = """
SELECT r.driver_id, d.forename, d.surname, r.total_points / r.races_entered AS points_efficiency
FROM (SELECT driver_id, sum(points) AS total_points, count(*) AS races_entered
      FROM race_results GROUP BY driver_id) r
JOIN driver_roster d ON d.driver_id = r.driver_id
ORDER BY points_efficiency DESC NULLS LAST, r.driver_id
"""


def driver_standings_by_season(t: RacingTables) -> DataFrame:
    """Points and entries per known driver and season (results of known races)."""
    agg = _with_year(t, "driver_id", "points").groupBy("driver_id", "year").agg(
        F.sum("points").alias("total_points"), F.count(F.lit(1)).alias("races_entered"))
    return (
        agg.join(t.drivers.select("driver_id", "forename", "surname"), "driver_id", "inner")
        .select("driver_id", "year", "forename", "surname", "total_points", "races_entered")
        .orderBy("year", F.desc_nulls_last("total_points"), "driver_id")
    )


DRIVER_STANDINGS_BY_SEASON_SQL = """
SELECT r.driver_id, r.year, d.forename, d.surname, r.total_points, r.races_entered
FROM (SELECT x.driver_id, c.year, sum(x.points) AS total_points, count(*) AS races_entered
      FROM race_results x JOIN race_calendar c ON c.race_id = x.race_id
      GROUP BY x.driver_id, c.year) r
JOIN driver_roster d ON d.driver_id = r.driver_id
ORDER BY r.year, r.total_points DESC NULLS LAST, r.driver_id
"""


def constructor_standings_by_season(t: RacingTables) -> DataFrame:
    """Points per known team and season (results of known races)."""
    agg = _with_year(t, "constructor_id", "points").groupBy("constructor_id", "year").agg(
        F.sum("points").alias("total_points"))
    return (
        agg.join(t.teams.select("constructor_id", "name"), "constructor_id", "inner")
        .select("constructor_id", "year", "name", "total_points")
        .orderBy("year", F.desc_nulls_last("total_points"), "constructor_id")
    )


CONSTRUCTOR_STANDINGS_BY_SEASON_SQL = """
SELECT r.constructor_id, r.year, t.name, r.total_points
FROM (SELECT x.constructor_id, c.year, sum(x.points) AS total_points
      FROM race_results x JOIN race_calendar c ON c.race_id = x.race_id
      GROUP BY x.constructor_id, c.year) r
JOIN team_roster t ON t.constructor_id = r.constructor_id
ORDER BY r.year, r.total_points DESC NULLS LAST, r.constructor_id
"""


def constructor_champions(t: RacingTables) -> DataFrame:
    """The best-scoring known team of every season (NULL totals rank last)."""
    by_season = constructor_standings_by_season(t)
    best = by_season.groupBy("year").agg(
        F.min(F.struct(F.col("total_points").isNull().alias("n"), (-F.col("total_points")).alias("p"),
                       F.col("constructor_id"), F.col("name"), F.col("total_points"))).alias("w"))
    return best.select("year", "w.constructor_id", "w.name", "w.total_points").orderBy("year")


CONSTRUCTOR_CHAMPIONS_SQL = """
SELECT year, constructor_id, name, total_points FROM (
  SELECT r.constructor_id, r.year, t.name, r.total_points,
         row_number() OVER (PARTITION BY r.year
                            ORDER BY r.total_points DESC NULLS LAST, r.constructor_id) AS rn
  FROM (SELECT x.constructor_id, c.year, sum(x.points) AS total_points
        FROM race_results x JOIN race_calendar c ON c.race_id = x.race_id
        GROUP BY x.constructor_id, c.year) r
  JOIN team_roster t ON t.constructor_id = r.constructor_id) s
WHERE rn = 1
ORDER BY year
"""

def constructor_points_progression_by_season(t: RacingTables) -> DataFrame:
    """Each known team's points per calendar race and running total within the season.

    A team's cars are summed per race first (NULL when every value is NULL),
    so the running total sees one row per team and race, ordered by round
    and then race id.  A team can race in every championship, so its season is
    split by round, and its name joins the rounds instead of the races.
    """
    races = t.races.select(*t.race_key, "year", "round", F.col("name").alias("race_name"))
    per_race = (t.results.where("constructor_id is not null").select(*t.race_key, "constructor_id", "points")
                .join(races, list(t.race_key), "inner")
                .groupBy("constructor_id", *t.race_key, "year", "round", "race_name")
                .agg(F.sum("points").alias("race_points")))
    running = running_total(per_race, ["constructor_id", "year"], ["round"], list(t.race_key), "race_points",
                            "cumulative_points", labels=t.teams.select("constructor_id", "name"))
    return running.select("constructor_id", "name", "year", "round", *t.race_key, "race_name", "race_points",
                          "cumulative_points")


CONSTRUCTOR_POINTS_PROGRESSION_BY_SEASON_SQL = """
SELECT p.constructor_id, t.name, p.year, p.round, p.race_id, p.race_name, p.race_points,
       sum(p.race_points) OVER (PARTITION BY p.constructor_id, p.year ORDER BY p.round, p.race_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_points
FROM (SELECT r.constructor_id, c.year, c.round, c.race_id, c.name AS race_name, sum(r.points) AS race_points
      FROM race_results r JOIN race_calendar c ON c.race_id = r.race_id
      GROUP BY r.constructor_id, c.year, c.round, c.race_id, c.name) p
JOIN team_roster t ON t.constructor_id = p.constructor_id
"""

# The seven datasets the processing job writes, in the order it writes them.
MARTS = {
    "driver_standings": driver_standings,
    "constructor_standings": constructor_standings,
    "driver_wins": driver_wins,
    "driver_points_progression": driver_points_progression,
    "driver_consistency": driver_consistency,
    "constructor_reliability": constructor_reliability,
    "points_efficiency": points_efficiency,
}

# The totals that datasets share when they are written together.
SHARED_TOTALS = {
    "driver_standings": driver_totals,
    "driver_wins": driver_totals,
    "driver_consistency": driver_totals,
    "points_efficiency": driver_totals,
    "constructor_standings": team_totals,
    "constructor_reliability": team_totals,
}
