"""Season, career and record tables keyed by driver, team and circuit ids.

Unlike the dashboard these group by id, so namesakes stay apart, and unlike
the summary datasets they keep drivers and teams missing from the rosters.
Results of races missing from the calendar are dropped wherever a season,
date or circuit is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.columns import count_if, is_classified, percent
from paddock.operators.ranking import sorted_row_number
from paddock.operators.running import running_total
from paddock.plans.marts import driver_totals
from paddock.sources.tables import RacingTables


def _calendar_results(t: RacingTables, *race_cols: str) -> DataFrame:
    """Results of calendar races, each taking the given calendar columns."""
    races = t.races.select(*t.race_key, *race_cols)
    return t.results.join(races, list(t.race_key), "inner")


def race_winners(t: RacingTables) -> DataFrame:
    """Winner (or winners, when two rows share first place) of every calendar race."""
    wins = t.results.where(F.col("position") == 1).select(*t.race_key, "driver_id", "constructor_id")
    races = t.races.select(*t.race_key, "year", "round", F.col("name").alias("race_name"))
    return (wins.groupBy(*t.race_key, "driver_id", "constructor_id").agg(F.count(F.lit(1)).alias("rows"))
            .join(races, list(t.race_key), "inner")
            .select(*t.race_key, "driver_id", "constructor_id", "year", "round", "race_name", "rows"))


RACE_WINNERS_SQL = """
SELECT r.race_id, r.driver_id, r.constructor_id, c.year, c.round, c.name AS race_name, count(*) AS rows
FROM race_results r JOIN race_calendar c ON c.race_id = r.race_id
WHERE r.position = 1
GROUP BY r.race_id, r.driver_id, r.constructor_id, c.year, c.round, c.name
"""


def circuit_win_leaders(t: RacingTables) -> DataFrame:
    """Per circuit: races held there and the driver with most wins (ties: lowest id)."""
    held_races = t.races.join(t.results.select(*t.race_key).distinct(), list(t.race_key), "left_semi")
    held = held_races.groupBy("circuit_id").agg(F.count(F.lit(1)).alias("races_held"))
    wins = (t.results.where(F.col("position") == 1).select(*t.race_key, "driver_id")
            .join(t.races.select(*t.race_key, "circuit_id"), list(t.race_key), "inner")
            .groupBy("circuit_id", "driver_id").agg(F.count(F.lit(1)).alias("wins")))
    leader = wins.groupBy("circuit_id").agg(
        F.min(F.struct((-F.col("wins")).alias("neg"), "driver_id", "wins")).alias("w"))
    return held.join(leader, "circuit_id", "left").select(
        "circuit_id", "races_held", F.col("w.driver_id").alias("driver_id"),
        F.coalesce(F.col("w.wins"), F.lit(0)).cast("long").alias("wins"))


CIRCUIT_WIN_LEADERS_SQL = """
WITH held AS (
  SELECT c.circuit_id, count(*) AS races_held FROM race_calendar c
  WHERE c.race_id IN (SELECT race_id FROM race_results) GROUP BY c.circuit_id),
wins AS (
  SELECT c.circuit_id, r.driver_id, count(*) AS wins
  FROM race_results r JOIN race_calendar c ON c.race_id = r.race_id
  WHERE r.position = 1 GROUP BY c.circuit_id, r.driver_id),
best AS (
  SELECT circuit_id, driver_id, wins,
         row_number() OVER (PARTITION BY circuit_id ORDER BY wins DESC, driver_id) AS rn FROM wins)
SELECT h.circuit_id, h.races_held, b.driver_id, CAST(coalesce(b.wins, 0) AS BIGINT) AS wins
FROM held h LEFT JOIN best b ON b.circuit_id = h.circuit_id AND b.rn = 1
"""


def driver_first_win(t: RacingTables) -> DataFrame:
    """The first race each driver won (earliest year, date, round, race id) and their win count."""
    wins = _calendar_results(t, "year", "date", "round", "name").where(F.col("position") == 1)
    first = wins.groupBy("driver_id").agg(
        F.min(F.struct("year", "date", "round", *t.race_key, "name")).alias("w"),
        F.count(F.lit(1)).alias("wins"))
    key = [F.col(f"w.{k}").alias(k) for k in t.race_key]
    return first.select("driver_id", F.col("w.year").alias("year"), F.col("w.round").alias("round"),
                        *key, F.col("w.name").alias("race_name"), F.col("w.date").alias("race_date"), "wins")


DRIVER_FIRST_WIN_SQL = """
SELECT driver_id, year, round, race_id, race_name, race_date, wins FROM (
  SELECT r.driver_id, c.year, c.round, c.race_id, c.name AS race_name, c.date AS race_date,
         count(*) OVER (PARTITION BY r.driver_id) AS wins,
         row_number() OVER (PARTITION BY r.driver_id ORDER BY c.year, c.date, c.round, c.race_id) AS rn
  FROM race_results r JOIN race_calendar c ON c.race_id = r.race_id WHERE r.position = 1) s
WHERE rn = 1
"""


def whole_years(born: F.Column, on: F.Column) -> F.Column:
    """Whole years completed between two dates; a 29 February birthday completes on 1 March."""
    before_birthday = (F.month(on) < F.month(born)) | (
        (F.month(on) == F.month(born)) & (F.dayofmonth(on) < F.dayofmonth(born)))
    return (F.year(on) - F.year(born) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def age_at_first_win(t: RacingTables) -> DataFrame:
    """Age in days and whole years of each known driver on the day of their first win."""
    first = driver_first_win(t).select("driver_id", "race_date")
    born = t.drivers.where(F.col("dateOfBirth").isNotNull()).select("driver_id", "dateOfBirth")
    return first.join(born, "driver_id", "inner").select(
        "driver_id", "race_date", "dateOfBirth",
        F.datediff("race_date", "dateOfBirth").alias("age_days"),
        whole_years(F.col("dateOfBirth"), F.col("race_date")).alias("age_years"))


AGE_AT_FIRST_WIN_SQL = """
WITH first AS (
  SELECT driver_id, race_date FROM (
    SELECT r.driver_id, c.date AS race_date,
           row_number() OVER (PARTITION BY r.driver_id ORDER BY c.year, c.date, c.round, c.race_id) AS rn
    FROM race_results r JOIN race_calendar c ON c.race_id = r.race_id WHERE r.position = 1) s
  WHERE rn = 1)
SELECT f.driver_id, f.race_date, d.dateOfBirth,
       CAST(f.race_date - d.dateOfBirth AS INTEGER) AS age_days,
       CAST(year(f.race_date) - year(d.dateOfBirth)
            - CASE WHEN month(f.race_date) < month(d.dateOfBirth)
                     OR (month(f.race_date) = month(d.dateOfBirth) AND day(f.race_date) < day(d.dateOfBirth))
                   THEN 1 ELSE 0 END AS INTEGER) AS age_years
FROM first f JOIN driver_roster d ON d.driver_id = f.driver_id
WHERE d.dateOfBirth IS NOT NULL
"""


def career_span(t: RacingTables) -> DataFrame:
    """First and last season, seasons raced, entries and teams per driver id."""
    return _calendar_results(t, "year").groupBy("driver_id").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.countDistinct("year").alias("seasons"), F.count(F.lit(1)).alias("entries"),
        F.countDistinct("constructor_id").alias("teams"))


CAREER_SPAN_SQL = """
SELECT r.driver_id, min(c.year) AS first_year, max(c.year) AS last_year,
       count(DISTINCT c.year) AS seasons, count(*) AS entries, count(DISTINCT r.constructor_id) AS teams
FROM race_results r JOIN race_calendar c ON c.race_id = r.race_id
GROUP BY r.driver_id
"""


def dnf_causes(t: RacingTables) -> DataFrame:
    """How often each status of an unclassified entry occurs, across how many teams."""
    return t.results.where(~is_classified()).groupBy("status").agg(
        F.count(F.lit(1)).alias("entries"), F.countDistinct("constructor_id").alias("teams"),
        F.min("laps").alias("min_laps"))


DNF_CAUSES_SQL = """
SELECT status, count(*) AS entries, count(DISTINCT constructor_id) AS teams, min(laps) AS min_laps
FROM race_results
WHERE NOT coalesce(regexp_full_match(position_text, '[0-9]+'), false)
GROUP BY status
"""


def driver_team_seasons(t: RacingTables) -> DataFrame:
    """Entries and points of each driver for each team in each season."""
    return _calendar_results(t, "year").groupBy("driver_id", "year", "constructor_id").agg(
        F.count(F.lit(1)).alias("entries"), F.sum("points").alias("points"))


DRIVER_TEAM_SEASONS_SQL = """
SELECT r.driver_id, c.year, r.constructor_id, count(*) AS entries, sum(r.points) AS points
FROM race_results r JOIN race_calendar c ON c.race_id = r.race_id
GROUP BY r.driver_id, c.year, r.constructor_id
"""


def driver_season_summary(t: RacingTables) -> DataFrame:
    """One line per driver id and season, with the driver's points rank in that season."""
    agg = _calendar_results(t, "year").groupBy("driver_id", "year").agg(
        F.count(F.lit(1)).alias("entries"), F.sum("points").alias("points"),
        count_if(F.col("position") == 1).alias("wins"), count_if(F.col("position") <= 3).alias("podiums"),
        count_if(is_classified()).alias("classified"), F.avg("position").alias("avg_position"))
    return sorted_row_number(agg, ["year"], [F.desc_nulls_last("points"), F.asc("driver_id")], "season_rank")


DRIVER_SEASON_SUMMARY_SQL = """
SELECT r.driver_id, c.year, count(*) AS entries, sum(r.points) AS points,
       count(*) FILTER (WHERE r.position = 1) AS wins, count(*) FILTER (WHERE r.position <= 3) AS podiums,
       count(*) FILTER (WHERE regexp_full_match(r.position_text, '[0-9]+')) AS classified,
       avg(r.position) AS avg_position,
       CAST(row_number() OVER (PARTITION BY c.year ORDER BY sum(r.points) DESC NULLS LAST, r.driver_id)
            AS INTEGER) AS season_rank
FROM race_results r JOIN race_calendar c ON c.race_id = r.race_id
GROUP BY r.driver_id, c.year
"""


def team_season_summary(t: RacingTables) -> DataFrame:
    """One line per team id and season: entries, points, wins, drivers used, classified share."""
    return _calendar_results(t, "year").groupBy("constructor_id", "year").agg(
        F.count(F.lit(1)).alias("entries"), F.sum("points").alias("points"),
        count_if(F.col("position") == 1).alias("wins"), F.countDistinct("driver_id").alias("drivers"),
        count_if(is_classified()).alias("_classified"),
    ).select("constructor_id", "year", "entries", "points", "wins", "drivers",
             percent("_classified", "entries").alias("classified_pct"))


TEAM_SEASON_SUMMARY_SQL = """
SELECT r.constructor_id, c.year, count(*) AS entries, sum(r.points) AS points,
       count(*) FILTER (WHERE r.position = 1) AS wins, count(DISTINCT r.driver_id) AS drivers,
       100.0 * count(*) FILTER (WHERE regexp_full_match(r.position_text, '[0-9]+')) / count(*) AS classified_pct
FROM race_results r JOIN race_calendar c ON c.race_id = r.race_id
GROUP BY r.constructor_id, c.year
"""


def season_overview(t: RacingTables) -> DataFrame:
    """Size of every calendar season: races planned and run, entries, drivers, teams."""
    planned = t.races.groupBy("year").agg(F.count(F.lit(1)).alias("races"))
    ran = _calendar_results(t, "year").groupBy("year").agg(
        F.countDistinct(*t.race_key).alias("races_with_results"), F.count(F.lit(1)).alias("entries"),
        F.countDistinct("driver_id").alias("drivers"), F.countDistinct("constructor_id").alias("teams"))
    zero = F.lit(0).cast("long")
    return planned.join(ran, "year", "left").select(
        "year", "races", *[F.coalesce(c, zero).alias(c) for c in ("races_with_results", "entries", "drivers", "teams")])


SEASON_OVERVIEW_SQL = """
WITH planned AS (SELECT year, count(*) AS races FROM race_calendar GROUP BY year),
ran AS (SELECT c.year, count(DISTINCT r.race_id) AS races_with_results, count(*) AS entries,
               count(DISTINCT r.driver_id) AS drivers, count(DISTINCT r.constructor_id) AS teams
        FROM race_results r JOIN race_calendar c ON c.race_id = r.race_id GROUP BY c.year)
SELECT p.year, p.races, coalesce(r.races_with_results, 0) AS races_with_results,
       coalesce(r.entries, 0) AS entries, coalesce(r.drivers, 0) AS drivers, coalesce(r.teams, 0) AS teams
FROM planned p LEFT JOIN ran r ON r.year = p.year
"""


def teammate_head_to_head(t: RacingTables) -> DataFrame:
    """How often each driver finished ahead of each teammate, per team and season.

    Teammates are drivers placed in the same race for the same team; the
    pairs are formed inside one (race, team), whose size is a team's cars in
    one race, never across races.
    """
    placed = (_calendar_results(t, "year").where(F.col("position").isNotNull())
              .groupBy(*t.race_key, "year", "constructor_id", "driver_id")
              .agg(F.min("position").alias("place")))
    a = placed.select(*t.race_key, "year", "constructor_id", F.col("driver_id").alias("driver_a"),
                      F.col("place").alias("pa"))
    b = placed.select(*t.race_key, "constructor_id", F.col("driver_id").alias("driver_b"),
                      F.col("place").alias("pb"))
    pairs = a.join(b, [*t.race_key, "constructor_id"], "inner").where(F.col("driver_a") < F.col("driver_b"))
    return pairs.groupBy("year", "constructor_id", "driver_a", "driver_b").agg(
        F.count(F.lit(1)).alias("races"), count_if(F.col("pa") < F.col("pb")).alias("a_ahead"),
        count_if(F.col("pb") < F.col("pa")).alias("b_ahead"))


TEAMMATE_HEAD_TO_HEAD_SQL = """
WITH placed AS (
  SELECT r.race_id, c.year, r.constructor_id, r.driver_id, min(r.position) AS place
  FROM race_results r JOIN race_calendar c ON c.race_id = r.race_id
  WHERE r.position IS NOT NULL GROUP BY r.race_id, c.year, r.constructor_id, r.driver_id)
SELECT a.year, a.constructor_id, a.driver_id AS driver_a, b.driver_id AS driver_b, count(*) AS races,
       count(*) FILTER (WHERE a.place < b.place) AS a_ahead, count(*) FILTER (WHERE b.place < a.place) AS b_ahead
FROM placed a JOIN placed b
  ON a.race_id = b.race_id AND a.constructor_id = b.constructor_id AND a.driver_id < b.driver_id
GROUP BY a.year, a.constructor_id, a.driver_id, b.driver_id
"""


def longest_scoring_streak(t: RacingTables) -> DataFrame:
    """Each driver's longest run of consecutive races with points.

    Entries (one per driver and race) are ordered by race date, then race
    id.  A running count of non-scoring entries labels each scoring streak,
    so streak lengths come from a plain aggregation.
    """
    entries = (_calendar_results(t, "date").groupBy("driver_id", *t.race_key, "date")
               .agg(F.max(F.coalesce(F.col("points") > 0, F.lit(False))).alias("scored"))
               .withColumn("_season", F.year("date"))
               .withColumn("_miss", F.when(F.col("scored"), 0.0).otherwise(1.0)))
    labelled = running_total(entries, ["driver_id"], [], ["_season", "date", *t.race_key], "_miss", "_streak")
    streaks = (labelled.where(F.col("scored")).groupBy("driver_id", "_streak")
               .agg(F.count(F.lit(1)).alias("_len")))
    best = streaks.groupBy("driver_id").agg(F.max("_len").alias("longest_streak"))
    counts = entries.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("entries"), count_if(F.col("scored")).alias("scored_entries"))
    return counts.join(best, "driver_id", "left").select(
        "driver_id", "entries", "scored_entries",
        F.coalesce("longest_streak", F.lit(0)).cast("long").alias("longest_streak"))


LONGEST_SCORING_STREAK_SQL = """
WITH e AS (
  SELECT r.driver_id, r.race_id, c.date, bool_or(coalesce(r.points > 0, false)) AS scored
  FROM race_results r JOIN race_calendar c ON c.race_id = r.race_id
  GROUP BY r.driver_id, r.race_id, c.date),
g AS (
  SELECT *, sum(CASE WHEN scored THEN 0 ELSE 1 END) OVER (PARTITION BY driver_id ORDER BY date, race_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp FROM e),
s AS (SELECT driver_id, grp, count(*) AS len FROM g WHERE scored GROUP BY driver_id, grp)
SELECT e.driver_id, count(*) AS entries, count(*) FILTER (WHERE scored) AS scored_entries,
       CAST(coalesce((SELECT max(len) FROM s WHERE s.driver_id = e.driver_id), 0) AS BIGINT) AS longest_streak
FROM e GROUP BY e.driver_id
"""


def pole_conversion(t: RacingTables) -> DataFrame:
    """Share of races won from the first starting place, per season."""
    per_race = _calendar_results(t, "year").groupBy(*t.race_key, "year").agg(
        F.max(F.coalesce(F.col("grid") == 1, F.lit(False))).alias("pole"),
        F.max(F.coalesce((F.col("grid") == 1) & (F.col("position") == 1), F.lit(False))).alias("converted"))
    return (per_race.where(F.col("pole")).groupBy("year").agg(
        F.count(F.lit(1)).alias("poles"), count_if(F.col("converted")).alias("converted"))
        .withColumn("conversion_pct", percent("converted", "poles")))


POLE_CONVERSION_SQL = """
WITH per_race AS (
  SELECT r.race_id, c.year, bool_or(coalesce(r.grid = 1, false)) AS pole,
         bool_or(coalesce(r.grid = 1 AND r.position = 1, false)) AS converted
  FROM race_results r JOIN race_calendar c ON c.race_id = r.race_id GROUP BY r.race_id, c.year)
SELECT year, count(*) AS poles, count(*) FILTER (WHERE converted) AS converted,
       100.0 * count(*) FILTER (WHERE converted) / count(*) AS conversion_pct
FROM per_race WHERE pole GROUP BY year
"""


def wins_by_nationality(t: RacingTables) -> DataFrame:
    """Drivers, entries, wins and points per nationality of known drivers."""
    return (driver_totals(t.results).join(t.drivers.select("driver_id", "nationality"), "driver_id", "inner")
            .groupBy("nationality").agg(
                F.countDistinct("driver_id").alias("drivers"), F.sum("races_entered").alias("entries"),
                F.sum("wins").alias("wins"), F.sum("total_points").alias("points")))


WINS_BY_NATIONALITY_SQL = """
SELECT d.nationality, count(DISTINCT r.driver_id) AS drivers, count(*) AS entries,
       count(*) FILTER (WHERE r.position = 1) AS wins, sum(r.points) AS points
FROM race_results r JOIN driver_roster d ON d.driver_id = r.driver_id
GROUP BY d.nationality
"""


def approx_distinct_drivers_per_season(t: RacingTables, rsd: float = 0.01) -> DataFrame:
    """Exact entries and a HyperLogLog++ estimate of distinct drivers per season.

    The sketch merges map-side, so the estimate costs one small state per
    task and season however many drivers race.
    """
    return _calendar_results(t, "year").groupBy("year").agg(
        F.count(F.lit(1)).alias("entries"), F.approx_count_distinct("driver_id", rsd).alias("drivers"))


def approx_finish_quantiles(t: RacingTables, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of each driver's finishing places.

    A per-driver quantile sketch whose rank error is at most entries /
    ``accuracy``: 0.1% of a driver's entries by default, well inside one
    percentile, with a sketch small enough to keep per driver.
    """
    q = F.percentile_approx("position", [0.5, 0.9], accuracy)
    return (t.results.where(F.col("position").isNotNull()).groupBy("driver_id")
            .agg(F.count(F.lit(1)).alias("entries"), q.alias("_q"))
            .select("driver_id", "entries", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90")))
