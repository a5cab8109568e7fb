"""Championships as the loaded feed has them: one for each feed and season.

All functions take the results table that loading gives, whose race ids are
season * 100 + round and restart in every feed.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.columns import count_if, is_classified

CHAMPIONSHIP = ["feed_id", "season"]

# points for places 1, 2 and so on
POINTS_SYSTEMS = ("25-18-15-12-10-8-6-4-2-1", "10-8-6-5-4-3-2-1", "10-6-4-3-2-1")

DRAWS = 1 << 14  # a power of two, so that the chances of a championship add up to exactly 1


def season_of(race_id: str | Column = "race_id") -> Column:
    race_id = F.col(race_id) if isinstance(race_id, str) else race_id
    return F.floor(race_id / 100).cast("int").alias("season")


def championship_table(results: DataFrame) -> DataFrame:
    """Entries, points, wins and rank of every driver id in every championship; ties go to the lower id."""
    totals = results.select("feed_id", season_of(), "driver_id", "points", "position").groupBy(*CHAMPIONSHIP, "driver_id").agg(
        F.count(F.lit(1)).alias("entries"), F.sum("points").alias("points"), count_if(F.col("position") == 1).alias("wins"))
    place = Window.partitionBy(*CHAMPIONSHIP).orderBy(F.desc("points"), "driver_id")
    return totals.withColumn("rank", F.row_number().over(place))


def rescored_titles(results: DataFrame, systems: Sequence[str] = POINTS_SYSTEMS) -> DataFrame:
    """The winner of every championship under other points systems.

    A classified result scores what the system lists for its place.  ``margin`` is the
    lead over the second driver, NULL where there is none, and ``won_title`` tells whether
    the same driver won with the points as awarded.  Ties go to the lower driver id.
    """
    def scored(system: str) -> Column:
        listed = F.array(*[F.lit(float(p)) for p in system.split("-")])
        score = F.when(is_classified() & (F.col("position") > 0), F.get(listed, F.col("position") - 1))
        return F.sum(F.coalesce(score, F.lit(0.0)))

    names = [f"_{i}" for i in range(len(systems))]
    totals = results.select("*", season_of()).groupBy(*CHAMPIONSHIP, "driver_id").agg(
        F.sum("points").alias("_awarded"), *[scored(s).alias(n) for n, s in zip(names, systems)])

    def order(points: str) -> Column:
        return F.struct((-F.col(points)).alias("lost"), "driver_id")

    # the best is the least in this order, so a championship combines before it is shuffled
    awarded = totals.groupBy(*CHAMPIONSHIP).agg(F.min(order("_awarded"))["driver_id"].alias("champion"))
    long = totals.select(*CHAMPIONSHIP, "driver_id", F.explode(F.array(*[
        F.struct(F.lit(s).alias("system"), F.col(n).alias("points")) for n, s in zip(names, systems)])).alias("s")
                         ).select(*CHAMPIONSHIP, "driver_id", "s.*")
    place = Window.partitionBy(*CHAMPIONSHIP, "system").orderBy(F.desc("points"), "driver_id")
    return (long.withColumn("_rank", F.row_number().over(place)).withColumn("_next", F.lead("points").over(place))
            .where("_rank = 1").join(awarded, CHAMPIONSHIP)
            .select(*CHAMPIONSHIP, "system", "driver_id", "points", (F.col("points") - F.col("_next")).alias("margin"),
                    (F.col("driver_id") == F.col("champion")).alias("won_title")))


RESCORED_TITLES_SQL = """
WITH scored AS (
  SELECT feed_id, race_id // 100 AS season, s.system, driver_id, sum(points) AS awarded,
         sum(CASE WHEN regexp_full_match(position_text, '[0-9]+') AND position BETWEEN 1 AND len(string_split(s.system, '-'))
             THEN CAST(string_split(s.system, '-')[position] AS DOUBLE) ELSE 0 END) AS points
  FROM results, (VALUES ('25-18-15-12-10-8-6-4-2-1'), ('10-8-6-5-4-3-2-1'), ('10-6-4-3-2-1')) s(system)
  GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (w ORDER BY points DESC, driver_id) AS place,
         points - lead(points) OVER (w ORDER BY points DESC, driver_id) AS margin,
         first(driver_id) OVER (w ORDER BY awarded DESC, driver_id) AS champion
  FROM scored WINDOW w AS (PARTITION BY feed_id, season, system))
SELECT feed_id, CAST(season AS INTEGER) AS season, system, driver_id, points, margin, driver_id = champion AS won_title
FROM ranked WHERE place = 1
"""


def title_chances(points: np.ndarray, remaining: int, draws: int = DRAWS, seed: Sequence[int] = (0,)) -> np.ndarray:
    """Each driver's chance of most points when ``remaining`` rounds repeat played ones, drawn independently.

    ``points`` has a row for each played round and a column for each driver.  Equal
    totals go to the first column.  All ways to draw the rounds are counted where there
    are fewer of them than ``draws``.
    """
    played = len(points)
    if played ** remaining <= draws:
        ways = np.stack(np.unravel_index(np.arange(played ** remaining), (played,) * remaining), axis=1) if remaining else \
            np.zeros((1, 0), int)
        totals = points.sum(0) + points[ways].sum(1)
    else:
        repeats = np.random.default_rng([*seed]).multinomial(remaining, np.full(played, 1 / played), draws)
        totals = points.sum(0) + repeats @ points
    return np.bincount(totals.argmax(1), minlength=points.shape[1]) / len(totals)


def midseason_title_odds(results: DataFrame, draws: int = DRAWS) -> DataFrame:
    """Each driver's chance of the title after half of the rounds, beside who won it.

    The later rounds are taken to repeat played ones: every one of them brings all
    drivers what a played round did, drawn with equal chance.  The draws depend on the
    championship alone, so the same results give the same chances.  With 16,384 draws
    a chance is off by 0.004 at one standard deviation, at most.  A championship has a few
    dozen rounds and drivers, so each is played out in one place.
    """

    def play_out(rows: pd.DataFrame) -> pd.DataFrame:
        table = rows.pivot_table(index="race_id", columns="driver_id", values="points", aggfunc="sum", fill_value=0.0)
        table = table.sort_index().sort_index(axis=1)
        half = len(table) // 2
        if not half:
            return pd.DataFrame({name: [] for name in ("feed_id", "season", "driver_id", "points", "title_chance", "won_title")})
        winner = table.columns[table.to_numpy().sum(0).argmax()]
        started = set(rows["driver_id"][rows["race_id"].isin(table.index[:half])])
        table = table.loc[:, [driver in started for driver in table.columns]]
        points = table.to_numpy()[:half]
        feed_id, season = int(rows["feed_id"].iloc[0]), int(rows["season"].iloc[0])
        chances = title_chances(points, int(rows["rounds"].iloc[0]) - half, draws, (abs(feed_id), season))
        return pd.DataFrame({"feed_id": feed_id, "season": season, "driver_id": table.columns, "points": points.sum(0),
                             "title_chance": chances, "won_title": table.columns == winner})

    per_round = results.groupBy("feed_id", "race_id", "driver_id").agg(F.sum("points").alias("points")).select("*", season_of())
    rounds = per_round.groupBy(*CHAMPIONSHIP).agg(F.countDistinct("race_id").alias("rounds"))
    return per_round.join(rounds.where("rounds >= 2"), CHAMPIONSHIP).groupBy(*CHAMPIONSHIP).applyInPandas(
        play_out, "feed_id bigint, season int, driver_id string, points double, title_chance double, won_title boolean")
