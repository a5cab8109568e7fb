"""How much of a finishing place is the driver's, and how much the car's.

Every place is predicted as the mean place plus an effect of the driver and one of the
car (a team's in one season).  The effects minimise the squared errors plus a penalty on
their own squares.  There may be more of them than one machine holds, so the equations
are solved by conjugate gradients over tables: one row for each driver and each car.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.session import materialize
from paddock.sources.tables import RacingTables

CAR = ["constructor_id", "year"]


def _car_effects(cells: DataFrame, drivers: DataFrame, effect: Column, penalty: float, places: Column | None = None) -> DataFrame:
    """Each car's best effect for given effects of the drivers; without ``places``, the part that these cause."""
    left = -F.col("n") * F.col("_effect") if places is None else places - F.col("n") * F.col("_effect")
    return (cells.join(drivers.select("driver_id", effect.alias("_effect")), "driver_id").groupBy(*CAR)
            .agg((F.sum(left) / (F.sum("n") + penalty)).alias("car_effect")))


def car_adjusted_positions(t: RacingTables, penalty: float = 10.0, settled: float = 0.0005) -> tuple[DataFrame, DataFrame]:
    """Drivers with the place to expect of them in an average car, and cars with that of an average driver.

    Drivers have driver_id, entries, avg_position and ``adjusted_position``; cars have
    constructor_id, year, entries and ``adjusted_position``.  Results without a position
    or of races outside the calendar are left out.

    The cars' best effects follow from the drivers', so only the latter are searched
    for.  In every equation the own coefficient exceeds all others together by the
    penalty, so no effect is further from the solution than the largest remaining error
    divided by it: the search ends when that is at most ``settled`` of the lowest place.
    """
    races = t.races.select(*t.race_key, "year")
    cells = materialize(t.results.where("position is not null").join(races, list(t.race_key))
                        .groupBy("driver_id", *CAR).agg(F.count(F.lit(1)).alias("n"), F.sum("position").alias("places")))
    mean = cells.agg(F.sum("places") / F.sum("n")).first()[0]
    if mean is None:
        return (cells.selectExpr("driver_id", "n as entries", "0D as avg_position", "0D as adjusted_position"),
                cells.selectExpr(*CAR, "n as entries", "0D as adjusted_position"))
    beyond = F.col("places") - F.col("n") * mean
    # Every round joins the cells with drivers and with cars.  Cached in the order of each, they are not shuffled
    # again; Spark relies on a cache's order only once it is filled.
    parts = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_driver, by_car = (cells.repartition(parts, *key).sortWithinPartitions(*key).persist() for key in (["driver_id"], CAR))
    by_driver.count(), by_car.count()

    def for_drivers(cars: DataFrame, value: Column) -> DataFrame:
        return by_car.join(cars, CAR).groupBy("driver_id").agg(F.sum(value).alias("_value"))

    # with no driver effects, cars explain what they can; the rest is the first error
    cars = _car_effects(by_driver, by_driver.select("driver_id").distinct(), F.lit(0.0), penalty, beyond)
    entries = by_driver.groupBy("driver_id").agg(F.sum("n").alias("entries"), F.sum("places").alias("places"))
    error, weight = F.col("error"), F.col("entries") + penalty
    state = materialize(entries.join(for_drivers(cars, beyond - F.col("n") * F.col("car_effect")), "driver_id").select(
        "driver_id", "entries", "places", F.lit(0.0).alias("effect"), F.col("_value").alias("error"),
        (F.col("_value") / weight).alias("step")))
    while True:
        moved = for_drivers(_car_effects(by_driver, state, F.col("step"), penalty), F.col("n") * F.col("car_effect"))
        state = materialize(state.join(moved, "driver_id").withColumn("change", weight * F.col("step") + F.col("_value")).drop("_value"))
        largest, lowest, energy, along, across, turned = state.agg(
            F.max(F.abs(error)), F.min(F.abs(mean + F.col("effect"))), F.sum(error * error / weight),
            F.sum(F.col("step") * F.col("change")), F.sum(error * F.col("change") / weight),
            F.sum(F.col("change") * F.col("change") / weight)).first()
        if largest <= penalty * settled * lowest or not along:
            break
        length = energy / along
        kept = max(0.0, energy - 2 * length * across + length * length * turned) / energy
        error_left = error - length * F.col("change")
        state = state.select("driver_id", "entries", "places", (F.col("effect") + length * F.col("step")).alias("effect"),
                             error_left.alias("error"), (error_left / weight + kept * F.col("step")).alias("step"))
    cars = _car_effects(by_driver, state, F.col("effect"), penalty, beyond)
    entered = by_car.groupBy(*CAR).agg(F.sum("n").alias("entries"))
    cars = materialize(entered.join(cars, CAR).select(*CAR, "entries", (mean + F.col("car_effect")).alias("adjusted_position")))
    by_driver.unpersist(), by_car.unpersist()
    return (state.select("driver_id", "entries", (F.col("places") / F.col("entries")).alias("avg_position"),
                         (mean + F.col("effect")).alias("adjusted_position")),
            cars)
