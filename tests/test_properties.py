"""Property checks of the core operators on generated inputs (NULLs, ties, hot keys)."""

from __future__ import annotations

from datetime import date, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from paddock.operators.keep_first import keep_first
from paddock.operators.ranking import sorted_row_number
from paddock.operators.running import running_total

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

keys = st.sampled_from(["hot", "hot", "hot", "a", "b", None])
values = st.one_of(st.none(), st.sampled_from([0.0, 0.5, 1.0, 2.5]))
rows = st.lists(st.tuples(keys, st.integers(0, 3), values), min_size=1, max_size=60)


@SETTINGS
@given(rows)
def test_running_total_equals_plain_window(spark, data):
    df = spark.createDataFrame([(k, s, i, v) for i, (k, s, v) in enumerate(data)],
                               "k string, seg int, ord int, v double")
    got = {r.ord: r.t for r in running_total(df, ["k"], ["seg"], ["ord"], "v", "t").collect()}
    w = Window.partitionBy("k").orderBy("seg", "ord").rowsBetween(Window.unboundedPreceding, 0)
    expected = {r.ord: r.t for r in df.withColumn("t", F.sum("v").over(w)).collect()}
    assert got == expected


@SETTINGS
@given(rows)
def test_keep_first_equals_row_number_one(spark, data):
    df = spark.createDataFrame([(k, s, i, v) for i, (k, s, v) in enumerate(data)],
                               "k string, season int, doc int, v double")
    got = sorted(map(tuple, keep_first(df, ["k"], ["season", "doc"]).collect()), key=repr)
    w = Window.partitionBy("k").orderBy("season", "doc")
    expected = sorted(map(tuple, df.withColumn("rn", F.row_number().over(w)).where("rn = 1").drop("rn")
                          .collect()), key=repr)
    assert got == expected


def _completed_years(born, on):
    """Count anniversaries up to ``on``; a 29 February birthday falls on 1 March in other years."""
    years = 0
    for y in range(born.year + 1, on.year + 1):
        try:
            anniversary = date(y, born.month, born.day)
        except ValueError:
            anniversary = date(y, 3, 1)
        if anniversary <= on:
            years += 1
    return years


@SETTINGS
@given(st.lists(st.tuples(st.dates(min_value=date(1950, 1, 1),
                                   max_value=date(2010, 12, 31)),
                          st.integers(0, 40 * 366)), min_size=1, max_size=100))
def test_whole_years_counts_anniversaries(spark, pairs):
    from paddock.plans.records import whole_years

    rows = [(born, born + timedelta(days=gap)) for born, gap in pairs]
    rows += [(date(2000, 2, 29), date(2001, 2, 28)),
             (date(2000, 2, 29), date(2001, 3, 1))]
    df = spark.createDataFrame(rows, "born date, on date")
    got = [r[0] for r in df.select(whole_years(F.col("born"), F.col("on"))).collect()]
    assert got == [_completed_years(b, o) for b, o in rows]


@SETTINGS
@given(st.lists(st.floats(min_value=0, max_value=1e7, allow_nan=False), min_size=1, max_size=200))
def test_display_rounding_uses_the_shortest_decimal(spark, values):
    from decimal import ROUND_HALF_EVEN, Decimal

    from paddock.functions.columns import round_half_even

    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(round_half_even("v", 1)).collect()]
    expected = [float(Decimal(repr(v)).quantize(Decimal("0.1"), rounding=ROUND_HALF_EVEN)) for v in values]
    assert got == expected


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "a", "b"]), st.one_of(st.none(), st.integers(-5, 300))),
                min_size=1, max_size=60))
def test_weighted_histogram_equals_row_histogram(spark, data):
    from paddock.operators.shapes import binned_counts

    df = spark.createDataFrame(data, "g string, v int")
    by_rows = sorted(map(tuple, binned_counts(df, ["g"], "v", 20).collect()))
    counted = df.groupBy("g", "v").agg(F.count(F.lit(1)).alias("n"))
    by_weight = sorted(map(tuple, binned_counts(counted, ["g"], "v", 20, weight="n").collect()))
    assert by_rows == by_weight
    assert sum(r[3] for r in by_rows) == sum(1 for _, v in data if v is not None)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from([2020, 2020, 2021, None]), st.sampled_from([0.0, 1.0, None])),
                min_size=1, max_size=60))
def test_sorted_row_number_equals_window(spark, data):
    df = spark.createDataFrame([(y, f"d{i:03d}", p) for i, (y, p) in enumerate(data)],
                               "year int, driver string, points double")
    order = [F.desc_nulls_last("points"), F.asc("driver")]
    got = {(r.year, r.driver): r.n for r in sorted_row_number(df, ["year"], order, "n").collect()}
    w = Window.partitionBy("year").orderBy(*order)
    expected = {(r.year, r.driver): r.n for r in df.withColumn("n", F.row_number().over(w)).collect()}
    assert got == expected
