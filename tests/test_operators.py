"""Operators against brute-force Python versions on small, awkward inputs."""

from __future__ import annotations

import math
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from paddock.operators.blocks import block_sets, each_block
from paddock.operators.keep_first import keep_first
from paddock.operators.running import running_total
from paddock.operators.shapes import NICE_STEPS, binned_counts, pivot_wide, top_k_per_group, unpivot_long


def _rows(seed: int, n: int):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        # one key holds about a third of the rows; values include NULLs and halves
        key = "hot" if rnd.random() < 0.35 else f"k{rnd.randint(0, 12)}"
        seg = rnd.randint(1, 5)
        value = None if rnd.random() < 0.15 else rnd.choice([0.0, 0.5, 1.0, 2.5, 10.0])
        out.append((key, seg, i, value))
    return out


def test_running_total_matches_cumulative_sum(spark):
    data = _rows(1, 600)
    # keys whose leading values are all NULL keep a NULL total until a value arrives
    data += [("nulls", 1, 10_000, None), ("nulls", 2, 10_001, None), ("nulls", 3, 10_002, 4.0)]
    df = spark.createDataFrame(data, "k string, seg int, ord int, v double")
    got = {r.ord: r.total for r in running_total(df, ["k"], ["seg"], ["ord"], "v", "total").collect()}
    expected = {}
    for key in {d[0] for d in data}:
        acc = None
        for k, seg, o, v in sorted((d for d in data if d[0] == key), key=lambda d: (d[1], d[2])):
            if v is not None:
                acc = (acc or 0.0) + v
            expected[o] = acc
    assert got == expected


def test_running_total_spreads_a_hot_key(spark):
    # one made-up driver holds half of all rows, spread over 24 rounds
    rows = [("hot", i % 24, i, 1.0) for i in range(6000)] + [(f"d{i % 300}", i % 24, 10_000 + i, 1.0)
                                                                for i in range(6000)]
    df = spark.createDataFrame(rows, "k string, seg int, ord int, v double")
    # behave as with large data: no merging of small partitions, no broadcasting of a side
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        out = running_total(df, ["k"], ["seg"], ["ord"], "v", "t")
        sizes = [r.n for r in out.groupBy(F.spark_partition_id().alias("p"))
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("t")).collect()]
        plain = df.withColumn("t", F.sum("v").over(Window.partitionBy("k").orderBy("ord")))
        plain_sizes = [r.n for r in plain.groupBy(F.spark_partition_id().alias("p"))
                       .agg(F.count(F.lit(1)).alias("n"), F.sum("t")).collect()]
    finally:
        for key in ("spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.autoBroadcastJoinThreshold",
                    "spark.sql.adaptive.autoBroadcastJoinThreshold"):
            spark.conf.unset(key)
    assert max(plain_sizes) >= 6000  # a plain window puts the whole hot key in one task
    assert max(sizes) < 0.3 * len(rows)  # segments spread it


def test_running_total_without_segments(spark):
    data = _rows(2, 200)
    df = spark.createDataFrame(data, "k string, seg int, ord int, v double")
    a = {r.ord: r.t for r in running_total(df, ["k"], [], ["seg", "ord"], "v", "t").collect()}
    b = {r.ord: r.t for r in running_total(df, ["k"], ["seg"], ["ord"], "v", "t").collect()}
    assert a == b


def test_keep_first_picks_smallest_order(spark):
    rnd = random.Random(3)
    data = [(rnd.choice(["a", "b", "c", None]), rnd.randint(2018, 2020), i, rnd.randint(0, 3), f"p{i}")
            for i in range(300)]
    df = spark.createDataFrame(data, "key string, season int, doc long, pos int, payload string")
    got = {r.key: (r.season, r.doc, r.pos, r.payload) for r in keep_first(df, ["key"], ["season", "doc", "pos"]).collect()}
    expected = {}
    for key, season, doc, pos, payload in sorted(data, key=lambda d: (d[1], d[2], d[3])):
        expected.setdefault(key, (season, doc, pos, payload))
    assert got == expected
    assert keep_first(df, ["key"], ["season", "doc", "pos"]).columns == df.columns


def _nice_step(lo, hi, max_bins):
    return next(s for s in NICE_STEPS if math.floor(hi / s) - math.floor(lo / s) + 1 <= max_bins)


def test_binned_counts_rule(spark):
    rnd = random.Random(4)
    data = [(g, rnd.randint(lo, hi)) for g, lo, hi in (("a", 1, 20), ("b", 1, 21), ("c", 3, 3), ("d", 1, 250))
            for _ in range(80)] + [("a", None)]
    df = spark.createDataFrame(data, "g string, v int")
    got = sorted((r.g, r.bin_start, r.bin_end, r.entries) for r in binned_counts(df, ["g"], "v", 20).collect())
    expected = {}
    for g in {d[0] for d in data}:
        vals = [v for k, v in data if k == g and v is not None]
        step = _nice_step(min(vals), max(vals), 20)
        for v in vals:
            start = math.floor(v / step) * step
            expected[(g, start, start + step)] = expected.get((g, start, start + step), 0) + 1
    assert got == sorted((g, s, e, n) for (g, s, e), n in expected.items())
    per_group = {r.g: r.n for r in binned_counts(df, ["g"], "v", 20).groupBy("g").agg(F.sum("entries").alias("n")).collect()}
    assert per_group == {"a": 80, "b": 80, "c": 80, "d": 80}


def test_top_k_per_group_breaks_ties_by_order(spark):
    df = spark.createDataFrame([("x", "b", 5.0), ("x", "a", 5.0), ("x", "c", 1.0), ("y", "z", 2.0)],
                               "g string, name string, p double")
    got = sorted((r.g, r.name) for r in top_k_per_group(df, ["g"], [F.desc("p"), F.asc("name")], 2).collect())
    assert got == [("x", "a"), ("x", "b"), ("y", "z")]


def test_sorted_row_number_matches_window_row_number(spark):
    from paddock.operators.ranking import sorted_row_number

    rnd = random.Random(5)
    # one season holds most rows, so it spans several sorted partitions; ties on points are common
    data = [(2020 if rnd.random() < 0.7 else rnd.choice([2019, 2021, None]), f"d{i:04d}",
             rnd.choice([0.0, 0.0, 1.0, 2.5, None])) for i in range(3000)]
    df = spark.createDataFrame(data, "year int, driver string, points double").repartition(7)
    order = [F.desc_nulls_last("points"), F.asc("driver")]
    # keep the sort's partitions apart so numbering crosses partition borders
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked = sorted_row_number(df, ["year"], order, "rank")
        assert ranked.select(F.spark_partition_id()).distinct().count() > 1
        got = {(r.year, r.driver): r.rank for r in ranked.collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    w = Window.partitionBy("year").orderBy(*order)
    expected = {(r.year, r.driver): r.rank for r in df.withColumn("rank", F.row_number().over(w)).collect()}
    assert got == expected


def test_pivot_then_unpivot_round_trip(spark):
    df = spark.createDataFrame([(1, "A", 3.0), (1, "B", 1.0), (2, "A", 2.0), (2, "A", 0.5)],
                               "round int, driver string, points double")
    wide = pivot_wide(df, ["round"], "driver", "points", ["A", "B"])
    long = sorted(tuple(r) for r in unpivot_long(wide, ["round"], "driver", "points").collect())
    assert long == [(1, "A", 3.0), (1, "B", 1.0), (2, "A", 2.5), (2, "B", 0.0)]


def test_a_key_in_many_blocks_is_one_row_for_64_of_them(spark):
    pairs = {(None if i % 3 == 0 else f"k{i % 3}", i % 130) for i in range(0, 900, 7)} | {("k9", 63), ("k9", 64)}
    df = spark.createDataFrame([*pairs, *pairs], "key string, block int")
    sets = block_sets(df, ["key"])
    assert sets.count() == len({(key, block // 64) for key, block in pairs}) < len(pairs) / 5
    assert sorted(map(tuple, each_block(sets).collect()), key=repr) == sorted(pairs, key=repr)
