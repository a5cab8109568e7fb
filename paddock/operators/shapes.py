"""Reshaping and ranking helpers: histograms, per-group top-k, dense grids,
pivot and unpivot.  Each is a few DataFrame calls; none collects data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Candidate histogram steps: 1, 2 and 5 times each power of ten.
NICE_STEPS = [m * 10**e for e in range(0, 13) for m in (1, 2, 5)]


def nice_step(lo: Column, hi: Column, max_bins: int) -> Column:
    """Smallest nice step for which [lo, hi] spans at most ``max_bins`` bins."""
    steps = F.array(*[F.lit(s).cast("long") for s in NICE_STEPS])
    fits = F.filter(
        steps, lambda s: (F.floor(hi / s) - F.floor(lo / s) + 1) <= F.lit(max_bins)
    )
    return F.element_at(fits, 1)


def binned_counts(
    df: DataFrame, group: Sequence[str], value: str, max_bins: int = 20, weight: str | None = None
) -> DataFrame:
    """Histogram of ``value`` per group in at most ``max_bins`` equal bins.

    Bins are half-open [k*step, (k+1)*step); empty bins and NULL values are
    omitted.  Counting per distinct value first keeps the data that the
    per-group min/max window sees small.  ``weight`` names a column of
    counts when rows are already counted per value.
    """
    group = list(group)
    n = F.sum(weight) if weight else F.count(F.lit(1))
    counts = df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(n.alias("_n"))
    g = Window.partitionBy(*group)
    step = nice_step(F.min(value).over(g), F.max(value).over(g), max_bins)
    with_step = counts.withColumn("_step", step)
    start = (F.floor(F.col(value) / F.col("_step")) * F.col("_step")).cast("int")
    return (
        with_step.groupBy(*group, start.alias("bin_start"), F.col("_step"))
        .agg(F.sum("_n").alias("entries"))
        .select(*group, "bin_start", (F.col("bin_start") + F.col("_step")).cast("int").alias("bin_end"),
                F.col("entries").cast("long"))
    )


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str | None = None
) -> DataFrame:
    """The first ``k`` rows of each group under ``order``.

    Filtering on ``row_number`` lets Spark plan a group limit that trims each
    task's rows before the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k)
    if rank_col:
        return ranked.withColumnRenamed("_rn", rank_col)
    return ranked.drop("_rn")


def pivot_wide(
    df: DataFrame, index: Sequence[str], column: str, value: str, values: list | None = None
) -> DataFrame:
    """Index x column matrix of summed ``value``, gaps filled with 0."""
    grouped = df.groupBy(*index)
    pivoted = grouped.pivot(column, values) if values is not None else grouped.pivot(column)
    wide = pivoted.agg(F.sum(value))
    return wide.select(*[F.col(_quoted(c)) if c in index else F.coalesce(F.col(_quoted(c)), F.lit(0.0)).alias(c)
                         for c in wide.columns])


def unpivot_long(df: DataFrame, index: Sequence[str], var: str, value: str) -> DataFrame:
    """Matrix back to one row per (index, column)."""
    cols = [F.col(_quoted(c)) for c in df.columns if c not in index]
    return df.unpivot([F.col(_quoted(c)) for c in index], cols, var, value)


def _quoted(name: str) -> str:
    """A column reference that takes any name literally (dots, commas, quotes)."""
    return "`" + name.replace("`", "``") + "`"
