"""Row numbers within groups that do not put a whole group in one task.

``row_number().over(partitionBy(g).orderBy(o))`` sorts each group inside a
single task, so one season holding a third of all rows is ranked by one
core.  Here the rows are range-partitioned by (group, order) -- a global sort
that Spark spreads over every task -- and each row's number is its position
inside its sorted partition plus the count of the group's rows in earlier
partitions.  Those per-partition counts form a table of at most
(partitions + groups) rows; meant for few, large groups (seasons), it is
small, and adaptive execution broadcasts it once its size is known.

The sorted rows are checkpointed before numbering, so the numbering is
computed once and survives the loss of an executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.session import materialize

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def sorted_row_number(df: DataFrame, group: Sequence[str], order: Sequence[Column], out: str) -> DataFrame:
    """Add ``out`` = 1, 2, ... within each ``group`` under ``order`` (a total order)."""
    group = list(group)
    ordered = df.orderBy(*[F.asc_nulls_first(g) for g in group], *order)
    tagged = materialize(ordered.withColumn("_mid", F.monotonically_increasing_id()))
    tagged = tagged.withColumn("_part", F.shiftright("_mid", _INDEX_BITS)).withColumn(
        "_idx", F.col("_mid").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1)))
    stats = tagged.groupBy("_part", *group).agg(F.min("_idx").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(F.col("_part").alias("_o_part"), *[F.col(g).alias(f"_o_{i}") for i, g in enumerate(group)],
                           "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    cond = [F.col("_part") == F.col("_o_part")] + [
        F.col(g).eqNullSafe(F.col(f"_o_{i}")) for i, g in enumerate(group)]
    numbered = tagged.join(offsets, cond, "inner")
    return numbered.select(
        *df.columns, (F.col("_before") + F.col("_idx") - F.col("_first") + 1).cast("int").alias(out))
