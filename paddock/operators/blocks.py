"""Blocks of neighbouring keys, so that several joins share one shuffle.

A large table that looks up several others by different keys is shuffled once for each.
When its rows are dealt into blocks by one key, only the rows of the other tables that a
block needs have to come to it.  Keys given out in order keep related rows together (the
same drivers meet in neighbouring races), which makes those few; the result is the same
for any keys.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def neighbour_blocks(df: DataFrame, key: str, block_rows: int = 1_000_000,
                     least_rows: int = 50_000) -> tuple[Callable[[DataFrame], DataFrame], int]:
    """A function that adds an int ``block`` to any table with the number ``key``, and how many blocks there are.

    Blocks hold about ``block_rows`` rows of ``df``, or fewer (down to ``least_rows``) where
    that gives every core one.  Rows with the same key are never parted.
    """
    rows = df.count()
    count = max(2, rows // block_rows, min(rows // least_rows, df.sparkSession.sparkContext.defaultParallelism))
    number = F.col(key).cast("double")
    bounds = df.select(number.alias("key")).approxQuantile("key", [i / count for i in range(1, count)], 0.2 / count)
    splits = [float("-inf"), *sorted(set(bounds or [0.0])), float("inf")]
    bucketizer = Bucketizer(splits=splits, inputCol="_key", outputCol="_block", handleInvalid="skip")

    def with_block(table: DataFrame) -> DataFrame:
        return (bucketizer.transform(table.withColumn("_key", number))
                .withColumn("block", F.col("_block").cast("int")).drop("_key", "_block"))

    return with_block, len(splits) - 1


def block_sets(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The distinct ``keys`` of ``df``, each with the set of blocks it is in.

    A row holds up to 64 neighbouring blocks as the bits of ``blocks``, so a key found in
    many blocks can meet other tables as one row instead of one for each of them.
    """
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("block") % 64)
    return df.groupBy(*keys, F.floor(F.col("block") / 64).cast("int").alias("first")).agg(F.bit_or(bit).alias("blocks"))


def each_block(sets: DataFrame) -> DataFrame:
    """A row with its ``block`` for every block in the rows of ``block_sets``."""
    held = F.filter(F.sequence(F.lit(0), F.lit(63)), lambda i: F.getbit("blocks", i) == 1)
    return (sets.withColumn("block", F.explode(held)).withColumn("block", F.col("first") * 64 + F.col("block"))
            .drop("first", "blocks"))
