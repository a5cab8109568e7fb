"""Reading the corpus tables and keeping intermediate results where every executor can read them."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.session import checkpoint_dir


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the corpus; Python workers will find this package where this process did."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).parents[2]))
    return spark.read.parquet(f"{root}/{name}.parquet")


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder name under the session's shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` to a shared folder and return the written table.

    Later steps then read the same rows however often they run, and a lost
    executor costs a re-read instead of a recomputation.  ``rows_per_file`` limits
    the length of its files, where 0 sets no limit.
    """
    path = shared_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, group: Sequence[str], order: Sequence[str], out: str) -> DataFrame:
    """Number the rows of each group 0, 1, ... in a long column ``out``.

    ``df`` must be sorted or dealt as the caller likes; rows keep the order
    (``_part``, *order*), where ``_part`` is the column that says which task
    wrote them.  A group of any size is spread over its parts: each part is
    numbered alone, then shifted by the rows of the group in earlier parts.
    """
    group = list(group)
    counts = df.groupBy(*group, "_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select(*group, "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_shift"))
    inside = F.row_number().over(Window.partitionBy(*group, "_part").orderBy(*order))
    return (df.withColumn("_inside", inside).join(shifts, [*group, "_part"])
            .withColumn(out, F.col("_shift") + F.col("_inside") - 1).drop("_shift", "_inside"))
