"""Keyed tables kept by a stream as one folder of rows for each micro-batch.

A micro-batch is reduced to one row for each key and written to its own folder,
``epoch=<id>``.  Rows written before are never touched: a batch costs what the batch
holds, and a stop in the middle of one loses nothing, for the batch is replayed under
the same id and replaces its own folder alone.  Reading merges the batches:

* keep-first: among all rows of a key, the smallest order wins;
* latest: the row of the latest batch wins, for totals that replace each other.

The id counts up in the stream's progress folder, so a table and the progress of
its stream belong together.  ``compact`` merges many small batches into one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.keep_first import keep_first

EPOCH = "epoch"


def write_batch(batch: DataFrame, epoch: int, path: str, keys: Sequence[str], order: Sequence[str] | None = None) -> None:
    """Store a micro-batch; with ``order`` only the first row of each key, else it has one row for each."""
    if order is not None:
        batch = keep_first(batch, list(keys), list(order))
    batch.write.mode("overwrite").parquet(f"{path}/{EPOCH}={epoch}")


def read_keyed(spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[str] | None = None) -> DataFrame | None:
    """The table as merged from its batches, or None before the first one."""
    try:
        rows = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    if order is not None:
        return keep_first(rows, list(keys), list(order)).drop(EPOCH)
    return keep_first(rows.withColumn("_age", -F.col(EPOCH)), list(keys), ["_age"]).drop("_age", EPOCH)


def compact(spark: SparkSession, path: str, to: str, keys: Sequence[str], order: Sequence[str] | None = None) -> None:
    """Write the merged table to the new folder ``to`` as its latest batch.

    A stopped stream can go on there with the progress it has.
    """
    merged = read_keyed(spark, path, keys, order)
    if merged is not None:
        latest = spark.read.parquet(path).agg(F.max(EPOCH)).first()[0]
        merged.write.mode("errorifexists").parquet(f"{to}/{EPOCH}={latest or 0}")
