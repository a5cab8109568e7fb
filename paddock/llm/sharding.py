"""Shards of near-equal size from a range partition with sampled splitters.

Rows are ordered by a key.  A sample of keys, drawn in proportion to the rows'
sizes, gives quantile boundaries of many small ranges; a range that is overfull all
the same, because one key is very common, is subdivided.  The ranges' exact sizes
then say where in the whole order each range begins, and with that each row finds
its shard and its place there within its range alone.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.tables import numbered, stored


def shard_by_size(rows: DataFrame, key: str, size: str, order: Sequence[str], shards: int,
                  ranges_per_shard: int = 8, rows_per_range: int = 1_000_000, draws_per_range: int = 32,
                  seed: int = 7) -> DataFrame:
    """Add ``shard`` (int) and ``slot`` (long, gapless from 0 in each shard).

    ``key`` is a 64-bit number.  Rows of one key stay together unless they exceed
    the size of a range, so shards differ from the mean by about an eighth at most,
    and usually far less.  ``order`` breaks ties, so that results repeat.  Sizes are
    not negative.  ``rows`` is read several times: store what is costly to compute.

    A range is one task's work, so there are as many as keep it near
    ``rows_per_range`` rows, and at least ``ranges_per_shard`` for each shard.
    """
    total, n = rows.agg(F.coalesce(F.sum(size), F.lit(0)), F.count(F.lit(1))).first()
    total = int(total)
    ranges = max(shards * ranges_per_shard, -(-n // rows_per_range))
    fair = max(1, total // ranges)
    drawn = rows.where(F.rand(seed) * total < F.col(size) * (ranges * draws_per_range)).select(key)
    keys = np.sort(np.array([r[0] for r in drawn.collect()], "int64"))  # about ``draws_per_range`` for each range
    splitters = np.unique(keys[draws_per_range::draws_per_range])

    @F.pandas_udf("int")
    def range_of(values: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, values.to_numpy("int64"), "right").astype("int32"))

    ranged = rows.withColumn("_range", range_of(key))
    sizes = {r["_range"]: r["bytes"] for r in ranged.groupBy("_range").agg(F.sum(size).alias("bytes")).collect()}
    overfull = [r for r, n in sizes.items() if n > 2 * fair]
    # keys that fill a range alone: no more than there are ranges
    hot = (ranged.where(F.col("_range").isin(overfull)).groupBy(key).agg(F.sum(size).alias("bytes"))
           .where(F.col("bytes") > fair).orderBy(key).collect())
    spark = rows.sparkSession
    parts, first = [], 1
    for r in hot:
        n = -(-int(r["bytes"]) // fair)
        parts.append((r[key], first, n))
        first += n
    split = spark.createDataFrame(parts, f"{key} bigint, _first bigint, _parts bigint")
    dealt = (ranged.join(F.broadcast(split), key, "left")
             .withColumn("_split", F.coalesce(F.col("_first") + F.pmod(F.xxhash64(*order), "_parts"), F.lit(0)))
             .drop("_first", "_parts"))

    # a few rows for each range, in the order of the ranges
    totals = sorted(map(tuple, dealt.groupBy("_range", "_split").agg(F.sum(size)).collect()))
    begins = np.cumsum([0, *(n for _, _, n in totals)]).tolist()
    places = spark.createDataFrame([(a, b, part, begins[part]) for part, (a, b, _) in enumerate(totals)],
                                   "_range int, _split bigint, _part int, _begin bigint")
    unit = Window.partitionBy("_part")
    before = F.coalesce(F.sum(size).over(unit.orderBy(key, *order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    position = F.when(F.col("_split") > 0, F.col("_at")).otherwise(
        F.min("_at").over(Window.partitionBy("_part", key)))
    placed = (dealt.join(F.broadcast(places), ["_range", "_split"])
              .withColumn("_at", F.col("_begin") + before).withColumn("_at", position)
              .withColumn("shard", F.least(F.floor(F.col("_at") / max(1, total) * shards), F.lit(shards - 1)).cast("int")))
    return numbered(placed, ["shard"], [key, *order], "slot").select(*rows.columns, "shard", "slot")


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Documents in shards of near-equal bytes, equal texts together as far as they fit.

    A document's size is its text's UTF-8 bytes plus 16; a null text has none.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select(
        "doc_id", (F.octet_length(text) + F.lit(16)).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.xxhash64(text).alias("_text")), "document-sizes")
    return shard_by_size(rows, "_text", "size", ["doc_id"], shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
