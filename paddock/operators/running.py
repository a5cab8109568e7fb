"""Running totals that stay balanced when one key holds a large share of rows.

A plain ``sum().over(partitionBy(key).orderBy(...))`` sends every row of a
key to one task.  Here the leading order columns cut each key into segments:

1. segment sums come from an aggregation (combined map-side);
2. the exclusive prefix of those sums, per key, is a window over the small
   segment table;
3. rows get a running sum within their segment (a window partitioned by key
   *and* segment, so a hot key spreads over many tasks) plus the offset of
   the segments before it.

NULL values are ignored and the total stays NULL while every value so far is
NULL, as with SQL ``sum`` over a window frame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _order_cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    segments: Sequence[str],
    within: Sequence[str | Column],
    value: str,
    out: str,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Add ``out`` = running sum of ``value`` per ``keys``.

    Rows are ordered by ``segments`` (plain columns, ascending) and then by
    ``within``.  Segments pay off only where a key's rows grow with the data;
    without them it is a plain window.  Ties on the full order follow SQL ROWS-frame semantics.

    With segments, ``labels`` (one of the keys and further columns) adds its columns, as an
    inner join by that key would.  It meets the few segments, so a hot key's rows stay spread.
    """
    keys, segments = list(keys), list(segments)
    if not segments:
        w = Window.partitionBy(*keys).orderBy(*_order_cols(within)).rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        return df.withColumn(out, F.sum(value).over(w).cast("double"))

    # Join keys that cannot be NULL (value plus a NULL flag), computed before
    # the row window so the window's shuffle also serves the offset join.
    proxies, names = [], []
    for c in [*keys, *segments]:
        dt = df.schema[c].dataType
        filler = F.lit("") if isinstance(dt, T.StringType) else F.lit(0).cast(dt)
        proxies += [F.coalesce(F.col(c), filler).alias(f"_v_{c}"), F.col(c).isNull().alias(f"_n_{c}")]
        names += [f"_v_{c}", f"_n_{c}"]
    keyed = df.select("*", *proxies)
    key_names = names[: 2 * len(keys)]

    seg = keyed.groupBy(*names).agg(F.sum(value).alias("_seg_sum"))
    seg_order = [x for c in segments for x in (F.col(f"_n_{c}").desc(), F.col(f"_v_{c}"))]
    prior = Window.partitionBy(*key_names).orderBy(*seg_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = seg.select(*names, F.sum("_seg_sum").over(prior).alias("_offset"))

    added = []
    if labels is not None:
        key = next(c for c in keys if c in labels.columns)
        added = [c for c in labels.columns if c != key]
        offsets = offsets.join(labels.select(
            F.col(key).alias(f"_v_{key}"), F.lit(False).alias(f"_n_{key}"), *added), [f"_v_{key}", f"_n_{key}"])

    inner = Window.partitionBy(*names).orderBy(*_order_cols(within)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    rows = keyed.withColumn("_within", F.sum(value).over(inner))
    joined = rows.join(offsets, on=names, how="inner")
    total = F.when(F.col("_offset").isNull() & F.col("_within").isNull(), F.lit(None)).otherwise(
        F.coalesce(F.col("_offset"), F.lit(0.0)) + F.coalesce(F.col("_within"), F.lit(0.0)))
    return joined.select(*df.columns, *added, total.cast("double").alias(out))
