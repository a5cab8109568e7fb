"""Keep the first row per key under an explicit order.

Written as an aggregation rather than a ``row_number`` window: the minimum of
a struct whose leading fields are the order columns picks the same row, and
an aggregation combines map-side before the shuffle, so a key repeated in a
third of all documents costs one partial row per task instead of one huge
window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` tuple.

    ``order`` columns must be non-NULL and, together with ``keys``, unique per
    row for the choice to be deterministic.  Output columns keep the input's
    names and order.
    """
    keys = list(keys)
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)],
                      *[F.col(c) for c in rest]).alias("w")
    picked = df.groupBy(*keys).agg(F.min(packed).alias("w"))
    return picked.select(
        *[F.col(c) if c in keys else (F.col(f"w.o{order.index(c)}").alias(c) if c in order
                                      else F.col(f"w.{c}")) for c in df.columns]
    )
