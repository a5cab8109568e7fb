"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Comparing all fingerprints is out of the question, so they are embedded: each
fingerprint becomes the counts of set bits in its 32 segments.  One differing bit
changes one count by one, so the Manhattan distance between two embeddings never
exceeds the number of differing bits.  The embeddings lie on a grid, and two that
are at most two steps apart have a grid point at most one step from both.  An
equal-key join on those points is therefore the range join; it leaves few
candidates.  These are verified on the bits themselves: two fingerprints differ in at
most two bits exactly when some 64-bit value is at most one bit from both, and such a
value lies at a grid point that both reach.

All fingerprints around one value are linked to the smallest of them, which
connects what all their pairs would connect.  No pairs are formed, so thousands of
near copies cost thousands of rows, not millions.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.components import components
from paddock.llm.tables import stored

# for each value of a byte, its bits from the least significant on
BITS = np.unpackbits(np.arange(256, dtype="uint8")[:, None], axis=1, bitorder="little").astype("int64")


def fingerprint_of(text: str | None, words: int = 3) -> int:
    """The SimHash of the text's word shingles: each bit as in most of their hashes; 0 without words."""
    parts = text.encode().lower().split() if text else []  # bytes: A-Z and ASCII white space only
    if not parts:
        return 0
    joined = b" ".join(parts)
    starts = np.zeros(len(parts) + 1, "int64")
    np.cumsum([len(p) + 1 for p in parts], out=starts[1:])
    width = min(words, len(parts))
    ends = (starts[width:] - 1).tolist()
    starts = starts[:len(ends)].tolist()
    ones = np.zeros(64, "int64")
    for low, high in pairwise([*range(0, len(ends), 100_000), len(ends)]):  # bounded memory for any length
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts[low:high], ends[low:high])],
                          "<u8")
        places = hashes.view("uint8").reshape(-1, 8) + np.arange(0, 2048, 256)
        ones += (np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ BITS).ravel()
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, words: int = 3) -> Column:
    """``fingerprint_of`` as a column of signed 64-bit numbers."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint_of(t, words) for t in texts], "uint64").view("int64"))

    return of(text)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _cell(print_: Column) -> Column:
    """The embedding as one number: each 2-bit segment holds its own count of set bits."""
    odd = F.lit(0x5555555555555555)
    low, high = print_.bitwiseAND(odd), F.shiftrightunsigned(print_, 1).bitwiseAND(odd)
    return low.bitwiseXOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def _cells_around(cell: Column) -> Column:
    """The grid point ``cell`` and all that are one step from it, as an array."""
    def steps(segment: int) -> Column:
        count = F.shiftrightunsigned(cell, 2 * segment).bitwiseAND(F.lit(3))
        less, more = (cell.bitwiseXOR(F.lit(_signed(change << 2 * segment))) for change in (1, 3))
        # a count of 1 goes to 0 and to 2; of the others, 0 differs from 1 in one bit and 2 in both
        return F.when(count == 1, F.array(less, more)).when(count == 0, F.array(less)).otherwise(F.array(more))

    return F.flatten(F.array(F.array(cell), *map(steps, range(32))))


def links_within_two_bits(prints: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``print`` values at most two bits apart."""
    own = F.col("print")
    # each row becomes about 49: deal them out before, however few files hold them
    prints = prints.repartition(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")), "print")
    visits = prints.select("print", _cell(own).alias("cell")).select("print", F.explode(_cells_around(F.col("cell"))).alias("cell"))
    # rows meet by cell; what follows needs no further shuffle
    cell = Window.partitionBy("cell")
    met = (visits.withColumn("_low", F.min("print").over(cell)).withColumn("_high", F.max("print").over(cell))
           .where("_low < _high"))
    # of the values at most one bit from the fingerprint, those at this cell
    near = F.array(own, *[own.bitwiseXOR(F.lit(_signed(1 << bit))) for bit in range(64)])
    values = met.select("print", "cell", F.explode(F.filter(near, lambda value: _cell(value) == F.col("cell"))).alias("value"))
    # at most 65 fingerprints lie within one bit of a value
    around = values.groupBy("cell", "value").agg(F.min("print").alias("b"), F.collect_set("print").alias("_all"))
    return around.where(F.size("_all") > 1).select(F.explode("_all").alias("a"), "b").where("a <> b")


def _rooted(prints: DataFrame) -> DataFrame:
    """Distinct ``print`` values with the ``root`` of each one's component."""
    roots = components(links_within_two_bits(prints)).withColumnRenamed("node", "print")
    return prints.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))


def near_duplicates(docs: DataFrame, words: int = 3) -> DataFrame:
    """Each document's fingerprint and the smallest doc_id reachable over links of at most two bits.

    Returns doc_id, ``fingerprint`` (16 hexadecimal digits) and ``component_id``.
    Texts without words have fingerprint zero and are linked like any other.
    Repeated rows stay.
    """
    marked = stored(docs.select("doc_id", fingerprint(F.col("text"), words).alias("print")), "fingerprints")
    prints = stored(marked.groupBy("print").agg(F.min("doc_id").alias("first")), "prints")
    rooted = _rooted(prints)
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(least, "root").select("print", "component_id")
    return marked.join(named, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, words: int = 3) -> DataFrame:
    """The documents without their near duplicates: the one with the smallest doc_id of each group stays.

    Rows are told apart by doc_id and text, so different texts that share a doc_id
    are judged each on its own.  One without doc_id stays only where its group has no other.
    """
    row = F.struct(F.col("doc_id").isNull().alias("_none"), F.col("doc_id").alias("_id"),
                   F.xxhash64("text").alias("_hash"))
    prints = stored(docs.select(fingerprint(F.col("text"), words).alias("print"), row.alias("row"))
                    .groupBy("print").agg(F.min("row").alias("first")), "prints")
    kept = _rooted(prints).groupBy("root").agg(F.min("first").alias("first")).select("first._id", "first._hash")
    # the input's columns travel in one, so that none clashes with those added here
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("own_id"), F.xxhash64("text").alias("own_hash"))
    same = Window.partitionBy("own_id", "own_hash").orderBy("own_id")
    return (rows.join(kept, F.col("own_id").eqNullSafe(F.col("_id")) & (F.col("own_hash") == F.col("_hash")), "left_semi")
            .withColumn("copy", F.row_number().over(same)).where("copy = 1").select("doc.*"))
