"""Best-fit packing of token sequences, planned over a histogram of lengths.

Documents of equal length are alike to a packer, so best fit runs over the count
of each length instead of over documents: at most as many numbers as a sequence
has tokens, whatever the size of the corpus.  The plan says which ranks of each
length go where; each document then takes its planned slot by its rank among the
documents of its length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.encoding import encoder, tokenizer_file
from paddock.llm.tables import numbered, stored

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


class Run(NamedTuple):
    """Items ``rank``, ``rank + 1``, ... of one length, ``each`` to a sequence from ``sequence`` on."""

    length: int
    rank: int
    sequence: int
    each: int
    offset: int


def plan_best_fit(counts: dict[int, int], capacity: int) -> list[Run]:
    """Best fit, longest first, over ``counts`` items of each length.

    An item goes to the open sequence with the least room that still holds it.
    Open sequences with equal room are kept as ranges of numbers, and a whole
    range is filled at once, so the plan's size depends on ``capacity`` alone.
    """
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens -> (first sequence, how many)
    rooms: list[int] = []
    runs, following = [], 0

    def leave(free: int, first: int, n: int) -> None:
        if n and free:
            if free not in room:
                room[free] = []
                insort(rooms, free)
            room[free].append((first, n))

    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                free = rooms[at]
                first, n = room[free].pop()
                if not room[free]:
                    del room[free], rooms[at]
            else:
                free, first, n = capacity, following, -(-left // (capacity // length))
                following += n
            each = free // length
            full, rest = min(n, left // each), 0
            if full < n:
                rest = left - full * each
            runs.append(Run(length, rank, first, each, capacity - free))
            leave(free - each * length, first, full)
            if rest:
                leave(free - rest * length, first + full, 1)
            leave(free, first + full + bool(rest), n - full - bool(rest))
            rank += full * each + rest
            left -= full * each + rest
    return runs


def document_pieces(docs: DataFrame, capacity: int, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """The ids of each text and an end id, cut into pieces of at most ``capacity``.

    All pieces but the first are full.  A null text counts as empty.  ``ids`` holds
    little-endian unsigned 32-bit numbers.
    """
    path = tokenizer or tokenizer_file(BYTE_TOKENIZER)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encoder(path).encode(text) + end
                n = len(ids) // 4
                starts = [0, *range((n - 1) % capacity + 1, n, capacity)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], n])):
                    rows.append((doc_id, piece, a, b - a, ids[4 * a:4 * b]))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"]).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(cut, PIECES)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``.

    Every row gets a place; places in a sequence do not overlap and leave no gap.
    All other columns stay.
    """
    kept = stored(pieces.withColumn("_part", F.spark_partition_id())
                  .withColumn("_row", F.monotonically_increasing_id()), "pieces")
    counts = {r["length"]: r["count"] for r in kept.groupBy("length").count().collect()}  # one row for each length
    runs = sorted(plan_best_fit(counts, capacity))
    length, rank, sequence, each, offset = np.array(runs, "int64").reshape(-1, 5).T
    first = np.searchsorted(length, np.arange(capacity + 2))  # where the runs of a length begin

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        n, r = lengths.to_numpy("int64"), ranks.to_numpy("int64")
        run = np.empty(len(n), "int64")
        for value in np.unique(n):
            rows = n == value
            a, b = first[value], first[value + 1]
            run[rows] = a + np.searchsorted(rank[a:b], r[rows], "right") - 1
        r = r - rank[run]
        return pd.DataFrame({"sequence_id": sequence[run] + r // each[run], "offset": offset[run] + r % each[run] * n})

    ranked = numbered(kept, ["length"], ["_row"], "_rank").withColumn("_place", place("length", "_rank"))
    return ranked.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def packed_documents(docs: DataFrame, capacity: int = 1024, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its ids."""
    pieces = document_pieces(docs, capacity, tokenizer).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(pieces, capacity)
