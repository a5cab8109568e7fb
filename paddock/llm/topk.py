"""Exact top-k inner products over a bit-sliced index.

The index cuts the vectors into blocks and keeps, for each attribute and each bit
of its quantised value, one bitmap over the block's rows.  A query's score is a
weighted sum of attributes, so it is computed for all rows at once by adding
bitmaps with carries.  The best rows are then read off the sum's slices from the
most significant down.  The sum lacks the bits that quantising dropped, which can
move a score by a known amount at most: rows within that amount of the boundary
are resolved with the exact product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.tables import stored

BLOCK_ROWS = 16_384
DROPPED = 3  # low bits that are left out of the slices
LARGEST = 1 << 62  # whole numbers beyond it do not fit the index
BLOCK = "ids binary, vectors binary, width int"


def _packed(rows: DataFrame, block_rows: int) -> DataFrame:
    """Rows (vec_id, components array<bigint>) gathered into blocks, one row for each."""

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), block_rows):
                part = frame[at:at + block_rows]
                width = max(1, *map(len, part["components"]))
                vectors = np.zeros((len(part), width), "<i8")
                for row, values in zip(vectors, part["components"]):
                    row[:len(values)] = values
                yield pd.DataFrame({"ids": [part["vec_id"].to_numpy("<i8").tobytes()], "vectors": [vectors.tobytes()],
                                    "width": [width]})

    return rows.mapInPandas(pack, BLOCK)


def _unpacked(ids: bytes, vectors: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(ids, "<i8"), np.frombuffer(vectors, "<i8").reshape(-1, width)


class BitSlices:
    """Bitmaps of a block's quantised attributes: ``slices[attribute, bit]`` holds a bit for each row."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors, self.rows = ids, vectors, len(ids)
        bits = int(np.abs(self.vectors).max(initial=1)).bit_length()
        self.largest_bits = bits
        self.base = 1 << bits  # added to every value, to make it positive
        self.bits = max(1, bits + 1 - DROPPED)
        words = -(-self.rows // 64)
        values = np.zeros((vectors.shape[1], words * 64), "int64")
        values[:, :self.rows] = (self.vectors.T + self.base) >> DROPPED
        self.slices = np.stack([np.packbits(values >> b & 1, axis=1, bitorder="little").view("uint64")
                                for b in range(self.bits)], axis=1)
        self.present = np.packbits(np.arange(words * 64) < self.rows, bitorder="little").view("uint64")

    def sums(self, query: np.ndarray) -> list[np.ndarray]:
        """Slices, least significant first, of the sum of |weight| x attribute.

        For a negative weight the attribute's bits are inverted, which turns
        the value v into the largest value less v.
        """
        columns: list[list[np.ndarray]] = []
        for bit in range(int(np.abs(query).max()).bit_length()):
            weighted = np.nonzero(np.abs(query) >> bit & 1)[0]
            if not len(weighted):
                continue
            flip = np.where(query[weighted] < 0, ~np.uint64(0), np.uint64(0))[:, None]
            for b in range(self.bits):
                while len(columns) <= bit + b:  # places that no weight reaches stay empty
                    columns.append([])
                columns[bit + b].append(self.slices[weighted, b] ^ flip)
        out, at = [], 0
        while at < len(columns):  # add three bitmaps at a time: a sum here, a carry in the next column
            if at + 1 == len(columns):
                columns.append([])
            maps = np.concatenate(columns[at]) if columns[at] else self.present[None] & np.uint64(0)
            while len(maps) > 1:
                if len(maps) == 2:
                    columns[at + 1].append(maps[:1] & maps[1:])
                    maps = maps[:1] ^ maps[1:]
                    break
                third = len(maps) // 3
                a, b, c = maps[:third], maps[third:2 * third], maps[2 * third:3 * third]
                half = a ^ b
                columns[at + 1].append(a & b | half & c)
                maps = np.concatenate([half ^ c, maps[3 * third:]])
            out.append(maps[0])
            at += 1
            if at + 1 == len(columns) and not columns[at]:
                break
        return out

    def _kth(self, sums: list[np.ndarray], k: int) -> int:
        """The k-th largest sum, found from the most significant slice down."""
        value, tied, above = 0, self.present, 0
        for bit in range(len(sums) - 1, -1, -1):
            ones = tied & sums[bit]
            n = int(np.bitwise_count(ones).sum())
            if above + n >= k:
                tied, value = ones, value | 1 << bit
            else:
                tied, above = tied & ~sums[bit], above + n
        return value

    def _at_least(self, sums: list[np.ndarray], value: int) -> np.ndarray:
        """The rows whose sum is ``value`` or more."""
        above, tied = np.zeros_like(self.present), self.present
        for bit in range(len(sums) - 1, -1, -1):
            if value >> bit & 1:
                tied = tied & sums[bit]
            else:
                above, tied = above | tied & sums[bit], tied & ~sums[bit]
        return np.nonzero(np.unpackbits((above | tied).view("uint8"), bitorder="little"))[0]

    def _scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Exact products; one that does not fit 64 bits raises OverflowError."""
        vectors = self.vectors[rows]
        if float(1 << self.largest_bits) * np.abs(query).astype(float).sum() < 2 ** 63:
            return vectors @ query
        return np.array((vectors.astype(object) @ query.astype(object)).tolist(), "int64")

    def best(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact scores of the k best rows but the query's own; ties go to smaller ids."""
        rows = np.arange(self.rows)
        query = np.pad(query, (0, max(0, self.vectors.shape[1] - len(query))))[:self.vectors.shape[1]].astype("int64")
        k_own = k + int((self.ids == own).sum())
        if k_own < self.rows and query.any():
            sums = self.sums(query)
            # the bits left out add up to less than this, in units of the slices
            slack = sum(map(abs, query.tolist()))
            rows = self._at_least(sums, max(0, self._kth(sums, k_own) - slack))
        rows = rows[self.ids[rows] != own]
        scores, ids = self._scores(rows, query), self.ids[rows]
        order = np.lexsort((ids, -scores))[:k]
        return ids[order], scores[order]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For each query the ``k`` rows of ``vectors`` with the highest inner products, but its own.

    Both take columns vec_id and components (array<bigint>).  Shorter vectors count
    as filled with zeros.  Rows whose vec_id equals the query's are its own.  A query that
    occurs repeatedly is answered once; repeated rows of ``vectors`` count each time.
    Returns query_id, rank (from 1), vec_id, score; ties go to the smaller vec_id.

    Every block of queries meets every block of vectors, and only ``k`` rows for
    each query leave such a meeting.
    """
    blocks = stored(_packed(vectors, block_rows), "vector-blocks")
    asked = stored(_packed(queries.distinct(), 1024), "query-blocks").toDF("query_ids", "query_vectors", "query_width")

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, index = None, None
        for frame in frames:
            for row in frame.itertuples():
                if last != row.ids:
                    last, index = row.ids, BitSlices(*_unpacked(row.ids, row.vectors, row.width))
                found = [(own, *index.best(query, own, k))
                         for own, query in zip(*_unpacked(row.query_ids, row.query_vectors, row.query_width))]
                yield pd.DataFrame({"query_id": np.repeat([f[0] for f in found], [len(f[1]) for f in found]),
                                    "vec_id": np.concatenate([f[1] for f in found]),
                                    "score": np.concatenate([f[2] for f in found])})

    pairs = blocks.repartition(max(1, blocks.count())).crossJoin(asked)  # a task for each block of vectors
    found = pairs.mapInPandas(search, "query_id bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def components(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Vectors as whole numbers, floor(scale x component).

    Rows take no part without vec_id, without components, or with one that is null or
    not finite.  A number of 2^62 or more fails the job, and so does a score beyond 64 bits.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    fits = F.forall("embedding", lambda x: F.abs(x.cast("double") * scale) < LARGEST)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.where("vec_id is not null and embedding is not null").where(sound).select(
        "vec_id", F.when(fits, whole).otherwise(F.raise_error(F.lit("a scaled component is 2^62 or more"))).alias("components"))


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS v FROM embeddings
    WHERE vec_id IS NOT NULL AND embedding IS NOT NULL
      AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM vectors q, vectors c WHERE q.vec_id % 100 = 0 AND c.vec_id <> q.vec_id),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank FROM scored)
SELECT query_id, rank, vec_id, score FROM ranked WHERE rank <= 10
"""


def nearest_embeddings(embeddings: DataFrame, k: int = 10, every: int = 100) -> DataFrame:
    """The nearest neighbours of every row whose vec_id is divisible by ``every``, among all rows."""
    vectors = components(embeddings)
    return nearest(vectors, vectors.where(F.col("vec_id") % every == 0), k)
