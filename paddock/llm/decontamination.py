"""Benchmark items inside training documents, found by containment of word shingles.

A short item inside a long document is a tiny part of it, so their similarity says
nothing; what counts is the share of the item's shingles that the document holds.
Items are searched by MinHash signatures partitioned by size: the signature of an
item with n shingles is its smallest hashes, just more of them than a document may
lack at the wanted containment.  A document that holds enough of the item therefore
holds at least one signature hash, for items of every size.  Candidates are verified
by exact containment of the shingles themselves.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.words import WORD_HASHES

MATCHES = "doc_id bigint, item_id bigint, n_shingles int, n_found int"
_MIX = np.uint64(0x9E3779B97F4A7C15)  # odd, so that multiplying by it loses nothing


def _split(text: str | None) -> list[bytes]:
    return text.lower().encode().split() if text else []


def _hashes(words: list[bytes], size: int) -> np.ndarray:
    """A hash of each run of ``size`` words (of all words, if they are fewer)."""
    each = np.fromiter(map(WORD_HASHES.__getitem__, words), "uint64", len(words))
    size = min(size, len(words))
    out = np.zeros(len(words) - size + 1 if words else 0, "uint64")
    for i in range(size):
        out = (out ^ each[i:i + len(out)]) * _MIX
        out ^= out >> np.uint64(29)
    return out


class _Items:
    """Signatures and shingles of a batch of benchmark items."""

    def __init__(self, rows: list, size: int, containment: float):
        self.size = size
        self.shingles: dict[int, tuple[int, frozenset]] = {}
        owners = defaultdict(list)
        for number, (item, text) in enumerate(rows):
            words = _split(text)
            if not words:
                continue
            length = min(size, len(words))
            shingles = frozenset(tuple(words[i:i + length]) for i in range(len(words) - length + 1))
            self.shingles[number] = (item, length, int(np.ceil(containment * len(shingles) - 1e-9)), shingles)
            hashes = np.unique(_hashes(words, size))
            lacking = len(shingles) - self.shingles[number][2]
            for value in hashes[:lacking + 1].tolist():
                owners[length, value].append(number)
        self.owners = dict(owners)
        self.signatures = {length: np.array(sorted(v for n, v in owners if n == length), "uint64")
                           for length in {n for n, _ in owners}}

    def found(self, text: str | None) -> Iterator[tuple[int, int, int]]:
        """Items held by a text: item, its shingles and how many of them the text has."""
        words = _split(text)
        numbers = set()
        for length, signatures in self.signatures.items():
            if len(words) >= length:
                hashes = _hashes(words, length)
                at = np.searchsorted(signatures, hashes)
                hit = hashes[signatures[np.minimum(at, len(signatures) - 1)] == hashes]
                numbers.update(n for v in set(hit.tolist()) for n in self.owners[length, v])
        texts = {}
        for number in sorted(numbers):
            item, length, needed, shingles = self.shingles[number]
            if length not in texts:
                texts[length] = set(zip(*(words[i:] for i in range(length))))
            held = len(shingles & texts[length])
            if held >= needed:
                yield item, len(shingles), held


def _shared_items(spark: SparkSession, benchmark: DataFrame, size: int, containment: float,
                  batch_bytes: int) -> Iterator[Broadcast]:
    """The benchmark's items for the tasks, in batches of about ``batch_bytes`` of text."""
    items = benchmark.where("text is not null").select("item_id", "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    batches = -(-total // batch_bytes) or 1
    for number in range(batches):
        batch = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(batches)) == number)
        yield spark.sparkContext.broadcast(_Items([tuple(r) for r in batch.collect()], size, containment))


def leaked_items(docs: DataFrame, benchmark: DataFrame, size: int = 5, containment: float = 0.8,
                 batch_bytes: int = 16_000_000) -> DataFrame:
    """Pairs (doc_id, item_id) where the document holds enough of the item's ``size``-word shingles.

    Words are lower-cased and cut at white space.  An item with fewer words is one
    shingle of all of them; items and documents without words match nothing.
    Repeated items and documents give repeated rows.

    Items go to the tasks in batches of about ``batch_bytes`` of text, and the
    documents are read once for each batch, so a benchmark of any size fits.
    """
    found = None
    for shared in _shared_items(docs.sparkSession, benchmark, size, containment, batch_bytes):

        def search(frames: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            for frame in frames:
                rows = [(doc, *match) for doc, text in zip(frame["doc_id"], frame["text"])
                        for match in shared.value.found(text)]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "n_shingles", "n_found"]).astype(
                    {"doc_id": "Int64", "item_id": "Int64"})

        matches = docs.select("doc_id", "text").mapInPandas(search, MATCHES)
        found = matches if found is None else found.unionByName(matches)
    return found


def _clean(text: Column, shared: Broadcast) -> Column:
    """Whether the text holds none of the items."""

    @F.pandas_udf("boolean")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([next(shared.value.found(t), None) is None for t in texts], dtype="bool")

    return clean(text)


def without_leaks(docs: DataFrame, benchmark: DataFrame, size: int = 5, containment: float = 0.8,
                  batch_bytes: int = 16_000_000) -> DataFrame:
    """The documents that hold no benchmark item.

    Each row is judged by its own text, so rows without doc_id are searched too, and
    a clean one stays although another with its doc_id goes.
    """
    for shared in _shared_items(docs.sparkSession, benchmark, size, containment, batch_bytes):
        docs = docs.where(_clean(F.col("text"), shared))
    return docs
