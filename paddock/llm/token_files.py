"""Token ids in binary files that spend only the bits a vocabulary needs.

A file holds blocks of packed ids, then an index, then the index's length:

* 64 ids of ``width`` bits fill exactly ``width`` 64-bit words, so blocks are packed
  and unpacked with whole-array shifts;
* the index has each block's place and first id, and each document's id and first
  id, so any range of ids is read by unpacking its blocks alone.

Spark sorts the documents by doc_id over many files.  A task that is run again
writes a new file; only the files that successful tasks report are in the list.
"""

from __future__ import annotations

import io
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.encoding import encoder, tokenizer_file
from paddock.llm.packing import BYTE_TOKENIZER
from paddock.llm.tables import shared_folder, stored

MAGIC = b"IDS1"
BLOCK_IDS = 1 << 18
FILES = "file string, part int, n_documents bigint, n_ids bigint"


def bits_for(vocabulary: int) -> int:
    """The fewest bits that hold every id below ``vocabulary``."""
    return max(1, (vocabulary - 1).bit_length())


def pack_ids(ids: np.ndarray, width: int) -> bytes:
    """Ids of ``width`` bits each, least significant first, filled up with zeros to a multiple of 64 ids."""
    groups = np.zeros((-(-len(ids) // 64), 64), "uint64")
    groups.ravel()[:len(ids)] = ids
    words = np.zeros((len(groups), width), "<u8")
    for i in range(64):
        word, shift = divmod(i * width, 64)
        words[:, word] |= groups[:, i] << np.uint64(shift)
        if shift + width > 64:
            words[:, word + 1] |= groups[:, i] >> np.uint64(64 - shift)
    return words.tobytes()


def unpack_ids(packed: bytes, n: int, width: int) -> np.ndarray:
    """The first ``n`` ids of a block."""
    words = np.frombuffer(packed, "<u8").reshape(-1, width)
    ids = np.empty((len(words), 64), "<u4")
    mask = np.uint64((1 << width) - 1)
    for i in range(64):
        word, shift = divmod(i * width, 64)
        value = words[:, word] >> np.uint64(shift)
        if shift + width > 64:
            value = value | words[:, word + 1] << np.uint64(64 - shift)
        ids[:, i] = value & mask
    return ids.ravel()[:n]


def _opened(path: str, mode: str):
    """A file in any store that Arrow knows: local, HDFS, S3, GCS."""
    from pyarrow import fs

    store, name = fs.FileSystem.from_uri(path)
    if mode == "write":
        store.create_dir(name.rpartition("/")[0], recursive=True)
        return store.open_output_stream(name)
    return store.open_input_file(name)


class TokenWriter:
    """Writes documents one after the other, holding one block in memory."""

    def __init__(self, path: str, width: int):
        self.out, self.width = _opened(path, "write"), width
        self.out.write(MAGIC + struct.pack("<I", width))
        self.place, self.n_ids, self.waiting, self.n_waiting = 8, 0, [], 0
        self.blocks, self.documents = [], []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.documents.append((0 if doc_id is None else doc_id, doc_id is not None, self.n_ids))
        self.n_ids += len(ids)
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= BLOCK_IDS:
            self._flush()

    def _flush(self) -> None:
        if self.n_waiting:
            packed = pack_ids(np.concatenate(self.waiting), self.width)
            self.out.write(packed)
            self.blocks.append((self.place, self.n_ids - self.n_waiting))
            self.place += len(packed)
            self.waiting, self.n_waiting = [], 0

    def close(self) -> None:
        self._flush()
        index = io.BytesIO()
        np.savez(index, blocks=np.array([*self.blocks, (self.place, self.n_ids)], "int64"),
                 documents=np.array(self.documents, "int64").reshape(-1, 3))
        self.out.write(index.getvalue() + struct.pack("<Q", index.tell()))
        self.out.close()


class TokenReader:
    """Reads any range of a file's ids."""

    def __init__(self, path: str):
        self.file = _opened(path, "read")
        magic, self.width = struct.unpack("<4sI", self.file.read_at(8, 0))
        if magic != MAGIC:
            raise ValueError(f"{path} holds no packed ids")
        end = self.file.size() - 8
        length, = struct.unpack("<Q", self.file.read_at(8, end))
        index = np.load(io.BytesIO(self.file.read_at(length, end - length)))
        self.places, self.firsts = index["blocks"].T
        self.documents = index["documents"]
        self.last = (-1, np.empty(0, "<u4"))

    def _block(self, number: int) -> np.ndarray:
        if self.last[0] != number:
            place, after = self.places[number:number + 2].tolist()
            self.last = (number, unpack_ids(self.file.read_at(after - place, place),
                                            int(self.firsts[number + 1] - self.firsts[number]), self.width))
        return self.last[1]

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``."""
        if start >= stop:
            return np.empty(0, "<u4")
        low = int(np.searchsorted(self.firsts, start, "right")) - 1
        high = int(np.searchsorted(self.firsts, stop, "left"))
        return np.concatenate([self._block(b)[max(0, start - int(self.firsts[b])):stop - int(self.firsts[b])]
                               for b in range(low, high)])

    def each(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Every document's id, first id's place in the file, and ids."""
        stops = [*self.documents[1:, 2].tolist(), int(self.firsts[-1])]
        for (doc_id, known, start), stop in zip(self.documents.tolist(), stops):
            yield doc_id if known else None, start, self.ids(start, stop)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Write the ids of all documents in ascending doc_id order and return the list of files.

    Each text is followed by ``end_id``; a null text counts as empty.  Documents
    without doc_id come first.  The list gives each file's place in the order, its
    documents and ids, and ``first_id``: the ids in all files before it.
    """
    path = tokenizer or tokenizer_file(BYTE_TOKENIZER)
    width = bits_for(max(end_id + 1, encoder(path).tokenizer.get_vocab_size()))
    end = np.array([end_id], "<u4")

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        file, part, out = f"{folder}/{uuid.uuid4().hex}.ids", 0, None
        for frame in frames:
            for doc_id, text, part in frame[["doc_id", "text", "part"]].itertuples(index=False):
                out = out or TokenWriter(file, width)
                out.add(None if pd.isna(doc_id) else int(doc_id), np.concatenate([encoder(path).ids(text), end]))
        if out:
            out.close()
            yield pd.DataFrame([(file, part, len(out.documents), out.n_ids)],
                               columns=["file", "part", "n_documents", "n_ids"])

    # by text within a doc_id, so that one shared by very many rows is spread over files too
    order = ["doc_id", F.xxhash64("text")]
    ordered = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order).select(
        F.col("doc_id").cast("string"), "text", F.spark_partition_id().alias("part"))
    files = stored(ordered.mapInPandas(write, FILES), "token-files")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    return files.withColumn("first_id", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """The documents of a list of files: doc_id, ``start`` (ids of all documents before it) and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit numbers.
    """

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for file, first in zip(frame["file"], frame["first_id"]):
                rows, size = [], 0
                for doc_id, start, ids in TokenReader(file).each():
                    rows.append((doc_id, first + start, ids.tobytes()))
                    size += 4 * len(ids)
                    if size > 8_000_000:
                        yield _rows(rows)
                        rows, size = [], 0
                yield _rows(rows)

    n = max(1, files.count())
    return files.select("file", "first_id").repartition(n).mapInPandas(read, "doc_id bigint, start bigint, ids binary")


def _rows(rows: list) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["doc_id", "start", "ids"]).astype({"doc_id": "Int64", "start": "int64"})


def round_trip(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write all documents' ids, read the files back and return each document's place and checksum."""
    files = write_token_files(docs, shared_folder(docs.sparkSession, "ids"), tokenizer)
    return read_token_files(files).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
