"""Which tokens of one tokenizer stand where those of another do.

Both tokenizers cut the same bytes.  Laid over each other in order of their starts,
their tokens fall into groups: one ends where a token starts at or beyond all that
came before it, which is where a token of either kind ends.  Within a group, tokens
overlap; those that also end together are linked.

How often a pair of ids is linked in the whole corpus tells which translation of a
token is usual.  Of two linked tokens one ends with the bytes of the other, so the
pairs that can occur follow from the vocabularies (324,297 for the two files used
here), whatever the corpus: their counts fit every worker.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.encoding import WORD_AND_TAIL, TextEncoder, tokenizer_file
from paddock.llm.tables import stored

KEPT = 200_000  # pieces of text whose ids a worker remembers, by each tokenizer
PART_BYTES = 500_000  # about so much text is aligned at once


class PieceEncoder(dict):
    """Maps a piece of text that follows a space to its ids by a sentencepiece model.

    A text can be cut wherever no token of the model holds the two characters beside the
    cut: before single spaces, and mostly between a word and its punctuation.  A piece
    whose tokens do not spell it out has None.
    """

    def __init__(self, path: str, limit: int, longest: int = 64):
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        self.limit, self.longest = limit, longest
        self.model = SentencePieceProcessor(model_file=path)
        names = [*map(self.model.id_to_piece, range(self.model.get_piece_size()))]
        self.spelled = [bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode()
                        for i, name in enumerate(names)]
        self.joined = {name[i:i + 2] for name in names for i in range(len(name) - 1)}
        self.tails: dict[str, bytes | None] = {}

    def _ids(self, piece: str) -> bytes | None:
        ids = self.model.encode(piece)
        sound = b"".join(map(self.spelled.__getitem__, ids)) == (" " + piece).encode()
        return array("I", ids).tobytes() if sound else None

    def __missing__(self, piece: str) -> bytes | None:
        parts = WORD_AND_TAIL.fullmatch(piece)
        if parts and parts[2] and parts[1][-1] + parts[2][0] not in self.joined:
            word, tail = self[parts[1]], self._tail(parts[1], parts[2])
            ids = None if word is None or tail is None else word + tail
        else:
            ids = self._ids(piece)
        if len(self) < self.limit and len(piece) <= self.longest:
            self[piece] = ids
        return ids

    def _tail(self, word: str, tail: str) -> bytes | None:
        """The ids of what follows a word without a space."""
        if tail not in self.tails:
            whole = self._ids(word + tail)
            ids = whole and whole[len(self[word] or b""):]
            if len(self.tails) >= self.limit // 10 or len(tail) > self.longest:
                return ids
            self.tails[tail] = ids
        return self.tails[tail]

    def encode_after_space(self, text: str) -> bytes | None:
        """The ids of a space and the text after it, or None if they do not spell it out."""
        pieces = text.split(" ")
        found = [*map(self.__getitem__, pieces if all(pieces) else [text])]
        return None if None in found else b"".join(found)


class TokenPairs:
    """Encodes texts by a byte-level tokenizer (A) and by a sentencepiece model (B)."""

    def __init__(self, a_path: str, b_path: str):
        self.a, self.b = TextEncoder(a_path, KEPT), PieceEncoder(b_path, KEPT)
        self.a.special = re.compile(r"(?!)")  # special tokens are plain text here

    def lengths(self) -> tuple[np.ndarray, np.ndarray]:
        """The number of bytes of every token; a byte-level tokenizer writes each byte as one letter."""
        names = map(self.a.tokenizer.id_to_token, range(self.a.tokenizer.get_vocab_size()))
        return np.array([*map(len, names)]), np.array([*map(len, self.b.spelled)])

    def encode(self, text: str | None) -> tuple[bytes, bytes]:
        """Both kinds of ids of a space and the text; none where they do not spell it out."""
        b = self.b.encode_after_space(text) if text else None
        return (b"", b"") if b is None else (self.a.encode_after_space(text), b)


@cache
def token_pairs(a_path: str, b_path: str) -> TokenPairs:
    """The worker process's encoder for two tokenizer files."""
    return TokenPairs(a_path, b_path)


def aligned(a_lengths: np.ndarray, b_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Align two sequences of tokens that cover the same bytes, given their lengths in bytes.

    Returns which A tokens start a group, as flags, and the links: indexes of the A and of
    the B tokens that end together.
    """
    a_ends, b_ends = np.cumsum(a_lengths), np.cumsum(b_lengths)
    ends = np.concatenate([a_ends, b_ends])
    starts = np.concatenate([a_ends - a_lengths, b_ends - b_lengths])
    order = np.lexsort((starts,))  # stable: of two that start together, A's comes first
    starts, of_b = starts[order], order >= len(a_ends)
    reached = np.maximum.accumulate(ends[order])
    breaks = np.ones(len(order), bool)
    np.greater_equal(starts[1:], reached[:-1], out=breaks[1:])
    # tokens overlap from each start to the next: one of A lies over one of B
    last = np.append(starts[1:] > starts[:-1], True)[:len(starts)]
    b_seen = np.cumsum(of_b)[last]
    over_a, over_b = np.flatnonzero(last) - b_seen, b_seen - 1
    linked = a_ends[over_a] == b_ends[over_b]
    return breaks[~of_b], over_a[linked], over_b[linked]


def _parts(frames: Iterator[pd.DataFrame], column: str) -> Iterator[pd.DataFrame]:
    """The rows of ``frames`` in parts of bounded size, by the bytes in ``column``."""
    for frame in frames:
        sizes = np.cumsum([len(x or "") for x in frame[column]])
        for _, part in frame.groupby(sizes // PART_BYTES):
            yield part


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The sum of each of the consecutive stretches of ``values``."""
    upto = np.append(0, np.cumsum(values, dtype="int64"))
    ends = np.cumsum(sizes)
    return upto[ends] - upto[ends - sizes]


def aligned_documents(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Each document's ids by both tokenizers, and which of its tokens are linked.

    Returns id (doc_id as text), ``a_ids`` and ``b_ids`` (little-endian unsigned 32-bit
    numbers), ``a_linked`` and ``b_linked`` (a byte for each token, 1 for linked ones, which
    also end a group; the first linked A token belongs to the first linked B token, and so
    on) and n_groups.  Texts that are null, empty or not spelled out by the sentencepiece
    model have no tokens.
    """

    def align(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = token_pairs(a_path, b_path)
        lengths = encoder.lengths()
        for part in _parts(frames, "text"):
            out = {"id": part["id"].to_numpy()}
            sides = [*zip(*map(encoder.encode, part["text"]))]
            # documents are laid end to end: where one ends, tokens of both kinds end
            ids = [np.frombuffer(b"".join(side), "<u4") for side in sides]
            starts, *links = aligned(*(table[i] for table, i in zip(lengths, ids)))
            for name, side, own, linked in zip("ab", sides, ids, links):
                flags = np.zeros(len(own), "uint8")
                flags[linked] = 1
                sizes = np.array([len(x) // 4 for x in side])
                flags, ends = flags.tobytes(), np.cumsum(sizes).tolist()
                out |= {f"{name}_ids": side, f"{name}_linked": [flags[end - n:end] for end, n in zip(ends, sizes.tolist())]}
                if name == "a":
                    out["n_groups"] = _sums(starts, sizes)
            yield pd.DataFrame(out)

    # ids travel as text: beside a null, numbers would become floats
    return (docs.select(F.col("doc_id").cast("string").alias("id"), "text").mapInPandas(
        align, "id string, a_ids binary, b_ids binary, a_linked binary, b_linked binary, n_groups bigint"))


def _read(part: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids and flags of both kinds for all rows of ``part``, and each link as A's id << 32 | B's id."""
    a, b = (np.frombuffer(b"".join(part[f"{name}_ids"]), "<u4") for name in "ab")
    a_linked, b_linked = (np.frombuffer(b"".join(part[f"{name}_linked"]), bool) for name in "ab")
    return a, b, a_linked, b_linked, a[a_linked].astype("int64") << 32 | b[b_linked]


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in all documents: ``pair`` (A's id << 32 | B's id) and ``links``."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in _parts(frames, "a_ids"):
            pairs, links = np.unique(_read(part)[-1], return_counts=True)
            yield pd.DataFrame({"pair": pairs, "links": links})

    return aligned.mapInPandas(count, "pair bigint, links bigint").groupBy("pair").agg(F.sum("links").alias("links"))


def _written(ids: list[np.ndarray], linked: list[np.ndarray], names: dict[str, np.ndarray]) -> np.ndarray:
    """Every token's id and the sign after it: ids of A by commas, a bar, ids of B, a semicolon."""
    out = np.empty(len(ids[0]) + len(ids[1]), object)
    ends = [np.flatnonzero(flags) + 1 for flags in linked]
    # a group's A tokens follow the B tokens of earlier groups; its B tokens follow its A tokens too
    before = [np.append(0, ends[1][:-1])[:len(ends[0])], ends[0]]
    for own, flags, shift, end, sign in zip(ids, linked, before, ends, "|;"):
        at = np.arange(len(own)) + np.repeat(shift, np.diff(end, prepend=0))
        out[at] = np.where(flags, names[sign][own], names[","][own])
    return out


def token_alignments(docs: DataFrame, a_path: str | None = None, b_path: str | None = None) -> DataFrame:
    """Each document's tokens by a byte-level tokenizer (A) and a sentencepiece model (B), aligned.

    Returns doc_id, n_a, n_b, n_groups, n_links, ``n_best`` (links whose pair is the most
    frequent one of its B id), ``count_sum`` (the links' frequencies added up) and
    ``groups_sha256``, the digest of all groups written as ``a1,a2|b1;a3|b2,b3``.
    Null and empty texts, and texts that the sentencepiece model does not spell out, have
    no tokens and an empty digest.  Repeated rows, and rows without doc_id, stay and count
    each time.
    """
    a_path, b_path = a_path or tokenizer_file("byte_bpe_50k.json"), b_path or tokenizer_file("piece_bpe_32k.model")
    aligned = stored(aligned_documents(docs, a_path, b_path), "aligned-tokens")
    counts = link_counts(aligned).toPandas().sort_values("pair")
    pairs, links = counts["pair"].to_numpy("int64"), counts["links"].to_numpy("int64")
    most = pd.Series(links).groupby(pairs & 0xFFFFFFFF).transform("max").to_numpy("int64")
    shared = docs.sparkSession.sparkContext.broadcast((pairs, links, links == most))

    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs, links, best = shared.value
        names: dict[str, np.ndarray] = {}
        for part in _parts(frames, "a_ids"):
            a, b, a_linked, b_linked, found = _read(part)
            top = int(max(a.max(initial=0), b.max(initial=0)))
            if not names or top >= len(names[","]):
                names = {sign: np.array([f"{i}{sign}" for i in range(top + 1)], object) for sign in ",|;"}
            n_a, n_b = (part[f"{name}_ids"].map(len).to_numpy() // 4 for name in "ab")
            n_links, at = _sums(a_linked, n_a), np.searchsorted(pairs, found)
            written, ends = _written([a, b], [a_linked, b_linked], names), np.cumsum(n_a + n_b)
            texts = ("".join(written[end - n:end].tolist())[:-1] for end, n in zip(ends, n_a + n_b))
            yield pd.DataFrame({
                "id": part["id"], "n_a": n_a, "n_b": n_b, "n_groups": part["n_groups"], "n_links": n_links,
                "n_best": _sums(best[at], n_links), "count_sum": _sums(links[at], n_links),
                "groups_sha256": [text and hashlib.sha256(text.encode()).hexdigest() for text in texts]})

    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return (aligned.mapInPandas(describe, f"id string, {', '.join(f'{n} bigint' for n in numbers)}, groups_sha256 string")
            .select(F.col("id").cast("long").alias("doc_id"), *numbers, "groups_sha256"))
