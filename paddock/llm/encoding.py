"""Token ids of whole texts, exactly as the tokenizers library gives them, at a fraction of its cost.

Corpora repeat their words, so a text is cut before spaces and the ids of each
piece are remembered.  A cut before a space that follows a non-space character
never changes the ids: the splitting rules of byte-level and word-level
tokenizers start a new word there.
"""

from __future__ import annotations

import os
import re
from array import array

import numpy as np

# cuts only at spaces that follow a non-space character
_SAFE_CUT = re.compile(r"(?<=\S) ")

# a word of Latin letters, and what follows it from a sign or digit on: such a word is split off by every tokenizer
# (not with a dotted capital I, whose lower case has a mark that joins what follows)
WORD_AND_TAIL = re.compile(r"([A-Za-zÀ-ÖØ-öø-įı-ɏ]+)([!-@\[-`{-~].*)?", re.DOTALL)


class _UnsafePiece(Exception):
    """A piece that is empty or ends in white space must be encoded with what follows it."""


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file; the folder defaults to the variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


class TextEncoder(dict):
    """Maps a piece of text that follows a space to its ids (little-endian unsigned 32-bit bytes).

    It keeps ``limit`` pieces; later ones are encoded without being kept, so
    memory is bounded and the frequent words, which come early, stay.
    """

    def __init__(self, path: str, limit: int = 600_000, longest: int = 64):
        super().__init__()
        self.tokenizer = load_tokenizer(path)
        self.limit, self.longest = limit, longest
        self.special = re.compile("|".join(re.escape(t.content)
                                           for t in self.tokenizer.get_added_tokens_decoder().values()) or r"(?!)")
        normalizer = self.tokenizer.normalizer
        self.normalize = normalizer.normalize_str if normalizer else str
        self.split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.merge = self.tokenizer.model.tokenize
        self.tails: dict[str, bytes] = {}
        # how the tokenizer writes the space before a word, and each letter
        self.space = self.split(self.normalize(" a"))[0][0][:-1]
        self.letters: dict[str, str] = {}

    def __missing__(self, piece: str) -> bytes:
        if not piece or piece[-1].isspace():
            raise _UnsafePiece
        parts = None if self.special.search(piece) else WORD_AND_TAIL.fullmatch(piece)
        if not parts:
            ids = self._ids(" " + piece)
        elif parts[2]:
            ids = self[parts[1]] + self._tail(parts[2])
        else:
            ids = self._word(piece)
        if len(self) < self.limit and len(piece) <= self.longest:
            self[piece] = ids
        return ids

    def _word(self, word: str) -> bytes:
        """The ids of a word of Latin letters after a space, which needs no splitting."""
        word = self.normalize(word)
        if not word.isascii():
            for letter in set(word).difference(self.letters):
                self.letters[letter] = self.split(letter)[0][0]
            word = "".join(map(self.letters.__getitem__, word))
        return array("I", [t.id for t in self.merge(self.space + word)]).tobytes()

    def _tail(self, tail: str) -> bytes:
        """The ids of what follows a word without a space, such as its punctuation."""
        ids = self.tails.get(tail)
        if ids is None:
            ids = self._ids(tail)
            if len(self.tails) < self.limit // 10 and len(tail) <= self.longest:
                self.tails[tail] = ids
        return ids

    def _ids(self, text: str) -> bytes:
        if self.special.search(text):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return array("I", [t.id for word, _ in self.split(self.normalize(text)) for t in self.merge(word)]).tobytes()

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text as little-endian unsigned 32-bit bytes; none for null."""
        if not text:
            return b""
        first, *rest = text.split(" ")
        try:
            if not first or first[-1].isspace():
                raise _UnsafePiece
            return self._ids(first) + b"".join(map(self.__getitem__, rest))
        except _UnsafePiece:
            first, *rest = _SAFE_CUT.split(text)
            last = [self._ids(" " + rest.pop())] if rest else []
            return b"".join([self._ids(first), *map(self.__getitem__, rest), *last])

    def encode_after_space(self, text: str) -> bytes:
        """The ids of a space and the text after it."""
        try:
            return b"".join(map(self.__getitem__, text.split(" ")))
        except _UnsafePiece:
            return self.encode(" " + text)

    def ids(self, text: str | None) -> np.ndarray:
        return np.frombuffer(self.encode(text), "<u4")


_ENCODERS: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """The worker process's encoder for a tokenizer file, kept between tasks."""
    if path not in _ENCODERS:
        _ENCODERS[path] = TextEncoder(path)
    return _ENCODERS[path]
