"""Hashes of words, remembered because a corpus repeats its words."""

from __future__ import annotations

import xxhash


class WordHashes(dict):
    """64-bit hashes of words (bytes); up to ``limit`` are kept, later ones are computed each time."""

    def __init__(self, limit: int = 500_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh64_intdigest(word)
        if len(self) < self.limit:
            self[word] = value
        return value


WORD_HASHES = WordHashes()
