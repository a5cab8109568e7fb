"""Token counts of whole texts, with huge documents encoded in overlapping chunks.

A chunk boundary may fall inside a word, where a tokenizer gives other tokens
than for the whole text.  So neighbouring chunks overlap, both are encoded with
offsets, and they are spliced where both start a word at the same character
after the same word.  That place is proven stable: up to it the left chunk has seen everything the
splitting rules look at, and from it on those rules depend only on what
follows.  When the overlap holds no such place -- one very long word -- it is
widened, in the end to both chunks encoded as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.encoding import encoder, tokenizer_file

WORD_TOKENIZER = "word_bpe_49k.json"
# characters near a chunk's end that a special string or a combining sequence may still change
GUARD = 64


class _Chunk:
    """A part of the text with its ids, and for each word its first id and the start of the word before it."""

    def __init__(self, tokenizer, text: str, start: int, end: int):
        self.start, self.end = start, end
        encoding = tokenizer.encode(text[start:end], add_special_tokens=False)
        self.ids, self.words = encoding.ids, {}
        word, before = None, None
        for i, (number, (first, _)) in enumerate(zip(encoding.word_ids, encoding.offsets)):
            if number != word:
                first += start
                self.words[first] = (i, before)
                # offsets leave out white space, so a word of white space alone proves nothing about the next one
                before = None if first >= end or text[first].isspace() else first
                word = number


def _common_start(left: _Chunk, right: _Chunk, after: int) -> int | None:
    """The last character where both chunks start a word after the same word, clear of the left chunk's end."""
    return max((p for p, (_, before) in right.words.items()
                if after < p <= left.end - GUARD and before is not None and left.words.get(p, (0, None))[1] == before),
               default=None)


def spliced_ids(tokenizer, text: str, chunk: int = 32_768, overlap: int = 512) -> Iterator[list[int]]:
    """The ids of ``text`` in order, in one list for each chunk."""
    left, begin = _Chunk(tokenizer, text, 0, min(chunk, len(text))), 0
    while left.end < len(text):
        width, cut = overlap, None
        while cut is None:
            start = max(left.start, left.end - width)
            # as long again as a chunk that could not be spliced, so that the work stays in proportion
            right = _Chunk(tokenizer, text, start, min(len(text), left.end + max(chunk, left.end - left.start)))
            cut = _common_start(left, right, begin)
            if start == left.start:
                break
            width *= 4
        if cut is None:  # the right chunk covers the left one and takes its place
            left = right
            continue
        yield left.ids[left.words[begin][0] if begin else 0:left.words[cut][0]]
        left, begin = right, cut
    yield left.ids[left.words[begin][0] if begin else 0:]


def token_count(text: Column, tokenizer: str | None = None, chunk: int = 32_768, overlap: int = 512) -> Column:
    """The number of tokens of each text, without begin, end or other added tokens.

    Null and empty texts have none.  Texts of more than ``chunk`` characters are
    encoded in overlapping chunks, so memory stays bounded by the chunk.
    """
    path = tokenizer or tokenizer_file(WORD_TOKENIZER)

    def count(value: str | None) -> int:
        if value is None or len(value) <= chunk:
            return len(encoder(path).encode(value)) // 4
        return sum(map(len, spliced_ids(encoder(path).tokenizer, value, chunk, overlap)))

    @F.pandas_udf("long")
    def counts(texts: pd.Series) -> pd.Series:
        return pd.Series([count(t) for t in texts], dtype="int64")

    return counts(text)


def document_lengths(docs: DataFrame, limit: int = 2048, tokenizer: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it is over the token limit."""
    return (docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        token_count(F.col("text"), tokenizer).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
