"""The languages of a document and their shares, from a mixture over letter sequences.

Each sequence of three characters is taken to come from one of the known languages.
Expectation-maximisation estimates which share of the document each language
contributed.  A language belongs to the document only if adding it raises the
likelihood by more than a penalty, so stray names and shared words add none.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
UNKNOWN = "und"
_BLOCK = 1 << 20  # characters looked at together


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def grams(text: str | None) -> np.ndarray:
    """The bucket of each sequence of three characters that has a letter in the middle.

    Characters that are not letters count as spaces.
    """
    text, found = text or "", [np.empty(0, "uint16")]
    for at in range(0, len(text), _BLOCK):
        # with the characters on either side, so that no sequence is lost between blocks
        part = (text[at - 1] if at else " ") + text[at:at + _BLOCK] + (text[at + _BLOCK:at + _BLOCK + 1] or " ")
        points = np.frombuffer(part.lower().encode("utf-32-le"), "<u4")
        letters = _letters()[points]
        points = np.where(letters, points, np.uint32(32))
        mixed = (points[:-2] * np.uint32(0x85EBCA6B) ^ points[1:-1]) * np.uint32(0xC2B2AE35) ^ points[2:]
        found.append(((mixed * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype("uint16")[letters[1:-1]])
    return np.concatenate(found)


class Languages:
    """How likely each known language is to write each sequence."""

    def __init__(self, names: list[str], counts: np.ndarray, smoothing: float = 0.1):
        self.names = names
        self.likelihood = (counts + smoothing) / (counts.sum(1, keepdims=True) + smoothing * BUCKETS)

    def _mix(self, likelihood: np.ndarray, counts: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, float]:
        """The languages' shares by expectation-maximisation, and the log-likelihood they reach."""
        shares = np.full(len(likelihood), 1 / len(likelihood))
        for _ in range(rounds if len(likelihood) > 1 else 0):
            new = shares * (likelihood @ (counts / (shares @ likelihood))) / counts.sum()
            settled = np.abs(new - shares).max() < 1e-3
            shares = new
            if settled:
                break
        return shares, float(counts @ np.log(shares @ likelihood))

    def shares(self, text: str | None, penalty: float = 0.05) -> list[tuple[str, float]]:
        """The text's languages and their shares, largest first; empty for a text without letters."""
        return self.mixture(text, penalty)[0]

    def mixture(self, text: str | None, penalty: float = 0.05) -> tuple[list[tuple[str, float]], bool]:
        """The text's ``shares``, and whether they make it likelier than if all sequences were equally likely.

        A language must raise the log-likelihood by ``penalty`` for each sequence of the text.
        """
        seen, counts = np.unique(grams(text), return_counts=True)
        if not len(seen) or not self.names:
            return [], False
        likelihood = self.likelihood[:, seen]
        alone = np.log(likelihood) @ counts
        chosen, reached = [int(alone.argmax())], float(alone.max())
        shares = np.ones(1)
        while len(chosen) < len(self.names):
            tried = [(*self._mix(likelihood[[*chosen, other]], counts)[::-1], other)
                     for other in range(len(self.names)) if other not in chosen]
            best, mixed, other = max(tried, key=lambda t: t[0])
            if best - reached < penalty * counts.sum():
                break
            chosen, reached, shares = [*chosen, other], best, mixed
        found = sorted(((self.names[n], float(s)) for n, s in zip(chosen, shares)), key=lambda x: (-x[1], x[0]))
        return found, reached > -math.log(BUCKETS) * counts.sum()


def learn_languages(labelled: DataFrame) -> Languages:
    """Learn from all rows of ``labelled`` (text, lang); rows without either teach nothing."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for frame in frames:
            for lang, texts in frame.groupby("lang")["text"]:
                counts = totals.setdefault(lang, np.zeros(BUCKETS, "int64"))
                for at in range(0, len(texts), 64):
                    counts += np.bincount(np.concatenate([grams(t) for t in texts[at:at + 64]]), minlength=BUCKETS)
        for lang, counts in totals.items():
            seen = np.nonzero(counts)[0]
            yield pd.DataFrame({"lang": lang, "gram": seen.astype("int32"), "n": counts[seen]})

    rows = (labelled.where("text is not null and lang is not null").select("lang", "text")
            .mapInPandas(count, "lang string, gram int, n bigint")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n"))).toPandas()  # at most BUCKETS rows a language
    names = sorted(rows["lang"].unique())
    counts = np.zeros((len(names), BUCKETS))
    counts[rows["lang"].map({n: i for i, n in enumerate(names)}).to_numpy("int64"), rows["gram"]] = rows["n"]
    return Languages(names, counts)


def language(text: Column, known: Languages, docs: DataFrame) -> Column:
    """A struct of the main language (``und`` without letters), its share and all languages with their shares."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    @F.pandas_udf("lang_pred string, score double, languages array<string>, shares array<double>")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = [shared.value.shares(t) for t in texts]
        return pd.DataFrame({"lang_pred": [f[0][0] if f else UNKNOWN for f in found],
                             "score": [min(1.0, f[0][1]) if f else 0.0 for f in found],
                             "languages": [[n for n, _ in f] for f in found],
                             "shares": [[s for _, s in f] for f in found]})

    return predict(text)


def held_out(doc_id: Column, parts: int = 4) -> Column:
    """A fixed part of the documents, chosen by doc_id, that nothing is learned from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % parts == 2


def identify(docs: DataFrame) -> DataFrame:
    """Predicted languages of all documents, learned from the labelled ones that are not held out.

    Null and empty texts and those without letters are ``und`` with score 0.  Repeated rows
    stay, each with the same prediction.
    """
    known = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       language(F.col("text"), known, docs).alias("_found")).select("doc_id", "held_out", "_found.*")


def has_letters(text: Column) -> Column:
    """Whether the text holds any letter."""

    @F.pandas_udf("boolean")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([len(grams(t)) > 0 for t in texts], dtype="bool")

    return of(text)


def in_known_language(docs: DataFrame) -> DataFrame:
    """The documents whose languages, as ``identify`` finds them, are among those that the labelled ones teach.

    Texts that their most likely languages explain no better than chance go: null and empty ones, those
    without letters, random letters and languages that no label names.  Where no document
    is labelled, no language is known to tell them by, and all with letters stay.
    Repeated rows are judged alike.
    """
    known = learn_languages(docs)
    if not known.names:
        return docs.where(has_letters(F.col("text")))
    shared = docs.sparkSession.sparkContext.broadcast(known)

    @F.pandas_udf("boolean")
    def written_in_known(texts: pd.Series) -> pd.Series:
        return pd.Series([explained for _, explained in map(shared.value.mixture, texts)], dtype="bool")

    return docs.where(written_in_known("text"))
