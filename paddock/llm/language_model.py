"""Scoring documents with a word model by deleted interpolation.

The probability of a word after another mixes three maximum-likelihood estimates:
of the pair, of the word alone, and of any word at all.  A context seen often
deserves more trust, so the mixture weights depend on how often the context was
seen.  They are learned by expectation-maximisation on documents held out from the
counts that the estimates come from.

The counts grow with the corpus and fit no single machine.  Documents are gathered
into blocks; each block asks for the counts of its distinct words and pairs, and
brings its own, in one array for each range of hashed keys.  A range adds up what a
group of blocks brings.  The sums of several groups are cut into finer ranges and added
up in the same way, until one group is left; then every sum is answered in the order it
was asked, so an answer holds counts alone.  A block meets a fixed number of ranges and
a range a fixed number of blocks, so the rows sent grow in proportion to the corpus, and
a common word costs a block one entry, however often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.tables import stored
from paddock.llm.words import WORD_HASHES

SCORED, COUNTED, WEIGHING = 0, 1, 2  # what a document is for: only scored, counted, or learning the weights
BLOCK_TOKENS = 1_000_000
RANGE_BITS = 8  # a block's keys are cut into 2^8 ranges, and about as many blocks are added up at once
END = 0  # stands for the hash of a text's end, which is also the context of its first word
STEPS = 8  # for each doubling of a probability, when learning weights
BLOCKS = "block bigint, role int, doc_ids array<string>, lengths array<int>, words binary, tokens binary"
ASKED = "keys bigint, block bigint, hashes binary, counting binary, weighing binary"
ANSWERS = "keys bigint, block bigint, counted binary, trained binary, n_counted bigint, n_trained bigint"
SCORES = "doc_id string, role int, n_tokens bigint, n_known bigint, base_score double, score double"


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers, all first bytes together, then all second ones: the zeros compress well."""
    return values.view("uint8").reshape(-1, values.itemsize).T.tobytes()


def _unpacked(packed: bytes, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(packed, "uint8").reshape(size, -1).T).view(kind).ravel()


def _blocks(docs: DataFrame, block_tokens: int) -> DataFrame:
    """Documents (doc_id, text, role) as blocks: their distinct words' hashes, and each token's place among them."""

    def build(role: int, number: int, docs: list) -> pd.DataFrame:
        words, tokens = np.unique(np.concatenate([d[1] for d in docs]), return_inverse=True)
        block = TaskContext.get().partitionId() << 32 | number
        return pd.DataFrame([(block, role, [d[0] for d in docs], [len(d[1]) for d in docs], words.tobytes(),
                              _packed(tokens.astype("<u4")))],
                            columns=["block", "role", "doc_ids", "lengths", "words", "tokens"])

    def gather(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: dict[int, list] = {}
        sizes: dict[int, int] = {}
        number = 0
        for frame in frames:
            for doc_id, text, role in frame[["doc_id", "text", "role"]].itertuples(index=False):
                words = text.encode().lower().split() if text else []
                hashes = np.fromiter(map(WORD_HASHES.__getitem__, words), "<u8", len(words))
                waiting.setdefault(role, []).append((doc_id, np.append(hashes, np.uint64(END))))
                sizes[role] = sizes.get(role, 0) + len(words) + 1
                if sizes[role] >= block_tokens:
                    yield build(role, number, waiting.pop(role))
                    number, sizes[role] = number + 1, 0
        for role, docs in waiting.items():
            yield build(role, number, docs)
            number += 1

    return docs.select(F.col("doc_id").cast("string"), "text", "role").mapInPandas(gather, BLOCKS)


class _Keys(NamedTuple):
    """A block's distinct keys in order, and where each token's word, pair and context are among them."""

    hashes: np.ndarray
    counts: np.ndarray
    word: np.ndarray
    pair: np.ndarray
    context: np.ndarray


def _keys(words: bytes, tokens: bytes) -> _Keys:
    words, tokens = np.frombuffer(words, "<u8"), _unpacked(tokens, "<u4")
    before = np.concatenate([[np.searchsorted(words, END)], tokens[:-1]])  # the smallest hash, and in every block
    one = np.uint64(1)
    mixed = (words[before] * np.uint64(0x9E3779B97F4A7C15) ^ words[tokens]) * np.uint64(0xC2B2AE3D27D4EB4F)
    pairs, pair, n_pairs = np.unique((mixed ^ mixed >> np.uint64(31)) | one, return_inverse=True, return_counts=True)
    # odd keys are pairs, even ones are words
    hashes = np.concatenate([pairs, words & ~one])
    order = np.argsort(hashes, kind="stable")
    place = np.empty(len(order), "int64")
    place[order] = np.arange(len(order))
    counts = np.concatenate([n_pairs, np.bincount(tokens, minlength=len(words))])[order]
    of_words = place[len(pairs):]
    return _Keys(hashes[order], counts.astype("<u8"), of_words[tokens], place[pair], of_words[before])


def _cut(block: int, hashes: np.ndarray, counts: Mapping[int, np.ndarray], bits: int) -> pd.DataFrame:
    """Ascending keys and their counts by role, in one row for each range of keys with the same first ``bits``."""
    ranges = (hashes >> np.uint64(64 - bits)).astype("int64")
    starts = np.flatnonzero(np.diff(ranges, prepend=-1))
    parts = [slice(*ends) for ends in zip(starts, [*starts[1:], len(ranges)])]
    brought = {name: [_packed(counts[role][p]) if role in counts else None for p in parts]
               for role, name in ((COUNTED, "counting"), (WEIGHING, "weighing"))}
    return pd.DataFrame({"keys": ranges[starts], "block": block,
                         "hashes": [_packed(np.diff(hashes[p], prepend=np.uint64(0))) for p in parts], **brought})


def _asked(blocks: DataFrame, bits: int) -> DataFrame:
    """What each block asks of, and brings to, each of the 2^``bits`` ranges of keys."""

    def ask(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                keys = _keys(row.words, row.tokens)
                yield _cut(row.block, keys.hashes, {row.role: keys.counts}, bits)

    return blocks.select("block", "role", "words", "tokens").mapInPandas(ask, ASKED)


class _Sums(NamedTuple):
    """Distinct keys of several rows that ask, their counts, and where each row's keys are among them."""

    hashes: np.ndarray
    counting: np.ndarray
    weighing: np.ndarray
    places: list[np.ndarray]


def _add_up(asked: pd.DataFrame) -> _Sums:
    hashes = [np.cumsum(_unpacked(h, "<u8"), dtype="<u8") for h in asked["hashes"]]
    distinct, place = np.unique(np.concatenate(hashes), return_inverse=True)
    places = np.split(place, np.cumsum([len(h) for h in hashes])[:-1])
    sums = {name: np.zeros(len(distinct), "<u8") for name in ("counting", "weighing")}
    for name, total in sums.items():
        for where, counts in zip(places, asked[name]):
            if counts is not None:
                total[where] += _unpacked(counts, "<u8")  # a row has each key once
    return _Sums(distinct, **sums, places=places)


def _answers(asked: pd.DataFrame, places: list[np.ndarray], counted: np.ndarray, trained: np.ndarray,
             n_counted: int, n_trained: int) -> pd.DataFrame:
    """An answer to each row that asks; the number of distinct words goes with the first one."""
    first = np.arange(len(places)) == 0
    return pd.DataFrame({"keys": asked["keys"], "block": asked["block"],
                         "counted": [_packed(counted[p]) for p in places], "trained": [_packed(trained[p]) for p in places],
                         "n_counted": first * n_counted, "n_trained": first * n_trained})


def _answer(asked: pd.DataFrame) -> pd.DataFrame:
    """Add up the counts of one range of keys and answer every block in its own order."""
    sums = _add_up(asked)
    trained = sums.counting + sums.weighing
    words = sums.hashes & np.uint64(1) == 0
    return _answers(asked, sums.places, sums.counting, trained,
                    int((words & (sums.counting > 0)).sum()), int((words & (trained > 0)).sum()))


def _answered(asked: DataFrame, n_blocks: int, bits: int, range_bits: int) -> DataFrame:
    """The corpus-wide counts that each of ``n_blocks`` asked for, where ranges are the first ``bits`` of keys."""
    groups = -(-n_blocks >> range_bits)
    if groups <= 1:
        return asked.groupBy("keys").applyInPandas(_answer, ANSWERS)

    # the sums of a range and group are a block of their own, which asks finer ranges
    asked = stored(asked.withColumn("sums", F.col("keys") * groups + F.pmod(F.xxhash64("block"), F.lit(groups))), "asked")

    def merge(asked: pd.DataFrame) -> pd.DataFrame:
        sums = _add_up(asked)
        return _cut(asked["sums"].iloc[0], sums.hashes, {COUNTED: sums.counting, WEIGHING: sums.weighing}, bits + range_bits)

    def pass_on(asked: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        answers = answers.sort_values("keys")
        counted, trained = (np.concatenate([_unpacked(a, "<u8") for a in answers[c]]) for c in ("counted", "trained"))
        return _answers(asked, _add_up(asked).places, counted, trained,
                        int(answers["n_counted"].sum()), int(answers["n_trained"].sum()))

    answers = _answered(asked.groupBy("sums").applyInPandas(merge, ASKED), groups, bits + range_bits, range_bits)
    return (asked.groupBy("sums").cogroup(answers.withColumnRenamed("block", "sums").groupBy("sums"))
            .applyInPandas(pass_on, ANSWERS))


class _Totals(NamedTuple):
    tokens: int
    words: int


class _Estimates(NamedTuple):
    """For each token: how often its word and its context were seen, and three estimates of its probability."""

    word: np.ndarray
    context: np.ndarray
    by_pair: np.ndarray
    by_word: np.ndarray
    by_any: float


def _estimates(block: pd.Series, answers: pd.DataFrame, counts: str, totals: _Totals) -> _Estimates:
    keys = _keys(block["words"], block["tokens"])
    seen = np.concatenate([_unpacked(a, "<u8") for a in answers.sort_values("keys")[counts]]).astype("float64")
    word, context = seen[keys.word], seen[keys.context]
    return _Estimates(word, context, seen[keys.pair] / np.maximum(context, 1), word / max(1, totals.tokens),
                      1 / (totals.words + 1))


def _trust(context: np.ndarray) -> np.ndarray:
    """The class of a context by its count: 0, 1, 2-3, 4-7 and so on."""
    return np.frexp(context)[1]


def learn_weights(cells: pd.DataFrame, rounds: int = 100) -> np.ndarray:
    """Mixture weights (pair, word, any) for each class of contexts, by expectation-maximisation.

    ``cells`` has n tokens for each class and pair of steps: how many times more
    likely than any word the pair's and the word's estimates make the token.
    """
    weights = np.tile([0.0, 0.9, 0.1], (64, 1))
    for trust, part in cells.groupby("trust"):
        n = part["n"].to_numpy("float64")
        odds = np.stack([np.where(part[c] < 0, 0, 2.0 ** (part[c] / STEPS)) for c in ("by_pair", "by_word")]
                        + [np.ones(len(part))])
        mix = np.array([0.5, 0.4, 0.1]) if trust else np.array([0.0, 0.9, 0.1])
        for _ in range(rounds):
            share = mix[:, None] * odds
            mix = (share / share.sum(0)) @ n / n.sum()
        weights[trust] = 0.999 * mix + [0, 0, 0.001]  # no word is ever impossible
    return weights


def score(docs: DataFrame, block_tokens: int = BLOCK_TOKENS, range_bits: int = RANGE_BITS) -> DataFrame:
    """Base-10 log-probabilities of texts (doc_id, text, role) under the model and under add-one word counts.

    Documents of role COUNTED and WEIGHING are learned from; the latter's words also
    set the mixture weights.  Null and empty texts are an end alone.  Words are cut at
    ASCII white space and A-Z is lower-cased.  ``block_tokens`` and ``range_bits`` set how
    much a task holds at once; they do not change the counts.
    """
    blocks = stored(_blocks(docs, block_tokens), "word-blocks")
    totals = blocks.groupBy("role").agg(F.sum(F.expr("octet_length(tokens) div 4")).alias("tokens"),
                                        F.count(F.lit(1)).alias("blocks")).collect()
    sizes = {r["role"]: r["tokens"] for r in totals}
    asked = _asked(blocks, range_bits)
    answers = stored(_answered(asked, sum(r["blocks"] for r in totals), range_bits, range_bits), "word-counts")
    distinct = answers.agg(F.sum("n_counted"), F.sum("n_trained")).first()
    counted = _Totals(sizes.get(COUNTED, 0), distinct[0] or 0)
    trained = _Totals(counted.tokens + sizes.get(WEIGHING, 0), distinct[1] or 0)

    def weigh(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        if block.empty:
            return pd.DataFrame({"trust": [], "by_pair": [], "by_word": [], "n": []})
        e = _estimates(block.iloc[0], answers, "counted", counted)
        step = [np.where(p > 0, np.maximum(0, np.rint(STEPS * np.log2(np.maximum(p, 1e-300) / e.by_any))), -1)
                for p in (e.by_pair, e.by_word)]
        cells, n = np.unique(np.stack([_trust(e.context), *step]).astype("int32"), axis=1, return_counts=True)
        return pd.DataFrame({"trust": cells[0], "by_pair": cells[1], "by_word": cells[2], "n": n})

    own = blocks.where(F.col("role") == WEIGHING)
    own_answers = answers.select("keys", "block", "counted").join(own.select("block"), "block", "left_semi")
    cells = (own.groupBy("block").cogroup(own_answers.groupBy("block"))
             .applyInPandas(weigh, "trust int, by_pair int, by_word int, n bigint")
             .groupBy("trust", "by_pair", "by_word").agg(F.sum("n").alias("n")).toPandas())  # a bounded grid of cells
    weights = learn_weights(cells)

    def rate(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        row = block.iloc[0]
        e = _estimates(row, answers, "trained", trained)
        mix = weights[_trust(e.context)]
        model = np.log10(mix[:, 0] * e.by_pair + mix[:, 1] * e.by_word + mix[:, 2] * e.by_any)
        base = np.log10((e.word + 1) / (trained.tokens + trained.words + 1))
        starts = np.cumsum([0, *row["lengths"][:-1]])
        return pd.DataFrame({
            "doc_id": row["doc_ids"], "role": row["role"], "n_tokens": row["lengths"],
            "n_known": np.add.reduceat((e.word > 0).astype("int64"), starts),
            "base_score": np.add.reduceat(base, starts), "score": np.add.reduceat(model, starts)})

    all_answers = answers.select("keys", "block", "trained").groupBy("block")
    scores = blocks.groupBy("block").cogroup(all_answers).applyInPandas(rate, SCORES)
    return (scores.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
            .withColumn("train_tokens", F.lit(trained.tokens).cast("long")))


def role(doc_id: Column) -> Column:
    """A fixed seventh of the documents is only scored, and another sets the weights."""
    part = F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 7
    return F.when(part == 2, SCORED).when(part == 3, WEIGHING).otherwise(COUNTED)


def score_documents(docs: DataFrame) -> DataFrame:
    """Scores of all documents, learned from those that are not held out."""
    return score(docs.select("doc_id", "text", role(F.col("doc_id")).alias("role"))).select(
        "doc_id", (F.col("role") == SCORED).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
