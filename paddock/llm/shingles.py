"""Documents whose word shingles largely agree, found exactly without comparing all of them.

Two sets as similar as asked share one of their first shingles, in any order of all
shingles, so an index of each set's first ones leads to every link.  Two relations
between sets keep its lists from being compared whole:

* Position: how many shingles a set has left after a place in a list limits which sizes
  its partners there can have.  Lists are cut into blocks of like size, and a set meets
  only the blocks within that limit.
* Likeness: a set that is linked to another takes over that one's links.  Sets are first
  linked to a leader that many copies are like; in a list, members of the largest such
  group then meet only those outside it, and so on with each link found.

Sketches tell most other pairs apart: two sets differ in at least as many shingles as
their sketches in bits.  What remains is verified on the shingles themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.components import components
from paddock.llm.tables import stored

KEYS = 4  # smallest hashes by which likely leaders are found
SAMPLED = 20_000  # sets that tell which shingles are common; this changes the order of shingles, never the result
OTHER = {"content": "other", "n": "other_n", "sketch": "other_sketch"}
COMMON = 8  # a shingle in so many sampled sets is common
ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F,
                0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], "uint64")


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(30)) * ODD[6]
    return values ^ values >> np.uint64(29)


def _distinct(values: np.ndarray) -> np.ndarray:
    """Different values, ascending."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[:len(values)]]


@cache
def _bytes_table() -> tuple[np.ndarray, np.ndarray]:
    """A random number for every byte, capital letters as small ones, and which bytes are white space."""
    numbers = _mixed(np.arange(1, 257, dtype="uint64") * ODD[0])
    numbers[65:91] = numbers[97:123]
    return numbers, np.isin(np.arange(256), [32, *range(9, 14)])


@cache
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, from 0 to ``length``."""
    inverse = pow(int(ODD[1]), -1, 1 << 64)
    return tuple(np.multiply.accumulate(np.append(np.uint64(1), np.full(length, base, "uint64")))
                 for base in (ODD[1], np.uint64(inverse)))


def shingles_of(text: str | None, words: int) -> np.ndarray:
    """Distinct hashes of the text's word shingles, ascending; of the whole sequence if it is shorter.

    Words end at ASCII white space, and A-Z count as a-z.  All words are hashed at once, as
    differences between the sums over all bytes up to their ends.
    """
    letters = np.frombuffer(f" {text or ''} ".encode(), "uint8")
    numbers, spaces = _bytes_table()
    edges = np.flatnonzero(np.diff(spaces[letters])) + 1
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, "uint64")
    power, inverse = _powers(1 << (len(letters)).bit_length())
    upto = np.append(np.uint64(0), np.cumsum(numbers[letters] * power[:len(letters)], dtype="uint64"))
    hashes = _mixed((upto[ends] - upto[starts]) * inverse[starts])
    width = min(words, len(hashes))
    sums = np.full(len(hashes) - width + 1, width, "uint64")
    for place in range(width):
        sums = (sums ^ hashes[place:place + len(sums)]) * ODD[place % len(ODD)]
        sums ^= sums >> np.uint64(29)
    return _distinct(sums)


def _sketch(shingles: np.ndarray) -> bytes:
    """For each of at least as many places as there are shingles, whether an odd number of them falls there."""
    places = max(512, 1 << (len(shingles)).bit_length())
    falls = np.bincount((shingles & np.uint64(places - 1)).astype("int64"), minlength=places)
    return np.packbits((falls & 1).astype("uint8")).tobytes()


def _sketches_apart(a: bytes, b: bytes) -> int:
    """In how many bits two sketches differ; the longer one is folded to the length of the other."""
    short, long = sorted((np.frombuffer(a, "uint8"), np.frombuffer(b, "uint8")), key=len)
    return int(np.bitwise_count(np.bitwise_xor.reduce(long.reshape(-1, len(short)), axis=0) ^ short).sum())


def _content(shingles: np.ndarray) -> int:
    """A hash of a whole set."""
    return int(np.uint64(xxhash.xxh64_intdigest(shingles.tobytes())).astype("int64"))


def _marks(docs: DataFrame, words: int) -> DataFrame:
    """For each document: its number of shingles, a hash of the set, its smallest hashes by several orders, its sketch."""

    def mark(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text in frame["text"]:
                own = shingles_of(text, words)
                bits = np.packbits(np.bincount((own >> np.uint64(55)).astype("int64"), minlength=512).astype("uint8") & 1)
                keys = [(own * odd).min().astype("int64") for odd in ODD[:KEYS]] if len(own) else []
                rows.append((len(own), _content(own), keys, bits.view("int64"), _sketch(own)))
            yield pd.DataFrame(rows, columns=["n", "content", "keys", "sketch", "wide"]).assign(id=frame["id"].to_numpy())

    # ids travel as text: beside a null, numbers would become floats
    marked = docs.select(F.col("doc_id").cast("string").alias("id"), "text").mapInPandas(
        mark, "n bigint, content bigint, keys array<bigint>, sketch array<bigint>, wide binary, id string")
    return marked.withColumn("id", F.col("id").cast("long"))


def _apart(a: str, b: str) -> Column:
    """In how many bits two sketches differ."""
    return sum((F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(8)), F.lit(0))


def _allowed(percent: int) -> Column:
    """How many shingles two linked sets of ``n`` and ``other_n`` can differ in."""
    return (100 - percent) * (F.col("n") + F.col("other_n")) / (100 + percent)


def _verified(pairs: DataFrame, docs: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the ``pairs`` (content, other) that are linked, by their shingles.

    Sketches as wide as the sets tell long ones apart first, so few texts travel.
    """
    @F.pandas_udf("boolean")
    def near(a: pd.Series, b: pd.Series, allowed: pd.Series) -> pd.Series:
        return pd.Series([_sketches_apart(x, y) <= most for x, y, most in zip(a, b, allowed)], dtype=bool)

    wide = sets.select("content", "n", "wide")
    pairs = stored(pairs.select("content", "other").join(wide, "content").join(wide.toDF("other", "other_n", "other_wide"), "other")
                   .where(near("wide", "other_wide", _allowed(percent))).select("content", "other"), "near-pairs")
    involved = stored(pairs.select("content").union(pairs.select("other")).distinct(), "involved")
    ids = sets.join(involved, "content", "left_semi").select(F.col("id").alias("doc_id"), "content")
    texts = docs.select("doc_id", "text").join(ids, "doc_id").select("content", "text")  # shorter than their shingles

    @F.pandas_udf("boolean")
    def linked(content: pd.Series, text: pd.Series, other: pd.Series, other_text: pd.Series) -> pd.Series:
        found = []
        for *contents, x, y in zip(content, other, text, other_text):
            own = [shingles_of(x, words), shingles_of(y, words)]
            union = len(_distinct(np.concatenate(own)))
            shared = len(own[0]) + len(own[1]) - union
            # a doc_id can have several texts, of which one is meant
            found.append([*map(_content, own)] == contents and 100 * shared >= percent * union)
        return pd.Series(found, dtype=bool)

    return (pairs.select("content", "other").join(texts, "content").join(texts.toDF("other", "other_text"), "other")
            .where(linked("content", "text", "other", "other_text")).select("content", "other"))


def _stars(sets: DataFrame, percent: int) -> DataFrame:
    """Each set with its most promising leader: of sets with a smallest hash in common, the one with most copies."""
    keyed = sets.select("content", "copies", F.posexplode("keys").alias("order", "key"))
    leaders = (keyed.groupBy("order", "key").agg(F.min(F.struct(-F.col("copies"), "content")).alias("leader"),
                                                 F.count(F.lit(1)).alias("n"))
               .where("n > 1").select("order", "key", F.col("leader.content").alias("other")))
    leaders = stored(leaders, "leaders")  # read back, Spark can split the join where many sets share a key
    led = keyed.join(leaders, ["order", "key"]).where("content <> other").select("content", "other").distinct()
    near = (led.join(sets.select("content", "n", "sketch"), "content")
            .join(sets.select(*[F.col(c).alias(o) for c, o in OTHER.items()]), "other")
            .withColumn("apart", _apart("sketch", "other_sketch")).where(F.col("apart") <= _allowed(percent)))
    return near.groupBy("content").agg(F.min(F.struct("apart", "other")).alias("best")).select("content", "best.other")


def _common_shingles(docs: DataFrame, sets: DataFrame, words: int) -> np.ndarray:
    """Shingles found in many of the sampled sets: at most 1 / COMMON of all that these hold."""
    step = max(1, sets.count() // SAMPLED)
    ids = sets.where(F.pmod("content", F.lit(step)) == 0).select(F.col("id").alias("doc_id"))

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for text in frame["text"]:
                yield pd.DataFrame({"shingle": shingles_of(text, words).view("int64")})

    found = docs.select("doc_id", "text").join(ids, "doc_id", "left_semi").select("text").mapInPandas(read, "shingle bigint")
    common = found.groupBy("shingle").count().where(F.col("count") >= COMMON).select("shingle").toPandas()
    return np.sort(common["shingle"].to_numpy("int64").view("uint64"))


def _first_shingles(docs: DataFrame, common: np.ndarray, words: int, percent: int) -> DataFrame:
    """The first shingles of every set, rare ones before common ones, each with how many are left from it on."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        common = np.append(shared.value, np.uint64(2 ** 64 - 1))
        for frame in frames:
            out = []
            for text in frame["text"]:
                own = shingles_of(text, words)
                if 100 * (len(own) - 1) < percent * len(own) and 100 * len(own) < percent * (len(own) + 1):
                    continue  # too small to differ from a partner at all
                is_common = common[np.searchsorted(common, own)] == own
                first = len(own) - math.ceil(percent * len(own) / 100) + 1
                head = np.concatenate([own[~is_common][:first], own[is_common][:first]])[:first]
                out.append((head.view("int64"), np.full(first, _content(own)), np.arange(len(own), len(own) - first, -1)))
            if out:
                yield pd.DataFrame(dict(zip(("shingle", "content", "left"), map(np.concatenate, zip(*out)))))

    return docs.select("text").mapInPandas(read, "shingle bigint, content bigint, left bigint")


def _distinct_lists(first: DataFrame) -> DataFrame:
    """The rows of ``first`` whose shingle several sets have, without lists that hold the same sets as another."""
    ends = F.min("content").alias("low"), F.max("content").alias("high")
    repeated = first.groupBy("shingle").agg(*ends).where("low < high").select("shingle")
    repeated = stored(repeated, "repeated")  # read back, Spark can split the join at a shingle of many sets
    rows = stored(first.join(repeated, "shingle").distinct(), "lists")
    lists = rows.groupBy("shingle").agg(*ends, F.sum(F.xxhash64("content").cast("decimal(20,0)")).alias("sets"),
                                        F.max("left").alias("left"))
    # the earliest shingle of equal lists leaves every set most shingles
    earliest = lists.groupBy("low", "high", "sets").agg(F.max(F.struct("left", "shingle")).alias("first"))
    return rows.join(earliest.select("first.shingle"), "shingle", "left_semi")


def _size_block(n: Column, percent: int) -> Column:
    """Blocks of like size: linked sets lie in the same block or in neighbouring ones."""
    return F.floor(F.log(n.cast("double")) / math.log(100 / percent)).cast("int")


def _met_in_lists(index: DataFrame, percent: int) -> DataFrame:
    """Pairs of different groups that may be linked, with how far their sketches are apart."""
    lists = index.groupBy("shingle").agg(F.max(F.struct("members", "leader")).alias("largest"),
                                         F.min("leader").alias("_low"), F.max("leader").alias("_high"))
    lists = lists.where("_low < _high").select("shingle", F.col("largest.leader").alias("largest"))
    entries = index.join(lists, "shingle")
    smallest = F.floor(percent * F.col("n") / 100)
    # a partner of n' shingles shares at most `left` with this set, and must share percent / (100 + percent) of both
    largest = F.least(F.ceil(100 * F.col("n") / percent), F.ceil((100 + percent) * F.col("left") / percent) - F.col("n"))
    outside = (entries.where("leader <> largest").where(largest >= smallest)
               .withColumn("block", F.explode(F.sequence(_size_block(F.greatest(smallest, F.lit(1)), percent),
                                                         _size_block(F.greatest(largest, smallest, F.lit(1)), percent)))))
    others = entries.select("shingle", _size_block(F.col("n"), percent).alias("block"), *[
        F.col(c).alias(f"other_{c}") for c in ("content", "leader", "n", "left", "sketch")])
    shared = percent * (F.col("n") + F.col("other_n")) / (100 + percent)
    met = (outside.join(others, ["shingle", "block"]).where("leader <> other_leader")
           .where(F.least("left", "other_left") >= shared)
           .withColumn("apart", _apart("sketch", "other_sketch")).where(F.col("apart") <= _allowed(percent)))
    sides = [F.struct(F.col(f"{side}content").alias("content"), F.col(f"{side}leader").alias("leader"))
             for side in ("", "other_")]
    return (met.select(F.least(*sides).alias("one"), F.greatest(*sides).alias("two"), "apart").distinct()
            .select("one.*", F.col("two.content").alias("other"), F.col("two.leader").alias("other_leader"), "apart"))


def linked_documents(docs: DataFrame, words: int = 4, percent: int = 85) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles have a Jaccard similarity of ``percent`` or more.

    Returns doc_id, ``n_shingles`` and ``component_id``, the smallest doc_id reachable
    over links.  A text with fewer words is one shingle.  One without words has none and
    is linked with nothing, and so is one without doc_id, whose component is null.
    Repeated rows stay; different texts that share a doc_id are linked each on its own,
    and each row has the component of its own text.
    """
    marked = stored(_marks(docs, words), "marks")
    sets = stored(marked.where("n > 0 and id is not null").groupBy("content").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"),
        *[F.first(c).alias(c) for c in ("n", "keys", "sketch", "wide")]), "sets")
    known = docs.where("doc_id is not null")

    stars = stored(_verified(_stars(sets, percent), known, sets, words, percent), "stars")
    members = stars.groupBy("other").count().select(F.col("other").alias("leader"), (F.col("count") + 1).alias("members"))
    # a leader counts among its own members, unless it has a leader too
    led = (sets.join(stars, "content", "left").select("content", "n", "sketch", F.coalesce("other", "content").alias("leader"))
           .join(members, "leader", "left").withColumn("members", F.coalesce("members", F.lit(1))))

    first = _first_shingles(known, _common_shingles(known, sets, words), words, percent)
    index = stored(_distinct_lists(first).join(led, "content"), "index")
    met = stored(_met_in_lists(index, percent), "met")

    # the closest pair of two leaders' groups mostly links them
    closest = (met.groupBy(F.least("leader", "other_leader"), F.greatest("leader", "other_leader"))
               .agg(F.min(F.struct("apart", "content", "other")).alias("best")).select("best.*"))
    roots = components(stars.union(_verified(closest, known, sets, words, percent)).toDF("a", "b"))

    # then every pair that is still in two components
    apart = met
    for side in ("content", "other"):
        apart = (apart.join(roots.toDF(side, f"{side}_root"), side, "left")
                 .withColumn(f"{side}_root", F.coalesce(f"{side}_root", side)))
    apart = apart.where("content_root <> other_root")
    roots = components(roots.union(_verified(apart, known, sets, words, percent)).toDF("a", "b"))

    roots = roots.withColumnRenamed("node", "content")
    rooted = sets.select("content", "id").join(roots, "content", "left").withColumn("root", F.coalesce("root", "content"))
    least = rooted.groupBy("root").agg(F.min("id").alias("component_id"))
    named = rooted.join(least, "root").select("content", "component_id")
    return marked.join(named, "content", "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))
