"""Corpus preparation against plain versions of the same, on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from paddock.llm import (
    chat, decontamination, language_model, languages, packing, sharding, simhash, templates, token_counts, token_files,
    topk)
from paddock.llm.encoding import TextEncoder, tokenizer_file

WORDS = {"en": "the of and with from were this that house river".split(),
         "de": "der die und mit von waren dieser haus fluss über".split()}


def _text(rng: random.Random, lang: str, n: int) -> str:
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "", ",", "."]) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: near and exact copies, a null, an empty, a blank and a long text, and a repeated row."""
    rng = random.Random(5)
    rows = [(i, _text(rng, lang, 60), lang) for i, lang in enumerate(["en", "de"] * 30)]
    long = _text(rng, "en", 30_000)
    rows += [(100, None, "en"), (101, "", None), (102, " \n\t ", "en"), (103, long, "en"), (104, rows[3][1], "de"),
             (104, rows[3][1], "de"), (105, long + " house", "en"), (106, "12 345", None), (107, "House", "en")]
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, lang string, shard string, size int")
    return frame.repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("doc_id < 0")


def _texts(docs) -> list[tuple[int, str]]:
    return [(r.doc_id, r.text or "") for r in docs.collect()]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_library(name):
    encoder = TextEncoder(tokenizer_file(name), limit=50)
    rng = random.Random(2)
    parts = ["a", "b ", " ", "\n", "'s", "é", "́", "1", "!", "<|endoftext|>", "<|", "\x1d", " ", "İ", "Σ", "don't ",
             "x,y ", "ß.", "ª", "日本"]
    for _ in range(1500):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))
        expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.ids(text).tolist() == expected, repr(text)
        whole = text * 20
        spliced = sum(token_counts.spliced_ids(encoder.tokenizer, whole, 200, 80), [])
        assert spliced == encoder.tokenizer.encode(whole, add_special_tokens=False).ids, repr(whole)
    for text in ("a" * 5000, "ab" * 2000 + " c" * 900):  # a word longer than any overlap
        assert sum(token_counts.spliced_ids(encoder.tokenizer, text, 300, 80), []) == encoder.tokenizer.encode(
            text, add_special_tokens=False).ids


def test_document_lengths(docs, nothing):
    tokenizer = TextEncoder(tokenizer_file("word_bpe_49k.json")).tokenizer
    got = sorted(map(tuple, token_counts.document_lengths(docs).collect()))
    counts = [(d, len(t.encode()), len(tokenizer.encode(t, add_special_tokens=False).ids)) for d, t in _texts(docs)]
    assert got == sorted((*c, c[2] > 2048) for c in counts)
    assert token_counts.document_lengths(nothing).count() == 0


def _checked_packing(rows, capacity: int) -> int:
    """Sequences used; fails where places overlap, leave gaps or run over."""
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


def test_packing_is_complete_and_tight(docs, nothing):
    tokenizer = TextEncoder(tokenizer_file("byte_bpe_50k.json")).tokenizer
    rows = packing.packed_documents(docs, 256).collect()
    pieces = defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
    for doc_id, text in _texts(docs):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        copies = 2 if doc_id == 104 else 1
        expected, at = [], 0
        for piece in range(-(-len(ids) // 256)):
            length = (len(ids) - 1) % 256 + 1 if piece == 0 else 256
            expected.append((piece, at, length, zlib.crc32(ids[at:at + length].tobytes())))
            at += length
        assert sorted(pieces[doc_id]) == sorted(expected * copies)
    assert _checked_packing(rows, 256) <= 1.1 * sum(r.length for r in rows) / 256 + 1
    assert packing.packed_documents(nothing).count() == 0


def test_plan_is_best_fit():
    """The plan over counts leaves the same sequences as best fit, item by item."""
    rng = random.Random(3)
    for _ in range(200):
        lengths = sorted((rng.randint(1, 20) for _ in range(rng.randint(1, 60))), reverse=True)
        free: list[int] = []
        for length in lengths:
            fitting = [i for i, room in enumerate(free) if room >= length]
            if fitting:
                free[min(fitting, key=lambda i: free[i])] -= length
            else:
                free.append(20 - length)
        used = Counter()
        counts = Counter(lengths)
        runs = packing.plan_best_fit(counts, 20)
        for length in counts:
            starts = [r for r in runs if r.length == length] + [None]
            for run, after in zip(starts, starts[1:]):
                for rank in range(run.rank, after.rank if after else counts[length]):
                    used[run.sequence + (rank - run.rank) // run.each] += length
        assert sorted(20 - u for u in used.values()) == sorted(free)


def _plain_components(prints: dict[int, int]) -> dict[int, int]:
    names = {d: d for d in prints}
    while True:
        new = {d: min(names[e] for e in prints if (prints[d] ^ prints[e]).bit_count() <= 2) for d in prints}
        if new == names:
            return names
        names = new


def test_near_duplicates(docs, nothing):
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    prints = {}
    for doc_id, text in _texts(docs):
        words = text.encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        prints[doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    names = _plain_components(prints)
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in rows} == {
        (d, f"{p:016x}", names[d]) for d, p in prints.items()}
    # extra columns whose names the job itself uses
    kept = simhash.one_of_each(docs.withColumns({name: F.lit(1) for name in ("_id", "_hash", "own_id", "copy", "doc")}))
    assert kept.columns == [*docs.columns, "_id", "_hash", "own_id", "copy", "doc"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(names.values()))
    assert simhash.near_duplicates(nothing).count() == simhash.one_of_each(nothing).count() == 0


def test_texts_in_no_known_language_go(spark, docs):
    """Made-up random letters and unlearned languages go; labelled documents stay, held out or not."""
    rng = random.Random(3)
    noise = " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(40))
    others = [(900, noise), (901, "Это русский текст о погоде"), (902, "日本語の文章です")]
    texts = docs.select("doc_id", "text", "lang").union(spark.createDataFrame([(*o, None) for o in others], "a long, b string, c string"))
    kept = {r.doc_id for r in languages.in_known_language(texts.withColumn("_found", F.lit(1))).collect()}
    assert kept == {i for i, text in _texts(docs) if any(c.isalpha() for c in text)}


def test_texts_that_mix_known_languages_stay(spark):
    """Made-up languages of three letters each: a text in all of them is likely only as their mixture."""
    rng = random.Random(4)
    names = ["abc", "def", "ghi", "jkl", "mno", "pqr", "stu", "vwx"]

    def write(letters: str, words: int) -> str:
        return " ".join("".join(rng.choices(letters, k=5)) for _ in range(words))

    rows = [(i, write(name, 5000), name) for i, name in enumerate(names)]
    rows.append((100, " ".join(write(name, 20) for name in names), None))
    kept = languages.in_known_language(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert sorted(r.doc_id for r in kept.collect()) == [*range(8), 100]


def test_one_of_each_tells_rows_apart_by_text(spark):
    rng = random.Random(8)
    a, b, c, d = (_text(rng, lang, 60) for lang in ("en", "de", "en", "de"))
    # made-up rows: texts that share a doc_id, and copies with and without one
    rows = [(1, a), (1, b), (1, b), (2, a), (None, b), (None, c), (None, c), (None, d), (3, None), (None, "")]
    kept = simhash.one_of_each(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert Counter(map(tuple, kept.collect())) == Counter([(1, a), (1, b), (None, c), (None, d), (3, None)])


def test_chain_of_fingerprints_is_one_component(spark):
    prints = [0]
    for bit in range(0, 60, 2):
        prints.append(prints[-1] ^ (3 << bit))
    signed = [p - (1 << 64) if p >> 63 else p for p in [*prints, 0b10101 << 59]]
    links = simhash.links_within_two_bits(spark.createDataFrame([(p,) for p in signed], "print long"))
    from paddock.llm.components import components

    assert {(r.node, r.root) for r in components(links).collect()} == {(p, 0) for p in prints}


def test_nearest_neighbours_with_ties_and_odd_rows(spark):
    rng = np.random.default_rng(4)
    vectors = np.round(rng.normal(size=(300, 9)), 1).tolist()
    rows = [(i, v) for i, v in enumerate(vectors)]
    rows += [(400, vectors[7]), (500, None), (501, [float("nan")] * 9), (502, [1.0, None]), (None, vectors[1]), (600, []), (700, [0.0] * 9)]
    embeddings = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    numbers = {i: np.floor(np.array(v or [0.0] * 9) * 1024).astype(int) for i, v in rows[:301] + rows[-2:]}
    expected = set()
    for q in (i for i in numbers if i % 100 == 0):
        best = sorted((-int(v @ numbers[q]), i) for i, v in numbers.items() if i != q)[:10]
        expected |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)}
    assert set(map(tuple, topk.nearest_embeddings(embeddings).collect())) == expected
    assert topk.nearest_embeddings(embeddings.where("vec_id < 0")).count() == 0


def test_nearest_neighbours_of_large_vectors_and_repeated_queries(spark):
    rows = [(i, [float(i % 7), -float(i % 5)]) for i in range(40)] + [(50, [70_000.0, 1.0]), (51, [-3e6, 2e6]), (0, [0.0, -0.0]), (0, [0.0, 0.0])]
    rows += [(100, [3e6, 5.0]), (100, [3e6, 5.0])]
    embeddings = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(2)
    got = sorted((r["rank"], r.vec_id, r.score) for r in topk.nearest_embeddings(embeddings).collect() if r.query_id == 100)
    query = (3_000_000 * 1024, 5 * 1024)
    scores = sorted((-sum(q * int(x * 1024) for q, x in zip(query, v)), i) for i, v in rows if i != 100)
    assert got == [(rank, i, -s) for rank, (s, i) in enumerate(scores[:10], 1)]
    with pytest.raises(Exception, match="OverflowError|2\\^62"):
        topk.nearest_embeddings(spark.createDataFrame([(0, [4e9]), (1, [4e9])], "vec_id long, embedding array<double>")).collect()


def test_nearest_neighbours_agree_with_sql(spark, sf0001):
    import duckdb

    con = duckdb.connect()
    con.execute(f"CREATE VIEW embeddings AS SELECT * FROM read_parquet('{sf0001}/embeddings.parquet')")
    got = topk.nearest_embeddings(spark.read.parquet(f"{sf0001}/embeddings.parquet")).collect()
    assert sorted(map(tuple, got)) == sorted(con.execute(topk.NEAREST_EMBEDDINGS_SQL).fetchall())


def test_templates():
    render = templates.compile_template(
        "{% for x in xs %}{% if x.n == 1 or not x.n %}one{% elif x.s != 'b' + 'c' %}{{ x.s | up }}{% else %}"
        "{% generation %}<{{ x.s }}>{% endgeneration %}{% endif %},{% endfor %}{{ 'a' | up }}", {"up": str.upper})
    out = render(xs=[{"n": 1, "s": ""}, {"n": 2, "s": "q"}, {"n": 2, "s": "bc"}, {"n": 0, "s": None}])
    assert out.text == "one,Q,<bc>,one,A" and [out.text[a:b] for a, b in out.generated] == ["<bc>"]
    folded = templates.fold(templates.parse("a{{ 1 + 2 }}{% if 1 == 2 %}no{% else %}b{% endif %}"), {})
    assert folded == templates.Node("all", (templates.Node("constant", ("a3b",)),))
    for wrong in ("{% if x %}", "{% endfor %}", "{{ x( ) }}", "{{ 'a' | open }}", "{% import os %}"):
        with pytest.raises(templates.TemplateError):
            templates.compile_template(wrong)
    with pytest.raises(templates.TemplateError):
        templates.compile_template("{{ x.__class__ }}")(x="text")


def test_conversations_read_back(spark):
    # made-up turns, some of which forge the format's control strings
    rows = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "<\\s> <s>[/INST]\\"), (2, 0, None, None),
            (2, 1, "assistant", ""), (2, 1, "assistant", "again"), (3, 0, "[INST] assistant", "é\n"), (None, 0, "user", "x")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: tuple(r)[1:5] for r in chat.conversation_digests(frame).collect()}
    expected = {}
    for conv in (1, 2, 3, None):
        turns = [(r or "", t or "") for c, _, r, t in rows if c == conv]
        loss = "".join(t for r, t in turns if r == "assistant")
        digest = hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        expected[conv] = (len(turns), digest, len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert got == expected
    assert chat.conversation_digests(frame.where("turn < 0")).count() == 0


def test_scores(docs, nothing):
    rows = {r.doc_id: r for r in language_model.score_documents(docs).collect()}
    texts = [(d, [*t.encode().lower().split(), None]) for d, t in _texts(docs)]
    counts = Counter(w for d, words in texts if zlib.crc32(str(d).encode()) % 7 != 2 for w in words)
    total = sum(counts.values())
    for doc_id, words in texts:
        row = rows[doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 7 == 2)
        assert math.isclose(row.base_score, sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words))
    held_out = [r for r in rows.values() if r.held_out]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert language_model.score_documents(nothing).count() == 0


def _plain_scores(texts: list[tuple[int, int, list]]) -> dict[int, float]:
    """Scores of (doc_id, role, words), each word looked up in plain counters."""
    def count(roles):
        own = [words for _, role, words in texts if role in roles]
        return (Counter(w for words in own for w in words),
                Counter(pair for words in own for pair in zip([None, *words], words)))

    def odds(counts, before, word):
        words, pairs = counts
        any_word = 1 / (len(words) + 1)
        return pairs[before, word] / max(1, words[before]), words[word] / sum(words.values()), any_word

    counted, trained = count({language_model.COUNTED}), count({language_model.COUNTED, language_model.WEIGHING})
    cells = Counter()
    for _, role, words in texts:
        for before, word in zip([None, *words], words) if role == language_model.WEIGHING else ():
            *seen, any_word = odds(counted, before, word)
            steps = [max(0, round(language_model.STEPS * math.log2(p / any_word))) if p else -1 for p in seen]
            cells[counted[0][before].bit_length(), *steps] += 1
    weights = language_model.learn_weights(
        pd.DataFrame([(*cell, n) for cell, n in sorted(cells.items())], columns=["trust", "by_pair", "by_word", "n"]))
    return {doc_id: sum(math.log10(np.dot(weights[trained[0][before].bit_length()], odds(trained, before, word)))
                        for before, word in zip([None, *words], words)) for doc_id, _, words in texts}


@pytest.mark.parametrize("block_tokens, range_bits", [(1_000_000, 8), (400, 2)])
def test_scores_agree_with_plain_counters(docs, block_tokens, range_bits):
    """Small blocks and few ranges make several levels of sums, which must change nothing."""
    frame = docs.select("doc_id", "text", language_model.role(F.col("doc_id")).alias("role"))
    expected = _plain_scores([(r.doc_id, r.role, [*(r.text or "").encode().lower().split(), None]) for r in frame.collect()])
    got = {r.doc_id: r.score for r in language_model.score(frame, block_tokens, range_bits).collect()}
    assert got.keys() == expected.keys()
    assert all(math.isclose(got[d], expected[d], rel_tol=1e-6) for d in expected)


@pytest.mark.parametrize("rows_per_range", [1_000_000, 20])
def test_shards_are_even_and_gapless(spark, docs, nothing, rows_per_range):
    rows = [(i, 10 + i % 7, i * 2**40 if i % 3 else 5) for i in range(3000)]  # a key with a third of all rows
    frame = spark.createDataFrame(rows, "doc_id long, size long, key long").repartition(4)
    got = sharding.shard_by_size(frame, "key", "size", ["doc_id"], 6, rows_per_range=rows_per_range).collect()
    sizes, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    for r in got:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
        homes[r.key].add(r.shard)
    assert len(got) == 3000 and set(sizes) == set(range(6))
    assert max(sizes.values()) - min(sizes.values()) < 0.1 * sum(sizes.values()) / 6
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert [k for k, shards in homes.items() if len(shards) > 1] == [5]
    whole = sharding.shard_documents(docs, 3).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in whole) == Counter(
        (d, len(t.encode()) + 16, zlib.crc32(t.encode())) for d, t in _texts(docs))
    assert sharding.shard_documents(nothing).count() == 0


def test_benchmark_items_inside_documents(spark, nothing):
    rng = random.Random(9)
    items = [(i, _text(rng, "en", n)) for i, n in enumerate([3, 5, 12, 40, 40, 90])] + [(6, None), (7, ""), (3, _text(rng, "de", 20))]
    fill = lambda: " ".join(f"w{rng.randint(0, 10**6)}" for _ in range(400))
    rows = []
    for number, (_, text) in enumerate(items):
        words = (text or "").split()
        rows.append((number, f"{fill()} {(text or '').upper()}\n{fill()}"))
        rows.append((100 + number, f"{fill()} {' '.join(words[:int(0.9 * len(words))])} {fill()}"))
        rows.append((200 + number, f"{fill()} {' '.join(words[:len(words) // 2])} {fill()}"))
    rows += [(300, None), (None, fill())]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def shingles(text: str, n: int) -> set:
        words = (text or "").lower().split()
        return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)}

    expected = Counter()
    for item, text in items:
        size = min(5, len((text or "").split()))
        wanted = shingles(text, size) if size else set()
        for doc_id, document in rows:
            held = len(wanted & shingles(document, size)) if size else 0
            if wanted and held >= 0.8 * len(wanted):
                expected[doc_id, item, len(wanted), held] += 1
    for batch in (16_000_000, 300):  # at once, and in several batches
        got = decontamination.leaked_items(frame, benchmark, batch_bytes=batch).collect()
        assert Counter(map(tuple, got)) == expected
    clean = decontamination.without_leaks(frame, benchmark)
    assert clean.count() == len(rows) - len({d for d, *_ in expected})
    # rows are judged by their own texts: without doc_id, and with one that they share
    held = rows[3][1]
    shared = spark.createDataFrame([(None, held), (1, held), (1, fill()), (None, None)], "doc_id long, text string")
    for batch in (16_000_000, 300):
        kept = decontamination.without_leaks(shared, benchmark, batch_bytes=batch).collect()
        assert sorted(r.doc_id or 0 for r in kept) == [0, 1] and held not in [r.text for r in kept]
    assert decontamination.leaked_items(nothing, benchmark).count() == 0
    assert decontamination.leaked_items(frame, benchmark.where("item_id < 0")).count() == 0


def test_languages(docs, nothing):
    rows = languages.identify(docs).join(docs.select("doc_id", "lang", "text").distinct(), "doc_id").collect()
    for r in rows:
        if not any(c.isalpha() for c in r.text or ""):
            assert (r.lang_pred, r.score) == ("und", 0.0)
        else:
            assert r.lang_pred == r.lang and 0 < r.score <= 1
    known = languages.learn_languages(docs)
    rng = random.Random(1)
    mixed = dict(known.shares(_text(rng, "en", 300) + " " + _text(rng, "de", 100)))
    assert mixed["en"] == pytest.approx(0.75, abs=0.08) and set(mixed) == {"en", "de"}
    assert languages.identify(nothing).count() == 0
    assert languages.in_known_language(docs).columns == docs.columns


def test_texts_with_letters_stay_without_labels(docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = languages.in_known_language(unlabelled)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(
        d for d, text in _texts(docs) if any(c.isalpha() for c in text))


def test_long_text_is_cut_without_loss(monkeypatch):
    text = _text(random.Random(0), "de", 50)
    whole = languages.grams(text).tolist()
    monkeypatch.setattr(languages, "_BLOCK", 7)
    assert languages.grams(text).tolist() == whole


def test_token_files(spark, docs, nothing, tmp_path):
    for width in (1, 5, 16, 17, 31, 32):
        ids = np.random.default_rng(width).integers(0, 1 << width, 1000).astype("<u4")
        assert (token_files.unpack_ids(token_files.pack_ids(ids, width), 1000, width) == ids).all()
    tokenizer = TextEncoder(tokenizer_file("byte_bpe_50k.json")).tokenizer
    got = sorted(map(tuple, token_files.round_trip(docs).collect()), key=lambda r: r[1])
    expected, at = [], 0
    for doc_id, text in sorted(_texts(docs)):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        expected.append((doc_id, at, len(ids), zlib.crc32(ids.tobytes())))
        at += len(ids)
    assert got == expected
    assert token_files.round_trip(nothing).count() == 0


def test_a_common_doc_id_is_spread_over_files(spark, tmp_path):
    rows = [(5 if i % 3 == 0 else i, f"text {i}") for i in range(600)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    merging = "spark.sql.adaptive.coalescePartitions.enabled"  # would put so few rows into one file
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        files = token_files.write_token_files(frame, str(tmp_path))
    finally:
        spark.conf.set(merging, before)
    got = token_files.read_token_files(files).orderBy("start").collect()
    assert [r.doc_id for r in got] == sorted(d for d, _ in rows)
    assert files.agg({"n_documents": "max"}).first()[0] < 200


def test_any_range_of_ids_can_be_read(tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 100)
    writer = token_files.TokenWriter(str(tmp_path / "a" / "x.ids"), 9)
    parts = [np.arange(i, 2 * i, dtype="<u4") % 512 for i in range(60)]
    for i, ids in enumerate(parts):
        writer.add(None if i == 0 else i, ids)
    writer.close()
    whole = np.concatenate(parts)
    reader = token_files.TokenReader(str(tmp_path / "a" / "x.ids"))
    for start, stop in ((0, len(whole)), (99, 101), (100, 200), (500, 1234), (7, 7)):
        assert (reader.ids(start, stop) == whole[start:stop]).all()
    assert [(d, len(ids)) for d, _, ids in reader.each()] == [(i or None, i) for i in range(60)]
