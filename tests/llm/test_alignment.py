"""Tokens of two tokenizers aligned, against a plain walk over their bytes."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from paddock.llm import alignment
from paddock.llm.encoding import tokenizer_file


def _groups(a: list[tuple[int, int]], b: list[tuple[int, int]]) -> list[tuple[list[int], list[int]]]:
    """Groups of (id, length) tokens, cut wherever a token of either kind ends."""
    groups, at_a, at_b, i, j = [([], [])], 0, 0, 0, 0
    while i < len(a) or j < len(b):
        if at_a <= at_b:
            groups[-1][0].append(a[i][0])
            at_a, i = at_a + a[i][1], i + 1
        else:
            groups[-1][1].append(b[j][0])
            at_b, j = at_b + b[j][1], j + 1
        if at_a == at_b:
            groups.append(([], []))
    return groups[:-1]


def test_alignment_equals_a_plain_walk():
    rng = np.random.default_rng(1)
    for _ in range(300):
        total = int(rng.integers(1, 60))
        a, b = (np.diff(np.append(0, np.append(np.flatnonzero(rng.random(total - 1) < 0.4) + 1, total)))
                for _ in range(2))
        starts, over_a, over_b = alignment.aligned(a, b)
        groups = _groups([*enumerate(a)], [*enumerate(b)])
        assert np.flatnonzero(starts).tolist() == [g[0][0] for g in groups]
        assert [*zip(over_a.tolist(), over_b.tolist())] == [(g[0][-1], g[1][-1]) for g in groups]


def test_token_alignments(spark):
    """Made-up texts with special tokens, odd white space, a null and repeated rows."""
    a_model = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    b_model = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    rng = random.Random(4)
    parts = ["house", " river ", " ", "  ", "\n", "'s", "é", "́", "1", "!", "<|endoftext|>", "</s>", "▁", "日本", " don't", "\x00"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 30))) for _ in range(300)]
    texts += [None, "", " ", "house " * 3000, "a" * 3000, texts[5]]
    rows = [(None if i == 7 else (1 << 60) + i, text) for i, text in enumerate(texts)]
    expected, links = [], []
    for _, text in rows:
        groups = []
        if text and "▁" not in text:
            a_ids = a_model.encode(" " + text, add_special_tokens=False).ids
            b_ids = b_model.encode(text)
            a = [(i, len(a_model.id_to_token(i))) for i in a_ids]
            b = [(i, 1 if b_model.is_byte(i) else len(b_model.id_to_piece(i).replace("▁", " ").encode())) for i in b_ids]
            groups = _groups(a, b)
        expected.append(groups)
        links.append([(g[0][-1], g[1][-1]) for g in groups])
    counts = Counter(link for own in links for link in own)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    plain = []
    for (doc_id, _), groups, own in zip(rows, expected, links):
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        plain.append((doc_id, sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(own),
                      sum(counts[link] == most[link[1]] for link in own), sum(counts[link] for link in own),
                      written and hashlib.sha256(written.encode()).hexdigest()))
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, id string, n_a int").repartition(4)
    got = [tuple(r) for r in alignment.token_alignments(docs).collect()]
    assert sorted(got, key=repr) == sorted(plain, key=repr)
    assert alignment.token_alignments(docs.where("doc_id < 0")).count() == 0
